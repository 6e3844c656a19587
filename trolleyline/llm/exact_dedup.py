"""Exact deduplication using an extendible hash index (Fagin et al. 1979) on shared storage.

The index consists of three tables in one folder:

- `records`: whitespace-stripped texts, each with its hash key and documents. Duplicates within a batch are
  pre-aggregated into one record, so a very frequent text is shuffled only once per batch.
- `directory`: maps each key prefix to a bucket. Oversized buckets are split on one more bit, and the directory
  doubles whenever such a bucket's local depth already equals the global depth.
- `buckets`: each record's position in its key's collision chain. Each bucket is a key range processed by one task,
  which compares records byte for byte against the chain, so hash collisions never merge different texts.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trolleyline.llm.corpus import (
    select_keyed_texts,
    checkpoint_and_free_shuffles,
    get_shuffle_partitions,
    materialise_table,
)
from trolleyline.operators.joins import skew_join_aggregate
from trolleyline.sources.files import Files, literal_path
from trolleyline.workspace import materialize, new_folder, get_shared_folder

WHITE_SPACE = b" \t\n\v\f\r"
KEY_BITS = 63

# Memory limit for the distinct text in one bucket, and the per-key overhead in addition to the text, both in bytes.
BUCKET_BYTES = 48 << 20
KEY_OVERHEAD = 250

# Caps the size of the directory, which is broadcast. Beyond 400 TB of distinct text, buckets grow instead of splitting.
MAX_DEPTH = 23

_SUMMARY_SCHEMA = "n_docs bigint, best_length int, best_id bigint"
_RECORD_SCHEMA = (
    f"key bigint, content binary, n_bytes bigint, text_sha256 string, {_SUMMARY_SCHEMA}, "
    "docs array<struct<doc_id: bigint, text_hash: bigint>>"
)
_ENTRY_SCHEMA = (
    f"bucket int, key bigint, chain_place int, record bigint, {_SUMMARY_SCHEMA}"
)


def hash_key(content: bytes) -> int:
    """Hash `content` to a key of KEY_BITS bits."""
    return xxhash.xxh3_64_intdigest(content) >> (64 - KEY_BITS)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical ignoring ASCII whitespace; see `HashIndex.documents`.

    Time and memory are linear in text length, even for very long texts. The index contains a copy of the corpus, so
    it is deleted afterwards; use `HashIndex.build` for a persistent index.
    """
    shared_folder = get_shared_folder(docs.sparkSession)
    with Files(docs.sparkSession, shared_folder).staging_folder(
        shared_folder
    ) as folder:
        return checkpoint_and_free_shuffles(HashIndex.build(docs, folder).documents())


class HashDirectory:
    """Directory with one slot per `depth`-bit key prefix. A bucket with a lower local depth spans adjacent slots."""

    def __init__(self, depth: int):
        self.depth = depth
        self._local_depths = np.full(1 << depth, depth)

    def buckets(self) -> np.ndarray:
        """Return the bucket id of each slot. Buckets are numbered in key order."""
        is_bucket_start = (
            np.arange(1 << self.depth) % (1 << (self.depth - self._local_depths)) == 0
        )
        return np.cumsum(is_bucket_start, dtype=np.int32) - 1

    def split(self, buckets: np.ndarray) -> bool:
        """Split the key range of each given bucket in half, and return whether any bucket was split."""
        split_mask = np.isin(self.buckets(), buckets) & (self._local_depths < MAX_DEPTH)
        self._local_depths += split_mask
        if self._local_depths.max() > self.depth:
            self.depth, self._local_depths = self.depth + 1, np.repeat(
                self._local_depths, 2
            )
        return bool(split_mask.any())

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the mapping from `slot` to `bucket` as a DataFrame."""
        return spark.createDataFrame(
            pa.table({"slot": np.arange(1 << self.depth), "bucket": self.buckets()})
        )

    def route(self, df: DataFrame) -> DataFrame:
        """Add a `bucket` column by looking up each row's `key` in the directory."""
        with_slot_df = df.withColumn("slot", F.shiftright("key", KEY_BITS - self.depth))
        return with_slot_df.join(F.broadcast(self.table(df.sparkSession)), "slot").drop(
            "slot"
        )


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored in `folder`. It persists across Spark sessions."""

    spark: SparkSession
    folder: str
    key_of: Callable[[bytes], int] = hash_key

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        key_of: Callable[[bytes], int] = hash_key,
    ) -> "HashIndex":
        """Index `docs` in `folder`, which must not already hold an index. Defaults to a new folder on shared storage."""
        spark = docs.sparkSession
        folder = folder or new_folder(spark, "hash-index")
        texts_df = select_keyed_texts(docs).selectExpr(
            "doc", "length(text) AS length", "binary(text) AS text"
        )
        records_df = _map_batches(
            texts_df, partial(_make_records, key_of), _RECORD_SCHEMA
        )
        records_df = materialise_table(
            records_df.withColumn("record", F.monotonically_increasing_id()),
            f"{folder}/records",
        )

        directory = _grow_directory(records_df, bucket_bytes)
        materialise_table(directory.table(spark), f"{folder}/directory")

        bucketed_df = directory.route(
            records_df.select(
                "key", "content", "record", "n_docs", "best_length", "best_id"
            )
        )
        partitioned_df = bucketed_df.repartitionById(
            int(directory.buckets()[-1]) + 1, "bucket"
        )
        materialise_table(
            _map_batches(partitioned_df, _build_bucket, _ENTRY_SCHEMA),
            f"{folder}/buckets",
        )
        return cls(spark, folder, key_of)

    def documents(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, text_sha256 and text_hash for each indexed row.

        The canonical document of a duplicate group is the one with the most code points, with ties broken by
        smallest id, nulls last. Null, empty and blank texts form one group. Repeated rows are all counted, and only
        one of them is `kept`. `text_sha256` is the digest of the whitespace-stripped text.
        """
        members_df = self._table("records").select(
            "record", "text_sha256", F.posexplode("docs").alias("place", "doc")
        )
        kept_expr = "record = keep_record AND place = 0 AS kept"
        return members_df.join(
            _with_group_summary(self._table("buckets")), "record"
        ).selectExpr(
            "doc.doc_id",
            "keep_id",
            "group_size",
            kept_expr,
            "text_sha256",
            "doc.text_hash",
        )

    def lookup(self, text: str) -> DataFrame:
        """Look up `text` in its bucket and return its group's keep_id and group_size, or no rows if it is absent."""
        content = text.encode().translate(None, WHITE_SPACE)
        key = self.key_of(content)
        directory_df = self._table("directory")
        bucket = (
            directory_df.where(
                F.col("slot") == (key * directory_df.count()) >> KEY_BITS
            )
            .first()
            .bucket
        )
        chain_df = self._table("buckets").where(
            (F.col("bucket") == bucket) & (F.col("key") == key)
        )
        matches_df = self._table("records").where(
            (F.col("key") == key) & (F.col("content") == F.lit(content))
        )
        groups_df = _with_group_summary(chain_df).where("record = keep_record")
        return groups_df.join(matches_df, "record", "semi").select(
            "keep_id", "group_size"
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(literal_path(f"{self.folder}/{name}"))


def _with_group_summary(entries_df: DataFrame) -> DataFrame:
    """Return each record with the size and canonical document of its duplicate group (same key and chain position)."""
    group_cols = ["key", "chain_place"]
    canonical_expr = "min(struct(-best_length, best_id IS NULL, best_id, record))"
    groups_df = entries_df.groupBy(group_cols).agg(
        F.sum("n_docs").alias("group_size"), F.expr(f"{canonical_expr} AS best")
    )
    return skew_join_aggregate(entries_df, groups_df, group_cols).selectExpr(
        "record", "group_size", "best.best_id AS keep_id", "best.record AS keep_record"
    )


def _grow_directory(records_df: DataFrame, bucket_bytes: int) -> HashDirectory:
    """Start with about one bucket per shuffle partition, and split until each fits `bucket_bytes` or has one key."""
    key_sizes_df = materialize(
        records_df.groupBy("key").agg((F.max("n_bytes") + KEY_OVERHEAD).alias("load"))
    )
    directory = HashDirectory(
        min(get_shuffle_partitions(records_df.sparkSession).bit_length() - 1, MAX_DEPTH)
    )
    while True:
        bucket_sizes_df = (
            directory.route(key_sizes_df)
            .groupBy("bucket")
            .agg(F.sum("load").alias("load"), F.count("*").alias("n_keys"))
        )
        oversized_df = bucket_sizes_df.where(
            (F.col("load") > bucket_bytes) & (F.col("n_keys") > 1)
        )
        if not directory.split(
            oversized_df.select("bucket").toArrow()["bucket"].to_numpy()
        ):
            return directory


def _map_batches(
    df: DataFrame,
    func: Callable[[Iterator[list[dict]]], Iterator[list[dict]]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, converted to lists of row dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in func(batch.to_pylist() for batch in batches):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_partition, schema_ddl)


class _CollisionChains(dict[int, list[bytes]]):
    """Maps each hash key to the distinct contents that share it."""

    def place(self, key: int, content: bytes) -> int:
        """Return the index of `content` in the key's collision chain, appending it if absent."""
        chain = self.setdefault(key, [])
        if content not in chain:
            chain.append(content)
        return chain.index(content)


def _canonical_sort_key(row: dict) -> tuple:
    doc = row["doc"]
    return -row["length"], doc["doc_id"] is None, doc["doc_id"] or 0, doc["text_hash"]


def _make_record(key: int, content: bytes, rows: list[dict]) -> dict:
    rows = sorted(rows, key=_canonical_sort_key)
    return {
        "key": key,
        "content": content,
        "n_bytes": len(content),
        "text_sha256": hashlib.sha256(content).hexdigest(),
        "n_docs": len(rows),
        "best_length": rows[0]["length"],
        "best_id": rows[0]["doc"]["doc_id"],
        "docs": [row["doc"] for row in rows],
    }


def _make_records(
    key_of: Callable[[bytes], int], batches: Iterator[list[dict]]
) -> Iterator[list[dict]]:
    """Pre-aggregate each batch into one record per distinct content, with the canonical document first."""
    for batch in batches:
        chains, groups = _CollisionChains(), defaultdict(list)
        for row in batch:
            content = row.pop("text").translate(None, WHITE_SPACE)
            key = key_of(content)
            groups[key, chains.place(key, content)].append(row)
        yield [
            _make_record(key, chains[key][position], rows)
            for (key, position), rows in groups.items()
        ]


def _build_bucket(batches: Iterator[list[dict]]) -> Iterator[list[dict]]:
    """Stream a bucket's records and add their chain positions, holding each distinct content in memory only once."""
    chains = _CollisionChains()
    for batch in batches:
        yield [
            record | {"chain_place": chains.place(record["key"], record["content"])}
            for record in batch
        ]
