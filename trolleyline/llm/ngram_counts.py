"""Distributed n-gram counting: look up the corpus-wide count of every n-gram that ends at each token.

The corpus is tokenised once into blocks. Each block pre-aggregates its n-grams and sends the distinct keys and local
counts to the shards that own those keys. Each shard responds with the global counts in the same order. A word is
therefore shuffled once per block, regardless of its frequency. Requests and responses are packed arrays, a quarter of
the size of one row per n-gram.

The numbers of blocks and shards both grow with the corpus, so an all-to-all exchange would degrade to single-key
messages. To avoid this, each sender's fan-out is capped. When there are more shards than the cap, requests go through
relays that each cover a range of shards. A relay merges the requests of up to that many senders, forwards the result
as if it were a block, and splits the responses back out to the senders.

N-grams are keyed by 64-bit hashes. With 10**12 n-grams, one in twenty million has a hash collision.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.llm.arrays import (
    GOLDEN_RATIO_64,
    list_array,
    lengths_to_offsets,
    text_slices,
)
from trolleyline.llm.corpus import (
    checkpoint_and_free_shuffles,
    get_shuffle_partitions,
    materialise_table,
)

# Bytes of text per block and tokens per shard. These bound per-task memory.
BLOCK_BYTES = 10 << 20
SHARD_TOKENS = 1_500_000
# Maximum messages per sender, leaving a few hundred keys in each. One relay level covers 40 GB to 150 TB of text.
MAX_FAN_OUT = 4_096

_BLOCK_SCHEMA = (
    "is_deleted boolean, doc_ids array<bigint>, is_training array<boolean>, lengths binary, words binary, "
    "tokens binary, n_tokens bigint, training_documents bigint, training_tokens bigint"
)
_REQUEST_SCHEMA = "shard int, block int, is_deleted boolean, keys binary, counts binary"
_RESPONSE_SCHEMA = (
    "shard int, block int, is_deleted boolean, totals binary, retained binary, "
    "distinct_totals bigint, distinct_retained bigint"
)


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers as byte planes, least significant first, omitting all-zero high planes."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    chunks = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join([bytes([width]), *chunks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of `pack` into unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<u8").ravel()


@dataclass(frozen=True)
class Block:
    """A dictionary-encoded batch of whole documents: `tokens` indexes into `words`, the sorted distinct word hashes."""

    doc_ids: pa.Array
    is_training: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch) -> "Block":
        """Tokenise a batch of texts. Appending a space yields a trailing empty word, which serves as the end token."""
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(batch["text"].cast(pa.string())), "", " "
        )
        token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
        encoded = token_lists.flatten().cast(pa.binary()).dictionary_encode()
        hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        words, word_indices = np.unique(
            np.fromiter(hashes, np.uint64), return_inverse=True
        )
        lengths = pc.list_value_length(token_lists).to_numpy().astype(np.int64)
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        return cls(
            batch["doc_id"],
            is_training,
            lengths,
            words,
            word_indices[encoded.indices.to_numpy()],
        )

    @classmethod
    def unpack(cls, batch: pa.Table | pa.RecordBatch) -> "Block":
        """Deserialise the block in the first row of `batch`."""
        lengths, words, tokens = (
            unpack(batch[name][0].as_py()) for name in ("lengths", "words", "tokens")
        )
        is_training = batch["is_training"][0].values.to_numpy(zero_copy_only=False)
        doc_ids = batch["doc_ids"][0].values
        return cls(
            doc_ids,
            is_training,
            lengths.view(np.int64),
            np.cumsum(words),
            tokens.astype(np.int32),
        )

    def pack(self, is_deleted: bool) -> pa.RecordBatch:
        """Serialise the block to a single-row record batch."""
        return pa.record_batch(
            {
                "is_deleted": [is_deleted],
                "doc_ids": list_array([len(self.lengths)], self.doc_ids),
                "is_training": list_array([len(self.lengths)], self.is_training),
                "lengths": [pack(self.lengths)],
                "words": [pack(_delta_encode(self.words))],
                "tokens": [pack(self.tokens)],
                "n_tokens": [len(self.tokens)],
                "training_documents": [int(self.is_training.sum())],
                "training_tokens": [int(self.lengths[self.is_training].sum())],
            }
        )

    @property
    def starts(self) -> np.ndarray:
        """The offset of each document's first token."""
        return lengths_to_offsets(self.lengths)[:-1]

    def keys(self, n: int) -> np.ndarray:
        """Return the hash key of the n-gram ending at each token. Documents are left-padded."""
        keys = word_hashes = self.words[self.tokens]
        for _ in range(n - 1):
            keys = np.roll(keys, 1)
            keys[self.starts] = 0
            keys ^= keys >> np.uint64(32)
            keys *= GOLDEN_RATIO_64
            keys += word_hashes
        return keys

    def distinct_keys(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys and each token's index into them."""
        return (
            (self.words, self.tokens)
            if n == 1
            else np.unique(self.keys(n), return_inverse=True)
        )

    def token_counts(
        self, answers: pa.Table, column: str, order: int
    ) -> list[np.ndarray]:
        """Return each token's n-gram count for every n up to `order`, read from `column` of the shard responses."""
        answers, counts = answers.sort_by("shard"), []
        for n in range(1, order + 1):
            packed = answers.filter(pc.equal(answers["n"], n))[column].to_pylist()
            counts.append(
                np.concatenate([*map(unpack, packed)]).view(np.int64)[
                    self.distinct_keys(n)[1]
                ]
            )
        return counts


def tokenise(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokenise `texts` (doc_id, text, is_training, is_deleted) and materialise them as numbered blocks.

    Deleted documents go into separate blocks.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_deleted in pc.unique(batch["is_deleted"]).to_pylist():
                group = batch.filter(pc.equal(batch["is_deleted"], is_deleted))
                for row_slice in text_slices(group["text"], block_bytes):
                    yield Block.of_texts(group[row_slice]).pack(is_deleted)

    blocks = materialise_table(
        texts.mapInArrow(build_blocks, _BLOCK_SCHEMA).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    # row_id has the partition id in its high bits and the row index in its low bits. Compact it into denser block ids.
    partition_id = "shiftright(row_id, 33)"
    row_index = f"(row_id & {2**33 - 1})"
    max_partition_rows = blocks.selectExpr(
        f"coalesce(max({row_index}), 0) + 1"
    ).first()[0]
    return blocks.selectExpr(
        "* EXCEPT (row_id)",
        f"int({partition_id} * {max_partition_rows} + {row_index}) AS block",
    )


def count_ngrams(blocks: DataFrame, n: int) -> DataFrame:
    """Count n-grams across the corpus and return the shard responses for each block.

    `totals` holds counts over all training documents. `retained` excludes deleted documents and is only populated for
    deleted blocks. Summing `distinct_totals` or `distinct_retained` gives the number of distinct n-grams with a
    non-zero count of that kind.
    """
    n_tokens = blocks.selectExpr("coalesce(sum(n_tokens), 0)").first()[0]
    routes = Routes.to(
        max(get_shuffle_partitions(blocks.sparkSession), n_tokens // SHARD_TOKENS, 2)
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_row in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            block = Block.unpack(block_row)
            keys, key_indices = block.distinct_keys(n)
            counts = np.bincount(
                key_indices[np.repeat(block.is_training, block.lengths)],
                minlength=len(keys),
            )
            yield routes.requests(
                1,
                block_row["block"][0].as_py(),
                block_row["is_deleted"][0].as_py(),
                keys,
                counts,
            )

    return checkpoint_and_free_shuffles(
        _resolve_requests(
            blocks.mapInArrow(build_requests, _REQUEST_SCHEMA), routes, 1
        ).withColumn("n", F.lit(n))
    )


@dataclass(frozen=True)
class Routes:
    """Hierarchical range partitioning of the key space.

    Each of the `n_levels` levels is `fan_out` times finer than the previous one. The last level's ranges are the shards.
    """

    fan_out: int
    n_levels: int

    @classmethod
    def to(cls, n_shards: int) -> "Routes":
        """Build the routes with the fewest levels that provide at least `n_shards` shards."""
        n_levels = next(
            n_levels for n_levels in count(1) if MAX_FAN_OUT**n_levels >= n_shards
        )
        return cls(min(math.ceil(n_shards ** (1 / n_levels)), MAX_FAN_OUT), n_levels)

    def requests(
        self,
        level: int,
        sender_id: int,
        is_deleted: bool,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        """Split the sorted `keys` into one request per non-empty key range at `level`."""
        range_width = (
            (1 << 64) // self.fan_out**self.n_levels + 1
        ) * self.fan_out ** (self.n_levels - level)
        range_ids = (keys // np.uint64(range_width)).astype(np.int32)
        range_starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
        key_slices = [slice(*bounds) for bounds in pairwise([*range_starts, len(keys)])]
        return pa.record_batch(
            {
                "shard": range_ids[range_starts],
                "block": np.full(len(key_slices), sender_id, np.int32),
                "is_deleted": np.full(len(key_slices), is_deleted),
                "keys": [
                    pack(_delta_encode(keys[key_slice])) for key_slice in key_slices
                ],
                "counts": [pack(counts[key_slice]) for key_slice in key_slices],
            }
        )


def _resolve_requests(requests: DataFrame, routes: Routes, level: int) -> DataFrame:
    """Return the responses to `requests`, aggregating by shard at the last level and recursing via relays otherwise."""
    fan_out = routes.fan_out
    if level == routes.n_levels:
        return (
            requests.repartitionById(fan_out**level, "shard")
            .groupBy("shard")
            .applyInArrow(_aggregate_shard, _RESPONSE_SCHEMA)
        )

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        keys, request_indices, counts = _merge_requests(relay_requests)
        sender_id = relay_requests["relay"][0].as_py()
        is_deleted = relay_requests["is_deleted"][0].as_py()
        merged_counts = np.bincount(np.concatenate(request_indices), counts)
        return pa.table(
            routes.requests(level + 1, sender_id, is_deleted, keys, merged_counts)
        )

    relay_cols = ["range", "relay", "is_deleted"]
    grouped_requests = checkpoint_and_free_shuffles(
        requests.selectExpr("*", "shard AS range", f"int(block DIV {fan_out}) AS relay")
    ).groupBy(relay_cols)
    responses = checkpoint_and_free_shuffles(
        _resolve_requests(
            grouped_requests.applyInArrow(forward_requests, _REQUEST_SCHEMA),
            routes,
            level + 1,
        )
    )
    grouped_responses = responses.selectExpr(
        "*", f"int(shard DIV {fan_out}) AS range", "block AS relay"
    ).groupBy(relay_cols)
    return grouped_requests.cogroup(grouped_responses).applyInArrow(
        _split_relay_responses, _RESPONSE_SCHEMA
    )


def map_blocks_with_responses(
    blocks: DataFrame,
    answers: DataFrame,
    func: Callable[[Block, pa.Table], pa.Table],
    columns: str,
) -> DataFrame:
    """Apply `func` to each block and its responses, partitioning by block id so each task gets at most one block."""

    def apply_to_block(block_row: pa.Table, block_responses: pa.Table) -> pa.Table:
        return func(Block.unpack(block_row), block_responses)

    n_partitions = blocks.selectExpr(
        "coalesce(max(block) - min(block), 0) + 1"
    ).first()[0]
    blocks, answers = (
        df.repartitionById(n_partitions, "block").groupBy("block")
        for df in (blocks, answers)
    )
    return blocks.cogroup(answers).applyInArrow(apply_to_block, columns)


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(sorted_values, prepend=np.uint64(0))


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the sorted distinct keys of `requests`, each request's indices into them, and the concatenated counts."""
    request_keys = [
        np.cumsum(unpack(packed)) for packed in requests["keys"].to_pylist()
    ]
    keys, key_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    counts = np.concatenate([*map(unpack, requests["counts"].to_pylist())]).astype(
        float
    )
    return (
        keys,
        np.split(key_indices, lengths_to_offsets([*map(len, request_keys)])[1:-1]),
        counts,
    )


def _aggregate_shard(requests: pa.Table) -> pa.Table:
    """Sum one shard's counts by key and respond to each sender with the sums for the keys it requested."""
    _, request_indices, counts = _merge_requests(requests)
    key_indices = np.concatenate(request_indices)
    is_retained = np.repeat(
        ~requests["is_deleted"].to_numpy(), [*map(len, request_indices)]
    )
    sums = np.bincount(key_indices, counts), np.bincount(
        key_indices, counts * is_retained
    )
    return _build_responses(
        requests, request_indices, *sums, n_distinct=[*map(np.count_nonzero, sums)]
    )


def _split_relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    """Split the responses to a relay's merged request into one response per original sender."""
    answers, count_cols = answers.sort_by("shard"), ("totals", "retained")
    column_chunks = (
        [*map(unpack, answers[name].drop_null().to_pylist())] for name in count_cols
    )
    sums = (np.concatenate(chunks) if chunks else None for chunks in column_chunks)
    n_distinct = [pc.sum(answers[f"distinct_{name}"]).as_py() for name in count_cols]
    return _build_responses(
        requests, _merge_requests(requests)[1], *sums, n_distinct=n_distinct
    )


def _build_responses(
    requests: pa.Table,
    request_indices: list[np.ndarray],
    totals: np.ndarray,
    retained: np.ndarray | None,
    n_distinct: list[int],
) -> pa.Table:
    is_first = np.arange(len(request_indices)) == 0
    is_deleted = requests["is_deleted"].to_numpy()
    packed_retained = [
        pack(retained[indices]) if deleted else None
        for indices, deleted in zip(request_indices, is_deleted)
    ]
    return pa.table(
        {
            **{name: requests[name] for name in ("shard", "block", "is_deleted")},
            "totals": [pack(totals[indices]) for indices in request_indices],
            "retained": pa.array(packed_retained, pa.binary()),
            "distinct_totals": is_first * n_distinct[0],
            "distinct_retained": is_first * n_distinct[1],
        }
    )
