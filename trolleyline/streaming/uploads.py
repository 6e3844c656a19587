"""Incremental ingestion of uploaded CSV objects in bounded batches, with a ledger of each object's changes to the lake.

A landing folder may contain standalone objects of any size, and Parquet bundles that store many objects as rows of the
`export_files` table. Spark's file source limits batches by file count and identifies files by name. Here the limit is
on objects, and re-uploads under the same name are common, so the ledger replaces the streaming checkpoint.
Each batch updates the lake and the ledger atomically in a single publication.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolleyline.operators.joins import MAX_BROADCAST_ROWS
from trolleyline.operators.ordering import with_position
from trolleyline.operators.uploads import (
    bad_records,
    count_records,
    good_records,
    build_ledger_entries,
    parse_uploads,
)
from trolleyline.sources.csv_files import (
    PART_BYTES,
    add_upload_metadata,
    list_files,
    read_csv_files,
)
from trolleyline.sources.files import FILE_VERSION, FILE_VERSION_SCHEMA, literal_path
from trolleyline.sources.lake import (
    RUN_PARTITION_COLUMNS,
    LakeTable,
    build_partition_filter,
)
from trolleyline.sources.publishing import recover_pending_publication, publishing
from trolleyline.sources.tables import SCHEMAS, repartition_for_parsing
from trolleyline.workspace import run_concurrently, materialize

MAX_OBJECTS_PER_BATCH = 10_000

LEDGER_SCHEMA = (
    "file_id bigint, batch_no int, retailer string, scrape_date date, status string, added bigint, replaces_id bigint, "
    "withdrawn bigint, day_records bigint, object_key string, uploaded_at timestamp, month date"
)
PRODUCT_SCHEMA = (
    "file_id bigint, retailer string, scrape_date date, product_name string, price string, weight string, "
    "category string"
)

_UPLOAD_COLUMNS = ["file_id", "object_key", "uploaded_at"]
_IS_BUNDLE = "endswith(file_path, '.parquet') AND file_size > 0"


def load_new_uploads(
    spark: SparkSession,
    landing: str,
    target: str,
    batch_objects: int = MAX_OBJECTS_PER_BATCH,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Load new objects from `landing` into the `products` table, oldest first, and return the `ledger`.

    An object supersedes the previous one with the same key, even if the new one is unusable. Bad records go to
    `bad_records`. Processed files are tracked in `taken_files`, so a run with no new files opens none of them.
    """
    if not 0 < batch_objects <= MAX_BROADCAST_ROWS:
        raise ValueError(
            f"A batch takes from 1 to {MAX_BROADCAST_ROWS} objects, as their ids are broadcast"
        )
    target = target.rstrip("/")
    recover_pending_publication(spark, target)
    tables = _Tables.at(spark, target)
    processed_files = LakeTable.declare(
        spark, f"{target}/taken_files", FILE_VERSION_SCHEMA
    )
    new_files = materialize(
        list_files(spark, landing).join(processed_files.read(), FILE_VERSION, "anti")
    )
    if new_files.isEmpty():
        return tables.ledger.read().drop("month")

    objects = add_upload_metadata(new_files.filter(f"NOT ({_IS_BUNDLE})")).select(
        *_UPLOAD_COLUMNS, "file_path", "file_size"
    )
    if bundle_paths := [
        path for (path,) in new_files.filter(_IS_BUNDLE).select("file_path").collect()
    ]:
        objects = objects.union(
            _read_bundles(spark, bundle_paths).select(objects.columns)
        )
    pending = objects.dropDuplicates(["file_id"]).join(
        tables.ledger.read(), "file_id", "anti"
    )
    queue = with_position(pending, ["uploaded_at", "file_id"])
    last_batch_no = tables.ledger.read().selectExpr("nvl(max(batch_no), 0)").first()[0]
    for batch_no, offset in enumerate(
        range(0, queue.count(), batch_objects), last_batch_no + 1
    ):
        batch = queue.filter(
            F.col("position").between(offset, offset + batch_objects - 1)
        )
        tables.load(materialize(batch), batch_no, part_bytes)
    processed_files.append(new_files.hint("rebalance"))
    return tables.ledger.read().drop("month")


@dataclass(frozen=True)
class _Tables:
    target: str
    products: LakeTable
    ledger: LakeTable
    bad_records: LakeTable

    @classmethod
    def at(cls, spark: SparkSession, target: str) -> "_Tables":
        bad_records_schema = (
            "file_id bigint, record_no bigint, reason string, text string"
        )
        return cls(
            target,
            LakeTable.declare(
                spark,
                f"{target}/products",
                PRODUCT_SCHEMA,
                RUN_PARTITION_COLUMNS,
                cluster_by=["category"],
            ),
            LakeTable.declare(spark, f"{target}/ledger", LEDGER_SCHEMA, ["month"]),
            LakeTable.declare(spark, f"{target}/bad_records", bad_records_schema),
        )

    def load(self, batch: DataFrame, batch_no: int, part_bytes: int) -> None:
        """Load one batch, rewriting only the partitions with deleted records and appending to the rest."""
        spark = batch.sparkSession
        month = F.expr("nvl(trunc(scrape_date, 'month'), DATE'1970-01-01')")
        parsed_files = materialize(
            parse_uploads(_texts(batch, part_bytes)).withColumn("month", month)
        )
        entries = build_ledger_entries(
            batch.select(_UPLOAD_COLUMNS),
            count_records(parsed_files),
            self.ledger.read_partitions_of(parsed_files),
        )
        entries = materialize(
            entries.withColumns({"batch_no": F.lit(batch_no), "month": month})
        )
        loaded_files = parsed_files.join(
            F.broadcast(
                entries.filter("status = 'loaded'").select("file_id", "stands")
            ),
            "file_id",
        )
        new_records = good_records(loaded_files.filter("stands"))
        superseded_files = entries.filter("withdraws_stored").selectExpr(
            "replaces_id AS file_id", *RUN_PARTITION_COLUMNS
        )
        needs_rewrite = build_partition_filter(superseded_files, RUN_PARTITION_COLUMNS)
        retained_records = (
            self.products.read()
            .filter(needs_rewrite)
            .join(F.broadcast(superseded_files), "file_id", "anti")
        )

        def rewrite_partitions() -> None:
            if not superseded_files.isEmpty():
                self.products.replace_in(
                    publication,
                    retained_records.unionByName(new_records.filter(needs_rewrite)),
                    superseded_files,
                )

        with publishing(spark, self.target) as publication:
            run_concurrently(
                spark,
                rewrite_partitions,
                lambda: self.products.append_in(
                    publication, new_records.filter(~needs_rewrite)
                ),
                lambda: self.ledger.append_in(publication, entries),
                lambda: self.bad_records.append_in(
                    publication, bad_records(loaded_files).hint("rebalance")
                ),
            )


def _read_bundles(spark: SparkSession, file_paths: Sequence[str]) -> DataFrame:
    df = spark.read.schema(SCHEMAS["export_files"]).parquet(
        *(literal_path(unquote(path)) for path in file_paths)
    )
    return df.select("*", "_metadata.file_path", "_metadata.file_size")


def _texts(batch: DataFrame, part_bytes: int) -> DataFrame:
    """Return the batch's objects with their CSV text. Collects their paths to the driver to read only those files."""
    spark = batch.sparkSession
    uploads = F.broadcast(batch.select(*_UPLOAD_COLUMNS, "file_path"))
    by_file = batch.filter("file_size > 0").groupBy("file_path", F.expr(_IS_BUNDLE))
    source_files = by_file.agg(
        *(agg_func(F.unix_micros("uploaded_at")) for agg_func in (F.min, F.max))
    ).collect()
    text_dfs = [
        batch.filter("file_size = 0").selectExpr(
            *_UPLOAD_COLUMNS, "'' AS csv_text", "0L AS records_before"
        )
    ]
    if bundles := [
        (path, start, end) for path, is_bundle, start, end in source_files if is_bundle
    ]:
        paths, start_times, end_times = zip(*bundles)
        in_time_range = f"uploaded_at BETWEEN timestamp_micros({min(start_times)}L) AND timestamp_micros({max(end_times)}L)"
        bundle_rows = _read_bundles(spark, paths).filter(in_time_range)
        text_dfs.append(
            repartition_for_parsing(bundle_rows)
            .join(uploads, [*_UPLOAD_COLUMNS, "file_path"])
            .selectExpr("*", "0L AS records_before")
        )
    if csv_paths := [
        unquote(path) for path, is_bundle, _, _ in source_files if not is_bundle
    ]:
        text_dfs.append(
            read_csv_files(spark, csv_paths, part_bytes).join(uploads, "file_path")
        )
    return reduce(DataFrame.union, (df.select(text_dfs[0].columns) for df in text_dfs))
