"""Jobs that export records to dated files and ingest uploaded exports."""

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.prices import plain_price, price_per_unit
from trolleyline.functions.sizes import plain_quantity
from trolleyline.operators.cleaning import RAW_FIELDS
from trolleyline.operators.offers import MAX_LOST_SHARE
from trolleyline.operators.runs import filter_to_latest_runs
from trolleyline.operators.uploads import (
    audit_uploads,
    bad_records,
    good_records,
    parse_uploads,
    with_key_status,
)
from trolleyline.plans.outputs import resolve_output_folder
from trolleyline.sources.csv_files import (
    PART_BYTES,
    add_upload_metadata,
    read_csv_files,
)
from trolleyline.sources.exports import (
    build_dated_key,
    known_format,
    read_export,
    save_snapshots,
    write_export,
)
from trolleyline.sources.files import list_file_versions, get_parent_folder
from trolleyline.sources.lake import RUN_PARTITION_COLUMNS, write_table
from trolleyline.sources.run_exports import publish_runs
from trolleyline.sources.tables import (
    filter_by_runs,
    read_table,
    create_small_df,
    repartition_for_parsing,
)
from trolleyline.workspace import run_concurrently, materialize


def dated_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    folder: str = "/{retailer}/raw/",
    formats: Sequence[str] = ("csv", "PARQUET"),
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Export the latest run per retailer and date to a dated object key in each format, and return read-back counts.

    If `retailers` or `dates` is given, only matching runs are read and all other keys are left unchanged.
    """
    formats = list(dict.fromkeys(map(known_format, formats)))
    target = resolve_output_folder(spark, target)
    records = filter_by_runs(
        read_table(spark, data_dir, "raw_products"), retailers, dates
    )
    days = [
        tuple(row)
        for row in records.select(*RUN_PARTITION_COLUMNS).distinct().collect()
    ]
    snapshots = filter_to_latest_runs(records)
    export_tasks = (
        partial(_export_days, snapshots, days, target, folder, file_format)
        for file_format in formats
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *export_tasks))


def _export_days(
    snapshots: DataFrame, days: list[tuple], target: str, folder: str, file_format: str
) -> DataFrame:
    spark = snapshots.sparkSession
    columns = [*RAW_FIELDS, "category"]
    object_keys = {
        (retailer, day): build_dated_key(
            retailer, day, folder.format(retailer=retailer), file_format
        )
        for retailer, day in days
    }
    locations = save_snapshots(snapshots, columns, target, object_keys, file_format)
    manifest = create_small_df(
        spark,
        [
            (key, *retailer_day, file_format)
            for retailer_day, key in object_keys.items()
        ],
        "object_key string, retailer string, scrape_date date, file_format string",
    )
    counts = (
        read_export(spark, locations, snapshots.select(*columns).schema, file_format)
        .groupBy("_metadata.file_path", "category")
        .count()
        .groupBy(get_parent_folder("file_path").alias("location"))
        .agg(
            *exprs(
                "sum(count) AS records",
                "count(DISTINCT nullif(category, '')) AS categories",
            )
        )
    )
    basename_matches = F.substring_index("location", "/", -1) == F.substring_index(
        "object_key", "/", -1
    )
    return manifest.join(
        counts, basename_matches & F.expr("endswith(location, '/' || object_key)")
    ).drop("location")


def guarded_run_publish(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_lost_share: float = MAX_LOST_SHARE,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Publish each new run as its date's CSV in `exports` unless it lost too many categories, and return the journal.

    Held runs are written to `held_runs`. An export is overwritten only after its replacement is read back and verified.
    """
    records = filter_by_runs(
        read_table(spark, data_dir, "raw_products"), retailers, dates
    )
    return publish_runs(records, resolve_output_folder(spark, target), max_lost_share)


def csv_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all raw records with their unit price to products.csv, then read the export back and return it."""
    records = repartition_for_parsing(
        read_table(spark, data_dir, "raw_products").drop("run_at")
    )
    records = records.withColumn(
        "price_per_unit", price_per_unit(plain_price("price"), plain_quantity("weight"))
    )
    return read_export(
        spark,
        [write_export(records, f"{resolve_output_folder(spark, target)}/products.csv")],
        records.schema,
    )


def _uploads(
    spark: SparkSession, data_dir: str, folder: str | None, part_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed uploads and their file listing."""
    if folder:
        file_parts = add_upload_metadata(read_csv_files(spark, [folder], part_bytes))
        return parse_uploads(file_parts), add_upload_metadata(
            list_file_versions(spark, folder)
        )
    uploads = read_table(spark, data_dir, "export_files")
    return parse_uploads(repartition_for_parsing(uploads)), uploads


def csv_exports_audit(
    spark: SparkSession,
    data_dir: str,
    uploads_dir: str | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Validate each uploaded CSV's dated filename, header and records, and flag superseded uploads.

    Uploads are read from `uploads_dir` if given, otherwise from the `export_files` table.
    """
    return audit_uploads(*_uploads(spark, data_dir, uploads_dir, part_bytes))


def csv_exports_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    uploads_dir: str | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Ingest uploaded CSVs into the `products` lake table, quarantining invalid data in `bad_files` and `bad_records`.

    Uploads are read from `uploads_dir` if given, otherwise from the `export_files` table.
    """
    target = resolve_output_folder(spark, target)
    files = materialize(
        with_key_status(*_uploads(spark, data_dir, uploads_dir, part_bytes))
    )
    rejected_files = files.filter("status NOT IN ('loaded', 'replaced')")
    rejection_reasons = rejected_files.selectExpr(
        "file_id", "object_key", "status AS reason"
    ).distinct()
    products_table, *_ = run_concurrently(
        spark,
        lambda: write_table(
            good_records(files),
            f"{target}/products",
            RUN_PARTITION_COLUMNS,
            covering=files,
        ),
        lambda: write_table(rejection_reasons, f"{target}/bad_files"),
        lambda: write_table(bad_records(files), f"{target}/bad_records"),
    )
    return products_table.read()
