"""Incremental refresh of each retailer's daily lake partitions and dated CSV exports as page retries arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.dates import utc_date
from trolleyline.operators.cleaning import RAW_FIELDS
from trolleyline.operators.intake import (
    COUNT_TEXT,
    CRAWL_KEY,
    FETCH_COLUMNS,
    Intake,
    read_fetches,
)
from trolleyline.operators.records import FIELDS, assemble_records, with_record_count
from trolleyline.sources.exports import build_dated_key, save_snapshots
from trolleyline.sources.lake import RUN_PARTITION_COLUMNS, write_table
from trolleyline.sources.specs import Specs
from trolleyline.streaming.batches import BatchLog, Landing, landed, run_batches
from trolleyline.workspace import run_concurrently, materialize


def get_refresh_ledger(spark: SparkSession, target: str) -> BatchLog:
    """Return the ledger, which has one row for each daily partition rebuilt by each job run."""
    return BatchLog(
        spark,
        f"{target}/ledger",
        "retailer string, scrape_date date, landed_date date, revision int, new_fetches bigint, used_pages bigint, "
        "records bigint, added bigint, removed bigint",
    )


def publish_days(intake: Intake, used_pages: DataFrame, target: str) -> None:
    """Overwrite the `products` partition and dated CSV for each run in the intake, even if it has no records."""
    runs = intake.runs().select(*RUN_PARTITION_COLUMNS)
    export_keys = {
        (retailer, day): build_dated_key(retailer, day, folder=retailer)
        for retailer, day in runs.collect()
    }
    records = assemble_records(used_pages, intake.specs).select(
        "page_id", "record_no", *CRAWL_KEY, *RAW_FIELDS
    )
    run_concurrently(
        runs.sparkSession,
        lambda: write_table(
            records, f"{target}/products", RUN_PARTITION_COLUMNS, covering=runs
        ),
        lambda: save_snapshots(
            records, [*RAW_FIELDS, "category"], f"{target}/exports", export_keys
        ),
    )


def refresh_days(
    spark: SparkSession,
    landing: Landing | str,
    target: str,
    specs: Specs,
    requested_categories: DataFrame,
) -> DataFrame:
    """Rebuild the daily partitions that received new pages, record the changes in `ledger`, and return the ledger.

    Each page is parsed once into the `fetches` log. A partition's current and previous revisions are both derived
    from that log, so replaying a batch is idempotent.
    """
    fetch_log = BatchLog(
        spark,
        f"{target}/fetches",
        f"{FETCH_COLUMNS}, {FIELDS.definition}",
        RUN_PARTITION_COLUMNS,
    )
    ledger = get_refresh_ledger(spark, target)

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        pages = pages.filter(F.col("retailer").isin(*specs.by_retailer))
        fetch_log.add(read_fetches(pages, specs, COUNT_TEXT, FIELDS), batch_id)
        intake = Intake(
            fetch_log.table.read_partitions_of(pages), specs, requested_categories
        )
        used_pages = materialize(intake.used_pages())
        publish_days(intake, used_pages, target)
        ledger.add(_summarize_revisions(intake, used_pages, batch_id), batch_id)

    run_batches(landed(spark, landing, "listing_pages"), target, process_batch)
    return ledger.read()


def _summarize_revisions(
    intake: Intake, used_pages: DataFrame, batch_id: int
) -> DataFrame:
    """Summarize a batch's changes per partition. A fetch always yields the same records, so the diff is by page."""
    previous_used_pages = Intake(
        intake.fetches.filter(f"batch_id < {batch_id}"), intake.specs, intake.requested
    ).used_pages()
    return (
        with_record_count(intake.fetches, intake.specs)
        .join(used_pages.selectExpr("page_id", "true AS is_used"), "page_id", "left")
        .join(
            previous_used_pages.selectExpr("page_id", "true AS was_used"),
            "page_id",
            "left",
        )
        .groupBy(*RUN_PARTITION_COLUMNS)
        .agg(
            utc_date(
                F.expr(f"max(fetched_at) FILTER (WHERE batch_id = {batch_id})")
            ).alias("landed_date"),
            *exprs(
                "int(count(DISTINCT batch_id)) AS revision",
                f"count_if(batch_id = {batch_id}) AS new_fetches",
                "count(is_used) AS used_pages",
                "sum(if(is_used, records, 0)) AS records",
                "sum(if(is_used AND was_used IS NULL, records, 0)) AS added",
                "sum(if(was_used AND is_used IS NULL, records, 0)) AS removed",
            ),
        )
    )
