"""The scheduled end-to-end daily pipeline, from fetched pages to price alerts."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolleyline.operators.alerts import ALERT_THRESHOLD, detect_incremental_alerts
from trolleyline.operators.catalog import match_records
from trolleyline.operators.history import PRODUCT_DAY_KEY
from trolleyline.operators.intake import Intake
from trolleyline.operators.records import FIELDS
from trolleyline.plans.extraction import extract_records
from trolleyline.plans.outputs import resolve_output_folder
from trolleyline.sources.lake import RUN_PARTITION_COLUMNS, LakeTable, write_table
from trolleyline.sources.specs import read_specs
from trolleyline.sources.tables import (
    filter_by_retailer_days,
    filter_by_runs,
    read_table,
    repartition_for_parsing,
)
from trolleyline.workspace import run_concurrently, materialize

PRICE_COLUMNS = "retailer string, product_id bigint, scrape_date date, price double"
ALERT_COLUMNS = f"{PRICE_COLUMNS}, previous_date date, previous_price double"
FINISHED_COLUMNS = (
    "retailer string, scrape_date date, fetches bigint, fetch_digest bigint"
)


def daily_run_to_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    until: dt.date | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Process every retailer and date with unprocessed pages, up to and including `until`, and return the alert outbox.

    Priced records that match the catalog are aggregated into `daily_prices`, which extends the price history;
    the rest are written to `set_aside`. A date with late-arriving pages is reprocessed, and the retailer's later
    alerts are recomputed from the stored prices. Outputs are overwritten by partition and each run's fetches are
    committed to `finished_runs` last, so the job is idempotent and can be restarted after a failure at any point.
    """
    target, pages = resolve_output_folder(spark, target), read_table(
        spark, data_dir, "listing_pages"
    )
    prices_table = LakeTable.declare(
        spark, f"{target}/daily_prices", PRICE_COLUMNS, RUN_PARTITION_COLUMNS
    )
    outbox_table = LakeTable.declare(
        spark, f"{target}/outbox", ALERT_COLUMNS, RUN_PARTITION_COLUMNS
    )
    finished_runs_table = LakeTable.declare(
        spark, f"{target}/finished_runs", FINISHED_COLUMNS
    )

    fetched_runs = pages.filter(F.col("scrape_date") <= (until or dt.date.max)).groupBy(
        *RUN_PARTITION_COLUMNS
    )
    fetched_runs = fetched_runs.agg(
        F.expr("count(*) AS fetches"),
        F.expr("bit_xor(xxhash64(page_id)) AS fetch_digest"),
    )
    pending_runs = materialize(fetched_runs.subtract(finished_runs_table.read()))
    retailer_days = [
        tuple(row) for row in pending_runs.select(*RUN_PARTITION_COLUMNS).collect()
    ]
    if not retailer_days:
        return outbox_table.read()

    requested_categories, catalog = (
        read_table(spark, data_dir, name)
        for name in ("requested_categories", "product_catalog")
    )
    intake = Intake.of(
        repartition_for_parsing(filter_by_retailer_days(pages, retailer_days)),
        read_specs(spark, data_dir),
        requested_categories,
        FIELDS,
    )
    records = materialize(match_records(extract_records(intake), catalog))
    prices = (
        records.filter("reason IS NULL")
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(F.expr("min(pounds) AS price"))
    )
    run_concurrently(
        spark,
        lambda: write_table(
            records.filter("reason IS NOT NULL"),
            f"{target}/set_aside",
            RUN_PARTITION_COLUMNS,
            covering=pending_runs,
        ),
        lambda: prices_table.replace(prices, covering=pending_runs),
    )

    retailers = sorted({retailer for retailer, _ in retailer_days})
    start_date = min(day for _, day in retailer_days)
    scraped_prices = filter_by_runs(prices_table.read(), retailers)
    full_history = (
        filter_by_runs(read_table(spark, data_dir, "price_history"), retailers)
        .select(*scraped_prices.columns)
        .union(scraped_prices)
    )
    affected_prices = scraped_prices.filter(F.col("scrape_date") >= start_date)
    affected_partitions = affected_prices.select(*RUN_PARTITION_COLUMNS).union(
        pending_runs.select(*RUN_PARTITION_COLUMNS)
    )
    outbox_table.replace(
        materialize(
            detect_incremental_alerts(
                affected_prices, full_history, start_date, threshold
            )
        ),
        covering=affected_partitions,
    )
    finished_runs_table.append(pending_runs)
    return outbox_table.read()
