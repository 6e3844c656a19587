"""Streaming job that cleans and validates raw records as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from trolleyline.operators.brands import BrandDictionary
from trolleyline.operators.cleaning import clean_and_validate_records
from trolleyline.sources.lake import RUN_PARTITION_COLUMNS
from trolleyline.streaming.batches import BatchLog, Landing, landed, run_batches
from trolleyline.workspace import run_concurrently, materialize

CLEAN_SCHEMA = (
    "record_id bigint, retailer string, scrape_date date, category string, product_name string, price double, "
    "weight double, unit string, price_per_unit double"
)
QUARANTINE_SCHEMA = f"{CLEAN_SCHEMA}, reason string, raw_product_name string, raw_price string, raw_weight string"


def clean_landed_records(
    spark: SparkSession, landing: Landing | str, target: str, brands: BrandDictionary
) -> tuple[DataFrame, DataFrame]:
    """Append valid records to `clean` and invalid ones, with raw values and a reason, to `quarantine`; return both."""
    clean_log = BatchLog(
        spark,
        f"{target}/clean",
        CLEAN_SCHEMA,
        RUN_PARTITION_COLUMNS,
        cluster_by=["category"],
    )
    quarantine_log = BatchLog(spark, f"{target}/quarantine", QUARANTINE_SCHEMA)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        validated = materialize(clean_and_validate_records(records, brands))
        run_concurrently(
            spark,
            lambda: clean_log.add(validated.filter("reason IS NULL"), batch_id),
            lambda: quarantine_log.add(
                validated.filter("reason IS NOT NULL"), batch_id
            ),
        )

    run_batches(landed(spark, landing, "raw_products"), target, process_batch)
    return clean_log.read(), quarantine_log.read()
