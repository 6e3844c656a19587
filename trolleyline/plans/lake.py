"""Jobs that incrementally update lake tables, handling late, duplicate and out-of-order runs and sightings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolleyline.functions.prices import HAS_VALID_PRICE
from trolleyline.operators.catalog import (
    find_nameless_records,
    refresh_catalog,
    upsert_catalog,
)
from trolleyline.operators.cleaning import RUN_KEY, clean_records
from trolleyline.operators.increments import update_daily_table, update_price_periods
from trolleyline.operators.joins import broadcast_if_small
from trolleyline.operators.runs import get_latest_runs, filter_to_latest_runs
from trolleyline.plans.cleaning import read_brands
from trolleyline.plans.outputs import resolve_output_folder
from trolleyline.sources.lake import RUN_PARTITION_COLUMNS, LakeTable, write_table
from trolleyline.sources.named_lakes import NamedLake
from trolleyline.sources.publishing import publishing
from trolleyline.sources.revisions import diff_replaced_rows
from trolleyline.sources.tables import SCHEMAS, read_table, repartition_for_parsing
from trolleyline.streaming.backfill import INCREMENTS, in_increments
from trolleyline.workspace import run_concurrently, materialize

LAST_WEEK_REPORT_SQL = """
SELECT retailer, scrape_date, category,
       count(*) AS records,
       count(price) AS priced,
       min(price) AS min_price,
       avg(price) AS mean_price,
       max(price) AS max_price,
       count(DISTINCT nullif(product_name, '')) AS names
FROM clean_lake
WHERE scrape_date BETWEEN date_sub(:last_day, 6) AND :last_day
GROUP BY retailer, scrape_date, category
"""


def load_runs(records: DataFrame, target: str) -> DataFrame:
    """Overwrite each run's partition of `products` unless it holds a later run, and return the table.

    If the table already exists, new files are read back and validated before any old files are replaced.
    """
    lake = LakeTable.like(records, f"{target}/products", RUN_PARTITION_COLUMNS)
    incoming_runs = materialize(get_latest_runs(records))
    start_marker = lake.mark()
    latest_runs = broadcast_if_small(
        get_latest_runs(
            lake.read_partitions_of(incoming_runs).select(*RUN_KEY).union(incoming_runs)
        )
    )
    return lake.publish(
        records.join(latest_runs, RUN_KEY, "semi"),
        checked=lake.exists(),
        since=start_marker,
    ).read()


def lake_partition_reload(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each day's first runs into the lake, then the reruns, which overwrite only their own partitions."""
    target = resolve_output_folder(spark, target)
    records = read_table(spark, data_dir, "raw_products")
    first_runs = broadcast_if_small(
        records.groupBy(*RUN_PARTITION_COLUMNS).agg(F.expr("min(run_at) AS run_at"))
    )
    load_runs(records.join(first_runs, RUN_KEY, "semi"), target)
    return load_runs(records.join(first_runs, RUN_KEY, "anti"), target).select(
        *records.columns
    )


def rerun_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reload the lake, and list the records that same-day reruns removed or added relative to the replaced files.

    A price change appears as one removed and one added record. Use `undo_publication` to roll back to the earlier run.
    """
    target = resolve_output_folder(spark, target)
    lake = LakeTable.like(
        lake_partition_reload(spark, data_dir, target),
        f"{target}/products",
        RUN_PARTITION_COLUMNS,
    )
    return diff_replaced_rows(
        lake, [*RUN_PARTITION_COLUMNS, "category", "product_name", "price", "weight"]
    )


def lake_sql_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the cleaned records, register them as the view `clean_lake`, and report on the last seven days in SQL."""
    records = read_table(spark, data_dir, "raw_products")
    cleaned_records = clean_records(
        filter_to_latest_runs(repartition_for_parsing(records)),
        read_brands(spark, data_dir),
    )
    write_table(
        cleaned_records,
        f"{resolve_output_folder(spark, target)}/clean_products",
        RUN_PARTITION_COLUMNS,
    ).register("clean_lake")
    return spark.sql(
        LAST_WEEK_REPORT_SQL,
        {"last_day": records.selectExpr("max(scrape_date)").first()[0]},
    )


def get_raw_lakes(
    spark: SparkSession, folder: str, prefix: str = ""
) -> tuple[NamedLake, NamedLake]:
    """Return a folder's `records` and `sightings` lakes, partitioned by retailer and by day and month respectively.

    Each table name is the lake name with `prefix` prepended. Both lakes store their statistics under `statistics`.
    """

    def declare_lake(
        name: str, schema: str, period_column: str, id_column: str, arrival_column: str
    ) -> NamedLake:
        metric_exprs = (
            "count_if(price IS NULL) AS null_prices",
            f"count(DISTINCT {id_column}) AS distinct_ids",
            f"max({arrival_column}) AS newest_at",
        )
        lake = LakeTable.declare(
            spark, f"{folder}/{name}", schema, ["retailer", period_column]
        )
        return NamedLake(lake, prefix + name, f"{folder}/statistics", metric_exprs)

    return (
        declare_lake(
            "records", SCHEMAS["raw_products"], "scrape_date", "record_id", "run_at"
        ),
        declare_lake(
            "sightings",
            f"{SCHEMAS['price_history']}, month date",
            "month",
            "sighting_id",
            "landed_at",
        ),
    )


def lake_statistics(*lakes: NamedLake) -> DataFrame:
    """Union the stored statistics of lakes from `get_raw_lakes`, keyed by lake, retailer and period_start."""

    def read_labelled_statistics(named_lake: NamedLake) -> DataFrame:
        statistics = named_lake.statistics().withColumnRenamed(
            named_lake.lake.partition_by[-1], "period_start"
        )
        return statistics.select(
            F.lit(named_lake.lake.path.rsplit("/", 1)[-1]).alias("lake"), "*"
        )

    return reduce(DataFrame.unionByName, map(read_labelled_statistics, lakes))


def query_lakes(
    spark: SparkSession, folder: str, sql: str = "TABLE lake_statistics"
) -> DataFrame:
    """Register a folder's lakes as the tables `records` and `sightings`, and run SQL on them or `lake_statistics`."""
    lakes = get_raw_lakes(spark, folder.rstrip("/"))
    run_concurrently(
        spark, *(named_lake.attach for named_lake in lakes if named_lake.lake.exists())
    )
    lake_statistics(*lakes).createOrReplaceTempView("lake_statistics")
    return spark.sql(sql)


def merge_sightings(batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch of sightings into the matching monthly partitions of `daily_prices`, and return the table.

    Sightings not yet in `counted` are appended to it and aggregated into their product-day rows in a single commit.
    Batches can therefore be split arbitrarily and arrive in any order, and an interrupted merge is safe to retry.
    """
    spark = batch.sparkSession
    partition_columns = ["retailer", "month"]
    counted_schema = (
        "sighting_id bigint, landed_at timestamp, retailer string, month date"
    )
    counted_table = LakeTable.declare(
        spark, f"{target}/counted", counted_schema, partition_columns
    )
    table = LakeTable.declare(
        spark,
        f"{target}/daily_prices",
        "retailer string, product_id bigint, scrape_date date, price double, high_price double, sightings bigint, "
        "late_sightings bigint, month date",
        partition_columns,
    )
    batch = batch.selectExpr("*", "trunc(scrape_date, 'month') AS month")
    # Duplicates match on every column, so deduplication only needs to scan the batch's month and landed_at ranges.
    bounds = batch.select(
        *(
            agg_func(column)
            for column in ("month", F.unix_micros("landed_at"))
            for agg_func in (F.min, F.max)
        )
    )
    first_month, last_month, *landed_at_bounds = map(F.lit, bounds.first())
    in_time_range = F.col("landed_at").between(
        *(F.timestamp_micros(micros.cast("bigint")) for micros in landed_at_bounds)
    )
    with publishing(spark, target) as publication:
        processed_sightings = counted_table.read().filter(
            F.col("month").between(first_month, last_month) & in_time_range
        )
        new_sightings = materialize(
            batch.distinct().join(processed_sightings, "sighting_id", "anti")
        )
        run_concurrently(
            spark,
            lambda: counted_table.append_in(publication, new_sightings),
            lambda: table.replace_in(
                publication,
                update_daily_table(
                    table.read_partitions_of(new_sightings), new_sightings
                ),
            ),
        )
    return table.read().drop("month")


def late_sightings_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    increments: int = INCREMENTS,
) -> DataFrame:
    """Build the table of one price per product and day by merging the history in batches, in arrival order."""
    target = resolve_output_folder(spark, target)
    for batch in in_increments(
        read_table(spark, data_dir, "price_history"), "landed_at", increments
    ):
        merged = merge_sightings(batch, target)
    return merged


def merge_price_periods(batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch of sightings into `price_periods`, closing, opening, splitting or combining periods as needed.

    Periods are partitioned by end quarter, with current periods in the last partition. A batch can only
    affect periods that end on or after its first date, so earlier partitions are neither read nor written.
    The merge is idempotent and batches may arrive in any order. Returns the updated table.
    """
    table = LakeTable.declare(
        batch.sparkSession,
        f"{target}/price_periods",
        "retailer string, product_id bigint, valid_from date, valid_to date, last_seen date, price double, "
        "priced_days bigint, is_current boolean, days array<date>, ends_in date",
        ["ends_in"],
    )
    prices = batch.filter(HAS_VALID_PRICE)
    if first_quarter := prices.selectExpr("trunc(min(scrape_date), 'quarter')").first()[
        0
    ]:
        start_marker = table.mark()
        affected_periods = table.read().filter(F.col("ends_in") >= first_quarter)
        periods = update_price_periods(affected_periods.drop("ends_in"), prices)
        partition_expr = (
            "trunc(coalesce(valid_to, DATE'9999-12-31'), 'quarter') AS ends_in"
        )
        table.publish(
            periods.selectExpr("*", partition_expr),
            covering=affected_periods,
            since=start_marker,
        )
    return table.read().drop("days", "ends_in")


def price_periods_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    increments: int = INCREMENTS,
) -> DataFrame:
    """Build the table of constant-price periods (SCD Type 2) by merging the history in batches, in arrival order."""
    target = resolve_output_folder(spark, target)
    for batch in in_increments(
        read_table(spark, data_dir, "price_history"), "landed_at", increments
    ):
        merged = merge_price_periods(batch, target)
    return merged


def catalog_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert into `catalog`: insert new products and update existing ones with their latest category.

    Every run merges in the full input catalog, and preserves the products and ids added by earlier runs.
    Records without a usable name are quarantined in `set_aside`.
    """
    target, records = resolve_output_folder(spark, target), read_table(
        spark, data_dir, "raw_products"
    )
    table = LakeTable.declare(
        spark,
        f"{target}/catalog",
        "product_id bigint, old_product_id bigint, retailer string, category string, product_name string, "
        "weight string, department string, outcome string",
    )
    start_marker = table.mark()
    existing_products = refresh_catalog(
        table.read(), read_table(spark, data_dir, "product_catalog")
    )
    run_concurrently(
        spark,
        lambda: table.publish(
            upsert_catalog(existing_products, records), since=start_marker
        ),
        lambda: write_table(find_nameless_records(records), f"{target}/set_aside"),
    )
    return table.read()
