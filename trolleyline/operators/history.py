"""Per-product price history.

Sightings are first reduced to one row per product and day, with partial aggregation before the shuffle.
This bounds each per-product window by the number of days, even for hot keys such as promoted products.
`partition_by_product` applies this step only to products with many same-day duplicates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.prices import HAS_VALID_PRICE
from trolleyline.operators.joins import skew_join_aggregate

PRODUCT_KEY = ["retailer", "product_id"]
PRODUCT_DAY_KEY = [*PRODUCT_KEY, "scrape_date"]
PRODUCT_DATE_WINDOW = "PARTITION BY retailer, product_id ORDER BY scrape_date"

# Above this average number of sightings per product-day, it pays to pre-aggregate by day before repartitioning.
MAX_SIGHTINGS_PER_DAY = 1.5
# Each task both aggregates and sorts its input, so it gets only a fraction of a normal shuffle partition.
TASKS_PER_SHUFFLE_PARTITION = 4
# Approximate minimum partition size, to avoid over-partitioning small inputs.
MIN_ROWS_PER_TASK = 50_000


def product_days(sightings: DataFrame) -> DataFrame:
    """Return one row per product and day seen, with the lowest finite, positive `price`, or null if there is none."""
    return sightings.groupBy(*PRODUCT_DAY_KEY).agg(
        F.expr(f"min(price) FILTER (WHERE {HAS_VALID_PRICE}) AS price")
    )


def daily_prices(sightings: DataFrame) -> DataFrame:
    """Return the lowest finite, positive `price` per product and day, omitting days without one."""
    return (
        sightings.filter(HAS_VALID_PRICE)
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(F.expr("min(price) AS price"))
    )


def aggregate_period_prices(sightings: DataFrame, period: str) -> DataFrame:
    """Return each product's lowest finite, positive `price` per `week` or `month`, keyed by `<period>_start`."""
    period_start = F.expr(f"trunc(scrape_date, '{period}') AS {period}_start")
    return (
        sightings.filter(HAS_VALID_PRICE)
        .groupBy(*PRODUCT_KEY, period_start)
        .agg(F.expr("min(price) AS price"))
    )


def partition_by_product(
    sightings: DataFrame, reduce_to_daily: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition sightings by product, so that per-product windows and aggregates need no further shuffle.

    Pre-aggregating products that are seen once a day would add a shuffle for no benefit. Rows are therefore counted
    per hash bucket, and only buckets with many duplicates, such as one containing a promoted product, first go through
    `reduce_to_daily`, which returns one row per product and day. Other buckets keep their duplicates. `sightings` is
    scanned once for the counts and once for each of the two branches.
    """
    max_partitions = TASKS_PER_SHUFFLE_PARTITION * int(
        sightings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.xxhash64(*PRODUCT_KEY), max_partitions)
    bucket_stats = (
        sightings.groupBy(bucket)
        .agg(F.count("*"), F.approx_count_distinct(F.xxhash64(*PRODUCT_DAY_KEY), 0.1))
        .collect()
    )
    hot_buckets = {
        bucket_id
        for bucket_id, n_rows, n_days in bucket_stats
        if n_rows > MAX_SIGHTINGS_PER_DAY * n_days
    }
    estimated_rows = sum(
        n_days if bucket_id in hot_buckets else n_rows
        for bucket_id, n_rows, n_days in bucket_stats
    )
    is_hot_bucket = bucket.isin(hot_buckets)
    return (
        sightings.filter(~is_hot_bucket)
        .unionByName(reduce_to_daily(sightings.filter(is_hot_bucket)))
        .repartition(
            min(estimated_rows // MIN_ROWS_PER_TASK + 1, max_partitions), *PRODUCT_KEY
        )
    )


def with_previous_price(daily: DataFrame) -> DataFrame:
    """Add `previous_date` and `previous_price` from the product's preceding row."""
    return daily.selectExpr(
        "*",
        f"lag(scrape_date) OVER ({PRODUCT_DATE_WINDOW}) AS previous_date",
        f"lag(price) OVER ({PRODUCT_DATE_WINDOW}) AS previous_price",
    )


def collect_price_series(daily: DataFrame) -> DataFrame:
    """Return one row per product with arrays of its sorted epoch `days` and their `prices`.

    Array size is bounded by the number of days, and these rows are much cheaper to join and shuffle than daily rows.
    """
    return (
        daily.repartition("product_id")
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(unix_date(scrape_date) AS day, price))) AS series"
            )
        )
        .selectExpr(*PRODUCT_KEY, "series.day AS days", "series.price AS prices")
    )


def summarize_history(daily: DataFrame) -> DataFrame:
    """Return each product's first, last, minimum and maximum daily price, with counts of increases and decreases."""
    return (
        with_previous_price(daily)
        .groupBy(*PRODUCT_KEY)
        .agg(
            *exprs(
                "min(scrape_date) AS first_date",
                "min_by(price, scrape_date) AS first_price",
                "max(scrape_date) AS last_date",
                "max_by(price, scrape_date) AS last_price",
                "min(price) AS min_price",
                "min(struct(price, scrape_date)).scrape_date AS min_date",
                "max(price) AS max_price",
                "count(*) AS priced_days",
                "count_if(price > previous_price) AS rises",
                "count_if(price < previous_price) AS falls",
            )
        )
    )


def get_first_and_last_prices(sightings: DataFrame) -> DataFrame:
    """Return each product's first and last daily price with their dates, using a single aggregation."""
    return (
        sightings.filter(HAS_VALID_PRICE)
        .groupBy(*PRODUCT_KEY)
        .agg(
            *exprs(
                "min(scrape_date) AS first_date",
                "min(struct(scrape_date, price)).price AS first_price",
                "max(scrape_date) AS last_date",
                "min(struct(-unix_date(scrape_date), price)).price AS last_price",
            )
        )
    )


def build_price_charts(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Add a step chart of the lowest daily prices to each of `periods` (product_id, active_from, nullable active_to).

    A chart opens at the last price before its period and has a step at each price change. Each product's series is
    joined as a single row, bounded in size by the number of days, so the join does not fan out for popular products.
    """
    is_step = "NOT (price <=> lag(price) OVER (PARTITION BY product_id ORDER BY scrape_date)) AS is_step"
    series = (
        daily.groupBy("product_id", "scrape_date")
        .agg(F.expr("min(price) AS price"))
        .selectExpr("*", is_step)
        .groupBy("product_id")
        .agg(
            F.struct(
                F.expr("collect_list(scrape_date) AS dates"),
                F.expr(
                    "sort_array(collect_list(struct(scrape_date, price)) FILTER (WHERE is_step)) AS steps"
                ),
            ).alias("_series")
        )
    )
    in_period = "{day} >= active_from AND {day} <= nvl(active_to, {day})"
    return (
        skew_join_aggregate(periods, series.hint("merge"), "product_id", "left")
        .selectExpr(
            "*",
            "try_element_at(filter(_series.steps, step -> step.scrape_date < active_from), -1).price AS opening_price",
            f"filter(nvl(_series.steps, array()), step -> {in_period.format(day='step.scrape_date')}) AS _steps",
        )
        .selectExpr(
            *periods.columns,
            "opening_price",
            f"bigint(size(filter(nvl(_series.dates, array()), day -> {in_period.format(day='day')}))) AS priced_days",
            "_steps.scrape_date AS step_dates",
            "_steps.price AS step_prices",
            "nvl(try_element_at(_steps, -1).price, opening_price) AS closing_price",
        )
    )


def find_gaps(sightings: DataFrame, longer_than_days: int = 14) -> DataFrame:
    """Find long gaps between a product's sightings and count the days in each on which its retailer was scraped."""
    product_dates = partition_by_product(
        sightings.select(*PRODUCT_DAY_KEY), DataFrame.distinct
    )
    retailer_dates = (
        sightings.select("retailer", "scrape_date")
        .distinct()
        .selectExpr(
            "*",
            "bigint(row_number() OVER (PARTITION BY retailer ORDER BY scrape_date))",
        )
    )
    return (
        product_dates.selectExpr(
            *PRODUCT_KEY,
            "scrape_date AS last_seen",
            f"lead(scrape_date) OVER ({PRODUCT_DATE_WINDOW}) AS next_seen",
        )
        .selectExpr("*", "datediff(next_seen, last_seen) AS gap_days")
        .filter(F.col("gap_days") > max(longer_than_days, 0))
        .join(
            retailer_dates.toDF("retailer", "last_seen", "last_day_no"),
            ["retailer", "last_seen"],
        )
        .join(
            retailer_dates.toDF("retailer", "next_seen", "next_day_no"),
            ["retailer", "next_seen"],
        )
        .selectExpr(
            *PRODUCT_KEY,
            "last_seen",
            "next_seen",
            "gap_days",
            "next_day_no - last_day_no - 1 AS retailer_days",
        )
    )


def find_unpriced_periods(sightings: DataFrame) -> DataFrame:
    """Find runs of sighting days on which all of a product's prices were null, with the prices before and after."""
    daily = sightings.groupBy(*PRODUCT_DAY_KEY).agg(
        *exprs(
            f"min(price) FILTER (WHERE {HAS_VALID_PRICE}) AS price",
            "count(price) = 0 AS unpriced",
        )
    )
    return (
        daily.selectExpr(
            "*",
            f"count_if(NOT unpriced) OVER ({PRODUCT_DATE_WINDOW} ROWS UNBOUNDED PRECEDING) AS spell",
            f"lag(price) OVER ({PRODUCT_DATE_WINDOW}) AS price_before",
            f"lead(price) OVER ({PRODUCT_DATE_WINDOW}) AS price_after",
            f"lead(scrape_date) OVER ({PRODUCT_DATE_WINDOW}) AS back_date",
        )
        .filter("unpriced")
        .groupBy(*PRODUCT_KEY, "spell")
        .agg(
            *exprs(
                "min(scrape_date) AS first_date",
                "max(scrape_date) AS last_date",
                "count(*) AS unpriced_days",
                "max_by(back_date, scrape_date) AS back_date",
                "min_by(price_before, scrape_date) AS price_before",
                "max_by(price_after, scrape_date) AS price_after",
            )
        )
        .drop("spell")
    )


def detect_promotions(
    sightings: DataFrame,
    drop_ratio: float = 0.9,
    recovery_ratio: float = 0.95,
    within_days: int = 42,
) -> DataFrame:
    """Detect drops to at most `drop_ratio` of the regular price that recover to `recovery_ratio` of it in `within_days`.

    Drops, lows and recoveries all occur on days when the price changes, so only those days are considered.
    """
    lookahead_window = f"""PARTITION BY retailer, product_id ORDER BY unix_date(scrape_date)
                 RANGE BETWEEN CURRENT ROW AND {within_days:d} FOLLOWING"""
    price_changes = (
        daily_prices(sightings)
        .selectExpr(
            "*",
            f"lag(price) OVER ({PRODUCT_DATE_WINDOW}) AS regular_price",
            f"row_number() OVER ({PRODUCT_DATE_WINDOW}) AS day_no",
        )
        .filter("price != regular_price")
        .selectExpr(
            "*",
            f"collect_list(struct(day_no, scrape_date, price)) OVER ({lookahead_window}) AS coming",
        )
    )
    return (
        price_changes.filter(f"round(price / regular_price, 6) <= {drop_ratio:f}")
        .selectExpr(
            "*",
            f"array_min(filter(coming, day -> round(day.price / regular_price, 6) >= {recovery_ratio:f})) AS back",
        )
        .filter("back IS NOT NULL")
        .selectExpr(
            "*",
            "array_min(filter(coming, day -> day.day_no < back.day_no).price) AS low_price",
        )
        .selectExpr(
            *PRODUCT_KEY,
            "scrape_date AS start_date",
            "back.scrape_date AS end_date",
            "regular_price",
            "low_price",
            "bigint(back.day_no - day_no) AS priced_days",
            "1 - low_price / regular_price AS depth",
        )
    )


def build_weekly_panel(sightings: DataFrame, max_age_weeks: int = 4) -> DataFrame:
    """Resample each product's prices to weekly, forward-filling short gaps and adding a rolling 13-week min and mean."""
    rolling_window = (
        "PARTITION BY retailer, product_id ORDER BY week_start ROWS 12 PRECEDING"
    )
    return (
        daily_prices(sightings)
        .selectExpr("*", "trunc(scrape_date, 'week') AS week")
        .selectExpr(
            "*",
            f"coalesce(int(datediff(lead(week) OVER ({PRODUCT_DATE_WINDOW}), week) / 7), 1) AS weeks_to_next",
        )
        .filter("weeks_to_next > 0")
        .selectExpr("*", "explode(sequence(0, weeks_to_next - 1)) AS age_weeks")
        .selectExpr(
            *PRODUCT_KEY,
            "date_add(week, 7 * age_weeks) AS week_start",
            f"if(age_weeks <= {max_age_weeks:d}, price, NULL) AS price",
            "age_weeks",
        )
        .selectExpr(
            "*",
            f"min(price) OVER ({rolling_window}) AS low_13_weeks",
            f"avg(price) OVER ({rolling_window}) AS mean_13_weeks",
        )
    )
