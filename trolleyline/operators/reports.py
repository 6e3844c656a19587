"""Build dashboard tables. Top-k queries filter on `row_number`, a limit that Spark pushes down before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.operators.catalog import with_department
from trolleyline.operators.cleaning import with_pack_size
from trolleyline.operators.history import (
    PRODUCT_KEY,
    daily_prices,
    aggregate_period_prices,
    get_first_and_last_prices,
    product_days,
)
from trolleyline.operators.indexes import with_lagged_monthly_price

# A HyperLogLog sketch with 2^14 registers takes at most 16 kB and has a standard error below 1%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def rank_price_changes(
    sightings: DataFrame, catalog: DataFrame, top_k: int = 10
) -> DataFrame:
    """Rank each retailer's largest relative price increases and decreases between consecutive calendar months."""
    ranking_window = """PARTITION BY retailer, month_start, direction
                        ORDER BY if(direction = 'up', -price_ratio, price_ratio), product_id"""
    return (
        with_lagged_monthly_price(aggregate_period_prices(sightings, "month"), 1)
        .selectExpr("*", "price / previous_price AS price_ratio")
        .filter("price_ratio != 1")
        .selectExpr("*", "if(price_ratio > 1, 'up', 'down') AS direction")
        .selectExpr("*", f"row_number() OVER ({ranking_window}) AS place")
        .filter(f"place <= {top_k:d}")
        .join(catalog.select("product_id", "product_name"), "product_id", "left")
        .select(
            "retailer",
            "month_start",
            "direction",
            "place",
            "product_id",
            "product_name",
            "price",
            "previous_price",
            "price_ratio",
        )
    )


def rank_lowest_unit_prices(
    sightings: DataFrame, catalog: DataFrame, top_k: int = 10, max_age_days: int = 28
) -> DataFrame:
    """Rank the lowest current unit prices per department and base unit. Only recent sightings are shuffled."""
    cutoff_date = sightings.selectExpr(
        f"date_sub(max(scrape_date), {max_age_days:d})"
    ).scalar()
    pack_sizes = (
        with_pack_size(catalog)
        .filter("quantity IS NOT NULL")
        .fillna("unknown", ["department"])
    )
    ranking_window = "PARTITION BY department, base_unit ORDER BY last_price / quantity, product_id, retailer"
    return (
        get_first_and_last_prices(sightings.filter(F.col("scrape_date") >= cutoff_date))
        .join(
            pack_sizes.select("product_id", "department", "base_unit", "quantity"),
            "product_id",
        )
        .selectExpr(
            "department",
            "base_unit",
            f"row_number() OVER ({ranking_window}) AS place",
            *PRODUCT_KEY,
            "last_date AS price_date",
            "last_price AS price",
            "last_price / quantity AS unit_price",
        )
        .filter(f"place <= {top_k:d}")
    )


def price_cube(sightings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute product counts, availability and price statistics for every combination of retailer, department and month.

    When rolling up across months, a product is counted only in its first month. This makes exact distinct counts
    additive, so the cube runs over a small pre-aggregated table instead of the full history. A single repartition
    by product serves the monthly aggregation, the catalog join and the window.
    """
    product_months = (
        product_days(sightings)
        .repartition("product_id")
        .groupBy(*PRODUCT_KEY, F.expr("trunc(scrape_date, 'month') AS month_start"))
        .agg(
            *exprs(
                "count(*) AS days",
                "count(price) AS priced",
                "sum(price) AS total",
                "min(price) AS low",
                "max(price) AS high",
            )
        )
    )
    dimensions = ["retailer", "department", "month_start"]
    base_aggregates = (
        with_department(product_months, catalog)
        .selectExpr(
            "*",
            "month_start = min(month_start) OVER (PARTITION BY retailer, product_id) AS is_new",
        )
        .groupBy(*dimensions)
        .agg(
            *exprs(
                "count(*) AS listed",
                "count_if(is_new) AS new",
                "min(low) AS low",
                "max(high) AS high",
            ),
            *exprs(*(f"sum({name}) AS {name}" for name in ("days", "priced", "total"))),
        )
    )
    return base_aggregates.cube(*dimensions).agg(
        *exprs(
            "if(grouping(month_start) = 1, sum(new), sum(listed)) AS products",
            "sum(days) AS product_days",
            "sum(days - priced) AS unpriced_days",
            "min(low) AS min_price",
            "try_divide(sum(total), sum(priced)) AS mean_price",
            "max(high) AS max_price",
        )
    )


def compute_price_quantiles(sightings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Approximate the p10, p50 and p90 of daily prices by retailer, department and month, using mergeable summaries."""
    return (
        with_department(daily_prices(sightings), catalog)
        .groupBy(
            "retailer",
            "department",
            F.expr("trunc(scrape_date, 'month') AS month_start"),
        )
        .agg(
            *exprs(
                "count(*) AS prices",
                f"approx_percentile(price, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY}) AS points",
            )
        )
        .selectExpr(
            "* EXCEPT (points)",
            "points[0] AS p10",
            "points[1] AS p50",
            "points[2] AS p90",
        )
    )


def build_weekly_product_sketches(sightings: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of the listed products per retailer and week."""
    week_start = F.expr("trunc(scrape_date, 'week') AS week_start")
    return sightings.groupBy("retailer", week_start).agg(
        F.expr(f"hll_sketch_agg(product_id, {SKETCH_BITS}) AS sketch")
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, trailing 13-week and cumulative distinct product counts using only the weekly sketches."""

    def rolling_estimate_sql(preceding_days: str) -> str:
        window = f"PARTITION BY retailer ORDER BY unix_date(week_start) RANGE {preceding_days} PRECEDING"
        return f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window}))"

    return sketches.selectExpr(
        "retailer",
        "week_start",
        "hll_sketch_estimate(sketch) AS week_products",
        f"{rolling_estimate_sql('84')} AS quarter_products",
        f"{rolling_estimate_sql('UNBOUNDED')} AS total_products",
    )
