"""Incrementally maintained price history tables: daily aggregates and SCD Type 2 price periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.dates import utc_date
from trolleyline.functions.prices import HAS_VALID_PRICE
from trolleyline.operators.history import (
    PRODUCT_DATE_WINDOW,
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
    daily_prices,
    with_previous_price,
)
from trolleyline.operators.joins import split_by_keys


def update_daily_table(daily: DataFrame, sightings: DataFrame) -> DataFrame:
    """Merge new, deduplicated sightings into the daily table. Both inputs must have a `month` column.

    Existing rows are re-aggregated only for the retailers and dates that have new sightings.
    """
    valid_price = f"if({HAS_VALID_PRICE}, price, NULL)"
    is_late = (
        (utc_date("landed_at") > F.col("scrape_date"))
        .cast("bigint")
        .alias("late_sightings")
    )
    measures = exprs(
        f"{valid_price} AS price", f"{valid_price} AS high_price", "1L AS sightings"
    )
    affected, unaffected = split_by_keys(daily, sightings, "retailer, scrape_date")
    merged = (
        sightings.select(*PRODUCT_DAY_KEY, "month", *measures, is_late)
        .unionByName(affected)
        .groupBy(*PRODUCT_DAY_KEY, "month")
        .agg(
            *exprs("min(price) AS price", "max(high_price) AS high_price"),
            *exprs(
                "sum(sightings) AS sightings", "sum(late_sightings) AS late_sightings"
            ),
        )
    )
    return unaffected.unionByName(merged)


def price_periods(sightings: DataFrame) -> DataFrame:
    """Return one row per run of equal daily prices. `days` is retained so that late-arriving data can split a run."""
    next_valid_from = (
        "lead(valid_from) OVER (PARTITION BY retailer, product_id ORDER BY valid_from)"
    )
    return (
        with_previous_price(daily_prices(sightings))
        .selectExpr(
            "*",
            f"count_if(price != previous_price) OVER ({PRODUCT_DATE_WINDOW} ROWS UNBOUNDED PRECEDING) AS period",
        )
        .groupBy(*PRODUCT_KEY, "period", "price")
        .agg(F.expr("sort_array(collect_list(scrape_date)) AS days"))
        .selectExpr("*", "days[0] AS valid_from")
        .selectExpr(
            *PRODUCT_KEY,
            "valid_from",
            f"{next_valid_from} AS valid_to",
            "array_max(days) AS last_seen",
            "price",
            "bigint(size(days)) AS priced_days",
            f"{next_valid_from} IS NULL AS is_current",
            "days",
        )
    )


def update_price_periods(periods: DataFrame, sightings: DataFrame) -> DataFrame:
    """Merge new sightings into the price periods. Periods that ended before a product's first new date are unchanged."""
    new_prices = sightings.filter(HAS_VALID_PRICE).select(*PRODUCT_DAY_KEY, "price")
    first_dates = new_prices.groupBy(*PRODUCT_KEY).agg(
        F.expr("min(scrape_date) AS first_date")
    )
    flagged_periods = periods.join(first_dates, PRODUCT_KEY, "left").selectExpr(
        *periods.columns,
        "(coalesce(valid_to, first_date) >= first_date) IS TRUE AS reopened",
    )
    reopened_days = flagged_periods.filter("reopened").selectExpr(
        *PRODUCT_KEY, "explode(days) AS scrape_date", "price"
    )
    return price_periods(reopened_days.union(new_prices)).unionByName(
        flagged_periods.filter("NOT reopened").drop("reopened")
    )
