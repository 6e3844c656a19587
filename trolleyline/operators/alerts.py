"""Price alert detection and subscriber notifications."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.operators.history import (
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
    daily_prices,
    get_first_and_last_prices,
    with_previous_price,
)
from trolleyline.operators.joins import salted_join, prefilter_by_keys
from trolleyline.workspace import materialize

ALERT_THRESHOLD = 0.1

_RELATIVE_CHANGE_SQL = (
    "if(price = previous_price, 0, round(abs(price / previous_price - 1), 6))"
)


def price_changed_by(threshold: Column | float) -> Column:
    """Return whether the relative change from `previous_price` to `price` is at least `threshold`, up or down.

    The change is rounded to six decimals so that 1.00 to 0.90 counts as 10% despite floating-point error.
    """
    return F.expr(_RELATIVE_CHANGE_SQL) >= threshold


def detect_price_alerts(
    daily_df: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return daily prices that changed by at least `threshold` from the last known price, regardless of its age."""
    return (
        with_previous_price(daily_df)
        .filter(price_changed_by(threshold))
        .selectExpr(
            "*",
            "price / previous_price - 1 AS relative_change",
            "if(price > previous_price, 'up', 'down') AS direction",
        )
    )


def detect_incremental_alerts(
    new_df: DataFrame, history_df: DataFrame, since: dt.date, threshold: float
) -> DataFrame:
    """Return alerts for the product-days in `new_df`, given the existing observations in `history_df`.

    `new_df` must have no rows before `since`. For the period before `since`, only each product's last price is
    shuffled, regardless of the length of its history.
    """
    baseline_prices = get_first_and_last_prices(
        history_df.filter(F.col("scrape_date") < since)
    ).select(*PRODUCT_KEY, "last_date", "last_price")
    recent_prices = history_df.filter(F.col("scrape_date") >= since).select(
        *PRODUCT_DAY_KEY, "price"
    )
    daily_df = daily_prices(recent_prices.unionByName(new_df).union(baseline_prices))
    return (
        with_previous_price(daily_df)
        .filter(price_changed_by(threshold))
        .join(new_df, PRODUCT_DAY_KEY, "semi")
    )


def build_notifications(observations: DataFrame, watches: DataFrame) -> DataFrame:
    """Return one row per subscriber and price change that triggers any of their watches.

    Watches are pre-aggregated to one row per subscriber and product, so notifications can be written without a
    further aggregation. Observations are prefiltered instead of joined to avoid skew: a join would send every
    observation of a promoted product to a single task.
    """
    subscriptions = materialize(
        watches.fillna(ALERT_THRESHOLD, ["threshold"])
        .groupBy("subscriber_id", "product_id", "threshold", "active_from", "active_to")
        .agg(*exprs("count(*) AS copies", "min(watch_id) AS watch_id"))
        .groupBy("subscriber_id", "product_id")
        .agg(
            F.expr(
                "collect_list(struct(threshold, active_from, active_to, copies, watch_id)) AS own"
            )
        )
    )
    watched_prices = daily_prices(
        prefilter_by_keys(observations, subscriptions, "product_id")
    )
    price_changes = (
        with_previous_price(watched_prices)
        .filter("price != previous_price")
        .selectExpr("*", f"{_RELATIVE_CHANGE_SQL} AS move")
    )
    is_triggered_sql = """watch -> move >= watch.threshold
               AND scrape_date BETWEEN watch.active_from AND coalesce(watch.active_to, scrape_date)"""
    return (
        salted_join(price_changes, subscriptions, ["product_id"], "subscriber_id")
        .filter(f"exists(own, {is_triggered_sql})")
        .selectExpr("*", f"filter(own, {is_triggered_sql}) AS fired")
        .selectExpr(
            "subscriber_id",
            *PRODUCT_DAY_KEY,
            "price",
            "previous_price",
            "aggregate(fired.copies, 0L, (total, copies) -> total + copies) AS watches",
            "array_min(fired.watch_id) AS first_watch_id",
        )
    )
