"""Price dynamics: lead-lag analysis between retailers and survival analysis of price durations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.prices import HAS_VALID_PRICE
from trolleyline.operators.alerts import ALERT_THRESHOLD, price_changed_by
from trolleyline.operators.catalog import with_department
from trolleyline.operators.comparison import GOODS_KEY
from trolleyline.operators.history import (
    PRODUCT_DATE_WINDOW,
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
    daily_prices,
    partition_by_product,
    with_previous_price,
)
from trolleyline.workspace import materialize

# Date bucket width for the range join, as a multiple of `within_days`, so that few price changes span two buckets.
WINDOWS_PER_BUCKET = 8


def compute_price_leads(
    sightings: DataFrame,
    goods_keys: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    within_days: int = 28,
) -> DataFrame:
    """Compute the number of leading price changes, follow rate and median lag per retailer, rival and direction.

    A change leads a rival if the rival made no same-direction change to the same goods that day or in the preceding
    `within_days`, and has a price for them in the following `within_days`.

    Each product's history is reduced to its price changes and its runs of priced days before the join. A run has no
    gap longer than `within_days`, so it guarantees an upcoming price from `within_days` before its first day until
    its last. A change joins only rival changes and runs that overlap its date bucket, so the cost is linear in history.
    """
    direction = F.when(
        price_changed_by(threshold), F.expr("if(price > previous_price, 'up', 'down')")
    )
    run_start_sql = f"max(if(opens, day, NULL)) OVER ({PRODUCT_DATE_WINDOW} ROWS UNBOUNDED PRECEDING)"
    events = materialize(
        with_previous_price(daily_prices(sightings))
        .selectExpr(
            "*",
            "unix_date(scrape_date) AS day",
            f"nvl(datediff(scrape_date, previous_date) > {within_days:d}, true) AS opens",
            f"nvl(datediff(lead(scrape_date) OVER ({PRODUCT_DATE_WINDOW}), scrape_date) > {within_days:d}, true) AS closes",
        )
        .withColumn("direction", direction)
        .filter("opens OR closes OR direction IS NOT NULL")
        .selectExpr(
            *PRODUCT_KEY,
            "day",
            "direction",
            f"if(closes, {run_start_sql}, NULL) AS since",
        )
        .filter("since IS NOT NULL OR direction IS NOT NULL")
        .join(goods_keys.select("product_id", *GOODS_KEY), "product_id")
        .drop("product_id")
    )

    def bucket_sql(day_sql: str) -> str:
        return f"floor(({day_sql}) / {WINDOWS_PER_BUCKET * within_days:d})"

    bucket_range_sql = f"sequence({bucket_sql(f'nvl(since, day) - {within_days:d}')}, {bucket_sql(f'day + {within_days:d}')})"
    rival_events = (
        events.selectExpr("*", f"explode({bucket_range_sql}) AS span")
        .groupBy(*GOODS_KEY, "span", F.expr("retailer AS rival"))
        .agg(
            *exprs(
                "collect_set(struct(day, direction)) FILTER (WHERE direction IS NOT NULL) AS moves",
                "collect_set(struct(since, day AS until)) FILTER (WHERE since IS NOT NULL) AS runs",
            )
        )
    )
    same_direction_changes_sql = "filter(moves, other -> other.direction = direction)"
    return (
        events.filter("direction IS NOT NULL")
        .selectExpr(
            *GOODS_KEY, "retailer", "day", "direction", f"{bucket_sql('day')} AS span"
        )
        .distinct()
        .join(rival_events.hint("merge"), [*GOODS_KEY, "span"])
        .filter(
            f"rival != retailer AND exists(runs, run -> day >= run.since - {within_days:d} AND day < run.until)"
        )
        .selectExpr(
            "*",
            f"transform({same_direction_changes_sql}, other -> other.day - day) AS lags",
        )
        .filter(f"NOT exists(lags, lag -> lag BETWEEN -{within_days:d} AND 0)")
        .selectExpr(
            "*",
            f"array_min(filter(lags, lag -> lag BETWEEN 1 AND {within_days:d})) AS lag",
        )
        .groupBy("retailer", "rival", "direction")
        .agg(
            *exprs(
                "count(*) AS leads",
                "count(lag) AS followed",
                "count(lag) / count(*) AS follow_rate",
                "median(lag) AS median_lag_days",
            )
        )
    )


def compute_survival_curves(sightings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival curves of price duration by retailer and department.

    A price spell lasts from one change in a product's daily price to the next. The last spell is right-censored at
    the product's last priced day. The spell before the first change is excluded because its start is unknown.
    """
    last_day_sql = f"max(scrape_date) OVER ({PRODUCT_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    department_window = Window.partitionBy("retailer", "department")
    valid_prices = partition_by_product(
        sightings.filter(HAS_VALID_PRICE).select(*PRODUCT_DAY_KEY, "price"),
        daily_prices,
    )
    price_spells = (
        with_previous_price(daily_prices(valid_prices))
        .selectExpr("*", f"{last_day_sql} AS last_day")
        .filter("price != previous_price")
        .selectExpr(
            "*", f"lead(scrape_date) OVER ({PRODUCT_DATE_WINDOW}) AS changed_on"
        )
    )
    return (
        with_department(price_spells, catalog)
        .groupBy(
            "retailer",
            "department",
            F.expr("datediff(coalesce(changed_on, last_day), scrape_date) AS age_days"),
        )
        .agg(
            *exprs(
                "count(*) AS at_risk",
                "count(changed_on) AS changed",
                "count_if(changed_on IS NULL) AS censored",
            )
        )
        .withColumn(
            "at_risk",
            F.sum("at_risk").over(department_window.orderBy(F.desc("age_days"))),
        )
        .withColumn(
            "survival",
            F.product(F.expr("1 - changed / at_risk")).over(
                department_window.orderBy("age_days")
            ),
        )
    )
