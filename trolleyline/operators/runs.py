"""Operators for scrape runs: latest-run selection, run summaries and snapshot diffs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.text import collapse, is_missing
from trolleyline.operators.cleaning import BATCH_KEY, RUN_KEY, with_pack_price
from trolleyline.operators.joins import broadcast_if_small
from trolleyline.workspace import materialize


def get_latest_runs(records: DataFrame) -> DataFrame:
    """Return the latest `run_at` for each retailer and scrape date."""
    return records.groupBy("retailer", "scrape_date").agg(
        F.expr("max(run_at) AS run_at")
    )


def filter_to_latest_runs(records: DataFrame) -> DataFrame:
    """Keep only records from the latest run per retailer and scrape date, regardless of that run's size."""
    return records.join(
        broadcast_if_small(get_latest_runs(records)), RUN_KEY, "semi"
    ).select(*records.columns)


def summarize_runs(records: DataFrame, requested_categories: DataFrame) -> DataFrame:
    """Count each run's products and compare its scraped categories with those requested for the retailer."""
    requested_categories = requested_categories.distinct()
    run_counts = (
        records.groupBy(*BATCH_KEY)
        .count()
        .join(
            requested_categories.selectExpr("*", "true AS was_requested"),
            ["retailer", "category"],
            "left",
        )
        .groupBy(*RUN_KEY)
        .agg(
            *exprs(
                "sum(count) AS products",
                "count(*) AS categories_found",
                "count(was_requested) AS expected",
            )
        )
    )
    return run_counts.join(
        requested_categories.groupBy("retailer").count(), "retailer", "left"
    ).selectExpr(
        *RUN_KEY,
        "products",
        "coalesce(count, 0) AS requested",
        "categories_found",
        "coalesce(count, 0) - expected AS categories_empty",
        "categories_found - expected AS categories_unrequested",
        "run_at = max(run_at) OVER (PARTITION BY retailer, scrape_date) AS is_latest",
    )


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Return products added, removed or repriced since the retailer's previous scrape date.

    Only categories scraped on both dates are compared, so categories missed by an interrupted run are not reported
    as removals. Each record is joined to at most two date pairs, so a single aggregation computes the diff.
    """
    batches = materialize(records.select(*BATCH_KEY).distinct())
    latest_runs = get_latest_runs(batches).selectExpr(
        "*",
        "lag(scrape_date) OVER (PARTITION BY retailer ORDER BY scrape_date) AS day_before",
        "lead(scrape_date) OVER (PARTITION BY retailer ORDER BY scrape_date) AS day_after",
    )
    date_pairs = (
        batches.join(latest_runs, RUN_KEY)
        .selectExpr(
            *BATCH_KEY,
            "stack(2, day_before, scrape_date, scrape_date, day_after) AS (previous_date, later_date)",
        )
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY retailer, category, previous_date, later_date) AS sides",
        )
        .filter("sides = 2")
    )
    products = with_pack_price(records).withColumns(
        {
            "product_name": collapse("product_name"),
            "weight": collapse(F.expr("coalesce(weight, '')")),
        }
    )
    return (
        products.filter(~is_missing("product_name"))
        .join(date_pairs, BATCH_KEY)
        .groupBy("retailer", "later_date", "product_name", "weight", "previous_date")
        .agg(
            *exprs(
                "bool_or(scrape_date = later_date) AS is_listed",
                "bool_or(scrape_date = previous_date) AS was_listed",
                "min(pounds) FILTER (WHERE pounds > 0 AND scrape_date = later_date) AS price",
                "min(pounds) FILTER (WHERE pounds > 0 AND scrape_date = previous_date) AS previous_price",
            )
        )
        .selectExpr(
            "retailer",
            "later_date AS scrape_date",
            "product_name",
            "weight",
            "previous_date",
            """CASE WHEN NOT was_listed THEN 'added'
                    WHEN NOT is_listed THEN 'removed'
                    WHEN price != previous_price THEN 'repriced' END AS change_kind""",
            "price",
            "previous_price",
        )
        .filter("change_kind IS NOT NULL")
    )
