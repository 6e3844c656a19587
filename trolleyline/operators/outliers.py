"""Detect misparsed prices, such as pence read as pounds, by comparing them with the product's median."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions.prices import HAS_VALID_PRICE
from trolleyline.operators.history import PRODUCT_KEY, PRODUCT_DAY_KEY
from trolleyline.operators.joins import broadcast_if_small, skew_join_aggregate
from trolleyline.workspace import materialize

# Relative width of the log-scale histogram buckets used to locate the median price.
PRICE_BUCKET_WIDTH = 0.0005


def compute_median_prices(price_counts: DataFrame) -> DataFrame:
    """Compute each product's exact `median_price` from the `count` of each of its finite, positive prices.

    To avoid sorting all of a product's prices in one task, they are first counted in narrow buckets, and
    only the one or two buckets that contain the median are ranked.
    """
    bucketed = price_counts.filter(HAS_VALID_PRICE).selectExpr(
        "*", f"floor(ln(price) / {PRICE_BUCKET_WIDTH}) AS band"
    )
    contains_median = "2 * before <= total AND 2 * (before + count) >= total"
    median_buckets = (
        bucketed.groupBy(*PRODUCT_KEY, "band")
        .agg(F.expr("sum(count) AS count"))
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY retailer, product_id ORDER BY band) - count AS before",
            "sum(count) OVER (PARTITION BY retailer, product_id) AS total",
        )
        .filter(contains_median)
        .drop("count")
    )
    bucket_running_count = (
        "sum(count) OVER (PARTITION BY retailer, product_id, band ORDER BY price)"
    )
    return (
        bucketed.join(median_buckets, [*PRODUCT_KEY, "band"])
        .withColumn("before", F.expr(f"before + {bucket_running_count} - count"))
        .filter(contains_median)
        .groupBy(*PRODUCT_KEY)
        .agg(F.expr("min(price) / 2 + max(price) / 2 AS median_price"))
    )


def find_price_outliers(sightings: DataFrame, factor: float = 5.0) -> DataFrame:
    """Return sightings whose price is invalid, or at least `factor` times above or below the product's median."""
    sightings = sightings.filter("price IS NOT NULL").select(
        "sighting_id", *PRODUCT_DAY_KEY, "price"
    )
    price_counts = materialize(
        sightings.groupBy(*PRODUCT_KEY, "price").agg(
            F.expr("count(DISTINCT sighting_id) AS count")
        )
    )
    outlier_prices = (
        skew_join_aggregate(
            price_counts, compute_median_prices(price_counts), PRODUCT_KEY, "left"
        )
        .selectExpr(
            "* EXCEPT (count)",
            f"""CASE WHEN NOT {HAS_VALID_PRICE} THEN 'invalid'
                     WHEN round(price / median_price, 6) >= {factor:f} THEN 'too_high'
                     WHEN round(price / median_price, 6) <= {1 / factor:f} THEN 'too_low' END AS reason""",
        )
        .filter("reason IS NOT NULL")
    )
    outliers = sightings.join(
        broadcast_if_small(outlier_prices), [*PRODUCT_KEY, "price"]
    )
    return outliers.select(*sightings.columns, "median_price", "reason").distinct()
