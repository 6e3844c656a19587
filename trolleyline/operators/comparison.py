"""Compare prices of equivalent goods across supermarkets, regardless of brand and pack size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.sizes import SIZE
from trolleyline.functions.text import composed, sorted_distinct_words
from trolleyline.operators.alerts import ALERT_THRESHOLD, price_changed_by
from trolleyline.operators.brands import BrandDictionary, attribute_brands
from trolleyline.operators.cleaning import with_pack_size
from trolleyline.operators.history import (
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
    daily_prices,
    aggregate_period_prices,
    get_first_and_last_prices,
    collect_price_series,
)
from trolleyline.operators.joins import skew_join_aggregate, salted_join
from trolleyline.workspace import materialize

GOODS_KEY = ["match_name", "base_unit"]

# Unit prices within this relative tolerance are treated as equal, to absorb floating-point division error.
TIE_TOLERANCE = "1e-9"


def build_goods_keys(
    catalog: DataFrame, brand_dictionary: BrandDictionary
) -> DataFrame:
    """Return the comparable products with their `match_name`, `base_unit`, `quantity` and `brand`.

    `match_name` is the product name with brands and sizes removed, normalized to sorted lowercase words.
    """
    words = sorted_distinct_words(
        composed(F.regexp_replace("plain_name", SIZE, " ")), r"\p{L}+"
    )
    return (
        attribute_brands(
            with_pack_size(catalog).filter("quantity IS NOT NULL"), brand_dictionary
        )
        .withColumn("match_name", F.array_join(words, " "))
        .filter("match_name != ''")
        .select("product_id", "retailer", "category", *GOODS_KEY, "quantity", "brand")
    )


def _join_goods_keys(prices: DataFrame, goods_keys: DataFrame) -> DataFrame:
    return prices.join(
        goods_keys.select("product_id", *GOODS_KEY, "quantity", "brand"), "product_id"
    )


def _date_bucket_sql(date_column: str, bucket_days: int) -> str:
    """Return SQL for the index of the `bucket_days`-wide bucket that contains a date."""
    return f"floor(unix_date({date_column}) / {bucket_days:d})"


def _collect_monthly_offers(sightings: DataFrame, goods_keys: DataFrame) -> DataFrame:
    """Collect each retailer's lowest unit price into `offers`, per month and goods key with at least two retailers."""
    return (
        _join_goods_keys(aggregate_period_prices(sightings, "month"), goods_keys)
        .groupBy("month_start", *GOODS_KEY, "retailer")
        .agg(F.expr("min(price / quantity) AS unit_price"))
        .groupBy("month_start", *GOODS_KEY)
        .agg(F.expr("collect_list(struct(retailer, unit_price)) AS offers"))
        .filter("size(offers) >= 2")
    )


def compare_unit_prices(sightings: DataFrame, goods_keys: DataFrame) -> DataFrame:
    """Return the cheapest and most expensive retailers and the price spread for each month and goods key."""
    return (
        _collect_monthly_offers(sightings, goods_keys)
        .selectExpr(
            "*",
            "array_min(offers.unit_price) AS low",
            "array_max(offers.unit_price) AS high",
        )
        .selectExpr(
            "month_start",
            *GOODS_KEY,
            "bigint(size(offers)) AS retailers",
            "low AS low_unit_price",
            "high AS high_unit_price",
            "try_divide(high, low) AS spread",
            f"array_min(filter(offers, offer -> offer.unit_price <= low * (1 + {TIE_TOLERANCE})).retailer) AS cheapest",
            f"array_min(filter(offers, offer -> offer.unit_price >= high * (1 - {TIE_TOLERANCE})).retailer) AS dearest",
        )
    )


def compute_basket_gaps(sightings: DataFrame, goods_keys: DataFrame) -> DataFrame:
    """Compute the geometric mean price ratio over all shared goods for each month, retailer and rival."""
    return (
        _collect_monthly_offers(sightings, goods_keys)
        .selectExpr("month_start", "offers", "inline(offers)")
        .selectExpr("* EXCEPT (offers)", "inline(offers) AS (rival, rival_unit_price)")
        .filter("rival != retailer")
        .selectExpr("*", "try_divide(unit_price, rival_unit_price) AS ratio")
        .groupBy("month_start", "retailer", "rival")
        .agg(
            *exprs(
                "count(*) AS goods",
                "exp(avg(ln(ratio))) AS price_ratio",
                f"count_if(ratio < 1 - {TIE_TOLERANCE}) AS cheaper",
                f"count_if(ratio > 1 + {TIE_TOLERANCE}) AS dearer",
            )
        )
        .selectExpr("*", "goods - cheaper - dearer AS level_count")
    )


def join_rival_prices(
    sightings: DataFrame,
    goods_keys: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    max_age_days: int = 14,
) -> DataFrame:
    """As-of join each price alert to every rival's latest price for the same goods.

    A rival's lowest daily unit price is valid until its next one, for at most `max_age_days`. Alerts join these
    offers on the goods key and a date bucket, which bounds the matches per rival regardless of history length.
    Each product's price series is shuffled as one row, and only prices shortly before another retailer's alert
    are exploded into offers.
    """
    price_series = materialize(
        _join_goods_keys(
            collect_price_series(daily_prices(sightings)), goods_keys
        ).drop("brand")
    )
    alerts = materialize(
        price_series.selectExpr("*", "posexplode(days) AS (place, day)")
        .selectExpr(
            "* EXCEPT (days, prices)",
            "prices[place] AS price",
            "get(prices, place - 1) AS previous_price",
        )
        .filter(price_changed_by(threshold))
        .selectExpr(*PRODUCT_KEY, *GOODS_KEY, "day", "price / quantity AS unit_price")
    )
    alerts_by_goods = alerts.groupBy(*GOODS_KEY).agg(
        F.expr("collect_set(struct(retailer, day)) AS alerted")
    )
    lookback_days_sql = f"""flatten(transform(filter(alerted, alert -> alert.retailer != retailer),
                                       alert -> sequence(alert.day - {max_age_days:d}, alert.day)))"""
    candidates = (
        skew_join_aggregate(price_series, alerts_by_goods.hint("merge"), GOODS_KEY)
        .selectExpr("*", f"explode(array_intersect(days, {lookback_days_sql})) AS day")
        .selectExpr(
            *GOODS_KEY,
            "retailer AS rival",
            "date_from_unix_date(day) AS rival_date",
            "prices[int(array_position(days, day)) - 1] / quantity AS unit_price",
        )
    )
    bucket_days = max_age_days // 2 + 1
    alerts = alerts.selectExpr(
        "* EXCEPT (day)", "date_from_unix_date(day) AS scrape_date"
    )
    alerts = alerts.selectExpr(
        "*", f"{_date_bucket_sql('scrape_date', bucket_days)} AS span"
    )
    next_date_sql = "lead(rival_date) OVER (PARTITION BY match_name, base_unit, rival ORDER BY rival_date)"
    buckets_sql = f"sequence({_date_bucket_sql('rival_date', bucket_days)}, {_date_bucket_sql('stands_until', bucket_days)})"
    offers = (
        candidates.groupBy(*GOODS_KEY, "rival", "rival_date")
        .agg(F.expr("min(unit_price) AS rival_unit_price"))
        .selectExpr(
            "*",
            f"least(date_sub({next_date_sql}, 1), date_add(rival_date, {max_age_days:d})) AS stands_until",
        )
        .selectExpr("*", f"explode({buckets_sql}) AS span")
    )
    return (
        alerts.join(offers.hint("merge"), [*GOODS_KEY, "span"])
        .filter("rival != retailer AND scrape_date BETWEEN rival_date AND stands_until")
        .selectExpr(
            *PRODUCT_DAY_KEY,
            "rival",
            "unit_price",
            "rival_date",
            "rival_unit_price",
            "try_divide(unit_price, rival_unit_price) AS price_ratio",
        )
    )


def detect_shrinkflation(
    sightings: DataFrame, goods_keys: DataFrame, within_days: int = 35
) -> DataFrame:
    """Find products replaced soon after their last price by a smaller pack of the same brand at a higher unit price.

    Packs are joined on product line and date bucket. The date and size condition is evaluated once per group of new
    packs with the same values, so duplicate products that fail it are never expanded into pairs.
    """
    products = materialize(
        _join_goods_keys(get_first_and_last_prices(sightings), goods_keys).selectExpr(
            "*", "struct(match_name, base_unit, brand) AS line"
        )
    )
    last_bucket_sql = _date_bucket_sql("last_date", within_days)
    old_packs = products.selectExpr(
        "retailer",
        "line",
        f"explode(array({last_bucket_sql}, {last_bucket_sql} + 1)) AS span",
        "product_id AS old_product_id",
        "last_date AS old_date",
        "quantity AS old_quantity",
        "last_price AS old_price",
    )
    new_packs = products.selectExpr(
        "retailer",
        "line",
        f"{_date_bucket_sql('first_date', within_days)} AS span",
        "product_id AS new_product_id",
        "first_date AS new_date",
        "quantity AS new_quantity",
        "first_price AS new_price",
    )
    join_condition = f"""new_quantity < old_quantity AND 2 * new_quantity >= old_quantity
                  AND datediff(new_date, old_date) BETWEEN 1 AND {within_days:d}"""
    return (
        salted_join(
            old_packs,
            new_packs,
            ["retailer", "line", "span"],
            "new_product_id",
            ["new_quantity", "new_date"],
            join_condition,
        )
        .selectExpr(
            "retailer",
            *(
                f"{prefix}_{name}"
                for name in ("product_id", "date", "quantity", "price")
                for prefix in ("old", "new")
            ),
            "try_divide(new_price / new_quantity, old_price / old_quantity) AS unit_price_ratio",
        )
        .filter("round(unit_price_ratio, 6) > 1")
    )
