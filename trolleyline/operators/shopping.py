"""Price each subscriber's watched products as a shopping list at every retailer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.operators.comparison import GOODS_KEY
from trolleyline.operators.history import get_first_and_last_prices
from trolleyline.operators.joins import skew_join_aggregate, salted_join
from trolleyline.workspace import run_concurrently, materialize

# Identifies a shopping list item by goods key and quantity, independent of retailer and brand.
_ITEM_KEY = [*GOODS_KEY, "quantity"]


def price_shopping_lists(
    watches: DataFrame,
    price_history: DataFrame,
    goods_keys: DataFrame,
    max_age_days: int = 28,
) -> DataFrame:
    """Return the number of available items, basket cost and rank (`place`) per subscriber and retailer.

    An item's cost is the cheapest way to cover its quantity with whole packs of a single size. `split_cost` is the
    total for the same items if each is bought at its cheapest retailer. The as-of date is the latest scrape date
    in `price_history`.

    Costs are computed once per distinct item and pack size rather than per subscriber and product.
    """
    spark = watches.sparkSession
    goods_keys, (as_of_date,) = run_concurrently(
        spark,
        lambda: materialize(goods_keys),
        price_history.selectExpr("max(scrape_date)").first,
    )
    as_of_date = F.lit(as_of_date).cast("date")
    product_sizes = goods_keys.select("product_id", *_ITEM_KEY)
    active_watches = watches.filter(
        as_of_date.between(F.col("active_from"), F.coalesce("active_to", as_of_date))
    )
    items = (
        active_watches.select("subscriber_id", "product_id")
        .distinct()
        .join(product_sizes, "product_id")
    )
    pack_prices = (
        get_first_and_last_prices(
            price_history.filter(
                F.col("scrape_date") >= F.date_sub(as_of_date, max_age_days)
            )
        )
        .join(product_sizes, "product_id")
        .groupBy(*GOODS_KEY, "retailer", F.col("quantity").alias("pack_quantity"))
        .agg(F.expr("min(last_price) AS price"))
    )
    items, pack_prices = run_concurrently(
        spark, lambda: materialize(items), lambda: materialize(pack_prices)
    )
    item_costs = (
        salted_join(
            items.select(_ITEM_KEY).distinct(),
            pack_prices,
            GOODS_KEY,
            "retailer, pack_quantity",
        )
        .selectExpr("*", "round(quantity / pack_quantity, 6) AS packs")
        .groupBy(*_ITEM_KEY, "retailer")
        .agg(F.expr("min(price * greatest(ceil(packs), packs, 1)) AS cost"))
        .groupBy(_ITEM_KEY)
        .agg(
            *exprs(
                "collect_list(struct(retailer, cost)) AS costs", "min(cost) AS lowest"
            )
        )
    )
    baskets = (
        skew_join_aggregate(items, item_costs, _ITEM_KEY)
        .selectExpr("subscriber_id", "lowest", "inline(costs)")
        .groupBy("subscriber_id", "retailer")
        .agg(
            *exprs(
                "count(*) AS offered",
                "sum(cost) AS basket_cost",
                "sum(lowest) AS split_cost",
            )
        )
    )
    rank_window = "PARTITION BY subscriber_id ORDER BY offered DESC, round(basket_cost, 6), retailer"
    return baskets.join(
        items.groupBy("subscriber_id").agg(F.expr("count(*) AS items")), "subscriber_id"
    ).selectExpr(
        "subscriber_id",
        "retailer",
        "items",
        "offered",
        "basket_cost",
        "split_cost",
        f"row_number() OVER ({rank_window}) AS place",
    )
