"""Map each retailer's categories to its rivals' categories by the number of shared goods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.operators.joins import skew_join_aggregate, salted_join
from trolleyline.workspace import materialize

CATEGORY_KEY = ["retailer", "category"]

# Goods in more categories than this are treated as common (the `staples` column), and the rest as rare.
# The threshold affects only the search strategy, never the result.
COMMON_GOODS_THRESHOLD = 50

# Sort key for candidate matches: the minimum is the best match.
_MATCH_STRUCT = (
    "struct(-shared_goods AS distance, rival_goods, rival_category, shared_goods)"
)


def find_closest_categories(
    goods_keys: DataFrame, widespread: int = COMMON_GOODS_THRESHOLD
) -> DataFrame:
    """For each category and rival, return the rival category with the most shared goods.

    A self-join on all goods would approach a cross join, because common goods appear in so many categories.
    Instead, only rare goods are self-joined, and each common item adds just the smallest category containing it
    at each rival. The best candidate sets a lower bound: any better match must share at least that many common goods.
    """
    category_items = materialize(
        goods_keys.selectExpr(
            *CATEGORY_KEY, "concat_ws('/', match_name, base_unit) AS item"
        ).distinct()
    )
    common_items = (
        category_items.groupBy("item").count().filter(f"count > {widespread:d}")
    )
    category_items = skew_join_aggregate(
        category_items,
        common_items.selectExpr("item", "struct(count, item) AS staple"),
        "item",
        "left",
    )
    categories = materialize(
        category_items.groupBy(*CATEGORY_KEY).agg(
            *exprs(
                "count(*) AS goods", "sort_array(collect_list(staple)).item AS staples"
            )
        )
    )
    candidates = materialize(
        _select_best_candidates(
            category_items.filter("staple IS NULL").select("item", *CATEGORY_KEY),
            categories,
        )
    )
    unresolved = candidates.filter("size(staples) >= greatest(partner.shared_goods, 2)")
    if not unresolved.isEmpty():
        candidates = candidates.unionByName(
            _match_by_common_goods(unresolved, categories)
        )
    return (
        candidates.groupBy(*CATEGORY_KEY, "rival", "goods")
        .agg(F.expr("min(partner) AS best"))
        .selectExpr(
            *CATEGORY_KEY,
            "rival",
            "best.rival_category",
            "goods",
            "best.shared_goods",
            "best.shared_goods / (goods + best.rival_goods - best.shared_goods) AS overlap",
        )
    )


def _select_best_candidates(rare_items: DataFrame, categories: DataFrame) -> DataFrame:
    """Generate candidates from rare and common goods, and return the best `partner` per category and rival."""
    rival_items = rare_items.toDF("item", "rival", "rival_category")
    rare_item_pairs = salted_join(
        rare_items,
        rival_items,
        ["item"],
        "rival_category",
        ["rival"],
        "rival != retailer",
    )
    common_items = categories.selectExpr(
        *CATEGORY_KEY, "goods", "explode(staples) AS item"
    )
    smallest_categories = common_items.groupBy("item", F.expr("retailer AS rival")).agg(
        F.expr("min(struct(goods, category)).category AS rival_category")
    )
    pair_key = [*CATEGORY_KEY, "rival", "rival_category"]
    return (
        rare_item_pairs.selectExpr(*pair_key, "1 AS rare_goods")
        .union(
            common_items.join(smallest_categories, "item")
            .filter("rival != retailer")
            .selectExpr(*pair_key, "0")
        )
        .groupBy(*pair_key)
        .agg(F.expr("sum(rare_goods) AS rare_goods"))
        .join(categories, CATEGORY_KEY)
        .join(
            categories.toDF("rival", "rival_category", "rival_goods", "rival_staples"),
            ["rival", "rival_category"],
        )
        .selectExpr(
            "*",
            "rare_goods + size(array_intersect(staples, rival_staples)) AS shared_goods",
        )
        .groupBy(*categories.columns, "rival")
        .agg(F.expr(f"min({_MATCH_STRUCT}) AS partner"))
    )


def _match_by_common_goods(unresolved: DataFrame, categories: DataFrame) -> DataFrame:
    """Find the best `partner` by common goods alone, searching once per distinct set of common goods.

    Uses prefix filtering: a match that shares k items with a set still shares one after any k - 1 are dropped,
    so the k - 1 most frequent items are excluded from the join.
    """
    set_id_sql = "unhex(sha2(to_json(staples), 256))"
    unresolved = unresolved.selectExpr("*", f"{set_id_sql} AS set_id")
    query_sets = materialize(
        unresolved.groupBy("set_id", "rival").agg(
            *exprs(
                "first(staples) AS staples",
                "int(greatest(min(partner.shared_goods), 2)) AS needed",
            )
        )
    )
    # Deduplicate a rival's categories with identical common goods, keeping the smallest because it wins ties.
    rival_sets = materialize(
        categories.groupBy("retailer", "staples")
        .agg(
            F.expr(
                "min(struct(goods AS rival_goods, category AS rival_category)) AS smallest"
            )
        )
        .selectExpr("retailer AS rival", "smallest.*", "staples AS rival_staples")
    )
    prefix_items = query_sets.selectExpr(
        "set_id",
        "rival",
        "explode(slice(staples, 1, size(staples) - needed + 1)) AS item",
    )
    inverted_index = rival_sets.selectExpr(
        "rival", "rival_category", "explode(rival_staples) AS item"
    )
    best_matches = (
        salted_join(prefix_items, inverted_index, ["rival", "item"], "rival_category")
        .drop("item")
        .distinct()
        .join(query_sets, ["set_id", "rival"])
        .join(rival_sets, ["rival", "rival_category"])
        .selectExpr(
            "*", "bigint(size(array_intersect(staples, rival_staples))) AS shared_goods"
        )
        .groupBy("set_id", "rival")
        .agg(F.expr(f"min({_MATCH_STRUCT}) AS partner"))
    )
    return skew_join_aggregate(
        unresolved.drop("partner"), best_matches, ["set_id", "rival"]
    ).drop("set_id")
