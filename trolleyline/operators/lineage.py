"""Track products across id changes, so that a relisting or a new pack size does not break their price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.operators.history import (
    PRODUCT_KEY,
    aggregate_period_prices,
    get_first_and_last_prices,
)
from trolleyline.operators.joins import salted_join
from trolleyline.operators.ordering import resolve_roots
from trolleyline.workspace import materialize


def build_lineages(
    sightings: DataFrame, match_keys: DataFrame, within_days: int = 35
) -> DataFrame:
    """Return each priced product with its predecessor, lineage root, generation and unit price ratio.

    `unit_price_ratio` is the product's last unit price divided by the first unit price of its lineage.
    """
    product_lines = match_keys.selectExpr(
        "product_id", "struct(match_name, base_unit, brand) AS line", "quantity"
    )
    products = materialize(
        get_first_and_last_prices(sightings).join(product_lines, "product_id", "left")
    )
    successions = materialize(
        find_successions(products.filter("line IS NOT NULL"), within_days)
    )
    edges = successions.selectExpr(
        "struct(retailer, product_id)", "struct(retailer, predecessor_id AS product_id)"
    )
    root_prices = products.selectExpr(
        "struct(retailer, product_id) AS root",
        "first_price / quantity AS first_unit_price",
    )
    descendants = (
        resolve_roots(edges)
        .join(root_prices, "root")
        .select("node.*", "root", "steps", "first_unit_price")
    )
    return products.join(
        descendants.join(successions, PRODUCT_KEY), PRODUCT_KEY, "left"
    ).selectExpr(
        *PRODUCT_KEY,
        "predecessor_id",
        "nvl(root.product_id, product_id) AS lineage_id",
        "int(nvl(steps, 0) + 1) AS generation",
        "if(root IS NULL, last_price / first_price, try_divide(last_price / quantity, first_unit_price))"
        " AS unit_price_ratio",
    )


def compute_lineage_index(sightings: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Compute each retailer's chained monthly price index, both by product and by lineage (including successors).

    Each monthly unit price is compared with the previous one in its lineage. The product index misses price rises
    that coincide with a new id, so the gap between the two is the inflation hidden by relistings and smaller packs.
    """
    match_keys = materialize(match_keys)
    lineage_window = (
        "PARTITION BY retailer, lineage_id ORDER BY generation, month_start"
    )
    cumulative_window = "PARTITION BY retailer ORDER BY month_start"
    return (
        aggregate_period_prices(sightings, "month")
        .join(
            build_lineages(sightings, match_keys).join(
                match_keys.select("product_id", "quantity"), "product_id", "left"
            ),
            PRODUCT_KEY,
        )
        .selectExpr("*", "ln(price) - ln(nvl(quantity, 1)) AS level")
        .selectExpr(
            "*",
            f"level - lag(level) OVER ({lineage_window}) AS change",
            f"generation != lag(generation) OVER ({lineage_window}) AS is_succession",
        )
        .groupBy("retailer", "month_start")
        .agg(
            *exprs(
                "count_if(NOT is_succession) AS matched_products",
                "count_if(is_succession) AS successions",
            ),
            *exprs(
                "nvl(avg(if(is_succession, NULL, change)), 0) AS by_product",
                "nvl(avg(change), 0) AS by_lineage",
            ),
        )
        .selectExpr(
            "* EXCEPT (by_product, by_lineage)",
            f"100 * exp(sum(by_product) OVER ({cumulative_window})) AS product_index",
            f"100 * exp(sum(by_lineage) OVER ({cumulative_window})) AS lineage_index",
        )
    )


def find_successions(products: DataFrame, within_days: int = 35) -> DataFrame:
    """Return the retailer, product_id and predecessor_id of product pairs that are mutual nearest neighbours.

    A candidate predecessor has the same retailer and `line`, has half to twice the quantity, and was last priced 1 to
    `within_days` days before the product's first price. The nearest has the smallest gap in days, then the smallest id.

    Among products with the same line, quantity and date, only the smallest id can be a nearest neighbour, so they are
    deduplicated before pairing. The remaining candidates are joined on line and date bucket.
    """

    def build_candidates(date_col: str, prefix: str) -> DataFrame:
        deduped = products.groupBy("retailer", "line", "quantity", date_col).agg(
            F.min("product_id")
        )
        deduped = deduped.toDF(
            "retailer", "line", f"{prefix}_quantity", date_col, f"{prefix}_id"
        )
        return deduped.selectExpr(
            "*", f"floor(unix_date({date_col}) / {within_days:d}) AS span"
        )

    predecessors = build_candidates("last_date", "old").withColumn(
        "span", F.expr("explode(array(span, span + 1))")
    )
    is_eligible = f"""new_quantity BETWEEN old_quantity / 2 AND old_quantity * 2
                      AND datediff(first_date, last_date) BETWEEN 1 AND {within_days:d}"""
    pairs = salted_join(
        predecessors,
        build_candidates("first_date", "new"),
        ["retailer", "line", "span"],
        "new_id",
    ).filter(is_eligible)
    return (
        pairs.selectExpr(
            "retailer",
            "posexplode(array(old_id, new_id)) AS (side, chooser)",
            "struct(datediff(first_date, last_date) AS days, old_id, new_id) AS pair",
        )
        .groupBy("retailer", "side", "chooser")
        .agg(F.expr("min(pair) AS choice"))
        .groupBy("retailer", "choice")
        .count()
        .filter("count = 2")
        .selectExpr(
            "retailer", "choice.new_id AS product_id", "choice.old_id AS predecessor_id"
        )
    )
