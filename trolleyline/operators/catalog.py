"""Maintain the product catalog, which assigns stable product IDs to scraped records that have none."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions.text import collapse, is_missing
from trolleyline.operators.cleaning import with_pack_price
from trolleyline.operators.joins import skew_join_aggregate
from trolleyline.workspace import materialize

# New IDs are generated in this many interleaved sequences to avoid a single-partition window.
ID_SEQUENCES = 4_096
# Generated IDs count down from this value to avoid collisions with manually assigned IDs.
FIRST_NEW_ID = -(10**12)

_LATEST_CATEGORY_SQL = (
    "max_by(category, struct(scrape_date, run_at, record_id)) AS seen_in"
)


def with_department(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog's `department` for each product_id, defaulting to `unknown`."""
    return df.join(
        catalog.select("product_id", "department"), "product_id", "left"
    ).fillna("unknown", ["department"])


def with_identity(df: DataFrame) -> DataFrame:
    """Add the natural key `identity`: retailer, normalized name and weight. A struct makes the join null-safe."""
    normalized_columns = (
        collapse(name).alias(name) for name in ("product_name", "weight")
    )
    return df.withColumn("identity", F.struct("retailer", *normalized_columns))


def find_nameless_records(records: DataFrame) -> DataFrame:
    """Return records that cannot be identified because their product name is missing."""
    return records.filter(is_missing(collapse("product_name")))


def refresh_catalog(stored_catalog: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merge `catalog` with `stored_catalog`, keeping stored categories for matching products and stored-only rows."""
    stored_categories = with_identity(stored_catalog).selectExpr(
        "product_id", "identity", "category AS stored_category"
    )
    refreshed = with_identity(catalog).join(
        stored_categories, ["product_id", "identity"], "left"
    )
    refreshed = refreshed.withColumn(
        "category", F.coalesce("stored_category", "category")
    ).select(catalog.columns)
    return refreshed.union(
        stored_catalog.join(catalog, "product_id", "anti").select(catalog.columns)
    )


def upsert_catalog(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Insert new products and update existing ones to their latest category, recording each row's `outcome`.

    New IDs count down from the lower of FIRST_NEW_ID and the minimum ID, or up from the maximum if that risks
    overflow. ID assignment is deterministic, so task retries produce the same IDs.
    """
    latest_categories = materialize(
        with_identity(records).groupBy("identity").agg(F.expr(_LATEST_CATEGORY_SQL))
    )
    latest_categories = latest_categories.filter(~is_missing("identity.product_name"))
    catalog = with_identity(catalog)
    existing_products = catalog.join(latest_categories, "identity", "left").selectExpr(
        "product_id",
        "product_id AS old_product_id",
        "retailer",
        "coalesce(seen_in, category) AS category",
        "product_name",
        "weight",
        "department",
        "if(seen_in != category, 'updated', 'unchanged') AS outcome",
    )
    min_id, max_id = catalog.selectExpr(
        "coalesce(min(product_id), 0)", "coalesce(max(product_id), 0)"
    ).first()
    start, step = (
        (min(min_id, FIRST_NEW_ID), -1)
        if -min_id < max(2**62, max_id)
        else (max(max_id, -FIRST_NEW_ID), 1)
    )
    offset_sql = f"(row_number() OVER (PARTITION BY sequence ORDER BY identity) - 1L) * {ID_SEQUENCES} + sequence + 1"
    new_products = (
        _find_new_products(latest_categories, catalog)
        .selectExpr("*", f"pmod(xxhash64(identity), {ID_SEQUENCES}) AS sequence")
        .selectExpr(
            f"{start}L + {step} * ({offset_sql}) AS product_id", "identity", "seen_in"
        )
        .selectExpr(
            "product_id", "identity.*", "seen_in AS category", "'inserted' AS outcome"
        )
    )
    return existing_products.unionByName(new_products, allowMissingColumns=True)


def new_listings(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return products in `records` that are not in the catalog, with their latest category and median `seen_price`."""
    products = with_identity(with_pack_price(records)).groupBy("identity")
    products = materialize(
        products.agg(
            F.expr(_LATEST_CATEGORY_SQL),
            F.expr("median(pounds) FILTER (WHERE pounds > 0) AS seen_price"),
        )
    )
    return _find_new_products(products, with_identity(catalog)).selectExpr(
        "identity.*", "seen_in AS category", "seen_price"
    )


def _find_new_products(products: DataFrame, catalog: DataFrame) -> DataFrame:
    named_products = products.filter(~is_missing("identity.product_name"))
    return named_products.join(
        catalog.select("identity").distinct(), "identity", "anti"
    )


def match_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each record's price in `pounds`, its `product_id`, and a rejection `reason` if unpriced or unmatched."""
    named_products = with_identity(catalog.filter("product_name IS NOT NULL"))
    product_ids = named_products.groupBy("identity").agg(
        F.expr("max(product_id) AS product_id")
    )
    return skew_join_aggregate(
        with_identity(with_pack_price(records)), product_ids, "identity", "left"
    ).selectExpr(
        *records.columns,
        "pounds",
        "product_id",
        "CASE WHEN (pounds > 0) IS NOT TRUE THEN 'unpriced' WHEN product_id IS NULL THEN 'unmatched' END AS reason",
    )
