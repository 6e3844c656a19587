"""Jobs that match products across retailers and compare their prices."""

from pyspark.sql import DataFrame, SparkSession

from trolleyline.operators import (
    categories,
    comparison,
    dynamics,
    lineage,
    shopping,
    similarity,
)
from trolleyline.plans.cleaning import read_brands
from trolleyline.sources.tables import read_table, repartition_for_parsing


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data_dir, "product_catalog"))


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.build_goods_keys(
        _read_catalog(spark, data_dir), read_brands(spark, data_dir)
    )


def comparison_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized name, unit and quantity used to compare each product across retailers."""
    return _keys(spark, data_dir).drop("category", "brand")


def similar_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cross-retailer product pairs whose names have a word-level Jaccard similarity of at least 0.7."""
    return similarity.find_similar_by_words(_read_catalog(spark, data_dir))


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match product names across retailers, tolerating typos and abbreviations. A few pairs may be missed."""
    return similarity.find_similar_by_trigrams(_read_catalog(spark, data_dir))


def product_match_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all catalog products by the transitive closure of name matches and confirmed matches."""
    return similarity.cluster_matching_products(
        _read_catalog(spark, data_dir), read_table(spark, data_dir, "match_labels")
    )


def category_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each retailer's categories to the closest category at every competitor."""
    return categories.find_closest_categories(_keys(spark, data_dir))


def retailer_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the retailers with the lowest and highest unit price for the same goods each month."""
    return comparison.compare_unit_prices(
        read_table(spark, data_dir, "price_history"), _keys(spark, data_dir)
    )


def retailer_basket_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly price gap between each retailer and each competitor over the goods both sell."""
    return comparison.compute_basket_gaps(
        read_table(spark, data_dir, "price_history"), _keys(spark, data_dir)
    )


def rival_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each price alert to every competitor's price for the same goods, with a two-week lookback."""
    return comparison.join_rival_prices(
        read_table(spark, data_dir, "price_history"), _keys(spark, data_dir)
    )


def price_leadership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly each competitor follows a retailer's price rises and cuts on the same goods."""
    return dynamics.compute_price_leads(
        read_table(spark, data_dir, "price_history"), _keys(spark, data_dir)
    )


def shrinkflation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that were replaced by a smaller pack at a higher unit price."""
    return comparison.detect_shrinkflation(
        read_table(spark, data_dir, "price_history"), _keys(spark, data_dir)
    )


def product_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each product through relistings and pack size changes, comparing its unit price with the original's."""
    return lineage.build_lineages(
        read_table(spark, data_dir, "price_history"), _keys(spark, data_dir)
    )


def lineage_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each retailer's monthly price index with and without price changes introduced under a new product ID."""
    return lineage.compute_lineage_index(
        read_table(spark, data_dir, "price_history"), _keys(spark, data_dir)
    )


def shopping_list_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each subscriber's watched products as a shopping list at every retailer, and rank the retailers."""
    watches, price_history = (
        read_table(spark, data_dir, name) for name in ("price_watches", "price_history")
    )
    return shopping.price_shopping_lists(watches, price_history, _keys(spark, data_dir))
