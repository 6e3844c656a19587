"""Jobs that clean scraped records and report on data quality."""

from pyspark.sql import DataFrame, SparkSession

from trolleyline.operators.brands import (
    BrandDictionary,
    attribute_brands,
    audit_dictionary,
    find_brand_candidates,
)
from trolleyline.operators.cleaning import (
    BATCH_KEY,
    validate_batches,
    clean_records,
    has_bad_price,
    count_field_errors,
    with_pack_price,
    with_pack_size,
    with_shelf_unit_price,
)
from trolleyline.operators.runs import diff_snapshots, summarize_runs
from trolleyline.plans.outputs import resolve_output_folder
from trolleyline.sources.lake import write_table
from trolleyline.sources.tables import read_table, repartition_for_parsing
from trolleyline.workspace import run_concurrently, materialize


def read_brands(spark: SparkSession, data_dir: str) -> BrandDictionary:
    """Load the manually curated brand list as a `BrandDictionary`."""
    return BrandDictionary(read_table(spark, data_dir, "brand_names"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price, weight, unit and unit price from raw records, and strip size and brand from product names."""
    records = repartition_for_parsing(
        read_table(spark, data_dir, "raw_products").drop("run_at")
    )
    return clean_records(records, read_brands(spark, data_dir))


def clean_products_strict(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fail_on_bad_price: bool = False,
) -> DataFrame:
    """Publish each (run, category) batch to `clean_products` only if all its prices parse, and return batch statuses.

    Records with invalid prices are written to `quarantine`. If `fail_on_bad_price` is set, the job instead
    raises `ValueError` for the first such record, before writing any output.
    """
    target, records = resolve_output_folder(spark, target), repartition_for_parsing(
        read_table(spark, data_dir, "raw_products")
    )
    batches = materialize(validate_batches(records))
    if fail_on_bad_price and (
        first_rejected := batches.filter("NOT accepted").orderBy("first_bad_id").first()
    ):
        raise ValueError(
            f"Record {first_rejected.first_bad_id} has the bad price {first_rejected.first_bad_price!r}"
        )
    accepted_records = records.join(batches.filter("accepted"), BATCH_KEY, "semi")
    clean_table, _ = run_concurrently(
        spark,
        lambda: write_table(
            clean_records(accepted_records, read_brands(spark, data_dir)),
            f"{target}/clean_products",
        ),
        lambda: write_table(records.filter(has_bad_price()), f"{target}/quarantine"),
    )
    published_counts = (
        clean_table.read().groupBy(*BATCH_KEY).count().toDF(*BATCH_KEY, "published")
    )
    return batches.join(published_counts, BATCH_KEY, "left").fillna(0, ["published"])


def price_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's price text into its format and per-pack price, handling pence and multi-buy offers."""
    return with_pack_price(read_table(spark, data_dir, "raw_products")).select(
        "record_id", "price_form", "pounds"
    )


def pack_size_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each catalog product's size into grams, millilitres or items, handling decimals and multipacks."""
    sized_products = with_pack_size(
        repartition_for_parsing(read_table(spark, data_dir, "product_catalog"))
    )
    return sized_products.select(
        "product_id", "packs", "quantity", "base_unit", "found_in"
    )


def corrected_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices per kilogram, litre or item, and flag whether basic cleaning parses price and size correctly."""
    priced_records = with_shelf_unit_price(
        repartition_for_parsing(read_table(spark, data_dir, "raw_products"))
    )
    return priced_records.select(
        "record_id", "pounds", "quantity", "base_unit", "unit_price", "plain_reading"
    )


def brand_dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which brand list entries never match the catalog and which mostly match inside ordinary words."""
    catalog = repartition_for_parsing(read_table(spark, data_dir, "product_catalog"))
    return audit_dictionary(catalog, read_table(spark, data_dir, "brand_names"))


def brand_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog product's brand and its name with brands removed."""
    attributed_products = attribute_brands(
        repartition_for_parsing(read_table(spark, data_dir, "product_catalog")),
        read_brands(spark, data_dir),
    )
    return attributed_products.select(
        "product_id", "brand", "removals", "inside_word", "plain_name"
    )


def approx_brand_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing brands: frequent first words of product names that do not start any known brand."""
    return find_brand_candidates(
        read_table(spark, data_dir, "raw_products"),
        read_table(spark, data_dir, "brand_names"),
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's product count and coverage of the requested categories."""
    return summarize_runs(
        read_table(spark, data_dir, "raw_products"),
        read_table(spark, data_dir, "requested_categories"),
    )


def field_error_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields, unparseable prices and duplicate records per run and category."""
    return count_field_errors(read_table(spark, data_dir, "raw_products"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or repriced in each daily snapshot."""
    return diff_snapshots(
        repartition_for_parsing(read_table(spark, data_dir, "raw_products"))
    )
