"""Parse scraped text into typed prices and sizes. Cleaning needs no shuffle unless the brand list is very large."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.prices import (
    compact_price,
    parse_pack_price,
    plain_price,
    price_form,
    price_per_unit,
)
from trolleyline.functions.sizes import (
    SIZE,
    name_before_digits,
    plain_quantity,
    plain_unit,
    extract_size_multiplier,
    extract_size_number,
    size_unit,
)
from trolleyline.functions.text import (
    NOT_AVAILABLE,
    OUT_OF_STOCK,
    SPACE,
    is_missing,
    trim,
)
from trolleyline.operators.brands import BrandDictionary

RUN_KEY = ["retailer", "scrape_date", "run_at"]
BATCH_KEY = [*RUN_KEY, "category"]
RAW_FIELDS = ["product_name", "price", "weight"]


def has_bad_price() -> Column:
    """Return whether a raw record's price is non-null but cannot be parsed as a number."""
    return F.isnotnull("price") & F.isnull(plain_price("price"))


def clean_records(
    records: DataFrame, brand_dictionary: BrandDictionary, strict: bool = False
) -> DataFrame:
    """Parse `price` and `weight`, add `unit` and `price_per_unit`, and strip the size and brands from the name.

    An unparseable price becomes null; with `strict`, it fails the job with an error that includes the value.
    Other columns pass through unchanged.
    """
    price = plain_price("price")
    if strict:
        price = F.when(
            has_bad_price(),
            F.raise_error(F.format_string("Not a price: '%s'", "price")),
        ).otherwise(price)
    parsed = records.withColumns(
        {
            "product_name": name_before_digits("product_name"),
            "price": price,
            "weight": plain_quantity("weight"),
            "unit": plain_unit("weight"),
        }
    )
    return brand_dictionary.remove_from(
        parsed.withColumn(
            "price_per_unit", price_per_unit(F.col("price"), F.col("weight"))
        )
    )


def validate_batches(records: DataFrame) -> DataFrame:
    """Report the bad price count and first bad price per run and category. A batch with none is `accepted`."""
    return (
        records.withColumn("bad", has_bad_price())
        .groupBy(*BATCH_KEY)
        .agg(
            *exprs(
                "count(*) AS records",
                "count_if(bad) AS bad_prices",
                "min(record_id) FILTER (WHERE bad) AS first_bad_id",
                "min_by(price, record_id) FILTER (WHERE bad) AS first_bad_price",
                "NOT bool_or(bad) AS accepted",
            )
        )
    )


def clean_and_validate_records(
    records: DataFrame, brand_dictionary: BrandDictionary
) -> DataFrame:
    """Clean records, preserve the original text in `raw_*`, and add a rejection `reason` (null if valid)."""
    records_with_raw = records.selectExpr(
        "*", *(f"{name} AS raw_{name}" for name in RAW_FIELDS)
    )
    is_name_missing = (trim("raw_product_name") == NOT_AVAILABLE) | F.expr(
        "coalesce(product_name, '') = ''"
    )
    price_error = F.expr(
        "CASE WHEN price IS NULL THEN 'no_price' WHEN price <= 0 THEN 'bad_price' END"
    )
    return clean_records(records_with_raw, brand_dictionary).withColumn(
        "reason", F.when(is_name_missing, "no_name").otherwise(price_error)
    )


def count_field_errors(records: DataFrame) -> DataFrame:
    """Count missing fields, malformed prices and duplicate records for each run and category."""
    deduplicated = records.groupBy(*BATCH_KEY, *RAW_FIELDS).agg(
        F.expr("count(*) AS copies")
    )
    error_flags = {
        "missing_name": is_missing(trim("product_name")),
        "missing_price": is_missing(trim("price")),
        "missing_weight": is_missing(trim("weight")),
        "out_of_stock": trim("price") == OUT_OF_STOCK,
    }
    is_malformed = F.isnull(plain_price("price")) & F.expr(
        "NOT missing_price AND NOT out_of_stock"
    )
    return (
        deduplicated.withColumns(error_flags)
        .withColumn("malformed_price", is_malformed)
        .groupBy(*BATCH_KEY)
        .agg(
            *exprs(
                "sum(copies) AS records",
                *(
                    f"sum(if({flag}, copies, 0)) AS {flag}"
                    for flag in (*error_flags, "malformed_price")
                ),
                "sum(copies - 1) AS repeats",
            )
        )
    )


def with_pack_price(records: DataFrame) -> DataFrame:
    """Add `price_form` and `pounds`, with support for pence, thousands separators and multi-buy offers."""
    compact_col, form_col = exprs("compact_price", "price_form")
    return (
        records.withColumn("compact_price", compact_price("price"))
        .select("*", _evaluate_once(price_form(compact_col)).alias("price_form"))
        .withColumn("pounds", parse_pack_price(compact_col, form_col))
        .drop("compact_price")
    )


def with_pack_size(products: DataFrame) -> DataFrame:
    """Add `packs`, `quantity`, `base_unit` and `found_in`, parsing the weight and falling back to the name.

    `found_in` records which source was used. All four columns are null if the size is missing or zero.
    """
    normalized_weight = F.regexp_replace(
        "weight", rf"^{SPACE}*+(?i:each){SPACE}*+\z", "1 pack"
    )
    size_matches = F.array(
        F.regexp_extract(normalized_weight, SIZE, 0),
        F.regexp_extract("product_name", SIZE, 0),
    )
    size_parts = {
        "multiplier": extract_size_multiplier("size"),
        "number": extract_size_number("size"),
        "size_unit": size_unit("size"),
    }
    parsed_size_sql = """struct(
        try_cast(multiplier AS bigint) AS packs,
        round(try_cast(multiplier AS double) * number * size_unit.factor, 6) AS quantity,
        size_unit.base_unit,
        if(sizes[0] != '', 'weight', 'name') AS found_in)"""
    return (
        products.withColumn("sizes", size_matches)
        .selectExpr("*", "if(sizes[0] != '', sizes[0], sizes[1]) AS size")
        .withColumns(size_parts)
        .selectExpr("*", f"{parsed_size_sql} AS reading")
        .selectExpr(
            *products.columns, "inline(array(if(reading.quantity > 0, reading, NULL)))"
        )
    )


def with_shelf_unit_price(records: DataFrame) -> DataFrame:
    """Add the `unit_price` per kilogram, litre or item, using the full pack price and pack size parsers.

    For records with a unit price, `plain_reading` reports the result of the simpler parsing in `clean_records`:
    `no_price`, `no_size`, `wrong_size` (e.g. for "1.5L" and "6x330ml") or `right`.
    """
    one_unit_size = F.concat(F.lit("1"), plain_unit("weight"))
    plain_columns = {
        "plain_price": plain_price("price"),
        "plain_size": plain_quantity("weight") * size_unit(one_unit_size).factor,
    }
    return (
        with_pack_size(with_pack_price(records))
        .withColumns(plain_columns)
        .selectExpr(
            *records.columns,
            "pounds",
            "quantity",
            "base_unit",
            "pounds / quantity * if(base_unit = 'item', 1, 1000) AS unit_price",
            """CASE WHEN pounds IS NULL OR quantity IS NULL THEN NULL
                    WHEN plain_price IS NULL THEN 'no_price'
                    WHEN plain_size IS NULL THEN 'no_size'
                    WHEN plain_size != quantity THEN 'wrong_size'
                    ELSE 'right' END AS plain_reading""",
        )
    )


def _evaluate_once(column: Column) -> Column:
    """Wrap a column in a single-row generator so that downstream filters reuse its result instead of recomputing it."""
    return F.explode(F.array(column))
