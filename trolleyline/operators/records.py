"""Assemble product records from each page's field lists according to the retailer's spec, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.markup import Page, Selector
from trolleyline.functions.text import normalise_whitespace
from trolleyline.operators.elements import PageColumn
from trolleyline.sources.specs import RetailerSpec, Specs

# Maps each record column to the role of the selector that populates it.
FIELD_ROLES = {"product_name": "name", "price": "price", "weight": "weight"}


def _extract_field_lists(page: Page, spec: RetailerSpec) -> tuple:
    tiles = page.find(spec.tile_sel) if spec.assembly == "tile" else None

    def extract_values(selector: Selector) -> list[str | None]:
        nodes = (
            page.find(selector) if tiles is None else page.first_inside(tiles, selector)
        )
        return [page.value(node, selector) for node in nodes]

    return tuple(
        selector and extract_values(selector)
        for selector in (spec.name_sel, spec.price_sel, spec.weight_sel)
    )


# Each array has one entry per tile, or per selector match when fields are zipped by position. Missing values are null.
FIELDS = PageColumn(
    "fields struct<name: array<string>, price: array<string>, weight: array<string>>",
    _extract_field_lists,
)


def with_record_count(pages: DataFrame, specs: Specs) -> DataFrame:
    """Add the `spec` and the number of `records` that each page's `fields` yield.

    Zipping by position truncates to the shortest list. In that mode, a match without its attribute sets
    `missing_attribute` and drops all of the page's records, since the affected product cannot be identified.
    """
    has_null_value = "exists(concat(fields.name, fields.price, coalesce(fields.weight, array())), value -> value IS NULL)"
    min_length = "least(array_size(fields.name), array_size(fields.price), array_size(fields.weight))"
    return (
        specs.attach(pages)
        .selectExpr(
            "*", f"spec.assembly = 'zip' AND {has_null_value} AS missing_attribute"
        )
        .selectExpr("*", f"if(missing_attribute, 0, {min_length}) AS records")
    )


def assemble_records(pages: DataFrame, specs: Specs) -> DataFrame:
    """Return one row per product, with the page's columns, `record_no`, and the three fields as strings."""
    entries = "arrays_zip(fields.name, fields.price, coalesce(fields.weight, array()))"
    named_entries = (
        f"cast({entries} AS array<struct<name: string, price: string, weight: string>>)"
    )

    def normalise_field(role: str) -> Column:
        value, spacing, fallback = exprs(
            f"entry.{role}", f"spec.{role}_sel.spacing", f"spec.{role}_sel.fallback"
        )
        return F.coalesce(normalise_whitespace(value, spacing), fallback)

    page_columns = [name for name in pages.columns if name != "fields"]
    return (
        with_record_count(pages, specs)
        .selectExpr(
            *page_columns,
            "spec",
            f"posexplode(slice({named_entries}, 1, records)) AS (position, entry)",
        )
        .withColumns(
            {name: normalise_field(role) for name, role in FIELD_ROLES.items()}
        )
        .selectExpr(*page_columns, "position + 1 AS record_no", *FIELD_ROLES)
    )
