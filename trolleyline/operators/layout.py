"""Detect layout drift in a retailer's pages.

A signature is an element's tag combined with the words of its class attribute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.markup import Page
from trolleyline.functions.text import collapse
from trolleyline.operators.elements import PageColumn, parse_pages
from trolleyline.sources.specs import RetailerSpec, Specs
from trolleyline.workspace import materialize

DRIFT_THRESHOLD = 0.3


def _extract_classed_tags(page: Page, _: RetailerSpec | None) -> list[tuple]:
    return list(
        {
            (tag, page.attributes(node).get("class", ""))
            for node, tag in enumerate(page.tags)
        }
    )


CLASSED_TAGS = PageColumn(
    "tags array<struct<tag: string, class_attr: string>>", _extract_classed_tags
)


def detect_layout_changes(
    pages: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Return signatures whose share of a retailer's pages changed by at least `threshold` since its previous scrape."""

    def build_signature(element: Column) -> Column:
        return F.struct(
            element["tag"].alias("tag"),
            collapse(element["class_attr"]).alias("class_words"),
        )

    # Append one null signature per page so that the same aggregation also yields the page count.
    signature_counts = materialize(
        parse_pages(
            pages.filter("html IS NOT NULL").select("retailer", "scrape_date", "html"),
            None,
            CLASSED_TAGS,
        )
        .withColumn("signatures", F.transform("tags", build_signature))
        .selectExpr(
            "retailer",
            "scrape_date",
            "inline(array_append(array_distinct(signatures), NULL))",
        )
        .groupBy("retailer", "scrape_date", "tag", "class_words")
        .count()
    )
    daily_page_counts = signature_counts.filter("tag IS NULL").selectExpr(
        "retailer",
        "scrape_date",
        "count AS pages",
        "lag(scrape_date) OVER (PARTITION BY retailer ORDER BY scrape_date) AS day_before",
        "lead(scrape_date) OVER (PARTITION BY retailer ORDER BY scrape_date) AS day_after",
    )
    return (
        signature_counts.filter("class_words != ''")
        .join(daily_page_counts, ["retailer", "scrape_date"])
        .selectExpr(
            "retailer",
            "tag",
            "class_words",
            """stack(2, day_before, scrape_date, 0d, count / pages, scrape_date, day_after, count / pages, 0d)
               AS (previous_date, scrape_date, previous_share, page_share)""",
        )
        .filter("previous_date IS NOT NULL AND scrape_date IS NOT NULL")
        .groupBy("retailer", "scrape_date", "tag", "class_words", "previous_date")
        .agg(
            *exprs(
                "max(previous_share) AS previous_share", "max(page_share) AS page_share"
            )
        )
        .filter(F.expr("round(abs(page_share - previous_share), 6)") >= threshold)
        .selectExpr("*", "if(page_share > previous_share, 'rose', 'fell') AS trend")
    )


def compute_tile_coverage(pages: DataFrame, specs: Specs) -> DataFrame:
    """Compute, for each run and field selector, the share of tiles in which the selector finds a value.

    `pages` must include the `fields` column used to assemble records. A day-over-day drop in coverage
    identifies the selector that a site redesign broke.
    """
    stack_args = ", ".join(
        f"'{role}', fields.{role}" for role in ("name", "price", "weight")
    )
    return (
        specs.attach(pages)
        .filter("spec.assembly = 'tile'")
        .selectExpr(
            "retailer", "scrape_date", f"stack(3, {stack_args}) AS (selector, found)"
        )
        .filter("array_size(found) > 0")
        .groupBy("retailer", "scrape_date", "selector")
        .agg(
            *exprs(
                "sum(size(found)) AS tiles",
                "sum(size(array_compact(found))) AS tiles_with_field",
            )
        )
        .selectExpr("*", "tiles_with_field / tiles AS coverage")
    )
