"""Extract brands and sub-categories from the filter panel on a category's first page.

The panel is a flat list of checkboxes. Those before the brand heading are sub-categories. All those
after it are classified as brands, so later groups such as dietary filters must be excluded manually.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions.counts import BRACKETED_COUNT, parse_last_bracketed_count
from trolleyline.functions.markup import Page, Selector
from trolleyline.functions.text import trim, trim_end
from trolleyline.operators.elements import PageColumn
from trolleyline.sources.specs import RetailerSpec


@dataclass(frozen=True)
class FacetPanel:
    """Selectors for a retailer's filter panel, plus manual overrides for its brand list."""

    heading: Selector = Selector("span", "exact", "align-left text-capitalize")
    brand_heading: str = " Brand"
    facet: Selector = Selector("h6", "token", "facet-checkbox")
    not_brands: tuple[str, ...] = ("Vegan", "Vegetarian", "Giannis")
    extra_brands: tuple[str, ...] = ("Gianni's",)

    def column(self) -> PageColumn:
        """Return the `panel` page column: the brand heading's node index and each facet's node index and text."""

        def extract_panel(page: Page, _: RetailerSpec) -> tuple:
            brand_heading_nodes = (
                node
                for node in page.find(self.heading)
                if page.text(node) == self.brand_heading
            )
            return next(brand_heading_nodes, None), [
                (node, page.text(node)) for node in page.find(self.facet)
            ]

        return PageColumn(
            "panel struct<marker: int, facets: array<struct<node: int, text: string>>>",
            extract_panel,
        )


def extract_facets(pages: DataFrame) -> DataFrame:
    """Return the kind, label and product count of each facet on first pages that have a brand heading."""
    label = F.regexp_replace("facet.text", BRACKETED_COUNT, "")
    return (
        pages.filter("page_no = 1 AND panel.marker IS NOT NULL")
        .selectExpr("*", "posexplode(panel.facets) AS (position, facet)")
        .selectExpr(
            "*", "if(facet.node < panel.marker, 'sub_category', 'brand') AS kind"
        )
        .withColumn(
            "label",
            F.when(F.expr("kind = 'brand'"), trim_end(label)).otherwise(trim(label)),
        )
        .withColumn("product_count", parse_last_bracketed_count("facet.text"))
        .selectExpr(
            "page_id",
            "position + 1 AS facet_no",
            "scrape_date",
            "category",
            "kind",
            "label",
            "product_count",
        )
    )


def build_facet_dictionary(pages: DataFrame, panel: FacetPanel) -> DataFrame:
    """Return the distinct labels of each kind, with the panel's brand overrides applied."""
    is_excluded_brand = F.expr("kind = 'brand'") & F.col("label").isin(
        *panel.not_brands
    )
    extra_labels = F.explode(F.lit(list(panel.extra_brands)).cast("array<string>"))
    extra_brands = pages.sparkSession.range(1, numPartitions=1).select(
        F.lit("brand"), extra_labels
    )
    return (
        extract_facets(pages)
        .select("kind", "label")
        .distinct()
        .filter(~is_excluded_brand)
        .union(extra_brands)
    )


def pages_without_marker(pages: DataFrame) -> DataFrame:
    """Return the first pages whose facets cannot be classified because the brand heading is missing."""
    return pages.filter("page_no = 1 AND panel.marker IS NULL").select(
        "page_id", "retailer", "scrape_date", "category"
    )
