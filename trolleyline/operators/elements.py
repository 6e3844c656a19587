"""Parse HTML into columns and rows. Pages are parsed in the scan stage, so raw HTML is never shuffled."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trolleyline.functions.markup import Page, Selector
from trolleyline.functions.text import collapse, normalise_whitespace
from trolleyline.sources.specs import RetailerSpec, Specs

# Limits how many parsed pages a task holds in memory at once, regardless of the input batch size.
PAGES_PER_BATCH = 128


class PageColumn(NamedTuple):
    """A column's DDL definition and the function that extracts it from a parsed page and optional retailer spec."""

    definition: str
    read: Callable[[Page, RetailerSpec | None], object]


def parse_pages(
    pages: DataFrame, specs: Specs | None, *columns: PageColumn
) -> DataFrame:
    """Replace `html` with the given columns, parsing each page once. The columns are null where `html` is null."""
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    parsed_schema = StructType.fromDDL(
        ", ".join(column.definition for column in columns)
    )
    parsed_arrow_type = pa.struct(to_arrow_schema(parsed_schema))
    extractors = [column.read for column in columns]
    specs_by_retailer = specs.by_retailer if specs else {}

    def parse_page(html: str | None, retailer: str | None) -> tuple | None:
        if html is None:
            return None
        page = Page(html)
        spec = specs_by_retailer.get(retailer)
        return tuple(extract(page, spec) for extract in extractors)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_PER_BATCH):
                chunk = batch.slice(start, PAGES_PER_BATCH)
                retailers = (
                    chunk["retailer"].to_pylist()
                    if specs_by_retailer
                    else [None] * chunk.num_rows
                )
                parsed = pa.array(
                    list(map(parse_page, chunk["html"].to_pylist(), retailers)),
                    parsed_arrow_type,
                )
                chunk = chunk.drop_columns("html")
                yield pa.record_batch(
                    chunk.columns + parsed.flatten(),
                    chunk.schema.names + parsed_schema.names,
                )

    return pages.withColumn("html", F.make_valid_utf8("html")).mapInArrow(
        parse_batches, StructType(passthrough_fields + parsed_schema.fields)
    )


def _extract_elements(page: Page, spec: RetailerSpec | None) -> list[tuple]:
    tile_nodes = set(page.find(spec.tile_sel)) if spec and spec.tile_sel else set()
    scope_ids, rows = {None: None}, []
    for node, (tag, parent) in enumerate(zip(page.tags, page.parents)):
        scope_ids[node] = node + 1 if node in tile_nodes else scope_ids[parent]
        parent_id = None if parent is None else parent + 1
        end_id = page.last_descendants[node] + 1
        rows.append(
            (
                node + 1,
                parent_id,
                end_id,
                scope_ids[node],
                tag,
                page.attributes(node),
                page.own_text(node),
            )
        )
    return rows


ELEMENTS = PageColumn(
    "elements array<struct<node_id: int, parent_id: int, end_id: int, scope_id: int, tag: string, "
    "attrs: map<string, string>, own_text: string>>",
    _extract_elements,
)


def build_element_table(pages: DataFrame, specs: Specs) -> DataFrame:
    """Return one row per HTML element. `end_id` is its last descendant; `scope_id` is the nearest enclosing tile."""
    return (
        parse_pages(
            pages.select("page_id", "retailer", "scrape_date", "html"), specs, ELEMENTS
        )
        .selectExpr("* EXCEPT (elements)", "inline(elements)")
        .selectExpr(
            "page_id",
            "retailer",
            "scrape_date",
            "node_id",
            "parent_id",
            "end_id",
            "scope_id",
            "tag",
            "attrs['class'] AS class_attr",
            "attrs",
            "own_text",
        )
    )


def _evaluate_page_selectors(page: Page, spec: RetailerSpec | None) -> list[tuple]:
    results = []
    for role, selector in spec.selectors().items() if spec else ():
        nodes = page.find(selector)
        missing_attr_count = (
            sum(page.value(node, selector) is None for node in nodes)
            if selector.attr_name
            else 0
        )
        first_and_last = (
            page.value(nodes[index], selector) if nodes else None for index in (0, -1)
        )
        results.append(
            (role, selector.spacing, len(nodes), missing_attr_count, *first_and_last)
        )
    return results


SELECTOR_TRIALS = PageColumn(
    "trials array<struct<selector: string, spacing: string, match_count: bigint, missing_attr: bigint, "
    "first_text: string, last_text: string>>",
    _evaluate_page_selectors,
)


def evaluate_selectors(pages: DataFrame, specs: Specs) -> DataFrame:
    """Return the match count and the first and last value for each page and each of its retailer's selectors."""
    return (
        parse_pages(pages.select("page_id", "retailer", "html"), specs, SELECTOR_TRIALS)
        .selectExpr("page_id", "inline(trials)")
        .withColumns(
            {
                name: normalise_whitespace(F.col(name), F.col("spacing"))
                for name in ("first_text", "last_text")
            }
        )
        .drop("spacing")
    )


def _extract_links(page: Page, _: RetailerSpec | None) -> list[tuple]:
    links, nav_end = [], -1
    for node, tag in enumerate(page.tags):
        if tag == "nav":
            nav_end = max(nav_end, page.last_descendants[node])
        elif tag == "a" and (href := page.attributes(node).get("href")) is not None:
            links.append((len(links) + 1, href, page.text(node), node <= nav_end))
    return links


LINKS = PageColumn(
    "links array<struct<link_no: int, href: string, link_text: string, in_nav: boolean>>",
    _extract_links,
)
HEADING = PageColumn(
    "heading string",
    lambda page, _: next(map(page.text, page.find(Selector("h1"))), None),
)


def extract_headings_and_links(pages: DataFrame) -> DataFrame:
    """Return one row per link with its page's first heading, for sites that have no spec yet."""
    return (
        parse_pages(pages.select("page_id", "html"), None, LINKS, HEADING)
        .withColumn("heading", collapse("heading"))
        .selectExpr("page_id", "inline(links)", "heading")
        .withColumn("link_text", collapse("link_text"))
    )
