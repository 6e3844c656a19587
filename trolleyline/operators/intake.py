"""Select the fetches that a run uses and find the pages that it is still missing.

A crawl covers one category of one retailer on one day. Its first page declares the page count, and for
each page the latest fetch that returned HTML is used. Selection uses an aggregate followed by a join instead
of a window, so a frequently refetched page or a very large category does not overload a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.counts import parse_first_count, parse_digits_only_count
from trolleyline.functions.markup import Page
from trolleyline.functions.urls import (
    build_page_url,
    extract_url_category,
    extract_url_page_no,
)
from trolleyline.operators.elements import PageColumn, parse_pages
from trolleyline.operators.joins import skew_join_aggregate
from trolleyline.sources.specs import RetailerSpec, Specs
from trolleyline.workspace import materialize

CRAWL_KEY = ["retailer", "scrape_date", "category"]
PAGE_KEY = [*CRAWL_KEY, "page_no"]

# A misparsed count can declare millions of pages, so a crawl's page numbers are generated in blocks of this size.
PAGES_PER_BLOCK = 10_000


def _extract_count_text(page: Page, spec: RetailerSpec) -> str | None:
    nodes = page.find(spec.count_sel)
    return (
        page.value(
            nodes[0 if spec.count_rule == "first_digits" else -1], spec.count_sel
        )
        if nodes
        else None
    )


COUNT_TEXT = PageColumn("count_text string", _extract_count_text)

# Base schema of a parsed fetch, excluding any additional columns that a job extracts from the page.
FETCH_COLUMNS = (
    "page_id bigint, retailer string, scrape_date date, category string, page_no int, fetched_at timestamp, "
    f"landed boolean, {COUNT_TEXT.definition}"
)


def with_category_and_page_no(pages: DataFrame) -> DataFrame:
    """Add the `category` and `page_no` extracted from each URL."""
    return pages.withColumns(
        {"category": extract_url_category("url"), "page_no": extract_url_page_no("url")}
    )


def read_fetches(
    pages: DataFrame, specs: Specs, *columns: PageColumn, first_pages_only: bool = False
) -> DataFrame:
    """Return one compact row per fetch: its page key, whether it returned HTML (`landed`), and the parsed columns.

    Pages without a spec or a category are not parsed, since no run can use them.
    """
    should_parse = "spec IS NOT NULL AND category IS NOT NULL" + (
        " AND page_no = 1" if first_pages_only else ""
    )
    fetches = specs.attach(with_category_and_page_no(pages)).selectExpr(
        "page_id",
        *PAGE_KEY,
        "fetched_at",
        "html IS NOT NULL AS landed",
        f"if({should_parse}, html, NULL) AS html",
    )
    return parse_pages(fetches, specs, *columns)


def with_declared_count(crawls: DataFrame, specs: Specs) -> DataFrame:
    """Add `declared_count`, `defaulted` and `last_page`, parsed from `count_text` using the retailer's count rule."""
    uses_first_digits = F.expr("spec.count_rule = 'first_digits'")
    parsed_count = F.when(uses_first_digits, parse_first_count("count_text")).otherwise(
        parse_digits_only_count("count_text")
    )
    return (
        specs.attach(crawls)
        .withColumn("number", parsed_count)
        .selectExpr(
            *crawls.columns,
            "coalesce(number, 1) AS declared_count",
            "number IS NULL AS defaulted",
            "if(spec.paged, coalesce(number, 1), 1) AS last_page",
        )
    )


def filter_requested_categories(
    df: DataFrame, specs: Specs, requested: DataFrame
) -> DataFrame:
    """Keep rows whose retailer has a spec and whose category was requested for that retailer."""
    return df.filter(F.col("retailer").isin(*specs.by_retailer)).join(
        requested, ["retailer", "category"], "semi"
    )


@dataclass(frozen=True)
class Intake:
    """The fetches of a set of runs, parsed once, with queries for their crawls, pages and statuses."""

    fetches: DataFrame
    specs: Specs
    requested: DataFrame

    @classmethod
    def of(
        cls,
        pages: DataFrame,
        specs: Specs,
        requested: DataFrame,
        *columns: PageColumn,
        first_pages_only: bool = False,
    ) -> "Intake":
        """Parse `pages` in a single pass, extracting only the count text and the given columns."""
        fetches = read_fetches(
            pages, specs, COUNT_TEXT, *columns, first_pages_only=first_pages_only
        )
        return cls(materialize(fetches), specs, requested)

    def crawls(self) -> DataFrame:
        """Return each requested crawl with its declared count. It is `broken` if all its first-page fetches failed."""
        crawls = self.fetches.groupBy(*CRAWL_KEY).agg(
            *exprs(
                "max(struct(fetched_at, page_id, count_text)) FILTER (WHERE page_no = 1 AND landed) AS first_page",
                "bool_or(page_no = 1) AS opened",
            )
        )
        crawls = filter_requested_categories(
            crawls, self.specs, self.requested
        ).selectExpr(
            *CRAWL_KEY,
            "first_page.page_id AS first_page_id",
            "first_page.count_text",
            "opened AND first_page IS NULL AS broken",
        )
        return with_declared_count(crawls, self.specs)

    def used_pages(self) -> DataFrame:
        """Return the latest successful fetch of each declared page of a requested crawl."""
        used = skew_join_aggregate(
            self._newest_fetches(), self.crawls(), CRAWL_KEY
        ).filter("page_no BETWEEN 1 AND last_page")
        return self.fetches.join(used, "page_id", "semi")

    def statuses(self) -> DataFrame:
        """Return every fetch with its `status`: the first matching exclusion reason, or `used`."""
        fetches = self.fetches.join(
            self._newest_fetches().selectExpr("page_id", "true AS newest"),
            "page_id",
            "left",
        )
        return skew_join_aggregate(
            fetches, self.crawls().select(*CRAWL_KEY, "last_page"), CRAWL_KEY, "left"
        ).selectExpr(
            "page_id",
            *PAGE_KEY,
            """CASE WHEN category IS NULL THEN 'bad_url'
                    WHEN last_page IS NULL THEN 'not_requested'
                    WHEN NOT landed THEN 'failed'
                    WHEN newest IS NULL THEN 'superseded'
                    WHEN page_no NOT BETWEEN 1 AND last_page THEN 'out_of_range'
                    ELSE 'used' END AS status""",
        )

    def runs(self) -> DataFrame:
        """Return each fetched retailer and scrape date with its `spec`, excluding retailers that have none."""
        return self.specs.attach(
            self.fetches.select("retailer", "scrape_date").distinct()
        ).filter("spec IS NOT NULL")

    def planned_pages(self) -> DataFrame:
        """Return every page that each run should have fetched, with its URL."""
        block_end = f"least(last_page, block_start + {PAGES_PER_BLOCK - 1})"
        return (
            self.runs()
            .join(self.requested.distinct(), "retailer")
            .join(self.crawls(), CRAWL_KEY, "left")
            .selectExpr(
                *CRAWL_KEY, "spec.url_template", "coalesce(last_page, 1) AS last_page"
            )
            .filter("last_page >= 1")
            .selectExpr(
                "*",
                f"explode(sequence(1, last_page, {PAGES_PER_BLOCK})) AS block_start",
            )
            .repartition(
                self.fetches.sparkSession.sparkContext.defaultParallelism,
                *CRAWL_KEY,
                "block_start",
            )
            .selectExpr("*", f"explode(sequence(block_start, {block_end})) AS page_no")
            .withColumn(
                "url", build_page_url("url_template", "category", F.col("page_no"))
            )
            .select(*PAGE_KEY, "last_page", "url")
        )

    def missing_pages(self) -> DataFrame:
        """Return the planned pages that have no successful fetch, with the number of failed attempts."""
        attempts = self.fetches.groupBy(*PAGE_KEY).agg(
            *exprs("count(*) AS attempts", "bool_or(landed) AS landed")
        )
        return (
            self.planned_pages()
            .join(attempts, PAGE_KEY, "left")
            .filter("landed IS NOT TRUE")
            .selectExpr(
                *PAGE_KEY,
                "last_page",
                "url",
                "if(attempts IS NULL, 'not_fetched', 'failed') AS reason",
                "coalesce(attempts, 0) AS attempts",
            )
        )

    def _newest_fetches(self) -> DataFrame:
        latest_page_id = F.expr("max(struct(fetched_at, page_id)).page_id AS page_id")
        return self.fetches.filter("landed").groupBy(*PAGE_KEY).agg(latest_page_id)
