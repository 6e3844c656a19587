"""Data quality checks on the pages used by runs, covering problems that a scraper would normally only log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.counts import parse_grouped_count
from trolleyline.functions.text import NOT_AVAILABLE, collapse, is_missing
from trolleyline.operators.elements import PageColumn
from trolleyline.operators.intake import CRAWL_KEY, PAGE_KEY, Intake
from trolleyline.operators.joins import (
    skew_join_aggregate,
    salted_join,
    prefilter_by_keys,
)
from trolleyline.operators.records import with_record_count
from trolleyline.sources.specs import Specs
from trolleyline.workspace import materialize

# A page is a duplicate if an earlier page contains at least this share of its product names.
DUPLICATE_PAGE_THRESHOLD = 0.75

IS_COMPLETE = PageColumn(
    "is_whole boolean", lambda page, _: "</html>" in page.html.lower()
)


def _classify_page_problems(
    pages: DataFrame, specs: Specs, else_expr: str
) -> DataFrame:
    problem = f"""CASE WHEN missing_attribute THEN 'missing_attribute'
                       WHEN records = 0 THEN 'no_records'
                       ELSE {else_expr} END"""
    return (
        with_record_count(pages, specs)
        .selectExpr(
            "page_id", *PAGE_KEY, f"{problem} AS problem", "bigint(records) AS records"
        )
        .filter("problem IS NOT NULL")
    )


def find_failed_pages(pages: DataFrame, specs: Specs) -> DataFrame:
    """Return the pages whose `fields` yield no records, with the cause in `problem`."""
    return _classify_page_problems(pages, specs, "NULL")


def find_problem_pages(pages: DataFrame, specs: Specs) -> DataFrame:
    """Return the failed pages, plus those that yielded records but have truncated HTML."""
    return _classify_page_problems(pages, specs, "if(is_whole, NULL, 'cut_short')")


def with_html(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add `html` to a small set of pages, prefiltering `fetches` to avoid shuffling the HTML of other pages."""
    pages = materialize(pages)
    return pages.join(
        prefilter_by_keys(fetches.select("page_id", "html"), pages, "page_id").hint(
            "merge"
        ),
        "page_id",
    )


def find_misaligned_pages(pages: DataFrame) -> DataFrame:
    """Return the pages whose `fields` arrays, which are zipped by position, differ in length."""
    lengths = (
        f"bigint(array_size(fields.{role})) AS {role}s"
        for role in ("name", "price", "weight")
    )
    return (
        pages.selectExpr("page_id", *CRAWL_KEY, *lengths)
        .selectExpr(
            "*",
            """CASE least(names, prices, weights) WHEN names THEN 'name' WHEN prices THEN 'price'
                    ELSE 'weight' END AS shortest""",
            "greatest(names, prices, weights) - least(names, prices, weights) AS lost",
        )
        .filter("lost > 0")
    )


def compute_crawl_completeness(intake: Intake, records: DataFrame) -> DataFrame:
    """Compare the scraped record count with the declared total for each crawl of a retailer without pagination."""
    record_counts = records.groupBy(*CRAWL_KEY).agg(
        *exprs(
            "count(*) AS scraped",
            f"count_if(product_name IS DISTINCT FROM '{NOT_AVAILABLE}') AS named",
        )
    )
    return (
        intake.specs.attach(intake.crawls())
        .filter("NOT spec.paged")
        .withColumn(
            "full_count",
            F.when(F.expr("NOT defaulted"), parse_grouped_count("count_text")),
        )
        .join(record_counts, CRAWL_KEY, "left")
        .fillna(0, ["scraped", "named"])
        .selectExpr(
            *CRAWL_KEY,
            "scraped",
            "named",
            "declared_count",
            "try_divide(scraped, declared_count) AS completeness",
            "full_count",
            "try_divide(named, full_count) AS full_completeness",
        )
    )


def compute_run_statuses(intake: Intake) -> DataFrame:
    """Classify each run as `ok` or, if it has broken crawls, as `failed` or `partial` per the spec's `on_error`."""
    crawl_stats = (
        intake.crawls()
        .groupBy("retailer", "scrape_date")
        .agg(
            *exprs(
                "count(*) AS crawls",
                "count_if(broken) AS broken",
                "min(category) FILTER (WHERE broken) AS first_broken",
            )
        )
    )
    return (
        intake.runs()
        .join(crawl_stats, ["retailer", "scrape_date"], "left")
        .fillna(0, ["crawls", "broken"])
        .selectExpr(
            "* EXCEPT (spec)",
            "CASE WHEN broken = 0 THEN 'ok' WHEN spec.on_error = 'fail' THEN 'failed' ELSE 'partial' END AS status",
        )
    )


def find_duplicate_pages(records: DataFrame) -> DataFrame:
    """Return pages that duplicate the products of an earlier page in their crawl, each with the earliest such page.

    This avoids comparing all pairs of pages. A duplicate must share some number k of its names with the original,
    so the page on which its k-th earliest name first appeared is a lower bound for the original. That bound is
    usually the page itself, and otherwise usually the original. Only the remaining pages need a search.
    """
    name_sets = materialize(
        records.withColumn("name", collapse("product_name"))
        .filter(~is_missing("name"))
        .groupBy("page_id", *PAGE_KEY)
        .agg(F.expr("sort_array(collect_set(name)) AS name_set"))
        .filter("size(name_set) >= 2")
        .selectExpr(
            "*", f"int(ceil({DUPLICATE_PAGE_THRESHOLD} * size(name_set))) AS needed"
        )
    )
    page_names = name_sets.selectExpr(
        "page_id", *PAGE_KEY, "needed", "explode(name_set) AS name"
    )
    name_stats = page_names.groupBy(*CRAWL_KEY, "name").agg(
        *exprs("min(page_no) AS first_page_no", "count(*) AS pages")
    )
    candidates = (
        skew_join_aggregate(page_names, name_stats, [*CRAWL_KEY, "name"])
        .groupBy("page_id", *PAGE_KEY, "needed")
        .agg(
            *exprs(
                "sort_array(collect_list(first_page_no))[needed - 1] AS original_page_no",
                "sort_array(collect_list(struct(pages, name))).name AS rarest_first",
            )
        )
        .filter("original_page_no < page_no")
    )
    originals = name_sets.selectExpr(
        *CRAWL_KEY,
        "page_id AS original_page_id",
        "page_no AS original_page_no",
        "name_set",
    )
    shared_count = (
        "bigint(size(array_intersect(rarest_first, name_set))) AS shared_names"
    )
    scored_candidates = materialize(
        candidates.join(originals, [*CRAWL_KEY, "original_page_no"]).selectExpr(
            "* EXCEPT (name_set)", shared_count
        )
    )
    fallback_matches = _find_original_pages(
        scored_candidates.filter("shared_names < needed"), originals
    )
    return (
        scored_candidates.filter("shared_names >= needed")
        .unionByName(fallback_matches)
        .selectExpr(
            "page_id",
            *PAGE_KEY,
            "original_page_id",
            "original_page_no",
            "bigint(size(rarest_first)) AS names",
            "shared_names",
        )
    )


def _find_original_pages(pages: DataFrame, originals: DataFrame) -> DataFrame:
    """Find each page's earliest original by prefix filtering: an original must contain one of its rarest names."""
    pages = pages.select("page_id", *PAGE_KEY, "needed", "rarest_first")
    rarest_names = "slice(rarest_first, 1, size(rarest_first) - needed + 1)"
    probes = pages.selectExpr("page_id", *PAGE_KEY, f"explode({rarest_names}) AS name")
    deduped_originals = materialize(
        skew_join_aggregate(
            originals, pages.select(*CRAWL_KEY).distinct(), CRAWL_KEY, "semi"
        )
        .groupBy(*CRAWL_KEY, "name_set")
        .agg(F.expr("min(struct(original_page_no, original_page_id)) AS original"))
        .select(*CRAWL_KEY, "original.*", "name_set")
    )
    inverted_index = deduped_originals.selectExpr(
        "* EXCEPT (name_set)", "explode(name_set) AS name"
    )
    pairs = salted_join(
        probes, inverted_index, [*CRAWL_KEY, "name"], "original_page_id"
    ).filter("original_page_no < page_no")
    return (
        pairs.select("page_id", "original_page_id")
        .distinct()
        .join(pages, "page_id")
        .join(deduped_originals.drop(*CRAWL_KEY), "original_page_id")
        .selectExpr(
            "*", "bigint(size(array_intersect(rarest_first, name_set))) AS shared_names"
        )
        .filter("shared_names >= needed")
        .groupBy(*pages.columns)
        .agg(
            F.expr(
                "min(struct(original_page_no, original_page_id, shared_names)) AS original"
            )
        )
        .select(*pages.columns, "original.*")
    )
