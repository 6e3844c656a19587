"""Jobs that inspect raw pages: HTML elements, selector matches and data quality issues."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trolleyline.operators.elements import (
    build_element_table,
    extract_headings_and_links,
    evaluate_selectors,
)
from trolleyline.operators.induction import propose_selectors
from trolleyline.operators.layout import (
    DRIFT_THRESHOLD,
    detect_layout_changes,
    compute_tile_coverage,
)
from trolleyline.operators.page_quality import (
    IS_COMPLETE,
    compute_crawl_completeness,
    find_misaligned_pages,
    find_problem_pages,
    find_duplicate_pages,
    with_html,
)
from trolleyline.operators.records import FIELDS, assemble_records
from trolleyline.plans.crawls import read_intake
from trolleyline.plans.extraction import extract_records
from trolleyline.plans.outputs import resolve_output_folder
from trolleyline.sources.lake import RUN_PARTITION_COLUMNS, write_table
from trolleyline.sources.specs import read_specs
from trolleyline.sources.tables import (
    filter_by_runs,
    read_table,
    repartition_for_parsing,
)


def _read_landed_pages(
    spark: SparkSession,
    data_dir: str,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    return repartition_for_parsing(
        filter_by_runs(
            read_table(spark, data_dir, "listing_pages"), retailers, dates
        ).filter("html IS NOT NULL")
    )


def html_elements(
    spark: SparkSession,
    data_dir: str,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Return one row per HTML element of each landed page, so that selectors can be tested without reparsing."""
    elements = build_element_table(
        _read_landed_pages(spark, data_dir, retailers, dates),
        read_specs(spark, data_dir),
    )
    return elements.drop("retailer", "scrape_date")


def selector_matches(
    spark: SparkSession,
    data_dir: str,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Count the matches of each retailer's selectors per page, with the first and last matched value."""
    return evaluate_selectors(
        _read_landed_pages(spark, data_dir, retailers, dates),
        read_specs(spark, data_dir),
    )


def selector_coverage(
    spark: SparkSession,
    data_dir: str,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Compute the fraction of each run's tiles that each field selector matches."""
    intake = read_intake(spark, data_dir, FIELDS, retailers=retailers, dates=dates)
    return compute_tile_coverage(intake.used_pages(), intake.specs)


def selector_induction(
    spark: SparkSession,
    data_dir: str,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Propose tile, name, price and weight selectors for each retailer and day, and compare them with its spec."""
    return propose_selectors(
        _read_landed_pages(spark, data_dir, retailers, dates),
        read_specs(spark, data_dir),
    )


def site_headings_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's heading and links, to discover the category URLs of a site that has no spec."""
    return extract_headings_and_links(
        repartition_for_parsing(read_table(spark, data_dir, "pages"))
    )


def layout_drift(
    spark: SparkSession, data_dir: str, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Detect tag and class combinations added or removed between a retailer's runs, which may indicate a redesign."""
    return detect_layout_changes(_read_landed_pages(spark, data_dir), threshold)


def category_completeness(
    spark: SparkSession,
    data_dir: str,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Compare the extracted product count of each single-page category with the total declared on its page."""
    unpaginated_retailers = [
        spec.retailer
        for spec in read_specs(spark, data_dir, retailers)
        if not spec.paged
    ]
    intake = read_intake(
        spark, data_dir, FIELDS, retailers=unpaginated_retailers, dates=dates
    )
    return compute_crawl_completeness(intake, extract_records(intake))


def page_errors(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Write used pages that failed extraction, had no products or were truncated to `quarantine`, with their HTML."""
    intake = read_intake(
        spark, data_dir, FIELDS, IS_COMPLETE, retailers=retailers, dates=dates
    )
    fetches = filter_by_runs(
        read_table(spark, data_dir, "listing_pages"), retailers, dates
    )
    pages = with_html(find_problem_pages(intake.used_pages(), intake.specs), fetches)
    quarantine = write_table(
        pages,
        f"{resolve_output_folder(spark, target)}/quarantine",
        RUN_PARTITION_COLUMNS,
        covering=intake.fetches,
    )
    return filter_by_runs(quarantine.read(), retailers, dates).drop("html")


def zip_misaligned_pages(
    spark: SparkSession,
    data_dir: str,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Find pages where pairing fields by position drops records or assigns the wrong price or weight to a product."""
    positional_retailers = [
        spec.retailer
        for spec in read_specs(spark, data_dir, retailers)
        if spec.assembly == "zip"
    ]
    return find_misaligned_pages(
        read_intake(
            spark, data_dir, FIELDS, retailers=positional_retailers, dates=dates
        ).used_pages()
    )


def repeated_page_content(
    spark: SparkSession,
    data_dir: str,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Find pages whose products duplicate those of an earlier page."""
    intake = read_intake(spark, data_dir, FIELDS, retailers=retailers, dates=dates)
    return find_duplicate_pages(assemble_records(intake.used_pages(), intake.specs))
