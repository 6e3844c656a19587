"""Jobs that reconcile each run's planned, fetched and used pages.

In these and the other page jobs, `retailers` and `dates` filter the runs to process. All runs are read by default.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trolleyline.functions.urls import extract_url_category
from trolleyline.operators.elements import PageColumn
from trolleyline.operators.intake import CRAWL_KEY, Intake, with_category_and_page_no
from trolleyline.sources.specs import read_specs
from trolleyline.sources.tables import (
    SCHEMAS,
    filter_by_runs,
    read_table,
    create_small_df,
    repartition_for_parsing,
)


def read_intake(
    spark: SparkSession,
    data_dir: str,
    *columns: PageColumn,
    retailers: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
    first_pages_only: bool = False,
) -> Intake:
    """Build an `Intake` from the fetched pages, extracting the given columns.

    `retailers` and `dates` filter the runs. `categories`, if given, overrides the `requested_categories` table.
    """
    specs = read_specs(spark, data_dir, retailers)
    pages = read_table(spark, data_dir, "listing_pages")
    if categories is None:
        requested_categories = read_table(spark, data_dir, "requested_categories")
    else:
        rows = [(spec.retailer, category) for spec in specs for category in categories]
        requested_categories = create_small_df(
            spark, rows, SCHEMAS["requested_categories"]
        )
        pages = pages.filter(extract_url_category("url").isin(*categories))
    pages = filter_by_runs(pages, retailers, dates)
    requested_categories = filter_by_runs(requested_categories, retailers)
    return Intake.of(
        repartition_for_parsing(pages),
        specs,
        requested_categories,
        *columns,
        first_pages_only=first_pages_only,
    )


def page_url_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the category and page number from each fetched page's URL."""
    return with_category_and_page_no(
        read_table(spark, data_dir, "listing_pages")
    ).select("page_id", "category", "page_no")


def declared_counts(
    spark: SparkSession,
    data_dir: str,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Return the page or product count declared on each crawl's first page, defaulting to 1 if absent."""
    crawls = read_intake(
        spark, data_dir, retailers=retailers, dates=dates, first_pages_only=True
    ).crawls()
    return crawls.select(
        *CRAWL_KEY, "first_page_id", "declared_count", "defaulted", "last_page"
    )


def page_intake(
    spark: SparkSession,
    data_dir: str,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Return the status of every fetch: either used, or the reason it was excluded from its run."""
    return read_intake(
        spark, data_dir, retailers=retailers, dates=dates, first_pages_only=True
    ).statuses()


def crawl_url_plan(
    spark: SparkSession,
    data_dir: str,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Return the URL of every page that each run should fetch."""
    return read_intake(
        spark, data_dir, retailers=retailers, dates=dates, first_pages_only=True
    ).planned_pages()


def missing_pages(
    spark: SparkSession,
    data_dir: str,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Return the planned pages that failed or were never fetched, so they can be retried."""
    return read_intake(
        spark, data_dir, retailers=retailers, dates=dates, first_pages_only=True
    ).missing_pages()
