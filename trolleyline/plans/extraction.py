"""Jobs that extract product records from raw category pages and publish them."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trolleyline.operators.brands import BrandDictionary
from trolleyline.operators.cleaning import RAW_FIELDS, clean_records
from trolleyline.operators.facets import (
    FacetPanel,
    build_facet_dictionary,
    extract_facets,
    pages_without_marker,
)
from trolleyline.operators.intake import CRAWL_KEY, Intake
from trolleyline.operators.joins import broadcast_if_small
from trolleyline.operators.page_quality import (
    compute_crawl_completeness,
    find_failed_pages,
    compute_run_statuses,
)
from trolleyline.operators.records import FIELDS, assemble_records
from trolleyline.plans.crawls import read_intake
from trolleyline.plans.outputs import resolve_output_folder, report
from trolleyline.sources.exports import build_dated_key, save_snapshots, write_export
from trolleyline.sources.lake import RUN_PARTITION_COLUMNS, write_table
from trolleyline.sources.tables import filter_by_runs
from trolleyline.workspace import run_concurrently, materialize

RECORD_COLUMNS = ["page_id", "record_no", *CRAWL_KEY, *RAW_FIELDS]


def extract_records(intake: Intake, used_pages: DataFrame | None = None) -> DataFrame:
    """Extract product records from the pages used by each run. Pass `used_pages` to avoid recomputing them."""
    return assemble_records(
        intake.used_pages() if used_pages is None else used_pages, intake.specs
    ).selectExpr(*RECORD_COLUMNS)


def positional_pages_to_dated_csv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retailer: str = "ashvane",
    categories: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Pair a retailer's product names, prices and weights by position, and write one CSV per day.

    Each day is written to RETAILER/RETAILER_YYYYMMDD.csv, overwriting any existing file. A day
    without records produces a header-only file.
    """
    intake = read_intake(
        spark,
        data_dir,
        FIELDS,
        retailers=[retailer],
        categories=categories,
        dates=dates,
    )
    records = materialize(extract_records(intake))
    days = dates or [
        day for (day,) in intake.fetches.select("scrape_date").distinct().collect()
    ]
    keys = {
        (retailer, day): build_dated_key(retailer, day, folder=retailer) for day in days
    }
    save_snapshots(
        records, [*RAW_FIELDS, "category"], resolve_output_folder(spark, target), keys
    )
    return records.drop("retailer")


def _export_all_categories(
    intake: Intake, columns: Sequence[str], target: str
) -> DataFrame:
    spark = intake.fetches.sparkSession
    records = materialize(extract_records(intake))
    location, product_count, category_count = run_concurrently(
        spark,
        lambda: write_export(
            records.select(*columns, "category"), f"{target}/products.csv"
        ),
        records.count,
        intake.requested.distinct().count,
    )
    report(
        spark,
        target,
        location=location,
        products=product_count,
        requested_categories=category_count,
    )
    return records


def tile_pages_to_csv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retailer: str = "brackmoor",
    categories: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Extract name and price from each tile of a paginated site, write products.csv, and report the counts."""
    intake = read_intake(
        spark,
        data_dir,
        FIELDS,
        retailers=[retailer],
        categories=categories,
        dates=dates,
    )
    records = _export_all_categories(
        intake, ["product_name", "price"], resolve_output_folder(spark, target)
    )
    return records.drop("retailer", "weight")


def long_pages_to_csv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retailer: str = "corvelle",
    categories: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Extract every tile from single-page categories, and write products.csv and the `completeness` table."""
    target = resolve_output_folder(spark, target)
    intake = read_intake(
        spark,
        data_dir,
        FIELDS,
        retailers=[retailer],
        categories=categories,
        dates=dates,
    )
    records = _export_all_categories(intake, RAW_FIELDS, target)
    write_table(
        compute_crawl_completeness(intake, records),
        f"{target}/completeness",
        RUN_PARTITION_COLUMNS,
        covering=intake.fetches,
    )
    return records.drop("retailer")


def _read_facet_pages(
    spark: SparkSession,
    data_dir: str,
    retailer: str,
    panel: FacetPanel,
    categories: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    filters = {"retailers": [retailer], "categories": categories, "dates": dates}
    return read_intake(
        spark, data_dir, panel.column(), **filters, first_pages_only=True
    ).used_pages()


def facet_counts(
    spark: SparkSession,
    data_dir: str,
    retailer: str = "ashvane",
    panel: FacetPanel = FacetPanel(),
    categories: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Return the product counts that facet panels list per brand and sub-category, by category and day."""
    return extract_facets(
        _read_facet_pages(spark, data_dir, retailer, panel, categories, dates)
    )


def facet_dictionary_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retailer: str = "ashvane",
    panel: FacetPanel = FacetPanel(),
    categories: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Build a dictionary of a retailer's brands and sub-categories from its facet panels.

    Writes `brands` and `sub_categories`, and lists pages without a brand heading in `pages_without_marker`.
    """
    target = resolve_output_folder(spark, target)
    pages = materialize(
        _read_facet_pages(spark, data_dir, retailer, panel, categories, dates)
    )
    labels = materialize(build_facet_dictionary(pages, panel))
    run_concurrently(
        spark,
        lambda: write_table(
            labels.filter("kind = 'brand'").selectExpr("label AS brand"),
            f"{target}/brands",
        ),
        lambda: write_table(
            labels.filter("kind != 'brand'").selectExpr("label AS sub_category"),
            f"{target}/sub_categories",
        ),
        lambda: write_table(
            pages_without_marker(pages), f"{target}/pages_without_marker"
        ),
    )
    return labels


def pages_to_clean_products(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retailer: str = "ashvane",
    dates: Sequence[dt.date] | None = None,
    panel: FacetPanel = FacetPanel(),
) -> DataFrame:
    """Extract and clean one retailer's records, stripping the brand names listed in its facet panels.

    Writes the dictionary to `brands` and the records to `clean_products`, partitioned by date; a rerun overwrites
    its dates. The dictionary is always built from all dates, so a date's output does not depend on the date filter.
    """
    target = resolve_output_folder(spark, target)
    intake = read_intake(
        spark, data_dir, FIELDS, panel.column(), retailers=[retailer], dates=dates
    )
    pages = materialize(intake.used_pages())
    facet_pages = (
        pages if dates is None else _read_facet_pages(spark, data_dir, retailer, panel)
    )
    brands = (
        build_facet_dictionary(facet_pages, panel)
        .filter("kind = 'brand'")
        .selectExpr("label AS brand")
    )
    dictionary = BrandDictionary(write_table(brands, f"{target}/brands").read())
    cleaned_records = clean_records(
        extract_records(intake, pages).drop("retailer"), dictionary
    )
    return write_table(
        cleaned_records,
        f"{target}/clean_products",
        ["scrape_date"],
        covering=intake.fetches,
    ).read()


def all_retailers_to_lake(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Extract each retailer's records into `products` using its spec, and write failed pages to `page_errors`.

    A rerun overwrites only the partitions of the retailers and dates that it reads.
    """
    target = resolve_output_folder(spark, target)
    intake = read_intake(spark, data_dir, FIELDS, retailers=retailers, dates=dates)
    pages = materialize(intake.used_pages())
    runs = intake.runs()
    products_table, _ = run_concurrently(
        spark,
        lambda: write_table(
            extract_records(intake, pages),
            f"{target}/products",
            RUN_PARTITION_COLUMNS,
            covering=runs,
        ),
        lambda: write_table(
            find_failed_pages(pages, intake.specs),
            f"{target}/page_errors",
            RUN_PARTITION_COLUMNS,
            covering=runs,
        ),
    )
    return products_table.read()


def category_error_policy(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retailers: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Publish each run unless a category failed to load and the retailer's error policy is to fail the run.

    Writes the published runs to `products` and the categories that failed to load to `broken_categories`.
    """
    target, run_columns = resolve_output_folder(spark, target), list(
        RUN_PARTITION_COLUMNS
    )
    intake = read_intake(spark, data_dir, FIELDS, retailers=retailers, dates=dates)
    broken_categories = intake.crawls().filter("broken").select(*CRAWL_KEY)
    records, statuses, _ = run_concurrently(
        spark,
        lambda: materialize(extract_records(intake)),
        lambda: materialize(compute_run_statuses(intake)),
        lambda: write_table(
            broken_categories,
            f"{target}/broken_categories",
            run_columns,
            covering=intake.fetches,
        ),
    )
    valid_records = records.join(
        broadcast_if_small(statuses.filter("status = 'failed'").select(run_columns)),
        run_columns,
        "anti",
    )
    published = filter_by_runs(
        write_table(
            valid_records, f"{target}/products", run_columns, covering=statuses
        ).read(),
        retailers,
        dates,
    )
    return (
        statuses.join(
            records.groupBy(*run_columns).count().toDF(*run_columns, "extracted"),
            run_columns,
            "left",
        )
        .join(
            published.groupBy(*run_columns).count().toDF(*run_columns, "published"),
            run_columns,
            "left",
        )
        .fillna(0, ["extracted", "published"])
    )
