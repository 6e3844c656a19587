"""Streaming jobs that ingest listing pages into the lake and monitor fetch health and crawl progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.dates import utc_date
from trolleyline.operators.elements import PageColumn, parse_pages
from trolleyline.operators.intake import (
    COUNT_TEXT,
    CRAWL_KEY,
    FETCH_COLUMNS,
    PAGE_KEY,
    filter_requested_categories,
    read_fetches,
    with_declared_count,
)
from trolleyline.operators.joins import skew_join_aggregate
from trolleyline.operators.records import FIELDS, assemble_records, with_record_count
from trolleyline.sources.lake import RUN_PARTITION_COLUMNS, LakeTable
from trolleyline.sources.specs import Specs
from trolleyline.streaming.batches import BatchLog, Landing, landed, run_batches
from trolleyline.workspace import run_concurrently, materialize

HAS_NAMES = PageColumn(
    "has_names boolean", lambda page, spec: bool(spec and page.find(spec.name_sel))
)


def load_pages(
    spark: SparkSession, landing: Landing | str, target: str, specs: Specs
) -> DataFrame:
    """Append records from new pages to `products`, log unusable pages to `errors`, and return `products`.

    Pages are processed independently, so refetches also produce records. Readers can deduplicate using `fetched_at`
    and `page_no`.
    """
    products_log = BatchLog(
        spark,
        f"{target}/products",
        "page_id bigint, record_no int, retailer string, scrape_date date, fetched_at timestamp, category string, "
        "page_no int, product_name string, price string, weight string",
        RUN_PARTITION_COLUMNS,
    )
    errors_log = BatchLog(
        spark,
        f"{target}/errors",
        "page_id bigint, retailer string, scrape_date date, problem string",
    )
    problem_expr = """CASE WHEN category IS NULL THEN 'bad_url'
                      WHEN spec IS NULL THEN 'no_spec'
                      WHEN NOT landed THEN 'failed'
                      WHEN missing_attribute THEN 'missing_attribute'
                      WHEN records = 0 THEN 'no_records' END AS problem"""

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        fetches = materialize(read_fetches(pages, specs, FIELDS))
        error_pages = (
            with_record_count(fetches, specs)
            .selectExpr("*", problem_expr)
            .filter("problem IS NOT NULL")
        )
        records = assemble_records(fetches, specs)
        run_concurrently(
            spark,
            lambda: products_log.add(records, batch_id),
            lambda: errors_log.add(error_pages, batch_id),
        )

    run_batches(landed(spark, landing, "listing_pages"), target, process_batch)
    return products_log.read()


def monitor_fetch_health(
    spark: SparkSession, landing: Landing | str, target: str, specs: Specs
) -> DataFrame:
    """Update and return `health`: fetches that failed or had no product names, per retailer and one-hour sliding window.

    Each batch appends to the `counts` log, and the affected date partitions are re-aggregated from that log.
    Problems therefore surface before a window closes, no window state is held in memory, and late data always counts.
    """
    counts_schema = "retailer string, window_start timestamp, fetches bigint, failed bigint, nameless bigint"
    counts_log = BatchLog(
        spark, f"{target}/counts", f"{counts_schema}, window_date date", ["window_date"]
    )
    health_schema = f"{counts_schema}, unhealthy boolean, window_date date"
    health_table = LakeTable.declare(
        spark, f"{target}/health", health_schema, ["window_date"]
    )

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        counts = materialize(
            parse_pages(
                pages.select("retailer", "fetched_at", "html"), specs, HAS_NAMES
            )
            .groupBy(
                "retailer",
                F.window("fetched_at", "60 minutes", "15 minutes")["start"].alias(
                    "window_start"
                ),
            )
            .agg(
                F.expr("count(*) AS fetches"),
                F.expr("count_if(has_names IS NULL) AS failed"),
                F.expr("count_if(NOT has_names) AS nameless"),
            )
            .withColumn("window_date", utc_date("window_start"))
        )
        counts_log.add(counts, batch_id)
        health_table.replace(
            counts_log.table.read_partitions_of(counts)
            .groupBy("retailer", "window_start", "window_date")
            .agg(
                *(F.sum(name).alias(name) for name in ("fetches", "failed", "nameless"))
            )
            .selectExpr("*", "5 * (failed + nameless) >= fetches AS unhealthy")
        )

    run_batches(landed(spark, landing, "listing_pages"), target, process_batch)
    return health_table.read().drop("window_date")


def compute_crawl_progress(fetches: DataFrame, specs: Specs) -> DataFrame:
    """Return how many of each crawl's declared pages have arrived and, if all have, the completion time."""
    pages = materialize(
        fetches.groupBy(*PAGE_KEY).agg(
            *exprs(
                "count(*) AS fetches",
                "min(fetched_at) FILTER (WHERE landed) AS landed_at",
                "max_by(count_text, struct(fetched_at, page_id)) FILTER (WHERE landed AND page_no = 1) AS count_text",
            )
        )
    )
    crawls = with_declared_count(
        pages.groupBy(*CRAWL_KEY).agg(F.expr("max(count_text) AS count_text")), specs
    )
    return (
        skew_join_aggregate(pages, crawls.select(*CRAWL_KEY, "last_page"), CRAWL_KEY)
        .selectExpr(
            "*", "if(page_no BETWEEN 1 AND last_page, landed_at, NULL) AS in_at"
        )
        .groupBy(*CRAWL_KEY, "last_page")
        .agg(
            *exprs(
                "count(in_at) AS pages_in",
                "sum(fetches) AS fetches",
                "count(in_at) = last_page AS is_complete",
                "if(count(in_at) = last_page, max(in_at), NULL) AS completed_at",
            )
        )
    )


def track_crawl_progress(
    spark: SparkSession,
    landing: Landing | str,
    target: str,
    specs: Specs,
    requested_categories: DataFrame,
) -> DataFrame:
    """Update and return the `progress` table. Pages may arrive out of order.

    Each page is parsed once into a row of the `fetches` log. The run partitions affected by a batch are then
    re-aggregated from that log, because a refetched first page can change the expected page count.
    """
    fetch_log = BatchLog(
        spark, f"{target}/fetches", FETCH_COLUMNS, RUN_PARTITION_COLUMNS
    )
    progress_table = LakeTable.declare(
        spark,
        f"{target}/progress",
        "retailer string, scrape_date date, category string, last_page int, pages_in bigint, fetches bigint, "
        "is_complete boolean, completed_at timestamp",
        RUN_PARTITION_COLUMNS,
    )

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        fetch_log.add(
            read_fetches(pages, specs, COUNT_TEXT, first_pages_only=True), batch_id
        )
        crawls = compute_crawl_progress(
            fetch_log.table.read_partitions_of(pages), specs
        )
        progress_table.replace(
            filter_requested_categories(crawls, specs, requested_categories)
        )

    run_batches(landed(spark, landing, "listing_pages"), target, process_batch)
    return progress_table.read()
