"""One dated CSV export per retailer and day. A rerun replaces it only if it is complete and passes write validation."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolleyline.operators.cleaning import RAW_FIELDS, RUN_KEY
from trolleyline.operators.joins import broadcast_if_small
from trolleyline.operators.offers import MAX_LOST_SHARE, evaluate_candidate_runs
from trolleyline.sources.exports import (
    StagedExports,
    build_dated_key,
    label,
    read_export,
)
from trolleyline.sources.files import get_parent_folder
from trolleyline.sources.lake import RUN_PARTITION_COLUMNS, LakeTable
from trolleyline.sources.publishing import publishing
from trolleyline.sources.tables import SCHEMAS, create_small_df
from trolleyline.workspace import run_concurrently, materialize

EXPORT_COLUMNS = [*RAW_FIELDS, "category"]
JOURNAL_SCHEMA = (
    "retailer string, scrape_date date, run_at timestamp, records bigint, categories bigint, lost_categories bigint, "
    "outcome string, live_run_at timestamp, live_records bigint"
)


def publish_runs(
    records: DataFrame, target: str, max_lost_share: float = MAX_LOST_SHARE
) -> DataFrame:
    """Evaluate the runs in the raw records, publish the accepted ones to `exports`, and return the full `journal`.

    Runs already in the journal are skipped, and records of held runs are quarantined in `held_runs` with the reason.
    All accepted runs are written in one job, then read back and validated against their records. Only then are the
    exports, held runs and journal updated, in a single publication, so they stay consistent if the job fails.
    """
    spark, target = records.sparkSession, target.rstrip("/")
    journal = LakeTable.declare(spark, f"{target}/journal", JOURNAL_SCHEMA)
    held_runs = LakeTable.declare(
        spark,
        f"{target}/held_runs",
        f"{SCHEMAS['raw_products']}, reason string",
        RUN_PARTITION_COLUMNS,
    )
    with publishing(spark, target) as publication:
        counts = records.groupBy(*RUN_KEY, "category").agg(
            F.expr("count(*) AS records")
        )
        candidates = materialize(counts.join(journal.read(), RUN_KEY, "anti"))
        if candidates.isEmpty():
            return journal.read()

        live_counts = _read_live_runs(
            journal.read().join(candidates, list(RUN_PARTITION_COLUMNS), "semi"), target
        )
        outcomes = broadcast_if_small(
            evaluate_candidate_runs(candidates, live_counts, max_lost_share)
        )
        evaluated = records.join(outcomes.select(*RUN_KEY, "reason"), RUN_KEY)
        exports = StagedExports(
            publication,
            evaluated.filter("reason IS NULL").select(
                *EXPORT_COLUMNS, _build_run_label("run_at")
            ),
        )

        read_back = (
            exports.read()
            .selectExpr("label", "1L AS records")
            .union(live_counts.select(_build_run_label("run_at"), "records"))
        )
        live_records = read_back.groupBy("label").agg(
            F.expr("sum(records) AS live_records")
        )
        entries = outcomes.select("*", _build_run_label("live_run_at")).join(
            live_records, "label"
        )
        run_concurrently(
            spark,
            exports.check,
            lambda: journal.append_in(publication, entries.hint("rebalance")),
            lambda: held_runs.append_in(
                publication, evaluated.filter("reason IS NOT NULL")
            ),
        )
        latest_runs = (
            _get_live_runs(outcomes.filter("reason IS NULL"))
            .select(_build_run_label("run_at"), *RUN_PARTITION_COLUMNS)
            .collect()
        )
        exports.publish(
            {
                run_label: f"{target}/{_build_export_key(*partition)}"
                for run_label, *partition in latest_runs
            }
        )
    return journal.read()


def _build_export_key(retailer: str, scrape_date: dt.date) -> str:
    return f"exports/{build_dated_key(retailer, scrape_date, folder=retailer)}"


def _build_run_label(run_at_column: str) -> Column:
    return label(*RUN_PARTITION_COLUMNS, F.unix_micros(run_at_column))


def _get_live_runs(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy(*RUN_PARTITION_COLUMNS).agg(
        F.expr("max(live_run_at) AS run_at")
    )


def _read_live_runs(journal_entries: DataFrame, target: str) -> DataFrame:
    """Count the records per category in previously published exports. Collects one row per export to the driver."""
    spark = journal_entries.sparkSession
    runs = (
        _get_live_runs(journal_entries)
        .selectExpr(*RUN_PARTITION_COLUMNS, "unix_micros(run_at)")
        .collect()
    )
    keys = [
        (_build_export_key(retailer, day), retailer, day, run_at)
        for retailer, day, run_at in runs
    ]
    schema = ", ".join(f"{name} string" for name in EXPORT_COLUMNS)
    exported = read_export(spark, [f"{target}/{key}" for key, *_ in keys], schema)
    counts = (
        exported.groupBy("_metadata.file_path", "category")
        .count()
        .withColumn("folder", get_parent_folder("file_path"))
    )
    join_condition = "substring_index(folder, '/', -1) = substring_index(key, '/', -1) AND endswith(folder, '/' || key)"
    keyed_runs = create_small_df(
        spark, keys, "key string, retailer string, scrape_date date, run_at timestamp"
    )
    return (
        counts.join(keyed_runs, F.expr(join_condition))
        .groupBy(*RUN_KEY, F.expr("coalesce(category, '') AS category"))
        .agg(F.expr("sum(count) AS records"))
    )
