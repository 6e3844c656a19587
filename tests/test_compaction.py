import math
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    data_files,
    day,
    snapshot_file_stats,
    make_df,
    make_timestamp,
    stopping_after_moves,
    to_tuples,
)
from trolleyline.cli import main
from trolleyline.sources import compaction
from trolleyline.sources.lake import (
    RUN_PARTITION_COLUMNS,
    SORTED_FILE_OPTIONS,
    LakeTable,
)

LOADS = [
    [
        (
            n,
            retailer,
            day(0),
            make_timestamp(),
            "tea",
            [None, " Tea\n"][n % 2],
            "",
            None,
        )
        for n in range(load_index, 40)
        for retailer in retailers
    ]
    for load_index, retailers in enumerate(
        [["007", "a/b", "", "quiet"], ["007", "a/b", ""], ["007"], ["007"]]
    )
]
RECORDS = [record for load in LOADS for record in load]


@pytest.fixture
def lake(spark, target):
    table = LakeTable.like(
        make_df(spark, "raw_products", []), target, RUN_PARTITION_COLUMNS
    )
    for load in LOADS:
        table.append(make_df(spark, "raw_products", load))
    return table


def test_rewrites_only_fragmented_partitions_and_preserves_records(spark, lake):
    untouched_files = data_files(f"{lake.path}/retailer=quiet")
    target_bytes = 3 * next(iter(untouched_files)).stat().st_size
    report_df = compaction.compact_lake(spark, lake.path, target_bytes)

    assert_same_rows(
        report_df.select("retailer", "files_before"),
        [("007", 4), ("a/b", 2), ("", 2), ("quiet", 1)],
    )
    for bytes_before, files_after in to_tuples(
        report_df.select("bytes_before", "files_after")
    ):
        assert files_after <= math.ceil(bytes_before / target_bytes)
    assert_same_rows(lake.read(), RECORDS)
    assert untouched_files < data_files(lake.path) and not list(
        Path(lake.path).glob("_staging*")
    )


@pytest.mark.parametrize("n_moves", [0, 1, 2, 5])
def test_rerun_after_interruption_keeps_each_record_exactly_once(
    spark, lake, monkeypatch, n_moves
):
    with stopping_after_moves(n_moves) as interruptions:
        compaction.compact_lake(spark, lake.path)
    lake.append(make_df(spark, "raw_products", LOADS[-1]))
    monkeypatch.setattr("trolleyline.cli.build_session", lambda: spark)
    main(["compact_lake", "--data", lake.path])
    assert interruptions and len(data_files(f"{lake.path}/retailer=007")) == 1
    assert_same_rows(lake.read(), RECORDS + LOADS[-1])


@pytest.mark.parametrize(
    "spoil", [lambda df: df.distinct(), lambda df: df.replace(" Tea\n", "Tea")]
)
def test_keeps_original_files_when_rewritten_rows_differ(spark, lake, spoil):
    stats_before = snapshot_file_stats(lake.path)
    original_rewrite = compaction._rewrite
    with mock.patch.object(
        compaction, "_rewrite", lambda df, *args: original_rewrite(spoil(df), *args)
    ):
        with pytest.raises(OSError, match="do not hold the rows"):
            compaction.compact_lake(spark, lake.path)
    assert snapshot_file_stats(lake.path) == stats_before


def test_concurrent_append_during_compaction_is_not_lost(spark, lake):
    def append_concurrently(*_):
        lake.append(make_df(spark, "raw_products", LOADS[-1]))

    with mock.patch.object(
        compaction, "check_same_rows", append_concurrently
    ), pytest.raises(OSError, match="came or went"):
        compaction.compact_lake(spark, lake.path)
    assert_same_rows(lake.read(), RECORDS + LOADS[-1])


def test_compacts_externally_written_lake_in_place_on_any_file_system(
    spark, target, mounted
):
    records = [
        (record_id, "a b+é", day(0), make_timestamp(), "tea", None, None, None)
        for record_id in range(3)
    ]
    for record in records:
        pq.write_to_dataset(
            make_arrow_table("raw_products", [record]),
            target,
            list(RUN_PARTITION_COLUMNS),
        )
    partition_dirs = {path.parent for path in Path(target).rglob("*.parquet")}
    report_df = compaction.compact_lake(spark, mounted(target))
    assert to_tuples(report_df.select("files_before", "files_after")) == [(3, 1)]
    assert {path.parent for path in data_files(target)} == partition_dirs
    assert_same_rows(spark.read.parquet(target).select("record_id"), [(0,), (1,), (2,)])


def test_clustering_colocates_categories_and_balances_files_despite_skew(
    spark, target, monkeypatch
):
    monkeypatch.setitem(SORTED_FILE_OPTIONS, "parquet.block.size", "20000")
    records_df = spark.range(60_000).selectExpr(
        "id",
        "'shop' AS retailer",
        "if(id % 3 = 0, 'hot', 'c' || id % 200) AS category",
        "sha1(string(id)) AS name",
    )
    records_df.repartition(3).write.partitionBy("retailer").parquet(target)
    total_bytes = sum(path.stat().st_size for path in data_files(target))
    compaction.compact_lake(
        spark,
        target,
        total_bytes // 6 + 1,
        ["retailer"],
        cluster_by=["category"],
        rewrite_all=True,
    )

    footers = [pq.read_metadata(path) for path in data_files(target)]
    row_group_stats = [
        footer.row_group(n).column(1).statistics
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert [footer.num_rows for footer in footers] == [10_000] * 6
    assert (
        len(row_group_stats) > 60
        and sum(stats.min <= "c50" <= stats.max for stats in row_group_stats) <= 2
    )
    assert_same_rows(spark.read.parquet(target).select(records_df.columns), records_df)


def test_rejects_mismatched_partition_columns(spark, lake):
    with pytest.raises(ValueError, match="also partitioned by scrape_date"):
        compaction.compact_lake(spark, lake.path, partition_by=["retailer"])


def test_skipping_report_counts_files_whose_min_max_range_contains_value(spark, target):
    table = LakeTable.declare(
        spark, target, "retailer string, category string", ["retailer"]
    )
    for categories in (["a", "c"], ["b", "b", None], ["c", "e"], ["d"]):
        table.append(
            make_df(
                spark,
                "retailer string, category string",
                [("007", category) for category in categories],
            )
        )
    assert_same_rows(
        compaction.skipping_report(spark, target, partition_by=["retailer"]),
        [
            ("007", category, record_count, 4, files_scanned)
            for category, record_count, files_scanned in zip(
                "abcde", [1, 2, 2, 1, 1], [1, 2, 2, 2, 1]
            )
        ],
    )
