"""Tests for lake tables written by one Spark session and queried by table name from another."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    data_files,
    day,
    snapshot_file_stats,
    make_df,
    make_timestamp,
    to_tuples,
    unreadable,
)
from trolleyline.cli import main
from trolleyline.plans.lake import lake_statistics, get_raw_lakes


def record(record_id, retailer, day_offset, price="£1"):
    return (
        record_id,
        retailer,
        day(day_offset),
        make_timestamp(day_offset),
        "tea",
        "Tea",
        price,
        None,
    )


RECORDS = [record(1, "007", 0)] * 2 + [
    record(2, "007", 0, None),
    record(3, "a/b", 1, ""),
    record(4, "", 1),
]


@pytest.fixture(params=["local", "mounted"])
def lakes(request, spark, tmp_path, mounted):
    """Yield the writer's records table and the same table registered in a new session."""
    lake_dir = tmp_path / "the shop's lakes"
    writer_table = get_raw_lakes(spark, str(lake_dir))[0].lake.append(
        make_df(spark, "raw_products", RECORDS)
    )
    named_table = get_raw_lakes(
        spark.newSession(),
        mounted(lake_dir) if request.param == "mounted" else str(lake_dir),
    )[0].attach()
    yield writer_table, named_table
    spark.sql("DROP TABLE IF EXISTS records")


def test_sql_query_uses_declared_schema_and_prunes_partitions(lakes):
    writer_table, named_table = lakes
    with unreadable(
        data_files(writer_table.path) - data_files(f"{writer_table.path}/retailer=007")
    ):
        result_df = named_table.lake.spark.sql(
            "SELECT * FROM records WHERE scrape_date < DATE'2024-01-02'"
        )
        assert_same_rows(result_df.select(writer_table.schema.names), RECORDS[:3])


def test_refresh_scans_only_new_or_changed_partitions_and_drops_missing_ones(
    spark, lakes, tmp_path
):
    writer_table, named_table = lakes
    unchanged_files = data_files(f"{writer_table.path}/retailer=007")
    writer_table.append(
        make_df(spark, "raw_products", [record(5, "007", 2), record(6, "", 1, None)])
    )
    Path(writer_table.path, "retailer=a%2Fb").rename(tmp_path / "archive")
    with unreadable(unchanged_files):
        stats_df = lake_statistics(named_table.refresh())
    assert_same_rows(
        stats_df.drop("data_bytes"),
        [
            ("records", "007", day(0), "attach", 3, 1, 2, make_timestamp(0), 1),
            ("records", "", day(1), "attach", 2, 1, 2, make_timestamp(1), 2),
            ("records", "007", day(2), "refresh", 1, 0, 1, make_timestamp(2), 1),
        ],
    )
    assert stats_df.groupBy().sum("data_bytes").first()[0] == sum(
        f.stat().st_size for f in data_files(writer_table.path)
    )
    assert sorted(
        row.record_id for row in named_table.lake.spark.table("records").collect()
    ) == [1, 1, 2, 4, 5, 6]


def test_reattach_refresh_and_detach_do_not_modify_files(lakes):
    writer_table, named_table = lakes
    stats_before = snapshot_file_stats(Path(writer_table.path).parent)
    named_table.attach().refresh().detach()
    assert not named_table.lake.spark.catalog.tableExists("records")
    assert named_table.attach().lake.spark.table("records").count() == len(RECORDS)
    assert snapshot_file_stats(Path(writer_table.path).parent) == stats_before


def test_name_conflict_raises_and_preserves_existing_table(spark, target):
    named_table = replace(get_raw_lakes(spark, target)[0], name="someone_elses")
    named_table.lake.append(make_df(spark, "raw_products", RECORDS))
    spark.range(3).write.saveAsTable(named_table.name)
    for action in (named_table.attach, named_table.refresh, named_table.detach):
        with pytest.raises(ValueError, match="another table"):
            action()
    assert spark.table(named_table.name).count() == 3
    spark.sql(f"DROP TABLE {named_table.name}")


def test_cli_queries_lake_tables(spark, target, monkeypatch):
    monkeypatch.setattr("trolleyline.cli.build_session", spark.newSession)
    get_raw_lakes(spark, target)[0].lake.append(make_df(spark, "raw_products", RECORDS))
    sql = "SELECT count(*) AS stored, (SELECT sum(row_count) FROM lake_statistics) AS counted FROM records"
    main(
        ["query_lakes", "--data", target, "--sql", sql, "--result", f"{target}/answer"]
    )
    spark.sql("DROP TABLE records")
    assert to_tuples(spark.read.parquet(f"{target}/answer")) == [(5, 5)]
