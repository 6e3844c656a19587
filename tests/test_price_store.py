"""Tests for the bucketed daily price store: shuffle elimination, pruning and correctness under incremental loads."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    data_files,
    day,
    make_df,
    make_timestamp,
    run_sql,
    stopping_after_moves,
    to_tuples,
    unreadable,
)
from trolleyline.operators.alerts import detect_price_alerts
from trolleyline.plans import history, statements
from trolleyline.sources.lake import SORTED_FILE_OPTIONS
from trolleyline.sources.price_store import PriceStore
from trolleyline.sources.tables import read_table

PERIOD_COLUMNS = "product_id bigint, active_from date, active_to date"
JOBS = "price_history_summary price_change_alerts promotion_episodes weekly_price_panel price_trend_forecast"


@pytest.fixture(scope="module")
def store_dir(spark, awkward_dir, tmp_path_factory):
    store_path = str(tmp_path_factory.mktemp("prices") / "a shop's store")
    history.stored_daily_prices(spark, awkward_dir, store_path)
    return store_path


@pytest.mark.parametrize("name", JOBS.split())
def test_job_returns_same_rows_from_store_without_shuffle(
    spark, awkward_dir, store_dir, plan_of, name
):
    result_df = getattr(history, name)(
        spark.newSession(), "no such folder", price_store=store_dir
    )
    assert "Exchange" not in plan_of(result_df)
    assert_same_rows(
        result_df, run_sql(awkward_dir, statements.build_sql_statement(name))
    )


def test_alerts_from_store_avoid_shuffle_and_aggregation_and_leave_no_catalog_table(
    spark, store_dir, plan_of
):
    assert not re.search(
        "Exchange|Aggregate",
        plan_of(detect_price_alerts(PriceStore(spark, store_dir).read())),
    )
    assert not [
        table.name
        for table in spark.catalog.listTables()
        if table.name.startswith("daily_prices")
    ]


def test_late_and_duplicate_sightings_are_merged_despite_interruptions(
    spark, awkward_dir, target, mounted, plan_of
):
    sightings_df = read_table(spark, awkward_dir, "price_history")
    store = PriceStore(spark, mounted(target))
    expected = run_sql(awkward_dir, statements.build_sql_statement("daily_prices"))
    store.add(sightings_df.filter("sighting_id % 2 = 0"))
    initial_files = data_files(target)
    with stopping_after_moves(3) as interruptions:
        store.add(sightings_df.filter("sighting_id % 4 > 0"))
    assert (
        interruptions
        and "Exchange" not in plan_of(detect_price_alerts(store.read()))
        and initial_files < data_files(target)
    )
    assert_same_rows(store.read(), expected)

    with stopping_after_moves(2) as interruptions:
        store.compact()
    assert (
        interruptions
        and "Aggregate" not in plan_of(store.read())
        and len(data_files(target)) == len(initial_files)
    )
    assert_same_rows(store.read(), expected)


def test_compaction_increases_bucket_count_as_store_grows(
    spark, target, monkeypatch, plan_of
):
    def make_batch(start, stop):
        return make_df(
            spark,
            "price_history",
            [
                (0, "a", n, day(0), 1.0 + n, make_timestamp())
                for n in range(start, stop)
            ],
        )

    monkeypatch.setattr("trolleyline.sources.price_store.SIGHTINGS_PER_BUCKET", 100)
    store = (
        PriceStore(spark, target)
        .build(make_batch(0, 200), buckets=2)
        .add(make_batch(200, 400))
    )
    files_before = data_files(target)
    store.compact(max_loads=10)
    assert data_files(target) == files_before

    store.add(make_batch(400, 700)).compact(max_loads=10)
    assert len(data_files(target)) == 7
    store.add(make_batch(700, 710))
    assert "Exchange" not in plan_of(detect_price_alerts(store.read()))
    assert_same_rows(
        store.of_products(make_batch(0, 710)),
        [("a", n, day(0), 1.0 + n) for n in range(710)],
    )
    assert to_tuples(store.of_products(make_batch(77, 78))) == [("a", 77, day(0), 78.0)]


def test_single_product_lookup_prunes_buckets_and_row_groups(
    spark, target, monkeypatch, plan_of
):
    monkeypatch.setitem(SORTED_FILE_OPTIONS, "parquet.block.size", "10000")
    sightings_df = spark.range(200_000).selectExpr(
        "'shop' AS retailer",
        "id % 10000 AS product_id",
        "date_add(DATE'2024-01-01', int(id / 10000)) AS scrape_date",
        "1D + id AS price",
    )
    store = PriceStore(spark, target).build(sightings_df, buckets=8)
    period_df = make_df(spark, PERIOD_COLUMNS, [(77, day(1), day(2))])
    row_group_stats = [
        (path, footer.row_group(index).column(1).statistics)
        for path, footer in (
            (path, pq.read_metadata(path)) for path in data_files(target)
        )
        for index in range(footer.num_row_groups)
    ]
    (bucket_file,) = [
        path
        for path in data_files(target)
        if 77 in pq.read_table(path)["product_id"].to_pylist()
    ]
    assert (
        len(row_group_stats) > 100
        and sum(
            path == bucket_file and stats.min <= 77 <= stats.max
            for path, stats in row_group_stats
        )
        <= 2
    )
    with unreadable(data_files(target) - {bucket_file}):
        charts_df = history.look_up_charts(store, period_df)
        assert to_tuples(charts_df) == [
            (
                77,
                day(1),
                day(2),
                78.0,
                2,
                [day(1), day(2)],
                [10_078.0, 20_078.0],
                20_078.0,
            )
        ]
    assert re.search(r"PushedFilters: .*EqualTo\(product_id,77\)", plan_of(charts_df))


@pytest.mark.parametrize("max_named", [0, 10])
def test_charts_match_hand_computed_values(spark, target, monkeypatch, max_named):
    monkeypatch.setattr("trolleyline.sources.price_store.MAX_NAMED_PRODUCTS", max_named)
    prices = [
        ("a", 0, 2.0),
        ("a", 7, 2.0),
        ("a", 14, 3.0),
        ("b", 14, 1.0),
        ("a", 21, None),
        ("a", 28, 1.0),
    ]
    sightings_df = make_df(
        spark,
        "price_history",
        [
            (0, retailer, 1, day(offset), price, make_timestamp())
            for retailer, offset, price in prices
        ],
    )
    expected_charts = {
        (1, day(0), None): (None, 4, [day(0), day(14)], [2.0, 1.0], 1.0),
        (1, day(1), day(7)): (2.0, 1, [], [], 2.0),
        (1, day(15), day(3)): (1.0, 0, [], [], 1.0),
        (2, day(0), None): (None, 0, [], [], None),
    }
    charts_df = history.look_up_charts(
        PriceStore(spark, target).build(sightings_df),
        make_df(spark, PERIOD_COLUMNS, expected_charts),
    )
    assert_same_rows(
        charts_df, [period + chart for period, chart in expected_charts.items()]
    )
