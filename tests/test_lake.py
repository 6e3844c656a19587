"""Tests for lake tables under reruns, late-arriving data and interrupted writes."""

import shutil
from unittest import mock

import pytest

from tests.brute_force import BruteForce
from tests.support import (
    assert_same_rows,
    data_files,
    day,
    make_df,
    make_timestamp,
    stopping_after_moves,
    stopping_at,
    read_input_tables,
    to_tuples,
)
from trolleyline.operators.catalog import upsert_catalog
from trolleyline.plans import history, lake
from trolleyline.plans.daily_run import daily_run_to_alerts
from trolleyline.plans.inflation import dashboard_price_cube
from trolleyline.sources.lake import LakeTable
from trolleyline.sources.tables import read_table


def record(record_id, retailer="a", hour=0, category="tea", name="Tea", weight=None):
    return (
        record_id,
        retailer,
        day(0),
        make_timestamp(hours=hour),
        category,
        name,
        "£1",
        weight,
    )


def sightings(spark, *days_and_prices, landed=0):
    rows = [
        (1000 * landed + offset, "a", 1, day(offset), price, make_timestamp(landed))
        for offset, price in days_and_prices
    ]
    return make_df(spark, "price_history", rows)


def test_run_overwrites_its_partition_unless_newer_run_exists(spark, target):
    def load(*records):
        return sorted(
            to_tuples(
                lake.load_runs(make_df(spark, "raw_products", records), target).select(
                    "record_id", "retailer"
                )
            )
        )

    load(record(1, "007"), record(2, "007", category="jam"), record(3, ""))
    other_partition_files = data_files(target) - data_files(
        f"{target}/products/retailer=007"
    )
    for run in (
        record(4, "007", hour=5),
        record(4, "007", hour=5),
        record(5, "007", hour=2),
    ):
        assert load(run) == [(3, ""), (4, "007")]
    assert other_partition_files and other_partition_files < data_files(target)


def test_late_sightings_update_their_day_without_rewriting_other_months(spark, target):
    lake.merge_sightings(sightings(spark, (0, 2.0), (40, 2.0), landed=40), target)
    february_files = {
        path for path in data_files(f"{target}/daily_prices") if "2024-02" in str(path)
    }
    for _ in range(2):
        merged_df = lake.merge_sightings(
            sightings(spark, (0, 1.0), (0, 1.0), (1, None), landed=50), target
        )
    assert_same_rows(
        merged_df.drop("retailer", "product_id"),
        [
            (day(0), 1.0, 2.0, 2, 2),
            (day(1), None, None, 1, 1),
            (day(40), 2.0, 2.0, 1, 0),
        ],
    )
    assert february_files and february_files < data_files(f"{target}/daily_prices")


@pytest.mark.parametrize("n_moves", [0, 2, 3])
def test_incremental_merge_handles_tied_timestamps_interruptions_and_replays(
    spark, target, n_moves
):
    first_df, second_df = (
        make_df(spark, "price_history", [(n, "a", n, day(0), 1.0, make_timestamp())])
        for n in (1, 2)
    )
    lake.merge_sightings(first_df, target)
    with stopping_after_moves(n_moves) as interruptions:
        lake.merge_sightings(second_df, target)
    assert interruptions
    for batch_df in (second_df, first_df):
        assert_same_rows(
            lake.merge_sightings(batch_df, target).select("product_id", "sightings"),
            [(1, 1), (2, 1)],
        )


def test_stale_quarter_partition_is_cleared_after_interrupted_merge(spark, target):
    lake.merge_price_periods(sightings(spark, (0, 1.0), (100, 2.0), (200, 1.0)), target)
    with stopping_after_moves(1) as interruptions:
        lake.merge_price_periods(sightings(spark, (100, 1.0)), target)
    lake.merge_price_periods(sightings(spark, (400, 1.0)), target)
    assert interruptions and to_tuples(
        spark.read.parquet(f"{target}/price_periods").select("priced_days")
    ) == [(4,)]


def test_late_prices_merge_and_split_periods(spark, target):
    def merge(*days_and_prices):
        return lake.merge_price_periods(
            sightings(spark, *days_and_prices), target
        ).select("valid_from", "valid_to", "priced_days")

    assert merge((0, 1.0), (100, 2.0), (200, 1.0)).count() == 3
    assert to_tuples(merge((100, 1.0))) == [(day(0), None, 3)]
    assert to_tuples(
        spark.read.parquet(f"{target}/price_periods").select(
            "product_id", "priced_days"
        )
    ) == [(1, 3)]
    assert_same_rows(
        merge((50, 3.0)),
        [(day(0), day(50), 1), (day(50), day(100), 1), (day(100), None, 2)],
    )
    closed_period_files = {
        path for path in data_files(f"{target}/price_periods") if "=2024" in str(path)
    }
    assert merge((400, 5.0)).count() == 4
    assert closed_period_files and closed_period_files < data_files(
        f"{target}/price_periods"
    )


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_interrupted_publish_is_recovered_by_next_merge(spark, target, partition_by):
    table = LakeTable.declare(
        spark, f"{target}/counts", "total bigint, part string", partition_by
    )
    table.replace(make_df(spark, "total bigint, part string", [(1, "a"), (1, "b")]))
    with stopping_after_moves(2) as interruptions:
        table.publish(table.read().selectExpr("total + 10 AS total", "part"))
    table.publish(table.read().selectExpr("total + 100 AS total", "part"))
    assert interruptions
    assert_same_rows(table.read(), [(111, "a"), (111, "b")])


def test_failed_write_validation_preserves_existing_files(spark, target):
    lake.load_runs(make_df(spark, "raw_products", [record(1)]), target)
    files_before = data_files(target)
    original_append = LakeTable.append
    with mock.patch.object(
        LakeTable, "append", lambda table, df: original_append(table, df.limit(1))
    ):
        with pytest.raises(OSError, match="do not hold the rows"):
            lake.load_runs(
                make_df(spark, "raw_products", [record(2, hour=1), record(3, hour=1)]),
                target,
            )
    assert data_files(target) == files_before


def test_catalog_upsert_assigns_stable_ids(spark, tables, target):
    catalog = [
        (7, "a", "tea", " Green  Tea", None, "drinks"),
        (8, "a", "jam", "Green Tea", None, None),
        (9, "a", "tea", None, None, None),
    ]
    records = [
        record(1, hour=1, category="jam", name="Green Tea\n"),
        record(2, name="Green Tea"),
        record(3, name=" N/A"),
        record(4, name="Green Tea ", weight=" 1  kg"),
        record(5, "b", name="Green Tea"),
        record(6, "b", category="jam", name="Green Tea"),
    ]
    merged = to_tuples(
        lake.catalog_upsert(
            spark, tables(product_catalog=catalog, raw_products=records), target
        )
    )
    assert_same_rows(
        [row[1:] for row in merged],
        [
            (*catalog[0][:2], "jam", *catalog[0][3:], "updated"),
            (*catalog[1], "unchanged"),
            (*catalog[2], "unchanged"),
            (None, "a", "tea", "Green Tea", "1 kg", None, "inserted"),
            (None, "b", "jam", "Green Tea", None, None, "inserted"),
        ],
    )
    assert to_tuples(spark.read.parquet(f"{target}/set_aside").select("record_id")) == [
        (3,)
    ]

    rerun_rows = to_tuples(
        lake.catalog_upsert(
            spark,
            tables(
                product_catalog=catalog, raw_products=[*records, record(7, name="New")]
            ),
            target,
        )
    )
    assert [row[4] for row in rerun_rows if row[-1] != "unchanged"] == ["New"]
    assert {row[:1] + row[2:7] for row in merged} < {
        row[:1] + row[2:7] for row in rerun_rows
    }
    assert len({row[0] for row in rerun_rows}) == 6


def test_catalog_rows_added_between_runs_keep_their_ids(spark, tables, target):
    catalog = [(n, "a", "tea", f"Tea {n}", None, None) for n in range(5000)]
    records = [record(n, name=f"New {n}") for n in range(50)]

    def run_upsert(catalog_rows):
        merged_df = lake.catalog_upsert(
            spark, tables(product_catalog=catalog_rows, raw_products=records), target
        )
        return to_tuples(merged_df.select("product_id", "product_name"))

    first_run_rows = run_upsert(catalog[:1])
    assert_same_rows(
        run_upsert(catalog), first_run_rows + [(row[0], row[3]) for row in catalog[1:]]
    )


@pytest.mark.parametrize("taken", [[], [5, -5], [2**63 - 1, 0], [-(2**63), 0]])
def test_new_ids_are_unique_and_unused(spark, taken):
    catalog_df = make_df(
        spark, "product_catalog", [(n, "a", "tea", None, None, None) for n in taken]
    )
    records_df = make_df(
        spark, "raw_products", [record(n, name=f"Tea {n}") for n in range(9000)]
    )
    ids = [
        product_id
        for (product_id,) in to_tuples(
            upsert_catalog(catalog_df, records_df).select("product_id")
        )
    ]
    assert len(set(ids) - {None}) == len(ids) == 9000 + len(taken)


def test_interrupted_daily_runs_produce_same_alerts_as_single_run(
    spark, awkward_dir, target
):
    assert {
        row.scrape_date
        for row in daily_run_to_alerts(
            spark, awkward_dir, target, until=day(900)
        ).collect()
    } == {day(900)}
    with stopping_at("/outbox"):
        daily_run_to_alerts(spark, awkward_dir, target)
    assert_same_rows(
        daily_run_to_alerts(spark, awkward_dir, target),
        BruteForce(awkward_dir).daily_run_to_alerts(),
    )

    files_before = data_files(target)
    daily_run_to_alerts(spark, awkward_dir, target)
    assert data_files(target) == files_before
    prices_df = spark.read.parquet(f"{target}/daily_prices").drop("price")
    assert prices_df.count() == prices_df.distinct().count()
    assert_same_rows(
        spark.read.parquet(f"{target}/set_aside").select("reason").distinct(),
        [("unmatched",), ("unpriced",)],
    )


def test_late_retailers_and_retries_produce_same_alerts_as_single_run(
    spark, awkward_dir, tables, target
):
    inputs = read_input_tables(awkward_dir)
    early_pages = [
        page
        for page in inputs["listing_pages"]
        if page[1] != "corvelle" and (page[2] > day(900) or page[0] % 2)
    ]
    daily_run_to_alerts(
        spark, tables(**inputs | {"listing_pages": early_pages}), target
    )
    assert_same_rows(
        daily_run_to_alerts(spark, awkward_dir, target),
        BruteForce(awkward_dir).daily_run_to_alerts(),
    )


def test_notifications_are_written_to_outbox_exactly_once(spark, tables, target):
    prices = [
        (offset, "a", 1, day(offset), price, make_timestamp(offset))
        for offset, price in enumerate([1.0, 2.0, 1.0])
    ]
    watches = [(watch_id, 5, 1, None, day(0), None) for watch_id in (1, 2)]
    for n_prices in (2, 3, 3):
        outbox_df = history.watch_notifications(
            spark,
            tables(price_history=prices[:n_prices], price_watches=watches),
            target,
        )
    assert_same_rows(
        outbox_df.select("scrape_date", "watches"), [(day(1), 2), (day(2), 2)]
    )


def test_orphaned_task_files_are_not_committed_to_outbox(
    spark, tables, tmp_path, target
):
    prices = [
        (offset, "a", 1, day(offset), price, make_timestamp(offset))
        for offset, price in enumerate([1.0, 2.0])
    ]
    data_dir = tables(
        price_history=prices, price_watches=[(1, 5, 1, None, day(0), None)]
    )
    expected = to_tuples(
        history.watch_notifications(spark, data_dir, str(tmp_path / "killed"))
    )
    # Committed task output stays here until job commit. Any later job writing to this directory would commit it too.
    shutil.copytree(
        tmp_path / "killed/outbox",
        f"{target}/outbox/_temporary/0/task_202401010000_0001_m_000000",
    )
    assert_same_rows(history.watch_notifications(spark, data_dir, target), expected)


def test_alert_threshold_is_configurable(spark, tables, target):
    data_dir = tables(
        price_history=[
            (offset, "a", 1, day(offset), price, make_timestamp(offset))
            for offset, price in enumerate([1.0, 0.9, None, 1.8])
        ]
    )
    assert history.price_change_alerts(spark, data_dir, target).count() == 2
    history.price_change_alerts(spark, data_dir, target, threshold=0.5)
    assert to_tuples(spark.read.parquet(f"{target}/alerts")) == [
        ("a", 1, day(3), 1.8, day(1), 0.9, 1.0, "up")
    ]


def test_price_cube_is_queryable_with_sql(spark, tables, target):
    dashboard_price_cube(
        spark,
        tables(
            price_history=[
                (offset, "a", 1, day(offset), 2.0, make_timestamp())
                for offset in (0, 40)
            ]
        ),
        target,
    )
    total_df = spark.sql(
        "SELECT products, product_days FROM price_cube WHERE concat_ws('', retailer, department, month_start) = ''"
    )
    assert to_tuples(total_df) == [(1, 2)]
