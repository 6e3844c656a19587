"""Scalability tests that bound shuffle volume and per-task data size on long histories and large catalogs."""

import itertools
import random

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    data_files,
    day,
    make_df,
    make_timestamp,
    to_tuples,
)
from trolleyline.operators.alerts import build_notifications
from trolleyline.operators.comparison import join_rival_prices
from trolleyline.operators.dynamics import compute_price_leads, compute_survival_curves
from trolleyline.operators.forecasts import forecast_linear_trends
from trolleyline.operators.history import daily_prices, find_gaps, partition_by_product
from trolleyline.operators.similarity import find_similar_by_words
from trolleyline.plans import learning
from trolleyline.sources.price_store import PriceStore
from trolleyline.streaming.alerts import LAST_PRICES_SCHEMA, Arrivals


def test_hot_product_observations_and_notifications_are_not_shuffled(spark, shuffles):
    observations = [
        (n, "a", 1, day(n % 50), 1.0 + n % 2, make_timestamp()) for n in range(10_000)
    ]
    watches = [(n, n // 2, 1, None, day(n % 2 * 40), None) for n in range(200)]
    notifications_df = build_notifications(
        make_df(spark, "price_history", observations),
        make_df(spark, "price_watches", watches),
    )
    expected = [
        (
            subscriber,
            "a",
            1,
            day(offset),
            1.0 + offset % 2,
            2.0 - offset % 2,
            1 + (offset >= 40),
            2 * subscriber,
        )
        for subscriber in range(100)
        for offset in range(1, 50)
    ]
    assert_same_rows(notifications_df, expected)
    assert max(shuffles()) <= len(watches)


def test_dissimilar_names_sharing_common_words_are_pruned_in_the_join(spark, shuffles):
    rng = random.Random(8)
    word_sets = [set(rng.sample(range(30), 6)) for _ in range(1_500)]
    catalog = [
        (n, "ab"[n % 2], "tea", " ".join(f"w{word}" for word in words), None, None)
        for n, words in enumerate(word_sets)
    ]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.combinations(enumerate(word_sets), 2)
        if (i + j) % 2 and 10 * len(a & b) >= 7 * len(a | b)
    ]
    assert_same_rows(
        find_similar_by_words(make_df(spark, "product_catalog", catalog)), expected
    )
    assert max(shuffles()) <= 3 * len(catalog)


@pytest.fixture
def steady_rivals(spark):
    """Return price history and match keys for one item at three retailers: two raise the price once while the third has a gap."""
    increase_offsets = {"a": 300, "b": 305, "c": 999}
    gap_offsets = range(286, 329)
    product_days = [
        (n, retailer, offset)
        for n, retailer in enumerate(increase_offsets)
        for offset in range(700)
        if retailer != "c" or offset not in gap_offsets
    ]
    observations = [
        (
            0,
            retailer,
            n,
            day(offset),
            1.0 + (offset >= increase_offsets[retailer]),
            make_timestamp(),
        )
        for n, retailer, offset in product_days
    ]
    match_key_schema = "product_id bigint, match_name string, base_unit string, quantity double, brand string"
    return make_df(spark, "price_history", observations), make_df(
        spark, match_key_schema, [(n, "tea", "g", 2.0, None) for n in range(3)]
    )


def test_price_leads_do_not_reshuffle_days_without_price_change(
    steady_rivals, shuffles
):
    assert_same_rows(
        compute_price_leads(*steady_rivals),
        [("a", "b", "up", 1, 1, 1.0, 5.0), ("b", "c", "up", 1, 0, 0.0, None)],
    )
    assert sum(shuffles()) < 2.1 * steady_rivals[0].count()


@pytest.fixture
def many_sightings(spark):
    columns = [
        "'a' AS retailer",
        "id % 1000 AS product_id",
        "DATE'2024-01-01' AS scrape_date",
        "1D + id AS price",
    ]
    return spark.range(6_000_000).selectExpr(*columns)


def test_incremental_store_has_one_bucket_per_million_observations(
    spark, target, many_sightings
):
    store = PriceStore(spark, target).add(many_sightings)
    assert len(data_files(target)) == 6
    assert_same_rows(
        store.add(many_sightings.limit(9)).read(),
        [("a", n, day(0), 1.0 + n) for n in range(1000)],
    )


def make_arrival_stream(num_products, rows_per_product):
    """Return observations in arrival order (some late or duplicated), their expected lateness and the last known prices."""
    rng = random.Random(9)
    observations = []
    expected_lateness = []
    for product_id in range(num_products):
        max_offset = 0
        for n in range(rows_per_product):
            offset = n - rng.choice([0] * 19 + [4])
            deliveries = rng.choice([1] * 19 + [2])
            observations += [
                (
                    product_id * rows_per_product + n,
                    "a",
                    product_id,
                    day(offset),
                    1.0 + offset % 3,
                    make_timestamp(n // 3),
                )
            ] * deliveries
            expected_lateness += [
                (product_id * rows_per_product + n, deliveries, max_offset - offset)
            ] * (offset < max_offset)
            max_offset = max(max_offset, offset)
    return (
        observations,
        expected_lateness,
        [("a", product_id, day(0), 1.0) for product_id in range(num_products)],
    )


@pytest.mark.parametrize(("products", "each"), [(30, 100), (3, 1_000)])
def test_lateness_is_exact_and_unskewed_observations_are_shuffled_once(
    spark, shuffles, products, each
):
    observations, expected_lateness, last_prices = make_arrival_stream(products, each)
    arrivals = Arrivals.of(
        make_df(spark, "price_history", observations),
        make_df(spark, LAST_PRICES_SCHEMA, last_prices),
    )
    assert_same_rows(
        arrivals.lateness().select("sighting_id", "deliveries", "days_behind"),
        expected_lateness,
    )
    assert sum(shuffles()) < (1.2 if each == 100 else 3) * len(observations)


def test_rival_price_join_shuffles_only_prices_shortly_before_an_alert(
    steady_rivals, shuffles
):
    expected = [
        ("a", 0, day(300), "b", 1.0, day(300), 0.5, 2.0),
        ("b", 1, day(305), "a", 1.0, day(305), 1.0, 1.0),
    ]
    assert_same_rows(join_rival_prices(*steady_rivals), expected)
    assert sum(shuffles()) < 2.2 * steady_rivals[0].count()


def test_training_and_all_forecast_origins_reuse_one_history_grouping(
    spark, tables, shuffles
):
    observations = [
        (0, "a", n, day(offset), 1.0 + (n * offset % 7 == 0), make_timestamp())
        for n in range(10)
        for offset in range(900)
    ]
    assert (
        len(
            to_tuples(
                learning.saved_model_forecasts(
                    spark, tables(price_history=observations)
                )
            )
        )
        == 2 * 10 * 8
    )
    assert sum(shuffles()) < 2.5 * len(observations)


def test_batch_built_store_has_one_bucket_per_million_observations(
    spark, target, many_sightings
):
    store = PriceStore(spark, target).build(many_sightings)
    assert len(data_files(target)) == 6
    assert to_tuples(store.of_products(many_sightings.filter("price = 78"))) == [
        ("a", 77, day(0), 78.0)
    ]


def test_large_product_lookup_does_not_shuffle_bucketed_prices(spark, target, shuffles):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    observations = [
        (0, "a", n, day(offset), 1.0 + n, make_timestamp())
        for n in range(1_500)
        for offset in range(4)
    ]
    store = PriceStore(session, target).build(
        make_df(session, "price_history", observations), buckets=2
    )
    rows_shuffled_before = sum(shuffles())
    prices_df = store.of_products(session.range(1_200).toDF("product_id"))
    assert_same_rows(prices_df, [row[1:5] for row in observations if row[2] < 1_200])
    assert sum(shuffles()) - rows_shuffled_before < len(observations)


def test_batch_is_not_reshuffled_when_late_observations_exceed_broadcast_limit(
    spark, shuffles, monkeypatch
):
    monkeypatch.setattr("trolleyline.operators.joins.MAX_BROADCAST_ROWS", -1)
    observations, expected_lateness, last_prices = make_arrival_stream(30, 100)
    arrivals = Arrivals.of(
        make_df(spark, "price_history", observations),
        make_df(spark, LAST_PRICES_SCHEMA, last_prices),
        changes_only=True,
    )
    assert_same_rows(
        arrivals.late().select("sighting_id"),
        [(n,) for n, deliveries, _ in expected_lateness for _ in range(deliveries)],
    )
    assert sum(shuffles()) < 1.2 * len(observations)


def test_detects_hot_product_without_shuffling_counts_for_all_products(spark, shuffles):
    observations = [
        (n, "a", n if n % 40 else -1, day(0), 1.0, make_timestamp(seconds=n))
        for n in range(40_000)
    ]
    arrivals = Arrivals.of(
        make_df(spark, "price_history", observations),
        make_df(spark, LAST_PRICES_SCHEMA, []),
    )
    assert arrivals.promoted == [
        (-1, make_timestamp().timestamp(), make_timestamp(seconds=39_960).timestamp())
    ]
    assert sum(shuffles()) < 1.2 * len(observations)
    assert arrivals.accepted().count() == 39_001


def test_sort_partition_count_scales_with_batch_size(spark, shuffles, monkeypatch):
    observations, expected_lateness, last_prices = make_arrival_stream(200, 10)
    monkeypatch.setattr(
        "trolleyline.streaming.alerts.SIGHTINGS_PER_TASK",
        len(observations) // 12 + 1,
        raising=False,
    )
    arrivals = Arrivals.of(
        make_df(spark, "price_history", observations),
        make_df(spark, LAST_PRICES_SCHEMA, last_prices),
    )
    assert arrivals.days.rdd.getNumPartitions() == 12
    assert sum(row_count >= len(observations) for row_count in shuffles()) == 1
    assert_same_rows(
        arrivals.lateness().select("sighting_id", "deliveries", "days_behind"),
        expected_lateness,
    )


def test_trend_regression_is_aggregated_after_last_shuffle(spark, plan_of):
    observations = [
        (0, "a", 1, day(offset), 1.0 + offset, make_timestamp()) for offset in range(3)
    ]
    forecasts_df = forecast_linear_trends(make_df(spark, "price_history", observations))
    plan = plan_of(forecasts_df)
    assert plan.rindex("hashpartitioning") < plan.index("partial_regr_slope")
    assert_same_rows(forecasts_df, [("a", 1, 3, day(2), 1.0, 3.0, 1.0, day(32), 33.0)])


def make_weekly_observations(num_products=300, weeks=(*range(10), *range(13, 23))):
    """Return weekly observations whose price rises by 1 every five weeks, with one 28-day gap by default."""
    return [
        (0, "a", n, day(7 * week), 1.0 + week // 5, make_timestamp())
        for n in range(num_products)
        for week in weeks
    ]


def make_skewed_observations():
    """Return 1,000 higher-priced copies of each weekly observation of product 0, making it a hot key."""
    return [
        (*row[:4], row[4] + price_delta, row[5])
        for row in make_weekly_observations(1)
        for price_delta in range(1, 1_001)
    ]


def test_gaps_shuffle_unskewed_rows_once_and_avoid_shuffling_hot_key_rows(
    spark, shuffles
):
    observations = make_weekly_observations()
    gaps_df = find_gaps(
        make_df(spark, "price_history", observations + make_skewed_observations())
    )
    assert_same_rows(gaps_df, [("a", n, day(63), day(91), 28, 0) for n in range(300)])
    assert sum(shuffles()) < 1.2 * len(observations)


def test_repeated_observations_are_aggregated_by_day_before_shuffle(spark, shuffles):
    observations = [row for row in make_weekly_observations() for _ in range(10)]
    partitioned_df = partition_by_product(
        make_df(spark, "price_history", observations).drop("sighting_id", "landed_at"),
        daily_prices,
    )
    assert_same_rows(partitioned_df, [row[1:5] for row in make_weekly_observations()])
    assert sum(shuffles()) < 0.25 * len(observations)


@pytest.mark.parametrize(
    ("products", "tasks"), [(1, 1), (60, 2), (290, 6), (2_000, 16)]
)
def test_partition_count_scales_with_history_size(spark, monkeypatch, products, tasks):
    monkeypatch.setattr("trolleyline.operators.history.MIN_ROWS_PER_TASK", 1_000)
    history_df = make_df(
        spark, "price_history", make_weekly_observations(products)
    ).drop("sighting_id", "landed_at")
    assert (
        partition_by_product(history_df, daily_prices).rdd.getNumPartitions() == tasks
    )


def make_edge_case_observations(copies):
    """Return synthetic rows with null keys, dates and prices and a shared ID, plus regular rows from another retailer."""
    dated_prices = [
        (None, 9.0),
        (day(0), 1.0),
        (day(20), 3.0),
        (day(20), 2.0),
        (day(21), None),
        (day(23), 2.0),
    ]
    edge_case_rows = [
        (0, *key, *dated_price, None)
        for key in [("b", 1), ("b", None), (None, 1)]
        for dated_price in dated_prices
    ]
    return (
        edge_case_rows * copies
        + [(0, "b", 2, day(5), float("nan"), None)]
        + make_weekly_observations(weeks=range(5))
    )


@pytest.mark.parametrize("copies", [1, 2, 100])
def test_gaps_ignore_duplicates_and_rows_with_null_retailer_or_date(spark, copies):
    history_df = make_df(spark, "price_history", make_edge_case_observations(copies))
    assert_same_rows(
        find_gaps(history_df),
        [("b", product_id, day(0), day(20), 20, 1) for product_id in (1, None)],
    )
    all_gaps_df = find_gaps(history_df, longer_than_days=-1).filter(
        "retailer = 'b' AND product_id = 1"
    )
    assert_same_rows(all_gaps_df.select("gap_days"), [(20,), (1,), (2,)])
    assert to_tuples(find_gaps(history_df.limit(0))) == []


def test_survival_shuffles_unskewed_rows_once_and_avoids_shuffling_hot_key_rows(
    spark, shuffles
):
    observations = make_weekly_observations(weeks=range(15))
    history_df = make_df(
        spark, "price_history", observations + observations[:15] * 1_000
    )
    catalog_df = make_df(spark, "product_catalog", [])
    expected = [
        ("a", "unknown", 28, 600, 0, 300, 1.0),
        ("a", "unknown", 35, 300, 300, 0, 0.0),
    ]
    assert_same_rows(compute_survival_curves(history_df, catalog_df), expected)
    assert sum(shuffles()) < 1.4 * len(observations)


@pytest.mark.parametrize("copies", [1, 2, 100])
def test_survival_uses_daily_minimum_price_and_keeps_null_keys(spark, copies):
    history_df = make_df(spark, "price_history", make_edge_case_observations(copies))
    catalog_df = make_df(
        spark, "product_catalog", [(1, "b", "tea", None, None, "drinks")] * 2
    )
    groups = [("b", "drinks", 2), ("b", "unknown", 1), (None, "drinks", 2)]
    censored_rows = [
        (retailer, department, 3, 2 * n, 0, n, 1.0)
        for retailer, department, n in groups
    ]
    changed_rows = [
        (retailer, department, 20, n, n, 0, 0.0) for retailer, department, n in groups
    ]
    assert_same_rows(
        compute_survival_curves(history_df, catalog_df), censored_rows + changed_rows
    )
    assert to_tuples(compute_survival_curves(history_df.limit(0), catalog_df)) == []
