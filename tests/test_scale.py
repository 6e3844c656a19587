"""Tests for code paths specific to large or skewed data, and for the query plans needed at scale."""

import itertools
import random
import re
from fractions import Fraction
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_timestamp,
    run_sql,
    to_tuples,
)
from trolleyline.operators.brands import BrandDictionary
from trolleyline.operators.categories import find_closest_categories
from trolleyline.operators.comparison import build_goods_keys, join_rival_prices
from trolleyline.operators.components import connected_components
from trolleyline.operators.joins import (
    broadcast_if_small,
    skew_join_aggregate,
    split_by_keys,
    salted_join,
    prefilter_by_keys,
)
from trolleyline.operators.lineage import build_lineages
from trolleyline.operators.page_quality import find_duplicate_pages, with_html
from trolleyline.operators.similarity import (
    MAX_PAIRED_WORDS,
    cluster_matching_products,
    find_similar_by_words,
)
from trolleyline.plans import cleaning, history, inflation, lake, statements
from trolleyline.sources.tables import read_table, repartition_for_parsing
from trolleyline.streaming.alerts import LAST_PRICES_SCHEMA, Arrivals
from trolleyline.workspace import materialize, get_shared_folder


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_salted_join_matches_plain_join_and_spreads_hot_key(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(
        "trolleyline.operators.joins.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    left = spark.range(90).selectExpr(
        "if(id < 60, 0, id % 7) AS key", "id AS left_id", "id % 3 AS shop"
    )
    right = left.toDF("key", "right_id", "rival")
    salted = salted_join(
        left, right, ["key"], "right_id", ["rival"], "rival != shop", rows_per_slice=4
    )
    assert_same_rows(
        salted.select("left_id", "right_id"),
        left.join(right, "key").filter("rival != shop").select("left_id", "right_id"),
    )
    assert (
        salted.selectExpr("key", "spark_partition_id()")
        .distinct()
        .filter("key = 0")
        .count()
        > 1
    )


@pytest.fixture
def as_if_large(spark):
    """Return a session with auto-broadcast disabled and a 10 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def test_skew_join_aggregate_splits_skewed_partition(as_if_large, plan_of):
    df = as_if_large.range(90_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "hash(id)"
    )
    joined = skew_join_aggregate(df, df.groupBy("key").count(), "key")
    assert joined.toArrow().num_rows == 90_000
    assert "skew=true" in plan_of(joined)


def test_broadcasts_only_small_tables(as_if_large, plan_of, monkeypatch):
    monkeypatch.setattr("trolleyline.operators.joins.MAX_BROADCAST_ROWS", 5)
    for size in (5, 6):
        joined = as_if_large.range(100).join(
            broadcast_if_small(as_if_large.range(size)), "id"
        )
        assert ("Broadcast" in plan_of(joined)) == (size == 5)


def test_connected_components_handles_chains_and_hubs_without_local_merge(spark):
    nodes = random.Random(4).sample(range(-500, 500), 120)
    chain, hub = nodes[:40], nodes[40:]
    edges = [
        *itertools.pairwise(chain),
        *((max(hub), node) for node in hub),
        (chain[1], chain[0]),
        (999, 999),
    ]
    components = connected_components(
        make_df(spark, "a bigint, b bigint", edges), links_per_merge=1
    )
    assert_same_rows(
        components,
        [
            (node, min(group))
            for group in (chain, hub)
            for node in group
            if node != min(group)
        ],
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(11, 20)])
def test_prefix_filtering_finds_all_similar_pairs_at_any_length(spark, threshold):
    rng, word_sets = random.Random(5), []
    for size in (
        1,
        2,
        3,
        4,
        7,
        10,
        MAX_PAIRED_WORDS - 2,
        MAX_PAIRED_WORDS + 3,
        2 * MAX_PAIRED_WORDS,
    ):
        base = rng.sample(range(90), size)
        for _ in range(25):
            word_sets.append(
                {
                    *rng.sample(base, size - rng.randint(0, size // 3)),
                    *rng.sample(range(90), rng.randint(0, 1 + size // 5)),
                }
            )
    catalog = [
        (n, f"shop {n % 3}", "tea", " ".join(f"w{word}" for word in words), None, None)
        for n, words in enumerate(word_sets)
    ]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.combinations(enumerate(word_sets), 2)
        if i % 3 != j % 3 and len(a & b) >= threshold * len(a | b)
    ]
    assert_same_rows(
        find_similar_by_words(make_df(spark, "product_catalog", catalog), threshold),
        expected,
    )


def test_clusters_heavily_duplicated_name_without_enumerating_pairs(spark):
    catalog = spark.range(60_000).selectExpr(
        "id AS product_id",
        "string(id % 5) AS retailer",
        "'Tea' AS product_name",
        "'1g' AS weight",
    )
    clusters = cluster_matching_products(catalog, make_df(spark, "match_labels", []))
    assert to_tuples(
        clusters.groupBy("cluster_id", "cluster_size", "retailers").count()
    ) == [(0, 60_000, 5, 60_000)]


@pytest.mark.parametrize("widespread", [0, 6])
def test_closest_categories_are_independent_of_widespread_threshold(
    spark, tables, widespread
):
    rng = random.Random(6)
    names = ["x" * int(rng.paretovariate(0.5) % 40 + 1) for _ in range(250)]
    data_dir = tables(
        product_catalog=[
            (n, rng.choice("abc"), f"c{rng.randint(0, 20)}", name, "1g", None)
            for n, name in enumerate(names)
        ]
    )
    keys = build_goods_keys(
        read_table(spark, data_dir, "product_catalog"),
        BrandDictionary(read_table(spark, data_dir, "brand_names")),
    )
    assert_same_rows(
        find_closest_categories(keys, widespread),
        run_sql(data_dir, statements.build_sql_statement("category_mapping")),
    )


def test_original_page_can_differ_from_first_occurrence_of_its_names(spark):
    pages = {1: "abx", 2: "cdy", 3: "abcz", 4: "abcz", 5: "abcd", 6: "adxy"}
    records = [
        (10 * page_no, "a", day(0), "tea", page_no, name)
        for page_no, names in pages.items()
        for name in names
    ]
    schema = "page_id bigint, retailer string, scrape_date date, category string, page_no int, product_name string"
    duplicates = find_duplicate_pages(make_df(spark, schema, records)).select(
        "page_no", "original_page_id", "shared_names"
    )
    assert_same_rows(duplicates, [(4, 30, 4), (5, 30, 3)])


def test_product_in_every_category_does_not_cause_join_explosion(spark, largest_join):
    goods = [
        (n, name) for n in range(400) for name in ("milk", f"tea {n}", f"jam {n // 2}")
    ]
    rows = [(retailer, f"c{n}", name, "g") for retailer in "ab" for n, name in goods]
    keys = make_df(
        spark,
        "retailer string, category string, match_name string, base_unit string",
        rows,
    )
    closest = find_closest_categories(keys, widespread=1).select(
        "category", "rival_category", "shared_goods"
    )
    assert_same_rows(closest, [(f"c{n}", f"c{n}", 3) for n in range(400)] * 2)
    assert largest_join() <= 2 * len(rows)


def test_long_price_history_joins_one_rival_price_per_alert(spark, largest_join):
    rows = [
        (0, "ab"[shop], shop, day(offset), 1.0 + offset % 2, make_timestamp())
        for shop in (0, 1)
        for offset in range(700)
    ]
    schema = "product_id bigint, match_name string, base_unit string, quantity double, brand string"
    keys = make_df(spark, schema, [(shop, "tea", "g", 1.0, None) for shop in (0, 1)])
    result = join_rival_prices(make_df(spark, "price_history", rows), keys).select(
        "scrape_date", "rival_date"
    )
    assert_same_rows(
        result, [(day(offset), day(offset)) for offset in range(1, 700)] * 2
    )
    assert largest_join() <= len(rows)


def test_late_sightings_of_hot_product_do_not_cause_join_explosion(spark, largest_join):
    on_time = [
        (offset, "a", 1, day(offset), 1.0, make_timestamp(offset))
        for offset in range(300)
    ]
    late = [
        (1000 + offset, "a", 1, day(-1), 1.0, make_timestamp(offset))
        for offset in range(300)
    ]
    arrivals = Arrivals.of(
        make_df(spark, "price_history", on_time + late),
        make_df(spark, LAST_PRICES_SCHEMA, []),
    )
    lateness = arrivals.lateness().select("sighting_id", "days_behind")
    assert_same_rows(lateness, [(1000 + offset, offset + 1) for offset in range(300)])
    assert largest_join() == len(late)


@pytest.mark.parametrize("max_broadcast_rows", [-1, 100_000])
def test_finds_original_pages_in_single_large_crawl(
    as_if_large, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(
        "trolleyline.operators.joins.MAX_BROADCAST_ROWS", max_broadcast_rows
    )
    rng = random.Random(7)
    pages = [{"promoted", *map(str, rng.sample(range(60), 3))} for _ in range(600)]
    records = [
        (n, "a", day(0), "tea", n, name)
        for n, names in enumerate(pages)
        for name in names
    ]
    schema = "page_id bigint, retailer string, scrape_date date, category string, page_no int, product_name string"
    originals = (
        (n, [k for k in range(n) if len(pages[k] & names) >= 3])
        for n, names in enumerate(pages)
    )
    duplicates = find_duplicate_pages(make_df(as_if_large, schema, records)).select(
        "page_id", "original_page_id"
    )
    assert_same_rows(
        duplicates, [(n, earlier[0]) for n, earlier in originals if earlier]
    )


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("trolleyline.operators.joins.FILTER_WORDS", 16)
    candidate_keys = {
        key
        for (key,) in to_tuples(
            prefilter_by_keys(spark.range(10_000), spark.range(0, 10_000, 100), "id")
        )
    }
    assert set(range(0, 10_000, 100)) < candidate_keys and len(candidate_keys) < 1_500


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_html_is_filtered_before_shuffle(request, sample_dir, plan_of, session):
    session = request.getfixturevalue(session)
    fetches = read_table(session, sample_dir, "listing_pages")
    plan_tree = plan_of(with_html(fetches.select("page_id").limit(3), fetches)).split(
        "\n\n"
    )[0]
    nodes_above_scan = re.findall(
        r"Exchange|\w+Join \w+ \w*", plan_tree[: plan_tree.index("Scan parquet")]
    )
    assert nodes_above_scan[-1] == "BroadcastHashJoin LeftSemi BuildRight"


def test_skips_repartition_when_input_has_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_for_parsing(df) is df


def test_cleaning_multi_file_table_uses_no_python_udf_or_shuffle(
    spark, sample_dir, tmp_path, plan_of
):
    for name in ("raw_products", "brand_names"):
        read_table(spark, sample_dir, name).repartition(8).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert not re.search(
        "Python|Arrow|Join|Exchange",
        plan_of(cleaning.clean_products(spark, str(tmp_path))),
    )


def test_history_is_filtered_pruned_and_partially_aggregated_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(history.price_history_summary(spark, sample_dir))
    before_shuffle = plan[: plan.index("hashpartitioning")]
    assert (
        "GreaterThan(price,0.0)" in before_shuffle and "partial_min" in before_shuffle
    )
    assert "landed_at" not in plan


def test_top_n_jobs_apply_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    for job in (inflation.top_price_movers, inflation.cheapest_per_unit):
        assert re.search(
            r"row_number\(\), 10, Partial", plan_of(job(spark, sample_dir))
        )


def test_weekly_report_prunes_partitions(spark, awkward_dir, target, plan_of):
    assert re.search(
        r"PartitionFilters: .*scrape_date.* >= 2024-01-02",
        plan_of(lake.lake_sql_report(spark, awkward_dir, target)),
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_sharded_brand_dictionary_matches_brute_force_scan(spark, largest_join):
    rng = random.Random(4)
    brands = {
        "".join(rng.choices("abcdeé🙂 ", k=rng.randint(5, 12))) for _ in range(250_000)
    }
    names = ["".join(rng.choices("abcdeé🙂 xyz", k=60)) for _ in range(2_000)] + [
        "",
        None,
    ]

    def find_brands(name):
        matches, start = [], 0
        while start < len(name):
            brand = next(
                (
                    name[start:end]
                    for end in range(start + 12, start, -1)
                    if name[start:end] in brands
                ),
                "",
            )
            matches, start = matches + [brand] * bool(brand), start + max(len(brand), 1)
        return matches

    dictionary = BrandDictionary(
        make_df(spark, "brand_names", zip(brands)), shard_characters=700_000
    )
    result = dictionary.split(make_df(spark, "product_name string", zip(names))).select(
        "product_name", "brands"
    )
    assert_same_rows(
        result, [(name, None if name is None else find_brands(name)) for name in names]
    )
    assert len(brands) > 200_000 and largest_join() <= len(names)


def test_resolves_long_lineage_without_pairing_duplicate_products(spark, largest_join):
    product_days = [
        (generation * 10 + copy, generation * 30)
        for generation in range(70)
        for copy in range(10)
    ]
    rows = [
        (0, "a", product, day(offset), 1.0 + offset, make_timestamp())
        for product, offset in product_days
    ]
    sightings = make_df(spark, "price_history", rows)
    keys = sightings.selectExpr(
        "product_id",
        "'tea' match_name",
        "'g' base_unit",
        "string(NULL) brand",
        "5D quantity",
    )
    expected = [
        (
            ("a", product, product - 10, 0, product // 10 + 1, 1.0 + offset)
            if product and not product % 10
            else ("a", product, None, product, 1, 1.0)
        )
        for product, offset in product_days
    ]
    assert_same_rows(build_lineages(sightings, keys), expected)
    assert largest_join() <= len(product_days)


def test_split_by_keys_loses_no_rows_with_tiny_filter(spark, monkeypatch):
    monkeypatch.setattr("trolleyline.operators.joins.FILTER_WORDS", 1)
    candidates, unmatched = (
        set(to_tuples(df))
        for df in split_by_keys(spark.range(500), spark.range(20), "id")
    )
    assert (
        candidates > set(zip(range(20)))
        and unmatched
        and candidates ^ unmatched == set(zip(range(500)))
    )
