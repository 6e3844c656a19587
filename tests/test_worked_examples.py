"""Boundary tests for the history, index and audit jobs, using small hand-calculated examples."""

import datetime as dt

import pytest

from tests.support import assert_same_rows, day, make_timestamp
from trolleyline.plans import cleaning, comparison, history, inflation

JANUARY, FEBRUARY, MARCH, APRIL = (dt.date(2024, month, 1) for month in range(1, 5))


@pytest.fixture
def run(spark, tables):
    """Return a helper that runs a job on one retailer's products and drops the retailer column.

    Each product is a mapping of day offset to price.
    """

    def run_job(job, *products):
        prices = [
            (product_id, offset, price)
            for product_id, product in enumerate(products)
            for offset, price in product.items()
        ]
        rows = [
            (n, "a", product_id, day(offset), price, make_timestamp(offset))
            for n, (product_id, offset, price) in enumerate(prices)
        ]
        return job(spark, tables(price_history=rows * 2)).drop("retailer")

    return run_job


def test_summary_skips_unpriced_days_and_reports_first_date_of_min_price(run):
    result = run(
        history.price_history_summary,
        {0: 2.0, 1: 1.0, 2: None, 3: 0.0, 4: 3.0, 5: 1.0},
        {0: -1.0},
    )
    assert_same_rows(result, [(0, day(0), 2.0, day(5), 1.0, 1.0, day(1), 3.0, 4, 1, 2)])


def test_gap_must_exceed_fourteen_days(run):
    result = run(history.sighting_gaps, {0: 1.0, 14: None, 29: 1.0}, {20: 1.0, 29: 1.0})
    assert_same_rows(result, [(0, day(14), day(29), 15, 1)])


def test_zero_price_ends_out_of_stock_spell_with_null_price(run):
    result = run(
        history.out_of_stock_spells, {0: 2.0, 1: None, 9: None, 10: 0.0, 11: None}
    )
    assert_same_rows(
        result,
        [
            (0, day(1), day(9), 2, day(10), 2.0, None),
            (0, day(11), day(11), 1, None, None, None),
        ],
    )


def test_promotion_requires_ten_percent_drop_and_recovery_within_six_weeks(run):
    qualifying = {0: 1.0, 1: 0.9, 2: 0.94, 43: 0.95}
    too_long = {0: 1.0, 1: 0.9, 44: 1.0}
    too_shallow = {0: 1.0, 1: 0.91, 2: 1.0}
    result = run(history.promotion_episodes, qualifying, too_long, too_shallow)
    assert_same_rows(result, [(0, day(1), day(43), 1.0, 0.9, 2, 0.1)])


def test_weekly_panel_forward_fills_last_price_for_four_weeks(run):
    result = run(history.weekly_price_panel, {0: 1.0, 6: 2.0, 42: 8.0}).drop(
        "product_id"
    )
    forward_filled = [(day(7 * week), 2.0, week, 2.0, 2.0) for week in range(5)]
    assert_same_rows(
        result,
        [*forward_filled, (day(35), None, 5, 2.0, 2.0), (day(42), 8.0, 0, 2.0, 3.0)],
    )


def test_survival_censors_current_price_at_last_sighting(run):
    result = run(
        history.price_survival,
        {0: 1.0, 1: 2.0, 8: 3.0, 15: 3.0},
        {0: 1.0, 5: 2.0, 19: 1.0},
    )
    assert_same_rows(
        result.drop("department"),
        [(0, 4, 0, 1, 1.0), (7, 3, 1, 1, 2 / 3), (14, 1, 1, 0, 0.0)],
    )


def test_fixed_base_index_is_geometric_mean_over_base_month_products(run):
    result = run(
        inflation.fixed_base_price_index,
        {0: 1.0, 31: 4.0},
        {30: 5.0, 31: 9.0, 59: 5.0},
        {31: 1.0, 60: 2.0},
    )
    assert_same_rows(
        result,
        [(JANUARY, 2, 100.0, None), (FEBRUARY, 2, 200.0, 2.0), (MARCH, 0, None, None)],
    )


def test_chained_index_is_unchanged_across_empty_month(run):
    result = run(inflation.chained_department_index, {0: 1.0, 31: 2.0, 91: 9.0}).drop(
        "department"
    )
    unchanged = [(month, 0, 1.0, 200.0) for month in (MARCH, APRIL)]
    assert_same_rows(
        result, [(JANUARY, 0, 1.0, 100.0), (FEBRUARY, 1, 2.0, 200.0), *unchanged]
    )


def test_annual_inflation_matches_products_twelve_months_apart(run):
    result = run(
        inflation.year_on_year_inflation,
        {0: 1.0, 366: 8.0},
        {30: 2.0, 366: 1.0},
        {31: 1.0, 366: 5.0},
    )
    assert_same_rows(
        result.drop("department"), [(dt.date(2025, 1, 1), 2, 2.0, 1, 1)] * 4
    )


def test_multilateral_index_links_months_with_no_common_products(run):
    result = run(
        inflation.multilateral_price_index,
        {0: 1.0, 31: 2.0},
        {31: 1.0, 60: 3.0},
        {91: 1.0},
    )
    assert_same_rows(
        result,
        [
            (JANUARY, 2, 100.0),
            (FEBRUARY, 2, 200.0),
            (MARCH, 1, 600.0),
            (APRIL, 0, None),
        ],
    )


def test_weekly_index_links_overlapping_products_and_ignores_single_observations(run):
    result = run(
        inflation.time_product_index,
        {0: 1.0, 7: 2.0},
        {7: 5.0, 14: 15.0},
        {14: 99.0},
        {21: 1.0},
    )
    assert_same_rows(
        result,
        [
            (day(0), 1, 100.0),
            (day(7), 2, 200.0),
            (day(14), 2, 600.0),
            (day(21), 1, None),
        ],
    )


def test_price_leadership_uses_four_week_window_and_excludes_same_day_changes(
    spark, tables
):
    shops = {"a": {1: 2.0}, "follows": {29: 2.0}, "late": {29: 1.0, 30: 2.0}}
    shops |= {"level": {1: 2.0, 2: 2.0}, "away": {30: 2.0}}
    catalog = [
        (product_id, shop, "tea", "Tea", "1g", None)
        for product_id, shop in enumerate(shops)
    ]
    prices = [
        (product_id, shop, *day_price)
        for product_id, shop in enumerate(shops)
        for day_price in ({0: 1.0} | shops[shop]).items()
    ]
    rows = [
        (n, shop, product_id, day(offset), price, make_timestamp())
        for n, (product_id, shop, offset, price) in enumerate(prices)
    ]
    result = comparison.price_leadership(
        spark, tables(product_catalog=catalog, price_history=rows)
    )
    expected = [("follows", "up", 1, 1, 1.0, 28.0), ("late", "up", 1, 0, 0.0, None)]
    assert_same_rows(result.filter("retailer = 'a'").drop("retailer"), expected)


def test_corrected_unit_prices_flag_naive_parsing_errors(spark, tables):
    texts = [("£1", "500g"), ("£3", "1.5L"), ("50p", "2 x 250ml"), ("£1", None)]
    records = [
        (n, "a", day(0), make_timestamp(), "tea", "Tea", *text)
        for n, text in enumerate(texts)
    ]
    result = cleaning.corrected_unit_prices(spark, tables(raw_products=records))
    expected = [
        (0, 2.0, "right"),
        (1, 2.0, "wrong_size"),
        (2, 1.0, "no_price"),
        (3, None, None),
    ]
    assert_same_rows(
        result.select("record_id", "unit_price", "plain_reading"), expected
    )


def test_audit_flags_brand_when_most_matches_are_partial_words(spark, tables):
    names = ["Oak Tea", "Oaked Wine", "Elm Jam", "Elms", "Elmo"]
    catalog = [(n, "a", "tea", name, None, None) for n, name in enumerate(names)]
    data_dir = tables(
        product_catalog=catalog, brand_names=zip(["Oak", "Oak", "Elm", "Ash", "", None])
    )
    expected = [
        ("Oak", 2, 2, 1, "sound"),
        ("Elm", 1, 3, 2, "cuts_words"),
        ("Ash", 1, 0, 0, "unused"),
    ]
    assert_same_rows(cleaning.brand_dictionary_audit(spark, data_dir), expected)


def tea(product_id, weight, shop="a"):
    return product_id, shop, "tea", "Tea", weight, None


def test_lineage_does_not_link_second_best_match(spark, tables):
    catalog = [
        tea(1, "100g"),
        tea(2, "100g"),
        tea(3, "50g"),
        tea(4, "100g"),
        tea(5, "12g"),
        tea(6, "25g"),
    ]
    prices = [
        (1, 0, 1.0),
        (2, 0, 2.0),
        (2, 1, 2.0),
        (3, 5, 1.5),
        (4, 5, 1.0),
        (5, 6, 1.0),
        (6, 40, 1.0),
        (7, 0, 1.0),
    ]
    sightings = [
        (product, "a", product, day(offset), price, make_timestamp())
        for product, offset, price in prices
    ]
    lineage = comparison.product_lineage(
        spark, tables(product_catalog=catalog, price_history=sightings)
    )
    roots = [("a", product, None, product, 1, 1.0) for product in (1, 2, 4, 5, 7)]
    assert_same_rows(lineage, [*roots, ("a", 3, 2, 2, 2, 1.5), ("a", 6, 3, 2, 3, 2.0)])


def test_shopping_list_uses_whole_packs_of_available_products(spark, tables):
    catalog = [
        tea(1, "250g"),
        tea(2, "100g", "b"),
        tea(3, "1kg", "b"),
        (4, "a", "jam", "Jam", "300g", None),
    ]
    prices = [("a", 1, 29, 2.0), ("b", 2, 1, 0.5), ("b", 3, 0, 0.1), ("a", 4, 29, 3.0)]
    sightings = [
        (product, shop, product, day(offset), price, make_timestamp())
        for shop, product, offset, price in prices
    ]
    watched = [(1, None), (1, day(29)), (4, None), (2, day(28)), (99, None)]
    watches = [
        (watch_id, 7, product, None, day(0), end_date)
        for watch_id, (product, end_date) in enumerate(watched)
    ]
    data_dir = tables(
        product_catalog=catalog, price_history=sightings, price_watches=watches
    )
    assert_same_rows(
        comparison.shopping_list_comparison(spark, data_dir),
        [(7, "a", 2, 2, 5.0, 4.5, 1), (7, "b", 2, 1, 1.5, 1.5, 2)],
    )


def test_only_lineage_index_captures_shrinkflation(spark, tables):
    prices = [(1, 20, 1.0), (2, 40, 1.0), (2, 70, 1.1)]
    sightings = [
        (offset, "a", product, day(offset), price, make_timestamp())
        for product, offset, price in prices
    ]
    data_dir = tables(
        product_catalog=[tea(1, "100g"), tea(2, "80g")], price_history=sightings
    )
    assert_same_rows(
        comparison.lineage_price_index(spark, data_dir).drop("retailer"),
        [
            (JANUARY, 0, 0, 100.0, 100.0),
            (FEBRUARY, 0, 1, 100.0, 125.0),
            (MARCH, 1, 0, 110.0, 137.5),
        ],
    )
