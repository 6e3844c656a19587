import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.awkward import BRANDS, NBSP, WORDS
from tests.support import assert_same_rows, day, make_df, make_timestamp, to_tuples
from trolleyline.functions.prices import plain_price
from trolleyline.functions.sizes import name_before_digits, plain_quantity, plain_unit
from trolleyline.functions.text import (
    WHITE_SPACE,
    collapse,
    composed,
    trigram_set,
    trim,
)
from trolleyline.operators.brands import (
    BrandDictionary,
    attribute_brands,
    build_dictionary_pattern,
)
from trolleyline.operators.cleaning import (
    clean_records,
    with_pack_price,
    with_pack_size,
)
from trolleyline.plans.cleaning import clean_products_strict

RAW_COLUMNS = "product_name string, price string, weight string"


def dictionary(spark, brands, **options):
    return BrandDictionary(
        make_df(spark, "brand_names", [(brand,) for brand in brands]), **options
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            plain_price,
            {
                "£1.29": 1.29,
                f"££ -1e2{NBSP}\n": -100.0,
                ".5": 0.5,
                "89p": None,
                "1,299.00": None,
                "NaN": None,
            },
        ),
        (
            plain_price,
            {
                "1.0f": None,
                "1_000": None,
                "1e999": None,
                "Out of Stock": None,
                "": None,
                None: None,
            },
        ),
        (
            plain_unit,
            {
                "500g": "g",
                "1.5L": "L",
                "6x330ml": "ml",
                "x2": None,
                "per 100g": "per",
                "70gé": None,
                "N/A": "N",
            },
        ),
        (
            plain_quantity,
            {
                "500g": 500.0,
                "1.5L": 1.0,
                "0.5kg": 0.0,
                "6x330ml": 6.0,
                "each": None,
                "３": None,
            },
        ),
        (
            name_before_digits,
            {
                "Peas 500g": "Peas ",
                "7UP": None,
                "Tea ３": "Tea ",
                "½ Loaf\nCut": "½ Loaf\nCut",
                "": None,
            },
        ),
        (
            trim,
            {f"{WHITE_SPACE}a  b{WHITE_SPACE}": "a  b", "\x1fa": "\x1fa", None: None},
        ),
        (
            collapse,
            {f"{WHITE_SPACE}a{WHITE_SPACE}b{WHITE_SPACE}": "a b", NBSP: "", None: None},
        ),
        (
            composed,
            {"Cafe\N{COMBINING ACUTE ACCENT}": "Café", "½ ﬁ 🌶": "½ ﬁ 🌶", None: ""},
        ),
        (trigram_set, {"aaaa": ["aaa"], "a🌶b\n": ["a🌶b", "🌶b\n"], "ab": []}),
    ],
)
def test_text_functions(spark, function, cases):
    texts_df = make_df(spark, "text string", [(text,) for text in cases])
    assert dict(to_tuples(texts_df.select("text", function("text")))) == cases


def test_clean_records(spark):
    cases = {
        ("Everyday Essentials  M&S (UK) Peas 500g", "£2", "500g"): (
            "Peas",
            2.0,
            500.0,
            "g",
            0.004,
        ),
        ("Everyday 1L", "£2", "0.5kg"): ("", 2.0, 0.0, "kg", math.inf),
        ("everyday NotEverydayAtAll", "-2", "0g"): (
            "everyday NotAtAll",
            -2.0,
            0.0,
            "g",
            -math.inf,
        ),
        ("7UP", "0", "0g"): (None, 0.0, 0.0, "g", None),
        (None, None, None): (None, None, None, None, None),
    }
    brands = dictionary(spark, ["Everyday", "Everyday Essentials", "M&S (UK)"])
    assert_same_rows(
        clean_records(make_df(spark, RAW_COLUMNS, cases), brands), cases.values()
    )


@pytest.mark.parametrize("brands", [[], ["", None]])
def test_empty_brand_list_removes_nothing(spark, brands):
    names_df = make_df(spark, "product_name string", [(" Oak  Tea ",)])
    assert to_tuples(attribute_brands(names_df, dictionary(spark, brands))) == [
        (" Oak  Tea ", None, 0, False, "Oak Tea")
    ]


@given(
    st.sets(st.text("ab.|\\ é", min_size=1, max_size=4), min_size=1),
    st.text("ab.|\\ éc", max_size=20),
)
@settings(max_examples=300, deadline=None, database=None)
def test_trie_pattern_matches_longest_entry(entries, name):
    expected = max(
        (entry for entry in entries if name.startswith(entry)), key=len, default=None
    )
    match = re.match(build_dictionary_pattern(sorted(entries)), name)
    assert (match and match[0]) == expected


def test_dictionary_too_large_to_collect_gives_same_results(spark):
    rng = random.Random(2)
    texts = [
        rng.choice(["", " "]).join(rng.choices(WORDS, k=rng.randint(0, 5)))
        for _ in range(300)
    ]
    names_df = make_df(
        spark,
        "product_id int, product_name string",
        enumerate([*texts, *texts[:9], None]),
    )
    regex_based = dictionary(spark, BRANDS)
    join_based = dictionary(spark, BRANDS, max_pattern_brands=3)
    assert_same_rows(
        attribute_brands(names_df, join_based), attribute_brands(names_df, regex_based)
    )
    assert_same_rows(
        join_based.remove_from(names_df), regex_based.remove_from(names_df)
    )


def test_very_long_brand_is_fully_removed(spark):
    brand = "Oak" * 1000 + "!"
    names_df = make_df(
        spark, "product_name string", [(f"{brand} Tea",), (f"{brand[:-1]}? Tea",)]
    )
    for max_pattern_brands in (1, 2):
        brands = dictionary(
            spark, [brand, "Oak"], max_pattern_brands=max_pattern_brands
        )
        assert_same_rows(brands.remove_from(names_df), [("Tea",), ("? Tea",)])


def test_long_nested_and_duplicate_entries_do_not_require_join(spark, capsys):
    brands = dictionary(
        spark, ["o" * length for length in range(1, 400, 2)] * 3, max_pattern_brands=200
    )
    result = brands.split(make_df(spark, "product_name string", [("o" * 300,)]))
    assert to_tuples(result.select("brands")) == [(["o" * 299, "o"],)]
    result.explain()
    assert "Join" not in capsys.readouterr().out


def test_strict_cleaning_reports_invalid_price_in_error(spark):
    valid_rows = [("Tea", "£1", "1g"), ("Tea", None, "1g")]
    invalid_rows = [("Tea", "89p", "1g")]
    assert (
        len(
            to_tuples(
                clean_records(
                    make_df(spark, RAW_COLUMNS, valid_rows),
                    dictionary(spark, []),
                    strict=True,
                )
            )
        )
        == 2
    )
    with pytest.raises(PySparkException, match="89p"):
        clean_records(
            make_df(spark, RAW_COLUMNS, valid_rows + invalid_rows),
            dictionary(spark, []),
            strict=True,
        ).collect()


def test_strict_job_quarantines_or_fails(spark, tables, target):
    prices = [("tea", "£1"), ("tea", None), ("jam", "£2"), ("jam", "Out of Stock")]
    data_dir = tables(
        raw_products=[
            (n, "a", day(0), make_timestamp(), aisle, "Tea", price, "1g")
            for n, (aisle, price) in enumerate(prices)
        ]
    )
    with pytest.raises(ValueError, match="Record 3 .*Out of Stock"):
        clean_products_strict(spark, data_dir, target, fail_on_bad_price=True)
    clean_products_strict(spark, data_dir, target)
    assert_same_rows(
        spark.read.parquet(f"{target}/clean_products").select("record_id", "price"),
        [(0, 1.0), (1, None)],
    )
    assert to_tuples(
        spark.read.parquet(f"{target}/quarantine").select("record_id", "price")
    ) == [(3, "Out of Stock")]


def test_pack_prices(spark):
    cases = [
        ("Now £1,299.50 EACH", "pounds", 1299.5),
        ("89P", "pence", 0.89),
        ("4 for £3", "multibuy", 0.75),
        ("£0", "pounds", 0.0),
        ("£2/kg", "per_kg", None),
        ("out of stock", "out_of_stock", None),
        (" n/a", "missing", None),
        (None, "missing", None),
        ("0 for £3", "unreadable", None),
        ("-£1.00", "unreadable", None),
        ("££1", "unreadable", None),
        ("1,29", "unreadable", None),
    ]
    assert_same_rows(
        with_pack_price(make_df(spark, "price string", [case[:1] for case in cases])),
        cases,
    )


def test_pack_sizes(spark):
    cases = [
        ("Cola 2L", "6 x 330ml", 6, 1980.0, "ml", "weight"),
        ("Cola 1.5 Litres", "large", 1, 1500.0, "ml", "name"),
        ("Lime 80g", " Each ", 1, 1.0, "item", "weight"),
        (None, "2×1,250G", 2, 2500.0, "g", "weight"),
        ("Rice 1kg", "0g", None, None, None, None),
        ("12 large eggs", None, None, None, None, None),
    ]
    assert_same_rows(
        with_pack_size(
            make_df(
                spark,
                "product_name string, weight string",
                [case[:2] for case in cases],
            )
        ),
        cases,
    )
