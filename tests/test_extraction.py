"""Tests for the files and reports written by the page jobs. Their returned rows are checked in test_results."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import RETAILER_SPECS, make_fetch_row, listing, selector, tile
from tests.support import (
    assert_same_rows,
    read_csv_export,
    data_files,
    day,
    make_df,
    to_tuples,
)
from trolleyline.functions.urls import build_page_url
from trolleyline.operators.intake import PAGES_PER_BLOCK, with_category_and_page_no
from trolleyline.plans import crawls, extraction, inspection
from trolleyline.sources.specs import Specs

REQUESTED_CATEGORIES = [
    (spec[0], category) for spec in RETAILER_SPECS for category in ("tea", "jam", "jam")
]
HEADER = ["product_name", "price", "weight", "category"]


@pytest.fixture
def shop(tables):
    return lambda *pages, specs=RETAILER_SPECS, requested=REQUESTED_CATEGORIES: tables(
        retailer_specs=specs, requested_categories=requested, listing_pages=pages
    )


def test_templated_url_round_trips_category_and_page_number(spark):
    templates_df = make_df(
        spark, "template string", [(spec[1],) for spec in RETAILER_SPECS if spec[3]]
    )
    urls_df = templates_df.select(
        build_page_url("template", F.lit("caf%C3%A9"), F.lit(12)).alias("url")
    )
    assert (
        to_tuples(with_category_and_page_no(urls_df).drop("url"))
        == [("caf%C3%A9", 12)] * 2
    )


def test_writes_one_csv_per_date_and_rerun_overwrites_only_its_date(
    spark, shop, target
):
    other_date_pages = [
        make_fetch_row(2, "ashvane", listing(tile(" Mint, fresh")), on=1),
        make_fetch_row(3, "ashvane", "busy", on=2),
    ]
    extraction.positional_pages_to_dated_csv(
        spark,
        shop(make_fetch_row(1, "ashvane", listing(tile("Old"))), *other_date_pages),
        target,
    )
    untouched_files = data_files(f"{target}/ashvane/ashvane_20240102.csv")

    rerun_pages = [
        make_fetch_row(4, "ashvane", listing(tile("New"))),
        make_fetch_row(5, "ashvane", listing(tile("Plum")), category="jam"),
    ]
    extraction.positional_pages_to_dated_csv(
        spark,
        shop(*rerun_pages, *other_date_pages),
        target,
        categories=["tea"],
        dates=[day(0)],
    )

    assert read_csv_export(f"{target}/ashvane/ashvane_20240101.csv") == [
        HEADER,
        ["New", "£1.00", "500g", "tea"],
    ]
    assert read_csv_export(f"{target}/ashvane/ashvane_20240102.csv") == [
        HEADER,
        [" Mint, fresh", "£1.00", "500g", "tea"],
    ]
    assert read_csv_export(f"{target}/ashvane/ashvane_20240103.csv") == [HEADER]
    assert data_files(f"{target}/ashvane/ashvane_20240102.csv") == untouched_files
    assert sorted(path.name for path in Path(target).iterdir()) == [
        "_journal",
        "_replaced",
        "ashvane",
    ]


def test_tile_job_reports_products_and_requested_categories(spark, shop, target):
    pages = [
        make_fetch_row(1, "brackmoor", listing(tile("A"), count="3")),
        make_fetch_row(2, "brackmoor", None, page_no=2),
    ]
    data_dir = shop(
        *pages,
        make_fetch_row(
            3, "brackmoor", listing('<li class="tile-box wide">'), page_no=3
        ),
    )
    for _ in range(2):
        extraction.tile_pages_to_csv(spark, data_dir, target)
    assert read_csv_export(f"{target}/products.csv")[1:] == [
        ["A", "£1.00", "tea"],
        ["N/A", "Out of Stock", "tea"],
    ]
    report = json.loads(Path(target, "report.json").read_text())
    assert (report["products"], report["requested_categories"]) == (2, 2)


def test_extracts_full_category_from_single_page_of_unclosed_tiles(spark, shop, target):
    tiles = [tile(f"Tea {i}").removesuffix("</li>") for i in range(1, 2401)]
    data_dir = shop(
        make_fetch_row(1, "corvelle", listing(*tiles, count="2,400 products")),
        make_fetch_row(2, "corvelle", None, "jam"),
    )
    records_df = extraction.long_pages_to_csv(spark, data_dir, target)
    assert_same_rows(
        records_df.select("record_no", "product_name"),
        [(i, f"Tea {i}") for i in range(1, 2401)],
    )
    completeness_df = spark.read.parquet(f"{target}/completeness").select(
        "category", "scraped", "declared_count", "full_completeness"
    )
    assert_same_rows(completeness_df, [("tea", 2400, 2, 1.0), ("jam", 0, 1, None)])


def test_writes_facet_lists_and_reports_pages_without_marker(spark, shop, target):
    panel_html = (
        '<h6 class="facet-checkbox"> Herbal (2) </h6><span class="align-left text-capitalize"> Brand</span>'
        '<h6 class="facet-checkbox"> Oak (12) </h6><h6 class="facet-checkbox">Vegan (1)</h6>'
    )
    extraction.facet_dictionary_build(
        spark,
        shop(
            make_fetch_row(1, "ashvane", panel_html),
            make_fetch_row(2, "ashvane", "busy", "jam"),
        ),
        target,
    )
    assert_same_rows(spark.read.parquet(f"{target}/brands"), [(" Oak",), ("Gianni's",)])
    assert to_tuples(spark.read.parquet(f"{target}/sub_categories")) == [("Herbal",)]
    assert to_tuples(
        spark.read.parquet(f"{target}/pages_without_marker").select("page_id")
    ) == [(2,)]


def test_new_retailer_needs_only_a_spec_and_writes_only_its_partitions(
    spark, shop, target
):
    spec = (
        "newshop",
        "https://n.example/a/{category}",
        "zip",
        False,
        "last_whole",
        "skip",
        None,
        selector("B", "token", "n"),
        selector("i", "contains", "co", "DATA-P"),
        None,
        selector("u", "token", "c"),
    )
    pages = [
        make_fetch_row(1, "ashvane", listing(tile("A"))),
        make_fetch_row(2, "ashvane", listing(tile("A").replace("title", "alt")), "jam"),
        make_fetch_row(3, "newshop", "<b class=n>Tea</b><i class=cost data-p=2></i>"),
    ]
    extraction.all_retailers_to_lake(spark, shop(*pages), target)
    files_before = data_files(f"{target}/products")
    data_dir = shop(
        *pages, specs=[*RETAILER_SPECS, spec], requested=[("newshop", "tea")]
    )
    lake_df = extraction.all_retailers_to_lake(
        spark, data_dir, target, retailers=["newshop"]
    )
    assert_same_rows(
        lake_df.select("retailer", *HEADER[:3]),
        [("ashvane", "A", "£1.00", "500g"), ("newshop", "Tea", "2", None)],
    )
    assert files_before < data_files(f"{target}/products")
    assert to_tuples(
        spark.read.parquet(f"{target}/page_errors").select("page_id", "problem")
    ) == [(2, "missing_attribute")]


def test_rerun_with_no_records_clears_its_partitions(spark, shop, target):
    valid_page = make_fetch_row(1, "ashvane", listing(tile("A")))
    blocked_page = make_fetch_row(2, "ashvane", "busy")
    extraction.all_retailers_to_lake(spark, shop(valid_page), target)
    assert (
        extraction.all_retailers_to_lake(
            spark, shop(valid_page, blocked_page), target
        ).count()
        == 0
    )
    assert (
        extraction.all_retailers_to_lake(spark, shop(valid_page), target).count() == 1
    )
    assert spark.read.parquet(f"{target}/page_errors").count() == 0


def test_reports_all_spec_validation_errors_together(spark):
    invalid_spec = (
        "shop",
        "https://s.example/{category}",
        "tile",
        True,
        "guess",
        "skip",
        None,
        selector("a", "like", "x"),
        *RETAILER_SPECS[0][8:],
    )
    with pytest.raises(
        ValueError,
        match=r"count_rule must.*lacks \{page\}.*tile_sel is missing.*name_sel.match_kind",
    ):
        Specs.from_table(make_df(spark, "retailer_specs", [invalid_spec]))


def test_broken_category_fails_or_is_skipped_per_retailer_error_policy(
    spark, shop, target
):
    pages = [
        make_fetch_row(
            2 * i + is_broken,
            retailer,
            None if is_broken else listing(tile("A")),
            "jam" if is_broken else "tea",
        )
        for i, retailer in enumerate(["brackmoor", "corvelle"])
        for is_broken in (0, 1)
    ]
    runs_df = extraction.category_error_policy(spark, shop(*pages), target)
    assert_same_rows(
        runs_df.select("retailer", "status", "published"),
        [("brackmoor", "failed", 0), ("corvelle", "partial", 1)],
    )
    assert to_tuples(spark.read.parquet(f"{target}/products").select("retailer")) == [
        ("corvelle",)
    ]
    assert (
        to_tuples(spark.read.parquet(f"{target}/broken_categories").select("category"))
        == [("jam",)] * 2
    )


def test_quarantined_pages_keep_their_html(spark, shop, target):
    inspection.page_errors(
        spark,
        shop(
            make_fetch_row(1, "corvelle", tile("A")),
            make_fetch_row(2, "corvelle", listing(tile("A")), "jam"),
        ),
        target,
    )
    assert to_tuples(
        spark.read.parquet(f"{target}/quarantine").select("problem", "html")
    ) == [("cut_short", tile("A"))]


def test_crawl_plan_covers_all_pages_across_multiple_blocks(spark, shop):
    last_page = 2 * PAGES_PER_BLOCK + 1
    plan_df = crawls.crawl_url_plan(
        spark,
        shop(
            make_fetch_row(1, "ashvane", listing(count=last_page)),
            requested=[("ashvane", "tea")],
        ),
    )
    assert to_tuples(
        plan_df.selectExpr("count(*)", "count(DISTINCT url)", "max(page_no)")
    ) == [(last_page,) * 3]


def test_proposed_selectors_match_specs_until_layout_drifts(spark, sample_dir):
    proposals = inspection.selector_induction(spark, sample_dir).collect()
    redesigns = (
        inspection.layout_drift(spark, sample_dir).filter("trend = 'rose'").collect()
    )
    mismatches = [
        row
        for row in proposals
        if row.spec_agreement is not None and row.spec_agreement < 0.9
    ]
    assert {(row.retailer, row.scrape_date, row.tag) for row in mismatches} == {
        row[:3] for row in redesigns
    }
    for run_key in {row[:2] for row in proposals}:
        assert {"tile", "name", "price"} <= {
            row.selector for row in proposals if row[:2] == run_key
        }


def test_proposes_selectors_for_retailer_without_spec(spark, shop):
    tiles = (
        f'<div class="box-{i % 2}"><h2 class="what">Green Tea {"x" * i}</h2><i class="note">incl. tax</i>'
        f'<b class="pay" data-gbp="{i}.50">Add to basket</b><u class="net">{i}00g</u></div>'
        for i in range(1, 9)
    )
    proposals_df = inspection.selector_induction(
        spark,
        shop(
            make_fetch_row(1, "newshop", f'<main class="grid">{"".join(tiles)}</main>')
        ),
    )
    assert_same_rows(
        proposals_df.select(
            "selector",
            "tag",
            "match_kind",
            "class_value",
            "attr_name",
            "hits",
            "spec_agreement",
        ),
        [
            ("tile", "div", "contains", "box-", None, 8, None),
            ("name", "h2", "token", "what", None, 8, None),
            ("price", "b", "token", "pay", "data-gbp", 8, None),
            ("weight", "u", "token", "net", None, 8, None),
        ],
    )


def test_supports_over_1000_retailers_in_one_job(spark, shop):
    specs = [(f"shop {i}", *RETAILER_SPECS[0][1:]) for i in range(1001)]
    data_dir = shop(
        make_fetch_row(1, "shop 1000", listing(tile("A"))),
        specs=specs,
        requested=[("shop 1000", "tea")],
    )
    assert to_tuples(
        extraction.all_retailers_to_lake(spark, data_dir).select("retailer")
    ) == [("shop 1000",)]


def brand_panel_html(brand):
    return f'<span class="align-left text-capitalize"> Brand</span><h6 class="facet-checkbox">{brand} (1)</h6>'


def test_single_date_rerun_preserves_clean_products_and_brands(spark, shop, target):
    data_dir = shop(
        make_fetch_row(
            1, "ashvane", listing(tile("Elm Tea")) + brand_panel_html("Oak")
        ),
        make_fetch_row(
            2, "ashvane", listing(tile("Oak Jam")) + brand_panel_html("Elm"), on=1
        ),
    )
    extraction.pages_to_clean_products(spark, data_dir, target)
    other_date_files = data_files(f"{target}/clean_products/scrape_date={day(1)}")
    clean_df = extraction.pages_to_clean_products(
        spark, data_dir, target, dates=[day(0)]
    )
    assert_same_rows(clean_df.select("product_name"), [("Tea",), ("Jam",)])
    assert_same_rows(
        spark.read.parquet(f"{target}/brands"), [("Oak",), ("Elm",), ("Gianni's",)]
    )
    assert other_date_files and other_date_files < data_files(target)


def test_facets_can_be_filtered_by_category(spark, shop):
    data_dir = shop(
        make_fetch_row(1, "ashvane", brand_panel_html("Oak")),
        make_fetch_row(2, "ashvane", brand_panel_html("Elm"), "jam"),
    )
    assert to_tuples(
        extraction.facet_counts(spark, data_dir, categories=["jam"]).select("label")
    ) == [("Elm",)]
    labels_df = extraction.facet_dictionary_build(
        spark, data_dir, categories=["jam"]
    ).select("label")
    assert_same_rows(labels_df, [("Elm",), ("Gianni's",)])


def test_coverage_counts_tiles_that_yield_records_including_outer_tiles(spark, shop):
    nested_html = listing(f'<li class="tile-box wide">{tile("A")}</li>')
    data_dir = shop(
        make_fetch_row(1, "brackmoor", listing('<li class="tile-box wide">')),
        make_fetch_row(2, "brackmoor", nested_html),
    )
    coverage_df = inspection.selector_coverage(spark, data_dir).drop(
        "retailer", "scrape_date"
    )
    assert_same_rows(coverage_df, [("name", 2, 2, 1.0), ("price", 2, 2, 1.0)])


@pytest.mark.parametrize(
    "job", [extraction.category_error_policy, inspection.page_errors]
)
def test_single_retailer_and_date_run_leaves_other_partitions_untouched(
    spark, shop, target, job
):
    runs = [
        (retailer, offset)
        for retailer in ("brackmoor", "corvelle")
        for offset in (0, 1)
    ]
    data_dir = shop(
        *(
            make_fetch_row(page_id, retailer, tile("A"), on=offset)
            for page_id, (retailer, offset) in enumerate(runs)
        )
    )
    assert job(spark, data_dir, target).count() == 4
    files_before = data_files(target)
    single_run_df = job(spark, data_dir, target, retailers=["corvelle"], dates=[day(1)])
    assert to_tuples(single_run_df.select("retailer", "scrape_date")) == [
        ("corvelle", day(1))
    ]
    overwritten_partitions = {
        path.parts[-3:-1] for path in files_before - data_files(target)
    }
    assert overwritten_partitions == {("retailer=corvelle", f"scrape_date={day(1)}")}


@pytest.mark.parametrize(
    "job",
    [
        extraction.tile_pages_to_csv,
        extraction.long_pages_to_csv,
        crawls.page_intake,
        crawls.missing_pages,
        inspection.category_completeness,
    ],
)
def test_page_job_supports_date_filter(spark, awkward_dir, job):
    assert set(
        to_tuples(job(spark, awkward_dir, dates=[day(900)]).select("scrape_date"))
    ) == {(day(900),)}


def test_retailer_and_date_filters_are_pushed_down_to_scan(spark, awkward_dir, capsys):
    inspection.selector_matches(spark, awkward_dir, ["corvelle"], [day(1)]).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        "EqualTo(retailer,corvelle)" in plan
        and f"EqualTo(scrape_date,{day(1)})" in plan
    )
