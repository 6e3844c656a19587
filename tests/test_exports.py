import datetime as dt
import itertools
import math
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.brute_force import split_csv
from tests.support import (
    assert_same_rows,
    read_csv_export,
    data_files,
    day,
    make_df,
    make_timestamp,
    run_sql,
    to_tuples,
)
from trolleyline.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    has_closed_quotes,
)
from trolleyline.plans import statements
from trolleyline.plans.exports import csv_exports_ingest, dated_snapshot_export
from trolleyline.plans.lake import lake_partition_reload, price_periods_merge
from trolleyline.sources.exports import (
    build_dated_key,
    read_export,
    save_snapshot,
    write_export,
)


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_csv_round_trip_preserves_special_characters(spark, target):
    texts = generate_all_strings(['"', ",", "\\", "\n", "\r", " ", "#", "é", "\0"], 4)
    df = make_df(
        spark,
        "first string, number double, last string",
        [(text, -math.inf, text) for text in texts],
    )
    expected = [(text or None, -math.inf, text or None) for text in texts]
    assert_same_rows(
        read_export(spark, [write_export(df, target)], df.schema), expected
    )


def test_csv_splitting_matches_reference_parser(spark):
    texts = generate_all_strings(['"', ",", "\n", "\r", "a"], 6) + [
        "\N{BYTE ORDER MARK}a\n\N{BYTE ORDER MARK}b",
        '"' + '""x' * 50_000 + '",b',
    ]
    records_col = F.transform(
        split_csv_records("text"),
        lambda record: F.when(has_closed_quotes(record), split_csv_fields(record)),
    )
    parsed_df = make_df(spark, "text string", [(text,) for text in texts]).select(
        "text", records_col
    )
    assert dict(to_tuples(parsed_df)) == {text: split_csv(text) for text in texts}


def test_dated_keys():
    assert build_dated_key("shop", day(0)) == "shop_20240101.csv"
    assert (
        build_dated_key("shop", day(0), "/shop/raw/", "Parquet")
        == "shop/raw/shop_20240101.parquet"
    )
    with pytest.raises(ValueError, match="out of the target"):
        build_dated_key("../shop", day(0))


def test_rejects_unknown_format_before_writing(spark, empty_dir, target):
    with pytest.raises(ValueError, match="json"):
        dated_snapshot_export(spark, empty_dir, target, formats=["csv", "json"])
    assert not Path(target).exists()


def test_later_snapshot_overwrites_same_day_snapshot(spark, target):
    start_date = dt.date.today()
    for row_count in (3, 1):
        location = save_snapshot(
            spark.range(row_count), Path(target).as_uri(), "shop", day=day(0)
        )
    assert location == f"{Path(target).as_uri()}/shop_20240101.csv"
    assert read_csv_export(f"{target}/shop_20240101.csv") == [["id"], ["0"]]
    assert save_snapshot(spark.range(1), target, "shop") in {
        f"{target}/{build_dated_key('shop', snapshot_date)}"
        for snapshot_date in (start_date, dt.date.today())
    }


def test_write_failure_fails_the_job(spark, target):
    Path(target).write_text("a file, so nothing can be written below it")
    with pytest.raises(Py4JJavaError):
        save_snapshot(spark.range(1), target, "shop")


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "prices.txt").write_text("not written by a job")
    with pytest.raises(FileExistsError):
        write_export(spark.range(1), str(tmp_path))
    assert (tmp_path / "prices.txt").exists()


def test_ingests_files_with_and_without_weight_column_from_directory(
    spark, empty_dir, tmp_path, target
):
    files = {
        "one/a b%_20240101.csv": "product_name,price,weight,category\nTea,£1,1g,tea\n".encode(),
        "two/deep/c_20240102.csv": "product_name,price,category\r\nJam,£2,jam\r\n".encode(),
        "c_20240103.csv": "product_name,price,category\nJam,£2,jam\n".encode("latin-1"),
    }
    for name, content in files.items():
        (tmp_path / "uploads" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "uploads" / name).write_bytes(content)
    lake_df = csv_exports_ingest(
        spark, empty_dir, target, uploads_dir=str(tmp_path / "uploads")
    ).drop("file_id")
    assert_same_rows(
        lake_df,
        [
            ("a b%", day(0), "Tea", "£1", "1g", "tea"),
            ("c", day(1), "Jam", "£2", None, "jam"),
        ],
    )
    assert to_tuples(spark.read.parquet(f"{target}/bad_files").select("reason")) == [
        ("unreadable",)
    ]


def test_dated_snapshots_can_be_reingested(spark, awkward_dir, tmp_path, target):
    manifest_df = dated_snapshot_export(
        spark, awkward_dir, str(tmp_path / "exports"), formats=["csv"]
    )
    lake_df = csv_exports_ingest(
        spark, awkward_dir, target, uploads_dir=str(tmp_path / "exports")
    )
    assert_same_rows(
        lake_df.groupBy("retailer", "scrape_date").count(),
        manifest_df.select("retailer", "scrape_date", "records"),
    )


def test_export_after_rerun_overwrites_existing_keys(spark, tables, target):
    first_run = [
        (record_id, "shop", day(0), make_timestamp(), "tea", "A", "£1", None)
        for record_id in range(3)
    ]
    dated_snapshot_export(spark, tables(raw_products=first_run), target)
    rerun = [(9, "shop", day(0), make_timestamp(hours=1), "jam", 'B,\n"b"', "£2", None)]
    manifest_df = dated_snapshot_export(
        spark, tables(raw_products=first_run + rerun), target
    )
    assert_same_rows(
        manifest_df,
        [
            (f"shop/raw/shop_20240101.{file_format}", "shop", day(0), file_format, 1, 1)
            for file_format in ("csv", "parquet")
        ],
    )
    assert read_csv_export(f"{target}/shop/raw/shop_20240101.csv")[1:] == [
        ['B,\n"b"', "£2", "", "jam"]
    ]


def test_single_date_export_leaves_other_keys_untouched(spark, tables, target):
    data_dir = tables(
        raw_products=[
            (
                offset,
                "shop",
                day(offset),
                make_timestamp(offset),
                "tea",
                "A",
                "£1",
                None,
            )
            for offset in (0, 1)
        ]
    )
    dated_snapshot_export(spark, data_dir, target, formats=["csv"])
    files_before = data_files(target)
    manifest_df = dated_snapshot_export(
        spark, data_dir, target, formats=["csv"], dates=[day(1)]
    )
    assert to_tuples(manifest_df.select("object_key")) == [
        ("shop/raw/shop_20240102.csv",)
    ]
    assert {path.parent.name for path in files_before - data_files(target)} == {
        "shop_20240102.csv"
    }


def test_ingest_quarantines_with_reasons_and_is_idempotent(spark, tables, target):
    # Synthetic files, deliberately corrupted.
    uploads = [
        (
            1,
            "a/shop_20240101.csv",
            make_timestamp(),
            'price,category,product_name\n£1,tea,A\nshort\n£2,tea,"open',
        ),
        (2, "a/shop_latest.csv", make_timestamp(), "price,category,product_name\n"),
        (3, "b/shop_20240101.csv", make_timestamp(), "cost\n1"),
    ]
    for _ in range(2):
        lake_df = csv_exports_ingest(spark, tables(export_files=uploads), target)
    assert to_tuples(lake_df) == [(1, "shop", day(0), "A", "£1", None, "tea")]
    assert_same_rows(
        spark.read.parquet(f"{target}/bad_files").drop("object_key"),
        [(2, "bad_key"), (3, "bad_header")],
    )
    assert_same_rows(
        spark.read.parquet(f"{target}/bad_records"),
        [(1, 2, "field_count", "short"), (1, 3, "unclosed_quote", '£2,tea,"open')],
    )


def test_unreadable_newer_upload_removes_superseded_rows_from_lake(
    spark, tables, target
):
    upload = (
        1,
        "a/50%=x_20240101.csv",
        make_timestamp(),
        "price,category,product_name\n£1,tea,A",
    )
    assert csv_exports_ingest(spark, tables(export_files=[upload]), target).count() == 1
    assert (
        csv_exports_ingest(
            spark,
            tables(export_files=[upload, (2, upload[1], make_timestamp(1), None)]),
            target,
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "job", [dated_snapshot_export, lake_partition_reload, price_periods_merge]
)
def test_job_is_idempotent_on_non_default_file_system(
    spark, awkward_dir, target, mounted, job
):
    expected = run_sql(awkward_dir, statements.build_sql_statement(job.__name__))
    for _ in range(2):
        assert_same_rows(job(spark, mounted(awkward_dir), mounted(target)), expected)
