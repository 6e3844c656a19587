"""Tests for chunked CSV reads and incremental loading of uploads in bounded batches."""

import math
import os
import random

import pyarrow.parquet as pq
import pytest

from tests.brute_force import split_csv
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    data_files,
    day,
    snapshot_file_stats,
    make_timestamp,
    read_rows,
    stopping_after_moves,
    to_tuples,
    unreadable,
)
from trolleyline.operators.uploads import (
    bad_records,
    count_records,
    good_records,
    parse_uploads,
)
from trolleyline.plans.exports import csv_exports_audit
from trolleyline.sources.compaction import compact_lake
from trolleyline.sources.csv_files import add_upload_metadata, read_csv_files
from trolleyline.sources.lake import RUN_PARTITION_COLUMNS, LakeTable
from trolleyline.streaming.uploads import PRODUCT_SCHEMA, load_new_uploads
from trolleyline.workspace import materialize

HEADER = "product_name,price,category\n"
BOM = "\N{BYTE ORDER MARK}"


@pytest.fixture
def upload(tmp_path):
    """Return a helper that writes a landing file with its mtime at a given hour and returns the landing folder."""

    def write_file(key, content, hour=0):
        path = tmp_path / "landing" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        os.utime(path, (make_timestamp(hours=hour).timestamp(),) * 2)
        return str(tmp_path / "landing")

    return write_file


def read_products_lake(spark, target):
    return LakeTable.declare(
        spark, f"{target}/products", PRODUCT_SCHEMA, RUN_PARTITION_COLUMNS
    ).read()


@pytest.mark.parametrize(("part_bytes", "split_bytes"), [(1, 1 << 20), (23, 150)])
def test_chunked_read_matches_whole_file_read(
    spark, awkward_dir, upload, part_bytes, split_bytes
):
    # Synthetic, deliberately malformed files.
    rng = random.Random(5)
    tokens = ['"', '"', ",", ",", "\n", "\n", "\r", "\r\n", "é", BOM]
    prefixes = [HEADER] * 3 + [
        BOM + HEADER,
        BOM * 2 + HEADER,
        "\n\r\n" + HEADER,
        '"\n' + HEADER,
        "",
    ]
    texts = [
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=rng.randint(0, 60)))
        for _ in range(150)
    ]
    texts += [
        row["csv_text"] or "\n\n" for row in read_rows(awkward_dir, "export_files")
    ]
    for i, text in enumerate(
        [*texts, f"{HEADER}a,b,c\r", f"{HEADER}a,b,c\n£,b,c".encode("latin-1")]
    ):
        folder = upload(f"{i}/shop_20240101.csv", text)

    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    split_session.conf.set("spark.sql.files.openCostInBytes", 0)
    split_session.conf.set("spark.sql.files.maxPartitionNum", 8)
    whole_df, chunked_df = (
        materialize(parse_uploads(add_upload_metadata(parts)))
        for parts in (
            read_csv_files(spark, [folder]),
            read_csv_files(split_session, [folder], part_bytes),
        )
    )
    assert chunked_df.count() > 3 * whole_df.count()
    for transform in (
        count_records,
        good_records,
        lambda df: bad_records(df).drop("text"),
    ):
        assert_same_rows(transform(chunked_df), transform(whole_df))
    assert_same_rows(
        *(
            bad_records(df).filter("reason = 'field_count'")
            for df in (chunked_df, whole_df)
        )
    )


def test_chunk_size_is_bounded_even_with_unclosed_quote(spark, empty_dir, upload):
    text = (
        HEADER
        + "".join(f'"Tea\n{i}",£1,tea\nshort\n' for i in range(20_000))
        + '"'
        + "a,b,c\n" * 50_000
    )
    folder = upload("shop_20240101.csv", text)
    assert (
        read_csv_files(spark, [folder], 20_000)
        .selectExpr("max(octet_length(csv_text))")
        .first()[0]
        < 25_000
    )
    audit = csv_exports_audit(spark, empty_dir, uploads_dir=folder, part_bytes=20_000)
    assert to_tuples(audit.drop("file_id")) == [
        ("shop", day(0), "loaded", 20_000, len(split_csv(text)) - 20_001)
    ]


def test_reupload_replaces_previous_version_and_leaves_other_dates_untouched(
    spark, upload, target, mounted
):
    def run_load():
        return load_new_uploads(
            spark, mounted(landing), mounted(target), batch_objects=2, part_bytes=100
        )

    upload("a/shop_20240101.csv", HEADER + "Tea,£1,tea\n" * 40)
    upload("b b/shop_20240101.csv", HEADER + "Jam,£2,jam\nshort\n", hour=1)
    landing = upload("a/shop_20240102.csv", HEADER + "Tea,£3,tea\n", hour=2)
    run_load()
    compact_lake(spark, f"{target}/products", rewrite_all=True)
    other_day_files = data_files(
        f"{target}/products/retailer=shop/scrape_date={day(1)}"
    )
    upload("a/shop_20240101.csv", HEADER + "Tea,£4,tea\n", hour=3)
    upload("b b/shop_20240101.csv", "", hour=4)

    assert to_tuples(
        run_load()
        .orderBy("uploaded_at")
        .select("batch_no", "status", "added", "withdrawn", "day_records")
    ) == [
        (1, "loaded", 40, 0, 40),
        (1, "loaded", 1, 0, 41),
        (2, "loaded", 1, 0, 1),
        (3, "loaded", 1, 40, 2),
        (3, "empty", 0, 1, 1),
    ]
    assert_same_rows(
        read_products_lake(spark, target).select("scrape_date", "price"),
        [(day(0), "£4"), (day(1), "£3")],
    )
    assert other_day_files and other_day_files < data_files(f"{target}/products")
    assert to_tuples(spark.read.parquet(f"{target}/bad_records").drop("file_id")) == [
        (2, "field_count", "short")
    ]


def test_load_is_exactly_once_across_crashes_and_compaction_and_idle_run_reads_no_uploads(
    spark, tmp_path, target
):
    landing = tmp_path / "landing"
    landing.mkdir()

    def write_upload(file_id, hour):
        row = (
            file_id,
            "shop_20240101.csv",
            make_timestamp(hours=hour),
            HEADER + f"Tea,£{file_id},tea\n" * (file_id % 3),
        )
        pq.write_table(
            make_arrow_table("export_files", [row]), landing / f"{file_id}.parquet"
        )

    for file_id, n_moves in enumerate([0, 4, 1, 3], 1):
        write_upload(file_id, hour=file_id)
        with stopping_after_moves(n_moves) as interruptions:
            load_new_uploads(spark, str(landing), target)
        if n_moves:
            compact_lake(spark, f"{target}/products", rewrite_all=True)
        assert (
            interruptions
            and load_new_uploads(spark, str(landing), target).count() == file_id
        )
        assert to_tuples(read_products_lake(spark, target).select("file_id")) == [
            (file_id,)
        ] * (file_id % 3)

    write_upload(5, hour=0)
    superseded = load_new_uploads(spark, str(landing), target).filter("file_id = 5")
    assert to_tuples(
        superseded.select("status", "added", "replaces_id", "day_records")
    ) == [("replaced", 0, None, 1)]
    stats_before = snapshot_file_stats(target)
    with unreadable([*landing.iterdir(), *data_files(f"{target}/products")]):
        assert load_new_uploads(spark, str(landing), target).count() == 5
    assert snapshot_file_stats(target) == stats_before and to_tuples(
        read_products_lake(spark, target).select("file_id")
    ) == [(4,)]
