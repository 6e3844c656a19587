"""Tests for publication recovery after an interruption at any step, and the exports and guarded runs that rely on it."""

import itertools
import shutil
from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from tests.support import (
    assert_same_rows,
    read_csv_export,
    data_files,
    day,
    snapshot_file_stats,
    make_df,
    make_timestamp,
    run_sql,
    stopping_after_moves,
    to_tuples,
)
from trolleyline.plans import statements
from trolleyline.plans.exports import dated_snapshot_export
from trolleyline.sources import exports
from trolleyline.sources.exports import write_export
from trolleyline.sources.files import Files
from trolleyline.sources.lake import LakeTable
from trolleyline.sources.publishing import (
    check_same_rows,
    recover_pending_publication,
    publishing,
)
from trolleyline.sources.run_exports import publish_runs

OLD_FILES = {
    "replaced/part-1",
    "replaced/part-2",
    "grown/part-3",
    "withdrawn/part-4",
    "untouched/part-5",
}
NEW_FILES = {
    "replaced/part-6",
    "replaced/part-7",
    "grown/part-3",
    "grown/part-8",
    "made/new/part-9",
    "untouched/part-5",
}


def make_files(directory, names):
    for name in names:
        Path(directory, name).parent.mkdir(parents=True, exist_ok=True)
        Path(directory, name).write_text(name)
    return str(directory)


def list_visible_files(root):
    return {str(path.relative_to(root)) for path in data_files(root)}


def publish_changes(spark, root):
    with publishing(spark, root, "change") as publication:
        publication.replace(
            f"{root}/replaced",
            make_files(publication.new_folder(), ["part-6", "part-7"]),
        )
        publication.add(
            f"{root}/grown", make_files(publication.new_folder(), ["part-8"])
        )
        publication.replace(
            f"{root}/made/new", make_files(publication.new_folder(), ["part-9"])
        )
        publication.withdraw(f"{root}/withdrawn")


def test_publication_interrupted_at_any_move_recovers_atomically_without_data_loss(
    spark, tmp_path
):
    for n_moves in itertools.count():
        root = make_files(tmp_path / str(n_moves), OLD_FILES)
        with stopping_after_moves(n_moves) as interruptions:
            publish_changes(spark, root)
        with stopping_after_moves(1):
            recover_pending_publication(spark, root)
        recover_pending_publication(spark, root)
        assert list_visible_files(root) == (NEW_FILES if n_moves else OLD_FILES)
        assert list_visible_files(f"{root}/_replaced/change") == (
            OLD_FILES - NEW_FILES if n_moves else set()
        )
        if not interruptions:
            break
    assert n_moves == 7 and not list(Path(root).glob("_staging*"))


@pytest.mark.parametrize("n_moves", [1, 2])
def test_recovery_completes_partial_non_atomic_directory_move(spark, target, n_moves):
    make_files(target, ["key/part-1", "key/part-2"])
    with stopping_after_moves(n_moves), publishing(
        spark, target, "change"
    ) as publication:
        publication.replace(
            f"{target}/key",
            staging_dir := make_files(publication.new_folder(), ["part-3", "part-4"]),
        )
    source_file, dest_dir = [
        (f"{target}/key/part-1", "_replaced/change/key"),
        (f"{staging_dir}/part-3", "key"),
    ][n_moves - 1]
    Path(target, dest_dir).mkdir(parents=True)
    shutil.copy(source_file, Path(target, dest_dir))
    recover_pending_publication(spark, target)
    assert list_visible_files(target) == {"key/part-3", "key/part-4"}


def test_recovery_preserves_old_files_if_staged_files_are_missing(spark, target):
    make_files(target, ["key/part-1"])
    with stopping_after_moves(1), publishing(spark, target) as publication:
        publication.replace(
            f"{target}/key",
            staging_dir := make_files(publication.new_folder(), ["part-2"]),
        )
    Path(staging_dir).rename(f"{staging_dir}-elsewhere")
    with pytest.raises(FileNotFoundError, match="cannot be replaced"):
        recover_pending_publication(spark, target)
    assert list_visible_files(target) == {"key/part-1"}


def test_publishing_requires_no_permissions_outside_root(spark, target):
    def exists_if_allowed(files, path, original_exists=Files.exists):
        if target not in path:
            raise Py4JJavaError(
                "refused", spark._jvm.java.nio.file.AccessDeniedException(path)
            )
        return original_exists(files, path)

    with mock.patch.object(Files, "exists", exists_if_allowed):
        publish_changes(spark, make_files(target, OLD_FILES))
    assert list_visible_files(target) == NEW_FILES


@pytest.mark.parametrize("address", ["{}", "{}/", "{}/../other", "{}-other/key"])
def test_withdraw_rejects_paths_not_under_root(spark, target, address):
    with pytest.raises(ValueError, match="not under"), publishing(
        spark, target
    ) as publication:
        publication.withdraw(address.format(target))


@pytest.mark.parametrize(
    "other",
    [
        [("a", None, make_timestamp())] * 3,
        [(None, "a", make_timestamp())] * 2,
        [("a", "", make_timestamp())] * 2,
        [("a", None, make_timestamp(microseconds=1))] * 2,
    ],
)
def test_check_same_rows_detects_small_differences(spark, other):
    schema = "left string, right string, at timestamp"
    df = make_df(spark, schema, [("a", None, make_timestamp())] * 2).selectExpr(
        "*", "map(1, left) AS nested"
    )
    check_same_rows(df, df)
    with pytest.raises(OSError, match="do not hold the rows"):
        check_same_rows(
            make_df(spark, schema, other).selectExpr("*", "map(1, 'a')"), df
        )


def test_append_once_is_idempotent_after_interruption_at_any_move(spark, target):
    table = LakeTable.declare(spark, target, "id bigint, part bigint", ["part"])
    for load_id in range(5):
        batch_df = spark.range(3 * load_id, 3 * load_id + 3).selectExpr(
            "id", "id % 2 AS part"
        )
        with stopping_after_moves(load_id):
            table.append_once(batch_df, f"load-{load_id}")
        table.append_once(batch_df, f"load-{load_id}")
    assert_same_rows(table.read(), [(n, n % 2) for n in range(15)])


@pytest.fixture
def bad_writes():
    """Return a patch that corrupts staged exports by truncating each price to its first character."""
    original_stage = exports._stage

    def stage_with_truncated_prices(publication, df, *args, **kwargs):
        return original_stage(
            publication,
            df.withColumn("price", df["price"].substr(1, 1)),
            *args,
            **kwargs,
        )

    return mock.patch.object(exports, "_stage", stage_with_truncated_prices)


def run(hour, categories, retailer="shop", on=0):
    run_at = make_timestamp(on, hours=hour)
    return [
        (hour * 100 + n, retailer, day(on), run_at, f"c{n}", "A", f"£{hour}", None)
        for n in categories
    ]


def test_failed_or_corrupt_overwrite_preserves_existing_export(
    spark, target, bad_writes
):
    df = make_df(spark, "raw_products", run(1, range(2)))
    write_export(df, target)
    files_before = data_files(target)
    with pytest.raises(SparkRuntimeException):
        write_export(
            spark.range(2).selectExpr("raise_error('broken') || id AS price"), target
        )
    with bad_writes, pytest.raises(OSError, match="do not hold the rows"):
        write_export(df, target)
    assert data_files(target) == files_before
    write_export(
        df.selectExpr("*", "run_at + INTERVAL 1 MICROSECOND AS later", "'' AS empty"),
        target,
    )
    assert not data_files(target) & files_before


def test_corrupt_snapshot_leaves_all_dated_exports_unchanged(
    spark, tables, target, bad_writes
):
    dated_snapshot_export(spark, tables(raw_products=run(1, range(2))), target)
    files_before = data_files(target)
    data_dir = tables(raw_products=run(2, range(2)) + run(3, range(2), on=1))
    with bad_writes, pytest.raises(OSError, match="do not hold the rows"):
        dated_snapshot_export(spark, data_dir, target)
    assert data_files(target) == files_before and not list(
        Path(target).glob("_staging*")
    )


RUNS = [
    run(1, range(20)),
    run(2, range(2, 20)),
    run(3, range(4, 40)),
    run(4, [*range(3, 20), 3]),
    run(5, range(1), "other shop/é"),
]


def test_batch_and_incremental_publishing_produce_same_outcomes(
    spark, tables, tmp_path, mounted
):
    records = [record for run_records in RUNS for record in run_records]
    expected = run_sql(
        tables(raw_products=records),
        statements.build_sql_statement("guarded_run_publish"),
    )
    outcomes = sorted(
        to_tuples(
            expected.select(["run_at", "outcome", "lost_categories", "live_records"])
        )
    )
    assert [outcome[1:] for outcome in outcomes[:4]] == [
        ("created", 0, 20),
        ("replaced", 2, 18),
        ("held", 2, 18),
        ("replaced", 1, 18),
    ]
    for name, batches in {"together": [records], "one by one": RUNS}.items():
        for batch in batches:
            journal_df = publish_runs(
                make_df(spark, "raw_products", batch), mounted(tmp_path / name)
            )
        assert_same_rows(journal_df, expected)
        header, *lines = read_csv_export(
            tmp_path / name / "exports/shop/shop_20240101.csv"
        )
        assert header == ["product_name", "price", "weight", "category"]
        assert lines == sorted(["A", "£4", "", record[4]] for record in RUNS[3])
        held_df = spark.read.parquet(str(tmp_path / name / "held_runs")).select(
            "record_id", "reason"
        )
        assert_same_rows(
            held_df, [(record[0], "lost_categories") for record in RUNS[2]]
        )


def test_republishing_is_idempotent_and_older_run_is_held(spark, target):
    records_df = make_df(spark, "raw_products", RUNS[1])
    publish_runs(records_df, target)
    stats_before = snapshot_file_stats(target)
    export_files = data_files(f"{target}/exports")
    publish_runs(records_df, target)
    assert snapshot_file_stats(target) == stats_before
    journal_df = publish_runs(make_df(spark, "raw_products", RUNS[0]), target)
    live_run_at = make_timestamp(hours=2)
    assert_same_rows(
        journal_df.select("outcome", "live_run_at"),
        [("created", live_run_at), ("held", live_run_at)],
    )
    assert data_files(f"{target}/exports") == export_files


def test_export_and_journal_stay_consistent_after_corrupt_or_interrupted_writes(
    spark, target, bad_writes
):
    def publish(*records):
        return publish_runs(make_df(spark, "raw_products", records), target)

    def read_live_prices():
        return {
            line[1]
            for line in read_csv_export(f"{target}/exports/shop/shop_20240101.csv")[1:]
        }

    publish(*run(0, range(2)))
    with bad_writes, pytest.raises(OSError, match="do not hold the rows"):
        publish(*run(1, range(2)))
    with stopping_after_moves(0):
        publish(*run(1, range(2)))
    assert publish().count() == 1 and read_live_prices() == {"£0"}
    for hour in range(1, 5):
        with stopping_after_moves(hour) as interruptions:
            publish(*run(hour, range(2)))
        assert (
            interruptions
            and publish().count() == hour + 1
            and read_live_prices() == {f"£{hour}"}
        )
