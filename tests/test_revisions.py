"""Tests for atomic table replacement, publication history, row diffs and rollback."""

import itertools
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    assert_same_rows,
    data_files,
    make_df,
    stopping_after_moves,
    to_tuples,
    unreadable,
)
from trolleyline.cli import main
from trolleyline.sources.compaction import compact_lake
from trolleyline.sources.lake import LakeTable
from trolleyline.sources.revisions import (
    diff_replaced_rows,
    publication_history,
    undo_publication,
)

COLUMNS = "name string, shop string"
FIRST_ROWS = [("tea", "a"), ("tea", "a"), (None, "a"), ("jam", "b/é %"), ("oil", "")]
SECOND_ROWS = [("tea", "a"), (None, "a"), ("rice", "b/é %"), ("salt", "new")]
MERGED_ROWS = [*SECOND_ROWS, ("oil", "")]


def get_latest_publication(spark, root):
    return (
        publication_history(spark, root)
        .selectExpr("max_by(publication, committed_at)")
        .first()[0]
    )


def make_replaced_table(spark, path):
    table = LakeTable.declare(spark, str(path), COLUMNS, ["shop"])
    return table.replace(make_df(spark, COLUMNS, FIRST_ROWS)).replace(
        make_df(spark, COLUMNS, SECOND_ROWS)
    )


@pytest.fixture
def table(spark, tmp_path):
    return make_replaced_table(spark, tmp_path / "lake [1]")


@pytest.mark.parametrize("partition_by", [[], ["shop"]])
def test_replace_is_atomic_on_write_failure_or_interrupted_move(
    spark, target, partition_by
):
    table = LakeTable.declare(spark, f"{target}/table", COLUMNS, partition_by)
    initial_df = make_df(spark, COLUMNS, FIRST_ROWS[:4])
    table.replace(initial_df)
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(2).selectExpr(
                "raise_error('broken') || id AS name", "'a' AS shop"
            ),
            covering=initial_df,
        )
    for n_moves in itertools.count():
        with stopping_after_moves(n_moves) as interruptions:
            table.replace(make_df(spark, COLUMNS, SECOND_ROWS[:1]), covering=initial_df)
        assert_same_rows(table.read(), SECOND_ROWS[:1] if n_moves else FIRST_ROWS[:4])
        if not interruptions:
            break
        table.replace(initial_df)


def test_history_reports_change_type_per_partition(spark, table):
    table.publish(table.read().limit(0), covering=table.read().filter("shop = 'a'"))
    table.append_once(make_df(spark, COLUMNS, SECOND_ROWS[-1:]), "load")
    history = publication_history(spark, table.path).filter(
        "folder IN ('shop=a', 'shop=new')"
    )
    assert to_tuples(
        history.orderBy("committed_at", "folder").drop("publication", "committed_at")
    ) == [
        ("shop=a", "replaced", 1, 1),
        ("shop=new", "created", 1, 0),
        ("shop=a", "withdrawn", 0, 1),
        ("shop=new", "extended", 1, 0),
    ]


def test_history_is_empty_without_completed_publication(spark, target):
    table = LakeTable.declare(spark, target, COLUMNS, ["shop"])
    assert (
        to_tuples(publication_history(spark, target))
        == to_tuples(diff_replaced_rows(table, ["name"]))
        == []
    )
    Path(target, "_journal").mkdir(parents=True)
    assert to_tuples(publication_history(spark, target)) == []


def test_diff_counts_duplicates_and_reads_only_replaced_partitions(table):
    with unreadable(
        path
        for path in data_files(table.path)
        if not path.parent.name.startswith(("shop=a", "shop=b"))
    ):
        changes = to_tuples(diff_replaced_rows(table, ["shop", "name"]))
    assert_same_rows(
        changes, [("a", "tea", 2, 1), ("b/é %", "jam", 1, 0), ("b/é %", "rice", 0, 1)]
    )


def test_unpartitioned_diff_and_undo_are_isolated_from_sibling_tables(
    spark, target, mounted
):
    table, sibling = (
        LakeTable.declare(spark, mounted(f"{target}/{name}"), COLUMNS)
        for name in ("one", "one more")
    )
    table.replace(make_df(spark, COLUMNS, FIRST_ROWS)).replace(
        make_df(spark, COLUMNS, FIRST_ROWS[1:])
    )
    publication = get_latest_publication(spark, mounted(target))
    sibling.replace(make_df(spark, COLUMNS, FIRST_ROWS)).replace(
        make_df(spark, COLUMNS, SECOND_ROWS)
    )
    assert to_tuples(diff_replaced_rows(table, ["name"])) == [("tea", 2, 1)]
    undo_publication(spark, mounted(target), publication)
    assert_same_rows(table.read(), FIRST_ROWS)
    assert_same_rows(sibling.read(), SECOND_ROWS)


def test_undo_writes_no_data_applies_once_and_is_reversible(spark, table):
    publication = get_latest_publication(spark, table.path)
    files_before = data_files(table.path)
    undo_publication(spark, table.path, publication)
    with pytest.raises(ValueError, match="put back already"):
        undo_publication(spark, table.path, publication)
    assert_same_rows(table.read(), FIRST_ROWS)
    undo_publication(spark, table.path, get_latest_publication(spark, table.path))
    assert data_files(table.path) == files_before


def test_cli_restores_single_partition(spark, table, monkeypatch):
    monkeypatch.setattr("trolleyline.cli.build_session", lambda: spark)
    main(
        [
            "undo_publication",
            "--data",
            table.path,
            "--publication",
            get_latest_publication(spark, table.path),
            "--folders",
            "shop=a/",
        ]
    )
    assert_same_rows(table.read(), [*MERGED_ROWS, ("tea", "a")])


@pytest.mark.parametrize("n_moves", [0, 1, 3, 6])
def test_interrupted_undo_is_atomic(spark, table, n_moves):
    with stopping_after_moves(n_moves) as interruptions:
        undo_publication(spark, table.path, get_latest_publication(spark, table.path))
    assert interruptions
    assert_same_rows(table.read(), FIRST_ROWS if n_moves else MERGED_ROWS)


def test_undo_is_rejected_if_it_could_lose_rows(spark, table):
    def is_rejected(error_type, message, *args):
        files_before = data_files(table.path)
        with pytest.raises(error_type, match=message):
            undo_publication(spark, table.path, *args)
        return data_files(table.path) == files_before

    publication = get_latest_publication(spark, table.path)
    assert is_rejected(ValueError, "has no publication", "unknown")
    assert is_rejected(
        ValueError, "changed nothing in shop=ne/", publication, ["shop=a", "shop=ne"]
    )
    table.append_once(make_df(spark, COLUMNS, SECOND_ROWS[-1:]), "load")
    assert is_rejected(ValueError, "has changed since", publication)
    assert is_rejected(ValueError, "extended a table", "load")

    compact_lake(spark, table.path, partition_by=["shop"])
    compaction = get_latest_publication(spark, table.path)
    min(data_files(f"{table.path}/_replaced/{compaction}")).unlink()
    assert is_rejected(FileNotFoundError, "no longer has all the files", compaction)
