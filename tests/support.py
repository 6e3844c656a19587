"""Test helpers for building small input tables and comparing results regardless of row order."""

import csv
import datetime as dt
import itertools
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trolleyline.sources.files import Files
from trolleyline.sources.lake import LakeTable
from trolleyline.sources.tables import SCHEMAS

MONDAY = dt.date(2024, 1, 1)


def day(offset: int) -> dt.date:
    return MONDAY + dt.timedelta(days=offset)


def make_timestamp(days: float = 0, **timedelta_kwargs: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.UTC) + dt.timedelta(
        days=days, **timedelta_kwargs
    )


def make_arrow_table(table_or_ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. `table_or_ddl` is an input table name or a DDL schema string."""
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(table_or_ddl, table_or_ddl))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_or_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_or_ddl, rows))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to `folder` and return its path. Tables that are not given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_input_tables(data_dir: str) -> dict[str, list[tuple]]:
    """Read all input tables from `data_dir` in the format that `write_tables` accepts."""
    return {
        name: to_tuples(pq.read_table(f"{data_dir}/{name}.parquet")) for name in SCHEMAS
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else table
    )


def data_files(folder: str) -> set[Path]:
    """Return the part files under `folder` that are visible to readers. Every write produces new file names."""
    part_files = Path(folder).rglob("part-*")
    return {
        path
        for path in part_files
        if not any(part.startswith("_") for part in path.relative_to(folder).parts)
    }


def snapshot_file_stats(folder: str) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every file under `folder`, including hidden files."""
    return {
        path: (path.stat().st_size, path.stat().st_mtime_ns)
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily zero-fill files, preserving sizes and timestamps so that only a read detects the corruption."""
    originals = [(path, path.read_bytes(), path.stat()) for path in paths]

    def overwrite(transform):
        for path, content, file_stat in originals:
            path.write_bytes(transform(content))
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    overwrite(lambda content: bytes(len(content)))
    try:
        yield
    finally:
        overwrite(lambda content: content)


def read_csv_export(folder: str) -> list[list[str]]:
    """Return the header and sorted records of a CSV export, parsed as an external consumer would read them."""
    parts = []
    for path in data_files(folder):
        with path.open(encoding="utf-8", newline="") as file:
            parts.append(list(csv.reader(file)))
    assert all(part[0] == parts[0][0] for part in parts)
    return [parts[0][0], *sorted(record for part in parts for record in part[1:])]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(output: str, after_writing: bool = False) -> Iterator[None]:
    """Inject and expect a crash just before, or just after, the job writes the table whose path ends with `output`."""

    def inject_crash(write):
        def write_or_crash(table, *args, **kwargs):
            if after_writing or not table.path.endswith(output):
                write(table, *args, **kwargs)
            if table.path.endswith(output):
                raise SimulatedCrash("stopped by the test")
            return table

        return write_or_crash

    patched_methods = {
        name: inject_crash(getattr(LakeTable, name))
        for name in ("replace", "publish", "append_once")
    }
    with mock.patch.multiple(LakeTable, **patched_methods):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield


@contextmanager
def stopping_after_moves(n_moves: int) -> Iterator[list[SimulatedCrash]]:
    """Allow `n_moves` file or folder moves, then crash on the next. The yielded list captures the crash, if any."""
    original_move = Files.move
    move_counter = itertools.count()
    crashes = []

    def move_or_crash(*args):
        if next(move_counter) >= n_moves:
            raise SimulatedCrash("stopped by the test")
        original_move(*args)

    with mock.patch.object(Files, "move", move_or_crash):
        try:
            yield crashes
        except SimulatedCrash as crash:
            crashes.append(crash)


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that rounding errors do not reorder rows."""
    exact_values = [
        value.timestamp() if isinstance(value, dt.datetime) else value
        for value in row
        if not isinstance(value, float)
    ]
    return str(exact_values), [
        f"{value:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs hold the same rows in any order, counting duplicates and comparing floats approximately."""
    actual, expected = (
        sorted(to_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
