"""Tests for incremental state writes and bounded work per streaming run."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    data_files,
    day,
    make_timestamp,
    to_tuples,
)
from trolleyline.streaming import alerts

COLUMNS = "key bigint, value string"


def count_committed_batches(target):
    return len(list(Path(target, "checkpoint", "commits").glob("[0-9]*")))


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (alerts.raise_alerts, "last_prices"),
        (alerts.tally_verdicts, "last_prices"),
    ],
)
def test_batch_writes_state_only_for_updated_products(
    spark, tmp_path, target, job, state
):
    def run_batch_and_count_state_rows(offset, products):
        files_before = data_files(f"{target}/{state}")
        rows = enumerate(products, offset * 100_000)
        batch = [
            (
                sighting_id,
                "a",
                product,
                day(offset),
                1.0 + offset,
                make_timestamp(offset),
            )
            for sighting_id, product in rows
        ]
        pq.write_to_dataset(
            make_arrow_table("price_history", batch), tmp_path / "landing"
        )
        job(spark, str(tmp_path / "landing"), target)
        assert files_before <= data_files(f"{target}/{state}")
        return sum(
            pq.read_metadata(path).num_rows
            for path in data_files(f"{target}/{state}") - files_before
        )

    assert run_batch_and_count_state_rows(0, range(10_000)) == 10_000
    assert [
        run_batch_and_count_state_rows(
            offset, [*range(offset, 10_000, 100), *[offset] * 500]
        )
        for offset in (1, 2)
    ] == [100, 100]


@pytest.fixture
def history(awkward_dir):
    """Return the edge-case price history, sorted by arrival time and split into four chunks."""
    table = pq.read_table(f"{awkward_dir}/price_history.parquet")
    table = table.sort_by([("landed_at", "ascending"), ("sighting_id", "ascending")])
    return [
        table.slice(start, len(table) // 4 + 1)
        for start in range(0, len(table), len(table) // 4 + 1)
    ]
