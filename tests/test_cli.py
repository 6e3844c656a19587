from pathlib import Path

import pytest

from tests.support import day, make_timestamp, to_tuples
from trolleyline.cli import build_parser, discover_jobs, main


def test_runs_job_with_cli_options(spark, tables, target, monkeypatch):
    monkeypatch.setattr("trolleyline.cli.build_session", lambda: spark)
    data_dir = tables(
        price_history=[
            (i, "a", 1, day(i), price, make_timestamp())
            for i, price in enumerate([1.0, 1.05])
        ]
    )
    main(
        [
            "price_change_alerts",
            "--data",
            data_dir,
            "--target",
            target,
            "--threshold",
            "0.01",
            "--result",
            f"{target}/result",
        ]
    )
    assert to_tuples(spark.read.parquet(f"{target}/result").select("direction")) == [
        ("up",)
    ]


def test_job_accepts_only_its_own_options():
    assert build_parser().parse_args(
        ["all_retailers_to_lake", "--data", "d", "--dates", "2024-01-01"]
    ).dates == [day(0)]
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["clean_products", "--data", "d", "--dates", "2024-01-01"]
        )


def test_help_and_readme_list_every_job():
    usage = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in discover_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []
