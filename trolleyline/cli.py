"""Command-line interface: `python -m trolleyline JOB --data FOLDER`, with job parameters exposed as options."""

import argparse
import datetime as dt
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from trolleyline import plans
from trolleyline.plans.lake import query_lakes
from trolleyline.session import build_session
from trolleyline.sources.compaction import compact_lake, skipping_report
from trolleyline.sources.revisions import publication_history, undo_publication

LAKE_COMMANDS = (
    compact_lake,
    skipping_report,
    query_lakes,
    publication_history,
    undo_publication,
)

# Job parameters exposed on the command line, mapped to their argparse settings.
OPTIONS = {
    "target": {"help": "folder for the job's outputs"},
    "retailer": {"help": "the retailer whose pages are read"},
    "retailers": {"nargs": "+", "help": "only these retailers"},
    "categories": {
        "nargs": "+",
        "help": "these categories in place of the requested ones",
    },
    "dates": {
        "nargs": "+",
        "type": dt.date.fromisoformat,
        "help": "only the runs of these days",
    },
    "until": {"type": dt.date.fromisoformat, "help": "the last day to run"},
    "folder": {"help": "folder of the dated keys; may hold {retailer}"},
    "uploads_dir": {
        "help": "folder of CSV files to read in place of the export_files table"
    },
    "formats": {"nargs": "+", "help": "csv, parquet or both"},
    "threshold": {"type": float, "help": "the smallest change that is reported"},
    "places": {"type": int, "help": "the length of each list"},
    "days_ahead": {"type": int, "help": "how far to forecast"},
    "landing": {
        "help": "folder whose new Parquet files are read in place of the input table"
    },
    "increments": {"type": int, "help": "in how many parts the table is taken in"},
    "hashed_terms": {
        "type": int,
        "help": "the width of the vector into which a model hashes its terms",
    },
    "model": {"help": "folder of a saved model to apply"},
    "department_model": {"help": "folder of a saved department model to apply"},
    "price_model": {"help": "folder of a saved shelf price model to apply"},
    "origins": {
        "nargs": "+",
        "type": dt.date.fromisoformat,
        "help": "the days from which to forecast",
    },
    "target_bytes": {"type": int, "help": "the size that files should have"},
    "partition_by": {"nargs": "+", "help": "the lake's partition columns, in order"},
    "cluster_by": {
        "nargs": "+",
        "help": "the columns by which rows are ordered within a partition",
    },
    "column": {"help": "the column that readers filter on"},
    "rewrite_all": {
        "action": "store_true",
        "help": "rewrite partitions with few files too",
    },
    "publication": {
        "required": True,
        "help": "the name of a publication, as publication_history gives it",
    },
    "folders": {
        "nargs": "+",
        "help": "only these folders, such as retailer=shop/scrape_date=2025-03-04",
    },
    "max_lost_share": {
        "type": float,
        "help": "the share of a live run's categories that its successor may lack",
    },
    "batch_bytes": {"type": int, "help": "about the most input that one batch takes"},
    "batch_objects": {
        "type": int,
        "help": "the most uploaded objects that one batch takes",
    },
    "part_bytes": {
        "type": int,
        "help": "the size above which a CSV file is read in parts",
    },
    "price_store": {
        "help": "folder of stored daily prices to read in place of the sightings"
    },
    "compact": {
        "action": "store_true",
        "help": "merge the files that additions have left",
    },
    "sql": {
        "help": "the statement to answer; by default the statistics of all partitions"
    },
    "fail_on_bad_price": {
        "action": "store_true",
        "help": "fail instead of quarantining",
    },
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `trolleyline.plans` with the signature `(spark, data_dir, ...) -> DataFrame`."""
    modules = (
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand for each job and lake command."""
    parser = argparse.ArgumentParser(
        "trolleyline", description="Grocery price analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(
        (discover_jobs() | {func.__name__: func for func in LAKE_COMMANDS}).items()
    ):
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data",
            required=True,
            help="folder of the input tables, or of the stored lake or lakes",
        )
        command.add_argument(
            "--result",
            help="new folder to write the result to as Parquet; otherwise some is shown",
        )
        for parameter in inspect.signature(job).parameters:
            if parameter in OPTIONS:
                command.add_argument(
                    f"--{parameter.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **OPTIONS[parameter],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job, data_dir, result_dir = (
        options.pop(name) for name in ("job", "data", "result")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trolleyline").setLevel(logging.INFO)
    result = job(build_session(), data_dir, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=60)
