"""Helpers for resolving a job's output folder and reporting its metrics."""

import json
import logging

from pyspark.sql import SparkSession

from trolleyline.sources.files import Files
from trolleyline.workspace import new_folder

log = logging.getLogger("trolleyline")


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return `target` if given, otherwise a new folder in the shared workspace."""
    folder = target.rstrip("/") if target else new_folder(spark, "output")
    log.info("Writing to %s", folder)
    return folder


def report(spark: SparkSession, target: str, **metrics: object) -> None:
    """Log the metrics and write them to report.json in `target`."""
    report_json = json.dumps(metrics)
    log.info("Report: %s", report_json)
    Files(spark, target).write_text(f"{target}/report.json", report_json + "\n")
