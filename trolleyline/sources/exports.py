"""Data exports: lossless CSV, and CSV or Parquet snapshots under dated keys.

Every export is a folder of part files, so no task has to hold a whole snapshot. Exports are staged and then published,
so a failed write leaves existing data intact. Overwriting an export requires passing a round-trip check first.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trolleyline.sources.files import Files, literal_path
from trolleyline.sources.publishing import Publication, check_same_rows, publishing
from trolleyline.workspace import run_concurrently

# Spark's defaults are lossy: they trim values, escape with backslashes, infer line endings and drop microseconds.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
FORMAT_OPTIONS = {"csv": CSV_OPTIONS, "parquet": {}}


def known_format(file_format: str) -> str:
    """Validate that the format is supported and return its lowercase name."""
    if file_format.lower() not in FORMAT_OPTIONS:
        raise ValueError(
            f"Cannot export as {file_format!r}: choose from {sorted(FORMAT_OPTIONS)}"
        )
    return file_format.lower()


def write_export(rows: DataFrame, path: str, file_format: str = "csv") -> str:
    """Write `rows`, overwriting any existing export, and return the path. An empty export still has its columns."""
    spark = rows.sparkSession
    file_format = known_format(file_format)
    folder, name = Files(spark, path).full_address(path).rsplit("/", 1)
    with publishing(spark, folder) as publication:
        publication.files.check_replaceable(path)
        staging_path = _stage(publication, rows, file_format)
        if publication.files.exists(path):
            check_same_rows(
                read_export(spark, [staging_path], rows.schema, file_format),
                _normalize_for_round_trip(rows, file_format),
            )
        publication.replace(f"{folder}/{name}", staging_path)
    return path


def read_export(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    file_format: str = "csv",
) -> DataFrame:
    """Read exports into a DataFrame. CSV preserves every character, but empty strings are read as null."""
    file_format = known_format(file_format)
    return spark.read.load(
        [literal_path(path) for path in paths],
        file_format,
        schema,
        **FORMAT_OPTIONS[file_format],
    )


def build_dated_key(
    prefix: str, day: dt.date, folder: str | None = None, file_format: str = "csv"
) -> str:
    """The key `folder/prefix_YYYYMMDD.format`. It cannot lead out of the target that it is put under."""
    name = f"{prefix}_{day.isoformat().replace('-', '')}.{known_format(file_format)}"
    key = "/".join(filter(None, [(folder or "").strip("/"), name]))
    if ".." in key.split("/"):
        raise ValueError(f"The key {key!r} would lead out of the target")
    return key


def save_snapshot(
    rows: DataFrame,
    target: str,
    prefix: str,
    folder: str | None = None,
    file_format: str = "csv",
    day: dt.date | None = None,
) -> str:
    """Save `rows` under the dated key for `day` (default: today) and return the output path."""
    return write_export(
        rows,
        f"{target}/{build_dated_key(prefix, day or dt.date.today(), folder, file_format)}",
        file_format,
    )


def save_snapshots(
    rows: DataFrame,
    columns: Sequence[str],
    target: str,
    keys: Mapping[tuple[str, dt.date], str],
    file_format: str = "csv",
) -> list[str]:
    """Atomically save `columns` for each retailer and scrape_date under its key, and return the output paths."""
    spark = rows.sparkSession
    file_format = known_format(file_format)
    locations = {
        sha256(f"{retailer}/{day}".encode()).hexdigest(): f"{target}/{key}"
        for (retailer, day), key in keys.items()
    }
    with publishing(spark, target) as publication:
        exports = StagedExports(
            publication,
            rows.select(*columns, label("retailer", "scrape_date")),
            file_format,
        )
        if any(map(publication.files.exists, locations.values())):
            exports.check()
        exports.publish(locations)
    return list(locations.values())


def label(*values: Column | str) -> Column:
    """Hash the values into a `label` column that is safe as a folder name, whatever characters they contain."""
    return F.sha2(F.concat_ws("/", *values), 256).alias("label")


class StagedExports:
    """One staged export per `label`, all written in a single job to avoid rescanning the input for each."""

    def __init__(
        self, publication: Publication, rows: DataFrame, file_format: str = "csv"
    ):
        self._publication = publication
        self._rows = rows
        self._format = known_format(file_format)
        self._folder = _stage(
            publication,
            rows.hint("rebalance", "label"),
            self._format,
            partitionBy="label",
        )

    def read(self) -> DataFrame:
        """Read the staged exports, including the `label` column."""
        return read_export(
            self._rows.sparkSession, [self._folder], self._rows.schema, self._format
        )

    def check(self) -> None:
        """Raise unless every export matches its input rows when read back."""
        check_same_rows(
            self.read(), _normalize_for_round_trip(self._rows, self._format)
        )

    def publish(self, locations: Mapping[str, str]) -> None:
        """Add each label's export to the publication at its location. A label with no rows gets just the columns."""
        publication = self._publication

        def publish_export(label_value: str, location: str) -> None:
            publication.files.check_replaceable(location)
            if not publication.files.exists(
                staging_path := f"{self._folder}/label={label_value}"
            ):
                staging_path = _stage(
                    publication, self._rows.drop("label").limit(0), self._format
                )
            publication.replace(location, staging_path)

        run_concurrently(
            self._rows.sparkSession,
            *(partial(publish_export, *export) for export in locations.items()),
        )


def _stage(
    publication: Publication, rows: DataFrame, file_format: str, **layout: str
) -> str:
    rows.write.save(
        folder := publication.new_folder(),
        file_format,
        **layout,
        **FORMAT_OPTIONS[file_format],
    )
    return folder


def _normalize_for_round_trip(rows: DataFrame, file_format: str) -> DataFrame:
    empty_to_null = {
        name: F.nullif(rows[i], F.lit(""))
        for i, (name, dtype) in enumerate(rows.dtypes)
        if dtype == "string"
    }
    return rows.withColumns(empty_to_null) if file_format == "csv" else rows
