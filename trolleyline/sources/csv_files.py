"""Read uploaded CSV files of any size into rows that each hold a bounded amount of CSV text.

A small file becomes one row. A large file is split into parts, each with the file's header and complete records.

A quoted line break does not end a record, so a task that starts mid-file cannot find record boundaries. Large files are
therefore read by line, which Spark can split, and the lines are joined into chunks. Each chunk is parsed twice: once
assuming it starts outside quotes and once assuming it starts inside. A running count over the results, one small row
per chunk, resolves the actual quote state. Only records that span chunk boundaries are then shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.csv_text import split_csv_records, has_closed_quotes
from trolleyline.operators.joins import broadcast_if_small
from trolleyline.sources.files import (
    FILE_VERSION,
    FILE_VERSION_SCHEMA,
    Files,
    decode_file_path,
    count_files,
    list_file_versions,
    literal_path,
)
from trolleyline.sources.tables import create_small_df
from trolleyline.workspace import materialize

# Approximate maximum part size; larger files are split. A single line or record is never split.
PART_BYTES = 4 << 20

_CHUNK_KEY = ["file", "block", "line"]
_FILE_WINDOW_SPEC = "PARTITION BY file ORDER BY block, line"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the FILE_VERSION of every non-hidden file under a folder, including the empty files that Spark skips."""
    non_empty_df = list_file_versions(spark, folder)
    if non_empty_df.count() == count_files(non_empty_df):
        return non_empty_df
    all_paths_df = create_small_df(
        spark,
        [(path.replace(":///", ":/", 1),) for path in non_empty_df.inputFiles()],
        "file_path string",
    )
    fs = Files(spark, folder)
    empty_files = all_paths_df.join(non_empty_df, "file_path", "anti").collect()
    empty_versions = [
        (file_path, 0, fs.modified_at(unquote(file_path)))
        for (file_path,) in empty_files
    ]
    return non_empty_df.union(
        create_small_df(spark, empty_versions, FILE_VERSION_SCHEMA)
    )


def add_upload_metadata(files: DataFrame) -> DataFrame:
    """Add the file_id, object_key and uploaded_at that each file version would have in `export_files`.

    Each part file of a dated snapshot is a separate object whose key ends with the snapshot name.
    """
    return files.select(
        F.xxhash64(*FILE_VERSION).alias("file_id"),
        F.regexp_replace(
            decode_file_path("file_path"), "([^/]+[.]csv)/(part-[^/]+)$", "$2/$1"
        ).alias("object_key"),
        F.col("file_modification_time").alias("uploaded_at"),
        "*",
    )


def read_csv_files(
    spark: SparkSession, input_paths: Sequence[str], part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read files recursively into one row per part: FILE_VERSION, `csv_text` and the record offset `records_before`.

    `csv_text` is null for a file that is not valid UTF-8. An unclosed quote consumes the rest of its file, so only
    the start of that malformed record is returned.
    """
    paths = [literal_path(path) for path in input_paths]
    version_columns = [f"_metadata.{name}" for name in FILE_VERSION]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup="true")
    small_files = files.filter(f"_metadata.file_size <= {part_bytes:d}").selectExpr(
        *version_columns,
        "try_validate_utf8(string(content)) AS csv_text",
        "0L AS records_before",
    )
    large_files = files.filter(f"_metadata.file_size > {part_bytes:d}").select(
        *version_columns
    )
    if large_files.isEmpty():
        return small_files
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup="true")
    lines = lines.filter(f"_metadata.file_size > {part_bytes:d}").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start",
        "concat(binary(value), X'0A') AS line",
    )
    chunks = lines.mapInArrow(
        partial(_join_lines_into_chunks, part_bytes),
        "file bigint, block bigint, line bigint, text binary",
    )
    return small_files.unionByName(
        _build_file_parts(
            materialize(chunks).withColumn("text", F.expr("string(text)")), large_files
        )
    )


def _join_lines_into_chunks(
    part_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_lines = 0
    for batch in batches:
        file_ids, blocks, lines = batch.columns
        size_buckets = np.cumsum(pc.binary_length(lines).to_numpy()) // part_bytes
        starts = np.flatnonzero(
            np.r_[
                True,
                np.diff([file_ids.to_numpy(), blocks.to_numpy(), size_buckets]).any(
                    axis=0
                ),
            ]
        )
        chunk_lines = pa.LargeListArray.from_arrays(np.r_[starts, len(batch)], lines)
        texts = pc.binary_join(chunk_lines, pa.scalar(b"", lines.type))
        yield pa.record_batch(
            [file_ids.take(starts), blocks.take(starts), n_lines + starts, texts],
            [*_CHUNK_KEY, "text"],
        )
        n_lines += len(batch)


def _records(starts_in_quotes: Column) -> Column:
    """Split a chunk into records.

    Prepend a quote if the chunk starts inside quotes; otherwise a newline, so it is not parsed as the start of a file.
    """
    return split_csv_records(
        F.concat(F.when(starts_in_quotes, '"').otherwise("\n"), "text")
    )


def _compute_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's quote state (`starts_open`, `ends_open`), `first` record index and running count `begun`.

    A chunk whose end state is independent of its start state resets the quote state. Any other preserves or flips it.
    """
    parsed_df = chunks.withColumns(
        {"outside": _records(F.lit(False)), "inside": _records(F.lit(True))}
    )
    ends_in_quotes = {
        state: ~has_closed_quotes(F.expr(f"nvl(try_element_at({state}, -1), '')"))
        for state in ("outside", "inside")
    }
    return (
        parsed_df.select(
            *_CHUNK_KEY,
            *exprs("size(outside) AS n_outside", "size(inside) AS n_inside"),
            *exprs("octet_length(text) AS n_bytes", "is_valid_utf8(text) AS is_text"),
            ends_in_quotes["outside"].alias("opens"),
            (ends_in_quotes["outside"] == ends_in_quotes["inside"]).alias("resets"),
        )
        .selectExpr("*", f"count_if(opens) OVER ({_FILE_WINDOW_SPEC}) AS turns")
        .selectExpr(
            "*",
            f"(turns - max(if(resets, turns - int(opens), 0)) OVER ({_FILE_WINDOW_SPEC})) % 2 = 1 AS ends_open",
        )
        .selectExpr(
            "*", f"lag(ends_open, 1, false) OVER ({_FILE_WINDOW_SPEC}) AS starts_open"
        )
        .selectExpr(
            "*",
            f"sum(if(starts_open, n_inside - 1, n_outside)) OVER ({_FILE_WINDOW_SPEC}) AS begun",
        )
        .selectExpr(
            *_CHUNK_KEY,
            "is_text",
            "starts_open",
            "ends_open",
            "begun",
            "begun - if(starts_open, n_inside, n_outside) AS first",
            f"sum(n_bytes) OVER ({_FILE_WINDOW_SPEC}) AS bytes_read",
            f"lead(line) OVER ({_FILE_WINDOW_SPEC}) IS NULL AS is_last",
        )
    )


def _build_file_parts(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Build CSV parts from chunks. Each file also gets a part with no records, so empty or unreadable files appear."""
    boundaries = materialize(_compute_chunk_boundaries(chunks))
    file_aggs = exprs(
        "bool_and(is_text) AS is_readable",
        "max(if(is_last AND ends_open, begun - 1, -1)) AS unclosed",
    )
    files = files.withColumn("file", F.xxhash64("file_path")).join(
        boundaries.groupBy("file").agg(*file_aggs), "file"
    )
    # The reader strips the 3-byte BOM, and a line feed was appended to every line, though the last may not have had one.
    original_text_expr = "if(is_last AND bytes_read - file_size IN (1, 1 - 3), left(text, length(text) - 1), text)"
    annotated_chunks = chunks.join(
        broadcast_if_small(boundaries.join(files.filter("is_readable"), "file")),
        _CHUNK_KEY,
    )
    annotated_chunks = annotated_chunks.withColumn("text", F.expr(original_text_expr))

    headers = _reassemble_records(annotated_chunks.filter("first = 0")).filter(
        "first = 0 AND size(records) > 0"
    )
    files = broadcast_if_small(
        files.join(headers.selectExpr("file", "records[0] AS header"), "file", "left")
    )
    header_only_parts = files.selectExpr(
        *FILE_VERSION, r"if(is_readable, concat_ws('\n', '', header), NULL)", "0L"
    )
    data_parts = (
        _reassemble_records(annotated_chunks)
        .join(files, "file")
        .selectExpr(
            *FILE_VERSION,
            r"concat_ws('\r\n', '', if(first = 0 AND size(records) > 0, NULL, header), records) AS csv_text",
            "greatest(first - 1, 0) AS records_before",
        )
    )
    return data_parts.union(header_only_parts)


def _reassemble_records(chunks: DataFrame) -> DataFrame:
    """Return `records` arrays with their `first` record index: one per chunk, plus one per record spanning chunks."""
    split_df = chunks.withColumn("found", _records(F.col("starts_open")))
    complete_records = split_df.selectExpr(
        "file",
        "first + int(starts_open) AS first",
        "slice(found, 1 + int(starts_open), greatest(size(found) - int(starts_open) - int(ends_open), 0)) AS records",
    )
    leading_fragment = (
        "first, if(starts_open AND first != unclosed, substr(found[0], 2), NULL)"
    )
    trailing_fragment = "begun - 1, if(ends_open AND size(found) > int(starts_open), element_at(found, -1), NULL)"
    spanning_records = (
        split_df.filter("starts_open OR ends_open")
        .selectExpr(
            *_CHUNK_KEY,
            f"stack(2, {leading_fragment}, {trailing_fragment}) AS (number, fragment)",
        )
        .filter("fragment IS NOT NULL")
        .groupBy("file", "number")
        .agg(
            F.expr(
                "array(array_join(sort_array(collect_list(struct(block, line, fragment))).fragment, ''))"
            )
        )
    )
    return complete_records.union(spanning_records)
