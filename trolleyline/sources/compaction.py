"""Small-file compaction and row clustering for incrementally loaded, partitioned Parquet lakes."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trolleyline.functions import exprs
from trolleyline.operators.joins import MAX_BROADCAST_ROWS
from trolleyline.operators.ordering import with_position
from trolleyline.sources.files import FILE_VERSION, get_parent_folder, literal_path
from trolleyline.sources.lake import (
    RUN_PARTITION_COLUMNS,
    SORTED_FILE_OPTIONS,
    list_partition_files,
)
from trolleyline.sources.publishing import (
    check_same_rows,
    recover_pending_publication,
    publishing,
)
from trolleyline.sources.tables import create_small_df
from trolleyline.workspace import materialize

TARGET_FILE_BYTES = 128 << 20


def compact_lake(
    spark: SparkSession,
    lake_dir: str,
    target_bytes: int = TARGET_FILE_BYTES,
    partition_by: Sequence[str] = RUN_PARTITION_COLUMNS,
    cluster_by: Sequence[str] = (),
    rewrite_all: bool = False,
) -> DataFrame:
    """Compact partitions that have more files than their size requires, and return stats for every partition.

    New files are validated against the originals before publishing, so a bad write or an interruption cannot change
    the data. With `cluster_by`, each new file holds one sorted range of those columns, so filters on them skip most
    files and row groups. `rewrite_all` also rewrites partitions that already have few files. Concurrent loads are not
    supported: if one is detected, the job fails without changing anything.
    """
    lake_dir = lake_dir.rstrip("/")
    partition = list(partition_by)
    with publishing(spark, lake_dir) as publication:
        if publication.files.exists(f"{lake_dir}/_spark_metadata"):
            raise ValueError(
                f"A stream keeps its own list of the files in {lake_dir}, so they cannot be replaced"
            )
        stats_before = materialize(_get_partition_stats(spark, lake_dir, partition))
        file_targets = stats_before.selectExpr(
            "*", f"ceil(bytes / {target_bytes:d}) AS allowance"
        )
        to_compact = (
            file_targets if rewrite_all else file_targets.filter("files > allowance")
        )
        if folders := to_compact.select("folder", "_folder_id", "allowance").collect():
            source_df = spark.read.parquet(
                *(literal_path(folder) for folder, _, _ in folders), mergeSchema=True
            )
            source_df, staged = (
                source_df.select("*", _folder_id("_metadata.file_path")),
                publication.new_folder(),
            )
            _rewrite(
                source_df,
                {folder_id: max_files for _, folder_id, max_files in folders},
                cluster_by,
                staged,
            )
            check_same_rows(
                spark.read.schema(source_df.schema).parquet(literal_path(staged)),
                source_df,
            )
            if not to_compact.join(
                _get_partition_stats(spark, lake_dir, partition),
                ["folder", "versions"],
                "anti",
            ).isEmpty():
                raise OSError(
                    f"Files came or went in {lake_dir} while it was being compacted"
                )
            for folder, folder_id, _ in folders:
                partition_path = "/".join(
                    [lake_dir, *folder.split("/")[-len(partition) :]]
                )
                publication.withdraw(partition_path)
                if publication.files.exists(
                    compacted_path := f"{staged}/_folder_id={folder_id}"
                ):
                    publication.replace(partition_path, compacted_path)
    stats_after = _get_partition_stats(spark, lake_dir, partition).selectExpr(
        "folder", "files AS files_after", "bytes AS bytes_after"
    )
    report = stats_before.selectExpr(
        "folder", *partition, "files AS files_before", "bytes AS bytes_before"
    )
    return materialize(
        report.join(stats_after, "folder", "left").drop("folder").fillna(0)
    )


def skipping_report(
    spark: SparkSession,
    lake_dir: str,
    column: str = "category",
    partition_by: Sequence[str] = RUN_PARTITION_COLUMNS,
) -> DataFrame:
    """Report data skipping per partition and column value: `records`, total `files` and `files_to_open`.

    A filter must open every file whose min/max range contains the value. If that is most files, clustering will help.
    Files are counted with a sweep over the partition's values, which avoids a range join. Nulls are excluded.
    """
    recover_pending_publication(spark, lake_dir)
    partition_stats = materialize(
        _get_partition_stats(spark, lake_dir, list(partition_by))
    )
    reader = (
        spark.read.schema(f"{column} string")
        if partition_stats.isEmpty()
        else spark.read
    )
    values_df = reader.parquet(literal_path(lake_dir)).select(
        F.col(column).alias("value"), "_metadata.file_path"
    )
    value_counts = materialize(
        values_df.dropna()
        .groupBy("value", "file_path")
        .count()
        .select("*", _folder_id("file_path"))
    )
    file_ranges = value_counts.groupBy("_folder_id", "file_path").agg(
        *exprs("min(value) AS low", "max(value) AS high")
    )
    events = file_ranges.selectExpr(
        "_folder_id", "stack(2, low, 1, 0, high, 0, 1) AS (value, begin, end)"
    )
    files_to_open = "sum(begins - ends) OVER (PARTITION BY _folder_id ORDER BY value) + ends AS files_to_open"
    return (
        events.unionByName(
            value_counts.selectExpr("*", "0 AS begin", "0 AS end"),
            allowMissingColumns=True,
        )
        .groupBy("_folder_id", "value")
        .agg(
            *exprs("sum(count) AS records", "sum(begin) AS begins", "sum(end) AS ends")
        )
        .selectExpr("*", files_to_open)
        .join(partition_stats, "_folder_id")
        .select(
            *partition_by,
            F.col("value").alias(column),
            "records",
            "files",
            "files_to_open",
        )
    )


def _folder_id(file_path: str) -> Column:
    """Identify a folder by a hash of its path, since other writers encode the same partition values differently."""
    name_length = F.length(F.substring_index(file_path, "/", -1))
    return F.xxhash64(F.left(file_path, F.length(file_path) - name_length)).alias(
        "_folder_id"
    )


def _get_partition_stats(
    spark: SparkSession, lake_dir: str, partition: list[str]
) -> DataFrame:
    """Return each partition's folder, file count and size. Partition values stay strings, so "007" is not read as 7."""
    files = list_partition_files(
        spark,
        lake_dir,
        StructType([StructField(name, StringType()) for name in partition]),
    )
    return files.groupBy(
        *partition,
        get_parent_folder("file_path").alias("folder"),
        _folder_id("file_path"),
    ).agg(
        *exprs("count(*) AS files", "sum(file_size) AS bytes"),
        F.bit_xor(F.xxhash64(*FILE_VERSION)).alias("versions"),
    )


def _rewrite(
    rows: DataFrame, allowances: dict[int, int], cluster_by: Sequence[str], staged: str
) -> None:
    """Repartition each folder's rows into its target file count from `allowances`, and write one file per task."""
    *file_offsets, n_files = accumulate(allowances.values(), initial=0)
    schema = "_folder_id bigint, _allowance int, _first_file int"
    folders = create_small_df(
        rows.sparkSession, zip(allowances, allowances.values(), file_offsets), schema
    )
    df = rows
    file_index = F.pmod(F.xxhash64(F.to_json(F.struct(*rows.columns))), "_allowance")
    if cluster_by and n_files > len(allowances):
        df = with_position(rows, cluster_by, ["_folder_id"], "_place")
        file_index = F.expr("_place * _allowance DIV _rows")
        folders = folders.join(
            rows.groupBy("_folder_id").agg(F.expr("count(*) AS _rows")), "_folder_id"
        )
    partition_id = F.col("_first_file") + F.when(
        F.col("_allowance") > 1, file_index
    ).otherwise(0).cast("int")
    df = df.join(
        folders.hint("broadcast" if len(allowances) <= MAX_BROADCAST_ROWS else "merge"),
        "_folder_id",
    )
    repartitioned_df = df.repartitionById(n_files, partition_id).select(*rows.columns)
    writer = repartitioned_df.sortWithinPartitions(
        "_folder_id", *cluster_by
    ).write.partitionBy("_folder_id")
    writer.options(
        maxRecordsPerFile=0, **SORTED_FILE_OPTIONS if cluster_by else {}
    ).parquet(staged)
