"""Partitioned Parquet tables with idempotent writes."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trolleyline.sources.files import (
    FILE_VERSION,
    FILE_VERSION_SCHEMA,
    Files,
    count_files,
    get_parent_folder,
    literal_path,
)
from trolleyline.sources.publishing import (
    ConflictError,
    JournalPosition,
    Publication,
    check_same_rows,
    recover_pending_publication,
    get_journal_position,
    publishing,
    was_published,
)

RUN_PARTITION_COLUMNS = ("retailer", "scrape_date")

# Data skipping works per row group, so sorted files use smaller row groups than Parquet's default of 128 MB.
SORTED_FILE_OPTIONS = {"parquet.block.size": str(16 << 20)}


@dataclass(frozen=True)
class LakeTable:
    """A Parquet table with an explicit schema, so partition column types are never inferred.

    Each file is sorted by the `cluster_by` columns, so filters on them skip most of its row groups.
    Any interrupted publication in the folder is completed before the table is read or written.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()

    @classmethod
    def declare(
        cls,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> "LakeTable":
        """Define a table at `path` from a DDL schema string."""
        return cls(
            spark, path, StructType.fromDDL(schema_ddl), partition_by, cluster_by
        )

    @classmethod
    def like(
        cls, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> "LakeTable":
        """Define a table at `path` with the schema of `df`."""
        return cls(df.sparkSession, path, df.schema, partition_by)

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        recover_pending_publication(self.spark, self.path)
        return Files(self.spark, self.path).exists(self.path)

    def read(self) -> DataFrame:
        """Read the table. Before the first write, return an empty DataFrame with the table's schema."""
        return (
            self._scan().selectExpr(*self.schema.names)
            if self.exists()
            else create_empty_df(self.spark, self.schema)
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions present in `df`."""
        return (
            self.read().filter(build_partition_filter(df, self.partition_by))
            if self.exists()
            else self.read()
        )

    def read_folders(self, folders: Sequence[str], base_path: str) -> DataFrame:
        """Read folders under `base_path` that use this table's partition layout, without listing any others."""
        if not folders:
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", base_path)
            .parquet(*map(literal_path, folders))
        )
        return self._with_empty_values(df).selectExpr(*self.schema.names)

    def register(self, view_name: str) -> None:
        """Register the table as a temporary view. Filters on partition columns use partition pruning."""
        self.read().createOrReplaceTempView(view_name)

    def replace(self, df: DataFrame, covering: DataFrame | None = None) -> "LakeTable":
        """Overwrite only the partitions present in `df`, or the whole table if it is unpartitioned.

        A rerun may produce no rows for a partition that previously had some. To clear such partitions, pass the
        run's input as `covering`, which defines the partitions in scope. The first write has no data to protect and
        skips staging. Later writes go through a publication, so all their partitions change atomically.
        """
        if not self.exists():
            return self.append(df)
        with self._publishing() as (table, publication):
            table.replace_in(publication, df, covering)
            # Write a zero-row file so that schema inference still works even if every partition is cleared.
            for folder in publication.withdrawn():
                empty_df = create_empty_df(self.spark, self.schema).drop(
                    *self.partition_by
                )
                publication.replace(
                    folder, write_table(empty_df, publication.new_folder()).path
                )
        return self

    def append(self, df: DataFrame) -> "LakeTable":
        """Append `df` as new files. Spark also commits any output left by the completed tasks of a killed write."""
        self._writer(df).mode("append").parquet(self.path)
        return self

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> "LakeTable":
        """Atomically append the rows whose key is not already in their partition, so reruns are idempotent."""
        with publishing(self.spark, self.path) as publication:
            existing_df = (
                self.read_partitions_of(df) if self.partition_by else self.read()
            )
            self.append_in(publication, df.join(existing_df, list(key_columns), "anti"))
            publication.rely_on(self.path)
        return self

    def append_once(self, df: DataFrame, load_id: str) -> "LakeTable":
        """Atomically append `df` unless `load_id` was already published. This check survives compaction."""
        if not was_published(self.spark, self.path, load_id):
            # A plain append can only conflict on its load ID, which means another job already appended the same rows.
            with suppress(ConflictError), publishing(
                self.spark, self.path, load_id
            ) as publication:
                self.append_in(publication, df)
        return self

    def mark(self) -> JournalPosition:
        """Return the current journal position to pass to `publish`. Call this before reading the table."""
        return get_journal_position(self.spark, self.journal_root())

    def publish(
        self,
        df: DataFrame,
        covering: DataFrame | None = None,
        checked: bool = False,
        since: JournalPosition | None = None,
    ) -> "LakeTable":
        """Overwrite like `replace`, for data derived from the table itself. Even the first write is atomic.

        Partitions left empty are removed. If `checked` is set, `df` is recomputed and must match the staged files.
        Fails if another job has modified the affected partitions after the journal position `since`.
        """
        with self._publishing(since) as (table, publication):
            staged_table = table.replace_in(publication, df, covering)
            if checked:
                check_same_rows(staged_table.read(), df.selectExpr(*self.schema.names))
        return self

    def append_in(self, publication: Publication, df: DataFrame) -> None:
        """Stage `df` as new files, which are appended to the table when the publication is committed."""
        publication.add(
            self.path, self._staged(publication, df).path, len(self.partition_by)
        )

    def replace_in(
        self, publication: Publication, df: DataFrame, covering: DataFrame | None = None
    ) -> "LakeTable":
        """Overwrite like `publish`, but only when the given publication is committed. Return the staged table."""
        if not self.partition_by:
            publication.files.check_replaceable(self.path)
        elif covering is not None and self.exists():
            for folder in self._folders_of(self._with_file_paths(covering)):
                publication.withdraw(folder)
        staged_table = self._staged(publication, df)
        publication.replace(self.path, staged_table.path, len(self.partition_by))
        return staged_table

    def journal_root(self) -> str:
        """Return the folder whose journal records this table's overwrites.

        An unpartitioned table uses its parent folder, because an overwrite moves the table folder itself.
        """
        fs = Files(self.spark, self.path)
        return fs.full_address(self.path) if self.partition_by else fs.parent(self.path)

    @contextmanager
    def _publishing(
        self, since: JournalPosition | None = None
    ) -> Iterator[tuple["LakeTable", Publication]]:
        with publishing(self.spark, self.journal_root(), since=since) as publication:
            yield replace(
                self, path=publication.files.full_address(self.path)
            ), publication

    def _scan(self, *extra_columns: str) -> DataFrame:
        df = (
            self.spark.read.schema(self.schema)
            .parquet(literal_path(self.path))
            .selectExpr("*", *extra_columns)
        )
        return self._with_empty_values(df)

    def _with_empty_values(self, df: DataFrame) -> DataFrame:
        """Fill null partition values with empty strings.

        Folder names cannot distinguish the two, and partition values are never null in these tables.
        """
        return df.fillna("", list(self.partition_by)) if self.partition_by else df

    def _with_file_paths(self, covering: DataFrame) -> DataFrame:
        return self._scan("_metadata.file_path").filter(
            build_partition_filter(covering, self.partition_by)
        )

    def _folders_of(self, existing_df: DataFrame) -> list[str]:
        folders = (
            existing_df.select("file_path")
            .distinct()
            .select(get_parent_folder("file_path"))
            .distinct()
            .collect()
        )
        return [
            "/".join([self.path, *folder.split("/")[-len(self.partition_by) :]])
            for (folder,) in folders
        ]

    def _staged(self, publication: Publication, df: DataFrame) -> "LakeTable":
        return replace(self, path=publication.new_folder()).append(df)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        recover_pending_publication(self.spark, self.path)
        df = df.selectExpr(*self.schema.names)
        if self.partition_by:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            df = df.hint("rebalance", *self.partition_by)
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        writer = df.write.options(**SORTED_FILE_OPTIONS if self.cluster_by else {})
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    covering: DataFrame | None = None,
) -> LakeTable:
    """Write `df` as a table, overwriting the output of an earlier run; see `LakeTable.replace`."""
    return LakeTable.like(df, path, partition_by).replace(df, covering)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    columns = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def list_partition_files(
    spark: SparkSession, lake_dir: str, partition_schema: StructType
) -> DataFrame:
    """Return the partition values and FILE_VERSION of each data file in a lake, using only the file listing."""
    binary_file_schema = StructType.fromDDL(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    listing = spark.read.load(
        literal_path(lake_dir),
        "binaryFile",
        StructType([*binary_file_schema, *partition_schema]),
    )
    if not count_files(listing):
        return create_empty_df(
            spark,
            StructType([*partition_schema, *StructType.fromDDL(FILE_VERSION_SCHEMA)]),
        )
    if undeclared_columns := set(listing.columns) - {
        *binary_file_schema.names,
        *partition_schema.names,
    }:
        raise ValueError(
            f"{lake_dir} is also partitioned by {', '.join(sorted(undeclared_columns))}"
        )
    return listing.select(
        *partition_schema.names, *(f"_metadata.{name}" for name in FILE_VERSION)
    ).fillna("")


def build_partition_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a filter that prunes a lake to the partitions present in `df`, using the partition columns it has.

    Collects one key per partition to the driver, which is less than the file listing Spark needs to read them.
    """
    partition_key = F.concat_ws(
        "/", *(name for name in partition_by if name in df.columns)
    )
    return partition_key.isin(
        [key for (key,) in df.select(partition_key).distinct().collect()]
    )
