"""Register lakes as tables in the session catalog and maintain per-partition statistics.

The tables are external. Any session can attach a lake written by another without a running metastore, and catalog
operations never modify data files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trolleyline.functions import exprs, sql_string_literal
from trolleyline.sources.files import Files
from trolleyline.sources.lake import (
    LakeTable,
    build_partition_filter,
    create_empty_df,
    list_partition_files,
)
from trolleyline.sources.publishing import recover_pending_publication, publishing
from trolleyline.workspace import materialize

_FILE_STATS_EXPRS = (
    "count(*) AS data_files",
    "sum(file_size) AS data_bytes",
    "bit_xor(xxhash64(substring_index(file_path, '/', -1), file_size, file_modification_time)) AS files_digest",
)


@dataclass(frozen=True)
class NamedLake:
    """A partitioned `lake` registered as the catalog table `name`, with statistics stored in `statistics_dir/name`.

    Statistics for each partition are `found_by` (the operation that discovered it), `row_count`, the `measures`
    (aliased SQL aggregates over its rows), `data_files` and `data_bytes`.
    """

    lake: LakeTable
    name: str
    statistics_dir: str
    measures: Sequence[str] = ()

    def attach(self) -> "NamedLake":
        """Create the table with the lake's schema if it does not exist, and discover its partitions."""
        spark = self.lake.spark
        partition_ddl = ", ".join(self.lake.partition_by)
        if not self.lake.partition_by or not self.lake.exists():
            raise ValueError(f"{self.lake.path} is no partitioned lake")
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}"
            for field in self.lake.schema
        )
        storage_ddl = f"USING parquet PARTITIONED BY ({partition_ddl}) LOCATION {sql_string_literal(self._location())}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._identifier()} ({columns_ddl}) {storage_ddl}"
        )
        return self._synchronise("attach")

    def refresh(self) -> "NamedLake":
        """Sync partitions that were added, changed or removed since the last sync, without scanning any others."""
        return self._synchronise("refresh")

    def detach(self) -> None:
        """Drop the table from the catalog, keeping the lake's data and statistics."""
        self._check_location()
        self.lake.spark.sql(f"DROP TABLE {self._identifier()}")

    def statistics(self) -> DataFrame:
        """Return one row of statistics per partition, as of the last attach or refresh."""
        return self._stored().read().drop("files_digest")

    def _synchronise(self, operation: str) -> "NamedLake":
        spark = self.lake.spark
        partition_columns = list(self.lake.partition_by)
        stats_table = self._stored()
        self._check_location()
        recover_pending_publication(spark, self.lake.path)
        # List files before syncing the catalog, so any that arrive in between are picked up by the next refresh.
        files = list_partition_files(
            spark,
            self.lake.path,
            StructType([self.lake.schema[name] for name in partition_columns]),
        )
        file_stats = files.groupBy(partition_columns).agg(
            F.struct(*exprs(*_FILE_STATS_EXPRS)).alias("now")
        )
        comparison_df = materialize(
            file_stats.join(stats_table.read(), partition_columns, "full")
        )
        spark.sql(f"MSCK REPAIR TABLE {self._identifier()} SYNC PARTITIONS")
        spark.sql(f"ANALYZE TABLE {self._identifier()} COMPUTE STATISTICS NOSCAN")

        if not comparison_df.filter(
            "NOT (now.files_digest <=> files_digest)"
        ).isEmpty():
            changed_partitions = comparison_df.filter(
                "now IS NOT NULL AND NOT (now.files_digest <=> files_digest)"
            )
            table_df = spark.sql(f"TABLE {self._identifier()}").fillna(
                "", partition_columns
            )
            updated_stats = changed_partitions.selectExpr(
                *partition_columns, f"nvl(found_by, '{operation}') AS found_by", "now.*"
            ).join(
                self._measure(
                    table_df.filter(
                        build_partition_filter(changed_partitions, partition_columns)
                    )
                ),
                partition_columns,
                "left",
            )
            unchanged_stats = comparison_df.filter(
                "now.files_digest = files_digest"
            ).drop("now")
            current_stats = unchanged_stats.unionByName(
                updated_stats.fillna(0, ["row_count"])
            )
            with publishing(spark, self.statistics_dir) as publication:
                stats_table.replace_in(publication, current_stats.hint("rebalance"))
        return self

    def _measure(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.lake.partition_by).agg(
            *exprs("count(*) AS row_count", *self.measures)
        )

    def _stored(self) -> LakeTable:
        recover_pending_publication(self.lake.spark, self.statistics_dir)
        measures_df = self._measure(create_empty_df(self.lake.spark, self.lake.schema))
        partition_columns = list(self.lake.partition_by)
        file_stat_columns = (
            f"0L AS {name}" for name in ("data_files", "data_bytes", "files_digest")
        )
        template_df = measures_df.selectExpr(
            *partition_columns,
            "'' AS found_by",
            *measures_df.columns[len(partition_columns) :],
            *file_stat_columns,
        )
        return LakeTable.like(template_df, f"{self.statistics_dir}/{self.name}")

    def _identifier(self) -> str:
        return f"IDENTIFIER({sql_string_literal(self.name)})"

    def _location(self) -> str:
        return Files(self.lake.spark, self.lake.path).full_address(self.lake.path)

    def _check_location(self) -> None:
        """Raise unless the name refers to an external table at this lake's location."""
        describe_rows = self.lake.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._identifier()}"
        ).collect()
        details = {row.col_name: row.data_type for row in describe_rows}
        location = details.get("Location", "").replace(":///", ":/", 1)
        if details.get("Type") != "EXTERNAL" or self._location() not in (
            location,
            unquote(location),
        ):
            raise ValueError(
                f"The name {self.name} belongs to another table than the lake {self.lake.path}"
            )
