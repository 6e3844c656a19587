"""Input tables and their declared schemas. Table NAME is stored as the Parquet file or folder NAME.parquet."""

import datetime as dt
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SELECTOR_TYPE = "struct<tag: string, match_kind: string, class_value: string, attr_name: string, spacing: string, fallback: string>"

SCHEMAS = {
    "retailer_specs": (
        "retailer string, url_template string, assembly string, paged boolean, count_rule string, on_error string, "
        f"tile_sel {_SELECTOR_TYPE}, name_sel {_SELECTOR_TYPE}, price_sel {_SELECTOR_TYPE}, weight_sel {_SELECTOR_TYPE}, "
        f"count_sel {_SELECTOR_TYPE}"
    ),
    "brand_names": "brand string",
    "requested_categories": "retailer string, category string",
    "listing_pages": "page_id bigint, retailer string, scrape_date date, fetched_at timestamp, url string, html string",
    "pages": "page_id bigint, url string, html string",
    "export_files": "file_id bigint, object_key string, uploaded_at timestamp, csv_text string",
    "raw_products": (
        "record_id bigint, retailer string, scrape_date date, run_at timestamp, category string, "
        "product_name string, price string, weight string"
    ),
    "product_catalog": (
        "product_id bigint, retailer string, category string, product_name string, weight string, department string"
    ),
    "price_history": (
        "sighting_id bigint, retailer string, product_id bigint, scrape_date date, price double, landed_at timestamp"
    ),
    "price_watches": (
        "watch_id bigint, subscriber_id bigint, product_id bigint, threshold double, active_from date, active_to date"
    ),
    "match_labels": "label_id bigint, left_id bigint, right_id bigint, same_product boolean",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which applies even when the table is empty."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def filter_by_runs(
    df: DataFrame,
    retailers: Sequence[str] | None,
    dates: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Filter by retailer and scrape date, using predicates that push down to the scan. None disables a filter."""
    for column, values in (("retailer", retailers), ("scrape_date", dates)):
        if values is not None:
            df = df.where(F.col(column).isin(*values))
    return df


def filter_by_retailer_days(
    df: DataFrame, retailer_days: Sequence[tuple[str, dt.date]]
) -> DataFrame:
    """Filter to exactly the given (retailer, scrape date) pairs."""
    pruned_df = filter_by_runs(
        df,
        sorted({retailer for retailer, _ in retailer_days}),
        sorted({day for _, day in retailer_days}),
    )
    return pruned_df.where(
        F.concat_ws("/", "retailer", "scrape_date").isin(
            [f"{retailer}/{day}" for retailer, day in retailer_days]
        )
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows. Passing them as Arrow embeds them in the plan and avoids Python tasks."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a scan by the id in its first column, so that parsing uses every core.

    Text compresses so well that a single file split can take minutes to parse. A scan that already has
    enough partitions to use most cores is returned unchanged, so large inputs are never shuffled for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > cores
        else df.repartition(cores, df.columns[0])
    )
