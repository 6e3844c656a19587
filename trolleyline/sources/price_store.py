"""Bucketed storage of daily prices, so that lookups and per-product jobs need not re-aggregate the sightings.

The store is a folder of Parquet files, bucketed by product_id and sorted by product and date. Per-product windows and
aggregations therefore run without a shuffle. A lookup reads only the buckets of the requested products, and within
them only the row groups whose id range contains those products.

Spark keeps bucketing metadata in the catalog, which may not outlive the session. The store therefore records its bucket
count in the name of a hidden marker file, and is registered in the catalog only while it is being opened or written.

Loads may run concurrently. If a load overlaps with a compaction, whichever finishes later fails and changes nothing.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolleyline.functions import sql_string_literal
from trolleyline.operators.history import PRODUCT_DAY_KEY, daily_prices
from trolleyline.sources.files import Files, literal_path
from trolleyline.sources.lake import SORTED_FILE_OPTIONS
from trolleyline.sources.publishing import (
    Publication,
    check_same_rows,
    recover_pending_publication,
    publishing,
)

# Target bucket size. Every job processes a bucket as one task, which sorts or groups it in memory at up to 250 bytes
# per row. There is always at least one bucket per core.
SIGHTINGS_PER_BUCKET = 1_000_000
# Compaction threshold: every load adds one file to each bucket.
MAX_LOADS = 32
# Maximum number of product ids in a lookup's IN filter. Larger lookups use a join, as they hit most buckets anyway.
MAX_NAMED_PRODUCTS = 1_000

_PRICE_SCHEMA = "retailer string, product_id bigint, scrape_date date, price double"
_SORT_COLUMNS = ["product_id", "retailer", "scrape_date"]


class PriceStore:
    """A bucketed table of daily prices in a folder. Every write goes through a publication, so it is atomic."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._files = Files(spark, folder)
        self._path = f"{self._folder}/daily_prices"

    def build(self, sightings: DataFrame, buckets: int | None = None) -> "PriceStore":
        """Overwrite the store with the daily prices computed from the sightings."""
        with publishing(self._spark, self._folder) as publication:
            self._replace(
                publication,
                daily_prices(sightings),
                buckets or self._buckets_for(sightings.count()),
            )
        return self

    def add(self, sightings: DataFrame) -> "PriceStore":
        """Append sightings, including late or duplicate ones, without reading or rewriting the stored prices."""
        with publishing(self._spark, self._folder) as publication:
            if bucket_counts := self._loads():
                # A concurrent overwrite may change the bucket count, which would put these files in the wrong buckets.
                publication.rely_on(self._path, may_grow=True)
                publication.add(
                    self._path,
                    self._stage(publication, daily_prices(sightings), bucket_counts[0]),
                )
            else:
                self._replace(
                    publication,
                    daily_prices(sightings),
                    self._buckets_for(sightings.count()),
                )
        return self

    def compact(self, max_loads: int = 1) -> "PriceStore":
        """Compact the store to one file per bucket, without a shuffle, if it has more than `max_loads` loads.

        If loads have grown the buckets to over twice their target size, the store is rebucketed regardless of
        `max_loads`. That requires a shuffle, but happens only each time the store doubles in size.
        """
        with publishing(self._spark, self._folder) as publication:
            if len(bucket_counts := self._loads()) > 1:
                n_prices = self._files_in(self._path).count()
                is_oversized = n_prices > 2 * SIGHTINGS_PER_BUCKET * bucket_counts[0]
                buckets = (
                    self._buckets_for(n_prices) if is_oversized else bucket_counts[0]
                )
                if len(bucket_counts) > max_loads or buckets > bucket_counts[0]:
                    self._replace(publication, self.read(), buckets)
        return self

    def exists(self) -> bool:
        """Return whether the store has been written to."""
        return bool(self._loads())

    def read(self) -> DataFrame:
        """Return one row per retailer, product_id and scrape_date, with the lowest `price` across all loads."""
        if not (bucket_counts := self._loads()):
            raise FileNotFoundError(f"{self._folder} holds no price store")
        with self._table_name() as name:
            layout = f"CLUSTERED BY (product_id) SORTED BY ({', '.join(_SORT_COLUMNS)}) INTO {bucket_counts[0]} BUCKETS"
            location = sql_string_literal(self._files.full_address(self._path))
            self._spark.sql(
                f"CREATE TABLE {name} ({_PRICE_SCHEMA}) USING parquet {layout} LOCATION {location}"
            )
            prices = self._spark.table(name)
        return prices if len(bucket_counts) == 1 else daily_prices(prices)

    def of_products(self, products: DataFrame) -> DataFrame:
        """Return the daily prices of the product ids in `products`, across all retailers."""
        ids = products.select("product_id").distinct()
        collected_ids = [
            product_id for (product_id,) in ids.limit(MAX_NAMED_PRODUCTS + 1).collect()
        ]
        if len(collected_ids) <= MAX_NAMED_PRODUCTS:
            return self.read().filter(F.col("product_id").isin(collected_ids))
        prices = self.read()
        # Partition the ids to match the buckets. Otherwise Spark shuffles the whole store for the join.
        ids = ids.repartition(self._loads()[0], "product_id")
        return prices.join(ids, "product_id", "semi").select(*PRODUCT_DAY_KEY, "price")

    def _loads(self) -> list[int]:
        """Return the bucket count of each load in the store, parsed from the marker file names."""
        recover_pending_publication(self._spark, self._folder)
        return [
            int(n)
            for n in re.findall(
                r"\b_buckets-(\d+)-",
                " ".join(self._files.names(self._path, hidden=True)),
            )
        ]

    def _buckets_for(self, n_rows: int) -> int:
        min_buckets = self._spark.sparkContext.defaultParallelism
        max_buckets = int(
            self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        return min(
            max(math.ceil(n_rows / SIGHTINGS_PER_BUCKET), min_buckets), max_buckets
        )

    def _files_in(self, folder: str) -> DataFrame:
        return self._spark.read.schema(_PRICE_SCHEMA).parquet(literal_path(folder))

    def _replace(
        self, publication: Publication, prices: DataFrame, buckets: int
    ) -> None:
        staged_path = self._stage(publication, prices, buckets)
        if self.exists():
            check_same_rows(self._files_in(staged_path), prices)
        publication.replace(self._path, staged_path)

    def _stage(self, publication: Publication, prices: DataFrame, buckets: int) -> str:
        staged_path = publication.new_folder()
        with self._table_name() as name:
            writer = (
                prices.repartition(buckets, "product_id")
                .write.bucketBy(buckets, "product_id")
                .sortBy(*_SORT_COLUMNS)
            )
            writer.saveAsTable(
                name,
                "parquet",
                path=self._files.full_address(staged_path),
                **SORTED_FILE_OPTIONS,
            )
        self._files.write_text(f"{staged_path}/_buckets-{buckets}-{uuid4().hex}", "")
        return staged_path

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop it on exit. Its files and DataFrames remain usable."""
        name = f"daily_prices_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
