"""Shared conventions for corpus operators: reading and keying documents, and storing intermediate results.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Operators select only the columns they
need, so extra columns never cause name collisions. Null text is treated as empty, and an empty corpus gives an
empty result with the usual schema. Ids should be unique, but this is not required: documents are keyed by id
and text hash, so rows with a null or duplicate id still get the result for their own text.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolleyline.operators.joins import broadcast_if_small
from trolleyline.sources.files import Files, literal_path
from trolleyline.workspace import materialize, new_folder, get_shared_folder


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return the join key, a struct of `doc_id` and `text_hash`. It is never null, so joins are null-safe on the id."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's document key as `doc`, along with its `text`."""
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `decisions` (doc_id, text_hash, kept) keeps, deduplicated by document key.

    Only rejected and duplicate keys are joined, which avoids shuffling the texts while those keys can be broadcast.
    """
    decisions_by_key = decisions.groupBy(
        F.struct("doc_id", "text_hash").alias("doc")
    ).agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
    excluded_keys = broadcast_if_small(
        decisions_by_key.filter("NOT kept OR n_rows > 1")
    )
    keyed_docs = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    result = keyed_docs.join(excluded_keys, "doc", "anti")
    if not (duplicate_keys := excluded_keys.filter("kept")).isEmpty():
        first_row = F.min_by("row", F.to_json("row")).alias("row")
        result = result.unionByName(
            keyed_docs.join(duplicate_keys, "doc", "semi").groupBy("doc").agg(first_row)
        )
    return result.select("row.*")


def sample_labels(labels: DataFrame, label_col: str, max_ids: int) -> DataFrame:
    """Sample the `max_ids` labelled ids with the lowest hashes, each with its fraction of true labels.

    Rows with a null id or label are ignored, and the result has a broadcast hint. Pre-filtering by hash keeps the
    final sort small regardless of the number of labels.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("boolean").cast("int")
    ).dropna()
    n_ids = valid_labels.select(F.approx_count_distinct("doc_id")).first()[0]
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    candidates = (
        valid_labels.filter(id_hash * n_ids < 2 * max_ids + 100)
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias(label_col))
    )
    return F.broadcast(candidates.orderBy(id_hash, "doc_id").limit(max_ids))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialise_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet table, by default in the shared folder, and read it back.

    Unlike a checkpoint, a table supports column pruning in downstream steps.
    """
    path = path or new_folder(df.sparkSession, "step")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


@contextmanager
def step_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materialises DataFrames as temporary tables, which are deleted on exit.

    Results needed after the block must be saved with `checkpoint_and_free_shuffles`.
    """
    with Files(spark, get_shared_folder(spark)).staging_folder(
        get_shared_folder(spark)
    ) as staging_dir:
        yield lambda df: materialise_table(df, f"{staging_dir}/{uuid4().hex}")


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder and delete its shuffle files to free disk space on the executors."""
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed
