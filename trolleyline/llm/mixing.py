"""Source mixing to target weights by capped water-filling, using only DataFrame functions.

A word budget is allocated across sources by weight. Any source that would exceed `max_epochs` is capped, and its
excess is redistributed to the others by weight until none exceeds the cap. Each document is then included once per
full epoch of its source. For the remaining fractional epoch, documents are sampled in seeded hash order up to the
cutoff closest to the target, so a source misses its target by at most half a document.

Neither the list of sources nor the documents of one source are ever collected to the driver or a single partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trolleyline.llm.corpus import document_key, text_or_empty, materialise_table
from trolleyline.operators.joins import broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3.0
SEED = 1

# The sampling hash range is split into 2**STRATUM_BITS strata. Only the stratum containing a source's cutoff is sorted.
STRATUM_BITS = 12


@dataclass(frozen=True)
class CorpusMix:
    """A sampling plan giving each document's copy count. Deterministic for given rows and seed, under any partitioning.

    Null is treated as a separate source. Sources with no positive weight or no words are not sampled. Null and
    blank texts have size zero and are repeated along with their source. Rows with the same id and text, including
    null ids, are all counted and get the same number of copies.
    """

    docs: DataFrame
    sizes: DataFrame
    plan: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken, copies and source per input row. Sizes are in words."""
        return self._with_copies(self.sizes).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, repeated by its copy count."""
        rows = self._with_copies(
            self.docs.select(
                F.struct("*").alias("row"),
                _source_join_key(),
                _sampling_hash(self.seed),
            )
        )
        return rows.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        ).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        return df.join(self.plan, "origin").withColumn(
            "copies", F.expr("epochs + if(draw <= last_draw, 1, 0)")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Callable[[DataFrame], DataFrame],
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> CorpusMix:
    """Plan a mix of `docs` (doc_id, text, source) with `budget_share` times their word count, subject to the epoch cap.

    `weights` is a DataFrame of `source` and `weight`, or a function that builds one from the distinct sources.
    Words are counted map-side and texts are never shuffled, so the cost is linear in text length.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    sizes = materialise_table(
        docs.select(
            F.col("doc_id").cast("bigint"),
            _source_join_key(),
            _sampling_hash(seed),
            word_count.alias("size"),
        )
    )
    sizes = sizes.withColumn("stratum", F.shiftright("draw", 64 - STRATUM_BITS))
    strata = materialise_table(
        sizes.groupBy("origin", "stratum").agg(F.sum("size").alias("size"))
    )

    sources = strata.groupBy("origin").agg(F.sum("size").alias("source_size"))
    if not isinstance(weights, DataFrame):
        weights = weights(sources.select("origin.source"))
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    weighted_sources = sources.join(
        valid_weights.groupBy(_source_join_key()).agg(
            F.expr("double(sum(weight)) AS weight")
        ),
        "origin",
        "left",
    )
    targets = _water_fill(
        materialise_table(weighted_sources.fillna({"weight": 0.0})),
        budget_share,
        max_epochs,
    )

    quotas = targets.withColumn(
        "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders = quotas.selectExpr("origin", "target - epochs * source_size AS wanted")
    plan = quotas.join(
        _compute_sampling_cutoffs(sizes, strata, remainders), "origin", "left"
    )
    return CorpusMix(docs, sizes, broadcast_if_small(plan), seed)


def cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the distinct sources, in code point order with nulls last."""
    sort_order = F.col("source").asc_nulls_last()
    partitioned = materialise_table(
        sources.repartitionByRange(sort_order).withColumn(
            "part", F.spark_partition_id()
        )
    )
    preceding_rows = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = (
        partitioned.groupBy("part")
        .count()
        .select("part", preceding_rows.alias("start"))
    )
    row_index = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("part").orderBy(sort_order))
        - 1
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (row_index % len(cycle)).cast("int")
    ]
    return partitioned.join(F.broadcast(partition_offsets), "part").select(
        "source", weight.alias("weight")
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make joins on it null-safe."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), document_key()).alias("draw")


def _water_fill(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `target` by raising the level (words per unit weight) until no more sources are capped."""
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    n_clamped = -1
    while True:
        is_clamped = F.col("weight") * level >= cap
        stats = sources.select(
            F.count_if(is_clamped).alias("n_clamped"),
            (
                F.sum("source_size") * budget_share
                - F.sum(F.when(is_clamped, cap).otherwise(0))
            ).alias("open_words"),
            F.sum(F.when(~is_clamped, F.col("weight"))).alias("open_weight"),
        ).first()
        if stats.n_clamped == n_clamped or not stats.open_weight:
            return sources.select(
                "origin",
                "source_size",
                F.least(F.col("weight") * level, cap).alias("target"),
            )
        level = max(level, stats.open_words / stats.open_weight)
        n_clamped = stats.n_clamped


def _compute_sampling_cutoffs(
    sizes: DataFrame, strata: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Compute `last_draw`, the inclusive hash cutoff for an extra copy, for each source with a fractional epoch."""

    def find_cutoff_rows(df: DataFrame, order_column: str) -> DataFrame:
        """Return the row per source where cumulative size reaches `wanted`, with preceding sizes deducted from it."""
        preceding_size = F.sum("size").over(
            Window.partitionBy("origin").orderBy(order_column)
        ) - F.col("size")
        return df.withColumn("wanted", F.col("wanted") - preceding_size).filter(
            "wanted > 0 AND wanted <= size"
        )

    cutoff_strata = broadcast_if_small(
        find_cutoff_rows(strata.join(remainders, "origin"), "stratum").drop("size")
    )
    grouped_by_hash = sizes.join(cutoff_strata, ["origin", "stratum"]).groupBy(
        "origin", "wanted", "draw"
    )
    return find_cutoff_rows(
        grouped_by_hash.agg(F.sum("size").alias("size")), "draw"
    ).selectExpr(
        "origin", "if(2 * wanted >= size, draw, try_subtract(draw, 1)) AS last_draw"
    )
