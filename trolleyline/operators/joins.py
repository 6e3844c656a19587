"""Join helpers that handle data skew, where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.workspace import materialize

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_SALT = 1_000
# Maximum Bloom filter size in 64-bit words. The false positive rate is about 10% at 14 million keys.
FILTER_WORDS = 2**21


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow table and hint a broadcast join if its row count allows, or a sort-merge join otherwise.

    Without a hint Spark relies on size estimates. It assumes that an aggregate of a large table is also large,
    and starts shuffling the other side before runtime statistics are available.
    """
    df = materialize(df)
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "merge")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows of `df` whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    A subsequent join on the key then shuffles little more than the matching rows. The keys are broadcast as a
    single-hash Bloom filter, which has at most FILTER_WORDS rows regardless of the number of keys.
    """
    return split_by_keys(df, keys_df, key)[0]


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows that `prefilter_by_keys` keeps and the rest, which can bypass an outer join on the key."""
    word_index = f"pmod(shiftright(xxhash64({key}), 6), {FILTER_WORDS})"
    bit_mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bloom_filter = keys_df.groupBy(F.expr(f"{word_index} AS filter_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS filter_bits")
    )
    may_match = F.expr(
        f"{word_index} = filter_word AND ({bit_mask} & filter_bits) != 0"
    )
    return df.join(F.broadcast(bloom_filter), may_match, "semi"), df.join(
        F.broadcast(bloom_filter), may_match, "anti"
    )


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with an aggregate on its grouping key, allowing the rows of a hot key to be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, but an
    aggregate on the join key reuses its existing partitioning. Coalescing to more partitions than exist
    is a no-op, except that it forces that shuffle on the aggregate.
    """
    return df.join(
        agg_df.coalesce(2**31 - 1), on if isinstance(on, str) else list(on), how
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_id: str,
    group_by: Sequence[str] = (),
    group_condition: str = "true",
    rows_per_slice: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a salted many-to-many inner join on the columns `on`, filtered by `group_condition`.

    Spark detects join skew by input size, which misses keys with a modest input and a very large output.
    Here each key's right rows are salted into slices of about `rows_per_slice`, and each left row is
    replicated to every slice, so a hot key's output is spread across many tasks. If the right side is
    small enough to broadcast, the left side is repartitioned evenly instead.

    `group_condition` may reference the left columns and the right columns in `group_by`. It is evaluated once
    per group of right rows, so the pairs that it excludes are never generated. `right` is read twice.
    """
    on, group_cols = list(on), [*on, *group_by]
    groups = materialize(
        right.groupBy(*group_cols).agg(F.expr("count(*) AS group_size"))
    )
    if (
        groups.selectExpr("coalesce(sum(group_size), 0)").first()[0]
        <= MAX_BROADCAST_ROWS
    ):
        repartitioned_left = left.repartition(
            left.sparkSession.sparkContext.defaultParallelism
        )
        left_with_groups = repartitioned_left.join(F.broadcast(groups), on).filter(
            group_condition
        )
        return left_with_groups.join(F.broadcast(right), group_cols).drop("group_size")

    groups = groups.selectExpr(
        *group_cols, f"ceil(group_size / {rows_per_slice}) AS slices"
    )
    salted_right = right.join(
        broadcast_if_small(groups.filter("slices > 1")), group_cols, "left"
    ).selectExpr(
        *right.columns, f"pmod(xxhash64({right_id}), coalesce(slices, 1)) AS slice"
    )
    return (
        left.join(groups.hint("merge"), on)
        .filter(group_condition)
        .selectExpr(
            *left.columns, *group_by, "explode(sequence(0, slices - 1)) AS slice"
        )
        .join(salted_right.hint("merge"), [*group_cols, "slice"])
        .drop("slice")
    )
