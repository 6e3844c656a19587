"""Distributed row numbering and root resolution that never collect a whole group or chain in a single task."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.operators.joins import broadcast_if_small
from trolleyline.sources.files import Files
from trolleyline.sources.lake import write_table
from trolleyline.workspace import materialize, get_shared_folder

# `monotonically_increasing_id` stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add each row's zero-based `position` in `order_by` order, within the groups defined by the columns `within`.

    A window would sort each group in a single task. Instead, rows are range-partitioned and sorted, and a position is
    the row's index among its group's rows in that partition plus the group's row count in earlier partitions. `df` is
    read twice, once to sample the range boundaries.
    """
    sort_keys = [*within, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered = materialize(
        sorted_df.withColumn("_row", F.monotonically_increasing_id())
    ).withColumns(
        {
            "_group": F.struct(F.lit(0), *within),
            "_range": F.shiftright("_row", _ROW_BITS),
        }
    )
    partition_stats = numbered.groupBy("_group", "_range").agg(
        *exprs("max(_row) + 1 AS _end", "count(*) AS _size")
    )
    running_count = F.sum("_size").over(Window.partitionBy("_group").orderBy("_range"))
    offsets = broadcast_if_small(
        partition_stats.select(
            "_group", "_range", (running_count - F.col("_end")).alias("_shift")
        )
    )
    return numbered.join(offsets, ["_group", "_range"]).select(
        *df.columns, F.expr("_row + _shift").alias(name)
    )


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Return each `node`, its `root` and the `steps` between them, given (node, parent) edges with one parent per node.

    Roots have no output row. Uses pointer jumping: each iteration doubles the distance to the ancestor that a node
    points to, and resolved nodes are not advanced again. Raises ValueError if the edges contain a cycle.
    """
    spark = edges.sparkSession
    edges = edges.toDF("node", "root").selectExpr(
        "*", "1L AS steps", "false AS arrived"
    )
    with Files(spark, get_shared_folder(spark)).staging_folder(
        get_shared_folder(spark)
    ) as checkpoint_dir:
        unresolved_count = None
        for iteration in count():
            edges = write_table(edges, f"{checkpoint_dir}/{iteration}").read()
            previous_count, unresolved_count = (
                unresolved_count,
                edges.filter("NOT arrived").count(),
            )
            if not unresolved_count:
                return materialize(edges.drop("arrived"))
            if unresolved_count == previous_count:
                raise ValueError(
                    f"{unresolved_count} nodes lie on circles or lead into them"
                )
            next_hops = edges.selectExpr(
                "node AS root", "struct(root, steps, arrived) AS onward"
            )
            advanced_edges = (
                edges.filter("NOT arrived")
                .join(next_hops, "root", "left")
                .selectExpr(
                    "node",
                    "nvl(onward.root, root)",
                    "steps + nvl(onward.steps, 0)",
                    "nvl(onward.arrived, true)",
                )
            )
            edges = edges.filter("arrived").union(advanced_edges)
