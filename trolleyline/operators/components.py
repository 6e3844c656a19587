"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014).

The number of iterations is logarithmic in the length of the longest chain. Each step is an aggregation and a
join, so a node with millions of edges is never collected into a single task.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.operators.joins import skew_join_aggregate
from trolleyline.sources.files import Files
from trolleyline.sources.lake import write_table
from trolleyline.workspace import materialize, get_shared_folder

# Each task merges edges in memory in chunks of about this size, which eliminates most iterations.
EDGES_PER_MERGE = 2_000_000


def connected_components(
    edges: DataFrame, links_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Given a two-column edge list, return each `node` with its `parent`, the smallest ID in its component.

    The root of each component has no row. Iterations are written to tables rather than checkpointed, because a
    checkpoint inherits its plan's size estimate, which grows through repeated joins until query planning stalls.
    """
    spark = edges.sparkSession
    edges = edges.toDF("node", "parent").selectExpr(
        "bigint(node) AS node", "bigint(parent) AS parent"
    )
    with Files(spark, get_shared_folder(spark)).staging_folder(
        get_shared_folder(spark)
    ) as staging_dir:
        for iteration in count():
            edges = write_table(
                _merge_locally(edges.distinct(), links_per_merge),
                f"{staging_dir}/{iteration}",
            ).read()
            if _is_star_forest(edges):
                return materialize(edges)
            edges = _small_star_step(_large_star_step(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _symmetrize_edges(edges)
    min_neighbours = neighbours.groupBy("node").agg(
        F.expr("least(node, min(neighbour)) AS parent")
    )
    joined = skew_join_aggregate(
        neighbours.filter("neighbour > node"), min_neighbours, "node"
    )
    return joined.selectExpr("neighbour AS node", "parent").distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.expr("min(parent) AS smallest"))
    joined = skew_join_aggregate(edges, min_neighbours, "node")
    return joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*exprs("min(neighbour) AS smallest", "count(*) AS degree"))
    )
    return degrees.filter("smallest < node AND degree > 1").isEmpty()


def _merge_locally(edges: DataFrame, links_per_merge: int) -> DataFrame:
    """Reduce each partition's edges while preserving connectivity, with each output edge pointing to a smaller ID."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, links_per_merge):
                buffer.append(
                    np.stack(
                        [
                            column.to_numpy()
                            for column in batch.slice(start, links_per_merge).columns
                        ]
                    )
                )
                n_buffered += buffer[-1].shape[1]
                if n_buffered >= links_per_merge:
                    yield _build_star_edges(np.hstack(buffer))
                    buffer, n_buffered = [], 0
        if buffer:
            yield _build_star_edges(np.hstack(buffer))

    return edges.mapInArrow(merge_partition, "node bigint, parent bigint")


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the root of each index after merging the index pairs in `edges`, an array of shape (2, n).

    Vectorized union-find: attach larger roots to smaller ones and compress paths until every edge's ends share a root.
    """
    roots = roots.copy()
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    roots = merge_roots(np.arange(len(nodes)), endpoint_indices.reshape(edges.shape))
    is_child = nodes != nodes[roots]
    return pa.record_batch(
        [nodes[is_child], nodes[roots][is_child]], ["node", "parent"]
    )
