"""Near-duplicate vector detection using an exact similarity join based on the pigeonhole principle over subspaces.

Unit vectors with cosine similarity of at least c have a squared distance of at most 2 - 2c. If their coordinates are
split into blocks, at least one block is within its proportional share of that threshold. A seeded rotation first
spreads the variance evenly across blocks. Each block is range-joined, candidates are verified on the original vectors
in double precision, and each pair is counted only in the first block that matches it.

Each label uses whichever of two partitioning strategies replicates fewer rows. With a tight threshold, each block is
partitioned by a grid: a vector is assigned to its home cell and replicated to higher-numbered cells within range. With
a loose threshold it would be replicated to most cells, so the label is treated as a single cell and one task runs the
range joins for all blocks on the same rows.

Pairs are never shuffled: each task returns only the degree of each vector and a spanning forest. Identical vectors are
deduplicated before the join. To handle skew, oversized cells are hash-split into slices and each pair of slices is
processed as a separate tile, so no task holds more than two slices at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.llm.corpus import (
    checkpoint_and_free_shuffles,
    get_shuffle_partitions,
    step_tables,
)
from trolleyline.operators.components import connected_components, merge_roots
from trolleyline.operators.joins import broadcast_if_small, skew_join_aggregate

MIN_COSINE = 0.93
BLOCK_DIMENSIONS = 8
# Target number of vectors per cell, excluding replicas. A slice holds up to four times as many, including replicas.
CELL_SIZE = 2_048
SEED = 7

# Added to distance thresholds; far larger than any floating-point rounding error in a distance.
_EPSILON = 1e-9
_ROWS_PER_CHUNK = 256
_VALUES_PER_CHUNK = 1 << 20
_CELL_KEY = ["family", "block", "cell"]
_TILE_KEY = [*_CELL_KEY, "low_slice", "high_slice"]
_ALL_BLOCKS = -1


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_dimensions: int = BLOCK_DIMENSIONS,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Cluster `vectors` (vec_id, embedding, label) with the same label and dimension by cosine >= `min_cosine`.

    Return one row per input row with vec_id, n_links (the number of other rows it matches), component_id (the smallest
    id in its connected component) and `kept` (whether vec_id equals component_id). A row matches nothing if its id or
    label is null, or its vector is null, empty or all zeros, or has a null or non-finite element. Duplicate rows match
    each other, and rows that share an id are treated as a single graph node.
    """
    is_valid = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"""
    dedup_key_expr = f"if({is_valid}, unhex(sha2(to_json(struct(label, embedding)), 256)), NULL) AS twin"
    with step_tables(vectors.sparkSession) as materialise:
        keyed_df = materialise(
            vectors.selectExpr(
                "bigint(vec_id) AS vec_id", "label", "embedding", dedup_key_expr
            )
        )
        valid_df = keyed_df.filter("twin IS NOT NULL")
        points = materialise(
            valid_df.groupBy("twin").agg(
                F.expr("first(struct(label, size(embedding) AS dimensions)) AS family"),
                F.first("embedding").alias("embedding"),
                F.min("vec_id").alias("node"),
                F.count("*").alias("copies"),
            )
        )
        links_df = materialise(
            SubspaceJoin(min_cosine, block_dimensions, cell_size).links(points)
        )

        components_df = connected_components(
            links_df.filter("node != root").select("node", "root")
        )
        degrees_df = links_df.groupBy("twin").agg(F.sum("n_links").alias("n_links"))
        results_df = (
            points.join(degrees_df, "twin", "left")
            .join(components_df, "node", "left")
            .selectExpr(
                "twin",
                "nvl(n_links, 0) + copies - 1 AS n_links",
                "nvl(parent, node) AS component_id",
            )
        )
        invalid_df = keyed_df.filter("twin IS NULL").selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        clustered_df = skew_join_aggregate(valid_df, results_df, "twin").select(
            invalid_df.columns
        )
        return checkpoint_and_free_shuffles(
            clustered_df.unionByName(invalid_df).withColumn(
                "kept", F.expr("vec_id <=> component_id")
            )
        )


@dataclass(frozen=True)
class SubspaceJoin:
    """Similarity self-join over deduplicated points.

    The input columns are `twin` (deduplication key), `family` (label and dimension), `embedding`, `copies` (number of
    identical rows) and `node` (smallest id among them).
    """

    min_cosine: float
    block_dimensions: int
    cell_size: int

    def links(self, points: DataFrame) -> DataFrame:
        """Return (twin, node, n_links, root) rows, where `root` is the node's root in a tile's spanning forest."""

        def join_tile(tile: pa.Table) -> pa.Table:
            return self._join_tile(tile)

        # Tiles are small but CPU-heavy, so fix the partition count to stop AQE from coalescing them by size.
        tiles_df = self.tiles(points).repartition(
            get_shuffle_partitions(points.sparkSession), *_TILE_KEY
        )
        return tiles_df.groupBy(_TILE_KEY).applyInArrow(
            join_tile, "twin binary, node bigint, n_links bigint, root bigint"
        )

    def tiles(self, points: DataFrame) -> DataFrame:
        """Replicate each point to every tile that needs it. A tile is a whole cell or a pair of its slices."""
        n_slices = F.ceil(F.count("*") / (4 * self.cell_size)).alias("n_slices")
        sizes_df = broadcast_if_small(
            points.groupBy("family").agg(F.count("*").alias("family_size"), n_slices)
        )
        with_sizes_df = points.join(sizes_df, "family")
        assigned_df = single_cell_df = with_sizes_df.selectExpr(
            "*", f"{_ALL_BLOCKS} AS block", "0L AS cell", "true AS is_home"
        )

        # Grid partitioning needs at least one replica per block, so it only helps if there are more slices than blocks.
        is_grid_candidate = f"n_slices > family.dimensions DIV {self.block_dimensions:d} AND n_slices > 1"
        if not sizes_df.filter(is_grid_candidate).isEmpty():
            cell_keys_df = self._on_grids(
                single_cell_df.filter(is_grid_candidate), ["family"]
            )
            cells_df = checkpoint_and_free_shuffles(
                cell_keys_df.groupBy(_CELL_KEY).agg(
                    F.count("*").alias("cell_size"), n_slices
                )
            )
            replica_counts_df = (
                cells_df.groupBy("family")
                .agg(F.expr("sum(cell_size * n_slices) AS on_grids"))
                .join(sizes_df, "family")
            )
            grid_families_df = broadcast_if_small(
                replica_counts_df.filter("on_grids < family_size * n_slices").select(
                    "family"
                )
            )
            skewed_cells_df = broadcast_if_small(
                cells_df.filter("n_slices > 1")
                .join(grid_families_df, "family")
                .drop("cell_size")
            )
            grid_df = self._on_grids(
                single_cell_df.join(grid_families_df, "family", "semi"), points.columns
            ).join(skewed_cells_df, _CELL_KEY, "left")
            assigned_df = single_cell_df.join(
                grid_families_df, "family", "anti"
            ).unionByName(grid_df, allowMissingColumns=True)
        return (
            assigned_df.fillna({"n_slices": 1})
            .selectExpr(
                "*",
                "pmod(xxhash64(twin), n_slices) AS slice",
                "explode(sequence(0, n_slices - 1)) AS other",
            )
            .selectExpr(
                "*",
                "least(slice, other) AS low_slice",
                "greatest(slice, other) AS high_slice",
            )
            .drop("family_size", "n_slices", "other")
        )

    def _blocks(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the block boundaries and each block's share of the squared distance threshold."""
        bounds = (
            np.linspace(0, dimensions, max(dimensions // self.block_dimensions, 1) + 1)
            .round()
            .astype(int)
        )
        return (
            bounds,
            (2 - 2 * self.min_cosine + _EPSILON) * np.diff(bounds) / dimensions,
        )

    def _on_grids(self, points: DataFrame, passthrough_cols: list[str]) -> DataFrame:
        """Emit each point's `passthrough_cols` for its home cell and every cell it is replicated to, per block."""
        schema = points.select(
            *passthrough_cols, "block", "cell", "is_home"
        ).schema.toNullable()

        def assign_to_grids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_splits = np.ceil(
                    np.log2(
                        np.maximum(batch["family_size"].to_numpy() / self.cell_size, 1)
                    )
                ).astype(int)
                grid_specs = np.stack(
                    [batch["family"].field("dimensions").to_numpy(), n_splits], axis=1
                )
                for dimensions, splits in np.unique(grid_specs, axis=0):
                    group = batch.filter(
                        (grid_specs == (dimensions, splits)).all(axis=1)
                    )
                    rotated, (bounds, thresholds) = _normalise_and_rotate(
                        _to_scaled_matrix(group["embedding"])
                    ), self._blocks(dimensions)
                    for block, (block_start, block_end) in enumerate(pairwise(bounds)):
                        rows, cells, is_home = _assign_cells(
                            rotated[:, block_start:block_end],
                            splits,
                            dimensions**-0.5,
                            thresholds[block],
                        )
                        for chunk in (
                            slice(start, start + len(batch))
                            for start in range(0, len(rows), len(batch))
                        ):
                            cell_cols = [
                                np.full(len(rows[chunk]), block, np.int32),
                                cells[chunk],
                                is_home[chunk],
                            ]
                            yield pa.record_batch(
                                group.select(passthrough_cols).take(rows[chunk]).columns
                                + cell_cols,
                                schema.names,
                            )

        return points.mapInArrow(assign_to_grids, schema)

    def _join_tile(self, tile: pa.Table) -> pa.Table:
        """Range-join the tile's block (or all blocks) and verify the candidate pairs."""
        vectors = _to_scaled_matrix(tile["embedding"])
        tile_block = tile["block"][0].as_py()
        norms = np.linalg.norm(vectors, axis=1)
        rotated = _normalise_and_rotate(vectors)
        bounds, thresholds = self._blocks(vectors.shape[1])
        copies = tile["copies"].to_numpy()

        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for block in (
            range(len(thresholds)) if tile_block == _ALL_BLOCKS else [tile_block]
        ):
            for candidates in _find_candidate_pairs(
                tile, rotated[:, bounds[block] : bounds[block + 1]], thresholds[block]
            ):
                for pairs in np.array_split(
                    candidates,
                    candidates.shape[1] * vectors.shape[1] // _VALUES_PER_CHUNK + 1,
                    axis=1,
                ):
                    cosines = np.einsum("ij,ij->i", *vectors[pairs]) / norms[
                        pairs
                    ].prod(axis=0)
                    pairs = pairs[:, cosines >= self.min_cosine]
                    sq_distances = np.add.reduceat(
                        np.subtract(*rotated[pairs]) ** 2, bounds[:-1], axis=1
                    )
                    pairs = pairs[
                        :, (sq_distances <= thresholds).argmax(axis=1) == block
                    ]
                    np.add.at(n_links, pairs, copies[pairs[::-1]])
                    roots = merge_roots(roots, pairs)
        result = tile.select(["twin", "node"]).append_column(
            "n_links", pa.array(n_links)
        )
        return result.append_column("root", tile["node"].take(roots)).filter(
            n_links > 0
        )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack embeddings as rows, each scaled by a power of two so squaring cannot overflow. Cosines are unchanged."""
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalise_and_rotate(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise, then apply seeded sign flips and a Hartley transform, a matrix-free orthogonal map."""
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], vectors.shape[1])
    spectrum = np.fft.fft(
        vectors * signs / np.linalg.norm(vectors, axis=1, keepdims=True), norm="ortho"
    )
    return spectrum.real - spectrum.imag


def _assign_cells(
    points: np.ndarray, n_splits: int, stddev: float, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each point to its home cell out of 2**n_splits, and to higher-numbered cells within squared `threshold`.

    Return (row indices, cell ids, is_home). Splits are distributed round-robin across the axes, with bin edges at the
    expected quantiles of a rotated unit vector's coordinates.
    """
    rows = np.arange(len(points))
    partial_sq_distances = np.zeros(len(points))
    home_cells = cells = np.zeros(len(points), np.int64)
    for axis, values in enumerate(points.T[:n_splits]):
        n_bins = 1 << len(range(axis, n_splits, points.shape[1]))
        edges = [
            NormalDist(0, stddev).inv_cdf(edge / n_bins) for edge in range(1, n_bins)
        ]
        home_cells = home_cells * n_bins + np.searchsorted(edges, values)
        gaps = values[:, None] - np.clip(
            values[:, None], [-np.inf, *edges], [*edges, np.inf]
        )
        sq_distances = partial_sq_distances[:, None] + gaps[rows] ** 2
        in_range, bins = np.nonzero(sq_distances <= threshold + _EPSILON)
        rows = rows[in_range]
        cells = cells[in_range] * n_bins + bins
        partial_sq_distances = sq_distances[in_range, bins]
    keep_mask = cells >= home_cells[rows]
    return rows[keep_mask], cells[keep_mask], (cells == home_cells[rows])[keep_mask]


def _find_candidate_pairs(
    tile: pa.Table, points: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield each in-range pair once, if it spans the tile's slices and at least one point is in its home cell."""
    is_home = tile["is_home"].to_numpy()
    slices = tile["slice"].to_numpy()
    is_low, is_high = (
        slices == tile[name][0].as_py() for name in ("low_slice", "high_slice")
    )
    if (is_low & is_high).any():
        for pairs in _range_join(points, is_home, is_high, threshold):
            yield pairs[:, (pairs[0] < pairs[1]) | ~is_home[pairs[1]]]
    else:
        yield from _range_join(points, is_low & is_home, is_high, threshold)
        yield from _range_join(points, is_low & ~is_home, is_high & is_home, threshold)


def _range_join(
    points: np.ndarray, is_left: np.ndarray, is_right: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield (left, right) index pairs whose squared distance is within `threshold`, sweeping along the last axis."""
    order = np.argsort(points[:, -1])
    threshold = threshold + _EPSILON
    half_sq_norms = (points**2).sum(axis=1) / 2
    left_rows = order[is_left[order]]
    right_rows = order[is_right[order]]
    # Augment each side with two coordinates so that a dot product equals (threshold - squared distance) / 2.
    ones = np.ones(len(points))
    left_matrix = np.c_[points, threshold / 2 - half_sq_norms, ones][left_rows]
    right_matrix = np.c_[points, ones, -half_sq_norms][right_rows]
    sweep_coords = points[right_rows, -1]
    for chunk in (
        slice(start, start + _ROWS_PER_CHUNK)
        for start in range(0, len(left_rows), _ROWS_PER_CHUNK)
    ):
        lo, hi = np.searchsorted(
            sweep_coords,
            points[left_rows[chunk][[0, -1]], -1] + np.array([-1, 1]) * threshold**0.5,
        )
        left, right = np.divmod(
            np.flatnonzero(left_matrix[chunk] @ right_matrix[lo:hi].T >= 0),
            max(hi - lo, 1),
        )
        yield np.stack([left_rows[chunk][left], right_rows[right + lo]])
