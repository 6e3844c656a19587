"""Merkle tree manifest of a corpus, with a single root digest and an inclusion proof for each document.

A leaf is the SHA-256 of a document's fields. Each source's leaves, sorted by id, form a tree with a fan-out of 16,
whose root is the source's subroot. The subroots, sorted by source, form a top-level tree in the same way. Digests
are lowercase hex, and a parent's digest is the hash of its children's concatenated hex digests.

A hex digest fills exactly one SHA-256 block. A parent therefore caches its hash state before each child, and
replacing a child resumes from that state and hashes only the replacement and its right siblings.

Spark builds each level by aggregating groups of 16 nodes, and propagates each node's path to its 16 children, so
there are no hot keys however large a source is. Hash states cannot be serialised, so they are created in the task
that verifies a tile of 256 consecutive leaves and reused across that tile.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trolleyline.functions import exprs
from trolleyline.llm.corpus import checkpoint_and_free_shuffles, materialise_table
from trolleyline.operators.joins import (
    broadcast_if_small,
    skew_join_aggregate,
    prefilter_by_keys,
)
from trolleyline.operators.ordering import with_position
from trolleyline.sources.files import Files, literal_path
from trolleyline.workspace import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16

# Number of bottom levels that are not stored. Tasks recompute them from a tile's leaves.
_TILE_LEVELS = 2
_DIGEST_LENGTH = 64

_PROOF_STEP_TYPE = pa.struct({"slot": pa.int32(), "siblings": pa.string()})
_VERIFICATION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "leaf": pa.string(),
        "subroot": pa.string(),
        "root": pa.string(),
        "proof": pa.list_(_PROOF_STEP_TYPE),
        "folded_root": pa.string(),
    }
)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<byte length>:<text>`, or `-` if null."""
    values = (F.col(field).cast("string") for field in fields)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def verify_proof(
    root: str | None, proof: Column | str = "proof", fields: Sequence[str] = FIELDS
) -> Column:
    """Check a row's fields against a trusted root, using its inclusion proof from `Manifest.verify`.

    This needs no manifest and no shuffle, so any subset of a corpus can be distributed with its proofs and verified
    independently. The result is false if the proof or root is null.
    """

    def hash_parent(child: Column, step: Column) -> Column:
        offset = step["slot"] * _DIGEST_LENGTH
        siblings = step["siblings"]
        return F.sha2(
            F.concat(F.left(siblings, offset), child, F.substr(siblings, offset + 1)),
            256,
        )

    return (F.aggregate(proof, leaf_digest(fields), hash_parent) == root).eqNullSafe(
        True
    )


class ParentNode:
    """An internal Merkle node that caches the hash state before each child."""

    def __init__(self, children: Sequence[bytes]):
        state, self._states = hashlib.sha256(), []
        for child in children:
            self._states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()
        self._rights = [b"".join(children[slot + 1 :]) for slot in range(len(children))]
        self.siblings = [
            b"".join([*children[:slot], right])
            for slot, right in enumerate(self._rights)
        ]

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """Return the digest this node would have if the child at `slot` were replaced."""
        state = self._states[slot].copy()
        state.update(replacement + self._rights[slot])
        return state.hexdigest().encode()


@dataclass(frozen=True)
class Manifest:
    """A corpus Merkle tree, stored as `leaves`, `source_levels` (tiles to subroots) and `top_levels` (subroots to root).

    Each node has a `tree`, its `position` within its level, that level's `width`, a `digest` and `children`.
    The root of a shallower tree is promoted to the higher levels unchanged, with null children.
    """

    fields: Sequence[str]
    leaves: DataFrame
    source_levels: Sequence[DataFrame]
    top_levels: Sequence[DataFrame]

    @classmethod
    def build(cls, docs: DataFrame, fields: Sequence[str] = FIELDS) -> "Manifest":
        """Build a manifest of all rows in `docs`, which must have `doc_id`, `source` and the given `fields`.

        Null and empty fields hash differently. Sources are sorted in byte order, nulls first. Ids are sorted nulls
        last, with ties broken by leaf digest, and duplicate rows each get their own leaf.
        Texts are hashed map-side and never shuffled, so the cost is linear in their length.
        """
        return cls._over(_hash_leaves(docs, fields), fields)

    def revised(
        self, changed: DataFrame, removed: DataFrame | None = None
    ) -> "Manifest":
        """Return a new manifest with upserts and deletes applied. Unchanged texts are not read.

        Documents whose doc_id is in `removed` are deleted first. The `changed` rows are then upserted by doc_id,
        replacing all matches in any source. Null ids match each other, and deleting an unknown id is a no-op. The
        result equals `build` on the full updated corpus, at the cost of sorting its digests.
        """
        ids = changed.select("doc_id")
        ids = ids if removed is None else ids.union(removed.select("doc_id"))
        outdated_ids = broadcast_if_small(
            ids.selectExpr("bigint(doc_id) AS outdated_id").distinct()
        )
        unchanged_leaves = self.leaves.join(
            outdated_ids, F.expr("doc_id <=> outdated_id"), "anti"
        )
        new_leaves = _hash_leaves(changed, self.fields)
        return self._over(
            new_leaves.union(unchanged_leaves.select(new_leaves.columns)), self.fields
        )

    @classmethod
    def _over(cls, leaves: DataFrame, fields: Sequence[str]) -> "Manifest":
        leaves = materialize(leaves)
        widths = broadcast_if_small(
            leaves.groupBy("tree").agg(F.count("*").alias("width"))
        )
        n_sources, max_width = widths.selectExpr(
            "count(*)", "coalesce(max(width), 0)"
        ).first()

        leaves = with_position(
            leaves, [F.asc_nulls_last("doc_id"), "digest"], within=["tree"]
        )
        tiles = leaves = checkpoint_and_free_shuffles(leaves.join(widths, "tree"))
        for _ in range(_TILE_LEVELS):
            tiles = _build_parent_level(tiles)
        source_levels = _build_levels(
            tiles.drop("children"), -(-max_width // FAN_OUT**_TILE_LEVELS)
        )

        subroots = with_position(
            source_levels[-1].selectExpr("tree AS source_tree", "digest"),
            ["source_tree"],
        )
        top_levels = _build_levels(
            subroots.selectExpr("*", "0 AS tree", f"{n_sources}L AS width"), n_sources
        )
        return cls(fields, leaves, source_levels, top_levels)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by `save`."""
        metadata = json.loads(Files(spark, path).read_text(f"{path}/manifest.json"))
        leaves, *levels = (
            [
                spark.read.parquet(literal_path(f"{path}/{name}/{level}"))
                for level in range(n_levels)
            ]
            for name, n_levels in metadata["levels"].items()
        )
        return cls(metadata["fields"], *leaves, *levels)

    def save(self, path: str) -> None:
        """Write each level as a table in a new directory. manifest.json, which holds the root, is written last."""
        sections = {
            "leaves": [self.leaves],
            "sources": self.source_levels,
            "top": self.top_levels,
        }
        for name, levels in sections.items():
            for level, nodes in enumerate(levels):
                materialise_table(nodes, f"{path}/{name}/{level}")
        metadata = {
            "root": self.root(),
            "fields": self.fields,
            "levels": {name: len(sections[name]) for name in sections},
        }
        Files(self.leaves.sparkSession, path).write_text(
            f"{path}/manifest.json", json.dumps(metadata)
        )

    def root(self) -> str | None:
        """Return the Merkle root, or None if the corpus is empty."""
        return self.top_levels[-1].selectExpr("min(digest)").first()[0]

    def subroots(self) -> DataFrame:
        """Return each `source` and its `subroot`. A source differs between two corpora exactly when its subroot does."""
        return self.source_levels[-1].selectExpr("tree.source", "digest AS subroot")

    def unlisted(self, received: DataFrame) -> DataFrame:
        """Return the doc_id and leaf digest of each distinct `received` row with no exact match in the manifest."""
        return (
            self._leaves_of(received)
            .join(self.leaves, "digest", "anti")
            .selectExpr("doc_id", "digest AS leaf")
        )

    def changes_to(self, newer: "Manifest") -> DataFrame:
        """Diff against `newer`, returning source, doc_id and `change` (`added`, `removed` or `altered`).

        No text is read, and leaves in tiles with matching digests are not shuffled. A document that moved to another
        source is reported as both removed and added. Dropping or adding a duplicate row is reported as removed or
        added, respectively. Null ids within a source are treated as one id.
        """
        if list(self.fields) != list(newer.fields):
            raise ValueError("Manifests of different fields cannot be compared")
        changed_tiles = materialize(
            _diff_key_counts(
                self.source_levels[0],
                newer.source_levels[0],
                ["tree", "position", "digest"],
            )
        )
        tile_index = F.expr(f"position DIV {FAN_OUT**_TILE_LEVELS}")
        tiled_leaves = (
            manifest.leaves.withColumn("position", tile_index)
            for manifest in (self, newer)
        )
        leaves = (
            prefilter_by_keys(df, changed_tiles, "tree, position")
            for df in tiled_leaves
        )
        change_type = "CASE WHEN min(surplus) > 0 THEN 'added' WHEN max(surplus) < 0 THEN 'removed' ELSE 'altered' END"
        deltas = _diff_key_counts(*leaves, ["tree", "doc_id", "digest"]).selectExpr(
            "tree.source", "doc_id", "surplus"
        )
        return deltas.groupBy("source", "doc_id").agg(
            F.expr(f"{change_type} AS change")
        )

    def verify(self, received: DataFrame) -> DataFrame:
        """Verify a copy of the corpus. Returns doc_id, leaf, subroot, root, proof, folded_root and verified per leaf.

        `proof` holds the slot and concatenated siblings for each step from leaf to root. `folded_root` is the root
        recomputed from the received row and the proof, and `verified` is true if it equals `root`. Each leaf is
        paired with the received row that matches it exactly, falling back to the unlisted row with the same id and
        the smallest digest. If neither exists, the document is missing and `folded_root` is null.
        """
        received_leaves = materialize(self._leaves_of(received))
        unmatched_by_id = received_leaves.join(self.leaves, "digest", "anti").groupBy(
            F.struct("doc_id").alias("id")
        )
        leaves = self.leaves.join(
            received_leaves.selectExpr("digest", "digest AS intact"), "digest", "left"
        )
        leaves = skew_join_aggregate(
            leaves.withColumn("id", F.struct("doc_id")),
            unmatched_by_id.agg(F.min("digest").alias("altered")),
            "id",
            "left",
        )
        leaf_struct = "struct(position, doc_id, binary(digest) AS digest, binary(coalesce(intact, altered)) AS received)"
        tiles = leaves.groupBy(
            "tree", F.expr(f"position DIV {FAN_OUT**_TILE_LEVELS} AS position")
        ).agg(
            *exprs(
                "max(width) AS width",
                f"sort_array(collect_list({leaf_struct})) AS leaves",
            )
        )
        # Tiles are small but CPU-heavy, so repartition explicitly to avoid size-based coalescing into too few tasks.
        tiles = tiles.join(self._paths_of_tiles(), ["tree", "position"]).select(
            "width", "leaves", "path", "top_path"
        )
        n_partitions = max(
            self.leaves.rdd.getNumPartitions(),
            self.leaves.sparkSession.sparkContext.defaultParallelism,
        )
        results = tiles.repartition(n_partitions).mapInArrow(
            _verify_tiles, from_arrow_schema(_VERIFICATION_SCHEMA)
        )
        return results.selectExpr("*", "folded_root <=> root AS verified")

    def _leaves_of(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            F.col("doc_id").cast("bigint"), leaf_digest(self.fields).alias("digest")
        ).distinct()

    def _paths_of_tiles(self) -> DataFrame:
        """Return each tile's `path` to its subroot and `top_path` on to the root, as (slot, children) per ancestor."""
        empty_path = (
            "cast(array() AS array<struct<slot: int, children: array<binary>>>) AS path"
        )
        subroot_paths = _propagate_paths(
            self.top_levels[-1].selectExpr("tree", "position", empty_path),
            self.top_levels,
        )
        subroots = self.top_levels[0].join(subroot_paths, ["tree", "position"])
        subroots = subroots.selectExpr(
            "source_tree AS tree", "0L AS position", empty_path, "path AS top_path"
        )
        return _propagate_paths(subroots, self.source_levels)


def _hash_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    doc_id = F.col("doc_id").cast("bigint")
    return docs.select(
        F.struct("source").alias("tree"), doc_id, leaf_digest(fields).alias("digest")
    )


def _diff_key_counts(
    older: DataFrame, newer: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose row counts differ, with `surplus` as the count in `newer` minus the count in `older`."""
    signed = older.selectExpr(*key_columns, "-1 AS sign").union(
        newer.selectExpr(*key_columns, "1")
    )
    return (
        signed.groupBy(*key_columns)
        .agg(F.expr("sum(sign) AS surplus"))
        .where("surplus != 0")
    )


def _build_parent_level(nodes: DataFrame) -> DataFrame:
    sibling_groups = nodes.groupBy(
        "tree", F.expr(f"position DIV {FAN_OUT} AS position")
    ).agg(
        *exprs(
            "max(width) AS below",
            "sort_array(collect_list(struct(position, digest))).digest AS run",
        )
    )
    return sibling_groups.selectExpr(
        "tree",
        "position",
        f"(below + {FAN_OUT - 1}) DIV {FAN_OUT} AS width",
        "if(below = 1, run[0], sha2(array_join(run, ''), 256)) AS digest",
        "if(below = 1, NULL, run) AS children",
    )


def _build_levels(nodes: DataFrame, max_width: int) -> list[DataFrame]:
    """Build levels bottom-up, starting with `nodes`, until every tree has a single node."""
    levels = [materialize(nodes)]
    while FAN_OUT ** (len(levels) - 1) < max_width:
        levels.append(materialize(_build_parent_level(levels[-1])))
    return levels


def _propagate_paths(paths: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Extend the paths of the highest level's nodes down to the nodes of the lowest level."""
    step = "struct(slot, cast(children AS array<binary>) AS children)"
    child_columns = {
        "position": F.expr(f"position * {FAN_OUT} + coalesce(slot, 0)"),
        "path": F.expr(f"if(children IS NULL, path, array_prepend(path, {step}))"),
    }
    for parents in reversed(levels[1:]):
        children = paths.join(parents, ["tree", "position"]).selectExpr(
            "*", "posexplode_outer(children) AS (slot, _)"
        )
        paths = children.withColumns(child_columns).select(paths.columns)
    return paths


def _verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            yield _verify_tile(**batch[i : i + 1].to_pylist()[0])


def _verify_tile(
    width: int, leaves: list[dict], path: list[dict], top_path: list[dict]
) -> pa.RecordBatch:
    """Compute the proof and folded root of each leaf in a tile. `width` is the number of leaves in the source."""
    nodes, levels = [leaf["digest"] for leaf in leaves], []
    while len(levels) < _TILE_LEVELS and FAN_OUT ** len(levels) < width:
        levels.append([ParentNode(children) for children in batched(nodes, FAN_OUT)])
        nodes = [parent.digest for parent in levels[-1]]
    ancestor_steps = [
        (ParentNode(step["children"]), step["slot"]) for step in path + top_path
    ]
    path_digests = [nodes[0], *(parent.digest for parent, _ in ancestor_steps)]

    rows = []
    for index, leaf in enumerate(leaves):
        tile_steps = []
        for parents in levels:
            index, slot = divmod(index, FAN_OUT)
            tile_steps.append((parents[index], slot))
        digest, proof = leaf["received"], []
        for parent, slot in tile_steps + ancestor_steps:
            digest = digest and parent.fold(slot, digest)
            proof.append((slot, parent.siblings[slot]))
        rows.append(
            (
                leaf["doc_id"],
                leaf["digest"],
                path_digests[len(path)],
                path_digests[-1],
                proof,
                digest,
            )
        )
    return pa.record_batch([*map(list, zip(*rows))], _VERIFICATION_SCHEMA)
