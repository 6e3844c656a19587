"""Near-duplicate detection with SimHash fingerprints (Charikar 2002) and pigeonhole blocking (Manku et al. 2007).

Two fingerprints that differ in at most d bits must match on at least one of any d + 1 disjoint bit blocks. The
distinct fingerprints are therefore self-joined on each block, with the Hamming distance checked in the join. The same
argument applies to the bits outside a block, so an oversized bucket, whether caused by a huge corpus or by a cluster
of near duplicates, is split on blocks of those bits without losing any pairs.
"""

from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolleyline.llm.corpus import select_keyed_texts, materialise_table
from trolleyline.operators.components import connected_components
from trolleyline.operators.joins import skew_join_aggregate

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

# Buckets with more fingerprints than this are split before the self-join.
BUCKET_SIZE = 1_024

# Each split multiplies the number of blocks per fingerprint. Beyond this limit, oversized buckets are joined unsplit,
# which is slower but loses no pairs. At a distance of 2, every bucket fits before the limit is reached.
MAX_BLOCKS = 256

_SHINGLES_PER_CHUNK = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a signed integer.

    The text is tokenized on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 hash of more
    than half of the shingles, counting duplicates. A text with fewer than `shingle_words` words is a single shingle,
    and a text with no words hashes to zero. Time and memory are linear in the length of the text.
    """

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
        )

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(content.as_py() or b"") for content in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, fingerprint, component_id, kept and text_hash for each input row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. `component_id` is the smallest
    ID in the connected component (nulls last), and that document is marked as `kept`. Null, empty and blank texts
    have fingerprint zero and are linked like any other text. Duplicate rows get the same result.
    """
    fingerprinted = materialise_table(
        select_keyed_texts(docs).select(
            "doc", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    first_document = F.expr("min_by(doc, struct(doc.doc_id IS NULL, doc)) AS doc")
    distinct_fingerprints = materialise_table(
        fingerprinted.groupBy("fingerprint").agg(first_document)
    )

    roots = connected_components(
        find_close_pairs(distinct_fingerprints, max_distance, bucket_size)
    ).toDF("fingerprint", "root")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    canonical_docs = (
        with_roots.groupBy("root")
        .agg(first_document)
        .withColumnRenamed("doc", "keeper")
    )
    canonical_by_fingerprint = skew_join_aggregate(
        with_roots.drop("doc"), canonical_docs, "root"
    )
    return fingerprinted.join(canonical_by_fingerprint, "fingerprint").selectExpr(
        "doc.doc_id",
        "fingerprint",
        "keeper.doc_id AS component_id",
        "doc = keeper AS kept",
        "doc.text_hash",
    )


def find_close_pairs(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Pair each `fingerprint` with every greater `other` within `max_distance` bits, once per shared block."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits")
    bucketed = _assign_buckets(distinct_fingerprints, max_distance + 1, bucket_size)
    return (
        bucketed.join(
            bucketed.withColumnRenamed("fingerprint", "other"), ["mask", "block"]
        )
        .filter(
            f"fingerprint < other AND bit_count(fingerprint ^ other) <= {max_distance}"
        )
        .select("fingerprint", "other")
    )


def _assign_buckets(
    distinct_fingerprints: DataFrame, n_blocks: int, bucket_size: int
) -> DataFrame:
    """Return rows of `mask`, `block` and `fingerprint`. A bucket holds the fingerprints that match under a mask."""
    pending, masks = distinct_fingerprints.selectExpr(
        "0L AS mask", "0L AS block", "fingerprint"
    ), [0]
    assigned = pending.limit(0)
    while len(masks) * n_blocks <= MAX_BLOCKS and not pending.isEmpty():
        child_masks = {mask: _extend_mask(mask, n_blocks) for mask in masks}
        map_entries = ", ".join(
            f"{mask}L, array({', '.join(f'{child}L' for child in child_masks[mask])})"
            for mask in child_masks
        )
        bucketed = pending.selectExpr(
            f"explode(map({map_entries})[mask]) AS mask", "fingerprint"
        ).selectExpr("mask", "fingerprint & mask AS block", "fingerprint")
        oversized_buckets = materialise_table(
            bucketed.groupBy("mask", "block")
            .count()
            .filter(F.col("count") > max(bucket_size, 1))
        )
        if oversized_buckets.isEmpty():
            return assigned.unionByName(bucketed)
        assigned = assigned.unionByName(
            bucketed.join(oversized_buckets, ["mask", "block"], "anti")
        )
        pending = materialise_table(
            bucketed.join(oversized_buckets, ["mask", "block"], "semi")
        )
        masks = list(chain.from_iterable(child_masks[mask] for mask in masks))
    return assigned.unionByName(pending)


def _extend_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of a signed 64-bit mask into `n_blocks` disjoint blocks and extend the mask with each."""
    unset_bits = [
        value
        for value in (*(1 << bit for bit in range(63)), -(1 << 63))
        if not mask & value
    ]
    return [mask | sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]
