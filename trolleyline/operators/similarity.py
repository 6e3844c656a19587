"""Similarity joins that fuzzy-match product names across retailers without a cross join.

A retailer's products with identical tokens are deduplicated into one *listing*, identified by their minimum
product ID, so heavily duplicated names are compared only once. Candidate pairs are generated by joining
listings on signatures, then verified by computing their exact Jaccard similarity.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.text import collapse, trigram_set, sorted_distinct_words
from trolleyline.operators.cleaning import with_pack_size
from trolleyline.operators.components import connected_components
from trolleyline.operators.joins import (
    broadcast_if_small,
    skew_join_aggregate,
    salted_join,
)
from trolleyline.workspace import materialize

WORD_SIMILARITY_THRESHOLD = Fraction(7, 10)
TRIGRAM_SIMILARITY_THRESHOLD = Fraction(3, 4)

# Sets up to this size use word-pair signatures. Larger sets would produce too many pairs, so they use single words.
MAX_PAIRED_WORDS = 24

# With these LSH parameters, a pair becomes a candidate with probability 99% at similarity 0.75 and 0.6% at 0.3.
MINHASH_BANDS = 32
MINHASH_ROWS = 7


def _deduplicate_listings(
    products: DataFrame, blocking_columns: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct listings with non-empty `tokens` and the mapping from `product_id` to `listing`."""
    dedup_key = ["retailer", "tokens", *blocking_columns]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*dedup_key)), 256)).alias("digest")
    products = materialize(products.select("product_id", digest, *dedup_key)).filter(
        "size(tokens) > 0"
    )
    listings = materialize(
        products.groupBy("digest", *dedup_key).agg(F.expr("min(product_id) AS listing"))
    )
    members = products.select("product_id", "digest").join(
        listings.select("digest", "listing"), "digest"
    )
    return listings.drop("digest"), members.drop("digest")


def _filter_similar_listings(
    candidates: DataFrame, listings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidate (`listing`, `rival_listing`) pairs whose Jaccard similarity is at least `threshold`."""
    # Force a sort-merge join: Spark greatly underestimates the size of token arrays and might broadcast them.
    tokens = listings.select("listing", "tokens").hint("merge")
    return (
        candidates.select("listing", "rival_listing")
        .distinct()
        .join(tokens, "listing")
        .join(tokens.toDF("rival_listing", "rival_tokens"), "rival_listing")
        .selectExpr(
            "*",
            "size(array_intersect(tokens, rival_tokens)) AS shared",
            "size(tokens) + size(rival_tokens) AS both",
        )
        .filter(
            f"{threshold.numerator + threshold.denominator}L * shared >= {threshold.numerator}L * both"
        )
        .selectExpr(
            "listing",
            "rival_listing",
            "shared",
            "shared / (both - shared) AS similarity",
        )
    )


def _expand_to_product_pairs(listing_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each listing pair into all of its product pairs, with the smaller ID as `left_id`."""
    members = materialize(members)
    rival_members = members.toDF("rival_id", "rival_listing")
    return salted_join(
        listing_pairs.join(members, "listing"),
        rival_members,
        ["rival_listing"],
        "rival_id",
    ).selectExpr(
        "least(product_id, rival_id) AS left_id",
        "greatest(product_id, rival_id) AS right_id",
        "shared",
        "similarity",
    )


def _generate_prefix_candidates(
    listings: DataFrame, threshold: Fraction, blocking_columns: Sequence[str] = ()
) -> DataFrame:
    """Generate a superset of the similar listing pairs using prefix filtering (Xiao et al. 2008; Wang et al. 2012).

    With words sorted by ascending frequency, two sets that must overlap in k words have their first shared
    word within the first size - k + 1 words of each, and their first two within the first size - k + 2. The
    smaller set of a pair must share a larger fraction of its words, so its index prefix is shorter than the
    larger set's probe prefix. Identical single-word sets join on that word. Listings that differ in
    `blocking_columns` get different signatures.

    Candidate pairs from names with common words grow superlinearly with the catalog, so they must be pruned before
    any shuffle. Each word sets one bit in its listing's `mask`, and the Hamming distance between two masks is at
    most the size of the sets' symmetric difference. This bitmap filter drops nearly all dissimilar pairs in the
    join stage, with no false negatives (Sandes et al. 2020).
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError(
            "The similarity threshold must be above one half and at most one"
        )
    words = listings.selectExpr(
        "listing", "retailer", *blocking_columns, "explode(tokens) AS word"
    )
    word_id_sql = f"xxhash64({', '.join([*blocking_columns, 'word'])})"
    encoded_listings = materialize(
        words.join(broadcast_if_small(words.groupBy("word").count()), "word")
        .groupBy("listing", "retailer")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(count, {word_id_sql} AS id))).id AS ids"
            ),
            F.expr(f"bit_or(shiftleft(1L, int({word_id_sql} & 63))) AS mask"),
        )
        .selectExpr("*", "size(ids) AS words")
    )

    def build_min_overlap_sql(overlap_ratio: Fraction) -> str:
        return f"int(({overlap_ratio.numerator}L * words + {overlap_ratio.denominator - 1}) DIV {overlap_ratio.denominator})"

    def build_signatures_sql(overlap_ratio: Fraction, pair_condition: str) -> str:
        single_prefix, pair_prefix = (
            f"slice(ids, 1, words - {build_min_overlap_sql(overlap_ratio)} + {offset})"
            for offset in (1, 2)
        )
        pair_hashes = f"flatten(transform({pair_prefix}, (b, i) -> transform(slice(ids, 1, i), a -> xxhash64(a, b))))"
        return f"""explode(concat(if({pair_condition}, {pair_hashes}, array()),
                                  if(words = 1 OR words > {MAX_PAIRED_WORDS}, {single_prefix}, array()))) AS signature"""

    probe_side = encoded_listings.selectExpr(
        "listing",
        "retailer",
        "words",
        "mask",
        build_signatures_sql(
            threshold, f"{build_min_overlap_sql(threshold)} <= {MAX_PAIRED_WORDS}"
        ),
    )
    index_side = encoded_listings.selectExpr(
        "listing AS rival_listing",
        "retailer AS rival",
        "words AS rival_words",
        "mask AS rival_mask",
        build_signatures_sql(
            2 * threshold / (1 + threshold), f"words <= {MAX_PAIRED_WORDS}"
        ),
    )
    join_condition = f"""rival != retailer AND rival_words >= {build_min_overlap_sql(threshold)}
                        AND (rival_words < words OR rival_words = words AND rival < retailer)"""
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    candidates = salted_join(
        probe_side,
        index_side,
        ["signature"],
        "rival_listing",
        ["rival", "rival_words"],
        join_condition,
    )
    return candidates.filter(
        f"{max_diff_ratio.denominator}L * bit_count(mask ^ rival_mask) <= {max_diff_ratio.numerator}L * (words + rival_words)"
    )


def find_similar_by_words(
    catalog: DataFrame, threshold: Fraction = WORD_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all cross-retailer product pairs whose word sets have a Jaccard similarity of at least `threshold`."""
    listings, members = _deduplicate_listings(
        catalog.withColumn("tokens", sorted_distinct_words("product_name"))
    )
    similar_pairs = _filter_similar_listings(
        _generate_prefix_candidates(listings, threshold), listings, threshold
    )
    return _expand_to_product_pairs(similar_pairs, members).withColumnRenamed(
        "shared", "shared_words"
    )


def _compute_minhash_bands(token_hashes: pa.Array) -> pa.Array:
    """Compute one MinHash signature per band for each list of token hashes. Lists must be non-empty."""
    hashes = token_hashes.flatten().to_numpy().view(np.uint64)
    start_offsets = (
        token_hashes.offsets.to_numpy()[:-1] - token_hashes.offsets[0].as_py()
    )
    multipliers = np.random.PCG64(0).random_raw(
        (MINHASH_BANDS, MINHASH_ROWS)
    ) | np.uint64(1)
    bands = np.zeros((len(start_offsets), MINHASH_BANDS), np.uint64)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        bands[:, band] += np.minimum.reduceat(hashes * multiplier, start_offsets)
    return pa.ListArray.from_arrays(
        np.arange(0, bands.size + 1, MINHASH_BANDS), bands.ravel().view(np.int64)
    )


def find_similar_by_trigrams(catalog: DataFrame) -> DataFrame:
    """Return cross-retailer product pairs whose trigram sets have a Jaccard similarity of at least 0.75.

    Candidates come from MinHash LSH (Broder 1997), so a small fraction of pairs may be missed. Identical names
    always match, and fixed seeds make the result deterministic.
    """
    trigram_hashes = F.transform(
        trigram_set(collapse(F.lower("product_name"))),
        lambda trigram: F.xxhash64(trigram),
    )
    listings, members = _deduplicate_listings(
        catalog.withColumn("tokens", F.sort_array(trigram_hashes))
    )
    bands = F.arrow_udf(_compute_minhash_bands, "array<bigint>")("tokens")
    signatures = materialize(
        listings.select("listing", "retailer", bands.alias("bands"))
    )
    signatures = signatures.selectExpr(
        "listing", "retailer", "explode(bands) AS signature"
    )
    rival_signatures = signatures.toDF("rival_listing", "rival", "signature")
    candidates = salted_join(
        signatures,
        rival_signatures,
        ["signature"],
        "rival_listing",
        ["rival"],
        "rival < retailer",
    )
    return _expand_to_product_pairs(
        _filter_similar_listings(candidates, listings, TRIGRAM_SIMILARITY_THRESHOLD),
        members,
    ).drop("shared")


def cluster_matching_products(
    catalog: DataFrame,
    labels: DataFrame,
    threshold: Fraction = WORD_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Cluster products into connected components, linked by confirmed matches or by similar names and equal size.

    Similar product pairs are never enumerated. The graph has one edge per pair of similar listings and one from
    each of their products to its listing, which yields the same components.
    """
    size_columns = ["quantity", "base_unit"]
    sized_products = (
        with_pack_size(catalog)
        .filter("quantity IS NOT NULL")
        .withColumn("tokens", sorted_distinct_words("product_name"))
    )
    listings, members = _deduplicate_listings(sized_products, size_columns)
    listing_sizes = listings.select("listing", *size_columns)
    similar_pairs = materialize(
        _filter_similar_listings(
            _generate_prefix_candidates(listings, threshold, size_columns),
            listings,
            threshold,
        )
        .join(listing_sizes, "listing")
        .join(
            listing_sizes.withColumnRenamed("listing", "rival_listing"),
            ["rival_listing", *size_columns],
        )
        .select("listing", "rival_listing")
    )
    matched_listings = similar_pairs.selectExpr(
        "explode(array(listing, rival_listing)) AS listing"
    ).distinct()
    products = catalog.select("product_id", "retailer")
    confirmed_pairs = (
        labels.filter("same_product")
        .join(products.selectExpr("product_id AS left_id"), "left_id", "semi")
        .join(products.selectExpr("product_id AS right_id"), "right_id", "semi")
        .select("left_id", "right_id")
    )
    components = connected_components(
        similar_pairs.union(
            skew_join_aggregate(members, matched_listings, "listing", "semi")
        ).union(confirmed_pairs)
    )
    clustered_products = products.join(
        components.toDF("product_id", "cluster_id"), "product_id", "left"
    ).withColumn("cluster_id", F.coalesce("cluster_id", "product_id"))
    cluster_stats = clustered_products.groupBy("cluster_id").agg(
        *exprs("count(*) AS cluster_size", "count(DISTINCT retailer) AS retailers")
    )
    return skew_join_aggregate(clustered_products, cluster_stats, "cluster_id").select(
        "product_id", "cluster_id", "cluster_size", "retailers"
    )
