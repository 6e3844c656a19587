import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    nulls_last_key,
    random_text,
)
from tests.support import assert_same_rows, make_df, to_tuples
from trolleyline.llm.queries import simhash_components
from trolleyline.llm.simhash import find_close_pairs, find_near_duplicates

FINGERPRINT_HEX_SQL = "lower(lpad(hex(fingerprint), 16, '0'))"


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def brute_force(rows):
    rows = sorted(rows, key=lambda row: nulls_last_key(row[0]))
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    adjacency, labels = np.bitwise_count(
        fingerprints[:, None] ^ fingerprints
    ) <= 2, np.arange(len(rows))
    while (
        (new_labels := np.where(adjacency, labels, len(rows)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return [
        (row[0], f"{value:016x}", rows[label][0])
        for row, value, label in zip(rows, fingerprints.tolist(), labels)
    ]


def test_edge_cases_and_transitive_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = [random_text(50, 1500)]
    for _ in range(30):
        texts.append(replace_random_words(rng, texts[-1]))
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = brute_force(rows)
    assert len({component for *_, component in expected}) < len(
        {value for _, value, _ in expected}
    )
    assert_same_rows(
        find_near_duplicates(corpus(spark, rows)).selectExpr(
            "doc_id", FINGERPRINT_HEX_SQL, "component_id"
        ),
        expected,
    )


def test_empty_corpus_returns_no_rows(spark):
    assert to_tuples(find_near_duplicates(corpus(spark, []))) == []


def test_simhash_components_match_brute_force(spark, sample_dir, sample_texts):
    assert_same_rows(simhash_components(spark, sample_dir), brute_force(sample_texts))


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(0, 8), (2, 8), (2, 1000), (4, 50)]
)
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, max_distance, bucket_size
):
    rng = random.Random(max_distance)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 4)))
        for _ in range(400)
    }
    signed = sorted(value - 2**63 for value in fingerprints)
    expected = [
        pair
        for pair in combinations(signed, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(signed))
    assert_same_rows(
        find_close_pairs(fingerprints_df, max_distance, bucket_size).distinct(),
        expected,
    )
