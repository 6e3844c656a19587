import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from tests.llm.support import EDGE_CASE_ROWS, corpus, nulls_last_key, random_text
from tests.support import assert_same_rows, to_tuples
from trolleyline.llm.exact_dedup import (
    KEY_OVERHEAD,
    HashDirectory,
    HashIndex,
    find_exact_duplicates,
)
from trolleyline.llm.queries import exact_duplicate_groups


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), nulls_last_key(doc_id), doc_id)
        )
    for content, members in groups.items():
        ids = [doc_id for *_, doc_id in sorted(members)]
        digest = hashlib.sha256(content.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab c"), (2, "a b\tc"), (3, "a\nb c"), (4, "AB c"), (5, "ab\u00a0c")]
    result = find_exact_duplicates(corpus(spark, rows)).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert_same_rows(
        result,
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ],
    )


def test_edge_case_rows(spark):
    assert_same_rows(
        find_exact_duplicates(corpus(spark, EDGE_CASE_ROWS)).drop("text_hash"),
        brute_force(EDGE_CASE_ROWS),
    )


def test_empty_corpus(spark):
    assert to_tuples(find_exact_duplicates(corpus(spark, []))) == []


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    assert_same_rows(
        exact_duplicate_groups(spark, sample_dir), brute_force(sample_texts)
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark):
    rows = [(doc_id, random_text(doc_id % 40, 5)) for doc_id in range(100)]
    index = HashIndex.build(
        corpus(spark, rows), key_of=lambda content: len(content) % 2 << 62
    )
    assert_same_rows(index.documents().drop("text_hash"), brute_force(rows))
    assert to_tuples(index.lookup(random_text(7, 5))) == [(7, 3)]


def test_directory_doubles_only_when_local_depth_equals_global_depth():
    directory = HashDirectory(1)
    directory.split(np.array([0]))
    assert directory.buckets().tolist() == [0, 1, 2, 2]
    directory.split(np.array([2]))
    assert directory.buckets().tolist() == [0, 1, 2, 3]
    directory.split(np.array([1]))
    assert directory.buckets().tolist() == [0, 0, 1, 2, 3, 3, 4, 4]


def test_buckets_split_to_fit_size_limit_and_duplicates_are_pre_aggregated(
    spark, target
):
    rows = [(doc_id, "copy" if doc_id % 3 else f"{doc_id:04}") for doc_id in range(900)]
    HashIndex.build(corpus(spark, rows), target, bucket_bytes=20 * (KEY_OVERHEAD + 4))

    buckets = pq.read_table(f"{target}/buckets")
    assert buckets.num_rows <= 300 + 3
    assert (
        max(
            buckets.group_by("bucket")
            .aggregate([("key", "count_distinct")])[1]
            .to_pylist()
        )
        <= 20
    )
    reloaded_index = HashIndex(spark, target)
    assert_same_rows(reloaded_index.documents().drop("text_hash"), brute_force(rows))
    assert to_tuples(reloaded_index.lookup("c o p y")) == [(1, 600)]
    assert to_tuples(reloaded_index.lookup("unseen")) == []
