import math

import numpy as np
import pytest

from tests.llm.support import corpus
from tests.support import assert_same_rows, make_df, read_rows, to_tuples
from trolleyline.llm.embedding_dedup import SubspaceJoin, find_near_duplicate_vectors
from trolleyline.llm.queries import embedding_components

COLUMNS = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, min_cosine=0.93):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, component_ids = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    ), ids
    while (
        (propagated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        != component_ids
    ).any():
        component_ids = propagated_ids
    return zip(
        *(
            column.tolist()
            for column in (
                ids,
                adjacency.sum(axis=1) - 1,
                component_ids,
                ids == component_ids,
            )
        )
    )


def make_clustered_rows(dimensions):
    """Generate clustered vectors with cosine similarities near the threshold.

    One cluster holds a third of the rows, and many vectors are exact duplicates.
    """
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(40, dimensions))[
        np.maximum(rng.integers(-20, 40, 600), 0)
    ]
    vectors = (centroids + rng.normal(size=centroids.shape) * 0.29) * rng.uniform(
        0.1, 9, (600, 1)
    )
    vectors = np.concatenate([vectors, vectors[rng.integers(0, 5, 100)]]).astype(
        np.float32
    )
    return list(
        zip(
            rng.permutation(700).tolist(),
            vectors.tolist(),
            rng.integers(0, 2, 700).tolist(),
        )
    )


@pytest.mark.parametrize(
    "dimensions, block_dimensions, cell_size",
    [(64, 8, 2_048), (64, 8, 24), (13, 3, 8), (2, 8, 16)],
)
def test_counts_each_similar_pair_exactly_once(
    spark, dimensions, block_dimensions, cell_size
):
    rows = make_clustered_rows(dimensions)
    result = find_near_duplicate_vectors(
        corpus(spark, rows, COLUMNS), 0.93, block_dimensions, cell_size
    )
    assert_same_rows(result, brute_force(rows))


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 100)]
    rows += [
        (vec_id, [3 * k, 4 * k], 1)
        for vec_id, k in [(1, 1.0), (2, 1e30), (2, 1e30), (3, 1e-40), (4, -1.0)]
    ]
    rows += [
        (5, [3.0, 4.0], 2),
        (6, [3.0, 4.0], None),
        (7, [3.0, 4.0], None),
        (8, [3.0, 4.0, 0.0], 1),
    ]
    rows += [(None, [3.0, 4.0], 1)]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), 4, 5, 6, 7, 8, None)
    ]
    near_duplicates = [(vec_id, 3, 1, vec_id == 1) for vec_id in (1, 2, 2, 3)]
    assert_same_rows(
        find_near_duplicate_vectors(corpus(spark, rows, COLUMNS)),
        singletons + near_duplicates,
    )


def test_empty_corpus(spark):
    assert to_tuples(find_near_duplicate_vectors(corpus(spark, [], COLUMNS))) == []


def test_cosine_threshold_is_inclusive_and_exact(spark):
    vectors_df = corpus(spark, [(1, [1.0, 0.0], 1), (2, [4.0, 3.0], 1)], COLUMNS)
    n_links = [
        find_near_duplicate_vectors(vectors_df, threshold).first().n_links
        for threshold in (0.8, math.nextafter(0.8, 1))
    ]
    assert n_links == [1, 0]


@pytest.mark.parametrize(("min_cosine", "most_copies"), [(0.93, 63), (0.9999, 12)])
def test_replication_factor_does_not_exceed_naive_slice_pairing(
    spark, min_cosine, most_copies
):
    vectors = np.random.default_rng(1).normal(size=(4_000, 64)).tolist()
    points_df = make_df(
        spark, "twin bigint, embedding array<float>", enumerate(vectors)
    )
    tiles_df = SubspaceJoin(min_cosine, 8, 16).tiles(
        points_df.selectExpr("*", "struct(64 AS dimensions) AS family")
    )
    assert tiles_df.count() <= most_copies * len(vectors)


def test_job_matches_brute_force(spark, sample_dir, tmp_path):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")]
    rows += [
        (10**6 + vec_id, *rest)
        for vec_id, *rest in make_clustered_rows(len(rows[0][1]))
    ]
    make_df(spark, COLUMNS, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = list(brute_force(rows))
    assert any(n_links for _, n_links, _, _ in expected)
    assert_same_rows(embedding_components(spark, str(tmp_path)), expected)
