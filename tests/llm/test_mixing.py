import random
from collections import Counter

import pytest

from tests.llm.support import EDGE_CASE_ROWS, corpus, random_text
from tests.support import assert_same_rows, make_df, read_rows, to_tuples
from trolleyline.llm.mixing import cyclic_weights, mix_sources
from trolleyline.llm.queries import source_mix, build_standard_mix

COLUMNS = "doc_id bigint, text string, source string"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_allocation(allocation, rows):
    """Assert that sizes and targets are exact and that each source's allocation is close to its target.

    The tolerance is half the size of the source's largest document, counting duplicate rows as one document.
    """
    sizes = Counter()
    doc_sizes = Counter()
    allocated_words = Counter()
    for row in rows:
        sizes[row[2]] += len((row[1] or "").encode().split())
        doc_sizes[row] += len((row[1] or "").encode().split())
    targets = reference_targets(sizes)
    result = to_tuples(allocation)
    expected = [
        (i, len((text or "").encode().split()), sizes[s], float(targets[s]), s)
        for i, text, s in rows
    ]
    assert_same_rows([(*row[:4], row[-1]) for row in result], expected)
    for _, size, source_size, target, n_words, copies, source in result:
        assert n_words == copies * size and copies <= 3
        assert abs(copies - target / max(source_size, 1)) < 1
        allocated_words[source] += n_words
    for source, target in targets.items():
        assert (
            abs(allocated_words[source] - target)
            <= max(size for row, size in doc_sizes.items() if row[2] == source) / 2
        )


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "é", "\uffff", "🙂", "", None],
        [60, 1, 8, 3, 12, 2, 5, 9],
        k=3_000,
    )
    rows = [
        (i + 2_000, random_text(i, rng.randint(0, 40)), source)
        for i, source in enumerate(sources)
    ]
    return [*rows, *((*row, "odd") for row in EDGE_CASE_ROWS), (1, None, "wordless")]


def test_skewed_corpus_with_edge_case_rows(spark, skewed_rows):
    assert_valid_allocation(
        build_standard_mix(corpus(spark, skewed_rows, COLUMNS)).allocation(),
        skewed_rows,
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"tiny": 10, "small": 100, "large": 790, "unwanted": 100}
    rows = [
        (doc_id, "word", source)
        for doc_id, source in enumerate(Counter(sizes).elements())
    ]
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("tiny", 6), ("small", 1.5), ("large", 2.5), ("absent", 9)],
    )
    allocation_df = mix_sources(
        corpus(spark, rows, COLUMNS), weights_df, max_epochs=2
    ).allocation()
    assert_same_rows(
        allocation_df.groupBy("source", "target").sum("taken"),
        [
            ("tiny", 20.0, 20),
            ("small", 200.0, 200),
            ("large", 780.0, 780),
            ("unwanted", 0.0, 0),
        ],
    )


def test_oversized_budget_fills_every_source_to_its_cap(spark):
    docs_df = corpus(spark, [(1, "a b", "x"), (2, "c", "y")], COLUMNS)
    mix = mix_sources(
        docs_df, lambda sources: cyclic_weights(sources, [1]), budget_share=10
    )
    assert_same_rows(mix.allocation().select("doc_id", "copies"), [(1, 3), (2, 3)])


def test_mixed_documents_match_allocation_and_are_deterministic_per_seed(
    spark, skewed_rows
):
    def build_mix(rows, seed):
        return mix_sources(
            corpus(spark, rows, COLUMNS),
            lambda sources: cyclic_weights(sources, [1]),
            seed=seed,
        )

    baseline = build_mix(skewed_rows, 1)
    expected = [
        (doc_id,)
        for doc_id, n in to_tuples(baseline.allocation().select("doc_id", "copies"))
        for _ in range(n)
    ]
    assert baseline.documents().columns == baseline.docs.columns
    assert_same_rows(
        build_mix(skewed_rows[::-1], 1).documents().select("doc_id"), expected
    )
    assert Counter(
        to_tuples(build_mix(skewed_rows, 2).documents().select("doc_id"))
    ) != Counter(expected)


def test_empty_corpus(spark):
    mix = build_standard_mix(corpus(spark, [], COLUMNS))
    assert to_tuples(mix.allocation()) == to_tuples(mix.documents()) == []


def test_job_produces_valid_allocation_and_runs_natively(
    spark, sample_dir, assert_native
):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert_valid_allocation(source_mix(spark, sample_dir), rows)
    assert_native(lambda: source_mix(spark, sample_dir))
