import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, ascii_lower, corpus
from tests.support import assert_same_rows, make_df, to_tuples
from trolleyline.llm import spelling
from trolleyline.llm.queries import spelling_variants
from trolleyline.llm.spelling import (
    normalize_spelling,
    find_variant_groups,
    word_occurrences,
)


def extract_words(text):
    return re.findall("[A-Za-zÀ-ÿ]+", ascii_lower(text))


def brute_force(occurrences, min_length=7, min_count=2, min_ratio=10):
    """Yield the expected variant rows, finding words at edit distance 1 by masking one letter at a time."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = defaultdict(set)
    words_by_mask = defaultdict(set)
    for word in counts:
        for position in range(len(word)):
            words_by_mask[word[:position], word[position + 1 :]].add(word)
    for (prefix, suffix), matches in words_by_mask.items():
        matches |= {prefix + suffix} & counts.keys()
        for word in matches:
            neighbors[word] |= matches - {word}

    forms = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in forms.items()
        if counts[form] >= min_ratio * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        yield word, forms.get(word), root, n, len(neighbors[word]), counts.get(
            forms.get(word)
        )


def make_occurrences_df(spark, words):
    return (
        corpus(spark, enumerate(words))
        .drop("word")
        .withColumnsRenamed({"text": "word", "doc_id": "n"})
    )


def test_variant_groups_resolve_forms_ties_and_roots(spark):
    counts = {
        "grocery": 2000,
        "grocary": 200,
        "grocarys": 20,
        "grocaris": 2,
        "grocerry": 201,
        "groceryy": 1,
    }
    counts |= {
        "trolleys": 30,
        "trolleyé": 30,
        "trolley": 3,
        "basket": 500,
        "baskets": 2,
    }
    assert_same_rows(
        find_variant_groups(
            make_occurrences_df(
                spark, [*Counter(counts).elements(), None, None, "", ""]
            )
        ),
        [
            ("grocery", None, "grocery", 2000, 2, None),
            ("grocary", "grocery", "grocery", 200, 2, 2000),
            ("grocarys", "grocary", "grocery", 20, 2, 200),
            ("grocaris", "grocarys", "grocery", 2, 1, 20),
            ("grocerry", None, "grocerry", 201, 1, None),
            ("trolleys", None, "trolleys", 30, 2, None),
            ("trolleyé", None, "trolleyé", 30, 2, None),
            ("trolley", "trolleys", "trolleys", 3, 2, 30),
            ("baskets", None, "baskets", 2, 0, None),
        ],
    )


@pytest.mark.parametrize("filter_bytes", [spelling.FILTER_BYTES, 512])
def test_dense_vocabulary_matches_brute_force_in_single_or_multiple_passes(
    spark, monkeypatch, filter_bytes
):
    rng = random.Random(2)
    sizes = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: sizes.append(value.lanes.nbytes) or broadcast(value),
    )
    vocabulary = (
        "".join(rng.choices("aab\0é🙂", k=rng.choice([1, 2, 4, 5, 5, 5])))
        for _ in range(900)
    )
    words = [word for word in vocabulary for _ in range(int(rng.paretovariate(1)) % 50)]
    result = find_variant_groups(
        make_occurrences_df(spark, words), 1, 1, 2, filter_bytes
    )
    assert_same_rows(result, brute_force(words, 1, 1, 2))
    assert max(sizes) <= filter_bytes and (len(sizes) > 1) == (filter_bytes == 512)


def test_filter_false_positives_are_rare_and_removed_by_join(spark, monkeypatch):
    rng = random.Random(3)
    unrelated = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(3000)
    }
    vocabulary = make_df(
        spark,
        "word string, n bigint",
        [(word, 2) for word in [*unrelated, "aaaaaaaaa", "aaaaaaaab"]],
    )
    filters = spelling._Filters.of(
        vocabulary, list(spelling._plan_shards(vocabulary, 1 << 20))
    )
    assert (
        sum(map(len, filters.positives(vocabulary.toArrow().to_batches())))
        < 3000 * 9 * 12 / 2000
    )

    saturated_filters = spelling._Filters(filters.shards, ~np.zeros_like(filters.lanes))
    monkeypatch.setattr(spelling._Filters, "of", lambda *_: saturated_filters)
    assert to_tuples(spelling.find_one_edit_pairs(vocabulary)) == [
        ("aaaaaaaaa", 2, "aaaaaaaab", 2)
    ]


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (
            1,
            "ÉCLAIRS éclairs Éclairs éclairs wine×six wine÷six wine×six wine÷six Ābcdefgh ābcdefgh",
        ),
    ]
    expected = brute_force(word for _, text in rows for word in extract_words(text))
    assert_same_rows(
        find_variant_groups(word_occurrences(corpus(spark, rows))), expected
    )


def test_very_long_words_are_compared_without_truncation(spark):
    word = "".join(random.Random(4).choices("acgt", k=100_000))
    one_edit, two_edits = word[:-1], "xx" + word[2:]
    groups = find_variant_groups(
        word_occurrences(
            corpus(spark, enumerate([word] * 20 + [one_edit, two_edits] * 2))
        )
    )
    assert set(to_tuples(groups.select("word", "root"))) == {
        (word, word),
        (one_edit, word),
        (two_edits, two_edits),
    }


def test_spelling_variants_match_brute_force(spark, sample_dir, sample_texts):
    expected = list(
        brute_force(word for _, text in sample_texts for word in extract_words(text))
    )
    assert any(form for _, form, *_ in expected)
    assert_same_rows(spelling_variants(spark, sample_dir), expected)


def test_normalize_spelling_preserves_case_and_non_variant_text(spark):
    # The misspellings are synthetic.
    texts = {
        "Grocary, GROCARY;\ngroCary2 🙂 xgrocaryx grocarys": "Grocery, GROCERY;\ngrocery2 🙂 xgrocaryx grocery",
        "GroCery Éclairz éclairz": "GroCery Éclairz éclairs",
        "grocary " * 50_000: "grocery " * 50_000,
    }
    roots = {
        "grocary": "grocery",
        "grocarys": "grocery",
        "grocery": "grocery",
        "éclairz": "éclairs",
    }
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, text) for text in texts for doc_id in (1, 1, None)),
    ]
    docs = corpus(spark, rows)
    result = normalize_spelling(
        docs, make_df(spark, "word string, root string", roots.items())
    )
    assert result.dtypes == docs.dtypes and to_tuples(
        result.select("doc", "row", "word").distinct()
    ) == [("other",) * 3]
    assert_same_rows(
        result.select("doc_id", "text"),
        [(doc_id, texts.get(text, text)) for doc_id, text in rows],
    )


def test_normalize_spelling_replaces_words_with_roots_and_preserves_separators(
    spark, sample_texts
):
    docs = corpus(spark, sample_texts)
    roots = {
        word: root
        for word, _, root, *_ in brute_force(
            w for _, text in sample_texts for w in extract_words(text)
        )
    }
    normalized = dict(
        to_tuples(
            normalize_spelling(
                docs, find_variant_groups(word_occurrences(docs))
            ).select("doc_id", "text")
        )
    )
    assert normalized != dict(sample_texts) and len(normalized) == len(sample_texts)
    for doc_id, text in sample_texts:
        assert extract_words(normalized[doc_id]) == [
            roots.get(word, word) for word in extract_words(text)
        ]
        assert re.split("[A-Za-zÀ-ÿ]+", normalized[doc_id] or "") == re.split(
            "[A-Za-zÀ-ÿ]+", text or ""
        )


def test_empty_corpus_returns_no_rows(spark):
    groups = find_variant_groups(word_occurrences(corpus(spark, [])))
    assert to_tuples(normalize_spelling(corpus(spark, []), groups)) == []
    assert to_tuples(groups) == [] and groups.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]
