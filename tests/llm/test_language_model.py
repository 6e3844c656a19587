import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, corpus, random_text
from tests.support import assert_same_rows, to_tuples
from trolleyline.llm import ngram_counts
from trolleyline.llm.language_model import HOLDOUT_ONE_IN, score_documents
from trolleyline.llm.queries import language_model_scores


def ngrams(text, order):
    tokens = ["start"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


class ReferenceModel:
    def __init__(self, texts, order):
        grams = [
            gram[start:]
            for text in texts
            for gram in ngrams(text, order)
            for start in range(order)
        ]
        self.order = order
        self.counts = Counter(grams)
        self.contexts = Counter(gram[:-1] for gram in grams)
        self.vocabulary = sum(len(gram) == 1 for gram in self.counts)

    def event(self, gram):
        """Return the n-gram's interpolation bucket and its probability estimate for each order."""
        bucket = (0, 0)
        estimates = [1 / (self.vocabulary + 1)]
        for n in range(1, self.order + 1):
            if context_count := self.contexts[gram[-n:-1]]:
                bucket = n, context_count.bit_length() - 1
            estimates.append(self.counts[gram[-n:]] / max(context_count, 1))
        return bucket, estimates

    def word_figures(self, text):
        counts = [self.counts[gram] for gram in ngrams(text, 1)]
        score = sum(
            math.log10((count + 1) / (self.contexts[()] + self.vocabulary + 1))
            for count in counts
        )
        return len(counts), sum(map(bool, counts)), score

    def score(self, text, weights):
        events = map(self.event, ngrams(text, self.order))
        return sum(
            math.log10(weights[bucket] @ estimates) for bucket, estimates in events
        )


def make_stock_phrase_rows():
    """Generate texts from fixed phrases so that context is predictive. One word accounts for a third of all tokens."""
    rng = random.Random(1)
    phrases = [f"The {random_text(seed, 2)}" for seed in range(300)]
    return [
        (doc_id, " ".join(rng.choices(phrases, range(1, 301), k=12)))
        for doc_id in range(2_000, 2_400)
    ]


@pytest.mark.parametrize("order, block_bytes", [(3, 4_000), (1, 10**7)])
def test_scores_match_brute_force(spark, order, block_bytes):
    rows = make_stock_phrase_rows() + EDGE_CASE_ROWS
    training_mask = [doc_id is not None and doc_id % 5 != 0 for doc_id, _ in rows]
    scored = score_documents(
        corpus(spark, rows), F.col("doc_id") % 5 != 0, order, block_bytes
    )
    reference = ReferenceModel(
        [text for (_, text), is_training in zip(rows, training_mask) if is_training],
        order,
    )
    expected = [
        (
            doc_id,
            is_training,
            *reference.word_figures(text),
            reference.score(text, scored.weights),
        )
        for (doc_id, text), is_training in zip(rows, training_mask)
    ]
    assert_same_rows(scored.scores, expected)


def test_weights_maximise_holdout_likelihood_and_improve_unseen_scores(spark):
    rows = make_stock_phrase_rows()
    scored = score_documents(corpus(spark, rows), F.col("doc_id") % 5 != 0)
    splits = defaultdict(list)
    for text in (text for doc_id, text in rows if doc_id % 5):
        splits[zlib.crc32(text.encode()) % HOLDOUT_ONE_IN == 1].append(text)
    retained_model = ReferenceModel(splits[False], 3)
    events = defaultdict(list)
    for bucket, estimates in (
        retained_model.event(gram) for text in splits[True] for gram in ngrams(text, 3)
    ):
        events[bucket].append(estimates)

    log_likelihood_gap = 0
    for bucket, estimates in events.items():
        em_weights = np.full(4, 0.25)
        for _ in range(500):
            em_weights = (
                estimates * em_weights / (estimates @ em_weights)[:, None]
            ).mean(axis=0)
        log_likelihood_gap += (
            np.log(estimates @ em_weights).sum()
            - np.log(estimates @ scored.weights[bucket]).sum()
        )
    assert log_likelihood_gap / sum(map(len, events.values())) < 0.02

    unseen_df = scored.scores.filter("NOT is_training")
    ngram_score, unigram_score = unseen_df.selectExpr(
        "sum(score)", "sum(unigram_score)"
    ).first()
    assert ngram_score > 0.7 * unigram_score

    full_model = ReferenceModel(splits[False] + splits[True], 3)
    unigrams = [gram for gram in full_model.counts if len(gram) == 1] + [("unknown",)]
    for context in [
        ("start", "start"),
        ("start", b"the"),
        ("unknown", b"the"),
        ("unknown", "unknown"),
    ]:
        context_events = (full_model.event(context + unigram) for unigram in unigrams)
        assert sum(
            scored.weights[bucket] @ estimates for bucket, estimates in context_events
        ) == pytest.approx(1)


def test_no_training_rows(spark):
    assert to_tuples(
        score_documents(corpus(spark, [(1, "a b")]), F.lit(False)).scores
    ) == [(1, False, 3, 0, 0.0, 0.0)]


def test_empty_corpus(spark):
    assert to_tuples(score_documents(corpus(spark, []), F.lit(True)).scores) == []


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in sample_texts
    }
    reference = ReferenceModel(
        [text for doc_id, text in sample_texts if not held_out[doc_id]], 1
    )
    expected = []
    for doc_id, text in sample_texts:
        n_tokens, n_known, score = reference.word_figures(text)
        expected.append(
            (doc_id, held_out[doc_id], n_tokens, n_known, reference.contexts[()], score)
        )
    result = to_tuples(language_model_scores(spark, sample_dir))
    assert_same_rows([row[:-1] for row in result], expected)
    assert (
        sum(
            score - base_score
            for _, is_held_out, *_, base_score, score in result
            if is_held_out
        )
        > 0
    )


@pytest.mark.parametrize("n_shards", [4, 12], ids=["one level of relays", "two levels"])
def test_relay_routing_does_not_change_scores(spark, monkeypatch, n_shards):
    def score_corpus():
        return score_documents(
            corpus(spark, make_stock_phrase_rows()),
            F.col("doc_id") % 5 != 0,
            order=2,
            block_bytes=5_000,
        )

    direct = score_corpus()
    monkeypatch.setattr(ngram_counts, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(
        ngram_counts, "SHARD_TOKENS", direct.training.tokens // n_shards
    )
    relayed = score_corpus()
    assert relayed.training == direct.training
    assert_same_rows(relayed.scores, direct.scores)


@pytest.mark.parametrize("n_shards", [2, 4_096, 4_097, 10**5, 10**7, 10**9])
def test_fan_out_stays_bounded_as_shard_count_grows(n_shards):
    routes = ngram_counts.Routes.to(n_shards)
    rng = np.random.default_rng(1)
    assert n_shards <= routes.fan_out**routes.n_levels < 1.1 * n_shards
    for level in range(1, routes.n_levels + 1):
        keys = np.unique(
            rng.integers(0, 2**64 // routes.fan_out ** (level - 1), 100_000, np.uint64)
        )
        assert (
            len(routes.requests(level, 0, False, keys, keys % 2))
            == routes.fan_out
            <= ngram_counts.MAX_FAN_OUT
        )
