"""Document scoring with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of each order.
The interpolation weights depend on the context bucket: the length of the longest context seen in training, and the
log2 of its count. They are fitted by expectation-maximisation (EM) on a held-out split of the training documents,
using counts that exclude that split. Scoring then uses the counts from all training documents.

The counts grow with the corpus, so they are never broadcast, collected or pruned; see `ngram_counts`.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolleyline.llm.corpus import text_or_empty, materialise_table
from trolleyline.llm.ngram_counts import (
    BLOCK_BYTES,
    Block,
    count_ngrams,
    map_blocks_with_responses,
    tokenise,
)

ORDER = 3
# One in this many training texts is held out of the counts while the weights are fitted.
HOLDOUT_ONE_IN = 10

MAX_ITERATIONS = 40
# EM stops when an iteration improves the per-token log-likelihood by less than this.
TOLERANCE = 1e-3

# Maximum bit length of a count. Each context length has one bucket per bit length.
_FREQUENCY_CLASSES = 64

_SCORE_SCHEMA = "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"


@dataclass(frozen=True)
class TrainingSize:
    """Document count, token count and vocabulary size of a training set."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class ScoredCorpus:
    """Document `scores`, training set size, and `weights` indexed by context length, frequency class and order."""

    scores: DataFrame
    training: TrainingSize
    weights: np.ndarray


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> ScoredCorpus:
    """Train on the rows where `is_training` is true, then score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or empty text has only
    the end token. Each input row yields doc_id, is_training, n_tokens, n_known (tokens seen in training), and two
    log10 probabilities: `score` under the model, and `unigram_score` under an add-one smoothed unigram model.
    Out-of-vocabulary words share one vocabulary entry. Duplicate rows are each counted, and ids are passed through.
    Both scores are zero if there are no training rows. Time and memory are linear in the length of a text.
    """
    is_training = F.coalesce(is_training, F.lit(False))
    # Split by text hash so that duplicates land in the same split and cannot inflate the weights of long contexts.
    is_held_out = is_training & (F.crc32(text_or_empty()) % HOLDOUT_ONE_IN == 1)
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        is_training.alias("is_training"),
        is_held_out.alias("is_deleted"),
    )
    blocks = tokenise(texts, block_bytes)
    totals = [count_ngrams(blocks, n) for n in range(1, order + 1)]
    full_size, retained_size = _compute_training_sizes(blocks, totals[0])
    totals = reduce(DataFrame.unionByName, totals)

    events = materialise_table(
        _held_out_events(
            blocks.filter("is_deleted"),
            totals.filter("is_deleted"),
            order,
            retained_size,
        )
    )
    weights = _learn_weights(events, order)

    def score_block(block: Block, responses: pa.Table) -> pa.Table:
        counts = block.token_counts(responses, "totals", order)
        probabilities = np.concatenate(
            [
                (weights[buckets] * probs).sum(axis=1)
                for buckets, probs in _estimate_probabilities(block, counts, full_size)
            ]
        )
        unigram_probs = (counts[0] + 1.0) / (
            full_size.tokens + full_size.vocabulary + 1
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "is_training": block.is_training,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
                "unigram_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
                "score": np.add.reduceat(np.log10(probabilities), block.starts),
            }
        )

    scores = map_blocks_with_responses(blocks, totals, score_block, _SCORE_SCHEMA)
    return ScoredCorpus(
        scores, full_size, weights.reshape(order + 1, _FREQUENCY_CLASSES, order + 1)
    )


def _compute_training_sizes(
    blocks: DataFrame, unigram_totals: DataFrame
) -> tuple[TrainingSize, TrainingSize]:
    """Return the size of the training set with and without the held-out split."""

    def collect_sums(df: DataFrame, *expressions: str) -> tuple[int, ...]:
        return tuple(
            df.selectExpr(
                *(f"coalesce(sum({expr}), 0)" for expr in expressions)
            ).first()
        )

    size_columns = "training_documents", "training_tokens"
    counts = collect_sums(
        blocks,
        *size_columns,
        *(f"if(is_deleted, 0, {column})" for column in size_columns),
    )
    full_vocab_size, retained_vocab_size = collect_sums(
        unigram_totals, "distinct_totals", "distinct_retained"
    )
    return TrainingSize(*counts[:2], full_vocab_size), TrainingSize(
        *counts[2:], retained_vocab_size
    )


def _estimate_probabilities(
    block: Block,
    counts: list[np.ndarray],
    training_size: TrainingSize,
    chunk_size: int = 1 << 16,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the buckets and per-order probabilities of each chunk of tokens. Order 0 is the uniform distribution.

    Every token except the end token has one successor, so a context's count equals that of the (n-1)-gram ending at
    the previous token.
    """
    context_counts = [np.broadcast_to(training_size.tokens, len(counts[0]))]
    for lower_order_counts in counts[:-1]:
        context_counts.append(np.roll(lower_order_counts, 1))
        context_counts[-1][block.starts] = training_size.documents
    for start in range(0, len(counts[0]), chunk_size):
        chunk = slice(start, start + chunk_size)
        buckets = np.zeros(len(counts[0][chunk]), np.int32)
        probabilities = [np.full(len(buckets), 1 / (training_size.vocabulary + 1))]
        for n, (ngram_count, context_count) in enumerate(
            zip(counts, context_counts), 1
        ):
            bit_length = np.frexp(context_count[chunk])[1]
            buckets = np.where(
                bit_length > 0, n * _FREQUENCY_CLASSES + bit_length - 1, buckets
            )
            probabilities.append(
                ngram_count[chunk] / np.maximum(context_count[chunk], 1)
            )
        yield buckets, np.stack(probabilities, axis=1)


def _held_out_events(
    blocks: DataFrame, totals: DataFrame, order: int, retained_size: TrainingSize
) -> DataFrame:
    """Return each held-out n-gram's `bucket`, per-block count `n`, and per-order estimates p0, p1 and so on."""
    prob_columns = [f"p{n}" for n in range(order + 1)]

    def extract_events(block: Block, responses: pa.Table) -> pa.Table:
        chunks = _estimate_probabilities(
            block, block.token_counts(responses, "retained", order), retained_size
        )
        buckets, estimates = map(
            np.concatenate,
            zip(*((bucket_ids, p.astype(np.float32)) for bucket_ids, p in chunks)),
        )
        _, first_indices, counts = np.unique(
            block.keys(order), return_index=True, return_counts=True
        )
        return pa.table(
            [buckets[first_indices], counts, *estimates[first_indices].T.copy()],
            ["bucket", "n", *prob_columns],
        )

    schema = ", ".join(
        ["bucket int", "n bigint", *(f"{name} float" for name in prob_columns)]
    )
    return map_blocks_with_responses(blocks, totals, extract_events, schema)


def _learn_weights(events: DataFrame, order: int) -> np.ndarray:
    """Fit the interpolation weights by EM. Each iteration is one aggregation that collects a few sums per bucket."""
    expected_counts = np.zeros(((order + 1) * _FREQUENCY_CLASSES, order + 1))
    weights = _normalise_weights(expected_counts)
    best_log_likelihood = -np.inf
    components = [f"s{n}" for n in range(order + 1)]
    for _ in range(MAX_ITERATIONS):
        bucket_weights = F.from_json(
            F.lit(json.dumps(weights.tolist())), "array<array<double>>"
        )[F.col("bucket")]
        bucket_stats = (
            events.withColumn("weights", bucket_weights)
            .selectExpr(
                "bucket",
                "n",
                *(
                    f"weights[{n}] * p{n} AS {name}"
                    for n, name in enumerate(components)
                ),
            )
            .selectExpr("*", f"{' + '.join(components)} AS p")
            .groupBy("bucket")
            .agg(
                F.expr("sum(n) AS tokens"),
                F.expr("sum(n * ln(p)) AS likelihood"),
                F.expr(
                    f"array({', '.join(f'sum(n * {name} / p)' for name in components)}) AS expected"
                ),
            )
            .collect()
        )
        for row in bucket_stats:
            expected_counts[row.bucket] = row.expected
        weights = _normalise_weights(expected_counts)
        log_likelihood = sum(row.likelihood for row in bucket_stats) / max(
            sum(row.tokens for row in bucket_stats), 1
        )
        if not bucket_stats or log_likelihood - best_log_likelihood < TOLERANCE:
            break
        best_log_likelihood = log_likelihood
    return weights


def _normalise_weights(expected_counts: np.ndarray) -> np.ndarray:
    """Convert expected counts per bucket and order to weights. Orders with an unseen context get zero weight.

    Each bucket gets one pseudo-count, distributed like the pooled counts for its context length, so sparse buckets
    shrink towards the pooled weights.
    """
    n_orders = expected_counts.shape[1]
    expected_counts = expected_counts.reshape(n_orders, _FREQUENCY_CLASSES, n_orders)
    pooled = expected_counts.sum(axis=1, keepdims=True) + np.tri(n_orders)[:, None, :]
    smoothed = expected_counts + pooled / pooled.sum(axis=2, keepdims=True)
    return (smoothed / smoothed.sum(axis=2, keepdims=True)).reshape(-1, n_orders)
