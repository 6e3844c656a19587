"""Toxicity scoring of deobfuscated text; see `deobfuscation`.

The terms of a deobfuscated text are its words and their prefixes, which generalize to other forms of a word.
Spark counts terms in the labelled examples and selects those associated with toxicity. A logistic regression then
fits their weights jointly, so a word that only co-occurs with an insult gets a low weight. The score depends only
on the text, and scoring requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolleyline.llm.arrays import GOLDEN_RATIO_64, HashTable, list_array, text_slices
from trolleyline.llm.channel import BOUNDARY, CharacterBuffer, find_true_runs
from trolleyline.llm.corpus import sample_labels, step_tables, text_or_empty
from trolleyline.llm.deobfuscation import Deobfuscator

THRESHOLD = 0.7

# Maximum number of labelled training documents. Their vocabulary size bounds the number of model weights.
MAX_EXAMPLES = 40_000

STEM_LENGTHS = (4, 5, 6)
# Minimum z-score: the number of standard errors by which a term's toxic rate must exceed the overall rate.
MIN_SIGNIFICANCE = 3.0

_L2_PENALTY = 1.0
_GRADIENT_STEPS = 600
_INVERSE_GOLDEN = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. `weights` holds one entry per lexicon term, then the length weight, then the intercept."""

    deobfuscator: Deobfuscator
    lexicon: HashTable
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "ToxicityModel":
        """Fit the deobfuscator on all `docs` and the classifier on up to `max_examples` of `labels` (doc_id, toxic).

        The ids with the lowest hashes are sampled. Labels containing a null are ignored, and an id with multiple
        labels is toxic if any of them is. If there are no toxic examples, every score is low.
        """
        deobfuscator = Deobfuscator.fit(docs)
        sampled_labels = sample_labels(labels, "toxic", max_examples).withColumn(
            "toxic", F.ceil("toxic")
        )
        labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
            sampled_labels, "doc_id"
        )
        # Deduplicate by text, otherwise every word of a heavily duplicated text would appear significant.
        deduplicated = labelled_docs.groupBy("text").agg(
            (F.avg("toxic") >= 0.5).alias("toxic")
        )
        with step_tables(docs.sparkSession) as write_step:
            examples = write_step(
                deduplicated.select(deobfuscator.restore("text").alias("text"), "toxic")
            )
            terms = _select_toxic_terms(examples)
            lexicon = HashTable(terms, np.arange(len(terms)), missing=-1)
            schema = "terms array<bigint>, length double, toxic boolean"
            features = examples.mapInArrow(
                partial(_featurize_batches, lexicon), schema
            ).toArrow()
        return cls(deobfuscator, lexicon, _fit_weights(features, len(terms)))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, assuming balanced classes. Null is treated as empty."""

        def score_batch(texts: Sequence[str | None]) -> np.ndarray:
            features = _extract_features(
                self.deobfuscator.restore_all(texts), self.lexicon
            )
            return _DesignMatrix(features, len(self.weights) - 2).chances(self.weights)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        score_batch(texts[chunk].to_pylist())
                        for chunk in text_slices(texts)
                    ]
                )
            )

        return toxicity(F.make_valid_utf8(text))

    def reject_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of `docs` scoring below the threshold. Rows are scored independently, regardless of id."""
        return docs.filter(self.score(text_or_empty()) < threshold)


def _hash_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and polynomial hash of every term in `texts`, and the word count of each text."""
    characters = CharacterBuffer(texts)
    starts, ends = find_true_runs(characters.symbols != BOUNDARY)
    n_words = np.diff(np.searchsorted(starts, characters.ends), prepend=0)
    rows = np.repeat(np.arange(len(texts)), n_words)
    cum_sums = np.cumsum(
        characters.codes * np.cumprod(np.full(len(characters.codes), GOLDEN_RATIO_64))
    )
    start_sums = cum_sums[starts - 1]
    scales = np.cumprod(np.full(len(cum_sums), _INVERSE_GOLDEN))[starts - 1]

    term_rows = [rows]
    hashes = [~((cum_sums[ends - 1] - start_sums) * scales)]
    for length in STEM_LENGTHS:
        word_idx = np.flatnonzero(ends - starts >= length)
        term_rows.append(rows[word_idx])
        hashes.append(
            (cum_sums[starts[word_idx] + length - 1] - start_sums[word_idx])
            * scales[word_idx]
        )
    return np.concatenate(term_rows), np.concatenate(hashes), n_words


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term, over all examples and over toxic examples."""
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            rows, hashes, n_words = _hash_terms(batch["text"][chunk].to_pylist())
            terms, term_ids = np.unique(hashes, return_inverse=True)
            term_ids, rows = np.divmod(
                _deduplicate_sorted(term_ids * len(n_words) + rows), len(n_words)
            )
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[rows]
            counts = np.bincount(term_ids), np.bincount(
                term_ids[is_toxic], minlength=len(terms)
            )
            yield pa.record_batch(
                [terms.view(np.int64), *counts], ["term", "n", "n_toxic"]
            )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _select_toxic_terms(examples: DataFrame) -> np.ndarray:
    """Return the hashes of terms that are significantly associated with toxicity and more than double its odds."""
    n_toxic, n_examples = examples.selectExpr("count_if(toxic)", "count(*)").first()
    base_rate = (n_toxic + 0.5) / (n_examples + 1)
    counts_by_term = examples.mapInArrow(
        _count_terms, "term bigint, n bigint, n_toxic bigint"
    ).groupBy("term")
    doc_freq = F.sum("n")
    toxic_freq = F.sum("n_toxic")
    term_stats = counts_by_term.agg(
        (
            (toxic_freq - doc_freq * base_rate)
            / F.sqrt(doc_freq * base_rate * (1 - base_rate))
        ).alias("significance"),
        (
            (toxic_freq > 1)
            & (toxic_freq * (1 - base_rate) > 2 * base_rate * (doc_freq - toxic_freq))
        ).alias("is_strong"),
    )
    significant_terms = term_stats.filter(
        F.col("is_strong") & (F.col("significance") >= MIN_SIGNIFICANCE)
    )
    return np.sort(significant_terms.select("term").toArrow()["term"].to_numpy()).view(
        np.uint64
    )


def _extract_features(texts: Sequence[str], lexicon: HashTable) -> pa.RecordBatch:
    """Return the distinct lexicon `terms` and the log-scaled `length` of each deobfuscated text."""
    rows, hashes, n_words = _hash_terms(texts)
    term_ids = lexicon.get(hashes)
    rows, term_ids = np.divmod(
        _deduplicate_sorted((rows[term_ids >= 0] << 32) + term_ids[term_ids >= 0]),
        1 << 32,
    )
    term_lists = list_array(np.bincount(rows, minlength=len(texts)), term_ids)
    return pa.record_batch([term_lists, np.log1p(n_words / 100)], ["terms", "length"])


def _featurize_batches(
    lexicon: HashTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            yield _extract_features(
                batch["text"][chunk].to_pylist(), lexicon
            ).append_column("toxic", batch["toxic"][chunk])


class _DesignMatrix:
    """Sparse feature matrix in coordinate (COO) format, with one column per model weight."""

    def __init__(self, features: pa.RecordBatch | pa.Table, n_terms: int):
        rows = np.arange(len(features))
        term_counts = pc.list_value_length(features["terms"]).to_numpy()
        term_ids = pc.list_flatten(features["terms"]).to_numpy()
        self._shape = len(features), n_terms + 2
        self._rows = np.concatenate([np.repeat(rows, term_counts), rows, rows])
        self._columns = np.concatenate(
            [term_ids, np.full_like(rows, n_terms), np.full_like(rows, n_terms + 1)]
        )
        self._values = np.concatenate(
            [np.ones(len(term_ids)), features["length"].to_numpy(), np.ones(len(rows))]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * weights[self._columns], self._shape[0]
        )

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, self._values * row_values[self._rows], self._shape[1]
        )

    def chances(self, weights: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.times(weights)))


def _fit_weights(features: pa.Table, n_terms: int) -> np.ndarray:
    """Fit an L2-regularized logistic regression using accelerated projected gradient descent.

    Toxic examples are upweighted so their total weight is at least that of the non-toxic ones. Term weights are
    constrained to be non-negative, so no term can lower a score.
    """
    design = _DesignMatrix(features, n_terms)
    labels = features["toxic"].to_numpy()
    sample_weights = np.where(
        labels, max(np.sum(~labels) / max(np.sum(labels), 1), 1), 1
    )
    # A diagonal bound on the Hessian gives the largest safe step size for each weight.
    step_sizes = 1 / (
        design.transposed_times(sample_weights * design.times(np.ones(n_terms + 2))) / 4
        + _L2_PENALTY
    )
    weights = lookahead = np.zeros(n_terms + 2)
    for step in range(_GRADIENT_STEPS):
        residuals = sample_weights * (design.chances(lookahead) - labels)
        new_weights = lookahead - step_sizes * (
            design.transposed_times(residuals) + _L2_PENALTY * lookahead
        )
        new_weights[:n_terms] = np.maximum(new_weights[:n_terms], 0)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
