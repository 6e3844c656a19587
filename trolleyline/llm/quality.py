"""Quality filtering with interpretable rules over text statistics: fixed base rules, then rules learnt from labels.

Words are split on ASCII whitespace. No statistic needs a word list, so the rules work for any space-delimited
language. Applying them takes a single pass with no shuffle; see `decision_lists` for the learning algorithm.
"""

import string
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.llm.corpus import sample_labels, text_or_empty
from trolleyline.llm.decision_lists import Condition, DecisionList, Rule
from trolleyline.operators.joins import skew_join_aggregate
from trolleyline.sources.tables import create_small_df

# Maximum number of labelled documents used for training. Only their statistics are collected to the driver.
MAX_EXAMPLES = 50_000

# Characters that indicate markup or decoration.
SYMBOLS = b"#*$%&|<>"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_top_word",
    "n_short_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)
# Maps each ratio to its (numerator, denominator) columns. A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}
FEATURES = ("n_words", *RATIOS)

# Reject very short and highly repetitive texts, regardless of the labels.
BASE_RULES = (
    Rule((Condition("n_words", above=False, threshold=49),), verdict=False),
    Rule((Condition("repeat_word_share", above=True, threshold=0.5),), verdict=False),
)

_SHORT_WORD_BYTES = 3
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# One membership mask over the 256 byte values for each byte class.
_BYTE_CLASS_MASKS = np.array(
    [
        np.isin(np.arange(256), list(byte_class))
        for byte_class in (
            string.whitespace.encode() + _CONTINUATION_BYTES,
            SYMBOLS,
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            string.punctuation.encode(),
        )
    ],
    np.int64,
)


def compute_text_statistics(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns plus the COUNT_COLUMNS and RATIOS of each row's full text, all 0 for null text.

    Lines are split on line feeds and blank lines are ignored; a duplicate line equals an earlier one. A word counts as
    repeated if it is part of a trigram that occurs at least twice. Time and memory are linear in text length.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in COUNT_COLUMNS))
    def compute_counts_udf(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [_compute_counts(text.as_py()) for text in texts], np.int64
        ).reshape(-1, len(COUNT_COLUMNS))
        return pa.StructArray.from_arrays(list(counts.T), COUNT_COLUMNS)

    counts_df = docs.select(
        *keep, compute_counts_udf(text_or_empty().cast("binary")).alias("counts")
    ).select(*keep, "counts.*")
    return counts_df.withColumns(
        {
            name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
            for name, operands in RATIOS.items()
        }
    )


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    base_rules: Sequence[Rule] = BASE_RULES,
    max_examples: int = MAX_EXAMPLES,
) -> DecisionList:
    """Return `base_rules` followed by rules for the remaining texts, learnt from `labels` (doc_id, quality 0 or 1).

    Training uses the `max_examples` labelled ids with the lowest hashes. Label rows containing a null are ignored.
    Texts with identical statistics are deduplicated into one example with the majority label, so duplicates cannot
    produce a rule on their own. With no examples, everything that passes the base rules is kept.
    """
    sampled_labels = sample_labels(labels, "quality", max_examples)
    labelled_stats = compute_text_statistics(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"), keep=["quality"]
    )
    deduplicated = labelled_stats.groupBy(*FEATURES).agg(
        (F.avg("quality") >= 0.5).alias("is_good")
    )
    flagged = deduplicated.withColumn(
        "is_open", DecisionList(tuple(base_rules), True).reason().isNull()
    )
    table = flagged.orderBy(F.xxhash64(*FEATURES)).limit(max_examples).toArrow()
    table = table.filter(table["is_open"])
    examples = np.rec.fromarrays(
        [table[name].to_numpy().astype(float) for name in FEATURES], names=FEATURES
    )
    learnt = DecisionList.learn(examples, table["is_good"].to_numpy())
    return DecisionList((*base_rules, *learnt.rules), learnt.default)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's doc_id, statistics, `kept` flag and matching `rule`, which is null if no rule matches.

    Each row is evaluated on its own text, so null ids, duplicate ids and duplicate rows get no special handling.
    """
    return compute_text_statistics(docs).withColumns(
        {"kept": rules.verdict(), "rule": rules.reason()}
    )


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows of `docs` that pass the rules, preserving all columns."""
    nested_docs = docs.select(F.struct("*").alias("row"), "text")
    return (
        compute_text_statistics(nested_docs, keep=["row"])
        .filter(rules.verdict())
        .select("row.*")
    )


def build_rule_report(
    docs: DataFrame, labels: DataFrame, rules: DecisionList
) -> DataFrame:
    """Summarise each rule's coverage and label agreement over the corpus, for review before the rules are applied.

    Returns one row per rule with its position (`place`), the `rule` (null for the default), its verdict (`kept`), the
    number of `documents` it decides and their total `words`, how many of those are `labelled`, and how many labels
    match the verdict (`agreeing`). Counts are zero for a rule that matches nothing, and for all rules on empty input.
    Duplicate rows are counted separately, label rows containing a null are ignored, and an id with several labels
    takes the majority label, with ties counted as good.
    """
    doc_labels = labels.selectExpr(
        "doc_id", "int(boolean(quality)) AS quality"
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.expr("avg(quality) >= 0.5 AS is_good")
    )
    rule_matches = compute_text_statistics(docs).select(
        "doc_id", "n_words", rules.place().alias("place")
    )
    agg_exprs = (
        "count(*) AS documents",
        "sum(n_words) AS words",
        "count(is_good) AS labelled",
        "count_if(is_good) AS good",
    )
    totals = (
        skew_join_aggregate(rule_matches, doc_labels.hint("merge"), "doc_id", "left")
        .groupBy("place")
        .agg(*exprs(*agg_exprs))
    )

    rule_rows = [
        (position, str(rule), rule.verdict)
        for position, rule in enumerate(rules.rules, 1)
    ]
    rule_rows.append((len(rule_rows) + 1, None, rules.default))
    rules_df = create_small_df(
        docs.sparkSession, rule_rows, "place int, rule string, kept boolean"
    )
    report = rules_df.join(totals, "place", "left").fillna(0)
    return report.selectExpr("*", "if(kept, good, labelled - good) AS agreeing").drop(
        "good"
    )


def _compute_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    n_excluded_bytes, n_symbols, *class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(words),
        len(text) - n_excluded_bytes,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        len(word_counts),
        max(word_counts.values(), default=0),
        sum(n for word, n in word_counts.items() if len(word) <= _SHORT_WORD_BYTES),
        *class_counts,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return 3 + sum(
        min(next_start - start, 3) for start, next_start in zip(starts, starts[1:])
    )
