"""Small corpora for testing the corpus operators. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row key kept score size fingerprint weight target copies origin draw epochs words word spans start end kind "
    "term owner seed block length text_hash component_id token_ids n_tokens twin node is_training match"
).split()

_SYLLABLES = "the an er on re ing st ou ha ble tion ly nd ë ñu".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def random_text(seed: int, n_words: int = 60) -> str:
    return " ".join(words(random.Random(seed), n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int = 1) -> str:
    """Return the text after applying `n_edits` random word substitutions."""
    edited_words = text.split(" ")
    for word in words(rng, n_edits):
        edited_words[rng.randrange(len(edited_words))] = word
    return " ".join(edited_words)


# Null, empty, blank and very long texts, unusual whitespace, and null, negative and duplicate ids.
EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\v\f"),
    (1004, "\u00a0\u2003\x1c\x85\ufeff"),
    (1005, "One"),
    (1006, "ÉTÉ İ \u212a 🙂 日本語 \x00 end"),
    (1007, random_text(1007, 60_000)),
    (-1008, "two words"),
    (None, random_text(1, 120)),
    (None, random_text(2, 120)),
    (None, None),
    (1009, random_text(3, 120)),
    (1009, random_text(3, 120)),
    (1010, random_text(4, 120)),
    (1010, random_text(5, 120)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))


def corpus(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a multi-partition document DataFrame with extra columns that collide with the operators' internal ones."""
    return with_conflicting_columns(make_df(spark, schema, rows).repartition(3))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def nulls_last_key(doc_id: int | None) -> tuple:
    """Return a sort key that orders ids ascending, with nulls last."""
    return doc_id is None, doc_id or 0
