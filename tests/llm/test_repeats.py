import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, corpus, replace_random_words, random_text
from tests.support import assert_same_rows, to_tuples
from trolleyline.llm.queries import repeated_bytes, repeated_passages
from trolleyline.llm.repeats import remove_repeats, find_repeat_groups
from trolleyline.llm.suffix_intervals import (
    Suffix,
    iter_lcp_intervals,
    find_maximal_repeats,
)


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        removal_mask = bytearray(len(text))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def make_overlapping_rows(length):
    """Build rows with near-duplicates, shared substrings in varied contexts, periodic text and minimal repeats."""
    rng = random.Random(1)
    page = random_text(11, length)
    passage = random_text(12, length // 4)
    line = random_text(13)[: length // 2]
    texts = [replace_random_words(rng, page, 3) for _ in range(40)]
    for seed in range(100, 140):
        texts.append(
            f"{random_text(seed, length // 5)} {rng.choice([passage, line])} {random_text(100 + seed, length // 5)}"
        )
    texts += [
        "z" * length,
        "y" * (length + 1),
        "<" + "ab" * 40_000 + ">",
        "x" + "é, " * length + "!",
    ]
    for size in (length - 1, length):
        shared = "".join(rng.choices("0123456789", k=size))
        texts += [f"({shared})", f"[{shared}]"]
    return list(enumerate(texts))


def test_stack_scan_yields_lcp_interval_tree():
    assert list(iter_lcp_intervals([1, 3, 1, 0, 2])) == [
        (1, 3, 3, 1),
        (0, 4, 1, 0),
        (4, 6, 2, 0),
        (0, 6, 0, -1),
    ]


SIDES = st.text("ab", max_size=5).map(str.encode)


@given(st.sets(st.tuples(SIDES, SIDES), min_size=1, max_size=12))
def test_each_repeated_string_yields_one_maximal_repeat_with_all_occurrences(contexts):
    suffixes, occurrences = [
        Suffix(b"#" + after, before, 1) for after, before in contexts
    ], defaultdict(set)
    for index, suffix in enumerate(suffixes):
        for left in range(6 - len(suffix.after), len(suffix.before) + 1):
            occurrences[suffix.before[:left], suffix.after[: 6 - left]].add(index)

    repeats = list(find_maximal_repeats(suffixes, 6))
    expected = {
        frozenset(indices) for indices in occurrences.values() if len(indices) > 1
    }
    assert Counter(frozenset(repeat.members) for repeat in repeats) == Counter(expected)
    for members, left, right in repeats:
        for side, length in ((0, right), (1, left)):
            strings = [suffixes[index][side] for index in members]
            assert len({string[:length] for string in strings}) == 1
            assert (
                min(map(len, strings)) == length
                or len({string[length] for string in strings}) > 1
            )


@pytest.mark.parametrize(
    "length, part_size", [(400, 4_096), (400, 6), (24, 4_096), (3, 4_096)]
)
def test_remove_repeats_matches_brute_force(spark, length, part_size):
    rows = make_overlapping_rows(length) + EDGE_CASE_ROWS
    assert_same_rows(
        remove_repeats(corpus(spark, rows), length, part_size),
        brute_force(rows, length),
    )


def test_spans_are_removed_once_when_duplicate_rows_are_split_across_tasks(spark):
    skew_session = spark.newSession()
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    text = random_text(1, 300)
    rows = [(1, text)] * 1_000 + [
        (2, f"{random_text(2, 90)} {text[:700]}"),
        (3, random_text(3, 200)),
    ]
    assert_same_rows(remove_repeats(corpus(skew_session, rows)), brute_force(rows, 400))


def test_span_can_start_and_end_inside_multibyte_character(spark):
    passage = "0123456789"
    result = remove_repeats(
        corpus(spark, [(1, f"é{passage}ä"), (2, f"©{passage}ö")]), 12
    )
    span = [{"start": 1, "end": 13}]
    assert_same_rows(result, [(1, 14, span, b"\xc3\xa4"), (2, 14, span, b"\xc2\xb6")])


def test_empty_corpus_returns_no_rows(spark):
    assert (
        to_tuples(remove_repeats(corpus(spark, [])))
        == to_tuples(find_repeat_groups(corpus(spark, [])))
        == []
    )


def test_long_repeat_forms_one_group_with_all_occurrences(spark):
    passage = random_text(1, 600)
    other = random_text(2, 100)
    size = len(passage.encode())
    other_size = len(other.encode())
    rows = [
        (1, f"A{passage}B"),
        (2, f"CC{passage}D{passage}"),
        (3, passage),
        (4, f"{other}E"),
        (5, f"F{other}"),
    ]
    groups = defaultdict(set)
    for *repeat, doc_id, start in to_tuples(find_repeat_groups(corpus(spark, rows))):
        groups[tuple(repeat)].add((doc_id, start))
    assert len(groups) == 2
    assert {repeat[1:]: positions for repeat, positions in groups.items()} == {
        (size, 4): {(1, 1), (2, 2), (2, size + 3), (3, 0)},
        (other_size, 2): {(4, 0), (5, 1)},
    }


def test_groups_are_complete_and_cover_removed_bytes(spark):
    rows = [(doc_id, text[:600]) for doc_id, text in make_overlapping_rows(60)]
    texts = [text.encode() for _, text in rows]
    groups = defaultdict(set)
    covered = set()
    for repeat, length, _, doc_id, start in to_tuples(
        find_repeat_groups(corpus(spark, rows), 60, part_size=20)
    ):
        groups[repeat, texts[doc_id][start : start + length]].add((doc_id, start))
        covered.update((doc_id, offset) for offset in range(start, start + length))
    for (_, string), positions in groups.items():
        find_matches = re.compile(b"(?=" + re.escape(string) + b")").finditer
        assert positions == {
            (doc_id, match.start())
            for doc_id, text in enumerate(texts)
            for match in find_matches(text)
        }
    expected = brute_force(rows, 60)
    assert covered == {
        (i, offset)
        for i, _, spans, _ in expected
        for span in spans
        for offset in range(*span.values())
    }


def test_repeated_bytes_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            spans,
            remaining,
        )
        for doc_id, size, spans, remaining in brute_force(sample_texts, 400)
    ]
    assert_same_rows(repeated_bytes(spark, sample_dir), expected)


def test_repeated_passages_are_identical_within_group_and_cover_removed_bytes(
    spark, sample_dir, sample_texts
):
    texts = dict(sample_texts)
    groups = defaultdict(list)
    covered = set()
    for repeat, length, n_occurrences, doc_id, start in to_tuples(
        repeated_passages(spark, sample_dir)
    ):
        groups[repeat, n_occurrences].append(
            texts[doc_id].encode()[start : start + length]
        )
        covered.update((doc_id, offset) for offset in range(start, start + length))
    assert all(
        len(set(strings)) == 1 < len(strings) == n for (_, n), strings in groups.items()
    )
    expected = brute_force(sample_texts, 400)
    assert covered == {
        (i, offset)
        for i, _, spans, _ in expected
        for span in spans
        for offset in range(*span.values())
    }
