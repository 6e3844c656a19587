"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
import regex

from tests.llm.support import EDGE_CASE_ROWS, corpus, random_text
from tests.support import assert_same_rows, to_tuples
from trolleyline.llm.personal_data import (
    MAX_DISCLOSURE,
    CONTEXT_WINDOW,
    TERM_PATTERN,
    sanitise,
)
from trolleyline.llm.queries import personal_data_spans


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(float, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_mentions(text):
    return [
        (kind, match)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def brute_force(rows):
    for doc_id, text in rows:
        mentions = find_mentions(text)
        counts = Counter(kind for kind, _ in mentions)
        serialised_spans = ",".join(
            f"{kind}:{match.start()}:{match.end()}" for kind, match in mentions
        )
        yield doc_id, *(counts[kind] for kind in REFERENCE_DETECTORS), hashlib.sha256(
            serialised_spans.encode()
        ).hexdigest()


def reference_term_spans(rows):
    """Yield spans of non-entity terms whose mutual information with an entity in the same text meets the threshold."""
    terms = [
        {word.lower() for word in regex.findall(TERM_PATTERN, text)} for _, text in rows
    ]
    entities = [
        {match[0].lower() for _, match in find_mentions(text)} for _, text in rows
    ]
    term_doc_freq, entity_doc_freq = (
        Counter(item for items in sets for item in items) for sets in (terms, entities)
    )
    cooccurrence = Counter()
    for _, text in rows:
        max_proximity = Counter()
        for (_, entity), word in itertools.product(
            find_mentions(text), regex.finditer(TERM_PATTERN, text)
        ):
            pair = entity[0].lower(), word[0].lower()
            gap = max(word.start() - entity.end(), entity.start() - word.end(), 0)
            max_proximity[pair] = max(max_proximity[pair], 1 - gap / CONTEXT_WINDOW)
        cooccurrence.update(max_proximity)

    def is_disclosure_risk(entity, term):
        if not cooccurrence[entity, term]:
            return False
        mutual_information = math.log(
            cooccurrence[entity, term]
            * len(rows)
            / (term_doc_freq[term] * entity_doc_freq[entity])
        )
        information_content = -math.log(entity_doc_freq[entity] / len(rows))
        return mutual_information >= MAX_DISCLOSURE * information_content

    for (doc_id, text), doc_entities in zip(rows, entities):
        entity_spans = [match.span() for _, match in find_mentions(text)]
        for word in regex.finditer(TERM_PATTERN, text):
            if any(
                is_disclosure_risk(entity, word[0].lower()) for entity in doc_entities
            ):
                if not any(
                    start <= word.start() and word.end() <= end
                    for start, end in entity_spans
                ):
                    yield doc_id, f"term:{word.start()}:{word.end()}"


def test_detected_entities_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        *"ab_%@@..--+ ()é🙂\n0159",
        "256",
        "10.0.",
        "x.org",
        "4111 1111-1111 1111",
        "+44 20 7946 0",
        "1.2.3.4",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1_500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4"]
    texts += ["0" * 400 + ".1.1.1", "1 " * 20_000, "a@b" + ".c" * 9_000]
    rows = [
        *enumerate(texts, 2_000),
        (1, "x@y.zz"),
        (1, "x@y.zz"),
        (None, "at 10.0.0.1"),
        *EDGE_CASE_ROWS,
    ]
    corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        personal_data_spans(spark, str(tmp_path)).drop("spans"), brute_force(rows)
    )


def test_identifying_terms_are_generalised_or_redacted(spark):
    texts = [
        "Zbigniew the harpist 🙂 is at zb@mail.example\ufeff or 10.0.0.7, once",
        "Ask zb@mail.example for the Harpist, ZBIGNIEW",
        "call +4222222222222 now",
        None,
        *(f"the harbour is at once for {random_text(seed, 3)}" for seed in range(60)),
    ]
    sanitised = [
        text
        for _, _, text in to_tuples(
            sanitise(corpus(spark, enumerate(texts))).orderBy("doc_id")
        )
    ]
    assert sanitised[:4] == [
        "[REMOVED] the har* 🙂 is at [EMAIL]\ufeff [REMOVED] [IP], once",
        "[REMOVED] [EMAIL] for the Har*, [REMOVED]",
        "[REMOVED] [PHONE][CARD] [REMOVED]",
        "",
    ]
    assert sanitised[4:] == texts[4:]


@pytest.mark.parametrize("n_rows", [1, 3])
def test_masks_name_and_entity_unique_to_one_document(spark, n_rows):
    # The names, email address and card number are synthetic.
    pii_rows = [
        (1, "write to Quillfeather at qf@mail.example"),
        (2, "Harbottle is at 4111 1111 1111 1111"),
    ]
    clean_rows = [
        (doc_id, "the harbour is at hand, write to it") for doc_id in range(3, 60)
    ]
    result = sanitise(corpus(spark, pii_rows * n_rows + clean_rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        result,
        [(1, "write to [REMOVED] at [EMAIL]"), (2, "Har* is at [CARD]")] * n_rows
        + clean_rows,
    )


def test_duplicate_long_texts_with_many_entities(spark):
    text = (
        " ".join(f"é user{i}@mail.example" for i in range(20_000)) + " " + "a" * 200_000
    )
    result = to_tuples(
        sanitise(corpus(spark, [(1, text), (2, text), (3, "é aaa")])).filter(
            "doc_id < 3"
        )
    )
    assert [(len(spans), sanitised) for _, spans, sanitised in result] == [
        (20_001, "é [EMAIL] " * 20_000 + "aaa*")
    ] * 2


def test_rare_term_outside_context_window_is_kept_unless_it_cooccurs_elsewhere(spark):
    filler = "the harbour " * 50
    texts = [
        f"Pellucid {filler}Quillfeather {filler}qf@mail.example",
        *["Quillfeather qf@mail.example"] * 3,
    ]
    result = sanitise(
        corpus(spark, enumerate(texts + [f"{filler} quiet"] * 200))
    ).filter("doc_id = 0")
    assert result.first().text == f"Pellucid {filler}Qui* {filler}[EMAIL]"


def test_join_size_is_linear_in_address_count_and_no_checkpoint_files_remain(
    spark, largest_join
):
    addresses = [f"someone{i}@mail.example" for i in range(10_000)]
    texts = [
        " write to us today at ".join(addresses),
        *(f"write to us today at {address}" for address in addresses),
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    result = sanitise(corpus(spark, enumerate(texts)))
    assert result.filter("doc_id = 0").first().text == " write to us today at ".join(
        ["[EMAIL]"] * 10_000
    )
    assert largest_join() < 40 * len(addresses)
    assert set(checkpoint_dir.rglob("*.parquet")) <= files_before


def test_empty_corpus(spark):
    assert to_tuples(sanitise(corpus(spark, []))) == []


def test_job_matches_brute_force_and_runs_natively(
    spark, sample_dir, sample_texts, assert_native
):
    result = to_tuples(personal_data_spans(spark, sample_dir))
    assert_same_rows([row[:-1] for row in result], brute_force(sample_texts))
    term_spans = [
        (row[0], span)
        for row in result
        for span in row[-1].split(",")
        if span.startswith("term")
    ]
    assert term_spans
    assert_same_rows(term_spans, reference_term_spans(sample_texts))
    assert_native(lambda: personal_data_spans(spark, sample_dir))
