import math
import random
import re
from collections import Counter

import pytest

from tests.llm.support import EDGE_CASE_ROWS, ascii_lower, corpus, random_text
from tests.support import assert_same_rows, to_tuples
from trolleyline.llm.license_templates import TEMPLATES, Template
from trolleyline.llm.licenses import MIN_SCORE, SLACK, WORD_PATTERN, scan_licenses
from trolleyline.llm.queries import license_labels

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def brute_force(rows):
    for doc_id, text in rows:
        words = re.findall(WORD_PATTERN, ascii_lower(text))
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def scan_matches(spark, texts, *args):
    scanned = to_tuples(
        scan_licenses(corpus(spark, enumerate(texts)), *args).orderBy("doc_id")
    )
    return [matches for *_, matches in scanned]


def test_finds_every_occurrence_of_base_phrases(spark, tmp_path):
    texts = [
        "CC-BY-NC cc cc by nc by nc",
        "Under\nthe (MIT) license; APACHE License, Version 2.0",
        "mit license, license version 2",
        "under a mit license, under the mit licenseé, apache license version 20, cc by\u00a0nc, cc by",
        "cc by nc " * 5_000 + random_text(1, 20_000) + " under the MIT License",
    ]
    rows = [
        *enumerate(texts),
        (7, "cc by nc"),
        (7, "cc by nc"),
        (None, "a cc_by_nc"),
        *EDGE_CASE_ROWS,
    ]
    corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        license_labels(spark, str(tmp_path)).drop("labels", "score"), brute_force(rows)
    )


def test_each_template_matches_its_own_text_with_full_score(spark):
    matches_per_doc = scan_matches(
        spark,
        [
            f"{random_text(1)} {template.text} {random_text(2)}"
            for template in TEMPLATES
        ],
    )
    for template_id, (template, matches) in enumerate(
        zip(TEMPLATES, matches_per_doc, strict=True)
    ):
        assert {match["label"] for match in matches} == {template.label}
        assert [
            match["score"] for match in matches if match["template"] == template_id
        ] == [1.0]


def test_classifies_short_notices(spark):
    notices = {
        "MIT License": {"mit"},
        "Released under GPLv3": {"gpl-3"},
        "LGPL v2.1 or AGPL version 3": {"lgpl-2.1", "agpl-3"},
        "CC BY 3.0": {"cc-by"},
        "CC BY-NC-ND 4.0": {"cc-by-nc-nd"},
        "https://creativecommons.org/licenses/by-nc-sa/2.5/": {"cc-by-nc-sa"},
        "SPDX-License-Identifier: MIT OR GPL-3.0": {"mit", "gpl-3"},
        "Alumni of MIT or ISC, cc by post": set(),
    }
    assert [
        {match["label"] for match in matches}
        for matches in scan_matches(spark, notices)
    ] == list(notices.values())


def reference_matches(texts):
    """Yield the expected matches by checking every template at every word position of every text."""
    docs = [re.findall(WORD_PATTERN, ascii_lower(text)) for text in texts]
    doc_freq = Counter(word for words in docs for word in set(words))

    def sum_idf(words):
        return sum(
            1 + math.log((len(docs) + 1) / (doc_freq[word] + 1)) for word in words
        )

    for template_id, template in enumerate(TEMPLATES):
        parts = [
            re.findall(WORD_PATTERN, ascii_lower(part))
            for part in re.split(r"[][]", template.text)
        ]
        template_words, phrases = sum(parts, []), [
            (len(sum(parts[:i], [])), parts[i]) for i in range(1, len(parts), 2)
        ]
        offset, anchor = max(phrases, key=lambda phrase: round(sum_idf(phrase[1]), 9))
        for doc_id, words in enumerate(docs):
            for start in (
                i for i in range(len(words)) if words[i : i + len(anchor)] == anchor
            ):
                excerpt = words[
                    max(start - offset - SLACK, 0) : start
                    - offset
                    + len(template_words)
                    + SLACK
                ]
                score = sum_idf(set(template_words) & set(excerpt)) / sum_idf(
                    set(template_words)
                )
                if score >= MIN_SCORE and all(
                    f" {' '.join(phrase)} " in f" {' '.join(excerpt)} "
                    for _, phrase in phrases
                ):
                    yield doc_id, start, template.label, template_id, score


def test_noisy_notices_match_reference_scan(spark):
    # Generate synthetic notices with random word deletions and insertions.
    rng, texts = random.Random(6), []
    for _ in range(400):
        words = " ".join(
            template.text
            for template in rng.sample(TEMPLATES[:40] + TEMPLATES[-40:], 2)
        ).split()
        word_variants = (
            [word, "", f"{word} {random_text(len(texts), 3)}"] for word in words
        )
        texts.append(
            " ".join(rng.choices(variants, [20, 2, 1])[0] for variants in word_variants)
        )
    actual = [
        (doc_id, *match.values())
        for doc_id, matches in enumerate(scan_matches(spark, texts))
        for match in matches
    ]
    assert_same_rows(actual, reference_matches(texts))


def test_optional_words_may_vary_but_key_phrases_must_match(spark):
    template = Template(
        "own",
        "you may freely [redistribute this artefact] if you also [keep the notice] intact",
    )
    exact, with_insertion, reworded, missing_phrase, distant_phrase, phrases_only = (
        scan_matches(
            spark,
            [
                "Well, you may freely redistribute this artefact if you also keep the notice intact.",
                "You may freely redistribute this artefact, dear reader, if you also keep the notice intact.",
                "You may redistribute this artefact if you keep the notice intact.",
                "You may freely redistribute this artefact if you also drop the notice intact.",
                f"You may freely redistribute this artefact if you also {random_text(1)} keep the notice intact.",
                "Never redistribute this artefact or keep the notice.",
            ],
            [template],
        )
    )
    assert exact == [{"word": 10, "label": "own", "template": 0, "score": 1.0}]
    assert [match["score"] for match in with_insertion] == [1.0]
    assert 0.6 < reworded[0]["score"] < 1
    assert missing_phrase == distant_phrase == phrases_only == []


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(corpus(spark, []), [Template("own", "no brackets")])


def test_empty_corpus(spark):
    assert scan_matches(spark, []) == []


def test_job_matches_brute_force_adds_labels_and_runs_natively(
    spark, sample_dir, sample_texts, assert_native
):
    result = license_labels(spark, sample_dir).toArrow()
    assert_same_rows(result.drop(["labels", "score"]), brute_force(sample_texts))
    texts = dict(sample_texts)
    for row in result.to_pylist():
        assert row["base_labels"] in row["labels"]
        assert ("gpl-3" in row["labels"]) == (
            "GNU General Public License, version 3" in texts[row["doc_id"]]
        )
        assert 0.6 <= row["score"] <= 1 if row["labels"] else row["score"] == 0
    assert_native(lambda: license_labels(spark, sample_dir))
