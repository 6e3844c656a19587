"""The insults in these tests and their obfuscated forms are synthetic test data."""

import itertools
import math
import random
import re
import string
import zlib

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, corpus, random_text
from tests.support import make_df, read_rows, to_tuples
from trolleyline.llm import channel
from trolleyline.llm.deobfuscation import Deobfuscator
from trolleyline.llm.queries import read_documents, toxicity_scores
from trolleyline.llm.toxicity import THRESHOLD, ToxicityModel

LABEL_COLUMNS = "doc_id bigint, toxic int"
OBFUSCATIONS = {
    "idiot": [
        "1d10t",
        "I D I O T",
        "i.d.i.o.t",
        "idioooooot",
        "!d!ot",
        "1 d 1 0 t",
        "iiidd1000t",
        "id..iot",
    ],
    "moron": [
        "m0r0n",
        "m - o - r - o - n",
        "mooooron",
        "m*ron",
        "mo_ron",
        "m    o    r    o    n",
        "mmoorroonn",
    ],
    "stupid": [
        "$tup1d",
        "5 t u p i d",
        "stuupid",
        "stu pid",
        "s-t-u-p-1-d",
        "stu \r\n pid",
    ],
    "clown": ["c1own", "(lown", "cl0wwwwn", "c\nl\no\nw\nn"],
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = []
    labels = [(None, 1), (5, None), (10**6, 1)]
    for doc_id in range(2_000, 2_800):
        words = random_text(doc_id, rng.randint(5, 80)).split()
        is_toxic = doc_id % 4 == 0
        for insult in rng.sample([*OBFUSCATIONS], rng.randint(1, 2) * is_toxic):
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    return ToxicityModel.fit(
        corpus(spark, rows + EDGE_CASE_ROWS),
        make_df(spark, LABEL_COLUMNS, labels * 2),
        max_examples=600,
    )


def apply_to_texts(spark, column_fn, texts):
    result_df = corpus(spark, enumerate(texts)).select("doc_id", column_fn("text"))
    return [value for _, value in sorted(to_tuples(result_df))]


def test_obfuscated_words_are_restored_and_score_same_as_plain_words(spark, model):
    plain, obfuscated = zip(
        *(
            (f"the {word} ble", f"The {form} ble")
            for word in OBFUSCATIONS
            for form in OBFUSCATIONS[word]
        )
    )
    assert apply_to_texts(spark, model.deobfuscator.restore, obfuscated) == list(plain)
    scores = apply_to_texts(spark, model.score, obfuscated)
    assert scores == apply_to_texts(spark, model.score, plain)
    assert min(scores) >= THRESHOLD


def test_restores_words_with_multiple_doubled_letters_or_splits(spark, larger_dir):
    deobfuscator = Deobfuscator.fit(read_documents(spark, larger_dir))
    # Synthetic obfuscations where some deletions only lower the cost when applied together.
    cases = {
        "iiddiioott": "idiot",
        "ttrraasshh": "trash",
        "ssttuuppiidd": "stupid",
        "st up id": "stupid",
    }
    assert deobfuscator.restore_all([*cases]) == [*cases.values()]


def test_rejoins_word_split_next_to_homoglyph(model):
    # Synthetic obfuscations.
    assert model.deobfuscator.restore_all(["stup 1d", "m0 r0n"]) == ["stupid", "moron"]


def enumerate_decodings(text):
    """Yield (decoded text, symbols, channel cost) for each decoding. Assumes a letter follows every special character."""
    runs = [match[0] for match in re.finditer(r"([a-z01*])\1*|[^a-z01*]+", text)]
    run_shapes = "".join(
        str(min(len(run), 3)) if re.match("[a-z01*]", run) else " " for run in runs
    )

    def is_within_match(pattern, position):
        return any(
            match.start() <= position < match.end()
            for match in re.finditer(pattern, run_shapes)
        )

    def get_char_candidates(char):
        substitutions = [
            (letter, letter, channel.HOMOGLYPH_COST)
            for letter in channel.HOMOGLYPHS.get(char, "")
        ]
        return (
            [(char, " ", channel.LITERAL_SIGN_COST), *substitutions]
            if substitutions
            else [(char, char, 0)]
        )

    choices = []
    for position, run in enumerate(runs):
        if run_shapes[position] == " ":
            cost = (
                channel.PATTERN_COST
                if is_within_match(r"\b1( 1){2,}\b", position)
                else channel.WORD_BREAK_COST
            )
            choices.append(
                [
                    (run, " ", 0),
                    ("", "", cost + channel.WIDTH_COST * math.log2(len(run))),
                ]
            )
        else:
            cost = (
                channel.PATTERN_COST
                if is_within_match("3|222+", position)
                else channel.DOUBLING_COST
            )
            choices += [get_char_candidates(run[0])] + [
                [*get_char_candidates(run[0]), ("", "", cost)]
            ] * (min(len(run), 3) - 1)
    for path in itertools.product(*choices):
        decoded, symbols, costs = zip(*path)
        yield "".join(decoded), "".join(symbols), sum(costs)


def test_restored_text_is_most_likely_decoding(model):
    def source_cost(symbols):
        symbol_ids = [
            " abcdefghijklmnopqrstuvwxyz".index(symbol) for symbol in f"   {symbols}   "
        ]
        return sum(
            ngram_costs[tuple(symbol_ids[start : start + 4])]
            for start in range(len(symbol_ids) - 3)
        )

    # Synthetic words with random corruptions.
    rng = random.Random(4)
    texts = []
    ngram_costs = model.deobfuscator.costs.reshape([channel.N_SYMBOLS] * 4).astype(
        float
    )
    for word in rng.choices([*OBFUSCATIONS, "an on", "the", "ing"], k=300):
        repeats = rng.choice([[1], [1, 2, 2], [1, 1, 1, 3, 7]])
        gaps = rng.choice([[""], ["", "", " ", "..", "\n", " " * 9]])
        letters = (
            rng.choice(
                [letter] * 3 + [{"i": "1", "o": "0", "u": "*"}.get(letter, letter)]
            )
            for letter in word
        )
        text = "".join(
            char * rng.choice(repeats) + rng.choice(gaps) * char.isalpha()
            for char in letters
        )
        texts.append(text.strip(" .\n"))
    for text, restored in zip(texts, model.deobfuscator.restore_all(texts)):
        costs = [
            (channel_cost + source_cost(symbols), decoded)
            for decoded, symbols, channel_cost in enumerate_decodings(text)
        ]
        assert min(
            cost for cost, decoded in costs if decoded == restored
        ) == pytest.approx(min(costs)[0])


def test_restore_all_matches_single_search_over_full_text(model):
    def decode_full_text(text):
        lattice = channel.Lattice.of([text])
        return lattice.read(
            np.array(
                model.deobfuscator._search(lattice, 0, len(lattice.kinds), state=0)
            )
        )[0]

    # Synthetic prose with random corruptions, plus texts made only of digits, punctuation and single letters.
    rng, texts = random.Random(2), []
    for seed in range(400):
        text, unchanged_weight = (
            f"{random_text(seed, 4)} {rng.choice([*OBFUSCATIONS])} {random_text(-seed, 2)}",
            rng.choice([5, 20, 99]),
        )
        char_variants = (
            (char, char * 2, f"{char} ", f"{char}.\n", "1") for char in text
        )
        texts.append(
            "".join(
                rng.choices(variants, (unchanged_weight, 6, 3, 1, 1))[0]
                for variants in char_variants
            )
        )
        texts += [
            rng.randbytes(20).hex(),
            "".join(rng.choices("qxz**1!( \n", k=rng.randrange(12))),
        ]
    assert model.deobfuscator.restore_all(texts) == [*map(decode_full_text, texts)]


def test_long_character_runs_collapse_to_few_lattice_positions(model):
    texts = ["m" + "*" * 200_000 + "ron", ("\n" * 50_000).join("idiot")]
    assert len(channel.Lattice.of(texts).kinds) < 50
    assert model.deobfuscator.restore_all(texts) == ["moron", "idiot"]


def test_restore_preserves_plain_text_numbers_and_punctuation(spark, model):
    texts = [
        random_text(1, 500),
        "the 1000 on 3.14, an 1 2 3!",
        "stupid! moron!!! the",
        "日本語 — привет",
        "",
    ]
    texts += ["the\nan,\n\non", "an i", "d", "i", "o", "t on"]
    assert apply_to_texts(spark, model.deobfuscator.restore, [*texts, None]) == [
        *texts,
        "",
    ]


def test_keeps_edge_case_rows_and_rejects_long_text_with_toxic_ending(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, random_text(1, 60_000) + " 1d10t, m o r o n, stuuupid"),
    ]
    retained_ids = to_tuples(model.reject_toxic(corpus(spark, rows)).select("doc_id"))
    assert len(retained_ids) == len(EDGE_CASE_ROWS) and (1,) not in retained_ids


def test_detects_less_frequent_insults_in_large_vocabulary(spark):
    # Synthetic insults of four terms each. The last 100 appear in fewer training examples than the rest.
    rng = random.Random(3)
    insults = ["".join(rng.sample(string.ascii_lowercase, 8)) for _ in range(700)]
    endings = insults * 6 + insults[:600] + [""] * 12_000
    rows = [
        (doc_id, f"{random_text(doc_id, 8)} {ending}")
        for doc_id, ending in enumerate(endings)
    ]
    labels = [(doc_id, int(bool(ending))) for doc_id, ending in enumerate(endings)]
    model = ToxicityModel.fit(
        corpus(spark, rows), make_df(spark, LABEL_COLUMNS, labels)
    )
    clean_score, *toxic_scores = apply_to_texts(
        spark,
        model.score,
        [f"{random_text(10**6, 8)} {ending}" for ending in ["", *insults]],
    )
    assert clean_score < THRESHOLD
    assert sum(score < THRESHOLD for score in toxic_scores) == 0


@pytest.mark.parametrize(
    "rows, labels", [([], []), ([(1, "calm"), (2, None)], [(1, 0), (2, 0)])]
)
def test_model_trained_without_toxic_examples_rejects_nothing(spark, rows, labels):
    model = ToxicityModel.fit(
        corpus(spark, rows), make_df(spark, LABEL_COLUMNS, labels)
    )
    assert to_tuples(model.reject_toxic(corpus(spark, []))) == []
    assert all(
        0 <= score < THRESHOLD
        for score in apply_to_texts(spark, model.score, ["1d10t", "", None])
    )


def test_toxicity_scores_are_accurate_on_held_out_set_without_label_leakage(
    spark, larger_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(larger_dir, "labels")
    }
    flipped_labels = [
        (doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in true_labels.items()
    ]
    make_df(spark, LABEL_COLUMNS, flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")

    result = to_tuples(toxicity_scores(spark, str(tmp_path)))
    assert all(
        held_out == is_held_out(i) and prediction == (score >= 0.7)
        for i, held_out, score, prediction in result
    )
    outcomes = [
        (true_labels[i], prediction)
        for i, held_out, _, prediction in result
        if held_out and i in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.8
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.95
