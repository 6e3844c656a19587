import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from tests.llm.support import EDGE_CASE_ROWS, corpus
from tests.support import assert_same_rows, make_df, to_tuples
from trolleyline.llm.byte_bpe import BUCKET_LENGTHS, RANKS_FILE, SPLIT_PATTERN, ByteBpe
from trolleyline.llm.queries import token_digests

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def ranks_path(name=RANKS_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoder(name=RANKS_FILE):
    lines = map(bytes.split, ranks_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def edge_case_texts():
    rng = random.Random(1)
    alphabet = [
        *"aeinst AEZ019'.-_=\n\t\r\x0b\x1c\x85\u00a0\u2028é٣Ⅷ²日\u0301🙂",
        "'s",
        "'ll",
        "  ",
        "<|endoftext|>",
    ]
    yield from (
        "".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(500)
    )
    for length in (*BUCKET_LENGTHS, 5_000):
        for extra in (0, 1):
            yield from (char * (length + extra) for char in "a -0")
            yield "".join(rng.choices("etaoinshr", k=length + extra))


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, name):
    tokenizer = ByteBpe.load(str(ranks_path(name)))
    encode = load_tiktoken_encoder(name)
    rows = [*enumerate(edge_case_texts()), *EDGE_CASE_ROWS]
    encoded_df = corpus(spark, rows).select(
        "text", tokenizer.encode("text").alias("ids")
    )
    result = to_tuples(encoded_df.withColumn("decoded", tokenizer.decode("ids")))
    assert len(result) == len(rows)
    for text, ids, decoded in result:
        assert ids == encode(text or "")
        assert decoded == (text or "").encode()


def test_merges_leftmost_lowest_rank_pair_first(spark):
    tokenizer = ByteBpe(
        SINGLE_BYTE_RANKS | {b"aa": 256, b"bc": 257, b"ab": 258, b"xyz": 260}, r"\S+"
    )
    texts_df = make_df(spark, "text string", zip(["aaa", "abc", "abab", "xyz", "xyzz"]))
    expected = [[256, 97], [97, 257], [258, 258], [260], [120, 121, 122, 122]]
    assert to_tuples(texts_df.select(tokenizer.encode("text"))) == list(zip(expected))


def test_unknown_token_ids_decode_to_null(spark):
    ids_df = make_df(
        spark,
        "ids array<int>",
        zip([[104, 300], [], None, [299], [-1], [10**6], [None]]),
    )
    decoded_df = ids_df.select(ByteBpe(SINGLE_BYTE_RANKS | {b"ey": 300}).decode("ids"))
    assert to_tuples(decoded_df) == list(
        zip([b"hey", b"", None, None, None, None, None])
    )


def test_very_long_piece_round_trips(spark):
    tokenizer, text = ByteBpe.load(), "ab" * 150_000
    assert to_tuples(
        corpus(spark, [(1, text)]).select(tokenizer.decode(tokenizer.encode("text")))
    ) == [(text.encode(),)]


def test_single_pass_round_trip_matches_encode_then_decode(spark):
    tokenizer = ByteBpe(SINGLE_BYTE_RANKS | {b"th": 256})
    docs_df = corpus(spark, EDGE_CASE_ROWS)
    two_step_df = docs_df.withColumn("ids", tokenizer.encode("text")).withColumn(
        "decoded", tokenizer.decode("ids")
    )
    assert_same_rows(tokenizer.round_trip(two_step_df), two_step_df)


def test_empty_corpus(spark):
    assert to_tuples(ByteBpe(SINGLE_BYTE_RANKS).round_trip(corpus(spark, []))) == []
    assert (
        to_tuples(corpus(spark, []).select(ByteBpe(SINGLE_BYTE_RANKS).encode("text")))
        == []
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_job_matches_tiktoken(spark, sample_dir, sample_texts):
    encode, expected = load_tiktoken_encoder(), []
    for doc_id, text in sample_texts:
        ids = encode(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(token_digests(spark, sample_dir), expected)
