"""The insults in these tests are synthetic test data."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import test_exact_dedup, test_simhash
from tests.llm.support import EDGE_CASE_ROWS, corpus, replace_random_words, random_text
from tests.llm.test_byte_bpe import load_tiktoken_encoder
from tests.support import SimulatedCrash, assert_same_rows, to_tuples

COLUMNS = "doc_id bigint, text string, source string"
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, sample_texts, target
):
    tokens = corpus_pipeline.run(spark, sample_dir, target).toArrow()
    tables = [pq.read_table(f"{target}/{name}") for name in list(STAGES)[:-1]]
    assert all(
        table.column_names == pq.read_schema(f"{sample_dir}/documents.parquet").names
        for table in tables
    )
    clean, exact_deduped, near_deduped, mixed = (
        to_tuples(table.select(["doc_id", "text"])) for table in tables
    )

    assert set(clean) < set(sample_texts) and len(clean) > 0.85 * len(sample_texts)
    assert not any("idiot" in text and "moron" in text for _, text in clean)
    assert sorted(dict(exact_deduped)) == sorted(
        row[0] for row in test_exact_dedup.brute_force(clean) if row[3]
    )
    assert sorted(dict(near_deduped)) == sorted(
        {row[2] for row in test_simhash.brute_force(exact_deduped)}
    )
    assert set(mixed) < set(near_deduped) and len(set(mixed)) < len(mixed)
    words_before, words_after = (
        sum(len(text.split()) for _, text in rows) for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(words_before, rel=0.02)
    encode = load_tiktoken_encoder()
    expected = [(doc_id, encode(text), True) for doc_id, text in mixed]
    assert_same_rows(tokens.select(["doc_id", "token_ids", "round_trips"]), expected)


@pytest.mark.parametrize("name", STAGES)
@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_stage_handles_empty_and_edge_case_input(spark, sample_dir, name, rows):
    docs = corpus(spark, [(*row, None) for row in rows], COLUMNS)
    result = STAGES[name](spark, docs, sample_dir).toArrow()
    duplicates = [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\v\f"),
        (None, None),
        (1009, random_text(3, 120)),
    ]
    retained_by_stage = {
        "exact_dedup": duplicates[2],
        "simhash_near_dedup": duplicates[0],
    }
    if name in retained_by_stage and rows:
        rows = [row for row in rows if row not in duplicates] + [
            retained_by_stage[name],
            duplicates[-1],
        ]
    assert_same_rows(result.select(["doc_id"]), [row[:1] for row in rows])
    assert name == "byte_bpe" or result.column_names == docs.columns


def test_keeps_one_document_per_near_duplicate_cluster(spark, sample_dir):
    rng = random.Random(3)
    page = random_text(1, 20_000)
    rows = [
        (5, page, "a"),
        (3, page.upper().replace("Ë", "ë").replace("Ñ", "ñ"), "b"),
        (9, replace_random_words(rng, page), "a"),
    ]
    docs = corpus(spark, [*rows, (7, random_text(2), "a")], COLUMNS)
    assert_same_rows(
        corpus_pipeline.drop_near_copies(spark, docs, sample_dir).select("doc_id"),
        [(3,), (7,)],
    )


def test_run_resumes_from_failed_stage_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    def make_stub_stage(name):
        def stage(spark, docs, sf_dir):
            called_stages.append(name)
            if called_stages == list(STAGES)[:4] and not finished_once:
                raise SimulatedCrash
            return docs.filter(f"doc_id != {list(STAGES).index(name)}")

        return name, stage

    def run_pipeline(n_documents=None):
        if n_documents:
            for table in ("documents", "labels"):
                spark.range(n_documents).toDF("doc_id").write.parquet(
                    f"{tmp_path}/{table}.parquet", "overwrite"
                )
        called_stages.clear()
        return sorted(
            to_tuples(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/target"))
        )

    called_stages, finished_once = [], False
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_stub_stage, STAGES)])
    with pytest.raises(SimulatedCrash):
        run_pipeline(6)
    assert run_pipeline() == [(5,)] and called_stages == list(STAGES)[3:]
    finished_once = True
    assert run_pipeline() == [(5,)] and called_stages == []
    assert run_pipeline(7) == [(5,), (6,)] and called_stages == list(STAGES)
