"""Prepare training tokens from raw documents: filter toxic text, deduplicate, mix sources, and tokenise.

Each stage takes a session, the input documents and the data directory. All but the last return rows from their
input with every column preserved, regardless of column names. Null text is treated as empty, a null source is a
separate source, null ids sort last, and empty input yields empty output. Identical rows are duplicates, of which the
second stage keeps one. Every stage processes very long texts without truncation, at a cost linear in their length.

Usage: `python corpus_pipeline.py DATA_FOLDER TARGET_FOLDER`, or pass the same arguments to spark-submit.
"""

import argparse
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolleyline.llm.byte_bpe import ByteBpe
from trolleyline.llm.corpus import filter_by_decisions, text_or_empty, materialise_table
from trolleyline.llm.exact_dedup import find_exact_duplicates
from trolleyline.llm.queries import (
    read_documents,
    build_standard_mix,
    fit_toxicity_model,
)
from trolleyline.llm.simhash import find_near_duplicates
from trolleyline.session import build_session
from trolleyline.sources.files import Files, list_file_versions, literal_path
from trolleyline.sources.publishing import publishing
from trolleyline.sources.tables import table_path
from trolleyline.workspace import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    return fit_toxicity_model(spark, sf_dir).reject_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return filter_by_decisions(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return filter_by_decisions(docs, find_near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights. Repeated documents keep their id."""
    return build_standard_mix(docs).documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id, source, token_ids, n_tokens, and whether the tokens decode to the original text."""
    return (
        ByteBpe.load()
        .round_trip(docs.select("doc_id", "source", text_or_empty().alias("text")))
        .selectExpr(
            "doc_id",
            "source",
            "ids AS token_ids",
            "bigint(size(ids)) AS n_tokens",
            "decoded = binary(text) AS round_trips",
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the output of the last stage.

    Each stage writes Parquet to a directory named after it, under `target` or the shared workspace by default, and the
    next stage reads it back. Output is published atomically, with a success marker that fingerprints its input files.
    Rerunning with the same target skips stages whose input is unchanged, so an interrupted run resumes where it left off.
    """
    target = target.rstrip("/") if target else new_folder(spark, "corpus")
    files = Files(spark, target)
    docs = read_documents(spark, sf_dir)
    file_versions_df = DataFrame.union(
        *(
            list_file_versions(spark, table_path(sf_dir, name))
            for name in ("documents", "labels")
        )
    )
    input_version = file_versions_df.select(F.bit_xor(F.xxhash64("*"))).first()[0]
    for name, stage in STAGES:
        output_path = f"{target}/{name}"
        success_marker = f"_SUCCESS-{sha256(str(input_version).encode()).hexdigest()}"
        with publishing(spark, target) as publication:
            if not files.exists(f"{output_path}/{success_marker}"):
                files.check_replaceable(output_path)
                materialise_table(
                    stage(spark, docs, sf_dir), staging_path := publication.new_folder()
                )
                files.write_text(f"{staging_path}/{success_marker}", "")
                publication.replace(output_path, staging_path)
        docs = spark.read.parquet(literal_path(output_path))
        input_version = files.names(output_path, hidden=True)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder of the documents and labels tables")
    parser.add_argument("target", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.target)
