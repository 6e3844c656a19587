"""Queries that run each corpus operator over the full tables in a data directory and return compact, comparable results.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) and `embeddings`
(vec_id, embedding, label).
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolleyline.llm import personal_data, quality, toxicity
from trolleyline.llm.byte_bpe import ByteBpe
from trolleyline.llm.corpus import text_or_empty
from trolleyline.llm.decision_lists import DecisionList
from trolleyline.llm.embedding_dedup import find_near_duplicate_vectors
from trolleyline.llm.exact_dedup import find_exact_duplicates
from trolleyline.llm.language_model import score_documents
from trolleyline.llm.license_templates import TEMPLATES, Template
from trolleyline.llm.licenses import scan_licenses
from trolleyline.llm.manifest import Manifest
from trolleyline.llm.mixing import CorpusMix, cyclic_weights, mix_sources
from trolleyline.llm.repeats import remove_repeats, find_repeat_groups
from trolleyline.llm.simhash import find_near_duplicates
from trolleyline.llm.spelling import find_variant_groups, word_occurrences
from trolleyline.sources.tables import repartition_for_parsing

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)

# Licence phrases for which every occurrence is reported.
BASE_PHRASES = (
    Template("mit", "[under the mit license]"),
    Template("apache-2", "[apache license version 2]"),
    Template("cc-by-nc", "[cc by nc]"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if there are too few files to use all cores."""
    return repartition_for_parsing(read_corpus_table(spark, data_dir))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the documents, holding out one third of the labels."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_in_fold(1, of=3)
    )
    return toxicity.ToxicityModel.fit(read_documents(spark, data_dir), train_labels)


def build_standard_mix(docs: DataFrame) -> CorpusMix:
    """Build a mix with the same word count as `docs`, using SOURCE_WEIGHTS and at most three epochs per source."""
    return mix_sources(docs, partial(cyclic_weights, cycle=SOURCE_WEIGHTS))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its predicted class, and whether its label was held out of training."""
    score = fit_toxicity_model(spark, data_dir).score(text_or_empty()).alias("score")
    scores = read_documents(spark, data_dir).select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), score
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, returning the removed size and spans, and the remainder with its digest."""
    return remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
        "kept AS kept_bytes",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of each maximal repeat of at least 400 bytes, with its length and occurrence count."""
    return find_repeat_groups(read_documents(spark, data_dir))


def token_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded bytes."""
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    return (
        ByteBpe.load(ranks_path)
        .round_trip(texts, packed=True)
        .selectExpr(
            "doc_id",
            "length(ids) DIV 4 AS n_tokens",
            "sha2(ids, 256) AS ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
        )
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, and the spans of the entities and of the terms that disclose them."""

    def format_spans_sql(kinds: tuple[str, ...]) -> str:
        return f"array_join(transform(concat({', '.join(kinds)}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    spans_by_kind = personal_data.sanitise(
        read_corpus_table(spark, data_dir)
    ).selectExpr(
        "doc_id",
        *(
            f"filter(spans, span -> span.kind = '{kind}') AS {kind}"
            for kind in personal_data.KINDS
        ),
    )
    entity_kinds = tuple(detector.kind for detector in personal_data.DETECTORS)
    return spans_by_kind.selectExpr(
        "doc_id",
        *(f"bigint(size({kind})) AS n_{kind}" for kind in entity_kinds),
        f"sha2({format_spans_sql(entity_kinds)}, 256) AS base_sha256",
        f"{format_spans_sql(personal_data.KINDS)} AS spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the standard mix, along with its source's size and target."""
    return build_standard_mix(read_corpus_table(spark, data_dir)).allocation()


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges to same-label vectors with cosine similarity >= 0.93, and its connected component."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models, trained with one seventh held out."""
    result = score_documents(
        read_documents(spark, data_dir), is_training=~_in_fold(2, of=7)
    )
    return result.scores.selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        f"{result.training.tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component, linked at Hamming distance <= 2."""
    return find_near_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, the positions of base phrase matches, and its best match score."""

    def format_labels_sql(matches_col: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_col}.label)), ',')"

    scanned = scan_licenses(
        read_corpus_table(spark, data_dir), BASE_PHRASES + TEMPLATES
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        f"{format_labels_sql('base')} AS base_labels",
        f"{format_labels_sql('matches')} AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics, whether it fails a base rule, whether it is kept, and the matching rule."""
    docs = read_documents(spark, data_dir)
    rules = quality.learn_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    return quality.apply_quality_rules(docs, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~DecisionList(quality.BASE_RULES, default=True).verdict()).alias(
            "base_failed"
        ),
        "kept",
        "rule",
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each quality rule's position, coverage and agreement with a held-out third of the labels."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_held_out = _in_fold(1, of=3)
    return quality.build_rule_report(
        docs,
        labels.filter(is_held_out),
        quality.learn_rules(docs, labels.filter(~is_held_out)),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word to a much more frequent word at edit distance 1, and to the root of that chain of mappings."""
    return find_variant_groups(word_occurrences(read_documents(spark, data_dir)))


def verify_copy(docs: DataFrame, received: DataFrame) -> DataFrame:
    """Verify `received` against the manifest of `docs`, returning each document's leaf, proof digest and result."""
    return (
        Manifest.build(docs)
        .verify(received)
        .selectExpr(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "sha2(array_join(proof.siblings, ''), 256) AS proof_sha256",
            "folded_root",
            "verified",
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of doc_id as a string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
