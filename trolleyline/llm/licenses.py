"""Licence detection with a positional inverted index of rare words, using only DataFrame functions.

Each template word is weighted by its inverse document frequency (IDF) over the corpus. The index holds postings
(template and offset) for the highest-IDF words of each template's most selective key phrase. Each file's words are
looked up in the index, and the postings are intersected to find candidate start positions. Only these candidates
are checked for the required key phrases and scored. The indexed words are themselves required, so the index
produces no false negatives.

The texts are read once and never shuffled. Only the templates, which the caller holds in memory, are broadcast.
"""

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolleyline.llm.corpus import select_keyed_texts, materialise_table
from trolleyline.llm.license_templates import TEMPLATES, Template

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maximum number of indexed words per template. Each must have at least half the IDF of the rarest.
N_RARE_WORDS = 3
# Maximum shift, in words, that insertions and deletions may cause between the indexed phrase and the rest of a template.
SLACK = 8
MIN_SCORE = 0.6

_TEMPLATES_SCHEMA = (
    "array<struct<template: int, label: string, wording: array<string>, "
    "phrases: array<struct<phrase_start: int, phrase: array<string>>>>>"
)
_MATCHES_SCHEMA = (
    "array<struct<word: bigint, label: string, template: int, score: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return doc_id, n_words and all licence `matches`, ordered by position, for each input row.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Each match has `word`
    (the zero-based position of its indexed key phrase), `label`, `template` (its index in `templates`) and `score`
    (the IDF-weighted fraction of the template's words found there, at least `min_score`).
    Null and empty texts have no words and no matches. Duplicate rows and rows with null ids each get the result for
    their own text. Time and memory are linear in the length of a text.
    """
    parsed_templates = [
        _parse_template(template_id, template)
        for template_id, template in enumerate(templates)
    ]
    vocabulary = sorted(
        {word for template in parsed_templates for word in template["wording"]}
    )
    files = materialise_table(_tokenise_files(docs, vocabulary))

    templates_df = _table(docs.sparkSession, parsed_templates)
    idf = materialise_table(_compute_idf(files, templates_df))
    postings = materialise_table(_build_inverted_index(templates_df, idf))
    rare_words = sorted({row.word for row in postings.select("word").collect()})
    candidate_files = files.filter(
        F.exists("present", lambda word: word.isin(rare_words))
    ).select("doc", "words")

    verified = _verify_candidates(
        _intersect_postings(candidate_files, postings),
        candidate_files,
        _with_idf_weights(templates_df, idf),
    )
    match = F.struct(
        F.col("at").cast("bigint").alias("word"), "label", "template", "score"
    )
    matches = (
        verified.filter(F.col("score") >= min_score)
        .groupBy("doc")
        .agg(F.collect_set(match).alias("matches"))
    )
    return files.join(matches, "doc", "left").selectExpr(
        "doc.doc_id",
        "n_words",
        f"coalesce(sort_array(matches), cast(array() AS {_MATCHES_SCHEMA})) AS matches",
    )


def _parse_template(template_id: int, template: Template) -> dict:
    """Parse a template into its words and its key phrases with their offsets."""
    lowercased = template.text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    template_words, phrases = [], []
    for index, segment in enumerate(
        re.split(r"\[(.*?)\]", lowercased, flags=re.DOTALL)
    ):
        words = re.findall(WORD_PATTERN, segment)
        if index % 2 and words:
            phrases.append({"phrase_start": len(template_words), "phrase": words})
        template_words += words
    if not phrases:
        raise ValueError(
            f"A template of {template.label} has no key phrase in square brackets"
        )
    return {
        "template": template_id,
        "label": template.label,
        "wording": template_words,
        "phrases": phrases,
    }


def _table(spark: SparkSession, records: list[dict]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(records)), _TEMPLATES_SCHEMA))
    )


def _tokenise_files(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Split each file into `words`, blanking out-of-vocabulary ones. `present` holds the distinct non-blank words."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    masked_words = F.transform(
        words, lambda word: F.when(word.isin(vocabulary), word).otherwise("")
    )
    return (
        select_keyed_texts(docs)
        .select("doc", masked_words.alias("words"))
        .selectExpr(
            "doc",
            "words",
            "bigint(size(words)) AS n_words",
            "array_except(words, array('')) AS present",
        )
    )


def _compute_idf(files: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Compute the `idf` of each template `word`, smoothed so that it is always positive."""
    doc_frequencies = (
        files.select(F.explode("present").alias("word")).groupBy("word").count()
    )
    idf = 1 + F.log((files.count() + 1) / (F.coalesce("count", F.lit(0)) + 1))
    vocabulary = templates_df.select(F.explode("wording").alias("word")).distinct()
    return vocabulary.join(F.broadcast(doc_frequencies), "word", "left").select(
        "word", idf.alias("idf")
    )


def _build_inverted_index(templates_df: DataFrame, idf: DataFrame) -> DataFrame:
    """Index the rarest words, with their offsets, from each template's key phrase with the highest total IDF."""
    phrases = templates_df.selectExpr(
        "template", "size(wording) AS length", "inline(phrases)"
    )
    words = phrases.selectExpr("*", "posexplode(phrase) AS (offset, word)").join(
        F.broadcast(idf), "word"
    )
    template_window = Window.partitionBy("template")
    return (
        words.withColumn(
            "phrase_idf",
            F.round(
                F.sum("idf").over(Window.partitionBy("template", "phrase_start")), 9
            ),
        )
        .withColumn(
            "phrase_rank",
            F.rank().over(
                template_window.orderBy(F.desc("phrase_idf"), "phrase_start")
            ),
        )
        .withColumn(
            "word_rank",
            F.rank().over(
                template_window.orderBy("phrase_rank", F.desc("idf"), "offset")
            ),
        )
        .filter(f"phrase_rank = 1 AND word_rank <= {N_RARE_WORDS}")
        .withColumn("highest_idf", F.max("idf").over(template_window))
        .filter("2 * idf >= highest_idf")
        .withColumn("n_postings", F.count("*").over(template_window))
        .selectExpr(
            "word",
            "offset",
            "struct(template, length, phrase_start, phrase, n_postings) AS entry",
        )
    )


def _intersect_postings(files: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the candidate phrase start positions (`at`) where all postings of an index `entry` match."""
    hits = files.select("doc", F.posexplode("words").alias("position", "word")).join(
        F.broadcast(postings), "word"
    )
    return (
        hits.groupBy("doc", "entry", F.expr("position - offset AS at"))
        .agg(F.collect_set("offset").alias("offsets"))
        .filter("at >= 0 AND size(offsets) = entry.n_postings")
    )


def _with_idf_weights(templates_df: DataFrame, idf: DataFrame) -> DataFrame:
    """Return each template with the IDF `weights` of its distinct words."""
    words = templates_df.selectExpr(
        "template", "label", "phrases", "explode(array_distinct(wording)) AS word"
    )
    return (
        words.join(F.broadcast(idf), "word")
        .groupBy("template", "label", "phrases")
        .agg(F.sort_array(F.collect_list(F.struct("word", "idf"))).alias("weights"))
    )


def _verify_candidates(
    candidates: DataFrame, files: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Keep the candidates that contain all required key phrases, and compute their `score`."""
    excerpt_start = f"greatest(place.at - place.entry.phrase_start - {SLACK}, 0)"
    excerpt_end = f"place.at - place.entry.phrase_start + place.entry.length + {SLACK}"
    # Slice the excerpts before exploding the candidates, to avoid copying a long file once per candidate.
    excerpts = f"""transform(
        filter(places, place -> slice(words, place.at + 1, size(place.entry.phrase)) = place.entry.phrase),
        place -> named_struct(
            'at', place.at,
            'template', place.entry.template,
            'excerpt', slice(words, {excerpt_start} + 1, {excerpt_end} - {excerpt_start})))"""
    has_phrases = """forall(phrases.phrase, phrase ->
        contains(concat_ws(' ', '', excerpt, ''), concat_ws(' ', '', phrase, '')))"""
    score = """aggregate(weights, 0D, (total, each) -> total + if(array_contains(excerpt, each.word), each.idf, 0))
        / aggregate(weights, 0D, (total, each) -> total + each.idf)"""
    candidates_by_doc = candidates.groupBy("doc").agg(
        F.collect_list(F.struct("at", "entry")).alias("places")
    )
    return (
        files.join(candidates_by_doc, "doc")
        .selectExpr("doc", f"inline({excerpts})")
        .join(F.broadcast(templates_df), "template")
        .filter(has_phrases)
        .selectExpr("doc", "at", "label", "template", f"{score} AS score")
    )
