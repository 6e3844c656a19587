"""Information-theoretic PII sanitisation (Sánchez and Batet 2016), using only built-in DataFrame functions.

The protected entities are email addresses, IP addresses, card numbers and phone numbers. Masking an entity is not
enough if it can be re-identified from the words it co-occurs with elsewhere. An entity e has information content
-log p(e), of which a term t discloses log p(e | t) - log p(e). Both are estimated from document frequencies over the
whole corpus. When the disclosed fraction reaches a threshold, the term is generalised to its prefix, or redacted if
the prefix also discloses too much. Documents without entities are left unchanged.

A document's contribution to p(e | t) is weighted by the term's proximity to the entity, and is zero beyond about a
paragraph. A rare name next to an address is therefore replaced while a distant rare word is kept, and each entity is
joined only to nearby words, regardless of the document's length.

Only texts that contain an entity are materialised and shuffled; the rest contribute only term counts. Intermediate
tables are dropped before the result is returned.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.llm.corpus import (
    select_keyed_texts,
    checkpoint_and_free_shuffles,
    step_tables,
)
from trolleyline.operators.joins import (
    skew_join_aggregate,
    split_by_keys,
    prefilter_by_keys,
)

# A term is replaced if it discloses at least this fraction of an entity's information content.
MAX_DISCLOSURE = 0.9
# Distance from an entity, in code points, over which the proximity weight decays from 1 to 0.
CONTEXT_WINDOW = 400

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
GENERALISED_PREFIX_LENGTH = 3
REDACTION_PLACEHOLDER = "[REMOVED]"


class Detector(NamedTuple):
    """A regex detector for one kind of entity.

    `is_valid` and `identity` are SQL expressions that validate and normalise a `match` of the pattern, respectively.
    """

    kind: str
    pattern: str
    is_valid: str
    identity: str


_DIGITS = "regexp_replace(match, '[^0-9]', '')"
_LUHN_SUM = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, value) -> total + if(value > 9, value - 9, value))"""

# Lookbehinds and possessive quantifiers keep matching linear-time and avoid stack overflows on very long runs.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        "lower(match)",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(match, '[.]'), part -> double(part) <= 255)",
        "match",
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"if(length({_DIGITS}) BETWEEN 13 AND 19, {_LUHN_SUM} % 10 = 0, false)",
        _DIGITS,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
        _DIGITS,
    ),
)
KINDS = (*(detector.kind for detector in DETECTORS), TERM_KIND)

# Cheap prefilter: every entity contains one of these characters, and most texts contain none.
_ENTITY_PREFILTER = "[0-9@]"


def sanitise(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    context_window: int = CONTEXT_WINDOW,
) -> DataFrame:
    """Redact PII, returning one row per input row with doc_id, the replaced `spans` and the sanitised `text`.

    Each span has `start` and exclusive `end` offsets in code points, a `kind` and a `replacement`. Spans of different
    kinds may overlap. Within a kind the leftmost matches are used, and a match that fails validation is not rescanned.
    A term that discloses an entity is replaced at every occurrence in the documents that contain that entity.

    Null text becomes an empty string, and cost is linear in text length. Duplicate rows count as separate documents
    in both term and entity frequencies. Duplicate rows and rows with a null id are sanitised according to their text.
    """
    texts = select_keyed_texts(docs)
    has_entity = F.when(
        F.col("text").rlike(_ENTITY_PREFILTER),
        reduce(Column.__or__, map(_has_valid_match, DETECTORS)),
    )
    with step_tables(docs.sparkSession) as materialise:
        pii_texts = materialise(
            texts.filter(has_entity)
            .groupBy("doc", "text")
            .agg(F.count("*").alias("n_rows"))
        )
        mentions = materialise(_find_mentions(pii_texts))
        doc_entities = materialise(
            _document_entities(
                mentions.join(pii_texts.drop("text"), "doc"),
                texts.count(),
                max_disclosure,
            )
        )
        rare_terms = materialise(_find_rare_terms(pii_texts, doc_entities, texts))
        revealing_terms = _find_revealing_terms(
            rare_terms,
            mentions.join(doc_entities, ["doc", "entity"]),
            doc_entities,
            context_window,
        )
        spans = checkpoint_and_free_shuffles(
            _group_spans_by_document(
                mentions.drop("entity").unionByName(
                    _build_term_spans(rare_terms, revealing_terms)
                )
            )
        )

    candidate_texts, clean_texts = split_by_keys(texts, spans, "doc")
    texts_with_spans = candidate_texts.join(
        spans.hint("merge"), "doc", "left"
    ).unionByName(clean_texts, allowMissingColumns=True)
    sanitised_text = F.when(F.isnull("spans"), F.col("text")).otherwise(
        _replace_spans()
    )
    return texts_with_spans.withColumn("text", sanitised_text).selectExpr(
        "doc.doc_id", "coalesce(spans, array()) AS spans", "text"
    )


def _extract_matches_sql(pattern: str) -> str:
    return f"regexp_extract_all(text, r'{pattern}', 0)"


def _has_valid_match(detector: Detector) -> Column:
    return F.expr(
        f"exists({_extract_matches_sql(detector.pattern)}, match -> {detector.is_valid})"
    )


def _locate_matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return one row per `match` of each kind's pattern, with offsets from a running sum of gap and match lengths."""
    match_structs = (
        f"""named_struct('kind', '{kind}', 'matches', {_extract_matches_sql(pattern)},
            'gaps', transform(split(text, r'{pattern}'), gap -> length(gap)))"""
        for kind, pattern in patterns.items()
    )
    cumulative_window = (
        Window.partitionBy("doc", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        texts.selectExpr("doc", f"inline(array({', '.join(match_structs)}))")
        .selectExpr(
            "doc", "kind", "posexplode(arrays_zip(matches, gaps)) AS (place, piece)"
        )
        .selectExpr(
            "doc", "kind", "place", "piece.matches AS match", "piece.gaps AS gap"
        )
        .filter("match IS NOT NULL")
        .withColumn(
            "end", F.sum(F.col("gap") + F.length("match")).over(cumulative_window)
        )
        .selectExpr("doc", "end - length(match) AS start", "end", "kind", "match")
    )


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Return the span and normalised `entity` of each valid match. The replacement is a placeholder for its kind."""

    def case_by_kind_sql(field: str) -> str:
        return f"CASE kind {' '.join(f'WHEN {detector.kind!r} THEN {getattr(detector, field)}' for detector in DETECTORS)} END"

    return (
        _locate_matches(
            texts, {detector.kind: detector.pattern for detector in DETECTORS}
        )
        .filter(case_by_kind_sql("is_valid"))
        .selectExpr(
            "* EXCEPT (match)",
            "'[' || upper(kind) || ']' AS replacement",
            f"{case_by_kind_sql('identity')} AS entity",
        )
    )


def _generalise_term(term: Column) -> Column:
    return F.concat(F.substring(term, 1, GENERALISED_PREFIX_LENGTH), F.lit("*"))


def _document_entities(
    mentions: DataFrame, n_docs: int, max_disclosure: float
) -> DataFrame:
    """Return distinct (`doc`, `entity`) pairs with the document's `n_rows` and `certainty`, the p(e | t) threshold."""
    doc_entities = mentions.select("doc", "entity", "n_rows").distinct()
    entity_counts = doc_entities.groupBy("entity").agg(
        F.sum("n_rows").alias("n_entity")
    )
    # An entity that appears in every document has no information content to disclose.
    informative_entities = entity_counts.filter(F.col("n_entity") < n_docs)
    # log p(e | t) - log p(e) >= -max_disclosure * log p(e) is equivalent to p(e | t) >= p(e) ** (1 - max_disclosure).
    certainty = F.pow(F.col("n_entity") / max(n_docs, 1), 1 - max_disclosure)
    return skew_join_aggregate(
        doc_entities, informative_entities.withColumn("certainty", certainty), "entity"
    )


def _find_rare_terms(
    pii_texts: DataFrame, doc_entities: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each occurrence of a `term` that is rare enough to disclose an entity in its document.

    `n_term` is the term's document frequency. Each word yields two terms that are evaluated the same way: the word
    itself and its generalisation, flagged by `is_wider`. Common terms are filtered out by an aggregation first, so
    their many occurrences are never shuffled by term.
    """
    # A term with a higher document frequency cannot reach the threshold, even if it is adjacent to every mention.
    frequency_bounds = doc_entities.groupBy("doc").agg(
        F.expr("max(n_entity / certainty) + 1 AS widest")
    )
    corpus_texts = texts.selectExpr("text", "1 AS n", "0D AS widest")
    grouped_terms = _explode_terms(
        corpus_texts.union(
            pii_texts.join(frequency_bounds, "doc").selectExpr("text", "0", "widest")
        )
    ).groupBy("term")
    candidate_terms = checkpoint_and_free_shuffles(
        grouped_terms.agg(*exprs("sum(n) AS n_term", "max(widest) AS bound")).filter(
            "n_term <= bound"
        )
    )

    term_forms = F.posexplode(
        F.array(F.lower("match"), _generalise_term(F.lower("match")))
    ).alias("is_wider", "term")
    occurrences = prefilter_by_keys(
        _locate_matches(pii_texts, {TERM_KIND: TERM_PATTERN}).select("*", term_forms),
        candidate_terms,
        "term",
    )
    return (
        occurrences.join(candidate_terms, "term")
        .join(frequency_bounds, "doc")
        .filter("n_term <= widest")
        .drop("kind", "widest", "bound")
    )


def _explode_terms(texts: DataFrame) -> DataFrame:
    """Explode each `text` into one row per distinct `term`, keeping the other columns."""
    words = F.array_distinct(
        F.transform(
            F.array_distinct(F.expr(_extract_matches_sql(TERM_PATTERN))),
            lambda word: F.lower(word),
        )
    )
    terms = F.concat("words", F.array_distinct(F.transform("words", _generalise_term)))
    return (
        texts.withColumn("words", words)
        .withColumn("term", F.explode(terms))
        .drop("text", "words")
    )


def _find_revealing_terms(
    rare_terms: DataFrame,
    mentions: DataFrame,
    doc_entities: DataFrame,
    context_window: int,
) -> DataFrame:
    """Return the (`doc`, `term`) pairs where the term discloses too much about one of the document's entities.

    Terms and mentions are range-joined on bins of `context_window` code points, never on the whole document.
    """

    def explode_bins(spans: DataFrame, margin: int) -> DataFrame:
        bins_sql = f"sequence((start - {margin}) DIV {context_window}, (end + {margin}) DIV {context_window})"
        return spans.selectExpr("*", f"explode({bins_sql}) AS stretch")

    binned_mentions = explode_bins(mentions, context_window).selectExpr(
        *doc_entities.columns, "stretch", "struct(start, end) AS mention"
    )
    proximity_sql = (
        f"1 - greatest(start - mention.end, mention.start - end, 0) / {context_window}"
    )
    disclosing_pairs = (
        explode_bins(rare_terms, 0)
        .join(binned_mentions, ["doc", "stretch"])
        .filter(f"{proximity_sql} > 0")
        .groupBy(*doc_entities.columns, "term", "n_term")
        .agg(F.expr(f"max({proximity_sql}) AS nearness"))
        .groupBy("term", "entity")
        .agg(F.expr("sum(n_rows * nearness) >= max(certainty * n_term) AS discloses"))
        .filter("discloses")
    )
    # A disclosing term is near the entity in a large fraction of its documents, which bounds the size of this join.
    candidates = (
        rare_terms.select("doc", "term").distinct().join(disclosing_pairs, "term")
    )
    return (
        candidates.join(doc_entities, ["doc", "entity"], "semi")
        .select("doc", "term")
        .distinct()
    )


def _build_term_spans(rare_terms: DataFrame, revealing_terms: DataFrame) -> DataFrame:
    """Return a span for each revealing word, generalising it to its prefix if that is safe and otherwise redacting it."""
    grouped_words = rare_terms.join(revealing_terms, ["doc", "term"]).groupBy(
        "doc", "start", "end", "match"
    )
    revealing_words = grouped_words.agg(
        *exprs("min(is_wider) = 0 AS reveals", "max(is_wider) = 0 AS has_safe_form")
    ).filter("reveals")
    can_generalise = F.col("has_safe_form") & (
        F.length("match") > GENERALISED_PREFIX_LENGTH
    )
    replacement = F.when(can_generalise, _generalise_term(F.col("match"))).otherwise(
        REDACTION_PLACEHOLDER
    )
    return revealing_words.select(
        "doc",
        "start",
        "end",
        F.lit(TERM_KIND).alias("kind"),
        replacement.alias("replacement"),
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's sorted `spans`, dropping term spans nested inside entities.

    `resumes` holds, for each span, the offset at which the original text resumes after the preceding spans.
    """
    doc_window = Window.partitionBy("doc").orderBy("start", F.desc("end"), "kind")
    previous_end = F.coalesce(
        F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    span = F.struct("start", "end", "kind", "replacement").alias("span")
    return (
        spans.withColumn("resumes", previous_end)
        .filter((F.col("kind") != TERM_KIND) | (F.col("end") > F.col("resumes")))
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "resumes", span))).alias(
                "ordered"
            )
        )
        .selectExpr("doc", "ordered.span AS spans", "ordered.resumes AS resumes")
    )


def _replace_spans() -> Column:
    """Return the text with its spans replaced. It is sliced as UTF-32 so that code point lookups need no scan."""

    def substring_sql(start: str, end: str) -> str:
        return f"decode(X'0000FEFF' || substring(wide, int(4 * {start} + 1), int(4 * ({end} - {start}))), 'UTF-32')"

    text_before_span = substring_sql(
        "resumes[place]", "greatest(span.start, resumes[place])"
    )
    return F.expr(f"""transform(array(encode(text, 'UTF-32')), wide -> concat_ws('',
        transform(spans, (span, place) -> {text_before_span} || span.replacement),
        {substring_sql("array_max(spans.end)", "length(text)")}))[0]""")
