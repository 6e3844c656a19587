"""Find and remove brands in product names using a dictionary of any size.

Matching is leftmost-longest: each name is scanned once from left to right, taking the longest entry
at each position. Matches are literal and case-sensitive, and ignore word boundaries.

A small dictionary is compiled into a single trie-based regex, which avoids both a shuffle and a Python UDF.
A large dictionary is never collected to the driver. It is split into shards of bounded size, and the distinct
names are matched against one Aho-Corasick automaton per shard, so scan time is independent of the shard's entry count.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import groupby
from os.path import commonprefix

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.functions.text import collapse, first_word
from trolleyline.operators.joins import skew_join_aggregate
from trolleyline.workspace import materialize

MAX_PATTERN_BRANDS = 20_000
MAX_PATTERN_CHARACTERS = 500_000
# Approximate limit on the total entry length per automaton. Each character uses about 50 bytes of memory.
SHARD_CHARACTERS = 4_000_000
# Past this trie depth, use a flat alternation, because deep nesting overflows the regex engine's stack.
_MAX_BRANCH_DEPTH = 50

# For each match in `brands`, whether it is directly preceded or followed by a letter. If a gap is
# empty, the adjacent character comes from the neighbouring brand.
_TOUCHES_LETTER = r"""transform(brands, (brand, i) -> concat(
    right(concat_ws('', get(brands, i - 1), gaps[i]), 1),
    left(concat_ws('', gaps[i + 1], get(brands, i + 1)), 1)) RLIKE r'\p{L}')"""


def _escape_regex(text: str) -> str:
    return "".join(
        char if char.isalnum() or not char.isascii() else "\\" + char for char in text
    )


def build_dictionary_pattern(entries: Sequence[str]) -> str:
    """Build a regex that matches the longest entry. A one-character lookahead rejects most positions early."""
    first_characters = "".join(sorted({_escape_regex(entry[0]) for entry in entries}))
    return (
        f"(?=[{first_characters}]){_build_trie_pattern(sorted(set(entries)))}"
        if entries
        else "(?!)"
    )


def _build_trie_pattern(entries: Sequence[str], depth: int = 0) -> str:
    """Build nested alternations from sorted, distinct `entries`, so that each common prefix is matched only once."""
    prefix = commonprefix(entries)
    suffixes = [entry[len(prefix) :] for entry in entries if entry != prefix]
    if not suffixes:
        return _escape_regex(prefix)
    if depth < _MAX_BRANCH_DEPTH:
        branches = [
            _build_trie_pattern(list(group), depth + 1)
            for _, group in groupby(suffixes, key=lambda suffix: suffix[0])
        ]
    else:
        branches = map(_escape_regex, sorted(suffixes, key=len, reverse=True))
    return f"{_escape_regex(prefix)}(?:{'|'.join(branches)}){'?' if prefix in entries else ''}"


class BrandDictionary:
    """Matches product names against the distinct, non-empty values of a `brand` column."""

    def __init__(
        self,
        brands: DataFrame,
        max_pattern_brands: int = MAX_PATTERN_BRANDS,
        shard_characters: int = SHARD_CHARACTERS,
    ):
        self._shard_characters = shard_characters
        self._entries = brands.select("brand").filter("brand != ''").distinct()
        fits_in_regex = f"count(*) <= {max_pattern_brands:d} AND coalesce(sum(length(brand)), 0) <= {MAX_PATTERN_CHARACTERS}"
        limited_entries = self._entries.limit(max_pattern_brands + 1)
        entries = limited_entries.selectExpr(
            f"if({fits_in_regex}, collect_list(brand), NULL)"
        ).first()[0]
        self._pattern = None if entries is None else build_dictionary_pattern(entries)

    def remove_from(self, df: DataFrame, column: str = "product_name") -> DataFrame:
        """Remove brands from a column and collapse the remaining whitespace."""
        if self._pattern:
            return df.withColumn(
                column, collapse(F.regexp_replace(column, self._pattern, ""))
            )
        return (
            self.split(df, column)
            .withColumn(column, collapse(F.array_join("gaps", "")))
            .select(*df.columns)
        )

    def split(self, df: DataFrame, column: str = "product_name") -> DataFrame:
        """Add `brands`, the matches in a column in order, and `gaps`, the text before, between and after them."""
        if self._pattern:
            # Avoid `F.split`, which recompiles its pattern for every row.
            gaps = F.regexp_extract_all(
                column, F.lit(rf"(?s)(.*?)(?:{self._pattern}|\z)"), 1
            )
            return df.withColumns(
                {
                    "brands": F.regexp_extract_all(column, F.lit(self._pattern), 0),
                    "gaps": gaps,
                }
            )
        names = df.selectExpr(f"{column} AS name").filter("name IS NOT NULL").distinct()
        names = materialize(
            names.selectExpr("name", "unhex(sha2(name, 256)) AS name_id")
        )
        split_names = _split_at_matches(
            names.join(self._hits(names), "name_id", "left")
        )
        return skew_join_aggregate(
            df, split_names.withColumnRenamed("name", column), column, "left"
        )

    def _hits(self, names: DataFrame) -> DataFrame:
        """Return the `start` and `width` of each shard's longest match at each position, for names with a match.

        Each task builds one shard's automaton and streams one block of names through it. The block count is chosen
        to reach `spark.sql.shuffle.partitions` tasks. Each name is sent once per shard, and only matches are returned.
        """
        n_shards = self._n_shards
        n_blocks = -(
            -int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            // n_shards
        )
        replicated_entries = self._entries.selectExpr(
            f"pmod(xxhash64(brand), {n_shards}) AS shard",
            f"explode(sequence(0, {n_blocks - 1})) AS block",
            "binary(NULL) AS name_id",
            "brand AS text",
        )
        replicated_names = names.selectExpr(
            f"explode(sequence(0, {n_shards - 1}))",
            f"pmod(xxhash64(name_id), {n_blocks})",
            "name_id",
            "name",
        )
        return (
            replicated_entries.union(replicated_names)
            .repartitionById(
                n_shards * n_blocks, F.expr(f"int(shard * {n_blocks} + block)")
            )
            .sortWithinPartitions(F.isnotnull("name_id"))
            .select("name_id", F.make_valid_utf8("text").alias("text"))
            .mapInArrow(_match_entries, "name_id binary, start int, width int")
            .groupBy("name_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(start, -width AS longest_first, width))) AS hits"
                )
            )
        )

    @cached_property
    def _n_shards(self) -> int:
        return self._entries.selectExpr(
            f"nvl(sum(length(brand)), 0) DIV {self._shard_characters:d} + 1"
        ).first()[0]


def _match_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build an Aho-Corasick automaton from the leading rows with a null name_id, then match the remaining rows."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for batch in batches:
        n_entries = batch["name_id"].null_count
        for entry in batch["text"][:n_entries].to_pylist():
            automaton.add_word(entry)
        if n_entries == len(batch) or not len(automaton):
            continue
        automaton.make_automaton()
        # Matches are ordered by end position, so the longest match at each start overwrites the shorter ones.
        longest_matches = {
            (row_index, end - width + 2): width
            for row_index, name in enumerate(
                batch["text"][n_entries:].to_pylist(), n_entries
            )
            for end, width in automaton.iter(name)
        }
        if longest_matches:
            row_indices, starts, widths = (
                pa.array(values, pa.int32())
                for values in (*zip(*longest_matches), longest_matches.values())
            )
            yield pa.record_batch(
                [batch["name_id"].take(row_indices), starts, widths],
                ["name_id", "start", "width"],
            )


def _split_at_matches(names: DataFrame) -> DataFrame:
    """Split each name into `brands` and `gaps` from left to right, skipping matches that overlap an accepted one."""
    scan_sql = """aggregate(
        coalesce(hits, array()),
        struct(1 AS next, cast(array() AS array<string>) AS brands, cast(array() AS array<string>) AS gaps),
        (done, hit) -> if(hit.start < done.next, done, struct(
            hit.start + hit.width AS next,
            array_append(done.brands, substr(name, hit.start, hit.width)) AS brands,
            array_append(done.gaps, substr(name, done.next, hit.start - done.next)) AS gaps)))"""
    return names.selectExpr("name", f"{scan_sql} AS scan").selectExpr(
        "name",
        "scan.brands",
        "array_append(scan.gaps, substr(name, scan.next)) AS gaps",
    )


def attribute_brands(products: DataFrame, dictionary: BrandDictionary) -> DataFrame:
    """Add each name's first `brand`, the number of `removals`, and the `plain_name` with brands removed.

    `inside_word` flags names with a match adjacent to a letter, which is likely a false positive.
    """
    return (
        dictionary.split(products)
        .withColumn("plain_name", collapse(F.array_join("gaps", "")))
        .selectExpr(
            *products.columns,
            "get(brands, 0) AS brand",
            "coalesce(array_size(brands), 0) AS removals",
            f"coalesce(array_contains({_TOUCHES_LETTER}, true), false) AS inside_word",
            "plain_name",
        )
    )


def audit_dictionary(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Count how often each brand is listed, removed and matched inside a word, and assign it a `verdict`."""
    matches = (
        BrandDictionary(brands)
        .split(products)
        .selectExpr(
            f"inline(arrays_zip(brands, {_TOUCHES_LETTER})) AS (brand, inside_word)"
        )
    )
    return (
        matches.unionByName(brands.filter("brand != ''"), allowMissingColumns=True)
        .groupBy("brand")
        .agg(
            *exprs(
                "count_if(inside_word IS NULL) AS listed",
                "count(inside_word) AS removals",
                "count_if(inside_word) AS inside_words",
            )
        )
        .selectExpr(
            "*",
            "CASE WHEN removals = 0 THEN 'unused' WHEN 2 * inside_words > removals THEN 'cuts_words' ELSE 'sound' END"
            " AS verdict",
        )
    )


def find_brand_candidates(
    records: DataFrame, brands: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return first words that account for at least `min_share` of the names whose first word starts no known brand.

    Map-side aggregation means only distinct words are shuffled. This is as cheap as an approximate
    frequency sketch, and `estimate` is an exact count.
    """
    word_counts = (
        records.filter("product_name != 'N/A'")
        .groupBy(first_word("product_name").alias("word"))
        .agg(F.expr("count(*) AS estimate"))
    )
    known_words = brands.select(first_word("brand").alias("word"))
    unknown_words = (
        materialize(word_counts)
        .filter("word IS NOT NULL")
        .join(known_words, "word", "anti")
    )
    total_count = unknown_words.selectExpr("sum(estimate)").scalar()
    return unknown_words.withColumn("counted_rows", total_count).filter(
        F.col("estimate") >= F.col("counted_rows") * min_share
    )
