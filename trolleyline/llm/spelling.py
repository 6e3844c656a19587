"""Group the spelling variants in a corpus by mapping each rare word to a much more frequent word one edit away.

A word has hundreds of possible edits, and almost none of them are words. Edits are therefore generated only as arrays
of hashes and probed against a blocked Bloom filter of the vocabulary words of the same length. Only the positives are
decoded to strings and shuffled, and an exact join with the vocabulary removes the false positives. A Bloom filter has
no false negatives, so the result is exact.

The filters broadcast at any one time never exceed `filter_bytes`. A larger vocabulary is searched in multiple passes,
and if the filter for a single word length would be too large, it is sharded by hash.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolleyline.functions import exprs
from trolleyline.llm.arrays import GOLDEN_RATIO_64
from trolleyline.llm.corpus import (
    document_key,
    checkpoint_and_free_shuffles,
    get_shuffle_partitions,
    text_or_empty,
)
from trolleyline.operators.joins import (
    skew_join_aggregate,
    split_by_keys,
    prefilter_by_keys,
)
from trolleyline.operators.ordering import resolve_roots

# Body of a regex character class matching accented and unaccented Latin letters.
LETTERS = r"A-Za-zÀ-ÿ"
# Shorter words are often one edit apart without being related, and words seen only once may be noise.
MIN_LENGTH = 7
MIN_COUNT = 2
# Minimum frequency ratio between a preferred form and its variant.
MIN_RATIO = 10
FILTER_BYTES = 32 << 20

# A block is a cache line of eight 64-bit lanes, and a word sets one bit in each lane of one block.
_LANES = 8
_BLOCK_BYTES = 8 * _LANES
# Longer words have more edits and their false positives cost more to shuffle, so they get more bits. At 24 bits per
# word, the false positive rate is 1 in 6,000.
_BITS_PER_LETTER = 3
_PROBES_PER_CHUNK = 1 << 16
_INVERSE_GOLDEN = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return a (doc_id, word) row for each maximal run of at least `min_length` letters, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate input rows each contribute their words.
    """
    tokens = F.explode(
        F.regexp_extract_all(
            text_or_empty(), F.lit(_word_pattern(min_length, letters)), 0
        )
    )
    return docs.select("doc_id", tokens.alias("word")).withColumn(
        "word", lower_ascii(F.col("word"))
    )


def find_variant_groups(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: int = MIN_RATIO,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return word, form, root, n, n_near and form_n for each distinct word that meets `min_length` and `min_count`.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. A word's `form` is its most
    frequent neighbour (ties broken by code point order) if that occurs at least `min_ratio` times as often as the
    word, and null otherwise. Its `root` is the last word in the chain of forms. Null words are ignored, and empty
    input gives no rows. Time and memory per word are linear in its length.
    """
    if min_ratio <= 1:
        raise ValueError("A form must be commoner than its variants")
    counts = (
        occurrences.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = checkpoint_and_free_shuffles(counts.filter(F.col("n") >= min_count))
    symmetric_pairs = find_one_edit_pairs(vocabulary, filter_bytes).selectExpr(
        "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    )
    most_frequent_expr = "min(struct(-other_n AS rank, other, other_n)) FILTER (WHERE other IS NOT NULL) AS best"
    words = checkpoint_and_free_shuffles(
        symmetric_pairs.unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(*exprs("count(other) AS n_near", most_frequent_expr))
        .withColumn(
            "best",
            F.when(F.col("best.other_n") >= F.col("n") * min_ratio, F.col("best")),
        )
        .selectExpr(
            "word", "best.other AS form", "n", "n_near", "best.other_n AS form_n"
        )
    )
    roots = resolve_roots(
        words.filter("form IS NOT NULL").select("word", "form")
    ).withColumnRenamed("node", "word")
    return words.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def normalize_spelling(
    docs: DataFrame,
    groups: DataFrame,
    min_length: int = MIN_LENGTH,
    letters: str = LETTERS,
) -> DataFrame:
    """Return `docs` with each spelling variant replaced by its root from `find_variant_groups`.

    Uppercase and capitalized words keep their case (A-Z only). Everything else is unchanged, including null texts and
    duplicate rows. Each text is joined only with its own variants, so its cost is linear in its length, and few texts
    without variants are shuffled.
    """
    pattern = _word_pattern(min_length, letters)
    variants = groups.filter("word != root").select("word", "root")
    tokens = F.explode(
        F.array_distinct(F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0))
    )
    words = docs.select(document_key().alias("doc"), tokens.alias("run")).withColumn(
        "word", lower_ascii(F.col("run"))
    )
    matches = prefilter_by_keys(words, variants, "word").join(
        variants.hint("merge"), "word"
    )
    roots = checkpoint_and_free_shuffles(
        matches.groupBy("doc").agg(F.expr("collect_set(struct(run, root)) AS roots"))
    )

    @F.arrow_udf("string")
    def replace_with_roots(texts: pa.Array, roots: pa.Array) -> pa.Array:
        return pa.array(
            (
                _replace_variants(text.as_py(), pattern, doc_roots.as_py())
                for text, doc_roots in zip(texts, roots)
            ),
            "string",
        )

    keyed_rows = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    candidates, unmatched = split_by_keys(keyed_rows, roots, "doc")
    normalized_row = (
        F.col("row")
        .withField("text", replace_with_roots("row.text", "roots"))
        .alias("row")
    )
    rewritten = skew_join_aggregate(
        candidates, roots.hint("merge"), "doc", "left"
    ).select(normalized_row)
    return rewritten.union(unmatched.select("row")).select("row.*")


def find_one_edit_pairs(
    vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Return each pair of words at edit distance 1 in `vocabulary` (word, n) once, as word, n, other and other_n.

    The number of pairs per word is bounded by its length and the alphabet size, so no word is a hot key.
    """
    spark = vocabulary.sparkSession
    others = vocabulary.selectExpr("word AS other", "n AS other_n").hint("merge")
    pairs = [
        vocabulary.selectExpr("word", "n", "word AS other", "n AS other_n").limit(0)
    ]
    # The vocabulary is small in bytes but expensive to process, so repartition it regardless of its size.
    words = vocabulary.select("word", "n").repartition(
        get_shuffle_partitions(spark), "word"
    )
    for shards in _group_shards_into_passes(
        _plan_shards(vocabulary, max(filter_bytes // _BLOCK_BYTES, 1)), filter_bytes
    ):
        lengths = {shard.length for shard in shards}
        filters = spark.sparkContext.broadcast(
            _Filters.of(words.filter(F.length("word").isin(lengths)), shards)
        )
        probe_words = words.filter(
            F.length("word").isin(lengths | {length + 1 for length in lengths})
        )
        candidates = probe_words.mapInArrow(
            lambda batches, filters=filters: filters.value.positives(batches),
            "word string, n bigint, other string",
        )
        pairs.append(checkpoint_and_free_shuffles(candidates.join(others, "other")))
        filters.unpersist()
    return reduce(DataFrame.unionByName, pairs)


def _word_pattern(min_length: int, letters: str) -> str:
    return f"[{letters}]{{{min_length:d},}}+"


def _replace_variants(
    text: str | None, pattern: str, roots: list[dict[str, str]] | None
) -> str | None:
    replacements = {entry["run"]: _match_case(**entry) for entry in roots or ()}
    return (
        re.sub(pattern, lambda match: replacements.get(match[0], match[0]), text)
        if replacements
        else text
    )


def _match_case(run: str, root: str) -> str:
    """Apply the casing of `run` to `root`. Works on bytes so that only ASCII letters change case."""
    run_bytes = run.encode()
    root_bytes = root.encode()
    return (
        root_bytes.upper()
        if run_bytes.isupper()
        else root_bytes.capitalize() if run_bytes[:1].isupper() else root_bytes
    ).decode()


class _FilterShard(NamedTuple):
    """One hash partition (`part`) of the Bloom filter for words of one `length`, plus the alphabet for that length."""

    length: int
    part: int
    n_parts: int
    n_blocks: int
    alphabet: np.ndarray

    def addresses(
        self, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the hashes that belong to this shard, with the block and bit selector of each."""
        mixed = _mix_hashes(hashes)
        blocks = (mixed >> np.uint64(16)).view(np.int64) % (
            self.n_parts * self.n_blocks
        ) - self.part * self.n_blocks
        indices = np.flatnonzero((blocks >= 0) & (blocks < self.n_blocks))
        return indices, blocks[indices], _mix_hashes(mixed[indices])


def _plan_shards(vocabulary: DataFrame, max_blocks: int) -> Iterator[_FilterShard]:
    """Yield the filter shards in order of word length. Collects one row per length and letter to the driver."""
    letters = "posexplode(array_distinct(split(word, ''))) AS (at, letter)"
    letters = vocabulary.selectExpr("length(word) AS length", letters)
    letter_counts = (
        letters.groupBy("length", "letter").agg(F.expr("count_if(at = 0)")).collect()
    )
    for length, rows in groupby(sorted(letter_counts), lambda row: row.length):
        _, alphabet, counts_by_initial = zip(*rows)
        n_blocks = -(
            -sum(counts_by_initial)
            * _BITS_PER_LETTER
            * max(length, 8)
            // (8 * _BLOCK_BYTES)
        )
        n_parts, codes = -(-n_blocks // max_blocks), np.array(
            [*map(ord, alphabet)], np.uint64
        )
        yield from (
            _FilterShard(length, part, n_parts, -(-n_blocks // n_parts), codes)
            for part in range(n_parts)
        )


def _group_shards_into_passes(
    shards: Iterator[_FilterShard], filter_bytes: int
) -> Iterator[list[_FilterShard]]:
    current_pass, pass_bytes = [], 0
    for shard in shards:
        if current_pass and pass_bytes + shard.n_blocks * _BLOCK_BYTES > filter_bytes:
            yield current_pass
            current_pass, pass_bytes = [], 0
        current_pass.append(shard)
        pass_bytes += shard.n_blocks * _BLOCK_BYTES
    if current_pass:
        yield current_pass


@dataclass(frozen=True)
class _Filters:
    """Bloom filter shards keyed by word length, each with the offset of its first block in `lanes`."""

    shards: dict[int, list[tuple[_FilterShard, int]]]
    lanes: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, shards: Sequence[_FilterShard]) -> "_Filters":
        """Build the filters. Spark merges each block's bits, so the driver collects no more than the filters hold."""
        shards_by_length = {}
        n_blocks = 0
        lane_columns = [f"lane{lane}" for lane in range(_LANES)]
        for shard in shards:
            shards_by_length.setdefault(shard.length, []).append((shard, n_blocks))
            n_blocks += shard.n_blocks

        def compute_bit_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, codes in (
                chunk for batch in batches for chunk in _batch_by_word_length(batch)
            ):
                for shard, block_offset in shards_by_length[codes.shape[1]]:
                    _, blocks, bit_selectors = shard.addresses(
                        (codes * _hash_powers(codes.shape[1])).sum(axis=1)
                    )
                    lanes = (
                        _lane_bit_mask(bit_selectors, lane).view(np.int64)
                        for lane in range(_LANES)
                    )
                    yield pa.record_batch(
                        [block_offset + blocks, *lanes], ["block", *lane_columns]
                    )

        bit_masks = words.select("word").mapInArrow(
            compute_bit_masks,
            ", ".join(f"{name} bigint" for name in ["block", *lane_columns]),
        )
        merged = (
            bit_masks.groupBy("block")
            .agg(*(F.bit_or(name).alias(name) for name in lane_columns))
            .toArrow()
        )
        lanes = np.zeros((n_blocks, _LANES), np.int64)
        lanes[merged["block"].to_numpy()] = np.column_stack(
            [merged[name].to_numpy() for name in lane_columns]
        )
        return cls(shards_by_length, lanes.view(np.uint64))

    def positives(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each word's row once per edit that passes the Bloom filter, with the edited word as `other`."""
        for rows, codes in (
            chunk for batch in batches for chunk in _batch_by_word_length(batch)
        ):
            for generate_edits in (self._deletions, self._replacements):
                for row_indices, edited_codes in generate_edits(codes):
                    yield rows.take(row_indices).append_column(
                        "other", _decode_code_points(edited_codes)
                    )

    def _deletions(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate deletions, which cover insertions by symmetry. Only a run's first letter is deleted."""
        length = codes.shape[1]
        terms = codes * _hash_powers(length)
        prefix_sums = np.cumsum(terms, axis=1)
        hashes = (
            prefix_sums - terms + (prefix_sums[:, -1:] - prefix_sums) * _INVERSE_GOLDEN
        )
        rows, positions = np.nonzero(
            np.diff(codes, axis=1, prepend=codes[:, :1] + np.uint64(1))
        )
        for hits in self._probe(length - 1, hashes[rows, positions]):
            remaining_positions = np.arange(length - 1) + (
                np.arange(length - 1) >= positions[hits, None]
            )
            yield rows[hits], codes[rows[hits, None], remaining_positions]

    def _replacements(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate substitutions. Only higher code points are tried, so each pair is found once."""
        length = codes.shape[1]
        powers = _hash_powers(length)
        terms = codes * powers
        partial_hashes = terms.sum(axis=1, keepdims=True) - terms
        for letter in (
            self.shards[length][0][0].alphabet if length in self.shards else ()
        ):
            rows, positions = np.nonzero(codes < letter)
            for hits in self._probe(
                length, partial_hashes[rows, positions] + letter * powers[positions]
            ):
                edited_codes = codes[rows[hits]]
                edited_codes[np.arange(len(hits)), positions[hits]] = letter
                yield rows[hits], edited_codes

    def _probe(self, length: int, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the indices of the hashes that pass the filter for this word length. Most fail on the first lane."""
        for shard, block_offset in self.shards.get(length, ()):
            indices, blocks, bit_selectors = shard.addresses(hashes)
            for lane in range(_LANES):
                hits = np.flatnonzero(
                    self.lanes[block_offset + blocks, lane]
                    & _lane_bit_mask(bit_selectors, lane)
                )
                indices = indices[hits]
                blocks = blocks[hits]
                bit_selectors = bit_selectors[hits]
            if len(indices):
                yield indices


def _batch_by_word_length(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of rows whose words have the same length, each with a matrix of their code points."""
    lengths = pc.utf8_length(batch["word"]).to_numpy()
    for length in np.unique(lengths).tolist():
        same_length_rows, chunk_size = (
            batch.filter(lengths == length),
            _PROBES_PER_CHUNK // length + 1,
        )
        for rows in (
            same_length_rows[start : start + chunk_size]
            for start in range(0, len(same_length_rows), chunk_size)
        ):
            codes = np.frombuffer(
                "".join(rows["word"].to_pylist()).encode("utf-32-le"), np.uint32
            )
            yield rows, codes.reshape(len(rows), length).astype(np.uint64)


def _decode_code_points(codes: np.ndarray) -> pa.Array:
    text = codes.astype(np.uint32).tobytes().decode("utf-32-le")
    length = codes.shape[1]
    return pa.array(
        [text[start : start + length] for start in range(0, len(text), length)],
        pa.string(),
    )


def _hash_powers(length: int) -> np.ndarray:
    """Return the per-position multipliers of the polynomial word hash, which can be updated for an edit in O(1)."""
    return np.cumprod(np.full(length, GOLDEN_RATIO_64))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))) * GOLDEN_RATIO_64


def _lane_bit_mask(bit_selectors: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << ((bit_selectors >> np.uint64(58 - 6 * lane)) & np.uint64(63))
