"""Find and remove long repeated byte strings with a distributed, sparse, enhanced suffix array.

A window is a substring of `min_length` bytes. Its anchor is its minimizer (Roberts et al. 2004), which depends only
on the window's content, so equal windows have their anchors at the same offset. Only the suffixes at anchors are
indexed (about one in 150), without missing any repeat:

1. Split texts into segments, each a run of windows that share an anchor. A segment's seed is the hash of the leading
   bytes of the anchor's suffix. Only hashes and offsets are shuffled to find the seeds that occur more than once.
2. Deduplicate segments by SHA-256 into one suffix with a count, and fetch the bytes of that suffix only.
3. Partition the suffix array by seed. A task sorts the suffixes of a seed and scans the LCP interval tree for maximal
   repeats and all their occurrences; see `suffix_intervals`.
4. If a seed has too many suffixes for one task, recursively index their segments as texts with longer seeds, which
   splits them up. In the base case a seed spans a whole window and has one suffix.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trolleyline.llm.arrays import GOLDEN_RATIO_64, text_slices
from trolleyline.llm.corpus import (
    select_keyed_texts,
    checkpoint_and_free_shuffles,
    step_tables,
)
from trolleyline.llm.suffix_intervals import Suffix, find_maximal_repeats
from trolleyline.operators.joins import (
    broadcast_if_small,
    skew_join_aggregate,
    split_by_keys,
    prefilter_by_keys,
)

MIN_REPEAT_BYTES = 400
# Maximum number of suffixes per seed that a single task sorts.
PART_SIZE = 512

_WINDOWS_PER_STEP = 1 << 16
_ROWS_PER_BATCH = 10_000

# Scan result for a suffix: its index, the start and end of a byte range within its segment, and the repeat ID.
Finding = tuple[int, int, int, bytes | None]


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_REPEAT_BYTES, part_size: int = PART_SIZE
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs at another position.

    Texts are processed as UTF-8 bytes, with null treated as empty. A repeat may occur within one text and overlap
    itself, but never spans texts, and all its occurrences are removed. Returns one row per input row: doc_id, n_bytes,
    the maximal removed `spans` (start and exclusive end) and the `kept` bytes, which may end mid-character. Duplicate
    rows count as repeats of each other, and rows with a null ID are processed normally. Time and memory are linear
    in the length of a text.
    """
    texts = _texts(docs)
    matches = _Index.of(min_length, part_size, _find_covered_ranges).search(texts)
    spans = checkpoint_and_free_shuffles(
        _collect_spans(
            matches.selectExpr("owner", "start", "end + (copies - 1) * stride AS end")
        )
    )
    candidates, unmatched = split_by_keys(texts, spans, "owner")
    return (
        candidates.join(spans.hint("merge"), "owner", "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "owner.doc_id",
            F.expr("bigint(length(text)) AS n_bytes"),
            "spans",
            _text_outside_spans().alias("kept"),
        )
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = MIN_REPEAT_BYTES, part_size: int = PART_SIZE
) -> DataFrame:
    """Return every occurrence of the repeats that `remove_repeats` removes.

    The columns are repeat (the repeat ID), length, n_occurrences, doc_id and start. A repeat extends in both
    directions until its occurrences differ, or until it is well inside a passage that has more occurrences and is
    reported as a separate repeat.
    """
    matches = _Index.of(min_length, part_size, _find_occurrences).search(_texts(docs))
    occurrences = checkpoint_and_free_shuffles(
        _expand_copies(matches)
        .select("repeat", "owner", "start", F.expr("end - start AS length"))
        .distinct()
    )

    # A long repeat is found as overlapping fragments, one per anchor. Merge those with the same occurrence layout.
    first_occurrences = occurrences.groupBy("repeat").agg(
        F.min(F.struct("owner", "start", "length")).alias("first")
    )
    layout = F.struct(
        F.count("*").alias("n_occurrences"),
        F.expr("bit_xor(xxhash64(owner, start - first.start))"),
    )
    fragments = (
        skew_join_aggregate(occurrences, first_occurrences, "repeat")
        .groupBy("repeat", "first")
        .agg(layout.alias("layout"))
    )
    fragments = fragments.selectExpr(
        "repeat",
        "layout",
        "first.owner",
        "first.start",
        "first.start + first.length AS end",
    )
    repeats = _merge_overlapping_ranges(fragments).selectExpr(
        "repeat", "end - start AS length", "layout.n_occurrences"
    )
    return (
        occurrences.drop("length")
        .join(repeats, "repeat")
        .selectExpr(
            "lower(hex(repeat)) AS repeat",
            "length",
            "n_occurrences",
            "owner.doc_id",
            "start",
        )
    )


@dataclass(frozen=True)
class _Index:
    """A sparse suffix array in which each window is anchored at one of its first `n_choices` bytes."""

    min_length: int
    n_choices: int
    part_size: int
    report: Callable[[list[Suffix], int], Iterator[Finding]]

    @classmethod
    def of(
        cls,
        min_length: int,
        part_size: int,
        report: Callable[[list[Suffix], int], Iterator[Finding]],
    ) -> "_Index":
        """Create the sparsest index. Seeds are a quarter of a window, long enough to rarely match by chance."""
        if min_length < 1:
            raise ValueError("A repeat has at least one byte")
        return cls(min_length, min_length - min_length // 4, part_size, report)

    @property
    def seed_length(self) -> int:
        return self.min_length - self.n_choices + 1

    def search(self, texts: DataFrame) -> DataFrame:
        """Search `texts` (owner, text) with `report`, returning owner, start, end, repeat, copies and stride."""
        segments = self._segments_of_repeated_seeds(texts)
        example = F.min(F.struct("owner", "start", "length")).alias("example")
        suffixes = checkpoint_and_free_shuffles(
            segments.groupBy("seed", "digest", "anchor").agg(
                F.sum("copies").alias("n_places"), example
            )
        )

        hot_seeds = checkpoint_and_free_shuffles(
            suffixes.groupBy("seed")
            .count()
            .filter(F.col("count") > self.part_size)
            .select("seed")
        )
        if self.n_choices == 1 or hot_seeds.isEmpty():
            findings = self._scan(_attach_segment_text(suffixes, texts))
        else:
            hot_seeds = broadcast_if_small(hot_seeds)
            findings = self._scan(
                _attach_segment_text(suffixes.join(hot_seeds, "seed", "anti"), texts)
            )
            findings = findings.unionByName(
                self._search_denser(suffixes.join(hot_seeds, "seed", "semi"), texts)
            )
        return segments.join(findings, "digest").selectExpr(
            "owner",
            "start + first AS start",
            "start + last AS end",
            "repeat",
            "copies",
            f"length - {self.min_length - 1} AS stride",
        )

    def _search_denser(self, suffixes: DataFrame, texts: DataFrame) -> DataFrame:
        segments = _attach_segment_text(suffixes, texts)
        # Emit a segment twice if it has multiple occurrences, so that it is still detected as a repeat.
        segments = segments.selectExpr(
            "digest AS owner",
            "explode(array_repeat(text, if(n_places > 1, 2, 1))) AS text",
        )
        matches = replace(self, n_choices=max(self.n_choices // 6, 1)).search(
            checkpoint_and_free_shuffles(segments)
        )
        return _expand_copies(matches).selectExpr(
            "owner AS digest", "start AS first", "end AS last", "repeat"
        )

    def _segments_of_repeated_seeds(self, texts: DataFrame) -> DataFrame:
        arrow_types = [
            pa.int32(),
            pa.int32(),
            pa.int32(),
            pa.int32(),
            pa.int64(),
            pa.binary(),
        ]
        column_names = [
            "owner",
            "start",
            "length",
            "anchor",
            "copies",
            "seed",
            "digest",
        ]

        def split_into_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = (
                    (row_idx, *segment)
                    for row_idx, text in enumerate(batch["text"])
                    for segment in self._cut(text.as_py())
                )
                for row_indices, *columns in (
                    zip(*chunk) for chunk in batched(records, _ROWS_PER_BATCH)
                ):
                    yield pa.record_batch(
                        [
                            batch["owner"].take(pa.array(row_indices)),
                            *map(pa.array, columns, arrow_types),
                        ],
                        column_names,
                    )

        owner_type = texts.schema["owner"].dataType.simpleString()
        schema = f"owner {owner_type}, start int, length int, anchor int, copies int, seed bigint, digest binary"
        with step_tables(texts.sparkSession) as materialise:
            segments = materialise(texts.mapInArrow(split_into_segments, schema))
            repeated_seeds = (
                segments.groupBy("seed").agg(F.sum("copies").alias("n")).filter("n > 1")
            )
            return checkpoint_and_free_shuffles(
                skew_join_aggregate(segments, repeated_seeds, "seed", "semi")
            )

    def _cut(self, text: bytes) -> Iterator[tuple[int, int, int, int, int, bytes]]:
        """Yield (start, length, anchor, copies, seed, digest) for the segments of a text.

        A periodic text has one segment per period, so consecutive equal segments are run-length encoded in `copies`.
        """
        for (anchor, segment), run in groupby(self._segments(text), itemgetter(1, 2)):
            start = next(run)[0]
            copies = 1 + sum(1 for _ in run)
            seed = (
                xxhash.xxh3_64_intdigest(segment[anchor : anchor + self.seed_length])
                >> 1
            )
            yield start, len(segment), anchor, copies, seed, hashlib.sha256(
                segment
            ).digest()[:16]

    def _segments(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield the start, relative anchor offset and bytes of each run of windows that share an anchor."""
        for offset in range(0, len(text) - self.min_length + 1, _WINDOWS_PER_STEP):
            chunk = text[offset : offset + _WINDOWS_PER_STEP + self.min_length - 1]
            anchors = self._anchors(chunk)
            run_starts = [
                0,
                *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
            ]
            for start, end, anchor in zip(
                run_starts,
                [*run_starts[1:], len(anchors)],
                anchors[run_starts].tolist(),
            ):
                yield offset + start, anchor - start, chunk[
                    start : end + self.min_length - 1
                ]

    def _anchors(self, text: bytes) -> np.ndarray:
        """Return each window's anchor: the leftmost candidate position whose seed prefix has the lowest hash."""
        n_seeds = len(text) - self.seed_length + 1
        seed_prefixes = np.ndarray(
            n_seeds, "<u8", text + bytes(7), strides=1
        ) << np.uint64(8 * max(8 - self.seed_length, 0))
        # Pack the position into the low bits, so a single minimum gives both the lowest hash and its first position.
        minima = seed_prefixes * GOLDEN_RATIO_64 & np.uint64(
            0xFFFFFFFF00000000
        ) | np.arange(n_seeds, dtype=np.uint64)
        width = 1
        while width < self.n_choices:
            step = min(width, self.n_choices - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima.astype(np.uint32)

    def _scan(self, suffixes: DataFrame) -> DataFrame:
        """Return each seed's findings as digest, first, last and repeat. A task holds one seed's suffixes at a time."""
        schema = pa.schema(
            {
                "digest": pa.binary(),
                "first": pa.int32(),
                "last": pa.int32(),
                "repeat": pa.binary(),
            }
        )

        def iter_findings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            chunks = (
                batch[row_slice].to_pydict().values()
                for batch in batches
                for row_slice in text_slices(batch["text"])
            )
            for _, rows in groupby(
                (row for columns in chunks for row in zip(*columns)), itemgetter(0)
            ):
                _, digests, *columns = zip(*rows)
                seed_suffixes = [
                    Suffix(text[anchor:], text[:anchor][::-1], count)
                    for anchor, count, text in zip(*columns)
                ]
                for idx, *finding in self.report(seed_suffixes, self.min_length):
                    yield digests[idx], *finding

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in batched(iter_findings(batches), _ROWS_PER_BATCH):
                yield pa.record_batch([*map(list, zip(*chunk))], schema)

        partitioned = suffixes.select(
            "seed", "digest", "anchor", "n_places", "text"
        ).repartition("seed")
        return partitioned.sortWithinPartitions("seed").mapInArrow(
            scan_partition, "digest binary, first int, last int, repeat binary"
        )


def _find_covered_ranges(suffixes: list[Suffix], min_length: int) -> Iterator[Finding]:
    """Yield the range of each segment covered by repeats. They all contain its anchor, so the range is contiguous."""
    max_left = np.zeros(len(suffixes), int)
    max_right = np.zeros(len(suffixes), int)
    for members, left, right in find_maximal_repeats(suffixes, min_length):
        max_left[members], max_right[members] = np.maximum(
            max_left[members], left
        ), np.maximum(max_right[members], right)
    for idx, (suffix, left, right) in enumerate(
        zip(suffixes, max_left.tolist(), max_right.tolist())
    ):
        if left + right:
            yield idx, len(suffix.before) - left, len(suffix.before) + right, None


def _find_occurrences(suffixes: list[Suffix], min_length: int) -> Iterator[Finding]:
    """Yield every occurrence of every repeat, using the digest of the repeat's bytes as its ID."""
    for members, left, right in find_maximal_repeats(suffixes, min_length):
        example = suffixes[members[0]]
        repeat_id = hashlib.sha256(
            example.before[:left][::-1] + example.after[:right]
        ).digest()[:16]
        for idx in members.tolist():
            yield idx, len(suffixes[idx].before) - left, len(
                suffixes[idx].before
            ) + right, repeat_id


def _texts(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).selectExpr("doc AS owner", "binary(text) AS text")


def _attach_segment_text(suffixes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the `text` of each suffix's segment, read from its example occurrence. Few other texts are shuffled.

    The sort-merge join makes duplicate rows adjacent, and a task reads only the first of them. If Spark splits them
    across tasks, each task emits the segment. This does not affect the findings, as the segment is a repeat anyway.
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners = [None]
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            owners = [owners[-1], *rows["owner"].to_pylist()]
            rows = rows.filter(
                pa.array(
                    [prev_owner != owner for prev_owner, owner in pairwise(owners)],
                    pa.bool_(),
                )
            )
            requested, full_texts = rows["wanted"].flatten(), rows["text"].to_pylist()
            ranges = (
                column.to_numpy().tolist()
                for column in (requested.field("start"), requested.field("length"))
            )
            row_indices = np.repeat(
                np.arange(len(rows)), rows["wanted"].value_lengths().to_numpy()
            )
            segments = [
                full_texts[row_idx][start : start + length]
                for row_idx, start, length in zip(row_indices, *ranges)
            ]
            yield pa.record_batch(
                [requested.field("suffix"), pa.array(segments, pa.binary())],
                ["suffix", "text"],
            )

    suffix = F.struct("seed", "digest", "anchor", "n_places").alias("suffix")
    requested_segments = F.collect_list(
        F.struct(suffix, "example.start", "example.length")
    ).alias("wanted")
    example_texts = prefilter_by_keys(texts, suffixes.select("example.owner"), "owner")
    requests = example_texts.join(
        suffixes.groupBy("example.owner").agg(requested_segments).hint("merge"), "owner"
    )
    schema = "suffix struct<seed: bigint, digest: binary, anchor: int, n_places: bigint>, text binary"
    return requests.mapInArrow(extract_segments, schema).select("suffix.*", "text")


def _expand_copies(matches: DataFrame) -> DataFrame:
    shifted = matches.withColumn(
        "shift", F.explode(F.expr("sequence(0, (copies - 1) * stride, stride)"))
    )
    return shifted.selectExpr(
        "owner", "start + shift AS start", "end + shift AS end", "repeat"
    )


def _merge_overlapping_ranges(fragments: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent fragments with the same owner and layout, keeping the first one's repeat ID."""
    window = Window.partitionBy("owner", "layout").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    first_repeat_id = F.expr("min_by(repeat, struct(start, repeat)) AS repeat")
    return (
        fragments.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("island", F.count_if("opens").over(window))
        .groupBy("owner", "layout", "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), first_repeat_id)
    )


def _collect_spans(ranges: DataFrame) -> DataFrame:
    """Merge each owner's ranges into maximal `spans`. The text's length bounds the number of distinct ranges.

    With starts and ends sorted independently, a span closes wherever an end precedes the next start.
    """
    distinct_ranges = F.collect_set(F.struct("start", "end"))
    return (
        ranges.groupBy("owner")
        .agg(
            F.sort_array(distinct_ranges["start"]).alias("starts"),
            F.sort_array(distinct_ranges["end"]).alias("ends"),
        )
        .selectExpr(
            "owner",
            """zip_with(filter(starts, (start, place) -> place = 0 OR start > ends[place - 1]),
                        filter(ends, (stop, place) -> place = size(ends) - 1 OR stop < starts[place + 1]),
                        (start, stop) -> named_struct('start', start, 'end', stop)) AS spans""",
        )
    )


def _text_outside_spans() -> Column:
    """Return the bytes of `text` outside `spans`. Casting to string allows a one-pass concat and changes no bytes."""
    return F.expr("""binary(concat_ws('', zip_with(
        array_prepend(spans.end, 0), array_append(spans.start, length(text)),
        (start, stop) -> string(substring(text, start + 1, stop - start)))))""")
