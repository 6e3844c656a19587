"""Byte-level BPE encoding and decoding for vocabularies in tiktoken's rank format.

Each task pre-tokenises a few megabytes of text into pieces and encodes each distinct piece once. Pieces are bucketed
by length into padded matrices, one piece per row. Each iteration merges the leftmost lowest-rank pair in every row,
drops the freed column and any finished rows, and looks up only the two new pairs in each row.
No shuffle is needed, and each DataFrame row is encoded independently, regardless of its other columns.
"""

import base64
import heapq
import os
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trolleyline.llm.arrays import (
    HashTable,
    list_array,
    lengths_to_offsets,
    slices_by_size,
    text_slices,
)

# Pre-tokenisation pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Maximum piece length per bucket. Matrix merging is quadratic in row width, so the rare longer pieces, such as
# a megabyte without a space, fall back to an equivalent heap-based merge.
BUCKET_LENGTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)

NO_MERGE = np.iinfo(np.int32).max
_ENCODE_CHUNK_BYTES = 2 << 20
_DECODE_CHUNK_IDS = 1 << 20


class ByteBpe:
    """A BPE tokeniser built from a mapping of byte strings to ranks. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must have no capturing group")
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._padding = max(tokens_by_id) + 1
        self._tokens = pa.array(
            map(tokens_by_id.get, range(self._padding)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._merges = HashTable(
            np.fromiter(merges, np.uint64),
            np.fromiter(merges.values(), np.int32),
            NO_MERGE,
        )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a rank file from the submitting machine, by default `RANKS_FILE` in `$TOKENIZER_DIR`."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without special tokens. Null or empty text gives []; invalid UTF-8 is replaced."""

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._encode(texts[rows])
                    for rows in text_slices(texts, _ENCODE_CHUNK_BYTES)
                ]
            )

        # Mark the UDF nondeterministic, or Spark re-evaluates it for every Python UDF that consumes the ids.
        return encode.asNondeterministic()(F.make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the list is null or contains an out-of-vocabulary id."""

        @F.arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            return pa.concat_arrays(
                [
                    self._decode(id_lists[rows])
                    for rows in slices_by_size(sizes, _DECODE_CHUNK_IDS)
                ]
            )

        return decode(ids)

    def round_trip(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Add each row's token `ids` for `text` and their `decoded` bytes, replacing any columns with those names.

        This runs in a single pass and uses far less memory than chaining `encode` and `decode`. With `packed`, the
        ids are one binary value of little-endian 32-bit integers, the layout that training jobs memory-map.
        """
        input_df = docs.drop("ids", "decoded").withColumn(
            "text", F.make_valid_utf8("text")
        )
        added_fields = StructType.fromDDL(
            f"ids {'binary' if packed else 'array<int>'}, decoded binary"
        )

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in text_slices(batch["text"], _ENCODE_CHUNK_BYTES)
            ):
                ids = self._encode(chunk["text"])
                chunk = chunk.append_column(
                    "ids", _pack_token_ids(ids) if packed else ids
                )
                yield chunk.append_column("decoded", self._decode(ids))

        return input_df.mapInArrow(
            encode_and_decode, StructType([*input_df.schema, *added_fields])
        )

    def _decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        decoded = pc.binary_join(
            list_array(pc.list_value_length(id_lists).fill_null(0).to_numpy(), tokens),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        splits = [
            pa.array(
                self._pattern.findall(text.as_py() or "", concurrent=False), pa.binary()
            )
            for text in texts
        ]
        pieces = (
            pa.chunked_array(splits, pa.binary()).combine_chunks().dictionary_encode()
        )
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(lengths_to_offsets([*map(len, splits)])),
            encoded.values,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Pieces that are already in the vocabulary skip merging."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        buckets = np.where(
            vocab_ids >= 0,
            -1,
            np.searchsorted(BUCKET_LENGTHS, pc.binary_length(pieces).to_numpy()),
        )
        encoded = [
            list_array(np.ones(np.sum(vocab_ids >= 0), int), vocab_ids[vocab_ids >= 0])
        ]
        for bucket in np.unique(buckets[vocab_ids < 0]):
            batch = pieces.filter(buckets == bucket).to_pylist()
            if bucket < len(BUCKET_LENGTHS):
                encoded.append(self._merge_in_matrix(batch, BUCKET_LENGTHS[bucket] + 1))
            else:
                ranks = {
                    token: rank for rank, token in enumerate(self._tokens.to_pylist())
                }
                encoded.append(
                    pa.array(
                        [_merge_with_heap(piece, ranks) for piece in batch],
                        pa.list_(pa.int32()),
                    )
                )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )

    def _merge_in_matrix(self, pieces: list[bytes], width: int) -> pa.ListArray:
        """Apply BPE merges to pieces shorter than `width`. The last column is always padding, which never merges."""
        tokens = np.full((len(pieces), width), self._padding, np.int32)
        token_mask = np.arange(width) < np.fromiter(map(len, pieces), int)[:, None]
        tokens[token_mask] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full_like(tokens, NO_MERGE)
        ranks[token_mask] = self._pair_ranks(
            tokens[token_mask], tokens[:, 1:][token_mask[:, :-1]]
        )

        merged = np.full_like(tokens, self._padding)
        piece_idx = np.arange(len(pieces))
        while len(piece_idx):
            columns = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(piece_idx)), columns]
            active = min_ranks != NO_MERGE
            merged[piece_idx[~active], :width] = tokens[~active]

            keep_mask = (np.arange(width) != columns[:, None] + 1) & active[:, None]
            piece_idx = piece_idx[active]
            columns = columns[active]
            min_ranks = min_ranks[active]
            width = width - 1
            tokens = tokens[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)

            rows = np.arange(len(piece_idx))
            tokens[rows, columns] = min_ranks
            ranks[rows, columns] = self._pair_ranks(
                min_ranks, tokens[rows, columns + 1]
            )
            ranks[rows, columns - 1] = self._pair_ranks(
                tokens[rows, columns - 1], min_ranks
            )
        token_mask = merged != self._padding
        return list_array(token_mask.sum(axis=1), merged[token_mask])

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges.get((left.astype(np.int64) << 32 | right).view(np.uint64))


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    return pa.array(
        [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists], pa.binary()
    )


def _merge_with_heap(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the token ids of one long piece. `ends` and `starts` form a doubly linked list of token boundaries."""
    ends = list(range(1, len(piece) + 2))
    starts = list(range(-1, len(piece)))

    def find_merges(start: int) -> list[tuple[int, int, int]]:
        if start < 0 or ends[start] == len(piece):
            return []
        end = ends[ends[start]]
        return (
            [(ranks[pair], start, end)] if (pair := piece[start:end]) in ranks else []
        )

    heap = sorted(chain.from_iterable(map(find_merges, range(len(piece)))))
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], starts[end] = end, 0, start
            for merge in find_merges(starts[start]) + find_merges(start):
                heapq.heappush(heap, merge)
    return [ranks[piece[start:end]] for start, end in enumerate(ends[:-1]) if end]
