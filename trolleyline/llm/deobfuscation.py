"""Text deobfuscation by noisy-channel decoding: "1d10t", "i d i o t" and "idiooot" become "idiot".

The source model is a character n-gram language model trained on the whole corpus. The candidate decodings of a text
form a lattice (see `channel`), and the Viterbi algorithm finds the most likely one. Most positions are unambiguous,
and all paths converge after a few such positions, so the lattice splits into short independent segments. A vectorised
check skips the majority of segments, where the original text is provably optimal. The rest are searched over all arcs
in vectorised batches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolleyline.llm.arrays import lengths_to_offsets, slices_by_size, text_slices
from trolleyline.llm.channel import (
    ARC_SYMBOLS,
    DROP,
    PADDING,
    N_SYMBOLS,
    NGRAM_ORDER,
    CharacterBuffer,
    Lattice,
)

_CONTEXT_LENGTH = NGRAM_ORDER - 1
_N_CONTEXTS = N_SYMBOLS**_CONTEXT_LENGTH

# Segments with more ambiguous positions than this go straight to Viterbi, as enumerating their detours would be slower.
_FEW_AMBIGUITIES_THRESHOLD = 8
# Positions per vectorised batch, and how many positions the scalar search handles in the time of one vectorised step.
_VECTORISED_BATCH_POSITIONS = 1 << 16
_POSITIONS_PER_STEP = 20
# Tolerance for floating-point rounding when comparing costs.
_EPSILON = 1e-6


@dataclass(frozen=True)
class Deobfuscator:
    """Viterbi decoder. `costs` holds the negative log probability of each n-gram's last symbol given its context.

    A state encodes the most recent symbols. Ties between paths into a state go to the lowest source state, then arc.
    """

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "Deobfuscator":
        """Fit the model on character n-gram counts. Its size is bounded by the alphabet, regardless of corpus size."""
        partial_counts = docs.select(F.make_valid_utf8("text")).mapInArrow(
            _count_ngrams, "gram bigint, n bigint"
        )
        total_counts = (
            partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros(N_SYMBOLS**NGRAM_ORDER)
        counts[total_counts["gram"].to_numpy()] = total_counts["n"].to_numpy()
        return cls(
            -np.log(_witten_bell(counts.reshape((N_SYMBOLS,) * NGRAM_ORDER)))
            .astype(np.float32)
            .ravel()
        )

    def restore(self, text: Column | str) -> Column:
        """Return the most likely decoding in lower case, or an empty string for null. Runs in linear time."""

        @F.arrow_udf("string")
        def restore(texts: pa.Array) -> pa.Array:
            chunks = (
                self.restore_all(texts[rows].to_pylist()) for rows in text_slices(texts)
            )
            return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in chunks])

        return restore(F.make_valid_utf8(text))

    def restore_all(self, texts: Sequence[str | None]) -> list[str]:
        """Decode an in-memory batch of texts; see `restore`."""
        lattice = Lattice.of(texts)
        symbols = np.pad(ARC_SYMBOLS[:, 0].take(lattice.kinds), (_CONTEXT_LENGTH, 0))
        ngrams = _encode_ngrams(
            [
                symbols[offset : len(symbols) - _CONTEXT_LENGTH + offset]
                for offset in range(NGRAM_ORDER)
            ]
        )
        starts, lengths = self._stretches_to_search(lattice, ngrams)
        segments = (starts, lengths, ngrams[starts] // N_SYMBOLS)
        arcs = np.zeros(len(ngrams), np.int8)
        for batch in slices_by_size(lengths, _VECTORISED_BATCH_POSITIONS):
            # Use the scalar search for outlier long segments, which would need many vectorised steps on tiny arrays.
            estimated_work = lengths_to_offsets(
                lengths[batch]
            ) + _POSITIONS_PER_STEP * np.append(lengths[batch], 0)
            vectorised = slice(batch.start + estimated_work.argmin(), batch.stop)
            for start, length, state in zip(
                *(array[batch.start : vectorised.start].tolist() for array in segments)
            ):
                arcs[start : start + length] = self._search(
                    lattice, start, length, state
                )
            if vectorised.start < vectorised.stop:
                self._search_in_step(
                    lattice, *(array[vectorised] for array in segments), arcs
                )
        return lattice.read(arcs)

    def _stretches_to_search(
        self, lattice: Lattice, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return segment starts and lengths, longest first, skipping segments where the original text is optimal."""
        has_substitutions = lattice.kinds >= N_SYMBOLS
        ambiguous = np.flatnonzero((lattice.drop_costs < np.inf) | has_substitutions)
        segment_offsets = np.flatnonzero(
            np.diff(ambiguous, prepend=-NGRAM_ORDER) > _CONTEXT_LENGTH
        )
        n_ambiguous = np.diff(segment_offsets, append=len(ambiguous))
        starts = ambiguous[segment_offsets]
        ends = ambiguous[segment_offsets + n_ambiguous - 1]
        needs_search = n_ambiguous > _FEW_AMBIGUITIES_THRESHOLD
        needs_search[np.searchsorted(ends, np.flatnonzero(has_substitutions))] = True
        candidate_drops = self._winning_detours(
            ngrams, lattice.drop_costs, ambiguous[np.repeat(~needs_search, n_ambiguous)]
        )
        needs_search[np.searchsorted(ends, candidate_drops)] = True
        starts, lengths = (
            starts[needs_search],
            ends[needs_search] - starts[needs_search] + NGRAM_ORDER,
        )
        longest_first = np.argsort(-lengths)
        return starts[longest_first], lengths[longest_first]

    def _winning_detours(
        self, ngrams: np.ndarray, drop_costs: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the last dropped position of each detour from `positions` that costs no more than the original text.

        A detour is a path that drops one or more positions and ends when it rejoins the original text's state. A
        decoding's cost delta is the sum of its detours' deltas, so it can only beat the original if a detour does.
        """
        baseline_costs = self.costs.take(ngrams)
        symbols = ngrams % N_SYMBOLS
        can_drop = drop_costs < np.inf
        states = ngrams[positions] // N_SYMBOLS
        deltas = np.zeros(len(positions))
        candidate_drops = [positions[:0]]
        while len(positions):
            deltas = deltas + drop_costs[positions] - baseline_costs[positions]
            next_drops = []
            for step in range(1, NGRAM_ORDER):
                lookahead = positions + step
                branches = np.flatnonzero(can_drop[lookahead])
                next_drops.append(
                    (lookahead[branches], states[branches], deltas[branches])
                )
                next_ngrams = states * N_SYMBOLS + symbols[lookahead]
                states = next_ngrams % _N_CONTEXTS
                deltas = (
                    deltas + self.costs.take(next_ngrams) - baseline_costs[lookahead]
                )
            candidate_drops.append(positions[deltas < _EPSILON])
            positions, states, deltas = map(np.concatenate, zip(*next_drops))
        return np.concatenate(candidate_drops)

    def _search_in_step(
        self,
        lattice: Lattice,
        starts: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
        best_arcs: np.ndarray,
    ) -> None:
        """Run vectorised Viterbi over segments sorted longest first, filling `best_arcs` in place.

        All active paths share one array, ordered by segment and state.
        """
        segment_ids = np.arange(len(starts), dtype=np.int32)
        costs = np.zeros(len(starts))
        backpointers = []
        n_active = np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        for step, n in enumerate(n_active):
            positions = starts[:n] + step
            arc_costs = lattice.arc_costs(positions)
            arc_symbols = ARC_SYMBOLS[lattice.kinds[positions]]
            parents, arcs = np.nonzero(
                (arc_costs < np.inf).take(
                    segment_ids[: np.searchsorted(segment_ids, n)], axis=0
                )
            )
            segment_ids = segment_ids.take(parents)
            states = states.take(parents)
            emits_symbol = arcs != DROP
            arc_indices = segment_ids * (DROP + 1) + arcs
            ngrams = states * N_SYMBOLS + arc_symbols.take(arc_indices)
            costs = (
                costs.take(parents)
                + arc_costs.take(arc_indices)
                + self.costs.take(ngrams) * emits_symbol
            )
            states = np.where(emits_symbol, ngrams % _N_CONTEXTS, states)
            best = _argmin_by_key(segment_ids * _N_CONTEXTS + states, costs)
            segment_ids = segment_ids.take(best)
            states = states.take(best)
            costs = costs.take(best)
            backpointers.append(
                (parents.take(best).astype(np.int32), arcs.take(best).astype(np.int8))
            )

        # Backtrack. Each segment ends with a single path, and segments ending at a step are last in that step's arrays.
        paths = starts[:0]
        for step in reversed(range(len(backpointers))):
            (parents, arcs), n = backpointers[step], n_active[step]
            paths = np.concatenate(
                [paths, np.arange(len(parents) - n + len(paths), len(parents))]
            )
            best_arcs[starts[:n] + step], paths = arcs[paths], parents[paths]

    def _search(
        self, lattice: Lattice, start: int, length: int, state: int
    ) -> list[int]:
        """Return one segment's best arcs by scalar Viterbi. Paths are linked lists, so pruned ones are freed early."""
        costs = memoryview(self.costs)
        paths = {state: (0.0, None)}
        for candidate_arcs in lattice.arcs(start, start + length):
            next_paths = {}
            for state, (cost, path) in sorted(paths.items()):
                for arc, symbol, channel_cost in candidate_arcs:
                    total, next_state = cost + channel_cost, state
                    if arc != DROP:
                        ngram = state * N_SYMBOLS + symbol
                        total = total + costs[ngram]
                        next_state = ngram % _N_CONTEXTS
                    if (
                        next_state not in next_paths
                        or total < next_paths[next_state][0]
                    ):
                        next_paths[next_state] = total, (arc, path)
            paths = next_paths

        reversed_arcs, ((_, path),) = [], paths.values()
        while path:
            arc, path = path
            reversed_arcs.append(arc)
        return reversed_arcs[::-1]


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum-cost entry for each key, in key order."""
    # Sorting keys packed with their indices is several times faster than a stable argsort.
    packed = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    order, keys = packed & 0xFFFFFFFF, packed >> 32
    bounds = np.concatenate([[True], keys[1:] != keys[:-1], [True]]).nonzero()[0]
    costs, starts = costs.take(order), bounds[:-1]
    min_indices = (
        costs == np.minimum.reduceat(costs, starts).repeat(bounds[1:] - starts)
    ).nonzero()[0]
    return order.take(
        min_indices
        if len(min_indices) == len(starts)
        else min_indices[np.searchsorted(min_indices, starts)]
    )


def _encode_ngrams(symbols: Sequence) -> int | np.ndarray:
    """Encode an n-gram's symbols as an integer id. Pass one array per position to encode many n-grams at once."""
    ngram_id = 0
    for symbol in symbols:
        ngram_id = ngram_id * N_SYMBOLS + symbol
    return ngram_id


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_SYMBOLS**NGRAM_ORDER, np.int64)
    for (texts,) in (batch.columns for batch in batches):
        for rows in text_slices(texts):
            # Count each text with its trailing padding, so the counts do not depend on how rows are batched.
            symbols = (
                CharacterBuffer(texts[rows].to_pylist())
                .symbols[len(PADDING) - _CONTEXT_LENGTH :]
                .astype(np.int32)
            )
            np.add.at(
                counts,
                _encode_ngrams(
                    [
                        symbols[offset : len(symbols) - _CONTEXT_LENGTH + offset]
                        for offset in range(NGRAM_ORDER)
                    ]
                ),
                1,
            )
    seen = np.flatnonzero(counts)
    yield pa.record_batch([seen, counts[seen]], ["gram", "n"])


def _witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return the conditional probability of the last axis given the others, with Witten-Bell smoothing."""
    backoff_probs = (
        _witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / N_SYMBOLS
    )
    n_successors = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_successors * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + n_successors
    )
