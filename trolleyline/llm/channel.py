"""A noisy channel model of word obfuscation, and the lattice of candidate original texts.

The channel substitutes a homoglyph for a letter, inserts a run of separators into a word, or repeats a character.
A lattice node is one character, a whole run of separators, or the tail of a repeated-character run after its second
character. Each node has arcs that keep it as written, replace it with a letter it resembles, or drop it.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from trolleyline.llm.arrays import lengths_to_offsets

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
# These homoglyphs are treated as punctuation at the end of a word.
TRAILING_PUNCTUATION = "!|+(*"

# Edit costs are negative log probabilities (natural log).
HOMOGLYPH_COST = 1.0
# Cost of reading a homoglyph inside a word literally, since the language model sees only a word boundary there.
LITERAL_SIGN_COST = 5.0
DOUBLING_COST = 9.0
WORD_BREAK_COST = 11.0
# Cost of an edit in an obvious pattern: a tripled character, three doubled characters, or three spaced-out characters.
PATTERN_COST = 0.2
# Additional cost each time the length of a separator run doubles.
WIDTH_COST = 0.1

# The language model's symbols are the word boundary, a to z with accents removed, and one for all other letters.
NGRAM_ORDER = 4
BOUNDARY, OTHER_LETTER, N_SYMBOLS = 0, 27, 28
PADDING = "\n" * (2 * NGRAM_ORDER - 1)

# Arc indices: 0 keeps the node as written, the following arcs substitute letters, and the last drops the node.
DROP = 1 + max(map(len, HOMOGLYPHS.values()))


def _encode_symbol(character: str) -> int:
    if not character.isalpha():
        return BOUNDARY
    base = unicodedata.normalize("NFKD", character)[0]
    return ord(base) - ord("a") + 1 if "a" <= base <= "z" else OTHER_LETTER


def _build_arc_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build symbol and cost tables indexed by node kind and arc. Plain symbols come first, then homoglyphs."""
    shape = N_SYMBOLS + len(HOMOGLYPHS), DROP + 1
    symbols = np.full(shape, BOUNDARY, np.int32)
    costs = np.full(shape, np.inf)
    symbols[:N_SYMBOLS, 0], costs[:N_SYMBOLS, 0], costs[N_SYMBOLS:, 0] = (
        range(N_SYMBOLS),
        0,
        LITERAL_SIGN_COST,
    )
    for kind, letters in enumerate(HOMOGLYPHS.values(), N_SYMBOLS):
        for arc, letter in enumerate(letters, 1):
            symbols[kind, arc], costs[kind, arc] = (
                _encode_symbol(letter),
                HOMOGLYPH_COST,
            )
    return symbols, costs


ARC_SYMBOLS, _ARC_COSTS = _build_arc_tables()
_ARCS_BY_KIND = [
    [arc for arc in zip(range(DROP), symbols, costs) if arc[2] < np.inf]
    for symbols, costs in zip(ARC_SYMBOLS.tolist(), _ARC_COSTS.tolist())
]

# Lookup tables for the Basic Multilingual Plane. Higher code points are clipped to U+FFFF, which is not a letter.
_CODE_POINT_SYMBOLS = np.array(
    [_encode_symbol(chr(code)) for code in range(1 << 16)], np.uint8
)
_CODE_POINT_KINDS = _CODE_POINT_SYMBOLS.copy()
_CODE_POINT_KINDS[[*map(ord, HOMOGLYPHS)]] = range(N_SYMBOLS, len(ARC_SYMBOLS))
_IS_TRAILING_PUNCTUATION = np.isin(
    range(len(ARC_SYMBOLS)), _CODE_POINT_KINDS[[*map(ord, TRAILING_PUNCTUATION)]]
)


class CharacterBuffer:
    """A batch of texts, lowercased and concatenated with newline padding around each."""

    def __init__(self, texts: Sequence[str | None]):
        lowered = [(text or "").lower() for text in texts]
        self.text = PADDING.join(["", *lowered, ""])
        self.codes = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)
        self.symbols = _CODE_POINT_SYMBOLS.take(self.codes, mode="clip")
        bounds = lengths_to_offsets([len(text) + len(PADDING) for text in lowered])
        self.starts = bounds[:-1] + len(PADDING)
        self.ends = bounds[1:]

    def gaps(
        self, in_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts and ends of gaps between words, whether each lies within one text, and the word lengths."""
        starts, ends = find_true_runs(in_word)
        is_inner = np.ones(len(starts) + 1, bool)
        is_inner[np.searchsorted(starts, self.ends)] = False
        return ends[:-1], starts[1:], is_inner[1:-1], ends - starts


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values. The mask must be false at both ends."""
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return edges[::2], edges[1::2]


@dataclass(frozen=True)
class Lattice:
    """A lattice over `characters`, storing each node's start offset, kind and drop cost (which may be infinite)."""

    characters: CharacterBuffer
    starts: np.ndarray
    kinds: np.ndarray
    drop_costs: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str | None]) -> "Lattice":
        characters = CharacterBuffer(texts)
        codes = characters.codes
        kinds = _CODE_POINT_KINDS.take(characters.codes, mode="clip")
        is_letter = characters.symbols != BOUNDARY
        in_word = kinds != BOUNDARY
        starts, ends = find_true_runs(_IS_TRAILING_PUNCTUATION.take(kinds))
        in_word[_run_positions(starts, ends, ~in_word[ends])] = False

        starts, ends, is_inner, lengths = characters.gaps(in_word)
        singleton_gap = np.pad(is_inner & (lengths[:-1] == 1) & (lengths[1:] == 1), 1)
        is_spacer = np.zeros(len(codes), bool)
        is_spacer[
            _run_positions(
                starts,
                ends,
                singleton_gap[1:-1] & (singleton_gap[:-2] | singleton_gap[2:]),
            )
        ] = True

        # Repeated homoglyphs are not noise unless a letter follows. With no letter on either side, they are literal.
        is_repeat = np.pad(codes[1:] == codes[:-1], (1, 0)) & in_word
        starts, ends = find_true_runs(in_word & ~is_letter | is_spacer)
        is_repeat[_run_positions(starts, ends, ~is_letter[ends])] = False
        isolated = _run_positions(
            starts, ends, ~is_letter[ends] & ~is_letter[starts - 1]
        )
        in_word[isolated] = is_spacer[isolated] = False

        drop_costs = np.full(len(codes), np.inf, np.float32)
        is_node_start = np.ones(len(codes), bool)
        repeats = np.flatnonzero(is_repeat)
        nearby = {
            offset: is_repeat[repeats + offset] for offset in (-4, -2, -1, 1, 2, 4)
        }
        is_pattern = (
            nearby[-1]
            | nearby[1]
            | nearby[-2] & (nearby[-4] | nearby[2])
            | nearby[2] & nearby[4]
        )
        drop_costs[repeats] = np.where(is_pattern, PATTERN_COST, DOUBLING_COST)
        is_node_start[repeats[nearby[-1] & nearby[-2]]] = False

        starts, ends, is_inner, _ = characters.gaps(in_word)
        starts, ends = starts[is_inner], ends[is_inner]
        width_penalty = WIDTH_COST * np.log2(ends - starts, dtype=np.float32)
        drop_costs[starts] = (
            np.where(is_spacer[starts], PATTERN_COST, WORD_BREAK_COST) + width_penalty
        )
        is_node_start[_run_positions(starts + 1, ends, ends - starts > 1)] = False
        node_starts = np.flatnonzero(is_node_start)
        return cls(
            characters,
            node_starts,
            (kinds * in_word).take(node_starts),
            drop_costs.take(node_starts),
        )

    def arc_costs(self, nodes: np.ndarray) -> np.ndarray:
        """Return the channel cost of each arc, with one row per node. Missing arcs have infinite cost."""
        costs = _ARC_COSTS[self.kinds[nodes]]
        costs[:, DROP] = self.drop_costs[nodes]
        return costs

    def arcs(self, start: int, end: int) -> Iterator[list[tuple[int, int, float]]]:
        """Yield a list of (arc index, symbol, cost) tuples for each node in the range."""
        for kind, drop_cost in zip(
            memoryview(self.kinds[start:end]), memoryview(self.drop_costs[start:end])
        ):
            yield (
                [*_ARCS_BY_KIND[kind], (DROP, BOUNDARY, drop_cost)]
                if drop_cost < np.inf
                else _ARCS_BY_KIND[kind]
            )

    def read(self, arcs: np.ndarray) -> list[str]:
        """Reconstruct the texts from the arc chosen at each node."""
        characters = self.characters
        changed = np.flatnonzero(arcs)
        starts = self.starts[changed]
        ends = self.starts[changed + 1]
        is_dropped = arcs[changed] == DROP
        codes = characters.codes.copy()
        codes[starts] = ARC_SYMBOLS[self.kinds[changed], arcs[changed]] + ord("a") - 1
        # Collapse the tail of a repeated-character run into one character.
        is_tail = (np.diff(self.starts) > 1) & (self.kinds[:-1] != BOUNDARY)
        deleted = np.union1d(
            _run_positions(starts, ends, is_dropped),
            _run_positions(self.starts[:-1] + 1, self.starts[1:], is_tail),
        )
        text = np.delete(codes, deleted).tobytes().decode("utf-32-le")
        bounds = (
            offsets - np.searchsorted(deleted, offsets)
            for offsets in (characters.starts, characters.ends)
        )
        return [text[start:end] for start, end in zip(*bounds)]


def _run_positions(
    starts: np.ndarray, ends: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return every position covered by the runs that `mask` selects."""
    starts, lengths = starts[mask], ends[mask] - starts[mask]
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )
