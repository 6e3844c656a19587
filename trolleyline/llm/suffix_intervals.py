"""Find maximal repeats from the LCP intervals of an enhanced suffix array (Abouelhoda et al. 2004).

Each task in `repeats` runs this on one partition of the sparse suffix array. LCP stands for longest common prefix.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np


class Suffix(NamedTuple):
    """A sampled suffix: its leading bytes, the bytes `before` it in reverse order, and how often both occur together."""

    after: bytes
    before: bytes
    n_places: int


class Repeat(NamedTuple):
    """The indices of the suffixes that match for `left` bytes before their start and `right` bytes from it."""

    members: np.ndarray
    left: int
    right: int


class Interval(NamedTuple):
    """An LCP interval: entries in [`first`, `end`) share a prefix of `depth` bytes, longer than the parent's."""

    first: int
    end: int
    depth: int
    parent_depth: int


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(a), len(b))
    return (
        length
        - ((int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])).bit_length() + 7)
        // 8
    )


def build_enhanced_suffix_array(
    strings: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the strings in sorted order, and the LCP length of each adjacent pair."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    return np.array(order), np.array(
        [common_prefix_length(strings[i], strings[j]) for i, j in pairwise(order)]
    )


def iter_lcp_intervals(lcp_array: Sequence[int]) -> Iterator[Interval]:
    """Yield the internal nodes of the LCP interval tree in post-order, using one stack-based scan of the LCP array."""
    stack = [(-1, 0)]
    for end, lcp in enumerate([*lcp_array, -1], 1):
        start = end - 1
        while lcp < stack[-1][0]:
            depth, start = stack.pop()
            yield Interval(start, end, depth, max(lcp, stack[-1][0]))
        if lcp > stack[-1][0]:
            stack.append((lcp, start))


def find_maximal_repeats(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterator[Repeat]:
    """Yield the maximal repeat extending each repeated string of `min_length` bytes that spans the suffixes' start.

    An LCP interval holds all occurrences of a right-maximal string. Because only some suffixes are sampled, the repeat
    may begin before them, so its occurrences are extended to the left while they all match. It is maximal where the
    left extensions diverge. If it is still too short at that point, each subset of occurrences that still matches is
    extended further. Each repeat is yielded once, with all its occurrences.
    """
    if len(suffixes) == 1:
        if suffixes[0].n_places > 1:
            yield Repeat(np.array([0]), len(suffixes[0].before), len(suffixes[0].after))
        return

    right_contexts, left_contexts, _ = zip(*suffixes)
    (suffix_array, lcp_array), (left_order, left_lcp_array) = (
        build_enhanced_suffix_array(right_contexts),
        build_enhanced_suffix_array(left_contexts),
    )
    suffix_ranks = np.argsort(suffix_array)
    left_ranks = np.argsort(left_order)[suffix_array]

    def find_leaf_repeat(suffix: Suffix) -> Repeat:
        ranks = np.sort(
            left_ranks[_find_prefix_range(suffix.after, right_contexts, suffix_array)]
        )
        left_range = _find_prefix_range(suffix.before, left_contexts, left_order)
        members = left_order[
            ranks[(left_range.start <= ranks) & (ranks < left_range.stop)]
        ]
        return Repeat(members, len(suffix.before), len(suffix.after))

    def find_interval_repeats(interval: Interval) -> Iterator[Repeat]:
        ranks = np.sort(left_ranks[interval.first : interval.end])
        extensions = np.minimum.reduceat(left_lcp_array[: ranks[-1]], ranks[:-1])
        # A shorter extension leaves the repeat below `min_length`, and a longer one is handled by the parent interval.
        min_extension = min_length - interval.depth
        max_extension = min_length - interval.parent_depth - 1
        for left_interval in iter_lcp_intervals(
            np.minimum(
                np.maximum(extensions, min_extension - 1), max_extension
            ).tolist()
        ):
            if left_interval.depth >= min_extension:
                members = left_order[ranks[left_interval.first : left_interval.end]]
                member_ranks = suffix_ranks[members]
                left = extensions[left_interval.first : left_interval.end - 1].min()
                yield Repeat(
                    members,
                    int(left),
                    int(lcp_array[member_ranks.min() : member_ranks.max()].min()),
                )

    leaf_repeats = (
        find_leaf_repeat(suffix) for suffix in suffixes if suffix.n_places > 1
    )
    seen = set()
    for repeat in chain(
        leaf_repeats,
        chain.from_iterable(
            map(find_interval_repeats, iter_lcp_intervals(lcp_array.tolist()))
        ),
    ):
        if (dedup_key := (repeat.members[0], repeat.left, repeat.right)) not in seen:
            seen.add(dedup_key)
            yield repeat


def _find_prefix_range(
    prefix: bytes, strings: Sequence[bytes], order: np.ndarray
) -> slice:
    """Return the slice of `order` whose strings start with `prefix`."""

    def get_prefix(idx: int) -> bytes:
        return strings[idx][: len(prefix)]

    return slice(
        bisect_left(order, prefix, key=get_prefix),
        bisect_right(order, prefix, key=get_prefix),
    )
