"""Per-block enhanced suffix arrays and traversal of their longest common prefix (LCP) intervals."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Sentinel left context for a suffix with no preceding byte, and for a left-diverse interval,
# whose suffixes are preceded by different bytes.
DIVERSE = -1


class EnhancedSuffixArray:
    """Sorted suffixes, each with its preceding byte and its LCP length with the next suffix.

    `repeated` flags a suffix that represents multiple identical suffixes.
    """

    def __init__(
        self, suffixes: Sequence[bytes], before: Sequence[int], repeated: Sequence[bool]
    ):
        self.order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        self.suffixes = [suffixes[i] for i in self.order]
        self.before = [before[i] for i in self.order]
        self.repeated = [repeated[i] for i in self.order]
        self.common = [*map(_common_prefix_length, self.suffixes, self.suffixes[1:]), 0]

    def maximal_intervals(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield `(length, first, end)` per maximal repeat; suffixes `order[first:end]` start with it."""
        entries = zip(map(len, self.suffixes), self.common, self.before, self.repeated)
        return scan_intervals(entries, min_length)


def scan_intervals(
    entries: Iterable[tuple[int, int, int, bool]], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the maximal intervals of sorted suffixes, given as `(length, lcp, before, repeated)`.

    LCP intervals are traversed bottom-up with a stack. Each is a right-maximal repeat, and is also
    left-maximal if its suffixes are preceded by different bytes.
    """
    stack = [[0, 0, DIVERSE]]
    for rank, (suffix_length, lcp, left_context, is_repeated) in enumerate(entries):
        first = rank
        if is_repeated and suffix_length > stack[-1][0]:
            stack.append([suffix_length, rank, left_context])
        while lcp < stack[-1][0]:
            length, first, interval_context = stack.pop()
            left_context = left_context if left_context == interval_context else DIVERSE
            if left_context == DIVERSE and length >= min_length:
                yield length, first, rank + 1
        if lcp > stack[-1][0]:
            stack.append([lcp, first, left_context])
        elif left_context != stack[-1][2]:
            stack[-1][2] = DIVERSE


def build_sparse_suffix_array(
    data: bytes, starts: np.ndarray, ends: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes `data[start:end]` and each one's LCP with the next.

    `starts` must be ascending and include every position in a text where the first `prefix_length`
    bytes of any of the suffixes occur. Each suffix is then a chain of segments, each extending
    through the next suffix's prefix, and only a chain's last segment can be a prefix of another
    segment. So only segments are compared bytewise, and the chains are ranked by prefix doubling,
    which stays cheap regardless of how much they overlap.
    """
    n = len(starts)
    is_last = np.append(ends[1:] != ends[:-1], True)
    stops = np.where(is_last, ends, np.roll(starts, -1) + prefix_length)
    segment_to_id: dict[bytes, int] = {}
    slices = (
        data[start:stop] for start, stop in zip(memoryview(starts), memoryview(stops))
    )
    segment_ids = np.fromiter(
        (segment_to_id.setdefault(segment, len(segment_to_id)) for segment in slices),
        np.int64,
        n,
    )
    segments = list(segment_to_id)

    # Entry `n` is a sentinel for the empty chain, which follows every last segment and sorts first.
    segment_ranks = np.argsort(sorted(range(len(segments)), key=segments.__getitem__))
    ranks = np.append(segment_ranks[segment_ids] + 1, 0)
    jumps = np.append(np.where(is_last, n, np.arange(1, n + 1)), n)
    levels = []
    while jumps.min() < n:
        levels.append((ranks.astype(np.int32), jumps.astype(np.int32)))
        _, ranks = np.unique(ranks * (n + 1) + ranks[jumps], return_inverse=True)
        jumps = jumps[jumps]
    order = np.argsort(ranks[:n], kind="stable")

    left, right = order[:-1], order[1:]
    for ranks, jumps in reversed(levels):
        is_equal = (
            (ranks[left] == ranks[right]) & (jumps[left] < n) & (jumps[right] < n)
        )
        left = np.where(is_equal, jumps[left], left)
        right = np.where(is_equal, jumps[right], right)
    pairs, pair_idx = np.unique(
        segment_ids[left] * n + segment_ids[right], return_inverse=True
    )
    pair_lcps = (
        _common_prefix_length(segments[pair // n], segments[pair % n])
        for pair in pairs.tolist()
    )
    lcp = starts[left] - starts[order[:-1]] + np.fromiter(pair_lcps, np.int64)[pair_idx]
    return order, np.append(lcp, 0)


def _common_prefix_length(first: bytes, second: bytes) -> int:
    size = min(len(first), len(second))
    left, right = first[:size], second[:size]
    diff_bits = 0 if left == right else int.from_bytes(left) ^ int.from_bytes(right)
    return size - (diff_bits.bit_length() + 7) // 8
