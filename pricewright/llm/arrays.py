"""NumPy building blocks for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values scrambled one to one, the same way on every machine."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_ngrams(tokens: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every `size` consecutive tokens, in a logarithmic number of passes."""
    hashes = tokens.astype(np.uint64) + GOLDEN_GAMMA
    for step in _doubling_steps(size):
        left = hashes[:-step] * GOLDEN_GAMMA
        left ^= left >> 29
        left += hashes[step:]
        hashes = left
    return mixed(hashes)


class SpanHashes:
    """A 64-bit polynomial hash of any stretch of the tokens, in constant time for each."""

    def __init__(self, tokens: np.ndarray):
        self._powers = np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(tokens)))
        self._scale = np.uint64(pow(int(GOLDEN_GAMMA), -len(tokens), 1 << 64))
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(self._powers * tokens, out=self._sums[1:])

    def at(self, starts: np.ndarray, size: int) -> np.ndarray:
        sums = self._sums[starts + size] - self._sums[starts]
        return mixed(sums * self._powers[-1 - starts] * self._scale + np.uint64(size))


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    for step in _doubling_steps(size):
        values = np.minimum(values[:-step], values[step:])
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these lengths start, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_group_ids(lengths: np.ndarray) -> np.ndarray:
    """For each member of consecutive groups of these lengths, the number of its group."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, ..., start + length - 1`, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of every stretch in which no column changes."""
    size = len(columns[0])
    changed = np.zeros(size, bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=size)


def equi_join_indices(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """An equi-join: the positions in `keys` and in `sorted_keys` of every equal pair."""
    first = np.searchsorted(sorted_keys, keys, "left")
    counts = np.searchsorted(sorted_keys, keys, "right") - first
    return lengths_to_group_ids(counts), concat_ranges(first, counts)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The union of each group's spans, in order. Spans that touch become one."""
    if not len(groups):
        return groups, starts, ends
    shift = groups.astype(np.int64) * (int(ends.max()) + 1)
    order = np.argsort(shift + starts)
    reach = np.maximum.accumulate((shift + ends)[order])
    first = np.flatnonzero(
        np.concatenate([[True], (shift + starts)[order[1:]] > reach[:-1]])
    )
    return (
        groups[order[first]],
        starts[order[first]],
        np.maximum.reduceat(ends[order], first),
    )


def factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Number the distinct rows of a matrix in order of first appearance, comparing them exactly."""
    rows = np.ascontiguousarray(rows)
    kind = pa.binary(rows.shape[1] * rows.itemsize)
    packed = pa.Array.from_buffers(kind, len(rows), [None, pa.py_buffer(rows.ravel())])
    return packed.dictionary_encode().indices.to_numpy()


def batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about `budget`. No item is ever cut."""
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // budget)):
        yield slice(int(start), int(start + length))


def build_struct_lists(
    owners: np.ndarray, n_lists: int, **fields: pa.Array | np.ndarray
) -> pa.Array:
    """`n_lists` lists of structs, from fields that are sorted by the list that owns them."""
    offsets = lengths_to_offsets(np.bincount(owners, minlength=n_lists)).astype(
        np.int32
    )
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def _doubling_steps(size: int) -> Iterator[int]:
    """The shifts that grow a stretch of one item to `size` by joining it with a shifted copy."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        yield step
        covered += step
