"""Tokenize batches of texts into words within a Spark task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricewright.llm.arrays import (
    GOLDEN_GAMMA,
    batch_slices,
    mixed,
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
)

_CHUNK_BYTES = 1 << 20
# Estimated state overhead per text, so that chunks of very short texts are also bounded.
_BYTES_PER_TEXT = 1 << 10


class TokenizedTexts:
    """A batch of texts tokenized on ASCII whitespace. Null texts have no tokens.

    `ids` indexes into `vocabulary`; the tokens of text `i` are `ids[offsets[i]:offsets[i + 1]]`.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_nonempty = byte_lengths(tokens) > 0
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()
        self.offsets = lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash per token. Unlike token ids, hashes are stable across batches."""
        return hash_strings(self.vocabulary)[self.ids]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of each `size`-token window within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return lengths_to_group_ids(counts), concat_ranges(self.offsets[:-1], counts)

    def window_ids(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return one row of token ids per window."""
        if not len(starts):
            return np.empty((0, size), self.ids.dtype)
        return np.lib.stride_tricks.sliding_window_view(self.ids, size)[starts]

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum the token values of each text, given one value per vocabulary entry."""
        values = vocab_values.to_numpy(zero_copy_only=False)
        return np.diff(lengths_to_offsets(values[self.ids])[self.offsets])

    def joined(self, positions: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the tokens at `positions` with spaces, in groups sized by `counts`."""
        tokens = self.vocabulary.take(self.ids[positions])
        groups = pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), tokens
        )
        return pc.binary_join(groups, pa.scalar(" ", tokens.type))


def byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).fill_null(0).to_numpy().astype(np.int64)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets. Nulls are treated as empty."""
    binary = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits by summing a pseudorandom value per (position, byte) pair."""
    data, offsets = to_byte_buffer(strings)
    positions = concat_ranges(1, np.diff(offsets)).astype(np.uint64)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mixed(((positions << 8) | data) * GOLDEN_GAMMA), out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def iter_chunks(*texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about 1 MB each, regardless of Spark's Arrow batch size."""
    return batch_slices(sum(map(byte_lengths, texts)) + _BYTES_PER_TEXT, _CHUNK_BYTES)


def map_chunks(func: Callable[..., pa.Array], *texts: pa.Array) -> pa.Array:
    """Apply `func` to the columns one chunk at a time to bound memory usage."""
    results = [
        func(*(column[row_slice] for column in texts))
        for row_slice in iter_chunks(*texts)
    ]
    return pa.concat_arrays(results) if results else func(*texts)
