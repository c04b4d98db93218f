"""Co-locate identical windows of a corpus without shuffling every window.

A window is a fixed number of consecutive tokens (words or bytes). Its *anchor* is its minimizer:
the minimum hash of the shorter n-grams it contains, so identical windows have the same anchor.
Consecutive windows with the same anchor form a *piece*. Every window belongs to exactly one piece,
and pieces are partitioned by anchor into *blocks*, where a search function compares their actual
text. Hashes are only used for partitioning: a collision adds work but never changes the result.

    shards --loads--> reducers --shared anchors--> shards --pieces--> blocks --matches--> shards

Texts are shuffled once, into shards of bounded size. A shard only emits pieces whose anchor occurs
more than once, and deduplicates them first, so even a passage found in a third of all documents is
sent to its block only once per shard. An anchor with very many distinct pieces, as in a huge
cluster of near duplicates, is *hot* (the `crowded` flag). To avoid skew, each of its windows is
rekeyed by its own hash and counted again, so that only repeated windows are shuffled. Each step
depends only on the contents of its group, so task retries produce the same output.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import (
    batch_slices,
    hash_ngrams,
    mixed,
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    find_runs,
    sliding_min,
)
from pricewright.llm.frames import select_id_and_text
from pricewright.llm.words import (
    TokenizedTexts,
    byte_lengths,
    iter_chunks,
    to_byte_buffer,
)
from pricewright.session import get_shuffle_partitions

HOT_ANCHOR_THRESHOLD = 20_000

_MIN_SHARD_BYTES = 256 << 10
_DEFAULT_SHARD_BYTES = 4 << 20
# Approximate size of one piece sent from a shard to a block.
_PIECE_BYTES = 400
_SEARCH_BATCH_BYTES = 1 << 20
_TILE_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)

# Records are packed into one row per (sender, receiver) pair for the shuffle.
MESSAGE_SCHEMA = "to int, sender int, records binary, text binary"
_PLACEMENTS_SENDER = -1

_LOAD_DTYPE = np.dtype([("anchor", "u8"), ("load", "u2")])
_SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "u8"), ("crowded", "?")])
_PLACEMENT_DTYPE = np.dtype([("piece", "i4"), ("position", "u4"), ("length", "u2")])
_PIECE_DTYPE = np.dtype(
    [
        ("part", "u2"),
        ("piece", "i4"),
        ("n_bytes", "i4"),
        ("repeated", "?"),
        ("doc_id", "i8"),
        ("start", "i4"),
    ]
)

NULL_ID = np.iinfo(np.int64).max


class ByteTokenizer:
    """Tokenize texts into UTF-8 bytes."""

    def __init__(self, texts: pa.Array):
        self.tokens, self.offsets = to_byte_buffer(texts)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        return _iter_slices(self.tokens.tobytes(), starts, ends)


class WordTokenizer:
    """Tokenize texts into words, ignoring differences in whitespace."""

    def __init__(self, texts: pa.Array):
        self._words = TokenizedTexts(texts)
        self.tokens, self.offsets = self._words.hashes(), self._words.offsets

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        counts = ends - starts
        for rows in batch_slices(counts, _TILE_SIZE):
            phrases = self._words.joined(
                concat_ranges(starts[rows], counts[rows]), counts[rows]
            )
            data, offsets = to_byte_buffer(phrases)
            yield from _iter_slices(data.tobytes(), offsets[:-1], offsets[1:])


@dataclass(frozen=True)
class WindowConfig:
    """Window settings: tokenizer (`units`), and window `size` and `anchor` length in tokens."""

    units: type[ByteTokenizer] | type[WordTokenizer]
    size: int
    anchor: int

    def __post_init__(self):
        if not 1 <= self.anchor <= self.size <= _TILE_SIZE:
            raise ValueError(f"A window must have between 1 and {_TILE_SIZE} units")


class Shard:
    """A shard's distinct documents, sorted by id with nulls last, and row counts in `copies`."""

    def __init__(self, rows: pa.Table):
        rows = rows.group_by(["shard", "doc_id", "text"], use_threads=False).aggregate(
            [("copies", "sum")]
        )
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.ids = rows["doc_id"].combine_chunks()
        self.ranks = self.ids.fill_null(NULL_ID).to_numpy()
        self.texts = rows["text"].combine_chunks()
        self.copies = rows["copies_sum"].to_numpy()

    def per_row(self, **columns: pa.Array | np.ndarray) -> pa.Table:
        """Build the per-document result table expected by `ShardedCorpus.documents`."""
        return pa.table({"copies": self.copies, "doc_id": self.ids, **columns})


# A search function takes piece texts and their records, sorted by `doc_id`, and returns match
# records whose `piece` field is an index into that list.
SearchFn = Callable[[list[bytes], np.ndarray], np.ndarray]


def balanced_shard_bytes(corpus_bytes: int) -> int:
    """Return a shard size large enough to hold one copy of a piece from every shard.

    This is 4 MB for corpora up to about 40 GB, then grows with the square root: 20 MB at 1 TB.
    """
    return max(_DEFAULT_SHARD_BYTES, math.isqrt(corpus_bytes * _PIECE_BYTES))


class ShardedCorpus:
    """Documents hash-partitioned into shards of about `shard_bytes` of text.

    The partition key includes the id, so duplicate texts are spread across shards.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int | None = None):
        rows = select_id_and_text(docs)
        n_bytes = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
        min_shards = min(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(n_bytes / _MIN_SHARD_BYTES),
        )
        shard_bytes = shard_bytes or balanced_shard_bytes(n_bytes)
        self.n_shards = max(math.ceil(n_bytes / shard_bytes), min_shards)
        shard = F.pmod(F.xxhash64("doc_id", "text"), self.n_shards).cast("int")
        row_counts = rows.mapInArrow(
            _count_identical_rows, "doc_id long, text string, copies long"
        )
        self._shards = row_counts.withColumn("shard", shard).groupBy("shard")

    def matches(
        self,
        config: WindowConfig,
        search_fn: SearchFn,
        hot_threshold: int = HOT_ANCHOR_THRESHOLD,
    ) -> DataFrame:
        """Run `search_fn` on every block.

        Decode each shard's results with `unpack_placements_and_matches`.
        """
        n_shards = self.n_shards
        # Allow for every shard holding the same few pieces: rekeying would not spread that load.
        max_load = hot_threshold + 4 * n_shards
        anchor_loads = self._shards.applyInArrow(
            lambda rows: _send_anchor_loads(Shard(rows), config, n_shards),
            MESSAGE_SCHEMA,
        )
        shared_anchors = _aggregate_loads(anchor_loads, max_load)
        window_loads = self.visit(
            shared_anchors,
            lambda shard, messages: _send_window_loads(
                shard, messages, config, n_shards
            ),
            MESSAGE_SCHEMA,
        )
        pieces = self.visit(
            shared_anchors.union(_aggregate_loads(window_loads, math.inf)),
            lambda shard, messages: _send_pieces(shard, messages, config, n_shards),
            MESSAGE_SCHEMA,
        )
        return pieces.groupBy("to").applyInArrow(
            lambda messages: _search_block(messages, search_fn), MESSAGE_SCHEMA
        )

    def visit(
        self,
        messages: DataFrame,
        shard_fn: Callable[[Shard, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each shard with the `messages` whose `to` is its number and apply `shard_fn`."""
        cogrouped = self._shards.cogroup(messages.groupBy("to"))
        return cogrouped.applyInArrow(
            lambda rows, shard_messages: shard_fn(Shard(rows), shard_messages), schema
        )

    def documents(
        self,
        messages: DataFrame,
        shard_fn: Callable[[Shard, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like `visit`, but expand `Shard.per_row` results to one row per input row."""
        results = self.visit(messages, shard_fn, f"copies long, doc_id long, {schema}")
        exploded = results.withColumn(
            "copies", F.explode(F.sequence(F.lit(1), "copies"))
        )
        return exploded.drop("copies")


@dataclass(frozen=True)
class PiecePlacements:
    """All occurrences of the pieces a shard emitted, in order, with document-relative offsets."""

    pieces: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def unpack_placements_and_matches(
    messages: pa.Table, match_dtype: np.dtype, doc_offsets: np.ndarray
) -> tuple[PiecePlacements, np.ndarray]:
    """Decode a shard's messages into piece placements and match records sorted by `piece`."""
    is_placement = _is_placement_message(messages)
    records, _ = unpack_messages(messages.filter(is_placement), _PLACEMENT_DTYPE)
    doc_indices = np.searchsorted(doc_offsets, records["position"], "right") - 1
    starts = records["position"] - doc_offsets[doc_indices]
    placements = PiecePlacements(
        records["piece"], doc_indices, starts, starts + records["length"]
    )
    matches, _ = unpack_messages(messages.filter(~is_placement), match_dtype)
    return placements, matches[np.argsort(matches["piece"], kind="stable")]


def _count_identical_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunks(batch["text"]):
            grouped = pa.table(batch[rows]).group_by(
                ["doc_id", "text"], use_threads=False
            )
            row_counts = grouped.aggregate([([], "count_all")])
            yield from row_counts.rename_columns({"count_all": "copies"}).to_batches()


class _Pieces:
    """A shard's pieces in order, with the document, start, window count and anchor of each."""

    def __init__(self, shard: Shard, config: WindowConfig):
        self.units = config.units(shard.texts)
        self._size = config.size
        offsets = self.units.offsets
        run_starts, anchors, is_repeated = _find_anchor_runs(self.units.tokens, config)
        start_limits = np.maximum(offsets[1:] - config.size + 1, offsets[:-1])
        boundaries = np.sort(np.concatenate([run_starts, offsets[:-1], start_limits]))
        doc_indices = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
        lengths = np.where(
            boundaries[:-1] < start_limits[doc_indices], np.diff(boundaries), 0
        )
        # Only periodic text keeps the same anchor for more windows than this.
        max_windows = config.size - config.anchor + 1
        n_pieces = -(-lengths // max_windows)
        segment_ids = lengths_to_group_ids(n_pieces)
        run_ids = np.searchsorted(run_starts, boundaries[segment_ids], "right") - 1
        self.docs = doc_indices[segment_ids]
        self.starts = boundaries[segment_ids] + concat_ranges(0, n_pieces) * max_windows
        self.n_windows = np.minimum(
            boundaries[segment_ids + 1] - self.starts, max_windows
        )
        self.ends = self.starts + self.n_windows + config.size - 1
        self.anchors = anchors[run_ids]
        self.anchor_recurs = is_repeated[run_ids] | (shard.copies[self.docs] > 1)

    def single_windows(self, anchors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the document index, start, end and hash of each window with one of `anchors`."""
        counts = np.where(np.isin(self.anchors, anchors), self.n_windows, 0)
        starts = concat_ranges(self.starts, counts)
        hashes = np.empty(len(starts), np.uint64)
        for offset, count in zip(*find_runs(starts // _TILE_SIZE)):
            window_starts = starts[offset : offset + count]
            tile = self.units.tokens[window_starts[0] : window_starts[-1] + self._size]
            hashes[offset : offset + count] = hash_ngrams(tile, self._size)[
                window_starts - window_starts[0]
            ]
        # Mix twice so a window's hash differs from its anchor's even when they are the same length.
        return (
            self.docs[lengths_to_group_ids(counts)],
            starts,
            starts + self._size,
            mixed(mixed(hashes)),
        )


def _find_anchor_runs(
    tokens: np.ndarray, config: WindowConfig
) -> tuple[np.ndarray, ...]:
    """Return each same-anchor run's start, its anchor, and whether the anchor repeats in it."""
    tiles = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for start in range(0, len(tokens) - config.size + 1, _TILE_SIZE):
        ngram_hashes = hash_ngrams(
            tokens[start : start + _TILE_SIZE + config.size - 1], config.anchor
        )
        hashes_with_positions = (ngram_hashes & ~_POSITION_MASK) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        minimizers = sliding_min(hashes_with_positions, config.size - config.anchor + 1)
        minimizer_starts, _ = find_runs(minimizers)
        anchors = ngram_hashes[minimizers[minimizer_starts] & _POSITION_MASK]
        change_indices, n_occurrences = find_runs(anchors)
        tiles.append(
            (
                start + minimizer_starts[change_indices],
                anchors[change_indices],
                n_occurrences,
            )
        )
    run_starts, anchors, n_occurrences = map(np.concatenate, zip(*tiles))
    change_indices, _ = find_runs(anchors)
    return (
        run_starts[change_indices],
        mixed(anchors[change_indices]),
        np.add.reduceat(n_occurrences, change_indices) > 1,
    )


def _send_anchor_loads(shard: Shard, config: WindowConfig, n_reducers: int) -> pa.Table:
    """Emit each anchor's load: its distinct piece count, and at least 2 if the anchor repeats."""
    pieces = _Pieces(shard, config)
    anchors, inverse, counts = np.unique(
        pieces.anchors, return_inverse=True, return_counts=True
    )
    frequent = np.flatnonzero(counts[inverse] > 2)
    _, _, first_indices = _factorize_texts(
        pieces.units.cut(pieces.starts[frequent], pieces.ends[frequent])
    )
    distinct_counts = np.bincount(
        inverse[frequent[first_indices]], minlength=len(anchors)
    )
    counts[inverse[pieces.anchor_recurs]] = 2
    loads = np.clip(
        distinct_counts, np.minimum(counts, 2), np.iinfo(_LOAD_DTYPE["load"]).max
    )
    return pack_messages(
        shard.number,
        anchors % n_reducers,
        np.rec.fromarrays([anchors, loads], _LOAD_DTYPE),
    )


def _send_window_loads(
    shard: Shard, messages: pa.Table, config: WindowConfig, n_reducers: int
) -> pa.Table:
    shared_anchors, _ = unpack_messages(messages, _SHARED_ANCHOR_DTYPE)
    hashes = np.empty(0, np.uint64)
    copies = np.empty(0)
    if shared_anchors["crowded"].any():
        pieces = _Pieces(shard, config)
        doc_indices, _, _, hashes = pieces.single_windows(
            shared_anchors["anchor"][shared_anchors["crowded"]]
        )
        copies = shard.copies[doc_indices]
    hashes, inverse = np.unique(hashes, return_inverse=True)
    loads = np.rec.fromarrays(
        [hashes, np.minimum(np.bincount(inverse, copies), 2)], _LOAD_DTYPE
    )
    return pack_messages(shard.number, hashes % n_reducers, loads)


def _aggregate_loads(loads: DataFrame, max_load: float) -> DataFrame:
    """Sum loads by anchor and send each shard its repeated anchors, flagged if over `max_load`."""

    def sum_loads(messages: pa.Table) -> pa.Table:
        records, senders = unpack_messages(messages, _LOAD_DTYPE)
        _, inverse = np.unique(records["anchor"], return_inverse=True)
        totals = np.bincount(inverse, records["load"])[inverse]
        replies = np.rec.fromarrays(
            [records["anchor"], totals > max_load], _SHARED_ANCHOR_DTYPE
        )
        return pack_messages(
            messages["to"][0].as_py(), senders[totals > 1], replies[totals > 1]
        )

    return loads.groupBy("to").applyInArrow(sum_loads, MESSAGE_SCHEMA)


def _send_pieces(
    shard: Shard, messages: pa.Table, config: WindowConfig, n_blocks: int
) -> pa.Table:
    """Emit distinct shared pieces, plus placements that return to this shard with the matches."""
    shared_anchors, _ = unpack_messages(messages, _SHARED_ANCHOR_DTYPE)
    pieces = _Pieces(shard, config)
    full_pieces = (pieces.docs, pieces.starts, pieces.ends, pieces.anchors)
    hot_windows = pieces.single_windows(
        shared_anchors["anchor"][shared_anchors["crowded"]]
    )
    doc_indices, starts, ends, partition_keys = map(
        np.concatenate, zip(full_pieces, hot_windows)
    )
    selected = np.flatnonzero(
        np.isin(partition_keys, shared_anchors["anchor"][~shared_anchors["crowded"]])
    )
    selected = selected[np.argsort(starts[selected], kind="stable")]
    starts, ends = starts[selected], ends[selected]
    texts, piece_ids, first_indices = _factorize_texts(pieces.units.cut(starts, ends))

    partition_keys = partition_keys[selected[first_indices]]
    doc_indices = doc_indices[selected[first_indices]]
    records = np.empty(len(texts), _PIECE_DTYPE)
    records["part"] = partition_keys >> 48
    records["piece"] = np.arange(len(texts))
    records["n_bytes"] = list(map(len, texts))
    records["repeated"] = (np.bincount(piece_ids) > 1) | (shard.copies[doc_indices] > 1)
    records["doc_id"] = shard.ranks[doc_indices]
    records["start"] = starts[first_indices] - pieces.units.offsets[doc_indices]

    placements = np.rec.fromarrays([piece_ids, starts, ends - starts], _PLACEMENT_DTYPE)
    placement_message = pack_messages(
        _PLACEMENTS_SENDER, np.full(len(placements), shard.number), placements
    )
    return pa.concat_tables(
        [
            placement_message,
            pack_messages(shard.number, partition_keys % n_blocks, records, texts),
        ]
    )


def _search_block(messages: pa.Table, search_fn: SearchFn) -> pa.Table:
    """Search a block in ~1 MB batches. Batching by `part` keeps each anchor's pieces together."""
    is_placement = _is_placement_message(messages)
    piece_messages = messages.filter(~is_placement)
    pieces, senders = unpack_messages(piece_messages, _PIECE_DTYPE)
    data = b"".join(piece_messages["text"].to_pylist())
    offsets = lengths_to_offsets(pieces["n_bytes"])
    order = np.lexsort((pieces["piece"], senders, pieces["doc_id"]))
    parts = pieces["part"][order]
    match_batches, receivers = [], []
    for part_range in batch_slices(
        np.bincount(pieces["part"], pieces["n_bytes"]), _SEARCH_BATCH_BYTES
    ):
        rows = order[(parts >= part_range.start) & (parts <= part_range.stop - 1)]
        matches = search_fn(
            list(_iter_slices(data, offsets[rows], offsets[rows + 1])), pieces[rows]
        )
        rows = rows[matches["piece"]]
        matches["piece"] = pieces["piece"][rows]
        match_batches.append(matches)
        receivers.append(senders[rows])
    if not match_batches:
        return messages
    replies = pack_messages(
        messages["to"][0].as_py(),
        np.concatenate(receivers),
        np.concatenate(match_batches),
    )
    return pa.concat_tables(
        [messages.filter(is_placement).cast(replies.schema), replies]
    )


def _factorize_texts(
    texts: Iterable[bytes],
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the distinct texts, each input's code, and each distinct text's first index."""
    text_to_code: dict[bytes, int] = {}
    codes = np.fromiter(
        (text_to_code.setdefault(text, len(text_to_code)) for text in texts), np.int64
    )
    return list(text_to_code), codes, find_runs(np.maximum.accumulate(codes))[0]


def _iter_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    return (data[start:end] for start, end in zip(memoryview(starts), memoryview(ends)))


def pack_messages(
    sender: int,
    receivers: np.ndarray,
    records: np.ndarray,
    texts: list[bytes] | None = None,
) -> pa.Table:
    """Serialize records and their texts into one `MESSAGE_SCHEMA` row per receiver."""
    order = np.argsort(receivers, kind="stable")
    starts, lengths = find_runs(receivers[order])
    data = np.asarray(records)[order].tobytes()
    itemsize = records.itemsize
    ordered_texts = [texts[i] for i in order.tolist()] if texts else []
    payloads = (
        b"".join(ordered_texts[start:end])
        for start, end in zip(starts, starts + lengths)
    )
    return pa.table(
        {
            "to": receivers[order[starts]].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "records": pa.array(
                _iter_slices(data, starts * itemsize, (starts + lengths) * itemsize),
                "binary",
            ),
            "text": pa.array(payloads, "binary"),
        }
    )


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages and return all records along with the sender of each."""
    records = np.frombuffer(b"".join(messages["records"].to_pylist()), dtype)
    counts = byte_lengths(messages["records"]) // dtype.itemsize
    return records, np.repeat(messages["sender"].to_numpy(), counts)


def _is_placement_message(messages: pa.Table) -> np.ndarray:
    return messages["sender"].to_numpy() == _PLACEMENTS_SENDER
