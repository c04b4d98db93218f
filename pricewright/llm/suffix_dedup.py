"""Find and remove long repeated byte strings with enhanced suffix arrays.

The corpus's suffix array does not fit in one task, so it is built in blocks (see `pieces`). Each
block holds all suffixes with a given prefix, truncated at the end of their piece. A long repeat is
found as a chain of overlapping groups that cover exactly its bytes. `build_repeat_tree` then makes
a second pass over the few suffixes that start such chains, this time reading as far as a maximal
repeat can extend.
"""

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.arrays import (
    SpanHashes,
    hash_ngrams,
    equi_join_indices,
    merge_spans,
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    find_runs,
    build_struct_lists,
)
from pricewright.llm.frames import null_safe_join
from pricewright.llm.pieces import (
    HOT_ANCHOR_THRESHOLD,
    MESSAGE_SCHEMA,
    ByteTokenizer,
    Shard,
    ShardedCorpus,
    WindowConfig,
    unpack_placements_and_matches,
    pack_messages,
    unpack_messages,
)
from pricewright.llm.suffix_array import (
    DIVERSE,
    EnhancedSuffixArray,
    scan_intervals,
    build_sparse_suffix_array,
)
from pricewright.llm.words import to_byte_buffer
from pricewright.operators.skew import repartition_by_key
from pricewright.workspace import Scratch, stored

_OCCURRENCE_DTYPE = np.dtype([("piece", "i4"), ("start", "u2"), ("length", "u2")])
_LEFT_CONTEXT_DTYPE = np.dtype([("prefix", "i8"), ("before", "i2")])
_RESULT_SCHEMA = "kept binary, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>"
_SEGMENT_SCHEMA = (
    "doc_id long, copies long, start long, offsets array<int>, text binary"
)
_RUN_SCHEMA = f"{_SEGMENT_SCHEMA}, before int, shard int"
_TAIL_SCHEMA = f"{_SEGMENT_SCHEMA}, before int, block long"
_NODE_SCHEMA = (
    "group_id binary, length long, n_occurrences long, first long, end long, parent_id binary, "
    "tail_id binary, offset int, block long"
)

# Growth factor for the prefix lengths that are compared to decide where to truncate each suffix.
_GROWTH_FACTOR = 4


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    shard_bytes: int | None = None,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove all occurrences, including the first, of repeats of at least `min_bytes` UTF-8 bytes.

    Returns one row per input row: `doc_id`, `kept` (the remaining bytes), `n_bytes`, `n_removed`,
    `spans` (the maximal removed runs; `start` is zero-based and `end` is exclusive) and `text`
    (`kept` as a string, with U+FFFD for any character split by a span boundary).

    Repeats may overlap or occur within a single document, but never cross document boundaries. Each
    row is a separate document regardless of its id, so duplicate rows count as repeats of each
    other. Null text is treated as empty. Other columns are ignored. Empty input gives an empty
    result.
    """
    corpus = ShardedCorpus(docs, shard_bytes)
    results = corpus.documents(
        _find_occurrences(corpus, min_bytes, crowd),
        _remove_shard_repeats,
        _RESULT_SCHEMA,
    )
    return results.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


class RepeatTree(NamedTuple):
    """Maximal repeats and their occurrences, stored in linear space even for periodic text.

    Each row of `groups` is a repeat, with its `group_id` (the SHA-256 of its bytes), `length`,
    `n_occurrences` and `parent_id` (the longest repeat that is a proper prefix of it). Each row of
    `places` is an occurrence, with its `doc_id`, `start` and the `group_id` of the longest repeat
    at that position. All ancestors of that repeat occur there too, so a group's occurrences are the
    `places` rows in its `block` with `first <= rank < end`.
    """

    groups: DataFrame
    places: DataFrame


def find_maximal_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    shard_bytes: int | None = None,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Find all occurrences of every maximal repeat of at least `min_bytes` bytes.

    Returns `group_id`, `length`, `n_occurrences`, `doc_id` and `start`. Repeats nest, so for
    periodic text the result is far larger than the `build_repeat_tree` output that it expands.
    """
    groups, positions = build_repeat_tree(
        docs, min_bytes, shard_bytes=shard_bytes, crowd=crowd
    )
    rank = F.explode(F.sequence("first", F.col("end") - 1))
    group_ranks = repartition_by_key(groups, "group_id").withColumn("rank", rank)
    occurrences = group_ranks.join(positions.drop("group_id"), ["block", "rank"])
    return occurrences.select("group_id", "length", "n_occurrences", "doc_id", "start")


def build_repeat_tree(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    shard_bytes: int | None = None,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> RepeatTree:
    """Build the tree of maximal repeats of at least `min_bytes` bytes.

    A repeat is maximal if extending it in either direction would lose an occurrence. Nulls and
    duplicate rows are handled as in `remove_repeats`. Suffixes with the same `min_bytes` prefix are
    shuffled to the same task. Each carries only the bytes needed to identify a maximal repeat, and
    overlapping suffixes share those bytes.
    """
    corpus = ShardedCorpus(docs, shard_bytes)
    with Scratch(docs.sparkSession) as scratch:
        occurrences = _find_occurrences(corpus, min_bytes, crowd)
        repeated_runs = scratch.store(
            corpus.visit(occurrences, _extract_repeated_runs, _RUN_SCHEMA)
        )
        tails = scratch.store(_build_tails(repeated_runs, min_bytes, corpus.n_shards))
        distinct_tails = tails.groupBy(
            "block", "tail_id", "text", "offsets", "before"
        ).agg(F.sum("copies").alias("copies"))
        nodes = stored(
            distinct_tails.groupBy("block").applyInArrow(
                lambda block: _build_block_tree(block, min_bytes), _NODE_SCHEMA
            )
        )
        tail_locations = stored(tails.select("tail_id", "doc_id", "copies", "start"))
    nodes = nodes.withColumns(
        {name: F.lower(F.hex(name)) for name in ("group_id", "parent_id")}
    )
    leaves = nodes.filter(F.isnotnull("offset")).selectExpr(
        "tail_id", "offset", "parent_id AS group_id", "block", "first AS rank"
    )
    positions = (
        null_safe_join(tail_locations, leaves, ["tail_id"])
        .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .selectExpr("doc_id", "start + offset AS start", "group_id", "block", "rank")
    )
    return RepeatTree(
        nodes.filter(F.isnull("offset")).drop("tail_id", "offset"), positions
    )


def _find_occurrences(corpus: ShardedCorpus, min_bytes: int, crowd: int) -> DataFrame:
    window_config = WindowConfig(
        ByteTokenizer, min_bytes, anchor=min(math.ceil(min_bytes / 3), 64)
    )
    return corpus.matches(
        window_config,
        lambda texts, pieces: _scan_block(texts, pieces["repeated"], min_bytes),
        crowd,
    )


def _scan_block(
    texts: list[bytes], is_repeated: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Find occurrences of a block's maximal repeats, keeping the longest at each start position."""
    encoded = pa.array(texts, pa.binary()).dictionary_encode()
    piece_to_text = encoded.indices.to_numpy()
    is_repeated = np.bincount(piece_to_text, 1 + is_repeated) > 1
    data, offsets = to_byte_buffer(encoded.dictionary)
    text_idx, starts, preceding_bytes = _find_candidate_suffixes(
        data, offsets, is_repeated, min_bytes
    )
    raw_bytes = data.tobytes()
    suffixes = [
        raw_bytes[start:end]
        for start, end in zip(starts.tolist(), offsets[text_idx + 1].tolist())
    ]
    suffix_array = EnhancedSuffixArray(
        suffixes, preceding_bytes.tolist(), is_repeated[text_idx].tolist()
    )

    order = np.array(suffix_array.order, np.int64)
    max_lengths = np.zeros(len(suffixes), np.int64)
    for length, first, end in sorted(suffix_array.maximal_intervals(min_bytes)):
        max_lengths[order[first:end]] = length
    matches = np.flatnonzero(max_lengths)
    piece_idx, match_idx = equi_join_indices(piece_to_text, text_idx[matches])
    matches = matches[match_idx]
    return np.rec.fromarrays(
        [piece_idx, starts[matches] - offsets[text_idx[matches]], max_lengths[matches]],
        _OCCURRENCE_DTYPE,
    )


def _find_candidate_suffixes(
    data: np.ndarray, offsets: np.ndarray, is_repeated: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and preceding byte of suffixes that may start a maximal repeat.

    Suffixes are bucketed by a hash of their first `min_bytes` bytes and pruned before sorting. A
    bucket with a single suffix has no interval, and a bucket whose suffixes all have the same
    preceding byte has no maximal interval.
    """
    counts = np.diff(offsets) - min_bytes + 1
    text_idx = lengths_to_group_ids(counts)
    starts = concat_ranges(offsets[:-1], counts)
    preceding_bytes = _get_preceding_bytes(data, starts, offsets[text_idx])
    prefix_hashes = hash_ngrams(data, min_bytes)[starts]
    order = np.argsort(prefix_hashes)
    bucket_starts, bucket_sizes = find_runs(prefix_hashes[order])
    min_preceding = np.minimum.reduceat(preceding_bytes[order], bucket_starts)
    is_diverse = (min_preceding == DIVERSE) | (
        min_preceding != np.maximum.reduceat(preceding_bytes[order], bucket_starts)
    )
    has_duplicates = (bucket_sizes > 1) | is_repeated[text_idx[order[bucket_starts]]]
    candidates = np.sort(order[np.repeat(is_diverse & has_duplicates, bucket_sizes)])
    return text_idx[candidates], starts[candidates], preceding_bytes[candidates]


def _get_preceding_bytes(
    data: np.ndarray, positions: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    return np.where(
        positions > text_starts, data[positions - 1].astype(np.int32), DIVERSE
    )


def _locate_occurrences(
    mail: pa.Table, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document, start and end of every occurrence in a shard."""
    placements, matches = unpack_placements_and_matches(
        mail, _OCCURRENCE_DTYPE, offsets
    )
    placement_idx, match_idx = equi_join_indices(placements.pieces, matches["piece"])
    starts = placements.starts[placement_idx] + matches["start"][match_idx]
    return placements.docs[placement_idx], starts, starts + matches["length"][match_idx]


def _merge_occurrence_spans(
    mail: pa.Table, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document, start and end of every maximal run of repeated bytes in a shard."""
    placements, matches = unpack_placements_and_matches(
        mail, _OCCURRENCE_DTYPE, offsets
    )
    match_starts = matches["start"].astype(np.int64)
    pieces, starts, ends = merge_spans(
        matches["piece"], match_starts, match_starts + matches["length"]
    )
    placement_idx, span_idx = equi_join_indices(placements.pieces, pieces)
    piece_starts = placements.starts[placement_idx]
    return merge_spans(
        placements.docs[placement_idx],
        piece_starts + starts[span_idx],
        piece_starts + ends[span_idx],
    )


def _remove_shard_repeats(shard: Shard, mail: pa.Table) -> pa.Table:
    data, offsets = to_byte_buffer(shard.texts)
    docs, starts, ends = _merge_occurrence_spans(mail, offsets)
    boundaries = np.column_stack([offsets[docs] + starts, offsets[docs] + ends]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    n_bytes = np.diff(offsets)
    n_removed = np.bincount(docs, ends - starts, len(n_bytes)).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(n_bytes - n_removed)),
        pa.py_buffer(kept_bytes),
    ]
    return shard.per_row(
        kept=pa.Array.from_buffers(pa.large_binary(), len(n_bytes), buffers).cast(
            pa.binary()
        ),
        n_bytes=n_bytes,
        n_removed=n_removed,
        spans=build_struct_lists(docs, len(n_bytes), start=starts, end=ends),
    )


def _extract_repeated_runs(shard: Shard, mail: pa.Table) -> pa.Table:
    """Return each run of repeated bytes, with the `offsets` where maximal repeats may start."""
    tokenized = ByteTokenizer(shard.texts)
    docs, starts, ends = _merge_occurrence_spans(mail, tokenized.offsets)
    doc_offsets = tokenized.offsets[docs]
    run_starts = doc_offsets + starts
    occurrence_docs, occurrence_starts, _ = _locate_occurrences(mail, tokenized.offsets)
    positions = np.sort(tokenized.offsets[occurrence_docs] + occurrence_starts)
    return pa.table(
        {
            "doc_id": shard.ids.take(docs),
            "copies": shard.copies[docs],
            "start": starts,
            "offsets": _build_offset_lists(
                positions, np.searchsorted(positions, run_starts)
            ),
            "text": pa.array(
                tokenized.cut(run_starts, doc_offsets + ends), pa.binary()
            ),
            "before": _get_preceding_bytes(tokenized.tokens, run_starts, doc_offsets),
            "shard": np.full(len(docs), shard.number, np.int32),
        }
    )


def _build_offset_lists(positions: np.ndarray, list_starts: np.ndarray) -> pa.Array:
    """Split `positions` into lists at `list_starts`, each relative to its own first position."""
    boundaries = np.append(list_starts, len(positions))
    offsets = positions - np.repeat(positions[list_starts], np.diff(boundaries))
    return pa.ListArray.from_arrays(
        boundaries.astype(np.int32), offsets.astype(np.int32)
    )


class _Suffixes:
    """The suffixes of runs or tails, each with its row index, span in `data` and preceding byte."""

    def __init__(self, segments: pa.Table):
        self.data, boundaries = to_byte_buffer(
            segments["text"].cast(pa.large_binary()).combine_chunks()
        )
        self.offsets = pc.list_flatten(segments["offsets"]).to_numpy()
        self.owners = lengths_to_group_ids(
            pc.list_value_length(segments["offsets"]).to_numpy()
        )
        self.starts, self.ends = (
            boundaries[self.owners] + self.offsets,
            boundaries[self.owners + 1],
        )
        segment_left_contexts = segments["before"].to_numpy()[self.owners]
        self.before = np.where(
            self.offsets > 0, self.data[self.starts - 1], segment_left_contexts
        )

    def prefixes(
        self, prefix_length: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `(length, suffix indices, prefix hashes)` for lengths growing from `prefix_length`.

        Each level includes only the suffixes of at least that length.
        """
        hashes = SpanHashes(self.data)
        lengths = self.ends - self.starts
        while len(suffix_idx := np.flatnonzero(lengths >= prefix_length)):
            yield prefix_length, suffix_idx, hashes.at(
                self.starts[suffix_idx], prefix_length
            ).view(np.int64)
            prefix_length *= _GROWTH_FACTOR


def _build_tails(repeated_runs: DataFrame, min_bytes: int, n_blocks: int) -> DataFrame:
    """Extract the run segments (tails) that each block needs, with the `offsets` of its suffixes.

    A prefix that is always preceded by the same byte cannot start a maximal repeat. Each suffix is
    therefore truncated after its first such prefix, or dropped if that is its `min_bytes` prefix.
    A hash collision only delays truncation.
    """
    runs_by_shard = repeated_runs.groupBy("shard")
    left_contexts = runs_by_shard.applyInArrow(
        lambda runs: _emit_left_contexts(runs, min_bytes, n_blocks), MESSAGE_SCHEMA
    )
    diverse_prefixes = left_contexts.groupBy("to").applyInArrow(
        _find_left_diverse_prefixes, MESSAGE_SCHEMA
    )
    tails = runs_by_shard.cogroup(diverse_prefixes.groupBy("to")).applyInArrow(
        lambda runs, mail: _extract_shard_tails(runs, mail, min_bytes, n_blocks),
        _TAIL_SCHEMA,
    )
    header = F.struct("block", "before", "offsets").cast("string").cast("binary")
    return tails.withColumn("tail_id", F.unhex(F.sha2(F.concat(header, "text"), 256)))


def _emit_left_contexts(runs: pa.Table, min_bytes: int, n_partitions: int) -> pa.Table:
    """Emit each distinct prefix in a shard's runs with its left context, partitioned by hash."""
    suffixes = _Suffixes(runs)
    _, suffix_idx, hashes = zip(*suffixes.prefixes(min_bytes))
    left_contexts, _ = _merge_left_contexts(
        np.concatenate(hashes), suffixes.before[np.concatenate(suffix_idx)]
    )
    return pack_messages(
        runs["shard"][0].as_py(), left_contexts["prefix"] % n_partitions, left_contexts
    )


def _find_left_diverse_prefixes(mail: pa.Table) -> pa.Table:
    """Send each shard its left-diverse prefixes: those not always preceded by the same byte."""
    records, senders = unpack_messages(mail, _LEFT_CONTEXT_DTYPE)
    left_contexts, prefix_idx = _merge_left_contexts(
        records["prefix"].copy(), records["before"]
    )
    is_diverse = left_contexts["before"][prefix_idx] == DIVERSE
    return pack_messages(
        mail["to"][0].as_py(), senders[is_diverse], records[is_diverse]
    )


def _merge_left_contexts(
    prefixes: np.ndarray, preceding_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct prefixes with their common preceding byte or `DIVERSE`, and inverse indices."""
    encoded = pa.array(prefixes).dictionary_encode()
    prefix_idx = encoded.indices.to_numpy()
    left_contexts = np.empty(len(encoded.dictionary), preceding_bytes.dtype)
    left_contexts[prefix_idx] = preceding_bytes
    left_contexts[prefix_idx[left_contexts[prefix_idx] != preceding_bytes]] = DIVERSE
    return (
        np.rec.fromarrays(
            [encoded.dictionary.to_numpy(), left_contexts], _LEFT_CONTEXT_DTYPE
        ),
        prefix_idx,
    )


def _extract_shard_tails(
    runs: pa.Table, mail: pa.Table, min_bytes: int, n_blocks: int
) -> pa.Table:
    """Truncate a shard's suffixes and merge those that overlap within a block into tails."""
    suffixes, (diverse_prefixes, _) = _Suffixes(runs), unpack_messages(
        mail, _LEFT_CONTEXT_DTYPE
    )
    levels = list(suffixes.prefixes(min_bytes))
    lengths = np.full(len(suffixes.starts), min_bytes)
    for prefix_length, suffix_idx, hashes in levels:
        is_diverse = np.asarray(
            pc.is_in(hashes, pa.array(diverse_prefixes["prefix"].copy()))
        )
        lengths[suffix_idx[is_diverse & (lengths[suffix_idx] == prefix_length)]] = (
            prefix_length * _GROWTH_FACTOR
        )
    _, _, prefix_hashes = levels[0]
    candidates = np.flatnonzero(lengths > min_bytes)
    candidates = candidates[
        np.argsort(prefix_hashes[candidates] % n_blocks, kind="stable")
    ]
    blocks = prefix_hashes[candidates] % n_blocks
    starts = suffixes.starts[candidates]
    ends = np.minimum(starts + lengths[candidates], suffixes.ends[candidates])

    block_offsets = blocks * len(suffixes.data)
    prev_max_end = np.maximum.accumulate(np.append(0, block_offsets + ends))[:-1]
    first_idx = np.flatnonzero(block_offsets + starts >= prev_max_end)
    run_idx = suffixes.owners[candidates[first_idx]]
    data = suffixes.data.tobytes()
    spans = zip(
        starts[first_idx].tolist(), np.maximum.reduceat(ends, first_idx).tolist()
    )
    tails = {
        "doc_id": runs["doc_id"].take(run_idx),
        "copies": runs["copies"].take(run_idx),
        "start": runs["start"].to_numpy()[run_idx]
        + suffixes.offsets[candidates[first_idx]],
        "offsets": _build_offset_lists(starts, first_idx),
        "text": pa.array((data[start:end] for start, end in spans), pa.binary()),
        "before": suffixes.before[candidates[first_idx]],
        "block": blocks[first_idx],
    }
    # Sort by text position so that overlapping tails are adjacent and compress well.
    return pa.table(tails).take(np.argsort(starts[first_idx]))


def _build_block_tree(block: pa.Table, min_bytes: int) -> pa.Table:
    """Return a row per maximal repeat in a block, plus a leaf row per suffix that starts with one."""
    suffixes = _Suffixes(block)
    data = suffixes.data.tobytes()
    order, lcp = build_sparse_suffix_array(
        data, suffixes.starts, suffixes.ends, min_bytes
    )
    starts = suffixes.starts[order]
    tail_idx = suffixes.owners[order]
    copies = block["copies"].to_numpy()[tail_idx]
    entries = (suffixes.ends[order] - starts, lcp, suffixes.before[order], copies > 1)
    intervals = scan_intervals(zip(*map(memoryview, entries)), min_bytes)
    intervals = np.fromiter(intervals, np.dtype((np.int64, 3)))
    lengths, first_ranks, end_ranks = intervals[np.lexsort(intervals.T[:2])].T
    group_ids, parents, innermost = _build_interval_hierarchy(
        data, starts, lengths, first_ranks, end_ranks
    )

    id_or_null = pa.array([*group_ids, None], pa.binary())
    cumulative_copies = lengths_to_offsets(copies)
    groups = {
        "group_id": id_or_null[:-1],
        "length": lengths,
        "n_occurrences": cumulative_copies[end_ranks] - cumulative_copies[first_ranks],
        "first": first_ranks,
        "end": end_ranks,
        "parent_id": id_or_null.take(parents),
    }
    leaf_ranks = np.flatnonzero(innermost < len(group_ids))
    leaves = {
        "first": leaf_ranks,
        "parent_id": id_or_null.take(innermost[leaf_ranks]),
        "tail_id": block["tail_id"].take(tail_idx[leaf_ranks]),
        "offset": suffixes.offsets[order[leaf_ranks]],
    }
    nodes = pa.concat_tables(
        [pa.table(groups), pa.table(leaves)], promote_options="default"
    )
    return nodes.append_column("block", pa.repeat(block["block"][0], len(nodes)))


def _build_interval_hierarchy(
    data: bytes,
    starts: np.ndarray,
    lengths: np.ndarray,
    first_ranks: np.ndarray,
    end_ranks: np.ndarray,
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return each interval's digest and parent, and each suffix's innermost interval.

    Intervals must be sorted by first rank, then by length. Index `len(lengths)` is the sentinel for
    no interval. Each digest resumes from its parent's hash state, so nested repeats hash their
    common prefix only once.
    """
    no_interval, view = len(lengths), memoryview(data)
    digests, parents = [], []
    # Maps each rank at which the innermost interval changes to the new interval's index.
    transitions = {0: no_interval}
    stack = [(no_interval, 0, math.inf, hashlib.sha256())]

    def close_intervals(rank: int) -> None:
        while stack[-1][2] <= rank:
            _, _, end, _ = stack.pop()
            transitions[end] = stack[-1][0]

    columns = map(memoryview, (starts[first_ranks], lengths, first_ranks, end_ranks))
    for interval_idx, (start, length, first, end) in enumerate(zip(*columns)):
        close_intervals(first)
        parent, parent_length, _, hasher = stack[-1]
        hasher = hasher.copy()
        hasher.update(view[start + parent_length : start + length])
        digests.append(hasher.digest())
        parents.append(parent)
        transitions[first] = interval_idx
        stack.append((interval_idx, length, end, hasher))
    close_intervals(len(starts))
    innermost = np.repeat(
        list(transitions.values()), np.diff(list(transitions), append=len(starts))
    )
    return digests, np.array(parents, np.int64), innermost
