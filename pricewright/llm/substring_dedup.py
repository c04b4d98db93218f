"""Substring deduplication against earlier documents, using relative Lempel-Ziv (RLZ) parsing.

The corpus serves as its own RLZ reference. It is partitioned into blocks (see `pieces`) so that a
span of text can have a long factor (match) in only one block. Parsing the span against that block
is therefore equivalent to parsing it against the whole corpus.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.llm.arrays import (
    equi_join_indices,
    merge_spans,
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    factorize_rows,
    find_runs,
    build_struct_lists,
)
from pricewright.llm.pieces import (
    HOT_ANCHOR_THRESHOLD,
    Shard,
    ShardedCorpus,
    WindowConfig,
    WordTokenizer,
    unpack_placements_and_matches,
)
from pricewright.llm.words import TokenizedTexts

_FACTOR_DTYPE = np.dtype(
    [
        ("piece", "i4"),
        ("start", "u2"),
        ("length", "u2"),
        ("source_id", "i8"),
        ("source_start", "i4"),
        ("of_copy", "?"),
    ]
)
_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "factors array<struct<start: long, length: long, source_id: long, source_start: long>>"
)


def remove_copied_passages(
    docs: DataFrame,
    min_words: int = 13,
    *,
    shard_bytes: int | None = None,
    crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every span of at least `min_words` words that also occurs under a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `text` (the remaining words, space-separated),
    `n_words`, `n_removed` and `factors`. Each factor is a duplicate span: the `length` words at
    zero-based word offset `start` match those at `source_start` in document `source_id`. Factors
    may overlap, and each points to the earliest occurrence of its leading words in the corpus.
    `shard_bytes` and `crowd` (the hot anchor threshold) only affect performance, except that text
    under a hot anchor may be split into more factors.

    Words are split on ASCII whitespace and matched exactly against the original input. A null text
    has no words, and a null id sorts last. Rows that share an id, including duplicate rows, are not
    deduplicated against each other. Other columns are ignored. Empty input gives an empty result.
    """
    window_config = WindowConfig(
        WordTokenizer, min_words, anchor=math.ceil(min_words / 3)
    )
    corpus = ShardedCorpus(docs, shard_bytes)
    factors = corpus.matches(
        window_config,
        lambda texts, pieces: _factorize_block(texts, pieces, min_words),
        crowd,
    )
    return corpus.documents(factors, _remove_factors, _RESULT_SCHEMA)


def _factorize_block(
    texts: list[bytes], pieces: np.ndarray, min_words: int
) -> np.ndarray:
    """Greedily factorize a block's pieces in lockstep, each against pieces with a smaller `doc_id`.

    Each piece looks up the first occurrence of the `min_words` words at its cursor and extends that
    match as far as possible. If there is no match, the word is a literal. A standard parse would
    resume at the end of a factor and miss matches spanning that boundary, so this one resumes at
    the first window that crosses it. A piece that occurs more than once in its shard is also parsed
    as a later copy of itself.
    """
    words = TokenizedTexts(pa.array(texts, pa.binary()).view(pa.string()))
    first_occurrences = _index_first_occurrences(words, min_words)
    word_to_piece = lengths_to_group_ids(words.counts)
    piece_ends = words.offsets[1:]
    cursor = np.concatenate(
        [words.offsets[:-1], words.offsets[:-1][pieces["repeated"]]]
    )
    is_copy = np.arange(len(cursor)) >= len(pieces)
    factors = [np.empty(0, _FACTOR_DTYPE)]
    while len(cursor):
        source = first_occurrences[cursor]
        piece = word_to_piece[cursor]
        source_piece = word_to_piece[source]
        has_match = is_copy | (pieces["doc_id"][source_piece] < pieces["doc_id"][piece])
        max_lengths = np.where(
            has_match,
            np.minimum(piece_ends[piece] - cursor, piece_ends[source_piece] - source),
            0,
        )
        length = _extend_matches(words.ids, cursor, source, min_words, max_lengths)
        source_start = (
            pieces["start"][source_piece] + source - words.offsets[source_piece]
        )
        fields = [
            piece,
            cursor - words.offsets[piece],
            length,
            pieces["doc_id"][source_piece],
        ]
        factors.append(
            np.rec.fromarrays([*fields, source_start, is_copy], _FACTOR_DTYPE)[
                has_match
            ]
        )
        cursor = cursor + length - min_words + 1
        is_active = cursor + min_words <= piece_ends[piece]
        cursor = cursor[is_active]
        is_copy = is_copy[is_active]
    return np.concatenate(factors)


def _index_first_occurrences(words: TokenizedTexts, window_size: int) -> np.ndarray:
    """Map each window's start position to the first occurrence of the same word sequence."""
    _, starts = words.windows(window_size)
    group_ids = factorize_rows(words.window_ids(starts, window_size))
    first_idx, _ = find_runs(np.maximum.accumulate(group_ids))
    first_occurrences = np.zeros(len(words.ids), np.int64)
    first_occurrences[starts] = starts[first_idx][group_ids]
    return first_occurrences


def _extend_matches(
    word_ids: np.ndarray,
    target_starts: np.ndarray,
    source_starts: np.ndarray,
    min_length: int,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return each pair's match length, up to `max_lengths`, assuming `min_length` words match."""
    lengths = np.full(len(target_starts), min_length)
    active = np.flatnonzero(lengths < max_lengths)
    while len(active):
        offsets = lengths[active]
        active = active[
            word_ids[target_starts[active] + offsets]
            == word_ids[source_starts[active] + offsets]
        ]
        lengths[active] += 1
        active = active[lengths[active] < max_lengths[active]]
    return lengths


def _remove_factors(shard: Shard, mail: pa.Table) -> pa.Table:
    words = TokenizedTexts(shard.texts)
    docs, starts, ends, source_ids, source_starts = _merge_factors(
        *_resolve_factors(shard, words, mail)
    )
    covered_docs, covered_starts, covered_ends = merge_spans(docs, starts, ends)
    keep_mask = np.ones(len(words.ids), bool)
    doc_offsets = words.offsets[covered_docs]
    keep_mask[
        concat_ranges(doc_offsets + covered_starts, covered_ends - covered_starts)
    ] = False
    n_kept = np.diff(lengths_to_offsets(keep_mask)[words.offsets])
    return shard.per_row(
        text=words.joined(np.flatnonzero(keep_mask), n_kept),
        n_words=words.counts,
        n_removed=words.counts - n_kept,
        factors=build_struct_lists(
            docs,
            len(shard.texts),
            start=starts,
            length=ends - starts,
            source_id=source_ids,
            source_start=source_starts,
        ),
    )


def _resolve_factors(
    shard: Shard, words: TokenizedTexts, mail: pa.Table
) -> list[np.ndarray]:
    """Return the document, start, end, source id and source start of every factor in a shard.

    Identical pieces were deduplicated before the shuffle, keeping only the earliest. Duplicates in
    later documents use the factors from parsing that piece as a copy of itself.
    """
    placements, factors = unpack_placements_and_matches(
        mail, _FACTOR_DTYPE, words.offsets
    )
    first_idx = find_runs(np.maximum.accumulate(placements.pieces))[0][
        placements.pieces
    ]
    doc_ranks = shard.ranks[placements.docs]
    placement_idx, factor_idx = equi_join_indices(placements.pieces, factors["piece"])
    is_applicable = (
        factors["of_copy"][factor_idx]
        == (doc_ranks > doc_ranks[first_idx])[placement_idx]
    )
    placement_idx = placement_idx[is_applicable]
    factors = factors[factor_idx[is_applicable]]
    starts = placements.starts[placement_idx] + factors["start"]
    ends = starts + factors["length"]
    return [
        placements.docs[placement_idx],
        starts,
        ends,
        factors["source_id"],
        factors["source_start"],
    ]


def _merge_factors(
    docs: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    source_ids: np.ndarray,
    source_starts: np.ndarray,
) -> list[np.ndarray]:
    """Merge factors that were split across pieces, and sort them by document and start."""
    alignments = np.column_stack([docs, source_ids, source_starts - starts])
    group_ids = factorize_rows(alignments)
    first_idx, _ = find_runs(np.maximum.accumulate(group_ids))
    group_ids, starts, ends = merge_spans(group_ids, starts, ends)
    docs, source_ids, shifts = alignments[first_idx[group_ids]].T
    order = np.lexsort((shifts, source_ids, starts, docs))
    return [
        column[order] for column in (docs, starts, ends, source_ids, starts + shifts)
    ]
