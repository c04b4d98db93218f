"""Deduplicate lines shared across documents, such as notices, menus and signatures.

The hashes of all distinct lines are partitioned into shards. Within a shard, a minimal perfect hash
maps each line to a slot in compact arrays of fingerprints and document counts. A document's lines
are then looked up in those arrays by hash: individual line strings are never shuffled, joined or
compared, and nothing that grows with the corpus is broadcast.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import evaluate_once
from pricewright.llm.frames import (
    DOCUMENT_KEY,
    doc_id,
    null_safe_join,
    restore_input_columns,
    alias_input_columns,
    text_hash,
)
from pricewright.llm.perfect_hash import PerfectHash
from pricewright.operators.skew import join_lookup
from pricewright.session import get_shuffle_partitions
from pricewright.workspace import Scratch, stored

_MIN_CHARS = 10
_KEYS_PER_SHARD = 1 << 19
_SHARDS_PER_PARTITION = 4
_SHARD_SCHEMA = (
    "shard int, words array<long>, level_sizes array<int>, fingerprints array<int>, "
    "counts array<int>, keepers array<long>"
)
_SETTINGS_SCHEMA = "n_shards int, shard_keys long, min_chars int"
_MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class LineIndex:
    """Sharded index of the lines in a corpus that have at least `min_chars` characters.

    Each shard is one row covering about `shard_keys` lines, with a slot per line in `fingerprints`
    and `counts`. `keepers` holds the minimum document id of each line that appears in multiple
    documents, in slot order.
    """

    shards: DataFrame
    n_shards: int
    shard_keys: int
    min_chars: int

    def save(self, path: str) -> None:
        """Write the index to a new directory, settings last so a partial write cannot be opened."""
        self.shards.write.parquet(f"{path}/shards")
        settings = [(self.n_shards, self.shard_keys, self.min_chars)]
        spark = self.shards.sparkSession
        spark.createDataFrame(settings, _SETTINGS_SCHEMA).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LineIndex":
        settings = (
            spark.read.schema(_SETTINGS_SCHEMA).parquet(f"{path}/settings").first()
        )
        return cls(
            spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"), *settings
        )


def index_lines(
    docs: DataFrame, min_chars: int = _MIN_CHARS, shard_keys: int = _KEYS_PER_SHARD
) -> LineIndex:
    """Build a reusable line index that `drop_indexed_lines` can deduplicate documents against."""
    with Scratch(docs.sparkSession) as scratch:
        return _build_index(
            _hash_lines(docs, min_chars), min_chars, shard_keys, scratch
        )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = _MIN_CHARS,
    min_documents: int = 2,
    shard_keys: int = _KEYS_PER_SHARD,
) -> DataFrame:
    """Remove lines from each row's `text` that also appear in a document with a smaller id.

    Lines are split on `\\n` and matched ignoring ASCII case and surrounding whitespace. Only lines
    of at least `min_chars` code points that appear in at least `min_documents` documents are
    dropped. Adds or overwrites `n_lines` and `n_dropped`; other columns pass through.

    Null or empty text counts as one empty line and is returned as an empty string. Rows with the
    same id count as one document, and a null id sorts last. Text may be any length, and empty input
    gives an empty result. `shard_keys` bounds per-task memory and does not affect the result.
    """
    with Scratch(docs.sparkSession) as scratch:
        line_hashes = scratch.store(_hash_lines(docs, min_chars))
        index = _build_index(line_hashes, min_chars, shard_keys, scratch)
        return _remove_lines(
            docs, stored(_find_lines_to_drop(line_hashes, index, min_documents))
        )


def drop_indexed_lines(
    docs: DataFrame, index: LineIndex, min_documents: int = 2
) -> DataFrame:
    """Like `drop_repeated_lines`, but use an existing index's document counts and minimum ids.

    A line absent from the indexed corpus has a false positive rate of one in four billion.
    """
    with Scratch(docs.sparkSession) as scratch:
        line_hashes = scratch.store(_hash_lines(docs, index.min_chars))
        return _remove_lines(
            docs, stored(_find_lines_to_drop(line_hashes, index, min_documents))
        )


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the `number` and hash halves (`high`, `low`) of each line of at least `min_chars`."""
    trimmed_line = F.btrim("line", F.lit(string.whitespace))
    normalized_line = F.translate(
        trimmed_line, string.ascii_uppercase, string.ascii_lowercase
    )
    return (
        docs.select(doc_id(), text_hash(), "text")
        .select(*DOCUMENT_KEY, F.posexplode(_split_lines()).alias("number", "line"))
        .withColumn("key", evaluate_once(normalized_line))
        .filter(F.length("key") >= min_chars)
        .select(
            *DOCUMENT_KEY,
            "number",
            F.xxhash64("key").alias("high"),
            F.xxhash64(F.lit(1), "key").alias("low"),
        )
    )


def _build_index(
    line_hashes: DataFrame, min_chars: int, shard_keys: int, scratch: Scratch
) -> LineIndex:
    non_null_doc_id = F.coalesce("doc_id", F.lit(_MAX_DOC_ID))
    keys = scratch.store(
        line_hashes.groupBy("high", "low").agg(
            F.count_distinct(non_null_doc_id).alias("n_documents"),
            F.min(non_null_doc_id).alias("keeper"),
        )
    )
    n_keys = keys.count()
    min_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(
        line_hashes.sparkSession
    )
    n_shards = max(math.ceil(n_keys / shard_keys), min_shards)
    shards = (
        _with_shard(keys, n_shards)
        .groupBy("shard")
        .applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    return LineIndex(stored(shards), n_shards, n_keys // n_shards + 1, min_chars)


def _find_lines_to_drop(
    line_hashes: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Return the line numbers to drop from each document.

    A very common line can give its shard far more probes than keys. To mitigate this skew, the
    probes are salted (`lane`) and the shard is replicated once per salt value.
    """
    if min_documents < 2:
        raise ValueError("A repeated line stands in at least two documents")

    def probe_shard(shard: pa.Table, probes: pa.Table) -> pa.Table:
        drop_mask = _are_dropped(shard, probes, min_documents)
        return probes.select([*DOCUMENT_KEY, "number"]).filter(drop_mask)

    probes = _with_shard(line_hashes, index.n_shards)
    required_salts = F.ceil(F.count("*") / (2 * index.shard_keys)).alias("n_lanes")
    skewed_shards = probes.groupBy("shard").agg(required_salts).filter("n_lanes > 1")
    n_salts = F.coalesce("n_lanes", F.lit(1))
    line_key = [*DOCUMENT_KEY, "number"]
    replicated_shards = join_lookup(
        index.shards, skewed_shards, ["shard"], ["shard"]
    ).withColumn("lane", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    salted_probes = join_lookup(probes, skewed_shards, ["shard"], line_key).select(
        *line_key,
        "high",
        "low",
        "shard",
        F.pmod(F.xxhash64(*line_key), n_salts).alias("lane"),
    )
    return (
        replicated_shards.groupBy("shard", "lane")
        .cogroup(salted_probes.groupBy("shard", "lane"))
        .applyInArrow(probe_shard, "doc_id long, text_hash long, number int")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("number").alias("dropped"))
    )


def _remove_lines(docs: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    keyed_docs = docs.select(*alias_input_columns(docs), doc_id(), text_hash())
    text_column = keyed_docs.columns[
        [name.lower() for name in docs.columns].index("text")
    ]
    dropped_numbers = F.coalesce("dropped", F.array().cast("array<int>"))
    retained_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_numbers
    )
    split_docs = (
        null_safe_join(keyed_docs, dropped_lines, DOCUMENT_KEY, "left")
        .withColumn("text", F.col(text_column))
        .withColumn("lines", evaluate_once(_split_lines()))
    )
    return restore_input_columns(
        split_docs,
        docs,
        text=F.array_join(
            F.transform(retained_numbers, lambda number: F.col("lines")[number]), "\n"
        ),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.size(dropped_numbers).cast("long"),
    )


def _with_shard(hashes: DataFrame, n_shards: int) -> DataFrame:
    return hashes.withColumn("shard", F.pmod("high", F.lit(n_shards)).cast("int"))


def _build_shard(keys: pa.Table) -> pa.Table:
    high, low = _get_hash_halves(keys)
    perfect_hash = PerfectHash.of(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    counts = keys["n_documents"].to_numpy()[slot_order]
    arrays = {
        "words": perfect_hash.words.view(np.int64),
        "level_sizes": perfect_hash.level_sizes,
        "fingerprints": _fingerprints(low[slot_order]),
        "counts": np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32),
        "keepers": keys["keeper"].to_numpy()[slot_order][counts > 1],
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(v)], v) for name, v in arrays.items()
    }
    return pa.table({"shard": keys["shard"][:1], **list_columns})


def _are_dropped(shard: pa.Table, probes: pa.Table, min_documents: int) -> np.ndarray:
    """Flag probes whose line is in at least `min_documents` documents, one with a smaller id."""

    def get_array(name: str) -> np.ndarray:
        return shard[name][0].values.to_numpy()

    drop_mask = np.zeros(len(probes), bool)
    if len(shard) and len(probes):
        high, low = _get_hash_halves(probes)
        slots = PerfectHash(
            get_array("words").view(np.uint64), get_array("level_sizes")
        ).slots(high, low)
        counts = get_array("counts")
        is_indexed = (slots >= 0) & (
            get_array("fingerprints")[slots] == _fingerprints(low)
        )
        is_repeated = is_indexed & (counts[slots] >= min_documents)
        min_doc_ids = get_array("keepers")[
            np.cumsum(counts > 1)[slots[is_repeated]] - 1
        ]
        drop_mask[is_repeated] = (
            min_doc_ids
            < probes["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[is_repeated]
        )
    return drop_mask


def _get_hash_halves(hashes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return hashes["high"].to_numpy().view(np.uint64), hashes["low"].to_numpy().view(
        np.uint64
    )


def _fingerprints(low: np.ndarray) -> np.ndarray:
    return low.astype(np.int32)
