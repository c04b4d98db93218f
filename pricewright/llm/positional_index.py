"""A positional inverted index of documents, with phrase and proximity search, in Spark SQL."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.frames import (
    DOCUMENT_KEY,
    select_id_and_text,
    null_safe_join,
    text_hash,
)
from pricewright.operators.skew import broadcast_if_small
from pricewright.workspace import Scratch, stored

# Matches everything except ASCII punctuation, control characters and spaces. Java evaluates this
# form of the character class several times faster than a negated list of ranges.
_TERM_PATTERN = r"[\p{Alnum}\P{ASCII}]+"

# Documents with remaining candidates are broadcast as a Bloom filter of at most this many 64-bit
# words. With ten million documents, the false positive rate is about 5%.
_FILTER_WORDS = 1 << 20
_BITS_PER_DOCUMENT = 3

_POSTINGS_SCHEMA = "term string, doc_id long, text_hash long, position int"
_CANDIDATE_KEY = (*DOCUMENT_KEY, "phrase_id", "start")


def terms(text: str = "text") -> Column:
    """Tokenize a text column, lowercasing ASCII letters only. Null returns an empty array."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(
        F.coalesce(lowercased, F.lit("")), F.lit(_TERM_PATTERN), 0
    )


def term_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_TERM_PATTERN)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class PositionalIndex:
    """Postings `(term, doc_id, text_hash, position)` stored in Parquet, with zero-based positions.

    As in a search engine, the index is sharded by document: each file holds the posting lists for
    the documents read by one task. Building it requires no shuffle, and no term becomes a hot key.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, vocabulary: DataFrame | None = None
    ) -> "PositionalIndex":
        """Write an index to a new directory, optionally limited to `vocabulary`'s `term` values."""
        keyed_docs = select_id_and_text(docs).select("doc_id", text_hash(), "text")
        postings = keyed_docs.select(
            *DOCUMENT_KEY, F.posexplode(terms()).alias("position", "term")
        )
        if vocabulary is not None:
            vocabulary_terms = broadcast_if_small(vocabulary.select("term").distinct())
            postings = postings.join(vocabulary_terms, "term", "left_semi")
        postings.sortWithinPartitions(F.hash("term")).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find each `phrase` (an array of terms), returning the document key, `phrase` and `start`.

        Candidate starts are the positions of the phrase's rarest term minus its offset in the
        phrase. They are intersected with the postings of the second rarest term, and the few that
        remain are checked against all other terms. Each other term may be up to `slop` words from
        the position implied by the rarest term; `shift` is the largest such distance in the match,
        or 0 for an exact match.
        """
        with Scratch(phrases.sparkSession) as scratch:
            plans = scratch.store(self._rarest_first(phrases))
            candidates = scratch.store(self._with_two_terms(plans, slop))
            matches = self._with_all_terms(candidates, plans, slop)
            phrase_matches = null_safe_join(matches, plans, ["phrase_id"])
            return stored(
                phrase_matches.select(*DOCUMENT_KEY, "phrase", "start", "shift")
            )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Build a query plan for each phrase whose terms are all in the index.

        `steps` lists the phrase's terms and offsets in ascending order of term frequency.
        """
        distinct_phrases = phrases.select("phrase").distinct()
        phrase_terms = distinct_phrases.select(
            "phrase", F.posexplode("phrase").alias("offset", "term")
        )
        term_frequencies = null_safe_join(
            phrase_terms, self.postings.groupBy("term").count(), ["term"]
        )
        steps = F.sort_array(F.collect_list(F.struct("count", "offset", "term")))
        plans = term_frequencies.groupBy("phrase").agg(steps.alias("steps"))
        complete_plans = plans.filter(F.size("steps") == F.size("phrase"))
        return complete_plans.withColumn("phrase_id", F.monotonically_increasing_id())

    def _with_two_terms(self, plans: DataFrame, slop: int) -> DataFrame:
        first_step = F.col("steps")[0]
        lead_terms = plans.select(
            "phrase_id",
            first_step["term"].alias("term"),
            first_step["offset"].alias("offset"),
            F.coalesce(F.get("steps", 1), first_step).alias("step"),
        )
        starts = self.postings.join(broadcast_if_small(lead_terms), "term")
        starts = starts.withColumn("start", F.col("position") - F.col("offset"))
        second_terms = broadcast_if_small(lead_terms.select("step.term").distinct())
        second_postings = self.postings.join(second_terms, "term")
        return (
            _intersect_postings(starts, second_postings, slop)
            .select(*_CANDIDATE_KEY)
            .distinct()
        )

    def _with_all_terms(
        self, candidates: DataFrame, plans: DataFrame, slop: int
    ) -> DataFrame:
        candidate_postings = _prefilter_postings(self.postings, candidates)
        steps = null_safe_join(candidates, plans, ["phrase_id"]).select(
            *_CANDIDATE_KEY,
            F.size("steps").alias("n_terms"),
            F.explode("steps").alias("step"),
        )
        per_term = _intersect_postings(steps, candidate_postings, slop).groupBy(
            *_CANDIDATE_KEY, "n_terms", "step.offset"
        )
        min_shifts = per_term.agg(F.min(F.abs("shift")).alias("shift"))
        match_counts = min_shifts.groupBy(*_CANDIDATE_KEY, "n_terms").agg(
            F.count("*").alias("n_found"), F.max("shift").alias("shift")
        )
        return match_counts.filter("n_found = n_terms")


def _prefilter_postings(postings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter postings to candidate documents, allowing a few false positives.

    Uses a broadcast Bloom filter to avoid shuffling the postings.
    """
    hash_expr = f"xxhash64({', '.join(DOCUMENT_KEY)})"
    word_index = F.expr(f"pmod({hash_expr} >> 32, {_FILTER_WORDS})").alias("word")
    bit_positions = (
        f"int(({hash_expr} >> {6 * n}) & 63)" for n in range(_BITS_PER_DOCUMENT)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = F.broadcast(
        candidates.groupBy(word_index).agg(F.bit_or(mask).alias("bits"))
    )
    probed = postings.select("*", word_index).join(bloom_filter, "word")
    return probed.filter(F.col("bits").bitwiseAND(mask) == mask).select(
        *postings.columns
    )


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return each candidate and `shift` where `step.term` is at `start + step.offset + shift`."""
    shifted = candidates.withColumn(
        "shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop)))
    )
    probes = shifted.withColumns(
        {"term": F.col("step.term"), "position": F.expr("start + step.offset + shift")}
    )
    return null_safe_join(
        probes, postings, [*DOCUMENT_KEY, "position", "term"], "left_semi"
    )
