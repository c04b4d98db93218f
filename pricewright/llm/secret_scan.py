"""Credential detection and redaction, with a random forest that removes false positives.

High-recall patterns extract candidates. The forest is trained by Spark ML on labelled findings and
then compiled into one SQL expression, so a scan runs in the JVM and redaction needs no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import drop_first, drop_last, evaluate_once
from pricewright.llm.frames import (
    DOCUMENT_KEY,
    restore_input_columns,
    alias_input_columns,
    text_hash,
)
from pricewright.llm.secret_candidates import with_candidates
from pricewright.llm.secret_features import DICTIONARY, features
from pricewright.workspace import cached

_CONTEXT_CHARS = 128


@dataclass(frozen=True)
class SecretFilter:
    """A trained forest: `sql` gives the probability of a secret for a struct `f` of features."""

    sql: str
    dictionary: Sequence[str]

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        n_trees: int = 24,
        max_depth: int = 11,
        max_findings: int = 50_000,
        seed: int = 0,
    ) -> "SecretFilter":
        """Train on reviewed findings: `candidate`, `before`, `after`, `path` and `is_secret`.

        At most `max_findings` rows are sampled by hash. Unlabelled rows are ignored, and null
        strings are treated as empty. With no labelled rows, every candidate counts as a secret.
        Regression trees on 0/1 labels split as Gini trees do and store a probability in each leaf.
        """
        finding = F.struct("candidate", "before", "after", "path").alias("finding")
        labelled_df = findings.select(
            finding, F.col("is_secret").cast("double").alias("label")
        )
        sample_df = (
            labelled_df.dropna()
            .orderBy(F.xxhash64("finding", "label"))
            .limit(max_findings)
        )
        feature_cols = features(F.col("finding"), dictionary)
        train_df = sample_df.select(
            "label", *(value.alias(name) for name, value in feature_cols.items())
        )
        with cached(train_df):
            if train_df.isEmpty():
                return cls("1D", dictionary)
            assembler = VectorAssembler(
                inputCols=list(feature_cols), outputCol="features"
            )
            regressor = RandomForestRegressor(
                numTrees=n_trees, maxDepth=max_depth, seed=seed
            )
            model = regressor.fit(assembler.transform(train_df))
        trees = _trees_as_sql(model.toDebugString, list(feature_cols))
        return cls(f"({' + '.join(trees)}) / {len(trees)}", dictionary)


def find_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate, in a schema that `SecretFilter.train` accepts after review.

    Returns `doc_id`, `start` (0-based, in code points), `candidate`, `before`, `after`, `path`,
    `score` and `is_secret`. `path` names the column with each document's path or origin. Null and
    empty texts have no candidates, duplicate rows are reported once, and other columns are ignored.
    """
    keyed_df = docs.select("doc_id", text_hash(), "text", _path(path))
    parts = F.arrays_zip(
        "findings", "scores", F.transform(drop_last("gaps"), F.length).alias("gap")
    )
    exploded_df = _score_candidates(keyed_df, model).select(
        *DOCUMENT_KEY, F.posexplode(parts).alias("number", "part")
    )
    findings_df = exploded_df.select(
        *DOCUMENT_KEY,
        "number",
        "part.gap",
        "part.findings.*",
        F.col("part.scores").alias("score"),
    ).distinct()
    doc_window = Window.partitionBy(*DOCUMENT_KEY, "path").orderBy("number")
    end_offset = F.sum(F.col("gap") + F.length("candidate")).over(doc_window)
    return findings_df.select(
        "doc_id",
        (end_offset - F.length("candidate")).alias("start"),
        *("candidate", "before", "after", "path", "score"),
        (F.col("score") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
    with_counts: bool = True,
) -> DataFrame:
    """Replace the secrets in each row's `text` with `mask`, leaving everything else unchanged.

    `with_counts` adds `n_candidates` and `n_secrets`, replacing columns of those names. A null text
    stays null and a null path is treated as empty. Rows are processed independently, so ids and
    duplicates have no effect. Empty input gives an empty result.
    """
    scored_df = _score_candidates(
        docs.select(*alias_input_columns(docs), "text", _path(path)), model
    )
    parts = F.arrays_zip("candidates", "scores", drop_first("gaps").alias("gap"))

    def redact_part(part: Column) -> Column:
        replacement = F.when(part["scores"] >= threshold, mask).otherwise(
            part["candidates"]
        )
        return F.concat(replacement, part["gap"])

    text = F.concat(F.col("gaps")[0], F.array_join(F.transform(parts, redact_part), ""))
    counts = {
        "n_candidates": F.size("scores"),
        "n_secrets": F.size(F.filter("scores", lambda score: score >= threshold)),
    }
    return restore_input_columns(
        scored_df, docs, text=text, **(counts if with_counts else {})
    )


def _path(column: str | None) -> Column:
    return (F.col(column).cast("string") if column else F.lit("")).alias("path")


def _score_candidates(df: DataFrame, model: SecretFilter) -> DataFrame:
    """Split `text` into `candidates` and the `gaps` around them; add `findings` and `scores`."""
    context_cols = (
        # A long name is itself a candidate, but must still be part of the next value's context.
        drop_last(F.array_prepend("candidates", "")).alias("previous"),
        drop_last("gaps").alias("left"),
        drop_first("gaps").alias("right"),
    )

    def build_finding(part: Column) -> Column:
        before = F.regexp_replace(
            F.concat(part["previous"], part["left"]), r"[ \t]{2,}", " "
        )
        return F.struct(
            part["candidates"].alias("candidate"),
            F.right(before, F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(part["right"], F.lit(_CONTEXT_CHARS)).alias("after"),
            F.col("path"),
        )

    def extract_features(finding: Column) -> Column:
        return F.struct(
            *(v.alias(name) for name, v in features(finding, model.dictionary).items())
        )

    return (
        with_candidates(df)
        .withColumn(
            "findings",
            F.transform(F.arrays_zip("candidates", *context_cols), build_finding),
        )
        .withColumn("features", F.transform("findings", extract_features))
        .withColumn(
            "scores", evaluate_once(F.expr(f"transform(features, f -> {model.sql})"))
        )
    )


def _trees_as_sql(debug_string: str, feature_names: Sequence[str]) -> list[str]:
    """Convert each tree in Spark ML's pre-order debug string to nested SQL `IF` expressions."""
    nodes = re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string)

    def compile_subtree(node: re.Match) -> str:
        feature_index, threshold, prediction = node.groups()
        if prediction:
            return f"{prediction}D"
        left = compile_subtree(next(nodes))
        right = compile_subtree(next(nodes))
        return f"IF(f.{feature_names[int(feature_index)]} <= {threshold}D, {left}, {right})"

    return [compile_subtree(root) for root in nodes]
