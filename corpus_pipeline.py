"""A five-stage pipeline that turns raw documents into a training data mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and returns
the columns of `docs`; the last stage adds `copy`. Every stage accepts texts of any length, passes
other columns through regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import jobs
from pricewright.llm.decontamination import drop_contaminated
from pricewright.llm.mixing import mix
from pricewright.llm.near_dedup import drop_near_duplicates
from pricewright.llm.quality_classifier import drop_low_quality
from pricewright.llm.secret_scan import redact_secrets
from pricewright.sources.commits import CommitLog
from pricewright.sources.tables import read_stored_table, replace_table
from pricewright.workspace import resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.7 with a quality classifier trained on `labels`.

    Null text is scored as an empty string. Scores depend only on the text, so duplicate rows are
    kept or dropped together, and a null ID only excludes a row from training.
    """
    return drop_low_quality(docs, jobs.train_quality_model(spark, docs, sf_dir))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact and near duplicates.

    Duplicate rows collapse to one row, as do all null, empty and blank texts. Null IDs sort last,
    and ties on ID are broken by a row hash.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text matches passages from `benchmark`.

    Null and empty texts are kept. Each row is evaluated on its own text, even if its ID is null or
    duplicated.
    """
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every text and recompute `n_chars`.

    No rows are dropped. Null text stays null and has a null length. A null source is treated as
    having no file path.
    """
    redacted_df = redact_secrets(
        docs, jobs.train_secret_filter(spark), path="source", with_counts=False
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match source weights that cycle through 5, 2 and 1.

    Null is a separate source and sorts last. Null and empty texts have size zero. Sampling uses a
    hash of the ID and text, so duplicate rows each get the same number of copies.
    """
    return mix(docs, jobs.compute_mixing_rates(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_per_class),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet and reading it back.

    Each stage writes to a subdirectory of `output_dir` named after it. By default, `output_dir` is
    a new directory under the shared folder. Rerunning with the same `output_dir` resumes after the
    last completed stage.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_root}/{name}"
        if not CommitLog(spark, path).recover():
            replace_table(stage(spark, docs, sf_dir), path)
        docs = read_stored_table(spark, path)
    return docs
