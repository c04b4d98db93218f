"""Jobs that run each text operator on a full table in a data directory, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import mixing
from pricewright.llm.chat_template import extract_masked_texts, parse_turns
from pricewright.llm.chat_windows import TokenBudget, chat_windows
from pricewright.llm.conversation_repair import repair_conversations
from pricewright.llm.decontamination import measure_contamination
from pricewright.llm.frames import null_safe_join, word_count
from pricewright.llm.line_dedup import drop_repeated_lines
from pricewright.llm.main_text import extract_main_text
from pricewright.llm.nbsvm import Nbsvm
from pricewright.llm.near_dedup import find_near_duplicates
from pricewright.llm.quality_classifier import (
    DEFAULT_THRESHOLD,
    train_classifier,
    with_quality_score,
)
from pricewright.llm.quality_rules import evaluate_quality
from pricewright.llm.secret_findings import generate_synthetic_findings
from pricewright.llm.secret_scan import SecretFilter, redact_secrets
from pricewright.llm.substring_dedup import remove_copied_passages
from pricewright.llm.suffix_dedup import remove_repeats, build_repeat_tree
from pricewright.llm.vector_codes import compress_vectors, train_codebooks
from pricewright.operators.skew import join_lookup
from pricewright.workspace import stored

SOURCE_WEIGHTS = (5, 2, 1)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in an earlier document and summarize the result per document."""
    deduplicated = remove_copied_passages(read(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
        F.size("factors").cast("long").alias("n_factors"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact credentials in each document and report its candidate and secret counts."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    redacted = redact_secrets(docs, train_secret_filter(spark), path="source")
    return redacted.select("doc_id", "n_candidates", "n_secrets", "text")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap and a digest of the matched item IDs."""
    contamination = measure_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with round-robin source weights 5, 2, 1."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.with_copy_counts(docs, compute_mixing_rates(docs)).withColumn(
        "size", word_count()
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring repeated in the corpus and summarize the result per document."""
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_repeat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every maximal repeat of at least 200 bytes in the corpus, with all of its occurrences.

    Each position is listed once, under the longest repeat that starts there, and also counts as an
    occurrence of that repeat's ancestors. A repeat with only inherited occurrences has a null `start`.
    """
    groups, occurrences = build_repeat_tree(read(spark, data_dir, "documents"))
    return null_safe_join(
        groups, occurrences.drop("block"), ["group_id"], "left"
    ).select("group_id", "length", "n_occurrences", "doc_id", "start", "parent_id")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule statistics and whether it passes the rules and isolation forest."""
    evaluated = evaluate_quality(
        read(spark, data_dir, "documents"), _read_quality_labels(spark, data_dir)
    )
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return evaluated.select("doc_id", *base_columns, "kept", "anomaly", "threshold")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, excluding holdout labels from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_quality_score(docs, train_quality_model(spark, docs, data_dir))
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a minimum similarity of 0.8.

    `linked_to` and `similarity` describe a verified match that links the document to its cluster.
    """
    return find_near_duplicates(read(spark, data_dir, "documents")).members


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as 2,048-token training windows, each with its loss mask."""
    return chat_windows(read(spark, data_dir, "conversations"))


def conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation with the minimum-cost edits that make its roles alternate properly."""
    return repair_conversations(read(spark, data_dir, "conversations"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sufficiently long lines seen in an earlier document and summarize the result per document."""
    docs = drop_repeated_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return docs.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each valid embedding to a 16-byte code and report squared error per row and label.

    Rows with a null label form one group. A total that overflows 64 bits is null.
    """
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    codebooks = train_codebooks(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    label_key = F.struct("label").alias("label")
    codes = stored(
        compress_vectors(vectors, codebooks).select(
            "vec_id", label_key, "code", "error"
        )
    )
    label_errors = codes.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return join_lookup(codes, label_errors, ["label"], ["vec_id"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


JOBS = (
    html_extraction,
    quality_rules,
    quality_classifier,
    near_dedup,
    line_dedup,
    substring_dedup,
    suffix_array_dedup,
    maximal_repeat_groups,
    benchmark_decontamination,
    secret_scan,
    source_mix,
    conversation_repair,
    chat_formatting,
    vector_compression,
)


def audit_chat_formatting(
    turns: DataFrame, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the windows.

    Partial digests cannot be merged, so unlike the formatting step, this check collects each
    conversation into a single row.
    """
    text = F.col("text")
    new_turns = F.slice(parse_turns(text), F.col("n_repeated") + 1, F.col("n_turns"))
    serialized_turns = F.transform(
        "new", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    parsed_window = F.struct(
        "first_turn",
        F.array_join(serialized_turns, "").alias("turns"),
        F.array_join(extract_masked_texts(text, F.col("loss_spans")), "").alias("loss"),
    )
    windows = chat_windows(turns, budget).withColumn("new", new_turns)
    conversations = windows.groupBy("conv_id").agg(
        F.sum(F.size("new")).alias("n_turns"),
        F.sort_array(F.collect_list(parsed_window)).alias("parts"),
        F.sum(F.length(text)).alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    loss_text = F.array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> Nbsvm:
    """Train the quality classifier on labels from the training split (75% of document IDs)."""
    return train_classifier(
        docs, _read_quality_labels(spark, data_dir).filter(~_is_holdout())
    )


def train_secret_filter(spark: SparkSession) -> SecretFilter:
    return SecretFilter.train(generate_synthetic_findings(spark))


def compute_mixing_rates(docs: DataFrame) -> DataFrame:
    sources = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(docs), SOURCE_WEIGHTS
    )
    return mixing.compute_source_rates(sources, F.col("weight"))


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
