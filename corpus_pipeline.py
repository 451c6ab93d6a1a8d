"""Corpus preprocessing pipeline: filter by quality, deduplicate, decontaminate, redact and tokenize raw documents.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory with the `documents` and `benchmark` tables.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.batches import with_original_row
from skytally.llm.bpe import encode_texts
from skytally.llm.decontamination import find_benchmark_passages
from skytally.llm.near_duplicates import keep_representatives, cluster_near_duplicates
from skytally.llm.quality import evaluate_quality, compute_text_stats
from skytally.llm.queries import RANKS_FILE, read_corpus_table
from skytally.llm.secret_scan import scan_for_secrets
from skytally.llm.vocabulary import vocabulary_path
from skytally.sources.storage import materialize


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers. Null and empty texts count as too short."""
    return (
        evaluate_quality(compute_text_stats(with_original_row(docs)).drop("text"))
        .where("kept")
        .select("original.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id in each cluster."""
    return keep_representatives(docs, cluster_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage, since the text around a question often includes its answer."""
    flagged_df = find_benchmark_passages(
        with_original_row(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where("NOT contaminated").select("original.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars` for redacted texts. No rows are dropped."""
    redacted = F.col("original").withField("text", F.col("redacted_text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("secrets") > 0, F.length("redacted_text")).otherwise(
            F.col("n_chars")
        )
        redacted = redacted.withField("n_chars", n_chars)
    return (
        scan_for_secrets(with_original_row(docs))
        .select(redacted.alias("redacted"))
        .select("redacted.*")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, `n_tokens` and round-trip check result. Null text has no tokens."""
    return encode_texts(docs, vocabulary_path(RANKS_FILE), decode=True).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded").cast("string") == F.coalesce("text", F.lit(""))).alias(
            "round_trip_ok"
        ),
    )


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
