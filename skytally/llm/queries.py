"""Entry points taking `(spark, data_dir)` that run each operator on a full table and summarize the result per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.bpe import encode_texts
from skytally.llm.chat import (
    build_prefix_trees,
    compute_conversation_digests,
    decode_conversations,
)
from skytally.llm.decontamination import find_benchmark_passages
from skytally.llm.near_duplicates import cluster_near_duplicates
from skytally.llm.quality import evaluate_quality, compute_text_stats
from skytally.llm.secret_scan import KINDS, OPAQUE_KIND, scan_for_secrets
from skytally.llm.substrings import remove_repeated_passages
from skytally.llm.token_counts import max_chars_within_budget, count_prefix_tokens
from skytally.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from skytally.llm.vocabulary import vocabulary_path
from skytally.llm.warc import read_archives, resolve_revisits, write_archives
from skytally.sources.storage import materialize, scratch_path
from skytally.sources.tables import table_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `benchmark`, `pages` or `conversations` table without enforcing a schema."""
    return spark.read.parquet(table_path(spark, data_dir, name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether they are typical for its language and source."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_quality(compute_text_stats(docs).drop("text"))
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.round("distance", 3).alias("distance"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("text_digest")


def chat_round_trip(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack conversations into prefix trees, decode them again and return digests for each conversation."""
    ranks_path = vocabulary_path(RANKS_FILE, tokenizer_dir)
    return compute_conversation_digests(
        decode_conversations(build_prefix_trees(turns, ranks_path), ranks_path)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts by kind, and the spans of both plaintext and encoded secrets.

    A plaintext span covers the full match, so an assignment's span starts at the key name.
    """

    def format_spans(secrets: Column) -> Column:
        def to_sortable_entry(secret: Column) -> Column:
            start = F.coalesce(secret.match_start, secret.start)
            rank = F.array_position(F.lit([*KINDS, OPAQUE_KIND]), secret.kind)
            label = F.concat_ws(
                ":", F.concat_ws("_", secret.encodings, secret.kind), start, secret.end
            )
            return F.struct(
                start.alias("start"),
                rank.alias("rank"),
                secret.end.alias("end"),
                label.alias("label"),
            )

        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_entry))["label"], ","
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_secrets, lambda secret: secret.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret.encodings) == 0
    )
    return scan_for_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_kind, ("assign", "access", "hex")),
        F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words in each document overlap benchmark passages, and a summary of the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("hit_spans").cast("long").alias("n_spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    output_cols = "page_id", "payload_bytes", "payload_digest", "record_type"
    resolved = resolve_revisits(
        materialize(records.select(*output_cols, "n_segments", "problem")),
        "payload_bytes",
    )
    return resolved.select(*output_cols, "refers_to", "n_segments", "problem")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words in each document belong to repeated passages, and a digest of the remaining words."""
    single_spaced = F.trim(F.regexp_replace("kept_text", r"\s\s+|[\x09-\x0D]", " "))
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    evaluated = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def token_budgets(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's size in bytes and tokens, and how many of its characters fit within `limit` tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_prefix_tokens(
        docs, vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        max_chars_within_budget(limit).alias("chars_within_limit"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_texts(
        docs, vocabulary_path(RANKS_FILE, tokenizer_dir), decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
