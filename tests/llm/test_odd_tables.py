"""Contract tests for all operators: empty input returns no rows, and extra columns of any name do not affect results."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from skytally.llm.bpe import encode_texts
from skytally.llm.decontamination import find_benchmark_passages
from skytally.llm.near_duplicates import keep_representatives, cluster_near_duplicates
from skytally.llm.quality import evaluate_quality, compute_text_stats
from skytally.llm.queries import RANKS_FILE, TOKENIZER_FILE, URL_RULES, chat_round_trip
from skytally.llm.secret_scan import scan_for_secrets
from skytally.llm.substrings import remove_repeated_passages
from skytally.llm.token_counts import count_prefix_tokens
from skytally.llm.url_filter import apply_url_rules
from skytally.llm.vocabulary import vocabulary_path
from skytally.llm.warc import read_archives, write_archives
from skytally.sources.storage import scratch_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    random_words,
    sort_rows,
)

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, url string, role string, turn long"


def through_archives(pages):
    archive_dir = scratch_path(pages.sparkSession, "archives")
    write_archives(
        pages.withColumnsRenamed({"doc_id": "page_id", "text": "html"}), archive_dir
    )
    return read_archives(pages.sparkSession, archive_dir).drop("record_id", "file")


OPERATORS = {
    "quality": lambda docs: evaluate_quality(compute_text_stats(docs)).withColumn(
        "distance", F.round("distance", 6)
    ),
    "near duplicates": lambda docs: keep_representatives(
        docs, cluster_near_duplicates(docs)
    ),
    "chat": lambda turns: chat_round_trip(turns.withColumnRenamed("doc_id", "conv_id")),
    "secrets": scan_for_secrets,
    "benchmark": lambda docs: find_benchmark_passages(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "archives": through_archives,
    "substrings": partial(remove_repeated_passages, window_words=3),
    "urls": lambda pages: apply_url_rules(
        pages,
        pages.sparkSession.createDataFrame(URL_RULES, ["verdict", "host", "path"]),
    ),
    "counts": lambda docs: count_prefix_tokens(docs, vocabulary_path(TOKENIZER_FILE)),
    "encoding": lambda docs: encode_texts(
        docs, vocabulary_path(RANKS_FILE), decode=True
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], INPUT_SCHEMA)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results_and_pass_through_unless_overwritten(
    spark, name
):
    doc_rows = EDGE_CASE_ROWS + [
        (seed, " ".join(random_words(seed // 2, 50 + seed))) for seed in range(4)
    ]
    rows = [
        (*row, "en", None, "http://example.com/en/", "user", 0) for row in doc_rows
    ] + [(None,) * 7]
    df = spark.createDataFrame(rows, INPUT_SCHEMA).coalesce(2)
    baseline = OPERATORS[name](df)
    result = OPERATORS[name](
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))
    )

    extra_columns = CONFLICTING_COLUMN_NAMES if "text" in baseline.columns else []
    passthrough_columns = [
        f"`{column}`"
        for column in extra_columns
        if column.lower() not in baseline.columns
    ]
    expected = [
        (*row, *["mine"] * len(passthrough_columns)) for row in baseline.collect()
    ]
    assert sort_rows(
        result.select(*baseline.columns, *passthrough_columns)
    ) == sort_rows(expected)
