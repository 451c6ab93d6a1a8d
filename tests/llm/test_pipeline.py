import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skytally.llm.bpe import decode_tokens
from skytally.llm.queries import RANKS_FILE
from skytally.llm.vocabulary import vocabulary_path
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    random_words,
    sort_rows,
)

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = " ".join(random_words(900, 12))
# A fake credential used only for testing.
LEAK = "password=made-up-value"


def make_documents_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "en", None, len(row[1]) if row[1] else None) for row in rows],
        INPUT_SCHEMA,
    )


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    clean_docs = {
        seed: " ".join(random_words(seed, 100 + 5 * seed)) for seed in range(60)
    } | {60: " ".join(random_words(60, 20_000))}
    text_with_secret = f"{' '.join(random_words(61, 200))} {LEAK}"
    dirty_docs = {
        100: None,
        101: "### ".join(random_words(101, 200)),
        102: clean_docs[1],
        103: f"{clean_docs[2]} and a little more",
        104: f"{' '.join(random_words(104, 200))} {QUESTION}",
        105: text_with_secret,
    }
    make_documents_df(
        spark, [*clean_docs.items(), *dirty_docs.items(), (3, clean_docs[3])]
    ).write.parquet(f"{folder}/documents")
    decoded = decode_tokens(
        corpus_pipeline.run(spark, folder), vocabulary_path(RANKS_FILE)
    )
    expected = clean_docs | {105: text_with_secret.replace("made-up-value", "[SECRET]")}
    actual = decoded.selectExpr("doc_id", "string(decoded)", "round_trip_ok")
    assert sort_rows(actual) == sort_rows((*row, True) for row in expected.items())


def test_empty_corpus_returns_no_rows(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_redaction_updates_character_count(spark, folder):
    redacted = corpus_pipeline.redact_secrets(
        spark, make_documents_df(spark, [(1, LEAK)]), folder
    )
    assert sort_rows(redacted.select("text", "n_chars")) == [("password=[SECRET]", 17)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, folder, name, stage
):
    valid_rows = [(1, " ".join(random_words(1, 50)))]
    expected_rows = [
        *valid_rows,
        *{
            "quality_rules": [],
            "near_dedup": {row for row in EDGE_CASE_ROWS if row[1]},
        }.get(name, EDGE_CASE_ROWS),
    ]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    result = stage(
        spark,
        make_documents_df(spark, valid_rows + EDGE_CASE_ROWS).withColumns(
            extra_columns
        ),
        folder,
    )
    if name == "bpe_encoding":
        assert sort_rows(result.select("doc_id", "round_trip_ok")) == sort_rows(
            (doc_id, True) for doc_id, _ in expected_rows
        )
    else:
        assert sort_rows(result) == sort_rows(
            make_documents_df(spark, expected_rows).withColumns(extra_columns)
        )
