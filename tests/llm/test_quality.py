import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm.mcd import consistency_factor, fit_mcd
from skytally.llm.quality import evaluate_quality, compute_text_stats
from skytally.llm.queries import quality_verdicts
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    random_words,
    read_parquet_rows,
    sort_rows,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def brute_force_counts(doc_id, text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    word_chars, n_symbols = len(b"".join(words).decode()), len(
        re.findall(rb"[#*$%&|<>]", data)
    )
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rows = EDGE_CASE_ROWS + [
        (seed, " ".join(random_words(seed, seed, 2))) for seed in range(50)
    ]
    rows += [
        (50, "a <b>\n \n \na <b>\na <b> \r\n\na <b>"),
        (51, " ".join(random_words(1, 100_000) + random_words(1, 9))),
    ]
    stats_df = compute_text_stats(spark.createDataFrame(rows, DOCUMENT_SCHEMA)).select(
        *COUNT_COLUMNS
    )
    assert sort_rows(stats_df) == sort_rows(brute_force_counts(*row) for row in rows)


def test_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    clean = rng.multivariate_normal([3, -2], covariance, 4_000)
    contaminated = np.vstack([clean, rng.normal([9, -8], 0.3, (1_000, 2))])
    rows = [
        (group, point)
        for group, points in enumerate([clean, contaminated, clean[:1]])
        for point in points.tolist()
    ]
    points_df = spark.createDataFrame(rows, "group long, point array<double>")
    clean_fit, contaminated_fit, single_point_fit = (
        fit_mcd(points_df, [0.01, 0.01]).orderBy("group").collect()
    )
    clean_scatter, contaminated_scatter = (
        np.linalg.inv(np.reshape(fit.precision, (2, 2)))
        for fit in (clean_fit, contaminated_fit)
    )

    assert clean_scatter == pytest.approx(covariance, abs=0.1)
    assert clean_fit.log_determinant == pytest.approx(
        np.linalg.slogdet(clean_scatter)[1]
    )
    assert contaminated_fit.centre == pytest.approx([3, -2], abs=0.1)
    assert contaminated_scatter / contaminated_scatter[0, 0] == pytest.approx(
        covariance, abs=0.1
    )
    assert (single_point_fit.centre, single_point_fit.precision) == (
        pytest.approx(clean[0]),
        pytest.approx([1e4, 0, 0, 1e4], abs=1e-3),
    )


def test_consistency_factor_matches_closed_form_in_2d():
    assert consistency_factor(0.75, 2) == pytest.approx(
        0.75 / (0.75 + 0.25 * np.log(0.25))
    )


def test_quality_is_evaluated_per_language_and_source_without_python_udfs(spark):
    def make_texts(seeds, separator):
        return [separator.join(random_words(seed, 60 + seed % 200)) for seed in seeds]

    rows = [(text, "en", "essays", True) for text in make_texts(range(80), " ")]
    rows += [(text, "en", "essays", False) for text in make_texts(range(80, 90), " | ")]
    rows += [(text, "en", None, True) for text in make_texts(range(100, 300), " ")]
    rows += [
        (text, "en", "tables", True) for text in make_texts(range(300, 355), " | ")
    ]
    rows += [(text, "en", "tiny", False) for text in make_texts([400, 400], " | ")]
    rows += [(text, None, None, True) for text in make_texts([401], " ")]
    rows += [
        (text, "en", "essays", False)
        for text in (None, "", "too short", "again and again " * 30)
    ]
    docs_df = spark.createDataFrame(
        rows, "text string, lang string, source string, ok boolean"
    )
    verdicts_df = evaluate_quality(compute_text_stats(docs_df))
    assert Counter(row.kept == row.ok for row in verdicts_df.collect()) == {
        True: len(rows)
    }
    assert not re.search(
        "Python|Arrow|Pandas",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_sample_counts_match_brute_force_and_verdicts_agree_with_labels(
    spark, large_dir
):
    verdicts_df = quality_verdicts(spark, large_dir)
    expected = [
        brute_force_counts(*row)
        for row in read_parquet_rows(large_dir, "documents", "doc_id", "text")
    ]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected]
    assert sort_rows(verdicts_df.select(*COUNT_COLUMNS, "base_failed")) == sort_rows(
        expected
    )
    assert verdicts_df.where("kept AND base_failed").isEmpty()

    labelled_df = verdicts_df.where("NOT base_failed").join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    retention_rate = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rate[1] > 0.995 and retention_rate[0] < 0.02
