"""Quality filtering that rejects documents whose statistics are outliers for their language and source.

Implemented entirely in Spark SQL. `compute_text_stats` computes per-row counts, and `evaluate_quality` compares them
with robust estimates, which are not skewed by the low-quality documents they are meant to detect.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import unique_column_name, text_or_empty, with_struct_fields
from skytally.llm.mcd import fit_mcd, squared_distance
from skytally.sources.storage import materialize

_WORD = r"[^\x20\x09-\x0D]+"

# Document features: logs of sizes and square roots of ratios, which makes each roughly symmetric. The floor is a
# minimum spread that applies even when a group has no variance, e.g. when most texts contain no symbols.
_COORDINATES_AND_FLOORS = {
    "ln(greatest(n_words, 1))": 1.0,
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.06,
    "ln(greatest(n_distinct_words, 1) / greatest(n_words, 1))": 0.12,
    "sqrt(n_symbols / greatest(word_chars, 1))": 0.03,
    "sqrt(n_capitals / greatest(word_chars, 1))": 0.06,
    "sqrt(n_dup_lines / greatest(n_lines, 1))": 0.15,
    "sqrt(n_repeat_words / greatest(n_words, 1))": 0.2,
}


def compute_text_stats(docs: DataFrame, repeat_window: int = 8) -> DataFrame:
    """Add count columns computed over the full text, splitting words on ASCII whitespace.

    The columns are `n_words`, `n_distinct_words`, `word_chars` (code points in words), `n_symbols` (any of #*$%&|<>),
    `n_capitals`, `n_lines` (non-blank lines), `n_dup_lines` (those duplicating an earlier line) and `n_repeat_words`
    (words covered by a repeated n-gram of `repeat_window` words). All are 0 for null or empty text.
    """

    def build_stats(text: Column, words: Column, lines: Column) -> Column:
        joined_words = F.array_join(words, "")
        fields = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(joined_words),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    def split_and_count(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
        return _let(
            build_stats, text, F.regexp_extract_all(text, F.lit(_WORD), 0), lines
        )

    return with_struct_fields(docs, _let(split_and_count, text_or_empty()))


def evaluate_quality(
    stats: DataFrame,
    max_distance: float = 7.0,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_group_size: int = 50,
    support: float = 0.75,
) -> DataFrame:
    """Add `base_failed`, `distance` and `kept` to the output of `compute_text_stats`. Requires `lang` and `source`.

    A document fails the base checks if it has fewer than `min_words` words, as null and empty texts do, or too many
    repeated words. All other rows, including duplicates, feed a minimum covariance determinant estimate for their
    language and source, and are kept if their Mahalanobis `distance` is at most `max_distance`. A source with fewer
    than `min_group_size` such rows in a language falls back to the language-wide estimate. A null language or source
    is treated as a regular value. `distance` is null for documents that fail the base checks.

    The input is materialized because it is read several times. Drop `text` first if only the results are needed.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    docs = materialize(
        stats.withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
    )
    features = f"array({', '.join(_COORDINATES_AND_FLOORS)})"
    floors = list(_COORDINATES_AND_FLOORS.values())
    source_group = _group_key("lang", "source")
    language_group = _group_key("lang")

    candidates = docs.where("NOT base_failed")
    both_groups = F.explode(F.array(source_group, language_group))
    fits = fit_mcd(
        candidates.select(both_groups.alias("group"), F.expr(features).alias("point")),
        floors,
        support,
    )

    key_col = unique_column_name(docs, "group")
    fit_col = unique_column_name(docs, "fit")
    group_sizes = candidates.groupBy(
        source_group.alias(key_col), language_group.alias("language")
    ).count()
    fit_keys = group_sizes.selectExpr(
        key_col, f"if(count >= {min_group_size}, {key_col}, language) AS group"
    )
    lookup = materialize(
        fit_keys.join(fits, "group").select(
            key_col, F.struct("centre", "precision").alias(fit_col)
        )
    )

    distance = F.sqrt(
        squared_distance(
            features, f"{fit_col}.centre", f"{fit_col}.precision", len(floors)
        )
    )
    return (
        docs.withColumn(key_col, source_group)
        .join(lookup, key_col, "left")
        .withColumn("distance", F.when(~F.col("base_failed"), distance))
        .withColumn("kept", F.coalesce(F.col("distance") <= max_distance, F.lit(False)))
        .drop(key_col, fit_col)
    )


def _group_key(*names: str) -> Column:
    return F.xxhash64(
        F.to_json(F.array(*(F.col(name).cast("string") for name in names)))
    )


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """Evaluate `values` once and pass them to `body`. Otherwise Spark re-evaluates them at each use in a lambda."""
    bindings = F.struct(*(value.alias(f"value{i}") for i, value in enumerate(values)))
    return F.transform(
        F.array(bindings),
        lambda row: body(*(row[f"value{i}"] for i in range(len(values)))),
    )[0]


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count words in repeated n-grams by sorting the n-grams. A hash check skips the many texts with no repeats."""

    def map_ngrams(func: Callable[[Column, Column], Column]) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)
        return F.transform(
            starts, lambda start: func(F.slice(words, start, ngram_size), start)
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (F.get(sorted_ngrams, i - 1).run == entry.run) | (
                F.get(sorted_ngrams, i + 1).run == entry.run
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(ngram_size)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = map_ngrams(lambda ngram, _: F.xxhash64(ngram))
    ngrams = map_ngrams(
        lambda ngram, start: F.struct(
            F.concat_ws(" ", ngram).alias("run"), start.alias("start")
        )
    )
    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - ngram_size + 1, 0)
        .otherwise(
            _let(count_covered_words, _let(find_repeated_starts, F.sort_array(ngrams)))
        )
    )
