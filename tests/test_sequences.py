"""Compare the bucketed window operators with plain Python loops on keys that span many time buckets."""

import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skytally.functions.clock import SECONDS_PER_DAY
from skytally.operators.ranking import top_rows_with_ties, top_n_per_group, with_rank
from skytally.operators.sequences import (
    bucket_index,
    with_previous_row,
    with_run_numbers,
    with_running_total,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def readings():
    """Return sorted (key, time, value) rows covering a midnight boundary, empty days and a single-row key."""
    rng = random.Random(3)
    times_by_key = {
        "busy": {
            *rng.sample(range(-2 * SECONDS_PER_DAY, 9 * SECONDS_PER_DAY), 300),
            SECONDS_PER_DAY - 1,
            SECONDS_PER_DAY,
        },
        "rare": {0, 5 * SECONDS_PER_DAY, 40 * SECONDS_PER_DAY},
    }
    times_by_key["once"] = {7}
    return sorted(
        (key, time, rng.choice([1, 1, 1, -2]))
        for key in times_by_key
        for time in times_by_key[key]
    )


@pytest.fixture(scope="module")
def table(spark, readings):
    return spark.createDataFrame(
        pd.DataFrame(readings, columns=["key", "time", "value"])
    ).repartition(5)


def group_by_key(readings):
    return [
        list(group)
        for _, group in itertools.groupby(readings, key=lambda reading: reading[0])
    ]


@pytest.mark.parametrize("widths", [(), (5 * SECONDS_PER_DAY, 3_600)])
def test_previous_row_is_found_across_buckets(table, readings, widths):
    lagged = with_previous_row(
        table, ["key"], slices=[bucket_index("time", width) for width in widths]
    )
    expected = [
        (*row, *previous[1:])
        for group in group_by_key(readings)
        for previous, row in zip([(None, None, None), *group], group)
    ]
    assert (
        collect_sorted_rows(
            lagged, "key", "time", "value", "previous.time", "previous.value"
        )
        == expected
    )


def test_running_totals_accumulate_across_buckets(table, readings):
    expected = [
        (*row, total)
        for group in group_by_key(readings)
        for row, total in zip(
            group, itertools.accumulate(value for _, _, value in group)
        )
    ]
    assert (
        collect_sorted_rows(
            with_running_total(table, ["key"], "value", "total"),
            "key",
            "time",
            "value",
            "total",
        )
        == expected
    )


def test_runs_are_numbered_across_buckets(table, readings):
    expected = [
        (*row, run_number)
        for group in group_by_key(readings)
        for run_number, (_, run) in enumerate(
            itertools.groupby(group, key=lambda reading: reading[2]), start=1
        )
        for row in run
    ]
    numbered = with_run_numbers(
        table, ["key"], lambda previous, current: previous["value"] == current["value"]
    )
    assert collect_sorted_rows(numbered) == expected


@pytest.fixture(scope="module")
def scores(spark):
    return spark.sql(
        "FROM VALUES ('a', 5), ('b', 5), ('c', 3), ('d', 3), ('e', 1) AS scores(name, points)"
    )


def test_top_rows_include_all_ties(scores):
    assert collect_sorted_rows(top_rows_with_ties(scores, "points")) == [
        ("a", 5),
        ("b", 5),
    ]


def test_ties_share_rank_and_leave_gaps(scores):
    assert [
        rank for _, _, rank in collect_sorted_rows(with_rank(scores, "points"))
    ] == [1, 1, 3, 3, 5]


def test_top_rows_are_numbered_per_group(scores):
    assert collect_sorted_rows(
        top_n_per_group(scores, ["points"], [F.desc("name")], 1)
    ) == [("b", 5, 1), ("d", 3, 1), ("e", 1, 1)]
