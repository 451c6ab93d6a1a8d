"""Skewed groups must be split across tasks, even when broadcast joins are unavailable."""

import pytest
from pyspark.sql import functions as F

from skytally.llm.batches import aggregate_by_key
from skytally.llm.mcd import run_concentration_step, compute_initial_fits
from skytally.sources.storage import materialize
from tests.support import get_physical_plan


@pytest.fixture
def points(spark):
    """Points with a third of the rows in one group, using Spark's default AQE rules with scaled-down size thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    df = session.range(30_000, numPartitions=8)
    return df.selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS group", "array(sin(id), cos(7 * id)) AS point"
    )


def test_concentration_step_uses_skew_join(points):
    floors = [0.1, 0.1]
    updated_fits = run_concentration_step(
        points, materialize(compute_initial_fits(points, floors)), floors, support=0.75
    )
    assert len(updated_fits.collect()) == 2 * 501
    assert "skew=true" in get_physical_plan(updated_fits)


def test_join_with_aggregate_uses_skew_join(points):
    joined = points.join(
        aggregate_by_key(points, "group", F.count("*").alias("members")), "group"
    )
    assert sum(row.members == 10_000 for row in joined.collect()) == 10_000
    assert "skew=true" in get_physical_plan(joined)
