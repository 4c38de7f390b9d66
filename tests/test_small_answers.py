"""Rules whose edge cases are easy to get wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from greenmiles.functions.numeric import capped_percent
from greenmiles.operators.ordering import magnitude


def test_percent_of_a_tiny_goal_is_capped(spark):
    rows = spark.createDataFrame([(3000.0, 0.00001), (1.0, 3.0), (None, 1.0)], "a double, b double")
    assert [r[0] for r in rows.select(capped_percent(F.col("a"), F.col("b"))).collect()] == [100, 33, None]


def test_ranking_buckets_follow_the_order(spark):
    values = [-5.0, -0.5, 0.0, 0.5, 1.0, 900.0, 1e6, 1e6 + 1, 1e15]
    found = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(magnitude(F.col("v"))).collect()]
    assert found == sorted(found) and found[-1] < 64 * 64
