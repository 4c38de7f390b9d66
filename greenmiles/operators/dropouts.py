"""Which commuters will stop logging trips, learned from how often others like them did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _activity(trips_per_period: Column) -> Column:
    """Steps of activity: fine for occasional commuters, coarse for busy ones."""
    return F.floor(2 * F.log2(1 + 4 * trips_per_period))


def predict_dropouts(trips: DataFrame, start: dt.date, days: int = 14, periods: int = 7) -> DataFrame:
    """Chance that a commuter logs no trip in the ``days`` days from ``start``, and whether that came true.

    The ``periods`` periods of the same length before ``start`` show how often
    commuters of each level of activity paused in the next one. All that is
    learned are whole numbers of such cases, so the forecast depends neither on
    later trips nor on how the table is stored. A level never seen before gets
    an even chance. One row per commuter with a trip before ``start``.
    """
    # 0 is the period to predict, 1 the one before it, and so on.
    ago = F.floor((F.date_diff(F.lit(start), F.to_date("created_at")) - 1) / days) + 1
    targets = range(periods - 1)
    counted = trips.select("commuter_id", ago.alias("ago")).groupBy("commuter_id").agg(*[c for t in targets for c in (
        F.count_if(F.col("ago") > t).alias(f"known{t}"), F.count_if(F.col("ago").between(t + 1, periods)).alias(f"before{t}"),
        F.count_if(F.col("ago") == t).alias(f"then{t}"))])
    cases = counted.select("commuter_id", F.inline(F.array(*[F.struct(
        F.lit(t).alias("target"), (F.col(f"known{t}") > 0).alias("known"), (F.col(f"then{t}") == 0).alias("stopped"),
        _activity(F.col(f"before{t}") / (periods - t)).alias("activity")) for t in targets]))).where("known")
    learned = cases.where("target > 0").groupBy("activity").agg(
        F.count_if("stopped").alias("stops"), F.count(F.lit(1)).alias("seen"))
    chance = (F.coalesce("stops", F.lit(0)) + 1) / (F.coalesce("seen", F.lit(0)) + 2)
    return cases.where("target = 0").join(learned, "activity", "left").select("commuter_id", chance.alias("probability"), "stopped")
