"""Trip figures that can be made public without exposing anyone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import grams_to_kg
from ..session import cut_lineage
from .planning import zone_of


def open_figures(trips: DataFrame, at_least: int = 10) -> DataFrame:
    """Trips and savings per zone, mode and period, each figure of ``at_least`` different commuters or more.

    Decoded trips are released by day if enough commuters share the zone, mode
    and day; the others by month, then over all time. No trip counts twice.
    What is still too sparse, or has no zone, is withheld.
    """
    day = trips.select(zone_of(F.col("city")).alias("zone"), "mode", F.col("trip_date").alias("date"), "commuter_id", "co2_g")
    # One row for each commuter and day serves all three levels.
    rest = cut_lineage(day.where("zone is not null").groupBy("zone", "mode", "date", "commuter_id").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("co2_g"), F.lit(0)).alias("g")))
    group, released = ["zone", "mode", "period"], []
    for period in (F.date_format("date", "yyyy-MM-dd"), F.date_format("date", "yyyy-MM"), F.lit("all")):
        rest = rest.withColumn("period", period)
        large = rest.groupBy(*group).agg(
            F.count_distinct("commuter_id").alias("commuters"), F.sum("n").alias("trips"), F.sum("g").alias("g")) \
            .where(F.col("commuters") >= at_least)
        released.append(large.select(*group, "trips", grams_to_kg(F.col("g")).alias("co2_saved_kg")))
        rest = rest.join(large.select(*group), group, "left_anti")
    return reduce(DataFrame.unionByName, released)
