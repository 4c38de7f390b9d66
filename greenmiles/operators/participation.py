"""Exact numbers of different commuters for any range of days, from a daily rollup of bitmaps.

Distinct counts of single days don't add up. So commuters are numbered within
their employer, and for each employer and day the rollup keeps one bit for each
commuter who took part. Bitmaps of any days can be merged and counted, and no
trip has to be read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import position_within

def number_commuters(commuters: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``number`` 1, 2, 3... within the employer for each commuter who is not ``known`` there yet.

    Numbers go on from the employer's highest known one. A commuter who changes
    employers gets a new number and keeps the old one for the days before.
    """
    people = commuters.select(F.col("id").alias("commuter_id"), "employer_id").where(F.col("employer_id").isNotNull())
    if known is not None:
        people = people.join(known, ["commuter_id", "employer_id"], "left_anti")
    # the bucket follows the order of ids, so that a large employer is many groups
    new = position_within(people, ["employer_id"], [F.col("commuter_id")], bucket=F.conv(
        F.substring("commuter_id", 5, 2), 16, 10).cast("int"), out="number")
    if known is not None:
        taken = known.groupBy("employer_id").agg(F.max("number").alias("taken"))
        new = new.join(taken, "employer_id", "left").withColumn("number", F.col("number") + F.coalesce("taken", F.lit(0)))
    return new.select("commuter_id", "employer_id", "number")


def daily_participation(trips: DataFrame, commuters: DataFrame, numbers: DataFrame) -> DataFrame:
    """``employer_id``, ``part`` and ``bitmap`` of the commuters with trips, for each UTC day ``date``.

    A bitmap holds 32,768 commuters; larger employers have several parts. Days
    whose trips belong to no employer have one row without any.
    """
    employer = commuters.select(F.col("id").alias("commuter_id"), "employer_id").join(
        numbers, ["commuter_id", "employer_id"])
    active = trips.select("commuter_id", F.col("trip_date").alias("date")).distinct().join(employer, "commuter_id", "left")
    return active.groupBy("date", "employer_id", F.bitmap_bucket_number("number").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap"))


def _merged(bitmap: Column) -> Column:
    return F.bitmap_count(F.bitmap_or_agg(bitmap))


def distinct_commuters(rollup: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Different commuters of each employer with a trip from ``first_day`` to ``last_day``, both included."""
    per_part = rollup.where(F.col("employer_id").isNotNull() & F.col("date").between(first_day, last_day)).groupBy(
        "employer_id", "part").agg(_merged(F.col("bitmap")).alias("n"))
    return per_part.groupBy("employer_id").agg(F.sum("n").cast("long").alias("commuters"))


def active_commuters(rollup: DataFrame, employers: DataFrame, first_day: dt.date, last_day: dt.date, week: int = 7,
                     month: int = 30) -> DataFrame:
    """Different commuters of each employer on each day, and in the ``week`` and ``month`` of days ending with it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(month - 1))).alias("ahead")
    spread = rollup.where(F.col("employer_id").isNotNull()).select("employer_id", "part", "date", "bitmap", ahead)
    within = lambda days: _merged(F.when(F.col("ahead") < days, F.col("bitmap")))
    counted = spread.groupBy("employer_id", "part", F.date_add("date", F.col("ahead")).alias("date")).agg(
        within(1).alias("day"), within(week).alias("week"), within(month).alias("month")).groupBy("employer_id", "date").agg(
        *[F.sum(c).alias(f"{c}_commuters") for c in ("day", "week", "month")])
    grid = employers.select(F.col("id").alias("employer_id"),
                            F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("date"))
    return grid.join(counted, ["employer_id", "date"], "left").select(
        "employer_id", "date", *[F.coalesce(f"{c}_commuters", F.lit(0)).cast("long").alias(f"{c}_commuters")
                                 for c in ("day", "week", "month")])
