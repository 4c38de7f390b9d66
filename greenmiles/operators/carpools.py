"""Shared cars for colleagues who live in the same zone and leave at similar times."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import unicode_trim
from ..sources.tables import active_flag, distinct_requests
from .ordering import position_within
from .planning import zone_of

TEAM = ["employer_id", "zone"]


def riders(requests: DataFrame, commuters: DataFrame) -> DataFrame:
    """Active commuters with an employer and a home zone who drive in the morning, and when they leave.

    ``departure_minute`` is the lower median minute of the day (UTC) of their
    requests by car or carpool before noon.
    """
    mode = F.lower(unicode_trim(F.col("mode")))
    minutes = distinct_requests(requests).where((F.hour("ts") < 12) & mode.isin("car", "carpool")).groupBy("commuter_id").agg(
        F.expr("percentile_disc(0.5) within group (order by hour(ts) * 60 + minute(ts))").cast("int").alias("departure_minute"))
    people = commuters.where(active_flag() & (F.col("employer_id") != "")).select(
        F.col("id").alias("commuter_id"), "employer_id", zone_of(F.col("city")).alias("zone")).where("zone is not null")
    return people.join(minutes, "commuter_id")


def _fill_cars(seats: int, spread: int):
    def fill(counts: pd.DataFrame) -> pd.DataFrame:
        """For each minute of one team: how many riders join the car left open before, and which car that is."""
        counts = counts.sort_values("departure_minute")
        start, car, free, joins, cars = None, None, 0, [], []
        for minute, n in zip(counts["departure_minute"], counts["n"]):
            joining = min(free, n) if free and minute <= start + spread else 0
            joins.append(joining)
            cars.append(car if joining else None)
            free -= joining
            if n > joining:
                start, car, free = minute, f"{minute}-{(n - joining - 1) // seats}", -(n - joining) % seats
        return counts.assign(joining=joins, open_car=cars)[[*TEAM, "departure_minute", "joining", "open_car"]]
    return fill


def match_carpools(people: DataFrame, seats: int = 4, spread: int = 15) -> DataFrame:
    """Deal :func:`riders` out to as few cars as possible; riders of one ``car_id`` share a car.

    A car takes up to ``seats`` riders of one employer and zone who leave within
    ``spread`` minutes. Filling cars in the order of departure needs the fewest.
    That order is settled on the numbers of riders for each minute, so a team of
    any size is at most one row a minute; riders then find their car by their
    place within their minute.
    """
    counts = people.groupBy(*TEAM, "departure_minute").agg(F.count(F.lit(1)).alias("n"))
    filled = counts.groupBy(*TEAM).applyInPandas(
        _fill_cars(seats, spread), "employer_id string, zone string, departure_minute int, joining long, open_car string")
    places = position_within(people.withColumn("slice", F.pmod(F.xxhash64("commuter_id"), F.lit(64))),
                             [*TEAM, "departure_minute"], [F.col("slice"), F.col("commuter_id")], F.col("slice"), "place")
    own_car = F.concat_ws("-", "departure_minute", F.floor((F.col("place") - F.col("joining") - 1) / seats))
    car = F.when(F.col("place") <= F.col("joining"), F.col("open_car")).otherwise(own_car)
    return places.join(filled, [*TEAM, "departure_minute"]).select(
        "commuter_id", *TEAM, "departure_minute", F.to_json(F.array("employer_id", "zone", car)).alias("car_id"))
