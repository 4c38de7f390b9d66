"""Jobs for transport planners."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import FACTORS_G_PER_KM
from ..operators import carpools as C
from ..operators import planning as P
from ..operators.dropouts import predict_dropouts as chances_of_dropout
from ..operators.open_data import open_figures
from ..session import cut_lineage, run_dir
from ..sources import sinks
from ..sources.tables import load_trips, read_table

# The published emission factor of a shared car, in grams of CO2 per km.
CORRECTED_FACTORS = FACTORS_G_PER_KM | {"carpool": 96}


def standardise_cities(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Spellings of cities with their map zones; trips with standard names go to ``standardised_trips``."""
    trips = read_table(spark, base, "trips")
    sinks.publish(spark, out_root or run_dir(spark, "cities"), "cities",
                  {"standardised_trips": P.with_standard_cities(trips)})
    return P.standardise_cities(trips, read_table(spark, base, "commuters"), read_table(spark, base, "employers"))


def mode_shift(spark: SparkSession, base: str) -> DataFrame:
    return P.mode_shift(read_table(spark, base, "trips"))


def forecast_zone_trips(spark: SparkSession, base: str, start: dt.date = dt.date(2026, 1, 12)) -> DataFrame:
    return P.forecast_zone_trips(read_table(spark, base, "trips"), start)


def restate_carbon(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Savings under the corrected factors; the trips with new savings go to ``restated_trips``.

    Ids, hashes and points of the trips stay as they are.
    """
    restated = P.restate_trips(load_trips(spark, base), CORRECTED_FACTORS)
    stored = read_table(spark, base, "trips")
    rows = restated.withColumns({"co2_saved_kg": F.col("restated_g") / 1000, "trip_legs": F.to_json("restated_legs")})
    sinks.publish(spark, out_root or run_dir(spark, "restated"), "restated",
                  {"restated_trips": rows.select(*stored.columns)})
    return P.restate_carbon(restated)


def publish_open_data(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Figures for the public, each of ten commuters or more; they replace those in ``open_data``."""
    figures = cut_lineage(open_figures(load_trips(spark, base)))
    sinks.publish(spark, out_root or run_dir(spark, "open-data"), "open-data", {"open_data": figures})
    return figures


def match_carpools(spark: SparkSession, base: str) -> DataFrame:
    """Colleagues who could share a car to work, in as few cars as possible."""
    return C.match_carpools(C.riders(read_table(spark, base, "trip_requests"), read_table(spark, base, "commuters")))


def predict_dropouts(spark: SparkSession, base: str, start: dt.date = dt.date(2026, 1, 12)) -> DataFrame:
    """Commuters by their chance of logging no trip in the two weeks from ``start``, to remind them in time."""
    return chances_of_dropout(read_table(spark, base, "trips"), start)
