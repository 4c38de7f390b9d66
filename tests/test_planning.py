"""Reports for transport planners."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from greenmiles.operators import planning as P
from greenmiles.plans import planning_jobs
from greenmiles.plans.reference_sql import sql_for
from greenmiles.sources.tables import decode_trips, read_table

from .conftest import assert_same, duck, spark_rows
from .helpers import frame


@pytest.mark.parametrize("name", ["mode_shift", "standardise_cities", "publish_open_data"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    assert_same(getattr(planning_jobs, name)(spark, base), duck(base), sql_for(name))


def test_zones_are_found_in_any_case_and_spacing(spark):
    cities = [" HARBOR \u2003 point\u00a0", "Harborpoint", "", None, "old\tmill"]
    rows = spark.createDataFrame([(c,) for c in cities], "city string").select(P.zone_of(F.col("city"))).collect()
    assert [r[0] for r in rows] == ["Harbor Point", None, None, None, "Old Mill"]


def test_forecast_beats_the_flat_mean_and_ignores_later_trips(spark, sf001):
    start = dt.date(2026, 1, 12)
    trips = read_table(spark, sf001, "trips")
    rows = P.forecast_zone_trips(trips, start).collect()
    assert len(rows) == 12 * 14
    before = trips.where(F.col("created_at") < F.lit(start).cast("timestamp"))
    zoned = before.withColumn("zone", P.zone_of(F.col("city"))).where("zone is not null")
    span = (start - zoned.agg(F.min(F.to_date("created_at"))).first()[0]).days
    flat = {r.zone: r["count"] / span for r in zoned.groupBy("zone").count().collect()}
    assert sum(abs(r.forecast - r.actual) for r in rows) < sum(abs(flat.get(r.zone, 0) - r.actual) for r in rows)
    alone = {(r.zone, r.date): r.forecast for r in P.forecast_zone_trips(before, start).collect()}
    assert alone == {(r.zone, r.date): r.forecast for r in rows}


def test_restated_savings(spark):
    at = dt.datetime(2026, 1, 5)
    legs = json.dumps([{"mode": "Carpool", "distance_km": 10.0, "co2_saved_kg": 1.49},
                       {"mode": "walk", "distance_km": 1.0, "co2_saved_kg": 0.192},
                       {"mode": "rocket", "distance_km": 1.0, "co2_saved_kg": 5.0}])
    rows = [dict(id="1", mode="carpool", distance_km=100.0, co2_saved_kg=14.9), dict(id="2", mode="carpool", distance_km=11.0,
            co2_saved_kg=None, trip_legs=legs), dict(id="3", mode="bus", distance_km=-1.0, co2_saved_kg=1.0)]
    trips = decode_trips(frame(spark, "trips", [dict(r, commuter_id="c", created_at=at) for r in rows]))
    got = P.restate_carbon(P.restate_trips(trips, planning_jobs.CORRECTED_FACTORS))
    assert [tuple(r) for r in got.collect()] == [("c", 3, 15.9, 10.752, "🌍 Carbon Saver", "🌍 Carbon Saver")]


def test_restating_with_the_old_factors_keeps_stored_savings(spark, sf0001):
    from greenmiles.functions.rules import FACTORS_G_PER_KM
    from greenmiles.plans import trip_jobs
    fresh = trip_jobs.publish_trip_batch(spark, sf0001)
    rows = P.restate_trips(decode_trips(fresh), FACTORS_G_PER_KM)
    assert spark_rows(rows.where("co2_g <> restated_g").select("id")) == []
