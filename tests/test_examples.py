"""Worked examples of the domain rules, on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from greenmiles.functions.dates import week_label
from greenmiles.functions.equivalents import equivalent_cols
from greenmiles.functions.numeric import scaled_round_half_up
from greenmiles.functions.text import unicode_trim
from greenmiles.operators import gamification as G
from greenmiles.operators import trips as T
from greenmiles.sources.tables import decode_trips

from .helpers import commuter, frame, request

# mode, km, kg, points, with streak >= 5, with photo, with both, 30-day kg
CARBON_TABLE = [
    ("cycle", 8.0, 1.536, 22, 44, 33, 66, 46.08),
    ("bus", 12.0, 1.236, 12, 24, 18, 36, 37.08),
    ("walk", 2.5, 0.48, 6, 12, 9, 18, 14.4),
    ("metro", 15.0, 2.265, 22, 44, 33, 66, 67.95),
    ("carpool", 10.0, 1.49, 14, 28, 21, 42, 44.7),
    ("metro", 0.5, 0.075, 0, 0, 0, 0, 2.25),
    ("bus", 1.5, 0.154, 1, 2, 2, 3, 4.62),
]


def test_carbon_points_and_projection(spark):
    reqs = frame(spark, "trip_requests", [request(i, m, km) for i, (m, km, *_) in enumerate(CARBON_TABLE)]
                 + [request(99, "car", 10.0)])
    scored = {r.seq: r for r in T.score_carbon(reqs).collect()}
    monthly = {(r.mode, r.distance_km): r.monthly_co2_saved_kg for r in T.project_monthly(reqs).collect()}
    for i, (mode, km, kg, p, p_streak, p_photo, p_both, month) in enumerate(CARBON_TABLE):
        assert scored[i].co2_saved_kg == kg and scored[i].valid
        assert monthly[(mode, km)] == month
        g = F.lit(int(round(kg * 1000)))
        got = spark.range(1).select(
            G.points_for(g, F.lit(mode), F.lit(1), F.lit(False)).alias("a"),
            G.points_for(g, F.lit(mode), F.lit(5), F.lit(False)).alias("b"),
            G.points_for(g, F.lit(mode), F.lit(1), F.lit(True)).alias("c"),
            G.points_for(g, F.lit(mode), F.lit(5), F.lit(True)).alias("d")).first()
        assert tuple(got) == (p, p_streak, p_photo, p_both)
    assert scored[99].co2_saved_kg == 0.0 and scored[99].valid
    assert monthly[("car", 10.0)] == 0.0


def test_multi_leg_trip(spark):
    legs = [{"mode": "walk", "distance_km": 1.2}, {"mode": "metro", "distance_km": 10.5},
            {"mode": "bus", "distance_km": 3.0}]
    reqs = frame(spark, "trip_requests", [request(1, legs=legs)])
    r = T.combine_legs(reqs).first()
    assert (r.mode, r.distance_km, r.co2_saved_kg, r.leg_co2_g, r.n_legs) == ("walk", 14.7, 2.124, [230, 1585, 309], 3)
    pts = spark.range(1).select(G.points_for(F.lit(r.co2_g), F.lit(r.mode), F.lit(1), F.lit(False))).first()[0]
    assert pts == 31


def test_equivalents(spark):
    row = spark.createDataFrame([(1.536,), (21.0,), (None,), (-3.0,)], "kg double").select(
        *[c.alias(n) for n, c in equivalent_cols(F.col("kg")).items()]).collect()
    assert tuple(row[0]) == (0.073, 192, 8.0, 31, 154)
    assert tuple(row[1]) == (1.0, 2625, 109.4, 420, 2100)
    assert tuple(row[2]) == (0.0, 0, 0.0, 0, 0) == tuple(row[3])


@pytest.mark.parametrize("total,badge,needed,percent", [
    (0.0, "🌱 Green Starter", 0.1, 0), (9.999, "🌍 Carbon Saver", 0.001, 99), (10.0, "🏆 Green Champion", 40.0, 20),
    (57.0, "💎 Earth Guardian", 43.0, 56), (100.0, None, None, None)])
def test_badge_progress(spark, total, badge, needed, percent):
    c = frame(spark, "commuters", [commuter(total_co2_saved_kg=total)])
    r = G.badge_progress(c).first()
    assert (r.next_badge, r.kg_needed, r.percent) == (badge, needed, percent)


def _trip_rows(days):
    return [dict(id=f"trip_{i:03d}", commuter_id="com_a", mode="bus", distance_km=1.0, co2_saved_kg=0.089,
                 created_at=dt.datetime(2026, 1, d, 9, i % 60)) for i, d in enumerate(days)]


@pytest.mark.parametrize("days,streak,shields", [
    (list(range(1, 8)), 7, 1), (list(range(1, 8)) + [7], 7, 1), (list(range(1, 8)) + [20], 8, 0),
    (list(range(1, 8)) + [20, 22], 1, 0), (list(range(1, 14)) + [15], 14, 1)])
def test_streak_examples(spark, days, streak, shields):
    trips = decode_trips(frame(spark, "trips", _trip_rows(days)))
    last = max(G.compute_streaks(trips).collect(), key=lambda r: r.trip_day)
    assert (last.streak, last.shields) == (streak, shields)


def test_duplicate_example(spark):
    c = frame(spark, "commuters", [commuter()])
    legs = lambda *m: [{"mode": x, "distance_km": 2.0} for x in m]
    reqs = frame(spark, "trip_requests", [
        request(1, legs=legs("walk", "metro")), request(2, "metro", 3.0), request(3, legs=legs("bus", "walk")),
        request(4, "bus", 3.0), request(5, "bus", 3.0, channel="chat"), request(6, "bus", 3.0)])
    empty = frame(spark, "trips", [])
    flags = {r.seq: r.duplicate for r in T.flag_duplicates(reqs, c, empty).collect()}
    assert flags == {1: False, 2: False, 3: True, 4: False, 5: False, 6: True}


CHAT = [
    ("I cycled 5km today", "trip", "cycle", 5.0), ("took the bus for 12km", "trip", "bus", 12.0),
    ("carpooled 10km", "trip", "carpool", 10.0), ("walked 2km then bus 10km", "trip", "bus", 2.0),
    ("walked 500m", "trip", "walk", 500.0), ("bus 9km to Whitefield", "help", None, None),
    ("walked 1km to the bus stop", "leaderboard", None, None), ("my stats", "stats", None, None),
    ("cycled", "unparsed", None, None), ("cycled 0km", "trip_error", "cycle", 0.0),
]


@pytest.mark.parametrize("day,label", [
    ("2023-01-01", "2023-00"), ("2023-01-02", "2023-01"), ("2024-01-01", "2024-01"), ("2024-12-31", "2024-53"),
    ("2025-01-01", "2025-00")])
def test_week_labels(spark, day, label):
    got = spark.range(1).select(week_label(F.to_date(F.lit(day)))).first()[0]
    assert got == label


def test_unicode_trim(spark):
    got = spark.createDataFrame([(" \t bus 5km 　\n",)], "s string").select(unicode_trim(F.col("s"))).first()[0]
    assert got == "bus 5km"


def _exact(x: float, digits: int) -> int:
    return int((Decimal(x) * (10 ** digits)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 41, 43, 89, 192]), st.integers(1, 500_000),
                          st.sampled_from([1, 10, 100, 1000])), min_size=20, max_size=200))
def test_exact_rounding_matches_decimal(spark, rows):
    values = [max(0.0, ((192 - f) * (n / d)) / 1000) for f, n, d in rows]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(scaled_round_half_up(F.col("x"), 3)).collect()]
    assert got == [_exact(v, 3) for v in values]
