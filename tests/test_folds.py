"""Folds and pipelines equal serial models of the same rules, on clean and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from greenmiles.functions.numeric import kg_to_grams
from greenmiles.plans import trip_jobs
from greenmiles.sources.tables import load_commuter_state, read_table

from . import models


@pytest.fixture(params=["sf0001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_flag_duplicates(spark, base):
    got = {r.seq: r.duplicate for r in trip_jobs.flag_duplicates(spark, base).collect()}
    assert got == models.duplicates(base)


def test_award_points(spark, base):
    got = {r.id: (r.streak, r.points) for r in trip_jobs.award_points(spark, base).collect()}
    assert got == models.award_points(base)


def test_rebuild_commuter_state(spark, base):
    rows = trip_jobs.rebuild_commuter_state(spark, base).collect()
    trips = models.table(base, "trips")
    for r in rows:
        mine = trips[trips["commuter_id"] == r.commuter_id]
        days = sorted({t.date() for t in mine["created_at"]})
        s = models.streak_days(days)[days[-1]]
        g = sum(models.kg_grams(x) or 0 for x in mine["co2_saved_kg"])
        assert (r.trip_count, r.total_co2_saved_kg, r.current_streak, r.streak_shields, r.last_trip_day, r.badge) == (
            len(mine), g / 1000, s[0], s[1], days[-1], models.badge(g))
    assert len(rows) == trips["commuter_id"].nunique()


def test_ingest_matches_serial_model(spark, base):
    want, _ = models.ingest(base)
    got = {}
    for r in trip_jobs.ingest_trips(spark, base).collect():
        if r.accepted:
            got[r.seq] = (True, None, r.co2_g, r.points_earned, r.streak,
                          int(round(r.total_co2_saved_kg * 1000)), r.total_points, r.badge_awarded)
        else:
            got[r.seq] = (False, r.reject_reason, None, None, None, None, None)
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]


def test_ingest_counts_every_request_once(spark, base):
    res = trip_jobs.ingest_trips(spark, base)
    n = read_table(spark, base, "trip_requests").select("seq").distinct().count()
    assert res.count() == n == res.select("seq").distinct().count()
    assert res.where("accepted").where("reject_reason is not null").count() == 0


def test_grams_match_model_rounding(spark, base):
    rows = read_table(spark, base, "trips").select("co2_saved_kg", kg_to_grams(F.col("co2_saved_kg")).alias("g")).collect()
    assert all(r.g == models.kg_grams(r.co2_saved_kg) for r in rows)


def test_opening_state_defaults(spark, base):
    c = load_commuter_state(spark, base)
    assert c.where("is_active is null or notify_hour is null or streak_shields is null").count() == 0


def test_quota_parallel_path_equals_fold(spark, base):
    from greenmiles.operators import trips as T
    req = read_table(spark, base, "trip_requests")
    fold = {r.seq: (r.window_start, r.window_rank, r.over_quota) for r in T.flag_over_quota(req, 3).collect()}
    jumps = {r.seq: (r.window_start, r.window_rank, r.over_quota)
             for r in T.flag_over_quota(req, 3, hot_key_rows=0).collect()}
    assert fold == jumps


def test_quota_parallel_path_continues_open_windows(spark, sf0001):
    from greenmiles.operators import trips as T
    req = read_table(spark, sf0001, "trip_requests")
    cut = req.approxQuantile("seq", [0.5], 0.0)[0]
    cut_ts = req.where(F.col("seq") <= cut).agg(F.max("ts")).first()[0]
    first, second = req.where(F.col("ts") <= F.lit(cut_ts)), req.where(F.col("ts") > F.lit(cut_ts))
    opening = T.quota_state(T.flag_over_quota(first))
    whole = {r.seq: (r.window_start, r.window_rank) for r in T.flag_over_quota(req).collect()}
    for hot in (T.HOT_COMMUTER_ROWS, 0):
        later = {r.seq: (r.window_start, r.window_rank)
                 for r in T.flag_over_quota(second, opening=opening, hot_key_rows=hot).collect()}
        assert later == {k: whole[k] for k in later}
