"""Published runs: whole or absent, safe to repeat, readable in every state."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from greenmiles.operators import trips as T
from greenmiles.plans import trip_jobs
from greenmiles.sources import sinks
from greenmiles.sources.tables import read_table

from .conftest import spark_rows
from .helpers import commuter, frame, request


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="greenmiles-root-")


@pytest.fixture
def small(spark, tmp_path):
    """A folder with one commuter, no stored trips and two requests, of which the second is invalid."""
    tables = {"commuters": [commuter()], "trips": [],
              "trip_requests": [request(1, "bus", 5.0), request(2, "rocket", 5.0)]}
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_batch_of_rejects_publishes_no_trips(spark, small, root):
    bad = read_table(spark, small, "trip_requests").where("seq = 2")
    trip_jobs.run_batch(spark, bad, root, "bad", small)
    assert sinks.read_published(spark, root, "trips", trip_jobs.PUBLISHED_TRIPS).count() == 0
    assert sinks.read_published(spark, root, "rejects").count() == 1
    assert trip_jobs.publish_trip_batch(spark, small, root, "rest").count() == 1


def test_repeated_requests_count_once(spark, small, root):
    requests = read_table(spark, small, "trip_requests")
    trip_jobs.run_batch(spark, requests, root, "a", small)
    points = sinks.read_snapshot(spark, root).first().total_points
    again = trip_jobs.run_batch(spark, requests.withColumn("channel", F.lit("chat")), root, "b", small)
    assert points > 0 and again.count() == 0
    assert sinks.read_snapshot(spark, root).first().total_points == points


def test_interrupted_run_stays_unseen(spark, small, root):
    trip_jobs.publish_trip_batch(spark, small, root, "a")
    before = spark_rows(sinks.read_published(spark, root, "point_transactions"))
    rows = spark.read.parquet(f"{root}/point_transactions").drop("version")
    sinks.write_version(rows, root, "point_transactions", sinks.new_version("b"))
    assert spark_rows(sinks.read_published(spark, root, "point_transactions")) == before


def test_rebuilt_snapshot_is_the_latest_and_opens_the_next_batch(spark, small, root):
    trip_jobs.publish_trip_batch(spark, small, root, "a")
    want = sinks.read_snapshot(spark, root).first()
    state = trip_jobs.rebuild_commuter_state(spark, small, root).first()
    got = sinks.read_snapshot(spark, root).first()
    assert (got.total_points, got.current_streak, got.badge) == (want.total_points, want.current_streak, want.badge)
    assert state.total_points == got.total_points and got.last_trip_date[:10] == want.last_trip_date[:10]
    later = frame(spark, "trip_requests", [request(3000, "walk", 2.0)])
    assert trip_jobs.run_batch(spark, later, root, "b", small).first().total_points > got.total_points


def test_ingest_keeps_the_stamped_hashes(spark, sf0001):
    stamps = trip_jobs.stamp_ledger(spark, sf0001).select("seq", "trip_id", "tx_hash")
    accepted = trip_jobs.ingest_trips(spark, sf0001).where("accepted").select("seq", "trip_id", "tx_hash")
    assert accepted.count() > 0 and accepted.exceptAll(stamps).count() == 0


@pytest.mark.parametrize("hours", [12, 48])
def test_quota_of_busy_commuters_for_any_window_length(spark, sf0001, hours):
    requests = read_table(spark, sf0001, "trip_requests")
    assert spark_rows(T.flag_over_quota(requests, 3, hours, hot_key_rows=0)) == spark_rows(
        T.flag_over_quota(requests, 3, hours))
