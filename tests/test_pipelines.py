"""Batch publishing, replays, sinks and streams equal their batch twins."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from greenmiles.operators import ingest as I
from greenmiles.operators import reports as R
from greenmiles.plans import report_jobs, trip_jobs
from greenmiles.sources import sinks
from greenmiles.sources.tables import decode_trips, load_commuter_state, read_table

from .conftest import spark_rows


def _tmp(name):
    return tempfile.mkdtemp(prefix=f"greenmiles-{name}-")


def _split_files(src_base, table, out_dir, parts, by="ts", late_rows=0):
    """Write ``table`` as ``parts`` files in event-time order; optionally repeat rows in the last file."""
    df = pq.read_table(os.path.join(src_base, f"{table}.parquet")).to_pandas()
    df = df.sort_values([by] + (["seq"] if "seq" in df else ["id"])).reset_index(drop=True)
    chunks = [df.iloc[i * len(df) // parts:(i + 1) * len(df) // parts] for i in range(parts)]
    if late_rows:
        chunks[-1] = pd.concat([chunks[-1], chunks[0].head(late_rows)])
    for i, c in enumerate(chunks):
        c.to_parquet(os.path.join(out_dir, f"{table}_{i}.parquet"), index=False)
    return out_dir


def test_publish_replay_changes_nothing(spark, sf0001):
    root = _tmp("publish")
    first = spark_rows(trip_jobs.publish_trip_batch(spark, sf0001, root, "b1"))
    snap1 = spark_rows(sinks.read_snapshot(spark, root))
    second = spark_rows(trip_jobs.publish_trip_batch(spark, sf0001, root, "b1"))
    assert first == second and snap1 == spark_rows(sinks.read_snapshot(spark, root))
    ledger = sinks.read_published(spark, root, "tx_ledger")
    assert ledger.count() == len(first) == ledger.select("hash").distinct().count()


def test_two_ordered_batches_equal_one(spark, sf0001):
    reqs = read_table(spark, sf0001, "trip_requests")
    cut = reqs.approxQuantile("seq", [0.5], 0.0)[0]
    cut_ts = reqs.where(F.col("seq") <= cut).agg(F.max("ts")).first()[0]
    one = _tmp("one")
    whole = trip_jobs.run_batch(spark, reqs, one, "all", sf0001)
    two = _tmp("two")
    trip_jobs.run_batch(spark, reqs.where(F.col("ts") <= F.lit(cut_ts)), two, "1", sf0001)
    trip_jobs.run_batch(spark, reqs.where(F.col("ts") > F.lit(cut_ts)), two, "2", sf0001)
    both = sinks.read_published(spark, two, "results")
    # trip_number counts within a batch; every other field must carry across batches.
    cols = [c for c in whole.columns if c != "trip_number"]
    assert spark_rows(whole.select(*cols)) == spark_rows(both.select(*cols))
    assert spark_rows(sinks.read_snapshot(spark, one)) == spark_rows(sinks.read_snapshot(spark, two))


def test_upsert_carbon_log_converges(spark, sf0001):
    path = os.path.join(_tmp("log"), "carbon_log")
    got = report_jobs.upsert_carbon_log_runs(spark, sf0001, path)
    want = R.daily_carbon_log(decode_trips(read_table(spark, sf0001, "trips")))
    assert spark_rows(got) == spark_rows(want)
    again = sinks.upsert_carbon_log(want, path)
    assert spark_rows(again) == spark_rows(want)


def test_approx_daily_active_is_close(spark, odd):
    trips = decode_trips(read_table(spark, odd, "trips"))
    exact = trips.groupBy(F.col("trip_date").alias("day"), "city").agg(F.countDistinct("commuter_id").alias("n"))
    got = R.approx_daily_active(trips).join(exact, ["day", "city"])
    bad = got.where(((F.col("n") < 20) & (F.abs(F.col("approx_commuters") - F.col("n")) > 1))
                    | ((F.col("n") >= 20) & (F.abs(F.col("approx_commuters") - F.col("n")) > 0.05 * F.col("n"))))
    assert bad.count() == 0


def test_dashboards_agree_with_reports(spark, sf0001):
    dash = {(r.employer_id, r.time_range): r for r in report_jobs.employer_dashboard(spark, sf0001).collect()}
    for r in report_jobs.employer_summary(spark, sf0001).collect():
        d = dash[(r.employer_id, r.time_range)]
        assert (d.co2_saved_kg, d.trips, d.commuters, d.percent) == (r.co2_saved_kg, r.trips, r.commuters, r.percent)
    team = report_jobs.team_leaderboard(spark, sf0001).where("rank <= 5").collect()
    for t in team:
        assert t.commuter_id in [x.commuter_id for x in dash[(t.employer_id, t.time_range)].leaders]
    city = {(r.city, r.is_total): r for r in report_jobs.city_dashboard(spark, sf0001).collect()}
    for r in report_jobs.city_summary(spark, sf0001).collect():
        assert city[(r.city, r.is_total)].trips == r.trips


def test_audit_csv_round_trip(spark, sf0001):
    path = os.path.join(_tmp("audit"), "audit")
    sinks.export_audit_csv(report_jobs.trip_audit(spark, sf0001), path)
    back = spark.read.option("header", True).csv(path)
    assert back.count() == report_jobs.trip_audit(spark, sf0001).count()
    assert "CO2 Saved (kg)" in back.columns


def _staged(src_base, table, parts, by):
    """Files of ``table`` in event-time order, written one by one into a fresh folder."""
    df = pq.read_table(os.path.join(src_base, f"{table}.parquet")).to_pandas()
    df = df.sort_values([by] + (["seq"] if "seq" in df else ["id"])).reset_index(drop=True)
    chunks = [df.iloc[i * len(df) // parts:(i + 1) * len(df) // parts] for i in range(parts)]
    folder = _tmp(f"{table}-staged")

    def add(i):
        chunks[i].to_parquet(os.path.join(folder, f"{table}_{i}.parquet"), index=False)
    return folder, add


def test_team_leaderboard_resorts(spark, sf0001):
    by_points = report_jobs.team_leaderboard(spark, sf0001, sort="points").collect()
    groups = {}
    for r in by_points:
        groups.setdefault((r.employer_id, r.time_range), []).append(r)
    for rows in groups.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.points for r in rows] == sorted((r.points for r in rows), reverse=True)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_load_tables_types_everything(spark, odd):
    from greenmiles.sources.tables import load_tables
    t = load_tables(spark, odd)
    assert {"trips", "commuters", "messages", "trip_requests"} <= set(t)
    assert "co2_g" in t["trips"].columns and "last_trip_day" in t["commuters"].columns
    assert "phone" in t["messages"].columns
