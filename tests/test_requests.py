"""All kinds of requests applied together equal a serial run."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from greenmiles.operators import accounts as A
from greenmiles.plans import request_jobs
from greenmiles.sources import sinks

from . import models
from .helpers import commuter, frame, request

AT = dt.datetime(2026, 1, 5, 8)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_equals_a_serial_run(spark, request, which):
    base, root = request.getfixturevalue(which), tempfile.mkdtemp(prefix="greenmiles-requests-")
    events = {(r.kind, r.seq): r for r in request_jobs.process_requests(spark, base, root).collect()}
    trips, _ = models.ingest(base)
    requests = {r["seq"]: r for r in models.table(base, "trip_requests").to_dict("records")}
    earned = [(requests[seq]["ts"], requests[seq]["commuter_id"], t[3]) for seq, t in trips.items() if t[0]]
    wallet, _ = models.settle(base, earned=earned)
    assert {seq: (r.accepted, r.reason, -r.points, r.balance) for (kind, seq), r in events.items() if kind == "wallet"} == {
        seq: w[:4] for seq, w in wallet.items()}
    assert {seq: (r.accepted, r.points) for (kind, seq), r in events.items() if kind == "trip"} == {
        seq: (t[0], t[3] if t[0] else 0) for seq, t in trips.items()}
    assert {seq: (r.accepted, r.reason) for (kind, seq), r in events.items() if kind == "signup"} == {
        seq: s[:2] for seq, s in models.onboard(base).items()}
    held = {c["id"]: int(c["total_points"] or 0) for c in models.table(base, "commuters").to_dict("records")}
    for r in events.values():
        if r.commuter_id in held:
            held[r.commuter_id] += r.points
    snapshot = sinks.read_snapshot(spark, root)
    found = {r.id: r.total_points or 0 for r in snapshot.collect()}
    assert {cid: found[cid] for cid in held} == held
    joined = {r.commuter_id for r in events.values() if r.kind == "signup" and r.commuter_id}
    assert joined and set(found) == set(held) | joined


def test_a_new_commuter_spends_what_a_trip_just_earned(spark):
    """One person's requests, made up for this test, in one run and in two."""
    moment = lambda minutes: AT + dt.timedelta(minutes=minutes)
    new = A.onboard_accounts(frame(spark, "signups", [dict(seq=5, ts=AT, name="Ann", email="a@b.org")]),
                             frame(spark, "users", []), frame(spark, "employers", [])).first().commuter_id
    tables = {
        "signups": [dict(seq=5, ts=AT, name="Ann", email="a@b.org")], "users": [], "employers": [], "trips": [],
        "reward_catalog": [], "commuters": [commuter("com_z", total_points=10)],
        "trip_requests": [request(1, "bus", 5.0, commuter=new, ts=moment(-1)), request(2, "cycle", 60.0, commuter=new, ts=moment(2)),
                          request(3, "walk", 9.0, commuter=new, ts=moment(9))],
        "wallet_requests": [dict(seq=seq, ts=moment(m), commuter_id=new, kind="redeem", reward_type="coffee", points_spent=150)
                            for seq, m in ((1, 1), (2, 2), (3, 3))],
        "setting_updates": [dict(seq=1, ts=moment(4), commuter_id=new, notify_hour=7), dict(seq=2, ts=moment(-4), commuter_id=new, notify_hour=9)],
    }
    whole, parts = (tempfile.mkdtemp(prefix="greenmiles-requests-") for _ in range(2))
    found = {}
    for cut, root, run in ((99, whole, "all"), (2, parts, "one"), (99, parts, "two")):
        folder = tempfile.mkdtemp(prefix="greenmiles-in-")
        for name, rows in tables.items():
            rows = frame(spark, name, rows)
            (rows.where(F.col("ts") <= moment(cut)) if "seq" in rows.columns else rows).coalesce(1).write.parquet(
                f"{folder}/{name}.parquet")
        for r in request_jobs.process_requests(spark, folder, root, run).collect():
            found.setdefault(root, {})[r.kind, r.seq] = (r.accepted, r.reason, r.points, r.balance)
    assert found[whole] == {
        ("signup", 5): (True, None, 0, 0), ("trip", 1): (False, "inactive_or_unknown", 0, 0), ("trip", 2): (True, None, 172, 172),
        ("wallet", 1): (False, "insufficient_points", 0, 0), ("wallet", 2): (True, None, -150, 22),
        ("wallet", 3): (False, "insufficient_points", 0, 22), ("setting", 1): (True, None, 0, 22),
        ("setting", 2): (False, "inactive_or_unknown", 0, 0), ("trip", 3): (True, None, 25, 47)}
    assert found[parts] == found[whole]
    person = sinks.read_snapshot(spark, parts).where(F.col("id") == new).first()
    assert (person.total_points, person.notify_hour, person.current_streak) == (47, 7, 1)
    assert person == sinks.read_snapshot(spark, whole).where(F.col("id") == new).first()
