"""Trip, gamification, wallet, chat, account and challenge jobs equal their reference SQL."""

from __future__ import annotations

import pytest

from greenmiles.plans import  report_jobs, trip_jobs
from greenmiles.plans.reference_sql import sql_for

from .conftest import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ledger_gaps_matches_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(report_jobs.ledger_gaps(spark, base), duck(base), sql_for("ledger_gaps"))


def test_decode_tolerates_bad_legs_and_old_files(spark, tmp_path):
    import datetime as dt
    from greenmiles.sources.tables import decode_trips, load_commuter_state
    from .helpers import frame
    rows = [dict(id=f"t{i}", commuter_id="c", mode="bus", distance_km=1.0, co2_saved_kg=0.089,
                 created_at=dt.datetime(2026, 1, 1), trip_legs=legs) for i, legs in
            enumerate([None, "", "not json", '[{"mode":"bus","distance_km":1.0,"co2_saved_kg":0.089}]'])]
    got = {r.id: r.legs for r in decode_trips(frame(spark, "trips", rows)).collect()}
    assert got["t0"] is None and got["t1"] is None and got["t2"] is None
    assert got["t3"][0].mode == "bus"
    old = spark.createDataFrame([("com_x", "user_x", dt.datetime(2024, 1, 1))], "id string, user_id string, created_at timestamp")
    old.write.parquet(str(tmp_path / "commuters.parquet"))
    r = load_commuter_state(spark, str(tmp_path)).first()
    assert (r.is_active, r.streak_freeze_count, r.notify_enabled, r.notify_hour, r.streak_shields) == (True, 0, True, 8, 0)


def test_stamp_ledger_ids_are_unique_and_stable(spark, sf001, sf0001):
    import re
    full = {r.seq: r for r in trip_jobs.stamp_ledger(spark, sf001).collect()}
    assert len({r.trip_id for r in full.values()}) == len({r.ledger_id for r in full.values()}) == len(full)
    assert len({r.tx_hash for r in full.values()}) == len(full)
    assert all(re.fullmatch(r"trip_[0-9a-f]{16}", r.trip_id) and re.fullmatch(r"tx_[0-9a-f]{16}", r.ledger_id)
               and re.fullmatch(r"[0-9a-f]{64}", r.tx_hash) for r in full.values())
    again = {r.seq: r for r in trip_jobs.stamp_ledger(spark, sf001).collect()}
    assert again == full
