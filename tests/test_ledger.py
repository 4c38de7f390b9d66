"""Repaired ledgers: every trip is found by a hash of its own."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile

import pytest

from greenmiles.operators import ledger as L
from greenmiles.operators.reports import ledger_gaps, verify_hashes
from greenmiles.plans import trip_jobs
from greenmiles.plans.reference_sql import sql_for
from greenmiles.sources import sinks
from greenmiles.sources.schemas import SCHEMAS
from greenmiles.sources.tables import read_table

from .conftest import assert_same, duck
from .helpers import frame

AT = dt.datetime(2026, 1, 5)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_repair_of_stored_trips(spark, request, which):
    base, root = request.getfixturevalue(which), tempfile.mkdtemp(prefix="greenmiles-ledger-")
    done = trip_jobs.repair_ledger(spark, base, root)
    assert_same(done, duck(base), sql_for("repair_ledger"))
    trips, ledger, aside = (sinks.read_published(spark, root, t, SCHEMAS[t.removesuffix("_set_aside")])
                            for t in ("trips", "tx_ledger", "tx_ledger_set_aside"))
    before = read_table(spark, base, "tx_ledger")
    assert trips.count() == read_table(spark, base, "trips").count() == trips.select("tx_hash").distinct().count()
    assert ledger.count() + aside.count() == before.count() + done.where("ledger_added").count()
    assert ledger_gaps(trips, ledger).isEmpty()
    found = verify_hashes(trips, ledger).select("hash", "trip_id")
    assert trips.select("tx_hash", "id").exceptAll(found).isEmpty()
    again = L.assign_hashes(trips, ledger)
    assert again.where("outcome != 'kept' or ledger_added").isEmpty()


def test_whose_hash_it_is(spark):
    """Shared, lost, empty and foreign hashes, and a new hash that is in use already; all made up for this test."""
    drawn = hashlib.sha256(b"t9:0").hexdigest()
    trips = frame(spark, "trips", [dict(id=i, tx_hash=h, created_at=AT, commuter_id="c", mode="bus", distance_km=1.0) for i, h in (
        ("t1", "a"), ("t2", "a"), ("t3", None), ("t4", ""), ("t5", "b"), ("t6", "A"), ("t9", "b"))])
    ledger = frame(spark, "tx_ledger", [dict(id=i, hash=h, trip_id=t, created_at=AT) for i, h, t in (
        ("l1", "a", "gone"), ("l3", "a", "t2"), ("l4", "a", "t1"), ("l5", "y", "t3"), ("l6", "x", "t3"), ("l7", "", "t4"),
        ("l8", drawn, "t1"), ("l9", None, "t4"), ("m1", "z", None))])
    got = {r.id: (r.outcome, r.tx_hash, r.ledger_added) for r in L.assign_hashes(trips, ledger).collect()}
    new = lambda text: ("new", hashlib.sha256(text).hexdigest(), True)
    assert got == {"t1": ("restored", drawn, False), "t2": ("kept", "a", False), "t3": ("restored", "x", False), "t4": new(b"t4:0"),
                   "t5": ("kept", "b", True), "t6": ("kept", "A", True), "t9": new(b"t9:1")}
    assert {r.id for r in L.rows_without_trip(trips, ledger).collect()} == {"l1", "m1"}


def test_no_trips(spark):
    assert L.assign_hashes(frame(spark, "trips", []), frame(spark, "tx_ledger", [])).isEmpty()
