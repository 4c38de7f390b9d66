"""Forecasts of commuters who stop: better than their own record, and blind to later trips."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from greenmiles.operators.dropouts import predict_dropouts
from greenmiles.plans import planning_jobs
from greenmiles.sources.tables import read_table

from . import models
from .conftest import data_root

START = dt.datetime(2026, 1, 12)
PERIOD = dt.timedelta(days=14)


@pytest.mark.parametrize("which", ["odd", "sf0.1"])
def test_outcomes_and_error(spark, which):
    base = os.path.join(data_root(), which)
    got = {r.commuter_id: r for r in planning_jobs.predict_dropouts(spark, base).collect()}
    periods = defaultdict(set)
    for commuter, created in models.table(base, "trips")[["commuter_id", "created_at"]].itertuples(index=False):
        periods[commuter].add((created - START) // PERIOD)
    known = {c: p for c, p in periods.items() if min(p) < 0}
    assert {c: r.stopped for c, r in got.items()} == {c: 0 not in p for c, p in known.items()}
    assert all(0 <= r.probability <= 1 for r in got.values())
    if len(got) >= 1000:
        error = lambda chance: sum((chance(c) - got[c].stopped) ** 2 for c in got) / len(got)
        record = error(lambda c: sum(-k not in known[c] for k in range(1, 8)) / 7)
        assert error(lambda c: got[c].probability) < 0.97 * record


def test_later_trips_change_nothing(spark, sf001):
    trips = read_table(spark, sf001, "trips")
    earlier = trips.where(F.col("created_at") < F.lit(START)).repartition(7)
    chances = lambda rows: {r.commuter_id: r.probability for r in predict_dropouts(rows, START.date()).collect()}
    assert chances(trips) == chances(earlier)
    assert predict_dropouts(trips.limit(0), START.date()).isEmpty()
