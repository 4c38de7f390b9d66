"""Shared cars keep the rules and are as few as possible."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from greenmiles.functions.rules import ZONES
from greenmiles.operators import carpools as C
from greenmiles.plans import planning_jobs

from . import models


def fewest_cars(minutes, seats=4, spread=15):
    """Least number of cars, by trying every size of the last car."""
    minutes, best = sorted(minutes), [0]
    for i in range(1, len(minutes) + 1):
        best.append(1 + min(best[i - k] for k in range(1, min(seats, i) + 1) if minutes[i - 1] - minutes[i - k] <= spread))
    return best[-1]


def check(rows):
    teams, cars = defaultdict(list), defaultdict(list)
    for r in rows:
        teams[r.employer_id, r.zone].append(r.departure_minute)
        cars[r.car_id].append(r)
    used = defaultdict(int)
    for riders in cars.values():
        assert len(riders) <= 4 and len({(r.employer_id, r.zone) for r in riders}) == 1
        assert max(r.departure_minute for r in riders) - min(r.departure_minute for r in riders) <= 15
        used[riders[0].employer_id, riders[0].zone] += 1
    assert used == {team: fewest_cars(minutes) for team, minutes in teams.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stored_requests(spark, request, which):
    base = request.getfixturevalue(which)
    rows = planning_jobs.match_carpools(spark, base).collect()
    check(rows)
    zones, drives = {z.lower(): z for z in ZONES}, defaultdict(list)
    for r in models.distinct_sorted(models.table(base, "trip_requests")):
        if r["ts"].hour < 12 and (r["mode"] or "").strip().lower() in ("car", "carpool"):
            drives[r["commuter_id"]].append(r["ts"].hour * 60 + r["ts"].minute)
    want = {}
    for c in models.table(base, "commuters").to_dict("records"):
        zone = zones.get(" ".join((c["city"] or "").split()).lower())
        if c["is_active"] is not False and c["employer_id"] and zone and drives[c["id"]]:
            times = sorted(drives[c["id"]])
            want[c["id"]] = (c["employer_id"], zone, times[(len(times) - 1) // 2])
    assert want and {r.commuter_id: (r.employer_id, r.zone, r.departure_minute) for r in rows} == want


def test_crowded_and_sparse_minutes(spark):
    rnd = random.Random(3)
    people = [(f"c{k}", f"e{k % 7}", rnd.choice(ZONES[:2]), rnd.randrange(20 + 100 * (k % 7))) for k in range(900)]
    rows = C.match_carpools(spark.createDataFrame(people, "commuter_id string, employer_id string, zone string, departure_minute int"))
    rows = rows.collect()
    assert len(rows) == len(people)
    check(rows)
