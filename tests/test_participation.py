"""Exact distinct commuters from the daily rollup, and date ranges that reach the scan."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from greenmiles.operators import participation
from greenmiles.plans import report_jobs
from greenmiles.plans.reference_sql import sql_for

from .conftest import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_active_commuters_match_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(report_jobs.active_commuters(spark, base), duck(base), sql_for("active_commuters"))


def test_any_range_equals_a_count_over_trips_after_an_update(spark, sf0001, sf001):
    """The rollup of one data set is brought up to date with another that has more commuters."""
    root = tempfile.mkdtemp(prefix="greenmiles-participation-")
    report_jobs.roll_up_participation(spark, sf0001, root)
    rollup = report_jobs.roll_up_participation(spark, sf001, root)
    first, last = dt.date(2025, 11, 3), dt.date(2025, 12, 24)
    found = participation.distinct_commuters(rollup, F.lit(first), F.lit(last))
    want = duck(sf001).sql(f"""SELECT c.employer_id, count(DISTINCT t.commuter_id) FROM trips t JOIN commuters c ON c.id = t.commuter_id
        WHERE c.employer_id IS NOT NULL AND t.created_at::DATE BETWEEN '{first}' AND '{last}' GROUP BY 1""").fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(want)


@pytest.mark.parametrize("job", [report_jobs.day_counter, report_jobs.goal_progress])
def test_date_ranges_reach_the_scan_of_trips(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().toString()
    scans = [line for line in plan.split("== Physical Plan ==")[1].splitlines() if "FileScan" in line and "trips.parquet" in line]
    assert scans and all("GreaterThanOrEqual(created_at" in line for line in scans)
