"""Chat trips, links and answers: right, stored once, and carried from one inbox to the next."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from greenmiles.plans import trip_jobs
from greenmiles.sources import sinks
from greenmiles.sources.tables import read_table
from .helpers import frame

TABLES = ("messages", "users", "commuters", "trips")


@pytest.fixture(params=["sf0001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def new_root():
    return tempfile.mkdtemp(prefix="greenmiles-chat-")


def inbox(spark, tables, messages):
    """A folder with the given tables and messages."""
    folder = new_root()
    for name, rows in {**tables, "messages": messages}.items():
        (frame(spark, name, rows) if isinstance(rows, list) else rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_of_two_runs_from_one_state_the_second_fails(spark, sf0001, monkeypatch):
    root = new_root()
    write = trip_jobs.write_outcome

    def slow(*args):
        """Another run is published while this one still writes."""
        monkeypatch.setattr(trip_jobs, "write_outcome", write)
        trip_jobs.run_batch(spark, requests.where("seq % 2 = 0"), root, "other", sf0001)
        write(*args)

    requests = read_table(spark, sf0001, "trip_requests").limit(40)
    monkeypatch.setattr(trip_jobs, "write_outcome", slow)
    with pytest.raises(Exception, match="exist"):
        trip_jobs.run_batch(spark, requests.where("seq % 2 = 1"), root, "late", sf0001)
    assert list(sinks.committed(spark, root)) == ["other"]
    trip_jobs.run_batch(spark, requests.where("seq % 2 = 1"), root, "late", sf0001)
    assert list(sinks.committed(spark, root)) == ["other", "late"]
