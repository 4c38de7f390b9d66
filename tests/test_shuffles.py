"""How often requests are moved between tasks on their way through an ingest."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import functions as F

from greenmiles.operators import trips as T
from greenmiles.operators.ordering import running_sums_within

from .helpers import frame, request


@contextmanager
def large_tables(spark):
    """Joins are planned as for tables too large to be sent to every task."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    yield
    for n, value in before.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_quota_windows_shuffle_each_request_once(spark):
    rows = [request(1, "bus", 3.0), request(2, "walk", 1.0, channel="chat", city="Old Mill"), request(3, "bus", 2.0)]
    found = T.quota_windows(frame(spark, "trip_requests", rows + rows))
    assert shuffles(found) == 1
    assert sorted((r.seq, r.mode, r.city, r.window_rank) for r in found.collect()) == [
        (1, "bus", None, 1), (2, "walk", "Old Mill", None), (3, "bus", None, 2)]


def test_running_sums_shuffle_rows_once(spark):
    rows = [(g, d, i) for g in ("a", None) for d in (1, 2, None) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, d int, i int")
    with large_tables(spark):
        found = running_sums_within(df, ["g"], [F.col("d"), F.col("i")], {"n": F.lit(1)}, bucket=F.col("d"))
        assert shuffles(found) == 4  # the rows, their totals, and the totals of each group before and after summing
        got = {(r.g, r.d, r.i): r.n for r in found.collect()}
    assert got == {(g, d, i): 3 * (None, 1, 2).index(d) + i + 1 for g, d, i in rows}
