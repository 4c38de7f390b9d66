"""Going back to the day of a late request equals an in-order run."""

from __future__ import annotations

from pyspark.sql import functions as F

from greenmiles.operators import ingest as I
from greenmiles.operators import replay as P
from greenmiles.operators import trips as T
from greenmiles.session import cut_lineage
from greenmiles.sources.tables import decode_commuters, distinct_requests, read_table

from .conftest import spark_rows


def test_requests_since_the_late_day_are_enough(spark, sf0001):
    requests = distinct_requests(read_table(spark, sf0001, "trip_requests"))
    raw, stored = read_table(spark, sf0001, "commuters"), read_table(spark, sf0001, "trips")
    # every ninth request of the last weeks arrives after all others
    arrives_late = (F.col("seq") % 9 == 0) & (F.col("ts") >= F.lit("2026-01-05").cast("timestamp"))
    first, second = requests.where(~arrives_late), requests.where(arrives_late)

    flags = cut_lineage(T.flag_over_quota(first))
    states = cut_lineage(P.day_states(I.ingest_trips(first, decode_commuters(raw), stored, quota_flags=flags), flags))
    late = cut_lineage(P.replay_days(second, states))
    assert late.count() > 10 and late.select("from_day").distinct().count() > 3

    people, windows = P.reopen(raw, states, late)
    since = requests.join(late, "commuter_id").where(F.to_date("ts") >= F.col("from_day")).select(*requests.columns)
    assert since.count() < requests.join(late, "commuter_id").count() / 2
    replayed = I.next_snapshot(people, I.ingest_trips(since, decode_commuters(people), stored, quota_opening=windows))

    in_order = I.next_snapshot(raw, I.ingest_trips(requests, decode_commuters(raw), stored))
    wanted = in_order.join(late.select(F.col("commuter_id").alias("id")), "id", "left_semi")
    assert spark_rows(replayed) == spark_rows(wanted)
