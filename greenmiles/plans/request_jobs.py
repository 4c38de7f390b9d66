"""The job that applies requests of all kinds together and publishes one new state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import accounts as A
from ..operators import ingest as I
from ..operators import requests as Q
from ..operators import wallet as W
from ..session import cut_lineage, run_dir
from ..sources import sinks
from ..sources.schemas import SCHEMAS
from ..sources.tables import read_table
from .trip_jobs import PUBLISHED_TRIPS, trips_of_days, unseen, write_outcome

REQUESTS = {"signup": "signups", "setting": "setting_updates", "trip": "trip_requests", "wallet": "wallet_requests"}
EVENTS = ("kind string, seq long, ts timestamp, commuter_id string, accepted boolean, reason string, points long, "
          "balance long, event_day date")


def _with_published(spark: SparkSession, base: str, root: str, table: str) -> DataFrame:
    stored, published = read_table(spark, base, table), sinks.read_published(spark, root, table, SCHEMAS[table])
    return stored if published is None else stored.unionByName(published.select(*stored.columns))


def process_requests(spark: SparkSession, base: str, out_root: str | None = None, run_id: str = "requests") -> DataFrame:
    """Apply sign-ups, settings, trips and wallet requests in time order; points can be spent once they are earned.

    New accounts, trips, ledgers, rewards, remaining stock and the next
    commuter snapshot are published under ``out_root`` together. A later run
    goes on from there and leaves out requests that were handled before.
    Returns the outcome of each request of this run.
    """
    root = (out_root or run_dir(spark, "requests")).rstrip("/")
    if run_id not in sinks.committed(spark, root):
        number, version = sinks.next_commit(spark, root), sinks.new_version(run_id)
        handled = sinks.read_published(spark, root, "events", StructType.fromDDL(EVENTS))
        new, days = {}, {}
        for kind, table in REQUESTS.items():
            rows = read_table(spark, base, table)
            days[kind] = [r[0] for r in rows.select(F.to_date("ts")).distinct().collect()]
            new[kind] = unseen(rows, None if handled is None else handled.where(F.col("kind") == kind), "event_day", days[kind])
        users, employers = (_with_published(spark, base, root, t) for t in ("users", "employers"))
        commuters = sinks.read_snapshot(spark, root)
        if commuters is None:
            commuters = I.fill_last_trip(read_table(spark, base, "commuters"), read_table(spark, base, "trips"))
        catalog = read_table(spark, base, "reward_catalog")
        stock = sinks.read_latest(spark, root, "reward_stock")
        if stock is not None:
            catalog = catalog.drop("stock").join(stock, "id", "left")
        trips = trips_of_days(read_table(spark, base, "trips"), sinks.read_published(spark, root, "trips", PUBLISHED_TRIPS),
                              days["trip"])
        opening = sinks.read_latest(spark, root, "quota_state")
        done = Q.process_requests(new["signup"], new["setting"], new["trip"], new["wallet"], users, employers, commuters,
                                  catalog, trips, opening)
        snapshot = cut_lineage(done.commuters)
        sinks.write_version(done.events.withColumn("event_day", F.to_date("ts")), root, "events", version, ("event_day",))
        write_outcome(done.result, commuters, root, version, snapshot, W.debit_entries(done.settled))
        for table, rows in {
            "users": A.new_users(done.onboarded), "employers": A.new_employers(done.onboarded),
            "rewards": W.rewards_rows(done.settled), "reward_stock": W.remaining_stock(done.settled, catalog),
            "quota_state": done.quota,
        }.items():
            sinks.write_version(rows, root, table, version)
        sinks.commit(spark, root, version, number)
    version = sinks.committed(spark, root)[run_id]
    return sinks.read_published(spark, root, "events", StructType.fromDDL(EVENTS)).where(
        F.col("version") == version).drop("event_day", "version")
