"""Jobs over trip requests and stored trips: admission, scoring, gamification, ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import gamification as G
from ..operators import ingest as I
from ..operators import ledger as L
from ..operators import replay as P
from ..operators import trips as T
from ..operators import wallet as W
from ..session import cut_lineage, run_dir
from ..sources import sinks
from ..sources.schemas import SCHEMAS
from ..sources.tables import decode_commuters, decode_trips, load_commuter_state, load_trips, read_table


def decode_stored_trips(spark: SparkSession, base: str) -> DataFrame:
    return load_trips(spark, base)


def load_commuter_state_job(spark: SparkSession, base: str) -> DataFrame:
    return load_commuter_state(spark, base)


def score_carbon(spark: SparkSession, base: str) -> DataFrame:
    return T.score_carbon(read_table(spark, base, "trip_requests"))


def validate_trips(spark: SparkSession, base: str) -> DataFrame:
    return T.validate_trips(read_table(spark, base, "trip_requests"), load_commuter_state(spark, base))


def combine_legs(spark: SparkSession, base: str) -> DataFrame:
    return T.combine_legs(read_table(spark, base, "trip_requests"))


def flag_over_quota(spark: SparkSession, base: str, limit: int = 10, hours: int = 24) -> DataFrame:
    return T.flag_over_quota(read_table(spark, base, "trip_requests"), limit, hours)


def flag_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return T.flag_duplicates(read_table(spark, base, "trip_requests"), load_commuter_state(spark, base),
                             read_table(spark, base, "trips"))


def project_monthly(spark: SparkSession, base: str) -> DataFrame:
    return T.project_monthly(read_table(spark, base, "trip_requests"))


def stamp_ledger(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Ids and hashes for every request; the ledger rows are published to ``tx_ledger`` under ``out_root``."""
    root = out_root or run_dir(spark, "stamped")
    stamped = T.stamp_ledger(read_table(spark, base, "trip_requests"))
    sinks.publish(spark, root, "stamps", {"tx_ledger": T.ledger_rows(stamped)})
    return stamped.drop("ts")


def repair_ledger(spark: SparkSession, base: str, out_root: str | None = None, run_id: str = "repair") -> DataFrame:
    """Give every stored trip a hash by which it can be verified; one row per trip says what was done.

    Publishes the whole repaired ``trips`` and ``tx_ledger``, and the ledger rows
    whose trip is gone as ``tx_ledger_set_aside``.
    """
    root = out_root or run_dir(spark, "repaired-ledger")
    trips, ledger = read_table(spark, base, "trips"), read_table(spark, base, "tx_ledger")
    assigned = cut_lineage(L.assign_hashes(trips, ledger))
    sinks.publish(spark, root, run_id, {
        "trips": L.repaired_trips(trips, assigned), "tx_ledger": L.repaired_ledger(trips, ledger, assigned),
        "tx_ledger_set_aside": L.rows_without_trip(trips, ledger)})
    return assigned


def compute_streaks(spark: SparkSession, base: str) -> DataFrame:
    return G.compute_streaks(load_trips(spark, base))


def award_points(spark: SparkSession, base: str) -> DataFrame:
    return G.award_points(load_trips(spark, base))


def accumulate_totals(spark: SparkSession, base: str) -> DataFrame:
    return G.accumulate_totals(load_trips(spark, base))


def assign_badges(spark: SparkSession, base: str) -> DataFrame:
    return G.assign_badges(load_trips(spark, base))


def badge_progress(spark: SparkSession, base: str) -> DataFrame:
    return G.badge_progress(read_table(spark, base, "commuters"))


def rebuild_commuter_state(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Recompute lifetime state from trip history and publish it as a new commuter snapshot.

    Trips published under ``out_root`` count as history too.
    """
    root = out_root or run_dir(spark, "rebuilt-state")
    trips = read_table(spark, base, "trips")
    published = sinks.read_published(spark, root, "trips", PUBLISHED_TRIPS)
    if published is not None:
        trips = trips.unionByName(published.select(*trips.columns))
    commuters = sinks.read_snapshot(spark, root)
    if commuters is None:
        commuters = read_table(spark, base, "commuters")
    version, number = sinks.new_version("rebuild"), sinks.next_commit(spark, root)
    state = G.rebuild_commuter_state(decode_trips(trips))
    sinks.write_version(state, root, "commuter_state", version)
    written = spark.read.schema(state.schema).parquet(f"{root}/commuter_state/version={version}")
    sinks.write_version(G.restore_snapshot(commuters, written), root, sinks.SNAPSHOTS, version)
    sinks.commit(spark, root, version, number)
    return written


def ingest_trips(spark: SparkSession, base: str) -> DataFrame:
    """All API and chat requests admitted, scored and numbered against the stored state."""
    return I.ingest_trips(read_table(spark, base, "trip_requests"), load_commuter_state(spark, base),
                          read_table(spark, base, "trips"))


SEEN = StructType().add("seq", "long").add("request_day", "date")
PUBLISHED_TRIPS = StructType(list(SCHEMAS["trips"])).add("trip_date", "date")


def unseen(rows: DataFrame, seen: DataFrame | None, day_column: str, days: list[dt.date]) -> DataFrame:
    """Requests or messages that no published run has handled; repeats carry the same seq and time."""
    if seen is None:
        return rows
    return rows.join(seen.where(F.col(day_column).isin(days)).select("seq"), "seq", "left_anti")


def trips_of_days(stored: DataFrame, published: DataFrame | None, days: list[dt.date]) -> DataFrame:
    """Stored and published trips of the given UTC days; other days' files are skipped."""
    columns = SCHEMAS["trips"].fieldNames()
    first, end = (min(days), max(days) + dt.timedelta(days=1)) if days else (dt.date(1970, 1, 1),) * 2
    trips = stored.where((F.col("created_at") >= F.lit(first).cast("timestamp"))
                         & (F.col("created_at") < F.lit(end).cast("timestamp")))
    if published is None:
        return trips
    return trips.unionByName(published.where(F.col("trip_date").isin(days)).select(*columns))


def write_outcome(result: DataFrame, commuters: DataFrame, root: str, version: str,
                  snapshot: DataFrame | None = None, debits: DataFrame | None = None) -> None:
    """Write what an ingest result means for the stored tables; ``commuters`` is the raw snapshot it opened from.

    Pass the next ``snapshot`` if more than trips changed it, and ``debits`` for points spent meanwhile.
    """
    points = I.earning_entries(result)
    sinks.write_version(I.accepted_trips(result).withColumn("trip_date", F.to_date("created_at")), root, "trips",
                        version, ("trip_date",))
    for table, rows in {
        "tx_ledger": I.ledger_entries(result),
        "point_transactions": points if debits is None else points.unionByName(debits),
        "rejects": I.rejected_requests(result),
        sinks.SNAPSHOTS: I.next_snapshot(commuters, result) if snapshot is None else snapshot,
    }.items():
        sinks.write_version(rows, root, table, version)


def run_batch(spark: SparkSession, requests: DataFrame, root: str, batch_id: str, initial_base: str) -> DataFrame:
    """Ingest one batch against the latest published state and publish the outcome.

    The first batch opens from the tables under ``initial_base``. A batch
    that is already published is not run again: its stored result is
    returned. Requests that an earlier batch has handled are left out, so a
    repeated delivery changes nothing. The result is written first and every
    other table is derived from that copy, so they agree with each other.
    """
    root = root.rstrip("/")
    done = sinks.committed(spark, root).get(batch_id)
    if done:
        return spark.read.parquet(f"{root}/results/version={done}")
    number = sinks.next_commit(spark, root)
    days = [r.day for r in requests.select(F.to_date("ts").alias("day")).distinct().collect()]
    requests = unseen(requests, sinks.read_published(spark, root, "requests_seen", SEEN), "request_day", days)
    stored = read_table(spark, initial_base, "trips")
    commuters = sinks.read_snapshot(spark, root)
    if commuters is None:
        commuters = I.fill_last_trip(read_table(spark, initial_base, "commuters"), stored)
    opening = sinks.read_latest(spark, root, "quota_state")
    published = sinks.read_published(spark, root, "trips", PUBLISHED_TRIPS)
    state, trips = decode_commuters(commuters), trips_of_days(stored, published, days)
    admitted = I.admit_requests(requests, state, trips, quota_opening=opening)
    result = I.score_requests(admitted, state, trips)
    version = sinks.new_version(batch_id)
    sinks.write_version(result, root, "results", version)
    written = spark.read.schema(result.schema).parquet(f"{root}/results/version={version}")
    sinks.write_version(written.select("seq", F.to_date("ts").alias("request_day")), root, "requests_seen", version,
                        ("request_day",))
    sinks.write_version(T.next_quota_state(admitted, opening), root, "quota_state", version)
    write_outcome(written, commuters, root, version)
    sinks.commit(spark, root, version, number)
    return written


def publish_trip_batch(spark: SparkSession, base: str, out_root: str | None = None,
                       batch_id: str = "0") -> DataFrame:
    """Ingest all requests as one batch and publish it; running it again changes nothing.

    Returns the published trips of the batch, read back from storage.
    """
    root = out_root or run_dir(spark, "published")
    run_batch(spark, read_table(spark, base, "trip_requests"), root, batch_id, base)
    version = sinks.committed(spark, root)[batch_id]
    return sinks.read_published(spark, root, "trips", PUBLISHED_TRIPS).where(
        F.col("version") == version).select(*SCHEMAS["trips"].fieldNames())


def final_state(snapshot_raw: DataFrame, settled: DataFrame) -> DataFrame:
    """Commuter state after trips and wallet settlement: points net of debits, freezes bought."""
    debits = settled.where("accepted").groupBy("commuter_id").agg(F.sum("points_debited").alias("_debit"))
    freezes = W.freeze_counts(settled, snapshot_raw)
    s = snapshot_raw.join(debits, snapshot_raw["id"] == debits["commuter_id"], "left").drop("commuter_id")
    s = s.join(freezes.withColumnRenamed("streak_freeze_count", "_freezes"),
               s["id"] == freezes["commuter_id"], "left")
    return s.select(
        F.col("id").alias("commuter_id"), "total_co2_saved_kg",
        (F.coalesce("total_points", F.lit(0)) - F.coalesce("_debit", F.lit(0))).cast("bigint").alias("total_points"),
        "current_streak", "streak_shields", "badge", "last_trip_date",
        F.col("_freezes").alias("streak_freeze_count"))


def _wallet_scope(wallet: DataFrame, commuters: DataFrame, affected: DataFrame) -> DataFrame:
    """Wallet requests of the affected commuters' employers (or of the commuter alone)."""
    emp = commuters.select(F.col("id").alias("commuter_id"), "employer_id")
    hit = affected.join(emp, "commuter_id", "left")
    by_emp = hit.where(F.col("employer_id").isNotNull()).select("employer_id").distinct()
    alone = hit.where(F.col("employer_id").isNull()).select("commuter_id")
    w = wallet.join(emp, "commuter_id", "left")
    return w.join(by_emp, "employer_id", "left_semi").drop("employer_id").unionByName(
        w.join(alone, "commuter_id", "left_semi").drop("employer_id"))


def replay_late_requests(spark: SparkSession, base: str, split_seq_quantile: float = 0.5) -> DataFrame:
    """Re-run ingest and wallet settlement for commuters hit by late requests.

    Requests are taken in arrival (seq) order as two batches. A request of
    the second batch older than its commuter's newest request of the first
    batch is late. Those commuters go back to their state before the day of
    their earliest late request, and only their requests since then are
    ingested again, in event order; the wallets of their employers are settled
    again. Everyone else keeps the batch results. Returns the final commuter
    state, which equals an in-order run.
    """
    reqs = read_table(spark, base, "trip_requests")
    split = reqs.select("seq").distinct().approxQuantile("seq", [split_seq_quantile], 0.001)[0]
    first, second = reqs.where(F.col("seq") <= split), reqs.where(F.col("seq") > split)
    raw = read_table(spark, base, "commuters")
    commuters = decode_commuters(raw)
    stored = read_table(spark, base, "trips")
    wallet = read_table(spark, base, "wallet_requests")
    catalog = read_table(spark, base, "reward_catalog")

    admitted = I.admit_requests(first, commuters, stored)
    done = cut_lineage(I.score_requests(admitted, commuters, stored))
    states = cut_lineage(P.day_states(done, admitted))
    late = cut_lineage(P.replay_days(second, states))

    snapshot = cut_lineage(I.next_snapshot(raw, done))
    others = I.ingest_trips(second.join(late, "commuter_id", "left_anti"), decode_commuters(snapshot),
                            stored.unionByName(I.accepted_trips(done)), quota_opening=T.quota_state(admitted))
    snapshot = cut_lineage(I.next_snapshot(snapshot, others))
    # Fold groups are single commuters or one employer's contenders, so none
    # straddles the affected scope: requests outside it settle as in the batch run.
    scope = cut_lineage(_wallet_scope(wallet, commuters, late.select("commuter_id")))
    outside = wallet.join(scope.select("seq"), "seq", "left_anti")
    batch_wallets = W.settle(outside, decode_commuters(snapshot), catalog)

    people, windows = P.reopen(raw, states, late)
    people = cut_lineage(people)
    since = late.agg(F.min("from_day")).first()[0]
    again = reqs.where(F.col("ts") >= F.lit(since).cast("timestamp")).join(late, "commuter_id").where(
        F.to_date("ts") >= F.col("from_day")).select(*reqs.columns)
    replayed = I.ingest_trips(again, decode_commuters(people), stored, quota_opening=windows)
    snapshot = cut_lineage(snapshot.join(people, "id", "left_anti").unionByName(I.next_snapshot(people, replayed)))
    resettled = W.settle(scope, decode_commuters(snapshot), catalog)
    return final_state(snapshot, batch_wallets.unionByName(resettled))
