"""Repair of the hash ledger, so that every stored trip can be verified by a hash of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _owners(trips: DataFrame, ledger: DataFrame) -> DataFrame:
    """The one trip that each hash belongs to, and whether the ledger says so (``ledgered``).

    Among ledger rows of existing trips the smallest id decides; without any,
    the smallest trip that stores the hash has it.
    """
    by_ledger = ledger.join(trips.select(F.col("id").alias("trip_id")), "trip_id", "left_semi").select(
        "hash", F.struct(F.lit(0).alias("rank"), F.col("id").alias("key")).alias("claim"), "trip_id")
    by_trip = trips.select(
        F.col("tx_hash").alias("hash"), F.struct(F.lit(1).alias("rank"), F.col("id").alias("key")).alias("claim"),
        F.col("id").alias("trip_id"))
    claims = by_ledger.unionByName(by_trip).where("hash != ''")
    return claims.groupBy("hash").agg(F.min_by("trip_id", "claim").alias("trip_id"),
                                      (F.min("claim")["rank"] == 0).alias("ledgered"))


def _new_hashes(ids: DataFrame, taken: DataFrame) -> DataFrame:
    """A hash for each of ``ids`` that is not in ``taken``, the same at every run over the same tables."""
    drawn, attempt = [], 0
    while True:
        tries = ids.select("id", F.sha2(F.concat("id", F.lit(f":{attempt}")), 256).alias("hash"))
        clashes = cut_lineage(tries.join(taken, "hash", "left_semi").select("id"))
        drawn.append(tries.join(clashes, "id", "left_anti"))
        if clashes.isEmpty():
            return reduce(DataFrame.unionByName, drawn)
        ids, attempt = clashes, attempt + 1


def assign_hashes(trips: DataFrame, ledger: DataFrame) -> DataFrame:
    """The hash by which each trip can be verified: ``id``, ``outcome``, ``tx_hash``, ``ledger_added``.

    A trip keeps its stored hash if that belongs to it, else the smallest hash
    that does is restored, else it gets a new one. Null and empty texts are no
    hashes. ``ledger_added`` marks trips that the ledger has no row for yet.
    """
    owners = cut_lineage(_owners(trips, ledger))
    kept = owners.select(F.col("hash").alias("tx_hash"), F.col("trip_id").alias("id"), "ledgered")
    smallest = owners.groupBy(F.col("trip_id").alias("id")).agg(F.min("hash").alias("restored"))
    found = trips.select("id", "tx_hash").join(kept, ["id", "tx_hash"], "left").join(smallest, "id", "left")
    fresh = _new_hashes(found.where("restored is null").select("id"), owners.select("hash"))
    return found.join(fresh, "id", "left").select(
        "id",
        F.when(F.col("ledgered").isNotNull(), "kept").when(F.col("restored").isNotNull(), "restored").otherwise("new").alias("outcome"),
        F.when(F.col("ledgered").isNotNull(), F.col("tx_hash")).otherwise(F.coalesce("restored", "hash")).alias("tx_hash"),
        F.coalesce(~F.col("ledgered"), F.col("restored").isNull()).alias("ledger_added"))


def repaired_trips(trips: DataFrame, assigned: DataFrame) -> DataFrame:
    """All trips with their assigned hashes."""
    return trips.drop("tx_hash").join(assigned.select("id", "tx_hash"), "id").select(*trips.columns)


def repaired_ledger(trips: DataFrame, ledger: DataFrame, assigned: DataFrame) -> DataFrame:
    """The ledger rows of existing trips, and those that were missing, dated as their trips."""
    missing = assigned.where("ledger_added").select("id", "tx_hash").join(trips.select("id", "created_at"), "id").select(
        F.concat(F.lit("tx_"), "tx_hash").alias("id"), F.col("tx_hash").alias("hash"), F.col("id").alias("trip_id"), "created_at")
    existing = ledger.join(trips.select(F.col("id").alias("trip_id")), "trip_id", "left_semi")
    return existing.select(*missing.columns).unionByName(missing)


def rows_without_trip(trips: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows whose trip is gone."""
    return ledger.join(trips.select(F.col("id").alias("trip_id")), "trip_id", "left_anti").select(*ledger.columns)
