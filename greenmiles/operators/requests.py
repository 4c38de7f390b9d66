"""Sign-ups, settings changes, trips and wallet requests as one history.

Who may do what depends on earlier events of other kinds: a commuter exists
from the sign-up on, and points can be spent from the trip on that earns them.
The other way round there is no such tie, since spending changes neither trips
nor accounts. So the kinds are handled one after another, each over all its
requests at once, and the moment of every request is respected by lookups in
the results before it. At the same moment sign-ups come first, then settings,
trips and wallet requests.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import decode_commuters, distinct_requests
from . import accounts as A
from . import ingest as I
from . import trips as T
from . import wallet as W
from .ordering import running_sums_within

KINDS = ("signup", "setting", "trip", "wallet")  # in their order at the same moment


class Outcome(NamedTuple):
    """What a batch of requests leads to."""

    events: DataFrame  # one row for each request, with the commuter's points after it
    onboarded: DataFrame
    result: DataFrame  # of the trips, see ingest.ingest_trips
    settled: DataFrame  # of the wallet requests, see wallet.settle
    commuters: DataFrame  # the next snapshot, new commuters included
    quota: DataFrame  # quota windows left open


def _event(kind: str, rows: DataFrame, accepted, reason, points) -> DataFrame:
    return rows.select(F.lit(kind).alias("kind"), "seq", "ts", "commuter_id", accepted.alias("accepted"),
                       reason.cast("string").alias("reason"), points.cast("bigint").alias("points"))


def _next_commuters(people: DataFrame, result: DataFrame, settings: DataFrame, settled: DataFrame) -> DataFrame:
    """The snapshot after all requests: trips, settings, points spent and freezes bought."""
    spent = settled.where("accepted").groupBy(F.col("commuter_id").alias("id")).agg(
        F.sum("points_debited").alias("_debit"), F.count_if(F.col("kind") == "freeze").alias("_bought"))
    after = A.with_settings(I.next_snapshot(people, result), settings).join(spent, "id", "left")
    less = {"total_points": F.coalesce("total_points", F.lit(0)) - F.col("_debit"),
            "streak_freeze_count": (F.coalesce("streak_freeze_count", F.lit(0)) + F.col("_bought")).cast("int")}
    return after.withColumns({c: F.when(F.col("_debit").isNull(), F.col(c)).otherwise(v) for c, v in less.items()}).select(
        *people.columns)


def process_requests(signups: DataFrame, updates: DataFrame, trips: DataFrame, wallet: DataFrame, users: DataFrame,
                     employers: DataFrame, commuters: DataFrame, catalog: DataFrame, stored_trips: DataFrame,
                     quota_opening: DataFrame | None = None) -> Outcome:
    """Apply all requests in time order to the raw ``commuters`` snapshot.

    Requests of a commuter who signs up later are rejected as those of an
    unknown one. The events' ``points`` are what each request earned or, if
    negative, spent; ``balance`` is what the commuter then holds, null for
    unknown ones.
    """
    onboarded = cut_lineage(A.onboard_accounts(signups, users, employers))
    joining = A.new_commuters(onboarded)
    people = cut_lineage(commuters.unionByName(joining))
    begins = joining.select(F.col("id").alias("commuter_id"), F.col("created_at").alias("begins"))

    def from_signup(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Requests that may count, and those from before their commuter's sign-up."""
        early = F.coalesce(F.col("ts") < F.col("begins"), F.lit(False))
        rows = cut_lineage(rows.join(begins, "commuter_id", "left").withColumn("early", early).drop("begins"))
        return tuple(distinct_requests(rows.where(F.col("early") == late).drop("early")) for late in (False, True))

    (updates, early_updates), (trips, early_trips), (wallet, early_wallet) = map(from_signup, (updates, trips, wallet))
    state = decode_commuters(people)
    admitted = I.admit_requests(trips, state, stored_trips, quota_opening=quota_opening)
    result = cut_lineage(I.score_requests(admitted, state, stored_trips))
    opening = people.select(F.col("id").alias("commuter_id"), F.coalesce("total_points", F.lit(0)).alias("opening"))
    earned = result.where("accepted").join(opening, "commuter_id").select(
        "commuter_id", "ts", (F.col("total_points") - F.col("opening")).alias("points"))
    settled = cut_lineage(W.settle(wallet, people, catalog, earned=earned))
    settings = A.apply_settings(people, updates)
    refused = A.rejected_settings(people, updates).select("seq", "reason")

    no, none, nothing = F.lit(False), F.lit(None), F.lit(0)
    events = _event("signup", onboarded, F.col("accepted"), F.col("reason"), nothing)
    for more in (
        _event("setting", updates.join(refused, "seq", "left"), F.col("reason").isNull(), F.col("reason"), nothing),
        _event("trip", result, F.col("accepted"), F.col("reject_reason"), F.coalesce("points_earned", nothing)),
        _event("wallet", settled, F.col("accepted"), F.col("reason"), -F.col("points_debited")),
        _event("setting", early_updates, no, F.lit("inactive_or_unknown"), nothing),
        _event("trip", early_trips, no, F.lit("inactive_or_unknown"), nothing),
        _event("wallet", early_wallet, no, F.lit("inactive"), nothing),
    ):
        events = events.unionByName(more)
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    events = running_sums_within(events.withColumn("_place", place), ["commuter_id"], [F.col("ts"), F.col("_place"), F.col("seq")],
                                 {"_run": F.col("points")}, bucket=F.to_date("ts"))
    events = events.join(opening, "commuter_id", "left").select(
        "kind", "seq", "ts", "commuter_id", "accepted", "reason", "points", (F.col("opening") + F.col("_run")).alias("balance"))
    return Outcome(events, onboarded, result, settled, _next_commuters(people, result, settings, settled),
                   T.next_quota_state(admitted, quota_opening))
