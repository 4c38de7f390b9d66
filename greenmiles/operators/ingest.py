"""The trip ingest pipeline: requests + commuter state -> trips, rejects, next state.

Order of admission (first failure wins): over quota (API only), inactive or
unknown commuter, mode and distance (per leg when there are legs), then a
duplicate mode that day (API only). Accepted trips then get a streak from a
fold that starts at the commuter's stored state, points, running totals and
a badge. Every step is a join, an aggregation or a fold keyed by commuter
(or commuter and day), so one shuffle layout carries the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.badges import badge_for_grams
from ..functions.carbon import factor_of, saving_grams
from ..functions.dates import leading_date
from ..functions.numeric import grams_to_kg, kg_to_grams, scaled_round_half_up
from ..functions.rules import STREAK_BONUS_MIN, TRIP_QUOTA_HOURS, TRIP_QUOTA_LIMIT
from ..session import cut_lineage
from ..sources.tables import distinct_requests
from .gamification import points_for, streak_fold
from .ordering import running_sums_within
from .trips import (
    _leg_grams, duplicate_fold, ledger_id_for, quota_windows, request_modes, shape_reason, trip_id_for,
    tx_hash_for, HASHED,
)

REQUEST_COLUMNS = ["seq", "ts", "commuter_id", "channel", "mode", "distance_km", "legs", "city", "has_photo_proof",
                   "photo_media_id"]

RESULT_COLUMNS = [
    "seq", "ts", "commuter_id", "channel", "accepted", "reject_reason", "trip_id", "mode", "distance_km",
    "co2_g", "co2_saved_kg", "points_earned", "streak", "shields", "shield_used", "shield_awarded", "trip_number",
    "total_co2_saved_kg", "total_points", "badge", "badge_awarded", "tx_hash", "ledger_id", "city",
    "trip_legs", "has_photo_proof", "photo_media_id",
]


def _trip_shape(legs: Column, mode: Column, km: Column) -> dict[str, Column]:
    """Mode, distance, grams and leg JSON of a request whose shape is valid."""
    has_legs = legs.isNotNull() & (F.size(legs) > F.lit(0))
    leg_g = F.transform(legs, _leg_grams)
    leg_total = F.aggregate(leg_g, F.lit(0).cast("bigint"), lambda a, g: a + g)
    total_km = F.aggregate(legs, F.lit(0.0), lambda acc, l: acc + l["distance_km"])
    legs_json = F.to_json(F.transform(F.arrays_zip(legs, leg_g), lambda z: F.struct(
        F.lower(z["legs"]["mode"]).alias("mode"), z["legs"]["distance_km"].alias("distance_km"),
        grams_to_kg(z["1"]).alias("co2_saved_kg"))))
    return {
        "mode": F.when(has_legs, F.lower(legs[0]["mode"])).otherwise(F.lower(mode)),
        "distance_km": F.when(has_legs, scaled_round_half_up(total_km, 1).cast("double") / F.lit(10.0)).otherwise(km),
        "co2_g": F.when(has_legs, leg_total).otherwise(saving_grams(factor_of(F.lower(mode)), km)),
        "trip_legs": F.when(has_legs, legs_json),
    }


def _opening_state(commuters: DataFrame, stored_trips: DataFrame) -> DataFrame:
    """Per commuter: totals in grams, points, streak state and stored badge.

    The last trip day falls back to the newest stored trip when the
    snapshot has none; only those commuters' history is aggregated.
    """
    missing = commuters.where(F.col("last_trip_day").isNull()).select(F.col("id").alias("commuter_id"))
    newest = stored_trips.join(missing, "commuter_id", "left_semi").groupBy("commuter_id").agg(
        F.max("created_at").alias("_newest"))
    c = commuters.select(
        F.col("id").alias("commuter_id"),
        F.coalesce(kg_to_grams(F.col("total_co2_saved_kg")), F.lit(0)).alias("open_g"),
        F.coalesce("total_points", F.lit(0)).cast("bigint").alias("open_points"),
        F.coalesce("current_streak", F.lit(0)).alias("open_streak"),
        F.coalesce("streak_shields", F.lit(0)).alias("open_shields"),
        F.coalesce("badge", F.lit("Newbie")).alias("open_badge"),
        F.col("last_trip_day").alias("_last"))
    c = c.join(newest, "commuter_id", "left")
    return c.withColumn("open_day", F.coalesce("_last", F.to_date("_newest"))).drop("_last", "_newest")


def admit_requests(requests: DataFrame, commuters: DataFrame, stored_trips: DataFrame,
                   quota_limit: int = TRIP_QUOTA_LIMIT, quota_hours: int = TRIP_QUOTA_HOURS,
                   quota_opening: DataFrame | None = None, quota_flags: DataFrame | None = None) -> DataFrame:
    """All requests, one row per distinct seq, with ``reject_reason`` (null when admitted), city and quota window.

    Parameters are those of :func:`ingest_trips`. The rows are checkpointed,
    as several results are drawn from them. They are shuffled twice, by
    commuter and by commuter and day; everything found out about a request
    on the way stays with its row.
    """
    people = commuters.select(F.col("id").alias("commuter_id"), F.coalesce("is_active", F.lit(True)).alias("active"),
                              F.col("city").alias("home_city"))
    received = requests.select(*REQUEST_COLUMNS)
    if quota_flags is None:
        known = people if quota_opening is None else people.join(quota_opening, "commuter_id", "full")
        r = quota_windows(received, quota_hours, known).withColumn("over_quota", F.col("window_rank") > quota_limit)
    else:
        flags = quota_flags.select("seq", "window_start", "window_rank", "over_quota")
        r = distinct_requests(received).join(flags, "seq", "left").join(people, "commuter_id", "left")
    reason = (F.when(F.coalesce("over_quota", F.lit(False)), F.lit("over_quota"))
              .when(F.col("active").isNull() | ~F.col("active"), F.lit("inactive_or_unknown"))
              .otherwise(shape_reason(F.col("legs"), F.col("mode"), F.col("distance_km"))))
    r = r.withColumn("reject_reason", reason).withColumns({
        "trip_day": F.to_date("ts"),
        "city": F.when(F.col("city").isNull() | (F.col("city") == ""), F.col("home_city")).otherwise(F.col("city")),
        "modes": F.when(F.col("reject_reason").isNull(), request_modes(F.col("legs"), F.col("mode"))),
    }).drop("over_quota", "active", "home_city")
    return cut_lineage(duplicate_fold(r, stored_trips).withColumn(
        "reject_reason", F.coalesce("reject_reason", F.when(F.col("duplicate"), F.lit("duplicate")))).drop("duplicate"))


def score_requests(admitted: DataFrame, commuters: DataFrame, stored_trips: DataFrame, id_namespace: int = 0) -> DataFrame:
    """The result of :func:`ingest_trips` for requests that went through :func:`admit_requests`.

    All that a trip needs to know of other days is kept in one row per
    commuter and day: the streak, and the totals when the day began.
    """
    day = ["commuter_id", "trip_day"]
    shape = _trip_shape(F.col("legs"), F.col("mode"), F.col("distance_km"))
    photo = (F.col("channel") == "chat") & F.coalesce("has_photo_proof", F.lit(False))
    trips = admitted.where(F.col("reject_reason").isNull())
    points = lambda streak: points_for(F.col("g"), F.col("m"), F.lit(streak), F.col("photo"))
    days = trips.select(*day, shape["co2_g"].alias("g"), shape["mode"].alias("m"), photo.alias("photo")).groupBy(*day).agg(
        F.count(F.lit(1)).alias("n"), F.sum("g").alias("g"), F.sum(points(0)).alias("p"),
        F.sum(points(STREAK_BONUS_MIN)).alias("p_bonus"))
    days = streak_fold(days, _opening_state(commuters, stored_trips)).withColumn(
        "p", F.when(F.col("streak") >= STREAK_BONUS_MIN, F.col("p_bonus")).otherwise(F.col("p")))
    days = running_sums_within(days, ["commuter_id"], [F.col("trip_day")],
                               {"_n": F.col("n"), "_g": F.col("g"), "_p": F.col("p")})
    days = days.select(
        *day, "streak", "shields", "shield_used", "shield_awarded", (F.col("_n") - F.col("n")).alias("n_before"),
        (F.col("open_g") + F.col("_g") - F.col("g")).alias("g_before"),
        (F.col("open_points") + F.col("_p") - F.col("p")).alias("p_before"),
        F.when(F.col("_n") == F.col("n"), F.col("open_badge")).alias("open_badge"))
    acc = trips.join(days, day).withColumn("co2_g", shape["co2_g"]).withColumn(
        "points_earned", points_for(F.col("co2_g"), shape["mode"], F.col("streak"), photo))
    run = running_sums_within(acc, day, [F.col("ts"), F.col("seq")],
                              {"_n": F.lit(1), "_g": F.col("co2_g"), "_p": F.col("points_earned")})
    is_first = F.col("_n") == 1
    total_g = F.col("g_before") + F.col("_g")
    trip_number = F.col("n_before") + F.col("_n")
    badge = badge_for_grams(total_g)
    prev_badge = F.when(trip_number == 1, F.col("open_badge")).otherwise(badge_for_grams(total_g - F.col("co2_g")))
    key = F.col("seq").bitwiseXOR(F.lit(id_namespace))
    same = ["seq", "ts", "commuter_id", "channel", "reject_reason", "city", "has_photo_proof", "photo_media_id"]
    done = run.select(
        *same, F.lit(True).alias("accepted"), "streak", "shields", (F.col("shield_used") & is_first).alias("shield_used"),
        (F.col("shield_awarded") & is_first).alias("shield_awarded"), trip_number.alias("trip_number"),
        shape["mode"].alias("mode"), shape["distance_km"].alias("distance_km"), "co2_g",
        grams_to_kg(F.col("co2_g")).alias("co2_saved_kg"), "points_earned", shape["trip_legs"].alias("trip_legs"),
        grams_to_kg(total_g).alias("total_co2_saved_kg"), (F.col("p_before") + F.col("_p")).alias("total_points"),
        badge.alias("badge"), (badge != prev_badge).alias("badge_awarded"), trip_id_for(key).alias("trip_id"),
        ledger_id_for(key).alias("ledger_id"), tx_hash_for(HASHED).alias("tx_hash"))
    rejected = admitted.where(F.col("reject_reason").isNotNull()).select(*same, F.lit(False).alias("accepted"))
    return done.unionByName(rejected, allowMissingColumns=True).select(*RESULT_COLUMNS)


def ingest_trips(requests: DataFrame, commuters: DataFrame, stored_trips: DataFrame,
                 quota_limit: int = TRIP_QUOTA_LIMIT, quota_hours: int = TRIP_QUOTA_HOURS,
                 quota_opening: DataFrame | None = None, id_namespace: int = 0,
                 quota_flags: DataFrame | None = None) -> DataFrame:
    """Admit, score and number all requests; one row per distinct seq (see RESULT_COLUMNS).

    ``trip_number`` is the trip's position among the commuter's accepted
    trips of this batch; all other fields continue from the opening state.
    Jobs that read the result several times should store it first.

    ``commuters`` is the decoded snapshot, ``stored_trips`` the raw stored
    trips (for the day's modes and the last-trip fallback),
    ``quota_opening`` the quota windows left open by an earlier batch, or
    ``quota_flags`` the requests' own windows if ``flag_over_quota`` has found them.
    ``id_namespace`` separates the ids of requests whose seq comes from
    another source (chat messages).
    """
    admitted = admit_requests(requests, commuters, stored_trips, quota_limit, quota_hours, quota_opening, quota_flags)
    return score_requests(admitted, commuters, stored_trips, id_namespace)


def accepted_trips(result: DataFrame) -> DataFrame:
    """Stored-trips rows for the accepted requests of an ingest result."""
    return result.where("accepted").select(
        F.col("trip_id").alias("id"), "commuter_id", "mode", "distance_km", "co2_saved_kg", "points_earned",
        "tx_hash", "city", F.date_trunc("second", "ts").alias("created_at"), "trip_legs",
        F.coalesce("has_photo_proof", F.lit(False)).alias("has_photo_proof"), "photo_media_id")


def rejected_requests(result: DataFrame) -> DataFrame:
    return result.where(~F.col("accepted")).select("seq", "ts", "commuter_id", "channel", "reject_reason")


def ledger_entries(result: DataFrame) -> DataFrame:
    """Hash-ledger rows (id, hash, trip_id, created_at) for accepted trips."""
    return result.where("accepted").select(F.col("ledger_id").alias("id"), F.col("tx_hash").alias("hash"),
                                           "trip_id", F.date_trunc("second", "ts").alias("created_at"))


def _fmt_km(x: Column) -> Column:
    text = x.cast("decimal(38,10)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def earning_entries(result: DataFrame) -> DataFrame:
    """Points-ledger rows for trip earnings, with the reason text of each channel."""
    photo = F.coalesce("has_photo_proof", F.lit(False))
    reason = F.when(F.col("channel") == "chat", F.concat(
        F.lit("WhatsApp: "), F.col("mode"), F.lit(" "), _fmt_km(F.col("distance_km")), F.lit("km"),
        F.when(photo, F.lit(" (photo)")).otherwise(F.lit("")))).otherwise(
        F.concat(F.lit("Logged trip: "), F.col("mode")))
    return result.where("accepted").select(
        F.lit("trip").alias("source"), F.col("trip_id").alias("ref_id"), "commuter_id",
        F.date_trunc("second", "ts").alias("ts"), F.col("points_earned").alias("amount"), reason.alias("reason"))


def fill_last_trip(commuters_raw: DataFrame, stored_trips: DataFrame) -> DataFrame:
    """Commuter rows whose missing last trip date is that of their newest stored trip.

    Later batches then need no trips but those of their own days.
    """
    missing = leading_date(F.col("last_trip_date")).isNull()
    newest = stored_trips.join(commuters_raw.where(missing).select(F.col("id").alias("commuter_id")), "commuter_id",
                               "left_semi").groupBy(F.col("commuter_id").alias("id")).agg(
        F.date_format(F.max("created_at"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("_newest"))
    return commuters_raw.join(newest, "id", "left").withColumn(
        "last_trip_date", F.coalesce("_newest", "last_trip_date")).select(*commuters_raw.columns)


def last_trip() -> Column:
    """Aggregate: what a commuter's snapshot holds after the newest of some accepted trips."""
    return F.max_by(F.struct("total_co2_saved_kg", "total_points", "streak", "shields", "badge", "ts"),
                    F.when(F.col("accepted"), F.struct("ts", "seq")))


def next_snapshot(commuters_raw: DataFrame, result: DataFrame) -> DataFrame:
    """The commuter snapshot after the batch: totals, streak, shields, badge and last trip."""
    return move_snapshot(commuters_raw, result.where("accepted").groupBy("commuter_id").agg(last_trip().alias("l")))


def move_snapshot(commuters_raw: DataFrame, last: DataFrame) -> DataFrame:
    """The snapshot moved on to the :func:`last_trip` ``l`` of each ``commuter_id`` that has one."""
    j = commuters_raw.join(last, commuters_raw["id"] == last["commuter_id"], "left").drop("commuter_id")
    has = F.col("l").isNotNull()
    return j.select(
        "id", "user_id", "employer_id", "city", "preferred_mode",
        F.when(has, F.col("l.total_co2_saved_kg")).otherwise(F.col("total_co2_saved_kg")).alias("total_co2_saved_kg"),
        F.when(has, F.col("l.total_points")).otherwise(F.col("total_points")).alias("total_points"),
        F.when(has, F.col("l.streak")).otherwise(F.col("current_streak")).alias("current_streak"),
        F.when(has, F.col("l.badge")).otherwise(F.col("badge")).alias("badge"),
        "is_active", "created_at", "monthly_goal_kg", "streak_freeze_count", "notify_enabled", "notify_hour",
        F.when(has, F.col("l.shields")).otherwise(F.col("streak_shields")).alias("streak_shields"),
        F.when(has, F.date_format(F.col("l.ts"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")).otherwise(
            F.col("last_trip_date")).alias("last_trip_date"))
