"""Streaks, shields, points, running totals and badges over stored trips.

Trips must be decoded (``co2_g`` whole grams, ``trip_date`` UTC day).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.badges import badge_for_grams, badge_progress_cols
from ..functions.numeric import grams_to_kg
from ..functions.rules import ACTIVE_MODES, BADGE_TIERS, SHIELD_EVERY_DAYS, STREAK_BONUS_MIN
from .ordering import fold_in_order, running_sums_within, together

def _streak_fold():
    """Ordered fold over (commuter, day) rows; opening state rides on each row."""
    current = prev = streak = shields = None

    def step(batch):
        nonlocal current, prev, streak, shields
        out = []
        columns = (batch.column(c).to_pylist() for c in ("commuter_id", "trip_day", "open_day", "open_streak", "open_shields"))
        for cid, day, open_day, open_streak, open_shields in zip(*columns):
            if cid != current:
                current, prev, streak, shields = cid, open_day, open_streak, open_shields
            used = False
            if prev is None:
                new = 1
            else:
                gap = (day - prev).days
                if gap == 0:
                    new = streak
                elif gap == 1:
                    new = streak + 1
                elif gap > 1 and shields > 0:
                    new, used = streak + 1, True
                else:
                    new = 1
            awarded = new > streak and new % SHIELD_EVERY_DAYS == 0
            shields = shields - (1 if used else 0) + (1 if awarded else 0)
            streak, prev = new, day
            out.append((streak, shields, used, awarded))
        types = (pa.int32(), pa.int32(), pa.bool_(), pa.bool_())
        return [pa.array([row[i] for row in out], t) for i, t in enumerate(types)]
    return step


def streak_fold(days: DataFrame, opening: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Fold distinct (commuter_id, trip_day) rows in day order into streak state.

    ``opening`` (commuter_id, open_day, open_streak, open_shields) is the
    stored state to continue from; without it every commuter starts with no
    earlier day, streak 0 and no shields. A day equal to the opening day
    keeps the streak; an earlier one (a late trip) resets it to 1. Rows are
    hash-partitioned by commuter and sorted by day inside each partition,
    so the fold streams and keeps one commuter's state at a time. Other
    columns of ``days`` and ``opening`` are kept.
    """
    rows = together(days, ["commuter_id"], partitions)
    if opening is None:
        rows = rows.withColumns({"open_day": F.lit(None).cast("date"), "open_streak": F.lit(0), "open_shields": F.lit(0)})
    else:
        rows = rows.join(opening, "commuter_id", "left").withColumns(
            {c: F.coalesce(c, F.lit(0)) for c in ("open_streak", "open_shields")})
    return fold_in_order(rows.sortWithinPartitions("commuter_id", "trip_day"), _streak_fold,
                         "streak int, shields int, shield_used boolean, shield_awarded boolean",
                         drop=("open_day", "open_streak", "open_shields"))


def compute_streaks(trips: DataFrame) -> DataFrame:
    """Fold each commuter's distinct UTC trip days into streak and shield state.

    First day 1; next calendar day +1; a longer gap with a shield held is
    bridged (+1, one shield spent) however long it is; otherwise back to 1.
    A shield is awarded when the streak rises to a multiple of 7. Shields
    feed back into the streak, so this is a fold, not a gaps-and-islands
    window. Trips collapse to distinct (commuter, day) before the shuffle,
    so the fold sees one row per active day however many trips a commuter
    logs.
    """
    days = trips.select("commuter_id", F.col("trip_date").alias("trip_day")).distinct()
    return streak_fold(days)


def points_for(grams: Column, mode: Column, streak: Column, photo: Column) -> Column:
    """Points in integers: g div 100, x1.5 (floor) for walk/cycle, x2 at streak >= 5,
    then x1.5 rounded half up for a photo-proven chat trip."""
    p = F.floor(grams.cast("double") / F.lit(100.0)).cast("bigint")
    p = F.when(mode.isin(*ACTIVE_MODES), F.floor(p * F.lit(3) / F.lit(2)).cast("bigint")).otherwise(p)
    p = F.when(streak >= F.lit(STREAK_BONUS_MIN), p * F.lit(2)).otherwise(p)
    return F.when(F.coalesce(photo, F.lit(False)), F.floor((p * F.lit(3) + F.lit(1)) / F.lit(2)).cast("bigint")).otherwise(p)


def award_points(trips: DataFrame, streaks: DataFrame | None = None) -> DataFrame:
    """Points of each stored trip from its CO2 and the streak of its (commuter, day)."""
    streaks = streaks if streaks is not None else compute_streaks(trips)
    s = streaks.select("commuter_id", F.col("trip_day").alias("trip_date"), "streak")
    t = trips.where(F.col("co2_g").isNotNull()).join(s, ["commuter_id", "trip_date"], "left")
    return t.select("id", "commuter_id", "streak",
                    points_for(F.col("co2_g"), F.col("mode"), F.col("streak"), F.col("has_photo_proof")).alias("points"))


def _running(trips: DataFrame) -> DataFrame:
    """Running trip number, grams and points per commuter in (created_at, id) order.

    Spread over (commuter, day) buckets, so a very active commuter is not
    one window partition.
    """
    return running_sums_within(
        trips, ["commuter_id"], [F.col("created_at").asc(), F.col("id").asc()],
        {"trip_number": F.lit(1), "total_co2_g": F.coalesce("co2_g", F.lit(0)),
         "total_points": F.coalesce("points_earned", F.lit(0))},
        bucket=F.col("trip_date"))


def accumulate_totals(trips: DataFrame) -> DataFrame:
    """Lifetime CO2 and points after each stored trip, rebuilt from an empty state."""
    r = _running(trips)
    return r.select("id", "commuter_id", "created_at", "trip_number", "total_co2_g",
                    grams_to_kg(F.col("total_co2_g")).alias("total_co2_saved_kg"), "total_points")


def assign_badges(trips: DataFrame) -> DataFrame:
    """Badge held after each trip and whether the trip changed it (Newbie before the first)."""
    r = _running(trips)
    before = r["total_co2_g"] - F.coalesce(r["co2_g"], F.lit(0))
    badge = badge_for_grams(F.col("total_co2_g"))
    return r.select("id", "commuter_id", "total_co2_g", badge.alias("badge"),
                    (badge != badge_for_grams(before)).alias("badge_awarded"))


def badge_progress(commuters: DataFrame) -> DataFrame:
    """Next tier above the stored lifetime CO2, kg still needed and percent (from zero)."""
    t = F.coalesce(F.col("total_co2_saved_kg"), F.lit(0.0))
    cols = badge_progress_cols(t)
    return commuters.select(F.col("id"), "total_co2_saved_kg", cols["next_badge"].alias("next_badge"),
                            cols["kg_needed"].alias("kg_needed"), cols["percent"].alias("percent"))


def restore_snapshot(commuters: DataFrame, state: DataFrame) -> DataFrame:
    """Commuter rows with the lifetime state of ``state``; commuters without trips start again from zero."""
    s = state.withColumnRenamed("commuter_id", "id").select("id", F.struct(
        "total_co2_saved_kg", "total_points", "current_streak", "streak_shields", "badge",
        F.date_format("last_trip_day", "yyyy-MM-dd").alias("last_trip_date")).alias("s"))
    fresh = {"total_co2_saved_kg": 0.0, "total_points": 0, "current_streak": 0, "streak_shields": 0,
             "badge": BADGE_TIERS[0][0], "last_trip_date": None}
    joined = commuters.join(s, "id", "left").withColumns({
        c: F.coalesce(F.col(f"s.{c}"), F.lit(v)).cast(commuters.schema[c].dataType) for c, v in fresh.items()})
    return joined.select(*commuters.columns)


def rebuild_commuter_state(trips: DataFrame) -> DataFrame:
    """Every commuter's lifetime state recomputed from full stored trip history."""
    totals = trips.groupBy("commuter_id").agg(
        F.count(F.lit(1)).alias("trip_count"), F.coalesce(F.sum("co2_g"), F.lit(0)).alias("g"),
        F.coalesce(F.sum("points_earned"), F.lit(0)).cast("bigint").alias("total_points"),
        F.max("trip_date").alias("last_trip_day"))
    last = compute_streaks(trips).groupBy("commuter_id").agg(
        F.max_by(F.struct("streak", "shields"), "trip_day").alias("s"))
    out = totals.join(last, "commuter_id", "left")
    return out.select(
        "commuter_id", F.col("trip_count").cast("bigint").alias("trip_count"),
        grams_to_kg(F.col("g")).alias("total_co2_saved_kg"), "total_points",
        F.col("s.streak").alias("current_streak"), F.col("s.shields").alias("streak_shields"),
        "last_trip_day", badge_for_grams(F.col("g")).alias("badge"))
