"""Explicit schemas of every table; reads never infer a schema."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, MapType, StringType,
    StructField, StructType, TimestampType, DateType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, L, I, B, TS = StringType(), DoubleType(), LongType(), IntegerType(), BooleanType(), TimestampType()

REQUEST_LEG = _s(("mode", S), ("distance_km", D))
STORED_LEG = _s(("mode", S), ("distance_km", D), ("co2_saved_kg", D))
STORED_LEGS = ArrayType(STORED_LEG)

SCHEMAS: dict[str, StructType] = {
    "trip_requests": _s(
        ("seq", L), ("ts", TS), ("commuter_id", S), ("mode", S), ("distance_km", D), ("city", S),
        ("legs", ArrayType(REQUEST_LEG)), ("channel", S), ("has_photo_proof", B), ("photo_media_id", S),
    ),
    "trips": _s(
        ("id", S), ("commuter_id", S), ("mode", S), ("distance_km", D), ("co2_saved_kg", D),
        ("points_earned", L), ("tx_hash", S), ("city", S), ("created_at", TS), ("trip_legs", S),
        ("has_photo_proof", B), ("photo_media_id", S),
    ),
    "tx_ledger": _s(("id", S), ("hash", S), ("trip_id", S), ("created_at", TS)),
    "messages": _s(
        ("seq", L), ("ts", TS), ("sender", S), ("body", S), ("num_media", S), ("media_url", S),
        ("media_type", S),
    ),
    "commuters": _s(
        ("id", S), ("user_id", S), ("employer_id", S), ("city", S), ("preferred_mode", S),
        ("total_co2_saved_kg", D), ("total_points", L), ("current_streak", I), ("badge", S),
        ("is_active", B), ("created_at", TS), ("monthly_goal_kg", D), ("streak_freeze_count", I),
        ("notify_enabled", B), ("notify_hour", I), ("streak_shields", I), ("last_trip_date", S),
    ),
    "users": _s(("id", S), ("name", S), ("email", S), ("role", S), ("phone", S), ("created_at", TS)),
    "employers": _s(("id", S), ("name", S), ("city", S), ("points_to_perk_ratio", I), ("created_at", TS)),
    "reward_catalog": _s(
        ("id", S), ("employer_id", S), ("name", S), ("description", S), ("points_cost", L),
        ("stock", I), ("is_active", B),
    ),
    "wallet_requests": _s(
        ("seq", L), ("ts", TS), ("commuter_id", S), ("kind", S), ("reward_type", S), ("reward_id", S),
        ("points_spent", L),
    ),
    "challenges": _s(
        ("id", S), ("employer_id", S), ("title", S), ("start_date", S), ("end_date", S), ("team_a", S),
        ("team_b", S), ("created_at", TS),
    ),
    "signups": _s(
        ("seq", L), ("ts", TS), ("name", S), ("email", S), ("role", S), ("employer_id", S), ("city", S),
        ("preferred_mode", S),
    ),
    "setting_updates": _s(
        ("seq", L), ("ts", TS), ("commuter_id", S), ("monthly_goal_kg", D), ("notify_enabled", B),
        ("notify_hour", I),
    ),
}

CARBON_LOG = _s(
    ("date", DateType()), ("city", S), ("total_co2_kg", D), ("total_trips", L),
    ("modal_share", MapType(S, L)),
)
