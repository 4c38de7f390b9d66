"""Accounts and settings as bulk jobs: sign-ups, employer assignment, profiles, settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import DEFAULT_CITY, DEFAULT_MODE, DEFAULT_NOTIFY_HOUR, DEFAULT_PERK_RATIO, ROLES
from ..functions.text import blank_to_null
from ..sources.tables import distinct_requests


def _new_id(prefix: str, seq: Column, salt: int) -> Column:
    """Id derived from the signup's unique seq (a bijection), so re-runs give the same ids."""
    mixed = seq.bitwiseXOR(F.lit(salt))
    return F.concat(F.lit(prefix), F.lower(F.lpad(F.hex(mixed), 16, "0")))


def employers_by_city(employers: DataFrame) -> DataFrame:
    """The smallest employer id of each employer city (cities compared exactly)."""
    return employers.where(F.col("city").isNotNull()).groupBy("city").agg(F.min("id").alias("city_employer_id"))


def onboard_accounts(signups: DataFrame, users: DataFrame, employers: DataFrame) -> DataFrame:
    """Register sign-ups: the first valid sign-up per email (exact text) wins.

    Missing name or email is 'missing_fields'; an email already stored or
    taken by an earlier accepted sign-up is 'email_taken'. Unknown roles
    become commuter. Commuters default to city Bengaluru and mode bus and
    get the smallest employer of their city when they name none.
    """
    s = distinct_requests(signups)
    missing = blank_to_null(F.col("name")).isNull() | blank_to_null(F.col("email")).isNull()
    s = s.withColumn("_missing", missing)
    existing = users.select(F.col("email").alias("_e")).distinct().withColumn("_stored", F.lit(True))
    s = s.join(existing, s["email"] == existing["_e"], "left").drop("_e")
    open_ = s.where(~F.col("_missing") & F.col("_stored").isNull())
    first = open_.groupBy("email").agg(F.min(F.struct("ts", "seq"))["seq"].alias("_first"))
    s = s.join(first, "email", "left")
    reason = (F.when(F.col("_missing"), F.lit("missing_fields"))
              .when(F.col("_stored") | (F.col("_first") != F.col("seq")), F.lit("email_taken")))
    role = F.when(F.col("role").isin(*ROLES), F.col("role")).otherwise(F.lit("commuter"))
    s = s.withColumn("reason", reason).withColumn("accepted", reason.isNull()).withColumn("role", role)
    city = F.coalesce(blank_to_null(F.col("city")), F.lit(DEFAULT_CITY))
    s = s.withColumn("_city", F.when(F.col("role") == "city_planner", F.lit(None).cast("string")).otherwise(city))
    by_city = employers_by_city(employers).withColumnRenamed("city", "_city")
    s = s.join(by_city, "_city", "left")
    user_id = F.when(F.col("accepted"), _new_id("user_", F.col("seq"), 0x3C6EF372FE94F82B))
    emp = (F.when(F.col("role") == "employer", user_id)
           .when(F.col("role") == "commuter", F.coalesce(blank_to_null(F.col("employer_id")), F.col("city_employer_id"))))
    mode = F.when(F.col("role") == "commuter", F.coalesce(blank_to_null(F.col("preferred_mode")), F.lit(DEFAULT_MODE)))
    return s.select(
        "seq", "email", "accepted", "reason", "role", user_id.alias("user_id"),
        F.when(F.col("accepted") & (F.col("role") == "commuter"),
               _new_id("com_", F.col("seq"), 0x1F83D9ABFB41BD6B)).alias("commuter_id"),
        emp.alias("employer_id"), F.col("_city").alias("city"), mode.alias("preferred_mode"), "name", "ts")


def new_users(onboarded: DataFrame) -> DataFrame:
    return onboarded.where("accepted").select(F.col("user_id").alias("id"), "name", "email", "role",
                                              F.lit(None).cast("string").alias("phone"), F.col("ts").alias("created_at"))


def new_commuters(onboarded: DataFrame) -> DataFrame:
    """Commuter rows with zero totals, badge Newbie, active and notified at 8:00."""
    c = onboarded.where(F.col("accepted") & (F.col("role") == "commuter"))
    return c.select(
        F.col("commuter_id").alias("id"), "user_id", "employer_id", "city", "preferred_mode",
        F.lit(0.0).alias("total_co2_saved_kg"), F.lit(0).cast("bigint").alias("total_points"),
        F.lit(0).alias("current_streak"), F.lit("Newbie").alias("badge"), F.lit(True).alias("is_active"),
        F.col("ts").alias("created_at"), F.lit(None).cast("double").alias("monthly_goal_kg"),
        F.lit(0).alias("streak_freeze_count"), F.lit(True).alias("notify_enabled"),
        F.lit(DEFAULT_NOTIFY_HOUR).alias("notify_hour"), F.lit(0).alias("streak_shields"),
        F.lit(None).cast("string").alias("last_trip_date"))


def new_employers(onboarded: DataFrame) -> DataFrame:
    e = onboarded.where(F.col("accepted") & (F.col("role") == "employer"))
    return e.select(F.col("user_id").alias("id"), "name", "city",
                    F.lit(DEFAULT_PERK_RATIO).alias("points_to_perk_ratio"), F.col("ts").alias("created_at"))


def assign_employers(commuters: DataFrame, employers: DataFrame) -> DataFrame:
    """An employer of the same city (smallest id) for each commuter who has none."""
    by_city = employers_by_city(employers)
    none = commuters.where(blank_to_null(F.col("employer_id")).isNull()).select(F.col("id").alias("commuter_id"), "city")
    return none.join(by_city, "city", "left").select("commuter_id", "city",
                                                     F.col("city_employer_id").alias("assigned_employer_id"))


def account_profiles(users: DataFrame, commuters: DataFrame, employers: DataFrame) -> DataFrame:
    """Each account's effective id, role, employer and city."""
    prof = commuters.where(F.coalesce("is_active", F.lit(True))).groupBy("user_id").agg(
        F.min_by(F.struct(F.col("id").alias("pid"), "employer_id", "city"), "id").alias("p"))
    emp = employers.select(F.col("id").alias("_eid"), F.col("city").alias("_ecity"))
    u = users.select(F.col("id").alias("user_id"), "role").join(prof, "user_id", "left").join(
        emp, F.col("user_id") == F.col("_eid"), "left")
    is_c, is_e = F.col("role") == "commuter", F.col("role") == "employer"
    has_p = F.col("p").isNotNull()
    return u.select(
        "user_id", "role",
        F.when(is_c & has_p, F.col("p.pid")).otherwise(F.col("user_id")).alias("effective_id"),
        F.when(is_c, F.col("p.employer_id")).when(is_e, F.col("user_id")).alias("employer_id"),
        F.when(is_c, F.col("p.city")).when(is_e, F.col("_ecity")).alias("city"),
        F.coalesce(is_c & ~has_p, F.lit(False)).alias("no_active_profile"))


def _setting_validity() -> dict[str, Column]:
    goal = F.col("monthly_goal_kg")
    return {
        "monthly_goal_kg": goal.isNotNull() & ~F.isnan(goal) & (goal > F.lit(0.0)),
        "notify_enabled": F.col("notify_enabled").isNotNull(),
        "notify_hour": F.col("notify_hour").between(0, 23),
    }


def apply_settings(commuters: DataFrame, updates: DataFrame) -> DataFrame:
    """Per active commuter and field, the last valid write in (ts, seq) order wins.

    A bad field is ignored on its own; an update with no valid field is
    counted as rejected. Each field is a ``max_by`` over its valid values, so
    this is one aggregation with map-side partial results.
    """
    valid = _setting_validity()
    order = F.struct("ts", "seq")
    any_valid = F.coalesce(valid["monthly_goal_kg"] | valid["notify_enabled"] | valid["notify_hour"], F.lit(False))
    agg = updates.groupBy("commuter_id").agg(
        *[F.max_by(F.col(f), F.when(v, order)).alias(f"_new_{f}") for f, v in valid.items()],
        *[F.max(F.when(v, order)).alias(f"_has_{f}") for f, v in valid.items()],
        F.count(F.when(any_valid, F.lit(1))).alias("updates_applied"),
        F.count(F.when(~any_valid, F.lit(1))).alias("rejected_updates"))
    active = commuters.where(F.coalesce("is_active", F.lit(True))).select(
        F.col("id").alias("commuter_id"), "monthly_goal_kg", "notify_enabled", "notify_hour")
    j = active.join(agg, "commuter_id", "left")

    def pick(f, default=None):
        stored = F.col(f) if default is None else F.coalesce(F.col(f), F.lit(default))
        return F.when(F.col(f"_has_{f}").isNotNull(), F.col(f"_new_{f}")).otherwise(stored).alias(f)

    return j.select(
        "commuter_id", pick("monthly_goal_kg"), pick("notify_enabled", True),
        pick("notify_hour", DEFAULT_NOTIFY_HOUR).cast("int").alias("notify_hour"),
        F.coalesce("updates_applied", F.lit(0)).cast("bigint").alias("updates_applied"),
        F.coalesce("rejected_updates", F.lit(0)).cast("bigint").alias("rejected_updates"))


def with_settings(commuters: DataFrame, applied: DataFrame) -> DataFrame:
    """Commuter rows with the settings that :func:`apply_settings` found."""
    fields = ("monthly_goal_kg", "notify_enabled", "notify_hour")
    new = applied.select(F.col("commuter_id").alias("id"), F.struct(*fields).alias("_new"))
    return commuters.join(new, "id", "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c)
        for c in commuters.columns])


def rejected_settings(commuters: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates that changed nothing, with their reason."""
    valid = _setting_validity()
    active = commuters.where(F.coalesce("is_active", F.lit(True))).select(F.col("id").alias("commuter_id"), F.lit(True).alias("_a"))
    u = updates.join(active, "commuter_id", "left")
    any_valid = F.coalesce(valid["monthly_goal_kg"] | valid["notify_enabled"] | valid["notify_hour"], F.lit(False))
    reason = F.when(F.col("_a").isNull(), F.lit("inactive_or_unknown")).when(~any_valid, F.lit("no_valid_field"))
    return u.select("seq", "ts", "commuter_id", reason.alias("reason")).where(F.col("reason").isNotNull())
