"""Report jobs over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ..operators import participation as P
from ..operators import reports as R
from ..session import run_dir
from ..sources.sinks import path_exists, read_carbon_log, upsert_carbon_log, write_days
from ..sources.tables import load_commuter_state, load_trips, read_table
from .period import AS_OF, FIRST_DAY, months_between


def _t(spark, base):
    return load_trips(spark, base)


def _c(spark, base):
    return load_commuter_state(spark, base)


def city_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.city_summary(_t(spark, base), _c(spark, base))


def city_modal_share(spark: SparkSession, base: str) -> DataFrame:
    return R.city_modal_share(_t(spark, base), _c(spark, base))


def top_employers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return R.top_employers(_t(spark, base), _c(spark, base), read_table(spark, base, "employers"), k)


def day_counter(spark: SparkSession, base: str, first_day: dt.date = FIRST_DAY,
                as_of: dt.datetime = AS_OF) -> DataFrame:
    return R.day_counter(_t(spark, base), first_day, as_of.date())


def employer_summary(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return R.employer_summary(_t(spark, base), _c(spark, base), read_table(spark, base, "employers"), as_of)


def employer_modal_share(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return R.employer_modal_share(_t(spark, base), _c(spark, base), read_table(spark, base, "employers"), as_of)


def team_leaderboard(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF, sort: str = "co2") -> DataFrame:
    return R.team_leaderboard(_t(spark, base), _c(spark, base), read_table(spark, base, "users"), as_of, sort)


def trip_audit(spark: SparkSession, base: str) -> DataFrame:
    return R.trip_audit(_t(spark, base), _c(spark, base), read_table(spark, base, "users"))


def monthly_certificates(spark: SparkSession, base: str, first_day: dt.date = FIRST_DAY,
                         as_of: dt.datetime = AS_OF) -> DataFrame:
    return R.certificates(_t(spark, base), _c(spark, base), read_table(spark, base, "users"),
                          read_table(spark, base, "employers"), months_between(first_day, as_of.date()))


def certificates(spark: SparkSession, base: str, month: str | None = None) -> DataFrame:
    month = month or AS_OF.strftime("%Y-%m")
    return R.certificates(_t(spark, base), _c(spark, base), read_table(spark, base, "users"),
                          read_table(spark, base, "employers"), [month]).drop("month")


def co2_trends(spark: SparkSession, base: str) -> DataFrame:
    return R.co2_trends(_t(spark, base))


def zone_stats(spark: SparkSession, base: str) -> DataFrame:
    return R.zone_stats(_t(spark, base))


def zone_scores(spark: SparkSession, base: str) -> DataFrame:
    return R.zone_scores(_t(spark, base))


def weekly_modal_trends(spark: SparkSession, base: str) -> DataFrame:
    return R.weekly_modal_trends(_t(spark, base))


def peak_hours(spark: SparkSession, base: str) -> DataFrame:
    return R.peak_hours(_t(spark, base))


def neighborhood_ranking(spark: SparkSession, base: str) -> DataFrame:
    return R.neighborhood_ranking(_t(spark, base))


def daily_carbon_log(spark: SparkSession, base: str) -> DataFrame:
    return R.daily_carbon_log(_t(spark, base))


def approx_daily_active(spark: SparkSession, base: str) -> DataFrame:
    return R.approx_daily_active(_t(spark, base))


def leaderboard(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return R.leaderboard(_c(spark, base), read_table(spark, base, "users"), k)


def company_leaderboard(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return R.company_leaderboard(_c(spark, base), read_table(spark, base, "users"), k)


def trip_history(spark: SparkSession, base: str, mode: str = "all", limit: int = 10, offset: int = 0) -> DataFrame:
    return R.trip_history(read_table(spark, base, "trips"), mode, limit, offset)


def recent_trip_series(spark: SparkSession, base: str, n: int = 7) -> DataFrame:
    return R.recent_trip_series(read_table(spark, base, "trips"), n)


def goal_progress(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return R.goal_progress(_c(spark, base), _t(spark, base), as_of)


def lifetime_impact(spark: SparkSession, base: str) -> DataFrame:
    return R.lifetime_impact(_c(spark, base))


def trip_equivalents(spark: SparkSession, base: str) -> DataFrame:
    return R.trip_equivalents(read_table(spark, base, "trips"))


def weekly_digest(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return R.weekly_digest(_c(spark, base), read_table(spark, base, "users"), _t(spark, base), as_of)


def verify_hashes(spark: SparkSession, base: str) -> DataFrame:
    return R.verify_hashes(read_table(spark, base, "trips"), read_table(spark, base, "tx_ledger"))


def employer_dashboard(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return R.employer_dashboard(_t(spark, base), _c(spark, base), read_table(spark, base, "users"),
                                read_table(spark, base, "employers"), as_of)


def city_dashboard(spark: SparkSession, base: str) -> DataFrame:
    return R.city_dashboard(_t(spark, base), _c(spark, base), read_table(spark, base, "employers"))


def daily_carbon_log_upserted(spark: SparkSession, base: str, log_path: str | None = None) -> DataFrame:
    """Daily rollup over all trips, upserted into the carbon log; returns the log."""
    path = log_path or f"{run_dir(spark, 'carbon-log')}/carbon_log"
    return upsert_carbon_log(R.daily_carbon_log(_t(spark, base)), path)


def upsert_carbon_log_runs(spark: SparkSession, base: str, log_path: str | None = None,
                           first_cut: dt.datetime = dt.datetime(2026, 1, 15),
                           second_from: dt.date = dt.date(2026, 1, 10)) -> DataFrame:
    """Overlapping runs converge: trips before ``first_cut``, then dates from
    ``second_from`` over all trips, twice. Returns the carbon log."""
    path = log_path or f"{run_dir(spark, 'carbon-log')}/carbon_log"
    trips = _t(spark, base)
    upsert_carbon_log(R.daily_carbon_log(trips.where(F.col("created_at") < F.lit(first_cut))), path)
    for _ in range(2):
        upsert_carbon_log(R.daily_carbon_log(trips.where(F.col("trip_date") >= F.lit(second_from))), path)
    return read_carbon_log(spark, path)


def ledger_gaps(spark: SparkSession, base: str) -> DataFrame:
    return R.ledger_gaps(read_table(spark, base, "trips"), read_table(spark, base, "tx_ledger"))


def audit_export(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Trip audit written as one CSV folder per employer; returns the files read back."""
    from ..sources.sinks import export_audit_csv
    path = out_path or f"{run_dir(spark, 'audit-csv')}/audit"
    export_audit_csv(trip_audit(spark, base), path)
    return spark.read.option("header", True).csv(path)


NUMBERS = "commuter_id string, employer_id string, number long"
PARTICIPATION = "employer_id string, part long, bitmap binary, date date"


def roll_up_participation(spark: SparkSession, base: str, root: str, since: dt.date | None = None) -> DataFrame:
    """Write who took part on each day from ``since`` on, and return the whole rollup.

    Commuters new to an employer are numbered first; numbers given before stay.
    """
    commuters, path = _c(spark, base), f"{root}/commuter_numbers"
    known = spark.read.schema(NUMBERS).parquet(path) if path_exists(spark, path) else None
    P.number_commuters(commuters, known).write.mode("append").parquet(path)
    trips = read_table(spark, base, "trips")
    if since is not None:
        trips = trips.where(F.col("created_at") >= F.lit(since).cast("timestamp"))
    write_days(P.daily_participation(trips.select("commuter_id", F.to_date("created_at").alias("trip_date")), commuters,
                                     spark.read.schema(NUMBERS).parquet(path)), f"{root}/participation")
    return spark.read.schema(PARTICIPATION).parquet(f"{root}/participation")


def active_commuters(spark: SparkSession, base: str, out_root: str | None = None, since: dt.date | None = None) -> DataFrame:
    """Different commuters of each employer on each day and in the 7 and 30 days ending with it.

    The daily rollup under ``out_root`` is brought up to date first, see
    :func:`roll_up_participation`; the counts come from it alone.
    """
    rollup = roll_up_participation(spark, base, out_root or run_dir(spark, "participation"), since)
    employers = read_table(spark, base, "employers")
    first, last = rollup.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return P.active_commuters(rollup, employers.limit(0), FIRST_DAY, FIRST_DAY)
    return P.active_commuters(rollup, employers, first, last)
