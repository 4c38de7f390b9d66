"""City, zone, employer and commuter reports over stored trips.

Every report takes decoded trips (see ``sources.tables.decode_trips``: whole
grams in ``co2_g`` and the UTC ``trip_date``) and sums grams, so sums are
exact and do not depend on partitioning; kg are grams / 1000 at the end.

Trips are pre-aggregated to one row per commuter (or commuter and mode)
before they meet the commuters table, so a commuter who logs a tenth of
all trips costs one row in the join instead of a skewed partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import week_label
from ..functions.equivalents import equivalent_cols
from ..functions.numeric import capped_percent, grams_to_kg, round_half_up
from ..functions.rules import (
    DEFAULT_CITY, EMPLOYER_TARGET_KG, MODES, ZONE_BAND_LIMITS_KG, ZONES,
)
from .ordering import magnitude, position_within, running_sum_within, top_k_within

TIME_RANGES = ("all", "this_month", "this_week")


def _kg(grams: Column) -> Column:
    return grams_to_kg(F.coalesce(grams, F.lit(0)))


def _sum_grams(c: str = "co2_g") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def range_starts(as_of: dt.datetime) -> dict[str, dt.datetime | None]:
    """Lower bounds of the time ranges: the 1st of the month and midnight
    seven days before ``as_of``; 'all' has none. No range has an upper bound."""
    day = as_of.date()
    return {
        "all": None,
        "this_month": dt.datetime(day.year, day.month, 1),
        "this_week": dt.datetime.combine(day - dt.timedelta(days=7), dt.time()),
    }


def _in_range(ts: Column, start: dt.datetime | None) -> Column:
    return F.lit(True) if start is None else ts >= F.lit(start)


# ---------------------------------------------------------------- home city

def _per_commuter(trips: DataFrame, extra: list[str] = ()) -> DataFrame:
    return trips.groupBy("commuter_id", *extra).agg(
        _sum_grams().alias("g"), F.count(F.lit(1)).alias("n"))


def city_summary(trips: DataFrame, commuters: DataFrame) -> DataFrame:
    """CO2, trips and distinct commuters per commuter home city, plus an 'All' row.

    A commuter has one home city, so distinct commuters add up across
    cities and the 'All' row is a sum of the (small) city rows; it exists,
    with zeros, even for empty input.
    """
    home = commuters.select(F.col("id").alias("commuter_id"), "city")
    per_city = (
        _per_commuter(trips).join(home, "commuter_id")
        .groupBy("city")
        .agg(F.sum("g").alias("g"), F.sum("n").alias("trips"), F.count(F.lit(1)).alias("commuters"))
    )
    total = per_city.agg(
        F.coalesce(F.sum("g"), F.lit(0)).alias("g"),
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
        F.coalesce(F.sum("commuters"), F.lit(0)).alias("commuters"),
    ).select(F.lit("All").alias("city"), F.lit(True).alias("is_total"), "g", "trips", "commuters")
    rows = per_city.select("city", F.lit(False).alias("is_total"), "g", "trips", "commuters").unionByName(total)
    return rows.select(
        "city", "is_total", _kg(F.col("g")).alias("co2_saved_kg"),
        F.col("trips").cast("bigint").alias("trips"), F.col("commuters").cast("bigint").alias("commuters"),
    )


def city_modal_share(trips: DataFrame, commuters: DataFrame) -> DataFrame:
    """Trip counts per mode in each commuter home city and across all cities."""
    home = commuters.select(F.col("id").alias("commuter_id"), "city")
    per_city_mode = (
        trips.groupBy("commuter_id", "mode").agg(F.count(F.lit(1)).alias("n"))
        .join(home, "commuter_id")
        .groupBy("city", "mode").agg(F.sum("n").alias("trips"))
    )
    total = per_city_mode.groupBy("mode").agg(F.sum("trips").alias("trips")).select(
        F.lit("All").alias("city"), F.lit(True).alias("is_total"), "mode", "trips")
    return per_city_mode.select("city", F.lit(False).alias("is_total"), "mode", "trips").unionByName(total) \
        .withColumn("trips", F.col("trips").cast("bigint"))


def employer_totals(trips: DataFrame, commuters: DataFrame, employers: DataFrame) -> DataFrame:
    """Grams and trips per employer id (commuter's employer, matched to employers)."""
    emp = employers.select(F.col("id").alias("employer_id"), "name", F.col("city").alias("employer_city"))
    return (
        _per_commuter(trips)
        .join(commuters.select(F.col("id").alias("commuter_id"), "employer_id"), "commuter_id")
        .groupBy("employer_id").agg(F.sum("g").alias("g"), F.sum("n").alias("trips"))
        .join(emp, "employer_id")
    )


def top_employers(trips: DataFrame, commuters: DataFrame, employers: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` employers by CO2 overall ('All') and within each employer city."""
    totals = employer_totals(trips, commuters, employers)
    scoped = totals.select(
        F.explode(F.array(
            F.struct(F.lit("All").alias("scope"), F.lit(True).alias("is_total")),
            F.struct(F.col("employer_city").alias("scope"), F.lit(False).alias("is_total")),
        )).alias("s"), "employer_id", "name", "g", "trips",
    ).select("s.scope", "s.is_total", "employer_id", "name", "g", "trips")
    scoped = scoped.where(F.col("is_total") | F.col("scope").isNotNull())
    ranked = top_k_within(scoped, ["scope", "is_total"], [F.col("g").desc(), F.col("employer_id").asc()], k)
    return ranked.select(
        "scope", "is_total", F.col("rank").cast("int").alias("rank"), "employer_id", "name",
        _kg(F.col("g")).alias("co2_saved_kg"), F.col("trips").cast("bigint").alias("trips"),
    )


# ---------------------------------------------------------------- days, hours, weeks

def on_days(trips: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Trips of the given UTC days; a range of ``created_at`` lets the scan skip files and row groups."""
    return trips.where((F.col("created_at") >= F.lit(first_day).cast("timestamp"))
                       & (F.col("created_at") < F.lit(last_day + dt.timedelta(days=1)).cast("timestamp")))


def day_counter(trips: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per UTC day in [first_day, last_day]: CO2, trips, distinct commuters, top trip city.

    The top city has the most grams, ties to the smaller text, null last;
    a null or '' winner, or a day without trips, reports 'Bengaluru'.
    """
    base = on_days(trips, first_day, last_day).groupBy("trip_date", "city", "commuter_id").agg(
        _sum_grams().alias("g"), F.count(F.lit(1)).alias("n"))
    per_city = base.groupBy("trip_date", "city").agg(F.sum("g").alias("g"))
    top = per_city.groupBy("trip_date").agg(
        F.min_by("city", F.struct((-F.col("g")).alias("ng"), F.col("city").isNull().alias("nl"), F.col("city").alias("c"))).alias("top_city"))
    per_day = base.groupBy("trip_date").agg(
        F.sum("g").alias("g"), F.sum("n").alias("trips"), F.countDistinct("commuter_id").alias("commuters"))
    days = trips.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("trip_date"))
    out = days.join(per_day, "trip_date", "left").join(top, "trip_date", "left")
    return out.select(
        F.col("trip_date").alias("day"), _kg(F.col("g")).alias("co2_saved_kg"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("commuters", F.lit(0)).cast("bigint").alias("commuters"),
        F.when(F.col("top_city").isNull() | (F.col("top_city") == ""), F.lit(DEFAULT_CITY))
        .otherwise(F.col("top_city")).alias("top_city"),
    )


def _day_mode(trips: DataFrame) -> DataFrame:
    """The small (UTC day, mode) rollup every calendar report starts from."""
    return trips.groupBy("trip_date", "mode").agg(_sum_grams().alias("g"), F.count(F.lit(1)).alias("n"))


def _period_label(period: str, day: Column) -> Column:
    if period == "week":
        return week_label(day)
    if period == "month":
        return F.date_format(day, "yyyy-MM")
    return F.date_format(day, "yyyy-MM-dd")


def co2_trends(trips: DataFrame, periods: tuple[str, ...] = ("day", "week", "month"), limit: int = 30) -> DataFrame:
    """CO2 per day, week or month with a zero-filled five-mode breakdown.

    Only the ``limit`` oldest labels of each period are kept. An unknown
    period value is reported as a daily series under its own name.
    """
    dm = _day_mode(trips)
    parts = []
    for period in periods:
        kind = period if period in ("day", "week", "month") else "day"
        parts.append(dm.select(F.lit(period).alias("period"), _period_label(kind, F.col("trip_date")).alias("label"), "mode", "g"))
    labelled = parts[0]
    for p in parts[1:]:
        labelled = labelled.unionByName(p)
    aggs = [F.sum("g").alias("g")] + [
        F.coalesce(F.sum(F.when(F.col("mode") == m, F.col("g"))), F.lit(0)).alias(f"{m}_g") for m in MODES]
    per_label = labelled.groupBy("period", "label").agg(*aggs)
    kept = top_k_within(per_label, ["period"], [F.col("label").asc()], limit, out="_n")
    return kept.select(
        "period", "label", _kg(F.col("g")).alias("co2_saved_kg"),
        *[_kg(F.col(f"{m}_g")).alias(f"{m}_kg") for m in MODES],
    )


def weekly_modal_trends(trips: DataFrame) -> DataFrame:
    """Trips and CO2 per Monday-based week and mode; every week, no zero fill."""
    dm = _day_mode(trips)
    return dm.groupBy(week_label(F.col("trip_date")).alias("week"), "mode").agg(
        F.sum("n").cast("bigint").alias("trips"), _kg(F.sum("g")).alias("co2_saved_kg"))


def peak_hours(trips: DataFrame) -> DataFrame:
    """Trips and CO2 per UTC hour '00'-'23'; the busiest hour (earliest on ties) is the peak."""
    per_hour = trips.groupBy(F.date_format("created_at", "HH").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), _sum_grams().alias("g"))
    # At most 24 rows, so one small window decides the peak.
    w = Window.orderBy(F.col("trips").desc(), F.col("hour").asc())
    return per_hour.select(
        "hour", F.col("trips").cast("bigint").alias("trips"), _kg(F.col("g")).alias("co2_saved_kg"),
        (F.row_number().over(w) == 1).alias("is_peak"))


# ---------------------------------------------------------------- zones

def _city_mode_stats(trips: DataFrame) -> DataFrame:
    """Per trip city: grams, trips and the most frequent mode (ties to the smallest)."""
    cm = trips.groupBy("city", "mode").agg(_sum_grams().alias("g"), F.count(F.lit(1)).alias("n"))
    return cm.groupBy("city").agg(
        F.sum("g").alias("g"), F.sum("n").alias("trips"),
        F.min_by("mode", F.struct((-F.col("n")).alias("nn"), F.col("mode").alias("m"))).alias("top_mode"))


def zone_stats(trips: DataFrame) -> DataFrame:
    """CO2, trips and top mode per trip city as stored; trips without a city are dropped."""
    with_city = trips.where(F.col("city").isNotNull() & (F.col("city") != ""))
    return _city_mode_stats(with_city).select(
        F.col("city").alias("zone"), _kg(F.col("g")).alias("co2_saved_kg"),
        F.col("trips").cast("bigint").alias("trips"), "top_mode")


def zone_scores(trips: DataFrame, zones: tuple[str, ...] = ZONES) -> DataFrame:
    """The map zones, zero-filled, with a colour band 1-5 by CO2."""
    spark = trips.sparkSession
    zone_df = spark.createDataFrame([(z,) for z in zones], "zone string")
    stats = zone_stats(trips.where(F.col("city").isin(*zones)))
    joined = F.broadcast(zone_df).join(stats, "zone", "left")
    kg = F.coalesce(F.col("co2_saved_kg"), F.lit(0.0))
    band = F.lit(len(ZONE_BAND_LIMITS_KG) + 1)
    for i, limit in reversed(list(enumerate(ZONE_BAND_LIMITS_KG, start=1))):
        band = F.when(kg <= F.lit(float(limit)), F.lit(i)).otherwise(band)
    return joined.select(
        "zone", kg.alias("co2_saved_kg"), F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("top_mode", F.lit("N/A")).alias("top_mode"), band.cast("int").alias("band"))


def neighborhood_ranking(trips: DataFrame) -> DataFrame:
    """Trip cities ranked by CO2; null and '' are their own groups (null has no top mode)."""
    stats = _city_mode_stats(trips)
    ranked = position_within(stats, [], [F.col("g").desc(), F.col("city").asc_nulls_last()],
                             bucket=-magnitude(F.col("g")), out="rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "city", _kg(F.col("g")).alias("co2_saved_kg"),
        F.col("trips").cast("bigint").alias("trips"),
        F.when(F.col("city").isNull(), F.lit(None).cast("string")).otherwise(F.col("top_mode")).alias("top_mode"))


def daily_carbon_log(trips: DataFrame) -> DataFrame:
    """Per (UTC date, trip city): CO2, trips and a mode -> trip-count map.

    The null city is one key; its map is empty, matching a rollup that
    selects modes by equality with the city.
    """
    dcm = trips.groupBy("trip_date", "city", "mode").agg(_sum_grams().alias("g"), F.count(F.lit(1)).alias("n"))
    return dcm.groupBy("trip_date", "city").agg(
        F.sum("g").alias("g"), F.sum("n").alias("n"),
        F.map_from_entries(F.collect_list(F.struct("mode", "n"))).alias("share"),
    ).select(
        F.col("trip_date").alias("date"), "city", _kg(F.col("g")).alias("total_co2_kg"),
        F.col("n").cast("bigint").alias("total_trips"),
        F.when(F.col("city").isNull(), F.create_map().cast("map<string,bigint>"))
        .otherwise(F.col("share").cast("map<string,bigint>")).alias("modal_share"))


def approx_daily_active(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and HyperLogLog distinct commuters per (UTC day, trip city).

    The sketch is mergeable, so partial aggregates combine map-side; with
    ``rsd=0.01`` small groups are counted almost exactly.
    """
    return trips.groupBy(F.col("trip_date").alias("day"), "city").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.approx_count_distinct("commuter_id", rsd).cast("double").alias("approx_commuters"))


# ---------------------------------------------------------------- employers

def _range_aggs(trips: DataFrame, keys: list[str], as_of: dt.datetime) -> DataFrame:
    """Grams, trip and points sums per key and time range in one pass (no row explode)."""
    starts = range_starts(as_of)
    aggs = []
    for r, start in starts.items():
        cond = _in_range(F.col("created_at"), start)
        aggs += [
            F.coalesce(F.sum(F.when(cond, F.col("co2_g"))), F.lit(0)).alias(f"g_{r}"),
            F.count(F.when(cond, F.lit(1))).alias(f"n_{r}"),
            F.coalesce(F.sum(F.when(cond, F.col("points_earned"))), F.lit(0)).alias(f"p_{r}"),
        ]
    return trips.groupBy(*keys).agg(*aggs)


def _unpivot_ranges(df: DataFrame, keys: list[str]) -> DataFrame:
    rows = F.explode(F.array(*[
        F.struct(F.lit(r).alias("time_range"), F.col(f"g_{r}").alias("g"), F.col(f"n_{r}").alias("n"),
                 F.col(f"p_{r}").alias("p")) for r in TIME_RANGES])).alias("r")
    return df.select(*keys, rows).select(*keys, "r.*")


def employer_summary(trips: DataFrame, commuters: DataFrame, employers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """CO2, trips and distinct commuters per employer and time range, with the
    progress towards the fixed 500 kg target; every employer, zeros when idle."""
    per = _unpivot_ranges(_range_aggs(trips, ["commuter_id"], as_of), ["commuter_id"]).where(F.col("n") > 0)
    emp_of = commuters.select(F.col("id").alias("commuter_id"), "employer_id").where(F.col("employer_id").isNotNull())
    per_emp = per.join(emp_of, "commuter_id").groupBy("employer_id", "time_range").agg(
        F.sum("g").alias("g"), F.sum("n").alias("trips"), F.count(F.lit(1)).alias("commuters"))
    grid = employers.select(F.col("id").alias("employer_id"),
                            F.explode(F.array(*[F.lit(r) for r in TIME_RANGES])).alias("time_range"))
    out = grid.join(per_emp, ["employer_id", "time_range"], "left")
    kg = _kg(F.col("g"))
    return out.select(
        "employer_id", "time_range", kg.alias("co2_saved_kg"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("commuters", F.lit(0)).cast("bigint").alias("commuters"),
        capped_percent(kg, F.lit(EMPLOYER_TARGET_KG)).alias("percent"))


def employer_modal_share(trips: DataFrame, commuters: DataFrame, employers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Trip counts per employer, time range and mode (only modes with trips)."""
    per = _unpivot_ranges(_range_aggs(trips, ["commuter_id", "mode"], as_of), ["commuter_id", "mode"]).where(F.col("n") > 0)
    emp_ids = employers.select(F.col("id").alias("employer_id"))
    emp_of = commuters.select(F.col("id").alias("commuter_id"), "employer_id").join(emp_ids, "employer_id", "left_semi")
    return per.join(emp_of, "commuter_id").groupBy("employer_id", "time_range", "mode").agg(
        F.sum("n").cast("bigint").alias("trips"))


def _commuter_range_rows(trips: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per (commuter, time range) with trips: grams, trips, points and latest mode."""
    starts = range_starts(as_of)
    tagged = trips.select(
        "commuter_id", "mode", "co2_g", "points_earned", "created_at", "id",
        F.explode(F.array(*[
            F.when(_in_range(F.col("created_at"), s), F.lit(r)) for r, s in starts.items()])).alias("time_range"),
    ).where(F.col("time_range").isNotNull())
    return tagged.groupBy("commuter_id", "time_range").agg(
        _sum_grams().alias("g"), F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("points_earned"), F.lit(0)).cast("bigint").alias("points"),
        F.max_by("mode", F.struct("created_at", "id")).alias("latest_mode"))


def team_leaderboard(trips: DataFrame, commuters: DataFrame, users: DataFrame, as_of: dt.datetime,
                     sort: str = "co2") -> DataFrame:
    """Every commuter with trips in range, per employer and time range, ranked by CO2.

    ``sort`` re-ranks the same rows: 'co2' (most grams first), 'points'
    (most points first) or 'name' (alphabetical); ties go to the commuter id.
    """
    rows = _commuter_range_rows(trips, as_of)
    people = commuters.where(F.col("employer_id").isNotNull()).select(
        F.col("id").alias("commuter_id"), "employer_id", "badge", "user_id").join(
        users.select(F.col("id").alias("user_id"), "name"), "user_id")
    joined = rows.join(people, "commuter_id")
    order = {
        "co2": ([F.col("g").desc(), F.col("commuter_id").asc()], -magnitude(F.col("g"))),
        "points": ([F.col("points").desc(), F.col("commuter_id").asc()], -magnitude(F.col("points"))),
        "name": ([F.col("name").asc_nulls_last(), F.col("commuter_id").asc()], None),
    }
    cols, bucket = order[sort]
    ranked = position_within(joined, ["employer_id", "time_range"], cols, bucket=bucket, out="rank")
    return ranked.select(
        "employer_id", "time_range", F.col("rank").cast("int").alias("rank"), "commuter_id", "name",
        F.col("latest_mode").alias("mode"), _kg(F.col("g")).alias("co2_saved_kg"), "points", "badge")


def trip_audit(trips: DataFrame, commuters: DataFrame, users: DataFrame) -> DataFrame:
    """Every trip of each employer's commuters, newest first, with the commuter's name."""
    people = commuters.where(F.col("employer_id").isNotNull()).select(
        F.col("id").alias("commuter_id"), "employer_id", "user_id").join(
        users.select(F.col("id").alias("user_id"), "name"), "user_id")
    joined = trips.select("id", "commuter_id", "mode", "distance_km", "co2_saved_kg", "tx_hash", "created_at").join(
        people, "commuter_id")
    positioned = position_within(joined, ["employer_id"], [F.col("created_at").desc(), F.col("id").desc()],
                                 bucket=-F.unix_date(F.to_date("created_at")))
    return positioned.select(
        "employer_id", F.col("id").alias("trip_id"), "position", "name", "mode", "distance_km",
        "co2_saved_kg", "tx_hash", "created_at")


def certificates(trips: DataFrame, commuters: DataFrame, users: DataFrame, employers: DataFrame,
                 months: list[str]) -> DataFrame:
    """Certificate data per employer and calendar month ('YYYY-MM').

    Trips, CO2 (also to 2 dp), equivalents of the unrounded CO2 and the top
    three commuters (with an account) by first name and CO2 to 1 dp.
    """
    month = F.date_format("trip_date", "yyyy-MM")
    first = dt.datetime.strptime(min(months), "%Y-%m")
    last = dt.datetime.strptime(max(months), "%Y-%m")
    after_last = dt.datetime(last.year + last.month // 12, last.month % 12 + 1, 1)
    in_span = (F.col("created_at") >= F.lit(first)) & (F.col("created_at") < F.lit(after_last))
    per = trips.where(in_span & month.isin(*months)).groupBy("commuter_id", month.alias("month")).agg(
        _sum_grams().alias("g"), F.count(F.lit(1)).alias("n"))
    emp_of = commuters.where(F.col("employer_id").isNotNull()).select(
        F.col("id").alias("commuter_id"), "employer_id", "user_id")
    joined = per.join(emp_of, "commuter_id")
    totals = joined.groupBy("employer_id", "month").agg(F.sum("g").alias("g"), F.sum("n").alias("trips"))
    named = joined.join(users.select(F.col("id").alias("user_id"), "name"), "user_id")
    top = top_k_within(named, ["employer_id", "month"], [F.col("g").desc(), F.col("commuter_id").asc()], 3)
    top_lists = top.groupBy("employer_id", "month").agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.substring_index("name", " ", 1).alias("first_name"),
        round_half_up(grams_to_kg(F.col("g")), 1).alias("co2_kg")))).alias("top"))
    grid = employers.select(F.col("id").alias("employer_id"), "name",
                            F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
    out = grid.join(totals, ["employer_id", "month"], "left").join(top_lists, ["employer_id", "month"], "left")
    kg = _kg(F.col("g"))
    eq = equivalent_cols(kg, ("trees_planted", "km_driving_avoided", "phone_charges"))
    empty = F.array().cast("array<struct<first_name:string,co2_kg:double>>")
    return out.select(
        "month", "employer_id", "name", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        kg.alias("co2_kg"), round_half_up(kg, 2).alias("co2_kg_2dp"),
        eq["trees_planted"].alias("trees_planted"), eq["km_driving_avoided"].alias("km_driving_avoided"),
        eq["phone_charges"].alias("phone_charges"),
        F.coalesce(F.transform("top", lambda t: F.struct(t["first_name"].alias("first_name"), t["co2_kg"].alias("co2_kg"))), empty).alias("top_commuters"))


def goal_progress(commuters: DataFrame, trips: DataFrame, as_of: dt.datetime) -> DataFrame:
    """This calendar month's CO2 per active commuter and percent of their monthly goal."""
    start = dt.date(as_of.year, as_of.month, 1)
    end = dt.date(start.year + (start.month // 12), start.month % 12 + 1, 1)
    month = on_days(trips, start, end - dt.timedelta(days=1)).groupBy("commuter_id").agg(_sum_grams().alias("g"))
    active = commuters.where(F.coalesce("is_active", F.lit(True))).select(
        F.col("id").alias("commuter_id"), F.col("monthly_goal_kg").alias("goal_kg"))
    out = active.join(month, "commuter_id", "left")
    kg = _kg(F.col("g"))
    has_goal = F.col("goal_kg").isNotNull() & ~F.isnan("goal_kg") & (F.col("goal_kg") != 0)
    return out.select(
        "commuter_id", kg.alias("month_co2_kg"), "goal_kg",
        F.when(has_goal, capped_percent(kg, F.col("goal_kg"))).alias("percent"))


# ---------------------------------------------------------------- commuters

def _ranked_commuters(commuters: DataFrame, users: DataFrame) -> DataFrame:
    return commuters.where(F.coalesce("is_active", F.lit(True))).join(
        users.select(F.col("id").alias("user_id"), "name"), "user_id").select(
        F.col("id").alias("commuter_id"), "employer_id", "name", "total_co2_saved_kg", "total_points", "badge", "city")


def _by_total() -> list[Column]:
    return [F.col("total_co2_saved_kg").desc_nulls_last(), F.col("commuter_id").asc()]


def leaderboard(commuters: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` active commuters overall by lifetime CO2 (a distributed top-k, no full sort)."""
    top = _ranked_commuters(commuters, users).orderBy(*_by_total()).limit(k)
    w = Window.orderBy(*_by_total())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "commuter_id", "name", "total_co2_saved_kg",
        "total_points", "badge", "city")


def company_leaderboard(commuters: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` active commuters of each employer by lifetime CO2."""
    ranked = top_k_within(_ranked_commuters(commuters, users).where(F.col("employer_id").isNotNull()),
                          ["employer_id"], _by_total(), k)
    return ranked.select("employer_id", F.col("rank").cast("int").alias("rank"), "commuter_id", "name",
                         "total_co2_saved_kg", "total_points", "badge", "city")


def trip_history(trips: DataFrame, mode: str = "all", limit: int = 10, offset: int = 0) -> DataFrame:
    """One page of each commuter's trips, newest first; ``mode`` filters unless 'all'."""
    limit = limit or 10
    rows = trips if mode.lower() == "all" else trips.where(F.lower("mode") == F.lit(mode.lower()))
    w = Window.partitionBy("commuter_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    paged = rows.withColumn("_rn", F.row_number().over(w)).where(
        (F.col("_rn") > offset) & (F.col("_rn") <= offset + limit))
    return paged.select(
        "commuter_id", (F.col("_rn") - offset).cast("int").alias("position"), "id", "mode", "distance_km",
        "co2_saved_kg", "points_earned", "tx_hash", "city", "created_at")


def recent_trip_series(trips: DataFrame, n: int = 7) -> DataFrame:
    """Each commuter's ``n`` latest trip CO2 values, oldest first."""
    latest = top_k_within(trips, ["commuter_id"], [F.col("created_at").desc(), F.col("id").desc()], n, out="_rn")
    return latest.groupBy("commuter_id").agg(
        F.sort_array(F.collect_list(F.struct("created_at", "id", "co2_saved_kg"))).alias("s")).select(
        "commuter_id", F.transform("s", lambda x: x["co2_saved_kg"]).alias("co2_series"))


def lifetime_impact(commuters: DataFrame) -> DataFrame:
    """Everyday equivalents of each commuter's lifetime CO2, active or not."""
    return commuters.select(F.col("id").alias("commuter_id"), "total_co2_saved_kg",
                            *[c.alias(n) for n, c in equivalent_cols(F.col("total_co2_saved_kg")).items()])


def trip_equivalents(trips: DataFrame) -> DataFrame:
    """Everyday equivalents of each stored trip's CO2 saving."""
    return trips.select("id", "co2_saved_kg",
                        *[c.alias(n) for n, c in equivalent_cols(F.col("co2_saved_kg")).items()])


def _shortest_number(x: Column) -> Column:
    """A 2-dp value written without trailing zeros (3.5, 4, 0.07)."""
    text = x.cast("decimal(38,2)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def weekly_digest(commuters: DataFrame, users: DataFrame, trips: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Monday digest for commuters due one at ``as_of``'s hour.

    Rank is 1 + active colleagues with strictly more lifetime CO2, counted
    before the notification filters; it is a running count over distinct
    totals per employer, so a very large employer is spread over tasks.
    """
    week_start = range_starts(as_of)["this_week"]
    active = commuters.where(F.coalesce("is_active", F.lit(True)))
    ranked_base = active.where(F.col("employer_id").isNotNull() & F.col("total_co2_saved_kg").isNotNull()) \
        .groupBy("employer_id", "total_co2_saved_kg").agg(F.count(F.lit(1)).alias("k"))
    running = running_sum_ranks(ranked_base)
    recent = trips.where(F.col("created_at") >= F.lit(week_start)).groupBy("commuter_id").agg(
        F.count(F.lit(1)).alias("trip_count"), _sum_grams().alias("g"))
    due = active.where(
        F.coalesce("notify_enabled", F.lit(True))
        & (F.coalesce("notify_hour", F.lit(8)) == F.lit(as_of.hour))).select(
        F.col("id").alias("commuter_id"), "user_id", "employer_id", "total_co2_saved_kg")
    out = (
        due.join(users.select(F.col("id").alias("user_id"), "name"), "user_id")
        .join(recent, "commuter_id")
        .join(running, ["employer_id", "total_co2_saved_kg"], "left")
    )
    co2 = round_half_up(grams_to_kg(F.col("g")), 2)
    rank = F.coalesce(F.col("rank"), F.lit(1)).cast("bigint")
    return out.select(
        "commuter_id", "name", F.col("trip_count").cast("bigint").alias("trip_count"), co2.alias("co2_kg"),
        rank.alias("rank"),
        F.format_string("Last week: %d trips, %skg saved 🌍 — you're #%d in your company!",
                        F.col("trip_count"), _shortest_number(co2), rank).alias("message"))


def running_sum_ranks(counts: DataFrame) -> DataFrame:
    """rank = 1 + number of rows in the employer with a strictly greater total."""
    cum = running_sum_within(counts, ["employer_id"], [F.col("total_co2_saved_kg").desc()],
                             bucket=-magnitude(F.col("total_co2_saved_kg")), weight=F.col("k"), out="_cum")
    return cum.select("employer_id", "total_co2_saved_kg", (F.col("_cum") - F.col("k") + 1).alias("rank"))


# ---------------------------------------------------------------- verification and dashboards

def verify_hashes(trips: DataFrame, ledger: DataFrame) -> DataFrame:
    """Bulk lookup of every known hash: found or not, the trip's public fields,
    its equivalents and a masked commuter id.

    Found means a ledger row with that hash points to an existing trip
    (the smallest ledger id decides among several). A trip's own hash with
    no ledger row is not found.
    """
    hashes = trips.where(F.col("tx_hash").isNotNull()).select(F.col("tx_hash").alias("hash")).unionByName(
        ledger.where(F.col("hash").isNotNull()).select("hash")).distinct()
    t = trips.select(F.col("id").alias("trip_id"), "mode", "distance_km", "co2_saved_kg", "created_at",
                     F.coalesce("has_photo_proof", F.lit(False)).alias("has_photo_proof"), "commuter_id")
    hit = ledger.select(F.col("id").alias("ledger_id"), "hash", "trip_id").join(t, "trip_id").groupBy("hash").agg(
        F.min_by(F.struct("trip_id", "mode", "distance_km", "co2_saved_kg", "created_at", "has_photo_proof",
                          "commuter_id"), "ledger_id").alias("t"))
    out = hashes.join(hit, "hash", "left")
    found = F.col("t").isNotNull()
    eq = equivalent_cols(F.col("t.co2_saved_kg"))
    return out.select(
        "hash", found.alias("found"), F.col("t.trip_id").alias("trip_id"), F.col("t.mode").alias("mode"),
        F.col("t.distance_km").alias("distance_km"), F.col("t.co2_saved_kg").alias("co2_saved_kg"),
        F.col("t.created_at").alias("created_at"), F.col("t.has_photo_proof").alias("has_photo_proof"),
        F.when(found, F.concat(F.substring("t.commuter_id", 1, 4), F.lit("..."))).alias("commuter_masked"),
        *[F.when(found, c).alias(n) for n, c in eq.items()])


def employer_dashboard(trips: DataFrame, commuters: DataFrame, users: DataFrame, employers: DataFrame,
                       as_of: dt.datetime, leaders: int = 5) -> DataFrame:
    """One row per employer and time range: summary, target progress, modal share and leaders."""
    summary = employer_summary(trips, commuters, employers, as_of)
    share = employer_modal_share(trips, commuters, employers, as_of).groupBy("employer_id", "time_range").agg(
        F.map_from_entries(F.collect_list(F.struct("mode", "trips"))).alias("modal_share"))
    rows = _commuter_range_rows(trips, as_of)
    people = commuters.where(F.col("employer_id").isNotNull()).select(
        F.col("id").alias("commuter_id"), "employer_id", "user_id").join(
        users.select(F.col("id").alias("user_id"), "name"), "user_id")
    top = top_k_within(rows.join(people, "commuter_id"), ["employer_id", "time_range"],
                       [F.col("g").desc(), F.col("commuter_id").asc()], leaders)
    lead = top.groupBy("employer_id", "time_range").agg(F.sort_array(F.collect_list(F.struct(
        "rank", "commuter_id", "name", _kg(F.col("g")).alias("co2_saved_kg"), "points"))).alias("l"))
    out = summary.join(share, ["employer_id", "time_range"], "left").join(lead, ["employer_id", "time_range"], "left")
    leader_t = "array<struct<commuter_id:string,name:string,co2_saved_kg:double,points:bigint>>"
    return out.select(
        "employer_id", "time_range", "co2_saved_kg", "trips", "commuters", "percent",
        F.coalesce("modal_share", F.create_map().cast("map<string,bigint>")).alias("modal_share"),
        F.coalesce(F.transform("l", lambda x: F.struct(
            x["commuter_id"].alias("commuter_id"), x["name"].alias("name"), x["co2_saved_kg"].alias("co2_saved_kg"),
            x["points"].alias("points"))), F.array().cast(leader_t)).alias("leaders"))


def city_dashboard(trips: DataFrame, commuters: DataFrame, employers: DataFrame, k: int = 10) -> DataFrame:
    """One row per commuter home city and for all cities: summary, modal share and top employers.

    In a city row only employers based in that city are listed, with their
    trips from any home city.
    """
    summary = city_summary(trips, commuters)
    share = city_modal_share(trips, commuters).groupBy("city", "is_total").agg(
        F.map_from_entries(F.collect_list(F.struct("mode", "trips"))).alias("modal_share")).select(
        F.col("city").alias("_s_city"), F.col("is_total").alias("_s_total"), "modal_share")
    top = top_employers(trips, commuters, employers, k).groupBy("scope", "is_total").agg(
        F.sort_array(F.collect_list(F.struct("rank", "employer_id", "name", "co2_saved_kg"))).alias("t")).select(
        F.col("scope").alias("_t_city"), F.col("is_total").alias("_t_total"), "t")
    out = summary.join(share, F.col("city").eqNullSafe(F.col("_s_city")) & (F.col("is_total") == F.col("_s_total")),
                       "left").join(top, (F.col("city") == F.col("_t_city")) & (F.col("is_total") == F.col("_t_total")),
                                    "left")
    emp_t = "array<struct<employer_id:string,name:string,co2_saved_kg:double>>"
    return out.select(
        "city", "is_total", "co2_saved_kg", "trips", "commuters",
        F.coalesce("modal_share", F.create_map().cast("map<string,bigint>")).alias("modal_share"),
        F.coalesce(F.transform("t", lambda x: F.struct(
            x["employer_id"].alias("employer_id"), x["name"].alias("name"), x["co2_saved_kg"].alias("co2_saved_kg"))),
            F.array().cast(emp_t)).alias("top_employers"))


def ledger_gaps(trips: DataFrame, ledger: DataFrame) -> DataFrame:
    """Integrity of the hash ledger: hashed trips with no ledger row for their hash,
    and ledger rows whose trip no longer exists. One row per problem."""
    t = trips.select(F.col("id").alias("trip_id"), "commuter_id", F.col("tx_hash").alias("hash"), "created_at")
    unledgered = t.where(F.col("hash").isNotNull()).join(
        ledger.select("hash", "trip_id"), ["hash", "trip_id"], "left_anti").select(
        F.lit("trip_without_ledger_row").alias("problem"), "trip_id", "hash", F.lit(None).cast("string").alias("ledger_id"),
        "created_at")
    orphans = ledger.join(trips.select(F.col("id").alias("trip_id")), "trip_id", "left_anti").select(
        F.lit("ledger_row_without_trip").alias("problem"), "trip_id", "hash", F.col("id").alias("ledger_id"),
        "created_at")
    return unledgered.unionByName(orphans)
