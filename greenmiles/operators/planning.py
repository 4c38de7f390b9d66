"""Reports for transport planners: standard city names, changes of main mode, forecasts, restated savings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.badges import badge_for_grams
from ..functions.carbon import factor_of, positive_distance, saving_grams
from ..functions.numeric import grams_to_kg
from ..functions.rules import ZONES

NO_MODE = "none"


def zone_of(city: Column) -> Column:
    """The map zone that a city text names, whatever its case and white space; null when it names none."""
    plain = F.lower(F.trim(F.regexp_replace(city, r"(?U)\s+", " ")))
    zones = F.create_map(*[F.lit(x) for zone in ZONES for x in (zone.lower(), zone)])
    return F.try_element_at(zones, plain)


def standardise_cities(trips: DataFrame, commuters: DataFrame, employers: DataFrame) -> DataFrame:
    """Every stored spelling of a city, the map zone it names and the trips that carry it."""
    counted = trips.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    others = commuters.select("city").unionByName(employers.select("city")).distinct().withColumn(
        "n", F.lit(0).cast("bigint"))
    return counted.unionByName(others).where(F.col("city").isNotNull()).groupBy("city").agg(
        F.sum("n").alias("trips")).select("city", zone_of(F.col("city")).alias("zone"), "trips")


def with_standard_cities(trips: DataFrame) -> DataFrame:
    """Trips whose city is its map zone where it names one, otherwise as stored."""
    return trips.withColumn("city", F.coalesce(zone_of(F.col("city")), F.col("city")))


def mode_shift(trips: DataFrame) -> DataFrame:
    """How many commuters went from one main mode to another between consecutive months.

    The main mode is the most frequent one of a month (ties: the first by
    alphabet), or ``none`` in a month without trips. ``share`` is relative to
    all commuters with the same earlier mode. Each month of a commuter counts
    as the later month of one pair and the earlier month of the next.
    """
    month = F.trunc("created_at", "month")
    counts = trips.groupBy("commuter_id", month.alias("month"), "mode").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("commuter_id", "month").agg(
        F.min_by("mode", F.struct((-F.col("n")).alias("n"), F.col("mode").alias("m"))).alias("mode"))
    sides = main.select("commuter_id", F.explode(F.array(
        F.struct("month", F.lit(None).cast("string").alias("from_mode"), F.col("mode").alias("to_mode")),
        F.struct(F.add_months("month", 1).alias("month"), F.col("mode").alias("from_mode"),
                 F.lit(None).cast("string").alias("to_mode")))).alias("s")).select("commuter_id", "s.*")
    pairs = sides.groupBy("commuter_id", "month").agg(
        F.coalesce(F.max("from_mode"), F.lit(NO_MODE)).alias("from_mode"),
        F.coalesce(F.max("to_mode"), F.lit(NO_MODE)).alias("to_mode"))
    shifts = pairs.groupBy("month", "from_mode", "to_mode").agg(F.count(F.lit(1)).alias("commuters"))
    # A few rows for each month: the first has no month before it, the last none after it.
    everything = Window.partitionBy()
    inner = shifts.withColumns({"_first": F.min("month").over(everything), "_end": F.max("month").over(everything)}) \
        .where((F.col("month") > F.col("_first")) & (F.col("month") < F.col("_end")))
    same_start = Window.partitionBy("month", "from_mode")
    return inner.select("month", "from_mode", "to_mode", "commuters",
                        (F.col("commuters") / F.sum("commuters").over(same_start)).alias("share"))


def forecast_zone_trips(trips: DataFrame, start: dt.date, days: int = 14) -> DataFrame:
    """Forecast and actual trips of every map zone for ``days`` days from ``start``.

    The forecast is the zone's mean daily count before ``start``, taken over
    weekdays or weekend days alone; later trips have no part in it.
    """
    spark = trips.sparkSession
    weekend = F.weekday("date") >= 5
    daily = trips.select(zone_of(F.col("city")).alias("zone"), F.to_date("created_at").alias("date")).where(
        F.col("zone").isNotNull()).groupBy("zone", "date").agg(F.count(F.lit(1)).alias("n"))
    before = daily.where(F.col("date") < F.lit(start))
    calendar = before.agg(F.min("date").alias("first")).select(F.explode(F.sequence(
        "first", F.lit(start - dt.timedelta(days=1)))).alias("date")).groupBy(weekend.alias("weekend")).agg(
        F.count(F.lit(1)).alias("days"))
    means = before.groupBy("zone", weekend.alias("weekend")).agg(F.sum("n").alias("n")).join(calendar, "weekend") \
        .select("zone", "weekend", (F.col("n") / F.col("days")).alias("forecast"))
    grid = spark.createDataFrame([(z,) for z in ZONES], "zone string").withColumn("date", F.explode(F.sequence(
        F.lit(start), F.lit(start + dt.timedelta(days=days - 1))))).withColumn("weekend", weekend)
    return grid.join(means, ["zone", "weekend"], "left").join(daily, ["zone", "date"], "left").select(
        "zone", "date", F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("actual"))


def restate_trips(trips: DataFrame, factors: dict[str, int]) -> DataFrame:
    """Decoded trips with ``restated_g``, their saving under corrected emission factors, and ``restated_legs``.

    A trip with legs saves the sum of its legs; an unknown mode or a distance that is not positive saves nothing.
    """
    def grams(mode: Column, km: Column) -> Column:
        factor = factor_of(F.lower(mode), factors=factors)
        return F.when(factor.isNotNull() & positive_distance(km), saving_grams(factor, km)).otherwise(F.lit(0))

    legs = F.transform("legs", lambda leg: F.struct(
        leg["mode"].alias("mode"), leg["distance_km"].alias("distance_km"),
        grams_to_kg(grams(leg["mode"], leg["distance_km"])).alias("co2_saved_kg")))
    total = F.aggregate("legs", F.lit(0).cast("bigint"), lambda a, leg: a + grams(leg["mode"], leg["distance_km"]))
    has_legs = F.coalesce(F.size("legs"), F.lit(0)) > 0
    return trips.withColumns({
        "restated_g": F.when(has_legs, total).otherwise(grams(F.col("mode"), F.col("distance_km"))),
        "restated_legs": F.when(has_legs, legs)})


def restate_carbon(restated: DataFrame) -> DataFrame:
    """Each commuter's lifetime saving and badge as stored and as restated by :func:`restate_trips`."""
    sums = restated.groupBy("commuter_id").agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("co2_g"), F.lit(0)).alias("old"),
        F.sum("restated_g").alias("new"))
    return sums.select(
        "commuter_id", "trips", grams_to_kg(F.col("old")).alias("stored_kg"),
        grams_to_kg(F.col("new")).alias("restated_kg"), badge_for_grams(F.col("old")).alias("stored_badge"),
        badge_for_grams(F.col("new")).alias("restated_badge"))
