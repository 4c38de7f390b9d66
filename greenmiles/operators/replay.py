"""Going back to an earlier day, to put late trip requests in order.

An ingest leaves one row for each commuter and day with requests: what it knew
of the commuter when the day was over. A late request then costs the requests
since its own day, not the commuter's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ingest import last_trip, move_snapshot


def day_states(result: DataFrame, quota_flags: DataFrame) -> DataFrame:
    """State of each commuter at the end of each UTC day with requests.

    ``result`` is an ingest result and ``quota_flags`` the quota windows of
    its requests. Returns ``commuter_id``, ``day``, ``newest`` (time of the day's last
    request), ``trip`` (totals, streak, shields and badge after the day's last
    accepted trip, null without one) and ``quota`` (the window open after the
    day's last API request, null without one).
    """
    day = ["commuter_id", F.to_date("ts").alias("day")]
    windows = quota_flags.where(F.col("window_start").isNotNull()).groupBy(*day).agg(
        F.max_by(F.struct("window_start", "window_rank"), F.struct("ts", "seq")).alias("quota"))
    return result.groupBy(*day).agg(F.max("ts").alias("newest"), last_trip().alias("trip")).join(
        windows, ["commuter_id", "day"], "left")


def replay_days(arrived: DataFrame, states: DataFrame) -> DataFrame:
    """``commuter_id`` and ``from_day``, the day of the earliest late request among those that ``arrived``.

    A request is late if it is older than a request of the same commuter that
    is already in ``states``.
    """
    newest = states.groupBy("commuter_id").agg(F.max("newest").alias("newest"))
    return arrived.join(newest, "commuter_id").where(F.col("ts") < F.col("newest")).groupBy("commuter_id").agg(
        F.to_date(F.min("ts")).alias("from_day"))


def reopen(commuters_raw: DataFrame, states: DataFrame, late: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows and quota windows of the ``late`` commuters as they were when ``from_day`` began.

    ``commuters_raw`` is the snapshot from before the first day in ``states``.
    """
    latest = lambda column: F.max_by(column, F.when(F.col(column).isNotNull(), F.col("day")))
    before = states.join(late, "commuter_id").where(F.col("day") < F.col("from_day")).groupBy("commuter_id").agg(
        latest("trip").alias("l"), latest("quota").alias("quota"))
    snapshot = commuters_raw.join(late.select(F.col("commuter_id").alias("id")), "id", "left_semi")
    return (move_snapshot(snapshot, before.select("commuter_id", "l")),
            before.where(F.col("quota").isNotNull()).select("commuter_id", "quota.*"))
