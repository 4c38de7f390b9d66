"""Trip requests: scoring, validation, multi-leg trips, quota, duplicates, ledger ids.

Requests arrive with a ``seq`` (arrival order) and ``ts``; a request
delivered twice carries the same ``seq`` and counts once. Processing
order is ``(ts, seq)``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.carbon import factor_of, is_green_mode, positive_distance, saving_grams
from ..functions.numeric import grams_to_kg, scaled_round_half_up
from ..functions.rules import MODES, TRIP_QUOTA_HOURS, TRIP_QUOTA_LIMIT
from ..session import cut_lineage
from ..sources.tables import distinct_requests
from .ordering import fold_in_order, running_sums_within, together


def _legs_present(legs: Column) -> Column:
    return legs.isNotNull() & (F.size(legs) > F.lit(0))


def score_carbon(requests: DataFrame) -> DataFrame:
    """Bulk preview of the saving of each request's top-level mode and distance.

    ``car`` is accepted and saves 0; other unknown modes and non-positive,
    null or NaN distances are not valid. Legs are ignored.
    """
    r = distinct_requests(requests).select("seq", F.lower("mode").alias("mode_norm"), "distance_km")
    factor = factor_of(F.col("mode_norm"), allow_car=True)
    valid = factor.isNotNull() & positive_distance(F.col("distance_km"))
    grams = F.when(valid, saving_grams(factor, F.col("distance_km")))
    return r.select("seq", "mode_norm", "distance_km", valid.alias("valid"),
                    grams_to_kg(grams).alias("co2_saved_kg"), grams.alias("co2_g"))


def _leg_reason(leg: Column) -> Column:
    mode = F.lower(leg["mode"])
    return (F.when(mode.isNull() | ~is_green_mode(mode), F.lit("unsupported_leg_mode"))
            .when(~positive_distance(leg["distance_km"]), F.lit("invalid_leg_distance")))


def shape_reason(legs: Column, mode: Column, distance: Column) -> Column:
    """First failing reason of a request's mode and distance, or null when valid.

    With legs, each leg in order: mode before distance. Without legs: a
    missing mode or bad distance before an unsupported mode.
    """
    with_legs = F.aggregate(legs, F.lit(None).cast("string"),
                            lambda acc, leg: F.coalesce(acc, _leg_reason(leg)))
    no_legs = (F.when(mode.isNull() | (mode == F.lit("")) | ~positive_distance(distance),
                      F.lit("invalid_mode_or_distance"))
               .when(~is_green_mode(F.lower(mode)), F.lit("unsupported_mode")))
    return F.when(_legs_present(legs), with_legs).otherwise(no_legs)


def request_modes(legs: Column, mode: Column) -> Column:
    """Lower-cased modes of a request: its legs' modes, else its own mode."""
    return F.when(_legs_present(legs), F.transform(legs, lambda l: F.lower(l["mode"]))).otherwise(
        F.array(F.lower(mode)))


def validate_trips(requests: DataFrame, commuters: DataFrame) -> DataFrame:
    """Admit or reject each request with the first failing reason; default its city.

    Unknown or inactive commuters fail first. The city is the request's
    unless null or '', then the commuter's home city. Quota and duplicates
    are separate operators.
    """
    return validate_rows(distinct_requests(requests), commuters)


def validate_rows(requests: DataFrame, commuters: DataFrame) -> DataFrame:
    """:func:`validate_trips` for requests already reduced to one row per seq."""
    people = commuters.select(
        F.col("id").alias("_cid"), F.coalesce("is_active", F.lit(True)).alias("_active"),
        F.col("city").alias("_home"))
    r = requests.join(people, F.col("commuter_id") == F.col("_cid"), "left")
    reason = F.when(F.col("_cid").isNull() | ~F.col("_active"), F.lit("inactive_or_unknown")).otherwise(
        shape_reason(F.col("legs"), F.col("mode"), F.col("distance_km")))
    city = F.when(F.col("city").isNull() | (F.col("city") == ""), F.col("_home")).otherwise(F.col("city"))
    return r.select("seq", "commuter_id", "channel", reason.isNull().alias("accepted"),
                    reason.alias("reject_reason"), city.alias("city"))


def _leg_grams(leg: Column) -> Column:
    return saving_grams(factor_of(F.lower(leg["mode"])), leg["distance_km"])


def combine_legs(requests: DataFrame) -> DataFrame:
    """One trip per valid multi-leg request: per-leg grams, summed CO2, total distance (1 dp)
    and the first leg's mode. Requests without legs or with a bad leg are absent."""
    r = distinct_requests(requests).where(_legs_present(F.col("legs")))
    all_valid = F.forall("legs", lambda l: _leg_reason(l).isNull())
    r = r.where(all_valid)
    leg_g = F.transform("legs", _leg_grams)
    total_km = F.aggregate("legs", F.lit(0.0), lambda acc, l: acc + l["distance_km"])
    return r.select(
        "seq", F.lower(F.col("legs")[0]["mode"]).alias("mode"),
        (scaled_round_half_up(total_km, 1).cast("double") / F.lit(10.0)).alias("distance_km"),
        F.size("legs").cast("int").alias("n_legs"), leg_g.alias("leg_co2_g"),
    ).withColumn("co2_g", F.aggregate("leg_co2_g", F.lit(0).cast("bigint"), lambda a, g: a + g)) \
     .withColumn("co2_saved_kg", grams_to_kg(F.col("co2_g")))


def project_monthly(requests: DataFrame) -> DataFrame:
    """30-day projection for each distinct (mode, daily km) pattern in the requests."""
    mode = F.lower("mode")
    factor = factor_of(mode, allow_car=True)
    pats = requests.where(factor.isNotNull() & positive_distance(F.col("distance_km"))).select(
        mode.alias("mode"), "distance_km").distinct()
    g = saving_grams(factor_of(F.col("mode"), allow_car=True), F.col("distance_km"))
    return pats.select("mode", "distance_km", grams_to_kg(g).alias("daily_co2_saved_kg"),
                       (g * F.lit(30)).cast("double").__truediv__(F.lit(1000.0)).alias("monthly_co2_saved_kg"))


# Ids are bijections of the request's unique seq, so they are unique and a
# re-run gives the same ids; the constants keep trip and ledger ids apart.
_TRIP_ID_MASK = 0x5DEECE66DA3B9F17
_LEDGER_ID_MASK = 0x2545F4914F6CDD1D


def _id_from_seq(seq: Column, prefix: str, mask: int, rotate: int) -> Column:
    mixed = F.shiftleft(seq, rotate).bitwiseOR(F.shiftrightunsigned(seq, 64 - rotate)).bitwiseXOR(
        F.lit(mask - (1 << 64) if mask >= 1 << 63 else mask))
    return F.concat(F.lit(prefix), F.lower(F.lpad(F.hex(mixed), 16, "0")))


def trip_id_for(seq: Column) -> Column:
    return _id_from_seq(seq, "trip_", _TRIP_ID_MASK, 23)


def ledger_id_for(seq: Column) -> Column:
    return _id_from_seq(seq, "tx_", _LEDGER_ID_MASK, 41)


# What a request's hash covers, as it was received.
HASHED = ["seq", "ts", "commuter_id", "mode", "distance_km", "legs", "channel"]


def tx_hash_for(df_cols: list[str]) -> Column:
    """SHA-256 over the request's JSON: stable across retries, opaque to readers."""
    return F.sha2(F.to_json(F.struct(*df_cols)), 256)


def stamp_ledger(requests: DataFrame) -> DataFrame:
    """Deterministic trip id, ledger id and hash for each distinct request."""
    r = distinct_requests(requests)
    return r.select(
        "seq", trip_id_for(F.col("seq")).alias("trip_id"),
        tx_hash_for(HASHED).alias("tx_hash"),
        ledger_id_for(F.col("seq")).alias("ledger_id"), "ts")


def ledger_rows(stamped: DataFrame) -> DataFrame:
    """Ledger table rows (id, hash, trip_id, created_at) for stamped trips."""
    return stamped.select(F.col("ledger_id").alias("id"), F.col("tx_hash").alias("hash"), "trip_id",
                          F.col("ts").alias("created_at"))


# ---------------------------------------------------------------- quota

def _quota_fold(hours: int):
    span = hours * 3600 * 1_000_000

    def begin():
        current, start, rank = None, None, 0

        def step(batch):
            nonlocal current, start, rank
            n, names = batch.num_rows, batch.schema.names
            micros = lambda c: batch.column(c).cast(pa.int64()).to_pylist() if c in names else [None] * n
            ranks = batch.column("open_rank").to_pylist() if "open_rank" in names else [None] * n
            starts, places = [], []
            for cid, channel, t, open_start, open_rank in zip(
                    batch.column("commuter_id").to_pylist(), batch.column("channel").to_pylist(), micros("ts"),
                    micros("open_start"), ranks):
                if cid != current:
                    current, start, rank = cid, open_start, open_rank or 0
                if channel != "api":
                    starts.append(None)
                    places.append(None)
                    continue
                if start is None or t >= start + span:
                    start, rank = t, 0
                rank += 1
                starts.append(start)
                places.append(rank)
            return pa.array(starts, pa.int64()).cast(batch.schema.field("ts").type), pa.array(places, pa.int32())
        return step
    return begin


def _quota_jumps(api: DataFrame, hours: int) -> DataFrame:
    """For each request, the first request of the same commuter at or after ``ts + hours``.

    ``slot`` numbers stretches of time ``hours`` long, so the earliest possible
    target lies in the next slot. A running "nearest target" window per
    (commuter, slot) finds it there; otherwise it is the first request of the
    first active slot after that, taken from a per-commuter list of active slots.
    Returns (seq, j_seq) with j_seq null at the end of the chain.
    """
    shift = F.expr(f"INTERVAL {hours} HOURS")
    probes = api.select("commuter_id", (F.col("slot") + 1).alias("d"), (F.col("ts") + shift).alias("t"),
                        F.lit(1).alias("kind"), F.col("seq").alias("pseq"), F.lit(None).cast("bigint").alias("tseq"),
                        F.col("slot").alias("base"))
    targets = api.select("commuter_id", F.col("slot").alias("d"), F.col("ts").alias("t"), F.lit(0).alias("kind"),
                         F.lit(None).cast("bigint").alias("pseq"), F.col("seq").alias("tseq"),
                         F.lit(None).cast("bigint").alias("base"))
    nearest = Window.partitionBy("commuter_id", "d").orderBy(
        F.col("t").desc(), F.col("kind").asc(), F.col("tseq").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hits = probes.unionByName(targets).withColumn(
        "hit", F.last(F.when(F.col("kind") == 0, F.col("tseq")), ignorenulls=True).over(nearest)).where(
        F.col("kind") == 1)
    firsts = api.groupBy("commuter_id", "slot").agg(F.min_by("seq", F.struct("ts", "seq")).alias("first_seq"))
    by_slot = Window.partitionBy("commuter_id").orderBy("slot")
    slots = firsts.select(
        "commuter_id", F.col("slot").alias("base"),
        F.lead("slot", 1).over(by_slot).alias("d1"), F.lead("first_seq", 1).over(by_slot).alias("f1"),
        F.lead("first_seq", 2).over(by_slot).alias("f2"))
    fallback = F.when(F.col("d1") - F.col("base") >= 2, F.col("f1")).otherwise(F.col("f2"))
    return hits.join(slots, ["commuter_id", "base"], "left").select(
        F.col("pseq").alias("seq"), F.coalesce("hit", fallback).alias("j_seq"))


def _quota_by_jumps(api: DataFrame, hours: int) -> DataFrame:
    """Quota windows for commuters too busy for one task, with no sequential pass.

    Window starts are the chain first request -> first request ``hours``
    later -> ..., found by pointer doubling: round j adds the starts at
    chain distances [2^j, 2^(j+1)) and squares the jump table, so a chain
    of N windows takes about log2(N) rounds of joins on the unique seq.
    Time is cut into slots ``hours`` long, which hold one start at most, so
    each request takes the start of its own slot or of the one before, and
    its rank by running counts.
    """
    api = api.withColumn("slot", F.expr(f"(unix_micros(ts) - pmod(unix_micros(ts), {hours * 3_600_000_000})) div {hours * 3_600_000_000}"))
    jumps = cut_lineage(_quota_jumps(api, hours))
    source = api.groupBy("commuter_id").agg(F.min_by("seq", F.struct("ts", "seq")).alias("seq"))
    reached = cut_lineage(source)
    frontier = reached
    table = jumps
    while True:
        step = frontier.join(table, "seq").where(F.col("j_seq").isNotNull()).select(
            "commuter_id", F.col("j_seq").alias("seq"))
        step = cut_lineage(step)
        if step.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(step))
        frontier = reached
        nxt = table.select(F.col("seq").alias("j_seq"), F.col("j_seq").alias("j2"))
        table = cut_lineage(table.join(nxt, "j_seq", "left").select("seq", F.col("j2").alias("j_seq")))
    starts = reached.join(api.select("seq", "ts", "slot"), "seq")
    same = starts.select("commuter_id", "slot", F.col("seq").alias("s_seq"), F.col("ts").alias("s_ts"))
    prev = starts.select("commuter_id", (F.col("slot") + 1).alias("slot"), F.col("ts").alias("p_ts"))
    j = api.join(same, ["commuter_id", "slot"], "left").join(prev, ["commuter_id", "slot"], "left")
    own = F.col("s_ts").isNotNull() & ((F.col("s_ts") < F.col("ts")) | ((F.col("s_ts") == F.col("ts")) & (F.col("s_seq") <= F.col("seq"))))
    placed = j.withColumn("window_start", F.when(own, F.col("s_ts")).otherwise(F.col("p_ts")))
    ranked = running_sums_within(placed, ["commuter_id", "window_start"], [F.col("ts").asc(), F.col("seq").asc()],
                                 {"window_rank": F.lit(1)}, bucket=F.date_trunc("hour", "ts"))
    return ranked.select("seq", "commuter_id", "ts", "window_start", F.col("window_rank").cast("int").alias("window_rank"))


HOT_COMMUTER_ROWS = 2_000_000


def _busy_commuters(api: DataFrame, rows: int) -> list[str]:
    """Commuters with more than ``rows`` requests.

    Counts of hashed groups come first: they are few, and leave only the
    commuters of large groups to be counted one by one.
    """
    group = F.pmod(F.xxhash64("commuter_id"), F.lit(1 << 16))
    large = [r[0] for r in api.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > rows).collect()]
    if not large:
        return []
    counts = api.where(group.isin(large)).groupBy("commuter_id").agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in counts.where(F.col("n") > rows).collect()]


def _busy_windows(api: DataFrame, hours: int) -> DataFrame:
    """``seq`` and quota window of requests whose commuters are too busy for one task."""
    in_open = F.lit(False)
    carried = None
    if "open_start" in api.columns:
        in_open = F.col("open_start").isNotNull() & (F.col("ts") < F.col("open_start") + F.expr(f"INTERVAL {hours} HOURS"))
        carried = running_sums_within(api.where(in_open), ["commuter_id"], [F.col("ts").asc(), F.col("seq").asc()],
                                      {"_pos": F.lit(1)}, bucket=F.date_trunc("hour", "ts")).select(
            "seq", F.col("open_start").alias("window_start"), (F.col("open_rank") + F.col("_pos")).cast("int").alias("window_rank"))
    fresh = _quota_by_jumps(api.where(~in_open).select("seq", "commuter_id", "ts"), hours).select(
        "seq", "window_start", "window_rank")
    return fresh if carried is None else fresh.unionByName(carried)


def quota_windows(requests: DataFrame, hours: int = TRIP_QUOTA_HOURS, opening: DataFrame | None = None,
                  partitions: int | None = None, hot_key_rows: int = HOT_COMMUTER_ROWS) -> DataFrame:
    """Each distinct request with its commuter's quota window: ``window_start`` and its place there, ``window_rank``.

    A window opens at a commuter's first API request and lasts ``hours``; the
    first one at or after its end opens the next. Requests of other channels
    have no window. ``opening`` has the windows left open by an earlier batch
    (``commuter_id``, ``window_start``, ``window_rank``); its other columns are
    added to the commuters' requests.

    Each window's start depends on the previous one. Most commuters are
    folded in order: rows are shuffled once by commuter, which also brings the
    copies of a request together, sorted and folded in one pass, so memory
    stays at one batch. Commuters with more than ``hot_key_rows`` API requests
    in the batch would make one task do a large share of the work; their
    windows are found in parallel by pointer doubling instead (same result).
    """
    if opening is not None:
        opening = opening.withColumnsRenamed({"window_start": "open_start", "window_rank": "open_rank"})
    busy = _busy_commuters(requests.where("channel = 'api'"), hot_key_rows)
    is_busy = F.coalesce(F.col("commuter_id").isin(busy), F.lit(False))
    rows = together(requests.where(~is_busy) if busy else requests, ["commuter_id"], partitions).dropDuplicates(
        ["commuter_id", "ts", "seq"])
    if opening is not None:
        rows = rows.join(opening, "commuter_id", "left")
    opened = ("open_start", "open_rank")
    found = fold_in_order(rows.sortWithinPartitions("commuter_id", "ts", "seq"), _quota_fold(hours),
                          "window_start timestamp, window_rank int", drop=opened)
    if busy:
        hot = distinct_requests(requests.where(is_busy))
        if opening is not None:
            hot = hot.join(opening.where(is_busy), "commuter_id", "left")
        hot = cut_lineage(hot)
        found = found.unionByName(hot.drop(*opened).join(_busy_windows(hot.where("channel = 'api'"), hours), "seq", "left"))
    return found


def flag_over_quota(requests: DataFrame, limit: int = TRIP_QUOTA_LIMIT, hours: int = TRIP_QUOTA_HOURS,
                    opening: DataFrame | None = None, partitions: int | None = None,
                    hot_key_rows: int = HOT_COMMUTER_ROWS) -> DataFrame:
    """Flag API requests past the ``limit``-th in each commuter's quota window (see :func:`quota_windows`).

    Invalid and duplicate requests count too.
    """
    api = requests.where(F.col("channel") == "api").select("seq", "commuter_id", "ts", "channel")
    return quota_windows(api, hours, opening, partitions, hot_key_rows).select(
        "seq", "commuter_id", "ts", "window_start", "window_rank", (F.col("window_rank") > F.lit(limit)).alias("over_quota"))


def quota_state(flags: DataFrame) -> DataFrame:
    """The window each commuter has open after a batch: (commuter_id, window_start, window_rank)."""
    return flags.where(F.col("window_start").isNotNull()).groupBy("commuter_id").agg(F.max_by(F.struct("window_start", "window_rank"),
                                                     F.struct("ts", "seq")).alias("w")).select(
        "commuter_id", "w.window_start", "w.window_rank")


def next_quota_state(flags: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """The windows open after a batch, those of commuters without requests in it included."""
    state = quota_state(flags)
    return state if opening is None else opening.join(state, "commuter_id", "left_anti").unionByName(state)


# ---------------------------------------------------------------- duplicates

def flag_duplicates(requests: DataFrame, commuters: DataFrame, trips: DataFrame) -> DataFrame:
    """Reject API requests repeating a mode the commuter already logged that UTC day.

    The day's mode set starts from stored trips of that day. Requests are
    taken in (ts, seq) order: an API request with any mode in the set is a
    duplicate and adds nothing; any other adds only its first mode. Chat
    requests are never duplicates. The fold runs per (commuter, day), so a
    busy commuter is spread over as many groups as they have active days.
    """
    people = commuters.where(F.coalesce("is_active", F.lit(True))).select(F.col("id").alias("commuter_id"))
    cand = distinct_requests(requests).join(people, "commuter_id", "left_semi").where(
        shape_reason(F.col("legs"), F.col("mode"), F.col("distance_km")).isNull()).select(
        "commuter_id", F.to_date("ts").alias("trip_day"), "ts", "seq", "channel",
        request_modes(F.col("legs"), F.col("mode")).alias("modes"))
    return duplicate_fold(cand, trips).select("seq", "commuter_id", "trip_day", "duplicate")


def _duplicate_fold():
    key, seen = None, set()

    def step(batch):
        nonlocal key, seen
        dups = []
        columns = (batch.column(c).to_pylist() for c in ("commuter_id", "trip_day", "channel", "modes", "stored"))
        for cid, day, channel, modes, stored in zip(*columns):
            if (cid, day) != key:
                key, seen = (cid, day), set(stored or ())
            dup = modes is not None and channel == "api" and any(m in seen for m in modes)
            if modes is not None and not dup:
                seen.add(modes[0])
            dups.append(dup)
        return [pa.array(dups, pa.bool_())]
    return step


def duplicate_fold(cand: DataFrame, trips: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fold candidates (commuter_id, trip_day, ts, seq, channel, modes) per (commuter, day).

    Returns them with ``duplicate`` instead of ``modes``, other columns
    included. Rows without modes take no part. Rows are hash-partitioned
    by (commuter, day), so a busy commuter is spread over as many tasks as
    they have active days, sorted in processing order inside each partition
    and folded in one pass that keeps only the current day's mode set. The
    day's stored modes come in by a join on (commuter, day).
    """
    keys = ["commuter_id", "trip_day"]
    stored = trips.groupBy("commuter_id", F.to_date("created_at").alias("trip_day")).agg(
        F.collect_set("mode").alias("stored"))
    rows = together(cand, keys, partitions).join(stored, keys, "left")
    return fold_in_order(rows.sortWithinPartitions(*keys, "ts", "seq"), _duplicate_fold, "duplicate boolean",
                         drop=("modes", "stored"))
