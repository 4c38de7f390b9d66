"""Positions and running sums inside groups that may be very large.

A window partitioned by a group key sends the whole group to one task; one
employer can hold a fifth of all commuters. Here each group is cut into
buckets by a column that is monotone in the sort order (the trip day for
newest-first lists, the magnitude of the total for rankings). The window then
runs per (group, bucket), and a small table of per-bucket totals gives each
bucket its offset. Every step depends only on the data, so results do not
change with partitioning, retries or lost executors.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def together(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` dealt out so that rows with the same ``keys`` share a partition."""
    return df.repartition(*([partitions] if partitions else []), *keys)


def fold_in_order(ordered: DataFrame, start: Callable, added: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """The rows with columns ``added`` that depend on the rows before them.

    Rows must lie together by group and be sorted inside their partition.
    ``start()`` gives a function that takes one Arrow batch after the other,
    remembers what it needs of them and returns the added columns. All other
    columns but those in ``drop`` pass through, so nothing has to be joined
    back to the rows.
    """
    kept = [f for f in ordered.schema.fields if f.name not in drop]
    names, new = [f.name for f in kept], StructType.fromDDL(added).fields

    def run(batches):
        step = start()
        for batch in batches:
            columns = [*(batch.column(n) for n in names), *step(batch)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, *(f.name for f in new)])

    return ordered.mapInArrow(run, StructType(kept + new))


def magnitude(value: Column, steps: int = 64) -> Column:
    """A whole number that never falls as ``value`` rises, with ``steps`` values for each doubling.

    As the bucket of a ranking it cuts even a very large group into some
    hundreds of buckets, whatever the totals are, and at most a few thousand.
    """
    size = F.floor(F.log2(F.abs(value) + F.lit(1)) * F.lit(steps))
    return F.when(value < F.lit(0), -size).otherwise(size)


def running_sums_within(df: DataFrame, part_cols: list[str], order_cols: list[Column],
                        sums: dict[str, Column], bucket: Column | None = None) -> DataFrame:
    """Inclusive running sums (one output column per entry of ``sums``) per group.

    ``bucket`` must not decrease along ``order_cols`` within a group; without
    it the whole group is one window partition, which suits bounded groups.
    ``order_cols`` must make the order total within a group.
    """
    frame = Window.unboundedPreceding, Window.currentRow
    if bucket is None:
        win = Window.partitionBy(*part_cols).orderBy(*order_cols).rowsBetween(*frame)
        return df.withColumns({k: F.sum(v.cast("bigint")).over(win).cast("bigint") for k, v in sums.items()})
    tmp = {k: f"_w_{i}" for i, k in enumerate(sums)}
    # The group and its bucket are one key, so the windows and the join below share one shuffle of the rows.
    key = F.struct(*[F.col(c).alias(f"p{i}") for i, c in enumerate(part_cols)], bucket.alias("b"))
    b = df.withColumns({"_k": key} | {tmp[k]: v.cast("bigint") for k, v in sums.items()}).drop(*part_cols)
    totals = b.groupBy("_k").agg(*[F.sum(t).alias(f"_n{t}") for t in tmp.values()])
    before = Window.partitionBy(*[f"_k.p{i}" for i in range(len(part_cols))]).orderBy("_k.b").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("_k", *[F.coalesce(F.sum(f"_n{t}").over(before), F.lit(0)).alias(f"_off{t}") for t in tmp.values()])
    inside = Window.partitionBy("_k").orderBy(*order_cols).rowsBetween(*frame)
    local = b.withColumns({f"_l{t}": F.sum(t).over(inside) for t in tmp.values()})
    out = local.join(offsets, "_k").withColumns(
        {c: F.col(f"_k.p{i}") for i, c in enumerate(part_cols)}
        | {k: (F.col(f"_l{t}") + F.col(f"_off{t}")).cast("bigint") for k, t in tmp.items()})
    return out.select(*[c for c in df.columns if c not in sums], *sums)


def running_sum_within(df: DataFrame, part_cols: list[str], order_cols: list[Column],
                       bucket: Column | None = None, weight: Column | None = None,
                       out: str = "position") -> DataFrame:
    """Inclusive running sum of ``weight`` (1 when omitted) per group in a total order.

    With the default weight this is the 1-based position (``row_number``).
    """
    w = F.lit(1) if weight is None else weight
    return running_sums_within(df, part_cols, order_cols, {out: w}, bucket)


def position_within(df: DataFrame, part_cols: list[str], order_cols: list[Column],
                    bucket: Column | None = None, out: str = "position") -> DataFrame:
    """1-based position per group in a total order (see :func:`running_sum_within`)."""
    return running_sum_within(df, part_cols, order_cols, bucket, None, out)


def top_k_within(df: DataFrame, part_cols: list[str], order_cols: list[Column], k: int,
                 out: str = "rank") -> DataFrame:
    """First ``k`` rows per group in a total order, numbered 1..k.

    A ``row_number() <= k`` filter becomes a group limit that Spark also
    applies before the shuffle, so a large group is cut to ``k`` rows per
    task early.
    """
    w = Window.partitionBy(*part_cols).orderBy(*order_cols)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= F.lit(k))
