"""Exact rounding on doubles.

``round`` in Spark (and DuckDB) rounds the shortest decimal text of a
double, so 0.0755 (stored as 0.07549999...) becomes 0.076. Savings must be
rounded by the double's exact binary value instead: metro 0.5 km saves
0.075 kg. :func:`scaled_round_half_up` does that with Dekker's exact product,
in plain column arithmetic, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def scaled_round_half_up(x: Column, digits: int) -> Column:
    """``x * 10**digits`` rounded half up by the exact value of ``x``, as BIGINT.

    Valid for finite ``x >= 0``; null in, null out. The product ``p = x*k``
    is rounded; ``err`` is its exact rounding error, so a computed fraction
    of exactly one half is decided by the sign of the error.
    """
    k = float(10 ** digits)
    p = x * F.lit(k)
    t = x * F.lit(_SPLITTER)
    hi = t - (t - x)
    err = (hi * F.lit(k) - p) + (x - hi) * F.lit(k)
    base = F.floor(p)
    frac = p - base
    up = (frac > F.lit(0.5)) | ((frac == F.lit(0.5)) & (err >= F.lit(0.0)))
    return (base + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def round_half_up(x: Column, digits: int) -> Column:
    """``x`` rounded to ``digits`` decimals by its exact binary value (DOUBLE)."""
    return scaled_round_half_up(x, digits).cast("double") / F.lit(float(10 ** digits))


def round_int_half_up(x: Column) -> Column:
    """Nearest integer, halves up, as BIGINT (for ``x >= 0``)."""
    return scaled_round_half_up(x, 0)


def kg_to_grams(kg: Column) -> Column:
    """Stored kg to whole grams: ``kg * 1000`` rounded half away from zero."""
    return F.round(kg * F.lit(1000.0)).cast("bigint")


def grams_to_kg(grams: Column) -> Column:
    """Whole grams back to kg (exact for 3-decimal values)."""
    return grams.cast("double") / F.lit(1000.0)


def capped_percent(numerator: Column, denominator: Column) -> Column:
    """``min(100, floor(numerator / denominator * 100))`` in doubles, as INT; null stays null.

    ``least`` skips nulls, so the null case is kept explicitly.
    """
    raw = numerator / denominator * F.lit(100.0)
    return F.when(raw.isNotNull(), F.floor(F.least(F.lit(100.0), raw)).cast("int"))
