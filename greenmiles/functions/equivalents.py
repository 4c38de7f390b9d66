"""Everyday equivalents of a CO2 saving (trees, phone charges, ...)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .numeric import round_half_up, round_int_half_up
from .rules import EQUIVALENTS


def equivalent_cols(kg: Column, names: tuple[str, ...] | None = None) -> dict[str, Column]:
    """Equivalent columns for a kg column; negative and null savings count as 0."""
    x = F.greatest(F.lit(0.0), F.coalesce(kg.cast("double"), F.lit(0.0)))
    out = {}
    for name, per_unit, digits in EQUIVALENTS:
        if names is not None and name not in names:
            continue
        q = x / F.lit(per_unit)
        out[name] = round_int_half_up(q) if digits is None else round_half_up(q, digits)
    return out


def add_equivalents(df: DataFrame, kg_col: str, names: tuple[str, ...] | None = None) -> DataFrame:
    """Append the equivalents of ``kg_col`` to any table with a CO2 column."""
    return df.withColumns(equivalent_cols(F.col(kg_col), names))
