"""CO2 saving of a trip against a private car."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import scaled_round_half_up
from .rules import CAR_FACTOR_G_PER_KM, FACTORS_G_PER_KM, MODES


def factor_of(mode_norm: Column, allow_car: bool = False, factors: dict[str, int] = FACTORS_G_PER_KM) -> Column:
    """Emission factor (g/km) of a lower-cased mode; null when not a loggable mode."""
    expr = None
    for mode, factor in factors.items():
        if mode == "car" and not allow_car:
            continue
        cond = mode_norm == F.lit(mode)
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr.otherwise(F.lit(None).cast("int"))


def is_green_mode(mode_norm: Column) -> Column:
    return mode_norm.isin(*MODES)


def positive_distance(km: Column) -> Column:
    """A number > 0: not null and not NaN (NaN compares greater than everything)."""
    return km.isNotNull() & ~F.isnan(km) & (km > F.lit(0.0))


def saving_kg_raw(factor: Column, km: Column) -> Column:
    """max(0, ((192 - factor) * km) / 1000) in double arithmetic, in that order."""
    return F.greatest(
        F.lit(0.0), ((F.lit(CAR_FACTOR_G_PER_KM) - factor).cast("double") * km) / F.lit(1000.0)
    )


def saving_grams(factor: Column, km: Column) -> Column:
    """Saving rounded to 3 decimals by exact binary value, as whole grams (BIGINT)."""
    return scaled_round_half_up(saving_kg_raw(factor, km), 3)
