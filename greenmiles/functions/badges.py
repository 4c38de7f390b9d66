"""Badge tiers over lifetime CO2."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import capped_percent, round_half_up
from .rules import BADGE_TIERS

_TIER_GRAMS = tuple((name, int(round(kg * 1000))) for name, kg in BADGE_TIERS)


def badge_for_grams(grams: Column) -> Column:
    """Highest tier whose threshold (inclusive) is reached, compared on whole grams."""
    expr = F.lit(BADGE_TIERS[0][0])
    for name, g in _TIER_GRAMS[1:]:
        expr = F.when(grams >= F.lit(g), F.lit(name)).otherwise(expr)
    return expr


def badge_for_kg(kg: Column) -> Column:
    """Highest tier whose threshold (inclusive) is reached, compared in doubles."""
    expr = F.lit(BADGE_TIERS[0][0])
    for name, threshold in BADGE_TIERS[1:]:
        expr = F.when(kg >= F.lit(threshold), F.lit(name)).otherwise(expr)
    return expr


def next_tier(kg: Column) -> tuple[Column, Column]:
    """(name, threshold) of the first tier above ``kg``; nulls at the top tier."""
    name = F.lit(None).cast("string")
    threshold = F.lit(None).cast("double")
    for tier, t in reversed(BADGE_TIERS):
        name = F.when(kg < F.lit(t), F.lit(tier)).otherwise(name)
        threshold = F.when(kg < F.lit(t), F.lit(t)).otherwise(threshold)
    return name, threshold


def badge_progress_cols(kg: Column) -> dict[str, Column]:
    """next_badge, kg_needed (3 dp) and percent measured from zero."""
    name, threshold = next_tier(kg)
    return {
        "next_badge": name,
        "kg_needed": round_half_up(threshold - kg, 3),
        "percent": capped_percent(kg, threshold),
    }
