"""Calendar helpers: UTC days, Monday-based week labels and strict date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(ts)


def week_label(day: Column) -> Column:
    """'YYYY-WW' with weeks starting on Monday; days before the first Monday are week 00.

    This is strftime's ``%Y-%W``, not ISO ``weekofyear``.
    """
    week = F.floor((F.dayofyear(day) + F.lit(6) - F.weekday(day)) / F.lit(7)).cast("int")
    return F.format_string("%04d-%02d", F.year(day), week)


def strict_date(text: Column) -> Column:
    """Date from text whose first ten characters are a real YYYY-MM-DD date and
    whose remainder is empty or starts with 'T'; null otherwise."""
    head = F.substring(text, 1, 10)
    shaped = text.rlike(r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?$")
    return F.when(shaped, F.try_to_date(head, "yyyy-MM-dd"))


def leading_date(text: Column) -> Column:
    """Date written in the first ten characters (YYYY-MM-DD), null if not a real date."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def ts_literal(text: str) -> Column:
    """A UTC timestamp literal such as '2026-01-26 08:00:00'."""
    return F.to_timestamp(F.lit(text))
