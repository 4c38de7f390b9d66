"""Builders for small hand-made tables."""

from __future__ import annotations

import datetime as dt

from greenmiles.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 1, 5, 8, 0, 0)


def frame(spark, table, rows):
    """A DataFrame of ``table``'s schema from dicts; missing fields are null."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def request(seq, mode=None, km=None, legs=None, channel="api", commuter="com_a", ts=None, **kw):
    return dict(seq=seq, ts=ts or T0 + dt.timedelta(minutes=seq), commuter_id=commuter, mode=mode,
                distance_km=km, legs=legs, channel=channel, **kw)


def commuter(cid="com_a", **kw):
    base = dict(id=cid, user_id="user_" + cid[4:], created_at=dt.datetime(2025, 1, 1), is_active=True,
                total_points=0, total_co2_saved_kg=0.0, current_streak=0, badge="Newbie")
    base.update(kw)
    return base
