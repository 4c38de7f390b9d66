"""Small serial models of the folds, written directly from the rules, for comparison.

They process every row one at a time in (ts, seq) order over all keys
together, which is the reference meaning of each fold.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

MODES = {"walk", "cycle", "bus", "metro", "carpool"}
FACTOR = {"walk": 0, "cycle": 0, "metro": 41, "bus": 89, "carpool": 43, "car": 192}
TIERS = [(100000, "💎 Earth Guardian"), (50000, "🏆 Green Champion"), (10000, "🌍 Carbon Saver"),
         (100, "🌱 Green Starter"), (0, "Newbie")]


def table(base, name):
    df = pd.read_parquet(os.path.join(base, f"{name}.parquet"))
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64") and getattr(df[c].dt, "tz", None) is not None:
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df.astype(object).where(df.notna(), None)


def nn(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def grams_exact(f, km):
    x = max(0.0, ((192 - f) * km) / 1000)
    return int((Decimal(x) * 1000).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def kg_grams(kg):
    if not nn(kg):
        return None
    return int(Decimal(repr(kg * 1000.0)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) if kg >= 0 else \
        -int(Decimal(repr(-kg * 1000.0)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def badge(g):
    return next(name for t, name in TIERS if g >= t)


def posd(km):
    return nn(km) and km > 0


def legs_of(r):
    legs = r["legs"]
    return list(legs) if legs is not None and len(legs) > 0 else None


def shape_reason(r):
    legs = legs_of(r)
    if legs:
        for leg in legs:
            m = leg["mode"].lower() if leg is not None and leg["mode"] is not None else None
            if m is None or m not in MODES:
                return "unsupported_leg_mode"
            if not posd(leg["distance_km"]):
                return "invalid_leg_distance"
        return None
    if r["mode"] is None or r["mode"] == "" or not posd(r["distance_km"]):
        return "invalid_mode_or_distance"
    if r["mode"].lower() not in MODES:
        return "unsupported_mode"
    return None


def modes_of(r):
    legs = legs_of(r)
    return [leg["mode"].lower() for leg in legs] if legs else [r["mode"].lower()]


def distinct_sorted(df):
    return sorted(df.drop_duplicates("seq").to_dict("records"), key=lambda r: (r["ts"], r["seq"]))


def active_map(commuters):
    return {r["id"]: (r["is_active"] is None or r["is_active"]) for r in commuters.to_dict("records")}


def duplicates(base):
    reqs, commuters, trips = table(base, "trip_requests"), table(base, "commuters"), table(base, "trips")
    active = active_map(commuters)
    day_modes = defaultdict(set)
    for t in trips.to_dict("records"):
        day_modes[(t["commuter_id"], t["created_at"].date())].add(t["mode"])
    out = {}
    for r in distinct_sorted(reqs):
        if not active.get(r["commuter_id"], False) or shape_reason(r) is not None:
            continue
        key = (r["commuter_id"], r["ts"].date())
        ms = modes_of(r)
        dup = r["channel"] == "api" and any(m in day_modes[key] for m in ms)
        if not dup:
            day_modes[key].add(ms[0])
        out[r["seq"]] = dup
    return out


def settle(base, kinds=None, earned=()):
    """Wallet requests one by one; ``earned`` has (ts, commuter, points) that come in meanwhile."""
    reqs, commuters, catalog = table(base, "wallet_requests"), table(base, "commuters"), table(base, "reward_catalog")
    people = {c["id"]: c for c in commuters.to_dict("records")}
    items = {i["id"]: i for i in catalog.to_dict("records")}
    bal = {cid: int(c["total_points"] or 0) for cid, c in people.items()}
    frz = {cid: int(c["streak_freeze_count"] or 0) for cid, c in people.items()}
    stock = {iid: int(i["stock"] or 0) for iid, i in items.items()}
    out = {}
    events = [(ts, 0, 0, (cid, points)) for ts, cid, points in earned]
    events += [(r["ts"], 1, r["seq"], r) for r in distinct_sorted(reqs)]
    for _, spends, _, r in sorted(events, key=lambda e: e[:3]):
        if not spends:
            bal[r[0]] += r[1]
            continue
        if kinds and r["kind"] not in kinds:
            continue
        cid = r["commuter_id"]
        c = people.get(cid)
        usable = c is not None and (c["is_active"] is None or c["is_active"])
        reason, debit = None, 0
        if r["kind"] == "redeem":
            spent = r["points_spent"]
            if r["reward_type"] in (None, "") or spent is None or spent <= 0:
                reason = "invalid_request"
            elif not usable:
                reason = "inactive"
            elif bal[cid] < spent:
                reason = "insufficient_points"
            elif r["reward_id"] is not None:
                it = items.get(r["reward_id"])
                if it is None or c["employer_id"] is None or it["employer_id"] != c["employer_id"] or it["is_active"] is False:
                    reason = "invalid_item"
                elif stock[it["id"]] <= 0:
                    reason = "out_of_stock"
                elif models_cost(it) is not None and spent < models_cost(it):
                    reason = "below_cost"
                else:
                    stock[it["id"]] -= 1
            if reason is None:
                debit = spent
        elif r["kind"] == "freeze":
            if not usable:
                reason = "inactive"
            elif bal[cid] < 100:
                reason = "insufficient_points"
            else:
                debit = 100
                frz[cid] += 1
        else:
            reason = "invalid_kind"
        if reason is None:
            bal[cid] -= debit
        out[r["seq"]] = (reason is None, reason, debit if reason is None else 0,
                         bal[cid] if c is not None else None, frz[cid] if c is not None else None)
    return out, stock


def models_cost(item):
    return item["points_cost"] if nn(item["points_cost"]) else None


def streak_days(days, prev=None, streak=0, shields=0):
    """Serial streak fold over sorted days; returns {day: (streak, shields, used, awarded)}."""
    out = {}
    for d in days:
        used = False
        if prev is None:
            new = 1
        else:
            gap = (d - prev).days
            if gap == 0:
                new = streak
            elif gap == 1:
                new = streak + 1
            elif gap > 1 and shields > 0:
                new, used = streak + 1, True
            else:
                new = 1
        awarded = new > streak and new % 7 == 0
        shields = shields - (1 if used else 0) + (1 if awarded else 0)
        streak, prev = new, d
        out[d] = (streak, shields, used, awarded)
    return out


def points(g, mode, streak, photo):
    p = g // 100
    if mode in ("walk", "cycle"):
        p = (3 * p) // 2
    if streak >= 5:
        p = 2 * p
    if photo:
        p = (3 * p + 1) // 2
    return p


def award_points(base):
    trips = table(base, "trips")
    days = defaultdict(set)
    for t in trips.to_dict("records"):
        days[t["commuter_id"]].add(t["created_at"].date())
    st = {cid: streak_days(sorted(ds)) for cid, ds in days.items()}
    out = {}
    for t in trips.to_dict("records"):
        g = kg_grams(t["co2_saved_kg"])
        if g is None:
            continue
        s = st[t["commuter_id"]][t["created_at"].date()][0]
        out[t["id"]] = (s, points(g, t["mode"], s, bool(t["has_photo_proof"])))
    return out


def ingest(base, limit=10, hours=24):
    """Serial trip ingest: quota, validation, legs, duplicates, streaks, points, totals, badges."""
    reqs, commuters, trips = table(base, "trip_requests"), table(base, "commuters"), table(base, "trips")
    people = {c["id"]: c for c in commuters.to_dict("records")}
    newest = {}
    day_modes = defaultdict(set)
    for t in trips.to_dict("records"):
        day_modes[(t["commuter_id"], t["created_at"].date())].add(t["mode"])
        newest[t["commuter_id"]] = max(newest.get(t["commuter_id"], t["created_at"]), t["created_at"])
    state = {}
    for cid, c in people.items():
        last = None
        text = c["last_trip_date"]
        if text:
            try:
                last = dt.date.fromisoformat(text[:10])
            except ValueError:
                last = None
        if last is None and cid in newest:
            last = newest[cid].date()
        state[cid] = dict(g=kg_grams(c["total_co2_saved_kg"]) or 0, p=int(c["total_points"] or 0),
                          streak=int(c["current_streak"] or 0), shields=int(c["streak_shields"] or 0),
                          prev=last, badge=c["badge"] or "Newbie", first=True)
    windows = {}
    out = {}
    span = dt.timedelta(hours=hours)
    for r in distinct_sorted(reqs):
        cid = r["commuter_id"]
        reason = None
        if r["channel"] == "api":
            w = windows.get(cid)
            if w is None or r["ts"] >= w[0] + span:
                w = [r["ts"], 0]
                windows[cid] = w
            w[1] += 1
            if w[1] > limit:
                reason = "over_quota"
        c = people.get(cid)
        if reason is None and (c is None or c["is_active"] is False):
            reason = "inactive_or_unknown"
        if reason is None:
            reason = shape_reason(r)
        if reason is None:
            key = (cid, r["ts"].date())
            ms = modes_of(r)
            if r["channel"] == "api" and any(m in day_modes[key] for m in ms):
                reason = "duplicate"
            else:
                day_modes[key].add(ms[0])
        if reason is not None:
            out[r["seq"]] = (False, reason, None, None, None, None, None)
            continue
        legs = legs_of(r)
        if legs:
            mode = legs[0]["mode"].lower()
            g = sum(grams_exact(FACTOR[leg["mode"].lower()], leg["distance_km"]) for leg in legs)
        else:
            mode = r["mode"].lower()
            g = grams_exact(FACTOR[mode], r["distance_km"])
        s = state[cid]
        day = r["ts"].date()
        res = streak_days([day], s["prev"], s["streak"], s["shields"])[day]
        s["streak"], s["shields"], s["prev"] = res[0], res[1], day
        pts = points(g, mode, res[0], r["channel"] == "chat" and bool(r["has_photo_proof"]))
        s["g"] += g
        s["p"] += pts
        b = badge(s["g"])
        awarded = b != s["badge"]
        s["badge"] = b
        out[r["seq"]] = (True, None, g, pts, res[0], s["g"], s["p"], awarded)
    return out, state


WS = "\t\n\x0b\x0c\r \xa0                　﻿"


def norm_messages(base):
    out = []
    for r in distinct_sorted(table(base, "messages")):
        s = r["sender"]
        phone = s[len("whatsapp:"):] if s is not None and s.startswith("whatsapp:") else s
        phone = None if phone == "" else phone
        out.append(dict(seq=r["seq"], ts=r["ts"], phone=phone, text=(r["body"] or "").strip(WS).lower()))
    return out


def links(base):
    users, commuters = table(base, "users"), table(base, "commuters")
    active_users = {c["user_id"] for c in commuters.to_dict("records") if c["is_active"] is not False}
    linked = {u["phone"] for u in users.to_dict("records") if u["phone"] is not None and u["id"] in active_users}
    by_email = {u["email"]: u["id"] for u in users.to_dict("records")}
    done, made = set(), []
    for m in norm_messages(base):
        p = m["phone"]
        if p is None or p in linked or p in done or "@" not in m["text"] or m["text"] not in by_email:
            continue
        done.add(p)
        made.append(dict(seq=m["seq"], user_id=by_email[m["text"]], phone=p, valid_from=m["ts"]))
    for l in made:
        later = [x["valid_from"] for x in made if x["user_id"] == l["user_id"] and
                 (x["valid_from"], x["seq"]) > (l["valid_from"], l["seq"])]
        l["valid_to"] = min(later) if later else None
    return made


def resolve(base):
    users, commuters = table(base, "users"), table(base, "commuters")
    made = links(base)
    first_link = {}
    for l in made:
        first_link[l["user_id"]] = min(first_link.get(l["user_id"], l["valid_from"]), l["valid_from"])
    active = defaultdict(list)
    for c in commuters.to_dict("records"):
        if c["is_active"] is not False:
            active[c["user_id"]].append(c["id"])
    out = {}
    for m in norm_messages(base):
        holders = set()
        if m["phone"] is not None:
            for u in users.to_dict("records"):
                if u["phone"] == m["phone"] and (u["id"] not in first_link or m["ts"] <= first_link[u["id"]]):
                    holders.add(u["id"])
            for l in made:
                if l["phone"] == m["phone"] and l["valid_from"] < m["ts"] and (l["valid_to"] is None or m["ts"] <= l["valid_to"]):
                    holders.add(l["user_id"])
        cands = sorted((cid, uid) for uid in holders for cid in active.get(uid, []))
        out[m["seq"]] = (cands[0][1], cands[0][0]) if cands else (None, None)
    return out


def onboard(base):
    signups, users, employers = table(base, "signups"), table(base, "users"), table(base, "employers")
    taken = set(users["email"])
    by_city = {}
    for e in employers.to_dict("records"):
        if e["city"] is not None:
            by_city[e["city"]] = min(by_city.get(e["city"], e["id"]), e["id"])
    out = {}
    for s in distinct_sorted(signups):
        role = s["role"] if s["role"] in ("commuter", "employer", "city_planner") else "commuter"
        if s["name"] in (None, "") or s["email"] in (None, ""):
            reason = "missing_fields"
        elif s["email"] in taken:
            reason = "email_taken"
        else:
            reason = None
            taken.add(s["email"])
        city = None if role == "city_planner" else (s["city"] if s["city"] not in (None, "") else "Bengaluru")
        if role == "commuter":
            emp = s["employer_id"] if s["employer_id"] not in (None, "") else by_city.get(city)
            mode = s["preferred_mode"] if s["preferred_mode"] not in (None, "") else "bus"
        else:
            emp, mode = None, None
        out[s["seq"]] = (reason is None, reason, role, city, mode, emp)
    return out


def chat_trips(base):
    """Chat trips of linked commuters one by one: {seq: state after the trip}, with the last trip before each message."""
    number = re.compile(r"[0-9]+(\.[0-9]+)?")
    words = (("cycl", "cycle"), ("bike", "cycle"), ("bus", "bus"), ("walk", "walk"), ("foot", "walk"), ("metro", "metro"),
             ("train", "metro"), ("carpool", "carpool"))
    newest = {}
    for t in table(base, "trips").to_dict("records"):
        newest[t["commuter_id"]] = max(t["created_at"].date(), newest.get(t["commuter_id"], dt.date.min))
    state = {}
    for c in table(base, "commuters").to_dict("records"):
        try:
            last = dt.date.fromisoformat((c["last_trip_date"] or "")[:10])
        except ValueError:
            last = newest.get(c["id"])
        state[c["id"]] = dict(g=kg_grams(c["total_co2_saved_kg"]) or 0, p=int(c["total_points"] or 0), last=last,
                              streak=int(c["current_streak"] or 0), shields=int(c["streak_shields"] or 0), badge=c["badge"])
    senders = resolve(base)
    raw = {r["seq"]: r for r in table(base, "messages").to_dict("records")}
    trips, questions = {}, {}
    for m in norm_messages(base):
        cid, text = senders[m["seq"]][1], m["text"]
        if cid is None:
            continue
        s = state[cid]
        if any(w in text for w in ("help", "hi", "hello")):
            continue
        if any(w in text for w in ("stats", "score", "my points")):
            questions[m["seq"]] = (cid, s["p"], s["g"] / 1000, s["streak"], s["shields"], s["badge"])
            continue
        mode, found = next((mode for w, mode in words if w in text), None), number.search(text)
        if "leaderboard" in text or "top" in text or mode is None or not found or not float(found[0]) > 0:
            continue
        r = raw[m["seq"]]
        media = re.match(r"\d+", r["num_media"] or "")
        photo = bool(media) and int(media[0]) > 0 and (r["media_type"] or "").startswith("image/")
        day, before = m["ts"].date(), s["streak"]
        gap = None if s["last"] is None else (day - s["last"]).days
        used = gap is not None and gap > 1 and s["shields"] > 0
        s["streak"] = 1 if gap is None else before if gap == 0 else before + 1 if gap == 1 or used else 1
        awarded = s["streak"] > before and s["streak"] % 7 == 0
        s["shields"] += awarded - used
        s["last"] = day
        g = grams_exact(FACTOR[mode], float(found[0]))
        s["g"] += g
        s["p"] += (earned := points(g, mode, s["streak"], photo))
        held, s["badge"] = s["badge"], badge(s["g"])
        trips[m["seq"]] = (cid, mode, float(found[0]), g / 1000, earned, s["g"] / 1000, s["p"], s["streak"], s["shields"],
                           used, awarded, s["badge"], (held or "Newbie") != s["badge"])
    return trips, questions
