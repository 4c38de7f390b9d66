"""Business constants of the commute domain, stated once."""

from __future__ import annotations

# Green modes a commuter may log, in the order reports list them.
MODES = ("walk", "cycle", "bus", "metro", "carpool")

# Emission factors in grams of CO2 per km; savings are measured against "car".
FACTORS_G_PER_KM = {"walk": 0, "cycle": 0, "metro": 41, "bus": 89, "carpool": 43, "car": 192}
CAR_FACTOR_G_PER_KM = 192

# Modes that earn the active-travel points bonus.
ACTIVE_MODES = ("walk", "cycle")

# Badge tiers: (name, threshold in kg), inclusive, lowest first.
BADGE_TIERS = (
    ("Newbie", 0.0),
    ("🌱 Green Starter", 0.1),
    ("🌍 Carbon Saver", 10.0),
    ("🏆 Green Champion", 50.0),
    ("💎 Earth Guardian", 100.0),
)

# The twelve map zones of the city dashboard.
ZONES = (
    "Riverside", "Old Mill", "Harbor Point", "Cedar Park", "Tech Corridor", "Northgate",
    "Lakeshore", "Eastfield", "Sunset Heights", "Market Square", "Greenbelt", "Airport Road",
)

# Zone colour bands: upper kg bound (inclusive) of bands 1..4; above is band 5.
ZONE_BAND_LIMITS_KG = (10, 50, 100, 200)

# Fixed reward offers (points) shown to every commuter.
FIXED_OFFER_COSTS = (50, 75, 100, 120, 150, 200)

FREEZE_COST_POINTS = 100
EMPLOYER_TARGET_KG = 500.0
STREAK_BONUS_MIN = 5
SHIELD_EVERY_DAYS = 7
DEFAULT_CITY = "Bengaluru"
DEFAULT_MODE = "bus"
DEFAULT_NOTIFY_HOUR = 8
DEFAULT_PERK_RATIO = 100
TRIP_QUOTA_LIMIT = 10
TRIP_QUOTA_HOURS = 24
ROLES = ("commuter", "employer", "city_planner")

# Everyday equivalents of a CO2 saving in kg: (column, kg per unit, decimals or None for integer).
EQUIVALENTS = (
    ("trees_planted", 21.0, 3),
    ("phone_charges", 0.008, None),
    ("km_driving_avoided", 0.192, 1),
    ("plastic_bottles_recycled", 0.05, None),
    ("led_bulb_hours", 0.01, None),
)

# Chat keywords, checked in this order; the first matching intent wins.
HELP_WORDS = ("help", "hi", "hello")
STATS_WORDS = ("stats", "score", "my points")
LEADERBOARD_WORDS = ("leaderboard", "top")
# Chat mode words by priority (not by position in the text).
CHAT_MODE_WORDS = (
    (("cycl", "bike"), "cycle"),
    (("bus",), "bus"),
    (("walk", "foot"), "walk"),
    (("metro", "train"), "metro"),
    (("carpool",), "carpool"),
)
CHANNEL_PREFIX = "whatsapp:"
