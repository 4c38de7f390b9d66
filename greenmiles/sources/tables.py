"""Reading tables with their explicit schemas and decoding stored fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import leading_date, utc_day
from ..functions.numeric import kg_to_grams
from ..functions.rules import DEFAULT_NOTIFY_HOUR
from ..functions.text import chat_text, leading_int, phone_from_sender
from ..session import require_utc
from .schemas import SCHEMAS, STORED_LEGS


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan ``<base>/<name>.<fmt>`` with the table's declared schema.

    Columns missing from older files come back as nulls, which the decoders
    below turn into their defaults. The session is pinned to UTC, which all
    day and hour buckets assume.
    """
    require_utc(spark)
    reader = spark.read.schema(SCHEMAS[name])
    path = table_path(base, name, fmt)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per ``seq``: rows repeated with one seq are deliveries of one request."""
    return df.dropDuplicates(["seq"])


def active_flag(is_active_col="is_active"):
    """Active unless explicitly false (older rows carry null)."""
    return F.coalesce(F.col(is_active_col), F.lit(True))


def decode_commuters(raw: DataFrame) -> DataFrame:
    """Commuter snapshot with defaults for fields that older rows lack.

    Nulls mean the defaults: active, no freezes, notifications on at 8:00, no
    shields. ``last_trip_day`` is the date in the first ten characters of
    ``last_trip_date`` when it is a real date.
    """
    return raw.select(
        "id", "user_id", "employer_id", "city", "preferred_mode", "total_co2_saved_kg",
        "total_points", "current_streak", "badge",
        F.coalesce("is_active", F.lit(True)).alias("is_active"),
        "created_at", "monthly_goal_kg",
        F.coalesce("streak_freeze_count", F.lit(0)).alias("streak_freeze_count"),
        F.coalesce("notify_enabled", F.lit(True)).alias("notify_enabled"),
        F.coalesce("notify_hour", F.lit(DEFAULT_NOTIFY_HOUR)).alias("notify_hour"),
        F.coalesce("streak_shields", F.lit(0)).alias("streak_shields"),
        leading_date(F.col("last_trip_date")).alias("last_trip_day"),
    )


def load_commuter_state(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    return decode_commuters(read_table(spark, base, "commuters", fmt))


def decode_trips(raw: DataFrame) -> DataFrame:
    """Stored trips with legs decoded, photo flag defaulted, grams and UTC day added."""
    legs_text = F.when(F.col("trip_legs") == F.lit(""), F.lit(None).cast("string")).otherwise(F.col("trip_legs"))
    return raw.select(
        "id", "commuter_id", "mode", "distance_km", "co2_saved_kg",
        kg_to_grams(F.col("co2_saved_kg")).alias("co2_g"),
        "points_earned", "tx_hash", "city", "created_at",
        utc_day(F.col("created_at")).alias("trip_date"),
        F.from_json(legs_text, STORED_LEGS, {"mode": "PERMISSIVE"}).alias("legs"),
        F.coalesce("has_photo_proof", F.lit(False)).alias("has_photo_proof"),
        "photo_media_id",
    )


def load_trips(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    return decode_trips(read_table(spark, base, "trips", fmt))


def normalise_messages(raw: DataFrame) -> DataFrame:
    """Webhook messages, one per seq: phone without channel prefix, clean text, photo flag."""
    num_media = leading_int(F.col("num_media"))
    return distinct_requests(raw).select(
        "seq", "ts",
        phone_from_sender(F.col("sender")).alias("phone"),
        chat_text(F.col("body")).alias("text"),
        num_media.alias("num_media"),
        ((num_media > F.lit(0)) & F.coalesce(F.col("media_type").startswith("image/"), F.lit(False))).alias("is_photo"),
        "media_url", "media_type",
    )


# A message's columns and the names that the chat webhook gives them.
WEBHOOK_FIELDS = {"sender": "From", "body": "Body", "num_media": "NumMedia", "media_url": "MediaUrl0",
                  "media_type": "MediaContentType0"}


def _logged_message(body: Column) -> list[Column]:
    """The fields of a logged request body, which is JSON or form-encoded.

    Requests without a ``seq`` are numbered by a hash of the webhook's message
    id, which its retries repeat, or of the whole body.
    """
    is_json = F.ltrim(body).startswith("{")

    def field(name: str) -> Column:
        pair = rf"(?:^|&){name}=([^&]*)"
        form = F.when(body.rlike(pair), F.try_url_decode(F.regexp_extract(body, pair, 1)))
        return F.when(is_json, F.get_json_object(body, f"$.{name}")).otherwise(form)

    seq = F.coalesce(field("seq").try_cast("bigint"), F.xxhash64(F.coalesce(field("MessageSid"), body)))
    return [seq.alias("seq"), *[F.coalesce(field(theirs), field(ours)).alias(ours) for ours, theirs in WEBHOOK_FIELDS.items()]]


def read_message_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read inbound chat messages and normalise them.

    ``fmt='parquet'`` reads a messages table; ``fmt='text'`` reads log lines of
    the form ``<ISO time> <body>``, where the body is the webhook's request as
    JSON or form-encoded, with its own field names or those of the table.
    """
    if fmt == "text":
        parts = F.split(F.col("value"), " ", 2)
        raw = spark.read.text(path).select(F.to_timestamp(parts.getItem(0)).alias("ts"), *_logged_message(parts.getItem(1)))
    else:
        raw = spark.read.schema(SCHEMAS["messages"]).format(fmt).load(path)
    return normalise_messages(raw)


STORED_TABLES = ("users", "commuters", "employers", "trips", "tx_ledger", "reward_catalog", "challenges")
REQUEST_TABLES = ("trip_requests", "messages", "wallet_requests", "signups", "setting_updates")


def load_tables(spark: SparkSession, base: str, fmt: str = "parquet",
                names: tuple[str, ...] = STORED_TABLES + REQUEST_TABLES) -> dict[str, DataFrame]:
    """Typed scans of the tables under ``base`` that exist, keyed by name.

    Commuters and trips come decoded (defaults, last trip day, legs, grams,
    UTC day); messages come normalised; the rest as declared.
    """
    from ..sources.sinks import path_exists
    out = {}
    for name in names:
        if not path_exists(spark, table_path(base, name, fmt)):
            continue
        raw = read_table(spark, base, name, fmt)
        out[name] = {"commuters": decode_commuters, "trips": decode_trips,
                     "messages": normalise_messages}.get(name, lambda df: df)(raw)
    return out
