"""Text clean-up for chat messages and free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .rules import CHANNEL_PREFIX

# White space stripped from both ends of chat text: ASCII controls tab..CR,
# space, no-break space, the Unicode space separators (Zs), line and
# paragraph separators and the byte-order mark.
_WS = r"\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
UNICODE_TRIM_PATTERN = rf"^[{_WS}]+|[{_WS}]+$"


def unicode_trim(c: Column) -> Column:
    """Remove all leading and trailing white space, not only ASCII spaces."""
    return F.regexp_replace(c, UNICODE_TRIM_PATTERN, "")


def chat_text(body: Column) -> Column:
    """Trimmed, lower-cased message text; '' for a null body."""
    return F.lower(unicode_trim(F.coalesce(body, F.lit(""))))


def phone_from_sender(sender: Column) -> Column:
    """Sender address without its channel prefix; null when nothing remains."""
    stripped = F.when(
        sender.startswith(CHANNEL_PREFIX), F.substring(sender, len(CHANNEL_PREFIX) + 1, 1 << 30)
    ).otherwise(sender)
    return F.when(stripped == F.lit(""), F.lit(None).cast("string")).otherwise(stripped)


def leading_int(text: Column) -> Column:
    """The integer formed by leading digits of a text, 0 when there are none."""
    digits = F.regexp_extract(F.coalesce(text, F.lit("")), r"^[0-9]+", 0)
    as_int = F.when(digits == F.lit(""), F.lit(None).cast("int")).otherwise(digits.try_cast("int"))
    return F.coalesce(as_int, F.lit(0))


def blank_to_null(c: Column) -> Column:
    """Treat '' like null (``coalesce(nullif(c, ''), default)`` idiom)."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)
