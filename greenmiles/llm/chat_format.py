"""Conversations as training text that reads back to exactly the same turns.

A user's turn is written ``[INST] text [/INST]``, an assistant's `` text</s>``
and that of any other role ``[ROLE] name [SAYS] text [/ROLE]``. A text may hold
such control strings itself, or what they look like once escaped. So each turn
is written and parsed again, and if the parser does not find the same turn, the
strings in conflict get a backslash after their first character, which the
parser takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER = ("[INST] ", " [/INST]")
ASSISTANT = (" ", "</s>")
OTHER = ("[ROLE] ", " [/ROLE]")
SAYS = " [SAYS] "
TURN = r"(?s).*?(?:\[/INST\]|</s>|\[/ROLE\])"
CONTROL = r"(?:INST\]|/INST\]|ROLE\]|/ROLE\]|SAYS\]|/s>)"  # after the first character


def escape(text: Column) -> Column:
    """``text`` with one more backslash in every control string and in every escaped one."""
    return F.regexp_replace(text, rf"([\[<])(\\*{CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*{CONTROL})", "$1$2")


def segment(text: Column, loss: Column | bool = False) -> Column:
    return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))


def write_turn(role: Column, text: Column) -> Column:
    """The segments of a turn: opening, text and closing; only an assistant's text bears loss."""
    pick = lambda k: F.when(role == "user", USER[k]).when(role == "assistant", ASSISTANT[k]).otherwise(
        F.concat(F.lit(OTHER[0]), role, F.lit(SAYS)) if k == 0 else F.lit(OTHER[1]))
    return F.array(segment(pick(0)), segment(text, role == "assistant"), segment(pick(1)))


def join_segments(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(formatted: Column) -> Column:
    """``role`` and ``text`` of each turn in a formatted text; both are null where the text breaks the grammar."""

    def within(turn: Column, marks: tuple[str, str]) -> tuple[Column, Column]:
        size = sum(map(len, marks))
        return (turn.startswith(marks[0]) & turn.endswith(marks[1]) & (F.length(turn) >= size),
                turn.substr(F.lit(len(marks[0]) + 1), F.length(turn) - size))

    def said(role: Column, text: Column) -> Column:
        clean = ~F.concat(role, F.lit(" "), text).rlike(rf"[\[<]{CONTROL}")
        return F.when(clean, F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    def read(turn: Column) -> Column:
        user, question = within(turn, USER)
        other, named = within(turn, OTHER)
        assistant, answer = within(turn, ASSISTANT)
        at = F.instr(named, SAYS)
        return (F.when(user, said(F.lit("user"), question))
                .when(other & (at > 0), said(named.substr(F.lit(1), at - 1),
                                             named.substr(at + len(SAYS), F.length(named))))
                .when(assistant, said(F.lit("assistant"), answer)))

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), read)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``segments`` of its text with their ``loss``, and the ``formatted`` text they make up.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are left out. Turns go by ``turn``, those with equal numbers by role
    and text, those without a number first; repeated rows are turns of their
    own. A null role or text is empty. Rows without a ``conv_id`` are one
    conversation. Training takes its loss from the segments marked so: the texts
    of the assistant, without the control strings around them. The job fails
    rather than return a text that reads back differently.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain, escaped = write_turn(role, text), write_turn(
        F.when(role.isin("user", "assistant"), role).otherwise(escape(role)), escape(text))
    source = F.struct(role.alias("role"), text.alias("text"))
    same = F.coalesce(read_turns(join_segments(plain)) == F.array(source), F.lit(False))
    turns = conversations.select("conv_id", F.struct(
        "turn", source.alias("source"), F.when(same, plain).otherwise(escaped).alias("segments")).alias("turn"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.flatten("turns.segments").alias("segments"), F.col("turns.source").alias("source"))
    whole = whole.withColumn("formatted", join_segments(F.col("segments")))
    return whole.select("conv_id", "segments", F.when(
        read_turns(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(
        F.raise_error(F.lit("a conversation does not read back"))).alias("formatted"))


def summarise_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and loss of each formatted conversation, as its text and segments tell them, with digests."""
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), "")
    return formatted.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
