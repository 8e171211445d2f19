"""Rebuilding conversations from event logs and rendering them for training.

A log holds whole messages, streamed deltas, edits and regenerations. Each conversation's
events are sorted, folded into final messages, and rendered between turn marks. Marks
inside a text are escaped, so every rendered conversation can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"


def escape(text: Column) -> Column:
    """Put one more backslash into whatever looks like a turn mark, escaped or not."""
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


_ROLE_ESCAPES = (("\\", "\\b"), (">", "\\g"), ("\n", "\\n"))


def _role_mark(role: Column) -> Column:
    for plain, written in _ROLE_ESCAPES:
        role = F.replace(role, F.lit(plain), F.lit(written))
    return F.concat(F.lit("<turn "), role, F.lit(">\n"))


def _role_of(mark: Column) -> Column:
    role = F.substr(mark, F.lit(7))
    for plain, written in reversed(_ROLE_ESCAPES):
        role = F.replace(role, F.lit(written), F.lit(plain))
    return role


def fold_events(
    events: DataFrame, conversation: str, sequence: str, role: str, text: str,
    kind: Column | None = None, message: Column | None = None,
) -> DataFrame:
    """Final messages of every conversation: ``conversation, position, role, text``.

    ``kind`` says what an event does: ``message`` opens one with its text, ``delta`` adds to
    the text, ``edit`` replaces it, and ``regenerate`` drops it so that later deltas build
    it anew. ``message`` names the message meant; without it, the latest. By default every
    row is a whole message. Events with equal sequence numbers go by role and text, repeated
    rows are messages of their own, and events before their message is opened are dropped.
    Null roles and texts count as empty.
    """
    rows = events.select(
        F.col(conversation).alias("conversation"), F.col(sequence).alias("sequence"),
        (F.lit("message") if kind is None else kind).alias("kind"),
        (F.lit(None) if message is None else message).cast("string").alias("message"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    everything = Window.partitionBy("conversation")
    in_order = everything.orderBy("sequence", "role", "text")
    rows = rows.withColumn("at", F.row_number().over(in_order))
    opened = F.when(F.col("kind") == "message", F.col("at"))
    latest = F.last(opened, ignorenulls=True).over(everything.orderBy("at"))
    named = F.last(opened, ignorenulls=True).over(Window.partitionBy("conversation", "message").orderBy("at"))
    rows = rows.withColumn("position", F.when(F.col("message").isNull(), latest).otherwise(named))
    own = Window.partitionBy("conversation", "position")
    begins = F.max(F.when(F.col("kind").isin("message", "edit", "regenerate"), F.col("at"))).over(own)
    rows = rows.withColumns({"begins": begins, "opener": F.first("role").over(own.orderBy("at"))})
    kept = rows.where(F.col("position").isNotNull() & (F.col("at") >= F.col("begins")))
    parts = F.sort_array(F.collect_list(F.struct("at", "text")))
    return kept.groupBy("conversation", "position").agg(
        F.first("opener").alias("role"), F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text")
    )


def format_chats(messages: DataFrame, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Render each conversation: ``conversation`` and ``segments``, an array of ``text, loss``.

    The segments joined are the training text. ``loss`` marks those to learn from: the texts
    of ``loss_roles``, without the marks around them.
    """
    turns = messages.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias("turns")
    )
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    rendered = F.flatten(F.transform("turns", lambda t: F.array(
        segment(_role_mark(t["role"]), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(*loss_roles)),
        segment(F.lit(END), F.lit(False)),
    )))
    return turns.select("conversation", rendered.alias("segments"))


def training_text(segments: Column) -> Column:
    """The whole rendered conversation."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Read a rendered conversation back: an array of ``role, text``."""
    def turn(part: Column) -> Column:
        mark = F.substring_index(part, ">\n", 1)
        return F.struct(
            _role_of(mark).alias("role"), unescape(F.substr(part, F.length(mark) + 3)).alias("text")
        )

    parts = F.split(text, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)
