"""Formatting conversations as training text, with Spark expressions only.

The template marks every message:

    <|im_start|>role
    text<|im_end|>

Adjacent turns of one role become one message whose texts are separated by
``<|im_sep|>``, so the turns can be read back.  Control strings inside a text
are escaped: a backslash goes between ``<`` and ``|``, and one more where
backslashes stand there already.  No marker can then come from a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PIECE = 4096  # characters
_STRETCH = 256  # turns

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    # A line break ends the role, so one inside a role is written as two characters.
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _plain_role(role: Column) -> Column:
    marked = F.replace(unescaped(role), F.lit("\\\\"), F.lit("\x00"))
    return F.replace(F.replace(marked, F.lit("\\n"), F.lit("\n")), F.lit("\x00"), F.lit("\\"))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans``, where the loss applies.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are put in
    order of ``turn`` (NULL first; ties by role, then text), and a NULL role or
    text counts as empty.  Each span gives the ``start`` and ``length``, in
    characters of ``formatted``, of one text of the role ``learn_from``.
    """
    said = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    ordered = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def part(t: Column, i: Column) -> Column:
        """A turn with the markers before it: a separator after a turn of the same role, else a new message."""
        before = F.get(F.col("said"), i - 1)["role"]
        opening = F.concat(F.when(i > 0, F.lit(END + "\n")).otherwise(""), F.lit(START), _role(t["role"]), F.lit("\n"))
        return F.struct(
            F.when(before == t["role"], F.lit(SEPARATOR)).otherwise(opening).alias("mark"),
            escaped(t["text"]).alias("text"), (t["role"] == learn_from).alias("learned"))

    parts = ordered.select("conv_id", F.transform("said", part).alias("parts"))
    written = parts.select(
        "conv_id", "parts",
        F.concat(F.array_join(F.transform("parts", lambda p: F.concat(p["mark"], p["text"])), ""), F.lit(END + "\n")).alias("formatted"))
    # Spans follow from running lengths; only numbers are carried along.
    sized = F.transform("parts", lambda p: F.struct(
        F.length(p["mark"]).cast("long").alias("mark"), F.length(p["text"]).cast("long").alias("text"), p["learned"].alias("learned")))
    spans = "array<struct<start:bigint,length:bigint>>"
    none = F.coalesce(F.lit(None).cast(spans), F.array().cast(spans))
    begin = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))

    def step(state: Column, p: Column) -> Column:
        start = state["at"] + p["mark"]
        span = F.array(F.struct(start.alias("start"), p["text"].alias("length")))
        return F.struct((start + p["text"]).alias("at"), F.when(p["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def several(state: Column, some: Column) -> Column:
        # Spans are gathered per stretch of turns first, because each step copies the list that it adds to.
        return F.aggregate(some, F.struct(state["at"].alias("at"), none.alias("spans")), step,
                           lambda found: F.struct(found["at"].alias("at"), F.concat(state["spans"], found["spans"]).alias("spans")))

    stretches = F.transform(F.sequence(F.lit(0), F.size("sized") - 1, F.lit(_STRETCH)), lambda i: F.slice("sized", i + 1, F.lit(_STRETCH)))
    return written.withColumn("sized", sized).select("conv_id", "formatted", F.aggregate(stretches, begin, several)["spans"].alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``, escapes undone."""
    messages = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, F.lit(1 << 30))

    def turns(m: Column) -> Column:
        cut = F.locate("\n", m)
        role = _plain_role(F.substring(m, F.lit(1), cut - 1))
        body = F.regexp_replace(F.substring(m, cut + 1, F.length(m)), r"<\|im_end\|>\n\z", "")
        return F.transform(F.split(body, r"<\|im_sep\|>"), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss, escapes undone and nothing in between.

    The text is cut into pieces of equal length once, so a span is found without counting from the start.
    """
    cut = F.struct(F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0)).alias("pieces"), spans.alias("spans"))

    def said(all_: Column, s: Column) -> Column:
        first = F.floor(s["start"] / _PIECE)
        last = F.floor((s["start"] + s["length"]) / _PIECE)
        near = F.array_join(F.slice(all_["pieces"], (first + 1).cast("int"), (last - first + 1).cast("int")), "")
        return unescaped(F.substring(near, (s["start"] - first * _PIECE + 1).cast("int"), s["length"].cast("int")))

    # An array of one element: its parts are worked out once, not again for every span.
    return F.array_join(F.flatten(F.transform(F.array(cut), lambda c: F.transform(c["spans"], lambda s: said(c, s)))), "")
