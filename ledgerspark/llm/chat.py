"""Conversations as training texts: windows within a token budget, with a loss mask.

A turn belongs to the window in which its first token falls, counted along the
whole conversation, so windows need only running sums of turn sizes. Each
window after the first repeats the system turn and a little history; repeated
turns are never under the loss mask, so every assistant text is learnt once.

Template of a turn: ``### role: text</turn>`` and a new line. Control
characters inside roles and texts are written as codes, which ``read_turns``
turns back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "</turn>\n"
#: Characters of the template and their codes. The backslash comes first when escaping and last when reading.
CODES = {"\\": "\\b", "#": "\\h", "<": "\\l", ":": "\\c"}
#: Turns whose sizes are summed together before the sums run along the conversation.
TURNS_PER_BLOCK = 256


def escape(text: Column) -> Column:
    for plain, code in CODES.items():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(CODES.items()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def written_turn(role: Column, text: Column) -> Column:
    """A turn in the template."""
    return F.concat(F.lit(OPEN), escape(role), F.lit(AFTER_ROLE), escape(text), F.lit(CLOSE))


def windows(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Training windows of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, window (long), text, fresh_from (code points before the
    first turn that is new in this window), turns (long, the new turns) and
    loss: array of (start, length) in code points, one span for each new
    assistant turn's text.

    A turn counts a token for every four code points that are written for it. A window
    stays within ``budget`` tokens unless a single turn or the system turn has
    over an eighth of them. At most ``history`` tokens before a window are
    looked at for turns to repeat, and longer turns are not repeated.

    Turns follow ``turn``, nulls last, and where it ties role and text; repeated
    rows are turns of their own. A null role or text is empty. Rows with a null
    conv_id form one conversation. The system turn is the first turn with the
    role ``system``.
    """
    stride = budget - budget // 4 - 2 * history
    if stride <= 0:
        raise ValueError("the budget leaves no room beside the repeated history")
    empty = F.lit("")
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    turns = turns.withColumn("tokens", F.ceil(F.length(written_turn(F.col("role"), F.col("text"))) / 4)).withColumn("block", F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(2**62)))
    along = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("sum")).select(
        F.col("conv_id").alias("c"), F.col("block").alias("b"), F.coalesce(F.sum("sum").over(along), F.lit(0)).alias("earlier"))
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    inside = Window.partitionBy("conv_id", "block").orderBy(*order)
    turns = turns.withColumn("place", F.row_number().over(inside)).withColumn(
        "before", F.coalesce(F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    turns = turns.join(sums, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b"))).withColumn("before", F.col("before") + F.col("earlier"))

    window = F.floor(F.col("before") / stride)
    repeats = (F.col("before") >= (window + 1) * stride - history) & (F.col("tokens") <= history)
    copies = F.when(repeats, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    dealt = turns.withColumn("fresh", F.explode(copies)).withColumn("window", window + F.when(F.col("fresh"), 0).otherwise(1))
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(AFTER_ROLE))
    row = F.struct("fresh", "block", "place", (F.col("role") == "system").alias("system"), head.alias("head"), escape(F.col("text")).alias("body"),
                   (F.col("fresh") & (F.col("role") == "assistant")).alias("learnt"))
    held = dealt.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(row)).alias("rows")).where(F.exists("rows", lambda x: x["fresh"]))

    first = turns.where(F.col("role") == "system").groupBy(F.col("conv_id").alias("c")).agg(
        F.min(F.struct("block", "place", "text", window.alias("window"))).alias("system"))
    held = held.join(first, F.col("conv_id").eqNullSafe(F.col("c")), "left")
    written = lambda rows: F.array_join(F.transform(rows, lambda x: F.concat(x["head"], x["body"], F.lit(CLOSE))), "")
    retained = F.when((F.col("system.window") < F.col("window")) & ~F.exists("rows", lambda x: ~x["fresh"] & x["system"]), F.concat(
        F.lit(f"{OPEN}system{AFTER_ROLE}"), escape(F.col("system.text")), F.lit(CLOSE)))
    old = F.concat(F.coalesce(retained, empty), written(F.filter("rows", lambda x: ~x["fresh"])))
    new = F.filter("rows", lambda x: x["fresh"])
    start = F.struct(F.length("old").alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate("new", start, lambda a, x: F.struct(
        (a["at"] + F.length(x["head"]) + F.length(x["body"]) + len(CLOSE)).alias("at"),
        F.when(x["learnt"], F.array_append(a["spans"], F.struct((a["at"] + F.length(x["head"])).alias("start"), F.length(x["body"]).alias("length")))).otherwise(
            a["spans"]).alias("spans")), lambda a: a["spans"])
    return held.select("conv_id", "window", old.alias("old"), new.alias("new")).select(
        "conv_id", "window", F.concat("old", written(F.col("new"))).alias("text"), F.length("old").alias("fresh_from"), F.size("new").cast("long").alias("turns"),
        spans.alias("loss"))


def read_turns(text: Column, fresh_from: Column) -> Column:
    """The new turns of a window, read from its text: array of (role, text)."""
    parts = F.filter(F.split(F.substr(text, fresh_from + 1), CLOSE), lambda x: x != "")
    return F.transform(parts, lambda x: F.struct(
        unescape(F.substring_index(F.substr(x, F.lit(len(OPEN) + 1)), AFTER_ROLE, 1)).alias("role"),
        unescape(F.substr(x, F.locate(AFTER_ROLE, x, len(OPEN)) + len(AFTER_ROLE))).alias("text")))


def read_loss(text: Column, loss: Column) -> Column:
    """All text of a window under its loss mask, with the codes turned back."""
    return F.array_join(F.transform(loss, lambda x: unescape(F.substr(text, x["start"] + 1, x["length"]))), "")


def summary(formatted: DataFrame) -> DataFrame:
    """One row for each conversation, read back from its windows.

    Returns conv_id, n_turns, turns_sha256 (of role and text of every turn, each
    followed by a new line), loss_chars and loss_sha256 (of all text under the
    loss masks) and formatted_chars.
    """
    lines = F.array_join(F.transform(read_turns(F.col("text"), F.col("fresh_from")), lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    parts = formatted.select("conv_id", F.struct("window", lines.alias("lines"), read_loss(F.col("text"), F.col("loss")).alias("learnt")).alias("part"), "turns",
                             F.length("text").alias("chars"))
    joined = parts.groupBy("conv_id").agg(F.sum("turns").alias("n_turns"), F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    learnt = F.array_join("parts.learnt", "")
    return joined.select("conv_id", "n_turns", F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"), F.length(learnt).cast("long").alias("loss_chars"),
                         F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")
