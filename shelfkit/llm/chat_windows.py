"""Conversations formatted for training, in windows of limited length.

Running sums of turn tokens cut a conversation into spans of whole turns.  Each
span becomes a window: the system turn, a little of the preceding turns, then the
span, all within one budget.  Repeated turns give context only; the loss mask
covers each assistant text once over all windows.

A turn reads ``<|turn|>role<|text|>text<|end|>``.  Control strings inside texts are
broken by a backslash after their first character, of which reading back takes
one away, so texts of any content survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this template and of common others, as first character and rest.
_CONTROL = r"\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>|<SYS>>|</SYS>>"

# Tokens of a window, and how many of them and of its turns may be history.
WINDOW_TOKENS = 4096
HISTORY_TOKENS = 1024
HISTORY_TURNS = 2


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_CONTROL})", "$1$2")


def format_windows(turns: DataFrame, tokens: Column | None = None, window_tokens: int = WINDOW_TOKENS,
                   history_turns: int = HISTORY_TURNS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """``(conv_id, window, repeated, formatted, loss)`` with one row per window.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a NULL role or text counts
    as empty.  Turns are in the order of ``turn``, NULL last, and equal numbers in
    the order of role and text.  ``tokens`` says how many tokens a formatted turn has;
    without it a turn counts its bytes, which no byte-level tokenizer exceeds.

    No window exceeds ``window_tokens``, repeated turns included, unless a single turn
    does.  A turn too long to stand beside the system turn and full history is alone
    in its window.  A system turn of more than half a window is not repeated.
    ``repeated`` is the number of leading turns that earlier windows hold too, and
    ``loss`` lists ``(start, length)`` of the texts to learn, counted in characters
    from 1.
    """
    if 2 * history_tokens >= window_tokens:
        raise ValueError("history must take less than half of a window")
    given = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"),
                         (F.lit(None) if tokens is None else tokens).cast("long").alias("tokens"))
    conversation = Window.partitionBy("conv_id")
    turn = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT), escape(F.col("text")), F.lit(END))
    written = given.withColumn("place", F.row_number().over(
        conversation.orderBy(F.asc_nulls_last("turn"), "role", "text"))).select(
        "conv_id", "place", "role", turn.alias("formatted"), "tokens").withColumn(
        "tokens", F.greatest(F.coalesce("tokens", F.octet_length("formatted").cast("long")), F.lit(1)))

    order = conversation.orderBy("place")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opening = (F.col("place") == 1) & (F.col("role") == "system") & (F.col("tokens") <= window_tokens // 2)
    summed = written.withColumn("opening", opening).select(
        "*", F.sum(F.when(F.col("opening"), 0).otherwise(F.col("tokens"))).over(upto).alias("end"),
        (window_tokens - history_tokens - F.sum(F.when(F.col("opening"), F.col("tokens")).otherwise(0)).over(upto))
        .alias("room"))
    # A turn that crosses a multiple of the room is a span of its own.
    first = F.floor((F.col("end") - F.col("tokens")) / F.col("room"))
    crosses = first != F.floor((F.col("end") - 1) / F.col("room"))
    cut = summed.withColumns({"alone": ~F.col("opening") & (F.col("tokens") > F.col("room")),
                              "window": 2 * first + crosses.cast("long")})
    with_next = F.when(F.lead("alone").over(order), 0).otherwise(F.coalesce(F.lead("window").over(order), F.lit(0)))
    spans = cut.withColumn("window", F.when(F.col("opening"), with_next).otherwise(F.col("window")))

    # A turn is also history of a window that starts within the next few turns.
    copies = [F.struct("window", F.lit(False).alias("again"))]
    for ahead in range(1, history_turns + 1):
        next_window = F.lead("window", ahead).over(order)
        starts = (next_window != F.lead("window", ahead - 1).over(order)) & ~F.lead("alone", ahead).over(order)
        near = F.lead("end", ahead - 1).over(order) - F.col("end") + F.col("tokens") <= history_tokens
        copies.append(F.when(starts & near & ~F.col("opening"),
                             F.struct(next_window.alias("window"), F.lit(True).alias("again"))))
    placed = spans.withColumn("_copies", F.array(*copies)).select(
        "conv_id", "place", "role", "formatted", "opening", "alone", F.explode(F.array_compact("_copies")).alias("at"))

    around = len(TURN + "assistant" + TEXT + END)
    learned = F.when((F.col("role") == "assistant") & ~F.col("at.again"), F.length("formatted") - around)
    windows = placed.select(
        "conv_id", "at.window", "opening", (F.col("alone") & ~F.col("at.again")).alias("alone"),
        F.struct("place", "at.again", "formatted", learned.alias("learned")).alias("turn")).groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), F.max("alone").alias("alone"),
        F.max(F.when(F.col("opening"), F.col("turn.formatted"))).alias("system"))
    within = Window.partitionBy("conv_id").orderBy("window")
    system = F.first("system", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1))
    ready = windows.withColumn("_before", system).withColumn(
        "system", F.when(F.col("alone"), "").otherwise(F.coalesce("_before", F.lit(""))))

    def running(state: Column, t: Column) -> Column:
        end = state["end"] + F.length(t["formatted"])
        start = end - len(END) - t["learned"] + 1
        return F.struct(end.alias("end"), F.when(t["learned"].isNull(), state["loss"]).otherwise(
            F.array_append(state["loss"], F.struct(start.alias("start"), t["learned"].alias("length")))).alias("loss"))

    none = F.array().cast("array<struct<start:int,length:int>>")
    return ready.select(
        "conv_id", "window",
        (F.size(F.filter("turns", lambda t: t["again"])) + (F.col("system") != "").cast("int")).alias("repeated"),
        F.concat("system", F.array_join(F.transform("turns", lambda t: t["formatted"]), "")).alias("formatted"),
        F.aggregate("turns", F.struct(F.length("system").alias("end"), none.alias("loss")), running,
                    lambda state: state["loss"]).alias("loss"))


def read_windows(windows: DataFrame, *more: Column) -> DataFrame:
    """``(conv_id, window, turns, learned)``: each conversation's turns once, as
    ``(role, text)``, and the texts under the loss mask; then the columns of ``more``."""
    def parsed(turn: Column) -> Column:
        parts = F.split(turn, r"\Q" + TEXT + r"\E", 2)
        return F.struct(unescape(F.replace(parts[0], F.lit(TURN), F.lit(""))).alias("role"),
                        unescape(parts[1]).alias("text"))

    turns = F.split("formatted", r"\Q" + END + r"\E")
    own = F.slice(turns, F.col("repeated") + 1, F.size(turns) - 1 - F.col("repeated"))
    return windows.select("conv_id", "window", F.transform(own, parsed).alias("turns"), F.transform(
        "loss", lambda span: unescape(F.substring(F.col("formatted"), span["start"], span["length"]))).alias("learned"), *more)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What each conversation's windows say when read back: its number of turns and
    digests of its turns and of its learned texts."""
    length = F.length("formatted").alias("formatted_chars")
    parts = read_windows(windows, length).select("conv_id", "formatted_chars", F.struct(
        "window", F.size("turns").alias("n"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
        .alias("turns"), F.array_join("learned", "").alias("learned")).alias("part"))
    whole = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts"), F.sum("formatted_chars").alias("formatted_chars"))

    def joined(field: str) -> Column:
        return F.array_join(F.transform("parts", lambda p: p[field]), "")

    return whole.select(
        "conv_id", F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["n"]).alias("n_turns"),
        F.sha2(joined("turns"), 256).alias("turns_sha256"),
        F.length(joined("learned")).cast("long").alias("loss_chars"),
        F.sha2(joined("learned"), 256).alias("loss_sha256"), "formatted_chars")
