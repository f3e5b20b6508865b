"""Formats conversations as training windows within a token budget.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Control strings inside
roles and texts are escaped: a backslash is doubled and ``<|`` becomes
``<\\|``, so no text can forge a turn and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.shared import words

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKS = 3


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 192) -> DataFrame:
    """(conv_id, window, text, n_repeated, loss) from turns (conv_id, turn, role, text).

    Tokens are words plus the turn's marks. Prefix sums of the turn tokens cut
    each conversation into spans of whole turns: every window takes as many new
    turns as fit the budget beside the repeated ones. It starts with the
    conversation's first turn if its role is system, then up to ``history``
    tokens of the turns before the span. Those ``n_repeated`` leading turns are
    context. ``loss`` lists the half-open code point ranges of the span's
    assistant texts, so each is a target once.

    A window exceeds the budget only if a single turn does, which then stands
    alone. A turn that leaves no room for the history goes without it. A system
    turn above half the budget is not repeated, nor is one that does not fit
    beside the window's first new turn.

    Null roles and texts count as empty. Turns lie by turn (null first), then
    role and text; repeated rows are separate turns.
    """
    conv = Window.partitionBy("conv_id")
    in_order = conv.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    turn = F.struct(
        F.col("role").alias("role"),
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"),
        escape(F.col("text")).alias("body"))
    sized = clean.select("conv_id", turn.alias("turn_text"), (F.size(words(F.col("text"))) + MARKS).cast("long").alias("n"),
                         F.row_number().over(in_order).alias("nth"),
                         F.sum(F.size(words(F.col("text"))) + MARKS).over(in_order.rowsBetween(
                             Window.unboundedPreceding, 0)).alias("end"))
    by_turn = conv.orderBy("nth")
    system = F.first(F.when((F.col("nth") == 1) & (F.col("turn_text.role") == "system") & (2 * F.col("n") <= budget),
                            F.struct("turn_text", "n"))).over(by_turn.rowsBetween(Window.unboundedPreceding, 0))
    before = conv.orderBy("start").rangeBetween(-history, -1)
    placed = (sized.withColumn("start", F.col("end") - F.col("n")).withColumn("system", system)
              .withColumn("before", F.filter(F.collect_list(F.struct("nth", "n", "turn_text")).over(before),
                                             lambda t: (t["nth"] > 1) | F.col("system").isNull())))
    # What a window repeats if it begins at this turn, and the prefix sum up to which it has room.
    lead = F.when(F.col("nth") > 1, F.coalesce("system.n", F.lit(0))).otherwise(0).cast("long")
    past = F.aggregate("before", F.lit(0).cast("long"), lambda total, t: total + t["n"])
    placed = (placed.withColumn("system", F.when((F.col("nth") > 1) & (F.col("n") + lead <= budget), F.col("system")))
              .withColumn("before", F.when(F.col("n") + lead + past <= budget, F.col("before")).otherwise(F.slice("before", 1, 0))))
    reach = F.col("start") + budget - F.coalesce("system.n", F.lit(0)) - past
    steps = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "end", reach.alias("reach")))).alias("turns"))
    none_yet = F.struct(F.lit(-1).cast("long").alias("reach"), F.array().cast("array<bigint>").alias("begins"))
    begins = F.aggregate("turns", none_yet, lambda state, t: F.when(t["end"] <= state["reach"], state).otherwise(
        F.struct(t["reach"].alias("reach"), F.array_append(state["begins"], t["start"]).alias("begins"))), lambda state: state["begins"])
    first = steps.select("conv_id", F.explode(begins).alias("start"), F.lit(1).alias("begins"))
    spans = placed.join(first, ["conv_id", "start"], "left").withColumn("span", F.count("begins").over(by_turn))
    grouped = spans.groupBy("conv_id", "span").agg(
        F.array_sort(F.collect_list(F.struct("nth", "turn_text"))).alias("new"),
        F.min_by(F.struct("before", "system"), "nth").alias("old"))
    lead = F.when(F.col("old.system").isNull(), F.array().cast(
        "array<struct<role:string,head:string,body:string>>")).otherwise(F.array("old.system.turn_text"))
    turn_texts = grouped.select(
        "conv_id", F.col("span").cast("int").alias("window"),
        F.concat(lead, F.transform("old.before", lambda t: t["turn_text"])).alias("context"),
        F.transform("new", lambda t: t["turn_text"]).alias("new"))
    joined = lambda pieces: F.array_join(F.transform(
        pieces, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    begin = F.struct(F.length(joined(F.col("context"))).alias("at"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        target = F.when(t["role"] == "assistant", F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(
            F.array().cast("array<struct<start:int,end:int>>"))
        return F.struct((end + len(END)).alias("at"), F.concat(state["loss"], target).alias("loss"))

    return turn_texts.select(
        "conv_id", "window", F.concat(joined(F.col("context")), joined(F.col("new"))).alias("text"),
        F.size("context").alias("n_repeated"),
        F.aggregate("new", begin, add, lambda s: s["loss"]).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """(conv_id, turns, targets) read back from formatted windows.

    ``turns`` are the (role, text) pairs of the spans, context left out, and
    ``targets`` the texts under the loss ranges, both in order.
    """
    pieces = F.slice(F.split("text", r"<\|end\|>"), F.col("n_repeated") + 1, F.greatest(
        F.size(F.split("text", r"<\|end\|>")) - F.col("n_repeated") - 1, F.lit(0)))
    parsed = F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(TURN) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
        unescape(F.substring_index(p, TEXT, -1)).alias("text")))
    targets = F.transform("loss", lambda x: unescape(
        F.col("text").substr(x["start"] + 1, x["end"] - x["start"])))
    each = windows.select("conv_id", F.struct("window", parsed.alias("turns"), targets.alias("targets")).alias("w"))
    whole = each.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"))
    return whole.select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.targets").alias("targets"))
