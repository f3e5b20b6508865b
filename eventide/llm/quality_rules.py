"""Quality rules as a short-circuit cascade, cheapest rejection first.

Each rule is a column that is true for a document to reject. The rules' cost
and selectivity are measured on a small sample, and the cascade asks them in
the order of rejections per second. A document is rejected when any rule
rejects it, so the order changes the running time and never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import let, words

WINDOW = 8


def repeated_words(tokens: Column, k: int = WINDOW) -> Column:
    """How many words lie in a window of ``k`` (a power of two) words that occurs twice or more.

    Window hashes are joined pairwise (1, 2, 4, 8 words). Texts without a
    repeated window, nearly all, stop at a distinct count.
    """
    def doubled(hashes: Column, width: int) -> Column:
        if width == k:
            return hashes
        paired = let(hashes, lambda h: F.zip_with(
            h, F.slice(h, width + 1, F.greatest(F.size(h), F.lit(1))), lambda a, b: F.xxhash64(a, b)))
        return doubled(paired, 2 * width)

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(
            windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ranked, lambda r: F.transform(r, lambda x, i: F.when(
            (x["h"] == F.get(r, i - 1)["h"]) | (x["h"] == F.get(r, i + 1)["h"]), x["i"])))
        places = F.sort_array(F.array_compact(again))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda s, i: F.struct(
            (i + k).alias("end"), (s["n"] + i + k - F.greatest(s["end"], i)).alias("n")),
            lambda s: s["n"])

    hashes = doubled(F.transform(tokens, lambda w: F.xxhash64(w)), 1)
    found = let(F.slice(hashes, 1, F.greatest(F.size(tokens) - (k - 1), F.lit(0))),
                lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.when(F.size(tokens) < k, 0).otherwise(found).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(row, text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of every document.

    ``row`` holds the document's own columns, so their names cannot clash.
    A null text counts as an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.struct("*").alias("row"), text.alias("text"), words(text).alias("words"))
    return split.select(
        "row", "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or over 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def default_rules() -> dict[str, Column]:
    """Reject conditions over the columns of ``measures``."""
    n, text = F.col("n_words"), F.col("text")
    letters = F.regexp_count(text, F.lit(r"\p{L}"))
    return {
        "symbols": 10 * F.col("n_symbols") > n,
        "word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
        "same_lines": 2 * F.col("n_dup_lines") > F.size(F.split(text, "\n")),
        "few_letters": 2 * letters < F.col("word_chars"),
        "shouting": 2 * F.regexp_count(text, F.lit(r"\p{Lu}")) > F.col("word_chars"),
    }


def order_rules(measured: DataFrame, rules: dict[str, Column], sample_rows: int = 1000) -> list[str]:
    """The rules' names by rejections per second on at most ``sample_rows`` documents.

    Equal figures keep the given order. The sample bounds only this estimate.
    """
    sample = measured.limit(sample_rows).persist()
    sample.count()

    def timed(reject: Column) -> tuple[float, int]:
        query = sample.agg(F.count(F.when(reject, 1)))
        query.first()
        start = time.perf_counter()
        rejected = query.first()[0]
        return time.perf_counter() - start, rejected

    idle, _ = timed(F.lit(False))
    worth = {}
    for name, reject in rules.items():
        took, rejected = timed(reject)
        worth[name] = rejected / max(took - idle, 1e-4)
    sample.unpersist()
    return sorted(rules, key=lambda name: -worth[name])


def judge(docs: DataFrame, text_col: str = "text", rules: dict[str, Column] | None = None) -> DataFrame:
    """``measures`` of every document with ``base_failed`` and ``kept``.

    Empty and null texts fail (no words); an empty table gives no rows;
    repeated rows are judged alike.
    """
    rules = rules or default_rules()
    measured = measures(docs, text_col)
    verdict = F.when(base_failed(), False)
    for name in order_rules(measured, rules):
        verdict = verdict.when(rules[name], False)
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", verdict.otherwise(True))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their own columns.

    A plain filter would be moved below the measures and repeat them for each
    rule. Exploding one item for a kept document and none for others is not.
    """
    once = F.when(F.col("kept"), F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return judge(docs, text_col).select("row", F.explode(once)).select("row.*")
