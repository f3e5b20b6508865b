"""Removes lines that a site repeats over many of its pages.

A line's site-relative frequency is the share of the site's pages that contain
it. Lines above a ratio are boilerplate of that site and go from all of its
pages; the same line may stay on another site. The ratio is either given
(``drop_site_boilerplate``) or follows from how often the site's lines usually
repeat (``drop_unusually_frequent``), for corpora whose sites differ in size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import group_key

SALTS = 32


def site_of(url: Column) -> Column:
    """The host of a URL in lower case; the empty string if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]*)", 1))


def page_lines(html: Column) -> Column:
    """The visible text of a page, one line for each block of its mark-up."""
    text = F.regexp_replace(html, r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->", "\n")
    text = F.regexp_replace(text, r"(?i)</?(p|div|br|li|ul|ol|h[1-6]|tr|td|table|nav|article|footer|header)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, char in {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}.items():
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.regexp_replace(text, r"^\s+|\s+$|(?<=\n)\s+|[ \t]+(?=\n)", "")


def _line_id(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _pages(docs: DataFrame, site: Column, text: Column) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), group_key(site).alias("site"), text.alias("text"))


def _distinct_lines() -> Column:
    """The ids of a page's lines, each once, without blank ones."""
    return F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _line_id))


def drop_site_boilerplate(docs: DataFrame, site: Column, text: Column, max_ratio: float = 0.1,
                          min_pages: int = 3, max_loss: float = 1.0) -> DataFrame:
    """(row, text, n_lines, n_dropped): every document without its site's boilerplate lines.

    ``row`` holds the document's own columns. A line is boilerplate if it is on
    at least ``min_pages`` pages and on more than ``max_ratio`` of the site's
    pages; it counts once a page, ignoring white space at its ends. Blank lines
    are never dropped. A page that would lose more than ``max_loss`` of its
    lines is a copy rather than a frame with boilerplate, and stays whole.
    Documents with a null site form one site. A null text stays null, with no
    lines.

    A site has at most (mean lines a page / ``max_ratio``) boilerplate lines,
    so its list is small however many pages it has. Pages of one site are
    spread over salts before they meet that list.
    """
    rows = _pages(docs, site, text)
    seen = rows.select("site", F.explode(_distinct_lines()).alias("line"))
    pages = rows.groupBy("site").agg(F.count("*").alias("pages"))
    common = seen.groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
    boilerplate = common.join(pages, "site").where(F.col("n") > max_ratio * F.col("pages"))
    return _without(rows, boilerplate, max_loss)


def drop_unusually_frequent(docs: DataFrame, site: Column, text: Column, strictness: float = 2.0,
                            min_pages: int = 3) -> DataFrame:
    """As ``drop_site_boilerplate``, with a ratio measured for each site.

    A line is boilerplate if it is on at least ``min_pages`` pages and on more
    than ``u / (strictness * sqrt(pages))`` of them, where u is the mean number of
    pages of the site's lines; that ratio is never above one half. It falls as
    the site grows, and the list of a site's boilerplate grows with the square
    root of its pages.

    Copies are not boilerplate. Pages with equal texts count as one page. Edited
    copies share their other lines too, while boilerplate stands on pages that
    differ: a line only counts as boilerplate if most of its pages differ in
    their longest line.
    """
    rows = _pages(docs, site, text)
    page = rows.groupBy("site", F.xxhash64("text").alias("page")).agg(F.first(_sized_lines()).alias("lines"))
    seen = page.select("site", F.array_max("lines")["id"].alias("longest"), F.explode("lines.id").alias("line"))
    lines = (seen.groupBy("site", "line", "longest").agg(F.count("*").alias("n"))
             .groupBy("site", "line").agg(F.sum("n").alias("n"), F.count("*").alias("settings")))
    usual = lines.groupBy("site").agg(F.avg("n").alias("usual"))
    sizes = page.groupBy("site").agg(F.count("*").alias("pages")).join(usual, "site")
    ratio = F.least(F.col("usual") / (strictness * F.sqrt("pages")), F.lit(0.5))
    boilerplate = lines.where((F.col("n") >= min_pages) & (2 * F.col("settings") > F.col("n"))).join(
        sizes, "site").where(F.col("n") > ratio * F.col("pages"))
    return _without(rows, boilerplate)


def _sized_lines() -> Column:
    """(size, id) of a page's lines, each once, without blank ones."""
    return F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""),
        lambda x: F.struct(F.length(F.trim(x)).alias("size"), _line_id(x).alias("id"))))


def _without(rows: DataFrame, boilerplate: DataFrame, max_loss: float = 1.0) -> DataFrame:
    """(row, text, n_lines, n_dropped) of the pages without their site's lines in (site, line)."""
    frame = (boilerplate.groupBy("site").agg(F.collect_list("line").alias("frame"))
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int"))
    joined = salted.join(frame, ["site", "salt"], "left")
    lines = F.split("text", "\n")
    kept = F.when(F.col("frame").isNull(), lines).otherwise(F.filter(
        lines, lambda x: (F.trim(x) == "") | ~F.array_contains(F.col("frame"), _line_id(x))))
    judged = joined.select("row", "text", F.size(lines).alias("n"), kept.alias("kept"))
    whole = F.col("n") - F.size("kept") > max_loss * F.col("n")
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.col("n")).cast("long")
    return judged.select(
        "row",
        F.when(whole, F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
        n_lines.alias("n_lines"),
        F.when(whole | F.col("text").isNull(), 0).otherwise(F.col("n") - F.size("kept")).cast("long").alias("n_dropped"))
