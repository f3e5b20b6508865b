"""Runs of time in the event history: user sessions and the names of repositories.

Both are found first within a day and then across days, so the history of a
busy bot or repository is spread over tasks, and only its runs come together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.ids import id_number

SESSION_COLUMNS = ["user_id", "session_start", "session_end", "events", "meaningful_events", "score"]


def _totals() -> list:
    return [F.sum(c).alias(c) for c in ("events", "meaningful_events", "score")]


def _measures() -> list:
    return [F.lit(1).cast("bigint").alias("events"), F.col("is_meaningful_action").cast("bigint").alias("meaningful_events"),
            F.col("action_weight").cast("bigint").alias("score")]


def join_sessions(parts: DataFrame, gap_minutes: int, *within: str) -> DataFrame:
    """Sessions or single events of a user that lie less than the gap apart, joined into one session each.

    ``within`` names columns that no session may cross.
    """
    order = Window.partitionBy("user_id", *within).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") >= before + F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    return parts.withColumn("starts", apart.cast("int")).withColumn("session", F.sum("starts").over(order)).groupBy(
        "user_id", *within, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *_totals()).drop("session")


def user_sessions(enriched: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's events grouped into sessions; a pause of ``gap_minutes`` ends one."""
    events = enriched.where("user_id is not null and event_ts is not null").select(
        "user_id", F.to_date("event_ts").alias("day"), F.col("event_ts").alias("session_start"),
        F.col("event_ts").alias("session_end"), *_measures())
    return join_sessions(join_sessions(events, gap_minutes, "day"), gap_minutes).select(*SESSION_COLUMNS)


def _name_runs(rows: DataFrame, *within: str) -> DataFrame:
    """Neighbouring rows of a repository with the same name as one row each, in the order of ``at``.

    A row without name takes the name before it. Rows before the first name stay
    without one within a day, and take the first name over the whole history.
    """
    order = Window.partitionBy("repo_id", *within).orderBy("at")
    name = F.last("repo_source", ignorenulls=True).over(order)
    if not within:
        whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        name = F.coalesce(name, F.first("repo_source", ignorenulls=True).over(whole))
    named = rows.withColumn("repo_source", name)
    changes = ~F.col("repo_source").eqNullSafe(F.lag("repo_source").over(order)) | F.lag("at").over(order).isNull()
    return named.withColumn("changes", changes.cast("int")).withColumn("run", F.sum("changes").over(order)).groupBy(
        "repo_id", *within, "run").agg(F.max("repo_source").alias("repo_source"), F.min("at").alias("at"), *_totals())


def repo_name_periods(enriched: DataFrame) -> DataFrame:
    """The periods in which a repository carried a name, each with its own events.

    A name taken up again starts a new period. ``valid_to`` is the start of the
    next period. Repositories that never had a name are left out.
    """
    events = enriched.where("repo_id is not null and event_ts is not null").select(
        "repo_id", F.to_date("event_ts").alias("day"), "repo_source",
        F.struct("event_ts", id_number(F.col("event_id")).alias("number")).alias("at"), *_measures())
    periods = _name_runs(_name_runs(events, "day").drop("run")).where("repo_source is not null")
    order = Window.partitionBy("repo_id").orderBy("at")
    return periods.select(
        "repo_id", F.row_number().over(order).alias("period_no"), "repo_source", F.col("at.event_ts").alias("valid_from"),
        F.lead("at.event_ts").over(order).alias("valid_to"), "events", "meaningful_events", "score")
