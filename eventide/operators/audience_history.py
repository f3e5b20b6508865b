"""Audience sizes as a daily morning run would have seen them.

For each run date D (run time D + ``run_hour``), only events before the
run time count. Instead of rebuilding the model once per date, each user's
per-day measures are sent to exactly the runs whose window holds that day
(at most N + 1 runs), and each user's first event to the runs that would
call them new (at most N runs); one group-by per audience then gives every
run's size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.config import Params
from eventide.operators.audiences import suppression_ids


def _clip(lo, hi, first: dt.date, last: dt.date):
    return F.greatest(lo, F.lit(first)), F.least(hi, F.lit(last))


def _qualified_spans(daily: DataFrame, lo, hi, params: Params) -> DataFrame:
    """``start, stop``: the half-open spans of run dates over which a user reaches a threshold."""
    adds = F.struct(lo.alias("start"), F.col("m").alias("m"), F.col("s").alias("s"))
    takes = F.struct(F.date_add(hi, 1).alias("start"), (-F.col("m")).alias("m"), (-F.col("s")).alias("s"))
    steps = daily.select("user_id", F.explode(F.array(adds, takes)).alias("x")).groupBy("user_id", "x.start").agg(
        F.sum("x.m").alias("m"), F.sum("x.s").alias("s"))
    dates = Window.partitionBy("user_id").orderBy("start")
    sums = steps.select("start", F.lead("start").over(dates).alias("stop"),
                        F.sum("m").over(dates).alias("m"), F.sum("s").over(dates).alias("s"))
    return sums.where(F.col("stop").isNotNull() & (
        (F.col("s") >= params.high_intent_score_threshold) | (F.col("m") >= params.high_intent_meaningful_threshold))
    ).select("start", "stop")


def _spans_to_days(spans: DataFrame, name: str, first: dt.date, last: dt.date) -> DataFrame:
    """``run_date`` with the number of spans that cover it, for each date of the range."""
    ends = spans.select(F.explode(F.array(
        F.struct(F.col("start").alias("d"), F.lit(1).alias("n")), F.struct(F.col("stop").alias("d"), F.lit(-1).alias("n")))).alias("x"))
    changes = ends.groupBy("x.d").agg(F.sum("x.n").alias("n"))
    days = spans.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("d"))
    return days.join(changes, "d", "left").select(
        F.col("d").alias("run_date"), F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("d")).cast("bigint").alias(name))


def audience_history(enriched: DataFrame, suppression: DataFrame, params: Params,
                     first_run: dt.date, last_run: dt.date, run_hour: int = 6) -> DataFrame:
    """``run_date, high_intent_users, newly_engaged_users`` for every run date."""
    n = params.audience_window_days
    complete = F.lit(True)
    for k in ("event_date", "user_id", "repo_id", "event_type", "event_ts"):
        complete = complete & F.col(k).isNotNull()
    before_run = F.hour("event_ts") < F.lit(run_hour)
    daily = (
        enriched.where(complete)
        .groupBy("user_id", "event_date", before_run.alias("early"))
        .agg(F.count(F.lit(1)).alias("e"), F.count_if("is_meaningful_action").alias("m"),
             F.sum("action_weight").alias("s"))
    )
    # A day e counts for runs D with D - n <= e < D, and for D = e when the
    # events came before the run hour.
    lo = F.when(F.col("early"), F.col("event_date")).otherwise(F.date_add("event_date", 1))
    lo, hi = _clip(lo, F.date_add("event_date", n), first_run, last_run)
    # What a user's day adds from lo on, it takes away after hi. Between two
    # such dates the user's sums stay the same, so each span counts once.
    high = _spans_to_days(_qualified_spans(
        daily.where(lo <= hi).join(suppression_ids(suppression), "user_id", "left_anti"), lo, hi, params),
        "high_intent_users", first_run, last_run)

    # A user first seen at f is new for runs D with D + h - window <= f < D + h,
    # that is D in [date(f - h) + 1, date(f - h) + window].
    w = params.newly_engaged_window_days
    first_seen = enriched.where(F.col("event_ts").isNotNull()).groupBy("user_id").agg(
        F.min("event_ts").alias("f"))
    shifted = F.to_date(F.col("f") - F.make_dt_interval(F.lit(0), F.lit(run_hour)))
    lo2, hi2 = _clip(F.date_add(shifted, 1), F.date_add(shifted, w), first_run, last_run)
    newly = (
        first_seen.where(lo2 <= hi2)
        .join(suppression_ids(suppression), "user_id", "left_anti")
        .select(lo2.alias("start"), F.date_add(hi2, 1).alias("stop"))
    )
    newly = _spans_to_days(newly, "newly_engaged_users", first_run, last_run)
    runs = enriched.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_run), F.lit(last_run))).alias("run_date"))
    return (
        runs.join(high, "run_date", "left").join(newly, "run_date", "left")
        .select("run_date",
                F.coalesce("high_intent_users", F.lit(0).cast("bigint")).alias("high_intent_users"),
                F.coalesce("newly_engaged_users", F.lit(0).cast("bigint")).alias("newly_engaged_users"))
    )
