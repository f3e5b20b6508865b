"""Engagement totals for dashboards, and audience reach from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.json import EVENT_FIELDS

LEVELS = {"event_date": "all_dates", "org": "all_orgs", "event_type": "all_types"}
#: 2**14 registers keep the relative error of an estimate near 0.8%.
SKETCH_SIZE = 14


def with_org(enriched: DataFrame) -> DataFrame:
    """Enriched events with ``org``, the organisation's login as it stands in the event."""
    return enriched.withColumn("org", F.from_json("payload", EVENT_FIELDS)["org"]["login"])


def engagement_totals(enriched: DataFrame) -> DataFrame:
    """Events, meaningful events, score and distinct users by date, organisation
    and type, each of them kept or summed over, up to the grand total.

    The flags ``all_dates``, ``all_orgs`` and ``all_types`` tell a total from a
    group whose value is missing in the data.
    """
    # One row a user and finest group, so that the levels repeat few rows.
    finest = with_org(enriched).groupBy(*LEVELS, "user_id").agg(
        F.count("*").alias("events"), F.count_if("is_meaningful_action").alias("meaningful_events"),
        F.sum(F.col("action_weight").cast("bigint")).alias("score"))
    totals = finest.cube(*LEVELS).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in LEVELS.items()],
        *[F.sum(c).alias(c) for c in ("events", "meaningful_events", "score")],
        F.count_distinct("user_id").alias("active_users"))
    return totals.select(*LEVELS.values(), *LEVELS, "events", "meaningful_events", "score", "active_users")


def daily_user_sketches(enriched: DataFrame) -> DataFrame:
    """``event_date, org, users``: a mergeable summary of the distinct users of each date and organisation."""
    active = with_org(enriched).where("user_id is not null and event_date is not null")
    return active.groupBy("event_date", "org").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def campaign_reach(sketches: DataFrame) -> DataFrame:
    """``org, first_day, last_day, approx_users``: estimated distinct users of
    every range of whole weeks, for each organisation and, without ``org``, for all together.

    A range starts and ends in a week with activity. The summaries of a start
    are merged week by week, so each longer range costs one more merge.
    """
    week = F.date_trunc("week", "event_date").cast("date").alias("week")
    merged = F.hll_union_agg("users").alias("users")
    own = sketches.where("org is not null").groupBy("org", week).agg(merged)
    weeks = own.unionByName(sketches.groupBy(F.lit(None).cast("string").alias("org"), week).agg(merged))
    starts = weeks.select(F.col("org").alias("of"), F.col("week").alias("first_day"))
    ranges = starts.join(weeks, F.col("of").eqNullSafe(F.col("org")) & (F.col("week") >= F.col("first_day")))
    growing = Window.partitionBy("org", "first_day").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select("org", "first_day", F.date_add("week", 6).alias("last_day"),
                         F.hll_sketch_estimate(F.hll_union_agg("users").over(growing)).cast("double").alias("approx_users"))
