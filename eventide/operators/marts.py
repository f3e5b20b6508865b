"""Dimensions and the daily engagement fact, rebuilt in full from enriched events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.events import ts_literal

FACT_KEYS = ["event_date", "user_id", "repo_id", "event_type"]


def dim_users(enriched: DataFrame) -> DataFrame:
    """Per user id (NULL a group of its own): the smallest login in binary
    order and the first and last event and meaningful-event times."""
    meaningful_ts = F.when(F.col("is_meaningful_action"), F.col("event_ts"))
    return enriched.groupBy("user_id").agg(
        F.min("user_login").alias("user_login"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.min(meaningful_ts).alias("first_meaningful_event_ts"),
        F.max(meaningful_ts).alias("last_meaningful_event_ts"),
    )


def dim_repos(enriched: DataFrame) -> DataFrame:
    """Distinct (repo_id, repo_source) pairs with both present; a renamed
    repository has one row per name."""
    return (
        enriched.select("repo_id", "repo_source")
        .where(F.col("repo_id").isNotNull() & F.col("repo_source").isNotNull())
        .distinct()
    )


def dim_event_types(enriched: DataFrame) -> DataFrame:
    """Each observed non-NULL type: meaningful if any row is, largest weight."""
    return (
        enriched.where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(
            F.bool_or("is_meaningful_action").alias("is_meaningful_action"),
            F.max("action_weight").cast("int").alias("action_weight"),
        )
    )


def fct_user_repo_engagement(enriched: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per date, user, repository and type: events, meaningful events and
    summed weight. Rows missing any of the four keys are left out."""
    complete = F.col("event_date").isNotNull()
    for k in FACT_KEYS[1:]:
        complete = complete & F.col(k).isNotNull()
    return (
        enriched.where(complete)
        .groupBy(*FACT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("events_count"),
            F.count_if(F.col("is_meaningful_action")).alias("meaningful_events_count"),
            F.sum(F.col("action_weight").cast("bigint")).alias("engagement_score"),
        )
        .withColumn("transformed_at", ts_literal(as_of))
    )
