"""Business reports over the fact. Each aggregates before it joins, and
each top-k ends in ``orderBy`` + ``limit``, which Spark plans as a
per-partition top-k merged once (no global sort)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_event_totals(fact: DataFrame, limit: int = 30) -> DataFrame:
    """Total events for the ``limit`` latest dates that have data."""
    return (
        fact.groupBy("event_date")
        .agg(F.sum("events_count").cast("bigint").alias("total_events"))
        .orderBy(F.col("event_date").desc())
        .limit(int(limit))
    )


def top_users_by_score(fact: DataFrame, dim_users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the highest all-time score (ties: smaller id)."""
    scores = fact.groupBy("user_id").agg(F.sum("engagement_score").cast("bigint").alias("total_score"))
    return (
        scores.join(dim_users.select("user_id", "user_login"), "user_id", "inner")
        .select("user_id", "user_login", "total_score")
        .orderBy(F.col("total_score").desc(), F.col("user_id").asc())
        .limit(int(k))
    )


def top_repos_by_events(fact: DataFrame, dim_repos: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` repository names with the most events (ties: name ascending).
    A renamed repository credits its whole count to each of its names."""
    per_repo = fact.groupBy("repo_id").agg(F.sum("events_count").alias("n"))
    return (
        per_repo.join(dim_repos, "repo_id", "inner")
        .groupBy("repo_source")
        .agg(F.sum("n").cast("bigint").alias("total_events"))
        .orderBy(F.col("total_events").desc(), F.col("repo_source").asc())
        .limit(int(k))
    )
