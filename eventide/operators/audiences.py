"""Marketing audiences and the suppression step."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.config import Params
from eventide.operators.events import ts_literal

WINDOW_MEASURES = ["events_last_n_days", "meaningful_actions_last_n_days", "score_last_n_days"]


def suppression_ids(suppression: DataFrame) -> DataFrame:
    """Distinct non-NULL listed user ids (logins and reasons play no part)."""
    return suppression.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def suppress_users(users: DataFrame, suppression: DataFrame) -> DataFrame:
    """Drop users whose id is on the list; a NULL id matches nothing."""
    return users.join(suppression_ids(suppression), "user_id", "left_anti")


def window_start_date(as_of: dt.datetime, days: int) -> Column:
    """First date of an N-day window ending at ``as_of``'s UTC date (N+1 dates)."""
    return F.date_sub(F.to_date(ts_literal(as_of)), int(days))


def user_window_activity(fact: DataFrame, as_of: dt.datetime, window_days: int) -> DataFrame:
    """Per user: the fact's measures summed from the window's first date on,
    with no upper bound (later dates count too)."""
    return (
        fact.where(F.col("event_date") >= window_start_date(as_of, window_days))
        .groupBy("user_id")
        .agg(
            F.sum("events_count").cast("bigint").alias("events_last_n_days"),
            F.sum("meaningful_events_count").cast("bigint").alias("meaningful_actions_last_n_days"),
            F.sum("engagement_score").cast("bigint").alias("score_last_n_days"),
        )
    )


def high_intent_candidates(fact: DataFrame, dim_users: DataFrame, params: Params) -> DataFrame:
    """High-intent users before suppression, with their login."""
    activity = user_window_activity(fact, params.as_of, params.audience_window_days)
    qualified = activity.where(
        (F.col("score_last_n_days") >= F.lit(params.high_intent_score_threshold))
        | (F.col("meaningful_actions_last_n_days") >= F.lit(params.high_intent_meaningful_threshold))
    )
    return qualified.join(dim_users.select("user_id", "user_login"), "user_id", "inner").select(
        "user_id", "user_login", *WINDOW_MEASURES,
        ts_literal(params.as_of).alias("audience_generated_at"),
    )


def aud_high_intent_users(fact: DataFrame, dim_users: DataFrame, suppression: DataFrame,
                          params: Params) -> DataFrame:
    """Unsuppressed users whose window score or meaningful count reaches its
    threshold (both inclusive)."""
    return suppress_users(high_intent_candidates(fact, dim_users, params), suppression)


def newly_engaged_candidates(dim_users: DataFrame, params: Params) -> DataFrame:
    """Users whose first event is at or after ``as_of`` minus N x 24 hours."""
    cutoff = ts_literal(params.as_of - dt.timedelta(days=params.newly_engaged_window_days))
    return dim_users.where(F.col("first_event_ts") >= cutoff).select(
        "user_id", "user_login", "first_event_ts", "first_meaningful_event_ts", "last_event_ts",
        ts_literal(params.as_of).alias("audience_generated_at"),
    )


def aud_newly_engaged_users(dim_users: DataFrame, suppression: DataFrame, params: Params) -> DataFrame:
    """Unsuppressed users first seen within the window (timestamps, not dates);
    users with no meaningful event qualify too."""
    return suppress_users(newly_engaged_candidates(dim_users, params), suppression)


def high_intent_threshold_sweep(fact: DataFrame, dim_users: DataFrame, suppression: DataFrame,
                                as_of: dt.datetime, window_days: int,
                                score_thresholds, meaningful_thresholds) -> DataFrame:
    """Audience size for every threshold pair, from one pass over the users.

    The grid is a small literal table crossed with nothing: each user row
    is tested against every pair with conditional counts, so the work is
    one aggregation whatever the grid size.
    """
    activity = user_window_activity(fact, as_of, window_days)
    users = suppress_users(activity.join(dim_users.select("user_id"), "user_id", "inner"), suppression)
    s = F.col("score_last_n_days")
    m = F.col("meaningful_actions_last_n_days")
    aggs = []
    pairs = [(int(st), int(mt)) for st in score_thresholds for mt in meaningful_thresholds]
    for i, (st, mt) in enumerate(pairs):
        by_score = s >= F.lit(st)
        by_meaningful = m >= F.lit(mt)
        aggs += [
            F.count_if(by_score | by_meaningful).alias(f"a{i}"),
            F.count_if(by_score & ~by_meaningful).alias(f"s{i}"),
            F.count_if(by_meaningful & ~by_score).alias(f"m{i}"),
        ]
    row = users.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(st).cast("bigint").alias("score_threshold"),
            F.lit(mt).cast("bigint").alias("meaningful_threshold"),
            F.col(f"a{i}").cast("bigint").alias("audience_users"),
            F.col(f"s{i}").cast("bigint").alias("by_score_only"),
            F.col(f"m{i}").cast("bigint").alias("by_meaningful_only"),
        )
        for i, (st, mt) in enumerate(pairs)
    ]))
    return row.select(stacked.alias("r")).select("r.*")


def suppression_impact(candidates: dict[str, DataFrame], suppression: DataFrame) -> DataFrame:
    """Users each audience would hold but the list removes, with the
    smallest listed reason (binary order; NULL when all are NULL)."""
    reasons = (
        suppression.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("reason").alias("reason"))
    )
    parts = []
    for audience, df in candidates.items():
        parts.append(
            df.select("user_id", "user_login").join(reasons, "user_id", "inner")
            .select(F.lit(audience).alias("audience"), "user_id", "user_login", "reason")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audience_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per audience, users only in ``after`` (entered) or only in ``before`` (left).

    Ids are matched null-safely, so the NULL-user group of an audience is
    one user like any other.
    """
    parts = []
    for audience in before:
        a = before[audience].select(F.col("user_id").alias("a_id"), F.lit(True).alias("in_a"))
        b = after[audience].select(F.col("user_id").alias("b_id"), F.lit(True).alias("in_b"))
        both = a.join(b, a["a_id"].eqNullSafe(b["b_id"]), "full_outer")
        parts.append(
            both.where(F.col("in_a").isNull() | F.col("in_b").isNull()).select(
                F.lit(audience).alias("audience"),
                F.coalesce("a_id", "b_id").alias("user_id"),
                F.when(F.col("in_a").isNull(), F.lit("entered")).otherwise(F.lit("left")).alias("change"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
