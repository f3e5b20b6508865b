"""Propensity to enter the high-intent audience in the next window.

Per-user features are aggregated from the engagement fact as of a cut-off
date: events, meaningful actions and score over the trailing 7 and N days,
days since the last event and days since the first. A logistic regression
(Spark ML, trained in parallel over the partitions) learns from the users
who were outside the audience one window ago which of them entered it over
the following window; it then scores the users outside the audience today.
Suppressed users are not scored, since they are never targeted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.config import Params
from eventide.operators.audiences import suppress_users

FEATURES = ["events_7d", "meaningful_7d", "score_7d", "events_nd", "meaningful_nd", "score_nd",
            "active_days_nd", "days_since_last", "tenure_days"]


def user_features(fact: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """Features of each user with activity before ``cutoff`` (dates < cutoff)."""
    d = F.col("event_date")
    c = F.lit(cutoff)
    recent7 = d >= F.date_sub(c, 7)
    recent_n = d >= F.date_sub(c, days)

    def s(cond, col):
        return F.sum(F.when(cond, F.col(col)).otherwise(0)).cast("double")

    per_day = fact.where(d < c).groupBy("user_id", "event_date").agg(
        F.sum("events_count").alias("e"), F.sum("meaningful_events_count").alias("m"),
        F.sum("engagement_score").alias("s"))
    return per_day.groupBy("user_id").agg(
        s(recent7, "e").alias("events_7d"), s(recent7, "m").alias("meaningful_7d"), s(recent7, "s").alias("score_7d"),
        s(recent_n, "e").alias("events_nd"), s(recent_n, "m").alias("meaningful_nd"), s(recent_n, "s").alias("score_nd"),
        F.count_if(recent_n).cast("double").alias("active_days_nd"),
        F.datediff(c, F.max("event_date")).cast("double").alias("days_since_last"),
        F.datediff(c, F.min("event_date")).cast("double").alias("tenure_days"),
    )


def qualifies(fact: DataFrame, start: dt.date, end: dt.date, params: Params) -> DataFrame:
    """Users whose measures over dates in [start, end) reach either threshold."""
    w = fact.where((F.col("event_date") >= F.lit(start)) & (F.col("event_date") < F.lit(end)))
    agg = w.groupBy("user_id").agg(F.sum("meaningful_events_count").alias("m"), F.sum("engagement_score").alias("s"))
    return agg.where((F.col("s") >= params.high_intent_score_threshold)
                     | (F.col("m") >= params.high_intent_meaningful_threshold)).select("user_id")


def high_intent_propensity(fact: DataFrame, dim_users: DataFrame, suppression: DataFrame,
                           params: Params) -> DataFrame:
    """``user_id, user_login``, the features of the current window and the
    ``propensity`` to enter the audience over the next one, for every
    unsuppressed user who is not in the audience."""
    n = dt.timedelta(days=params.audience_window_days)
    now = params.as_of.date() + dt.timedelta(days=1)
    then = now - n

    def outside(cutoff: dt.date) -> DataFrame:
        members = qualifies(fact, cutoff - n - dt.timedelta(days=1), cutoff, params)
        return user_features(fact, cutoff, n.days).join(members, "user_id", "left_anti")

    train = outside(then).join(
        qualifies(fact, then, now, params).withColumn("label", F.lit(1.0)), "user_id", "left").fillna({"label": 0.0})
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features").fit(assemble.transform(train))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = lr.fit(scaler.transform(assemble.transform(train)))
    scored = model.transform(scaler.transform(assemble.transform(outside(now)))).join(
        dim_users.select("user_id", "user_login"), "user_id")
    return suppress_users(scored, suppression).select(
        "user_id", "user_login",
        F.col("events_nd").cast("bigint").alias("events_last_n_days"),
        F.col("meaningful_nd").cast("bigint").alias("meaningful_last_n_days"),
        F.col("score_nd").cast("bigint").alias("score_last_n_days"),
        F.col("days_since_last").cast("int").alias("days_since_last_event"),
        vector_to_array("probability")[1].alias("propensity"),
    )
