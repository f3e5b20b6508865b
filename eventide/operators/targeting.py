"""Where new users come from, and which repositories to recommend to a user."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.config import Params
from eventide.functions.places import numbered
from eventide.operators.audiences import suppress_users
from eventide.operators.events import ts_literal


def entry_repo_conversion(enriched: DataFrame, suppression: DataFrame, params: Params) -> DataFrame:
    """``repo_id, new_users, converted_users, conversion_rate`` by the repository of each user's first event.

    A user converts by reaching a high-intent threshold within the audience
    window after the first event. Users whose window is not over yet are left out.
    """
    window = F.make_dt_interval(F.lit(params.audience_window_days))
    known = enriched.where("user_id is not null and repo_id is not null and event_ts is not null")
    events = suppress_users(known, suppression).select(
        "user_id", "repo_id", "event_ts", "event_id", "is_meaningful_action", "action_weight")
    first = events.groupBy("user_id").agg(F.min(F.struct(
        "event_ts", F.col("event_id").cast("decimal(38,0)").alias("n"), "repo_id")).alias("f")).where(
        F.col("f.event_ts") <= ts_literal(params.as_of) - window)
    outcome = (
        events.select("user_id", "event_ts", "is_meaningful_action", "action_weight").join(first, "user_id")
        .where(F.col("event_ts") < F.col("f.event_ts") + window)
        .groupBy("user_id", "f.repo_id")
        .agg((F.sum("action_weight") >= params.high_intent_score_threshold).alias("score"),
             (F.count_if("is_meaningful_action") >= params.high_intent_meaningful_threshold).alias("meaningful"))
    )
    return outcome.groupBy("repo_id").agg(
        F.count("*").alias("new_users"), F.count_if(F.col("score") | F.col("meaningful")).alias("converted_users"),
    ).withColumn("conversion_rate", F.col("converted_users") / F.col("new_users"))


def recommend_repos(enriched: DataFrame, suppression: DataFrame, cutoff: dt.datetime, k: int = 5) -> DataFrame:
    """``user_id, rank, repo_id``: the ``k`` repositories that each user is most likely to turn to next.

    Learns from events before ``cutoff``. A repository scores by the share of
    its owner in the user's events times its share of the owner's users. Each
    user meets only the first repositories of each of their owners' and of the
    overall popularity list, as many as they know of that list plus ``k``, so
    candidates grow with the events and not with users times repositories.
    """
    learned = suppress_users(enriched.where(
        F.col("user_id").isNotNull() & F.col("repo_id").isNotNull() & (F.col("event_ts") < ts_literal(cutoff))), suppression)
    pairs = learned.groupBy("user_id", "repo_id").agg(
        F.count("*").alias("n"), F.max(F.substring_index("repo_source", "/", 1)).alias("owner")).checkpoint()
    repos = pairs.groupBy("repo_id").agg(F.count("*").alias("users"), F.max("owner").alias("owner")).withColumn(
        "owner", F.coalesce("owner", F.lit("")))
    popular = F.desc("users"), "repo_id"
    overall = numbered(repos.select("repo_id", F.lit(None).cast("string").alias("of"), "users"), "place", *popular)
    by_owner = repos.select("repo_id", F.col("owner").alias("of"), "users",
                            F.row_number().over(Window.partitionBy("owner").orderBy(*popular)).alias("place"))
    all_users = repos.agg(F.sum("users")).scalar()
    lists = overall.withColumn("share", F.col("users") / all_users).unionByName(by_owner.withColumn(
        "share", F.col("users") / F.sum("users").over(Window.partitionBy("of")))).withColumn("of", F.coalesce("of", F.lit("*")))
    known = pairs.groupBy("user_id").agg(F.count("*").alias("known"), F.sum("n").alias("all_n"))
    owners = pairs.groupBy("user_id", F.coalesce("owner", F.lit("")).alias("of")).agg(
        F.sum("n").alias("n"), F.count("*").alias("known_of"))
    # The overall list weighs as one more event.
    tastes = owners.join(known, "user_id").unionByName(known.select(
        "user_id", F.lit("*").alias("of"), F.lit(1).cast("bigint").alias("n"), F.col("known").alias("known_of"), "known", "all_n"))
    offers = tastes.select("user_id", "of", (F.col("n") / (F.col("all_n") + 1)).alias("weight"),
                           F.explode(F.sequence(F.lit(1), F.col("known_of") + k)).alias("place"))
    scored = offers.join(lists, ["of", "place"]).groupBy("user_id", "repo_id").agg(
        F.sum(F.col("weight") * F.col("share")).alias("score"), F.max("users").alias("users"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("users"), "repo_id")
    return scored.join(pairs.select("user_id", "repo_id"), ["user_id", "repo_id"], "left_anti").select(
        "user_id", F.row_number().over(best).alias("rank"), "repo_id").where(F.col("rank") <= k)
