"""Activity analytics over enriched events and the fact.

Distinct-user counts are computed in two levels: first one row per
(group, user) — which partial aggregation makes cheap even for the hot bot
accounts — then a plain count per group. Trailing-window counts never
expand events: each user's activity days become coverage intervals whose
start and end are summed over the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


ORG_FIELD = T.StructType([T.StructField("org", T.StructType([T.StructField("login", T.StringType())]))])


def daily_active_users(enriched: DataFrame) -> DataFrame:
    """Per date: events (NULL users included), distinct users, and distinct
    users with a meaningful action that date."""
    per_user = enriched.groupBy("event_date", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or("is_meaningful_action").alias("m"))
    known = F.col("user_id").isNotNull()
    return per_user.groupBy("event_date").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count_if(known).cast("bigint").alias("active_users"),
        F.count_if(known & F.col("m")).cast("bigint").alias("meaningful_users"),
    ).where(F.col("event_date").isNotNull())


def _coverage_counts(user_days: DataFrame, days: int) -> DataFrame:
    """Per date D, the users with an activity day in [D - days + 1, D].

    A user active on day d covers [d, d + days - 1]. Sorting the user's days,
    each day adds only the part not already covered by the previous one,
    [max(d, prev + days), d + days - 1]; +1 at its start and -1 after its end,
    summed over dates, gives the count. The window runs per user over
    distinct activity days only.
    """
    w = Window.partitionBy("user_id").orderBy("d")
    prev = F.lag("d").over(w)
    starts = user_days.select(
        "d",
        F.when(prev.isNull(), F.col("d"))
        .otherwise(F.greatest(F.col("d"), F.date_add(prev, days))).alias("start"),
    ).where(F.col("start") <= F.date_add(F.col("d"), days - 1))
    deltas = starts.select(F.col("start").alias("day"), F.lit(1).alias("delta")).unionByName(
        starts.select(F.date_add(F.col("d"), days).alias("day"), F.lit(-1).alias("delta")))
    return deltas.groupBy("day").agg(F.sum("delta").alias("delta"))


def rolling_active_users(enriched: DataFrame) -> DataFrame:
    """For every calendar date from the first to the last with a known user:
    distinct users over the trailing 7 and 30 days."""
    user_days = (
        enriched.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
        .select("user_id", F.col("event_date").alias("d")).distinct()
    )
    bounds = user_days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("activity_date"))
    # The calendar holds one row per date of the data's span, so the running
    # sum below runs over a small, date-bounded table.
    running = Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = calendar
    for days, name in ((7, "active_7d"), (30, "active_30d")):
        cov = _coverage_counts(user_days, days).withColumnRenamed("day", "activity_date")
        out = out.join(cov.withColumnRenamed("delta", f"delta_{days}"), "activity_date", "left")
    return out.select(
        "activity_date",
        F.sum(F.coalesce(F.col("delta_7"), F.lit(0))).over(running).cast("bigint").alias("active_7d"),
        F.sum(F.coalesce(F.col("delta_30"), F.lit(0))).over(running).cast("bigint").alias("active_30d"),
    )


def monday_of(c) -> "F.Column":
    return F.to_date(F.date_trunc("week", c))


def user_retention_cohorts(enriched: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Users by the Monday-starting week of their first event, and how many
    are active in each later week (offset 0 = the cohort week)."""
    cohorts = dim_users.where(F.col("user_id").isNotNull()).select(
        "user_id", monday_of(F.col("first_event_ts")).alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    weeks = (
        enriched.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
        .select("user_id", monday_of(F.col("event_date")).alias("week")).distinct()
    )
    active = (
        weeks.join(cohorts, "user_id", "inner")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .where(F.col("week_offset") >= 0)
        .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).cast("bigint").alias("active_users"))
    )
    return active.join(sizes, "cohort_week", "inner").select(
        "cohort_week", "week_offset", "cohort_size", "active_users")


def repo_daily_engagement(fact: DataFrame) -> DataFrame:
    """Per repository and date: events, meaningful events, score and
    distinct contributing users."""
    per_user = fact.groupBy("event_date", "repo_id", "user_id").agg(
        F.sum("events_count").alias("e"), F.sum("meaningful_events_count").alias("m"),
        F.sum("engagement_score").alias("s"))
    return per_user.groupBy("event_date", "repo_id").agg(
        F.sum("e").cast("bigint").alias("events"),
        F.sum("m").cast("bigint").alias("meaningful_events"),
        F.sum("s").cast("bigint").alias("score"),
        F.count("user_id").cast("bigint").alias("active_users"),
    )


def with_event_org(enriched: DataFrame) -> DataFrame:
    """Enriched events with ``org``: the event's ``org.login``, unchanged."""
    return enriched.withColumn("org", F.from_json("payload", ORG_FIELD)["org"]["login"])


def org_daily_activity(enriched: DataFrame) -> DataFrame:
    """Per organisation (NULL a group) and date: events, meaningful events,
    score and distinct active users."""
    ev = with_event_org(enriched)
    per_user = ev.groupBy("event_date", "org", "user_id").agg(
        F.count(F.lit(1)).alias("e"), F.count_if("is_meaningful_action").alias("m"),
        F.sum("action_weight").alias("s"))
    return per_user.groupBy("event_date", "org").agg(
        F.sum("e").cast("bigint").alias("events"),
        F.sum("m").cast("bigint").alias("meaningful_events"),
        F.sum("s").cast("bigint").alias("score"),
        F.count("user_id").cast("bigint").alias("active_users"),
    )


def event_type_daily_mix(enriched: DataFrame) -> DataFrame:
    """Per date and type (NULL a type): events and share of the date's events."""
    counts = enriched.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    # One row per (date, type): the per-date window spans the few types of a day.
    per_date = Window.partitionBy("event_date")
    return counts.select(
        "event_date", "event_type", "events",
        (F.col("events") / F.sum("events").over(per_date)).cast("double").alias("share"),
    )


BOT_SUFFIX = "[bot]"


def bot_activity_share(enriched: DataFrame) -> DataFrame:
    """Per date: all events, events of logins ending in '[bot]', distinct bot
    users and the bot share of events."""
    is_bot = F.coalesce(F.col("user_login").endswith(BOT_SUFFIX), F.lit(False))
    per_user = enriched.groupBy("event_date", "user_id", is_bot.alias("bot")).agg(F.count(F.lit(1)).alias("n"))
    out = per_user.groupBy("event_date").agg(
        F.sum("n").cast("bigint").alias("total_events"),
        F.sum(F.when(F.col("bot"), F.col("n")).otherwise(0)).cast("bigint").alias("bot_events"),
        F.count_if(F.col("bot") & F.col("user_id").isNotNull()).cast("bigint").alias("bot_users"),
    )
    return out.withColumn("bot_share", (F.col("bot_events") / F.col("total_events")).cast("double"))


def _name_history(enriched: DataFrame, key: str, name: str, count_name: str) -> DataFrame:
    hist = (
        enriched.where(F.col(key).isNotNull() & F.col(name).isNotNull())
        .groupBy(key, name).agg(
            F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen"),
            F.count(F.lit(1)).cast("bigint").alias("events"))
    )
    # One row per (id, name): the per-id window covers only that id's names.
    return hist.withColumn(count_name, F.count(F.lit(1)).over(Window.partitionBy(key)).cast("bigint"))


def user_login_history(enriched: DataFrame) -> DataFrame:
    """Every cleaned login of each user with first and last sighting and events."""
    return _name_history(enriched, "user_id", "user_login", "logins_for_user")


def repo_name_history(enriched: DataFrame) -> DataFrame:
    """Every cleaned name of each repository id with first and last sighting and events."""
    return _name_history(enriched, "repo_id", "repo_source", "names_for_repo")


def user_engagement_profile(dim_users: DataFrame, fact: DataFrame, window_activity: DataFrame,
                            high_intent: DataFrame, newly_engaged: DataFrame,
                            suppression: DataFrame) -> DataFrame:
    """One row per known user: all-time and window measures, audience
    membership and suppression. All joins are on ``user_id``."""
    users = dim_users.where(F.col("user_id").isNotNull()).select(
        "user_id", "user_login", "first_event_ts", "last_event_ts")
    all_time = fact.groupBy("user_id").agg(
        F.sum("events_count").alias("all_events"),
        F.sum("meaningful_events_count").alias("all_meaningful"),
        F.sum("engagement_score").alias("all_score"))
    window = window_activity.select(
        "user_id", F.col("events_last_n_days").alias("window_events"),
        F.col("meaningful_actions_last_n_days").alias("window_meaningful"),
        F.col("score_last_n_days").alias("window_score"))
    hi = high_intent.select("user_id", F.lit(True).alias("hi")).where(F.col("user_id").isNotNull())
    ne = newly_engaged.select("user_id", F.lit(True).alias("ne")).where(F.col("user_id").isNotNull())
    sup = (
        suppression.where(F.col("user_id").isNotNull()).select("user_id").distinct()
        .withColumn("sup", F.lit(True))
    )
    out = (
        users.join(all_time, "user_id", "left").join(window, "user_id", "left")
        .join(hi, "user_id", "left").join(ne, "user_id", "left")
        .join(sup, "user_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "user_id", "user_login", "first_event_ts", "last_event_ts",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in
          ("all_events", "all_meaningful", "all_score", "window_events", "window_meaningful", "window_score")],
        F.coalesce("hi", F.lit(False)).alias("in_high_intent"),
        F.coalesce("ne", F.lit(False)).alias("in_newly_engaged"),
        F.coalesce("sup", F.lit(False)).alias("suppressed"),
    )


# -- approximate and sampled views ---------------------------------------------------

def approx_daily_active_users(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: HyperLogLog++ estimate of distinct non-NULL users
    (relative standard deviation ``rsd``); mergeable partial sketches, no
    per-user shuffle."""
    return (
        enriched.where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_active_users"))
    )


def approx_top_repos(enriched: DataFrame, share: float = 0.01) -> DataFrame:
    """Repositories holding at least ``share`` of all events with a repository.

    Counts per repository come from a partial-aggregated group-by (one small
    row per repository per task); the total is a scalar subquery. Reported
    counts are exact, which is within any stated error.
    """
    with_repo = enriched.where(F.col("repo_id").isNotNull())
    counts = with_repo.groupBy("repo_id").agg(F.count(F.lit(1)).cast("bigint").alias("approx_events"))
    total = with_repo.agg(F.count(F.lit(1)).alias("n")).scalar()
    return counts.where(F.col("approx_events") >= total * F.lit(share))


def _crossing(hist: DataFrame, target: str, bucket: str) -> DataFrame:
    """Per stratum of a bucket histogram (``_t, bucket, n, target``): the
    cut bucket (rows in buckets below it are kept) and how many rows lie
    below it. The cut is the first bucket whose running count passes
    ``target``, or the one after a bucket that reaches it exactly."""
    # One row per (stratum, bucket), at most 65,536 buckets per stratum.
    w = Window.partitionBy("_t").orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = hist.withColumn("cum", F.sum("n").over(w))
    exact = F.col("cum") == F.col(target)
    first = (
        running.where(F.col("cum") >= F.col(target))
        .groupBy("_t").agg(F.min_by(F.struct(F.col(bucket).alias("b"), "cum", "n", exact.alias("exact")),
                                    F.col(bucket)).alias("x"))
    )
    return first.select(
        "_t",
        F.when(F.col("x.exact"), F.col("x.b") + 1).otherwise(F.col("x.b")).alias(f"cut{bucket}"),
        F.when(F.col("x.exact"), F.col("x.cum")).otherwise(F.col("x.cum") - F.col("x.n")).alias(f"below{bucket}"),
    )


def sample_events_by_type(enriched: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible stratified sample: about ``fraction`` of each event type.

    Each row gets a seeded 64-bit hash of its id; per type (NULL a type of
    its own) the rows with the smallest hashes are kept, round(n x fraction)
    of them up to the rows sharing one 32-bit hash prefix. The cut comes
    from two small histograms — counts per type over the top 16 hash bits,
    then over the next 16 bits inside the crossing bucket — so no task ever
    holds a whole type, and the events are scanned, never shuffled.
    Same seed and input, same rows.
    """
    et = F.col("event_type")
    h = F.xxhash64(F.lit(int(seed)), F.col("event_id"))
    hashed = enriched.select(
        "*",
        F.concat(F.when(et.isNull(), F.lit("0")).otherwise(F.lit("1")), F.coalesce(et, F.lit(""))).alias("_t"),
        (F.shiftright(h, 48) + 32768).alias("_b1"),
        F.shiftright(h, 32).bitwiseAND(0xFFFF).alias("_b2"),
    )
    # The small columns are stored once; every count below reads them, not the events.
    marks = hashed.select("_t", "_b1", "_b2").checkpoint()
    targets = marks.groupBy("_t").agg(
        F.round(F.count(F.lit(1)) * F.lit(float(fraction))).cast("bigint").alias("_k"))
    hist1 = marks.groupBy("_t", "_b1").agg(F.count(F.lit(1)).alias("n")).join(targets, "_t", "inner")
    cut1 = _crossing(hist1, "_k", "_b1").join(targets, "_t", "inner").withColumn(
        "_rest", F.col("_k") - F.col("below_b1"))
    inside = marks.join(F.broadcast(cut1), "_t", "inner").where(F.col("_b1") == F.col("cut_b1"))
    hist2 = inside.groupBy("_t", "_b2").agg(F.count(F.lit(1)).alias("n"), F.first("_rest").alias("_rest"))
    cut2 = _crossing(hist2, "_rest", "_b2")
    cuts = cut1.select("_t", "cut_b1").join(cut2.select("_t", "cut_b2"), "_t", "left")
    keep = (F.col("_b1") < F.col("cut_b1")) | (
        (F.col("_b1") == F.col("cut_b1")) & F.coalesce(F.col("_b2") < F.col("cut_b2"), F.lit(False)))
    # One row a type. A join that dealt the events by type would put all of the most common one in a task.
    return hashed.join(F.broadcast(cuts), "_t", "inner").where(keep).select(*enriched.columns)
