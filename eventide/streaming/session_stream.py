"""User sessions over a stream of enriched events.

The sessions are a change log. Each batch groups its own events, joins the
result with the stored sessions of the same users, and writes what changed. A
late event may extend a session or join two; the row that no longer exists is
then written without events, which hides it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.periods import SESSION_COLUMNS, join_sessions, user_sessions
from eventide.plans.storage import ChangeLog
from eventide.streaming.common import run_available

SESSIONS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("meaningful_events", T.LongType()),
    T.StructField("score", T.LongType()),
])


def sessions_log(spark: SparkSession, root: str) -> ChangeLog:
    return ChangeLog(spark, root, ["user_id", "session_start"], [], SESSIONS_SCHEMA)


def stream_user_sessions(enriched_stream: DataFrame, log: ChangeLog, checkpoint: str, gap_minutes: int = 30) -> None:
    """Group every available event into its user's sessions, then stop."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        label = f"{batch_id:020d}"
        new = user_sessions(batch, gap_minutes)
        # A replayed batch starts from the sessions before it, so it counts no event twice.
        stored = log.resolve(log.rows().where(F.col("batch") < label)).where("events > 0")
        old = stored.join(new.select("user_id").distinct(), "user_id", "left_semi").select(*SESSION_COLUMNS)
        joined = join_sessions(old.unionByName(new), gap_minutes)
        gone = old.join(joined, ["user_id", "session_start"], "left_anti").withColumn("events", F.lit(0).cast("bigint"))
        log.append(joined.unionByName(gone), label)

    run_available(enriched_stream, apply, checkpoint)


def current_sessions(log: ChangeLog) -> DataFrame:
    """One row a session, with its length in whole seconds."""
    length = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    return log.current().where("events > 0").select(
        "user_id", "session_start", "session_end", length.alias("duration_seconds"), "events", "meaningful_events", "score")
