"""The incremental model and running engagement totals as streams.

* :func:`stream_enrich` reads the raw change log as a stream of row
  changes, cleans and scores each batch and appends it to an enriched
  change log; the latest change per event id (by load time, then write
  order) is the enriched table. Late events are never dropped.
* :func:`stream_user_totals` and :func:`stream_hourly_counts` keep running
  aggregates in Spark's state store (no watermark: a late event updates
  its old group) and append each batch's updated groups to a change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.config import DEFAULT_RULES
from eventide.operators.events import ENRICHED_COLUMNS, enrich_events, latest_write, stage_events
from eventide.plans.storage import ChangeLog
from eventide.streaming.common import run_available

ENRICHED_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_login", T.StringType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("repo_source", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("is_meaningful_action", T.BooleanType()),
    T.StructField("action_weight", T.IntegerType()),
    T.StructField("raw_batch", T.StringType()),
    T.StructField("ingested_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

CHANGES_BATCH = "0" * 20


def enriched_log(spark: SparkSession, root: str) -> ChangeLog:
    return ChangeLog(spark, root, "event_id", ["loaded_at", "raw_batch", "ingested_file", "line_no"],
                     ENRICHED_LOG_SCHEMA)


def stream_enrich(spark: SparkSession, raw_changes: DataFrame, log: ChangeLog, checkpoint: str,
                  rules=DEFAULT_RULES) -> None:
    """Clean, score and merge every available raw change, then stop.

    ``raw_changes`` streams raw log rows (``event_id, payload,
    ingested_file, loaded_at, line_no, kind, batch``).
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        events = batch.where((F.col("kind") == "event") & F.col("event_id").isNotNull()).withColumn(
            "rank", F.struct("loaded_at", "batch", "ingested_file", "line_no"))
        last = latest_write(events, "event_id", "rank", ["payload", "ingested_file", "loaded_at", "batch", "line_no"])
        staged = stage_events(last.withColumnRenamed("batch", "raw_batch"), drop_null_ids=False, carry=("raw_batch", "line_no"))
        log.append(enrich_events(staged, rules, drop_null_ids=False, carry=("raw_batch", "ingested_file", "line_no")), CHANGES_BATCH)

    run_available(raw_changes, apply, checkpoint)


def current_enriched(log: ChangeLog) -> DataFrame:
    return log.current_text().select(*ENRICHED_COLUMNS)


def _keep_updates(log: ChangeLog):
    def apply(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, f"{batch_id:020d}")
    return apply


USER_TOTALS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("meaningful_events", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("last_event_ts", T.TimestampType()),
])


def user_totals_log(spark: SparkSession, root: str) -> ChangeLog:
    return ChangeLog(spark, root, "user_id", [], USER_TOTALS_SCHEMA)


def stream_user_totals(enriched_stream: DataFrame, log: ChangeLog, checkpoint: str) -> None:
    """Running per-user events, meaningful events, score and last event time."""
    totals = (
        enriched_stream.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.count_if("is_meaningful_action").cast("bigint").alias("meaningful_events"),
            F.sum(F.col("action_weight").cast("bigint")).alias("score"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    run_available(totals, _keep_updates(log), checkpoint, output_mode="update")


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("meaningful_events", T.LongType()),
    T.StructField("score", T.LongType()),
])


def hourly_log(spark: SparkSession, root: str) -> ChangeLog:
    return ChangeLog(spark, root, "window_start", [], HOURLY_SCHEMA)


def stream_hourly_counts(enriched_stream: DataFrame, log: ChangeLog, checkpoint: str) -> None:
    """Events, meaningful events and score per one-hour window of event time."""
    counts = (
        enriched_stream.where(F.col("event_ts").isNotNull())
        .groupBy(F.window("event_ts", "1 hour"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.count_if("is_meaningful_action").cast("bigint").alias("meaningful_events"),
            F.sum(F.col("action_weight").cast("bigint")).alias("score"),
        )
        .select(F.col("window.start").alias("window_start"), "events", "meaningful_events", "score")
    )
    run_available(counts, _keep_updates(log), checkpoint, output_mode="update")
