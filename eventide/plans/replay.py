"""Loads a time window of landed objects once more, for example after a fault."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import Params, as_utc
from eventide.functions.text import hour_of_key
from eventide.operators.events import ts_literal
from eventide.plans.build import Build, ModelLogs, publish_merged
from eventide.plans.loader import RawTable, log_rows, stored_objects
from eventide.plans.storage import TableStore, new_version
from eventide.sources.landing import landed_objects


def objects_in_window(lines: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Landed ``.ndjson`` objects whose key names an hour from ``start`` to before ``end``, loaded before or not.

    Keys without a year, month, day and hour are left out.
    """
    hour = hour_of_key(F.col("file_key"))
    return landed_objects(lines).where((hour >= ts_literal(start)) & (hour < ts_literal(end)))


def replay_window(spark: SparkSession, store: TableStore, lines: DataFrame, raw: RawTable, logs: ModelLogs,
                  suppressed_users: DataFrame, start: dt.datetime, end: dt.datetime, replay_at: dt.datetime,
                  params: Params = Params()) -> Build:
    """Write the window's events again and carry them through staging, scoring, marts and audiences.

    The replay is the newest write: it outranks what later objects outside the
    window wrote of the same events. Only replayed events are cleaned and scored
    anew. A second replay ends in the same tables.
    """
    objects = stored_objects(objects_in_window(lines, start, end).withColumn("loaded_at", ts_literal(as_utc(replay_at))), raw.root)
    label = new_version()
    raw.log.append(log_rows(lines, objects), label)
    replayed = raw.log.rows(since=label).where("kind = 'event'")
    logs.merge(raw.log.resolve(replayed), label, params)
    return publish_merged(spark, store, raw, suppressed_users, logs, params)
