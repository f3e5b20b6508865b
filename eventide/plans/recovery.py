"""Lands and loads the polled events that the hourly ingest skipped.

An event that shows up late, with an id behind its organisation's cursor, is
in the polls but never lands. Recovery compares the polls with the whole
landing zone and lands what is missing; the cursors stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.config import Params
from eventide.operators.feed import feed_with_ids, hour_objects
from eventide.plans.build import full_build
from eventide.plans.ingest import LandingZone
from eventide.plans.loader import RawTable, load_landing
from eventide.plans.storage import TableStore
from eventide.sources.landing import parsed_event_lines
from eventide.sources.tables import Inputs


def skipped_events(feed: DataFrame, landed: DataFrame) -> DataFrame:
    """``event_id, num, org, body, hour`` of each polled event that no landed object holds, from its earliest poll."""
    ids = parsed_event_lines(landed, "").select(F.col("fields")["id"].alias("event_id"))
    missing = feed_with_ids(feed).where(F.col("event_id").isNotNull()).join(ids, "event_id", "left_anti")
    first = F.min_by(F.struct("org", "body", F.date_trunc("hour", "polled_at").alias("hour")),
                     F.struct("polled_at", "poll_id", "page", "slot"))
    return missing.groupBy("event_id", "num").agg(first.alias("first")).select("event_id", "num", "first.*")


def recover_skipped_events(i: Inputs, zone: LandingZone, raw: RawTable, store: TableStore, params: Params = Params()) -> DataFrame:
    """Land the skipped events, load all new objects and rebuild the models.

    Returns ``file_key, line_no, event_id`` of the lines landed for skipped
    events. A second run finds none.
    """
    landed = i.landed_lines.unionByName(zone.lines())
    plan = hour_objects(skipped_events(i.feed_events, landed)).checkpoint()
    if not plan.isEmpty():
        zone.write(plan)
    load_landing(i.landed_lines.unionByName(zone.new_lines(raw.loaded_objects())), i.loaded_files, raw, params.as_of)
    full_build(i.spark, store, raw.current(), i.suppressed_users, params)
    return plan.select("file_key", "line_no", "event_id")
