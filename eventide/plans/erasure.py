"""Erases users who opted out, so that no later load brings their events back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.config import Params
from eventide.functions.ids import strict_bigint
from eventide.functions.text import strip_line
from eventide.operators.events import upsert_raw_events
from eventide.plans.build import full_build
from eventide.plans.storage import TableStore
from eventide.sources.landing import loaded_lines, parsed_event_lines
from eventide.sources.suppression import load_suppression_list

OPTED_OUT = "opted out"


def opted_out_users(suppressed_users: DataFrame) -> DataFrame:
    """``user_id`` of everyone with a row whose reason is "opted out", whatever their other rows say."""
    asked = F.lower(strip_line(F.col("reason"))) == OPTED_OUT
    return load_suppression_list(suppressed_users).where(asked & F.col("user_id").isNotNull()).select("user_id").distinct()


def without_users(lines: DataFrame, users: DataFrame) -> DataFrame:
    """The lines of all ``.ndjson`` objects without the events of ``users``.

    Only an event's own actor counts, not its login or mentions. The lines that
    stay keep their text and order and are numbered anew, blank ones included.
    Objects with other suffixes are upload leftovers that cannot be searched, so
    they go. A line that is not a JSON object fails the plan.
    """
    parsed = parsed_event_lines(lines, prefix="", keep_blank=True, carry=("line",)).withColumn(
        "user_id", strict_bigint(F.col("fields")["actor"]["id"], "actor.id"))
    # Reading the checked event is what makes a malformed line fail.
    parsed = parsed.where(F.col("event").isNotNull())
    # An object holds a few hundred events at most.
    number = F.row_number().over(Window.partitionBy("file_key").orderBy("line_no"))
    return parsed.join(users, "user_id", "left_anti").select("file_key", number.alias("line_no"), "line", "landed_at")


def erase_opted_out_users(spark: SparkSession, store: TableStore, lines: DataFrame, loaded_files: DataFrame,
                          suppressed_users: DataFrame, params: Params = Params()) -> DataFrame:
    """Publish the landing zone, the raw table and all models without the users
    who opted out, and return the new landing zone.

    The landing zone is written first, so a malformed line stops the run before
    any table changes. Loaded objects stay marked as loaded, also those that lost
    all their lines, and the users stay on the suppression list. Earlier versions
    of the tables are no longer read; whoever runs the storage deletes them to
    complete the erasure.
    """
    kept = store.stage("landed_lines", without_users(lines, opted_out_users(suppressed_users)))
    loaded = store.stage("loaded_files", loaded_files)
    store.commit([kept, loaded])
    landed = kept.read(spark)
    raw = upsert_raw_events(loaded_lines(landed, loaded_files), loaded_files, params.as_of)
    full_build(spark, store, raw, suppressed_users, params)
    return landed
