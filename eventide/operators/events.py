"""From landed lines to raw, staged and enriched events.

* raw: the event flattened into text columns without cleaning, plus the
  whole event (``payload``), its object and its load time;
* staged (``stg_raw_events``): fields re-read from ``payload``, typed and
  normalised;
* enriched (``int_events_enriched``): the UTC date, meaningful flag and
  action weight added.
"""

from __future__ import annotations

import datetime as dt
from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.config import DEFAULT_PREFIX, DEFAULT_RULES, Rule, as_utc
from eventide.functions.ids import strict_bigint
from eventide.functions.json import EVENT_FIELDS
from eventide.functions.scoring import action_weight, is_meaningful
from eventide.sources.landing import parsed_event_lines

RAW_COLUMNS = [
    "event_id", "event_ts", "user_id", "user_login", "repo_source",
    "event_type", "payload", "ingested_file", "loaded_at",
]

STG_COLUMNS = [
    "event_id", "event_ts", "user_id", "user_login", "repo_id", "repo_source",
    "event_type", "payload", "ingested_file", "loaded_at",
]

ENRICHED_COLUMNS = [
    "event_id", "event_ts", "event_date", "user_id", "user_login", "repo_id",
    "repo_source", "event_type", "payload", "loaded_at", "is_meaningful_action",
    "action_weight",
]

# created_at is ISO-8601 with a literal Z; the X pattern reads Z as UTC
# whatever the session zone.
CREATED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def ts_literal(ts: dt.datetime):
    """A timestamp literal for an aware datetime (UTC)."""
    return F.lit(as_utc(ts)).cast("timestamp")


def stamped_lines(lines: DataFrame, loaded_files: DataFrame, as_of: dt.datetime,
                  prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Event lines with their load time and write order.

    An object listed in ``loaded_files`` was loaded at its recorded time;
    any other object is loaded now, at ``as_of``. ``write_order`` sorts
    loaded objects first (by load time, then key), then the new ones (by
    key), then lines within an object; the largest write order of an id is
    its last write.
    """
    events = parsed_event_lines(lines, prefix)
    checkpoint = (
        loaded_files.where(F.col("file_key").isNotNull())
        .select("file_key", F.col("loaded_at").alias("checkpoint_loaded_at"))
    )
    joined = events.join(checkpoint, "file_key", "left")
    pending = F.col("checkpoint_loaded_at").isNull()
    loaded_at = F.coalesce(F.col("checkpoint_loaded_at"), ts_literal(as_of))
    return joined.select(
        "file_key", "line_no", "event", "fields",
        loaded_at.alias("loaded_at"),
        F.struct(
            pending.cast("int").alias("pending"),
            loaded_at.alias("loaded_at"),
            F.col("file_key"),
            F.col("line_no"),
        ).alias("write_order"),
    )


def flatten(events: DataFrame, fields: str = "fields") -> DataFrame:
    """Raw columns from parsed events (``event``, ``fields``, ``file_key``, ``loaded_at``)."""
    f = F.col(fields)
    return events.select(
        f["id"].alias("event_id"),
        f["created_at"].alias("event_ts"),
        f["actor"]["id"].alias("user_id"),
        f["actor"]["login"].alias("user_login"),
        f["repo"]["name"].alias("repo_source"),
        f["type"].alias("event_type"),
        F.col("event").alias("payload"),
        F.col("file_key").alias("ingested_file"),
        F.col("loaded_at"),
    )


def raw_events(lines: DataFrame, loaded_files: DataFrame, as_of: dt.datetime,
               prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every event line flattened into the raw table's columns, no deduplication."""
    return flatten(stamped_lines(lines, loaded_files, as_of, prefix))


def latest_write(rows: DataFrame, key: str, order: str, values: list[str]) -> DataFrame:
    """Keep, per ``key``, the ``values`` of the row with the largest ``order``.

    Partial aggregation runs before the shuffle, so repeated copies of an id
    collapse there. Spark sorts the rows for it, as ``max_by`` over text cannot
    be hashed. A NULL key raises an error.
    """
    checked = rows.withColumn(
        key,
        F.when(F.col(key).isNull(), F.raise_error(F.lit(f"event without {key}")).cast("string"))
        .otherwise(F.col(key)),
    )
    return (
        checked.groupBy(key)
        .agg(F.max_by(F.struct(*values), F.col(order)).alias("_last"))
        .select(key, *[F.col(f"_last.{v}").alias(v) for v in values])
    )


def upsert_raw_events(lines: DataFrame, loaded_files: DataFrame, as_of: dt.datetime,
                      prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One raw row per event id, the last write winning within and across objects."""
    stamped = stamped_lines(lines, loaded_files, as_of, prefix).select(
        F.col("fields")["id"].alias("event_id"), "event", "file_key", "loaded_at", "write_order")
    last = latest_write(stamped, "event_id", "write_order", ["event", "file_key", "loaded_at"])
    return flatten_payload(last.withColumnRenamed("event", "payload")
                           .withColumnRenamed("file_key", "ingested_file"))


def flatten_payload(raw: DataFrame) -> DataFrame:
    """Raw columns re-derived from ``event_id, payload, ingested_file, loaded_at``."""
    parsed = raw.select(
        "event_id", "payload", "ingested_file", "loaded_at",
        F.from_json("payload", EVENT_FIELDS).alias("f"),
    )
    return parsed.select(
        "event_id",
        F.col("f.created_at").alias("event_ts"),
        F.col("f.actor.id").alias("user_id"),
        F.col("f.actor.login").alias("user_login"),
        F.col("f.repo.name").alias("repo_source"),
        F.col("f.type").alias("event_type"),
        "payload", "ingested_file", "loaded_at",
    )


def stage_events(raw: DataFrame, extra: dict | None = None, drop_null_ids: bool = True,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """``stg_raw_events``: typed, normalised fields re-read from ``payload``.

    Rows with a NULL ``event_id`` are dropped. Logins and repository names
    lose surrounding spaces (U+0020 only) and are lower-cased; types lose
    spaces and are upper-cased. A non-numeric actor or repository id fails.
    ``extra`` adds columns computed from the parsed event struct ``f``, and
    ``carry`` names further input columns to keep.
    Pass ``drop_null_ids=False`` when the ids are known to be present (the
    upsert fails on a NULL id): the filter would otherwise be pushed below
    the upsert and parse every line once more.
    """
    if drop_null_ids:
        raw = raw.where(F.col("event_id").isNotNull())
    parsed = raw.select(
        "event_id", "payload", "ingested_file", "loaded_at", *carry,
        F.from_json("payload", EVENT_FIELDS).alias("f"),
    )
    cols = [
        "event_id",
        F.to_timestamp(F.col("f.created_at"), CREATED_AT_FORMAT).alias("event_ts"),
        strict_bigint(F.col("f.actor.id"), "actor.id").alias("user_id"),
        F.lower(F.trim(F.col("f.actor.login"))).alias("user_login"),
        strict_bigint(F.col("f.repo.id"), "repo.id").alias("repo_id"),
        F.lower(F.trim(F.col("f.repo.name"))).alias("repo_source"),
        F.upper(F.trim(F.col("f.type"))).alias("event_type"),
        "payload", "ingested_file", "loaded_at", *carry,
    ]
    for name, fn in (extra or {}).items():
        cols.append(fn(F.col("f")).alias(name))
    return parsed.select(*cols)


def enrich_events(stg: DataFrame, rules: Mapping[str, Rule] = DEFAULT_RULES,
                  drop_null_ids: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """``int_events_enriched``: the UTC date, meaningful flag and weight added."""
    et = F.col("event_type")
    if drop_null_ids:
        stg = stg.where(F.col("event_id").isNotNull())
    return stg.select(
        "event_id", "event_ts",
        F.to_date("event_ts").alias("event_date"),
        "user_id", "user_login", "repo_id", "repo_source", "event_type",
        "payload", "loaded_at",
        is_meaningful(et, rules).alias("is_meaningful_action"),
        action_weight(et, rules).alias("action_weight"), *carry,
    )

