"""Diagnostics of the landing zone and the loader's checkpoint."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.config import DEFAULT_PREFIX
from eventide.functions.ids import id_number, strict_bigint
from eventide.functions.json import canonical_json, event_fields, is_json, is_object, parse_items
from eventide.functions.text import is_ndjson_key, org_of_key, strip_line, under_prefix
from eventide.operators.events import CREATED_AT_FORMAT, ts_literal
from eventide.sources.landing import landed_objects, parsed_event_lines


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with its stripped text, parsed fields and ``kind``:
    'blank', 'object' (a JSON object) or 'bad' (anything else)."""
    stripped = strip_line(F.col("line"))
    df = lines.select("file_key", "line_no", "line", "landed_at", stripped.alias("text"))
    df = df.withColumn("items", parse_items(F.col("text")))
    kind = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when(is_object(F.col("text"), F.col("items")), F.lit("object"))
        .otherwise(F.lit("bad"))
    )
    return df.select("file_key", "line_no", "line", "landed_at", "text",
                     event_fields(F.col("items")).alias("fields"), kind.alias("kind"))


def validate_landed_objects(lines: DataFrame) -> DataFrame:
    """Per object (any suffix): line counts by kind, repeated object lines,
    distinct event ids, and whether the loader would take it ('ok'),
    ignore it (not ``.ndjson``) or reject it (a bad line)."""
    c = classify_lines(lines)
    # Collapse identical lines of an object first; repeats are the extra copies.
    per_text = c.groupBy("file_key", F.sha2("text", 256).alias("digest"), "kind").agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.col("fields")["id"], ignorenulls=True).alias("event_id"),
    )
    is_obj = F.col("kind") == "object"
    per_obj = per_text.groupBy("file_key").agg(
        F.sum("n").cast("bigint").alias("total_lines"),
        F.sum(F.when(F.col("kind") == "blank", F.col("n")).otherwise(0)).cast("bigint").alias("blank_lines"),
        F.sum(F.when(is_obj, F.col("n")).otherwise(0)).cast("bigint").alias("object_lines"),
        F.sum(F.when(F.col("kind") == "bad", F.col("n")).otherwise(0)).cast("bigint").alias("bad_lines"),
        F.sum(F.when(is_obj, F.col("n") - 1).otherwise(0)).cast("bigint").alias("repeated_lines"),
        F.count_distinct(F.when(is_obj, F.col("event_id"))).cast("bigint").alias("distinct_event_ids"),
    )
    status = (
        F.when(~is_ndjson_key(F.col("file_key")), F.lit("ignored"))
        .when(F.col("bad_lines") > 0, F.lit("rejected"))
        .otherwise(F.lit("ok"))
    )
    return per_obj.withColumn("status", status)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines (any suffix, blanks skipped) that cannot become a raw event:
    'not_json', 'not_object' (array, scalar or null) or 'no_id'."""
    text = strip_line(F.col("line"))

    def reason(items: Column) -> Column:
        return (
            F.when(is_object(text, items), F.when(F.get(items, F.lit(0))["id"].isNull(), F.lit("no_id")))
            .when(text.startswith("{") | ~is_json(text), F.lit("not_json"))
            .otherwise(F.lit("not_object"))
        )

    # As the argument of a function, the parsed line is computed once. A column
    # would be parsed anew wherever the condition names it.
    found = F.get(F.transform(F.array(parse_items(text)), reason), F.lit(0))
    return lines.where(~text.eqNullSafe("")).select("file_key", "line_no", "line", found.alias("reason")).where(F.col("reason").isNotNull())


def redelivered_events(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Event ids found on two or more lines: copies, objects, first and last
    key, and whether the copies differ as JSON values.

    Copies whose text is identical are equal without parsing; only ids whose
    copies differ in text are compared in canonical JSON form.
    """
    ev = parsed_event_lines(lines, prefix).select(
        F.col("fields")["id"].alias("event_id"), "file_key", "event", F.sha2("event", 256).alias("digest"))
    per_id = (
        ev.where(F.col("event_id").isNotNull())
        .groupBy("event_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.count_distinct("file_key").cast("bigint").alias("objects"),
            F.min("file_key").alias("first_file_key"),
            F.max("file_key").alias("last_file_key"),
            (F.min("digest") != F.max("digest")).alias("text_differs"),
        )
        .where(F.col("copies") >= 2)
    )
    suspects = per_id.where("text_differs").select("event_id")
    differing = (
        ev.join(suspects, "event_id", "left_semi")
        .groupBy("event_id")
        .agg((F.count_distinct(canonical_json(F.col("event"))) > 1).alias("content_differs"))
    )
    return per_id.join(differing, "event_id", "left").select(
        "event_id", "copies", "objects", "first_file_key", "last_file_key",
        F.coalesce(F.col("content_differs"), F.lit(False)).alias("content_differs"),
    )


def ingest_cursor_state(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per organisation with events: the numerically largest event id (as
    text), the number of event lines and the latest landing time of its
    ``.ndjson`` objects."""
    ev = parsed_event_lines(lines, prefix, keep_blank=True).select(
        org_of_key(F.col("file_key")).alias("org"),
        (F.col("event") != "").alias("is_event"),
        F.col("fields")["id"].alias("event_id"), "landed_at")
    event_id = F.when(F.col("is_event"), F.col("event_id"))
    return (
        ev.groupBy("org").agg(
            F.max_by(event_id, id_number(event_id)).alias("cursor"),
            F.count_if("is_event").cast("bigint").alias("events"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("events") > 0)
    )


def checkpoint_reconcile(lines: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Keys on exactly one side: loaded but gone ('missing_object'), or
    landed but not loaded ('not_loaded')."""
    landed = landed_objects(lines, prefix="").select("file_key", "landed_at")
    loaded = loaded_files.where(F.col("file_key").isNotNull()).select("file_key", "loaded_at")
    both = landed.join(loaded, "file_key", "full_outer")
    return both.where(F.col("landed_at").isNull() | F.col("loaded_at").isNull()).select(
        "file_key",
        F.when(F.col("landed_at").isNull(), F.lit("missing_object")).otherwise(F.lit("not_loaded")).alias("state"),
        "landed_at", "loaded_at",
    )


def first_landings(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per event id with a ``created_at``: its time, the first landing of any
    object holding it, the lag in whole seconds and that object's org."""
    ev = parsed_event_lines(lines, prefix).select(
        F.col("fields")["id"].alias("event_id"),
        F.to_timestamp(F.col("fields")["created_at"], CREATED_AT_FORMAT).alias("created_at"),
        "landed_at", "file_key",
    ).where(F.col("created_at").isNotNull() & F.col("event_id").isNotNull())
    first = ev.groupBy("event_id").agg(
        F.min_by(F.struct("landed_at", "file_key", "created_at"), F.struct("landed_at", "file_key")).alias("f"))
    lag = F.floor((F.unix_micros("f.landed_at") - F.unix_micros("f.created_at")) / F.lit(1_000_000)).cast("bigint")
    return first.select(
        "event_id",
        org_of_key(F.col("f.file_key")).alias("org"),
        F.col("f.created_at").alias("created_at"),
        F.col("f.landed_at").alias("first_landed_at"),
        lag.alias("lag_seconds"),
    )


def late_landed_events(lines: DataFrame, min_lag_hours: float = 24, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Events first landed at least ``min_lag_hours`` after they happened."""
    return first_landings(lines, prefix).where(F.col("lag_seconds") >= F.lit(int(min_lag_hours * 3600)))


def landing_lag_quantiles(lines: DataFrame, prefix: str = DEFAULT_PREFIX, accuracy: int = 10_000) -> DataFrame:
    """Per org and UTC date of ``created_at``: exact event count and
    approximate 50th, 90th and 99th percentile landing lag (rank error at
    most 1/``accuracy``)."""
    q = F.percentile_approx("lag_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        first_landings(lines, prefix)
        .withColumn("event_date", F.to_date("created_at"))
        .groupBy("org", "event_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"), q.alias("q"))
        .select("org", "event_date", "events",
                F.col("q")[0].cast("bigint").alias("p50"),
                F.col("q")[1].cast("bigint").alias("p90"),
                F.col("q")[2].cast("bigint").alias("p99"))
    )


def trace_landed_lines(lines: DataFrame, loaded_files: DataFrame, as_of: dt.datetime,
                       prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``file_key, fate, lines``: where the lines of each landed object end up.

    A line is 'ignored' (its object is not read), 'blank', 'unusable' (not a JSON
    object with an id), 'superseded' (a later write has the same event id), kept
    out of the engagement fact by a missing value ('no_time', 'no_user',
    'no_repo', 'no_type'), or 'in_fact'. The first that applies counts.
    """
    recorded = loaded_files.where("file_key is not null").select("file_key", "loaded_at")
    f = F.col("fields")
    read = under_prefix(F.col("file_key"), prefix) & is_ndjson_key(F.col("file_key"))
    usable = read & (F.col("kind") == "object") & f["id"].isNotNull()
    written = F.struct(F.col("loaded_at").isNull(), F.coalesce("loaded_at", ts_literal(as_of)), "file_key", "line_no")
    # Lines without a usable id need no order, and are spread by their place.
    group = F.when(usable, f["id"]).otherwise(F.concat_ws(" ", "file_key", "line_no"))
    rows = classify_lines(lines).join(recorded, "file_key", "left").select(
        "file_key", "kind", "fields", read.alias("read"), usable.alias("usable"), written.alias("written"), group.alias("event"))
    last = F.max("written").over(Window.partitionBy("usable", "event"))
    fate = (
        F.when(~F.col("read"), "ignored").when(F.col("kind") == "blank", "blank").when(~F.col("usable"), "unusable")
        .when(F.col("written") < F.col("last"), "superseded")
        .when(F.to_timestamp(f["created_at"], CREATED_AT_FORMAT).isNull(), "no_time")
        .when(strict_bigint(f["actor"]["id"], "actor.id").isNull(), "no_user")
        .when(strict_bigint(f["repo"]["id"], "repo.id").isNull(), "no_repo")
        .when(f["type"].isNull(), "no_type").otherwise("in_fact")
    )
    return rows.withColumn("last", last).groupBy("file_key", fate.alias("fate")).agg(F.count("*").alias("lines"))
