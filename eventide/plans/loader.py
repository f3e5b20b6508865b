"""The daily loader: landed NDJSON objects into the raw event table.

The raw table is a :class:`~eventide.plans.storage.ChangeLog` keyed by
``event_id``. A commit is one batch of that log. It holds the events of its
objects and one row for each object with its event count. These rows are the
loader's checkpoint and its audit, so events, checkpoint and audit become
visible together or not at all. The next run reads the checkpoint before it
lists objects, and so takes up where an interrupted run stopped.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.config import DEFAULT_PREFIX
from eventide.operators.events import flatten_payload, ts_literal
from eventide.plans.storage import ChangeLog, new_version
from eventide.sources.landing import new_objects, parsed_event_lines

RAW_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ingested_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("events_loaded", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

BASE_BATCH = "0" * 20

# Events that are worth a file, and so a task, of their own.
LEAST_EVENTS_A_FILE = 10_000


class RawTable:
    """The raw event table and the loader's checkpoint, under one folder."""

    def __init__(self, spark: SparkSession, root: str,
                 order: list[str] = ("loaded_at", "ingested_file", "line_no")):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = ChangeLog(spark, f"{self.root}/log", "event_id", list(order), RAW_LOG_SCHEMA)

    def current(self) -> DataFrame:
        """One raw row per event id: the last write wins."""
        latest = self.log.current_text().select("event_id", "payload", "ingested_file", "loaded_at")
        return flatten_payload(latest)

    def changed_since(self, cutoff) -> DataFrame:
        """Raw rows (last write per id) whose ``loaded_at`` is at or after
        ``cutoff`` (a Column). Of the older rows only ids and write order are
        read, so a run revisits its recent loads without moving the text of
        the whole log."""
        rows = self.log.rows().where(F.col("kind") == "event")
        recent = self.log.resolve(rows.where(F.col("loaded_at") >= cutoff), "batch")
        # An older load time may still be the later write, as a batch outranks the load time.
        older = rows.where(F.col("loaded_at") < cutoff).groupBy("event_id").agg(F.max(self.log.rank()).alias("older"))
        latest = recent.join(older, "event_id", "left").where(F.col("older").isNull() | (self.log.rank() > F.col("older")))
        return flatten_payload(latest.select("event_id", "payload", "ingested_file", "loaded_at"))

    def marks(self) -> DataFrame:
        """``event_id, payload`` of the current rows for counting checks, with an empty text for any payload."""
        there = F.when(F.col("payload").isNotNull(), F.lit("")).alias("payload")
        rows = self.log.rows()
        return self.log.resolve(rows.withColumn("payload", there)).select("event_id", "payload")

    def loaded_objects(self) -> DataFrame:
        """Objects this table has committed: ``file_key, loaded_at``."""
        return (
            self.log.rows().where(F.col("kind") == "object")
            .groupBy(F.col("ingested_file").alias("file_key"))
            .agg(F.max("loaded_at").alias("loaded_at"))
        )

    def seed(self, raw: DataFrame) -> DataFrame:
        """Start the table from an existing raw table (one row per event id), and return its stored rows."""
        self._start(raw.withColumn("line_no", F.lit(0)))
        return self.log.rows().select("event_id", "payload", "ingested_file", "loaded_at")

    def seed_loads(self, lines: DataFrame, loaded_files: DataFrame) -> None:
        """Start the table from all writes of the earlier loads, those of the objects in ``loaded_files``.

        An event that was landed again is stored again, as the loads did; the
        last write wins on reading. So the text is not sorted by event here.
        """
        if self.log.order != ["loaded_at", "ingested_file", "line_no"]:
            raise ValueError("the writes of earlier loads rank by load time, then object and line")
        recorded = loaded_files.select("file_key", "loaded_at")
        events = parsed_event_lines(lines.join(recorded, "file_key"), DEFAULT_PREFIX, carry=("loaded_at",))
        self._start(events.select(
            _event_id(), F.col("event").alias("payload"), F.col("file_key").alias("ingested_file"), "loaded_at", "line_no"))

    def _start(self, events: DataFrame) -> None:
        self.log.append(events.select(
            "event_id", "payload", "ingested_file", "loaded_at", "line_no", F.lit("event").alias("kind"),
            F.lit(None).cast("bigint").alias("events_loaded"), F.lit(None).cast("timestamp").alias("landed_at")), BASE_BATCH)

    def audit(self, batch: str) -> DataFrame:
        """What one commit loaded: its objects and their events, with the totals."""
        objects = self.log.rows(since=batch).where((F.col("batch") == batch) & (F.col("kind") == "object"))
        totals = objects.agg(F.count("*").alias("files"), F.sum("events_loaded").alias("events"))
        return objects.select(
            F.col("ingested_file").alias("file_key"), "events_loaded",
            totals.select("files").scalar().alias("run_files"), totals.select("events").scalar().alias("run_events"))

    def compact(self) -> None:
        """Rewrite the log as one batch: each event's last write, and the loaded objects."""
        self.log.compact(keep=F.col("kind") == "object")


def _event_id() -> Column:
    """A parsed line's event id; an event without one fails the plan."""
    event_id = F.col("fields")["id"]
    no_id = F.raise_error(F.concat(F.lit("event without id in object "), F.col("file_key"), F.lit(" line "),
                                   F.col("line_no").cast("string"))).cast("string")
    return F.when(event_id.isNull(), no_id).otherwise(event_id).alias("event_id")


def pending_objects(lines: DataFrame, base_loaded: DataFrame, raw: RawTable) -> DataFrame:
    """``file_key, event_count`` of the landed ``.ndjson`` objects that neither
    ``base_loaded`` (the checkpoint the table started from) nor the table lists."""
    seen = base_loaded.select("file_key").unionByName(raw.loaded_objects().select("file_key"))
    return new_objects(lines, seen)


def log_rows(lines: DataFrame, objects: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw log rows of ``objects`` (``file_key, event_count, landed_at, loaded_at``):
    one for each event, and one for each object with the number of its events.

    A line that is not a JSON object fails the write, naming the object and
    line, and so does an event without id. ``carry`` names further columns of
    ``objects`` to keep.
    """
    own = ("loaded_at", *carry)
    events = parsed_event_lines(lines.join(objects.select("file_key", *own), "file_key"), "", carry=own)
    none = F.lit(None).cast("string")
    return events.select(
        _event_id(), F.col("event").alias("payload"), F.col("file_key").alias("ingested_file"), "loaded_at", "line_no",
        F.lit("event").alias("kind"), F.lit(None).cast("bigint").alias("events_loaded"),
        F.lit(None).cast("timestamp").alias("landed_at"), *carry,
    ).unionByName(objects.select(
        none.alias("event_id"), none.alias("payload"), F.col("file_key").alias("ingested_file"), "loaded_at",
        F.lit(0).alias("line_no"), F.lit("object").alias("kind"),
        F.col("event_count").cast("bigint").alias("events_loaded"), "landed_at", *carry))


def load_landing(lines: DataFrame, base_loaded: DataFrame, raw: RawTable, as_of: dt.datetime) -> str:
    """Load every pending object in one commit and return the commit's label.

    Events get ``loaded_at = as_of``.
    """
    batch = new_version()
    objects = stored_objects(pending_objects(lines, base_loaded, raw).withColumn("loaded_at", ts_literal(as_of)), raw.root)
    raw.log.append(log_rows(lines, objects), batch)
    return batch


def stored_objects(objects: DataFrame, root: str) -> DataFrame:
    """The list of objects, written under ``root`` and read back.

    Spark then knows its size before it joins the lines to it, and leaves the
    lines where they are if the list is short.
    """
    path = f"{root}/objects-{new_version()}"
    objects.write.parquet(path)
    return objects.sparkSession.read.schema(objects.schema).parquet(path)


def load_in_steps(lines: DataFrame, objects: DataFrame, raw: RawTable, work: str,
                  after_step: Callable[[str, dt.datetime], None] | None = None, stop_after: int | None = None) -> None:
    """Load ``objects`` (``file_key, event_count, landed_at, loaded_at, step``) step by
    step, one commit each, in the order of the ``step`` text.

    The lines are parsed and split by step once, under ``work``; each step then
    moves its own part into the log. A step's events are dealt over enough files
    for all cores to read them at once. ``after_step`` is called with the commit's label
    and the step's newest load time. ``stop_after`` ends the run early, as an
    interruption would; running the pending objects again finishes it.
    """
    split = f"{work}/steps-{new_version()}"
    objects = stored_objects(objects, work)
    # One row a step: a load date, or one of a few parts of a run.
    steps = objects.groupBy("step").agg(
        F.max("loaded_at").alias("newest"), F.sum("event_count").alias("events")).orderBy("step").collect()
    share = sum(step.events for step in steps) / max(1, len(steps)) / lines.sparkSession.sparkContext.defaultParallelism
    parts = log_rows(lines, objects, ("step",)).hint("rebalance", "step").write.partitionBy("step")
    parts.option("maxRecordsPerFile", max(LEAST_EVENTS_A_FILE, math.ceil(share))).parquet(split)
    for step in steps[:stop_after]:
        label = new_version()
        raw.log.adopt(f"{split}/step={step.step}", label)
        if after_step:
            after_step(label, step.newest)
