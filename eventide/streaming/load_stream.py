"""The loader as a restartable stream of landed lines.

Each micro-batch holds newly arrived lines. Lines of objects in the given
``loaded_files`` are skipped, and so are those of an object that was loaded
before and has been rewritten since. The rest are parsed and appended, with their
objects' markers, to the raw change log. An object whose lines arrive in two
batches is loaded from both. Rows of streamed objects rank by key and line, so the
result is the same as applying the objects in key order whatever batches
they arrived in; a replayed batch appends identical rows, which change
nothing but ``loaded_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.events import ts_literal
from eventide.plans.loader import RawTable, log_rows
from eventide.sources.landing import new_objects
from eventide.streaming.common import run_available

STREAM_BATCH = "0" * 19 + "1"


def stream_load(spark: SparkSession, lines_stream: DataFrame, base_loaded: DataFrame, raw: RawTable,
                checkpoint: str) -> None:
    """Run the streaming loader over every available object, then stop."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        found = new_objects(batch, base_loaded)
        first = raw.log.rows().where("kind = 'object'").select(F.col("ingested_file").alias("file_key"), F.col("landed_at").alias("first"))
        rewritten = found.join(first, "file_key").where(~F.col("first").eqNullSafe(F.col("landed_at"))).select("file_key")
        objects = found.join(rewritten, "file_key", "left_anti").withColumn("loaded_at", ts_literal(now))
        raw.log.append(log_rows(batch, objects), STREAM_BATCH)

    run_available(lines_stream, apply, checkpoint)


def stream_raw_table(spark: SparkSession, root: str) -> RawTable:
    """A raw table whose streamed rows rank by object key and line."""
    return RawTable(spark, root, order=["ingested_file", "line_no", "loaded_at"])
