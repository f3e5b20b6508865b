"""Keeps the engagement fact and the dimensions current by what each load changed.

What an event adds to the fact is kept in a table of its own, without the
event's text. A load that writes an event again takes the earlier part back and
adds the new one, maybe to another fact row. Only fact rows and dimension rows
that a load touches are read and written. Loads may be applied one by one or
several at once; the changes of each are the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.config import Params
from eventide.operators import marts
from eventide.operators.events import enrich_events, stage_events, stamped_lines
from eventide.operators.marts import FACT_KEYS
from eventide.plans.storage import ChangeLog, new_version

MEASURES = ["events_count", "meaningful_events_count", "engagement_score"]
PART_COLUMNS = ["event_ts", "event_date", "user_id", "user_login", "repo_id", "repo_source", "event_type",
                "is_meaningful_action", "action_weight"]


def event_writes(lines: DataFrame, loaded_files: DataFrame, params: Params = Params()) -> DataFrame:
    """``event_id, run_no`` and the model columns: the last write of each event in each load.

    Loads are numbered from 1: one for each date in ``loaded_files``, also if
    its objects are gone, then one at ``params.as_of`` for all other objects.
    """
    days = loaded_files.select(F.to_date("loaded_at").alias("day")).where("day is not null").distinct()
    runs = days.select("day", F.row_number().over(Window.orderBy("day")).alias("recorded"))  # one row a date
    rows = stamped_lines(lines, loaded_files, params.as_of, prefix="").select(
        F.col("fields")["id"].alias("event_id"), F.col("event").alias("payload"), F.col("file_key").alias("ingested_file"),
        "loaded_at", "write_order")
    parts = enrich_events(stage_events(rows, carry=("write_order",)), params.rules, carry=("write_order",))
    day = F.when(F.col("write_order.pending") == 0, F.to_date("loaded_at"))
    run = F.coalesce("recorded", days.agg(F.count("*") + 1).scalar()).cast("int")
    return parts.join(runs, day == F.col("day"), "left").groupBy("event_id", run.alias("run_no")).agg(
        F.max_by(F.struct(*PART_COLUMNS), "write_order").alias("last")).select("event_id", "run_no", "last.*")


class FactUpkeep:
    """The fact, the dimensions and the events' parts as change logs under one folder."""

    def __init__(self, spark: SparkSession, root: str, params: Params = Params()):
        self.spark, self.root, self.params = spark, root, params
        none = enrich_events(stage_events(spark.createDataFrame(
            [], "event_id string, payload string, ingested_file string, loaded_at timestamp")))
        log = lambda name, key, schema: ChangeLog(spark, f"{root}/{name}", key, [], schema)
        self.parts = log("event_parts", "event_id", none.select("event_id", *PART_COLUMNS).schema)
        self.fact_rows = log("fact", FACT_KEYS, marts.fct_user_repo_engagement(none, params.as_of).drop("transformed_at").schema)
        #: name: (the table as a function of events, its key)
        self.dimensions = {"dim_users": (marts.dim_users, ["user_id"]), "dim_event_types": (marts.dim_event_types, ["event_type"]),
                           "dim_repos": (marts.dim_repos, ["repo_id", "repo_source"])}
        # A missing user is a row of its own, so the key is a text that is never null.
        self.dimension_rows = {
            name: log(name, "row_key", T.StructType([T.StructField("row_key", T.StringType()), *build(none).schema, T.StructField("gone", T.BooleanType())]))
            for name, (build, _) in self.dimensions.items()}

    def _current(self, log: ChangeLog) -> DataFrame:
        """The log's table by the runs that finished: those that wrote the events' parts, which come last."""
        return log.resolve(log.rows().where(F.col("batch").isin(self.parts.labels())))

    def fact(self) -> DataFrame:
        """The fact as it stands, without its build time."""
        return self._current(self.fact_rows).where("events_count > 0")

    def dimension(self, name: str) -> DataFrame:
        return self._current(self.dimension_rows[name]).where("not gone").drop("row_key", "gone")

    def apply(self, writes: DataFrame) -> DataFrame:
        """Bring all tables up to date with the writes of one or more loads, and
        return the fact rows that each load changed.

        Applying the same loads again changes nothing, and a run that stops
        half-way leaves the tables as they were.
        """
        label = new_version()
        touched = self.parts.current().join(writes.select("event_id").distinct(), "event_id", "left_semi")
        history = writes.unionByName(touched.withColumn("run_no", F.lit(0))).withColumn("part", F.struct(*PART_COLUMNS))
        order = Window.partitionBy("event_id").orderBy("run_no")
        steps = history.withColumn("earlier", F.lag("part").over(order)).where("run_no > 0").select(
            "event_id", "run_no", F.explode(F.array(
                F.struct(F.col("part"), F.lit(1).alias("sign")), F.struct(F.col("earlier").alias("part"), F.lit(-1).alias("sign")))).alias("s"))
        path = f"{self.root}/steps/{label}"
        steps.where("s.part is not null").select("event_id", "run_no", "s.part.*", "s.sign").write.parquet(path)
        steps = self.spark.read.parquet(path)

        changes = self._fact_changes(steps)
        changes.write.parquet(f"{self.root}/changes/{label}")
        changes = self.spark.read.parquet(f"{self.root}/changes/{label}")
        last = changes.groupBy(*FACT_KEYS).agg(F.max_by(F.struct(*MEASURES), "run_no").alias("m")).select(*FACT_KEYS, "m.*")
        self.fact_rows.append(last.fillna(0, MEASURES), label)
        newest = steps.where("sign > 0").groupBy("event_id").agg(F.max_by(F.struct(*PART_COLUMNS), "run_no").alias("p"))
        newest = newest.select("event_id", "p.*")
        events = self.parts.current().join(newest, "event_id", "left_anti").unionByName(newest)
        for name, (build, key) in self.dimensions.items():
            row_key = F.to_json(F.struct(*key)).alias("row_key")
            keys = steps.select(row_key).distinct()
            rows = build(events.join(keys, F.to_json(F.struct(*key)) == F.col("row_key"), "left_semi")).select(
                row_key, "*", F.lit(False).alias("gone"))
            self.dimension_rows[name].append(keys.join(rows, "row_key", "left").fillna(True, "gone"), label)
        self.parts.append(newest, label)
        return changes

    def _fact_changes(self, steps: DataFrame) -> DataFrame:
        sign = F.col("sign").cast("bigint")
        moved = steps.dropna(subset=FACT_KEYS).groupBy("run_no", *FACT_KEYS).agg(
            F.sum(sign).alias("events_count"), F.sum(sign * F.col("is_meaningful_action").cast("int")).alias("meaningful_events_count"),
            F.sum(sign * F.col("action_weight")).alias("engagement_score"))
        moved = moved.where(" or ".join(f"{m} <> 0" for m in MEASURES))
        before = self.fact().join(moved.select(*FACT_KEYS).distinct(), FACT_KEYS, "left_semi").withColumn("run_no", F.lit(0))
        upto = Window.partitionBy(*FACT_KEYS).orderBy("run_no")
        after = moved.unionByName(before).select("run_no", *FACT_KEYS, F.col("events_count").alias("moved"), *[F.sum(m).over(upto).alias(m) for m in MEASURES])
        removed = F.col("events_count") == 0
        change = F.when(removed, "removed").when(F.col("events_count") == F.col("moved"), "added").otherwise("changed")
        return after.where("run_no > 0").select(
            "run_no", *FACT_KEYS, change.alias("change"), *[F.when(~removed, F.col(m)).alias(m) for m in MEASURES])
