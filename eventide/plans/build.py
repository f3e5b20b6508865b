"""Model builds: staging, enrichment, marts and audiences, checked and published.

Each build writes the raw, staged and enriched events once, as shared rows, and reads them back,
so the four marts share one materialised input instead of recomputing the
JSON parsing. Marts and audiences are staged (written but not yet
visible), the data checks run over the staged data and the report is
written, and only then are the tables published together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.config import Params
from eventide.operators import audiences as aud
from eventide.operators import marts, quality
from eventide.operators.events import ENRICHED_COLUMNS, RAW_COLUMNS, STG_COLUMNS, enrich_events, stage_events
from eventide.plans.loader import RawTable
from eventide.plans.storage import ChangeLog, StagedTable, TableStore, new_version
from eventide.sources.suppression import load_suppression_list

MODEL_TABLES = [
    "stg_raw_events", "int_events_enriched", "dim_users", "dim_repos", "dim_event_types",
    "fct_user_repo_engagement", "aud_high_intent_users", "aud_newly_engaged_users",
]
MART_TABLES = MODEL_TABLES[2:]

# What the raw table has in common with the tables made from it; its other columns are text.
SHARED_COLUMNS = ["event_id", "payload", "ingested_file", "loaded_at"]
RAW_ROWS = "event_id string, payload string, ingested_file string, loaded_at timestamp"

# What a merged row keeps of its write: the load that wrote it and its line, and the
# load time from which its run revisited everything.
WRITE_COLUMNS = {"loaded_in": "string", "line_no": "int", "revisited_from": "timestamp"}

ROW_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


class ChecksFailed(RuntimeError):
    """Raised when a build is told to stop on failed error-level checks."""


@dataclass
class Build:
    """Tables of one build, read back from storage, and its check report."""

    tables: dict[str, DataFrame]
    report: DataFrame

    def row_counts(self, spark: SparkSession, names: list[str] | None = None) -> DataFrame:
        """``table_name, row_count`` of the built tables (Parquet footers make counts cheap)."""
        names = names or list(self.tables)
        rows = [(n, int(self.tables[n].count())) for n in names]
        return spark.createDataFrame(rows, ROW_COUNT_SCHEMA)


def build_marts(spark: SparkSession, store: TableStore, raw: DataFrame, stg: DataFrame,
                enriched: DataFrame, suppressed_users: DataFrame, params: Params,
                block_on_errors: bool = False) -> Build:
    """Stage the marts and audiences from read-back enriched events, check
    everything, write the report, then publish."""
    staged: list[StagedTable] = []

    def stage(name, df, partition_by=None):
        t = store.stage(name, df, partition_by)
        staged.append(t)
        return t.read(spark)

    seed = stage("seed_suppressed_users", load_suppression_list(suppressed_users))
    built = {
        "dim_users": stage("dim_users", marts.dim_users(enriched)),
        "dim_repos": stage("dim_repos", marts.dim_repos(enriched)),
        "dim_event_types": stage("dim_event_types", marts.dim_event_types(enriched)),
        "fct_user_repo_engagement": stage(
            "fct_user_repo_engagement", marts.fct_user_repo_engagement(enriched, params.as_of),
            partition_by=["event_date"]),
    }
    fact, users = built["fct_user_repo_engagement"], built["dim_users"]
    built["aud_high_intent_users"] = stage(
        "aud_high_intent_users", aud.aud_high_intent_users(fact, users, seed, params))
    built["aud_newly_engaged_users"] = stage(
        "aud_newly_engaged_users", aud.aud_newly_engaged_users(users, seed, params))
    checked = {"raw_events": raw, "seed_suppressed_users": seed, "stg_raw_events": stg,
               "int_events_enriched": enriched, **built}
    report = store.publish("quality_report", quality.quality_report(checked)).read(spark)
    if block_on_errors and quality.blocking_failures(report).limit(1).count() > 0:
        raise ChecksFailed("error-level data checks failed; marts not published")
    store.commit(staged)
    return Build({"stg_raw_events": stg, "int_events_enriched": enriched, **built}, report)


def full_build(spark: SparkSession, store: TableStore, raw: DataFrame, suppressed_users: DataFrame,
               params: Params = Params(), block_on_errors: bool = False) -> Build:
    """Rebuild every model table in full from a raw table without NULL ids.

    The raw, staging and enriched tables hold the same events, so a stored row
    has the columns of all three and its text is written once.
    """
    own = {c: f"raw_{c}" for c in RAW_COLUMNS if c not in SHARED_COLUMNS}
    carry = tuple(own.values())
    staged = stage_events(raw.withColumnsRenamed(own), drop_null_ids=False, carry=carry)
    rows = enrich_events(staged, params.rules, drop_null_ids=False, carry=("ingested_file", *carry))
    raw, stg, enriched = store.publish_shared("model_events", rows, {
        "raw_events": T.StructType([
            T.StructField(c, rows.schema[own.get(c, c)].dataType, metadata={"stored_as": own.get(c, c)}) for c in RAW_COLUMNS]),
        "stg_raw_events": T.StructType([rows.schema[c] for c in STG_COLUMNS]),
        "int_events_enriched": T.StructType([rows.schema[c] for c in ENRICHED_COLUMNS])})
    return build_marts(spark, store, raw, stg, enriched, suppressed_users, params, block_on_errors)


def merge_by_key(target: DataFrame, delta: DataFrame, key: str = "event_id") -> DataFrame:
    """Update matching keys, insert new ones, never delete.

    The target takes the delta's columns: columns the delta lacks are
    dropped, new ones are NULL in old rows, and changed types follow the
    delta.
    """
    cols = delta.columns
    dtypes = dict(delta.dtypes)
    kept = target.join(delta.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    aligned = kept.select(*[
        (F.col(c) if c in target.columns else F.lit(None)).cast(dtypes[c]).alias(c) for c in cols
    ])
    return aligned.unionByName(delta)


def window_cutoff(target: DataFrame, backfill_days: int):
    """Scalar: the target's newest ``loaded_at`` minus ``backfill_days``
    (1900-01-01 for an empty target)."""
    newest = target.agg(F.max("loaded_at")).scalar()
    return F.coalesce(newest - F.make_dt_interval(F.lit(int(backfill_days))),
                      F.lit("1900-01-01 00:00:00").cast("timestamp"))


def incremental_window(raw: DataFrame, target: DataFrame | None, backfill_days: int) -> DataFrame:
    """Raw rows an incremental run revisits: ``loaded_at`` at or after the
    target's newest ``loaded_at`` minus ``backfill_days``; all rows on a
    first run (no target); 1900-01-01 as the cut-off for an empty target."""
    if target is None:
        return raw
    return raw.where(F.col("loaded_at") >= window_cutoff(target, backfill_days))


class ModelLogs:
    """The staging and enriched tables of an incremental model, as one change log.

    A run appends only the events that it revisits; the latest row of each
    event id is the table. Both tables hold the same events and differ only in
    their columns, so a row has the columns of both and its text is stored once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = ChangeLog(spark, f"{root}/events", "event_id", ["loaded_in", "loaded_at", "ingested_file", "line_no"],
                             self._scored(spark.createDataFrame([], RAW_ROWS), Params()).schema)

    @staticmethod
    def _scored(raw: DataFrame, params: Params) -> DataFrame:
        raw = raw.withColumns({c: F.lit(None).cast(t) for c, t in WRITE_COLUMNS.items() if c not in raw.columns})
        staged = stage_events(raw, drop_null_ids=False, carry=tuple(WRITE_COLUMNS))
        return enrich_events(staged, params.rules, drop_null_ids=False, carry=("ingested_file", *WRITE_COLUMNS))

    def merge(self, window: DataFrame, label: str, params: Params) -> None:
        """Clean and score the revisited raw rows, one an event id, and merge them into both tables."""
        self.log.append(self._scored(window, params), label)

    def merge_writes(self, writes: DataFrame, label: str, params: Params, since: Column | None = None) -> None:
        """Clean and score rows of the raw log, and merge them into both tables.

        An event may have several writes; the last one wins on reading, so no text is sorted here.
        With ``since``, the rows must be all writes with that load time or a later one. They
        then replace the rows that earlier runs merged from these loads.
        """
        window = writes.withColumnRenamed("batch", "loaded_in")
        self.merge(window if since is None else window.withColumn("revisited_from", since), label, params)

    def merged_rows(self) -> DataFrame:
        """The merged rows, without those that a later run revisited and so replaced."""
        rows = self.log.rows()
        later = Window.orderBy("batch").rowsBetween(1, Window.unboundedFollowing)  # one row a run
        runs = rows.groupBy("batch").agg(F.max("revisited_from").alias("_from")).select(
            "batch", F.min("_from").over(later).alias("_replaced_from"))
        replaced = F.coalesce(F.col("loaded_at") >= F.col("_replaced_from"), F.lit(False))
        return rows.join(F.broadcast(runs), "batch").where(~replaced).select(*rows.columns)

    def _current(self) -> DataFrame:
        return self.log.resolve_rewritten(self.merged_rows()).drop(*WRITE_COLUMNS)

    def enriched(self) -> DataFrame:
        """The enriched table as it stands."""
        return self._current().select(*ENRICHED_COLUMNS)

    def publish(self, store: TableStore) -> tuple[DataFrame, DataFrame]:
        """Publish the staging and the enriched table, and read them back.

        The merged rows are written once; each table reads its own columns of them.
        """
        merged = self._current()
        stg, enriched = store.publish_shared("model_events", merged, {
            name: T.StructType([merged.schema[c] for c in columns])
            for name, columns in (("stg_raw_events", STG_COLUMNS), ("int_events_enriched", ENRICHED_COLUMNS))})
        return stg, enriched


def incremental_build(spark: SparkSession, store: TableStore, raw: RawTable, suppressed_users: DataFrame,
                      logs: ModelLogs, params: Params = Params(), block_on_errors: bool = False) -> Build:
    """Merge recently loaded raw rows into staging and enriched, then rebuild
    marts and audiences from the merged tables."""
    cutoff = window_cutoff(logs.log.rows(), params.incremental_backfill_days)
    logs.merge(raw.changed_since(cutoff), new_version(), params)
    return publish_merged(spark, store, raw, suppressed_users, logs, params, block_on_errors)


def publish_merged(spark: SparkSession, store: TableStore, raw: RawTable, suppressed_users: DataFrame,
                   logs: ModelLogs, params: Params = Params(), block_on_errors: bool = False) -> Build:
    """Publish the merged staging and enriched tables, and the marts and audiences rebuilt from them."""
    stg, enriched = logs.publish(store)
    return build_marts(spark, store, raw.marks(), stg, enriched, suppressed_users, params, block_on_errors)
