"""Runnable jobs over a folder of input tables.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir``
holds ``landed_lines``, ``loaded_files``, ``feed_events`` and
``suppressed_users`` as Parquet, runs one job or report with its default
parameters, and returns the result as a DataFrame. Jobs that write keep
their files in a fresh folder under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from eventide.config import DEFAULT_PREFIX, DEFAULT_WEIGHTS, Params, rules_from_weights
from eventide.functions.ids import id_number
from eventide.functions.places import numbered
from eventide.functions.text import under_prefix
from eventide.operators import audiences as aud
from eventide.operators import activity, landing_checks, periods, propensity, quality, segments, targeting, totals
from eventide.operators import audience_history as audience_history_op
from eventide.operators import reports
from eventide.operators.events import enrich_events, flatten_payload, stage_events, ts_literal
from eventide.plans import build as build_ops
from eventide.plans.build import (
    MART_TABLES,
    MODEL_TABLES,
    ROW_COUNT_SCHEMA,
    ModelLogs,
    full_build,
    incremental_build,
)
from eventide.operators import feed as feed_ops
from eventide.plans.erasure import erase_opted_out_users as erase_users
from eventide.plans.fact_upkeep import FactUpkeep, event_writes
from eventide.plans.ingest import LandingZone, ingest_polls, land_new_events
from eventide.plans.loader import BASE_BATCH, RawTable, load_in_steps, load_landing, pending_objects
from eventide.plans.model import EventModel
from eventide.plans.recovery import recover_skipped_events as recover_events
from eventide.plans.replay import replay_window
from eventide.plans.storage import TableStore
from eventide.session import new_run_dir, shared_dir
from eventide.sources import landing
from eventide.sources.suppression import load_suppression_list
from eventide.sources.tables import FEED_EVENTS, LANDED_LINES, Inputs
from eventide.streaming.common import file_stream
from eventide.streaming.ingest_stream import stream_ingest
from eventide.streaming.load_stream import stream_load, stream_raw_table
from eventide.streaming.model_stream import (
    current_enriched,
    enriched_log,
    hourly_log,
    stream_enrich,
    stream_hourly_counts,
    stream_user_totals,
    user_totals_log,
)
from eventide.streaming.session_stream import current_sessions, sessions_log, stream_user_sessions


def _model(spark: SparkSession, tables_dir: str, params: Params = Params(),
           materialize: bool = False) -> EventModel:
    model = EventModel.from_inputs(Inputs.from_folder(spark, tables_dir), params)
    if materialize:
        shared_dir(spark)
        model = model.materialized()
    return model


def _marts_model(spark: SparkSession, tables_dir: str, params: Params = Params()) -> EventModel:
    """For queries that read two or more marts: enriched events checkpointed once."""
    shared_dir(spark)
    return EventModel.from_inputs(Inputs.from_folder(spark, tables_dir), params).marts_only()


# -- landing zone -------------------------------------------------------------

def scan_ndjson(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.scan_ndjson(Inputs.from_folder(spark, tables_dir).landed_lines)


def load_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs.from_folder(spark, tables_dir)
    return landing.load_new_files(i.landed_lines, i.loaded_files)


def load_suppression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_suppression_list(Inputs.from_folder(spark, tables_dir).suppressed_users)


# -- events -------------------------------------------------------------------

def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).raw_lines


def upsert_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).raw


def stg_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).stg


def int_events_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).enriched


# -- marts and audiences --------------------------------------------------------

def dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_users


def dim_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_repos


def dim_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_event_types


def fct_user_repo_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).fact


def user_window_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).window_activity


def suppress_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return aud.suppress_users(m.dim_users, m.suppression)


def aud_high_intent_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _marts_model(spark, tables_dir).aud_high_intent_users


def aud_newly_engaged_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).aud_newly_engaged_users


SWEEP_SCORE_THRESHOLDS = (5, 10, 15, 20, 25, 30)
SWEEP_MEANINGFUL_THRESHOLDS = (1, 2, 3, 5, 8, 13)


def high_intent_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts_model(spark, tables_dir)
    return aud.high_intent_threshold_sweep(
        m.fact, m.dim_users, m.suppression, m.params.as_of, m.params.audience_window_days,
        SWEEP_SCORE_THRESHOLDS, SWEEP_MEANINGFUL_THRESHOLDS)


# -- reports ----------------------------------------------------------------------

def daily_event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_event_totals(_model(spark, tables_dir).fact)


def top_users_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts_model(spark, tables_dir)
    return reports.top_users_by_score(m.fact, m.dim_users)


def top_repos_by_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts_model(spark, tables_dir)
    return reports.top_repos_by_events(m.fact, m.dim_repos)


# -- data checks -------------------------------------------------------------------

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(_model(spark, tables_dir, materialize=True).checked_tables())


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_model(spark, tables_dir, materialize=True).checked_tables())


def check_unique_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique_grain(_model(spark, tables_dir).fact)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_relationships(_model(spark, tables_dir, materialize=True).checked_tables())


def check_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshness of the raw table as it stands before a new load: only the
    objects already in the loader's checkpoint."""
    i = Inputs.from_folder(spark, tables_dir)
    params = Params()
    prior = EventModel(landing.loaded_lines(i.landed_lines, i.loaded_files), i.loaded_files,
                       i.suppressed_users, params)
    return quality.check_freshness(prior.raw, params.as_of)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the models and read back the report written before they were published."""
    i = Inputs.from_folder(spark, tables_dir)
    store = TableStore(spark, f"{new_run_dir(spark, 'checks')}/tables")
    full_build(spark, store, EventModel.from_inputs(i).raw, i.suppressed_users)
    return store.read("quality_report")


# -- landing zone diagnostics --------------------------------------------------------

def validate_landed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_checks.validate_landed_objects(Inputs.from_folder(spark, tables_dir).landed_lines)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the bad lines to a table of their own, and read it back."""
    bad = landing_checks.quarantine_bad_lines(Inputs.from_folder(spark, tables_dir).landed_lines)
    return TableStore(spark, new_run_dir(spark, "quarantine")).publish("quarantined_lines", bad).read(spark)


def redelivered_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_checks.redelivered_events(Inputs.from_folder(spark, tables_dir).landed_lines)


def ingest_cursor_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_checks.ingest_cursor_state(Inputs.from_folder(spark, tables_dir).landed_lines)


def checkpoint_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs.from_folder(spark, tables_dir)
    return landing_checks.checkpoint_reconcile(i.landed_lines, i.loaded_files)


def late_landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_checks.late_landed_events(Inputs.from_folder(spark, tables_dir).landed_lines)


def landing_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_checks.landing_lag_quantiles(Inputs.from_folder(spark, tables_dir).landed_lines)


def trace_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs.from_folder(spark, tables_dir)
    return landing_checks.trace_landed_lines(i.landed_lines, i.loaded_files, Params().as_of)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the loader and read back what it recorded with the load."""
    i = Inputs.from_folder(spark, tables_dir)
    raw = RawTable(spark, f"{new_run_dir(spark, 'load')}/raw")
    return raw.audit(load_landing(i.landed_lines, i.loaded_files, raw, Params().as_of))


# -- activity analytics ----------------------------------------------------------------

def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_active_users(_model(spark, tables_dir).enriched)


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rolling_active_users(_model(spark, tables_dir).enriched)


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts_model(spark, tables_dir)
    return activity.user_retention_cohorts(m.enriched, m.dim_users)


def repo_daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.repo_daily_engagement(_model(spark, tables_dir).fact)


def org_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.org_daily_activity(_model(spark, tables_dir).enriched)


def event_type_daily_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.event_type_daily_mix(_model(spark, tables_dir).enriched)


def bot_activity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.bot_activity_share(_model(spark, tables_dir).enriched)


def user_login_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.user_login_history(_model(spark, tables_dir).enriched)


def repo_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.repo_name_history(_model(spark, tables_dir).enriched)


def repo_name_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.repo_name_periods(_model(spark, tables_dir).enriched)


def engagement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.engagement_totals(_model(spark, tables_dir).enriched)


def campaign_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily user summaries, then answer every period from them alone."""
    store = TableStore(spark, f"{new_run_dir(spark, 'reach')}/tables")
    return totals.campaign_reach(store.publish(
        "daily_user_sketches", totals.daily_user_sketches(_model(spark, tables_dir).enriched)).read(spark))


def user_engagement_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts_model(spark, tables_dir)
    return activity.user_engagement_profile(m.dim_users, m.fact, m.window_activity,
                                            m.aud_high_intent_users, m.aud_newly_engaged_users,
                                            m.suppression)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_daily_active_users(_model(spark, tables_dir).enriched)


def approx_top_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_top_repos(_model(spark, tables_dir).enriched)


def sample_events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return activity.sample_events_by_type(_model(spark, tables_dir).enriched)


# -- audience what-ifs -------------------------------------------------------------------

AUDIENCE_CHANGES_FROM = dt.datetime(2026, 10, 26, 6, 0, 0, tzinfo=dt.timezone.utc)
HISTORY_FIRST_RUN = dt.date(2026, 10, 3)
HISTORY_LAST_RUN = dt.date(2026, 11, 1)


def _audiences(m: EventModel) -> dict[str, DataFrame]:
    return {"high_intent": m.aud_high_intent_users, "newly_engaged": m.aud_newly_engaged_users}


def audience_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts_model(spark, tables_dir)
    before = m.with_params(m.params.with_(as_of=AUDIENCE_CHANGES_FROM))
    return aud.audience_changes(_audiences(before), _audiences(m))


def suppression_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts_model(spark, tables_dir)
    candidates = {
        "high_intent": aud.high_intent_candidates(m.fact, m.dim_users, m.params),
        "newly_engaged": aud.newly_engaged_candidates(m.dim_users, m.params),
    }
    return aud.suppression_impact(candidates, m.suppression)


def audience_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return audience_history_op.audience_history(m.enriched, m.suppression, m.params,
                                                HISTORY_FIRST_RUN, HISTORY_LAST_RUN)


RECOMMEND_CUTOFF = dt.datetime(2026, 10, 12, tzinfo=dt.timezone.utc)


def entry_repo_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts_model(spark, tables_dir)
    return targeting.entry_repo_conversion(m.enriched, m.suppression, m.params)


def recommend_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _marts_model(spark, tables_dir)
    return targeting.recommend_repos(m.enriched, m.suppression, RECOMMEND_CUTOFF)


# -- loader and model builds (these write under the shared folder) --------------------

def _prior_raw(i: Inputs, params: Params) -> DataFrame:
    """The raw table as the earlier loads left it: the objects in the checkpoint."""
    prior = EventModel(landing.loaded_lines(i.landed_lines, i.loaded_files), i.loaded_files,
                       i.suppressed_users, params)
    return prior.raw


def _loaded_raw(spark: SparkSession, i: Inputs, params: Params, root: str) -> RawTable:
    raw = RawTable(spark, f"{root}/raw")
    raw.seed_loads(i.landed_lines, i.loaded_files)
    load_landing(i.landed_lines, i.loaded_files, raw, params.as_of)
    return raw


def load_landing_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs.from_folder(spark, tables_dir)
    return _loaded_raw(spark, i, Params(), new_run_dir(spark, "load")).current()


def resume_interrupted_load(spark: SparkSession, tables_dir: str, parts: int = 4, stopped_after: int = 2) -> DataFrame:
    """A load in ``parts`` commits by object key that stopped after some of them, then run again to the end."""
    i = Inputs.from_folder(spark, tables_dir)
    root = new_run_dir(spark, "load")
    raw = RawTable(spark, f"{root}/raw")
    raw.seed_loads(i.landed_lines, i.loaded_files)
    for stop in (stopped_after, None):
        pending = numbered(pending_objects(i.landed_lines, i.loaded_files, raw), "place", "file_key")
        part = F.floor((F.col("place") - 1) * parts / pending.agg(F.count("*")).scalar()).cast("string")
        objects = pending.select(
            "file_key", "event_count", "landed_at", ts_literal(Params().as_of).alias("loaded_at"), part.alias("step"))
        load_in_steps(i.landed_lines, objects, raw, root, stop_after=stop)
    return raw.current()


def _objects_by_load(i: Inputs, as_of: dt.datetime) -> DataFrame:
    """Every landed object with its load time and its load's date; those never loaded come last, at ``as_of``."""
    recorded = i.loaded_files.select("file_key", "loaded_at")
    return landing.landed_objects(i.landed_lines).join(recorded, "file_key", "left").select(
        "file_key", "event_count", "landed_at", F.coalesce("loaded_at", ts_literal(as_of)).alias("loaded_at"),
        F.coalesce(F.to_date("loaded_at").cast("string"), F.lit("pending")).alias("step"))


def compact_raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw log load by load, compact it, and read its stored rows as they lie."""
    i = Inputs.from_folder(spark, tables_dir)
    root = new_run_dir(spark, "compact")
    raw = RawTable(spark, f"{root}/raw")
    load_in_steps(i.landed_lines, _objects_by_load(i, Params().as_of), raw, root)
    raw.compact()
    return flatten_payload(raw.log.rows().where(F.col("kind") == "event"))


def build_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs.from_folder(spark, tables_dir)
    params = Params()
    root = new_run_dir(spark, "build")
    raw = _loaded_raw(spark, i, params, root).current()
    built = full_build(spark, TableStore(spark, f"{root}/tables"), raw, i.suppressed_users, params)
    return built.row_counts(spark, MODEL_TABLES)


def materialize_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs.from_folder(spark, tables_dir)
    params = Params()
    root = new_run_dir(spark, "marts")
    store = TableStore(spark, f"{root}/tables")
    raw = _loaded_raw(spark, i, params, root).current()
    full_build(spark, store, raw, i.suppressed_users, params)
    rows = [(name, int(store.register(name).count())) for name in MART_TABLES]
    return spark.createDataFrame(rows, ROW_COUNT_SCHEMA)


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs.from_folder(spark, tables_dir)
    params = Params()
    root = new_run_dir(spark, "refresh")
    raw = RawTable(spark, f"{root}/raw")
    seeded = raw.seed(_prior_raw(i, params))
    logs = ModelLogs(spark, f"{root}/model")
    logs.merge(seeded, BASE_BATCH, params)
    load_landing(i.landed_lines, i.loaded_files, raw, params.as_of)
    built = incremental_build(spark, TableStore(spark, f"{root}/tables"), raw, i.suppressed_users, logs, params)
    return built.row_counts(spark, MODEL_TABLES)


def _backfill(spark: SparkSession, tables_dir: str, margin: dt.timedelta | None) -> DataFrame:
    """Replay every load in date order; each run merges the raw rows loaded
    since the newest merged load time less ``margin``, or only its own."""
    i = Inputs.from_folder(spark, tables_dir)
    params = Params()
    root = new_run_dir(spark, "backfill")
    raw = RawTable(spark, f"{root}/raw")
    logs = ModelLogs(spark, f"{root}/model")
    loads: list[tuple[str, dt.datetime]] = []

    def merge(label: str, newest: dt.datetime) -> None:
        revisit = margin is not None and bool(loads)
        cutoff = F.lit(loads[-1][1] - margin) if revisit else None
        loads.append((label, newest))
        first = next(load for load, last in loads if last >= loads[-2][1] - margin) if revisit else label
        writes = raw.log.rows(since=first).where(F.col("kind") == "event")
        logs.merge_writes(writes.where(F.col("loaded_at") >= cutoff) if revisit else writes, label, params, since=cutoff)

    load_in_steps(i.landed_lines, _objects_by_load(i, params.as_of), raw, root, after_step=merge)
    return logs.enriched()


REPLAY_FROM = dt.datetime(2026, 9, 14, tzinfo=dt.timezone.utc)
REPLAY_TO = dt.datetime(2026, 9, 21, tzinfo=dt.timezone.utc)
REPLAY_AT = dt.datetime(2026, 11, 3, 6, 0, 0, tzinfo=dt.timezone.utc)


def replay_landing_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a week of landed objects again, rebuild the models, and read the staging table."""
    i = Inputs.from_folder(spark, tables_dir)
    params = Params()
    root = new_run_dir(spark, "replay")
    sourced = i.landed_lines.where(under_prefix(F.col("file_key"), DEFAULT_PREFIX))
    raw = _loaded_raw(spark, replace(i, landed_lines=sourced), params, root)
    logs = ModelLogs(spark, f"{root}/model")
    logs.merge(raw.current(), BASE_BATCH, params)
    built = replay_window(spark, TableStore(spark, f"{root}/tables"), i.landed_lines, raw, logs, i.suppressed_users,
                          REPLAY_FROM, REPLAY_TO, REPLAY_AT, params)
    return built.tables["stg_raw_events"]


def erase_opted_out_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the users who opted out everywhere, and read the landing zone that remains."""
    i = Inputs.from_folder(spark, tables_dir)
    store = TableStore(spark, f"{new_run_dir(spark, 'erase')}/tables")
    landed = erase_users(spark, store, i.landed_lines, i.loaded_files, i.suppressed_users)
    return landed.select("file_key", "line_no", "line")


def daily_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the loads; each run also revisits the days of the backfill margin."""
    return _backfill(spark, tables_dir, dt.timedelta(days=Params().incremental_backfill_days))


def daily_backfill_small(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the loads; each run merges only what it loaded."""
    return _backfill(spark, tables_dir, None)


def fact_changes_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up with all recorded loads at once, then apply the new one, and read the fact's changes by load."""
    i = Inputs.from_folder(spark, tables_dir)
    root = new_run_dir(spark, "upkeep")
    event_writes(i.landed_lines, i.loaded_files).write.parquet(f"{root}/writes")
    writes = spark.read.parquet(f"{root}/writes")
    newest = i.loaded_files.select(F.count_distinct(F.to_date("loaded_at")) + 1).scalar()
    upkeep = FactUpkeep(spark, f"{root}/model")
    recorded = upkeep.apply(writes.where(F.col("run_no") < newest))
    return recorded.unionByName(upkeep.apply(writes.where(F.col("run_no") == newest)))


# Scoring rules for the rescoring run: push events weigh 2 instead of 3, and
# pull-request reviews become meaningful with weight 4.
RESCORE_WEIGHTS = {**DEFAULT_WEIGHTS, "PUSHEVENT": 2, "PULLREQUESTREVIEWEVENT": 4}


def rescore_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs.from_folder(spark, tables_dir)
    params = Params(rules=rules_from_weights(RESCORE_WEIGHTS))
    root = new_run_dir(spark, "rescore")
    raw = _loaded_raw(spark, i, params, root).current()
    built = full_build(spark, TableStore(spark, f"{root}/tables"), raw, i.suppressed_users, params)
    return built.tables["fct_user_repo_engagement"]


# -- feed and ingest -----------------------------------------------------------------------

def ingest_new_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the feed events past the stored cursor and store the next one; the first cursor comes from the landing zone."""
    i = Inputs.from_folder(spark, tables_dir)
    return select_new_events(i, TableStore(spark, new_run_dir(spark, "cursor")))


def select_new_events(i: Inputs, store: TableStore) -> DataFrame:
    """Feed events past the cursor that ``store`` keeps. Without new events the cursor stays."""
    if store.has("ingest_cursor"):
        cursor = store.read("ingest_cursor").select(id_number(F.col("cursor"))).scalar()
    else:
        cursor = feed_ops.landed_cursor(i.landed_lines)
    new = store.publish("new_events", feed_ops.ingest_new_events(i.feed_events, cursor)).read(i.spark)
    newest = new.where("is_newest").select(F.col("event_id").alias("cursor"))
    if not newest.isEmpty():
        store.publish("ingest_cursor", newest)
    return new


def feed_poll_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs.from_folder(spark, tables_dir)
    return feed_ops.feed_poll_overlap(i.feed_events, i.landed_lines)


def land_ndjson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the new feed events as NDJSON objects and read the written lines back."""
    i = Inputs.from_folder(spark, tables_dir)
    zone = LandingZone(spark, new_run_dir(spark, "landing"))
    new_events = feed_ops.ingest_new_events(i.feed_events, feed_ops.landed_cursor(i.landed_lines))
    land_new_events(new_events, i.feed_events, zone)
    return zone.lines().select("file_key", "line_no", "line")


def ingest_feed_to_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly ingest over the feed; the written objects read back as
    ``file_key, line_no, event_id``."""
    i = Inputs.from_folder(spark, tables_dir)
    zone = LandingZone(spark, new_run_dir(spark, "ingest"))
    ingest_polls(i.feed_events, i.landed_lines, zone)
    written = zone.lines()
    return landing.parsed_event_lines(written, prefix="").select(
        "file_key", "line_no", F.col("fields")["id"].alias("event_id"))


def feed_to_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From API polls to fresh audiences: ingest, load and model, one after the other."""
    return run_feed_to_audiences(Inputs.from_folder(spark, tables_dir), new_run_dir(spark, "daily"))


def run_feed_to_audiences(i: Inputs, root: str, params: Params = Params()) -> DataFrame:
    """Land the new events of the polls as NDJSON files, load those files into
    the raw table, rebuild the models, and return both audiences.

    All tables stay under ``root``; a later run there takes only what is new.
    """
    spark = i.spark
    zone, raw = LandingZone(spark, f"{root}/landing"), RawTable(spark, f"{root}/raw")
    if not raw.log.batches():
        raw.seed_loads(i.landed_lines, i.loaded_files)
    landed = i.landed_lines.unionByName(zone.lines())
    ingest_polls(i.feed_events, landed, zone)
    load_landing(i.landed_lines.unionByName(zone.new_lines(raw.loaded_objects())), i.loaded_files, raw, params.as_of)
    built = full_build(spark, TableStore(spark, f"{root}/tables"), raw.current(), i.suppressed_users, params).tables
    users = built["dim_users"].select("user_id", "user_login", "first_event_ts", "last_event_ts")
    members = built["aud_high_intent_users"].select(F.lit("high_intent").alias("audience"), F.col("user_id").alias("id")).unionByName(
        built["aud_newly_engaged_users"].select(F.lit("newly_engaged").alias("audience"), F.col("user_id").alias("id")))
    return members.join(users, F.col("id").eqNullSafe(F.col("user_id"))).select("audience", *users.columns)


def recover_skipped_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly ingest, then land, load and model the polled events that it skipped."""
    i = Inputs.from_folder(spark, tables_dir)
    root = new_run_dir(spark, "recovery")
    zone, raw = LandingZone(spark, f"{root}/landing"), RawTable(spark, f"{root}/raw")
    ingest_polls(i.feed_events, i.landed_lines, zone)
    raw.seed_loads(i.landed_lines, i.loaded_files)
    return recover_events(i, zone, raw, TableStore(spark, f"{root}/tables"))


# -- streaming jobs (run with availableNow, then read their tables back) --------------------

def stream_load_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing zone's lines into the raw table, then read it back."""
    i = Inputs.from_folder(spark, tables_dir)
    params = Params()
    root = new_run_dir(spark, "stream-load")
    raw = stream_raw_table(spark, f"{root}/raw")
    raw.seed(_prior_raw(i, params))
    lines = file_stream(spark, f"{tables_dir}/landed_lines.parquet", LANDED_LINES)
    stream_load(spark, lines, i.loaded_files, raw, f"{root}/checkpoint")
    return raw.current()


def stream_ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed's polls into the landing zone, then read the written lines back."""
    i = Inputs.from_folder(spark, tables_dir)
    root = new_run_dir(spark, "stream-ingest")
    zone = LandingZone(spark, f"{root}/landing")
    polls = file_stream(spark, f"{tables_dir}/feed_events.parquet", FEED_EVENTS)
    stream_ingest(polls, i.landed_lines, zone, f"{root}/checkpoint")
    return landing.parsed_event_lines(zone.lines(), prefix="").select(
        "file_key", "line_no", F.col("fields")["id"].alias("event_id"))


def _enriched_stream(spark: SparkSession, i: Inputs, root: str, batches: int = 4) -> DataFrame:
    """Write the enriched events as files and stream them in a few batches.

    The number of files grows with the events, so a task never reads more than
    a file's worth. Every writing task deals its events over ``batches`` parts,
    so that even a small table arrives in several batches.
    """
    path = f"{root}/enriched"
    part = F.pmod(F.xxhash64("event_id"), F.lit(batches)).cast("int")
    EventModel.from_inputs(i).enriched.withColumn("part", part).write.partitionBy("part").parquet(path)
    written = spark.read.parquet(path)
    return file_stream(spark, path, written.schema, files_per_batch=max(1, math.ceil(len(written.inputFiles()) / batches)), partitioned=True)


def stream_enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landing zone, stream the raw table's changes through cleaning
    and scoring, then read the enriched table back."""
    i = Inputs.from_folder(spark, tables_dir)
    root = new_run_dir(spark, "stream-enrich")
    raw = _loaded_raw(spark, i, Params(), root)
    changes = file_stream(spark, raw.log.root, raw.log.rows().schema, files_per_batch=2, partitioned=True)
    log = enriched_log(spark, f"{root}/enriched-log")
    stream_enrich(spark, changes, log, f"{root}/checkpoint")
    return current_enriched(log)


def stream_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs.from_folder(spark, tables_dir)
    root = new_run_dir(spark, "stream-users")
    source = _enriched_stream(spark, i, root)
    log = user_totals_log(spark, f"{root}/totals")
    stream_user_totals(source, log, f"{root}/checkpoint")
    return log.current()


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs.from_folder(spark, tables_dir)
    root = new_run_dir(spark, "stream-sessions")
    source = _enriched_stream(spark, i, root)
    log = sessions_log(spark, f"{root}/sessions")
    stream_user_sessions(source, log, f"{root}/checkpoint")
    return current_sessions(log)


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs.from_folder(spark, tables_dir)
    root = new_run_dir(spark, "stream-hourly")
    source = _enriched_stream(spark, i, root)
    log = hourly_log(spark, f"{root}/hourly")
    stream_hourly_counts(source, log, f"{root}/checkpoint")
    return log.current()


# -- incremental model steps, as pure DataFrame plans ----------------------------------------

def _prior_model(i: Inputs, params: Params) -> EventModel:
    """The model as the earlier loads left it: only the objects in the checkpoint."""
    return EventModel(landing.loaded_lines(i.landed_lines, i.loaded_files), i.loaded_files,
                      i.suppressed_users, params)


def incremental_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs.from_folder(spark, tables_dir)
    params = Params()
    source = EventModel.from_inputs(i, params).raw
    return build_ops.incremental_window(source, _prior_model(i, params).enriched,
                                        params.incremental_backfill_days)


def incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs.from_folder(spark, tables_dir)
    params = Params()
    target = _prior_model(i, params).enriched
    window = build_ops.incremental_window(EventModel.from_inputs(i, params).raw, target,
                                          params.incremental_backfill_days)
    delta = enrich_events(stage_events(window, drop_null_ids=False), params.rules, drop_null_ids=False)
    return build_ops.merge_by_key(target, delta)


def sync_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a delta that lost ``ingested_file`` and gained ``org_login``."""
    i = Inputs.from_folder(spark, tables_dir)
    params = Params()
    prior = _prior_model(i, params)
    window = build_ops.incremental_window(EventModel.from_inputs(i, params).raw, prior.enriched,
                                          params.incremental_backfill_days)
    delta = stage_events(window, extra={"org_login": lambda f: f["org"]["login"]},
                         drop_null_ids=False).drop("ingested_file")
    return build_ops.merge_by_key(prior.stg, delta)


def high_intent_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir, materialize=True)
    return propensity.high_intent_propensity(m.fact, m.dim_users, m.suppression, m.params)


def segment_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five behaviour segments of the users who may be targeted."""
    m = _model(spark, tables_dir)
    measures = segments.user_measures(m.fact, m.suppression, m.params.as_of).checkpoint()
    return segments.segment_users(measures)
