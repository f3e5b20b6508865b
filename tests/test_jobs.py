"""Laws of the writing and streaming jobs, and tolerance checks of the
approximate and sampled views."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from eventide import jobs
from eventide.config import Params
from eventide.operators import propensity
from eventide.plans.loader import RawTable, load_landing, log_rows, pending_objects
from eventide.plans.model import EventModel
from eventide.plans.storage import TableStore
from eventide.session import new_run_dir
from eventide.sources.landing import read_ndjson_objects, write_ndjson_objects
from eventide.sources.tables import Inputs, LANDED_LINES
from tests.conftest import tables_dir

SMALL = "sf0.001"


def rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def upserted(spark):
    return rows(jobs.upsert_raw_events(spark, tables_dir(SMALL)))


def test_loader_equals_upsert(spark, upserted):
    assert rows(jobs.load_landing_to_raw(spark, tables_dir(SMALL))) == upserted


def test_resumed_load_equals_upsert(spark, upserted):
    assert rows(jobs.resume_interrupted_load(spark, tables_dir(SMALL))) == upserted


def test_stream_load_equals_upsert_but_load_time(spark):
    d = tables_dir(SMALL)
    got = jobs.stream_load_landing(spark, d)
    want = jobs.upsert_raw_events(spark, d)
    assert rows(got, drop=("loaded_at",)) == rows(want, drop=("loaded_at",))


def test_streams_read_folders_of_parts(spark, upserted, scratch):
    d = tables_dir(SMALL)
    for name in ("landed_lines", "feed_events", "loaded_files", "suppressed_users"):
        spark.read.parquet(f"{d}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    loaded = jobs.stream_load_landing(spark, scratch).drop("loaded_at")
    assert rows(loaded) == rows(jobs.upsert_raw_events(spark, d).drop("loaded_at"))
    assert rows(jobs.load_landing_to_raw(spark, scratch)) == upserted
    assert rows(jobs.stream_ingest_feed(spark, scratch)) == rows(jobs.ingest_feed_to_landing(spark, d))


def test_half_written_batch_is_not_read(spark, upserted, scratch):
    i = Inputs.from_folder(spark, tables_dir(SMALL))
    raw = RawTable(spark, f"{scratch}/raw")
    partial = f"{raw.log.root}/batch=1.half"
    objects = pending_objects(i.landed_lines, i.loaded_files.limit(0), raw).withColumn("loaded_at", F.current_timestamp())
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    log_rows(i.landed_lines, objects).write.parquet(partial)
    spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert raw.current().count() == 0
    load_landing(i.landed_lines, i.loaded_files.limit(0), raw, Params().as_of)
    assert {r.event_id for r in raw.current().collect()} == {r[0] for r in upserted}


@pytest.mark.parametrize("stopped_after", [0, 1, 3])
def test_resumed_load_for_several_stops(spark, upserted, stopped_after):
    assert rows(jobs.resume_interrupted_load(spark, tables_dir(SMALL), stopped_after=stopped_after)) == upserted


def test_audit_is_part_of_the_load(spark):
    d = tables_dir(SMALL)
    audit = jobs.load_audit(spark, d).collect()
    assert {(r.file_key, r.events_loaded) for r in audit} == {tuple(r) for r in jobs.load_new_files(spark, d).collect()}
    assert all((r.run_files, r.run_events) == (len(audit), sum(x.events_loaded for x in audit)) for r in audit)


def test_compaction_keeps_the_table_and_the_checkpoint(spark, upserted, scratch):
    assert rows(jobs.compact_raw_log(spark, tables_dir(SMALL))) == upserted
    i = Inputs.from_folder(spark, tables_dir(SMALL))
    raw = RawTable(spark, f"{scratch}/raw")
    nothing = i.loaded_files.limit(0)
    load_landing(i.landed_lines.where("hash(file_key) % 2 = 0"), nothing, raw, Params().as_of)
    load_landing(i.landed_lines.where("hash(file_key) % 3 = 0"), nothing, raw, Params().as_of)
    before, objects = rows(raw.current()), rows(raw.loaded_objects())
    raw.compact()
    assert (rows(raw.current()), rows(raw.loaded_objects()), len(raw.log.batches())) == (before, objects, 1)
    load_landing(i.landed_lines, nothing, raw, Params().as_of)
    assert len(raw.log.batches()) == 2
    assert {r.event_id for r in raw.current().collect()} == {r[0] for r in upserted}


def test_ingest_cursor_moves_and_stays(spark, scratch):
    i = Inputs.from_folder(spark, tables_dir(SMALL))
    store = TableStore(spark, scratch)
    first = jobs.select_new_events(i, store).collect()
    largest = max((r.event_id for r in first), key=int)
    assert store.read("ingest_cursor").first().cursor == largest
    assert jobs.select_new_events(i, store).count() == 0
    assert store.read("ingest_cursor").first().cursor == largest


def test_propensity_scores_entry(spark):
    d = tables_dir("sf0.01")
    scored = jobs.high_intent_propensity(spark, d)
    ids = {r.user_id for r in scored.collect()}
    members = {r.user_id for r in jobs.aud_high_intent_users(spark, d).collect()}
    suppressed = {r.user_id for r in jobs.load_suppression(spark, d).collect()}
    assert ids and not ids & (members | suppressed)


def test_propensity_ranks_later_entrants_higher(spark):
    """Scores as of an earlier date against who entered the audience afterwards."""
    d = tables_dir("sf0.1")
    m = EventModel.from_inputs(Inputs.from_folder(spark, d)).marts_only()
    earlier = m.params.with_(as_of="2026-10-02T06:00:00Z")
    past = m.fact.where(F.col("event_date") <= earlier.as_of.date())
    later = propensity.qualifies(m.fact, earlier.as_of.date() + dt.timedelta(days=1), dt.date(2026, 11, 1), m.params)
    scored = propensity.high_intent_propensity(past, m.dim_users, m.suppression, earlier).join(
        later.withColumn("entered", F.lit(True)), "user_id", "left").select("propensity", "entered").toPandas()
    ranks, entered = scored.propensity.rank(), scored.entered.notna()
    pairs = entered.sum() * (~entered).sum()
    auc = (ranks[entered].sum() - entered.sum() * (entered.sum() + 1) / 2) / pairs
    assert auc > 0.6


def test_recommendations_reach_the_popular_baseline(spark):
    d = tables_dir("sf0.1")
    got = jobs.recommend_repos(spark, d).toPandas()
    m = EventModel.from_inputs(Inputs.from_folder(spark, d)).marts_only()
    events = m.enriched.where("user_id is not null and repo_id is not null").join(
        m.suppression.select("user_id").where("user_id is not null"), "user_id", "left_anti").select(
        "user_id", "repo_id", (F.col("event_ts") < F.lit("2026-10-12").cast("timestamp")).alias("past")).distinct().toPandas()
    past = events[events.past].groupby("user_id").repo_id.agg(set)
    later = set(zip(events[~events.past].user_id, events[~events.past].repo_id))
    popular = events[events.past].groupby("repo_id").size().reset_index(name="n").sort_values(["n", "repo_id"], ascending=[False, True]).repo_id
    baseline = hits = 0
    for user, known in past.items():
        baseline += sum((user, r) in later for r in [r for r in popular if r not in known][:5])
    for user, mine in got.sort_values("rank").groupby("user_id"):
        assert list(mine["rank"]) == list(range(1, len(mine) + 1)) and len(mine) == min(5, len(popular) - len(past[user]))
        assert len(set(mine.repo_id)) == len(mine) and not set(mine.repo_id) & past[user]
        hits += sum((user, r) in later for r in mine.repo_id)
    assert set(got.user_id) == set(past.index) and hits >= baseline


def test_incremental_refresh_equals_full_build(spark):
    d = tables_dir(SMALL)
    assert rows(jobs.incremental_refresh(spark, d)) == rows(jobs.build_models(spark, d))


def test_materialized_marts_read_back(spark):
    d = tables_dir(SMALL)
    counts = dict(rows(jobs.materialize_marts(spark, d)))
    assert counts["dim_users"] == jobs.dim_users(spark, d).count()
    assert spark.sql("SELECT count(*) FROM fct_user_repo_engagement").first()[0] == \
        counts["fct_user_repo_engagement"]


def test_stream_enrich_equals_enriched(spark):
    d = tables_dir(SMALL)
    assert rows(jobs.stream_enrich_events(spark, d)) == rows(jobs.int_events_enriched(spark, d))


def test_stream_totals_equal_batch(spark):
    d = tables_dir(SMALL)
    enriched = jobs.int_events_enriched(spark, d).where(F.col("user_id").isNotNull())
    batch = enriched.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("is_meaningful_action").alias("meaningful_events"),
        F.sum("action_weight").cast("bigint").alias("score"), F.max("event_ts").alias("last_event_ts"))
    assert rows(jobs.stream_user_activity(spark, d)) == rows(batch)
    hourly = jobs.int_events_enriched(spark, d).where(F.col("event_ts").isNotNull()).groupBy(
        F.date_trunc("hour", "event_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if("is_meaningful_action").alias("meaningful_events"),
        F.sum("action_weight").cast("bigint").alias("score"))
    assert rows(jobs.hourly_event_counts(spark, d)) == rows(hourly)


def test_feed_events_reach_the_audiences(spark, scratch):
    """Events known only from the feed are landed as files, loaded from them and modelled, once."""
    d = tables_dir("sf0.01")
    i = Inputs.from_folder(spark, d)
    first = rows(jobs.run_feed_to_audiences(i, scratch))
    raw = RawTable(spark, f"{scratch}/raw")
    events = raw.current().count()
    fresh = {r.event_id for r in jobs.ingest_feed_to_landing(spark, d).collect()}
    assert fresh and fresh <= {r.event_id for r in raw.current().collect()}
    assert rows(jobs.run_feed_to_audiences(i, scratch)) == first
    assert raw.current().count() == events


def test_ndjson_round_trip_keeps_lines(spark):
    # Made-up object: a CR line end, a blank line and two tiny events.
    key = "source=github/org=a/year=2024/month=03/day=01/hour=00/events-latest-2-oldest-1.ndjson"
    rows_in = [(key, 1, '{"id":"2"}\r', None), (key, 2, "  ", None), (key, 3, '{"id":"1"}', None)]
    lines = spark.createDataFrame(rows_in, LANDED_LINES)
    root = new_run_dir(spark, "ndjson-test")
    write_ndjson_objects(lines.withColumn("line", F.lit("from an earlier attempt")), root)
    write_ndjson_objects(lines, root)
    assert spark.read.text(f"{root}/{key}", wholetext=True).first().value == '{"id":"2"}\r\n  \n{"id":"1"}\n'
    back = read_ndjson_objects(spark, root).orderBy("line_no").collect()
    assert [(r.file_key, r.line_no, r.line) for r in back] == [(k, n, line) for k, n, line, _ in rows_in]


@pytest.mark.parametrize("job", [jobs.daily_backfill, jobs.daily_backfill_small])
def test_daily_backfill_equals_full_build(spark, job):
    d = tables_dir(SMALL)
    assert rows(job(spark, d)) == rows(jobs.int_events_enriched(spark, d))


def test_approx_daily_active_users_within_five_percent(spark):
    d = tables_dir("sf0.01")
    exact = {r.event_date: r.active_users for r in jobs.daily_active_users(spark, d).collect()}
    for r in jobs.approx_daily_active_users(spark, d).collect():
        assert abs(r.approx_active_users - exact[r.event_date]) <= 0.05 * exact[r.event_date]


def test_heavy_hitter_repos(spark):
    d = tables_dir("sf0.01")
    e = jobs.int_events_enriched(spark, d).where(F.col("repo_id").isNotNull())
    n = e.count()
    exact = {r.repo_id: r["count"] for r in e.groupBy("repo_id").count().collect()}
    got = {r.repo_id: r.approx_events for r in jobs.approx_top_repos(spark, d).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_stratified_sample(spark):
    d = tables_dir("sf0.01")
    e = jobs.int_events_enriched(spark, d)
    sizes = {r.event_type: r["count"] for r in e.groupBy("event_type").count().collect()}
    first = jobs.sample_events_by_type(spark, d)
    got = {r.event_type: r["count"] for r in first.groupBy("event_type").count().collect()}
    for t, n in sizes.items():
        k = got.get(t, 0)
        assert abs(k - n * 0.01) <= 3 * math.sqrt(n * 0.01 * 0.99) + 1
    assert first.count() == first.select("event_id").distinct().count()
    again = jobs.sample_events_by_type(spark, d)
    assert rows(first.select("event_id")) == rows(again.select("event_id"))


def test_lag_quantiles_within_rank_tolerance(spark):
    d = tables_dir("sf0.01")
    from eventide.operators.landing_checks import first_landings
    lags = first_landings(Inputs.from_folder(spark, d).landed_lines).withColumn(
        "event_date", F.to_date("created_at"))
    groups = {}
    for r in lags.collect():
        groups.setdefault((r.org, r.event_date), []).append(r.lag_seconds)
    for r in jobs.landing_lag_quantiles(spark, d).collect():
        values = sorted(groups[(r.org, r.event_date)])
        assert r.events == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank / len(values) - q) <= 0.01 for rank in ranks) or \
                values.index(v) + 1 >= math.ceil(q * len(values)) - 0.01 * len(values)
