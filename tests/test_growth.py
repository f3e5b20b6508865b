"""How jobs spread and store their rows, so that larger tables need no larger tasks."""

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from eventide import jobs
from eventide.config import Params
from eventide.operators import activity, landing_checks
from eventide.plans.build import ModelLogs, full_build
from eventide.plans.loader import RawTable, load_in_steps, log_rows, stored_objects
from eventide.plans.storage import TableStore
from eventide.session import new_run_dir
from eventide.sources import landing
from eventide.sources.landing import landed_objects
from eventide.sources.tables import LANDED_LINES, LOADED_FILES, Inputs
from tests.conftest import tables_dir

SMALL = "sf0.001"


@pytest.fixture
def setting(spark):
    """Set a session setting for one test."""
    before = {}

    def put(key, value):
        before.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield put
    for key, value in before.items():
        spark.conf.set(key, value)


def plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_sampling_never_deals_events_by_type(spark, setting):
    """Most events may have one type, so they stay where they are whatever the size limit of broadcasts."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    sample = activity.sample_events_by_type(jobs.int_events_enriched(spark, tables_dir(SMALL)))
    assert re.search(r"(\w+Join)\b", plan(sample)).group(1) == "BroadcastHashJoin"


@pytest.mark.parametrize("job", ["stream_user_activity", "user_sessions", "hourly_event_counts"])
def test_streamed_files_shrink_with_more_tasks(spark, setting, monkeypatch, scratch, job):
    """Each of the 8 shuffle partitions writes files of its own."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(jobs, "new_run_dir", lambda *a: scratch)
    monkeypatch.setattr("eventide.sources.tables.prepare", lambda s: s)
    getattr(jobs, job)(spark, tables_dir(SMALL))
    files = spark.read.parquet(f"{scratch}/enriched").groupBy(F.input_file_name()).count().collect()
    assert max(f["count"] for f in files) < sum(f["count"] for f in files) / 8


def test_merged_events_are_stored_once_for_both_tables(spark):
    i = Inputs.from_folder(spark, tables_dir(SMALL))
    root = new_run_dir(spark, "growth-test")
    logs, store = ModelLogs(spark, f"{root}/model"), TableStore(spark, f"{root}/tables")
    logs.merge(jobs.upsert_raw_events(spark, tables_dir(SMALL)), "1", Params())
    logs.publish(store)
    stg, enriched = store.read("stg_raw_events"), store.read("int_events_enriched")
    assert sorted(stg.inputFiles()) == sorted(enriched.inputFiles())
    assert all(f.endswith(".zstd.parquet") for f in stg.inputFiles())
    same = lambda a, b: a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert same(stg, jobs.stg_raw_events(spark, tables_dir(SMALL)))
    assert same(enriched, jobs.int_events_enriched(spark, tables_dir(SMALL)))
    assert i.landed_lines.count() >= stg.count()


def test_revisited_loads_replace_their_earlier_merge(spark, scratch):
    """Made-up loads of three days: each run revisits the load before, and every write is read once."""
    at = lambda day: dt.datetime(2026, 9, day, 6)
    event = lambda n, kind: f'{{"id":"{n}","type":"{kind}"}}'
    writes = spark.createDataFrame(
        [("1", event(1, "a"), "x", at(1), 1, "1"), ("2", event(2, "a"), "x", at(1), 2, "1"), ("2", event(2, "b"), "x", at(1), 3, "1"),
         ("3", event(3, "a"), "y", at(2), 1, "2"), ("1", event(1, "c"), "y", at(2), 2, "2"), ("4", event(4, "a"), "z", at(3), 1, "3")],
        "event_id string, payload string, ingested_file string, loaded_at timestamp, line_no int, batch string")
    logs = ModelLogs(spark, scratch)
    logs.merge_writes(writes.where("batch = '1'"), "1", Params())
    for day in (2, 3):
        since = F.lit(at(day - 1))
        logs.merge_writes(writes.where((F.col("batch") <= str(day)) & (F.col("loaded_at") >= since)), str(day), Params(), since)
    assert logs.log.rows().count() == 3 + 5 + 3
    assert sorted(r.payload for r in logs.merged_rows().collect()) == sorted(r.payload for r in writes.collect())
    assert sorted((r.event_id, r.event_type) for r in logs.enriched().collect()) == [("1", "C"), ("2", "B"), ("3", "A"), ("4", "A")]


def test_full_build_stores_the_text_of_events_once(spark):
    """The raw, staging and enriched tables read their own columns of the same files."""
    tables, store = tables_dir(SMALL), TableStore(spark, new_run_dir(spark, "growth-test"))
    full_build(spark, store, jobs.upsert_raw_events(spark, tables), Inputs.from_folder(spark, tables).suppressed_users)
    files = {name: sorted(store.read(name).inputFiles()) for name in ("raw_events", "stg_raw_events", "int_events_enriched")}
    assert files["raw_events"] == files["stg_raw_events"] == files["int_events_enriched"]
    for name, job in (("raw_events", jobs.upsert_raw_events), ("stg_raw_events", jobs.stg_raw_events),
                      ("int_events_enriched", jobs.int_events_enriched)):
        stored, expected = store.read(name), job(spark, tables)
        assert stored.dtypes == expected.dtypes
        assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_earlier_loads_are_stored_as_written_and_the_last_write_wins(spark, scratch):
    """Made-up objects: the later load rewrote an event that sorts behind its earlier object."""
    at = lambda day: dt.datetime(2026, 9, day, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame(
        [("source=github/b.ndjson", 1, '{"id":"1","type":"old"}', at(1)), ("source=github/a.ndjson", 1, '{"id":"1","type":"x"}', at(2)),
         ("source=github/a.ndjson", 2, '{"id":"1","type":"new"}', at(2)), ("source=github/c.ndjson", 1, '{"id":"2"}', at(3))], LANDED_LINES)
    loaded = spark.createDataFrame([("source=github/b.ndjson", at(1)), ("source=github/a.ndjson", at(2))], LOADED_FILES)
    raw = RawTable(spark, scratch)
    raw.seed_loads(lines, loaded)
    assert raw.log.rows().count() == 3
    assert [(r.event_id, r.event_type, r.loaded_at) for r in raw.current().collect()] == [("1", "new", at(2).replace(tzinfo=None))]


def test_landed_objects_are_moved_several_at_a_time(spark, scratch, monkeypatch):
    """Objects may be many, and each move waits for the storage. One that is landed again is replaced."""
    pools = []

    class Pool(ThreadPoolExecutor):
        def __init__(self, workers):
            super().__init__(workers)
            pools.append(workers)

    monkeypatch.setattr(landing, "ThreadPoolExecutor", Pool)
    for text in ("first", "second"):
        rows = [(f"source=github/hour={n % 3}/{n}.ndjson", 1, text) for n in range(9)]
        landing.write_ndjson_objects(spark.createDataFrame(rows, "file_key string, line_no int, line string"), scratch)
        assert sorted((r.file_key, r.line_no, r.line) for r in landing.read_ndjson_objects(spark, scratch).collect()) == sorted(rows)
    assert min(pools) > 1


def test_lines_stay_in_place_for_a_short_list_of_objects(spark, scratch):
    lines = Inputs.from_folder(spark, tables_dir(SMALL)).landed_lines
    objects = landed_objects(lines).withColumn("loaded_at", F.lit("2026-11-02 06:00:00").cast("timestamp"))
    assert "SortMergeJoin" not in plan(log_rows(lines, stored_objects(objects, scratch)))


def test_every_core_reads_a_part_of_a_large_load(spark, scratch):
    """One made-up load of 12,000 events a core."""
    cores = spark.sparkContext.defaultParallelism
    lines = spark.range(1, 12_000 * cores + 1, 1, 1).select(
        F.lit("source=github/a.ndjson").alias("file_key"), F.col("id").cast("int").alias("line_no"),
        F.format_string('{"id":"%d"}', "id").alias("line"), F.lit("2026-09-01 06:00:00").cast("timestamp").alias("landed_at"))
    objects = landed_objects(lines).withColumns({"loaded_at": F.col("landed_at"), "step": F.lit("2026-09-01")})
    raw = RawTable(spark, f"{scratch}/raw")
    load_in_steps(lines, objects, raw, scratch)
    events = raw.log.rows().where("kind = 'event'")
    assert events.select("event_id").distinct().count() == 12_000 * cores
    assert len(raw.log.rows().inputFiles()) >= cores


def test_partitioned_tables_have_one_file_a_small_partition(spark):
    store = TableStore(spark, new_run_dir(spark, "growth-test"))
    table = store.publish("t", spark.range(0, 1000, 1, 8).withColumn("day", F.col("id") % 5), ["day"])
    assert len(table.read(spark).inputFiles()) == 5


def test_quarantine_parses_a_line_once_in_its_condition(spark):
    bad = landing_checks.quarantine_bad_lines(Inputs.from_folder(spark, tables_dir(SMALL)).landed_lines)
    condition = re.search(r"Filter .*?\n(?=\s*\+- \S*\s*FileScan|\s*\+- )", plan(bad), re.S).group(0)
    assert condition.count("from_json(ArrayType(StructType") == 1
