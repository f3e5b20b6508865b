"""Versioned publishing and append-only change logs (rows made up for the tests)."""

import pytest
from pyspark.sql import types as T

from eventide.plans import storage
from eventide.plans.storage import ChangeLog, TableStore
from eventide.session import new_run_dir

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType()),
                       T.StructField("o", T.LongType())])


def test_publish_replaces_and_stages_stay_hidden(spark):
    store = TableStore(spark, new_run_dir(spark, "store-test"))
    store.publish("t", spark.createDataFrame([("a", 1, 0), ("b", 2, 0)], SCHEMA))
    store.publish("t", spark.createDataFrame([("c", 3, 0)], SCHEMA))
    assert [r.k for r in store.read("t").collect()] == ["c"]
    staged = store.stage("t", spark.createDataFrame([("d", 4, 0)], SCHEMA))
    assert [r.k for r in store.read("t").collect()] == ["c"]
    store.commit([staged])
    assert [r.k for r in store.read("t").collect()] == ["d"]
    assert not store.has("missing")


def test_change_log_latest_wins_and_replay_is_harmless(spark):
    log = ChangeLog(spark, new_run_dir(spark, "log-test"), "k", ["o"], SCHEMA)
    first = spark.createDataFrame([("a", 1, 0), ("a", 2, 1), ("b", 5, 0)], SCHEMA)
    log.append(first, "0001")
    log.append(spark.createDataFrame([("b", 6, 0), (None, 9, 0)], SCHEMA), "0002")
    log.append(first, "0001")
    assert sorted(tuple(r) for r in log.current().collect()) == [("a", 2, 1), ("b", 6, 0)]


def test_compaction_loses_no_batch_written_later(spark):
    """Streams give all batches one label, and a slow load may commit an old label after the compaction."""
    log = ChangeLog(spark, new_run_dir(spark, "log-test"), "k", ["o"], SCHEMA)
    log.append(spark.createDataFrame([("a", 1, 0), ("b", 1, 0)], SCHEMA), "0001")
    log.append(spark.createDataFrame([("a", 3, 0), ("c", 3, 0)], SCHEMA), "0003")
    log.compact()
    assert len(log.batches()) == 1
    log.append(spark.createDataFrame([("d", 3, 0), ("c", 4, 1)], SCHEMA), "0003")
    log.append(spark.createDataFrame([("a", 2, 0), ("b", 2, 0)], SCHEMA), "0002")
    want = [("a", 3, 0), ("b", 2, 0), ("c", 4, 1), ("d", 3, 0)]
    assert sorted(tuple(r) for r in log.current().collect()) == want
    log.compact()
    assert sorted(tuple(r) for r in log.rows().drop("batch").collect()) == want


@pytest.mark.parametrize("short_list", [0, 10])
def test_only_rewritten_keys_are_sorted_by_key(spark, monkeypatch, short_list):
    monkeypatch.setattr(storage, "SHORT_LIST", short_list)
    log = ChangeLog(spark, new_run_dir(spark, "log-test"), "k", ["o"], SCHEMA)
    log.append(spark.createDataFrame([("a", 1, 0), ("b", 1, 0), ("b", 2, 1), (None, 9, 0)], SCHEMA), "0001")
    log.append(spark.createDataFrame([("a", 3, 0), ("c", 3, 0)], SCHEMA), "0002")
    seen, resolve = [], log.resolve
    monkeypatch.setattr(log, "resolve", lambda rows, *carry: seen.append(rows) or resolve(rows, *carry))
    assert sorted(tuple(r) for r in log.current_text().collect()) == [("a", 3, 0), ("b", 2, 1), ("c", 3, 0)]
    assert {r.k for r in seen[0].collect()} == ({"a", "b"} if short_list else {"a", "b", "c"})


def test_written_rows_become_a_batch_without_a_second_write(spark, scratch):
    log = ChangeLog(spark, new_run_dir(spark, "log-test"), "k", ["o"], SCHEMA)
    spark.createDataFrame([("a", 1, 0)], SCHEMA).write.partitionBy("o").parquet(f"{scratch}/parts")
    written = spark.read.parquet(f"{scratch}/parts/o=0").inputFiles()
    log.adopt(f"{scratch}/parts/o=0", "0001")
    assert log.labels() == ["0001"]
    assert [f.rsplit("/", 1)[1] for f in log.rows().inputFiles()] == [f.rsplit("/", 1)[1] for f in written]
    assert [(r.k, r.v) for r in log.current().collect()] == [("a", 1)]
