"""Incremental window and merge: the merge ends equal to a full build, and
schema changes of the delta carry into the target."""

from pyspark.sql import functions as F

from eventide import jobs
from eventide.operators import model_sql
from tests.compare import assert_same, duck
from tests.conftest import tables_dir


def test_window_matches_sql(spark):
    d = tables_dir("sf0.01")
    assert_same(jobs.incremental_window(spark, d), duck(d), model_sql.INCREMENTAL_WINDOW_SQL)


def test_merge_equals_full_build(spark):
    d = tables_dir("odd")
    assert_same(jobs.incremental_merge(spark, d), duck(d), model_sql.INCREMENTAL_MERGE_SQL)


def test_sync_schema_follows_delta(spark):
    d = tables_dir("sf0.01")
    out = jobs.sync_schema(spark, d)
    assert "ingested_file" not in out.columns
    assert out.columns[-1] == "org_login"
    window_ids = jobs.incremental_window(spark, d).select("event_id")
    old = out.join(window_ids, "event_id", "left_anti")
    new = out.join(window_ids, "event_id", "left_semi")
    assert old.where(F.col("org_login").isNotNull()).count() == 0
    assert new.where(F.col("org_login").isNull()).count() == 0
    assert out.count() == out.select("event_id").distinct().count()
    assert out.count() == jobs.stg_raw_events(spark, d).count()
