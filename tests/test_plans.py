"""Plan shape: filters and column pruning reach the Parquet scan, the JSON
is parsed only in JVM expressions (no Python UDF nodes), and the upsert
shuffles the events once."""

import contextlib
import io

import pytest

from eventide import jobs
from tests.conftest import tables_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["upsert_raw_events", "int_events_enriched", "dim_users",
                                  "fct_user_repo_engagement", "daily_active_users", "scan_ndjson"])
def test_no_python_and_pushdown(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in plan
    assert "StringEndsWith(file_key,.ndjson)" in plan
    lines_scan = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "line:string" in lines_scan and "landed_at" not in lines_scan


def test_upsert_shuffles_events_once(spark):
    plan = plan_of(jobs.int_events_enriched(spark, tables_dir("sf0.001")))
    assert plan.count("hashpartitioning(event_id") == 1
