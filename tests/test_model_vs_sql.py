"""The event model and its marts against expected-result SQL run in DuckDB."""

import pytest

from eventide import jobs
from eventide.operators import model_sql
from tests.compare import assert_same, duck
from tests.conftest import tables_dir

CASES = [
    ("raw_events", model_sql.RAW_EVENTS_SQL),
    ("upsert_raw_events", model_sql.UPSERT_RAW_EVENTS_SQL),
    ("stg_raw_events", model_sql.STG_RAW_EVENTS_SQL),
    ("int_events_enriched", model_sql.INT_EVENTS_ENRICHED_SQL),
    ("dim_users", model_sql.DIM_USERS_SQL),
    ("dim_repos", model_sql.DIM_REPOS_SQL),
    ("dim_event_types", model_sql.DIM_EVENT_TYPES_SQL),
    ("fct_user_repo_engagement", model_sql.FCT_USER_REPO_ENGAGEMENT_SQL),
    ("user_window_activity", model_sql.USER_WINDOW_ACTIVITY_SQL),
    ("suppress_users", model_sql.SUPPRESS_USERS_SQL),
    ("aud_high_intent_users", model_sql.AUD_HIGH_INTENT_USERS_SQL),
    ("aud_newly_engaged_users", model_sql.AUD_NEWLY_ENGAGED_USERS_SQL),
    ("load_suppression", model_sql.LOAD_SUPPRESSION_LIST_SQL),
    ("daily_event_totals", model_sql.DAILY_EVENT_TOTALS_SQL),
    ("top_users_by_score", model_sql.TOP_USERS_BY_SCORE_SQL),
    ("top_repos_by_events", model_sql.TOP_REPOS_BY_EVENTS_SQL),
    ("high_intent_threshold_sweep", model_sql.HIGH_INTENT_THRESHOLD_SWEEP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, sql):
    d = tables_dir(folder)
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)


def test_rescored_history_matches_sql(spark):
    d = tables_dir("sf0.001")
    assert_same(jobs.rescore_history(spark, d), duck(d), model_sql.RESCORED_FACT_SQL)
