"""Landing diagnostics, data checks and activity analytics against
expected-result SQL run in DuckDB."""

import pytest

from eventide import jobs
from eventide.operators import analytics_sql as q
from tests.compare import assert_same, duck
from tests.conftest import tables_dir

CASES = [
    ("scan_ndjson", q.SCAN_NDJSON_SQL),
    ("load_new_files", q.LOAD_NEW_FILES_SQL),
    ("validate_landed_objects", q.VALIDATE_LANDED_OBJECTS_SQL),
    ("quarantine_bad_lines", q.QUARANTINE_BAD_LINES_SQL),
    ("redelivered_events", q.REDELIVERED_EVENTS_SQL),
    ("ingest_cursor_state", q.INGEST_CURSOR_STATE_SQL),
    ("checkpoint_reconcile", q.CHECKPOINT_RECONCILE_SQL),
    ("late_landed_events", q.LATE_LANDED_EVENTS_SQL),
    ("load_audit", q.LOAD_AUDIT_SQL),
    ("check_not_null", q.CHECK_NOT_NULL_SQL),
    ("check_unique", q.CHECK_UNIQUE_SQL),
    ("check_unique_grain", q.CHECK_UNIQUE_GRAIN_SQL),
    ("check_relationships", q.CHECK_RELATIONSHIPS_SQL),
    ("check_freshness", q.CHECK_FRESHNESS_SQL),
    ("quality_report", q.QUALITY_REPORT_SQL),
    ("daily_active_users", q.DAILY_ACTIVE_USERS_SQL),
    ("rolling_active_users", q.ROLLING_ACTIVE_USERS_SQL),
    ("user_retention_cohorts", q.USER_RETENTION_COHORTS_SQL),
    ("repo_daily_engagement", q.REPO_DAILY_ENGAGEMENT_SQL),
    ("org_daily_activity", q.ORG_DAILY_ACTIVITY_SQL),
    ("event_type_daily_mix", q.EVENT_TYPE_DAILY_MIX_SQL),
    ("bot_activity_share", q.BOT_ACTIVITY_SHARE_SQL),
    ("user_login_history", q.USER_LOGIN_HISTORY_SQL),
    ("repo_name_history", q.REPO_NAME_HISTORY_SQL),
    ("user_engagement_profile", q.USER_ENGAGEMENT_PROFILE_SQL),
    ("suppression_impact", q.SUPPRESSION_IMPACT_SQL),
    ("audience_changes", q.AUDIENCE_CHANGES_SQL),
    ("audience_history", q.AUDIENCE_HISTORY_SQL),
    ("entry_repo_conversion", q.ENTRY_REPO_CONVERSION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, sql):
    d = tables_dir(folder)
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql, json_columns=("payload", "event", "line"))
