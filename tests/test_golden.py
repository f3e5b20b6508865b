"""The model over a hand-made batch on every boundary, default parameters."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators import quality, reports
from eventide.plans.model import EventModel
from tests.golden import PARAMS, golden_tables


@pytest.fixture(scope="module")
def model(spark):
    lines, loaded, suppressed = golden_tables(spark)
    return EventModel(lines, loaded, suppressed, PARAMS)


def test_row_counts(model):
    assert model.raw_lines.count() == 16
    assert model.raw.count() == 15
    assert model.dim_users.count() == 7
    assert model.dim_repos.count() == 2
    assert model.dim_event_types.count() == 6
    assert model.fact.count() == 9
    assert model.fact.select("event_date").distinct().count() == 7


def test_last_write_wins(model):
    row = model.enriched.where("event_id = '14'").first()
    assert row.event_type == "ISSUESEVENT"
    assert row.action_weight == 2


def test_high_intent(model):
    got = {tuple(r) for r in model.aud_high_intent_users.select(
        "user_id", "user_login", "events_last_n_days", "meaningful_actions_last_n_days",
        "score_last_n_days").collect()}
    assert got == {(1, "ann", 2, 2, 10), (2, "bo", 5, 5, 5)}


def test_newly_engaged(model):
    rows = {r.user_id: r for r in model.aud_newly_engaged_users.collect()}
    assert set(rows) == {2, 4, 6}
    assert rows[6].user_login == "abe"
    assert rows[4].first_meaningful_event_ts is None
    assert rows[4].first_event_ts == dt.datetime(2024, 3, 17, 12, 0, 0)


def test_top_users_and_repos(model):
    top = [(r.user_id, r.total_score) for r in reports.top_users_by_score(model.fact, model.dim_users).collect()]
    assert top == [(1, 10), (3, 10), (9, 10), (2, 5), (5, 3), (6, 2), (4, 0)]
    repos = [tuple(r) for r in reports.top_repos_by_events(model.fact, model.dim_repos).collect()]
    assert repos == [("acme/web", 9), ("acme/api", 6)]


def test_daily_totals_limit(model):
    out = reports.daily_event_totals(model.fact, limit=3).collect()
    assert [r.event_date for r in out] == [dt.date(2024, 3, 27), dt.date(2024, 3, 26), dt.date(2024, 3, 25)]


def test_quality_report_has_one_warning(model):
    report = quality.quality_report(model.checked_tables())
    assert report.count() == 53
    failed = report.where(~F.col("passed")).collect()
    assert [(r.table_name, r.column_name, r.failures, r.severity) for r in failed] == [
        ("aud_newly_engaged_users", "first_meaningful_event_ts", 1, "warn")]
    assert quality.blocking_failures(report).count() == 0
