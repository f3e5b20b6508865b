"""Planted faults: each must be caught, ignored or handled as specified.
All rows here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators import landing_checks, quality
from eventide.operators.events import stage_events
from eventide.plans.model import EventModel
from eventide.sources.landing import scan_ndjson
from eventide.sources.suppression import load_suppression_list
from eventide.sources.tables import LANDED_LINES, LOADED_FILES, SUPPRESSED_USERS
from tests.golden import FILE_A, KEY_A, PARAMS, golden_tables

T0 = dt.datetime(2024, 3, 28, 2, 0, 0)


def lines_of(spark, rows):
    return spark.createDataFrame([(k, n, line, T0) for k, n, line in rows], LANDED_LINES)


@pytest.mark.parametrize("bad", ['[{"id":"2"}]', "null", '{"id":"3","type":"Push', "42", '{"id":"4"}junk',
                                 '{"id":"5"} {"id":"6"}', '{"id":"5"},{"id":"6"}', '{"id":"7"}junk}', "{'id':'8'}",
                                 '{"id":"9"}],[{"id":"10"}'])
def test_non_object_line_fails_naming_object_and_line(spark, bad):
    lines = lines_of(spark, [(KEY_A, 1, FILE_A[0]), (KEY_A, 2, bad)])
    with pytest.raises(Exception) as err:
        scan_ndjson(lines).collect()
    assert KEY_A in str(err.value) and "line 2" in str(err.value)


def test_blank_lines_other_suffixes_and_cr_are_skipped(spark):
    part = KEY_A + ".part"
    lines = lines_of(spark, [
        (KEY_A, 1, FILE_A[0] + "\r"), (KEY_A, 2, "   "), (KEY_A, 3, "\t\r"), (KEY_A, 4, FILE_A[1]),
        (part, 1, '{"id":"99","ty'),
    ])
    out = scan_ndjson(lines).collect()
    assert [(r.file_key, r.line_no) for r in sorted(out)] == [(KEY_A, 1), (KEY_A, 4)]
    assert out[0].event.endswith("}")


def test_prefix_matches_whole_segments(spark):
    a = "source=github/org=northwind/year=2024/month=03/day=28/hour=00/events-latest-1-oldest-1.ndjson"
    b = "source=github/org=northwind-labs/year=2024/month=03/day=28/hour=00/events-latest-2-oldest-2.ndjson"
    lines = lines_of(spark, [(a, 1, FILE_A[0]), (b, 1, FILE_A[1])])
    assert [r.file_key for r in scan_ndjson(lines, "source=github/org=northwind").collect()] == [a]


def test_event_without_id_fails_the_upsert(spark):
    lines = lines_of(spark, [(KEY_A, 1, FILE_A[0]), (KEY_A, 2, '{"type":"PushEvent"}')])
    model = EventModel(lines, spark.createDataFrame([], LOADED_FILES), None, PARAMS)
    with pytest.raises(Exception, match="without"):
        model.raw.collect()


def test_non_numeric_actor_id_fails_staging(spark):
    line = FILE_A[0].replace('"id": 1,', '"id": "x1",')
    assert '"x1"' in line
    lines = lines_of(spark, [(KEY_A, 1, line)])
    model = EventModel(lines, spark.createDataFrame([], LOADED_FILES), None, PARAMS)
    with pytest.raises(Exception, match="actor.id"):
        model.stg.collect()


def test_quoted_actor_id_is_accepted(spark):
    line = FILE_A[0].replace('"id": 1,', '"id": "1",')
    lines = lines_of(spark, [(KEY_A, 1, line)])
    model = EventModel(lines, spark.createDataFrame([], LOADED_FILES), None, PARAMS)
    assert model.stg.first().user_id == 1


def test_missing_actor_repo_type(spark):
    lines = lines_of(spark, [
        (KEY_A, 1, '{"id":"1","type":"PushEvent","repo":{"id":10,"name":"a/b"},"created_at":"2024-03-01T00:00:00Z"}'),
        (KEY_A, 2, '{"id":"2","type":"PushEvent","actor":{"id":5,"login":"x"},"created_at":"2024-03-01T00:00:00Z"}'),
        (KEY_A, 3, '{"id":"3","actor":{"id":5,"login":"x"},"repo":{"id":10,"name":"a/b"},'
                   '"created_at":"2024-03-01T00:00:00Z"}'),
    ])
    _, _, suppressed = golden_tables(spark)
    model = EventModel(lines, spark.createDataFrame([], LOADED_FILES), suppressed, PARAMS)
    users = {r.user_id for r in model.dim_users.collect()}
    assert users == {None, 5}
    assert model.fact.count() == 0
    e3 = model.enriched.where("event_id = '3'").first()
    assert (e3.is_meaningful_action, e3.action_weight) == (False, 0)
    nulls = {(r.table_name, r.column_name): r.failures for r in quality.check_not_null(model.checked_tables()).collect()}
    assert nulls[("stg_raw_events", "user_id")] == 1
    assert nulls[("stg_raw_events", "repo_id")] == 1
    assert nulls[("stg_raw_events", "event_type")] == 1


def test_suppression_list_typing(spark):
    raw = spark.createDataFrame([(" 12 ", "A", None), (None, "b", "x"), ("12", "a", "y")], SUPPRESSED_USERS)
    assert [r.user_id for r in load_suppression_list(raw).collect()] == [12, None, 12]
    for text in ("12a", "99999999999999999999"):
        bad = spark.createDataFrame([(text, "A", None)], SUPPRESSED_USERS)
        with pytest.raises(Exception, match="not a whole number"):
            load_suppression_list(bad).collect()


def test_checks_catch_planted_faults(spark):
    lines, loaded, suppressed = golden_tables(spark)
    model = EventModel(lines, loaded, suppressed, PARAMS)
    tables = dict(model.checked_tables())
    tables["fct_user_repo_engagement"] = model.fact.unionByName(model.fact.limit(1))
    tables["dim_users"] = model.dim_users.where("user_id <> 1")
    renamed = model.dim_repos.unionByName(
        model.dim_repos.where("repo_id = 10").withColumn("repo_source", F.lit("acme/api-renamed")))
    tables["dim_repos"] = renamed
    assert quality.check_unique_grain(tables["fct_user_repo_engagement"]).count() == 1
    orphans = quality.check_relationships(tables).collect()
    assert [(r.column_name, r.value) for r in orphans] == [("user_id", "1")]
    dups = quality.check_unique(tables).collect()
    assert [(r.table_name, r.value, r.occurrences) for r in dups] == [("dim_repos", "10", 2)]


@pytest.mark.parametrize("age_days,status", [(1, "pass"), (3, "warn"), (8, "error")])
def test_freshness_grades(spark, age_days, status):
    loaded = PARAMS.as_of_naive - dt.timedelta(days=age_days)
    raw = spark.createDataFrame([("1", loaded)], "event_id string, loaded_at timestamp")
    assert quality.check_freshness(raw, PARAMS.as_of).first().status == status
    empty = raw.limit(0)
    row = quality.check_freshness(empty, PARAMS.as_of).first()
    assert (row.max_loaded_at, row.age_seconds, row.status) == (None, None, "error")


def test_quarantine_reasons(spark):
    lines = lines_of(spark, [
        (KEY_A, 1, FILE_A[0]), (KEY_A, 2, "[1,2]"), (KEY_A, 3, '{"id":'), (KEY_A, 4, '{"type":"X"}'),
        (KEY_A, 5, " "), (KEY_A, 6, '{"id":null}'), (KEY_A, 7, "null"), (KEY_A, 8, '{"id":"1"} {"id":"2"}'),
        (KEY_A, 9, '{"id":"1"}junk}'), (KEY_A, 10, "[1] 2"), (KEY_A, 11, '{"id":"3","actor":"x"}'),
    ])
    got = {r.line_no: r.reason for r in landing_checks.quarantine_bad_lines(lines).collect()}
    assert got == {2: "not_object", 3: "not_json", 4: "no_id", 6: "no_id", 7: "not_object",
                   8: "not_json", 9: "not_json", 10: "not_json"}
    status = landing_checks.validate_landed_objects(lines).first()
    assert (status.bad_lines, status.object_lines, status.status) == (6, 4, "rejected")


def test_scalar_actor_is_an_event_without_user(spark):
    lines = lines_of(spark, [(KEY_A, 1, '{"id":"3","actor":"x","created_at":"2024-03-01T00:00:00Z"}')])
    model = EventModel(lines, spark.createDataFrame([], LOADED_FILES), None, PARAMS)
    row = model.enriched.first()
    assert (row.event_id, row.user_id, str(row.event_date)) == ("3", None, "2024-03-01")


def test_stage_keeps_tabs_and_trims_spaces(spark):
    raw = spark.createDataFrame(
        [("1", '{"id":"1","type":" pushEvent ","actor":{"id":7,"login":" \\tBob "},"repo":{"id":3,"name":" A/B "},'
               '"created_at":"2024-03-01T00:00:00Z"}', "k", T0)],
        "event_id string, payload string, ingested_file string, loaded_at timestamp")
    row = stage_events(raw).first()
    assert (row.user_login, row.repo_source, row.event_type) == ("\tbob", "a/b", "PUSHEVENT")
