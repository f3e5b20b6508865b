"""Erasure, replay, sessions, name periods and totals against expected-result
SQL run in DuckDB, and the laws that these jobs keep."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide import jobs
from eventide.config import Params
from eventide.operators import upkeep_sql as q
from eventide.plans.erasure import erase_opted_out_users, opted_out_users, without_users
from eventide.plans.fact_upkeep import FactUpkeep, event_writes
from eventide.plans.loader import RawTable, load_landing
from eventide.plans.model import EventModel
from eventide.plans.storage import TableStore
from eventide.sources.tables import Inputs, LANDED_LINES, SUPPRESSED_USERS
from tests.compare import assert_same, duck
from tests.conftest import tables_dir

CASES = [
    ("erase_opted_out_users", q.ERASED_LANDING_SQL),
    ("replay_landing_window", q.REPLAYED_STAGING_SQL),
    ("user_sessions", q.USER_SESSIONS_SQL),
    ("repo_name_periods", q.REPO_NAME_PERIODS_SQL),
    ("engagement_totals", q.ENGAGEMENT_TOTALS_SQL),
    ("trace_landed_lines", q.TRACE_LANDED_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, sql):
    d = tables_dir(folder)
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql, json_columns=("payload", "line"))


def state(upkeep):
    tables = {name: upkeep.dimension(name) for name in upkeep.dimensions} | {"fact": upkeep.fact()}
    return {name: sorted(map(tuple, table.collect()), key=repr) for name, table in tables.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fact_changes_add_up_to_the_fact(spark, folder):
    d = tables_dir(folder)
    changes = sorted(jobs.fact_changes_by_load(spark, d).collect(), key=lambda r: r.run_no)
    fact, keys = {}, set()
    for r in changes:
        key, measures = tuple(r[1:5]), tuple(r[6:9])
        assert (r.run_no, key) not in keys and r.change == ("added" if key not in fact else "changed" if measures[0] else "removed")
        assert fact.get(key) != measures
        keys.add((r.run_no, key))
        fact[key] = measures
        if r.change == "removed":
            assert measures == (None, None, None)
            del fact[key]
    assert fact == {tuple(r[:4]): tuple(r[4:7]) for r in jobs.fct_user_repo_engagement(spark, d).collect()}


def test_loads_one_by_one_equal_full_builds(spark, scratch):
    """An event moves to another user and loses its type; another one is written twice (rows made up for the test)."""
    def event(i, user, kind, day, login="u", repo=1):
        return (f'{{"id": "{i}", "actor": {{"id": {user}, "login": "{login}"}}, "type": {kind}, '
                f'"repo": {{"id": {repo}, "name": "r{repo}"}}, "created_at": "2026-01-0{day}T00:00:00Z"}}')

    push = '"PushEvent"'
    loads = [[event(1, 7, push, 1, "b"), event(2, 7, push, 2, "a"), event(3, 8, push, 2)], [event(2, 8, push, 2), event(3, 8, push, 2)],
             [], [event(1, "null", push, 1), event(3, 8, "null", 2, repo=2)], [event(4, 7, push, 3), event(2, 7, push, 2, "a")]]
    lines = [(f"k{n}.ndjson", i, line, None) for n, load in enumerate(loads) for i, line in enumerate(load)]
    lines = spark.createDataFrame(lines, LANDED_LINES)
    loaded = spark.createDataFrame([(f"k{n}.ndjson", dt.datetime(2026, 2, n + 1)) for n in range(4)], "file_key string, loaded_at timestamp")
    event_writes(lines, loaded).write.parquet(f"{scratch}/writes")
    writes = spark.read.parquet(f"{scratch}/writes")
    single, changes = FactUpkeep(spark, f"{scratch}/single"), []
    for n in range(1, 6):
        changes += single.apply(writes.where(F.col("run_no") == n)).collect()
        if n != 3:
            so_far = lines.where(F.substring("file_key", 2, 1).cast("int") < n)
            built = EventModel(so_far, loaded, None, prefix="")
            want = {name: getattr(built, name) for name in single.dimensions} | {"fact": built.fact.drop("transformed_at")}
            assert state(single) == {name: sorted(map(tuple, table.collect()), key=repr) for name, table in want.items()}
    together = FactUpkeep(spark, f"{scratch}/together")
    append, together.parts.append = together.parts.append, None
    with pytest.raises(TypeError):
        together.apply(writes)
    assert not any(state(together).values())  # a run that stopped half-way counts for nothing
    together.parts.append = append
    assert sorted(together.apply(writes).collect()) == sorted(changes) and state(together) == state(single)
    assert {r.run_no for r in changes} == {1, 2, 4, 5} and {r.change for r in changes} == {"added", "changed", "removed"}
    assert together.apply(writes.where("run_no = 5")).count() == 0


def test_reach_is_within_five_percent(spark):
    d = tables_dir("sf0.01")
    exact = {}
    users = {}
    for r in jobs.totals.with_org(jobs.int_events_enriched(spark, d)).where("user_id is not null and event_date is not null").select(
            "org", "event_date", "user_id").distinct().collect():
        week = r.event_date - dt.timedelta(days=r.event_date.weekday())
        for org in {r.org, None}:
            users.setdefault(org, {}).setdefault(week, set()).add(r.user_id)
    for org, weeks in users.items():
        for first in weeks:
            for last in weeks:
                if first <= last:
                    exact[org, first, last + dt.timedelta(days=6)] = len(set().union(*(u for w, u in weeks.items() if first <= w <= last)))
    got = {(r.org, r.first_day, r.last_day): r.approx_users for r in jobs.campaign_reach(spark, d).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_erased_users_do_not_come_back(spark, scratch):
    """Rows made up for the test."""
    key = "source=github/org=a/year=2026/month=01/day=0{0}/hour=00/events-latest-{0}-oldest-{0}.ndjson"
    event = lambda i, user: f'{{"id": "{i}", "actor": {{"id": {user}, "login": "u"}}, "type": "PushEvent"}}'
    lines = spark.createDataFrame(
        [(key.format(1), 1, event(1, 7), None), (key.format(2), 1, event(2, 7), None), (key.format(2), 2, " ", None),
         (key.format(2), 3, event(3, '"8"'), None), (key.format(3), 1, event(4, 7), None), (key.format(3), 2, event(5, "null"), None),
         (key.format(4) + ".part", 1, '{"id', None)], LANDED_LINES)
    loaded = spark.createDataFrame([(key.format(i), dt.datetime(2026, 1, 3)) for i in (1, 2)], "file_key string, loaded_at timestamp")
    suppressed = spark.createDataFrame([("7", "u", "test account"), (" 7", "u", "\tOpted OUT "), ("8", "v", "employee"), (None, "w", "opted out")], SUPPRESSED_USERS)
    store = TableStore(spark, scratch)
    landed = erase_opted_out_users(spark, store, lines, loaded, suppressed)
    found = sorted((r.file_key, r.line_no, r.line) for r in landed.collect())
    assert found == [(key.format(2), 1, " "), (key.format(2), 2, event(3, '"8"')), (key.format(3), 1, event(5, "null"))]
    assert [r.event_id for r in store.read("raw_events").collect()] == ["3"]
    assert store.read("loaded_files").count() == 2 and store.read("seed_suppressed_users").count() == 4
    raw = RawTable(spark, f"{scratch}/raw")
    raw.seed(store.read("raw_events"))
    load_landing(landed, store.read("loaded_files"), raw, Params().as_of)
    assert sorted(r.event_id for r in raw.current().collect()) == ["3", "5"]
    again = without_users(landed, opted_out_users(suppressed))
    assert sorted((r.file_key, r.line_no, r.line) for r in again.collect()) == found
    bad = lines.withColumn("line", F.lit("[]"))
    with pytest.raises(Exception, match="malformed"):
        erase_opted_out_users(spark, TableStore(spark, f"{scratch}/bad"), bad, loaded, suppressed)
    assert not TableStore(spark, f"{scratch}/bad").has("landed_lines")
