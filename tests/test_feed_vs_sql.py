"""Feed selection, poll overlap and the ingest jobs against expected-result SQL."""

import pytest

from eventide import jobs
from eventide.operators import feed_sql as q
from tests.compare import assert_same, duck
from tests.conftest import tables_dir

CASES = [
    ("ingest_new_events", q.INGEST_NEW_EVENTS_SQL),
    ("feed_poll_overlap", q.FEED_POLL_OVERLAP_SQL),
    ("ingest_feed_to_landing", q.INGEST_FEED_TO_LANDING_SQL),
    ("stream_ingest_feed", q.INGEST_FEED_TO_LANDING_SQL),
    ("land_ndjson", q.LAND_NDJSON_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, sql):
    d = tables_dir(folder)
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql, json_columns=("body", "line"))
