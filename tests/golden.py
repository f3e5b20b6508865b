"""A hand-made landing zone whose events sit on every threshold and time
boundary of the model (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from eventide.config import Params
from eventide.sources.tables import LANDED_LINES, LOADED_FILES, SUPPRESSED_USERS

AS_OF = dt.datetime(2024, 3, 31, 12, 0, 0, tzinfo=dt.timezone.utc)
PARAMS = Params(as_of=AS_OF)
KEY_A = "source=github/org=acme/year=2024/month=03/day=28/hour=00/events-latest-14-oldest-1.ndjson"
KEY_B = "source=github/org=acme/year=2024/month=03/day=28/hour=01/events-latest-15-oldest-14.ndjson"
REPOS = {10: "Acme/API", 20: "Acme/Web"}


def event(i, ts, user, login, repo, kind):
    return json.dumps({
        "id": str(i), "type": kind,
        "actor": {"id": user, "login": login},
        "repo": {"id": repo, "name": REPOS[repo]},
        "created_at": f"2024-{ts}Z",
        "org": {"id": 1, "login": "acme"},
    })


FILE_A = [
    event(1, "03-01T00:00:00", 1, " Ann ", 10, "PullRequestEvent"),
    event(2, "03-01T09:00:00", 1, "ann", 10, "PullRequestEvent"),
    *[event(i, "03-20T08:00:00", 2, "bo", 20, "WatchEvent") for i in range(3, 8)],
    event(8, "02-29T23:59:59", 3, "cy", 10, "PullRequestEvent"),
    event(9, "03-17T12:00:00", 3, "cy", 10, "PullRequestEvent"),
    event(10, "03-17T12:00:00", 4, "di", 20, "ForkEvent"),
    event(11, "03-17T11:59:59", 5, "ed", 20, "PushEvent"),
    event(12, "03-25T10:00:00", 9, "svc[bot]", 10, "PullRequestEvent"),
    event(13, "03-25T10:00:00", 9, "svc[bot]", 10, "PullRequestEvent"),
    event(14, "03-26T10:00:00", 6, "zed", 20, "PushEvent"),
]
FILE_B = [
    event(14, "03-26T10:00:00", 6, "zed", 20, "IssuesEvent"),
    event(15, "03-27T10:00:00", 6, "abe", 20, "PullRequestReviewEvent"),
]


def golden_tables(spark: SparkSession):
    landed = dt.datetime(2024, 3, 28, 2, 0, 0)
    rows = [(KEY_A, n + 1, line, landed) for n, line in enumerate(FILE_A)]
    rows += [(KEY_B, n + 1, line, landed) for n, line in enumerate(FILE_B)]
    lines = spark.createDataFrame(rows, LANDED_LINES)
    loaded = spark.createDataFrame([], LOADED_FILES)
    suppressed = spark.createDataFrame([("9", "svc[bot]", "service user")], SUPPRESSED_USERS)
    return lines, loaded, suppressed
