"""Compare a Spark DataFrame with a DuckDB query over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

INPUT_TABLES = ("landed_lines", "loaded_files", "feed_events", "suppressed_users", "events")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, json_cols=False):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _canon_json(v):
    if v is None:
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True, separators=(",", ":"))
    except ValueError:
        return v


def rows_of(records, columns, json_columns=()):
    out = []
    for r in records:
        row = []
        for c, v in zip(columns, r):
            v = _norm(v)
            if c in json_columns:
                v = _canon_json(v)
            row.append(v)
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, con, sql, json_columns=("payload",), ordered=False):
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], cols, json_columns)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    assert dcols == cols, f"columns differ: {dcols} != {cols}"
    want = rows_of(res.fetchall(), cols, json_columns)
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\n spark  {g}\n duckdb {w}"
