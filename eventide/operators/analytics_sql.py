"""Expected-result SQL (DuckDB dialect) for landing diagnostics, data checks and
activity analytics, with the default parameters. Each constant states what
one query returns; the tests compare the Spark operators with them."""

from eventide.operators.model_sql import EVENT_MODEL_CTES

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

# Every landed line with its stripped text and kind (blank, object or bad).
_CLASSIFIED = f"""
WITH stripped AS (
  SELECT file_key, line_no, line, landed_at, trim(line, {_WS}) AS text FROM landed_lines
), classified AS (
  SELECT *, CASE WHEN text = '' THEN 'blank'
                 WHEN json_valid(text) AND left(text, 1) = '{{' THEN 'object'
                 ELSE 'bad' END AS kind
  FROM stripped
)
"""

# Event lines of the .ndjson objects under source=github/.
_EVENT_LINES = f"""
WITH event_lines AS (
  SELECT file_key, line_no, landed_at, trim(line, {_WS}) AS event,
         json_extract_string(trim(line, {_WS}), '$.id') AS event_id,
         nullif(regexp_extract(file_key, '(?:^|/)org=([^/]*)/', 1), '') AS org
  FROM landed_lines
  WHERE starts_with(file_key, 'source=github/') AND ends_with(file_key, '.ndjson')
    AND trim(line, {_WS}) <> ''
)
"""

SCAN_NDJSON_SQL = _EVENT_LINES + "SELECT file_key, line_no, event FROM event_lines"

LOAD_NEW_FILES_SQL = f"""
SELECT file_key, count(*) FILTER (WHERE trim(line, {_WS}) <> '')::BIGINT AS event_count
FROM landed_lines
WHERE starts_with(file_key, 'source=github/') AND ends_with(file_key, '.ndjson')
  AND file_key NOT IN (SELECT file_key FROM loaded_files WHERE file_key IS NOT NULL)
GROUP BY file_key
"""

VALIDATE_LANDED_OBJECTS_SQL = _CLASSIFIED + """
SELECT file_key,
       count(*)::BIGINT AS total_lines,
       count(*) FILTER (WHERE kind = 'blank')::BIGINT AS blank_lines,
       count(*) FILTER (WHERE kind = 'object')::BIGINT AS object_lines,
       count(*) FILTER (WHERE kind = 'bad')::BIGINT AS bad_lines,
       (count(*) FILTER (WHERE kind = 'object')
        - count(DISTINCT CASE WHEN kind = 'object' THEN text END))::BIGINT AS repeated_lines,
       count(DISTINCT CASE WHEN kind = 'object' THEN json_extract_string(text, '$.id') END)::BIGINT
         AS distinct_event_ids,
       CASE WHEN NOT ends_with(file_key, '.ndjson') THEN 'ignored'
            WHEN count(*) FILTER (WHERE kind = 'bad') > 0 THEN 'rejected'
            ELSE 'ok' END AS status
FROM classified GROUP BY file_key
"""

QUARANTINE_BAD_LINES_SQL = _CLASSIFIED + """
SELECT file_key, line_no, line,
       CASE WHEN NOT json_valid(text) THEN 'not_json'
            WHEN kind = 'bad' THEN 'not_object'
            ELSE 'no_id' END AS reason
FROM classified
WHERE kind = 'bad'
   OR (kind = 'object' AND json_extract_string(CASE WHEN kind = 'object' THEN text END, '$.id') IS NULL)
"""

REDELIVERED_EVENTS_SQL = _EVENT_LINES + """
SELECT event_id, count(*)::BIGINT AS copies, count(DISTINCT file_key)::BIGINT AS objects,
       min(file_key COLLATE "binary") AS first_file_key, max(file_key COLLATE "binary") AS last_file_key,
       count(DISTINCT json(event)) > 1 AS content_differs
FROM event_lines WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) >= 2
"""

INGEST_CURSOR_STATE_SQL = f"""
WITH lines AS (
  SELECT nullif(regexp_extract(file_key, '(?:^|/)org=([^/]*)/', 1), '') AS org, landed_at,
         trim(line, {_WS}) AS event,
         json_extract_string(nullif(trim(line, {_WS}), ''), '$.id') AS event_id
  FROM landed_lines
  WHERE starts_with(file_key, 'source=github/') AND ends_with(file_key, '.ndjson')
)
SELECT org,
       arg_max(event_id, TRY_CAST(event_id AS DECIMAL(38,0))) FILTER (WHERE event <> '') AS cursor,
       count(*) FILTER (WHERE event <> '')::BIGINT AS events,
       max(landed_at)::TIMESTAMP AS last_landed_at
FROM lines GROUP BY org HAVING count(*) FILTER (WHERE event <> '') > 0
"""

CHECKPOINT_RECONCILE_SQL = """
WITH landed AS (
  SELECT file_key, max(landed_at)::TIMESTAMP AS landed_at FROM landed_lines
  WHERE ends_with(file_key, '.ndjson') GROUP BY file_key
), loaded AS (
  SELECT file_key, loaded_at::TIMESTAMP AS loaded_at FROM loaded_files WHERE file_key IS NOT NULL
)
SELECT coalesce(a.file_key, b.file_key) AS file_key,
       CASE WHEN a.file_key IS NULL THEN 'missing_object' ELSE 'not_loaded' END AS state,
       a.landed_at, b.loaded_at
FROM landed a FULL OUTER JOIN loaded b ON a.file_key = b.file_key
WHERE a.file_key IS NULL OR b.file_key IS NULL
"""

_FIRST_LANDINGS = _EVENT_LINES + """
, timed AS (
  SELECT event_id, org, file_key, landed_at::TIMESTAMP AS landed_at,
         strptime(json_extract_string(event, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') AS created_at
  FROM event_lines
  WHERE json_extract_string(event, '$.created_at') IS NOT NULL AND event_id IS NOT NULL
), firsts AS (
  SELECT event_id, org, created_at, landed_at AS first_landed_at,
         floor(epoch(landed_at) - epoch(created_at))::BIGINT AS lag_seconds
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, file_key) AS rn FROM timed)
  WHERE rn = 1
)
"""

LATE_LANDED_EVENTS_SQL = _FIRST_LANDINGS + """
SELECT event_id, org, created_at, first_landed_at, lag_seconds FROM firsts
WHERE lag_seconds >= 24 * 3600
"""

# Exact 50th/90th/99th percentile lags (nearest rank); the query's
# approximate values must lie within one percent of rank of these.
LANDING_LAG_EXACT_QUANTILES_SQL = _FIRST_LANDINGS + """
SELECT org, CAST(created_at AS DATE) AS event_date, count(*)::BIGINT AS events,
       quantile_disc(lag_seconds, 0.5)::BIGINT AS p50,
       quantile_disc(lag_seconds, 0.9)::BIGINT AS p90,
       quantile_disc(lag_seconds, 0.99)::BIGINT AS p99
FROM firsts GROUP BY ALL
"""

LOAD_AUDIT_SQL = f"""
WITH objs AS (
  SELECT file_key, count(*) FILTER (WHERE trim(line, {_WS}) <> '')::BIGINT AS events_loaded
  FROM landed_lines
  WHERE starts_with(file_key, 'source=github/') AND ends_with(file_key, '.ndjson')
    AND file_key NOT IN (SELECT file_key FROM loaded_files WHERE file_key IS NOT NULL)
  GROUP BY file_key
)
SELECT file_key, events_loaded,
       (SELECT count(*) FROM objs)::BIGINT AS run_files,
       (SELECT sum(events_loaded) FROM objs)::BIGINT AS run_events
FROM objs
"""

# -- data checks -------------------------------------------------------------

_NOT_NULL = {
    "raw": ("raw_events", ["event_id", "payload"]),
    "seed": ("seed_suppressed_users", ["user_id"]),
    "stg": ("stg_raw_events", ["event_id", "event_ts", "user_id", "user_login", "repo_id", "repo_source",
                               "event_type", "payload", "ingested_file", "loaded_at"]),
    "enriched": ("int_events_enriched", ["event_date", "is_meaningful_action", "action_weight"]),
    "dim_users": ("dim_users", ["user_id", "user_login", "first_event_ts", "last_event_ts"]),
    "dim_repos": ("dim_repos", ["repo_id", "repo_source"]),
    "dim_event_types": ("dim_event_types", ["event_type", "is_meaningful_action", "action_weight"]),
    "fact": ("fct_user_repo_engagement", ["event_date", "user_id", "repo_id", "event_type", "events_count",
                                          "meaningful_events_count", "engagement_score"]),
    "high_intent": ("aud_high_intent_users", ["user_id", "events_last_n_days",
                                              "meaningful_actions_last_n_days", "score_last_n_days"]),
    "newly_engaged": ("aud_newly_engaged_users", ["user_id", "user_login", "first_event_ts",
                                                  "first_meaningful_event_ts", "last_event_ts",
                                                  "audience_generated_at"]),
}

_UNIQUE = [("raw", "raw_events", "event_id"), ("stg", "stg_raw_events", "event_id"),
           ("dim_users", "dim_users", "user_id"), ("dim_repos", "dim_repos", "repo_id"),
           ("dim_event_types", "dim_event_types", "event_type"),
           ("high_intent", "aud_high_intent_users", "user_id"),
           ("newly_engaged", "aud_newly_engaged_users", "user_id")]

_RELATIONSHIPS = [("user_id", "dim_users"), ("repo_id", "dim_repos"), ("event_type", "dim_event_types")]


def _not_null_selects() -> list[str]:
    out = []
    for cte, (table, cols) in _NOT_NULL.items():
        for c in cols:
            out.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                       f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS failures FROM {cte}")
    return out


CHECK_NOT_NULL_SQL = EVENT_MODEL_CTES + "\nUNION ALL\n".join(_not_null_selects())

CHECK_UNIQUE_SQL = EVENT_MODEL_CTES + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"count(*)::BIGINT AS occurrences FROM {cte} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for cte, table, c in _UNIQUE)

CHECK_UNIQUE_GRAIN_SQL = EVENT_MODEL_CTES + """
SELECT event_date, user_id, repo_id, event_type, count(*)::BIGINT AS occurrences FROM fact
WHERE event_date IS NOT NULL AND user_id IS NOT NULL AND repo_id IS NOT NULL AND event_type IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

CHECK_RELATIONSHIPS_SQL = EVENT_MODEL_CTES + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*)::BIGINT AS orphan_rows "
    f"FROM fact WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {parent} WHERE {c} IS NOT NULL) "
    f"GROUP BY {c}"
    for c, parent in _RELATIONSHIPS)

CHECK_FRESHNESS_SQL = """
WITH loaded AS (
  SELECT DISTINCT l.file_key FROM landed_lines l JOIN loaded_files f USING (file_key)
  WHERE starts_with(l.file_key, 'source=github/') AND ends_with(l.file_key, '.ndjson')
    AND trim(l.line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
), newest AS (
  SELECT max(f.loaded_at)::TIMESTAMP AS max_loaded_at FROM loaded JOIN loaded_files f USING (file_key)
)
SELECT max_loaded_at,
       floor(epoch(TIMESTAMP '2026-11-02 06:00:00') - epoch(max_loaded_at))::BIGINT AS age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN epoch(TIMESTAMP '2026-11-02 06:00:00') - epoch(max_loaded_at) > 7 * 86400 THEN 'error'
            WHEN epoch(TIMESTAMP '2026-11-02 06:00:00') - epoch(max_loaded_at) > 2 * 86400 THEN 'warn'
            ELSE 'pass' END AS status
FROM newest
"""


def _report_selects() -> list[str]:
    out = []
    for cte, (table, cols) in _NOT_NULL.items():
        for c in cols:
            sev = "warn" if (table, c) == ("aud_newly_engaged_users", "first_meaningful_event_ts") else "error"
            out.append(f"SELECT '{table}' AS table_name, 'not_null' AS check_name, '{c}' AS column_name, "
                       f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS failures, '{sev}' AS severity FROM {cte}")
    for cte, table, c in _UNIQUE:
        out.append(f"SELECT '{table}', 'unique', '{c}', (SELECT count(*) FROM (SELECT {c} FROM {cte} "
                   f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))::BIGINT, 'error'")
    out.append("SELECT 'fct_user_repo_engagement', 'unique_grain', 'event_date,user_id,repo_id,event_type', "
               "(SELECT count(*) FROM (SELECT 1 FROM fact WHERE event_date IS NOT NULL AND user_id IS NOT NULL "
               "AND repo_id IS NOT NULL AND event_type IS NOT NULL GROUP BY event_date, user_id, repo_id, event_type "
               "HAVING count(*) > 1))::BIGINT, "
               "'error'")
    for c, parent in _RELATIONSHIPS:
        out.append(f"SELECT 'fct_user_repo_engagement', 'relationships', '{c}', (SELECT count(*) FROM fact "
                   f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {parent} WHERE {c} IS NOT NULL))"
                   f"::BIGINT, 'error'")
    return out


QUALITY_REPORT_SQL = EVENT_MODEL_CTES + ", checks AS (\n" + "\nUNION ALL\n".join(_report_selects()) + """
)
SELECT table_name, check_name, column_name, failures, severity, failures = 0 AS passed FROM checks
"""

# -- activity analytics ----------------------------------------------------------

DAILY_ACTIVE_USERS_SQL = EVENT_MODEL_CTES + """
SELECT event_date, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS active_users,
       count(DISTINCT CASE WHEN is_meaningful_action THEN user_id END)::BIGINT AS meaningful_users
FROM enriched WHERE event_date IS NOT NULL GROUP BY event_date
"""

ROLLING_ACTIVE_USERS_SQL = EVENT_MODEL_CTES + """
, days AS (
  SELECT CAST(d AS DATE) AS activity_date
  FROM (SELECT min(event_date) AS lo, max(event_date) AS hi FROM enriched WHERE user_id IS NOT NULL),
       generate_series(lo, hi, INTERVAL 1 DAY) g(d)
), ud AS (
  SELECT DISTINCT user_id, event_date FROM enriched WHERE user_id IS NOT NULL AND event_date IS NOT NULL
)
SELECT d.activity_date,
       count(DISTINCT CASE WHEN ud.event_date > d.activity_date - 7 THEN ud.user_id END)::BIGINT AS active_7d,
       count(DISTINCT ud.user_id)::BIGINT AS active_30d
FROM days d LEFT JOIN ud
  ON ud.event_date <= d.activity_date AND ud.event_date > d.activity_date - 30
GROUP BY d.activity_date
"""

USER_RETENTION_COHORTS_SQL = EVENT_MODEL_CTES + """
, cohorts AS (
  SELECT user_id, CAST(date_trunc('week', first_event_ts) AS DATE) AS cohort_week
  FROM dim_users WHERE user_id IS NOT NULL
), sizes AS (SELECT cohort_week, count(*)::BIGINT AS cohort_size FROM cohorts GROUP BY cohort_week),
weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week
  FROM enriched WHERE user_id IS NOT NULL AND event_date IS NOT NULL
)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
       s.cohort_size, count(*)::BIGINT AS active_users
FROM weeks w JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_week)
WHERE w.week >= c.cohort_week
GROUP BY ALL
"""

REPO_DAILY_ENGAGEMENT_SQL = EVENT_MODEL_CTES + """
SELECT event_date, repo_id, sum(events_count)::BIGINT AS events,
       sum(meaningful_events_count)::BIGINT AS meaningful_events,
       sum(engagement_score)::BIGINT AS score, count(DISTINCT user_id)::BIGINT AS active_users
FROM fact GROUP BY event_date, repo_id
"""

ORG_DAILY_ACTIVITY_SQL = EVENT_MODEL_CTES + """
SELECT event_date, json_extract_string(payload, '$.org.login') AS org, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE is_meaningful_action)::BIGINT AS meaningful_events,
       sum(action_weight)::BIGINT AS score, count(DISTINCT user_id)::BIGINT AS active_users
FROM enriched GROUP BY ALL
"""

EVENT_TYPE_DAILY_MIX_SQL = EVENT_MODEL_CTES + """
SELECT event_date, event_type, count(*)::BIGINT AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM enriched GROUP BY event_date, event_type
"""

BOT_ACTIVITY_SHARE_SQL = EVENT_MODEL_CTES + """
SELECT event_date, count(*)::BIGINT AS total_events,
       count(*) FILTER (WHERE ends_with(user_login, '[bot]'))::BIGINT AS bot_events,
       count(DISTINCT CASE WHEN ends_with(user_login, '[bot]') THEN user_id END)::BIGINT AS bot_users,
       count(*) FILTER (WHERE ends_with(user_login, '[bot]')) / count(*) AS bot_share
FROM enriched GROUP BY event_date
"""

USER_LOGIN_HISTORY_SQL = EVENT_MODEL_CTES + """
SELECT user_id, user_login, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       count(*)::BIGINT AS events, (count(*) OVER (PARTITION BY user_id))::BIGINT AS logins_for_user
FROM enriched WHERE user_id IS NOT NULL AND user_login IS NOT NULL GROUP BY user_id, user_login
"""

REPO_NAME_HISTORY_SQL = EVENT_MODEL_CTES + """
SELECT repo_id, repo_source, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       count(*)::BIGINT AS events, (count(*) OVER (PARTITION BY repo_id))::BIGINT AS names_for_repo
FROM enriched WHERE repo_id IS NOT NULL AND repo_source IS NOT NULL GROUP BY repo_id, repo_source
"""

USER_ENGAGEMENT_PROFILE_SQL = EVENT_MODEL_CTES + """
, all_time AS (
  SELECT user_id, sum(events_count) AS e, sum(meaningful_events_count) AS m, sum(engagement_score) AS s
  FROM fact GROUP BY user_id
)
SELECT d.user_id, d.user_login, d.first_event_ts, d.last_event_ts,
       coalesce(a.e, 0)::BIGINT AS all_events, coalesce(a.m, 0)::BIGINT AS all_meaningful,
       coalesce(a.s, 0)::BIGINT AS all_score,
       coalesce(w.events_last_n_days, 0)::BIGINT AS window_events,
       coalesce(w.meaningful_actions_last_n_days, 0)::BIGINT AS window_meaningful,
       coalesce(w.score_last_n_days, 0)::BIGINT AS window_score,
       d.user_id IN (SELECT user_id FROM high_intent WHERE user_id IS NOT NULL) AS in_high_intent,
       d.user_id IN (SELECT user_id FROM newly_engaged WHERE user_id IS NOT NULL) AS in_newly_engaged,
       d.user_id IN (SELECT user_id FROM seed WHERE user_id IS NOT NULL) AS suppressed
FROM dim_users d LEFT JOIN all_time a USING (user_id) LEFT JOIN window_activity w USING (user_id)
WHERE d.user_id IS NOT NULL
"""

SUPPRESSION_IMPACT_SQL = EVENT_MODEL_CTES + """
, reasons AS (SELECT user_id, min(reason COLLATE "binary") AS reason FROM seed
              WHERE user_id IS NOT NULL GROUP BY user_id),
hi AS (
  SELECT w.user_id, d.user_login FROM window_activity w JOIN dim_users d ON d.user_id = w.user_id
  WHERE w.score_last_n_days >= 10 OR w.meaningful_actions_last_n_days >= 5
), ne AS (
  SELECT user_id, user_login FROM dim_users
  WHERE first_event_ts >= TIMESTAMP '2026-11-02 06:00:00' - INTERVAL 14 DAY
)
SELECT 'high_intent' AS audience, hi.user_id, hi.user_login, r.reason FROM hi JOIN reasons r USING (user_id)
UNION ALL
SELECT 'newly_engaged', ne.user_id, ne.user_login, r.reason FROM ne JOIN reasons r USING (user_id)
"""

AUDIENCE_CHANGES_SQL = EVENT_MODEL_CTES + """
, hi_a AS (
  SELECT w.user_id FROM (
    SELECT user_id, sum(meaningful_events_count) AS m, sum(engagement_score) AS s FROM fact
    WHERE event_date >= DATE '2026-10-26' - INTERVAL 30 DAY GROUP BY user_id) w
  JOIN dim_users d ON d.user_id = w.user_id
  WHERE (w.s >= 10 OR w.m >= 5)
    AND w.user_id NOT IN (SELECT user_id FROM seed WHERE user_id IS NOT NULL)
), ne_a AS (
  SELECT user_id FROM dim_users
  WHERE first_event_ts >= TIMESTAMP '2026-10-26 06:00:00' - INTERVAL 14 DAY
    AND (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM seed WHERE user_id IS NOT NULL))
), pairs AS (
  SELECT 'high_intent' AS audience, user_id, 'a' AS side FROM hi_a
  UNION ALL SELECT 'high_intent', user_id, 'b' FROM high_intent
  UNION ALL SELECT 'newly_engaged', user_id, 'a' FROM ne_a
  UNION ALL SELECT 'newly_engaged', user_id, 'b' FROM newly_engaged
)
SELECT audience, user_id, CASE WHEN max(side) = 'b' THEN 'entered' ELSE 'left' END AS change
FROM pairs GROUP BY audience, user_id HAVING count(DISTINCT side) = 1
"""

AUDIENCE_HISTORY_SQL = EVENT_MODEL_CTES + """
, runs AS (
  SELECT CAST(d AS DATE) AS run_date, CAST(d AS TIMESTAMP) + INTERVAL 6 HOUR AS run_ts
  FROM generate_series(DATE '2026-10-03', DATE '2026-11-01', INTERVAL 1 DAY) g(d)
), hi AS (
  SELECT r.run_date, e.user_id FROM runs r JOIN enriched e
    ON e.event_ts < r.run_ts AND e.event_date >= r.run_date - 30
  WHERE e.user_id IS NOT NULL AND e.repo_id IS NOT NULL AND e.event_type IS NOT NULL
    AND e.user_id NOT IN (SELECT user_id FROM seed WHERE user_id IS NOT NULL)
  GROUP BY r.run_date, e.user_id
  HAVING sum(e.action_weight) >= 10 OR count(*) FILTER (WHERE e.is_meaningful_action) >= 5
), firsts AS (
  SELECT user_id, min(event_ts) AS f FROM enriched GROUP BY user_id
), ne AS (
  SELECT r.run_date, f.user_id FROM runs r JOIN firsts f
    ON f.f < r.run_ts AND f.f >= r.run_ts - INTERVAL 14 DAY
  WHERE f.user_id IS NULL OR f.user_id NOT IN (SELECT user_id FROM seed WHERE user_id IS NOT NULL)
)
SELECT r.run_date,
       (SELECT count(*) FROM hi WHERE hi.run_date = r.run_date)::BIGINT AS high_intent_users,
       (SELECT count(*) FROM ne WHERE ne.run_date = r.run_date)::BIGINT AS newly_engaged_users
FROM runs r
"""

ENTRY_REPO_CONVERSION_SQL = EVENT_MODEL_CTES + """
, e AS (
  SELECT * FROM enriched
  WHERE user_id IS NOT NULL AND repo_id IS NOT NULL AND event_ts IS NOT NULL
    AND user_id NOT IN (SELECT TRY_CAST(trim(user_id) AS BIGINT) FROM suppressed_users WHERE user_id IS NOT NULL)
), first AS (
  SELECT user_id, arg_min(repo_id, (event_ts, event_id::HUGEINT)) AS repo_id, min(event_ts) AS at
  FROM e GROUP BY user_id
  HAVING min(event_ts) <= TIMESTAMP '2026-11-02 06:00:00' - INTERVAL 720 HOUR
), outcome AS (
  SELECT f.user_id, any_value(f.repo_id) AS repo_id,
         sum(e.action_weight) >= 10 OR count(*) FILTER (e.is_meaningful_action) >= 5 AS converts
  FROM first f JOIN e ON e.user_id = f.user_id AND e.event_ts < f.at + INTERVAL 720 HOUR
  GROUP BY f.user_id
)
SELECT repo_id, count(*) AS new_users, count(*) FILTER (converts) AS converted_users,
       count(*) FILTER (converts) / count(*) AS conversion_rate
FROM outcome GROUP BY repo_id
"""
