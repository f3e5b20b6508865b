"""Expected-result SQL (DuckDB dialect) for erasure, replay, sessions, name
periods, engagement totals and the fate of landed lines; the tests compare the Spark jobs with it."""

from eventide.operators.model_sql import EVENT_MODEL_CTES

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

# The landing zone without the events of users who opted out.
ERASED_LANDING_SQL = f"""
WITH requests AS (
  SELECT DISTINCT CAST(trim(user_id) AS BIGINT) AS user_id FROM suppressed_users
  WHERE lower(trim(reason, {_WS})) = 'opted out' AND user_id IS NOT NULL
), lines AS (
  SELECT *, CASE WHEN trim(line, {_WS}) <> '' THEN CAST(trim(json_extract_string(line, '$.actor.id')) AS BIGINT) END AS user_id
  FROM landed_lines WHERE ends_with(file_key, '.ndjson')
)
SELECT file_key, CAST(row_number() OVER (PARTITION BY file_key ORDER BY line_no) AS INTEGER) AS line_no, line
FROM lines l WHERE NOT EXISTS (SELECT 1 FROM requests r WHERE r.user_id = l.user_id)
"""

# Staging after the objects of one week were written again as the newest writes.
_IN_WEEK = r"""try_strptime(regexp_extract(l.file_key,
  '(?:^|/)(year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/hour=[0-9]{2})/', 1), 'year=%Y/month=%m/day=%d/hour=%H')
  BETWEEN TIMESTAMP '2026-09-14 00:00:00' AND TIMESTAMP '2026-09-20 23:59:59'"""
REPLAYED_STAGING_SQL = EVENT_MODEL_CTES.replace(
    "CASE WHEN f.loaded_at IS NULL", f"CASE WHEN {_IN_WEEK} THEN 2 WHEN f.loaded_at IS NULL").replace(
    "coalesce(f.loaded_at", f"coalesce(CASE WHEN {_IN_WEEK} THEN TIMESTAMP '2026-11-03 06:00:00' END, f.loaded_at"
) + "SELECT * FROM stg"

USER_SESSIONS_SQL = EVENT_MODEL_CTES + """
, ordered AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) >= INTERVAL 30 MINUTE, true) AS starts
  FROM enriched WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY event_ts RANGE UNBOUNDED PRECEDING) AS session FROM ordered
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       date_diff('second', min(event_ts), max(event_ts)) AS duration_seconds, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE is_meaningful_action)::BIGINT AS meaningful_events, sum(action_weight)::BIGINT AS score
FROM numbered GROUP BY user_id, session
"""

REPO_NAME_PERIODS_SQL = EVENT_MODEL_CTES + """
, named AS (
  SELECT *, event_id::DECIMAL(38,0) AS num, coalesce(
    last_value(repo_source IGNORE NULLS) OVER (PARTITION BY repo_id ORDER BY event_ts, event_id::DECIMAL(38,0)),
    first_value(repo_source IGNORE NULLS) OVER (PARTITION BY repo_id ORDER BY event_ts, event_id::DECIMAL(38,0)
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS name
  FROM enriched WHERE repo_id IS NOT NULL AND event_ts IS NOT NULL
), marked AS (
  SELECT *, (name IS DISTINCT FROM lag(name) OVER (PARTITION BY repo_id ORDER BY event_ts, num))::INT AS changes
  FROM named WHERE name IS NOT NULL
), numbered AS (
  SELECT *, sum(changes) OVER (PARTITION BY repo_id ORDER BY event_ts, num) AS period_no FROM marked
), periods AS (
  SELECT repo_id, period_no::INT AS period_no, any_value(name) AS repo_source, min(event_ts) AS valid_from, count(*)::BIGINT AS events,
         count(*) FILTER (WHERE is_meaningful_action)::BIGINT AS meaningful_events, sum(action_weight)::BIGINT AS score
  FROM numbered GROUP BY repo_id, period_no
)
SELECT repo_id, period_no, repo_source, valid_from, lead(valid_from) OVER (PARTITION BY repo_id ORDER BY period_no) AS valid_to,
       events, meaningful_events, score
FROM periods
"""

ENGAGEMENT_TOTALS_SQL = EVENT_MODEL_CTES + """
, events AS (SELECT *, json_extract_string(payload, '$.org.login') AS org FROM enriched)
SELECT grouping(event_date) = 1 AS all_dates, grouping(org) = 1 AS all_orgs, grouping(event_type) = 1 AS all_types,
       event_date, org, event_type, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE is_meaningful_action)::BIGINT AS meaningful_events, sum(action_weight)::BIGINT AS score,
       count(DISTINCT user_id)::BIGINT AS active_users
FROM events GROUP BY CUBE (event_date, org, event_type)
"""

# What became of each landed line: superseded ones are those that left no raw row.
TRACE_LANDED_LINES_SQL = EVENT_MODEL_CTES + f"""
, landed AS (
  SELECT file_key, trim(line, {_WS}) AS text,
         starts_with(file_key, 'source=github/') AND ends_with(file_key, '.ndjson') AS is_read
  FROM landed_lines
), fates AS (
  SELECT file_key, CASE WHEN NOT is_read THEN 'ignored' WHEN text = '' THEN 'blank'
         WHEN json_extract_string(text, '$.id') IS NULL THEN 'unusable' ELSE 'usable' END AS fate
  FROM landed
), kept AS (
  SELECT ingested_file AS file_key, CASE WHEN event_ts IS NULL THEN 'no_time' WHEN user_id IS NULL THEN 'no_user'
         WHEN repo_id IS NULL THEN 'no_repo' WHEN event_type IS NULL THEN 'no_type' ELSE 'in_fact' END AS fate
  FROM stg
), counted AS (
  SELECT file_key, fate, count(*) AS lines FROM fates WHERE fate <> 'usable' GROUP BY ALL
  UNION ALL SELECT file_key, fate, count(*) FROM kept GROUP BY ALL
  UNION ALL SELECT f.file_key, 'superseded', count(*) - coalesce(any_value(k.lines), 0)
  FROM fates f LEFT JOIN (SELECT file_key, count(*) AS lines FROM kept GROUP BY ALL) k USING (file_key)
  WHERE f.fate = 'usable' GROUP BY ALL
)
SELECT file_key, fate, lines::BIGINT AS lines FROM counted WHERE lines > 0
"""
