"""Expected-result SQL (DuckDB dialect) for the event model and its marts.

Each constant states, as plain SQL over the input tables ``landed_lines``,
``loaded_files`` and ``suppressed_users``, what one table of the model holds
with the default parameters (``as_of`` 2026-11-02 06:00:00 UTC). The tests
run them in DuckDB and compare with the Spark operators. Times are returned
as naive UTC timestamps.
"""

# Staged and enriched events, dimensions, fact and audiences as CTEs; the
# constants below append one final SELECT each. AS_OF is filled in by
# model_ctes().
_MODEL_CTES_TEMPLATE = r"""
WITH lines AS (
  SELECT file_key, line_no, landed_at,
         trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS event
  FROM landed_lines
  WHERE starts_with(file_key, 'source=github/') AND ends_with(file_key, '.ndjson')
),
stamped AS (
  SELECT l.file_key, l.line_no, l.event,
         CASE WHEN f.loaded_at IS NULL THEN 1 ELSE 0 END AS pending,
         coalesce(f.loaded_at::TIMESTAMP, TIMESTAMP 'AS_OF') AS loaded_at
  FROM lines l LEFT JOIN loaded_files f USING (file_key)
  WHERE l.event <> ''
),
raw_lines AS (
  SELECT json_extract_string(event, '$.id') AS event_id,
         json_extract_string(event, '$.created_at') AS event_ts,
         json_extract_string(event, '$.actor.id') AS user_id,
         json_extract_string(event, '$.actor.login') AS user_login,
         json_extract_string(event, '$.repo.name') AS repo_source,
         json_extract_string(event, '$.type') AS event_type,
         event AS payload, file_key AS ingested_file, loaded_at,
         pending, line_no
  FROM stamped
),
raw AS (
  SELECT event_id, event_ts, user_id, user_login, repo_source, event_type,
         payload, ingested_file, loaded_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
             ORDER BY pending DESC, loaded_at DESC, ingested_file DESC, line_no DESC) AS rn
    FROM raw_lines
  ) WHERE rn = 1
),
stg AS (
  SELECT event_id,
         strptime(json_extract_string(payload, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ') AS event_ts,
         CAST(trim(json_extract_string(payload, '$.actor.id')) AS BIGINT) AS user_id,
         lower(trim(json_extract_string(payload, '$.actor.login'), ' ')) AS user_login,
         CAST(trim(json_extract_string(payload, '$.repo.id')) AS BIGINT) AS repo_id,
         lower(trim(json_extract_string(payload, '$.repo.name'), ' ')) AS repo_source,
         upper(trim(json_extract_string(payload, '$.type'), ' ')) AS event_type,
         payload, ingested_file, loaded_at
  FROM raw WHERE event_id IS NOT NULL
),
enriched AS (
  SELECT event_id, event_ts, CAST(event_ts AS DATE) AS event_date, user_id, user_login,
         repo_id, repo_source, event_type, payload, loaded_at,
         coalesce(event_type IN ('PULLREQUESTEVENT', 'PUSHEVENT', 'ISSUESEVENT',
             'ISSUECOMMENTEVENT', 'PULLREQUESTREVIEWCOMMENTEVENT', 'CREATEEVENT',
             'WATCHEVENT'), false) AS is_meaningful_action,
         CAST(CASE event_type
           WHEN 'PULLREQUESTEVENT' THEN 5
           WHEN 'PUSHEVENT' THEN 3
           WHEN 'ISSUESEVENT' THEN 2
           WHEN 'ISSUECOMMENTEVENT' THEN 2
           WHEN 'PULLREQUESTREVIEWCOMMENTEVENT' THEN 2
           WHEN 'CREATEEVENT' THEN 1
           WHEN 'WATCHEVENT' THEN 1
           ELSE 0 END AS INTEGER) AS action_weight
  FROM stg
),
dim_users AS (
  SELECT user_id, min(user_login COLLATE "binary") AS user_login,
         min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
         min(CASE WHEN is_meaningful_action THEN event_ts END) AS first_meaningful_event_ts,
         max(CASE WHEN is_meaningful_action THEN event_ts END) AS last_meaningful_event_ts
  FROM enriched GROUP BY user_id
),
dim_repos AS (
  SELECT DISTINCT repo_id, repo_source FROM enriched
  WHERE repo_id IS NOT NULL AND repo_source IS NOT NULL
),
dim_event_types AS (
  SELECT event_type, bool_or(is_meaningful_action) AS is_meaningful_action,
         max(action_weight) AS action_weight
  FROM enriched WHERE event_type IS NOT NULL GROUP BY event_type
),
fact AS (
  SELECT event_date, user_id, repo_id, event_type,
         count(*)::BIGINT AS events_count,
         count(*) FILTER (WHERE is_meaningful_action)::BIGINT AS meaningful_events_count,
         sum(action_weight)::BIGINT AS engagement_score,
         TIMESTAMP 'AS_OF' AS transformed_at
  FROM enriched
  WHERE event_date IS NOT NULL AND user_id IS NOT NULL AND repo_id IS NOT NULL
    AND event_type IS NOT NULL
  GROUP BY ALL
),
seed AS (
  SELECT CAST(trim(user_id) AS BIGINT) AS user_id, user_login, reason FROM suppressed_users
),
window_activity AS (
  SELECT user_id, sum(events_count)::BIGINT AS events_last_n_days,
         sum(meaningful_events_count)::BIGINT AS meaningful_actions_last_n_days,
         sum(engagement_score)::BIGINT AS score_last_n_days
  FROM fact WHERE event_date >= CAST(TIMESTAMP 'AS_OF' AS DATE) - INTERVAL 30 DAY
  GROUP BY user_id
),
high_intent AS (
  SELECT w.user_id, d.user_login, w.events_last_n_days, w.meaningful_actions_last_n_days,
         w.score_last_n_days, TIMESTAMP 'AS_OF' AS audience_generated_at
  FROM window_activity w JOIN dim_users d ON d.user_id = w.user_id
  WHERE (w.score_last_n_days >= 10 OR w.meaningful_actions_last_n_days >= 5)
    AND w.user_id NOT IN (SELECT user_id FROM seed WHERE user_id IS NOT NULL)
),
newly_engaged AS (
  SELECT user_id, user_login, first_event_ts, first_meaningful_event_ts, last_event_ts,
         TIMESTAMP 'AS_OF' AS audience_generated_at
  FROM dim_users
  WHERE first_event_ts >= TIMESTAMP 'AS_OF' - INTERVAL 14 DAY
    AND (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM seed WHERE user_id IS NOT NULL))
)
"""


def model_ctes(as_of: str = "2026-11-02 06:00:00") -> str:
    """The model CTEs with the run clock ``as_of`` (UTC, 'YYYY-MM-DD HH:MM:SS')."""
    return _MODEL_CTES_TEMPLATE.replace("AS_OF", as_of)


EVENT_MODEL_CTES = model_ctes()

RAW_EVENTS_SQL = EVENT_MODEL_CTES + """
SELECT event_id, event_ts, user_id, user_login, repo_source, event_type, payload,
       ingested_file, loaded_at FROM raw_lines
"""

UPSERT_RAW_EVENTS_SQL = EVENT_MODEL_CTES + "SELECT * FROM raw"
STG_RAW_EVENTS_SQL = EVENT_MODEL_CTES + "SELECT * FROM stg"
INT_EVENTS_ENRICHED_SQL = EVENT_MODEL_CTES + "SELECT * FROM enriched"
DIM_USERS_SQL = EVENT_MODEL_CTES + "SELECT * FROM dim_users"
DIM_REPOS_SQL = EVENT_MODEL_CTES + "SELECT * FROM dim_repos"
DIM_EVENT_TYPES_SQL = EVENT_MODEL_CTES + "SELECT * FROM dim_event_types"
FCT_USER_REPO_ENGAGEMENT_SQL = EVENT_MODEL_CTES + "SELECT * FROM fact"
USER_WINDOW_ACTIVITY_SQL = EVENT_MODEL_CTES + "SELECT * FROM window_activity"
AUD_HIGH_INTENT_USERS_SQL = EVENT_MODEL_CTES + "SELECT * FROM high_intent"
AUD_NEWLY_ENGAGED_USERS_SQL = EVENT_MODEL_CTES + "SELECT * FROM newly_engaged"

SUPPRESS_USERS_SQL = EVENT_MODEL_CTES + """
SELECT * FROM dim_users
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM seed WHERE user_id IS NOT NULL)
"""

LOAD_SUPPRESSION_LIST_SQL = EVENT_MODEL_CTES + "SELECT * FROM seed"

DAILY_EVENT_TOTALS_SQL = EVENT_MODEL_CTES + """
SELECT event_date, sum(events_count)::BIGINT AS total_events
FROM fact GROUP BY event_date ORDER BY event_date DESC LIMIT 30
"""

TOP_USERS_BY_SCORE_SQL = EVENT_MODEL_CTES + """
SELECT f.user_id, d.user_login, f.total_score FROM (
  SELECT user_id, sum(engagement_score)::BIGINT AS total_score FROM fact GROUP BY user_id
) f JOIN dim_users d ON d.user_id = f.user_id
ORDER BY f.total_score DESC, f.user_id ASC LIMIT 10
"""

TOP_REPOS_BY_EVENTS_SQL = EVENT_MODEL_CTES + """
SELECT r.repo_source, sum(f.n)::BIGINT AS total_events FROM (
  SELECT repo_id, sum(events_count) AS n FROM fact GROUP BY repo_id
) f JOIN dim_repos r ON r.repo_id = f.repo_id
GROUP BY r.repo_source ORDER BY total_events DESC, r.repo_source COLLATE "binary" ASC LIMIT 10
"""


def _sweep_sql(score_thresholds, meaningful_thresholds) -> str:
    rows = []
    for st in score_thresholds:
        for mt in meaningful_thresholds:
            rows.append(f"""
SELECT {st}::BIGINT AS score_threshold, {mt}::BIGINT AS meaningful_threshold,
  count(*) FILTER (WHERE score_last_n_days >= {st} OR meaningful_actions_last_n_days >= {mt})::BIGINT AS audience_users,
  count(*) FILTER (WHERE score_last_n_days >= {st} AND meaningful_actions_last_n_days < {mt})::BIGINT AS by_score_only,
  count(*) FILTER (WHERE meaningful_actions_last_n_days >= {mt} AND score_last_n_days < {st})::BIGINT AS by_meaningful_only
FROM users""")
    return EVENT_MODEL_CTES + """
, users AS (
  SELECT w.* FROM window_activity w JOIN dim_users d ON d.user_id = w.user_id
  WHERE w.user_id NOT IN (SELECT user_id FROM seed WHERE user_id IS NOT NULL)
)
""" + "\nUNION ALL".join(rows)


# Audience size per threshold pair over the grid score 5..30 x meaningful 1..13.
HIGH_INTENT_THRESHOLD_SWEEP_SQL = _sweep_sql((5, 10, 15, 20, 25, 30), (1, 2, 3, 5, 8, 13))

# Raw rows loaded at or after the prior enriched table's newest load less one
# day; the prior table holds only the objects already in the checkpoint.
INCREMENTAL_WINDOW_SQL = EVENT_MODEL_CTES + """
, prior AS (
  SELECT max(s.loaded_at) AS newest FROM stamped s WHERE s.pending = 0
    AND json_extract_string(s.event, '$.id') IS NOT NULL
)
SELECT * FROM raw
WHERE loaded_at >= coalesce((SELECT newest FROM prior) - INTERVAL 1 DAY, TIMESTAMP '1900-01-01 00:00:00')
"""

# An incremental merge ends equal to the full build.
INCREMENTAL_MERGE_SQL = INT_EVENTS_ENRICHED_SQL

# The fact under changed scoring rules: push events weigh 2, pull-request
# reviews are meaningful with weight 4; all other rules as before.
RESCORED_FACT_SQL = FCT_USER_REPO_ENGAGEMENT_SQL.replace(
    "WHEN 'PUSHEVENT' THEN 3", "WHEN 'PUSHEVENT' THEN 2\n           WHEN 'PULLREQUESTREVIEWEVENT' THEN 4"
).replace("'WATCHEVENT'), false) AS is_meaningful_action", "'WATCHEVENT', 'PULLREQUESTREVIEWEVENT'), false) AS is_meaningful_action")
