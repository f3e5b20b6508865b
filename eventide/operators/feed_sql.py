"""Expected-result SQL (DuckDB dialect) for the feed and ingest queries over
``feed_events`` and ``landed_lines``; the tests compare the Spark operators
and jobs with them."""

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

_FEED = f"""
WITH landed AS (
  SELECT nullif(regexp_extract(file_key, '(?:^|/)org=([^/]*)/', 1), '') AS org,
         TRY_CAST(json_extract_string(trim(line, {_WS}), '$.id') AS DECIMAL(38,0)) AS num
  FROM landed_lines
  WHERE starts_with(file_key, 'source=github/') AND ends_with(file_key, '.ndjson')
    AND trim(line, {_WS}) <> ''
), feed AS (
  SELECT *, json_extract_string(body, '$.id') AS event_id,
         TRY_CAST(json_extract_string(body, '$.id') AS DECIMAL(38,0)) AS num
  FROM feed_events
)
"""

# Feed events above the largest landed id, one row per id, body of the latest poll.
INGEST_NEW_EVENTS_SQL = _FEED + """
, kept AS (SELECT * FROM feed WHERE num > (SELECT max(num) FROM landed) OR (SELECT max(num) FROM landed) IS NULL),
per_event AS (
  SELECT event_id, arg_max(org, (polled_at, poll_id, page, slot)) AS org,
         arg_max(body, (polled_at, poll_id, page, slot)) AS body, max(num) AS num
  FROM kept WHERE event_id IS NOT NULL GROUP BY event_id
)
SELECT event_id, org, body, num = (SELECT max(num) FROM per_event) AS is_newest FROM per_event
"""

FEED_POLL_OVERLAP_SQL = _FEED + f"""
, landed_ids AS (
  SELECT DISTINCT json_extract_string(trim(line, {_WS}), '$.id') AS event_id FROM landed_lines
  WHERE starts_with(file_key, 'source=github/') AND ends_with(file_key, '.ndjson')
    AND trim(line, {_WS}) <> ''
), firsts AS (
  SELECT org, event_id, min((polled_at, poll_id)) AS first FROM feed GROUP BY org, event_id
), tagged AS (
  SELECT f.poll_id, f.org, f.polled_at,
         f.event_id IN (SELECT event_id FROM landed_ids) AS is_landed,
         (f.polled_at, f.poll_id) > fi.first AS is_later
  FROM feed f LEFT JOIN firsts fi ON fi.org = f.org AND fi.event_id = f.event_id
)
SELECT poll_id, org, polled_at::TIMESTAMP AS polled_at, count(*)::BIGINT AS returned,
       count(*) FILTER (WHERE coalesce(is_landed, false))::BIGINT AS already_landed,
       count(*) FILTER (WHERE NOT coalesce(is_landed, false) AND coalesce(is_later, false))::BIGINT AS seen_earlier,
       count(*) FILTER (WHERE NOT coalesce(is_landed, false) AND NOT coalesce(is_later, false))::BIGINT AS new_events
FROM tagged GROUP BY poll_id, org, polled_at
"""

# Poll by poll: keep ids above the org's cursor (the largest landed id of the
# org, raised by every earlier poll of the org), one object per kept poll.
INGEST_FEED_TO_LANDING_SQL = _FEED + """
, start AS (SELECT org, max(num) AS start_cursor FROM landed GROUP BY org),
polls AS (
  SELECT org, poll_id, polled_at, max(num) AS poll_max FROM feed GROUP BY org, poll_id, polled_at
), cursors AS (
  SELECT p.poll_id, greatest(s.start_cursor, max(p.poll_max) OVER (
           PARTITION BY p.org ORDER BY p.polled_at, p.poll_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS cursor_before,
         s.start_cursor
  FROM polls p LEFT JOIN start s USING (org)
), kept AS (
  SELECT f.* FROM feed f JOIN cursors c USING (poll_id)
  WHERE coalesce(c.cursor_before, c.start_cursor) IS NULL OR f.num > coalesce(c.cursor_before, c.start_cursor)
), keyed AS (
  SELECT k.*, 'source=github/org=' || org || '/year=' || strftime(polled_at::TIMESTAMP, '%Y')
         || '/month=' || strftime(polled_at::TIMESTAMP, '%m') || '/day=' || strftime(polled_at::TIMESTAMP, '%d')
         || '/hour=' || strftime(polled_at::TIMESTAMP, '%H')
         || '/events-latest-' || arg_max(event_id, num) OVER (PARTITION BY poll_id)
         || '-oldest-' || arg_min(event_id, num) OVER (PARTITION BY poll_id) || '.ndjson' AS file_key
  FROM kept k
)
SELECT file_key, (row_number() OVER (PARTITION BY poll_id ORDER BY num DESC, page, slot))::INTEGER AS line_no,
       event_id
FROM keyed
"""

# New events (as INGEST_NEW_EVENTS_SQL), one object per organisation and
# UTC hour of the event's first poll, lines by id descending.
LAND_NDJSON_SQL = INGEST_NEW_EVENTS_SQL.replace(
    "SELECT event_id, org, body, num = (SELECT max(num) FROM per_event) AS is_newest FROM per_event",
    """, first_poll AS (SELECT event_id, min(polled_at)::TIMESTAMP AS fp FROM feed GROUP BY event_id),
ev AS (
  SELECT p.event_id, p.org, p.body, p.num, date_trunc('hour', f.fp) AS hour
  FROM per_event p JOIN first_poll f USING (event_id)
), keyed AS (
  SELECT ev.*, 'source=github/org=' || org || '/year=' || strftime(hour, '%Y') || '/month=' || strftime(hour, '%m')
         || '/day=' || strftime(hour, '%d') || '/hour=' || strftime(hour, '%H')
         || '/events-latest-' || arg_max(event_id, num) OVER (PARTITION BY org, hour)
         || '-oldest-' || arg_min(event_id, num) OVER (PARTITION BY org, hour) || '.ndjson' AS file_key
  FROM ev
)
SELECT file_key, (row_number() OVER (PARTITION BY file_key ORDER BY num DESC, event_id))::INTEGER AS line_no,
       body AS line
FROM keyed""")
