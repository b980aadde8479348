"""Reference SQL (DuckDB dialect) stating what the log jobs return, used to test them.

Each constant is a complete query over the tables ``game_logs`` and ``ip_locations``.
"""

from landfall.functions.ip import IPV6_PATTERN

# Records that are JSON objects, typed; one row per record as landed (repeats kept).
_TYPED = r"""
typed AS (
  SELECT log_file_name, log_file_row_id, file_landed_utc, raw_log,
         raw_log->>'$.ip_address' AS ip_address,
         raw_log->>'$.user_event' AS user_event,
         raw_log->>'$.user_login' AS user_login,
         CASE WHEN regexp_full_match(raw_log->>'$.datetime_iso8601',
                                     '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
              THEN try_cast(replace(raw_log->>'$.datetime_iso8601', 'T', ' ') AS TIMESTAMP) END
           AS datetime_iso8601
  FROM game_logs
  WHERE json_valid(raw_log) AND json_type(raw_log) = 'OBJECT'
)"""

_PARSED = _TYPED + """,
parsed AS (SELECT * FROM typed WHERE ip_address IS NOT NULL)"""

_ADDR = _PARSED + r""",
addr AS (
  SELECT ip_address,
         CASE WHEN regexp_full_match(ip_address, '\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}')
                   AND list_max(list_transform(string_split(ip_address, '.'), lambda x: x::BIGINT)) <= 255
              THEN string_split(ip_address, '.')[1]::BIGINT * 16777216 + string_split(ip_address, '.')[2]::BIGINT * 65536
                 + string_split(ip_address, '.')[3]::BIGINT * 256 + string_split(ip_address, '.')[4]::BIGINT END AS ipv4
  FROM (SELECT DISTINCT ip_address FROM parsed)
)"""

_ENHANCED = _ADDR + """,
enh AS (
  SELECT p.ip_address, p.user_login AS gamer_name, p.user_event AS game_event_name,
         p.datetime_iso8601 AS game_event_utc, r.city, r.region, r.country, r.timezone AS gamer_ltz_name,
         timezone(r.timezone, timezone('UTC', p.datetime_iso8601)) AS game_event_ltz
  FROM parsed p JOIN addr a USING (ip_address)
  JOIN ip_locations r ON r.join_key = a.ipv4 - a.ipv4 % 65536 AND a.ipv4 BETWEEN r.start_ip_int AND r.end_ip_int
  WHERE p.datetime_iso8601 IS NOT NULL
),
enhanced AS (
  SELECT *, strftime(game_event_ltz, '%a') AS dow_name,
         CASE WHEN hour(game_event_ltz) <= 2 THEN 'Late at night'
              WHEN hour(game_event_ltz) <= 5 THEN 'Toward morning'
              WHEN hour(game_event_ltz) <= 8 THEN 'Early morning'
              WHEN hour(game_event_ltz) <= 10 THEN 'Mid-morning'
              WHEN hour(game_event_ltz) <= 12 THEN 'Late morning'
              WHEN hour(game_event_ltz) <= 14 THEN 'Early afternoon'
              WHEN hour(game_event_ltz) <= 16 THEN 'Mid-afternoon'
              WHEN hour(game_event_ltz) <= 18 THEN 'Late afternoon'
              WHEN hour(game_event_ltz) <= 20 THEN 'Early evening'
              ELSE 'Late evening' END AS tod_name
  FROM enh
)"""

_MERGED = _ENHANCED + """,
merged AS (
  SELECT DISTINCT * FROM enhanced
  WHERE gamer_name IS NOT NULL AND game_event_utc IS NOT NULL AND game_event_name IS NOT NULL
)"""

_SESSIONS = _MERGED + """,
sessions AS (
  SELECT *, game_event_ltz AS login,
         lead(game_event_ltz) OVER (PARTITION BY gamer_name
                                    ORDER BY game_event_ltz, country NULLS FIRST, city NULLS FIRST) AS logout
  FROM merged
),
closed AS (
  SELECT *, date_diff('minute', login, logout) AS game_session_length,
         CASE WHEN date_diff('minute', login, logout) < 10 THEN '< 10 mins'
              WHEN date_diff('minute', login, logout) < 20 THEN '10 to 19 mins'
              WHEN date_diff('minute', login, logout) < 30 THEN '20 to 29 mins'
              WHEN date_diff('minute', login, logout) < 40 THEN '30 to 39 mins'
              ELSE '> 40 mins' END AS session_length
  FROM sessions WHERE logout IS NOT NULL
)"""

LOGS_PARSED = "WITH " + _PARSED + """
SELECT ip_address, user_event, user_login, datetime_iso8601, raw_log FROM parsed"""

RAW_RECORDS = "WITH " + _TYPED + """
SELECT DISTINCT log_file_name, log_file_row_id, datetime_iso8601, user_event, user_login, ip_address FROM typed"""

QUARANTINE_REASONS = r"""
WITH pos AS (SELECT DISTINCT log_file_name, log_file_row_id, raw_log FROM game_logs),
chk AS (
  SELECT log_file_name, log_file_row_id,
         CASE WHEN json_valid(raw_log) THEN json_type(raw_log) = 'OBJECT' ELSE false END AS is_obj,
         CASE WHEN json_valid(raw_log) AND json_type(raw_log) = 'OBJECT' THEN raw_log END AS doc
  FROM pos
)
SELECT log_file_name, log_file_row_id, reason FROM (
  SELECT log_file_name, log_file_row_id,
    CASE WHEN NOT is_obj THEN 'not_json'
         WHEN doc->>'$.user_login' IS NULL OR trim(doc->>'$.user_login', ' ') = '' THEN 'no_gamer'
         WHEN NOT coalesce(regexp_full_match(doc->>'$.datetime_iso8601',
                   '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?'), false)
              OR try_cast(replace(doc->>'$.datetime_iso8601', 'T', ' ') AS TIMESTAMP) IS NULL THEN 'bad_time'
         WHEN coalesce(lower(trim(doc->>'$.user_event', ' ')) NOT IN ('login', 'logoff'), true) THEN 'bad_event'
    END AS reason
  FROM chk)
WHERE reason IS NOT NULL"""

DUPLICATE_EVENTS = "WITH " + _TYPED + """
SELECT user_login AS gamer_name, user_event AS game_event_name, datetime_iso8601 AS game_event_utc,
       count(*) AS copies, count(DISTINCT log_file_name) AS files
FROM (SELECT DISTINCT log_file_name, log_file_row_id, user_login, user_event, datetime_iso8601 FROM typed)
WHERE user_login IS NOT NULL AND user_event IS NOT NULL AND datetime_iso8601 IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""

LATE_RECORDS = "WITH " + _TYPED + """
SELECT DISTINCT log_file_name, log_file_row_id, user_login AS gamer_name, datetime_iso8601 AS game_event_utc,
       file_landed_utc,
       CAST(floor((epoch_us(file_landed_utc) - epoch_us(timezone('UTC', datetime_iso8601))) / 60000000) AS BIGINT) AS minutes_late
FROM typed
WHERE datetime_iso8601 IS NOT NULL
  AND epoch_us(file_landed_utc) - epoch_us(timezone('UTC', datetime_iso8601)) > 86400000000::BIGINT"""

ADDRESS_FIELDS = "WITH " + _ADDR + f"""
SELECT ip_address,
       CASE WHEN ipv4 IS NOT NULL OR regexp_full_match(ip_address, '{IPV6_PATTERN}') THEN ip_address END AS host,
       CASE WHEN ipv4 IS NOT NULL THEN 4 WHEN regexp_full_match(ip_address, '{IPV6_PATTERN}') THEN 6 END AS family,
       ipv4, ipv4 - ipv4 % 65536 AS join_key
FROM addr"""

RANGE_MATCHES = "WITH " + _ADDR + """
SELECT a.ip_address, r.start_ip, r.city, r.region, r.country, r.timezone
FROM addr a JOIN ip_locations r ON a.ipv4 BETWEEN r.start_ip_int AND r.end_ip_int"""

UNLOCATED_ADDRESSES = "WITH " + _ADDR + f""",
usage AS (SELECT ip_address, count(*) AS row_count, count(DISTINCT user_login) AS gamers FROM parsed GROUP BY 1),
why AS (
  SELECT a.ip_address,
    CASE WHEN a.ipv4 IS NULL AND NOT regexp_full_match(a.ip_address, '{IPV6_PATTERN}') THEN 'malformed'
         WHEN a.ipv4 IS NULL THEN 'ipv6'
         WHEN NOT EXISTS (SELECT 1 FROM ip_locations r WHERE a.ipv4 BETWEEN r.start_ip_int AND r.end_ip_int) THEN 'no_range'
         WHEN NOT EXISTS (SELECT 1 FROM ip_locations r WHERE a.ipv4 BETWEEN r.start_ip_int AND r.end_ip_int
                          AND r.join_key = a.ipv4 - a.ipv4 % 65536) THEN 'missed_by_key' END AS reason
  FROM addr a)
SELECT ip_address, reason, row_count, gamers FROM why JOIN usage USING (ip_address) WHERE reason IS NOT NULL"""

RANGE_PROBLEMS = """
WITH r AS (SELECT * FROM ip_locations WHERE start_ip_int IS NOT NULL AND end_ip_int IS NOT NULL)
SELECT start_ip, 'inverted' AS problem FROM r WHERE start_ip_int > end_ip_int
UNION SELECT start_ip, 'bad_join_key' FROM r WHERE join_key IS NULL OR join_key <> start_ip_int - start_ip_int % 65536
UNION SELECT start_ip, 'crosses_key' FROM r WHERE start_ip_int // 65536 <> end_ip_int // 65536
UNION SELECT a.start_ip, 'overlap' FROM r a JOIN r b ON a.start_ip <> b.start_ip
      AND a.start_ip_int <= a.end_ip_int AND b.start_ip_int <= b.end_ip_int
      AND a.start_ip_int <= b.end_ip_int AND b.start_ip_int <= a.end_ip_int"""

ENHANCED_EVENTS = "WITH " + _ENHANCED + """
SELECT ip_address, gamer_name, game_event_name, game_event_utc, city, region, country, gamer_ltz_name,
       game_event_ltz, dow_name, tod_name FROM enhanced"""

MERGED_EVENTS = "WITH " + _MERGED + """
SELECT ip_address, gamer_name, game_event_name, game_event_utc, city, region, country, gamer_ltz_name,
       game_event_ltz, dow_name, tod_name FROM merged"""

SESSION_LENGTHS = "WITH " + _SESSIONS + """
SELECT gamer_name, login, logout, coalesce(date_diff('minute', login, logout), 0) AS game_session_length
FROM sessions"""

SESSION_HEATGRID = "WITH " + _SESSIONS + """
SELECT session_length, tod_name FROM closed"""

HEATGRID_COUNTS = "WITH " + _SESSIONS + """
SELECT session_length, tod_name, count(*) AS sessions, sum(game_session_length)::BIGINT AS total_minutes
FROM closed GROUP BY ALL"""

MINUTES_BY_COUNTRY = "WITH " + _SESSIONS + """
SELECT country, tod_name, count(*) AS sessions, sum(game_session_length)::BIGINT AS total_minutes,
       sum(game_session_length) / count(*) AS avg_minutes
FROM closed GROUP BY ALL"""

SESSIONS_BY_WEEKDAY = "WITH " + _SESSIONS + """
SELECT dow_name, tod_name, count(*) AS sessions, sum(game_session_length)::BIGINT AS total_minutes,
       count(*) FILTER (WHERE game_session_length >= 40) AS long_sessions
FROM closed GROUP BY ALL"""

EVENT_TIMES = "WITH " + _MERGED + """
SELECT gamer_name, string_agg(CAST(game_event_ltz AS VARCHAR), ' / ' ORDER BY game_event_ltz) AS login_and_logout,
       count(*) AS event_count
FROM merged GROUP BY 1"""

DAILY_ACTIVITY = "WITH " + _MERGED + """
SELECT gamer_name, CAST(game_event_ltz AS DATE) AS local_date, count(*) AS events,
       count(*) FILTER (WHERE game_event_name = 'login') AS logins,
       count(*) FILTER (WHERE game_event_name = 'logoff') AS logoffs,
       min(game_event_ltz) AS first_event_ltz, max(game_event_ltz) AS last_event_ltz,
       count(DISTINCT city) AS places
FROM merged GROUP BY 1, 2"""

GAMERS_PER_COUNTRY_DAY = "WITH " + _MERGED + """
SELECT country, CAST(game_event_utc AS DATE) AS event_date, count(DISTINCT gamer_name)::DOUBLE AS gamers_approx
FROM merged GROUP BY 1, 2"""

EVENTS_IN_DENVER = "WITH " + _PARSED + """
SELECT user_login AS gamer_name, datetime_iso8601 AS game_event_utc,
       timezone('America/Denver', timezone('UTC', datetime_iso8601)) AS event_time_in_zone
FROM parsed WHERE datetime_iso8601 IS NOT NULL"""

LAYER_COUNTS = "WITH " + _ENHANCED + """
SELECT 'files' AS layer, count(DISTINCT log_file_name) AS row_count FROM game_logs
UNION ALL SELECT 'raw', count(*) FROM (SELECT DISTINCT log_file_name, log_file_row_id FROM typed)
UNION ALL SELECT 'parsed', count(*) FROM parsed
UNION ALL SELECT 'enhanced', count(*) FROM enhanced"""

DELETE_MATCHING = """
SELECT log_file_name, log_file_row_id, file_landed_utc, raw_log FROM game_logs
WHERE NOT contains(raw_log, 'ConsoleClient')"""

LOOKUP_COVERAGE = "WITH " + _ADDR + """,
located AS (
  SELECT DISTINCT a.ip_address FROM addr a JOIN ip_locations r
    ON r.join_key = a.ipv4 - a.ipv4 % 65536 AND a.ipv4 BETWEEN r.start_ip_int AND r.end_ip_int)
SELECT CAST(p.datetime_iso8601 AS DATE) AS event_date, count(*) AS rows,
       count(l.ip_address) AS located_rows, count(l.ip_address) / count(*) AS located_share
FROM parsed p LEFT JOIN located l USING (ip_address)
WHERE p.datetime_iso8601 IS NOT NULL GROUP BY 1"""

UNCLOSED_LOGINS = "WITH " + _MERGED + """,
nxt AS (
  SELECT gamer_name, game_event_name,
         lead(game_event_name) OVER (PARTITION BY gamer_name
                                     ORDER BY game_event_ltz, country NULLS FIRST, city NULLS FIRST,
                                              game_event_name NULLS FIRST) AS next_name
  FROM merged)
SELECT gamer_name, count(*) FILTER (WHERE game_event_name = 'login') AS logins,
       count(*) FILTER (WHERE game_event_name = 'login' AND coalesce(next_name = 'logoff', false) = false) AS unclosed_logins
FROM nxt GROUP BY 1 HAVING count(*) FILTER (WHERE game_event_name = 'login') > 0"""
