"""DuckDB reference SQL for the session and activity queries."""

from millrace.queries.sql_parts import exact_mean

_PARSED_SESSION_LOG = r"""(
    SELECT *, CASE WHEN regexp_full_match(time_text, '\d\d-[A-Za-z]{3}-\d{4} \d\d:\d\d')
        THEN try_strptime(time_text, '%d-%b-%Y %H:%M') END AS event_time
    FROM session_log
)"""

SESSION_DAILY_EVENTS = f"""
SELECT CAST(event_time AS DATE) AS event_date, count(event_id) AS total_events
FROM {_PARSED_SESSION_LOG} GROUP BY 1
"""

SESSION_DURATIONS = f"""
SELECT user_id, session_id, count(*) AS event_count,
    min(event_time) AS min_time, max(event_time) AS max_time,
    date_diff('second', min(event_time), max(event_time)) AS session_duration_seconds
FROM {_PARSED_SESSION_LOG} GROUP BY user_id, session_id
"""

SESSION_EVENT_COUNTS = (
    f"SELECT user_id, session_id, event_count FROM ({SESSION_DURATIONS})"
)

SESSIONS_PER_USER = """
SELECT user_id, count(DISTINCT session_id) AS unique_sessions_count FROM session_log GROUP BY 1
"""

SESSION_OVERVIEW = f"""
SELECT (SELECT count(DISTINCT session_id) FROM session_log) AS unique_sessions,
    (
        SELECT CAST({exact_mean("session_duration_seconds", 2)} AS DOUBLE)
        FROM ({SESSION_DURATIONS})
    ) AS mean_duration_seconds,
    count(*) AS purchase_count, sum(amount) AS purchase_sum, avg(amount) AS purchase_mean
FROM session_log WHERE event_type = 'purchase' AND isfinite(amount)
"""

ACTIVITY_DEVICE_SESSIONS = """
SELECT user_id, activity_date,
    CAST(list_sum([
        0, sessions_by_device['mobile'], sessions_by_device['desktop'], sessions_by_device['tablet']
    ]) AS BIGINT) AS total_sessions_count,
    coalesce(sessions_by_device['mobile'], 0) AS mobile_sessions
FROM user_activity
"""

ACTIVITY_USER_TOTALS = f"""
SELECT user_id, CAST(sum(sessions) AS BIGINT) AS total_sessions_all,
    count(DISTINCT page) AS unique_pages_count
FROM (
    SELECT user_id, total_sessions_count AS sessions FROM ({ACTIVITY_DEVICE_SESSIONS})
    UNION ALL BY NAME SELECT user_id, unnest(visited_pages) AS page FROM user_activity
)
GROUP BY user_id
"""

ACTIVITY_HIGH_RATINGS = """
SELECT user_id, activity_date, usability_rating, visited_pages
FROM user_activity WHERE usability_rating > 3.5 AND NOT isnan(usability_rating)
"""
