"""DuckDB reference SQL for the event queries."""

from millrace.queries.sql_parts import percentage

_EVENT_METRICS = """count(DISTINCT user_id) AS unique_users,
    CAST(sum(points_spent) AS BIGINT) AS total_spent, count(*) AS total_actions"""

DAILY_EVENT_ROLLUP = f"""
SELECT CAST(event_time AS DATE) AS event_date, event_type, {_EVENT_METRICS} FROM user_events GROUP BY ALL
"""

STREAM_DAILY_ROLLUP = DAILY_EVENT_ROLLUP

ROLLUP_MERGE_MONTHLY = f"""
SELECT month_start, event_type, {_EVENT_METRICS}
FROM (SELECT *, CAST(date_trunc('month', event_time) AS DATE) AS month_start FROM user_events)
GROUP BY GROUPING SETS ((month_start, event_type), (month_start))
"""

EVENT_STORE_EXPIRY = f"""
SELECT 'raw' AS store, CAST(event_time AS DATE) AS event_date, event_type, {_EVENT_METRICS}
FROM user_events WHERE event_time > TIMESTAMP '2024-07-02' GROUP BY ALL
UNION ALL
SELECT 'rollup', * FROM ({DAILY_EVENT_ROLLUP}) WHERE event_date > DATE '2024-02-03'
"""

EVENT_COHORT_OFFSETS = """
SELECT user_id, event_type, points_spent, event_time, cohort_date,
    CAST(CAST(event_time AS DATE) - cohort_date AS INTEGER) AS day_offset
FROM (
    SELECT *, CAST(min(event_time) OVER (PARTITION BY user_id) AS DATE) AS cohort_date
    FROM user_events
)
"""

COHORT_RETENTION_7D = f"""
SELECT *, {percentage("returned_in_7_days", "total_users_day_0")} AS retention_7d_percent
FROM (
    SELECT cohort_date, count(DISTINCT user_id) AS total_users_day_0,
        count(DISTINCT user_id) FILTER (day_offset BETWEEN 1 AND 7) AS returned_in_7_days
    FROM ({EVENT_COHORT_OFFSETS}) GROUP BY cohort_date
)
"""

PURCHASE_RETENTION_7D = COHORT_RETENTION_7D.replace(
    "FROM user_events", "FROM user_events WHERE event_type = 'purchase'"
)

RETENTION_FROM_ROLLUP = COHORT_RETENTION_7D

_RECENT_EVENTS = "FROM user_events WHERE event_time > TIMESTAMP '2024-07-02'"

STREAM_EVENT_STORE = f"""
SELECT days.*, coalesce(raw_events, 0) AS raw_events,
    coalesce(total_users_day_0, 0) AS total_users_day_0,
    coalesce(returned_in_7_days, 0) AS returned_in_7_days, retention_7d_percent
FROM (SELECT CAST(event_time AS DATE) AS event_date, {_EVENT_METRICS} FROM user_events GROUP BY ALL) days
LEFT JOIN (
    SELECT CAST(event_time AS DATE) AS raw_date, count(*) AS raw_events
    {_RECENT_EVENTS} GROUP BY ALL
) ON raw_date = event_date
LEFT JOIN ({COHORT_RETENTION_7D.replace("FROM user_events", _RECENT_EVENTS)})
    ON cohort_date = event_date
WHERE event_date > DATE '2024-02-03'
"""

COHORT_RETENTION_MATRIX = f"""
WITH offsets AS ({EVENT_COHORT_OFFSETS}),
sizes AS (SELECT cohort_date, count(DISTINCT user_id) AS cohort_users FROM offsets GROUP BY ALL),
cells AS (
    SELECT cohort_date, day_offset, count(DISTINCT user_id) AS active_users
    FROM offsets GROUP BY ALL
)
SELECT *, {percentage("active_users", "cohort_users")} AS active_percent
FROM cells JOIN sizes USING (cohort_date)
"""

ROLLING_ACTIVE_USERS = """
WITH visits AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS visit_date FROM user_events)
SELECT event_date,
    count(DISTINCT user_id) FILTER (visit_date = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (visit_date > event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT visit_date AS event_date FROM visits)
JOIN visits ON visit_date BETWEEN event_date - 29 AND event_date
GROUP BY event_date
"""

INACTIVE_USERS = """
SELECT user_id, user_info.registration_date AS registration_date,
    max(event_time) OVER (PARTITION BY user_id) AS last_activity
FROM user_events
QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY event_time, user_info.registration_date NULLS LAST
    ) = 1
    AND user_info.registration_date < TIMESTAMP '2024-07-02'
    AND last_activity < TIMESTAMP '2024-07-18'
"""

ARCHIVE_REPORT = f"""
SELECT '2024-08-01' AS date, count(*) AS archived_users_count,
    coalesce(list(user_id ORDER BY user_id), []) AS archived_user_ids
FROM ({INACTIVE_USERS})
"""

ARCHIVE_INACTIVE_USERS = f"""
SELECT if(user_id IN (SELECT user_id FROM ({INACTIVE_USERS})), 'archive', 'live') AS store,
    user_id, event_type, points_spent, event_time,
    user_info.email AS email, user_info.registration_date AS registration_date
FROM user_events
"""
