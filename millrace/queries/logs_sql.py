"""DuckDB reference SQL for the log queries."""

from millrace.queries.sql_parts import (
    DECIMAL_PATTERN,
    divide_half_even,
    mean_of_doubles,
    strip_whitespace,
)

SENSOR_LOG_PARSE = rf"""
SELECT line_id, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS reading_time, f[2] AS sensor_id,
    TRY_CAST(f[3] AS DOUBLE) AS temperature, TRY_CAST(f[4] AS DOUBLE) AS pressure,
    f[5] AS status, nullif(f[6], 'NULL') AS error_code
FROM (SELECT line_id, string_split(line, '|') AS f FROM text_lines WHERE feed = 'sensor')
WHERE len(f) >= 6 AND reading_time IS NOT NULL
    AND regexp_full_match(f[1], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
    AND regexp_full_match(f[3], 'NULL|{DECIMAL_PATTERN}')
    AND regexp_full_match(f[4], 'NULL|{DECIMAL_PATTERN}')
"""

SENSOR_REJECTED_LINES = f"""
SELECT line_id, line FROM text_lines
WHERE feed = 'sensor' AND {strip_whitespace("line")} <> ''
    AND line_id NOT IN (SELECT line_id FROM ({SENSOR_LOG_PARSE}))
"""

SENSOR_CRITICAL_READINGS = f"""
SELECT * EXCLUDE (error_code) FROM ({SENSOR_LOG_PARSE}) WHERE temperature > 26 AND pressure > 10
"""

SENSOR_HEALTH_REPORT = f"""
WITH parsed AS ({SENSOR_LOG_PARSE})
SELECT 'temperature' AS section, 'all' AS label, count(temperature) AS readings,
    {mean_of_doubles("temperature", 2)} AS mean_temperature
FROM parsed
UNION ALL SELECT 'status', status, count(*), NULL FROM parsed GROUP BY status
UNION ALL SELECT 'sensor_errors', sensor_id, count(*), NULL
    FROM parsed WHERE status = 'ERROR' GROUP BY sensor_id
UNION ALL SELECT 'error_code', error_code, count(*), NULL
    FROM parsed WHERE error_code IS NOT NULL GROUP BY error_code
"""

STREAM_SENSOR_DAILY_HEALTH = f"""
SELECT sensor_id, CAST(reading_time AS DATE) AS reading_date, count(*) AS readings,
    count(*) FILTER (status = 'ERROR') AS errors,
    count(*) FILTER (temperature > 26 AND pressure > 10) AS critical_readings,
    avg(temperature) AS mean_temperature
FROM ({SENSOR_LOG_PARSE}) GROUP BY 1, 2
"""

ACCESS_LOG_PARSE = r"""
SELECT line_id, part.ip AS ip, part.request AS request, TRY_CAST(part.status AS INTEGER) AS status,
    TRY_CAST(part.size AS BIGINT) AS response_bytes,
    if(len(tokens) > 1, tokens[1], NULL) AS method, tokens[2] AS target
FROM (
    SELECT *, regexp_extract_all(part.request, '[^\s\v]+') AS tokens
    FROM (
        SELECT line_id, regexp_extract(
            line, '(?s)^([^\s\v]+) - - \[(.*?)\] "(.*?)" (\d{3}) (\d+)',
            ['ip', 'time', 'request', 'status', 'size']
        ) AS part
        FROM text_lines WHERE feed = 'access'
    )
)
WHERE response_bytes IS NOT NULL
"""

ACCESS_TRAFFIC_SUMMARY = f"""
SELECT requests, CAST({divide_half_even("bytes", "requests")} AS BIGINT) AS mean_bytes, unique_ips,
    successes, coalesce({divide_half_even("(1000 * successes)", "requests")}, 0) / 10 AS success_percent
FROM (
    SELECT count(*) AS requests, sum(response_bytes) AS bytes, count(DISTINCT ip) AS unique_ips,
        count(*) FILTER (status = 200) AS successes
    FROM ({ACCESS_LOG_PARSE})
)
"""

ACCESS_REQUEST_COUNTS = f"""
WITH parsed AS ({ACCESS_LOG_PARSE})
SELECT 'status' AS dimension, CAST(status AS VARCHAR) AS label, count(*) AS requests
FROM parsed GROUP BY status
UNION ALL SELECT 'method', method, count(*) FROM parsed WHERE method IS NOT NULL GROUP BY method
"""

ACCESS_TOP_ENDPOINTS = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, target) AS INTEGER) AS place,
    target, count(*) AS requests
FROM ({ACCESS_LOG_PARSE}) WHERE target IS NOT NULL GROUP BY target QUALIFY place <= 5
"""

ACCESS_HEAVY_CLIENTS = f"""
SELECT ip, count(*) AS estimated_requests FROM ({ACCESS_LOG_PARSE})
GROUP BY ip QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
"""
