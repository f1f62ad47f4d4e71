"""DuckDB reference SQL for the login queries."""

from millrace.queries.sql_parts import json_extract_as, json_objects

_VALID_MESSAGES = f"""
SELECT doc_id, id, username, event_type,
    make_timestamp(CAST(floor(seconds) AS BIGINT) * 1000000) AS event_time
FROM (
    SELECT *, {json_extract_as("BIGINT", "$.id")} AS id, {json_extract_as("DOUBLE", "$.timestamp")} AS seconds,
        {json_extract_as("VARCHAR", "$.user")} AS username, {json_extract_as("VARCHAR", "$.event")} AS event_type
    FROM {json_objects("login_topic")}
)
WHERE id IS NOT NULL AND seconds >= 0 AND seconds < 4294967296
    AND coalesce(json_type(body, '$.user'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(body, '$.event'), 'NULL') IN ('VARCHAR', 'NULL')
"""

STREAM_LOGIN_INGEST = f"""
SELECT id, username, event_type, event_time FROM ({_VALID_MESSAGES})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_id) = 1
"""

STREAM_LOGIN_DAILY_COUNTS = f"""
SELECT CAST(event_time AS DATE) AS event_date, event_type,
    count(DISTINCT username) AS unique_users, count(*) AS total_actions
FROM ({STREAM_LOGIN_INGEST}) GROUP BY ALL
"""

OUTBOX_TO_LOGIN_TABLE = """
SELECT id, username, event_type, date_trunc('second', event_time) AS event_time
FROM login_outbox
WHERE NOT sent_to_kafka AND epoch_us(event_time) BETWEEN 0 AND 4294967295999999
"""

OUTBOX_DELIVERY_CHECK = f"""
WITH delivered AS (SELECT id, count(*) AS copies FROM ({_VALID_MESSAGES}) GROUP BY id)
SELECT coalesce(o.id, d.id) AS id, coalesce(copies, 0) AS deliveries,
    CASE
        WHEN o.id IS NULL THEN 'unknown'
        WHEN copies IS NULL AND sent_to_kafka IS NULL THEN 'stuck'
        WHEN copies IS NULL THEN if(sent_to_kafka, 'lost', 'waiting')
        WHEN sent_to_kafka THEN if(copies = 1, 'ok', 'repeated')
        ELSE 'unmarked'
    END AS finding
FROM login_outbox o FULL JOIN delivered d ON o.id = d.id
"""

LOGIN_QUARANTINE = f"""
SELECT doc_id, body FROM json_docs
WHERE feed = 'login_topic' AND doc_id NOT IN (SELECT doc_id FROM ({_VALID_MESSAGES}))
"""

LOGIN_HISTORY_RESTORED = f"""
WITH delivered AS ({STREAM_LOGIN_INGEST})
SELECT *, 'topic' AS origin FROM delivered
UNION ALL
SELECT id, username, event_type, date_trunc('second', event_time), 'outbox'
FROM login_outbox WHERE sent_to_kafka AND id NOT IN (SELECT id FROM delivered)
"""
