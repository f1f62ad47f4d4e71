"""DuckDB reference SQL for the account queries."""

_FIELD_VALUES = """
SELECT DISTINCT version_id, user_id, op, changed_by, changed_at,
    unnest(['name', 'email', 'role']) AS field_changed, unnest([name, email, role]) AS content
FROM account_versions
"""

USER_CHANGE_AUDIT = f"""
SELECT version_id, field_changed, user_id, lag(content) OVER history AS old_value,
    content AS new_value, changed_by, changed_at
FROM ({_FIELD_VALUES})
WINDOW history AS (PARTITION BY user_id, field_changed ORDER BY version_id)
QUALIFY op = 'UPDATE' AND lag(op) OVER history <> 'DELETE' AND old_value IS DISTINCT FROM new_value
"""

STREAM_CHANGE_AUDIT = USER_CHANGE_AUDIT

DAILY_AUDIT_EXPORT = f"""
SELECT user_id, field_changed, old_value, new_value, changed_by, changed_at
FROM ({USER_CHANGE_AUDIT}) WHERE CAST(changed_at AS DATE) = DATE '2024-07-15'
"""

APPLY_AUDITED_UPDATES = """
SELECT user_id, name, email, role, changed_at AS updated_at FROM account_versions
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY version_id DESC) = 1 AND op <> 'DELETE'
"""

ACCOUNT_HISTORY = """
WITH borders AS (
    SELECT * FROM (SELECT DISTINCT * FROM account_versions)
    WINDOW history AS (PARTITION BY user_id ORDER BY version_id)
    QUALIFY op = 'DELETE' OR lag(op, 1, 'DELETE') OVER history = 'DELETE'
        OR lag([name, email, role]) OVER history IS DISTINCT FROM [name, email, role]
)
SELECT version_id, user_id, name, email, role, changed_by, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY user_id ORDER BY version_id) AS valid_to
FROM borders QUALIFY op <> 'DELETE'
"""


def _snapshot_sql(cutoff_date: str) -> str:
    return f"""(
    SELECT * FROM ({_FIELD_VALUES}) WHERE changed_at < TIMESTAMP '{cutoff_date}'
    QUALIFY version_id = max(version_id) OVER (PARTITION BY user_id) AND op <> 'DELETE'
)"""


SNAPSHOT_CHANGE_AUDIT = f"""
SELECT user_id, field_changed, earlier.content AS old_value, later.content AS new_value
FROM {_snapshot_sql("2024-04-01")} earlier
JOIN {_snapshot_sql("2024-08-01")} later USING (user_id, field_changed)
WHERE earlier.content IS DISTINCT FROM later.content
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE holders AS (
    SELECT DISTINCT user_id, translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS address
    FROM account_versions WHERE trim(email, ' ') <> ''
),
stars AS (SELECT user_id, min(user_id) OVER (PARTITION BY address) AS hub FROM holders),
links AS (SELECT user_id AS here, hub AS there FROM stars UNION SELECT hub, user_id FROM stars),
reached (user_id, origin) AS (
    SELECT DISTINCT user_id, user_id FROM account_versions
    UNION
    SELECT there, origin FROM reached JOIN links ON here = user_id WHERE origin < there
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)
"""
