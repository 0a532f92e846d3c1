"""DuckDB reference queries used by the tests to validate the identity analyses."""

from gleanery.plans.web_sessions_sql import (
    PAYLOADS_CTE,
    REQUEST_SESSIONS_CTE,
    TRACKED_SESSIONS_CTE,
    build_sessions_cte,
)

LINKS_CTE = "links AS (SELECT DISTINCT * FROM id_map WHERE id IS NOT NULL AND email IS NOT NULL)"

IDENTITY_MAP_AUDIT = f"""
WITH {PAYLOADS_CTE}, {LINKS_CTE}
SELECT 'id_unmapped' AS problem, user_id AS identity, count(DISTINCT log_id) AS n
FROM payloads WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM links) GROUP BY user_id
UNION ALL
SELECT 'email_unmapped', _p, count(*) FROM (SELECT DISTINCT * FROM user_events)
WHERE contains(_p, '@') AND _p NOT IN (SELECT email FROM links) GROUP BY _p
UNION ALL
SELECT 'id_many_emails', id, count(*) FROM links GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'email_many_ids', email, count(*) FROM links GROUP BY email HAVING count(*) > 1
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {LINKS_CTE},
connected(id, other) AS (
    SELECT id, id FROM links
    UNION
    SELECT connected.id, b.id
    FROM connected JOIN links a ON a.id = other JOIN links b ON b.email = a.email
),
owners AS (SELECT id, min(other) AS person_id FROM connected GROUP BY id),
members AS (
    SELECT 'id' AS kind, id AS identity, person_id FROM owners
    UNION
    SELECT 'email', email, person_id FROM links JOIN owners USING (id)
)
SELECT *, count(*) FILTER (kind = 'id') OVER person AS num_ids,
    count(*) FILTER (kind = 'email') OVER person AS num_emails
FROM members WINDOW person AS (PARTITION BY person_id)
"""

PERSON_SESSIONS = f"""
WITH {REQUEST_SESSIONS_CTE}, {TRACKED_SESSIONS_CTE},
accounts AS ({IDENTITY_CLUSTERS}),
records AS (
    SELECT 'id' AS kind, user_id AS identity, millis FROM requests
    UNION ALL
    SELECT 'email', user_email, millis FROM tracked
),
activity AS (
    SELECT CASE WHEN person_id IS NULL THEN kind ELSE 'id' END AS person_kind,
        coalesce(person_id, identity) AS person_id, kind, millis
    FROM records LEFT JOIN accounts USING (kind, identity)
),
{build_sessions_cte("activity", "person_kind, person_id")}
SELECT person_kind, person_id, session_id, epoch_ms(min(millis)) AS session_start,
    epoch_ms(max(millis)) AS session_end, count(*) FILTER (kind = 'id') AS num_requests,
    count(*) FILTER (kind = 'email') AS num_events
FROM activity_in_sessions GROUP BY ALL
"""
