"""DuckDB reference queries used to test the web session analyses."""

from gleanery.sources.schemas import WEB_REQUEST

_ISO_TIME_PATTERN = (
    r"\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
)

PAYLOADS_CTE = f"""
marked AS (
    SELECT *, replace(message[instr(message, 'web_request') + 11:], chr(9), ': ') AS body
    FROM app_log WHERE contains(message, 'web_request')
),
objects AS MATERIALIZED (
    SELECT * FROM marked WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
payloads AS (
    SELECT log_id, received_at, severity, body, body ->> 'user_id' AS user_id,
        body ->> 'PATH_INFO' AS path,
        CASE WHEN regexp_full_match(body ->> 'timestamp', '{_ISO_TIME_PATTERN}')
            THEN epoch_us(try_cast(
                regexp_replace(body ->> 'timestamp', '(T[0-9:.]+)$', '\\1Z') AS TIMESTAMPTZ
            )) // 1000
        END AS millis
    FROM objects
)"""


def build_sessions_cte(source: str, key: str) -> str:
    """Build the ``<source>_in_sessions`` and ``<source>_bounds`` CTEs. Requires ``millis``."""
    return f"""
{source}_in_sessions AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800000)
        OVER (PARTITION BY {key} ORDER BY millis) AS session_id
    FROM (SELECT *, millis - lag(millis) OVER (PARTITION BY {key} ORDER BY millis) AS pause
        FROM {source})
),
{source}_bounds AS (
    SELECT {key}, session_id, min(millis) AS opens, max(millis) AS closes, count(*) AS size
    FROM {source}_in_sessions GROUP BY ALL
)"""


REQUEST_SESSIONS_CTE = f"""{PAYLOADS_CTE},
requests AS (
    SELECT DISTINCT log_id, severity, user_id, path, millis FROM payloads
    WHERE user_id IS NOT NULL AND millis IS NOT NULL
),
{build_sessions_cte("requests", "user_id")}"""

TRACKED_SESSIONS_CTE = f"""
tracked AS (
    SELECT DISTINCT _p AS user_email, _t * 1000 AS millis, _n AS event, referrer, url,
        strftime(epoch_ms(_t * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') AS iso_time
    FROM user_events WHERE contains(_p, '@') AND _n IS NOT NULL AND _t IS NOT NULL
),
{build_sessions_cte("tracked", "user_email")}"""


def _build_overlaps_cte(equal_starts: bool) -> str:
    return f"""{REQUEST_SESSIONS_CTE}, {TRACKED_SESSIONS_CTE},
pairs AS (
    SELECT DISTINCT user_id, r.session_id AS log_session, user_email, t.session_id AS event_session,
        r.opens AS log_start, r.closes AS log_end, t.opens AS event_start, t.closes AS event_end
    FROM requests_bounds r JOIN id_map ON id = user_id JOIN tracked_bounds t ON email = user_email
    WHERE (r.opens > t.opens AND r.opens < t.closes) OR (t.opens > r.opens AND t.opens < r.closes)
        OR ({equal_starts} AND r.opens = t.opens)
)"""


def _last_actions_sql(equal_starts: bool) -> str:
    return f"""
WITH {_build_overlaps_cte(equal_starts)}
SELECT user_email, event, millis AS unix_time, iso_time, session_id
FROM tracked_in_sessions t
SEMI JOIN pairs ON pairs.user_email = t.user_email AND event_session = session_id
QUALIFY row_number() OVER (PARTITION BY user_email ORDER BY millis DESC, event) = 1
"""


OVERLAPPING_SESSIONS = (
    f"WITH {_build_overlaps_cte(equal_starts=True)} SELECT * FROM pairs"
)

LAST_WEB_ACTION = _last_actions_sql(equal_starts=True)

LAST_WEB_ACTION_COMPAT = _last_actions_sql(equal_starts=False)

_PAYLOAD_FIELDS = ", ".join(
    f"body ->> '{name}' AS {name.lower()}" for name in WEB_REQUEST.split()[::2]
)

APP_LOG_PAYLOADS = f"""
WITH {PAYLOADS_CTE} SELECT log_id, {_PAYLOAD_FIELDS}, millis AS unix_time FROM payloads
"""

EVENT_SESSIONS = f"""
WITH {TRACKED_SESSIONS_CTE}
SELECT user_email, session_id,
    row_number() OVER (PARTITION BY user_email, session_id
        ORDER BY millis, event, referrer NULLS FIRST, url NULLS FIRST) - 1 AS position,
    iso_time, event, referrer, url
FROM tracked_in_sessions
"""

SESSION_EXIT_EVENTS = f"""
WITH {TRACKED_SESSIONS_CTE},
placed AS (
    SELECT event, row_number() OVER (visit ORDER BY millis, event) = 1 AS is_entry,
        row_number() OVER (visit ORDER BY millis DESC, event) = 1 AS is_exit
    FROM tracked_in_sessions WINDOW visit AS (PARTITION BY user_email, session_id)
)
SELECT event, count(*) AS num_events, count(*) FILTER (is_entry) AS entries,
    count(*) FILTER (is_exit) AS exits, 100 * exits / num_events AS exit_pct
FROM placed GROUP BY event
"""

SESSIONS_ENDING_IN_ERROR = f"""
WITH {REQUEST_SESSIONS_CTE}
SELECT user_id, (SELECT min(email) FROM id_map WHERE id = user_id) AS email,
    epoch_ms(opens) AS session_start, epoch_ms(closes) AS error_time, size AS num_requests, path
FROM requests_in_sessions JOIN requests_bounds USING (user_id, session_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY millis DESC, log_id DESC) = 1
    AND severity = 'Error'
"""

WEEKLY_USER_RETENTION = f"""
WITH {TRACKED_SESSIONS_CTE},
weeks AS (SELECT user_email, date_trunc('week', epoch_ms(millis))::DATE AS week FROM tracked),
cohorts AS (
    SELECT user_email, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS size
    FROM weeks GROUP BY user_email
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no,
    count(DISTINCT user_email) AS active_users, 100 * active_users / max(size) AS retained_pct
FROM weeks JOIN cohorts USING (user_email) GROUP BY cohort_week, week_no
"""
