"""DuckDB reference queries used to test the traffic analyses."""

from gleanery.plans.shared_sql import WHITESPACE_CHARS

_FIELD_PATTERN = f"([^{WHITESPACE_CHARS}]+)"
_TIMESTAMP_PATTERN = r"\[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d) ([+-]\d\d[0-5]\d)\]"
_LOG_LINE_PATTERN = f'^{_FIELD_PATTERN} {_FIELD_PATTERN} {_FIELD_PATTERN} {_TIMESTAMP_PATTERN} "{_FIELD_PATTERN} {_FIELD_PATTERN} {_FIELD_PATTERN}" {_FIELD_PATTERN} {_FIELD_PATTERN}$'

REQUESTS_CTE = rf"""
matched AS (
    SELECT log_file, line_no, unnest(regexp_extract(line, '{_LOG_LINE_PATTERN}', ['addr', 'logname',
        'remote_user', 'clock', 'shift', 'method', 'uri', 'proto', 'status_text', 'bytes_text']))
    FROM access_log
),
requests AS (
    SELECT *, try_strptime(clock, '%d/%b/%Y:%H:%M:%S') AS written,
        try_cast(shift[1:3] AS INT) * 60 + try_cast(shift[1] || shift[4:5] AS INT) AS minutes_ahead,
        written - to_minutes(minutes_ahead) AS request_time,
        try_cast(regexp_extract(status_text, '^[+-]?\d+$') AS INT) AS status,
        try_cast(regexp_extract(bytes_text, '^[+-]?\d+$') AS INT) AS bytes
    FROM matched WHERE written IS NOT NULL AND abs(minutes_ahead) <= 18 * 60
),
content AS (
    SELECT * FROM requests WHERE NOT regexp_matches(uri, '\.(jpg|JPG|gif|GIF|png|PNG|tiff|TIFF)$')
)"""


def _top_resources_sql(
    order_col: str, day_expr: str = "request_time", condition: str = "true"
) -> str:
    return f"""
WITH {REQUESTS_CTE},
resources AS (
    SELECT ({day_expr})::DATE AS day, uri, count(*) AS uri_requests, sum(bytes)::BIGINT AS uri_bytes
    FROM content WHERE {condition} GROUP BY ALL
)
SELECT day, row_number() OVER (daily ORDER BY {order_col} DESC NULLS LAST, uri)::INT AS rank,
    uri, uri_requests, uri_bytes, sum(uri_requests) OVER daily::BIGINT AS num_requests,
    sum(uri_bytes) OVER daily::BIGINT AS num_bytes
FROM resources WINDOW daily AS (PARTITION BY day) QUALIFY rank <= 10
"""


DAILY_TOP_RESOURCES = _top_resources_sql("uri_requests")

DAILY_TOP_RESOURCES_BY_BYTES = _top_resources_sql("uri_bytes")

DAILY_TOP_RESOURCES_COMPAT = _top_resources_sql(
    "uri_requests", "written + to_minutes(minutes_ahead)", "contains(uri, '.')"
)

ACCESS_LOG_LOAD = f"""
WITH {REQUESTS_CTE}
SELECT log_file, line_no, request_time IS NOT NULL AS valid, addr, logname, remote_user,
    request_time, method, uri, proto, status, bytes
FROM access_log LEFT JOIN requests USING (log_file, line_no)
"""

SITE_VISITS = f"""
WITH {REQUESTS_CTE},
paused AS (
    SELECT *, epoch(request_time) - lag(epoch(request_time))
        OVER (PARTITION BY addr ORDER BY request_time) AS pause
    FROM content
),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > 1800)
        OVER (PARTITION BY addr ORDER BY request_time) AS visit_no
    FROM paused
)
SELECT addr, visit_no, min(request_time) AS first_time, max(request_time) AS last_time,
    count(*) AS num_requests, sum(bytes)::BIGINT AS num_bytes,
    first(uri ORDER BY request_time, uri) AS entry_uri,
    first(uri ORDER BY request_time DESC, uri) AS exit_uri
FROM numbered GROUP BY addr, visit_no
"""

NEXT_RESOURCES = f"""
WITH {REQUESTS_CTE},
neighbours AS (
    SELECT lag(uri) OVER in_order AS from_uri, uri AS to_uri,
        epoch(request_time) - lag(epoch(request_time)) OVER in_order AS pause
    FROM content WINDOW in_order AS (PARTITION BY addr ORDER BY request_time, uri)
)
SELECT from_uri,
    row_number() OVER (PARTITION BY from_uri ORDER BY count(*) DESC, to_uri)::INT AS rank,
    to_uri, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_uri) AS share
FROM neighbours WHERE pause <= 1800 AND from_uri != to_uri
GROUP BY from_uri, to_uri QUALIFY rank <= 3
"""

HOURLY_ERROR_RATES = f"""
WITH {REQUESTS_CTE},
resources AS (
    SELECT date_trunc('hour', request_time) AS hour, uri, count(*) AS asked,
        count(*) FILTER (status BETWEEN 400 AND 599) AS failed
    FROM requests GROUP BY ALL
)
SELECT hour, sum(asked)::BIGINT AS num_requests, sum(failed)::BIGINT AS errors,
    100 * errors / num_requests AS error_pct,
    first(uri ORDER BY failed DESC, uri) FILTER (failed > 0) AS worst_uri
FROM resources GROUP BY hour
"""

AUTOMATED_CLIENTS = f"""
WITH {REQUESTS_CTE},
days AS (
    SELECT addr, count(*) AS asked, count(DISTINCT hour(request_time)) AS busy_hours
    FROM requests GROUP BY addr, request_time::DATE
)
SELECT addr, count(*) AS active_days, max(busy_hours)::INT AS most_hours,
    sum(asked)::BIGINT AS num_requests, num_requests / (SELECT count(*) FROM requests) AS share,
    most_hours >= 20 AS automated
FROM days GROUP BY addr
"""

EXACT_DAILY_VISITORS = f"""
WITH {REQUESTS_CTE},
days AS (SELECT request_time::DATE AS day, addr FROM requests)
SELECT day, count(*) AS num_requests, count(DISTINCT addr) AS visitors,
    (SELECT count(DISTINCT addr) FROM days past WHERE past.day BETWEEN days.day - 6 AND days.day)
        AS visitors_7d
FROM days GROUP BY day
"""
