"""DuckDB reference queries used to test the conversion analyses."""

_EVENTS_CTE = """
known AS (
    SELECT DISTINCT * FROM user_events WHERE contains(_p, '@') AND _n IS NOT NULL AND _t IS NOT NULL
)"""

EVENT_FUNNEL = f"""
WITH RECURSIVE {_EVENTS_CTE},
steps(step, event) AS (
    VALUES (1, 'viewed home'), (2, 'opened project'), (3, 'viewed plans'), (4, 'Upgraded Plan')
),
chains(person, reached, began, ended) AS (
    SELECT _p, 1, _t, _t FROM known JOIN steps ON _n = event AND step = 1
    UNION
    SELECT person, step, began, _t
    FROM chains JOIN steps ON step = reached + 1
    JOIN known ON _p = person AND _n = event AND _t > ended AND _t - began <= 604800
),
counts AS (
    SELECT step, event, count(DISTINCT person) AS num_users
    FROM steps LEFT JOIN chains ON reached = step GROUP BY ALL
)
SELECT *, 100 * num_users / nullif(first(num_users) OVER (ORDER BY step), 0) AS pct_of_first,
    100 * num_users / nullif(lag(num_users) OVER (ORDER BY step), 0) AS pct_of_previous
FROM counts
"""

CONVERSIONS_BY_REFERRER = f"""
WITH {_EVENTS_CTE},
touches AS (
    SELECT _p, _t, regexp_extract(lower(referrer), '^https?://([^/?#:]+)', 1) AS source
    FROM known WHERE source NOT IN ('', 'app.example')
),
credited AS (
    SELECT first(source ORDER BY touches._t, source) AS earliest,
        first(source ORDER BY touches._t DESC, source) AS latest
    FROM (SELECT DISTINCT _p, _t FROM known WHERE _n = 'Upgraded Plan') conversions
    LEFT JOIN touches ON touches._p = conversions._p AND touches._t <= conversions._t
    GROUP BY conversions._p, conversions._t
)
SELECT source, count(*) FILTER (way = 1) AS first_touch, count(*) FILTER (way = 2) AS last_touch
FROM (SELECT unnest([earliest, latest]) AS source, unnest([1, 2]) AS way FROM credited)
GROUP BY source
"""
