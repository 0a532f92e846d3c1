"""DuckDB reference queries used by the tests to validate the crawl analyses."""

from gleanery.plans.shared_sql import WHITESPACE_CHARS, build_velocities_cte

_DATED_CTE = r"""
dated AS (
    SELECT *, coalesce(
        nullif(replace(regexp_extract(url, 'https?://.*/(\d{4}/\d{2}/\d{2})/', 1), '/', ''), ''),
        nullif(regexp_extract(url, 'https?://.*/(\d{8})/', 1), '')) AS digits
    FROM crawl
)"""


def _build_paragraphs_cte(html_expr: str) -> str:
    return rf"""{_DATED_CTE},
captured AS (
    SELECT url, fetch_time, digits, regexp_extract_all(
        regexp_replace({html_expr}, '\r|\n|&[^\r\n]*?;', ' ', 'g'), '<p.*?>(.*?)</p>', 1) AS captures
    FROM dated
),
paragraphs AS (
    SELECT *, regexp_extract_all(paragraph, '[^ ",()*]+') AS tokens
    FROM (
        SELECT url, fetch_time, digits, generate_subscripts(captures, 1)::INT - 1 AS position,
            regexp_replace(regexp_replace(lower(unnest(captures)), '<.*?>', ' ', 'g'),
                '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS paragraph
        FROM captured)
)"""


_PARAGRAPHS_CTE = _build_paragraphs_cte("html")

_PARAGRAPHS_WITH_ENTITY_MARKS_CTE = _build_paragraphs_cte(
    r"replace(regexp_replace(html, '&#?\w{1,32};', ',\0', 'g'), ',&nbsp;', '&nbsp;')"
)

_MONTHLY_VELOCITIES_CTE = build_velocities_cte(
    "totals", "word", "period", "period[1:4]::INT * 12 + period[6:7]::INT"
)

_VELOCITIES_CTE = f"""{_PARAGRAPHS_CTE},
uses AS (
    SELECT digits[1:4] || '-' || digits[5:6] AS period,
        regexp_replace(unnest(tokens), '[^a-z]', '', 'g') AS word
    FROM paragraphs WHERE len(tokens) >= 10 AND digits[5:6] BETWEEN '01' AND '12'
),
totals AS (
    SELECT period, word, count(*) AS occurrences FROM uses WHERE length(word) >= 5 GROUP BY ALL
),
{_MONTHLY_VELOCITIES_CTE}"""

PAGE_ARTICLE_DATES = f"""
WITH {_DATED_CTE}
SELECT url, count(*) AS fetches, digits[1:4] AS year, digits[5:6] AS month, digits[7:8] AS day
FROM dated WHERE url IS NOT NULL GROUP BY url, digits
"""

PAGE_PARAGRAPHS = f"""
WITH {_PARAGRAPHS_CTE}
SELECT url, fetch_time, position, paragraph, len(tokens)::INT AS num_tokens FROM paragraphs
"""

MONTHLY_WORD_FREQUENCIES = f"""
WITH {_VELOCITIES_CTE} SELECT period, word, occurrences, frequency FROM frequencies
"""

MONTHLY_WORD_VELOCITY = f"""
WITH {_VELOCITIES_CTE} SELECT word, period, frequency, abs_vel, rel_vel, velocity FROM velocities
"""

TRENDING_WORDS_BY_MONTH = f"""
WITH {_VELOCITIES_CTE}
SELECT period, row_number() OVER (PARTITION BY period ORDER BY velocity DESC, word)::INT AS rank,
    word, velocity
FROM velocities WHERE velocity > 0 QUALIFY rank <= 25
"""

TRENDING_PHRASES_BY_MONTH = rf"""
WITH {_PARAGRAPHS_WITH_ENTITY_MARKS_CTE},
worded AS (
    SELECT digits[1:4] || '-' || digits[5:6] AS period, list_transform(
        regexp_extract_all(paragraph, '[\pL\pN]+(?:[-''][\pL\pN]+)*|[^{WHITESPACE_CHARS}\pZ]'),
        lambda token: regexp_replace(token, '[-'']', '', 'g')) AS words
    FROM paragraphs WHERE len(tokens) >= 10 AND digits[5:6] BETWEEN '01' AND '12'
),
totals AS (
    SELECT period, one || ' ' || other AS word, count(*) AS occurrences
    FROM (SELECT period, unnest(words) AS one, unnest(words[2:]) AS other FROM worded)
    WHERE regexp_full_match(word, '\pL{{5,}} \pL{{5,}}') GROUP BY ALL
),
{_MONTHLY_VELOCITIES_CTE}
SELECT period, row_number() OVER (PARTITION BY period ORDER BY velocity DESC, word)::INT AS rank,
    word AS phrase, velocity
FROM velocities WHERE velocity > 0 QUALIFY rank <= 25
"""

LATEST_FETCH_PER_URL = """
SELECT url, fetch_time, status_code, content_length, html,
    count(*) OVER (PARTITION BY url) AS fetches
FROM crawl WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_time DESC NULLS LAST,
    status_code NULLS FIRST, content_length NULLS FIRST, html NULLS FIRST) = 1
"""

CRAWL_INBOUND_LINKS = f"""
WITH links AS (
    SELECT url, regexp_extract(url, '^https?://[^/?#]+') AS site,
        split_part(unnest(regexp_extract_all(
            html, '(?i)<a[{WHITESPACE_CHARS}](?:[^>]*?[{WHITESPACE_CHARS}])?href="([^"]*)"', 1)), '#', 1) AS link
    FROM crawl
),
targets AS (
    SELECT DISTINCT url, site, CASE WHEN regexp_matches(link, '^https?://[^/?#]') THEN link
        WHEN link[1] = '/' AND link[:2] != '//' THEN site || link END AS target
    FROM links WHERE site != ''
)
SELECT target, count(*) AS num_pages, count(DISTINCT site) AS num_sites,
    count(*) FILTER (site != regexp_extract(target, '^https?://[^/?#]+')) AS external_pages,
    target IN (SELECT url FROM crawl WHERE url IS NOT NULL) AS crawled
FROM targets WHERE target != url GROUP BY target
"""
