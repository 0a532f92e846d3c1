"""DuckDB reference queries used by the tests to validate the search analyses."""

from gleanery.plans.shared_sql import WHITESPACE_CHARS

_NORMALIZED_QUERY = (
    f"trim(regexp_replace(lower(query), '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"
)

_PAIRS_CTE = """
pairs AS (
    SELECT query, floor(age / 10)::BIGINT * 10 AS low, low || ' - ' || (low + 9) AS age_bucket
    FROM searches JOIN search_users USING (user_id)
    WHERE user_id != '' AND query != ''
)"""

SEARCH_STATS_BY_AGE = f"""
WITH {_PAIRS_CTE}
SELECT age_bucket, count(*) AS num_searches,
    sum(length(replace(query, ' ', ''))) / sum(len(string_split(query, ' '))) AS avg_word_length
FROM pairs GROUP BY age_bucket
"""

TOP_SEARCH_WORDS_BY_AGE = f"""
WITH {_PAIRS_CTE},
uses AS (
    SELECT age_bucket, unnest(regexp_extract_all(lower(query), '[^{WHITESPACE_CHARS}]+')) AS word FROM pairs
)
SELECT age_bucket,
    row_number() OVER (PARTITION BY age_bucket ORDER BY count(*) DESC, word)::INT AS rank,
    word, count(*) AS occurrences,
    sum(count(*)) OVER (PARTITION BY age_bucket)::BIGINT AS total_words
FROM uses GROUP BY age_bucket, word QUALIFY rank <= 10
"""

SEARCH_REFINEMENTS = rf"""
WITH kept AS (
    SELECT DISTINCT user_id, try_strptime(search_time, '%Y%m%d%H%M%S') AS instant,
        {_NORMALIZED_QUERY} AS to_query
    FROM searches
    WHERE user_id != '' AND regexp_full_match(search_time, '\d{{14}}')
        AND instant IS NOT NULL AND to_query != ''
),
neighbours AS (
    SELECT *, lag(to_query) OVER in_order AS from_query, lag(instant) OVER in_order AS earlier
    FROM kept WINDOW in_order AS (PARTITION BY user_id ORDER BY instant, to_query)
)
SELECT from_query, to_query, count(*) AS times, count(DISTINCT user_id) AS num_users
FROM neighbours WHERE from_query != to_query AND epoch(instant) - epoch(earlier) <= 1800
GROUP BY ALL
"""

EXACT_QUERY_COUNTS = f"""
SELECT {_NORMALIZED_QUERY} AS normalized, count(*) AS searches
FROM searches WHERE normalized != '' GROUP BY ALL
"""
