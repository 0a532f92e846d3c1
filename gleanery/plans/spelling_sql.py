"""DuckDB reference query used to test the spelling job, based on a brute-force cross join."""

from gleanery.plans.shared_sql import TOKENIZE

SEARCH_SPELLING_CORRECTIONS = f"""
WITH dictionary AS (
    SELECT lower(word) AS correction, sum(occurrences)::BIGINT AS correction_occurrences
    FROM ngrams WHERE year BETWEEN 2004 AND 9999 AND regexp_full_match(word, '[A-Za-z]+')
    GROUP BY ALL HAVING correction_occurrences > 0
),
unknown AS (
    SELECT word, count(*) AS uses
    FROM (SELECT unnest({TOKENIZE}) AS word FROM (SELECT query AS text FROM searches))
    ANTI JOIN dictionary ON word = correction
    WHERE regexp_full_match(word, '[a-z]{{5,}}') GROUP BY word
),
nearest AS (
    SELECT word, correction, levenshtein(word, correction)::INT AS distance, correction_occurrences
    FROM unknown, dictionary
    WHERE CASE WHEN abs(length(word) - length(correction)) <= 2 THEN distance <= 2 END
    QUALIFY row_number() OVER (
        PARTITION BY word ORDER BY distance, correction_occurrences DESC, correction) = 1
)
SELECT * FROM unknown LEFT JOIN nearest USING (word)
"""
