"""DuckDB reference queries used to test the book analyses."""

from gleanery.plans.shared_sql import build_velocities_cte

BOOK_WORDS_CTE = """
book_words AS (
    SELECT lower(word) AS word, year, occurrences FROM ngrams
    WHERE regexp_full_match(ngrams.word, '[A-Za-z]+') AND year IS NOT NULL
)"""


def build_dictionary_query(start_year: int, end_year: int) -> str:
    """Build the word frequency query for an inclusive range of years."""
    return f"""
WITH {BOOK_WORDS_CTE}
SELECT word, sum(occurrences)::BIGINT AS occurrences,
    sum(occurrences) / nullif(sum(sum(occurrences)) OVER (), 0) AS frequency
FROM book_words WHERE year BETWEEN {start_year} AND {end_year} GROUP BY word
"""


WORD_DICTIONARY = build_dictionary_query(2004, 9999)

DICTIONARY_STATS = f"""
SELECT count(*) AS num_unique_words, sum(occurrences)::BIGINT AS total_num_words
FROM ({WORD_DICTIONARY})
"""

WORD_HISTORY_EXPORT = f"""
WITH {BOOK_WORDS_CTE},
totals AS (
    SELECT word, year, sum(occurrences)::BIGINT AS uses
    FROM book_words WHERE occurrences IS NOT NULL GROUP BY ALL
)
SELECT word, sum(uses)::BIGINT AS total, list(year ORDER BY year) AS years,
    list(uses ORDER BY year) AS counts
FROM totals GROUP BY word
"""

RISING_BOOK_WORDS_BY_YEAR = f"""
WITH {BOOK_WORDS_CTE},
totals AS (
    SELECT word, year, sum(occurrences) AS occurrences
    FROM book_words WHERE occurrences > 0 AND length(word) >= 5 GROUP BY ALL
),
{build_velocities_cte("totals", "word", "year", "year::BIGINT")}
SELECT year, row_number() OVER (PARTITION BY year ORDER BY velocity DESC, word)::INT AS rank,
    word, frequency, velocity
FROM velocities WHERE velocity > 0 QUALIFY rank <= 25
"""

EXACT_VOCABULARY_GROWTH = f"""
WITH {BOOK_WORDS_CTE}
SELECT year, sum(occurrences)::BIGINT AS total_words, count(DISTINCT word) AS unique_words,
    (SELECT count(DISTINCT word) FROM book_words earlier WHERE earlier.year <= book_words.year)
        AS unique_words_so_far
FROM book_words GROUP BY year
"""
