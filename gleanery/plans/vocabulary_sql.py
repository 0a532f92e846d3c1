"""DuckDB reference queries used to test the word frequency analyses."""

from gleanery.plans.books_sql import BOOK_WORDS_CTE
from gleanery.plans.shared_sql import POST_FEATURES_CTE, TOKENIZE


def associations(source_table: str, label: str) -> str:
    """Build the ``associations`` CTE: per-label vs. corpus frequency of words of 5+ characters."""
    return f"""
associations AS (
    SELECT label, word, count(*) AS subset_occurrences,
        sum(count(*)) OVER (PARTITION BY word)::BIGINT AS corpus_occurrences,
        count(*) / sum(count(*)) OVER (PARTITION BY label) AS subset_frequency,
        corpus_occurrences / sum(count(*)) OVER () AS corpus_frequency,
        subset_frequency / corpus_frequency AS rel_frequency
    FROM (SELECT {label} AS label, unnest(words) AS word FROM {source_table})
    WHERE length(word) >= 5 GROUP BY label, word
)"""


POST_WORD_FREQUENCIES = f"""
SELECT word, count(*) AS occurrences, count(*) / sum(count(*)) OVER () AS frequency
FROM (SELECT unnest({TOKENIZE}) AS word FROM posts) WHERE length(word) >= 5 GROUP BY word
"""

POST_WORDS_AGAINST_BOOKS = f"""
WITH {BOOK_WORDS_CTE},
corpus AS (
    SELECT word, sum(occurrences)::BIGINT AS uses,
        uses / nullif(sum(sum(occurrences)) OVER (), 0) AS share
    FROM book_words WHERE year BETWEEN 2004 AND 9999 AND length(word) >= 5 GROUP BY word
)
SELECT word, occurrences AS subset_occurrences, uses AS corpus_occurrences,
    frequency AS subset_frequency, share AS corpus_frequency, frequency / share AS rel_frequency
FROM ({POST_WORD_FREQUENCIES}) JOIN corpus USING (word) WHERE share > 0.00000125
"""

DOCUMENT_WORDS_BY_SOURCE = f"""
WITH texts AS (SELECT source, {TOKENIZE} AS words FROM documents),
{associations("texts", "source")}
SELECT label AS source, word, subset_occurrences AS occurrences, subset_frequency AS frequency,
    rel_frequency
FROM associations WHERE corpus_frequency > 0.00000125
"""

DISTINCTIVE_WORDS_BY_STATE = f"""
WITH {POST_FEATURES_CTE},
located AS (SELECT * FROM post_facts WHERE state IS NOT NULL),
{associations("located", "state")}
SELECT label AS state,
    row_number() OVER (PARTITION BY label ORDER BY subset_occurrences / corpus_occurrences DESC,
        subset_occurrences DESC, word)::INT AS rank,
    word, subset_occurrences AS occurrences, corpus_occurrences, rel_frequency
FROM associations WHERE corpus_frequency > 0.0001 QUALIFY rank <= 10
"""
