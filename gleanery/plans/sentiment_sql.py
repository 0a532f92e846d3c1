"""DuckDB reference queries used to test the sentiment analyses."""

from gleanery.plans.shared_sql import SCORED_POSTS_CTE
from gleanery.plans.vocabulary_sql import associations

SENTIMENT_AGGREGATES = """
    count(*) AS posts, count(*) FILTER (score > 0) AS positive,
    count(*) FILTER (score < 0) AS negative, avg(score) AS avg_score
"""


def _polarity_sql(score_col: str) -> str:
    return f"CASE WHEN {score_col} > 0 THEN 'positive' WHEN {score_col} < 0 THEN 'negative' END"


def _word_associations_sql(score_col: str) -> str:
    return f"""
WITH {SCORED_POSTS_CTE}, {associations("scored", _polarity_sql(score_col))}
SELECT label AS side,
    row_number() OVER (PARTITION BY label
        ORDER BY subset_occurrences / corpus_occurrences DESC, word)::INT AS rank,
    * EXCLUDE (label)
FROM associations ANTI JOIN lexicon ON term = word AND kind = label
WHERE label IS NOT NULL AND corpus_frequency > 0.00000125 QUALIFY rank <= 100
"""


SENTIMENT_WORD_ASSOCIATIONS = _word_associations_sql("score")

SENTIMENT_WORD_ASSOCIATIONS_COMPAT = _word_associations_sql("score_compat")

POST_SENTIMENT_SCORES = f"""
WITH {SCORED_POSTS_CTE} SELECT id_str, len(words)::INT AS num_words, score, score_compat FROM scored
"""

POST_SENTIMENT_SPLIT = f"""
WITH {SCORED_POSTS_CTE}
SELECT {_polarity_sql("score")} AS side, id_str, text, score FROM scored WHERE score != 0
"""

SENTIMENT_BY_STATE = f"""
WITH {SCORED_POSTS_CTE}
SELECT state, {SENTIMENT_AGGREGATES} FROM scored WHERE state IS NOT NULL AND text IS NOT NULL GROUP BY state
"""

POST_LABELS_BY_TERM_JOIN = (
    f"WITH {SCORED_POSTS_CTE} SELECT id_str, score, on_topic FROM scored"
)
