"""DuckDB reference queries used to test the topic analyses."""

from gleanery.plans.shared_sql import POST_FEATURES_CTE, WHITESPACE_CHARS
from gleanery.plans.vocabulary_sql import associations


def _topic_share_sql(match_condition: str) -> str:
    return f"""
WITH {POST_FEATURES_CTE}
SELECT state, count(*) FILTER ({match_condition}) AS hits, count(text) AS posts,
    100 * hits / nullif(count(text), 0) AS pct
FROM post_facts WHERE state IS NOT NULL GROUP BY state
"""


TOPIC_SHARE_BY_STATE = _topic_share_sql("on_topic")

TOPIC_SHARE_BY_STATE_COMPAT = _topic_share_sql(
    f"""list_has_any(regexp_extract_all(lower(text), '[^{WHITESPACE_CHARS}]+'),
        (SELECT list(term) FROM lexicon WHERE kind = 'topic'))"""
)

TOPIC_WORD_ASSOCIATIONS = f"""
WITH {POST_FEATURES_CTE}, {associations("post_facts", "on_topic")}
SELECT row_number() OVER (ORDER BY subset_occurrences / corpus_occurrences DESC,
        subset_occurrences DESC, word)::INT AS rank,
    word, subset_occurrences, corpus_occurrences, rel_frequency
FROM associations
WHERE label AND corpus_frequency > 0.0001
    AND word NOT IN (SELECT unnest(string_split(term, ' ')) FROM lexicon WHERE kind = 'topic')
QUALIFY rank <= 100
"""
