"""DuckDB reference queries used by the tests to validate hashtag, mention and reply analyses."""

from gleanery.plans.shared_sql import POST_FEATURES_CTE, build_velocities_cte


def _unnest_entity_field(entity: str, field: str) -> str:
    json_expr = f"entities['{entity}']"
    return f"unnest(CASE WHEN json_valid({json_expr}) THEN {json_expr} ->> '$[*].{field}' END)"


TRENDING_HASHTAGS_BY_DAY = f"""
WITH {POST_FEATURES_CTE},
uses AS (
    SELECT id_str, created::DATE AS day, lower({_unnest_entity_field("hashtags", "text")}) AS tag
    FROM post_facts WHERE created IS NOT NULL
),
totals AS (
    SELECT day, tag, count(DISTINCT id_str) AS occurrences FROM uses WHERE tag != '' GROUP BY ALL
),
{build_velocities_cte("totals", "tag", "day", "day")}
SELECT day, row_number() OVER (PARTITION BY day ORDER BY velocity DESC, tag)::INT AS rank,
    tag, occurrences AS num_posts, velocity
FROM velocities WHERE velocity > 0 QUALIFY rank <= 25
"""

MENTION_EDGES = f"""
SELECT DISTINCT *
FROM (SELECT author['id_str'] AS src, {_unnest_entity_field("user_mentions", "id_str")} AS dst FROM posts)
WHERE src != dst
"""

REPLY_THREADS = """
WITH RECURSIVE parents AS (
    SELECT id_str, min(in_reply_to_status_id_str) AS parent FROM posts GROUP BY id_str
),
replies AS (SELECT * FROM parents WHERE parent != id_str AND parent IN (SELECT id_str FROM posts)),
rooted(id_str, root_id, depth) AS (
    SELECT id_str, id_str, 0 FROM parents ANTI JOIN replies USING (id_str)
    UNION ALL
    SELECT replies.id_str, root_id, depth + 1 FROM rooted JOIN replies ON parent = rooted.id_str
)
SELECT id_str, root_id, depth, thread_size
FROM parents
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM rooted) USING (id_str)
"""
