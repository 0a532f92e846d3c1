"""Common table expressions shared by the DuckDB reference queries."""

# ASCII whitespace characters, for use inside a regex character class.
WHITESPACE_CHARS = r" \t\n\x0B\f\r"

TOKENIZE = rf"""
    list_filter(
        list_transform(
            regexp_split_to_array(lower(text), '[{WHITESPACE_CHARS}]+'),
            lambda piece: regexp_replace(piece, '^[^a-z'']+|[^a-z'']+$', '', 'g')),
        lambda piece: regexp_full_match(piece, '[a-z'']+'))
"""

# One row per post with its row number, tokens, nullable state, topic flag and parsed timestamp.
POST_FEATURES_CTE = rf"""
post_facts AS MATERIALIZED (
    SELECT row_number() OVER () AS post, id_str, text, entities, {TOKENIZE} AS words,
        CASE WHEN place['country_code'] = 'US' AND place['place_type'] = 'city'
                AND contains(place['full_name'][2:], ',')
            THEN regexp_replace(string_split(place['full_name'], ',')[-1],
                '^[{WHITESPACE_CHARS}\pZ]+|[{WHITESPACE_CHARS}\pZ]+$', '', 'g')
        END AS state,
        EXISTS (
            SELECT 1 FROM lexicon
            WHERE kind = 'topic' AND CASE WHEN contains(lower(text), term) THEN regexp_matches(
                lower(text), '(^|[^a-z0-9_])' || regexp_escape(term) || '($|[^a-z0-9_])') END
        ) AS on_topic,
        CASE WHEN regexp_full_match(
                created_at, '[A-Za-z]{{3}} [A-Z][a-z]{{2}} \d\d [\d:]{{8}} [+-]\d{{4}} \d{{4}}')
            THEN make_timestamp(epoch_us(try_strptime(created_at[5:], '%b %d %H:%M:%S %z %Y')))
        END AS created
    FROM posts
)"""

# A run is zero or more modifiers (intensifiers or negations) plus the next non-modifier token.
SCORED_POSTS_CTE = f"""{POST_FEATURES_CTE},
word_kinds AS (
    SELECT post, place, coalesce(kind, '') AS kind
    FROM (SELECT post, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM post_facts)
    LEFT JOIN lexicon ON term = word
),
runs AS (
    SELECT post, count_if(kind = 'positive') - count_if(kind = 'negative') AS sign,
        count_if(kind = 'intensifier') AS i, count_if(kind = 'negation') AS n
    FROM (
        SELECT *, count_if(kind NOT IN ('intensifier', 'negation'))
            OVER (PARTITION BY post ORDER BY place DESC) AS run
        FROM word_kinds)
    GROUP BY post, run
),
run_sums AS (
    SELECT post, sum(sign * (1 + i) * pow(-0.5, n)) AS intended,
        sum((sign + i) * CASE WHEN n > 0 THEN -pow(0.5, n) ELSE 1 END) AS earlier
    FROM runs WHERE sign != 0 GROUP BY post
),
scored AS (
    SELECT post_facts.*,
        CASE WHEN text IS NOT NULL THEN coalesce(intended, 0) END AS score,
        CASE WHEN text IS NOT NULL THEN coalesce(earlier, 0) END AS score_compat
    FROM post_facts LEFT JOIN run_sums USING (post)
)"""


def build_velocities_cte(
    totals_table: str, key: str, period_col: str, period_index_expr: str
) -> str:
    """Build the ``velocities`` CTE from a table of ``occurrences`` per key and period."""
    return f"""
frequencies AS (
    SELECT *, {period_index_expr} AS number,
        occurrences::DOUBLE / sum(occurrences) OVER (PARTITION BY {period_col})::DOUBLE AS frequency
    FROM {totals_table}
),
velocities AS (
    SELECT f.*, f.frequency - coalesce(p.frequency, 0) AS abs_vel,
        CASE WHEN p.frequency IS NULL THEN 1
            WHEN f.frequency >= p.frequency THEN sqrt(f.frequency / p.frequency)
            ELSE -sqrt(p.frequency / f.frequency) END AS rel_vel,
        1e6 * abs(abs_vel) * rel_vel AS velocity
    FROM frequencies f LEFT JOIN frequencies p ON p.{key} = f.{key} AND p.number = f.number - 1
)"""
