"""DuckDB reference queries used to test the song analyses."""

_DATED_SONGS_CTE = """
dated AS (
    SELECT *, (year // 10 * 10) || 's' AS decade,
        CASE WHEN song_hotness > 0 AND NOT isnan(song_hotness) THEN song_hotness END AS hotness
    FROM songs WHERE year > 0
)"""

HOTTEST_SONG_BY_DECADE = f"""
WITH {_DATED_SONGS_CTE}
SELECT decade, artist_name, title, year, song_hotness FROM dated WHERE hotness IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY decade
    ORDER BY hotness DESC, artist_name NULLS FIRST, title NULLS FIRST, year) = 1
"""

DENSEST_SONGS = """
WITH measured AS (
    SELECT artist_name, title, len(string_split(segments_start, ',')) / duration AS density
    FROM songs WHERE duration > 0 AND NOT isnan(duration) AND segments_start IS NOT NULL
)
SELECT row_number() OVER (ORDER BY density DESC, artist_name NULLS FIRST, title NULLS FIRST)::INT
    AS rank, *
FROM measured QUALIFY rank <= 50
"""

TOP_TERMS_BY_DECADE = f"""
WITH {_DATED_SONGS_CTE},
carried AS (
    SELECT DISTINCT track_id, decade, hotness,
        trim(unnest(string_split(lower(artist_terms), ',')), ' ') AS term
    FROM dated
)
SELECT decade, row_number() OVER (PARTITION BY decade ORDER BY count(*) DESC, term)::INT AS rank,
    term, count(*) AS num_songs,
    100 * count(*) / (SELECT count(*) FROM dated WHERE dated.decade = carried.decade) AS pct,
    avg(hotness) AS avg_hotness
FROM carried WHERE term != '' GROUP BY decade, term QUALIFY rank <= 10
"""

SIMILAR_ARTIST_DISTANCE = """
WITH RECURSIVE links AS (
    SELECT DISTINCT artist_id AS src, trim(unnest(string_split(similar_artists, ',')), ' ') AS dst
    FROM songs
),
rated AS (
    SELECT * FROM songs WHERE artist_id IS NOT NULL AND song_hotness > 0 AND NOT isnan(song_hotness)
),
reached(artist_id, hops, source_id) USING KEY (artist_id) AS (
    SELECT DISTINCT artist_id, 0, artist_id FROM rated
    WHERE song_hotness = (SELECT max(song_hotness) FROM rated)
    UNION ALL
    SELECT dst, min(hops) + 1, min(source_id) FROM reached JOIN links ON src = artist_id
    WHERE dst != '' AND dst NOT IN (SELECT artist_id FROM recurring.reached) GROUP BY dst
)
SELECT * FROM reached
"""
