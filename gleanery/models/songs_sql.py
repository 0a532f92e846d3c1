"""Brute-force DuckDB reference query used to test the song models."""

# Ties between equidistant songs may depend on rounding, so return distances without neighbour ids.
SIMILAR_SONG_DISTANCES = """
WITH measured AS (
    SELECT track_id, artist_id, tempo AS x, try_cast(loudness AS DOUBLE) AS y,
        ln(len(string_split(segments_start, ',')) / duration) AS z
    FROM songs
    WHERE isfinite(tempo) AND tempo > 0 AND isfinite(duration) AND duration > 0 AND isfinite(y)
        AND segments_start != '' AND artist_id IS NOT NULL
),
points AS (
    SELECT track_id, artist_id, [
        coalesce(x / nullif(stddev_pop(x) OVER (), 0), 0),
        coalesce(y / nullif(stddev_pop(y) OVER (), 0), 0),
        coalesce(z / nullif(stddev_pop(z) OVER (), 0), 0)] AS point
    FROM measured
),
pairs AS (
    SELECT song.track_id, list_distance(song.point, other.point) AS distance
    FROM points song JOIN points other ON song.artist_id != other.artist_id
)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY distance)::INT AS rank, distance
FROM pairs QUALIFY rank <= 10
"""
