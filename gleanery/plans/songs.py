"""Song catalogue analyses: hotness, segment density, style terms and artist similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.labels import decade, segment_density
from gleanery.functions.numbers import is_positive, percent
from gleanery.functions.text import split_distinct_items
from gleanery.operators.graphs import shortest_hops
from gleanery.operators.joins import join_on_keys
from gleanery.operators.ranking import first_per_group, top_k
from gleanery.sources.datasets import load, resolve_dataset_path, table
from gleanery.sources.sinks import write_outputs
from gleanery.storage.scratch import new_scratch_path, materialize


def _with_decade(songs: DataFrame) -> DataFrame:
    # An unknown year is recorded as 0.
    return songs.filter(F.col("year") > 0).withColumn("decade", decade(F.col("year")))


def find_hottest_by_decade(songs: DataFrame) -> DataFrame:
    """Find each decade's hottest song, breaking ties by artist, title and year ascending."""
    rated_songs = _with_decade(songs).filter(is_positive(F.col("song_hotness")))
    return first_per_group(
        rated_songs.select("decade", "artist_name", "title", "year", "song_hotness"),
        by=["decade"],
        order=[F.desc("song_hotness"), "artist_name", "title", "year"],
    )


def rank_by_density(songs: DataFrame, list_size: int = 50) -> DataFrame:
    """Rank the tracks with the most audio segments per second."""
    valid_songs = songs.filter(
        is_positive(F.col("duration")) & F.col("segments_start").isNotNull()
    )
    density = segment_density(F.col("segments_start"), F.col("duration")).alias(
        "density"
    )
    sort_order = [F.desc("density"), "artist_name", "title"]
    ranked = top_k(
        valid_songs.select("artist_name", "title", density), sort_order, list_size
    )
    return ranked.select("rank", "artist_name", "title", "density")


def rank_terms_by_decade(songs: DataFrame, list_size: int = 10) -> DataFrame:
    """Rank each decade's style terms by song count, with percentage of songs and mean hotness."""
    songs_with_decade = _with_decade(songs)
    hotness = F.when(is_positive(F.col("song_hotness")), F.col("song_hotness"))
    term_stats = (
        songs_with_decade.withColumn(
            "term", F.explode(split_distinct_items(F.lower("artist_terms")))
        )
        .groupBy("decade", "term")
        .agg(F.count("*").alias("num_songs"), F.avg(hotness).alias("avg_hotness"))
    )
    ranked = top_k(term_stats, [F.desc("num_songs"), "term"], list_size, by=["decade"])
    decade_counts = songs_with_decade.groupBy("decade").agg(
        F.count("*").alias("decade_songs")
    )
    pct = percent(F.col("num_songs"), F.col("decade_songs")).alias("pct")
    return join_on_keys(ranked, decade_counts, ["decade"]).select(
        "decade", "rank", "term", "num_songs", pct, "avg_hotness"
    )


def compute_distances_from_hottest(songs: DataFrame) -> DataFrame:
    """Compute shortest-path distances from the hottest songs' artists in the similarity graph."""
    songs_with_artist = songs.filter(F.col("artist_id").isNotNull())
    edges = songs_with_artist.select(
        F.col("artist_id").alias("src"),
        F.explode(split_distinct_items(F.col("similar_artists"))).alias("dst"),
    )
    rated_songs = songs_with_artist.filter(is_positive(F.col("song_hotness")))
    hottest = rated_songs.filter(
        F.col("song_hotness") == rated_songs.agg(F.max("song_hotness")).scalar()
    )
    distances = shortest_hops(edges, hottest.select(F.col("artist_id").alias("node")))
    return distances.withColumnsRenamed({"node": "artist_id", "source": "source_id"})


def run_hottest_songs(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Read song files and write the hottest song of each decade."""
    hottest = materialize(find_hottest_by_decade(load(spark, "songs", input_path)))
    write_outputs({"hottest_songs": hottest.orderBy("year")}, output_path)
    return hottest


def run_densest_songs(
    spark: SparkSession, input_path: str, output_path: str, list_size: int = 50
) -> DataFrame:
    """Read song files and write the songs with the most audio segments per second."""
    ranked = materialize(rank_by_density(load(spark, "songs", input_path), list_size))
    write_outputs({"densest_songs": ranked.orderBy("rank").drop("rank")}, output_path)
    return ranked


def hottest_song_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hottest songs job and return one song per decade."""
    output_path = new_scratch_path(spark, "hottest-songs")
    return run_hottest_songs(
        spark, resolve_dataset_path(spark, folder, "songs"), output_path
    )


def densest_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the densest songs job and return the top 50 songs."""
    output_path = new_scratch_path(spark, "densest-songs")
    return run_densest_songs(
        spark, resolve_dataset_path(spark, folder, "songs"), output_path
    )


def top_terms_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most common style terms of each decade."""
    return rank_terms_by_decade(table(spark, folder, "songs"))


def similar_artist_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reachable artist's distance in hops from the artists of the hottest songs."""
    return compute_distances_from_hottest(table(spark, folder, "songs"))
