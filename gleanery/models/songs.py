"""Song models based on audio features: year prediction, clustering and similarity search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.labels import segment_density
from gleanery.functions.numbers import clamp, finite_or_null, parse_finite
from gleanery.functions.text import split_distinct_items
from gleanery.operators.neighbours import nearest_neighbours
from gleanery.sources.datasets import load, resolve_dataset_path, table
from gleanery.sources.sinks import write_outputs
from gleanery.storage.scratch import new_scratch_path, materialize

_TERM_FEATURES = 2**14

# The year model clips audio features to this many standard deviations from the mean.
_OUTLIER_LIMIT = 5.0


def sound_features(songs: DataFrame) -> DataFrame:
    """Derive numeric audio features for each song, replacing invalid values with null."""
    duration = F.when(F.col("duration") > 0, finite_or_null(F.col("duration")))
    density = finite_or_null(
        segment_density(F.nullif(F.col("segments_start"), F.lit("")), duration)
    )
    features_df = songs.withColumns(
        {
            "loudness": parse_finite(F.col("loudness")),
            "tempo": F.when(F.col("tempo") > 0, finite_or_null(F.col("tempo"))),
            "log_duration": F.log(duration),
            "density": density,
        }
    )
    return features_df.withColumn("log_density", F.log("density"))


def _standard_scores(sample: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return z-score expressions using statistics from ``sample``. Nulls and constants map to 0."""
    stats = sample.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in columns)
    ).first()
    return [
        (
            F.coalesce(finite_or_null((F.col(name) - mean) / stddev), F.lit(0.0))
            if stddev
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(columns, stats)
    ]


def estimate_years(songs: DataFrame) -> DataFrame:
    """Return each track's ``predicted_year``, by ridge regression on audio and artist terms.

    Tracks whose id ends in 0 or 5 are ``held_out`` for evaluation.
    """
    input_cols = ["loudness", "tempo", "log_duration", "log_density"]
    tracks = materialize(
        sound_features(songs).select(
            "track_id",
            F.when(F.col("year") > 0, F.col("year")).alias("year"),
            F.col("track_id").rlike(r"[05]\z").alias("held_out"),
            F.coalesce(split_distinct_items(F.lower("artist_terms")), F.array()).alias(
                "terms"
            ),
            *input_cols,
        )
    )
    is_training = F.col("year").isNotNull() & ~F.col("held_out")
    train_df = tracks.filter(is_training)
    num_rows, min_year, max_year, stddev = train_df.agg(
        F.count("*"), F.min("year"), F.max("year"), F.stddev_pop("year")
    ).first()

    if min_year == max_year:
        scored = tracks.withColumn("prediction", F.lit(min_year).cast("double"))
    else:
        z_scores = [
            clamp(z_score, -_OUTLIER_LIMIT, _OUTLIER_LIMIT)
            for z_score in _standard_scores(train_df, input_cols)
        ]
        features_df = tracks.withColumn("sound", array_to_vector(F.array(*z_scores)))
        for transformer in (
            HashingTF(inputCol="terms", outputCol="hashed", numFeatures=_TERM_FEATURES),
            Normalizer(inputCol="hashed", outputCol="style"),
            VectorAssembler(inputCols=["sound", "style"], outputCol="features"),
        ):
            features_df = transformer.transform(features_df)
        # Spark scales the penalty by num_rows / stddev, so this gives it the weight of one song.
        regression = LinearRegression(
            labelCol="year", regParam=stddev / num_rows, standardization=False, tol=1e-4
        )
        scored = regression.fit(features_df.filter(is_training)).transform(features_df)
    predicted_year = clamp(F.col("prediction"), min_year, max_year).alias(
        "predicted_year"
    )
    return scored.select("track_id", "year", "held_out", predicted_year)


def sound_clusters(songs: DataFrame, num_clusters: int = 8, seed: int = 1) -> DataFrame:
    """Run k-means on tempo, loudness and log segment density, for songs that have all three."""
    input_cols = ["tempo", "loudness", "log_density"]
    features_df = materialize(
        sound_features(songs).select("track_id", "density", *input_cols)
    )
    tracks = features_df.dropna(subset=input_cols)
    if tracks.isEmpty():
        return tracks.select("track_id", "density", F.lit(0).alias("cluster"))
    feature_vector = array_to_vector(F.array(*_standard_scores(tracks, input_cols)))
    scaled_df = tracks.withColumn("features", feature_vector)
    k_means = KMeans(
        k=num_clusters, predictionCol="cluster", seed=seed, maxIter=100, tol=0.01
    )
    return (
        k_means.fit(scaled_df)
        .transform(scaled_df)
        .select("track_id", "density", "cluster")
    )


def sound_neighbours(songs: DataFrame, list_size: int = 10) -> DataFrame:
    """Rank the nearest neighbours from other artists for each song with complete features.

    Uses Euclidean distance over standardized tempo, loudness and log segment density.
    """
    input_cols = ["tempo", "loudness", "log_density"]
    tracks = materialize(
        sound_features(songs).select("track_id", "artist_id", *input_cols)
    ).dropna()
    z_scores = _standard_scores(tracks, input_cols)
    neighbours = nearest_neighbours(
        tracks, "track_id", "artist_id", z_scores, list_size
    )
    return neighbours.withColumnRenamed("neighbour", "similar_track_id")


def run_similar_songs(
    spark: SparkSession, input_path: str, output_path: str, list_size: int = 10
) -> DataFrame:
    """Write and return the most similar songs by other artists for each song."""
    recommendations = materialize(
        sound_neighbours(load(spark, "songs", input_path), list_size)
    )
    write_outputs({"similar_songs": recommendations}, output_path)
    return recommendations


def similar_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the recommendation job and return ten recommendations per song."""
    output_path = new_scratch_path(spark, "similar-songs")
    return run_similar_songs(
        spark, resolve_dataset_path(spark, folder, "songs"), output_path
    )


def song_year_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate every song's year, so that undated songs can be assigned to a decade."""
    return estimate_years(table(spark, folder, "songs"))


def song_sound_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group the songs into eight clusters by audio features."""
    return sound_clusters(table(spark, folder, "songs"))
