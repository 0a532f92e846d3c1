"""Test that models beat baselines on held-out data, avoid label leakage and handle edge cases."""

from __future__ import annotations

import dataclasses
import math
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gleanery.functions.sentiment import Lexicon
from gleanery.functions.text import words
from gleanery.models import (
    article_topics,
    flights,
    lexicon,
    searchers,
    sentiment,
    songs,
)
from gleanery.models.classifiers import add_class_probabilities
from gleanery.operators.frequencies import word_totals
from gleanery.plans.crawl import extract_article_words
from gleanery.plans.flights import flight_delays
from gleanery.plans.searches import filter_valid_searches
from gleanery.sources.datasets import load_lexicon_from_folder, table
from tests.support import assert_rows_equal, data_folder, collect_rows


def compute_relative_absolute_error(results: pd.DataFrame, label_col: str) -> float:
    """Divide the held-out absolute error by that of a baseline predicting the training median."""
    labelled = results.dropna(subset=[label_col])
    held_out = labelled[labelled.held_out]
    baseline = labelled[~labelled.held_out][label_col].median()
    mae = (held_out[f"predicted_{label_col}"] - held_out[label_col]).abs().mean()
    return mae / (held_out[label_col] - baseline).abs().mean()


def test_effects_match_closed_form_ridge_solution(spark, awkward_folder):
    for folder in (data_folder("sf0.01"), awkward_folder):
        delays = flight_delays(table(spark, folder, "flights")).dropna(
            subset=flights.FACTORS
        )
        delays_pdf = delays.toPandas()
        design = pd.get_dummies(
            delays_pdf[flights.FACTORS], prefix_sep="=", dtype=float
        )
        normal_matrix = design.T @ design + np.eye(design.shape[1])
        expected = np.linalg.solve(
            normal_matrix, design.T @ (delays_pdf.arr - delays_pdf.arr.mean())
        )
        actual = collect_rows(flights.carrier_and_airport_effects(spark, folder))
        assert {f"{f}={c}": n for f, c, n, _ in actual} == design.sum().to_dict()
        effects = {f"{factor}={code}": effect for factor, code, _, effect in actual}
        assert effects == pytest.approx(dict(zip(design.columns, expected)), abs=1e-6)


def test_flight_delay_model_beats_base_rate_log_loss(spark):
    folder = data_folder("sf0.1")
    predictions = flights.flight_delay_model(spark, folder).toPandas()

    def log_loss(p_late):
        num_on_time = predictions.num_flights - predictions.num_late
        return -(
            predictions.num_late * np.log(p_late) + num_on_time * np.log(1 - p_late)
        ).sum()

    assert log_loss(predictions.p_late) < 0.99 * log_loss(
        predictions.num_late.sum() / predictions.num_flights.sum()
    )


def test_final_year_delays_do_not_leak_into_training(spark, awkward_folder):
    flights_df = table(spark, awkward_folder, "flights")
    masked_df = flights_df.withColumn(
        "arr_delay_new", F.when(F.col("year") < 2012, F.col("arr_delay_new"))
    )
    assert_rows_equal(
        *(
            flights.predict_late_probabilities(df).drop("num_late")
            for df in (flights_df, masked_df)
        )
    )
    untrained = flights.predict_late_probabilities(flights_df.where("year = 2012"))
    assert set(collect_rows(untrained.select("p_late"))) == {(0.5,)}


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.75)])
def test_sentiment_model_meets_minimum_auc(spark, scale, least_area):
    predictions = sentiment.sentiment_from_context_model(
        spark, data_folder(scale)
    ).toPandas()
    assert predictions.text.is_unique and predictions.p_positive.between(0, 1).all()
    held_out = predictions[predictions.held_out].dropna(subset=["label"])
    positives = (held_out.label == 1).sum()
    negatives = (held_out.label == 0).sum()
    rank_sum = held_out.p_positive.rank()[held_out.label == 1].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= least_area


def test_sentiment_model_excludes_lexicon_words_and_held_out_labels(spark):
    terms = Lexicon(positive=frozenset({"good"}), negative=frozenset({"poor"}))

    def predict_probabilities(*held_out: str) -> dict[str, float]:
        # Synthetic posts. Those whose length is a multiple of five are held out.
        texts = [
            "good sun",
            "poor fog",
            "good sun day",
            "poor",
            "good",
            "sun",
            "sun poor",
        ]
        texts += held_out
        predictions = sentiment.predict_sentiment_from_context(
            spark.createDataFrame(zip(texts), ["text"]), terms
        )
        return dict(
            collect_rows(predictions.where("NOT held_out").select("text", "p_positive"))
        )

    baseline = predict_probabilities()
    assert (
        baseline["good"] == baseline["poor"] < baseline["sun"] == baseline["sun poor"]
    )
    assert predict_probabilities(
        "poor sun !", "poor sun ?", "good fog !"
    ) == pytest.approx(baseline)


def test_class_probabilities_fall_back_to_priors(spark):
    labelled = [(["a"], 0)] * 3 + [(["b"], 2)]
    df = spark.createDataFrame(
        [*labelled, ([], None)], "words array<string>, label int"
    )

    def predict_empty_document(examples):
        return (
            add_class_probabilities(examples, "words", "label", 3, 1.0)
            .where("label IS NULL")
            .first()[2]
        )

    assert predict_empty_document(df) == pytest.approx([0.75, 0, 0.25])
    assert predict_empty_document(df.where("label IS DISTINCT FROM 0")) == [0, 0, 1]
    assert predict_empty_document(df.where("label IS NULL")) == pytest.approx(
        [1 / 3] * 3
    )


def test_age_model_beats_baseline_without_label_leakage(spark):
    queries, users = (
        table(spark, data_folder("sf0.1"), n) for n in ("searches", "search_users")
    )
    estimates = searchers.estimate_ages(queries, users)
    results = estimates.toPandas()
    assert results.predicted_age.between(10, 99).all()
    assert compute_relative_absolute_error(results, "age") < 0.9
    masked_estimates = searchers.estimate_ages(
        queries, users.where(~F.col("user_id").rlike("[012]$"))
    )
    assert_rows_equal(masked_estimates.drop("age"), estimates.drop("age"))


def test_estimated_age_report_counts_each_search_once(spark, awkward_folder):
    report = searchers.search_stats_by_estimated_age(spark, awkward_folder).toPandas()
    queries = filter_valid_searches(table(spark, awkward_folder, "searches"))
    assert report.num_searches.sum() == queries.count()
    assert report.age_bucket.str.fullmatch(r"[1-9]0 - [1-9]9").all()


def test_year_model_beats_baseline_without_label_leakage(spark):
    tracks = table(spark, data_folder("sf0.01"), "songs")
    estimates = songs.estimate_years(tracks)
    assert compute_relative_absolute_error(estimates.toPandas(), "year") < 0.85
    masked_year = F.when(~F.col("track_id").rlike("[05]$"), F.col("year"))
    masked_estimates = songs.estimate_years(tracks.withColumn("year", masked_year))
    assert_rows_equal(masked_estimates.drop("year"), estimates.drop("year"))


@pytest.mark.parametrize(("year", "predicted"), [(0, None), (1990, 1990.0)])
def test_year_model_handles_missing_or_constant_labels(
    spark, awkward_folder, year, predicted
):
    tracks = table(spark, awkward_folder, "songs").withColumn("year", F.lit(year))
    assert set(collect_rows(songs.estimate_years(tracks).select("predicted_year"))) == {
        (predicted,)
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_are_compact_and_converged(spark, scale):
    tracks = table(spark, data_folder(scale), "songs")
    feature_cols = ["tempo", "loudness", "log_density"]
    features = songs.sound_features(tracks).select("track_id", *feature_cols)
    pdf = songs.sound_clusters(tracks).join(features, "track_id").toPandas()
    points = (pdf[feature_cols] - pdf[feature_cols].mean()) / pdf[feature_cols].std(
        ddof=0
    )
    centroids = points.groupby(pdf.cluster).mean()
    sq_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = ((points - centroids.loc[pdf.cluster].values) ** 2).sum(
        axis=1
    )
    assert set(pdf.cluster) == set(range(8))
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (points.values**2).sum()


def test_identical_songs_share_a_cluster(spark):
    schema = ["track_id", "tempo", "duration", "loudness", "segments_start"]
    tracks = spark.createDataFrame(
        [(f"t{n}", 0.1, 3.0, "-7.3", "1,2") for n in range(7)], schema
    )
    assert collect_rows(songs.sound_clusters(tracks).groupBy("cluster").count()) == [
        (0, 7)
    ]


@pytest.mark.parametrize("scale", [1, 100])
def test_topic_model_recovers_synthetic_topics_and_monthly_trends(spark, scale):
    rng = Random(1)
    vocabularies = {
        name: [name + a + b for a in "abcdefgh" for b in "xyzuvw"]
        for name in ("sea", "sky")
    }

    def make_page(month: int, topic: str) -> tuple[str, str]:
        words = ["filler", *rng.choices(vocabularies[topic], k=12)]
        return f"http://n.example/2013/{month:02}/01/", f"<p>{' '.join(words)}</p>"

    topic_mix = [(1, "sea", 160), (1, "sky", 40), (2, "sea", 40), (2, "sky", 160)]
    pages = [
        make_page(month, topic)
        for month, topic, size in topic_mix
        for _ in range(size * scale)
    ]
    pages_df = spark.createDataFrame(pages, "url string, html string")
    actual = {}
    for row in article_topics.monthly_topics(pages_df, num_topics=2).collect():
        (topic,) = {term[:3] for term in row.terms}
        actual[row.period, topic] = row
    assert actual["2013-01", "sea"].share == pytest.approx(0.8, abs=0.05)
    assert actual["2013-02", "sky"].change == pytest.approx(0.6, abs=0.1)
    assert {row.num_articles for row in actual.values()} == {200 * scale}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_dominant_topic_varies_by_month_in_sample_crawl(spark, scale):
    shares = article_topics.article_topics_by_month(
        spark, data_folder(scale)
    ).toPandas()
    articles = extract_article_words(table(spark, data_folder(scale), "crawl")).where(
        "size(words) > 0"
    )
    assert shares.num_articles[shares.topic == 0].sum() == articles.count()
    by_month = shares.groupby("period").share
    assert by_month.sum().values == pytest.approx(1)
    assert by_month.max().median() > 0.4
    assert shares.topic[by_month.idxmax()].nunique() >= 5


def test_lexicon_expansion_recovers_held_out_terms(spark):
    folder = data_folder("sf0.1")
    full_lexicon = load_lexicon_from_folder(spark, folder)
    held_out = {
        kind: frozenset(sorted(full_lexicon.terms(kind))[::4]) for kind in lexicon.KINDS
    }
    seed_lexicon = dataclasses.replace(
        full_lexicon, **{k: full_lexicon.terms(k) - held_out[k] for k in held_out}
    )
    proposed = lexicon.propose_terms(
        table(spark, folder, "posts"), seed_lexicon
    ).toPandas()
    assert proposed.word.is_unique
    assert not proposed.word.isin(seed_lexicon.terms(*seed_lexicon.kinds())).any()
    for kind in ("positive", "negative"):
        assert proposed[proposed.kind == kind].word.isin(held_out[kind]).mean() >= 0.8

    recalled = held_out["topic"] & set(proposed[proposed.kind == "topic"].word)
    assert len(recalled) >= 0.8 * len(held_out["topic"]) and any(
        " " in term for term in recalled
    )
    counts = word_totals(table(spark, folder, "posts"), words(F.col("text")))
    out_of_vocabulary = counts.where(~seed_lexicon.has("word", *seed_lexicon.kinds()))
    most_frequent = {
        row.word for row in out_of_vocabulary.orderBy(F.desc("occurrences")).take(25)
    }
    assert len(held_out["topic"] & most_frequent) <= 0.2 * len(held_out["topic"])


@pytest.mark.parametrize(
    "query",
    [
        article_topics.article_topics_by_month,
        flights.carrier_and_airport_effects,
        flights.flight_delay_model,
        lexicon.lexicon_expansion,
        searchers.searcher_age_model,
        sentiment.sentiment_from_context_model,
        songs.song_sound_clusters,
        songs.song_year_model,
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_folder, empty_folder, query
):
    edge_case_df = query(spark, awkward_folder)
    empty_df = query(spark, empty_folder)
    assert empty_df.isEmpty() and empty_df.dtypes == edge_case_df.dtypes
    outputs = [row[-1] for row in collect_rows(edge_case_df.drop("change"))]
    assert outputs and all(map(math.isfinite, outputs))
