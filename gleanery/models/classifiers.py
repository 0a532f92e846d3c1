"""Classifiers shared by several models."""

from __future__ import annotations

from typing import Any

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.storage.scratch import new_scratch_path

# Feature hashing avoids collecting a vocabulary and joining against it when scoring.
NUM_FEATURES = 2**18


def fit_logistic(train_df: DataFrame, **params: Any) -> LogisticRegressionModel:
    """Fit a logistic regression, save it to shared storage and return the reloaded model.

    A freshly fitted model references its SparkSession through its training summary. Spark 4.1
    fails to serialize it for executors once anything in that session has observed metrics.
    """
    model_path = new_scratch_path(train_df.sparkSession, "logistic-model")
    LogisticRegression(**params).fit(train_df).save(model_path)
    return LogisticRegressionModel.load(model_path)


def add_class_probabilities(
    df: DataFrame, words_col: str, label: str, num_classes: int, smoothing: float
) -> DataFrame:
    """Add ``chances``, an array of naive Bayes class probabilities for each row.

    The model is trained on rows where ``label``, a zero-based class index, is not null. If there
    are none, the probabilities are uniform. ``df`` is read three times, so materialize it first.

    Smoothing would favour the words of large classes, so training uses balanced class weights and
    the predictions are then rescaled by the true class priors.
    """
    is_labelled = F.col(label).isNotNull()
    counts = dict(sorted(df.filter(is_labelled).groupBy(label).count().collect()))
    if not counts:
        return df.withColumn("chances", F.lit([1 / num_classes] * num_classes))

    tf = HashingTF(
        inputCol=words_col, outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    features_df = tf.transform(df)
    mean_count = sum(counts.values()) / len(counts)
    weights = F.lit(
        [mean_count / counts.get(class_id, 1) for class_id in range(num_classes)]
    )
    model = NaiveBayes(labelCol=label, weightCol="weight", smoothing=smoothing).fit(
        features_df.filter(is_labelled).withColumn("weight", weights[F.col(label)])
    )

    # The probability vector covers only the classes seen in training, in ascending order.
    scores = {
        class_id: F.col("_even")[i] * counts[class_id]
        for i, class_id in enumerate(counts)
    }
    total = sum(scores.values())
    probabilities = F.array(
        *(scores.get(class_id, 0.0) / total for class_id in range(num_classes))
    )
    scored = model.transform(features_df).withColumn(
        "_even", vector_to_array(F.col("probability"))
    )
    return scored.select(*df.columns, probabilities.alias("chances"))
