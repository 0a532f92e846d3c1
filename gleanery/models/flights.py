"""Flight delay models: carrier and airport effects, and the probability of a late arrival."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.numbers import clamp
from gleanery.models.classifiers import fit_logistic
from gleanery.operators.joins import attach_totals
from gleanery.plans.flights import flight_delays
from gleanery.sources.datasets import table
from gleanery.storage.scratch import materialize

FACTORS = ["carrier", "origin", "dest"]
LATE_MINUTES = 15

# Far above the real number of carriers and airports; exceeding it indicates invalid input.
MAX_CODES = 1_000_000

# L2 penalty on each code's log-odds, roughly equivalent to a prior of fifty neutral flights.
_LOG_ODDS_PENALTY = 10.0
_MIN_PROBABILITY = 1e-6


def estimate_delay_effects(flights: DataFrame) -> DataFrame:
    """Estimate the ``effect`` of each carrier, origin and destination on arrival delay, in minutes.

    Effects are fitted jointly by ridge regression on mean-centred delays, so carrier effects
    control for airports and vice versa. Flights are pre-aggregated to one weighted row per carrier
    and route, which yields the same solution.
    """
    routes = materialize(
        flight_delays(flights)
        .dropna(subset=FACTORS)
        .groupBy(*FACTORS)
        .agg(F.count("*").alias("weight"), F.sum("arr").alias("minutes"))
    )
    codes = materialize(
        routes.unpivot("weight", FACTORS, "factor", "code")
        .groupBy("factor", "code")
        .agg(F.sum("weight").alias("num_flights"))
        .withColumn("levels", F.array(F.concat_ws("=", "factor", "code")))
    )
    levels = sorted(row[0][0] for row in codes.select("levels").take(MAX_CODES + 1))
    if len(levels) > MAX_CODES:
        raise ValueError(f"more than {MAX_CODES} carrier and airport codes")
    if not levels:
        return codes.drop("levels").withColumn("effect", F.lit(0.0))

    mean_delay = routes.agg((F.sum("minutes") / F.sum("weight")).alias("mean"))
    train_df = attach_totals(routes, mean_delay).select(
        F.array(*(F.concat(F.lit(f"{factor}="), factor) for factor in FACTORS)).alias(
            "levels"
        ),
        (F.col("minutes") / F.col("weight") - F.col("mean")).alias("label"),
        "weight",
    )
    # One zero-valued pseudo-observation per effect gives the exact ridge penalty with any solver.
    penalty_df = codes.select("levels", F.lit(0.0), F.lit(1))
    encoder = CountVectorizerModel.from_vocabulary(levels, "levels", "features")
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, maxIter=2000, tol=1e-15
    )
    model = regression.fit(encoder.transform(train_df.union(penalty_df)))
    return model.transform(encoder.transform(codes)).select(
        "factor", "code", "num_flights", F.col("prediction").alias("effect")
    )


def predict_late_probabilities(flights: DataFrame) -> DataFrame:
    """Predict the late-arrival probability per month, carrier and route in the latest year.

    A logistic regression is trained on earlier years only. The latest year's actual counts are
    returned alongside ``p_late`` for evaluation.
    """
    input_cols = ["month", *FACTORS]
    flight_counts = materialize(
        flight_delays(flights)
        .dropna(subset=["year", *input_cols])
        .groupBy("year", *input_cols)
        .agg(
            F.count("*").alias("num_flights"),
            F.count_if(F.col("arr") >= LATE_MINUTES).alias("num_late"),
        )
    )
    latest_year = flight_counts.agg(F.max("year")).first()[0]
    train_df = flight_counts.filter(F.col("year") < latest_year)
    test_df = flight_counts.filter(F.col("year") == latest_year).drop("year")
    total, late = (
        n or 0 for n in train_df.agg(F.sum("num_flights"), F.sum("num_late")).first()
    )
    if late in (0, total):
        # The training data has at most one class, so fall back to the Laplace-smoothed base rate.
        return test_df.withColumn("p_late", F.lit((late + 1) / (total + 2)))

    outcomes = F.stack(
        F.lit(2),
        F.lit(1),
        F.col("num_late"),
        F.lit(0),
        F.col("num_flights") - F.col("num_late"),
    )
    examples = train_df.select(*input_cols, outcomes.alias("label", "weight")).filter(
        "weight > 0"
    )
    # A hashed code not seen in training has a coefficient of zero.
    hasher = FeatureHasher(
        inputCols=input_cols,
        categoricalCols=["month"],
        outputCol="features",
        numFeatures=2**16,
    )
    model = fit_logistic(
        hasher.transform(examples),
        weightCol="weight",
        regParam=_LOG_ODDS_PENALTY / total,
        standardization=False,
        tol=1e-5,
    )
    p_late = clamp(
        vector_to_array(F.col("probability"))[1], _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
    )
    scored = model.transform(hasher.transform(test_df))
    return scored.select(*test_df.columns, p_late.alias("p_late"))


def carrier_and_airport_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the separate contributions of carriers and airports to arrival delay."""
    return estimate_delay_effects(table(spark, folder, "flights"))


def flight_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier years and predict late-arrival probabilities for the latest year."""
    return predict_late_probabilities(table(spark, folder, "flights"))
