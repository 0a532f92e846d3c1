"""Carrier on-time performance, adjusted for origin and destination airports."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.numbers import impute
from gleanery.functions.times import month_index
from gleanery.operators.baselines import (
    Baseline,
    adjusted_means,
    baseline_adjusted_mean,
    baseline_means,
    compute_marginal_sums,
)
from gleanery.operators.joins import broadcast_if_small, join_on_keys
from gleanery.operators.quantiles import integer_quantiles
from gleanery.operators.ranking import top_k
from gleanery.operators.trends import previous_period_value
from gleanery.sources.datasets import load, resolve_dataset_path, table
from gleanery.sources.sinks import write_outputs
from gleanery.storage.scratch import new_scratch_path, materialize

# Treat a flight that never arrives as five hours late, so cancellations do not count as on time.
PENALTY_MINUTES = 300

AIRPORT_BASELINES = (
    Baseline("departure", "origin", "dep"),
    Baseline("arrival", "dest", "arr"),
)


class CarrierReport(NamedTuple):
    """Adjusted delays per carrier, and the airports with the worst departure and arrival delays."""

    carriers: DataFrame
    airports: DataFrame


def flight_delays(flights: DataFrame, penalty: int = PENALTY_MINUTES) -> DataFrame:
    """Return each flight's departure (``dep``) and arrival (``arr``) delay, with nulls imputed."""
    return flights.select(
        "year",
        "month",
        F.col("unique_carrier").alias("carrier"),
        F.col("origin_airport_id").alias("origin"),
        F.col("dest_airport_id").alias("dest"),
        impute(F.col("dep_delay_new")).alias("dep"),
        impute(F.col("arr_delay_new"), penalty).alias("arr"),
    )


def airport_marginal_sums(delays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate flight delays by carrier and origin, and by carrier and destination."""
    return compute_marginal_sums(delays, "carrier", "arr", AIRPORT_BASELINES, by)


def carrier_ranking(marginal_sums: DataFrame, airport_means: DataFrame) -> DataFrame:
    """Compute each carrier's mean arrival delay minus the baseline means of its airports."""
    return adjusted_means(marginal_sums, airport_means, "carrier").withColumnsRenamed(
        {"num_rows": "num_flights", "adjusted_mean": "normalized_arrival_delay"}
    )


def carrier_delays(
    flights: DataFrame,
    penalty: int = PENALTY_MINUTES,
    list_size: int = 20,
    compat: bool = False,
) -> CarrierReport:
    """Compute each carrier's airport-adjusted arrival delay and rank the worst airports.

    With ``compat``, mean arrival delays are grouped by origin to match legacy reports, and flights
    to airports that never appear as an origin are excluded from the carrier ranking.
    """
    delays = flight_delays(flights, penalty)
    if compat:
        marginal_sums, airport_means = _marginal_sums_by_origin(delays)
    else:
        marginal_sums = materialize(airport_marginal_sums(delays))
        airport_means = baseline_means(marginal_sums)
    airports = airport_means.toDF("direction", "airport", "avg_delay")
    ranked_airports = top_k(
        airports, [F.desc("avg_delay"), "airport"], list_size, by=["direction"]
    )
    return CarrierReport(
        carrier_ranking(marginal_sums, airport_means).drop("num_flights"),
        ranked_airports.select("direction", "rank", "airport", "avg_delay"),
    )


def _marginal_sums_by_origin(delays: DataFrame) -> tuple[DataFrame, DataFrame]:
    origins = delays.select(
        F.col("origin").alias("dest"), F.lit(True).alias("is_origin")
    )
    flagged_delays = join_on_keys(
        delays, broadcast_if_small(origins.dropna().distinct()), ["dest"], "left"
    )
    is_rated = F.col("origin").isNotNull() & F.col("is_origin").isNotNull()
    marginal_sums = materialize(
        compute_marginal_sums(
            flagged_delays, "carrier", "arr", AIRPORT_BASELINES, rated=is_rated
        )
    )
    departures = marginal_sums.filter(F.col("baseline") == "departure")
    arrivals = departures.withColumns(
        {"baseline": F.lit("arrival"), "baseline_sum": F.col("value_sum")}
    )
    return marginal_sums, baseline_means(departures.union(arrivals))


def monthly_carrier_delays(
    flights: DataFrame, penalty: int = PENALTY_MINUTES
) -> DataFrame:
    """Compute each carrier's monthly airport-adjusted delay and its month-over-month change."""
    dated_flights = flights.filter(
        F.col("year").isNotNull() & F.col("month").between(1, 12)
    )
    monthly_means = baseline_adjusted_mean(
        flight_delays(dated_flights, penalty),
        "carrier",
        "arr",
        AIRPORT_BASELINES,
        by=["year", "month"],
    )
    period_index = month_index(F.col("year"), F.col("month"))
    change = F.col("adjusted_mean") - previous_period_value(
        "adjusted_mean", "carrier", period_index
    )
    return monthly_means.select(
        "carrier",
        "year",
        "month",
        F.col("num_rows").alias("num_flights"),
        F.col("adjusted_mean").alias("adjusted_delay"),
        change.alias("change"),
    )


def find_best_route_carriers(
    flights: DataFrame, penalty: int = PENALTY_MINUTES
) -> DataFrame:
    """Find the carrier with the lowest mean delay per route, breaking ties by most flights."""
    carrier_totals = (
        flight_delays(flights, penalty)
        .dropna(subset=["origin", "dest", "carrier"])
        .groupBy("origin", "dest", "carrier")
        .agg(F.count("*").alias("flights"), F.sum("arr").alias("minutes"))
    )
    mean_delay = F.col("minutes") / F.col("flights")
    sort_key = F.struct(
        mean_delay.alias("delay"), -F.col("flights"), "carrier", "flights"
    )
    route_totals = carrier_totals.groupBy("origin", "dest").agg(
        F.min(sort_key).alias("best"),
        F.sum("flights").alias("flights"),
        F.sum("minutes").alias("minutes"),
    )
    return route_totals.select(
        "origin",
        "dest",
        "best.carrier",
        F.col("best.flights").alias("carrier_flights"),
        F.col("best.delay").alias("carrier_delay"),
        F.col("flights").alias("route_flights"),
        mean_delay.alias("route_delay"),
    )


def delay_percentiles(flights: DataFrame, penalty: int = PENALTY_MINUTES) -> DataFrame:
    """Compute each carrier's p50, p90 and p99 arrival delays."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = integer_quantiles(
        flight_delays(flights, penalty), ["carrier"], "arr", probabilities
    )
    return quantiles.withColumnRenamed("num_rows", "num_flights")


def run_carrier_delays(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    penalty: int = PENALTY_MINUTES,
    list_size: int = 20,
    compat: bool = False,
) -> CarrierReport:
    """Rank carriers by airport-adjusted delay and list the worst airports, from flight CSVs."""
    report = carrier_delays(
        load(spark, "flights", input_path), penalty, list_size, compat
    )
    outputs = {
        "ranked_airlines": report.carriers.orderBy(
            "normalized_arrival_delay", "carrier"
        )
    }
    for direction in ("departure", "arrival"):
        ranked_airports = report.airports.filter(
            F.col("direction") == direction
        ).orderBy("rank")
        outputs[f"worst_{direction}_airports"] = ranked_airports.select(
            "airport", "avg_delay"
        )
    write_outputs(outputs, output_path)
    return report


def _run_on_tables(
    spark: SparkSession, folder: str, compat: bool = False
) -> CarrierReport:
    output_path = new_scratch_path(spark, "carrier-delays")
    return run_carrier_delays(
        spark,
        resolve_dataset_path(spark, folder, "flights"),
        output_path,
        compat=compat,
    )


def carrier_delay_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Run the carrier job and return each carrier's airport-adjusted arrival delay."""
    return _run_on_tables(spark, folder).carriers


def carrier_delay_ranking_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Run the carrier job with mean arrival delays grouped by origin, to match legacy reports."""
    return _run_on_tables(spark, folder, compat=True).carriers


def worst_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the carrier job and return the 20 worst airports by departure and by arrival delay."""
    return _run_on_tables(spark, folder).airports


def carrier_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly trend in each carrier's airport-adjusted delay."""
    return monthly_carrier_delays(table(spark, folder, "flights"))


def best_carrier_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return the carrier with the lowest mean delay on each route, and the route's mean delay."""
    return find_best_route_carriers(table(spark, folder, "flights"))


def approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each carrier's median and tail arrival delays, which the mean does not capture."""
    return delay_percentiles(table(spark, folder, "flights"))
