"""Incremental carrier ranking over monthly flight files, with support for late corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.baselines import baseline_means
from gleanery.plans.flights import airport_marginal_sums, carrier_ranking, flight_delays
from gleanery.sources.datasets import load
from gleanery.sources.sinks import write_outputs
from gleanery.storage.scratch import materialize
from gleanery.storage.store import Table, TableStore, latest_by

# Each month is pre-aggregated by carrier and airport, since the ranking only needs these sums.
# Flights with a null year or month are grouped into separate partitions.
FLIGHT_MONTHS = Table(
    "flight_months",
    """year INT, month INT, carrier STRING, rated BOOLEAN, baseline STRING, level STRING,
    num_rows BIGINT, value_sum BIGINT, baseline_sum BIGINT""",
    partitions={"year": "year", "month": "month"},
    resolve=latest_by("year", "month"),
)


def replace_months(store: TableStore, batch: str, flights: DataFrame) -> None:
    """Write aggregates for the months in ``flights``, superseding earlier loads of those months."""
    monthly_sums = airport_marginal_sums(flight_delays(flights), by=["year", "month"])
    store.append(batch, {FLIGHT_MONTHS: monthly_sums})


def read_carrier_ranking(store: TableStore) -> DataFrame:
    """Compute each carrier's airport-adjusted delay across all stored months."""
    monthly_sums = store.read(FLIGHT_MONTHS)
    return carrier_ranking(monthly_sums, baseline_means(monthly_sums))


def run_flights_reload(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    output_path: str,
    batch_name: str,
) -> DataFrame:
    """Load or replace the months in the input flight files and refresh the carrier ranking."""
    store = TableStore(spark, store_path)
    replace_months(store, batch_name, load(spark, "flights", input_path))
    ranking = materialize(read_carrier_ranking(store))
    sorted_ranking = ranking.orderBy("normalized_arrival_delay", "carrier")
    write_outputs({"ranked_airlines": sorted_ranking}, output_path)
    return ranking
