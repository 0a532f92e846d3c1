"""Check that approximate analyses stay within their stated error bounds."""

from __future__ import annotations

import pytest

from gleanery.plans import (
    books,
    books_sql,
    flights,
    flights_sql,
    searches,
    searches_sql,
    traffic,
    traffic_sql,
)
from tests.support import assert_matches_sql, data_folder, collect_rows, run_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, awkward_folder, empty_folder) -> str:
    folders = {
        "sample": data_folder("sf0.1"),
        "awkward": awkward_folder,
        "empty": empty_folder,
    }
    return folders[request.param]


@pytest.mark.parametrize(
    ("query", "exact_sql"),
    [
        (traffic.approx_daily_visitors, traffic_sql.EXACT_DAILY_VISITORS),
        (books.approx_vocabulary_growth, books_sql.EXACT_VOCABULARY_GROWTH),
    ],
    ids=["visitors", "vocabulary"],
)
def test_approx_distinct_counts_are_within_error_bounds(
    spark, folder, query, exact_sql
):
    estimates_df, (columns, exact_rows) = query(spark, folder), run_sql(
        exact_sql, folder
    )
    assert estimates_df.columns == columns
    for actual, expected in zip(
        sorted(collect_rows(estimates_df)), sorted(exact_rows), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_frequent_queries_are_within_error_bounds(spark, folder):
    exact_counts = dict(run_sql(searches_sql.EXACT_QUERY_COUNTS, folder)[1])
    total = sum(exact_counts.values())
    rows = collect_rows(searches.approx_frequent_queries(spark, folder))
    assert {row[0] for row in rows} >= {
        q for q, n in exact_counts.items() if n >= 0.001 * total
    }
    for query, estimate, reported_total in rows:
        assert reported_total == total
        assert exact_counts[query] >= 0.0005 * total
        assert abs(estimate - exact_counts[query]) <= 0.00025 * total


def test_approx_delay_percentiles_match_exact_values(spark, folder):
    result_df = flights.approx_delay_percentiles(spark, folder)
    assert_matches_sql(result_df, flights_sql.EXACT_DELAY_PERCENTILES, folder)
