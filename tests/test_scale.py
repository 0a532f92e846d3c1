"""Tests for physical plan properties that let jobs scale to large, skewed input."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from gleanery.operators import joins, ranking, sessions
from gleanery.operators.frequencies import word_frequencies
from gleanery.plans import (
    books,
    crawl,
    flights,
    posts,
    searches,
    sentiment,
    songs,
    traffic,
    vocabulary,
    web_sessions,
)
from gleanery.session import session_settings
from tests.support import data_folder, describe_executed_plan

# Simulate scale: disable automatic broadcast joins and lower the skew thresholds to kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}

FLIGHT_COLUMNS = (
    "unique_carrier,origin_airport_id,dest_airport_id,dep_delay_new,arr_delay_new"
)


@pytest.mark.parametrize(
    ("query", "columns_per_scan"),
    [
        (books.rising_book_words_by_year, ["word,year,occurrences"]),
        (crawl.monthly_word_velocity, ["url,html"]),
        (crawl.page_article_dates, ["url"]),
        (flights.approx_delay_percentiles, ["unique_carrier,arr_delay_new"]),
        (flights.carrier_monthly_trend, [f"year,month,{FLIGHT_COLUMNS}"]),
        (flights.worst_airports, [FLIGHT_COLUMNS]),
        (posts.trending_hashtags_by_day, ["id_str,created_at,entities"]),
        (searches.approx_frequent_queries, ["query"]),
        (searches.search_refinements, ["user_id,search_time,query"]),
        (searches.top_search_words_by_age, ["user_id,age", "user_id,query"]),
        (sentiment.sentiment_by_state, ["place,text"]),
        (sentiment.sentiment_word_associations, ["text"]),
        (songs.densest_songs, ["artist_name,duration,segments_start,title"]),
        (songs.top_terms_by_decade, ["artist_terms,song_hotness,year", "year"]),
        (traffic.daily_top_resources, ["line"]),
        (traffic.hourly_error_rates, ["line"]),
        (traffic.next_resources, ["line"]),
        (traffic.site_visits, ["line"]),
        (vocabulary.post_word_frequencies, ["text"]),
        (web_sessions.event_sessions, ["_p,_t,_n,referrer,url"]),
        (web_sessions.overlapping_sessions, ["_p,_t,_n", "email,id", "message"]),
        (
            web_sessions.sessions_ending_in_error,
            ["email,id", "log_id,severity,message"],
        ),
    ],
)
def test_inputs_are_scanned_once_without_python_udfs(
    spark, monkeypatch, query, columns_per_scan
):
    dataframe_class = type(spark.range(0))
    plan_nodes = []
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_spy(df):
        plan_nodes.extend(describe_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with session_settings(spark, LARGE_SCALE_CONF):
        plan_nodes.extend(describe_executed_plan(query(spark, data_folder("sf0.001"))))
    scans = [re.match(r"FileScan parquet \[(.*?)\]", node) for node in plan_nodes]
    assert (
        sorted(re.sub(r"#\w+", "", scan[1]) for scan in scans if scan)
        == columns_per_scan
    )
    forbidden_pattern = r"\w*(Python|Pandas|Arrow|Cartesian|Broadcast)"
    assert not [node for node in plan_nodes if re.match(forbidden_pattern, node)]


def test_filters_are_pushed_down_to_scan(spark):
    *_, scan = describe_executed_plan(
        books.dictionary_stats(spark, data_folder("sf0.001"))
    )
    assert "GreaterThanOrEqual(year,2004)" in scan


@pytest.mark.parametrize(
    ("query", "costly"),
    [
        (traffic.site_visits, "find_in_set("),
        (web_sessions.app_log_payloads, "from_json("),
    ],
)
def test_each_line_is_parsed_once(spark, query, costly):
    assert (
        "".join(describe_executed_plan(query(spark, data_folder("sf0.001")))).count(
            costly
        )
        == 1
    )


@pytest.fixture
def skewed(spark):
    """Return 300,000 events spanning one day, a third of which share a single key."""
    row_id = F.col("id")
    return spark.range(300_000, numPartitions=8).select(
        F.when(row_id % 3 == 0, -1).otherwise(row_id % 500).alias("key"),
        F.timestamp_millis(row_id * 288).alias("time"),
        row_id.alias("occurrences"),
    )


def test_totals_use_broadcast_join_if_small_and_skew_join_otherwise(
    spark, skewed, monkeypatch
):
    with session_settings(spark, LARGE_SCALE_CONF):
        broadcast_plan = describe_executed_plan(word_frequencies(skewed, by=["key"]))
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
        shuffle_plan = describe_executed_plan(word_frequencies(skewed, by=["key"]))
    assert not any(node.startswith("Exchange") for node in broadcast_plan)
    assert any("skew=true" in node for node in shuffle_plan)


def test_top_k_applies_partial_group_limit_before_ranking(skewed):
    plan_nodes = describe_executed_plan(ranking.top_k(skewed, ["time"], 10, by=["key"]))
    assert any(re.match("WindowGroupLimit .*Partial", node) for node in plan_nodes)


def test_hot_key_is_preaggregated_to_one_row_per_half_hour(skewed):
    spans = sessions.session_spans(skewed, "key", "time", sessions.SESSION_GAP, [])
    assert spans.where("key = -1").count() == 48


def test_burst_with_identical_timestamps_is_split_across_tasks(spark, skewed):
    burst_df = skewed.where("key = -1").withColumn(
        "time", F.timestamp_seconds(F.lit(0))
    )
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"
    }
    with session_settings(spark, LARGE_SCALE_CONF | small_partition_conf):
        sessionized_df = sessions.sessionize(
            burst_df, "key", "time", ties=["occurrences"]
        )
        assert sessionized_df.where(
            "session_id != 1 OR 3 * position != occurrences"
        ).isEmpty()
        transitions_df = sessions.transitions(burst_df, "key", "time", "occurrences")
        assert (
            transitions_df.where("to_item = from_item + 3").count()
            == transitions_df.count()
            == 99_999
        )
        sliced_df = sessions._add_time_slice(burst_df, "time", sessions.SESSION_GAP)
        slice_sizes = (
            sessions._split_bursts(sliced_df, *burst_df.columns)
            .groupBy("_slice")
            .count()
        )
        assert slice_sizes.agg(F.max("count")).first()[0] < 25_000
