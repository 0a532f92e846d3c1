"""Tests that date-range reports on a store are exact and prune partitions. Data is synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from gleanery.incremental import reports, sessions, traffic
from gleanery.operators.sessions import count_as, session_bounds
from gleanery.parameters import ParameterError, run_with_settings
from gleanery.plans.traffic import (
    filter_content_requests,
    run_daily_traffic,
    aggregate_traffic,
)
from gleanery.sources.datasets import resolve_dataset_path, table
from gleanery.storage.store import TableStore
from gleanery.streaming.web_sessions import run_last_action_report
from tests.support import (
    assert_rows_equal,
    data_folder,
    get_executed_plan_nodes,
    read_lines,
    collect_rows,
)

SECONDS_PER_DAY = 86_400


def day(epoch_day: int | None) -> date | None:
    return None if epoch_day is None else date(1970, 1, 1) + timedelta(epoch_day)


def count_scanned_partitions(df) -> int:
    scans = (
        node
        for node in get_executed_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(node.metrics().apply("numPartitions").value() for node in scans)


@pytest.fixture(scope="module")
def lines(spark):
    return table(spark, data_folder("sf0.001"), "access_log")


@pytest.fixture(scope="module")
def traffic_store(spark, lines, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("traffic")))
    for bucket in (0, 1):
        traffic.load_log_files(store, lines.filter(F.crc32("log_file") % 2 == bucket))
    return store


def test_daily_report_matches_report_from_raw_logs(spark, traffic_store, tmp_path):
    run_daily_traffic(
        spark,
        resolve_dataset_path(spark, data_folder("sf0.001"), "access_log"),
        str(tmp_path),
    )
    date_overrides = "FIRST_DAY=2013-05-20", "LAST_DAY=2013-05-22"
    path_overrides = f"STORE_PATH={traffic_store.location}", f"OUTPUT_PATH={tmp_path}"
    run_with_settings(
        spark, reports.run_traffic_report, overrides=[*path_overrides, *date_overrides]
    )
    full_report = read_lines(tmp_path / "daily_traffic")
    expected = [line for line in full_report if "2013-05-20" <= line[0] <= "2013-05-22"]
    assert len(expected) == 3 and read_lines(tmp_path / "traffic") == expected


def test_monthly_report_filters_by_date_range_and_prunes_partitions(
    traffic_store, lines
):
    first_day = date(2013, 5, 30)
    last_day = date(2013, 6, 2)
    requests = filter_content_requests(lines).filter(
        F.col("day").between(first_day, last_day)
    )
    expected = aggregate_traffic(
        requests.withColumn("month", F.trunc("day", "month")), "month", "uri"
    )
    actual = reports.read_traffic_by_period(traffic_store, "month", first_day, last_day)
    assert 4 <= count_scanned_partitions(actual) <= 2 * 4
    assert_rows_equal(actual, expected)


def test_date_range_read_resolves_session_versions_across_partitions(spark, tmp_path):
    rng = Random(3)
    store = TableStore(spark, str(tmp_path))
    # Sessions around each midnight, starting before the epoch, plus one that grows to three days.
    request_times = [
        (f"user {user}", epoch_day * SECONDS_PER_DAY + rng.randrange(-4000, 4000))
        for user in range(6)
        for epoch_day in [*range(-2, 12)] * 5
    ]
    request_times += [
        ("robot", second)
        for second in range(3 * SECONDS_PER_DAY + 500, 6 * SECONDS_PER_DAY, 1500)
    ]
    rows = [
        (log_id, *row, rng.randrange(3)) for log_id, row in enumerate(request_times)
    ]
    df = spark.createDataFrame(
        rows, "log_id BIGINT, user_id STRING, t BIGINT, arrival INT"
    )
    requests = df.withColumn("request_time", F.timestamp_seconds("t"))
    for batch_id in range(3):
        sessions.add_requests(
            store, str(batch_id), requests.filter(F.col("arrival") == batch_id)
        )

    bounds = session_bounds(
        requests, "user_id", "request_time", measures=[count_as("n")]
    )
    all_sessions = collect_rows(bounds.drop("session_id"))
    partitions_scanned = {}
    for first_day, last_day in [
        (None, None),
        (3, 3),
        (4, 5),
        (-2, -2),
        (None, 0),
        (9, None),
        (5, 4),
    ]:
        actual = sessions.read_sessions_by_start_date(
            store, sessions.REQUEST_SESSIONS, day(first_day), day(last_day)
        )
        partitions_scanned[first_day, last_day] = count_scanned_partitions(actual)
        min_date, max_date = day(first_day) or date.min, day(last_day) or date.max
        assert_rows_equal(
            actual,
            [row for row in all_sessions if min_date <= row[1].date() <= max_date],
        )
    # Up to three partitions per batch: the requested day, the next day, and the long sessions.
    assert partitions_scanned[3, 3] <= 3 * 3 and partitions_scanned[None, None] > 3 * 10


def test_daily_session_metrics(spark):
    spans = [
        ("a", 0, 0, 1),
        ("a", SECONDS_PER_DAY - 10, SECONDS_PER_DAY + 80, 4),
        ("b", 5, 5, 2),
        ("b", SECONDS_PER_DAY, SECONDS_PER_DAY, 1),
    ]
    df = spark.createDataFrame(spans, "who STRING, start BIGINT, end BIGINT, n BIGINT")
    bounds = {
        f"session_{column}": F.timestamp_seconds(column) for column in ("start", "end")
    }
    assert_rows_equal(
        reports.compute_daily_session_metrics(df.withColumns(bounds), "who", "n"),
        [(day(0), 3, 2, 7, 30.0, 100 / 3), (day(1), 1, 1, 1, 0.0, 100.0)],
    )


@pytest.mark.parametrize(
    ("job", "setting"),
    [
        (reports.run_traffic_report, "PERIOD=decade"),
        (reports.run_traffic_report, "FIRST_DAY=2013-02-30"),
        (reports.run_session_report, "SOURCE=posts"),
    ],
)
def test_invalid_setting_error_includes_setting_name(spark, tmp_path, job, setting):
    path_overrides = f"STORE_PATH={tmp_path}", f"OUTPUT_PATH={tmp_path}/out"
    with pytest.raises(ParameterError, match=setting.partition("=")[0]):
        run_with_settings(spark, job, overrides=[*path_overrides, setting])


def test_missing_table_raises_without_writing_report(spark, traffic_store, tmp_path):
    output_path = f"{tmp_path}/out"
    with pytest.raises(FileNotFoundError, match="resource_traffic"):
        reports.run_traffic_report(spark, f"{tmp_path}/mistyped", output_path)
    with pytest.raises(FileNotFoundError, match="request_sessions"):
        reports.run_session_report(spark, traffic_store.location, output_path)
    with pytest.raises(FileNotFoundError, match="tracked_sessions"):
        run_last_action_report(spark, traffic_store.location, "ids.csv", output_path)
    assert not list(tmp_path.iterdir())
