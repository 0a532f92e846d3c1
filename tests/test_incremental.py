"""Check that incremental loads match a full load, regardless of batch boundaries."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gleanery.incremental import flights, posts, sessions, traffic, word_counts
from gleanery.incremental.compaction import run_compaction
from gleanery.plans import crawl
from gleanery.plans.flights import carrier_delays
from gleanery.plans.web_sessions import extract_user_requests
from gleanery.sources.datasets import resolve_dataset_path, table
from gleanery.storage import files
from gleanery.storage.store import TableStore
from tests.support import assert_rows_equal, read_lines, collect_rows


def add_log_files(store, _, lines):
    traffic.load_log_files(store, lines)


def add_app_log(store, batch, app_log):
    sessions.add_requests(store, batch, extract_user_requests(app_log))


@pytest.mark.parametrize(
    ("source", "unit", "add", "stored"),
    [
        ("access_log", "log_file", add_log_files, traffic.RESOURCE_TRAFFIC),
        ("app_log", "log_id", add_app_log, sessions.REQUEST_SESSIONS),
        ("crawl", "url", word_counts.add_pages, word_counts.WORD_COUNTS),
        ("flights", "month", flights.replace_months, flights.FLIGHT_MONTHS),
        ("posts", "retweet_count", posts.upsert_posts, posts.CURRENT_POSTS),
    ],
)
def test_interrupted_load_is_atomic_and_retry_is_idempotent(
    spark, awkward_folder, tmp_path, monkeypatch, source, unit, add, stored
):
    def raise_interrupted(*_):
        raise InterruptedError

    source_df = table(spark, awkward_folder, source)
    is_late = F.col(unit).eqNullSafe(source_df.agg(F.min(unit)).first()[0])
    full_load_store, store = (
        TableStore(spark, f"{tmp_path}/{name}") for name in ("whole", "parts")
    )
    add(full_load_store, "all", source_df)
    add(store, "early", source_df.filter(~is_late))
    rows_before = collect_rows(store.read(stored))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", raise_interrupted)
        add(store, "late", source_df.filter(is_late))
    assert_rows_equal(store.read(stored), rows_before)
    add(store, "late", source_df.filter(is_late))
    run_compaction(spark, store.location)
    add(store, "late", source_df.filter(is_late))
    assert_rows_equal(store.read(stored), full_load_store.read(stored))


def test_log_ingestion_respects_files_per_batch(spark, tmp_path):
    for file_index in range(3):
        # Synthetic request.
        line = 'h - - [18/May/2013:12:00:00 +0000] "GET /a HTTP/1.0" 200 5\n'
        (tmp_path / f"{file_index}.log").write_text(line)
    store = TableStore(spark, f"{tmp_path}/store")
    traffic.load_raw_log_files(store, f"{tmp_path}/*.log", files_per_batch=2)
    assert_rows_equal(
        store.scan(traffic.RESOURCE_TRAFFIC).select("num_requests"), [(2,), (1,)]
    )


def test_log_files_are_ingested_once_and_late_data_updates_earlier_days(
    spark, tmp_path
):
    def ingest_log_file(name, *days):
        # Synthetic requests.
        lines = [
            f'h - - [{day}/May/2013:12:00:00 +0000] "GET /a HTTP/1.0" 200 5\n'
            for day in days
        ]
        (tmp_path / name).write_text("".join(lines))
        stored_df = traffic.run_traffic_upsert(
            spark, f"{tmp_path}/*.log", f"{tmp_path}/store"
        )
        return stored_df.select(F.day("day"), "num_requests", "num_bytes")

    assert_rows_equal(ingest_log_file("1.log", 18, 18), [(18, 2, 10)])
    assert_rows_equal(ingest_log_file("2.log", 19, 18), [(18, 3, 15), (19, 1, 5)])
    assert_rows_equal(ingest_log_file("1.log", 18, 18), [(18, 3, 15), (19, 1, 5)])


def test_post_upsert_is_independent_of_batch_order(spark, awkward_folder, tmp_path):
    posts_df = table(spark, awkward_folder, "posts")
    batches = [
        posts_df.filter(F.monotonically_increasing_id() % 2 == n) for n in range(2)
    ]
    for name, order in (("forward", (0, 1, 0)), ("backward", (1, 0))):
        store = TableStore(spark, f"{tmp_path}/{name}")
        for step, batch_index in enumerate(order):
            posts.upsert_posts(store, f"step {step}", batches[batch_index])
        assert_rows_equal(
            store.read(posts.CURRENT_POSTS), posts.newest_copies(posts_df)
        )


def test_new_crawl_refreshes_trends_without_rewriting_other_partitions(
    spark, awkward_folder, tmp_path
):
    pages_df = table(spark, awkward_folder, "crawl")
    late_df = pages_df.filter(F.col("url").endswith("example/2012/12/31/"))
    late_df.write.parquet(f"{tmp_path}/late")
    store = TableStore(spark, f"{tmp_path}/store")
    output_path = f"{tmp_path}/out"

    def merge_batch(source_path, batch_id):
        return word_counts.run_word_counts_merge(
            spark, source_path, store.location, output_path, batch_id
        )

    merge_batch(resolve_dataset_path(spark, awkward_folder, "crawl"), "first")
    unaffected_partitions = set(tmp_path.rglob("period=2013-0[13]"))
    merge_batch(f"{tmp_path}/late", "late")
    trends_df = merge_batch(f"{tmp_path}/late", "late")
    assert_rows_equal(
        trends_df,
        crawl.trending_words(crawl.monthly_word_totals(pages_df.union(late_df))),
    )
    assert len(unaffected_partitions) == 2
    assert set(tmp_path.rglob("period=2013-0[13]")) == unaffected_partitions


def test_reload_overwrites_only_corrected_month(spark, awkward_folder, tmp_path):
    flights_df = table(spark, awkward_folder, "flights")
    is_target_month = F.col("year").isNull() & F.col("month").eqNullSafe(12)
    incorrect_df = flights_df.withColumn(
        "arr_delay_new", F.when(~is_target_month, F.col("arr_delay_new"))
    )
    store_path = f"{tmp_path}/store"
    output_path = f"{tmp_path}/out"
    for name, batch_df in (
        ("all", incorrect_df),
        ("fix", flights_df.filter(is_target_month)),
        ("again", flights_df.filter(is_target_month)),
    ):
        batch_df.write.parquet(f"{tmp_path}/{name}")
        ranking_df = flights.run_flights_reload(
            spark, f"{tmp_path}/{name}", store_path, output_path, name
        )
    assert_rows_equal(
        ranking_df.drop("num_flights"), carrier_delays(flights_df).carriers
    )
    assert len(read_lines(f"{output_path}/ranked_airlines")) == ranking_df.count()


def test_late_request_merges_two_sessions_across_midnight(spark, tmp_path):
    def ingest_requests(name, requests):
        # Synthetic log archive lines.
        payloads = {
            log_id: json.dumps({"user_id": "u", "timestamp": ts})
            for log_id, ts in requests.items()
        }
        lines = [
            f"{log_id}\t\t\t\t\tweb_request{payload}\n"
            for log_id, payload in payloads.items()
        ]
        (tmp_path / name).write_text("".join(lines))
        return sessions.run_sessions_merge(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/store", name
        )

    early_requests = {
        1: "2013-05-10T08:00:00Z",
        2: "2013-05-18T23:40:00Z",
        3: "2013-05-19T00:40:00Z",
    }
    assert ingest_requests("early", early_requests).count() == 3
    stored_df = ingest_requests(
        "late", {3: early_requests[3], 4: "2013-05-19T00:10:00Z"}
    )
    assert sorted(collect_rows(stored_df)) == [
        ("u", datetime(2013, 5, 10, 8), datetime(2013, 5, 10, 8), 1),
        ("u", datetime(2013, 5, 18, 23, 40), datetime(2013, 5, 19, 0, 40), 3),
    ]
