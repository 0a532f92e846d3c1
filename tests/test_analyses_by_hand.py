"""Test analyses on small synthetic inputs against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from gleanery.plans import crawl, identity, traffic, web_sessions
from tests.awkward_tables import write_tables
from tests.support import assert_rows_equal

DAY = 86_400
MONDAY = 4 * DAY


def tracked(spark, *events):
    rows = [(user, time, "opened", None, None) for user, time in events]
    schema = "_p STRING, _t BIGINT, _n STRING, referrer STRING, url STRING"
    return web_sessions.clean_tracked_events(spark.createDataFrame(rows, schema))


def test_phrases_only_join_words_separated_by_whitespace(spark):
    text = (
        "Peace talks ended. Markets fell in London, Paris &amp; Vienna as it raised 250 000 "
        "dollars: well-known <b>Société</b>&nbsp;Générale (since 1864years2 later)"
    )
    page = "http://n.example/2013/01/02/", f"<p>{text}</p><p>Short caption</p>"
    result_df = crawl.monthly_phrase_totals(
        spark.createDataFrame([page], "url STRING, html STRING")
    )
    phrases = ["peace talks", "talks ended", "wellknown société", "société générale"]
    assert_rows_equal(result_df, [("2013-01", phrase, 1) for phrase in phrases])


def test_links_are_resolved_and_counted_once_per_page(spark):
    links = [
        "/b#top",
        "/b",
        "//c.example/",
        "b",
        "#",
        "http://a.example/a",
        "http://c.example",
    ]
    anchors = "".join(f'<A class="x" HREF="{link}">' for link in links)
    pages = [
        *[("http://a.example/a", f'<a name="n"><a data-href="/z">{anchors}')] * 2,
        ("http://a.example/b", None),
        ("http://b.example/", '<a href="http://a.example/b">'),
        ("no address", '<a href="http://a.example/b">'),
    ]
    result_df = crawl.inbound_links(
        spark.createDataFrame(pages, "url STRING, html STRING")
    )
    expected = [
        ("http://a.example/b", 2, 2, 1, True),
        ("http://c.example", 1, 1, 1, False),
    ]
    assert_rows_equal(result_df, expected)


def test_unlinked_ids_and_emails_resolve_to_separate_identities(spark):
    links_df = spark.createDataFrame(
        [("1", "a@"), ("2", "a@")], "user_id STRING, user_email STRING"
    )
    request_rows = [("2", 0, 1), ("2", 0, 1), ("1", 3000, 2), ("x:@", 0, 3)]
    requests_df = spark.createDataFrame(request_rows, ["user_id", "second", "log_id"])
    result_df = identity.sessions_by_person(
        requests_df.withColumn("request_time", F.timestamp_seconds("second")),
        tracked(spark, ("a@", 1500), ("a@", 9000), ("x:@", 10), ("x:@", 10)),
        identity.resolve_identities(links_df),
    )
    linked = [("id", "1", 1, 2, 1), ("id", "1", 2, 0, 1)]
    unlinked = [("id", "x:@", 1, 1, 0), ("email", "x:@", 1, 0, 1)]
    assert_rows_equal(result_df.drop("session_start", "session_end"), linked + unlinked)


@pytest.mark.parametrize("far", [5 * 10**12, 2**63 // 10**6])
def test_event_analyses_handle_extreme_timestamps(spark, far):
    events_df = tracked(spark, ("a@", -far), ("a@", far - 1), ("a@", far))
    sessionized_df = web_sessions.sessionize_events(events_df)
    assert_rows_equal(
        sessionized_df.select("session_id", "position"), [(1, 0), (2, 0), (2, 1)]
    )
    assert sessionized_df.select("iso_time").distinct().dropna().count() == 3
    assert_rows_equal(
        web_sessions.count_entries_and_exits(events_df), [("opened", 3, 2, 2, 200 / 3)]
    )
    assert (
        web_sessions.compute_weekly_retention(events_df)
        .filter("active_users = 1")
        .count()
        == 2
    )


def test_retention_cohorts_start_on_monday_of_first_active_week(spark):
    visits = {"a@": [0, 6, 7, 21], "b@": [6, 6], "c@": [7, 14]}
    events = [
        (user, MONDAY + day * DAY) for user, days in visits.items() for day in days
    ]
    first_cohort = date(1970, 1, 5)
    second_cohort = date(1970, 1, 12)
    assert_rows_equal(
        web_sessions.compute_weekly_retention(tracked(spark, *events)),
        [
            (first_cohort, 0, 2, 100.0),
            (first_cohort, 1, 1, 50.0),
            (first_cohort, 3, 1, 50.0),
            (second_cohort, 0, 1, 100.0),
            (second_cohort, 1, 1, 100.0),
        ],
    )


def test_client_active_twenty_hours_in_one_day_is_flagged_as_automated(spark, tmp_path):
    hours_by_client = {
        "robot": range(20),
        "night": range(14, 34),
        "busy": [*range(19), 0],
        "rare": [3] * 20,
    }
    lines = [
        f'{addr} - - [{18 + hour // 24}/May/2013:{hour % 24:02}:00:00 +0000] "GET / HTTP/1.0" 200 1'
        for addr, hours in hours_by_client.items()
        for hour in hours
    ]
    rows = [
        {"log_file": "web.log", "line_no": n, "line": line}
        for n, line in enumerate(lines)
    ]
    result_df = traffic.automated_clients(
        spark, write_tables(tmp_path, {"access_log": rows})
    )
    days_and_hours = {
        "robot": (1, 20),
        "night": (2, 10),
        "busy": (1, 19),
        "rare": (1, 1),
    }
    expected = [
        (addr, *counts, 20, 0.25, addr == "robot")
        for addr, counts in days_and_hours.items()
    ]
    assert_rows_equal(result_df, expected)
