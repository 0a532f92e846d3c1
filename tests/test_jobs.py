"""End-to-end CLI job tests, from raw files to written reports. All input is synthetic."""

from __future__ import annotations

import gzip
import json
from collections import defaultdict
from itertools import product

import pytest

from gleanery import cli
from gleanery.parameters import (
    ParameterError,
    bind_settings,
    get_job_parameters,
    parse_settings,
)
from gleanery.plans import all_reports, posts, traffic
from gleanery.plans.books import run_dictionary
from gleanery.sources import schemas
from gleanery.sources.datasets import load, resolve_dataset_path, table
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_rows_equal, data_folder, read_lines, collect_rows

LEXICON = "good\tpositive\nawful\tnegative\nvery\tintensifier\ngreen tea\ttopic\n"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a job with each ``*_path`` input written to a file, and return its output folder."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_job(job: str, *options: str, **settings: object):
        arguments = [job, *options, "-p", f"OUTPUT_PATH={tmp_path}/out"]
        for name, value in settings.items():
            if name.endswith("_path"):
                (tmp_path / f"{name}.gz").write_bytes(gzip.compress(value.encode()))
                value = f"{tmp_path}/{name}*.gz"
            arguments += ["-p", f"{name.upper()}={value}"]
        cli.main(arguments)
        return tmp_path / "out"

    return run_job


def json_lines(*records: dict) -> str:
    return "".join(json.dumps(record) + "\n" for record in records)


def test_settings_are_parsed_validated_and_cast():
    lines = [
        "# nineties",
        "",
        "input_path = 'a=b'",
        "OUTPUT_PATH=o",
        "END_YEAR=1",
        "END_YEAR=1999",
    ]
    settings = parse_settings(lines)
    bound = bind_settings(run_dictionary, settings)
    assert bound == {"input_path": "a=b", "output_path": "o", "end_year": 1999}
    for invalid in ({"END_YEAR": "soon"}, {"COLOUR": "red"}, {"OUTPUT_PATH": ""}):
        with pytest.raises(ParameterError, match=next(iter(invalid))):
            bind_settings(run_dictionary, settings | invalid)
    with pytest.raises(ParameterError, match="missing INPUT_PATH"):
        bind_settings(run_dictionary, {})


@pytest.mark.parametrize("name", cli.JOBS)
def test_job_help_lists_all_settings(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    help_text = capsys.readouterr().out
    assert all(setting in help_text for setting in get_job_parameters(cli.JOBS[name]))


def test_carrier_delays(run):
    rows = [
        '"X","A","B",,10.00,,20.00,0.00',
        '"Y","B","A",,,,,1.00',
        '"Y","A","C",,30.00,,40.00,0',
    ]
    flights = "YEAR,MONTH\n" + "".join(f"2012,1,{row}\n" for row in rows)
    out = run("carrier-delays", input_path=flights, list_size=2)
    assert read_lines(out / "ranked_airlines") == [["X", "-20.0"], ["Y", "-10.0"]]
    assert read_lines(out / "worst_departure_airports") == [["A", "20.0"], ["B", "0.0"]]
    assert read_lines(out / "worst_arrival_airports") == [["A", "300.0"], ["C", "40.0"]]
    run("carrier-delays", input_path=flights, compat="true")
    assert read_lines(out / "ranked_airlines") == [["X", "-300.0"], ["Y", "270.0"]]
    assert read_lines(out / "worst_arrival_airports") == [["B", "300.0"], ["A", "30.0"]]


def test_dictionary_rerun_with_settings_file_and_override(run, tmp_path):
    counts = "Tea\t1995\t2\t9\ntea\t1999\t1\npot\t1990\t1\n"
    counts += "pot\t2000\t7\nnew\t2005\t3\nb2\t1995\t1\n"
    assert read_lines(run("dictionary", input_path=counts) / "dictionary") == [
        ["new", "3", "1.0"]
    ]
    (tmp_path / "years").write_text("START_YEAR=1990\nEND_YEAR=2008")
    out = run("dictionary", "-f", f"{tmp_path}/years", input_path=counts, end_year=1999)
    assert read_lines(out / "dictionary") == [
        ["pot", "1", "0.25"],
        ["tea", "3", "0.75"],
    ]
    assert read_lines(out / "stats") == [["2", "4"]]


def test_search_stats(run):
    out = run(
        "search-stats",
        input_path="u\t1\tab  cde\nu\t2\tf\nv\t3\tx\n",
        users_path="u\t29\n",
    )
    assert read_lines(out / "searches_by_age") == [["20 - 29", "2", "1.5"]]


def test_spelling_corrections(run):
    searches = "u\t\tWatter stoen, watter STONE\n"
    books = "water\t2005\t3\nWaiter\t2005\t9\nwatter\t1990\t1\nstone\t2008\t2\n"
    out = run("spelling-corrections", input_path=searches, ngrams_path=books)
    watter_row = ["watter", "2", "waiter", "1", "9"]
    assert read_lines(out / "corrections") == [
        watter_row,
        ["stoen", "1", "stone", "2", "2"],
    ]
    run("spelling-corrections", input_path=searches, ngrams_path=books, max_distance=1)
    assert read_lines(out / "corrections") == [watter_row, ["stoen", "1", "", "", ""]]


def test_song_reports(run):
    def make_song_line(**values: object) -> str:
        return (
            "\t".join(str(values.get(name, "")) for name in schemas.SONGS.split()[::2])
            + "\n"
        )

    catalogue = (
        make_song_line(
            title="new", year=2001, song_hotness=0.5, duration=2, segments_start="1,2,3"
        )
        + make_song_line(
            title="old", year=1998, song_hotness=0.4, duration=1, segments_start="1,2"
        )
        + make_song_line(
            title="unrated",
            year=1999,
            song_hotness="nan",
            duration="nan",
            segments_start="1",
        )
    )
    assert read_lines(run("hottest-songs", input_path=catalogue) / "hottest_songs") == [
        ["1990s", "", "old", "1998", "0.4"],
        ["2000s", "", "new", "2001", "0.5"],
    ]
    out = run("densest-songs", input_path=catalogue, list_size=1)
    assert read_lines(out / "densest_songs") == [["", "old", "2.0"]]


def test_topic_share(run):
    def make_post(text: str, state: str) -> dict:
        place = {
            "country_code": "US",
            "place_type": "city",
            "full_name": f"Town, {state}",
        }
        return {"text": text, "place": place}

    feed = json_lines(
        make_post("water", "AA"), make_post("Green tea!", "ZZ"), make_post("milk", "ZZ")
    )
    out = run("topic-share", input_path=feed, lexicon_path=LEXICON)
    assert read_lines(out / "topic_share") == [
        ["ZZ", "1", "2", "50.0"],
        ["AA", "0", "1", "0.0"],
    ]


def test_sentiment_words(run):
    texts = ["good sunny morning", "very awful rainy morning", "plain"]
    feed = json_lines(*({"text": text} for text in texts))
    out = run("sentiment-words", input_path=feed, lexicon_path=LEXICON)
    assert [line[0] for line in read_lines(out / "positive")] == ["sunny", "morning"]
    assert [line[0] for line in read_lines(out / "negative")] == ["rainy", "morning"]
    run("sentiment-words", input_path=feed, lexicon_path=LEXICON, compat="true")
    assert read_lines(out / "negative") == []


def test_trending_words(run):
    def make_arc_record(date: str, text: str) -> str:
        response = f"HTTP/1.1 200 OK\r\n\r\n<p>{text}</p><p>brief</p>"
        return f"http://n.example/{date}/ 192.0.2.1 2013 text/html {len(response)}\n{response}\n"

    archive = make_arc_record("20130101", "storm storm storm quiet")
    archive += make_arc_record("2012/12/01", "quiet quiet storm")
    out = run("trending-words", input_path=archive, min_paragraph_words=2)
    assert read_lines(out / "trending_words") == [
        ["2012-12", '["quiet","storm"]'],
        ["2013-01", '["storm"]'],
    ]


ACCESS_LOG = "cut off\n" + "".join(
    f'h - - [31/May/2013:23:00:00 -0400] "GET {uri} HTTP/1.0" 200 {size}\n'
    for uri, size in [("/", 1), ("/", "-"), ("/big.html", 9), ("/icon.gif", 50)]
)


def test_daily_traffic(run):
    out = run("daily-traffic", input_path=ACCESS_LOG, list_size=1)
    top_uris = '[{"uri":"/","num_requests":2,"num_bytes":1}]'
    assert read_lines(out / "daily_traffic") == [["2013-06-01", "3", "10", top_uris]]
    run("daily-traffic", input_path=ACCESS_LOG, ordering="num_bytes")
    with pytest.raises(ValueError, match="ordering"):
        run("daily-traffic", input_path=ACCESS_LOG, ordering="uri")
    ((*_, top_uris),) = read_lines(out / "daily_traffic")
    assert [entry["uri"] for entry in json.loads(top_uris)] == ["/big.html", "/"]


def test_malformed_log_lines_are_quarantined(spark, run):
    out = run("access-log-load", input_path=ACCESS_LOG)
    quarantine = spark.read.parquet(f"{out}/access_log/kind=quarantine")
    assert collect_rows(quarantine.select("line_no", "line")) == [(1, "cut off")]
    requests = spark.read.parquet(f"{out}/access_log/kind=requests")
    assert_rows_equal(
        requests.select("line_no", "bytes"), [(2, 1), (3, None), (4, 9), (5, 50)]
    )


def test_weekly_visitors_are_estimated_from_stored_summaries(spark, run):
    out = run("daily-visitors", input_path=ACCESS_LOG)
    assert read_lines(out / "daily_visitors") == [["2013-06-01", "4", "1", "1"]]
    summaries = spark.read.parquet(f"{out}/visitor_summaries")
    assert traffic.estimate_visitors(summaries).first().visitors_7d == 1


def test_last_web_action(run):
    log = "".join(
        f'{n}\t\t\t\t\thit{{"user_id"\t"7", "timestamp"\t"1970-01-01T00:0{n}:00Z"}}\n'
        for n in (1, 5)
    )
    event_times = {"opened": 120, "saved": 400, "later": 9000}
    events = json_lines(
        *({"_p": "a@x.example", "_n": n, "_t": t} for n, t in event_times.items())
    )
    inputs = {
        "log_path": log,
        "events_path": events,
        "id_map_path": '"a@x.example",7\n',
    }
    assert read_lines(
        run("last-web-action", marker="hit", **inputs) / "last_actions"
    ) == [["a@x.example", "saved", "400000", "1970-01-01T00:06:40.000Z", "1"]]


def test_field_profile_of_schemaless_json(run):
    records = json_lines({"a": {"b": "1"}, "A": "x"}, {"a": {"b": "2"}})
    out = run("field-profile", input_path=records)
    assert read_lines(out / "field_profile") == [
        ["A", "1", "1", "1", "text"],
        ["a.b", "2", "0", "2", "integer"],
    ]


def test_post_profile_matches_python_reference(spark, awkward_folder):
    for folder in (data_folder("sf0.01"), awkward_folder):
        posts_df = table(spark, folder, "posts")
        records = posts_df.collect()
        values_by_field = defaultdict(list)
        for record, (name, dtype) in product(records, posts_df.dtypes):
            if dtype in ("string", "int"):
                values_by_field[name].append(record[name])
            elif dtype.startswith("map"):
                for key, value in (record[name] or {}).items():
                    values_by_field[f"{name}.{key}"].append(value)
        non_null = {
            name: [v for v in values if v is not None]
            for name, values in values_by_field.items()
        }
        assert_rows_equal(
            posts.post_field_profile(spark, folder).drop("inferred_type"),
            [
                (name, len(v), len(records) - len(v), len(set(v)))
                for name, v in non_null.items()
            ],
        )


@pytest.mark.parametrize(
    ("loader", "lines", "expected"),
    [
        (
            "csv",
            '"n","a.b",none\n1," x,",\n-2.5," x,",""\n,,\nragged\n',
            ["a.b 2 1 1 string 1", "n 2 1 2 decimal 1", "none 0 3 0 empty 1"],
        ),
        (
            "csv",
            ",a,b\n0,x,\n",
            ["0 1 0 1 integer 0", "a 1 0 1 string 0", "b 0 1 0 empty 0"],
        ),
        (
            "csv",
            "id,ID,id\n1,x,1.5\n\n",
            ["ID 1 0 1 string 0", "id 1 0 1 integer 0", "id_2 1 0 1 decimal 0"],
        ),
        ("csv", "x\n1\n\n2\n", ["x 2 1 2 integer 0"]),
        ("csv", '\r\nx\r\n"1\r\n\r\n2"\r\n', ["x 1 0 1 string 0"]),
        ("csv", "only,header\n", ["header 0 0 0 empty 0", "only 0 0 0 empty 0"]),
        (
            "json",
            '{"n": 12345678.5}\n{"n": 0.0001}\n{"n": 1.50}\n{"n": 1.5}\n{"n": null}\n',
            ["n 4 1 4 decimal 0"],
        ),
        (
            "tsv",
            '1\t"a\n\n01\t\t\n',
            ["0 2 1 2 integer 0", "1 1 2 1 string 0", "2 0 3 0 empty 0"],
        ),
        (
            "json",
            '{"a": 1, "A": {"b": 2}}\n{"a": "1", "a": 1}\n{}\n\n{"a": 3\n[1]\n',
            ["A 1 2 1 string 2", "a 2 1 1 integer 2"],
        ),
    ],
)
def test_file_profile_uses_selected_loader(run, loader, lines, expected):
    out = run("file-profile", loader=loader, input_path=lines)
    assert list(map(" ".join, read_lines(out / "file_profile"))) == expected
    run("file-profile", loader=loader, input_path=lines, infer_types="false")
    assert {line[4] for line in read_lines(out / "file_profile")} <= {"string", "empty"}


def test_funnel_uses_latest_start_and_strictly_increasing_timestamps(run):
    journeys = {
        "in time@": {0: "a", 200_000: "a", 200_001: "b", 300_000: "a"},
        "too slow@": {0: "a", 1: "b", 100_001: "a"},
        "at once@": {5: "ab"},
        "backwards@": {1: "b", 2: "a"},
    }
    events = [
        {"_p": user, "_t": timestamp, "_n": name}
        for user, journey in journeys.items()
        for timestamp, names in journey.items()
        for name in names
    ]
    out = run(
        "funnel",
        input_path=json_lines(*events),
        steps="a,b,a,c,a",
        allowed_seconds=100_000,
    )
    assert read_lines(out / "funnel") == [
        ["1", "a", "4", "100.0", ""],
        ["2", "b", "2", "50.0", "50.0"],
        ["3", "a", "1", "25.0", "50.0"],
        ["4", "c", "0", "0.0", "0.0"],
        ["5", "a", "0", "0.0", ""],
    ]


def test_conversions_are_attributed_to_first_and_last_external_referrer(run):
    visits = [
        ("a@", 0, "saw", "HTTP://Old.example:80/x"),
        ("a@", 900_000, "saw", "http://z.example"),
        ("a@", 900_000, "paid", "http://y.example?q"),
        ("a@", 990_000, "paid", "https://own.example/"),
        ("a@", 990_001, "saw", "http://late.example"),
        *[("b@", 5, "paid", "ftp://other.example")] * 2,
    ]
    events = json_lines(
        *(dict(zip(("_p", "_t", "_n", "referrer"), visit)) for visit in visits)
    )
    out = run(
        "conversion-sources",
        input_path=events,
        conversion="paid",
        own_host="own.example",
    )
    assert read_lines(out / "conversion_sources") == [
        ["old.example", "2", "0"],
        ["", "1", "1"],
        ["y.example", "0", "2"],
    ]


def test_jobs_accept_empty_input(spark, empty_folder, tmp_path):
    assert posts.post_trial_samples(spark, empty_folder).isEmpty()
    assert posts.mention_influence_rank(spark, empty_folder).isEmpty()
    outputs = all_reports.run_all_reports(spark, empty_folder, str(tmp_path))
    assert outputs.count() == 14
    assert collect_rows(outputs.filter("num_lines > 0")) == [
        ("dictionary", "stats", 1, True)
    ]


def test_query_job_runs_named_query_on_raw_files(spark, run, tmp_path):
    (tmp_path / "access_log").mkdir()
    (tmp_path / "access_log" / "web.log").write_text(ACCESS_LOG)
    out = run("query", "-p", f"INPUT_PATH={tmp_path}", name="plans.traffic.site_visits")
    visits = spark.read.parquet(f"{out}/site_visits")
    assert collect_rows(visits.select("addr", "num_requests", "entry_uri")) == [
        ("h", 3, "/")
    ]
    with pytest.raises(SystemExit):
        run("query", "-p", f"INPUT_PATH={tmp_path}", name="plans.traffic.visits")


def test_samples_contain_complete_loadable_posts(spark, tmp_path):
    folder = data_folder("sf0.01")
    posts.run_trial_samples(
        spark, resolve_dataset_path(spark, folder, "posts"), str(tmp_path)
    )
    medium, small = (
        load(spark, "posts", f"{tmp_path}/{name}") for name in ("medium", "small")
    )
    assert 0 < small.count() < medium.count()
    assert_rows_equal(
        medium, table(spark, folder, "posts").join(medium, "id_str", "left_semi")
    )
    assert_rows_equal(small, medium.join(small, "id_str", "left_semi"))


def test_all_reports_resume_after_interruption_and_refresh_on_input_change(
    spark, tmp_path, monkeypatch
):
    def refresh_reports() -> set[str]:
        outputs = collect_rows(
            all_reports.run_all_reports(spark, input_folder, f"{tmp_path}/out")
        )
        assert len(outputs) == 14
        return {report for report, _, _, refreshed in outputs if refreshed}

    def run_interrupted_job(session, input_path, output_path):
        run_dictionary(session, input_path, output_path, start_year=1, end_year=2)
        raise InterruptedError

    input_folder = write_edge_case_tables(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        failing_report = all_reports.REPORTS["dictionary"]._replace(
            job=run_interrupted_job
        )
        patch.setitem(all_reports.REPORTS, "dictionary", failing_report)
        refresh_reports()
    assert refresh_reports() == {"dictionary"}
    assert read_lines(tmp_path / "out" / "dictionary" / "dictionary")

    (tmp_path / "search_users").mkdir()
    (tmp_path / "search_users" / "ages.tsv").write_text("1\t44\n")
    assert refresh_reports() == {"search_stats"}
    assert (
        read_lines(tmp_path / "out" / "search_stats" / "searches_by_age")[0][0]
        == "40 - 49"
    )
