"""Small edge-case tables with nulls, duplicates, ties, boundary values and malformed text.

All data here, including the addresses, log lines and corrupted JSON, is synthetic test data.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from gleanery.sources.datasets import DATASETS

START = datetime(2013, 5, 31, 22, tzinfo=timezone.utc)

LEXICON = {
    "positive": ["good", "lovely", "well-made"],
    "negative": ["bad", "awful"],
    "intensifier": ["very", "so"],
    "negation": ["not", "isn't"],
    "topic": ["green tea", "oolong", "c++", "tea (hot)"],
}

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "MAP<STRING,STRING>": pa.map_(pa.string(), pa.string()),
    "ARRAY<STRING>": pa.list_(pa.string()),
}

_WORDS = [
    *(term for terms in LEXICON.values() for term in terms),
    *"morning WEATHER Traffic!!! #garden don't-go 'quoted' café naïve ab4cd 42 — 😀".split(),
    *"oolong! oolongs _oolong Oolong a".split(),
]
_SPACES = [" ", " ", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\xa0"]
_USER_IDS = ["1", "2", "3", "4", "5", "", None]
_EMAILS = [
    "a@x.example",
    "A@x.example",
    "b@x.example",
    "c@x.example",
    "d@x.example",
    "1",
    None,
]
_NAN = float("nan")


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every dataset as Parquet, leaving those missing from ``tables`` empty."""
    for name, dataset in DATASETS.items():
        fields = re.findall(r"(\w+) (\w+(?:<.*?>)?)", dataset.schema)
        schema = pa.schema(
            {field: _ARROW_TYPES[sql_type] for field, sql_type in fields}
        )
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write every dataset with rows sampled from edge-case values."""
    random = Random(seed)
    row_factories = {
        "flights": _make_flight,
        "posts": _make_post,
        "crawl": _make_page,
        "documents": _make_document,
        "searches": _search,
        "ngrams": _make_ngram,
        "songs": _make_song,
        "access_log": _make_access_log_line,
        "app_log": _make_app_log_entry,
        "user_events": _make_event,
    }
    tables = {
        name: [make_row(random, n) for n in range(400)]
        for name, make_row in row_factories.items()
    }
    tables["lexicon"] = [
        {"term": t, "kind": kind} for kind in LEXICON for t in LEXICON[kind]
    ]
    ages = [None, -1, 0, 19, 20, 29, 999, 2**31 - 1, -(2**31)]
    tables["search_users"] = [
        _random_fields(random, user_id=_USER_IDS, age=ages) for _ in range(12)
    ]
    tables["id_map"] = [
        _random_fields(random, id=_USER_IDS[1:], email=_EMAILS[1:]) for _ in range(10)
    ]
    for name in tables.keys() - {"lexicon", "songs", "access_log", "documents"}:
        tables[name] += random.sample(tables[name], len(tables[name]) // 5)
    misspelled_query = "Watter!! stoen\twater's wheather  WATER aabbb zzzzzzz clowd-y"
    tables["searches"] += [{"query": misspelled_query}, {"query": "w" * 5000}] * 2
    return write_tables(folder, tables)


def _random_fields(random: Random, **choices: list) -> dict:
    return {name: random.choice(values) for name, values in choices.items()}


def _random_text(random: Random, max_words: int = 12) -> str | None:
    if random.random() < 0.05:
        return None
    words = random.choices(_WORDS, k=random.randint(0, max_words))
    return "".join(word + random.choice(_SPACES) for word in words)


def _random_timestamp(random: Random) -> datetime:
    """Return a timestamp on or just after a half hour, to exercise the session gap boundary."""
    return START + timedelta(
        seconds=1800 * random.randrange(60) + random.choice([0, 0, 0, 1, 30])
    )


def _random_zoned_timestamp(random: Random) -> datetime:
    return _random_timestamp(random).astimezone(
        timezone(timedelta(minutes=random.choice([0, -240, 330])))
    )


def _maybe_edge_case(random: Random, default: object, *edge_cases: object) -> object:
    return random.choice(edge_cases) if random.random() < 0.2 else default


def _make_flight(random: Random, _: int) -> dict:
    airports = ["A", "A", "B", "a", "", 'q"x,y', None]
    delays = [None, 0, 5, 15, 300, 2**31 - 1]
    return _random_fields(
        random,
        year=[2011, 2012, 2012, None],
        month=[1, 2, 12, 12, 0, 13, None],
        unique_carrier=["X", "Y", "x", "", "line\nbreak", None],
        origin_airport_id=airports,
        dest_airport_id=[*airports, "never an origin"],
        dep_delay=[-5, None],
        dep_delay_new=delays[:-1],
        arr_delay=delays,
        arr_delay_new=delays[:-1],
        cancelled=[0, 1, None],
    )


def _make_post(random: Random, _: int) -> dict:
    def make_json_array(field: str, values: list) -> str | None:
        text = json.dumps(
            [{field: v} for v in random.choices(values, k=random.randrange(3))]
        )
        return _maybe_edge_case(
            random, text, None, "", text[:-2], f"{text} x", f'{{"{field}":"x"}}'
        )

    place_names = [
        "Town, KY",
        "A, B,\tTX ",
        "Town,",
        ",KY",
        ",A, KY",
        "Texas",
        "Town, ky",
        None,
    ]
    place = _random_fields(
        random,
        full_name=place_names,
        country_code=["US", "US", "US", "us"],
        place_type=["city", "city", "city", "admin"],
    )
    created = _random_zoned_timestamp(random).strftime("%a %b %d %H:%M:%S %z %Y")
    entities = {
        "hashtags": make_json_array("text", ["Rain", "rain", "sun", "Ñu", "", None]),
        "user_mentions": make_json_array("id_str", [*_USER_IDS, "silent"]),
    }
    return {
        "id_str": str(random.randrange(300)),
        "in_reply_to_status_id_str": random.choice([None, str(random.randrange(330))]),
        "created_at": _maybe_edge_case(
            random,
            created,
            None,
            created[:13],
            "Xyz" + created[3:],
            "Sat Feb 30" + created[10:],
        ),
        "text": _random_text(random),
        "place": _maybe_edge_case(random, place, None, {}, {"Full_Name": "Town, KY"}),
        "entities": _maybe_edge_case(random, entities, None),
        "author": _random_fields(random, id_str=_USER_IDS),
        **_random_fields(
            random,
            retweet_count=[None, 0, 1, 7],
            withheld_in_countries=[None, [], ["DE"]],
        ),
    }


def _make_page(random: Random, _: int) -> dict:
    markup = "<p> <p> </p> </p> </p> <P> <pre> <p <b> < > &amp; & ; (a,b)*".split()
    markup += [
        '<a href="/#top">',
        '<A id=1\nHREF="http://m.example/',
        '<a href="//m">',
        '"',
    ]
    html = "".join(
        random.choice(markup) + (_random_text(random, 9) or "") for _ in range(14)
    )
    dates = "2012/12/31/ 2013/01/01/ 20130105/ 2013/03/09/ 2013/13/01/ 20130001/ 2013/02/13".split()
    path = "".join(random.choices(dates, k=random.randrange(3)))
    return {
        "url": _maybe_edge_case(
            random, f"http://n.example/{path}", None, f"n.example/{path}", "a b"
        ),
        "html": _maybe_edge_case(
            random, html, None, "", "<p></p><p</p>x</p>", "\r\n\r\nHTTP/1.1 404"
        ),
        **_random_fields(
            random,
            fetch_time=["20130601000000", "20130602000000", "2013", "", None],
            content_length=[1, 2, None],
            content_type=["text/html", "text/html", "text/html; charset=x"],
            status_code=[200, 200, 404, None],
            ip_address=["192.0.2.1"],
        ),
    }


def _make_document(random: Random, number: int) -> dict:
    source = random.choice(["a", "A", "", None])
    return {"doc_id": number, "text": _random_text(random, 40), "source": source}


def _search(random: Random, _: int) -> dict:
    time = _random_timestamp(random).strftime("%Y%m%d%H%M%S")
    queries = [
        "tea",
        "TEA",
        " tea  pot ",
        "tea\tpot",
        '"open',
        "back\\",
        "😀 é",
        " ",
        "",
        None,
    ]
    return {
        "search_time": _maybe_edge_case(
            random, time, None, time[:6], "20130230000000", time + "0"
        ),
        **_random_fields(random, user_id=[*_USER_IDS, "unknown"], query=queries),
    }


def _make_ngram(random: Random, _: int) -> dict:
    words = (
        "water Water WATER stone morning weather cloud sky water_NOUN café r2d2".split()
    )
    return _random_fields(
        random,
        word=[*words, "water ", "stone\n", "", None, random.choice("abcdef") * 5],
        year=[1989, 1990, 1999, 2003, 2004, 2005, 9999, 10000, None],
        occurrences=[None, 0, 1, 3, 2**31 - 1],
    )


def _make_song(random: Random, number: int) -> dict:
    similar_artists = ", ".join(
        f"a{random.randrange(150)}" for _ in range(random.randrange(3))
    )
    return {
        "track_id": f"t{number}",
        "artist_id": _maybe_edge_case(random, f"a{random.randrange(120)}", None),
        "similar_artists": _maybe_edge_case(
            random, similar_artists, None, f",{similar_artists},,"
        ),
        "song_hotness": _maybe_edge_case(random, random.randrange(50) / 50, None, _NAN),
        "tempo": _maybe_edge_case(
            random, random.uniform(60, 180), None, 0.0, _NAN, float("inf")
        ),
        "loudness": _maybe_edge_case(
            random, f"{random.uniform(-20, 0):.2f}", None, "nan", "1d", "1e999"
        ),
        "duration": _maybe_edge_case(
            random, random.choice([1.0, 2.0, 4.0]), None, 0.0, -1.0, _NAN
        ),
        **_random_fields(
            random,
            artist_name=["Ann", "ann", "Äon", "", None],
            title=["One", ' "Two"\t', None],
            year=[None, 0, -5, 7, 1989, 1990, 1999],
            segments_start=[None, "", ",", "0.1", "0.1,0.5,0.9,1.2"],
            artist_terms=[None, "", "Rock, rock,pop", " jazz ,,", "pop"],
        ),
    }


def _make_access_log_line(random: Random, number: int) -> dict:
    time = _random_zoned_timestamp(random).strftime("%d/%b/%Y:%H:%M:%S %z")
    line = '{addr} - - [{time}] "GET {uri} HTTP/1.0" {status} {size}'.format(
        time=_maybe_edge_case(
            random, time, "31/Jun" + time[6:], time.upper(), time[:-1], time
        ),
        **_random_fields(
            random,
            addr=["a.example", "A.example", "192.0.2.1"],
            uri='/ /dir/ /a.html /b.html /a.gif /a.Gif /a.JPG /a.jpeg /a.gif?v=2 gif /"é'.split(),
            status=["200", "200", "399", "400", "599", "600", "-"],
            size=["-", "0", "12", "1.5", "2147483647", "2147483648"],
        ),
    )
    edge_cases = [
        "",
        line[:30],
        f"{line} ",
        f" {line}",
        f"{line}\n",
        line.replace(" HTTP/1.0", ""),
    ]
    log_file = f"web{random.randrange(5)}.log"
    return {
        "log_file": log_file,
        "line_no": number + 1,
        "line": _maybe_edge_case(random, line, *edge_cases),
    }


def _make_app_log_entry(random: Random, number: int) -> dict:
    timestamp = _random_zoned_timestamp(random) + timedelta(
        milliseconds=random.choice([0, 0, 1])
    )
    time = timestamp.isoformat(timespec=random.choice(["seconds", "milliseconds"]))
    payload = {
        "timestamp": _maybe_edge_case(
            random, time, None, "unknown", time[:19], "2013-13-45T99:00:00Z"
        ),
        **_random_fields(
            random,
            user_id=_USER_IDS,
            PATH_INFO=["/a", "web_request", None],
            other=[[1, {}]],
        ),
    }
    text = "web_request" + json.dumps(payload).replace(": ", "\t")
    edge_cases = [
        None,
        "",
        "web_request",
        f"[w 1] {text}",
        text[:-9],
        f"{text} x",
        "web_request[{}]",
    ]
    return {
        "log_id": number,
        "received_at": _random_timestamp(random) + timedelta(microseconds=number),
        "message": _maybe_edge_case(
            random, text, *edge_cases, "web_request{}", text.replace('"', "'")
        ),
        **_random_fields(
            random,
            severity=["Info", "Error", "Error", "error", None],
            program=["w\tb", ""],
        ),
    }


def _make_event(random: Random, _: int) -> dict:
    return {
        "_t": _maybe_edge_case(
            random, int(_random_timestamp(random).timestamp()), None, 0, -1801
        ),
        **_random_fields(
            random,
            _p=_EMAILS,
            _n=[
                "opened",
                "Opened",
                "viewed home",
                "opened project",
                "Upgraded Plan",
                "",
                None,
            ],
            referrer=[
                "r",
                None,
                "HTTP://A.example:80/",
                "https://app.example",
                "http://b.example",
            ],
            url=["u", "", None],
        ),
    }
