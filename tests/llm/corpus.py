"""Synthetic test documents: pseudo-word prose, junk text and edge-case rows."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "ren", "su", "no", "ve", "dor", "pa"],
    "bb": ["sch", "ü", "ber", "ung", "ei", "tz", "ge", "au", "pf", "öl"],
    "cc": ["да", "ни", "ко", "ра", "ст", "лю", "же", "во", "мы", "чи"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row document key source count hash score found fingerprint component leader copy copies chunk
    place removed remaining emptied first item item_id size shingle label quality fold statistics
    vector line draw length piece start offset ids sequence_id serial payload digest file ranges
    kinds kept held_out weight rank toxic signature spans path pair n_a n_words
""".split()


def make_prose(seed: int, num_words: int = 60, language: str = "aa") -> str:
    """Return one line of synthetic sentences that differs for each seed."""
    random = Random(seed)
    words = [
        "".join(random.choices(SYLLABLES[language], k=random.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_article(seed: int, num_lines: int = 4, language: str = "aa") -> str:
    """Return several lines of prose."""
    return "\n".join(
        make_prose(seed * 100_000 + line, 40, language) for line in range(num_lines)
    )


def make_junk_text(seed: int) -> str:
    """Return low-quality text: all caps, symbols, a pipe-delimited menu or repeated words."""
    words = make_prose(seed, 80).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(20)),
    ][seed % 4]


def make_edge_case_rows() -> list[tuple]:
    """Return (ID, text) rows with nulls, blanks, duplicates, ties and a very long document."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\n"),
        (None, None),
        (None, make_article(901)),
        (None, make_article(902)),
        (4, make_article(903)),
        (4, make_article(903)),
        (4, make_article(904)),
        (-5, make_article(902)),
        (6, "x"),
        (7, "\x00 😀 É \x85 <|endoftext|>  it's\r\n\r\n12"),
        (2**62, make_article(905, num_lines=1500)),
    ]


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a three-partition DataFrame from rows, using Arrow to avoid Python worker tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (ID, text) rows, with an extra column for each conflicting name."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id BIGINT, text STRING"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operators' internal names, and a map with a dotted name."""
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns).withColumn(
        "a.map", F.create_map(F.lit("k"), F.lit(1))
    )
