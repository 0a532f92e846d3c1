"""Read and parse web server logs in Common Log Format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.numbers import parse_int
from gleanery.functions.times import parse_log_time
from gleanery.operators.columns import compute_once
from gleanery.sources.lines import number_lines
from gleanery.sources.text_files import Reader

# addr logname user [time zone] "method uri proto" status bytes
_REQUEST_LINE = r'\A\S+ \S+ \S+ \[(\S+ \S+)\] "\S+ \S+ \S+" \S+ \S+\z'


def read_log_lines(reader: Reader, path: str) -> DataFrame:
    """Read plain or compressed log files as ``log_file`` and ``line``."""
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("log_file"), F.col("value").alias("line")
    )


def list_log_files(spark: SparkSession, path: str) -> DataFrame:
    """List each ``log_file`` that :func:`read_log_lines` would read, without opening any."""
    listing = spark.read.format("binaryFile").load(path)
    return listing.select(F.col("_metadata.file_path").alias("log_file"))


def read_numbered_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read log files as ``log_file``, ``line_no`` (1-based) and ``line``."""
    return number_lines(spark.read.text(path)).withColumnRenamed("file", "log_file")


def parse_access_log(
    lines: DataFrame, line_col: str = "line", add_offset: bool = False
) -> DataFrame:
    """Add a ``valid`` flag and the nine parsed request fields to each line.

    A line is valid if it matches Common Log Format exactly and has a valid timestamp; otherwise
    its fields are null. ``status`` and ``bytes`` are null unless they are 32-bit integers. For
    ``add_offset``, see :func:`gleanery.functions.times.parse_log_time`.
    """
    line = F.col(line_col)
    is_valid = F.col("_time").isNotNull()

    def get_token(position: int) -> Column:
        # Index from the nearer end of the line. Unlike split(), this costs nothing for unused fields.
        return F.substring_index(
            F.substring_index(line, " ", position), " ", -1 if position > 0 else 1
        )

    fields = {
        "addr": get_token(1),
        "logname": get_token(2),
        "remote_user": get_token(3),
        "request_time": F.col("_time"),
        "method": F.substr(get_token(-5), F.lit(2)),
        "uri": get_token(-4),
        "proto": F.left(get_token(-3), F.length(get_token(-3)) - 1),
        "status": parse_int(get_token(-2)),
        "bytes": parse_int(get_token(-1)),
    }
    raw_timestamp = F.regexp_extract(line, _REQUEST_LINE, 1)
    request_time = parse_log_time(F.col("_stamp"), add_offset)
    return compute_once(
        lines.withColumn("_stamp", raw_timestamp), "_time", request_time
    ).select(
        *lines.columns,
        is_valid.alias("valid"),
        *(F.when(is_valid, field).alias(name) for name, field in fields.items()),
    )


def parse_valid_requests(lines: DataFrame, add_offset: bool = False) -> DataFrame:
    """Parse the ``line`` column and keep only valid requests."""
    return (
        parse_access_log(lines, add_offset=add_offset)
        .filter("valid")
        .drop("valid", "line")
    )
