"""Read and parse application logs whose messages contain a JSON payload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.functions.json_text import parse_json
from gleanery.operators.columns import compute_once
from gleanery.sources import schemas
from gleanery.sources.text_files import Reader, as_struct, read_tsv


def read_app_log(
    reader: Reader, path: str, layout: StructType | str = schemas.APP_LOG
) -> DataFrame:
    """Read a tab-separated log archive, preserving tabs in the final message field."""
    return read_tsv(reader, path, layout, open_ended=True)


def parse_log_payloads(
    log: DataFrame, marker: str, schema: StructType | str, message_col: str = "message"
) -> DataFrame:
    """Parse the JSON object after the first ``marker`` in each message into columns.

    The archive replaces each ``": "`` in a message with a tab, so this is reversed first. Lines
    without the marker or a valid JSON object are dropped. Only the fields in ``schema`` are parsed,
    so limit it to the fields you need.
    """
    message = F.col(message_col)
    raw_payload = F.substr(message, F.instr(message, marker) + len(marker))
    payload = parse_json(
        F.replace(raw_payload, F.lit("\t"), F.lit(": ")), as_struct(schema)
    )
    parsed = compute_once(log.filter(message.contains(marker)), "_payload", payload)
    return parsed.filter(F.col("_payload").isNotNull()).select(
        *(name for name in log.columns if name != message_col), "_payload.*"
    )
