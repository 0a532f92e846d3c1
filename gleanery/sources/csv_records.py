"""Read CSV with multiline quoted fields in parallel, even from a single file.

Whether a line break ends a record depends on every preceding quote, so Spark's built-in reader uses
one task per file. This reader speculatively parses each block of lines twice, starting outside and
inside quotes. A pass over the block summaries then determines which parse is correct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F

from gleanery.operators.columns import compute_once
from gleanery.operators.joins import attach_totals, filter_by_keys
from gleanery.sources.lines import number_lines
from gleanery.storage.scratch import materialize, save_table

BLOCK_LINES = 100_000

MAX_RECORD_SETTING = "spark.gleanery.csv.maxRecordBytes"
_MAX_RECORD_BYTES = 64 * 1024 * 1024

# Quoting can only begin at the start of a field. Elsewhere, as in 5" disk, a quote is a literal.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'

_INITIAL_QUOTE_STATES = {"outside": False, "inside": True}


def read_csv_records(
    reader: DataFrameReader, path: str, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Read each CSV record as its ``file``, starting ``line_no`` and ``fields``.

    Lines may end in LF, CR or CRLF. A blank line is a record without fields. An unclosed quote
    extends to the end of the file. If a file's first line ends in CRLF, CRLF inside quotes is
    normalized to LF. ``block_lines`` bounds the per-task sort size and does not affect the result.

    Since an unclosed quote could pull a whole file into one task, a multiline record over 64 MiB
    raises an error with its location. Set ``spark.gleanery.csv.maxRecordBytes`` to raise the limit.
    """
    return _split_records(_read_raw_records(reader, path, block_lines))


def read_csv_with_headers(reader: DataFrameReader, path: str) -> DataFrame:
    """Read records like ``read_csv_records``, adding the column ``names`` from each file's header.

    The header is the first non-blank record. It is included in the output, flagged ``is_header``.
    Empty names are replaced by their 0-based index, and duplicates get an ``_<index>`` suffix.
    """
    records = _read_raw_records(reader, path, BLOCK_LINES)
    raw_headers = _get_first_records(records).withColumnRenamed(
        "line_no", "header_line"
    )
    headers = (
        _split_records(raw_headers)
        .withColumn("names", _disambiguate_column_names("fields"))
        .drop("fields")
    )
    with_headers = attach_totals(records, headers, ["file"]).filter(
        "line_no >= header_line"
    )
    flagged_records = with_headers.withColumn(
        "is_header", F.expr("line_no = header_line")
    )
    return _split_records(flagged_records.drop("header_line"))


def _get_first_records(records: DataFrame) -> DataFrame:
    """Return the first non-blank record of each file.

    Line numbers are computed first because aggregating strings would sort all of a task's rows.
    """
    first_line_no = F.min("line_no").alias("line_no")
    first_keys = materialize(
        records.filter("line != ''").groupBy("file").agg(first_line_no)
    )
    # No file's first record starts after this line, so the second scan can skip later lines.
    max_line_no = first_keys.agg(F.max("line_no")).first()[0] or 0
    return filter_by_keys(
        records.filter(F.col("line_no") <= max_line_no), first_keys, ["file", "line_no"]
    )


def _read_raw_records(
    reader: DataFrameReader, path: str, block_lines: int
) -> DataFrame:
    terminated_lines = F.split(F.concat("value", F.lit("\n")), r"(?<=\r)(?!\n)")
    lines = number_lines(reader.text(path, lineSep="\n"), F.explode(terminated_lines))
    if not lines.filter(_ends_in_quotes(F.col("line"), False)).isEmpty():
        lines = _join_quoted_lines(lines, block_lines)
    return lines.withColumn("line", F.rtrim("line", F.lit("\r\n")))


def _split_records(records: DataFrame) -> DataFrame:
    return compute_once(records, "fields", _fields(F.col("line"))).drop("line")


def _ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    return (F.concat(F.lit('"'), line) if starts_in_quotes else line).rlike(
        _ENDS_IN_QUOTES
    )


def _join_quoted_lines(lines: DataFrame, block_lines: int) -> DataFrame:
    """Concatenate each record's lines into one ``line``, keeping the first line number."""
    block_id = F.floor(F.col("line_no") / block_lines)
    parses = save_table(
        _add_speculative_parses(lines.withColumn("block", block_id)), "csv-lines"
    )
    with_start_states = attach_totals(
        parses, _resolve_block_start_states(parses), ["file", "block"]
    )
    resolved = with_start_states.withColumn("truth", _select_resolved_parse()).select(
        "file",
        F.coalesce("truth.record", "open_record").alias("record"),
        "line_no",
        "line",
        "truth.continues",
        "crlf",
    )
    is_single_line = (F.col("record") == F.col("line_no")) & ~F.col("continues")
    normalized_line = F.when(
        F.col("crlf"), F.replace("line", F.lit("\r\n"), F.lit("\n"))
    )
    parts = F.collect_list(
        F.struct("line_no", F.coalesce(normalized_line, "line").alias("text"))
    )
    record_text = F.array_join(F.sort_array(parts)["text"], "")
    multiline_groups = resolved.filter(~is_single_line).groupBy("file", "record")
    _check_record_sizes(
        multiline_groups.agg(F.sum(F.octet_length("line")).alias("bytes"))
    )
    return (
        resolved.filter(is_single_line)
        .select(*lines.columns)
        .union(multiline_groups.agg(record_text))
    )


def _check_record_sizes(sizes: DataFrame) -> None:
    max_bytes = int(
        sizes.sparkSession.conf.get(MAX_RECORD_SETTING, str(_MAX_RECORD_BYTES))
    )
    oversized = (
        sizes.filter(F.col("bytes") > max_bytes).orderBy("file", "record").first()
    )
    if oversized:
        raise ValueError(
            f"the record on line {oversized.record} of {oversized.file} has {oversized.bytes} bytes; "
            f"close its quote, or raise {MAX_RECORD_SETTING} from {max_bytes}"
        )


def _add_speculative_parses(lines: DataFrame) -> DataFrame:
    """Add a speculative parse for each possible block start state: ``if_outside`` and ``if_inside``.

    In each struct, ``continues`` is true if the record continues past this line, and ``record`` is
    the record's starting line number, or null if it started in an earlier block.
    """
    window = Window.partitionBy("file", "block").orderBy("line_no")
    end_states = (
        _ends_in_quotes(F.col("line"), in_quotes)
        for in_quotes in _INITIAL_QUOTE_STATES.values()
    )
    parses = _propagate_quote_state(lines, window, *end_states)
    for name, in_quotes in _INITIAL_QUOTE_STATES.items():
        continues = F.col(f"if_{name}")
        is_record_start = ~F.lag(continues, default=in_quotes).over(window)
        parses = parses.withColumn("record", F.when(is_record_start, F.col("line_no")))
        record_start = F.max("record").over(window).alias("record")
        parses = parses.withColumn(
            f"if_{name}", F.struct(continues.alias("continues"), record_start)
        )
    return parses.drop("record")


def _resolve_block_start_states(parses: DataFrame) -> DataFrame:
    """Determine if each block starts ``inside`` quotes, and which ``open_record`` it continues."""

    def get_last_parse(parse_col: str) -> Column:
        # Aggregate per field, since aggregating the whole struct would sort all of a task's lines.
        fields = ("continues", "record")
        return F.struct(
            *(
                F.max_by(f"{parse_col}.{field}", "line_no").alias(field)
                for field in fields
            )
        )

    blocks = parses.groupBy("file", "block").agg(
        *(
            get_last_parse(f"if_{name}").alias(f"last_{name}")
            for name in _INITIAL_QUOTE_STATES
        ),
        F.min_by(F.col("line").endswith("\r\n"), "line_no").alias("crlf"),
    )
    window = Window.partitionBy("file").orderBy("block")
    end_states = (F.col(f"last_{name}.continues") for name in _INITIAL_QUOTE_STATES)
    block_states = _propagate_quote_state(blocks, window, *end_states).select(
        "file",
        "block",
        F.first("crlf").over(window).alias("crlf"),
        F.lag("if_outside", default=False).over(window).alias("inside"),
        *(F.col(f"last_{name}").alias(f"if_{name}") for name in _INITIAL_QUOTE_STATES),
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    open_record = (
        F.max(_select_resolved_parse()["record"])
        .over(preceding_window)
        .alias("open_record")
    )
    return block_states.select("file", "block", "crlf", "inside", open_record)


def _propagate_quote_state(
    df: DataFrame, window: WindowSpec, from_outside: Column, from_inside: Column
) -> DataFrame:
    """Add ``if_outside`` and ``if_inside``: whether each row ends in quotes, per initial state.

    ``from_outside`` and ``from_inside`` give a single row's end state for each start state, so each
    row preserves, toggles or sets the state. The cumulative state is the last one set, or the
    window partition's initial state, inverted once for every toggle since.
    """
    transitions = df.withColumns({"_outside": from_outside, "_inside": from_inside})
    toggles_state = F.expr("_outside AND NOT _inside")
    sets_state = F.expr("_outside = _inside")
    with_parity = transitions.withColumn(
        "_parity", F.count_if(toggles_state).over(window) % 2 == 1
    )
    base_state = F.last(
        F.when(sets_state, F.expr("_outside != _parity")), ignorenulls=True
    ).over(window)
    states = (
        (F.coalesce(base_state, F.lit(in_quotes)) != F.col("_parity")).alias(
            f"if_{name}"
        )
        for name, in_quotes in _INITIAL_QUOTE_STATES.items()
    )
    return with_parity.select(*df.columns, *states)


def _select_resolved_parse() -> Column:
    return F.when(F.col("inside"), F.col("if_inside")).otherwise(F.col("if_outside"))


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        content = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
        unescaped = F.replace(content, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated = F.when(record != "", F.concat(record, F.lit(","))).otherwise("")
    return F.transform(
        F.regexp_extract_all(terminated, F.lit(f"(?s)({_FIELD}|.*),"), 1), unquote
    )


def _disambiguate_column_names(names_col: str) -> Column:
    names = F.col(names_col)

    def make_unique(name: Column, index: Column) -> Column:
        indexed_name = F.concat_ws("_", F.when(name != "", name), index)
        candidates = F.transform(
            names, lambda _, n: F.concat(indexed_name, F.repeat(F.lit("_"), n))
        )
        is_first = (name != "") & (F.array_position(names, name) == index + 1)
        return F.when(is_first, name).otherwise(F.array_except(candidates, names)[0])

    return F.transform(names, make_unique)
