"""Deduplicate blocks of lines using content-defined chunking in pure Spark SQL.

A rolling hash runs over a document's line hashes, and a chunk ends at each local minimum. A
boundary therefore depends only on nearby lines: a block is split the same way wherever it appears,
and inserting a line affects only its neighbours. Chunks have at least two lines and three on
average. Blank lines are attached to the preceding line, and a run of identical lines is split into
pairs, counted from the start of the run.

Duplicate chunks are removed first. A short block, or the edge of a long one, shares its chunk with
surrounding lines, so a second pass compares adjacent line pairs outside the removed chunks.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.documents import keyed_rows, keyed_texts, with_findings
from gleanery.operators.columns import let
from gleanery.operators.joins import join_on_keys
from gleanery.storage.scratch import save_table, temporary_table

_BREAK_BEFORE_TEXT = r"\n(?=[^\S\n]*+\S)"


def line_chunks(text: Column, window: int = 2) -> Column:
    """Split text into chunks that reproduce it when joined with newlines. Null input returns null.

    ``window`` is the number of lines in the rolling hash.
    """

    def build_chunks(lines: Column) -> Column:
        spans = _chunk_spans(lines, window)
        return F.transform(
            spans, lambda span: _join_lines(lines, F.sequence(span.first, span.last))
        )

    return let(F.split(text, _BREAK_BEFORE_TEXT), build_chunks)


def remove_repeated_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Remove each block of two or more lines that is a byte-for-byte duplicate of an earlier one.

    Keeps the first occurrence in the document with the smallest id (nulls last, ties broken by text
    hash). Rows with the same id and text are treated as one document and get the same result. Blank
    lines do not count towards the two-line minimum and are removed with the preceding line. A run
    of identical lines is reduced to its first pair.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_removed_chunks``,
    ``n_chunk_lines`` (lines in those chunks), ``n_edge_lines`` (lines removed outside them) and
    ``n_removed_chars``. Null, blank and single-line texts are unchanged. Each text is split in
    full, using a few times its size in memory. Other columns are ignored, and empty input produces
    empty output.
    """
    removed_chars = F.length("row.text") - F.length("remaining")
    count_cols = ("n_removed_chunks", "n_chunk_lines", "n_edge_lines")
    return _with_remaining_text(docs.select("doc_id", "text"), window).select(
        "row.doc_id",
        F.col("remaining").alias("text"),
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in count_cols),
        F.coalesce(removed_chars, F.lit(0)).cast("long").alias("n_removed_chars"),
    )


def deduplicate_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Apply ``remove_repeated_chunks`` to ``text``, preserving all other columns.

    A document is dropped if all of its non-blank lines are removed.
    """
    should_keep = F.col("removed").isNull() | F.col("remaining").rlike(r"\S")
    rows = _with_remaining_text(docs, window).filter(should_keep)
    updated_row = F.col("row").withField("text", F.col("remaining"))
    return rows.select(updated_row.alias("row")).select("row.*")


def _rolling_hashes(lines: Column, window: int) -> Column:
    """XOR each line's hash with the preceding hashes, each rotated by its distance (buzhash)."""

    def hash_window(hashes: Column, index: Column) -> Column:
        terms = (_rotate(F.get(hashes, index - lag), lag) for lag in range(window))
        return reduce(
            lambda acc, term: acc.bitwiseXOR(F.coalesce(term, F.lit(0))), terms
        )

    return let(
        let(F.transform(lines, lambda line: F.xxhash64(line)), _break_hash_ties),
        lambda hashes: F.transform(hashes, lambda _, index: hash_window(hashes, index)),
    )


def _break_hash_ties(hashes: Column) -> Column:
    """Flip a bit in every second hash of a constant run, which otherwise has no local minimum."""

    def is_run_start(index: Column) -> Column:
        return ~F.get(hashes, index).eqNullSafe(F.get(hashes, index - 1))

    def rewrite_runs(starts: Column) -> Column:
        def rewrite_run(start: Column, run_index: Column) -> Column:
            run_length = (
                F.coalesce(F.get(starts, run_index + 1), F.size(hashes)) - start
            )
            run_hashes = F.array_repeat(F.get(hashes, start), run_length)
            return F.transform(
                run_hashes, lambda value, index: value.bitwiseXOR(index % 2)
            )

        return F.flatten(F.transform(starts, rewrite_run))

    return let(
        F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), is_run_start), rewrite_runs
    )


def _rotate(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, -bits % 64))


def _find_chunk_ends(rolling: Column) -> Column:
    """Return the index of each chunk's last line."""
    last_index = F.size(rolling) - 1

    def is_chunk_end(index: Column) -> Column:
        previous, current, following = (
            F.get(rolling, index + offset) for offset in (-1, 0, 1)
        )
        return (index == last_index) | (
            (current < previous) & (current < following) & (index < last_index - 1)
        )

    return F.filter(F.sequence(F.lit(0), last_index), is_chunk_end)


def _span(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def _chunk_spans(lines: Column, window: int) -> Column:
    if not 1 <= window < 64:
        raise ValueError("window must be 1 to 63 lines")

    def build_spans(chunk_ends: Column) -> Column:
        def build_span(last: Column, index: Column) -> Column:
            return _span(F.coalesce(F.get(chunk_ends, index - 1) + 1, F.lit(0)), last)

        return F.transform(chunk_ends, build_span)

    return let(let(_rolling_hashes(lines, window), _find_chunk_ends), build_spans)


def _hashed_chunks(lines: Column, *, window: int) -> Column:
    """Return the chunks that have at least two non-blank lines, each with its ``hash``.

    ``pairs`` holds the hash of each line together with the preceding line, if that is non-blank.
    """

    def hash_chunks_from(start: Column) -> Column:
        def hash_pair(last: Column) -> Column:
            return F.when(
                last > start, F.xxhash64(_span_text(lines, _span(last - 1, last)))
            )

        def hash_chunk(span: Column) -> Column:
            pair_hashes = F.transform(
                F.sequence(span.first, span.last), hash_pair
            ).alias("pairs")
            chunk_hash = F.xxhash64(_span_text(lines, span)).alias("hash")
            return F.struct(
                span.first.alias("first"),
                span.last.alias("last"),
                chunk_hash,
                pair_hashes,
            )

        spans = F.filter(_chunk_spans(lines, window), lambda span: span.last > start)
        return F.transform(spans, hash_chunk)

    return let(F.when(F.get(lines, 0).rlike(r"\S"), 0).otherwise(1), hash_chunks_from)


def _join_lines(lines: Column, indices: Column) -> Column:
    return F.array_join(F.transform(indices, lambda index: F.get(lines, index)), "\n")


def _span_text(lines: Column, span: Column) -> Column:
    """Return a span's text without trailing blank lines."""
    last_line = F.substring_index(F.get(lines, span.last), "\n", 1)
    return F.concat_ws(
        "\n", F.slice(lines, span.first + 1, span.last - span.first), last_line
    )


def _with_remaining_text(docs: DataFrame, window: int) -> DataFrame:
    rows = keyed_rows(docs)
    text = F.col("row.text")
    removed = F.col("removed")
    joined = with_findings(rows, _find_duplicate_occurrences(keyed_texts(docs), window))

    def drop_removed_lines(lines: Column) -> Column:
        return _join_lines(
            lines, F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        )

    deduplicated = let(F.split(text, _BREAK_BEFORE_TEXT), drop_removed_lines)
    return joined.withColumn(
        "remaining", F.when(removed.isNull(), text).otherwise(deduplicated)
    )


def _occurrence() -> Column:
    return F.struct("document", "first", "last")


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Collect each ``document``'s ``spans`` (chunks and line pairs) that have a duplicated hash.

    Pairs inside a duplicate chunk are skipped: they are removed with that chunk and already appear
    in its first occurrence.
    """
    hashed = let(
        F.split("text", _BREAK_BEFORE_TEXT), partial(_hashed_chunks, window=window)
    )
    with temporary_table(
        texts.select("document", F.inline(hashed)), "line-chunks"
    ) as raw_chunks:
        aggregates = F.min(_occurrence()).alias("earliest"), F.count("*").alias("count")
        duplicate_chunk_hashes = (
            raw_chunks.groupBy("hash").agg(*aggregates).filter("count > 1")
        )
        joined = join_on_keys(raw_chunks, duplicate_chunk_hashes, ["hash"], "left")
        is_copy = (_occurrence() != F.col("earliest")).alias("is_copy")
        chunks = save_table(joined.select(*raw_chunks.columns, is_copy), "line-chunks")

    candidate_pairs = F.when(F.col("is_copy"), F.slice("pairs", 1, 1)).otherwise(
        F.col("pairs")
    )
    pairs = (
        chunks.select(
            "document", "first", F.posexplode(candidate_pairs).alias("step", "hash")
        )
        .filter("hash IS NOT NULL")
        .selectExpr(
            "document", "first + step - 1 AS first", "first + step AS last", "hash"
        )
    )
    duplicate_pair_hashes = (
        pairs.groupBy("hash").count().filter("count > 1").select("hash")
    )
    pair_spans = join_on_keys(pairs, duplicate_pair_hashes, ["hash"], "left_semi")
    chunk_spans = chunks.filter("is_copy IS NOT NULL").select(*pairs.columns)
    spans = chunk_spans.selectExpr("*", "true AS is_chunk").union(
        pair_spans.selectExpr("*", "false")
    )
    span_set = F.collect_set(F.struct("first", "last", "hash", "is_chunk")).alias(
        "spans"
    )
    return save_table(spans.groupBy("document").agg(span_set), "line-chunks")


def _spelled_out(texts: DataFrame, lists: DataFrame) -> DataFrame:
    """Explode the span lists into one row per span, with its text in ``passage``."""

    def with_passages(lines: Column) -> Column:
        return F.transform(
            "spans", lambda span: span.withField("passage", _span_text(lines, span))
        )

    passages = let(F.split("text", _BREAK_BEFORE_TEXT), with_passages)
    return with_findings(texts, lists, keep_others=False).select(
        "document", F.inline(passages)
    )


def _find_duplicate_occurrences(texts: DataFrame, window: int) -> DataFrame:
    """Return each ``document``'s ``removed`` line indices, with chunk and edge-line counts."""
    earliest = F.col("earliest")
    join_keys = ["hash", "is_chunk", "passage"]
    # In a run of identical lines, the second pair overlaps the first, which must stay intact.
    start = F.greatest(
        "first", F.when(F.col("document") == earliest.document, earliest.last + 1)
    )
    line_index = F.explode(F.sequence(start, "last")).alias("place")

    removed = F.collect_set("place")
    num_chunks, num_chunk_lines = (
        F.size(F.collect_set(F.when(F.col("is_chunk"), F.col(name))))
        for name in ("first", "place")
    )
    passages = _spelled_out(texts, _find_repeated_spans(texts, window))
    with temporary_table(passages, "line-chunks") as candidates:
        first_occurrences = candidates.groupBy(*join_keys).agg(
            F.min(_occurrence()).alias("earliest")
        )
        duplicates = join_on_keys(candidates, first_occurrences, join_keys).filter(
            _occurrence() != earliest
        )
        duplicate_lines = duplicates.select("document", "is_chunk", "first", line_index)
        removals = duplicate_lines.groupBy("document").agg(
            removed.alias("removed"),
            num_chunks.alias("n_removed_chunks"),
            num_chunk_lines.alias("n_chunk_lines"),
            (F.size(removed) - num_chunk_lines).alias("n_edge_lines"),
        )
        return save_table(removals, "line-chunks")
