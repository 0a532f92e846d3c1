"""Quality filtering with count-based heuristics followed by a minimum content fraction.

A conditional random field (CRF) labels each line as content or boilerplate using its statistics,
its document frequency in the corpus, and the labels of adjacent lines. The CRF is trained on
labelled lines. If none are available, ``generate_weak_labels`` derives labels from the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.batches import Columns, map_batches, iter_slices, encode_utf8
from gleanery.llm.crf import ChainCrf, fit_crf
from gleanery.llm.documents import keyed_texts, with_findings
from gleanery.llm.text_statistics import TextStatistics, compute_text_statistics
from gleanery.operators.joins import broadcast_if_small, join_on_keys
from gleanery.storage.scratch import save_table

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8

# First-line and last-line flags (multi-line texts only), duplicate flag, document frequency, bias.
_NUM_CONTEXT_FEATURES = 5
_NUM_FEATURES = len(TextStatistics._fields) + _NUM_CONTEXT_FEATURES
_SEQUENCE_LINES = 64
_RECURRENCE_TYPE = "ARRAY<STRUCT<place: INT, n_texts: BIGINT>>"
_ASSESSMENT_SCHEMA = """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT,
    n_repeat_words BIGINT, content_share DOUBLE, boilerplate ARRAY<BOOLEAN>, content STRING"""


def recurring_lines(docs: DataFrame, min_texts: int = 5) -> DataFrame:
    """Save ``hash`` and ``n_texts`` for lines found in at least ``min_texts`` distinct texts.

    ``first`` is the key of the lowest-id document containing the line. Lines are grouped by a
    64-bit hash, so storage does not depend on line length.
    """
    by_line_and_text = _explode_lines(keyed_texts(docs)).groupBy(
        "hash", "document.text_hash"
    )
    line_counts = (
        by_line_and_text.agg(F.min("document").alias("first"))
        .groupBy("hash")
        .agg(F.count("*").alias("n_texts"), F.min("first").alias("first"))
    )
    return save_table(
        line_counts.filter(F.col("n_texts") >= min_texts), "recurring-lines"
    )


def apply_quality_rules(
    docs: DataFrame,
    labeller: ChainCrf,
    recurring: DataFrame | None = None,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Compute quality metrics, line labels and a pass/fail flag for each document.

    Words are split on ASCII whitespace. Every input row, including duplicates and null ids,
    produces one row with ``doc_id`` and:

    * ``n_words``, ``word_chars`` (characters in words) and ``n_symbols`` (count of ``SYMBOLS``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a repeated n-gram of length ``REPEAT_WORDS``;
    * ``base_failed``: true if there are too few words or too many repeated words;
    * ``kept``: true if the base rules pass and ``content_share`` is at least ``min_content_share``;
    * ``content_share``: fraction of the bytes in non-blank lines that are labelled as content;
    * ``boilerplate``: one flag per non-blank line;
    * ``content``: the content lines joined into a string.

    ``recurring`` is the output of ``recurring_lines`` and is computed from ``docs`` by default. A
    line's document frequency is ignored in the first document that contains it, so a widely
    duplicated article is not dropped along with its copies.

    Null text is treated as empty: its counts are 0 and it fails. Ties between line labels resolve
    to content. Each text is processed whole and needs roughly 40 times its size in memory. Other
    columns are ignored, and empty input produces empty output.
    """
    texts = keyed_texts(docs)
    occurrences = _join_recurring_lines(
        texts, recurring_lines(docs) if recurring is None else recurring
    )
    recurrence_by_doc = (
        occurrences.filter("document != first")
        .groupBy("document")
        .agg(_collect_recurrence())
    )
    enriched = with_findings(texts, save_table(recurrence_by_doc, "recurring-lines"))
    metrics = map_batches(
        enriched.select(
            "document.doc_id", encode_utf8("text").alias("text"), "recurrence"
        ),
        partial(_assess, labeller=labeller),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_ASSESSMENT_SCHEMA}",
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    passed = ~base_failed & (F.col("content_share") >= min_content_share)
    *base_cols, share_col, boilerplate_col, content_col = metrics.columns
    flag_cols = base_failed.alias("base_failed"), passed.alias("kept")
    return metrics.select(
        *base_cols, *flag_cols, share_col, boilerplate_col, content_col
    )


def fit_line_labeller(labelled: DataFrame, max_sequences: int = 4000) -> ChainCrf:
    """Train the CRF on ``text`` and ``boilerplate``, an array with one label per non-blank line.

    An optional ``recurrence`` column lists the ``place`` and ``n_texts`` of each recurring line.
    Documents are split into 64-line sequences, and up to ``max_sequences`` are sampled by hash.
    Rows with null text or labels are skipped. With no rows, the model labels every line as content.
    """
    recurrence = (
        F.col("recurrence") if "recurrence" in labelled.columns else F.lit(None)
    )
    examples = labelled.filter("text IS NOT NULL AND boilerplate IS NOT NULL").select(
        encode_utf8("text").alias("text"),
        "boilerplate",
        recurrence.cast(_RECURRENCE_TYPE).alias("recurrence"),
    )
    sequences = map_batches(
        examples,
        _build_training_sequences,
        "features ARRAY<DOUBLE>, labels ARRAY<BOOLEAN>",
    )
    sample = sequences.orderBy(F.xxhash64("features", "labels")).take(max_sequences)
    features = np.fromiter(chain.from_iterable(row.features for row in sample), float)
    labels = np.fromiter(chain.from_iterable(row.labels for row in sample), int)
    return fit_crf(
        features.reshape(-1, _NUM_FEATURES), labels, [len(row.labels) for row in sample]
    )


def generate_weak_labels(
    docs: DataFrame, recurring: DataFrame | None = None, max_documents: int = 3000
) -> DataFrame:
    """Generate heuristic line labels for up to ``max_documents`` distinct texts, sampled by hash.

    A line is boilerplate if it is not prose, duplicates an earlier line in the same text, or is in
    the corpus-wide ``recurring_lines``. The result can be passed to ``fit_line_labeller``.
    """
    texts = docs.select(F.xxhash64("text").alias("draw"), "text").filter(
        F.col("text").rlike(r"\S")
    )
    sampled_hashes = (
        texts.select("draw").distinct().orderBy("draw").limit(max_documents)
    )
    sampled_texts = texts.filter(
        F.col("draw") <= sampled_hashes.agg(F.max("draw")).scalar()
    )
    sample = save_table(
        sampled_texts.dropDuplicates(["draw"]).toDF("document", "text"), "line-sample"
    )

    recurring = recurring_lines(docs) if recurring is None else recurring
    lines = _join_recurring_lines(sample, recurring, "left")
    is_duplicate = (
        F.row_number().over(Window.partitionBy("document", "line").orderBy("place")) > 1
    )
    is_boilerplate = (
        F.col("n_texts").isNotNull() | is_duplicate | ~_is_prose(F.col("line"))
    )
    labels = F.sort_array(F.collect_list(F.struct("place", "mark")))["mark"].alias(
        "boilerplate"
    )
    labels_by_doc = (
        lines.withColumn("mark", is_boilerplate)
        .groupBy("document")
        .agg(labels, _collect_recurrence())
    )
    return sample.join(labels_by_doc, "document").drop("document")


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Explode each ``document`` into non-blank lines, with the original line index as ``place``."""
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    return lines.filter(F.col("line").rlike(r"\S")).withColumn(
        "hash", F.xxhash64("line")
    )


def _join_recurring_lines(
    texts: DataFrame, recurring: DataFrame, how: str = "inner"
) -> DataFrame:
    return join_on_keys(
        _explode_lines(texts), broadcast_if_small(recurring), ["hash"], how
    )


def _collect_recurrence() -> Column:
    entry = F.when(F.col("n_texts").isNotNull(), F.struct("place", "n_texts"))
    return F.collect_set(entry).alias("recurrence")


def _is_prose(line: Column) -> Column:
    """Return whether a line has few symbols, is not mostly uppercase, and is lexically diverse."""
    n_symbols = F.regexp_count(line, F.lit(r"[\p{S}#*%&@!?_/\\]"))
    n_upper, n_lower = (
        F.regexp_count(line, F.lit(pattern)) for pattern in (r"\p{Lu}{2,}", r"\p{Ll}+")
    )
    words = F.regexp_extract_all(line, F.lit(r"\S+"), 0)
    # In prose, vocabulary size grows faster than the square root of the word count.
    min_vocab_size = F.least(F.size(words) / 2, 2 * F.sqrt(F.size(words)))
    is_diverse = F.size(F.array_distinct(words)) >= min_vocab_size
    return (n_symbols <= 0.05 * F.length(line)) & (n_upper <= n_lower) & is_diverse


def _non_blank_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def _line_features(
    batch: pa.RecordBatch,
) -> Iterator[tuple[bytes, list[bytes], np.ndarray]]:
    """Yield each text, its non-blank lines, and a feature matrix with one row per line."""
    texts = batch["text"].to_pylist()
    lines_by_doc = list(map(_non_blank_lines, texts))
    statistics = compute_text_statistics(list(chain.from_iterable(lines_by_doc)))
    context = chain.from_iterable(
        map(_context_features, texts, batch["recurrence"].to_pylist())
    )
    features = np.column_stack(
        [*statistics, np.reshape(list(context), (-1, _NUM_CONTEXT_FEATURES))]
    )
    offsets = np.cumsum([0, *map(len, lines_by_doc)])
    return zip(
        texts, lines_by_doc, (features[start:end] for start, end in pairwise(offsets))
    )


def _context_features(
    text: bytes, recurrence: list[dict] | None
) -> Iterator[tuple[float, ...]]:
    doc_freqs = {entry["place"]: entry["n_texts"] for entry in recurrence or ()}
    lines = [
        (line, position)
        for position, line in enumerate(text.split(b"\n"))
        if line.strip()
    ]
    seen, last_index = set(), len(lines) - 1
    for index, (line, position) in enumerate(lines):
        log_doc_freq = math.log(doc_freqs.get(position, 1))
        yield 0 == index < last_index, 0 < index == last_index, line in seen, log_doc_freq, True
        seen.add(line)


def _build_training_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            rows, labels = [], batch["boilerplate"][row_slice]
            for (*_, features), line_labels in zip(
                _line_features(batch[row_slice]), labels
            ):
                if len(line_labels) != len(features) or line_labels.values.null_count:
                    raise ValueError(
                        "boilerplate needs one mark for each line that has a word"
                    )
                for start in range(0, len(line_labels), _SEQUENCE_LINES):
                    line_slice = slice(start, start + _SEQUENCE_LINES)
                    rows.append(
                        (
                            features[line_slice].ravel(),
                            line_labels.values[line_slice].to_pylist(),
                        )
                    )
            yield list(zip(*rows))


def _assess(batches: Iterator[pa.RecordBatch], labeller: ChainCrf) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            rows = []
            for text, lines, features in _line_features(batch[row_slice]):
                labels = labeller.decode(features)
                content_lines = list(
                    compress(lines, (not is_boilerplate for is_boilerplate in labels))
                )
                content_share = sum(map(len, content_lines)) / max(
                    sum(map(len, lines)), 1
                )
                content = b"\n".join(content_lines).decode(errors="replace")
                rows.append(
                    (*_base_counts(text, lines), content_share, labels, content)
                )
            yield batch["doc_id"][row_slice], *zip(*rows)


def _base_counts(text: bytes, lines: list[bytes]) -> tuple[int, ...]:
    words = text.split()
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeat_words(words),
    )


def _count_repeat_words(words: list[bytes]) -> int:
    def iter_ngrams() -> Iterator[bytes]:
        return map(b" ".join, zip(*(words[offset:] for offset in range(REPEAT_WORDS))))

    counts = Counter(iter_ngrams())
    if len(counts) == counts.total():
        return 0
    starts = np.flatnonzero(np.fromiter(map(counts.get, iter_ngrams()), np.int64) > 1)
    return REPEAT_WORDS + int(np.minimum(np.diff(starts), REPEAT_WORDS).sum())
