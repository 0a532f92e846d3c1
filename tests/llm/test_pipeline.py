"""Test the pipeline end to end on a synthetic corpus that exercises each filtering stage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gleanery.llm import queries
from gleanery.llm.packing import assemble_sequences
from gleanery.llm.tokens import ID_TYPE
from gleanery.storage.scratch import save_table
from tests.llm.corpus import (
    make_article,
    documents,
    make_df,
    make_junk_text,
    make_edge_case_rows,
    make_prose,
)
from tests.support import assert_rows_equal, collect_rows

ITEM = make_prose(1, 30)
BLOCK = make_article(2, 16)
ONE_LINE = make_prose(3, 400)
CLEAN = {n: make_article(n, 1 + n % 24) for n in range(100, 170)} | {
    170: BLOCK,
    171: ONE_LINE,
}
JUNK = {n: make_junk_text(n) for n in range(200, 240)}
INJECTED_DOCS = {
    300: CLEAN[103],
    301: f"{make_article(4)}\n{BLOCK}",
    302: ONE_LINE.replace(". ", ".  ", 3),
    303: f"{make_article(5)} {ITEM} {make_article(6)}",
}


def with_char_counts(docs):
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def decode_documents(sequences):
    """Reassemble each document's tokens from the training sequences and decode them to text."""
    pieces = {}
    for _, ids, parts in collect_rows(sequences):
        tokens = np.frombuffer(ids, ID_TYPE).tolist()
        for part in parts:
            piece = tokens[part["offset"] :][: part["length"]]
            pieces.setdefault(part["doc_id"], []).append((part["piece"], piece))
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.TOKENIZER_FILE))
    doc_tokens = {
        key: [n for _, piece in sorted(entries) for n in piece]
        for key, entries in pieces.items()
    }
    assert {ids[-1] for ids in doc_tokens.values()} == {queries.END_OF_DOCUMENT}
    return {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in doc_tokens.items()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN | JUNK]
    tables = {
        "documents": with_char_counts(
            documents(spark, (CLEAN | JUNK | INJECTED_DOCS).items())
        ),
        "labels": make_df(spark, labels, "doc_id BIGINT, quality INT"),
        "benchmark": make_df(spark, [(1, ITEM)], "item_id BIGINT, text STRING"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_expected_documents_and_preserves_clean_ones(
    spark, folder, monkeypatch
):
    stage_outputs = {}

    def save_table_spy(df, name):
        stage_outputs[name] = save_table(df, name)
        return stage_outputs[name]

    monkeypatch.setattr(corpus_pipeline, "save_table", save_table_spy)
    packed = corpus_pipeline.run(spark, folder)
    input_dtypes = spark.read.parquet(f"{folder}/documents.parquet").dtypes
    remaining_ids = set(CLEAN | JUNK | INJECTED_DOCS)
    for docs, removed_ids in zip(
        stage_outputs.values(), (set(JUNK), {300}, {302}, {303})
    ):
        texts = dict(collect_rows(docs.select("doc_id", "text")))
        remaining_ids -= removed_ids
        assert texts.keys() == remaining_ids and CLEAN.items() <= texts.items()
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
    assert (
        texts[301].startswith(make_article(4))
        and len(texts[301]) < len(INJECTED_DOCS[301]) / 2
    )
    assert decode_documents(assemble_sequences(packed)) == texts


def test_quality_classifier_generalizes_to_edge_case_rows(spark, folder):
    rows = [
        *(CLEAN | JUNK).items(),
        *make_edge_case_rows(),
        (None, make_junk_text(1)),
        (8, make_junk_text(2)),
        (8, make_junk_text(2)),
    ]
    filtered = corpus_pipeline.keep_good_documents(
        spark, documents(spark, rows), folder
    )
    # Single-letter, punctuation-only and book-length texts are out of distribution and may get
    # either label, so exclude them from the comparison.
    actual = [
        row
        for row in collect_rows(filtered.select("doc_id", "text"))
        if row[0] not in (6, 7, 2**62)
    ]
    articles = [
        row for row in make_edge_case_rows() if row[0] in (None, 4, -5) and row[1]
    ]
    assert_rows_equal(actual, [*CLEAN.items(), *articles])


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_classifier", {None, 4, -5, 6, 7, 2**62}),
        ("line_dedup", {None, 1, 2, 3, 4, -5, 6, 7, 2**62}),
        ("simhash_near_dedup", {None, 1, 4, -5, 6, 7, 2**62}),
        ("benchmark_decontamination", {None, 1, 2, 3, 4, -5, 6, 7, 2**62}),
        ("best_fit_packing", {None, 1, 2, 3, 4, -5, 6, 7, 2**62}),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_table(spark, folder, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    tables = (
        with_char_counts(documents(spark, rows)) for rows in (make_edge_case_rows(), [])
    )
    edge_case_output, empty_output = (stage(spark, docs, folder) for docs in tables)
    assert {
        doc_id for (doc_id,) in collect_rows(edge_case_output.select("doc_id"))
    } == ids
    assert empty_output.isEmpty() and empty_output.dtypes == edge_case_output.dtypes
