"""Test the corpus queries on the sample tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
from pyspark.sql import functions as F

from gleanery.llm import queries, queries_sql
from gleanery.llm.quality_rules import fit_line_labeller, generate_weak_labels
from gleanery.sources.datasets import table
from tests.llm import (
    test_alignment,
    test_decontamination,
    test_importance,
    test_line_chunks,
    test_quality_rules,
    test_repeated_strings,
    test_simhash,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_folder,
    describe_executed_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return collect_rows(table(spark, folder, "documents").select("doc_id", "text"))


def test_benchmark_contamination(spark, folder, texts):
    benchmark_rows = collect_rows(
        queries.read_parquet_table(spark, folder, "benchmark")
    )
    contaminated_ids = {
        doc_id for doc_id, *_ in test_decontamination.brute_force(texts, benchmark_rows)
    }
    result_df = queries.benchmark_contamination(spark, folder).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert_rows_equal(
        result_df, [(doc_id, doc_id in contaminated_ids) for doc_id, _ in texts]
    )


def test_removes_repeated_strings(spark, folder, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            num_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        + (num_spans > 0, kept_bytes.decode(errors="replace"))
        for doc_id, size, num_spans, kept_bytes in test_repeated_strings.brute_force(
            texts, 400
        )
    ]
    assert_rows_equal(queries.repeated_strings(spark, folder).drop("spans"), expected)


def test_deduplicated_lines(spark, folder, texts):
    assert_rows_equal(
        queries.deduplicated_lines(spark, folder), test_line_chunks.brute_force(texts)
    )


def test_simhash_groups(spark, folder, texts):
    groups = test_simhash.brute_force(texts)
    expected = [
        (doc_id, f"{fp % 2**64:016x}", group_id) for doc_id, fp, group_id in groups
    ]
    assert_rows_equal(queries.simhash_groups(spark, folder), expected)


def test_resampled_documents(spark, folder, texts):
    targets = [
        text
        for _, text in collect_rows(
            queries.read_parquet_table(spark, folder, "benchmark")
        )
    ]
    expected = test_importance.brute_force(texts, targets)
    assert_rows_equal(queries.resampled_documents(spark, folder), expected)


def test_tokenizer_alignment(spark, folder, texts):
    assert_rows_equal(
        queries.tokenizer_alignment(spark, folder), test_alignment.brute_force(texts)
    )


def test_archived_pages(spark, folder):
    result_df = queries.archived_pages(spark, folder)
    assert assert_matches_sql(result_df, queries_sql.ARCHIVED_PAGES, folder)


def test_quality_verdicts(spark, folder, texts):
    result_df = queries.quality_verdicts(spark, folder)
    expected_counts = [
        (doc_id, *test_quality_rules.base_counts(text)) for doc_id, text in texts
    ]
    assert_rows_equal(result_df.drop("kept", "content_share"), expected_counts)
    labeller = fit_line_labeller(
        generate_weak_labels(table(spark, folder, "documents"))
    )
    expected_results = test_quality_rules.reference_filter_results(texts, labeller)
    assert_rows_equal(
        result_df.select("doc_id", "kept", "content_share"), expected_results
    )


def test_line_based_filter_agrees_with_quality_labels(spark):
    folder = data_folder("sf0.01")
    labels_df = queries.read_parquet_table(spark, folder, "labels")
    joined_df = (
        queries.quality_verdicts(spark, folder)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        collect_rows(joined_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.98


def test_packing_wastes_less_than_two_sequences(spark, folder):
    packed_df = queries.packed_sequences(spark, folder)
    num_sequences, num_tokens = packed_df.agg(
        F.count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert 0 <= num_sequences - num_tokens / queries.SEQUENCE_TOKENS < 2


def test_pseudonymizes_emails_ip_addresses_and_phone_numbers(spark, folder, texts):
    pii_pattern = re.compile(r"\S+@\S+|\d+\.\d+\.\d+\.\d+|\(\d+\) \d+-\d+")
    pseudonymized = dict(
        collect_rows(
            queries.pseudonymized_documents(spark, folder).select("doc_id", "text")
        )
    )
    pii = [
        (doc_id, value) for doc_id, text in texts for value in pii_pattern.findall(text)
    ]
    assert pii and not [
        value for doc_id, value in pii if value in pseudonymized[doc_id]
    ]
    assert all(
        pseudonymized[doc_id] == text
        for doc_id, text in texts
        if not re.search(r"[\d@]", text)
    )


@pytest.mark.parametrize(
    ("query", "source", "truth", "guess", "split"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", (4, 2)),
        (queries.quality_scores, "labels", "quality", "predicted", (4, 2)),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (3, 1)),
    ],
)
def test_predicts_held_out_rows_without_label_leakage(
    spark, tmp_path, query, source, truth, guess, split
):
    folder, (num_folds, fold) = data_folder("sf0.01"), split
    result_df = query(spark, folder)
    rows = result_df.join(
        queries.read_parquet_table(spark, folder, source), "doc_id"
    ).toPandas()
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % n) % num_folds == fold for n in rows.doc_id
    ]
    assert (rows[truth] == rows[guess])[rows.held_out].mean() > 0.97

    for name in ("documents", "labels"):
        input_df = queries.read_parquet_table(spark, folder, name)
        if name == source:
            input_df = input_df.withColumn(
                truth, F.when(~queries.held_out(*split), F.col(truth))
            )
        input_df.write.parquet(f"{tmp_path}/{name}.parquet")
    baseline_pdf = result_df.orderBy("doc_id").toPandas()
    masked_pdf = query(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    assert masked_pdf.score.values == pytest.approx(baseline_pdf.score.values, abs=1e-5)


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.deduplicated_lines,
        queries.pseudonymized_documents,
    ],
)
def test_plans_avoid_python_operators_and_cross_joins(
    spark, folder, saved_plans, query
):
    nodes = describe_executed_plan(query(spark, folder)) + saved_plans
    banned_pattern = (
        r"\w*(Python|Pandas|Arrow|Cartesian|NestedLoop)|Scan ExistingRDD\[doc"
    )
    assert not [node for node in nodes if re.match(banned_pattern, node)]
