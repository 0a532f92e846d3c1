"""Queries that run each operator with its production settings on the full tables in a folder.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.alignment import (
    align_tokens,
    count_pairs,
    format_alignment_groups,
    score_links,
)
from gleanery.llm.decontamination import flag_contamination
from gleanery.llm.importance import fit_importance, resample
from gleanery.llm.language import fit_language_model
from gleanery.llm.line_chunks import remove_repeated_chunks
from gleanery.llm.packing import pack_pieces
from gleanery.llm.pii import pseudonymize
from gleanery.llm.quality_model import QualityModel, fit_quality_model
from gleanery.llm.quality_rules import (
    apply_quality_rules,
    fit_line_labeller,
    recurring_lines,
    generate_weak_labels,
)
from gleanery.llm.repeated_strings import remove_repeated_strings
from gleanery.llm.simhash import near_duplicate_groups
from gleanery.llm.tokens import tokenize_and_chunk
from gleanery.llm.toxic_labels import mark_toxic_words
from gleanery.llm.toxicity import calibrate, fit_toxicity_model
from gleanery.llm.warc import read_pages, write_warc
from gleanery.sources.datasets import table
from gleanery.storage.scratch import new_scratch_path

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.7
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
SECOND_TOKENIZER_FILE = "piece_bpe_32k.model"

PSEUDONYM_KEY_SETTING = "spark.gleanery.pseudonyms.secret"
_PUBLIC_DEMO_KEY = "public key for trial runs"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table that is only available as Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int = 4, fold: int = 2) -> Column:
    """Flag rows whose ``doc_id`` hashes to the held-out fold. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def train_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train the quality classifier on the labels in ``folder``, excluding held-out documents."""
    labels = read_parquet_table(docs.sparkSession, folder, "labels")
    return fit_quality_model(docs.filter(~held_out()), labels)


def pack_with_checksums(
    docs: DataFrame, tokenizer_folder: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Pack documents into sequences and return each chunk's position, token ``ids`` and checksum.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = tokenizer_path(TOKENIZER_FILE, tokenizer_folder)
    chunks = tokenize_and_chunk(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(
        checksummed if with_ids else checksummed.drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match for each."""
    benchmark = read_parquet_table(spark, folder, "benchmark")
    return flag_contamination(table(spark, folder, "documents"), benchmark)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using prototypes fitted on the training split."""
    docs = table(spark, folder, "documents")
    prediction = (
        fit_language_model(docs.filter(~held_out())).predict("text").alias("found")
    )
    return docs.select("doc_id", prediction).select("doc_id", held_out(), "found.*")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return each document's removal stats and text."""
    return remove_repeated_strings(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") > 0).alias("has_repeats"),
        "spans",
        "text",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate blocks of lines across the corpus, keeping the first occurrence."""
    return remove_repeated_chunks(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality probability and predicted label (1 if the score is >= 0.7)."""
    docs = table(spark, folder, "documents")
    score = train_quality_model(docs, folder).score("text").alias("score")
    scored = docs.select("doc_id", held_out(), score)
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each chunk."""
    return pack_with_checksums(table(spark, folder, "documents"), with_ids=False)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return per-page metadata."""
    index = write_warc(
        read_parquet_table(spark, folder, "pages"), new_scratch_path(spark, "warc")
    )
    return read_pages(index, index).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against the base quality rules and the minimum content fraction."""
    docs = table(spark, folder, "documents")
    recurring = recurring_lines(docs)
    labeller = fit_line_labeller(generate_weak_labels(docs, recurring))
    return apply_quality_rules(docs, labeller, recurring).drop("boilerplate", "content")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its PII replaced by pseudonyms.

    The key is read from ``spark.gleanery.pseudonyms.secret``. If unset, a publicly known demo key
    is used. Anyone can reverse those pseudonyms, so use the demo key for testing only.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _PUBLIC_DEMO_KEY)
    return pseudonymize(table(spark, folder, "documents"), key)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight documents by similarity to the benchmark and rank the 10% that are sampled."""
    docs = table(spark, folder, "documents")
    return resample(
        docs, fit_importance(docs, read_parquet_table(spark, folder, "benchmark"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label (1 if >= 0.7) and spans."""
    docs = table(spark, folder, "documents")
    is_held_out = held_out(folds=3, fold=1)
    labelled = mark_toxic_words(
        docs.filter(~is_held_out), read_parquet_table(spark, folder, "labels")
    )
    model = calibrate(fit_toxicity_model(labelled), labelled)
    scored = docs.select("doc_id", model.assess("text").alias("found"))
    predicted = (F.col("found.score") >= MIN_TOXICITY).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out, "found.score", predicted, "found.spans")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document alignment and token-pair frequency statistics for two tokenizers."""
    paths = map(tokenizer_path, (TOKENIZER_FILE, SECOND_TOKENIZER_FILE))
    aligned = align_tokens(table(spark, folder, "documents"), *paths)
    digest = F.when(
        F.col("n_links") > 0, F.sha2(format_alignment_groups(), 256)
    ).otherwise("")
    scored = score_links(
        aligned.withColumn("groups_sha256", digest), count_pairs(aligned)
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
