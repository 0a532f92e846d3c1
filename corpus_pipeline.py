"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last preserve the input columns, including extra
ones. Every stage returns empty output for empty input and processes texts without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm import queries
from gleanery.llm.decontamination import drop_contaminated
from gleanery.llm.line_chunks import deduplicate_chunks
from gleanery.llm.simhash import drop_near_duplicates
from gleanery.sources.datasets import table
from gleanery.storage.scratch import save_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter rows by their score.

    Null and blank texts are dropped. The score depends only on the text, so duplicate rows get the
    same result. If no document is labelled, all non-blank documents are kept.
    """
    return docs.filter(
        queries.train_quality_model(docs, sf_dir).score("text") >= queries.MIN_QUALITY
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents with no remaining text are dropped. Null and empty texts pass through unchanged, rows
    with the same id and text get the same result, and null ids sort last.
    """
    deduplicated_df = deduplicate_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates with SimHash, keeping the row with the smallest id in each cluster.

    Null ids sort last, exact duplicates reduce to one row, and texts with no words form a cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least 80% of a benchmark item's five-word shingles.

    Null and empty texts are kept. The filter depends only on the text, not on the id.
    """
    benchmark = queries.read_parquet_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, shingle_words=5, min_containment=0.8)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return each chunk's ``ids`` and position.

    ``gleanery.llm.packing.assemble_sequences`` converts the result to one row of tokens per
    sequence. A null or empty text yields only the end token, and duplicate rows are each packed.
    Chunks of equal length are placed in order of id (nulls first), then chunk index.
    """
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), name)
    return docs
