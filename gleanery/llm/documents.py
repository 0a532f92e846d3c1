"""Helpers for joining results back to documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.joins import fits_broadcast


def document_key() -> Column:
    """Build a join key from ``doc_id`` and ``text``. Rows that match on both are one document.

    The key is never null and sorts by id, nulls last. Its ``doc_id`` field holds the original id.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id, F.xxhash64("text").alias("text_hash")
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``document`` key and the ``text`` column."""
    return docs.select(document_key().alias("document"), "text")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``document`` key and nest all columns in ``row`` to avoid name collisions."""
    return docs.select(document_key().alias("document"), F.struct("*").alias("row"))


def with_findings(
    rows: DataFrame,
    findings: DataFrame,
    keep_others: bool = True,
    key: str = "document",
    hashed: str = "document.text_hash",
) -> DataFrame:
    """Join rows to a materialized findings table on ``key``, with nulls for unmatched rows.

    Findings grow with the corpus, so they use a sort-merge join however well they compress. If the
    ``hashed`` parts of their keys fit in a broadcast, only rows with a matching hash are shuffled.
    """
    findings = findings.hint("merge")
    how = "left" if keep_others else "inner"
    hashes = findings.select(F.col(hashed).alias("listed"))
    if not fits_broadcast(hashes):
        return rows.join(findings, key, how)
    candidates, unmatched = (
        rows.join(F.broadcast(hashes), F.col(hashed) == F.col("listed"), join_type)
        for join_type in ("left_semi", "left_anti")
    )
    joined = candidates.join(findings, key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keep_others
        else joined
    )
