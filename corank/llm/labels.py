"""Bounded samples of labelled documents, and folds of documents by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """doc_id, text and ``label`` of at most ``rows`` labelled documents, drawn by a hash of the id."""
    drawn = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias(label))
        .orderBy(F.xxhash64(F.lit(label), "doc_id"))
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
