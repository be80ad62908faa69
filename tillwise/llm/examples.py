"""Deterministic, size-limited training samples for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, lit, pmod, xxhash64

from tillwise.llm.columns import text_or_empty
from tillwise.sources.storage import materialize

SAMPLE_PARTITIONS = 12
_HASH_RANGE = 1 << 53


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return the mean ``label`` per ``doc_id``, ignoring rows where either is null."""
    return (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )


def sample_examples(docs: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` candidates (``doc_id``, ``label``) and return each distinct text with its mean label.

    The candidates with the smallest id hashes are selected, regardless of partitioning. Only the sample is
    broadcast, so the corpus is scanned but not shuffled.
    """
    id_hash = pmod(xxhash64("doc_id"), lit(_HASH_RANGE))
    # Pre-filter to keep the final top-k small regardless of the number of input partitions.
    oversample_fraction = (2 * limit + 100) / max(candidates.count(), 1)
    sampled = (
        candidates.filter(id_hash < oversample_fraction * _HASH_RANGE)
        .orderBy(id_hash, "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(avg("label").alias("label"))
    return materialize(deduplicated.repartition(SAMPLE_PARTITIONS), "examples")
