"""Predefined corpus queries. Each takes a Spark session and a directory of tables, and processes its full input table.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Model-based queries exclude one fold of the documents from
training and mark it as ``held_out`` so that it can be used to measure accuracy.
"""

from __future__ import annotations

import hashlib
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, broadcast, col, sha2, size

from tillwise.llm import quality_rules
from tillwise.llm.byte_bpe import BytePairEncoding
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.examples import in_fold
from tillwise.llm.html_text import extract_main_text
from tillwise.llm.language_id import fit_language_model, identify_language
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.near_duplicates import near_duplicate_classes
from tillwise.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.toxicity import fit_toxicity_model, score_toxicity
from tillwise.llm.vocabularies import vocabulary_file
from tillwise.sources.catalog import Catalog
from tillwise.sources.storage import materialize

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
# (number of folds, index of the held-out fold)
LANGUAGE_FOLD = TOXICITY_FOLD = (5, 0)
QUALITY_FOLD = (4, 2)

BENCHMARK_OVERLAP_SQL = (
    resources.files(__package__) / "sql" / "benchmark_overlap.sql"
).read_text("utf-8")


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return Catalog(spark, tables).stored("documents")


def _read_training_labels(
    spark: SparkSession, tables: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        Catalog(spark, tables)
        .stored("labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, and flag the one to keep."""
    return near_duplicate_classes(_read_documents(spark, tables))


def encoding_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode each document.

    Returns digests of the token ids (32-bit little-endian) and the decoded bytes so both steps can be verified.
    """

    @arrow_udf("string")
    def digest_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    encoding = BytePairEncoding(spark, vocabulary_file(BYTE_VOCABULARY))
    return encoding.encode(_read_documents(spark, tables)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        digest_ids("ids").alias("ids_sha256"),
        sha2(encoding.decode("ids"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of each document."""
    docs = _read_documents(spark, tables)
    held_out = in_fold(*LANGUAGE_FOLD)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the quality rules and apply the standard policy.

    For a document rejected by exactly one rule, also report how many documents would be kept without that rule.
    """
    texts = _read_documents(spark, tables).select("doc_id", "text")
    ledger = materialize(
        quality_rules.evaluate_rules(texts).drop("text"), "rule-ledger"
    )
    rule_stats = quality_rules.ablations(ledger).select(
        col("rule").alias("sole_failure"), "n_kept_without"
    )
    verdicts = quality_rules.apply_policy(ledger).join(
        broadcast(rule_stats), "sole_failure", "left"
    )
    return verdicts.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.BASE_POLICY.keeps).alias("base_failed"),
        *("kept", "failure_bits", "policy", "sole_failure", "n_kept_without"),
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context window."""
    counts = count_tokens(
        _read_documents(spark, tables), vocabulary_file(WORD_VOCABULARY)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = _read_documents(spark, tables)
    held_out = in_fold(*TOXICITY_FOLD)
    model = fit_toxicity_model(
        docs.filter(~held_out), _read_training_labels(spark, tables, "toxic", held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return scan_licenses(_read_documents(spark, tables))


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(Catalog(spark, tables).stored("pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, and include a digest of the matched item ids."""
    contamination = find_contamination(
        _read_documents(spark, tables), Catalog(spark, tables).stored("benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def trained_quality_model(spark: SparkSession, tables: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents outside the held-out fold."""
    labels = _read_training_labels(spark, tables, "quality", in_fold(*QUALITY_FOLD))
    return fit_quality_model(_read_documents(spark, tables), labels)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score the quality of each document with the nearest-neighbour classifier."""
    scored = score_quality(
        _read_documents(spark, tables), trained_quality_model(spark, tables)
    )
    return scored.select(
        "doc_id", in_fold(*QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )
