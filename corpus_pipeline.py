"""Convert raw documents to token ids: rule and classifier filtering, deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the table directory. Every stage except the last
preserves the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, struct

from tillwise.llm.byte_bpe import BytePairEncoding
from tillwise.llm.decontamination import decontaminate
from tillwise.llm.near_duplicates import drop_near_duplicates
from tillwise.llm.quality_classifier import score_quality
from tillwise.llm.quality_rules import apply_policy, evaluate_rules
from tillwise.llm.queries import BYTE_VOCABULARY, trained_quality_model
from tillwise.llm.vocabularies import vocabulary_file
from tillwise.sources.catalog import Catalog
from tillwise.sources.storage import create_scratch_folder, scratch_scope, write_table


def _apply_stage(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter rows by their text. Input columns are nested in a struct so the filter cannot overwrite them."""
    return filter_fn(docs.select(struct("*").alias("row"), "text")).select("row.*")


def pass_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the standard quality policy. Null and empty texts are dropped; duplicate rows get the same result."""
    return _apply_stage(
        docs, lambda df: apply_policy(evaluate_rules(df)).filter("kept")
    )


def pass_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts. Null and empty texts are scored with the mean label.

    The model is trained on the unfiltered documents in ``sf_dir``, because the rules have already removed most
    negative examples from ``docs``.
    """
    model = trained_quality_model(spark, sf_dir)
    return _apply_stage(
        docs, lambda df: score_quality(df, model).filter("predicted = 1")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id in each near-duplicate cluster.

    Null and empty texts form a single cluster. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from those below the contamination threshold.

    ``n_chars`` is recomputed for modified texts. All other rows, including nulls and duplicates, are unchanged.
    """
    return decontaminate(docs, Catalog(spark, sf_dir).stored("benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    encoded_df = BytePairEncoding(spark, vocabulary_file(BYTE_VOCABULARY)).encode(docs)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", pass_rules),
    ("quality_classifier", pass_classifier),
    ("near_duplicates", keep_one_copy),
    ("decontamination", remove_benchmark_text),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is written as Parquet to the new path ``<output_dir>/<stage>`` (shared scratch storage by default)
    and read back by the next stage, so losing an executor requires recomputing at most one stage.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = Catalog(spark, sf_dir).stored("documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
