"""Test the built-in queries on sample, edge-case and empty tables."""

import hashlib
import html
import re
import struct

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, write_tables
from tests.llm.test_byte_bpe import reference_encoding
from tests.support import assert_same_rows
from tillwise.llm import queries
from tillwise.llm.vocabularies import vocabulary_file
from tillwise.session import run_concurrently

COLUMNS = {
    queries.duplicate_classes: "doc_id class_id kept",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.encoding_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.rule_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.document_token_counts: "doc_id n_bytes n_tokens over_limit",
    queries.document_licenses: "doc_id n_words n_base first_word last_word base_labels labels score",
    queries.page_articles: "page_id url text n_chars",
    queries.benchmark_overlap: "doc_id n_words n_hit n_items items_sha256 contaminated",
}
NULLABLE = {"doc_id", "page_id", "url", "class_id", "first_word", "last_word"}
INTERMEDIATE_COLUMNS = "label words spans ids hash position row block digest node pattern count n order failure_bits policy"
CONFLICTING_COLUMNS = {
    name
    for names in [*COLUMNS.values(), INTERMEDIATE_COLUMNS]
    for name in names.split()
}


def run_all(spark, tables: str) -> dict:
    return run_concurrently(
        spark, lambda query: query(spark, tables).toArrow(), COLUMNS
    )


def test_queries_handle_nulls_duplicates_and_conflicting_columns(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed) for seed in range(20)],
        generate_text(0, 20_000),
        generate_text(0, 20_000),
        "no id",
    ]
    ids = [*range(len(texts) - 2), len(texts) - 3, None]
    labels = [(i, i % 2, i % 2) for i in range(30)] + [
        (3, 1, 1),
        (31, None, None),
        (None, 1, 1),
    ]
    items = [
        (1, generate_text(1, 20)),
        (1, generate_text(1, 20)),
        (None, "one two"),
        (2, None),
    ]
    pages = [(page_id, None, text) for page_id, text in zip(ids, texts)]
    for query, result in run_all(
        spark,
        write_tables(tmp_path, texts, labels, items, pages, ids, CONFLICTING_COLUMNS),
    ).items():
        expected_columns = COLUMNS[query].split()
        assert result.column_names[
            : len(expected_columns)
        ] == expected_columns and result.num_rows == len(texts), query
        assert {
            name for name in expected_columns if result[name].null_count
        } <= NULLABLE, query
        assert not any("extra" in row.values() for row in result.to_pylist()), query
        first, second = [
            row
            for row in result.to_pylist()
            if row[expected_columns[0]] == len(texts) - 3
        ]
        assert first == pytest.approx(second), query


def test_empty_tables_give_empty_results(spark, tmp_path):
    for query, result in run_all(spark, write_tables(tmp_path, [])).items():
        assert result.num_rows == 0 and " ".join(result.column_names).startswith(
            COLUMNS[query]
        ), query


@pytest.fixture(scope="module")
def tables(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def results(spark, tables):
    return run_all(spark, str(tables))


@pytest.fixture(scope="module")
def beside(results, tables):
    """Return a function that joins a query's result to a sample table."""

    def join_with_table(query, table_name: str, join_key: str = "doc_id"):
        return (
            results[query]
            .to_pandas()
            .merge(
                pq.read_table(tables / f"{table_name}.parquet").to_pandas(), on=join_key
            )
        )

    return join_with_table


def test_benchmark_overlap_matches_reference_sql(results, tables):
    with duckdb.connect() as db:
        for name in ("documents", "benchmark"):
            db.read_parquet(str(tables / f"{name}.parquet")).create_view(name)
        expected = db.sql(queries.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(results[queries.benchmark_overlap], expected)


def test_digests_and_token_counts_match_reference_tokenizers(beside):
    encoding = reference_encoding()
    tokenizer = Tokenizer.from_file(str(vocabulary_file(queries.WORD_VOCABULARY)))
    for row in beside(queries.encoding_round_trip, "documents").itertuples():
        ids = encoding.encode_ordinary(row.text)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert (row.n_tokens, row.decoded_sha256) == (
            len(ids),
            hashlib.sha256(row.text.encode()).hexdigest(),
        )
    counts_pdf = beside(queries.document_token_counts, "documents")
    expected_counts = [
        len(tokens)
        for tokens in tokenizer.encode_batch(
            counts_pdf["text"].tolist(), add_special_tokens=False
        )
    ]
    assert counts_pdf["n_tokens"].tolist() == expected_counts
    assert counts_pdf["over_limit"].tolist() == [
        count > 2048 for count in expected_counts
    ]


def test_classifiers_are_accurate_on_held_out_data(beside):
    def compute_accuracy(query, table_name: str, condition: str) -> float:
        joined_pdf = beside(query, table_name)
        assert 0.15 < joined_pdf["held_out"].mean() < 0.3
        return joined_pdf[joined_pdf["held_out"]].eval(condition).mean()

    assert (
        compute_accuracy(queries.document_languages, "documents", "lang_pred == lang")
        > 0.98
    )
    assert (
        compute_accuracy(queries.quality_scores, "labels", "predicted == quality")
        > 0.96
    )
    assert (
        compute_accuracy(queries.toxicity_scores, "labels", "predicted == toxic") > 0.92
    )


def test_rule_results_match_quality_labels_when_base_rules_pass(beside):
    joined_pdf = beside(queries.rule_verdicts, "labels").query("not base_failed")
    assert joined_pdf["kept"].tolist() == (joined_pdf["quality"] == 1).tolist()


def test_extracted_text_matches_article_element_blocks(beside):
    for page in beside(queries.page_articles, "pages", "page_id").itertuples():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert page.text.split("\n") == [
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        ]
