import pytest

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    replace_random_words,
    generate_text,
    write_tables,
)
from tests.llm.test_byte_bpe import reference_encoding
from tests.llm.test_queries import CONFLICTING_COLUMNS
from tillwise.session import run_concurrently

# Synthetic test data: a benchmark item, and text that passes the rules but is labelled as low quality.
QUESTION = " ".join(f"q{i}" for i in range(20))


def over_punctuated_text(seed: int) -> str:
    return generate_text(seed).replace(" ", "?! ")


def test_each_stage_removes_expected_documents_from_previous_output(spark, tmp_path):
    clean_texts = [generate_text(seed, 200) for seed in range(40)]
    low_overlap_text = f"{generate_text(50, 600)} {QUESTION} {generate_text(51)}"
    removed_by_stage = {
        "quality_rules": [None, "", generate_text(60, 10), generate_text(61).upper()],
        "quality_classifier": [over_punctuated_text(seed) for seed in range(70, 90)],
        "near_duplicates": [clean_texts[0], replace_random_words(clean_texts[1], 0, 1)],
        "decontamination": [f"{generate_text(52)} {QUESTION}"],
    }
    texts = [
        *clean_texts,
        low_overlap_text,
        *[text for group in removed_by_stage.values() for text in group],
    ]
    labels = [
        (i, int(text in clean_texts), 0)
        for i, text in enumerate(texts)
        if text in clean_texts or "?!" in (text or "")
    ]
    sf_dir = write_tables(tmp_path, texts, labels, [(1, QUESTION)])
    encoded_rows = collect_sorted(
        corpus_pipeline.run(spark, sf_dir, str(tmp_path / "out"))
    )

    expected_texts = list(texts)
    expected_dtypes = spark.read.parquet(f"{sf_dir}/documents.parquet").dtypes
    for stage, removed_texts in removed_by_stage.items():
        del expected_texts[
            len(clean_texts) + 1 : len(clean_texts) + 1 + len(removed_texts)
        ]
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage))
        if stage == "decontamination":
            expected_texts[-1] = low_overlap_text.replace(QUESTION, "")
        assert stage_df.dtypes == expected_dtypes
        assert [(row.text, row.n_chars) for row in collect_sorted(stage_df)] == [
            (text, len(text)) for text in expected_texts
        ]
    assert [row.doc_id for row in encoded_rows] == list(range(len(clean_texts) + 1))
    assert [
        row.ids for row in encoded_rows
    ] == reference_encoding().encode_ordinary_batch(expected_texts)


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            *EDGE_CASE_TEXTS,
            generate_text(1),
            generate_text(2, 20_000),
            generate_text(2, 20_000),
        ],
    ],
    ids=len,
)
def test_stages_handle_edge_cases_and_preserve_conflicting_columns(
    spark, tmp_path, texts
):
    ids = [*range(len(EDGE_CASE_TEXTS)), None, 99, 99]
    sf_dir = write_tables(tmp_path, texts, ids=ids, extra=CONFLICTING_COLUMNS)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    results = run_concurrently(
        spark, lambda name: stages[name](spark, docs, sf_dir).collect(), stages
    )

    n = len(texts)
    assert [len(rows) for rows in results.values()] == (
        [3, n, n - 2, n, n] if texts else [0] * 5
    )
    input_rows = set(docs.collect())
    for rows in list(results.values())[:-1]:
        assert set(rows) <= input_rows
