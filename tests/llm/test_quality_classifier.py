import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import EDGE_CASE_TEXTS, collect_sorted, corpus, generate_text
from tillwise.llm import quality_classifier
from tillwise.llm.quality_classifier import (
    NeighbourSettings,
    fit_quality_model,
    score_quality,
    term_counts,
)

# Text corruptions used to generate synthetic negative examples.
CORRUPTIONS = (
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.upper(),
    lambda text: " ".join(word for word in text.split()[:10] for _ in range(12)),
)


def sample(seed: int) -> tuple[str, int]:
    text = generate_text(seed, 60 + seed % 90)
    return (text, 1) if seed % 4 else (CORRUPTIONS[seed % 3](text), 0)


def fit(spark, **options):
    labels = [(seed, sample(seed)[1]) for seed in range(200)] + [
        (1, 1),
        (200, None),
        (None, 0),
        (9999, 0),
    ]
    docs = corpus(
        spark, [sample(seed)[0] for seed in range(220)], options.pop("partitions", 3)
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, label int")
    return fit_quality_model(docs, labels_df, NeighbourSettings(**options))


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_classifies_unseen_documents_using_full_text(spark, model):
    examples = [sample(seed) for seed in range(1000, 1060)]
    examples += [
        (generate_text(1, 100_000), 1),
        (generate_text(1, 2000) + CORRUPTIONS[0](generate_text(2, 100_000)), 0),
    ]
    rows = collect_sorted(
        score_quality(corpus(spark, [text for text, _ in examples]), model)
    )
    assert [row.predicted for row in rows] == [label for _, label in examples]


def test_embedding_basis_matches_truncated_svd_of_training_data(model):
    matrix = (
        np.sqrt(term_counts(pa.array([sample(seed)[0] for seed in range(200)])))
        * model.space.idf
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    singular_values = np.linalg.norm(matrix @ model.space.basis, axis=0)[::-1]
    assert singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:48]
    )


def test_blockwise_knn_scores_match_brute_force(model, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_BLOCK_PRODUCTS", 1000)
    mixed_quality_texts = [
        generate_text(seed, 60) + " " + generate_text(seed + 1, 3 * seed).upper()
        for seed in range(30)
    ]
    texts = pa.array([*EDGE_CASE_TEXTS[4:], *mixed_quality_texts])
    expected = []
    for vector in model.space.embed(texts):
        neighbours = sorted(
            (
                (vector @ other, label)
                for other, label in zip(model.vectors, model.labels)
            )
        )[-15:]
        similarities, labels = np.array(neighbours).T
        expected.append(np.average(labels, weights=np.exp(similarities / 0.05)))
    assert model.scores(texts) == pytest.approx(expected)
    assert any(0.05 < score < 0.95 for score in expected)


def test_null_and_blank_texts_are_scored_with_mean_label(spark, model):
    scores = [
        row.score
        for row in score_quality(corpus(spark, [None, "", " \n"]), model).collect()
    ]
    assert scores == pytest.approx([0.75] * 3)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_model = fit(spark, max_examples=40, partitions=1)
    multi_partition_model = fit(spark, max_examples=40, partitions=5)
    # One of the 40 sampled labels has no matching document.
    assert len(single_partition_model.labels) == 39
    assert (
        single_partition_model.vectors @ single_partition_model.vectors.T
        == pytest.approx(
            multi_partition_model.vectors @ multi_partition_model.vectors.T
        )
    )
