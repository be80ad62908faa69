"""A k-nearest-neighbour quality classifier using latent semantic analysis (LSA).

Each word contributes three terms: its hash, its shape, and whether it repeats earlier text. The TF-IDF matrix
of a labelled sample is reduced with a truncated SVD. The labelled vectors are broadcast, and each document is
compared with all of them in blocks using exact cosine similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tillwise.llm.columns import annotate, row_slices, share
from tillwise.llm.examples import aggregate_labels, sample_examples
from tillwise.llm.words import Words, translate
from tillwise.sources.storage import scratch_scope

_WORD_TERMS = 512
_SHAPE_TERMS = 256
_REPEAT_TERMS = 3
N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_TERMS
_LENGTH_EDGES = (2, 4, 9)
# Character class of each byte: 0 lower case or non-ASCII, 1 upper case, 2 digit, 3 anything else.
_CHAR_CLASSES = bytes(
    (
        0
        if char.islower() or not char.isascii()
        else 1 if char.isupper() else 2 if char.isdigit() else 3
    )
    for char in map(chr, range(256))
)
_BLOCK_PRODUCTS = 1 << 21
_AGGREGATION_TASKS = 4
_EPSILON = 1e-9


@dataclass(frozen=True)
class NeighbourSettings:
    """Settings for the nearest-neighbour classifier.

    ``max_examples`` limits the labelled sample and therefore the broadcast size (8 bytes per example and
    dimension). A neighbour's weight decays by a factor of e for every ``temperature`` that its cosine
    similarity is below the nearest neighbour's.
    """

    max_examples: int = 16_384
    dimensions: int = 48
    neighbours: int = 15
    temperature: float = 0.05


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return the document-term count matrix, with one row per text and one column per term."""
    words = Words.between_spaces(texts)
    text_ids, hashes = words.owners, words.hashes()

    def count_terms(
        rows: np.ndarray, terms: np.ndarray | int, n_terms: int
    ) -> np.ndarray:
        return np.bincount(
            rows * n_terms + terms, minlength=len(texts) * n_terms
        ).reshape(len(texts), n_terms)

    shapes = np.searchsorted(_LENGTH_EDGES, words.ends - words.starts, side="right")
    for positions in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = 4 * shapes + translate(words.data[positions], _CHAR_CLASSES)
    dup_words = count_terms(
        text_ids[1:][(hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])],
        0,
        1,
    )
    trigram_text_ids, trigrams = words.shingles(3)
    keys = np.sort(trigram_text_ids << 44 | (trigrams >> 20).view(np.int64))
    dup_trigrams = count_terms(keys[1:][keys[1:] == keys[:-1]] >> 44, 0, 1)
    word_counts = count_terms(
        text_ids, (hashes % _WORD_TERMS).view(np.int64), _WORD_TERMS
    )
    return np.hstack(
        [
            word_counts,
            count_terms(text_ids, shapes, _SHAPE_TERMS),
            dup_words,
            dup_trigrams,
            words.counts[:, None] - dup_trigrams,
        ]
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), _EPSILON)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Return unit TF-IDF vectors. Square-root term frequencies keep their direction independent of text length."""
    return _normalise_rows(np.sqrt(term_counts(texts)) * idf)


@dataclass(frozen=True)
class LatentSpace:
    idf: np.ndarray
    basis: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit vector for each text, or a zero vector if it has no words."""
        return _normalise_rows(_tf_idf(texts, self.idf) @ self.basis)


@dataclass(frozen=True)
class QualityModel:
    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    settings: NeighbourSettings

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not len(self.labels):
            return np.ones(len(texts))
        queries = self.space.embed(texts)
        block_size = max(1, _BLOCK_PRODUCTS // len(self.labels))
        block_scores = [
            self._vote(queries[start : start + block_size])
            for start in range(0, len(queries), block_size)
        ]
        return np.clip(np.concatenate(block_scores), 0, 1)

    def _vote(self, queries: np.ndarray) -> np.ndarray:
        similarities = queries @ self.vectors.T
        k = min(self.settings.neighbours, len(self.labels))
        top_k = np.partition(similarities, -k, axis=1)[:, -k:]
        rows, columns = np.divmod(
            np.flatnonzero(similarities >= top_k[:, :1] - _EPSILON), len(self.labels)
        )
        weights = np.exp(
            (similarities[rows, columns] - top_k.max(axis=1)[rows])
            / self.settings.temperature
        )
        return np.bincount(rows, weights * self.labels[columns]) / np.bincount(
            rows, weights
        )


def _sum_statistic(
    examples: DataFrame, statistic: Callable[[pa.Array], np.ndarray], *shape: int
) -> np.ndarray:
    """Sum an array-valued statistic over all texts, collecting one partial sum from each of a few tasks."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for rows in row_slices(batch["text"]):
                total += statistic(batch["text"][rows])
        yield pa.record_batch({"part": [total.tobytes()]})

    partial_sums = (
        examples.select("text")
        .coalesce(_AGGREGATION_TASKS)
        .mapInArrow(sum_partition, "part binary")
        .collect()
    )
    return sum(
        (np.frombuffer(row.part).reshape(shape) for row in partial_sums),
        np.zeros(shape),
    )


def _fit_space(examples: DataFrame, dimensions: int) -> LatentSpace:
    """Fit the IDF weights and the truncated SVD basis.

    The right singular vectors of the TF-IDF matrix are computed as the eigenvectors of its small Gram matrix.
    """
    doc_frequencies = _sum_statistic(
        examples, lambda texts: (term_counts(texts) > 0).sum(axis=0), N_TERMS
    )
    idf = 1 + np.log((1 + examples.count()) / (1 + doc_frequencies))

    def compute_gram_matrix(texts: pa.Array) -> np.ndarray:
        features = _tf_idf(texts, idf)
        return features.T @ features

    eigenvalues, eigenvectors = np.linalg.eigh(
        _sum_statistic(examples, compute_gram_matrix, N_TERMS, N_TERMS)
    )
    return LatentSpace(idf, (eigenvectors * (eigenvalues > _EPSILON))[:, -dimensions:])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> QualityModel:
    """Fit the model on at most ``max_examples`` documents that have a 0/1 label (``doc_id``, ``label``).

    Null labels and labels for unknown documents are ignored, and null text is treated as empty. Duplicate texts
    are merged into one example with their mean label.
    """
    with scratch_scope(docs.sparkSession):
        examples = sample_examples(
            docs, aggregate_labels(labels), settings.max_examples
        )
        space = _fit_space(examples, settings.dimensions)
        embedded = annotate(
            examples, lambda texts: [list(space.embed(texts))], "vector array<double>"
        )
        rows = (
            embedded.select(xxhash64("text").alias("key"), "vector", "label")
            .toArrow()
            .sort_by("key")
        )
    vectors = (
        rows["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, space.basis.shape[1])
    )
    return QualityModel(space, vectors, rows["label"].to_numpy(), settings)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the weighted vote for label 1 on the full text) and ``predicted`` (1 if ``score >= threshold``).

    Examples tied with the k-th neighbour also vote, so null or empty text gets the mean label. A model with no
    examples scores every document 1. All rows are preserved, including duplicates, and existing columns with
    these names are overwritten.
    """
    get_model = share(docs.sparkSession, model)
    scored = annotate(docs, lambda texts: [get_model().scores(texts)], "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
