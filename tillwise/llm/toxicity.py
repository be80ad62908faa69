"""Toxicity scoring with weak supervision.

1. Lexicons mined from any labelled texts are added to the hand-written voters (labelling functions).
2. All voters are applied to the full corpus, and a label model estimates their reliability from the vote patterns.
3. Its posteriors become soft labels for a corpus sample, used to fit an MLlib logistic regression on term features.

Scoring needs only the linear model, which also learns terms that co-occur with the voters' terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    sort_array,
    struct,
    when,
)

from tillwise.llm.columns import annotate, share
from tillwise.llm.examples import aggregate_labels, sample_examples
from tillwise.llm.hashing import HashTable
from tillwise.llm.label_model import LabelModel, fit_label_model, sigmoid
from tillwise.llm.toxicity_voters import VOTERS, VoterEnsemble, Voter, text_terms
from tillwise.sources.storage import materialize, scratch_scope

# Initial toxicity log-odds: the baseline for a text with no votes, and the increment per mined lexicon vote.
_NO_VOTE_LOG_ODDS = -3.5
_MINED_VOTER_LOG_ODDS = 4
_FIT_PARTITIONS = 2


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    ``max_examples`` caps both the labelled sample used for lexicon mining and the regression's training sample.
    A term is selected if the texts containing it are mostly toxic and its log-likelihood ratio against the base
    rate is at least ``min_evidence``. At most ``max_terms`` are selected. ``weight_variance`` is the variance of
    the Gaussian prior on the term weights.
    """

    voters: tuple[Voter, ...] = VOTERS
    mined_voters: int = 8
    max_examples: int = 20_000
    max_terms: int = 4096
    min_evidence: float = 8.0
    weight_variance: float = 25.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier, with the voters and label model used to train it."""

    terms: HashTable
    weights: np.ndarray
    intercept: float
    voters: tuple[Voter, ...]
    label_model: LabelModel

    def scores(self, texts: pa.Array) -> np.ndarray:
        text_ids, terms = text_terms(texts)
        index = self.terms.get(terms)
        return sigmoid(
            self.intercept
            + np.bincount(
                text_ids[index >= 0], self.weights[index[index >= 0]], len(texts)
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the model on a corpus, with optional 0/1 ground-truth labels (``doc_id``, ``label``) for some documents.

    Null labels and labels for unknown documents are ignored, duplicate labels are averaged, and null text is
    treated as empty. Samples are deduplicated by text. An empty corpus yields a model with a constant low score.
    """
    if labels is None:
        labels = docs.select("doc_id", lit(0).alias("label")).limit(0)
    with scratch_scope(docs.sparkSession):
        doc_labels = materialize(aggregate_labels(labels), "labels")
        mined_terms = _mine_toxic_terms(
            sample_examples(docs, doc_labels, settings.max_examples), settings
        ).tolist()
        lexicons = [
            tuple(mined_terms[start :: settings.mined_voters])
            for start in range(settings.mined_voters)
        ]
        mined_voters = [
            Voter(f"mined_{i}", _MINED_VOTER_LOG_ODDS, terms=terms)
            for i, terms in enumerate(lexicons)
            if terms
        ]
        ensemble = VoterEnsemble([*settings.voters, *mined_voters])
        label_model = _fit_voter_weights(docs, doc_labels, ensemble)

        sample = sample_examples(
            docs,
            docs.select("doc_id").join(doc_labels, "doc_id", "left"),
            settings.max_examples,
        )
        scored = annotate(
            sample,
            lambda texts: [
                label_model.posterior(ensemble.unpack(ensemble.vote(texts)))
            ],
            "p double",
        )
        examples = materialize(
            scored.select("text", coalesce("label", "p").alias("label")), "posteriors"
        )
        vocabulary = np.union1d(ensemble.terms, _mine_toxic_terms(examples, settings))
        terms = HashTable(vocabulary, np.arange(len(vocabulary)))
        weights, intercept = _fit_regression(
            examples, terms, len(vocabulary), settings.weight_variance
        )
    return ToxicityModel(terms, weights, intercept, ensemble.voters, label_model)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the document-level toxicity probability, and ``predicted``, 1 when ``score >= threshold``.

    Null or empty text scores the same as text with no known terms. All rows are preserved, including duplicates,
    and existing columns with these names are overwritten.
    """
    get_model = share(docs.sparkSession, model)
    scored = annotate(docs, lambda texts: [get_model().scores(texts)], "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _group_by_text(text_ids: np.ndarray, values: np.ndarray, n_texts: int) -> pa.Array:
    offsets = np.append(0, np.cumsum(np.bincount(text_ids, minlength=n_texts))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, values[np.argsort(text_ids, kind="stable")]
    )


def _mine_toxic_terms(examples: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    """Return the term hashes most associated with a high ``label``, by descending log-likelihood ratio."""
    base_rate = examples.agg(avg("label")).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return np.zeros(0, np.uint64)

    def extract_terms(texts: pa.Array):
        text_ids, terms = text_terms(texts)
        return [_group_by_text(text_ids, terms.view(np.int64), len(texts))]

    postings = annotate(examples, extract_terms, "terms array<long>").select(
        explode("terms").alias("term"), "label"
    )
    term_stats = postings.groupBy("term").agg(
        count("*").alias("n"), avg("label").alias("rate")
    )
    rate = col("rate")
    divergence = sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in ((rate, base_rate), (1 - rate, 1 - base_rate))
    )
    evidence = F.round(col("n") * divergence, 6)
    candidates = term_stats.filter(
        (rate > max(0.5, base_rate)) & (evidence >= settings.min_evidence)
    )
    top_terms = (
        candidates.orderBy(evidence.desc(), "term")
        .limit(settings.max_terms)
        .select("term")
        .collect()
    )
    return np.array([row.term for row in top_terms], np.int64).view(np.uint64)


def _fit_voter_weights(
    docs: DataFrame, doc_labels: DataFrame, ensemble: VoterEnsemble
) -> LabelModel:
    """Fit the label model to the vote patterns of all documents."""
    get_ensemble = share(docs.sparkSession, ensemble)
    doc_votes = annotate(
        docs.select("doc_id", "text"),
        lambda texts: [get_ensemble().vote(texts)],
        "pattern int",
    )
    labelled = doc_votes.drop("text").join(doc_labels, "doc_id", "left")
    histogram = (
        labelled.groupBy("pattern", F.round("label").alias("label")).count().toArrow()
    )
    patterns, labels, counts = map(
        np.array, histogram.sort_by([("pattern", "ascending"), ("label", "ascending")])
    )
    votes = ensemble.unpack(patterns)
    initial_probs = sigmoid(
        _NO_VOTE_LOG_ODDS + votes @ np.array([voter.hunch for voter in ensemble.voters])
    )
    return fit_label_model(votes, counts, labels, initial_probs)


def _fit_regression(
    examples: DataFrame, terms: HashTable, n_terms: int, variance: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its weights and intercept.

    Each example contributes to both classes, weighted by ``label`` and ``1 - label``.
    """
    n_examples = examples.count()
    if not n_examples or not n_terms:
        return np.zeros(n_terms), _NO_VOTE_LOG_ODDS

    def extract_features(texts: pa.Array):
        text_ids, hashes = text_terms(texts)
        index = terms.get(hashes)
        return [_group_by_text(text_ids[index >= 0], index[index >= 0], len(texts))]

    # Clip labels away from 0 and 1 to keep the intercept finite.
    prob = greatest(least("label", lit(1 - 1e-4)), lit(1e-4))
    targets = [
        struct(lit(y).alias("target"), weight.alias("weight"))
        for y, weight in enumerate((1 - prob, prob))
    ]
    term_ids = sort_array("present").cast("array<string>").alias("present")
    rows = annotate(examples, extract_features, "present array<int>").select(
        term_ids, inline(array(*targets))
    )
    aggregated = materialize(
        rows.groupBy("present", "target").agg(F.sum("weight").alias("weight")), "design"
    )
    vocabulary = [str(index) for index in range(n_terms)]
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "present", "features"
    ).transform(aggregated)
    regression = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        regParam=1 / (variance * n_examples),
        standardization=False,
        tol=1e-5,
    )
    model = regression.fit(vectors.coalesce(_FIT_PARTITIONS))
    return model.coefficients.toArray(), model.intercept
