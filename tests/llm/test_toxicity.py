import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import collect_sorted, corpus, generate_text
from tillwise.llm.label_model import fit_label_model
from tillwise.llm.toxicity import fit_toxicity_model, score_toxicity
from tillwise.llm.toxicity_voters import VOTERS, VoterEnsemble

# Synthetic test data: insults from the voter lexicons, and invented out-of-lexicon insults.
LEXICON_WORDS = "idiot moron loser pathetic scum trash".split()
OUT_OF_LEXICON_WORDS = "grulp snarv blerg zonk fripz".split()


def spiked(seed: int, *vocabularies: list[str]) -> str:
    rng = random.Random(seed)
    return " ".join(
        [
            generate_text(seed, 40),
            *[word for words in vocabularies for word in rng.sample(words, 2)],
        ]
    )


def test_label_model_recovers_accuracies_without_double_counting_correlated_voters():
    rng = np.random.default_rng(0)
    y_true = rng.random(60_000) < 0.2
    votes = rng.random((len(y_true), 4)) < np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.5], [0.02, 0.05, 0.03, 0.3]
    )
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(y_true)) < 0.01)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    initial_probs = 0.1 + 0.25 * patterns[:, :3].sum(axis=1)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), initial_probs
    )

    assert model.prevalence == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        [y_true[column == 1].mean() for column in votes.T], abs=0.07
    )
    assert model.correlations[3, 4] > 0.9 and abs(model.correlations[0, 3]) < 0.05
    assert model.parents[4] == 3 or model.parents[3] == 4
    assert model.posterior(np.array([[0, 0, 0, 1, 1]]))[0] < 0.05
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.93


def test_voter_dependency_does_not_flip_agreeing_votes_to_non_toxic():
    votes = np.arange(7)[:, None] >> np.arange(3) & 1
    counts = np.array([400, 11, 8, 24, 3, 24, 30])
    model = fit_label_model(
        votes,
        counts,
        np.full(7, np.nan),
        np.array([0.03, 0.62, 0.99])[votes.sum(axis=1)],
    )
    assert (model.posterior(votes) > 0.5).tolist() == votes.any(axis=1).tolist()


@pytest.mark.parametrize(
    "text, voter",
    # Synthetic test data.
    [
        ("What an IDIOT.", "stupidity"),
        ("Eres un Imbécil", "abuse_in_other_languages"),
        ("you are such a pain", "name_calling"),
        ("I will hurt you", "threat"),
        ("oh sh*t", "masked_word"),
        ("Thank you kindly", "courtesy"),
        ("an idiotproof scummy trashcan", None),
    ],
)
def test_only_expected_voter_matches(text, voter):
    ensemble = VoterEnsemble(VOTERS)
    votes = ensemble.unpack(ensemble.vote(pa.array(["", text, ""])))
    assert [VOTERS[i].name for i in np.flatnonzero(votes[1])] == (
        [voter] if voter else []
    )
    assert not votes[[0, 2]].any()


def test_classifier_generalizes_beyond_voters_without_labels(spark):
    texts = [
        (
            spiked(seed, LEXICON_WORDS, OUT_OF_LEXICON_WORDS)
            if seed % 5 == 0
            else generate_text(seed, 40)
        )
        for seed in range(500)
    ]
    model = fit_toxicity_model(corpus(spark, texts))
    holdout_texts = [
        generate_text(1000),
        None,
        "",
        spiked(1001, LEXICON_WORDS, OUT_OF_LEXICON_WORDS),
        generate_text(1002) + " " + " ".join(OUT_OF_LEXICON_WORDS),
    ]
    rows = collect_sorted(score_toxicity(corpus(spark, holdout_texts), model))
    assert [row.predicted for row in rows] == [0, 0, 0, 1, 1]
    assert rows[1].score == rows[2].score


def test_classifier_learns_out_of_lexicon_insults_from_partial_labels(spark):
    texts = [
        spiked(seed, OUT_OF_LEXICON_WORDS) if seed % 5 == 0 else generate_text(seed, 40)
        for seed in range(600)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [
        (0, 1),
        (300, None),
        (None, 1),
        (9999, 1),
    ]
    model = fit_toxicity_model(
        corpus(spark, texts), spark.createDataFrame(labels, "doc_id long, label int")
    )
    holdout_texts = [
        spiked(seed, OUT_OF_LEXICON_WORDS) if seed % 2 else generate_text(seed, 40)
        for seed in range(1000, 1040)
    ]
    holdout_texts += ["ka " * 300_000, "ka " * 300_000 + "grulp zonk"]
    assert [
        row.predicted
        for row in collect_sorted(score_toxicity(corpus(spark, holdout_texts), model))
    ] == [0, 1] * 21
