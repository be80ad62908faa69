import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    corpus,
    generate_text,
)
from tillwise.llm.language_id import fit_language_model, identify_language

TRAINING = [
    (lang, generate_text(seed, 80, lang)) for lang in SYLLABLES for seed in range(8)
]


def fit(spark, rows, **options):
    return fit_language_model(
        spark.createDataFrame(rows, "lang string, text string"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, [*TRAINING, (None, "no language"), ("dd", None), ("ee", "")])


def contexts_and_symbols(text: str, order: int = 3):
    data = b"\xff" * order + text.encode()
    return [
        ([data[i - k : i] for k in range(order, -1, -1)], data[i])
        for i in range(order, len(data))
    ]


def brute_force_bits(training_texts: list[str], text: str) -> float:
    context_counts = defaultdict(Counter)
    for contexts, symbol in (
        pair
        for training_text in training_texts
        for pair in contexts_and_symbols(training_text)
    ):
        for context in contexts:
            context_counts[context][symbol] += 1
    bits = 0.0
    for contexts, symbol in contexts_and_symbols(text):
        excluded_symbols = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for other, n in counts.items() if other not in excluded_symbols
            ) + len(counts)
            bits += math.log2(total / (counts[symbol] or len(counts)))
            if counts[symbol]:
                break
            excluded_symbols |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded_symbols))
    return bits


def test_code_lengths_match_brute_force(model):
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(50, 60, "bb")]
    training_sets = [
        [text for label, text in TRAINING if label == lang]
        for lang in sorted(SYLLABLES)
    ]
    expected = [
        [brute_force_bits(training_texts, text) for training_texts in training_sets]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_pruned_model_respects_max_grams_and_probabilities_sum_to_one(spark):
    pruned_model = fit(spark, TRAINING, max_grams=1200)
    assert (
        sum(
            len(level.grams)
            for tree in pruned_model.trees.values()
            for level in tree._levels
        )
        <= 1200
    )
    for context in (b" ka", b"the", b"zzz", b"\xff\xff\xff"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(-pruned_model.trees["aa"].bits(ngrams)).sum() == pytest.approx(1)


def test_identifies_language_of_unseen_documents_using_full_text(spark, model):
    examples = [
        (lang, generate_text(seed, 12, lang))
        for lang in SYLLABLES
        for seed in range(100, 110)
    ]
    examples.append(
        ("cc", generate_text(1, 5000, "aa") + generate_text(1, 400_000, "cc"))
    )
    rows = collect_sorted(
        identify_language(corpus(spark, [text for _, text in examples]), model).drop(
            "text"
        )
    )
    assert [row.lang_pred for row in rows] == [lang for lang, _ in examples]
    assert all(0.99 < row.score <= 1 for row in rows)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = collect_sorted(
        identify_language(corpus(spark, [None, "", " 12 !?", "😀", "語"]), model)
    )
    assert [(row.lang_pred, row.score, row.bits_per_byte) for row in rows[:4]] == [
        ("und", 0, None)
    ] * 4
    assert rows[4].lang_pred in SYLLABLES


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit(spark, [("y", generate_text(1)), ("x", generate_text(1))])
    row = identify_language(corpus(spark, [generate_text(2)]), tied_model).first()
    assert (row.lang_pred, row.score) == ("x", 0.5)
