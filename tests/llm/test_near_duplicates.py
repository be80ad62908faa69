import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    corpus,
    documents,
    replace_random_words,
    generate_text,
)
from tillwise.llm import shingle_weights
from tillwise.llm.components import connected_components
from tillwise.llm.hashing import mix
from tillwise.llm.near_duplicates import (
    DedupSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tillwise.llm.weighted_minhash import WeightedMinHash


def brute_force_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def brute_force_classes(texts: list[str | None]) -> list[int]:
    def count_shingles(text: str) -> Counter:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    texts = [text or "" for text in texts]
    counts = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    prior = 1 + len(counts) / 100
    idf = {
        shingle: 1 + math.log((len(counts) + prior) / (n + prior))
        for shingle, n in doc_freq.items()
    }
    vectors = [
        Counter({shingle: n * idf[shingle] for shingle, n in counts[text].items()})
        for text in texts
    ]
    totals = [vector.total() for vector in vectors]

    def is_near_duplicate(a: int, b: int) -> bool:
        overlap = sum(
            min(vectors[a][key], vectors[b][key])
            for key in vectors[a].keys() & vectors[b].keys()
        )
        return (
            texts[a] == texts[b]
            or overlap >= 0.8 * (totals[a] + totals[b] - overlap) > 0
        )

    return brute_force_components(
        len(texts),
        (
            pair
            for pair in combinations(range(len(texts)), 2)
            if is_near_duplicate(*pair)
        ),
    )


def test_clusters_match_brute_force_across_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(shingle_weights, "BLOCK_BYTES", 50_000)
    edit_chain = [generate_text(1, 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    variants = [
        generate_text(2, 150),
        *[
            replace_random_words(generate_text(2, 150), seed, 1 + seed % 5)
            for seed in range(60)
        ],
    ]
    # Near-duplicate pairs that share LSH buckets with the variants above but are only moderately similar to them.
    paired_texts = [
        replace_random_words(
            replace_random_words(generate_text(2, 150), 100 + seed // 2, 4), seed, 1
        )
        for seed in range(20)
    ]
    long_text = generate_text(3, 20_000)
    other_texts = [
        long_text,
        replace_random_words(long_text, 0, 200),
        replace_random_words(long_text, 1, 900),
        "ONE, two!",
        "go " * 50,
        "go " * 55,
        "go " * 90,
    ]
    texts = [
        *edit_chain,
        *variants,
        *paired_texts,
        *other_texts,
        *EDGE_CASE_TEXTS,
        *[generate_text(seed) for seed in range(10, 40)],
        *[generate_text(10)] * 40,
    ]
    random.Random(0).shuffle(texts)

    rows = collect_sorted(
        near_duplicate_classes(corpus(spark, texts), DedupSettings(tile_shingles=4000))
    )
    expected = brute_force_classes(texts)
    assert [row.class_id for row in rows] == expected
    assert [row.kept for row in rows] == [
        class_id == i for i, class_id in enumerate(expected)
    ]
    assert len({expected[texts.index(text)] for text in edit_chain}) == 1
    assert 1 < len({expected[texts.index(text)] for text in variants}) < len(variants)


def test_keeps_one_row_per_cluster_and_rows_with_null_ids(spark):
    rows = [
        (7, generate_text(1)),
        (7, generate_text(1)),
        (9, generate_text(1)),
        (None, generate_text(1)),
        (3, None),
        (4, ""),
        (5, generate_text(2)),
    ]
    assert [
        row.doc_id
        for row in collect_sorted(drop_near_duplicates(documents(spark, rows)))
    ] == [None, 3, 5, 7]


@pytest.mark.parametrize("size", [40, 5000])
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(0)
    minhash = WeightedMinHash(bands=24, rows=5, seed=1)
    errors = []
    for trial in range(30):
        elements = mix(np.arange(trial * size, (trial + 1) * size, dtype=np.uint64))
        a, b = rng.uniform(0.5, 9, (2, size)).astype(np.float32)
        collision_rate = np.mean(
            minhash.samples(elements, a) == minhash.samples(elements[::-1], b[::-1])
        )
        errors.append(collision_rate - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.025


def test_connected_components_handles_paths_stars_and_cycles(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(99, leaf) for leaf in range(50, 99)],
        (45, 45),
        (46, 47),
        (47, 46),
    ]
    component_by_node = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert [
        component_by_node.get(node, node) for node in range(100)
    ] == brute_force_components(100, edges)
