import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.made_up import EDGE_CASE_TEXTS, collect_sorted, corpus, generate_text
from tillwise.llm.decontamination import (
    ContaminationLimits,
    decontaminate,
    find_contamination,
)
from tillwise.llm.suffix_automaton import SuffixAutomaton

RUNS = st.lists(st.integers(0, 2), max_size=12)
# Synthetic benchmark item.
QUESTION = " ".join(f"q{i}" for i in range(30))


def find_occurrences(
    items: list[list], words: list, window_size: int
) -> set[tuple[int, int, int]]:
    """Return ``(start, end, item_index)`` for every occurrence of an item's n-grams in ``words``."""
    matches = set()
    for item_index, item in enumerate(items):
        width = min(len(item), window_size)
        ngrams = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1) if width
        }
        matches |= {
            (i, i + width, item_index)
            for i in range(len(words))
            if tuple(words[i : i + width]) in ngrams
        }
    return matches


def brute_force(text: str | None, items: list[tuple]) -> tuple:
    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (raw_text or "").encode().lower().decode(),
        )

    words = tokenize(text)
    matches = find_occurrences(
        [tokenize(item_text) for _, item_text in items], words, 13
    )
    n_hit = len(
        {position for start, end, _ in matches for position in range(start, end)}
    )
    item_ids = sorted(
        {
            str(items[item_index][0])
            for _, _, item_index in matches
            if items[item_index][0] is not None
        }
    )
    return len(words), n_hit, item_ids, n_hit > 0 and 20 * n_hit >= len(words)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(RUNS, max_size=5),
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 5),
)
def test_suffix_automaton_finds_all_ngram_matches(items, words, window_size):
    automaton = SuffixAutomaton(items, window_size)
    matches = {
        (start, end, item)
        for start, end, state in automaton.windows(words)
        for item in automaton.items_of[state]
    }
    assert matches == find_occurrences(items, words, window_size)


@pytest.mark.parametrize("shard_bytes", [1 << 21, 300])
def test_contamination_matches_brute_force_regardless_of_shard_size(spark, shard_bytes):
    items = [
        (10, QUESTION),
        (9, QUESTION[20:] + " tail end"),
        (9, "Short É-item"),
        (None, "no id"),
    ]
    items += [(3, None), (4, "?"), (10, QUESTION), (5, generate_text(5, 20))]
    fragments = [
        *[item_text for _, item_text in items if item_text],
        QUESTION[:41],
        QUESTION[:37],
        QUESTION.upper(),
        "short é item",
        "x",
    ]
    texts = [
        ", ".join(random.Random(seed).choices(fragments, k=3))
        + " "
        + generate_text(seed, 9 * seed)
        for seed in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        QUESTION[:41] + " z" * 247,
        QUESTION[:41] + " z" * 248,
        generate_text(1, 50_000) + " " + QUESTION,
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    rows = collect_sorted(
        find_contamination(
            corpus(spark, texts),
            benchmark_df,
            ContaminationLimits(shard_bytes=shard_bytes),
        )
    )
    actual = [(row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in rows]
    assert actual == [brute_force(text, items) for text in texts]
    assert [row.contaminated for row in rows[-3:]] == [True, False, False]


def test_matches_do_not_cross_document_boundaries(spark):
    benchmark_df = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert {
        row.n_hit
        for row in find_contamination(
            corpus(spark, ["b a"] * 4, 1), benchmark_df
        ).collect()
    } == {0}


def test_drops_contaminated_rows_and_removes_matches_below_threshold(spark):
    filler = "é😀 " + generate_text(1, 1000)
    texts = [QUESTION, f"{filler} ({QUESTION}) {filler} {QUESTION}", filler, None]
    docs = corpus(spark, texts).withColumns({"n_chars": lit(-1), "spans": lit("mine")})
    rows = collect_sorted(
        decontaminate(
            docs, spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
        )
    )
    cleaned_text = f"{filler} () {filler} "
    assert list(map(tuple, rows)) == [
        (1, cleaned_text, len(cleaned_text), "mine"),
        (2, filler, -1, "mine"),
        (3, None, -1, "mine"),
    ]
