import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.llm.hashing import HashTable
from tillwise.llm.words import Words

TEXTS = st.lists(st.text("aaab Z9.\n\x00é😀", max_size=60), min_size=1, max_size=5)


def assert_hashes_one_to_one(values: list, hashes: np.ndarray):
    assert (
        len(set(values))
        == len(set(hashes.tolist()))
        == len(set(zip(values, hashes.tolist(), strict=True)))
    )


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex(texts):
    words = Words.alphanumeric(pa.array(["sliced off", *texts])[1:])
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) for text in texts
    ]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings(np.arange(len(words.starts))) == sum(expected, [])
    assert_hashes_one_to_one(sum(expected, []), words.hashes())


@settings(deadline=None)
@given(TEXTS)
def test_shingles_do_not_cross_document_boundaries(texts):
    doc_indices, hashes = Words.between_spaces(pa.array(texts)).shingles(3)
    expected = [
        (doc_index, tuple(words[i : i + 3]))
        for doc_index, words in enumerate(map(str.split, texts))
        for i in range(max(len(words) - 2, bool(words)))
    ]
    assert doc_indices.tolist() == [doc_index for doc_index, _ in expected]
    assert_hashes_one_to_one([shingle for _, shingle in expected], hashes)


@settings(deadline=None)
@given(st.sets(st.integers(0, 40)))
def test_hash_table_handles_slot_collisions(stored_keys):
    keys = np.array(sorted(stored_keys), np.uint64)
    actual = HashTable(keys << 20, keys).get(np.arange(41, dtype=np.uint64) << 20)
    assert actual.tolist() == [key if key in stored_keys else -1 for key in range(41)]
