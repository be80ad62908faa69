import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_TEXTS, collect_sorted, corpus, generate_text
from tillwise.llm.hashing import HashTable
from tillwise.llm.queries import WORD_VOCABULARY
from tillwise.llm.token_counts import count_tokens, frequent_lengths
from tillwise.llm.vocabularies import vocabulary_file
from tillwise.llm.words import Words

FRAGMENTS = [
    *[
        "'",
        "'",
        "s",
        "S",
        "re",
        "ll",
        "the",
        "Word",
        " ",
        " ",
        "\n",
        "\xa0",
        "\x1c",
        "\x00",
        "1",
        "42",
        "!",
        ".",
        "=",
    ],
    *[
        "<",
        "|",
        ">",
        "<|endoftext|>",
        "<|startoftext|>",
        "́",
        "̸",
        "İ",
        "Σ",
        "ß",
        "한",
        "ᅡ",
        "😀",
        "٣",
    ],
]


@pytest.mark.parametrize("capacity, cache_size", [(1 << 17, 1 << 19), (8, 1)])
def test_counts_match_tokenizer_regardless_of_lookup_and_cache_size(
    spark, capacity, cache_size
):
    vocab_path = vocabulary_file(WORD_VOCABULARY)
    random_texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=40)) for seed in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 30_000),
        generate_text(1, 30_000),
        "ab" * 5000,
    ]
    docs = corpus(spark, texts, 9)
    tokenizer = Tokenizer.from_file(str(vocab_path))
    rows = collect_sorted(
        count_tokens(
            docs, vocab_path, frequent_lengths(docs, vocab_path, capacity), cache_size
        )
    )
    assert [row.n_tokens for row in rows] == [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_lookup_table_contains_most_frequent_pre_tokens(spark):
    docs = corpus(spark, ["the the the the zzqzz zzqzz zzqzz cat cat dog"], 1)
    lookup_table = frequent_lengths(docs, vocabulary_file(WORD_VOCABULARY), capacity=2)
    in_vocab_length, out_of_vocab_length, *rare_lengths = lookup_table.get(
        Words.between_spaces(pa.array(["the zzqzz cat dog"])).hashes()
    )
    assert (in_vocab_length, out_of_vocab_length > 1, rare_lengths) == (
        1,
        True,
        [-1, -1],
    )


def test_count_tokens_does_not_shuffle(spark):
    docs = spark.range(4).selectExpr("id AS doc_id", "'some text' AS text")
    counts_df = count_tokens(
        docs,
        vocabulary_file(WORD_VOCABULARY),
        HashTable(np.zeros(0, np.uint64), np.zeros(0)),
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_rejects_tokenizer_that_preserves_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        count_tokens(corpus(spark, ["text"]), vocabulary_file("byte_bpe_50k.json"))
