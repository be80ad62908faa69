import base64
import random
from itertools import accumulate

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    corpus,
    documents,
    generate_text,
)
from tillwise.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairEncoding,
    find_stable_boundaries,
)
from tillwise.llm.queries import BYTE_VOCABULARY
from tillwise.llm.vocabularies import vocabulary_file

FRAGMENTS = [
    "'",
    "s",
    "re",
    "l",
    "r",
    "a",
    " ",
    " ",
    "\n",
    "\xa0",
    "\u2003",
    "\x1c",
    "1",
    "!",
    "é",
    "😀",
]


def reference_encoding() -> tiktoken.Encoding:
    lines = vocabulary_file(BYTE_VOCABULARY).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding(spark):
    return BytePairEncoding(spark, vocabulary_file(BYTE_VOCABULARY))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    st.integers(0, 12),
    st.integers(0, 30),
)
def test_stable_chunk_boundaries_are_subset_of_full_text_boundaries(text, start, size):
    full_text_boundaries = set(accumulate(map(len, regex.findall(SPLIT_PATTERN, text))))
    assert {
        start + end for end in find_stable_boundaries(text[start : start + size])
    } <= full_text_boundaries


@pytest.mark.parametrize("chunk, overlap", [(7, 7), (24, 10), (1 << 15, 256)])
def test_chunked_encoding_matches_reference_and_round_trips(
    spark, encoding, chunk, overlap
):
    random_texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=150)) for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 12_000),
        "a" * 300 + " b",
        " " * 300 + "b",
        "x" * chunk,
        "y " * chunk,
    ]
    encoded_df = encoding.encode(corpus(spark, texts), chunk, overlap)
    rows = collect_sorted(encoded_df.withColumn("decoded", encoding.decode("ids")))
    reference = reference_encoding()
    assert [row.ids for row in rows] == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert [bytes(row.decoded) for row in rows] == [
        (text or "").encode() for text in texts
    ]


def test_token_ids_are_computed_once_when_referenced_multiple_times(spark, encoding):
    result_df = (
        encoding.encode(corpus(spark, ["text"]))
        .filter("size(ids) > 0")
        .withColumn("raw", encoding.decode("ids"))
    )
    plan = result_df._jdf.queryExecution().sparkPlan().toString()
    # One call for single-chunk texts and one for the pieces of multi-chunk texts.
    assert plan.count("encode_pieces(") == 2


def test_million_character_whitespace_run_round_trips(spark, encoding):
    texts = ["a" + " " * 1_100_000 + "b"]
    decoded_df = encoding.encode(corpus(spark, texts)).select(
        encoding.decode("ids").cast("string")
    )
    assert decoded_df.first()[0] == texts[0]


def test_rows_with_duplicate_or_null_doc_ids_round_trip(spark, encoding):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(2)),
        (None, generate_text(3)),
        (None, generate_text(4)),
    ]
    encoded_df = encoding.encode(documents(spark, rows), 64, 16)
    decoded_rows = encoded_df.select(
        "doc_id", encoding.decode("ids").cast("string")
    ).collect()
    assert sorted(map(tuple, decoded_rows), key=repr) == sorted(rows, key=repr)


def test_decode_returns_raw_bytes_and_preserves_nulls(spark, encoding):
    partial_ids = reference_encoding().encode_ordinary("😀")[:1]
    ids_df = spark.createDataFrame(
        [(0, partial_ids), (1, None), (2, []), (3, [None])],
        "doc_id long, ids array<int>",
    )
    partial_bytes, *others = [
        row.raw
        for row in collect_sorted(ids_df.withColumn("raw", encoding.decode("ids")))
    ]
    assert "😀".encode().startswith(partial_bytes) and len(partial_bytes) < 4
    assert others == [None, b"", None]
