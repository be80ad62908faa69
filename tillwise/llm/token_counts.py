"""Exact token counts using a two-tier lookup of pre-token lengths, without a shuffle.

A word-level BPE encodes each pre-token independently, so a text's token count is the sum of its pre-tokens'
encoded lengths. The first tier is a broadcast hash table of frequent pre-tokens. The second is a cache in each
Python worker that calls the tokenizer on a miss. Both tiers affect only performance, never the counts.
"""

from __future__ import annotations

import json
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillwise.llm.columns import annotate, cache_per_worker, row_slices, text_or_empty
from tillwise.llm.hashing import HashTable
from tillwise.llm.words import Words

# The pre-token pattern of CLIP-style vocabularies: contractions, letter runs, single digits, other runs.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Number of partitions that contribute candidate pre-tokens to each shard of the lookup table.
_CANDIDATE_PARTITIONS = 4


def _safe_split_pairs(tokenizer_config: dict) -> np.ndarray:
    """Return a mask of the ASCII byte pairs that always have a pre-token boundary between them.

    Anything left unsplit, such as contractions and special tokens, is split by the tokenizer itself.
    """
    steps = (tokenizer_config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if steps[0].get("pattern") != {"Regex": WORD_PATTERN}:
        raise ValueError(
            "Counting by pre-token needs a tokenizer that splits by WORD_PATTERN and drops white space."
        )
    letters, digits, punct = (
        list(chars.encode())
        for chars in (string.ascii_letters, string.digits, string.punctuation)
    )
    split_pairs = np.zeros((256, 256), bool)
    for left, right in ((letters, punct), (digits, letters + digits + punct)):
        split_pairs[np.ix_(left, right)] = split_pairs[np.ix_(right, left)] = True
    split_pairs[ord("'"), letters] = False
    for token in tokenizer_config["added_tokens"]:
        for left, right in pairwise(token["content"].encode()):
            split_pairs[left, right] = False
    return split_pairs


class _TokenCounter:
    """Per-worker token counter backed by the broadcast table and a local cache that is cleared when full."""

    def __init__(
        self,
        tokenizer_json: str,
        split_pairs: np.ndarray,
        lookup_table: HashTable | None,
        cache_size: int,
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = split_pairs
        self._frequent = lookup_table
        self._cache_size = cache_size
        self._cache: dict[int, int] = {}

    def pre_tokens(self, texts: pa.Array) -> Words:
        return Words.between_spaces(texts, self._cuts)

    def encoded_lengths(self, pre_tokens: Iterable[str]) -> list[int]:
        """Return the token count of each pre-token.

        Runs of lower-case ASCII letters need no normalising and go straight to the BPE model, which is four
        times as fast.
        """
        tokenize = self._tokenizer.model.tokenize
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return [
            len(encode(word) if word.strip(string.ascii_lowercase) else tokenize(word))
            for word in pre_tokens
        ]

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte count and token count of each text."""
        words = self.pre_tokens(texts)
        hashes = words.hashes()
        lengths = self._frequent.get(hashes)
        table_misses = np.flatnonzero(lengths < 0)
        keys, first_index, inverse = np.unique(
            hashes[table_misses], return_index=True, return_inverse=True
        )
        if len(self._cache) > self._cache_size:
            self._cache.clear()
        cached = np.array([self._cache.get(key, -1) for key in keys.tolist()], np.int32)
        cache_misses = np.flatnonzero(cached < 0)
        cached[cache_misses] = self.encoded_lengths(
            words.strings(table_misses[first_index[cache_misses]])
        )
        self._cache.update(
            zip(keys[cache_misses].tolist(), cached[cache_misses].tolist())
        )
        lengths[table_misses] = cached[inverse]
        return np.diff(words.offsets), np.diff(
            np.append(0, np.cumsum(lengths, dtype=np.int64))[words.first]
        )


def _shared_counter(
    docs: DataFrame,
    tokenizer_file: Path | str,
    lookup_table: HashTable | None,
    cache_size: int,
):
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    return cache_per_worker(
        docs.sparkSession,
        _TokenCounter,
        tokenizer_json,
        _safe_split_pairs(json.loads(tokenizer_json)),
        lookup_table,
        cache_size,
    )


def frequent_lengths(
    docs: DataFrame, tokenizer_file: Path | str, capacity: int = 1 << 17
) -> HashTable:
    """Build a lookup table of encoded lengths for at most ``capacity`` frequent pre-tokens.

    Globally frequent pre-tokens are also frequent in most partitions, so each task counts only one shard of the
    hash space and emits its most frequent entries. This avoids a shuffle and any aggregation across tasks. The
    table can be reused for similar corpora.
    """
    get_counter = _shared_counter(docs, tokenizer_file, None, 0)
    texts = docs.select(text_or_empty().alias("text"))
    n_shards = max(
        1, min(texts.rdd.getNumPartitions() // _CANDIDATE_PARTITIONS, capacity)
    )
    shard_capacity = capacity // n_shards

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId() % n_shards
        frequencies: Counter[tuple[int, str]] = Counter()
        for batch in batches:
            for rows in row_slices(batch["text"]):
                words = get_counter().pre_tokens(batch["text"][rows])
                hashes = words.hashes()
                in_shard = np.flatnonzero((hashes >> 32) % n_shards == shard_id)
                keys, first_index, counts = np.unique(
                    hashes[in_shard].view(np.int64),
                    return_index=True,
                    return_counts=True,
                )
                frequencies.update(
                    dict(
                        zip(
                            zip(keys.tolist(), words.strings(in_shard[first_index])),
                            counts.tolist(),
                        )
                    )
                )
                if len(frequencies) > 2 * capacity:
                    frequencies = Counter(dict(frequencies.most_common(capacity)))
        if top_entries := [
            entry
            for entry, count in frequencies.most_common(shard_capacity)
            if count > 1
        ]:
            keys, pre_tokens = zip(*top_entries)
            lengths = get_counter().encoded_lengths(pre_tokens)
            yield pa.record_batch(
                {
                    "key": pa.array(keys, pa.int64()),
                    "length": pa.array(lengths, pa.int32()),
                }
            )

    candidates = texts.mapInArrow(find_candidates, "key long, length int").toArrow()
    keys, first_index = np.unique(candidates["key"].to_numpy(), return_index=True)
    return HashTable(keys.view(np.uint64), candidates["length"].to_numpy()[first_index])


def count_tokens(
    docs: DataFrame,
    tokenizer_file: Path | str,
    lookup_table: HashTable | None = None,
    cache_size: int = 1 << 19,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, without padding, truncation or added special tokens.

    ``lookup_table`` must come from ``frequent_lengths`` with the same tokenizer; by default it is built from
    ``docs``. A special token appearing in the text counts as one token. Null or empty text gets 0 for both counts.
    All rows are preserved, including duplicates, and existing columns with these names are overwritten.
    """
    get_counter = _shared_counter(
        docs,
        tokenizer_file,
        lookup_table or frequent_lengths(docs, tokenizer_file),
        cache_size,
    )
    return annotate(
        docs, lambda texts: get_counter().count(texts), "n_bytes long, n_tokens long"
    )
