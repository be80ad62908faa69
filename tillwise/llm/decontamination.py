"""Detect and remove benchmark contamination by streaming texts through a suffix automaton of the benchmark items.

A match counts if it reaches the minimum length or covers an entire item. Words are runs of ASCII letters, digits
and non-ASCII characters, with A to Z lowercased. The corpus is never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tillwise.llm.columns import annotate, bind, cache_per_worker
from tillwise.llm.hashing import HashTable
from tillwise.llm.suffix_automaton import SuffixAutomaton
from tillwise.llm.words import Words
from tillwise.sources.storage import materialize

_SPAN = "struct<first_word: int, end_word: int, first_byte: int, end_byte: int>"
_MATCHES = f"n_words long, spans array<{_SPAN}>, item_ids array<string>"


@dataclass(frozen=True)
class ContaminationLimits:
    """A text is contaminated if at least ``coverage_percent`` of its words are in matches of ``window_words``.

    ``shard_bytes`` limits the item text in one broadcast automaton. A larger benchmark is split into
    shards, each of which requires a pass over the corpus. Sharding does not affect the result.
    """

    window_words: int = 13
    coverage_percent: int = 5
    shard_bytes: int = 1 << 21


class _Matcher:
    """Suffix automaton and vocabulary for one shard of benchmark items."""

    def __init__(self, item_ids: list[str | None], texts: list[str], window_words: int):
        words = Words.alphanumeric(pa.array(texts, pa.string()))
        vocabulary, word_ids = np.unique(words.hashes(), return_inverse=True)
        self._item_ids = item_ids
        self._vocabulary = HashTable(vocabulary, np.arange(len(vocabulary)))
        self._automaton = SuffixAutomaton(
            [word_ids[a:b].tolist() for a, b in pairwise(words.first)], window_words
        )
        self._shortest = words.counts[words.counts > 0].min(initial=window_words)

    def match(self, texts: pa.Array) -> tuple[np.ndarray, list, list]:
        """Return the word count, maximal matching spans and matched item ids for each text."""
        words = Words.alphanumeric(texts)
        word_ids = self._vocabulary.get(words.hashes())
        ranges = defaultdict(list)
        states = defaultdict(set)
        for text_idx, run_start, run_end in self._known_runs(words, word_ids):
            for start, end, state in self._automaton.windows(
                word_ids[run_start:run_end].tolist()
            ):
                start += run_start
                while ranges[text_idx] and ranges[text_idx][-1][1] >= start:
                    start = min(start, ranges[text_idx].pop()[0])
                ranges[text_idx].append((start, run_start + end))
                states[text_idx].add(state)
        spans = [[] for _ in range(len(texts))]
        item_ids = [[] for _ in range(len(texts))]
        for text_idx, matches in ranges.items():
            word_offset, byte_offset = words.first[text_idx], words.offsets[text_idx]
            spans[text_idx] = [
                (
                    a - word_offset,
                    b - word_offset,
                    words.starts[a] - byte_offset,
                    words.ends[b - 1] - byte_offset,
                )
                for a, b in matches
            ]
            items = set().union(
                *[self._automaton.items_of[state] for state in states[text_idx]]
            )
            item_ids[text_idx] = sorted(
                {self._item_ids[item] for item in items} - {None}
            )
        return words.counts, spans, item_ids

    def _known_runs(
        self, words: Words, word_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Find in-vocabulary runs long enough to match, since an out-of-vocabulary word resets the automaton."""
        is_boundary = np.ones(len(word_ids) + 1, bool)
        is_boundary[1:-1] = np.diff(word_ids >= 0)
        is_boundary[words.first] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(
            (np.diff(boundaries) >= self._shortest) & (word_ids[boundaries[:-1]] >= 0)
        )
        text_indices = np.searchsorted(words.first, boundaries[runs], side="right") - 1
        return zip(
            text_indices.tolist(),
            boundaries[runs].tolist(),
            boundaries[runs + 1].tolist(),
        )


def _shard_items(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively hash-partition the items until each shard fits in ``max_bytes`` or holds a single item."""
    n_items, n_bytes = items.agg(
        count("*"), F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()
    if n_items <= 1 or n_bytes <= max_bytes:
        yield from [items] if n_items or not depth else []
        return
    n_shards = min(n_items, int(1.25 * n_bytes / max_bytes) + 1)
    shard_key = pmod(xxhash64(lit(depth), "item_id", "text"), lit(n_shards))
    for shard_id in range(n_shards):
        yield from _shard_items(
            items.filter(shard_key == shard_id), max_bytes, depth + 1
        )


def _with_matches(docs: DataFrame, shard: DataFrame, window_words: int) -> DataFrame:
    items = shard.toArrow().to_pydict()
    get_matcher = cache_per_worker(
        docs.sparkSession, _Matcher, items["item_id"], items["text"], window_words
    )
    return annotate(docs, lambda texts: get_matcher().match(texts), _MATCHES)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def add_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last
        for field in ("end_word", "end_byte"):
            extended = extended.withField(field, greatest(last[field], span[field]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(last["end_word"] >= span["first_word"], merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), array().cast(f"array<{_SPAN}>"), add_span)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Match full texts against benchmark items (``item_id``, ``text``) and add the results as columns.

    Adds ``n_words``; ``spans``, the maximal matches as half-open word and UTF-8 byte ranges; ``n_hit``, the number of
    matched words; ``item_ids``, distinct and sorted as strings; and ``contaminated``, true at or above the coverage
    threshold. A null or empty text or item has no words and matches nothing. All items that share a matched window
    are listed; an item with a null id still matches but is omitted from ``item_ids``. All rows are preserved,
    including duplicates, and existing columns with these names are replaced.
    """
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .dropna(subset="text")
        .distinct()
    )
    first_shard, *remaining_shards = _shard_items(
        materialize(items, "items"), limits.shard_bytes
    )
    annotated = _with_matches(docs, first_shard, limits.window_words)
    for shard in remaining_shards:
        # Materialize between passes so that each worker holds only one automaton at a time.
        previous = materialize(annotated, "matches").select(
            struct("*").alias("earlier"), "text"
        )
        merged = col("earlier").withField(
            "spans", _merge_spans(concat("earlier.spans", "spans"))
        )
        merged = merged.withField(
            "item_ids", sort_array(array_union("earlier.item_ids", "item_ids"))
        )
        annotated = (
            _with_matches(previous, shard, limits.window_words)
            .select(merged.alias("both"))
            .select("both.*")
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= limits.coverage_percent * col("n_words")
    )
    return annotated.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def text_without_spans() -> Column:
    """Return ``text`` with the byte ranges in ``spans`` removed and the surrounding text unchanged."""
    spans = col("spans")

    def remove_spans(text_bytes: Column) -> Column:
        def get_unmatched_segment(index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end_byte"], lit(0))
            end = coalesce(get(spans, index)["first_byte"], length(text_bytes))
            return substring(text_bytes, start + 1, end - start).cast("string")

        return array_join(
            transform(sequence(lit(0), size(spans)), get_unmatched_segment), ""
        )

    return when(
        size(spans) > 0, bind(col("text").cast("binary"), remove_spans)
    ).otherwise(col("text"))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Drop contaminated rows and remove matching spans from the remaining texts.

    If present, ``n_chars`` is recomputed for modified texts. All other columns are unchanged.
    """
    annotated = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, limits
    )
    cleaned = col("row").withField("text", text_without_spans())
    if "n_chars" in docs.columns:
        new_length = length(text_without_spans()).cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withField(
            "n_chars", when(size("spans") > 0, new_length).otherwise(col("row.n_chars"))
        )
    return (
        annotated.filter(~col("contaminated"))
        .select(cleaned.alias("row"))
        .select("row.*")
    )
