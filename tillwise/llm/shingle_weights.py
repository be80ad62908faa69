"""Corpus-wide TF-IDF weights for shingles, shuffling about four bytes per shingle.

Distinct texts are hash-partitioned into blocks, and shingle hashes into the same number of ranges. Each block
sends each range one packed request row with its distinct shingles in that range. The range sums the counts and
returns document frequencies in the same order. Even a very common shingle is therefore shuffled only once per
block, and no vocabulary is broadcast.

Within a range, a shingle is identified by another 32 bits of its hash. The number of ranges grows with the
corpus, so at any size about one shingle in 5,000 collides with another, which slightly lowers its weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from tillwise.llm.words import Words

BLOCK_BYTES = 1 << 22


@dataclass(frozen=True)
class WeightedText:
    """A text with its distinct shingles in ascending order, their weights, and a mask of those found in other texts."""

    text: pa.StringScalar
    shingles: np.ndarray
    weights: np.ndarray
    is_shared: np.ndarray


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF weighting for a corpus of ``n_texts`` distinct texts totalling ``n_bytes``."""

    n_texts: int
    n_bytes: int
    shingle_words: int
    smoothing: float

    @property
    def n_blocks(self) -> int:
        return self.n_bytes // BLOCK_BYTES + 1

    def idf(self, frequencies: np.ndarray) -> np.ndarray:
        prior = 1 + self.smoothing * self.n_texts
        return 1 + np.log((self.n_texts + prior) / (frequencies + prior))

    def apply(
        self,
        texts: DataFrame,
        func: Callable[[Iterator[WeightedText]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Compute weights once per distinct non-null ``text`` and return the result of ``func`` on each block."""
        n_blocks = self.n_blocks
        block_id = pmod(xxhash64("text"), lit(n_blocks)).alias("block")
        # Deduplicate map-side, before the shuffle. Each block holds a bounded portion of the distinct texts.
        distinct_texts = texts.groupBy(block_id).agg(collect_set("text").alias("texts"))
        blocks = distinct_texts.select("block", explode("texts").alias("text")).groupBy(
            "block"
        )
        requests = blocks.applyInArrow(
            lambda rows: self._ask(rows, n_blocks),
            "block long, hash_range long, tags array<int>, counts array<int>",
        )
        responses = requests.groupBy("hash_range").applyInArrow(
            _lookup_document_frequencies,
            "block long, hash_range long, frequencies array<float>",
        )
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            lambda rows, block_responses: func(self._weigh(rows, block_responses)),
            schema,
        )

    def _postings(
        self, block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's sorted distinct shingles, then the text index, shingle index and count of each posting."""
        texts = pc.utf8_lower(block["text"].combine_chunks())
        text_ids, hashes = Words.alphanumeric(texts).shingles(self.shingle_words)
        shingles, index = np.unique(hashes, return_inverse=True)
        pairs, counts = np.unique(text_ids << 32 | index, return_counts=True)
        return shingles, pairs >> 32, pairs & 0xFFFFFFFF, counts

    def _ask(self, block: pa.Table, n_ranges: int) -> pa.Table:
        shingles, _, index, _ = self._postings(block)
        ranges, sizes = np.unique(
            (shingles >> 32) * np.uint64(n_ranges) >> 32, return_counts=True
        )
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        return pa.table(
            {
                "block": np.full(len(ranges), block["block"][0].as_py()),
                "hash_range": ranges.view(np.int64),
                "tags": pa.ListArray.from_arrays(offsets, shingles.astype(np.int32)),
                "counts": pa.ListArray.from_arrays(
                    offsets, np.bincount(index).astype(np.int32)
                ),
            }
        )

    def _weigh(self, block: pa.Table, answers: pa.Table) -> Iterator[WeightedText]:
        if not answers.num_rows:
            return
        shingles, text_ids, index, counts = self._postings(block)
        frequencies = pc.list_flatten(
            answers.sort_by("hash_range")["frequencies"]
        ).to_numpy()[index]
        shingles = shingles[index]
        weights = (counts * self.idf(frequencies)).astype(np.float32)
        offsets = np.searchsorted(text_ids, np.arange(block.num_rows + 1)).tolist()
        for text, start, end in zip(block["text"], offsets, offsets[1:]):
            if end > start:
                yield WeightedText(
                    text,
                    shingles[start:end],
                    weights[start:end],
                    frequencies[start:end] > 1,
                )


def _lookup_document_frequencies(questions: pa.Table) -> pa.Table:
    """Return the document frequency of each requested shingle."""
    tags = questions["tags"].combine_chunks()
    _, index = np.unique(tags.flatten().to_numpy(), return_inverse=True)
    totals = np.bincount(index, pc.list_flatten(questions["counts"]).to_numpy()).astype(
        np.float32
    )
    frequencies = pa.ListArray.from_arrays(
        pc.subtract(tags.offsets, tags.offsets[0]), totals[index]
    )
    return questions.select(["block", "hash_range"]).append_column(
        "frequencies", frequencies
    )
