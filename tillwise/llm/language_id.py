"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A text is assigned to the language whose tree encodes it in the
fewest bits, using escape method C with exclusion (Moffat, 1990). Counts are not updated during encoding,
so a byte's cost depends only on its context and each distinct n-gram is scored once per batch.

An n-gram is packed into an integer whose lowest byte is the symbol and whose higher bytes are its context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tillwise.llm.columns import annotate, row_slices, share
from tillwise.llm.hashing import LANE, read_lanes
from tillwise.llm.words import utf8_bytes
from tillwise.sources.storage import materialize, scratch_scope

UNDETERMINED = "und"
# Pads the context at the start of a text; this byte never occurs in UTF-8.
_PADDING_BYTE = 0xFF


def _suffix_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, and the text offsets."""
    data, offsets = utf8_bytes(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], order), _PADDING_BYTE)
    windows = read_lanes(padded, ">u8")[: max(len(padded) - order, 0)] >> 8 * (
        LANE - order - 1
    )
    return windows[padded[order:] != _PADDING_BYTE].view(np.int64), offsets


def _search_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index in the sorted ``keys``, and a mask of the values that were found."""
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return indices, keys[indices] == values


class _ContextLevel:
    """Contexts of a single order. ``excluded`` is the total count of a context's symbols in its suffix context."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, lower_level: _ContextLevel | None
    ):
        self.order = lower_level.order + 1 if lower_level else 0
        self.grams, self.counts = ngrams, counts
        self.contexts, starts, self.escapes = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(counts, starts)
        suffix_counts = np.ones_like(counts)
        if lower_level:
            suffix_counts = lower_level.counts[
                np.searchsorted(
                    lower_level.grams, ngrams & _suffix_mask(lower_level.order)
                )
            ]
        self.excluded = np.add.reduceat(suffix_counts, starts)


class ContextTree:
    """N-gram counts for one language, built from a table with columns ``order``, ``gram`` and ``n``."""

    def __init__(self, counts: pa.Table):
        self._levels: list[_ContextLevel] = []
        for order in sorted(pc.unique(counts["order"]).to_pylist()):
            rows = counts.filter(pc.field("order") == order).sort_by("gram")
            lower_level = self._levels[-1] if self._levels else None
            self._levels.append(
                _ContextLevel(
                    rows["gram"].to_numpy(), rows["n"].to_numpy(), lower_level
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's symbol, including escapes. Unseen bytes use a uniform distribution."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        pending = np.ones(len(ngrams), bool)
        for level in reversed(self._levels):
            rows = np.flatnonzero(pending)
            suffixes = ngrams[rows] & _suffix_mask(level.order)
            context_idx, has_context = _search_sorted(level.contexts, suffixes >> 8)
            rows = rows[has_context]
            context_idx = context_idx[has_context]
            ngram_idx, has_symbol = _search_sorted(level.grams, suffixes[has_context])
            denominator = (
                level.totals[context_idx] - excluded[rows] + level.escapes[context_idx]
            )
            bits[rows] += np.log2(
                denominator
                / np.where(
                    has_symbol, level.counts[ngram_idx], level.escapes[context_idx]
                )
            )
            excluded[rows], pending[rows] = level.excluded[context_idx], ~has_symbol
        bits[pending] += np.log2(256 - excluded[pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pc.dictionary_encode(pa.array(ngrams))
        distinct_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        lengths = np.zeros((len(texts), len(self.trees)))
        non_empty = np.flatnonzero(np.diff(offsets))
        for column, tree in enumerate(self.trees.values()):
            lengths[non_empty, column] = np.add.reduceat(
                tree.bits(distinct_ngrams)[indices], offsets[non_empty]
            )
        return lengths


def fit_language_model(
    docs: DataFrame, order: int = 3, max_grams: int = 1 << 23
) -> LanguageModel:
    """Fit a model on every byte of the rows with non-null ``text`` and ``lang``, including duplicate rows.

    ``order`` is the maximum context length. ``max_grams`` caps the size of the broadcast model: each language and
    order gets an equal budget ``k``, and keeps the n-grams that account for at least ``1 / k`` of the language's
    bytes. Rarer n-grams are encoded through an escape. If there are no usable rows, the model has no languages.
    """
    if not 0 <= order < LANE - 1:
        raise ValueError(f"The order must be between 0 and {LANE - 2}.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for rows in row_slices(texts):
                    ngrams, counts = np.unique(
                        _extract_ngrams(texts[rows], order)[0], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    partial_counts = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_ngrams, "lang string, gram long, n long")
    )
    max_order_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    suffixes = [
        struct(
            lit(k).alias("order"), col("gram").bitwiseAND(_suffix_mask(k)).alias("gram")
        )
        for k in range(order + 1)
    ]
    all_orders = max_order_counts.select("lang", inline(array(*suffixes)), "n").groupBy(
        "lang", "order", "gram"
    )
    with scratch_scope(docs.sparkSession):
        counts = materialize(all_orders.agg(F.sum("n").alias("n")), "gram-counts")
        sizes = (
            counts.filter(col("order") == 0)
            .groupBy("lang")
            .agg(F.sum("n").alias("n_bytes"))
        )
        sizes = materialize(sizes, "language-sizes")
        budget = max_grams / (max(sizes.count(), 1) * (order + 1))
        frequent = (
            counts.join(sizes, "lang")
            .filter(col("n") * budget >= col("n_bytes"))
            .drop("n_bytes")
            .toArrow()
        )
    languages = sorted(pc.unique(frequent["lang"]).to_pylist())
    return LanguageModel(
        order,
        {
            lang: ContextTree(frequent.filter(pc.field("lang") == lang))
            for lang in languages
        },
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its posterior under a uniform prior) and ``bits_per_byte``, using the full text.

    If the text is null or has no letters, or the model has no languages, the result is ``und`` with score 0 and
    null ``bits_per_byte``. Ties resolve to the first language by name. All rows are preserved, and existing
    columns with these names are overwritten.
    """
    get_model = share(docs.sparkSession, model)
    languages = np.array(list(model.trees), object)

    def predict(texts: pa.Array):
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bit_rates = np.zeros(len(texts))
        is_scorable = np.array(pc.match_substring_regex(texts, r"\p{L}")) & bool(
            len(languages)
        )
        if is_scorable.any():
            texts = texts.filter(is_scorable)
            bits = get_model().code_lengths(texts)
            min_bits = bits.min(axis=1)
            labels[is_scorable] = languages[bits.argmin(axis=1)]
            scores[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bit_rates[is_scorable] = min_bits / pc.binary_length(texts).to_numpy()
        return labels, scores, np.ma.array(bit_rates, mask=~is_scorable)

    return annotate(
        docs, predict, "lang_pred string, score double, bits_per_byte double"
    )
