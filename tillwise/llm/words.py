"""Batch word tokenization using byte ranges in the Arrow buffer, without allocating a Python string per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwise.llm.hashing import GOLDEN_RATIO_64, hash_ranges, mix, positions_within

_IS_VISIBLE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_IS_ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_ASCII_LOWER = bytes(range(256)).lower()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: bytes, dtype=np.uint8) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), dtype)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``offsets[t]`` and word ``first[t]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def between_spaces(
        cls, texts: pa.Array, split_table: np.ndarray | None = None
    ) -> Words:
        """Split on ASCII whitespace, and between adjacent bytes ``a`` and ``b`` where ``split_table[a, b]`` is true."""
        data, offsets = utf8_bytes(texts)
        splits = (
            False
            if split_table is None
            else split_table.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        )
        return cls._runs(data, offsets, translate(data, _IS_VISIBLE, bool), splits)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
        data, offsets = utf8_bytes(texts)
        return cls._runs(
            translate(data, _ASCII_LOWER),
            offsets,
            translate(data, _IS_ALPHANUMERIC, bool),
            False,
        )

    @classmethod
    def _runs(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        in_word: np.ndarray,
        splits: np.ndarray | bool,
    ) -> Words:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (in_word[1:] != in_word[:-1]) | splits
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        start_indices = np.flatnonzero(in_word[boundaries[:-1]])
        starts = boundaries[start_indices]
        return cls(
            data,
            offsets,
            starts,
            boundaries[start_indices + 1],
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def strings(self, index: np.ndarray) -> list[str]:
        raw = self.data.tobytes()
        return [
            raw[start:end].decode()
            for start, end in zip(
                self.starts[index].tolist(), self.ends[index].tolist()
            )
        ]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each ``width``-word shingle. Shorter non-empty texts yield one shingle."""
        counts, word_text_ids = self.counts, self.owners
        # Zero-pad each text so a short text's only shingle does not read into the next text.
        padded = np.zeros(len(word_text_ids) + width * (len(counts) + 1), np.uint64)
        padded[np.arange(len(word_text_ids)) + width * word_text_ids] = self.hashes()
        rolling_hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64
                + padded[offset : offset + len(rolling_hashes)]
            )
        shingle_counts = np.maximum(counts - width + 1, counts > 0)
        text_ids = np.repeat(np.arange(len(counts)), shingle_counts)
        return text_ids, mix(
            rolling_hashes[
                self.first[text_ids]
                + width * text_ids
                + positions_within(shingle_counts)
            ]
        )
