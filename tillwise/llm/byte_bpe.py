"""Byte-level BPE over overlapping chunks, so that a long text is distributed across many tasks.

Chunks are pre-tokenized independently. The split pattern has no lookbehind, so two scans that share a
boundary agree from there on. The first shared boundary in an overlap is the split point (``seam``), and the
pieces between split points encode exactly as they do in the full text. If an overlap has no shared boundary,
as in a very long word, the piece extends into the next chunk.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    collect_list,
    count,
    explode,
    flatten,
    lag,
    lead,
    length,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
)

from tillwise.llm.columns import (
    cache_per_worker,
    row_slices,
    text_or_empty,
    with_fields,
)

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# With this pattern, a scan that starts inside a pre-token can misplace only its first boundary, and a
# truncated scan can misplace only boundaries closer to the end than the letter count of a contraction suffix.
_UNSTABLE_BOUNDARIES = 1
_UNSTABLE_CHARS = 2
# tiktoken's regex engine keeps a backtracking entry per character of a pre-token, and fails near a million.
_MAX_SCAN_LENGTH = 1 << 18


class _Codec:
    """BPE encoder built from the merge ranks in a rank file."""

    def __init__(self, rank_file: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._splitting = tiktoken.Encoding(
            "pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._unsplit: tiktoken.Encoding | None = None
        self._ranks = ranks

    def encode(self, text: str) -> list[int]:
        if len(text) <= _MAX_SCAN_LENGTH:
            return self._splitting.encode_ordinary(text)
        if self._unsplit is None:
            self._unsplit = tiktoken.Encoding(
                "runs", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
            )
        return [
            token
            for pretoken in regex.findall(SPLIT_PATTERN, text)
            for token in self._unsplit.encode_ordinary(pretoken)
        ]


def _token_bytes(rank_file: bytes) -> pa.Array:
    tokens_by_rank = {
        int(rank): base64.b64decode(token)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )


class BytePairEncoding:
    """BPE tokenizer for a vocabulary in tiktoken's rank format. Special tokens are treated as ordinary text."""

    def __init__(self, spark: SparkSession, rank_file: Path | str):
        content = Path(rank_file).read_bytes()
        self._codec = cache_per_worker(spark, _Codec, content)
        self._token_bytes = cache_per_worker(spark, _token_bytes, content)

    def encode(
        self, docs: DataFrame, chunk_chars: int = 1 << 15, overlap_chars: int = 256
    ) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` for each input row. Chunk sizes do not affect the result.

        Null or empty text yields no tokens. Duplicate rows and rows with a null id are encoded normally, and
        other columns are ignored. Text that fits in one chunk is encoded without a shuffle.
        """
        if not 0 < overlap_chars <= chunk_chars:
            raise ValueError("The overlap must be positive and no longer than a chunk.")
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        is_long = length("text") > chunk_chars
        short_docs = self._encoded(
            texts.filter(~is_long).withColumnRenamed("text", "piece")
        )

        chunks = _scan_chunks(texts.filter(is_long), chunk_chars, overlap_chars)
        pieces = _merge_chunks(chunks, chunk_chars).repartition(
            "doc_id", "digest", "piece_no"
        )
        pieces_by_doc = self._encoded(pieces).groupBy("doc_id", "digest", "copies")
        reassembled = pieces_by_doc.agg(
            flatten(_collect_ordered("ids", "piece_no")).alias("ids")
        )
        long_docs = reassembled.select(
            "doc_id", "ids", explode(sequence(lit(1), "copies"))
        )
        return short_docs.union(long_docs.select("doc_id", "ids"))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to concatenated raw bytes. A null array or id returns null; an unknown id raises.

        A token can end inside a character, so cast the result to a string only after decoding the full text.
        """
        get_token_bytes = self._token_bytes

        def decode_slice(batch: pa.Array) -> pa.Array:
            offsets = pc.subtract(batch.offsets, batch.offsets[0])
            tokens = pa.ListArray.from_arrays(
                offsets, get_token_bytes().take(batch.flatten()), mask=batch.is_null()
            )
            return pc.binary_join(tokens, b"")

        @arrow_udf("binary")
        def decode_ids(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [decode_slice(batch[rows]) for rows in row_slices(batch)]
            )

        return decode_ids(ids)

    def _encoded(self, pieces: DataFrame) -> DataFrame:
        """Replace the ``piece`` column with its token ``ids``, streamed from the worker one slice at a time."""
        get_codec = self._codec

        def encode_pieces(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in row_slices(batch["piece"]):
                    ids = pa.array(
                        map(get_codec().encode, batch["piece"][rows].to_pylist()),
                        pa.list_(pa.int32()),
                    )
                    yield batch[rows].drop_columns("piece").append_column("ids", ids)

        schema = (
            pieces.withColumn("ids", lit(None).cast("array<int>")).drop("piece").schema
        )
        return pieces.mapInArrow(encode_pieces, schema)


def _collect_ordered(value_col: str, order_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def find_stable_boundaries(chunk: str) -> list[int]:
    """Return chunk offsets that are pre-token boundaries in the full text, regardless of where it was split.

    Boundaries after whitespace are excluded, because how whitespace splits depends on what follows it.
    """
    ends = list(accumulate(map(len, regex.findall(SPLIT_PATTERN, chunk))))[
        _UNSTABLE_BOUNDARIES:
    ]
    return [
        end
        for end in ends
        if end <= len(chunk) - _UNSTABLE_CHARS and not chunk[end - 1].isspace()
    ]


def _scan_chunks(texts: DataFrame, chunk_size: int, overlap: int) -> DataFrame:
    """Chunk the texts and find the boundaries in each chunk's leading (``head``) and trailing (``tail``) overlap."""

    @arrow_udf("array<string>")
    def split_into_chunks(batch: pa.Array) -> pa.Array:
        def split_text(text: str) -> list[bytes]:
            return [
                text[start : start + chunk_size + overlap].encode()
                for start in range(0, len(text), chunk_size)
            ]

        return pa.array(
            (split_text(text.as_py()) for text in batch), pa.list_(pa.string())
        )

    @arrow_udf("head array<int>, tail array<int>")
    def scan_chunks(batch: pa.Array) -> pa.Array:
        def filter_to_overlaps(ends: list[int]) -> tuple[list[int], list[int]]:
            return [end for end in ends if end < overlap], [
                end - chunk_size for end in ends if end >= chunk_size
            ]

        result_type = pa.struct(
            [(name, pa.list_(pa.int32())) for name in ("head", "tail")]
        )
        return pa.array(
            (
                filter_to_overlaps(find_stable_boundaries(chunk.as_py()))
                for chunk in batch
            ),
            result_type,
        )

    chunked = texts.select(
        "doc_id",
        sha2("text", 256).alias("digest"),
        split_into_chunks("text").alias("chunks"),
    )
    chunks = chunked.select(
        "doc_id", "digest", posexplode_outer("chunks").alias("chunk_no", "chunk")
    )
    # The shuffle that counts duplicate rows also distributes each text's chunks across partitions.
    distinct_chunks = chunks.groupBy("doc_id", "digest", "chunk_no", "chunk").agg(
        count("*").alias("copies")
    )
    return with_fields(distinct_chunks, scan_chunks("chunk"))


def _merge_chunks(chunks: DataFrame, chunk_size: int) -> DataFrame:
    """Trim each chunk to its split points, and concatenate adjacent chunks with no split point between them."""
    doc_window = Window.partitionBy("doc_id", "digest").orderBy("chunk_no")
    with_splits = chunks.withColumn(
        "seam", array_min(array_intersect("tail", lead("head").over(doc_window)))
    )
    with_splits = with_splits.withColumn("seam_before", lag("seam").over(doc_window))
    start = coalesce("seam_before", lit(0))
    end = coalesce("seam", lit(0)) + chunk_size
    parts = with_splits.withColumns(
        {
            "part": substring("chunk", start + 1, end - start),
            "piece_no": count("seam_before").over(doc_window),
        }
    )
    piece = array_join(_collect_ordered("part", "chunk_no"), "")
    return parts.groupBy("doc_id", "digest", "copies", "piece_no").agg(
        piece.alias("piece")
    )
