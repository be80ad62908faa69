"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles.

1. Deduplicate exact copies and compute TF-IDF weights for the shingles of the distinct texts.
2. Compute LSH band keys for each candidate text. A text is pruned if the fraction of its weight in shared
   shingles is below the threshold, because it provably has no match.
3. Verify the texts in each bucket against the bucket's centre using exact weighted Jaccard similarity.
4. If a bucket still spans several classes, verify the texts outside its largest class against all the rest.

The resulting classes are the same as with all-pairs verification in every bucket, but pairs are never
materialized, and a very large group of near duplicates costs about one comparison per member and band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.columns import cache_per_worker, text_or_empty
from tillwise.llm.components import connected_components
from tillwise.llm.shingle_weights import TfIdf, WeightedText
from tillwise.llm.weighted_minhash import WeightedMinHash
from tillwise.session import fallback_settings
from tillwise.sources.storage import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_table,
)

_SKETCH = "digest binary, total double, shared double, bands array<long>, shingles array<long>, weights array<float>"
# Fixed per-text cost, added to the shingle count when sizing tiles.
_TEXT_OVERHEAD = 256
# Every step writes a table, so its shuffle files can be deleted immediately instead of at the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class DedupSettings:
    """Settings for near-duplicate detection.

    With the default bands, a pair at the threshold shares a bucket with probability 0.9999.

    ``idf_smoothing`` is the fraction of all texts added to every document frequency. It prevents the text
    shared by a group of near duplicates from being down-weighted as boilerplate. ``tile_shingles`` limits the
    size of each side of a tile (the unit a task compares at a time) and does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows: int = 5
    idf_smoothing: float = 0.01
    tile_shingles: int = 1 << 18
    seed: int = 42


def near_duplicate_classes(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Assign each document to a near-duplicate class.

    Returns one row per input row with ``doc_id``, ``class_id`` (the smallest id in the class) and ``kept``
    (true when the two are equal).

    Similarity ignores case and ASCII punctuation. Matches are transitive and the threshold is inclusive.
    Null text is treated as empty. A text with no words matches only exact duplicates, and a text shorter than
    a shingle matches only texts with the same words. Texts are never truncated. Duplicate rows get the same
    result, rows with a null id are kept with a null class, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    output_path = f"{create_scratch_folder(spark, 'duplicate-classes')}/rows"
    with scratch_scope(spark), fallback_settings(spark, _SHUFFLE_CLEANUP_CONF):
        digest = unhex(sha2("text", 256)).alias("digest")
        members = materialize(
            texts.select("doc_id", digest, octet_length("text").alias("n_bytes")),
            "members",
        )
        by_text = members.dropna(subset="doc_id").groupBy("digest", "n_bytes")
        canonical_docs = materialize(
            by_text.agg(F.min("doc_id").cast("long").alias("node")), "originals"
        )
        components = _find_components(
            _build_sketches(texts.dropna(subset="doc_id"), canonical_docs, settings),
            settings,
        )
        classes = materialize(
            _with_component(canonical_docs, components).select("digest", "component"),
            "classes",
        )
        class_id = when(col("doc_id").isNotNull(), col("component"))
        assignments = members.join(classes, "digest", "left").select(
            "doc_id",
            class_id.alias("class_id"),
            class_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return write_table(assignments, output_path)


def drop_near_duplicates(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return one row per near-duplicate class plus all rows with a null id, preserving every column."""
    kept_ids = near_duplicate_classes(docs, settings).where("kept").select("doc_id")
    deduplicated = docs.join(kept_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.where(col("doc_id").isNull()).unionByName(deduplicated)


def _build_sketches(
    texts: DataFrame, canonical_docs: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Compute band keys and shared shingles for the texts that could have a near duplicate.

    Shingles unique to one text affect similarity only through the total weight, so they are not stored.
    """
    n_texts, n_bytes = canonical_docs.agg(count("*"), F.sum("n_bytes")).first()
    get_minhash = cache_per_worker(
        texts.sparkSession,
        WeightedMinHash,
        settings.bands,
        settings.rows,
        settings.seed,
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SKETCH))

    def sketch_block(block: Iterator[WeightedText]) -> pa.Table:
        rows = []
        for text in block:
            weights = text.weights[text.is_shared]
            total = text.weights.sum(dtype=np.float64)
            shared = weights.sum(dtype=np.float64)
            if _meets_threshold(shared, total, settings.threshold):
                digest = hashlib.sha256(text.text.as_buffer()).digest()
                bands = get_minhash().band_keys(text.shingles, text.weights)
                shingles = text.shingles[text.is_shared].view(np.int64)
                rows.append(
                    dict(
                        zip(
                            arrow_schema.names,
                            (digest, total, shared, bands, shingles, weights),
                        )
                    )
                )
        return pa.Table.from_pylist(rows, arrow_schema)

    tf_idf = TfIdf(
        n_texts, n_bytes or 0, settings.shingle_words, settings.idf_smoothing
    )
    sketches = tf_idf.apply(texts, sketch_block, _SKETCH).join(
        canonical_docs.select("digest", "node"), "digest"
    )
    return materialize(
        sketches.drop("digest").withColumn("load", size("shingles") + _TEXT_OVERHEAD),
        "sketches",
    )


def _meets_threshold(overlap, union, threshold: float):
    """Return whether ``overlap / union`` is at least the threshold, within floating-point tolerance."""
    return overlap >= (threshold - 1e-9) * union


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_components(sketches: DataFrame, settings: DedupSettings) -> DataFrame:
    # Materialize per-bucket aggregates before joining them so that Spark can split skewed buckets.
    buckets = sketches.select(
        explode("bands").alias("bucket"), "node", "load", "total", "shared"
    )
    centre_expr = F.min(
        struct((col("total") / col("shared")).alias("oddness"), "node", "load")
    )
    centres = buckets.groupBy("bucket").agg(
        centre_expr.alias("centre"), count("*").alias("size")
    )
    with_centres = buckets.join(
        materialize(centres.where("size > 1"), "centres"), "bucket"
    )
    star_edges = materialize(
        with_centres.where("node != centre.node").drop("total", "shared"), "spokes"
    )
    components = connected_components(
        _verified_links(_build_star_cohorts(star_edges), sketches, settings)
    )

    members = _with_component(
        star_edges.where("size > 2").select("bucket", "node", "load"), components
    )
    sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    largest = sizes.agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        count("*").alias("n"),
    )
    unresolved_buckets = materialize(largest.where("n > 1"), "divided-buckets")
    if unresolved_buckets.isEmpty():
        return components
    remaining_cohorts = members.join(unresolved_buckets, "bucket").selectExpr(
        "bucket AS cohort",
        "node",
        "load",
        "component",
        "component != largest AS is_probe",
        "true AS is_target",
    )
    edges = _verified_links(remaining_cohorts, sketches, settings)
    return connected_components(edges.union(components))


def _build_star_cohorts(star_edges: DataFrame) -> DataFrame:
    """Build one cohort per centre, with the centre as the probe and the other texts in its buckets as targets."""
    endpoints = array(
        struct("node", "load", lit(False).alias("is_probe")),
        struct(
            col("centre.node").alias("node"),
            col("centre.load").alias("load"),
            lit(True).alias("is_probe"),
        ),
    )
    cohorts = star_edges.select(
        col("centre.node").alias("cohort"), inline(endpoints)
    ).distinct()
    return cohorts.withColumns(
        {"component": col("node"), "is_target": ~col("is_probe")}
    )


def _verified_links(
    cohorts: DataFrame, sketches: DataFrame, settings: DedupSettings
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting the components of similar probes and targets within each cohort.

    Probes and targets are hash-partitioned into slices of bounded size. Each pair of a probe slice and a
    target slice is compared as one tile.
    """

    def count_slices(side_col: str):
        return ceil(F.sum(when(col(side_col), col("load"))) / settings.tile_shingles)

    def assign_tiles(side_col: str, hash_axis: str, replica_axis: str):
        slice_index = pmod(xxhash64("node"), col(f"{hash_axis}s")).alias(hash_axis)
        replica_index = explode(sequence(lit(0), col(f"{replica_axis}s") - 1)).alias(
            replica_axis
        )
        is_probe = lit(side_col == "is_probe").alias("probing")
        return with_sizes.where(side_col).select(
            "cohort", "node", "component", is_probe, slice_index, replica_index
        )

    cohorts = materialize(cohorts, "cohorts")
    sizes = cohorts.groupBy("cohort").agg(
        count_slices("is_probe").alias("rows"),
        count_slices("is_target").alias("columns"),
    )
    with_sizes = cohorts.join(materialize(sizes, "cohort-sizes"), "cohort")
    assignments = assign_tiles("is_probe", "row", "column").unionByName(
        assign_tiles("is_target", "column", "row")
    )
    with_sketches = assignments.join(
        sketches.select("node", "total", "shingles", "weights"), "node"
    )
    return with_sketches.groupBy("cohort", "row", "column").applyInArrow(
        lambda tile: _link_tile(tile, settings.threshold), "a long, b long"
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each probe with all targets in one vectorized pass, returning only edges that merge two components."""
    shingles = tile["shingles"].combine_chunks()
    offsets = shingles.offsets.to_numpy() - shingles.offsets[0].as_py()
    distinct, index = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    weights = tile["weights"].combine_chunks().flatten().to_numpy().astype(np.float64)
    totals, is_probe, labels = (
        tile[name].to_numpy().copy() for name in ("total", "probing", "component")
    )
    edges, probe_weights = [], np.zeros(len(distinct))
    for probe in np.flatnonzero(is_probe):
        is_candidate = ~is_probe & (labels != labels[probe])
        if not is_candidate.any():
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights[index[probe_slice]] = weights[probe_slice]
        overlaps = np.add.reduceat(
            np.minimum(probe_weights[index], weights), offsets[:-1]
        )
        probe_weights[index[probe_slice]] = 0
        matched = np.unique(
            labels[
                is_candidate
                & _meets_threshold(
                    overlaps, totals + totals[probe] - overlaps, threshold
                )
            ]
        )
        edges += [(labels[probe], label) for label in matched]
        labels[np.isin(labels, matched)] = labels[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
