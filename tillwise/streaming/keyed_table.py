"""Upserts on plain Parquet, for results that change a few keys at a time."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod
from pyspark.sql.types import LongType, StructField, StructType

from tillwise.operators.joins import filter_by_keys
from tillwise.operators.reshape import get_top_n_per_group
from tillwise.session import get_shuffle_partitions
from tillwise.sources import storage


class _Part(NamedTuple):
    folder: str
    n_rows: int


class _Manifest(NamedTuple):
    """Snapshot of the table after a batch, listing each bucket's parts from oldest to newest."""

    batch: int | None
    buckets: list[list[_Part]]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, written in batches with increasing IDs.

    Keys are hashed into ``n_buckets``, which defaults to the shuffle partition count at the first batch. A batch
    appends one part to each affected bucket and is committed once its manifest exists. Replaying a batch is
    therefore idempotent, and partial writes are never read. A bucket's newest parts are compacted when
    ``merge_parts`` of them are of similar size, so the cost of a batch scales with its own row count. Folders not
    referenced by any manifest in use can be cleaned up by the storage retention policy.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    n_buckets: int | None = None
    merge_parts: int = 8

    def last_batch(self) -> int | None:
        return self._manifest().batch

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the batch ID ``before``."""
        parts = [part for bucket in self._manifest(before).buckets for part in bucket]
        return self._latest(self._scan(parts)).drop("_batch")

    def look_up(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but only for ``lookup_keys``. Prunes other buckets and filters rows before deduplication."""
        manifest = self._manifest(before)
        bucket_counts = dict(
            lookup_keys.groupBy(self._bucket(manifest)).count().collect()
        )
        row_versions = self._scan(
            part for bucket in bucket_counts for part in manifest.buckets[bucket]
        )
        return self._latest(
            filter_by_keys(
                row_versions,
                lookup_keys.select(*self.keys),
                sum(bucket_counts.values()),
            )
        ).drop("_batch")

    def upsert(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Insert or replace the rows in ``updates``, which must have unique keys, and return them as stored."""
        n_commits = self._count_commits()
        if n_commits and batch_id < (
            last_batch_id := self._commit(n_commits - 1).batch
        ):
            raise ValueError(f"Batch {batch_id} cannot follow batch {last_batch_id}.")
        manifest = self._manifest(before=batch_id)
        new_parts = self._write(
            updates.select(
                *self.schema.names, lit(batch_id).cast("bigint").alias("_batch")
            ),
            manifest,
        )
        for bucket, part in new_parts.items():
            manifest.buckets[bucket].append(part)

        compaction_counts = {
            bucket: n
            for bucket in new_parts
            if (n := _count_parts_to_compact(manifest.buckets[bucket]))
            >= self.merge_parts
        }
        if compaction_counts:
            row_versions = self._scan(
                part
                for bucket, n in compaction_counts.items()
                for part in manifest.buckets[bucket][-n:]
            )
            for bucket, part in self._write(
                self._latest(row_versions), manifest
            ).items():
                manifest.buckets[bucket][-compaction_counts[bucket] :] = [part]
        storage.commit_json(
            self.spark,
            self._commit_path(n_commits),
            {"batch": batch_id, "buckets": manifest.buckets},
        )
        return self._scan(new_parts.values()).drop("_batch")

    def _commit_path(self, commit_no: int) -> str:
        return f"{self.path}/manifests/{commit_no}.json"

    def _commit(self, commit_no: int) -> _Manifest:
        manifest_json = storage.read_json(self.spark, self._commit_path(commit_no))
        return _Manifest(
            manifest_json["batch"],
            [[_Part(*part) for part in bucket] for bucket in manifest_json["buckets"]],
        )

    def _count_commits(self) -> int:
        """Count commits by binary search over the consecutively numbered manifests, avoiding a directory listing."""

        def is_missing(commit_no: int) -> bool:
            return not storage.exists(self.spark, self._commit_path(commit_no))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _manifest(self, before: int | None = None) -> _Manifest:
        n_commits = self._count_commits()
        if (
            n_commits
            and before is not None
            and self._commit(n_commits - 1).batch >= before
        ):
            n_commits = bisect_left(
                range(n_commits),
                before,
                key=lambda commit_no: self._commit(commit_no).batch,
            )
        if n_commits:
            return self._commit(n_commits - 1)
        return _Manifest(
            None,
            [[] for _ in range(self.n_buckets or get_shuffle_partitions(self.spark))],
        )

    def _bucket(self, manifest: _Manifest) -> Column:
        key_columns = [col(key).cast(self.schema[key].dataType) for key in self.keys]
        return pmod(F.hash(*key_columns), lit(len(manifest.buckets)))

    def _write(self, row_versions: DataFrame, manifest: _Manifest) -> dict[int, _Part]:
        """Write a new part for each bucket that has rows."""
        folder = f"parts/{uuid.uuid4().hex}"
        bucketed = row_versions.withColumn("bucket", self._bucket(manifest))
        bucketed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            f"{self.path}/{folder}"
        )
        bucket_counts = (
            self.spark.read.schema(bucketed.schema)
            .parquet(f"{self.path}/{folder}")
            .groupBy("bucket")
            .count()
        )
        return {
            bucket: _Part(f"{folder}/bucket={bucket}", n_rows)
            for bucket, n_rows in bucket_counts.collect()
        }

    def _scan(self, parts: Iterable[_Part]) -> DataFrame:
        stored_schema = StructType([*self.schema, StructField("_batch", LongType())])
        return storage.read_tables(
            self.spark, stored_schema, [f"{self.path}/{part.folder}" for part in parts]
        )

    def _latest(self, row_versions: DataFrame) -> DataFrame:
        return get_top_n_per_group(row_versions, 1, desc("_batch"), within=self.keys)


def _count_parts_to_compact(parts: Sequence[_Part]) -> int:
    """Count parts back from the newest, stopping before one with over twice the rows of all newer parts combined."""
    count, total_rows = 1, parts[-1].n_rows
    while count < len(parts) and parts[-count - 1].n_rows <= 2 * total_rows:
        count, total_rows = count + 1, total_rows + parts[-count - 1].n_rows
    return count
