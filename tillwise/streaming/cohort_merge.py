"""Incremental cohort retention, updated per load without reprocessing earlier loads.

The state is each customer's set of active months. A load updates the cohort cells with deltas for
the affected customers only: their old memberships are subtracted and their new ones added. This also
reassigns a customer to the correct cohort when their first order arrives late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    lit,
    make_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwise.operators.cohorts import active_months, cell_memberships, with_retention
from tillwise.sources import storage
from tillwise.streaming.keyed_table import KeyedTable

_CUSTOMER_STATE_SCHEMA = (
    "customer_id bigint, months array<date>, earlier_months array<date>"
)
_RETENTION_SCHEMA = "cohort_month date, period_no int, n_active bigint, cohort_size bigint, retention double, load_no int"
_COMMIT_METADATA_FILE = "receipt.json"
# Each merge writes one batch to the customer state table. A load's batch IDs start at load_no * _BATCHES_PER_LOAD.
_BATCHES_PER_LOAD = 1_000_000
_EMPTY_FINGERPRINT = [0, 0]


def _explode_active_months(activity: DataFrame, *keys: str) -> DataFrame:
    return activity.select(*keys, "customer_id", explode("months").alias("month"))


def _compute_load_fingerprints(activity: DataFrame) -> dict[int, list[int]]:
    """Return the count and checksum of each load's (customer, month) pairs, the only data that a merge uses."""
    fingerprints = (
        _explode_active_months(activity, "load_no")
        .groupBy("load_no")
        .agg(array(count("*"), bit_xor(xxhash64("customer_id", "month"))))
    )
    return dict(fingerprints.collect())


@dataclass(frozen=True)
class CohortStore:
    """Cohort state persisted in ``folder``. Loads are numbered and merged in ascending order.

    The latest load stays open and is merged again if it has new activity. Replays are idempotent. Any other change
    to a merged load raises an error, because it cannot be applied incrementally to the stored cells.
    """

    spark: SparkSession
    folder: str

    def _load_paths(self) -> dict[int, str]:
        versions = storage.get_latest_versions(self.spark, f"{self.folder}/loads/*")
        return {int(load_no): path for load_no, path in versions.items()}

    def finished_loads(self) -> list[int]:
        return sorted(self._load_paths())

    def cells(self, loads: list[int] | None = None) -> DataFrame:
        """Return a snapshot of the cohort cells after each of ``loads``, which defaults to all committed loads."""
        paths = [
            f"{path}/cells"
            for load_no, path in self._load_paths().items()
            if loads is None or load_no in loads
        ]
        return storage.read_tables(
            self.spark, StructType.fromDDL(_RETENTION_SCHEMA), paths
        )

    def merge(self, load_no: int, orders: DataFrame) -> None:
        """Merge all orders of one load. An interrupted load is reprocessed."""
        with storage.scratch_scope(self.spark):
            months = active_months(orders).withColumn("load_no", lit(load_no))
            activity = storage.materialize(months, "load")
            self._merge_months(
                load_no,
                activity,
                _compute_load_fingerprints(activity).get(load_no, _EMPTY_FINGERPRINT),
            )

    def merge_yearly_loads(self, orders: DataFrame, verify_closed: bool = True) -> None:
        """Treat each calendar year of ``loaded_at`` in ``orders`` as a load, and merge any new activity.

        Closed years are read only to verify that they are unchanged; without ``verify_closed`` they are skipped.
        """
        loads = orders.withColumn("load_no", F.year("loaded_at"))
        if not verify_closed and (committed_loads := self.finished_loads()):
            loads = loads.filter(
                col("loaded_at") >= make_date(lit(committed_loads[-1]), lit(1), lit(1))
            )
        months = active_months(loads, "load_no")
        with storage.scratch_scope(self.spark):
            scratch_path = (
                f"{storage.create_scratch_folder(self.spark, 'loads')}/months"
            )
            months.write.partitionBy("load_no").parquet(scratch_path)
            activity = self.spark.read.schema(months.schema).parquet(scratch_path)
            fingerprints = _compute_load_fingerprints(activity)
            for year in sorted(loads.agg(collect_set("load_no")).first()[0]):
                self._merge_months(
                    year,
                    activity.filter(col("load_no") == year),
                    fingerprints.get(year, _EMPTY_FINGERPRINT),
                )

    def _next_batch(
        self, load_no: int, activity: DataFrame, fingerprint: list[int]
    ) -> int | None:
        """Return the batch ID to use for merging a load, or None if it is already merged and unchanged."""
        paths = self._load_paths()
        latest_load_no = max(paths, default=load_no)
        if load_no not in paths:
            if load_no < latest_load_no:
                raise ValueError(
                    f"Load {load_no} comes after load {latest_load_no}; give it a higher number."
                )
            return load_no * _BATCHES_PER_LOAD
        commit_metadata = storage.read_json(
            self.spark, f"{paths[load_no]}/{_COMMIT_METADATA_FILE}"
        )
        if commit_metadata["fingerprint"] == fingerprint:
            return None
        if load_no < latest_load_no:
            raise ValueError(
                f"Load {load_no} has changed, but was closed by load {latest_load_no}."
            )
        previous_activity = self.spark.read.parquet(f"{paths[load_no]}/activity")
        if not previous_activity.subtract(_explode_active_months(activity)).isEmpty():
            raise ValueError(f"Load {load_no} has lost orders since it was merged.")
        return commit_metadata["batch"] + 1

    def _merge_months(
        self, load_no: int, activity: DataFrame, fingerprint: list[int]
    ) -> None:
        if (batch_id := self._next_batch(load_no, activity, fingerprint)) is None:
            return
        latest_load = dict(sorted(self._load_paths().items())[-1:])
        committed_batch_ids = [
            storage.read_json(self.spark, f"{path}/{_COMMIT_METADATA_FILE}")["batch"]
            for path in latest_load.values()
        ]
        state_table = KeyedTable(
            self.spark,
            f"{self.folder}/customers",
            StructType.fromDDL(_CUSTOMER_STATE_SCHEMA),
            ["customer_id"],
        )
        if (last_batch_id := state_table.last_batch()) not in (
            None,
            batch_id,
            *committed_batch_ids,
        ):
            interrupted_load_no = last_batch_id // _BATCHES_PER_LOAD
            raise ValueError(
                f"Load {interrupted_load_no} was interrupted; merge it again before load {load_no}."
            )

        previous_state = state_table.look_up(activity, before=batch_id).selectExpr(
            "customer_id", "months as known"
        )
        merged_state = activity.join(previous_state, "customer_id", "left").selectExpr(
            "customer_id",
            "coalesce(array_union(known, months), months) as months",
            "known as earlier_months",
        )
        changed_customers = state_table.upsert(
            merged_state.filter("months is distinct from earlier_months"), batch_id
        )

        deltas = cell_memberships(
            changed_customers.selectExpr(
                "stack(2, 1L, months, -1L, earlier_months) as (n_active, months)"
            ),
            "n_active",
        )
        counts = (
            self.cells(list(latest_load)).select(*deltas.columns).unionByName(deltas)
        )
        cells = counts.groupBy("cohort_month", "period_no").agg(
            F.sum("n_active").alias("n_active")
        )
        tables = {
            "cells": with_retention(cells.filter("n_active > 0")).withColumn(
                "load_no", lit(load_no)
            ),
            "activity": _explode_active_months(activity),
        }
        with storage.new_version(self.spark, f"{self.folder}/loads/{load_no}") as path:
            storage.write_json(
                self.spark,
                f"{path}/{_COMMIT_METADATA_FILE}",
                {"batch": batch_id, "fingerprint": fingerprint},
            )
            storage.write_report(path, tables)
