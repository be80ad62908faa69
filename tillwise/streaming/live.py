"""Structured Streaming jobs that maintain result tables from directories of incoming Parquet files.

Each job stores its checkpoint and result table in one state folder and resumes from that checkpoint
on restart. Rows can arrive months late, so no watermark is set and late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    datediff,
    get,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.functions.numeric import or_zero, total
from tillwise.operators.delivery import transit_days
from tillwise.operators.joins import filter_by_keys
from tillwise.operators.reviews import aggregate_product_ratings
from tillwise.operators.sales import aggregate_daily_sales
from tillwise.session import (
    SHUFFLE_PARTITIONS,
    cached,
    fallback_settings,
    get_shuffle_partitions,
)
from tillwise.sources import schemas
from tillwise.sources.catalog import Catalog
from tillwise.streaming.keyed_table import KeyedTable

BatchSink = Callable[[DataFrame, int], object]

_MAX_ID_BUCKETS = 4096
_MAX_ID_RANGES = 64
# State grows with orders and customers, so keep it off-heap in RocksDB and checkpoint only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads one table's Parquet files from a directory.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps polling for new files.
    Without one, it processes the available files and stops.
    """

    folder: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.readStream.schema(schemas.TABLES[table].ddl)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and its result table, which can be read at any time."""

    query: StreamingQuery
    table: KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def _start(
    stream_df: DataFrame, source: Feed, state_folder: str, sink: BatchSink
) -> StreamingQuery:
    spark = stream_df.sparkSession
    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update").trigger(**trigger).foreachBatch(sink)
    )
    with fallback_settings(
        spark,
        _STATE_STORE_SETTINGS | {SHUFFLE_PARTITIONS: get_shuffle_partitions(spark)},
    ):
        return writer.start(checkpointLocation=f"{state_folder}/checkpoint")


def _start_upsert_stream(
    updates_df: DataFrame, key_column: str, source: Feed, state_folder: str
) -> LiveTable:
    """Start a query that upserts a streaming aggregation's updated rows in each micro-batch."""
    table = KeyedTable(
        updates_df.sparkSession,
        f"{state_folder}/table",
        updates_df.schema,
        [key_column],
    )
    return LiveTable(_start(updates_df, source, state_folder, table.upsert), table)


def _compute_id_ranges(order_ids_df: DataFrame) -> tuple[list[tuple[int, int]], int]:
    """Return inclusive ranges covering the distinct order IDs, split at the largest gaps, and the ID count."""
    for shift in range(8, 64, 4):
        buckets = order_ids_df.groupBy(shiftright("order_id", shift))
        bounds_df = buckets.agg(
            F.min("order_id").alias("low"),
            F.max("order_id").alias("high"),
            count("*").alias("n"),
        )
        bounds = sorted(bounds_df.take(_MAX_ID_BUCKETS + 1))
        if len(bounds) <= _MAX_ID_BUCKETS:
            break
    gap_indices = nlargest(
        _MAX_ID_RANGES - 1,
        range(1, len(bounds)),
        key=lambda i: bounds[i].low - bounds[i - 1].high,
    )
    splits = sorted({0, *gap_indices, len(bounds)})
    return [
        (bounds[start].low, bounds[end - 1].high) for start, end in pairwise(splits)
    ], sum(row.n for row in bounds)


def lookup_orders(lines: DataFrame, raw_orders_df: DataFrame) -> DataFrame:
    """Return the deduplicated orders referenced by a batch of order lines.

    ID range predicates allow file skipping even when the batch contains late or unknown IDs.
    Deduplication runs after filtering, so it processes only the matching orders.
    """
    order_ids_df = lines.select("order_id").dropna().distinct()
    id_ranges, n_ids = _compute_id_ranges(order_ids_df)
    range_filter = reduce(
        or_, (col("order_id").between(low, high) for low, high in id_ranges), lit(False)
    )
    return filter_by_keys(
        raw_orders_df.filter(range_filter), order_ids_df, n_ids
    ).dropDuplicates(["order_id"])


def daily_revenue(shop: Catalog, lines: Feed, state_folder: str) -> LiveTable:
    """Maintain line count, revenue, cost and discount totals per order date from a stream of order lines.

    Each micro-batch is added to the totals committed before it, which makes replays idempotent.
    """
    lines_df = lines.read(shop.spark, schemas.LINES)
    ddl = "order_date date, n_lines bigint, revenue decimal(38,4), cogs decimal(38,4), total_discount decimal(38,4)"
    # With one row per date, the table stays small enough for a single bucket.
    table = KeyedTable(
        shop.spark,
        f"{state_folder}/table",
        StructType.fromDDL(ddl),
        ["order_date"],
        n_buckets=1,
    )

    def upsert_daily_totals(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            sales_df = aggregate_daily_sales(
                batch_df,
                lookup_orders(batch_df, shop.raw(schemas.ORDERS)),
                shop.products,
            )
            previous_totals_df = table.read(before=batch_id).select(
                "order_date", struct("*").alias("earlier")
            )
            sum_exprs = {
                name: col(name) + or_zero(f"earlier.{name}")
                for name in sales_df.columns
                if name != "order_date"
            }
            table.upsert(
                sales_df.join(previous_totals_df, "order_date", "left").withColumns(
                    sum_exprs
                ),
                batch_id,
            )

    return LiveTable(_start(lines_df, lines, state_folder, upsert_daily_totals), table)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def customer_activity(
    spark: SparkSession, orders: Feed, state_folder: str
) -> LiveTable:
    """Maintain each customer's order count, total payment value and maximum gap between orders.

    Redelivered orders are deduplicated. The state stores each customer's distinct order dates,
    so a late-arriving order can reduce the maximum gap.
    """
    customer_orders_df = orders.read(spark, schemas.ORDERS).filter(
        "customer_id is not null"
    )
    projected_df = customer_orders_df.select(
        "order_id", "customer_id", "order_date", "payment_value"
    )
    # Streaming deduplication has no map-side step; add one to avoid shuffling every duplicate of an order to one task.
    deduplicated_df = projected_df.mapInArrow(
        _deduplicate_batches, projected_df.schema
    ).dropDuplicates(["order_id"])
    customer_stats_df = deduplicated_df.groupBy("customer_id").agg(
        count("*").alias("n_orders"),
        total("payment_value").alias("payment_ltv"),
        sort_array(collect_set("order_date")).alias("dates"),
    )
    gap_days = transform("dates", lambda date, i: datediff(date, get("dates", i - 1)))
    is_repeat = col("n_orders") > 1
    updates_df = customer_stats_df.select(
        "customer_id",
        "n_orders",
        array_min("dates").alias("first_order"),
        array_max("dates").alias("last_order"),
        "payment_ltv",
        is_repeat.alias("is_repeat"),
        when(is_repeat, or_zero(array_max(gap_days))).alias("max_gap_days"),
    )
    return _start_upsert_stream(updates_df, "customer_id", orders, state_folder)


def product_rating_watch(
    spark: SparkSession, reviews: Feed, state_folder: str
) -> LiveTable:
    """Maintain each product's rating metrics and quality-check flag, which later positive reviews can clear."""
    return _start_upsert_stream(
        aggregate_product_ratings(reviews.read(spark, schemas.REVIEWS)),
        "product_id",
        reviews,
        state_folder,
    )


def delivery_state(
    spark: SparkSession, shipments: Feed, state_folder: str
) -> LiveTable:
    """Maintain each order's latest shipment record by ``loaded_at``.

    Ties are broken by the latest ``delivery_date``, then the latest ``ship_date``.
    """
    latest_record = F.max(struct("loaded_at", "delivery_date", "ship_date")).alias(
        "latest"
    )
    latest_shipments_df = (
        shipments.read(spark, schemas.SHIPMENTS).groupBy("order_id").agg(latest_record)
    )
    shipment_dates_df = latest_shipments_df.select(
        "order_id", "latest.ship_date", "latest.delivery_date"
    )
    return _start_upsert_stream(
        shipment_dates_df.select("*", transit_days()),
        "order_id",
        shipments,
        state_folder,
    )
