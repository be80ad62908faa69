from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    arrow_table,
    assert_same_rows,
    day,
    collect_rows,
    session_settings,
    table,
)
from tillwise.functions.numeric import as_doubles
from tillwise.operators.cohorts import cohort_retention
from tillwise.operators.sales import aggregate_daily_sales
from tillwise.sources import schemas, storage
from tillwise.streaming import live
from tillwise.streaming.cohort_merge import CohortStore
from tillwise.streaming.keyed_table import KeyedTable


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes one file per batch, runs a job on all available input and returns its table."""
    source_dir, file_ids = tmp_path / "feed", count()
    source_dir.mkdir()

    def run_job(job, *batches):
        for batch in batches:
            pq.write_table(batch, source_dir / f"{next(file_ids)}.parquet")
        return job(
            live.Feed(str(source_dir), files_per_batch=1), str(tmp_path / "state")
        ).result()

    return run_job


def batch(name, columns, *rows):
    return arrow_table(
        name, [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


def crash_at_marker(monkeypatch, marker: str, after_writing: bool):
    """Inject a failure immediately before or after the job writes a commit marker."""

    def failing_write(write, spark, path, content):
        if after_writing or not path.endswith(marker):
            write(spark, path, content)
        if path.endswith(marker):
            raise OSError("made-up crash")

    for name in ("write_json", "commit_json"):
        monkeypatch.setattr(
            storage, name, partial(failing_write, getattr(storage, name))
        )


def test_keyed_table_upserts_match_dict_across_replays_and_compaction(spark, tmp_path):
    def make_df(values):
        return spark.createDataFrame(list(values.items()), "key int, value string")

    keyed_table = KeyedTable(
        spark, str(tmp_path), make_df({}).schema, ["key"], n_buckets=2, merge_parts=2
    )
    expected = {}
    assert keyed_table.read().count() == 0
    batches = [
        (0, {1: "a", 2: "b"}),
        (1, {2: None}),
        (2, {3: "c"}),
        (2, {3: "c"}),
        (10, {}),
        (11, {1: "z"}),
    ]
    for batch_id, changes in batches:
        assert dict(keyed_table.upsert(make_df(changes), batch_id).collect()) == changes
        expected |= changes
        assert collect_rows(keyed_table.read(), "key", "value") == sorted(
            expected.items()
        )
    assert collect_rows(keyed_table.read(before=1), "key", "value") == [
        (1, "a"),
        (2, "b"),
    ]
    assert len(keyed_table.read().inputFiles()) <= 2
    with pytest.raises(ValueError, match="cannot follow"):
        keyed_table.upsert(make_df({}), 10)


def test_upsert_and_lookup_only_access_affected_buckets(spark, tmp_path, monkeypatch):
    def make_df(n_keys, value):
        return spark.range(n_keys).selectExpr("id as key", f"{value} as value")

    keyed_table = KeyedTable(
        spark, str(tmp_path), make_df(0, 0).schema, ["key"], n_buckets=4, merge_parts=3
    )
    initial_files = set(keyed_table.upsert(make_df(1000, 0), 0).inputFiles())
    monkeypatch.setattr(
        storage, "file_sizes", lambda *_: pytest.fail("past batches were listed")
    )
    for batch_id in range(1, 7):
        keyed_table.upsert(make_df(1, batch_id), batch_id)
    current_files = set(keyed_table.read().inputFiles())
    assert (
        len(initial_files) == 4
        and initial_files < current_files
        and len(current_files) <= 6
    )

    matched = keyed_table.look_up(make_df(1, 0))
    assert collect_rows(matched, "key", "value") == [(0, 6)]
    assert len(initial_files & set(matched.inputFiles())) == 1
    plan = matched._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("Window") < plan.index("LeftSemi")


def test_order_lookup_with_outlier_ids_scans_and_shuffles_only_matching_orders(
    spark, tmp_path
):
    spark.range(200_000).selectExpr("id div 2 as order_id", "1 as zip").write.parquet(
        str(tmp_path / "orders")
    )
    lines = table(
        spark,
        schemas.LINES,
        "order_id",
        [(3,), (90_000,), (90_001,), (90_001,), (10**15,), (None,)],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        orders = live.lookup_orders(lines, spark.read.parquet(str(tmp_path / "orders")))
        plan = orders._jdf.queryExecution().executedPlan().toString()
        assert collect_rows(orders, "order_id") == [(3,), (90_000,), (90_001,)]
    assert (
        plan.index("partial_first")
        < plan.index("BroadcastHashJoin")
        < plan.index("LeftSemi")
    )
    assert all(bound in plan for bound in ("<= 3)", ">= 90000)", "<= 90001)"))
    assert live.lookup_orders(
        lines.limit(0), spark.read.parquet(str(tmp_path / "orders"))
    ).isEmpty()


@pytest.mark.parametrize("after_writing", [False, True])
def test_daily_revenue_recovers_from_mid_batch_failure(
    awkward, deliver, monkeypatch, after_writing
):
    lines = pq.read_table(awkward.path(schemas.LINES))
    job = partial(live.daily_revenue, awkward)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        crash_at_marker(patch, "/manifests/1.json", after_writing)
        deliver(job, lines[:200], lines[200:400])
    expected = aggregate_daily_sales(awkward.lines, awkward.orders, awkward.products)
    assert_same_rows(
        as_doubles(deliver(job, lines[400:])).toArrow(), as_doubles(expected).toArrow()
    )


def test_late_order_reduces_max_gap_and_duplicates_are_ignored(spark, deliver):
    make_orders = partial(
        batch, schemas.ORDERS, "order_id customer_id order_date payment_value"
    )
    job = partial(live.customer_activity, spark)
    columns = ("customer_id", "n_orders", "payment_ltv", "max_gap_days")
    order = (1, 7, "2020-01-01", 10)
    first_batch = make_orders(
        order,
        order,
        (2, 7, "2020-01-31", None),
        (3, 8, "2020-05-05", None),
        (4, None, "2020-05-05", 1),
    )
    assert collect_rows(deliver(job, first_batch), *columns) == [
        (7, 2, 10, 30),
        (8, 1, 0, None),
    ]
    late_batch = make_orders(order, (5, 7, "2020-01-11", 5), (6, 8, "2020-05-05", 2))
    assert collect_rows(deliver(job, late_batch), *columns) == [
        (7, 3, 15, 20),
        (8, 2, 2, 0),
    ]


def test_positive_reviews_clear_qa_flag(spark, deliver):
    make_reviews = partial(batch, schemas.REVIEWS, "product_id rating")
    job = partial(live.product_rating_watch, spark)
    negative = make_reviews(*[(1, 2)] * 11, *[(2, 1)] * 10, (2, None), (None, 1))
    assert collect_rows(
        deliver(job, negative), "product_id", "n_reviews", "qa_flag"
    ) == [(1, 11, True), (2, 10, False)]
    updated = deliver(job, make_reviews(*[(1, 4)] * 11))
    assert collect_rows(updated, "product_id", "pct_negative", "qa_flag") == [
        (1, 50, False),
        (2, 100, False),
    ]


def test_stale_shipment_update_does_not_overwrite_newer_state(spark, deliver):
    make_updates = partial(
        batch, schemas.SHIPMENTS, "order_id loaded_at ship_date delivery_date"
    )
    job = partial(live.delivery_state, spark)
    shipped = day("2020-01-01")
    delivered = day("2020-01-04")
    deliver(
        job,
        make_updates(
            (1, delivered, shipped, delivered),
            (2, shipped, shipped, None),
            (3, shipped, shipped, delivered),
        ),
    )
    state = deliver(
        job,
        make_updates(
            (1, shipped, shipped, None),
            (2, shipped, shipped, delivered),
            (3, delivered, None, None),
        ),
    )
    assert collect_rows(state, *state.columns) == [
        (1, shipped, delivered, 3),
        (2, shipped, delivered, 3),
        (3, None, None, None),
    ]


def test_late_first_order_reassigns_cohort_after_interrupted_load(
    spark, tmp_path, monkeypatch
):
    store = CohortStore(spark, str(tmp_path))
    make_orders = partial(table, spark, schemas.ORDERS, "customer_id order_date")
    columns = ("load_no", "cohort_month", "period_no", "n_active", "retention")
    store.merge(
        1,
        make_orders(
            [
                (1, "2020-02-10"),
                (1, "2020-03-01"),
                (2, "2020-02-20"),
                (None, "2019-01-01"),
            ]
        ),
    )
    late_orders = make_orders([(1, "2020-01-31"), (2, "2020-02-20")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        crash_at_marker(patch, "/loads/2/v000001/_complete", after_writing=False)
        store.merge(2, late_orders)
    assert store.finished_loads() == [1]
    with pytest.raises(ValueError, match="Load 2 was interrupted"):
        store.merge(3, late_orders)

    store.merge(2, late_orders)
    store.merge(2, late_orders)
    january = day("2020-01-01")
    february = day("2020-02-01")
    assert collect_rows(store.cells(), *columns) == [
        (1, february, 0, 2, 1),
        (1, february, 1, 1, 0.5),
        *[(2, january, period, 1, 1) for period in range(3)],
        (2, february, 0, 1, 1),
    ]
    with pytest.raises(ValueError, match="higher number"):
        store.merge(0, late_orders)


def test_yearly_merge_accepts_appends_to_latest_year_and_rejects_other_changes(
    spark, tmp_path
):
    def make_orders(*rows):
        return table(
            spark,
            schemas.ORDERS,
            "customer_id order_date loaded_at",
            [(customer, date, date) for customer, date in rows],
        )

    store = CohortStore(spark, str(tmp_path))
    january_order = (1, "2022-01-10")
    orders = [january_order, (1, "2022-07-01"), (2, "2022-08-01"), (2, "2023-01-05")]
    store.merge_yearly_loads(make_orders(january_order))
    store.merge_yearly_loads(make_orders(*orders))
    assert_same_rows(
        store.cells([2023]).drop("load_no").toArrow(),
        cohort_retention(make_orders(*orders)).toArrow(),
    )
    assert_same_rows(
        store.cells([2022]).drop("load_no").toArrow(),
        cohort_retention(make_orders(*orders[:3])).toArrow(),
    )

    files_before = set(tmp_path.rglob("*"))
    store.merge_yearly_loads(make_orders(*orders, *orders))
    with pytest.raises(ValueError, match="2022 has changed"):
        store.merge_yearly_loads(make_orders(*orders, (3, "2022-12-31")))
    with pytest.raises(ValueError, match="2023 has lost orders"):
        store.merge_yearly_loads(
            make_orders(*orders[:3], (4, "2023-02-01"), (5, "2023-02-01"))
        )
    assert set(tmp_path.rglob("*")) == files_before

    store.merge_yearly_loads(
        make_orders((9, "2022-01-01"), (None, "2024-01-01")), verify_closed=False
    )
    assert (
        store.finished_loads() == [2022, 2023, 2024]
        and store.cells([2024]).count() == 4
    )
