"""Tests for supporting report tables and the CLI. Main tables are validated against their SQL elsewhere."""

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, latest, run_sql, session_settings
from tillwise import cli
from tillwise.jobs.reports import REPORTS
from tillwise.operators import quality
from tillwise.plans import equivalent_sql
from tillwise.session import run_concurrently
from tillwise.sources import schemas, storage


@pytest.fixture(scope="module")
def read(spark, awkward, tmp_path_factory):
    """Run all reports and return a function that reads an output table into pandas."""
    out_dir = tmp_path_factory.mktemp("reports")
    run_concurrently(
        spark, lambda name: REPORTS[name](awkward, str(out_dir / name)), REPORTS
    )
    return lambda path: pq.read_table(
        latest(spark, (out_dir / path).parent) / (out_dir / path).name
    ).to_pandas()


def test_audit_lists_missing_days_and_all_columns(read):
    findings = read("data_quality/findings").set_index("check_name")
    assert (
        len(read("data_quality/missing_ledger_days"))
        == findings.loc["missing_days", "n"]
        > 0
    )
    assert len(read("data_quality/columns")) == sum(
        len(table.columns) for table in schemas.TABLES.values()
    )


def test_rankings_are_sorted_by_metric(read):
    for question, ranking in (
        read("business_questions/rankings")
        .sort_values("answer_rank")
        .groupby("question")
    ):
        assert ranking["figure"].tolist() == sorted(
            ranking["figure"], reverse=question != 4
        )


def test_supporting_tables_reconcile_with_kpis(read):
    kpis = read("executive_summary/kpis").iloc[0]
    for table_name in ("monthly_pnl", "yearly_growth"):
        assert read(f"executive_summary/{table_name}")[
            "gross_profit"
        ].sum() == pytest.approx(kpis["gross_profit"])
    assert (
        read("executive_summary/monthly_traffic")["sessions"].sum()
        == kpis["total_sessions"]
    )


def test_lifetime_value_is_summarised_over_all_customers(read):
    customers = read("lifetime_value/customers")
    summary = read("lifetime_value/summary").set_index("dimension")
    for measure in ("order_ltv", "payment_ltv"):
        expected = [customers[measure].mean(), customers[measure].median()]
        assert summary.loc[
            measure, ["mean_ltv", "median_ltv"]
        ].tolist() == pytest.approx(expected)


def test_retention_matrix_contains_all_cells(read):
    cells = read("customer_value/retention_cells")
    matrix = read("customer_value/retention_matrix").filter(regex="^month_")
    assert matrix.count().sum() == len(cells)
    assert matrix.sum().sum() == pytest.approx(cells["retention"].sum())


def test_campaigns_are_counted_and_binned_per_type(read, awkward):
    campaigns = awkward.promotions.toPandas()
    counts = (
        read("promotion_effect/campaign_counts")
        .query("dimension == 'promo_type'")
        .set_index("label")["n"]
    )
    assert counts.to_dict() == campaigns["promo_type"].value_counts().to_dict()
    histogram_counts = (
        read("promotion_effect/discount_histogram").groupby("promo_type")["n"].sum()
    )
    assert (
        histogram_counts.to_dict()
        == campaigns.groupby("promo_type")["discount_value"].count().to_dict()
    )


def test_size_guide_saves_20_percent_of_wrong_size_refunds(read):
    reasons = read("returns_cost/reasons").set_index("return_reason")
    saving = 0.2 * reasons.loc["wrong_size", "total_refund"]
    size_guide = read("returns_cost/size_guide").iloc[0]
    assert [size_guide["saving"], size_guide["payback_months"]] == pytest.approx(
        [saving, 12 * 500e6 / saving]
    )
    assert read("returns_cost/totals")["leading_saving"][0] == pytest.approx(
        reasons["saving"].nlargest(2).sum()
    )


def test_transit_grid_counts_all_pairs(read):
    assert (
        read("delivery_rating/grid")["n"].sum()
        == read("delivery_rating/bins")["n_pairs"].sum()
        > 0
    )


def test_review_tables_cover_every_rating(read, awkward):
    assert (
        read("review_actions/monthly_sentiment")["n_rated"].sum()
        == awkward.reviews.dropna(subset="rating").count()
    )
    shares = (
        read("review_actions/category_stars").groupby("category")["review_share"].sum()
    )
    assert shares.tolist() == pytest.approx([1] * len(shares))


def test_worst_device_has_nonzero_revenue_uplift(read):
    assert (
        read("traffic_funnel/device_uplift").query("is_worst")["revenue_uplift"].item()
        != 0
    )


@pytest.mark.parametrize(
    "name",
    ["business_questions", "executive_summary", "customer_value", "traffic_funnel"],
)
def test_report_scans_orders_once_and_cleans_up_scratch_tables(
    spark, awkward, tmp_path, monkeypatch, name
):
    write_table = storage.write_table
    plans = []
    paths = []

    def write_table_spy(df, path, *options):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        paths.append(path)
        return write_table(df, path, *options)

    monkeypatch.setattr(storage, "write_table", write_table_spy)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        REPORTS[name](awkward, str(tmp_path))
    assert "".join(plans).count(f"{schemas.ORDERS}.parquet") == 1
    assert all(
        storage.exists(spark, path) == path.startswith(str(tmp_path)) for path in paths
    )


def test_key_checks_scan_each_table_once(awkward):
    checks = quality.run_key_checks(
        {name: awkward.stored(name) for name in schemas.TABLES}, quality.KEYS
    )
    assert checks._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 10


def test_reports_run_on_empty_tables(spark, empty, tmp_path):
    reports = run_concurrently(
        spark, lambda name: REPORTS[name](empty, str(tmp_path / name)), REPORTS
    )
    for report, table, query in [
        ("executive_summary", "kpis", "executive_summary"),
        ("business_questions", "answers", "ten_business_questions"),
        ("data_quality", "findings", "data_quality_audit"),
    ]:
        assert_same_rows(
            reports[report][table].drop("wording").toArrow(),
            run_sql(equivalent_sql()[query], empty.root),
        )
    assert [
        tuple(row) for row in reports["company_influences"]["summary"].collect()
    ] == [(0, *[None] * 21)]


def test_cli_query_writes_result_and_preserves_unrelated_files(
    spark, awkward, tmp_path, capsys
):
    (tmp_path / "notes.txt").write_text("keep me")
    cli.main(
        ["query", "region_revenue", "--tables", awkward.root, "--out", str(tmp_path)]
    )
    assert "revenue_rank" in capsys.readouterr().out
    actual = pq.read_table(latest(spark, tmp_path) / "region_revenue")
    assert_same_rows(actual, run_sql(equivalent_sql()["region_revenue"], awkward.root))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_cli_load_stages_raw_csv(spark, tmp_path, capsys):
    (tmp_path / f"{schemas.GEOGRAPHY}.csv").write_text(
        "zip,city,region_name\n1,Alder,North\n"
    )
    cli.main(
        [
            "load",
            "--raw",
            str(tmp_path),
            "--tables",
            str(tmp_path / "staged"),
            "--only",
            schemas.GEOGRAPHY,
        ]
    )
    assert "created" in capsys.readouterr().out
