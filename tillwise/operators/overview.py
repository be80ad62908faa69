"""Metrics across all business areas: the headline KPIs and the ten standard business questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    create_map,
    expr,
    lit,
    when,
)

from tillwise.functions.numeric import (
    ColumnOrName,
    round_off_noise,
    double,
    fraction,
    look_up,
    safe_divide,
    total,
)
from tillwise.functions.windows import rank_by
from tillwise.operators import customers, returns, sales
from tillwise.operators.joins import union_by_name, with_scalars
from tillwise.sources.catalog import Catalog

QUESTIONS = {
    1: "What is the median number of days between a customer's consecutive orders?",
    2: "Which product segment has the highest mean list-price margin?",
    3: "What is the commonest return reason in the focus category?",
    4: "Which traffic source has the lowest mean bounce rate?",
    5: "What percentage of order lines use a promotion?",
    6: "Which age group places the most orders per customer?",
    7: "Which region earns the most revenue?",
    8: "What is the commonest payment method of cancelled orders?",
    9: "Which standard size is returned most often per line sold?",
    10: "Which number of instalments has the highest mean payment?",
}
_ASCENDING_QUESTIONS = (4,)


def summarize_kpis(catalog: Catalog, orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the headline KPIs as a single row, given the deduplicated ``orders``.

    Revenue and cost come from ``ledger``, which may be rolled up to any grain. Order values
    come from the order lines, so the two may not reconcile.
    """
    buyers = customers.lifetime_value(catalog.customers, customers.buyer_totals(orders))
    totals = with_scalars(
        sales.compute_profit_and_loss(ledger),
        orders.agg(count("*").alias("n_orders")),
        buyers.agg(count("*").alias("n_customers"), customers.repeat_rate()),
        catalog.lines.agg(
            count("*").alias("n_lines"),
            safe_divide(total(sales.line_revenue()), count_distinct("order_id")).alias(
                "mean_order_value"
            ),
            fraction(col("promo_id").isNotNull()).alias("promo_usage_rate"),
        ),
        catalog.returns.agg(
            count("*").alias("n_returns"), total("refund_amount").alias("total_refund")
        ),
        catalog.reviews.agg(avg("rating").alias("mean_rating")),
        catalog.promotions.agg(count("*").alias("n_promotions")),
        catalog.inventory.agg(
            avg("fill_rate").alias("mean_fill_rate"),
            avg("stockout_flag").alias("stockout_rate"),
        ),
        catalog.traffic.agg(total("sessions").alias("total_sessions")),
    )
    return totals.select(
        col("revenue").alias("total_revenue"),
        col("cogs").alias("total_cogs"),
        "gross_profit",
        col("margin").alias("gross_margin"),
        "n_orders",
        "n_customers",
        "mean_order_value",
        safe_divide("n_returns", "n_lines").alias("return_rate"),
        "mean_rating",
        "n_promotions",
        "promo_usage_rate",
        "repeat_rate",
        "total_refund",
        "mean_fill_rate",
        "stockout_rate",
        "total_sessions",
    )


def _select_candidates(
    question: int | Column,
    df: DataFrame,
    metric: ColumnOrName,
    answer: str | None = None,
) -> DataFrame:
    label = col(answer) if answer else lit(None).cast("string")
    return df.select(
        lit(question).alias("question"),
        label.alias("answer"),
        double(metric).alias("figure"),
    )


def rank_candidate_answers(
    catalog: Catalog, orders: DataFrame, focus_category: str = "Streetwear"
) -> DataFrame:
    """Rank the candidate answers to each of the ``QUESTIONS``, breaking ties by ascending label.

    Four questions read the deduplicated ``orders``, so pass a materialized DataFrame.
    """
    gaps = customers.compute_gap_quantiles(customers.count_order_gaps(orders))
    segments = (
        catalog.products.filter("segment is not null")
        .groupBy("segment")
        .agg(sales.catalog_margin().alias("margin"))
    )
    reasons = returns.rank_category_return_reasons(
        catalog.returns, catalog.products.filter(col("category") == focus_category)
    )
    by_source = catalog.traffic.filter("traffic_source is not null").groupBy(
        "traffic_source"
    )
    buyers = customers.lifetime_value(catalog.customers, customers.buyer_totals(orders))
    age_groups = customers.compute_repeat_rates(buyers, by=["age_group"]).filter(
        "dimension = 'age_group'"
    )
    payments = sales.compute_payment_mix(orders)
    sizes = returns.return_rates(
        catalog.returns, catalog.lines, catalog.products
    ).filter("dimension = 'size'")
    payment_question = look_up("dimension", {"cancelled_method": 8, "installments": 10})
    payment_metric = expr("if(dimension = 'installments', mean_payment, n_orders)")
    candidates = [
        _select_candidates(1, gaps, "p50"),
        _select_candidates(2, segments, "margin", "segment"),
        _select_candidates(3, reasons, "n_returns", "return_reason"),
        _select_candidates(
            4,
            by_source.agg(avg("bounce_rate").alias("bounce")),
            "bounce",
            "traffic_source",
        ),
        _select_candidates(
            5, catalog.lines, 100 * fraction(col("promo_id").isNotNull())
        ),
        _select_candidates(6, age_groups, "mean_orders", "label"),
        _select_candidates(
            7,
            sales.region_revenue(orders, catalog.lines, catalog.geography),
            "revenue",
            "region_name",
        ),
        _select_candidates(9, sizes, "return_rate", "label"),
        _select_candidates(payment_question, payments, payment_metric, "label"),
    ]
    score = round_off_noise(
        when(col("question").isin(*_ASCENDING_QUESTIONS), -col("figure")).otherwise(
            col("figure")
        )
    )
    rank = rank_by(score.desc(), "answer", within=["question"])
    return (
        union_by_name(candidates)
        .filter("figure is not null")
        .withColumn("answer_rank", rank)
    )


def select_top_answers(rankings: DataFrame) -> DataFrame:
    """Return each question with its top answer from ``rank_candidate_answers``, or null if it has no candidates."""
    question_map = create_map(
        *[lit(part) for question in QUESTIONS.items() for part in question]
    )
    questions = rankings.sparkSession.tvf.explode(question_map).toDF(
        "question", "wording"
    )
    return questions.join(
        rankings.filter("answer_rank = 1").drop("answer_rank"), "question", "left"
    )
