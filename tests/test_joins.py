import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from tests.support import assert_same_rows, collect_rows, run_sql, session_settings
from tillwise.operators.joins import join_dimensions, with_scalars
from tillwise.plans import all_queries, equivalent_sql

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: 50% of rows have key 0, 10% have a null key and some keys have no dimension match."""
    return spark.range(0, 32_000, 1, 16).selectExpr(
        "case when id % 2 = 0 then 0 when id % 10 > 1 then id end as key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(30_000).selectExpr("id as key", "id % 7 as label")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, facts, dimension, how):
    with session_settings(spark, NO_BROADCAST):
        assert_same_rows(
            join_dimensions(facts, how, key=dimension).toArrow(),
            facts.join(dimension, "key", how).toArrow(),
        )


def test_hot_key_rows_are_distributed_across_partitions(spark, facts, dimension):
    with session_settings(spark, NO_BROADCAST):
        partition_counts_df = (
            join_dimensions(facts, key=dimension)
            .groupBy(spark_partition_id())
            .agg(count_if(col("key") == 0))
        )
        hot_key_counts = [row[1] for row in partition_counts_df.collect()]
    assert sum(hot_key_counts) == 16_000
    assert max(hot_key_counts) < 16_000 / 3


def test_dimension_is_broadcast_only_within_size_threshold(spark, facts, dimension):
    def uses_broadcast_join():
        return (
            "BroadcastHashJoin"
            in join_dimensions(facts, key=dimension)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert uses_broadcast_join()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert not uses_broadcast_join()


@pytest.mark.parametrize(
    "name", ["daily_category_series", "rating_breakdown", "discount_band_economics"]
)
def test_queries_match_reference_sql_with_broadcast_disabled(spark, awkward, name):
    with session_settings(spark, NO_BROADCAST):
        actual = all_queries()[name](spark, awkward.root).toArrow()
    assert_same_rows(actual, run_sql(equivalent_sql()[name], awkward.root))


def test_scalars_are_added_to_every_row_and_null_for_empty_summary(spark):
    df = spark.range(2)
    result_df = with_scalars(
        df,
        df.selectExpr("count(*) as n", "max(id) as top"),
        df.filter("id < 0").toDF("none"),
    )
    assert collect_rows(result_df, "id", "n", "top", "none") == [
        (0, 2, 1, None),
        (1, 2, 1, None),
    ]
