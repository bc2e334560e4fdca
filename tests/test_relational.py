"""Tests for the relational operators and their physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from martwright import Retail
from martwright.operators import relational, star
from martwright.operators.enrich import with_lookup
from martwright.operators.reports import monthly_sales
from martwright.session import session_options
from tests.helpers import to_multiset, create_df, collect_tuples, get_physical_plan

# Disable auto-broadcast joins and lower the AQE thresholds so small tables behave like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize(
    "kind, partitions", [("bigint", "32"), ("string", "32"), ("bigint", "2048")]
)
def test_skewed_join_key_is_split_between_aggregations(spark, kind, partitions):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast(kind).alias("key")
    fact_df = spark.range(0, 90_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("amount")
    )
    lookup_df = spark.range(90_000).selectExpr(
        f"{kind}(id) AS key", "id AS name", "id AS row_no"
    )
    with session_options(
        spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": partitions}
    ):
        totals_df = (
            with_lookup(fact_df, lookup_df, "key", name="name")
            .groupBy("key")
            .agg(F.count("name").alias("rows"), F.max("amount").alias("amount"))
            .agg(F.max("rows"), F.max("amount"))
        )
        assert collect_tuples(totals_df)[0][0] == 30_000
    assert "skew=true" in get_physical_plan(totals_df)


def test_order_with_many_versions_is_split_across_partitions(spark):
    order_id_expr = "if(id % 3 = 0, 0, id) AS order_id"
    key_exprs = [
        f"xxhash64(id, '{key}') AS {key}_id" for key in ("customer", "store", "staff")
    ]
    orders_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        order_id_expr, *key_exprs, "TIMESTAMP_NTZ '2016-01-01' AS order_date"
    )
    fact_df = star.fact_sales(spark.range(5).toDF("order_id"), orders_df)
    with session_options(spark, LARGE_TABLE_CONF):
        rows = fact_df.withColumn("task", F.spark_partition_id()).collect()
    assert to_multiset(row.order_id for row in rows) == {
        0: 30_000,
        1: 1,
        2: 1,
        3: 1,
        4: 1,
    }
    assert [row.order_id for row in rows if row.date_id is None] == [3]
    assert max(to_multiset(row.task for row in rows).values()) < 12_000


def test_skew_detection_reuses_join_exchange(spark, sample_folder):
    agg_df = Retail(spark, sample_folder).sales.agg(F.max(F.xxhash64("*")))
    agg_df.collect()
    final_plans = re.findall(
        r"(?s)== Final Plan ==(.*?)== Initial Plan ==", get_physical_plan(agg_df)
    )
    assert re.search(r"ReusedExchange \[order_id\S+ customer_id", "".join(final_plans))


def test_product_reports_shuffle_lines_only_to_deduplicate(spark, sample_folder):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = get_physical_plan(Retail(spark, sample_folder).product_totals)
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("kind", ["int", "string"])
def test_skew_join_matches_equi_join(spark, how, kind):
    left = create_df(
        spark, "key bigint, a int", [(0, 1), (None, 2), (1, 3), (1, 4), (2, 5)]
    )
    right = create_df(spark, "key bigint, b int", [(0, 1), (None, 2), (1, 3), (1, 4)])
    left, right = (
        df.withColumn("key", F.col("key").cast(kind)) for df in (left, right)
    )
    assert to_multiset(relational.skew_join(left, right, "key", how)) == to_multiset(
        left.join(right, "key", how)
    )


def test_first_per_key_takes_all_columns_from_same_row(spark):
    df = create_df(
        spark,
        "id int, a string, b int, row_no int",
        [(1, "a", 2, 9), (1, None, 1, 4), (1, "b", 0, 5)],
    )
    assert collect_tuples(relational.first_per_key(df, "id")) == [(1, None, 1)]
    assert collect_tuples(relational.first_per_key(df.drop("row_no"), "id")) == [
        (1, "a", 2)
    ]


def test_latest_per_key_treats_null_as_earliest(spark):
    df = create_df(
        spark,
        "id int, value string, seen int",
        [(1, "z", None), (1, None, -3), (2, "y", None)],
    )
    latest_df = relational.latest_per_key(df, ["id"], ["seen"])
    assert to_multiset(latest_df) == to_multiset([(1, None, -3), (2, "y", None)])


def test_global_rank_is_consecutive_across_partitions_and_ties(spark):
    scores_df = spark.range(30_000).withColumn("score", F.col("id") % 3)
    with session_options(spark, LARGE_TABLE_CONF):
        ranked = collect_tuples(
            relational.with_global_rank(
                scores_df, [F.desc("score"), F.col("id")], "rank"
            )
        )
    ranked.sort(key=lambda row: (-row[1], row[0]))
    assert [row[2] for row in ranked] == list(range(1, 30_001))


def test_report_prunes_columns_and_parses_each_once(spark, sample_folder):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            monthly_sales(Retail(spark, sample_folder).month_totals)
        )
    orders_scan = next(line for line in plan.splitlines() if "raw_orders" in line)
    assert "shipped_date" not in orders_scan
    assert "IsNotNull(customer_id)" in orders_scan
    assert not re.search(r"Filter .*RLIKE", plan)
