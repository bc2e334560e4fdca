"""Test job resource usage: task sizing, shuffle volume and storage footprint."""

import uuid
from contextlib import contextmanager

import pytest

from martwright import Retail, SalesHistory, session
from martwright.operators import enrich
from martwright.operators.relational import find_new_rows
from martwright.plans import incremental
from martwright.queries import analytics, jobs, models
from martwright.sinks.snapshots import SnapshotStore
from tests.helpers import to_multiset, create_df, get_physical_plan


@contextmanager
def finished_stages(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_infos = map(
        sc.statusTracker().getStageInfo, {n for job in job_infos for n in job.stageIds}
    )
    executed_stage_ids = [
        stage.stageId for stage in stage_infos if stage and stage.numCompletedTasks
    ]
    stages += map(jvm_sc.statusStore().lastStageAttempt, executed_stage_ids)


@pytest.fixture
def assert_tasks_follow_input(spark, odd_folder, monkeypatch):
    """Assert that a query scales beyond one shuffle partition when its input needs several tasks."""
    monkeypatch.setattr(session, "TASK_BYTES", 48 * 1024, raising=False)

    def check(query):
        options = {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.localShuffleReader.enabled": "false",
        }
        with session.session_options(spark, options), finished_stages(spark) as stages:
            original_conf = spark.conf.getAll
            query(spark, odd_folder).collect()
            assert spark.conf.getAll == original_conf
        largest_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
        assert largest_stage.numCompleteTasks() > 2

    return check


def test_recommendation_tasks_scale_with_input_size(assert_tasks_follow_input):
    assert_tasks_follow_input(models.product_recommendations)


def test_load_shuffles_each_line_at_most_four_times(spark, odd_folder, tmp_path):
    lines = spark.range(50_000).selectExpr(
        "id % 100 + 1 AS order_id",
        "id AS item_id",
        "id AS product_id",
        "'1' AS quantity",
        "'9.5' AS list_price",
        "'0' AS discount",
    )
    orders = Retail(spark, odd_folder).raw("orders").filter("order_id <= 100")
    with finished_stages(spark) as stages:
        incremental.load_sales(SnapshotStore(spark, str(tmp_path)), lines, orders, 2.5)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 4.5 * 50_000
    assert {file.suffixes[-2] for file in tmp_path.rglob("*.parquet")} == {".zstd"}


def test_full_refresh_scales_tasks_and_uses_zstd(assert_tasks_follow_input, tmp_path):
    assert_tasks_follow_input(
        lambda spark, folder: jobs.full_refresh(spark, folder, str(tmp_path))
    )
    assert {file.suffixes[-2] for file in tmp_path.rglob("*.parquet")} == {".zstd"}


def test_line_prices_are_computed_after_orders_join(spark, odd_folder):
    plan = get_physical_plan(Retail(spark, odd_folder).fact_sales)
    after_join, _, before_join = plan.partition("Join")
    assert "final_price_usd" in after_join and "final_price_usd" not in before_join


def test_settings_impact_does_not_materialize_unused_columns(
    spark, odd_folder, monkeypatch
):
    materialized_columns = set()
    materialize = jobs.materialize

    def materialize_spy(df, *args):
        materialized_columns.update(df.columns)
        return materialize(df, *args)

    monkeypatch.setattr(jobs, "materialize", materialize_spy)
    jobs.settings_impact(spark, odd_folder)
    assert "final_price_eur" in materialized_columns and not materialized_columns & {
        "order_id",
        "customer_id",
        "staff_id",
    }


def test_delivery_metrics_are_computed_after_lookup_joins(spark, odd_folder):
    orders = Retail(spark, odd_folder).enriched_orders
    after_joins, _, before_joins = get_physical_plan(orders).partition("Join")
    assert "latency_days" in after_joins and "latency_days" not in before_joins
    assert orders.columns.index("delivery_status") < orders.columns.index(
        "customer_state"
    )


def test_find_new_rows_uses_single_shuffle(spark):
    incoming = create_df(
        spark, "a long, b string", [(1, None), (2, None), (2, None), (None, "x")]
    )
    new_rows = find_new_rows(
        incoming, create_df(spark, "b string, a long", [(None, 1), ("y", 3)])
    )
    assert get_physical_plan(new_rows).count("Exchange") == 1
    assert to_multiset(new_rows) == to_multiset([(2, None), (None, "x")])


def test_product_pair_tasks_scale_with_input_size(assert_tasks_follow_input):
    assert_tasks_follow_input(analytics.products_bought_together)


def test_cleaning_tasks_scale_with_input_size(assert_tasks_follow_input):
    assert_tasks_follow_input(jobs.clean_catalog)


def test_transform_tasks_scale_with_input_size(assert_tasks_follow_input):
    assert_tasks_follow_input(jobs.transform_catalog)


def test_sales_history_priced_by_month_matches_fact_table(spark, odd_folder, tmp_path):
    retail = Retail(spark, odd_folder)
    history = SalesHistory(spark, str(tmp_path))
    lines = retail.cleaned("order_items")
    orders = retail.cleaned("orders")
    history.load_lines(lines, orders, enrich.price_in_dollars)
    assert to_multiset(history.read()) == to_multiset(retail.sales)
    assert len(history.read().inputFiles()) == len(list(tmp_path.rglob("bucket=*")))


def test_sales_cube_tasks_scale_with_input_size(assert_tasks_follow_input):
    assert_tasks_follow_input(analytics.sales_cube)
