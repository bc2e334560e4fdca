"""Test that streaming jobs match their batch equivalents after a restart and micro-batch replay."""

import shutil

import pytest
from pyspark.sql import functions as F

from martwright import Retail, cli
from martwright.functions.orders import delivery_counts, delivery_status
from martwright.operators.history import latest_orders
from martwright.operators.relational import decimals_as_doubles
from martwright.operators.reports import filter_dated_sales, monthly_sales
from martwright.plans.incremental import MATCHED_SALES
from martwright.schemas import RAW_SCHEMAS
from martwright.sinks.snapshots import SnapshotStore
from martwright.sources.rates import parse_rate_history
from martwright.streaming.lines import (
    CLEANED_LINES,
    MONTHLY_SALES,
    QUALITY_COUNTERS,
    compute_quality_counters,
)
from martwright.streaming.orders import DELIVERY_COUNTS, start_delivery_counts
from martwright.streaming.rates import CURRENT_RATES
from martwright.streaming.runner import StreamRunner, read_landing_stream
from tests.helpers import to_multiset, create_df, collect_tuples


@pytest.fixture
def retail(spark, odd_folder):
    return Retail(spark, odd_folder)


@pytest.fixture
def run_stream(spark, tmp_path):
    """Run a job on two batches of files, simulating a crash in between: the first batch's output
    is written, but the job restarts from a checkpoint that has no commit for that batch.
    """

    def run(job, *options, **tables):
        batches = {
            name: df.randomSplit([1.0, 1.0], seed=5) for name, df in tables.items()
        }
        path_args = [f"--{name}={tmp_path / name}" for name in [*tables, "output"]]

        def write_and_process_batch(batch_index, checkpoint_dir):
            for name, splits in batches.items():
                splits[batch_index].write.parquet(str(tmp_path / name), "append")
            cli.main(
                ["stream", job, *path_args, *options, f"--checkpoint={checkpoint_dir}"]
            )

        write_and_process_batch(0, tmp_path / "first")
        shutil.copytree(
            tmp_path / "first",
            tmp_path / "crashed",
            ignore=shutil.ignore_patterns("commits"),
        )
        write_and_process_batch(1, tmp_path / "crashed")
        return SnapshotStore(spark, str(tmp_path / "output")).latest()

    return run


def test_valid_lines_are_written_exactly_once(retail, run_stream):
    snapshot = run_stream("clean-lines", lines=retail.raw("order_items"))
    assert to_multiset(snapshot.read(CLEANED_LINES)) == to_multiset(
        retail.cleaned("order_items")
    )
    assert len(snapshot.read(CLEANED_LINES).inputFiles()) == len(snapshot.folders())


def test_lines_join_headers_regardless_of_arrival_order(retail, run_stream):
    snapshot = run_stream(
        "fact-sales",
        "--rate=7.77",
        lines=retail.raw("order_items"),
        orders=retail.raw("orders"),
    )
    assert to_multiset(snapshot.read(MATCHED_SALES)) == to_multiset(
        filter_dated_sales(retail.fact_sales)
    )


def test_late_arriving_lines_update_monthly_totals(retail, odd_folder, run_stream):
    orders_arg = f"--orders={odd_folder}/raw_orders.parquet"
    totals_df = run_stream(
        "monthly-sales", orders_arg, lines=retail.raw("order_items")
    ).read(MONTHLY_SALES)
    expected_df = monthly_sales(retail.month_totals)
    assert to_multiset(
        decimals_as_doubles(totals_df.drop("line_count"))
    ) == to_multiset(expected_df)
    assert (
        totals_df.agg(F.sum("line_count")).first()[0]
        == filter_dated_sales(retail.sales).count()
    )


def test_delivery_counts_reflect_latest_order_versions(retail, run_stream):
    snapshot = run_stream("delivery-counts", orders=retail.raw("orders"))
    count_exprs = delivery_counts(
        delivery_status(F.col("required_date"), F.col("shipped_date"))
    )
    expected_df = (
        latest_orders(retail.raw("orders")).groupBy("store_id").agg(*count_exprs)
    )
    assert to_multiset(snapshot.read(DELIVERY_COUNTS)) == to_multiset(expected_df)


def test_quality_counters_count_each_line_once(retail, run_stream):
    counters_df = run_stream("quality-counters", lines=retail.raw("order_items")).read(
        QUALITY_COUNTERS
    )
    assert to_multiset(counters_df) == to_multiset(
        compute_quality_counters(retail.raw("order_items"))
    )
    assert (
        counters_df.agg(F.sum("rows_seen")).first()[0]
        == retail.raw("order_items").count()
    )


def test_keeps_latest_valid_rate_per_currency(retail, run_stream):
    payloads_df = retail.source.rate_payloads()
    history = collect_tuples(
        parse_rate_history(payloads_df).orderBy("fetched_at", "fetch_id")
    )
    expected = {
        code: (code, rate, fetch_id, fetched_at)
        for fetch_id, fetched_at, code, rate, is_fallback in history
        if not is_fallback and rate is not None and code not in ("", "N/A")
    }
    snapshot = run_stream("current-rates", payloads=payloads_df)
    assert to_multiset(snapshot.read(CURRENT_RATES)) == to_multiset(expected.values())


def test_running_stream_drops_store_with_no_remaining_orders(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    schema = RAW_SCHEMAS["orders"]
    store = SnapshotStore(spark, str(tmp_path / "output"))

    def append_order_version(store_id, shipped_date, extracted_at):
        order = (
            1,
            1,
            "2",
            "2019-05-01",
            "2019-05-03",
            shipped_date,
            store_id,
            1,
            extracted_at,
            store_id,
        )
        create_df(spark, schema, [order]).write.parquet(landing_dir, "append")

    def process_and_collect_counts():
        query.processAllAvailable()
        return collect_tuples(store.latest().read(DELIVERY_COUNTS))

    append_order_version(7, None, "100")
    runner = StreamRunner(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    query = start_delivery_counts(
        read_landing_stream(spark, landing_dir, schema), store, runner
    )
    try:
        assert process_and_collect_counts() == [(7, 0, 0, 1)]
        append_order_version(8, "2019-05-04", "200")
        append_order_version(9, None, "50")
        assert process_and_collect_counts() == [(8, 0, 1, 0)]
    finally:
        query.stop()


def test_monthly_totals_do_not_use_state_store(
    retail, odd_folder, run_stream, tmp_path
):
    lines_df = retail.raw("order_items").filter("order_id BETWEEN 1 AND 50")
    snapshot = run_stream(
        "monthly-sales", f"--orders={odd_folder}/raw_orders.parquet", lines=lines_df
    )
    assert (
        snapshot.read(MONTHLY_SALES).count()
        and not (tmp_path / "crashed" / "state").exists()
    )


def test_deduplicates_across_batches_without_state_store(retail, run_stream, tmp_path):
    order_filter = "order_id BETWEEN 1 AND 50"
    lines_df = retail.raw("order_items").filter(order_filter)
    snapshot = run_stream("clean-lines", lines=lines_df.union(lines_df))
    assert to_multiset(snapshot.read(CLEANED_LINES)) == to_multiset(
        retail.cleaned("order_items").filter(order_filter)
    )
    assert not (tmp_path / "crashed" / "state").exists()
