"""Test the shuffle volume of incremental sales loads and that partitioning never changes results."""

import pytest
from pyspark.sql import functions as F

from martwright import Settings
from martwright.operators import relational
from martwright.operators.cleaning import clean
from martwright.operators.enrich import price_lines
from martwright.operators.star import fact_sales
from martwright.plans import incremental
from martwright.session import session_options
from martwright.sinks.snapshots import SnapshotStore
from tests.helpers import to_multiset, create_df
from tests.test_footprint import finished_stages


def make_order_lines(ids_df, lines_per_order=1):
    return ids_df.select(
        "id", F.explode(F.sequence(F.lit(1), F.lit(lines_per_order))).alias("item")
    ).selectExpr(
        "id AS order_id",
        "bigint(item) AS item_id",
        "7L AS product_id",
        "'1' AS quantity",
        "'9.5' AS list_price",
        "'0' AS discount",
    )


def make_order_headers(ids_df, customer_id=1):
    return ids_df.selectExpr(
        "id AS order_id",
        f"{customer_id}L AS customer_id",
        "2L AS store_id",
        "3L AS staff_id",
        "'2019-05-06' AS order_date",
    )


def count_load_shuffle_records(store, lines_df, headers_df):
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_options(store.spark, no_broadcast_conf), finished_stages(
        store.spark
    ) as stages:
        incremental.load_sales(store, lines_df, headers_df, 2.5)
    return sum(stage.shuffleWriteRecords() for stage in stages)


def test_lines_are_shuffled_twice_and_written_to_one_file_per_bucket(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), ids_per_bucket=25)
    ids_df = spark.range(100)
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            count_load_shuffle_records(
                store, make_order_lines(ids_df, 500), make_order_headers(ids_df)
            )
            < 2.1 * 50_000
        )
    fact_df = incremental.read_sales(store)
    assert fact_df.count() == 50_000 and len(fact_df.inputFiles()) == 4


def test_large_batch_does_not_shuffle_lines_of_unaffected_orders(spark, tmp_path):
    even_ids_df = spark.range(0, 220_000, 2_000)
    odd_ids_df = spark.range(1, 220_000, 2)

    def measure_shuffle(lines_per_order):
        store = SnapshotStore(spark, str(tmp_path / str(lines_per_order)))
        history_df = make_order_lines(even_ids_df, lines_per_order).union(
            make_order_lines(spark.range(1, 2))
        )
        incremental.load_sales(store, history_df, make_order_headers(even_ids_df), 2.5)
        return count_load_shuffle_records(
            store, make_order_lines(odd_ids_df), make_order_headers(odd_ids_df)
        )

    assert (
        measure_shuffle(lines_per_order=1_000)
        < measure_shuffle(lines_per_order=1) + 1_000
    )


@pytest.mark.parametrize("crowded_rows", [0, 30, 1_000])
def test_facts_do_not_depend_on_bucket_skew_threshold(
    spark, tmp_path, monkeypatch, crowded_rows
):
    def make_ids(*values):
        return create_df(spark, "id long", [(value,) for value in values])

    monkeypatch.setattr(incremental, "_CROWDED_ROWS", crowded_rows)
    store = SnapshotStore(spark, str(tmp_path), ids_per_bucket=10)
    rules = Settings().rules
    colliding_id = 11 + relational._BITMAP_BITS
    early_batch = make_order_lines(
        make_ids(1, 1, 2, 11, colliding_id, -25, None), 2
    ), make_order_headers(make_ids(1, 11, 11, 31))
    late_batch = make_order_lines(make_ids(1), 40).union(
        make_order_lines(make_ids(31, 32))
    ), make_order_headers(make_ids(1, 2, 11, -25), 9)
    for batch in (early_batch, late_batch, late_batch):
        incremental.load_sales(store, *batch, 2.5)
    lines_df, headers_df = map(
        relational.stack, zip(early_batch, late_batch, strict=True)
    )
    priced_df = price_lines(clean(lines_df, rules("order_items")), "EGP", F.lit(2.5))
    expected_df = fact_sales(priced_df, clean(headers_df, rules("orders")))
    assert to_multiset(incremental.read_sales(store)) == to_multiset(expected_df)


def test_skewed_order_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "_CROWDED_ROWS", 10_000)
    lines_df = make_order_lines(spark.range(40_000)).withColumns(
        {"item_id": F.col("order_id"), "order_id": F.col("order_id") * 0}
    )
    store = SnapshotStore(spark, str(tmp_path))
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_options(spark, small_partition_conf), finished_stages(spark) as stages:
        incremental.load_sales(store, lines_df, make_order_headers(spark.range(1)), 2.5)
    assert (
        max(stage.shuffleReadRecords() / stage.numCompleteTasks() for stage in stages)
        < 20_000
    )
    assert incremental.read_sales(store).count() == 40_000


def test_bitmap_filter_keeps_all_rows_with_matching_ids(spark):
    expected_rows = [(value,) for value in (None, -1, 63, 64, 64, 2**63 - 1, -(2**63))]
    bitmap = relational.build_id_bitmap(
        create_df(spark, "id long", expected_rows), "id"
    )
    df = create_df(spark, "id long", [*expected_rows, (1,), (62,), (65,), (127,)])
    assert to_multiset(relational.filter_by_bitmap(df, bitmap, "id")) == to_multiset(
        expected_rows
    )
