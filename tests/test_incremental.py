"""Test that incremental loads produce the same tables as a full refresh."""

import random
from itertools import groupby

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright import RawFolder, Settings, cli
from martwright.operators.cleaning import clean
from martwright.operators.enrich import price_lines
from martwright.operators.history import build_address_history
from martwright.operators.relational import stack
from martwright.operators.star import fact_sales
from martwright.plans import incremental
from martwright.queries import mart_sql
from martwright.sinks.snapshots import SnapshotStore
from tests.comparison import assert_matches_sql
from tests.helpers import to_multiset, create_df, collect_tuples


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "store"), ids_per_bucket=500)


def test_upserts_are_order_independent_and_idempotent(spark, odd_folder, store):
    batches = (
        RawFolder(spark, odd_folder).table("orders").randomSplit([1.0] * 3, seed=3)
    )
    for batch in [*batches, batches[0], batches[0].limit(0)]:
        incremental.upsert_orders(store, batch)
    assert_matches_sql(
        store.latest().read(incremental.ORDERS), mart_sql.LATEST_ORDERS, odd_folder
    )


def test_fact_table_matches_full_refresh_after_each_batch(spark, odd_folder, store):
    source = RawFolder(spark, odd_folder)
    settings = Settings()
    lines = source.table("order_items").randomSplit([1.0] * 2, seed=1)
    orders = source.table("orders").randomSplit([1.0] * 2, seed=2)
    batches = [
        (lines[0], orders[0].limit(0)),
        (lines[1], orders[0]),
        (lines[0], orders[1]),
    ]
    for num_loaded, batch in enumerate(batches, 1):
        incremental.load_sales(store, *batch, rate=2.5)
        all_lines, all_orders = map(stack, zip(*batches[:num_loaded], strict=True))
        priced_lines = price_lines(
            clean(all_lines, settings.rules("order_items")), "EGP", F.lit(2.5)
        )
        expected = fact_sales(priced_lines, clean(all_orders, settings.rules("orders")))
        assert to_multiset(incremental.read_sales(store)) == to_multiset(expected)


def test_cli_load_matches_reference_sql(odd_folder, store):
    cli.main(["load", odd_folder, "--output", store.folder, "--rate", "7.77"])
    assert_matches_sql(incremental.read_sales(store), mart_sql.FACT_SALES, odd_folder)


def test_only_affected_buckets_are_rewritten(spark, store):
    snapshot = store.latest()
    snapshot.append("ids", spark.range(2_000).toDF("order_id"))
    snapshot.commit()
    original_folders = snapshot.folders()
    updates = create_df(spark, "order_id long", [(1_700,)])
    snapshot.replace("ids", updates, snapshot.buckets_of(updates))
    snapshot.commit()
    assert len(original_folders & store.latest().folders()) == 3
    assert store.latest().read("ids").count() == 1_501
    assert [path.rpartition("/")[2] for path in store.unused_folders()] == ["bucket=3"]


def test_merging_high_order_ids_skips_existing_buckets(spark, odd_folder, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    existing_orders = (
        RawFolder(spark, odd_folder)
        .table("orders")
        .filter("order_id BETWEEN 1 AND 100")
    )
    incremental.upsert_orders(store, existing_orders)
    snapshot = store.latest()
    original_folders = store.latest().folders()
    new_orders = existing_orders.withColumn(
        "order_id", existing_orders.order_id + 2**30
    )
    before, after = incremental.merge_orders(snapshot, new_orders)
    assert not before.inputFiles() and original_folders < snapshot.folders()
    assert snapshot.read(incremental.ORDERS).count() == 2 * after.count() > 0


def test_sparse_ids_require_fixed_bucket_count(spark, tmp_path):
    ids = spark.range(200_000).select(F.xxhash64("id").alias("order_id"))
    with pytest.raises(ValueError, match="number of buckets"):
        SnapshotStore(spark, str(tmp_path)).latest().buckets_of(ids)
    assert (
        len(SnapshotStore(spark, str(tmp_path), buckets=4).latest().buckets_of(ids))
        == 4
    )


def test_appended_batches_are_tracked_and_compacted(spark, store):
    for order_id in range(7):
        snapshot = store.latest()
        snapshot.append("ids", create_df(spark, "order_id long", [(order_id,)]))
        snapshot.compact(max_folders=3)
        snapshot.commit(batch_id=order_id)
    snapshot = store.latest()
    assert snapshot.has_applied(6) and not snapshot.has_applied(7)
    with pytest.raises(ValueError, match="checkpoint"):
        snapshot.has_applied(0)
    assert len(snapshot.folders()) == 1
    assert to_multiset(snapshot.read("ids")) == to_multiset(
        (order_id,) for order_id in range(7)
    )


def test_failed_or_conflicting_writes_are_not_visible(spark, store):
    snapshot = store.latest()
    concurrent_snapshot = store.latest()
    snapshot.append("ids", spark.range(3))
    snapshot.commit()
    snapshot.replace("ids", spark.range(1))
    with pytest.raises(PySparkException, match="lost"):
        snapshot.append(
            "more",
            spark.range(3).filter(F.assert_true(F.col("id") < 2, "lost").isNull()),
        )
    with pytest.raises(FileExistsError):
        concurrent_snapshot.commit()
    assert sorted(collect_tuples(store.latest().read("ids"))) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("rows_per_span", [1, 7, 1_000])
def test_address_history_is_independent_of_span_size(spark, rows_per_span):
    rng = random.Random(4)
    rows = [
        (
            rng.choice([1, 1, 1, 2, n]),
            rng.choice(["A", "A", "A", "B", None]),
            "C",
            "S",
            "Z",
            n,
        )
        for n in range(-20, 300)
    ]
    expected = []
    for customer_id in {row[0] for row in rows}:
        address_runs = groupby(
            (row for row in rows if row[0] == customer_id), key=lambda row: row[1]
        )
        start_rows = [next(run) for _, run in address_runs]
        end_row_numbers = [row[-1] for row in start_rows[1:]] + [None]
        for version, (row, valid_to) in enumerate(
            zip(start_rows, end_row_numbers, strict=True), 1
        ):
            expected.append(
                (customer_id, version, *row[1:], valid_to, valid_to is None)
            )
    schema = "customer_id long, street string, city string, state string, zip_code string, row_no long"
    assert to_multiset(
        build_address_history(create_df(spark, schema, rows), rows_per_span)
    ) == to_multiset(expected)
