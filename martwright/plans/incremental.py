"""Incremental loads of orders and sales facts from successive extracts.

Every load is idempotent and commits once, at the end: a batch can be replayed, and an interrupted
one leaves the previous state intact. Only the buckets containing the batch's order ids are read.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.cleaning import (
    prepare_for_dedup,
    standardize_and_validate,
    clean_without_dedup,
)
from martwright.operators.enrich import price_lines
from martwright.operators.history import get_latest_versions, get_order_versions
from martwright.operators.relational import (
    Partitioner,
    build_id_bitmap,
    filter_by_bitmap,
    find_new_rows,
    stack,
)
from martwright.operators.star import (
    ORDER_KEYS,
    build_matched_facts,
    build_orphan_facts,
)
from martwright.schemas import LINEAGE_COLUMNS, ROW_NO
from martwright.session import for_each_table
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sinks.snapshots import Snapshot, SnapshotStore
from martwright.workspace import temporary_table

ORDERS = "orders"

# Fact rows with a matching order never change, so their table is append-only. The few orphan lines
# awaiting a late-arriving order are stored separately because only they need to be rewritten.
MATCHED_SALES = "matched_sales"
WAITING_SALES = "waiting_sales"
_SEEN_LINES = "seen_lines"
_SEEN_KEYS = "seen_order_keys"

# The target average rows per task, and the bucket size above which a bucket is split across tasks.
_TASK_ROWS, _CROWDED_ROWS = 200_000, 1_000_000


class _BatchRows(NamedTuple):
    """The previously loaded and newly added rows for the orders in a batch."""

    earlier: DataFrame
    new: DataFrame


class _BucketGroup(NamedTuple):
    """A subset of a batch's buckets, with a predicate for their rows and an optional partitioner."""

    buckets: list[int]
    holds: Column
    gathering: Partitioner | None


def merge_orders(
    state: Snapshot, raw_orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Merge an extract into the `ORDERS` table, without committing.

    Returns the rows of the affected buckets before and after the merge.
    """
    buckets = state.buckets_of(raw_orders.dropna(subset=["order_id"]))
    incoming = get_order_versions(raw_orders, settings)
    existing = state.read(ORDERS, buckets, like=incoming)
    return existing, state.replace(
        ORDERS, get_latest_versions(existing.unionByName(incoming)), buckets
    )


def upsert_orders(
    store: SnapshotStore, raw_orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Upsert the orders in an extract, ignoring versions older than those already stored."""
    state = store.latest()
    merge_orders(state, raw_orders, settings)
    state.commit()


def load_sales(
    store: SnapshotStore,
    raw_lines: DataFrame,
    raw_orders: DataFrame,
    rate: float,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Incrementally load sales facts from extracts of order lines and order headers.

    New facts come from joining new lines to all known order keys, and existing lines to new keys.
    `rate` is the exchange rate from US dollars to the target currency.
    """
    lines = prepare_for_dedup(
        raw_lines.drop(ROW_NO, *LINEAGE_COLUMNS), settings.rules("order_items")
    )
    incoming = {
        _SEEN_LINES: lines,
        _SEEN_KEYS: clean_without_dedup(raw_orders, settings.rules("orders")).select(
            *ORDER_KEYS
        ),
    }
    order_ids = _union_order_ids([raw_lines, raw_orders])
    state = store.latest()
    with temporary_table(
        store.spark, build_id_bitmap(order_ids, "order_id")
    ) as batch_bitmap:

        def read_existing(name: str, buckets: list[int]) -> DataFrame:
            return filter_by_bitmap(
                state.read(name, buckets, like=incoming[name]), batch_bitmap, "order_id"
            )

        def load_group(group: _BucketGroup) -> None:
            def append_unseen(name: str) -> _BatchRows:
                return _append_new_rows(
                    state,
                    name,
                    incoming[name],
                    read_existing(name, group.buckets),
                    group,
                )

            batch_rows = for_each_table(store.spark, incoming, append_unseen)
            _update_facts(
                state,
                batch_rows[_SEEN_LINES],
                batch_rows[_SEEN_KEYS],
                group,
                rate,
                settings,
            )

        sizes = state.bucket_sizes(order_ids)
        sizes += state.bucket_sizes(
            _union_order_ids(read_existing(name, list(sizes)) for name in incoming)
        )
        parallelism = store.spark.sparkContext.defaultParallelism
        for group in _group_buckets(sizes, state.bucket(order_ids), parallelism):
            load_group(group)
    state.compact()
    state.commit()


def read_sales(store: SnapshotStore) -> DataFrame:
    """Read all sales facts loaded so far, including orphan lines with null order keys."""
    state = store.latest()
    return state.read(MATCHED_SALES).unionByName(state.read(WAITING_SALES))


def _union_order_ids(tables: Iterable[DataFrame]) -> DataFrame:
    return stack(table.select("order_id") for table in tables)


def _group_buckets(
    sizes: Mapping[int, int], bucket: Column, parallelism: int
) -> list[_BucketGroup]:
    """Group the buckets into those that fit in one task, followed by any skewed ones.

    Regular buckets are merged and joined in the task that writes them, which halves the shuffles.
    Skewed buckets are shuffled by row values, so an order with very many lines is split across tasks.
    """
    skewed_buckets = [
        bucket_id for bucket_id, size in sizes.items() if size > _CROWDED_ROWS
    ]
    regular_sizes = {
        bucket_id: size for bucket_id, size in sizes.items() if size <= _CROWDED_ROWS
    }
    # Use at least two partitions, because Spark would reshuffle a single partition before a join.
    num_partitions = max(
        2,
        min(parallelism, len(regular_sizes)),
        sum(regular_sizes.values()) // _TASK_ROWS,
    )
    is_skewed = bucket.isin(skewed_buckets)
    regular_group = _BucketGroup(
        list(regular_sizes), ~is_skewed, Partitioner(bucket, num_partitions)
    )
    skewed_group = _BucketGroup(skewed_buckets, is_skewed, None)
    # Return at least one group so that an empty batch still creates the tables.
    return [group for group in (regular_group, skewed_group) if group.buckets] or [
        regular_group
    ]


def _append_new_rows(
    state: Snapshot,
    name: str,
    incoming: DataFrame,
    existing: DataFrame,
    group: _BucketGroup,
) -> _BatchRows:
    """Append the bucket group's distinct incoming rows that are not already in the table."""
    new_rows = find_new_rows(incoming.filter(group.holds), existing, group.gathering)
    return _BatchRows(
        existing, state.append(name, new_rows, is_clustered=group.gathering is not None)
    )


def _update_facts(
    state: Snapshot,
    lines: _BatchRows,
    keys: _BatchRows,
    group: _BucketGroup,
    rate: float,
    settings: Settings,
) -> None:
    def add_prices(frame: DataFrame) -> DataFrame:
        return price_lines(frame, settings.target_currency, F.lit(rate))

    def cluster_and_price(frame: DataFrame) -> DataFrame:
        return add_prices(frame if group.gathering else state.clustered(frame))

    existing_lines, new_lines = (
        standardize_and_validate(frame, settings.rules("order_items"))
        for frame in lines
    )
    spark = new_lines.sparkSession
    all_keys = keys.earlier.unionByName(keys.new)

    def append_matched() -> None:
        new_key_facts = build_matched_facts(
            existing_lines, keys.new, cluster_and_price, group.gathering
        )
        new_line_facts = build_matched_facts(
            new_lines, all_keys, cluster_and_price, group.gathering
        )
        state.append(
            MATCHED_SALES, new_line_facts.unionByName(new_key_facts), is_clustered=True
        )

    def replace_orphans() -> None:
        # Build a bitmap of the unmatched order ids to find their lines without a shuffle.
        orphan_ids = find_new_rows(
            new_lines.select("order_id"), all_keys.select("order_id").dropna()
        )
        with temporary_table(
            spark, build_id_bitmap(orphan_ids, "order_id")
        ) as orphan_bitmap:
            candidates = (
                filter_by_bitmap(frame, orphan_bitmap, "order_id")
                for frame in (new_lines, all_keys)
            )
            new_orphans = build_orphan_facts(*candidates, add_prices)
            existing_orphans = state.read(
                WAITING_SALES, group.buckets, like=new_orphans
            )
            orphans = new_orphans.unionByName(
                build_orphan_facts(existing_orphans, keys.new)
            )
            state.replace(WAITING_SALES, orphans, group.buckets)

    writers = {MATCHED_SALES: append_matched, WAITING_SALES: replace_orphans}
    for_each_table(spark, writers, lambda name: writers[name]())
