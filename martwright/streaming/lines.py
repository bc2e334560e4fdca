"""Streaming jobs for raw order lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.money import TOTAL_TYPE, revenue
from martwright.functions.parsing import from_epoch_seconds, to_number
from martwright.operators.cleaning import (
    MISSING_REQUIRED,
    prepare_for_dedup,
    standardize_and_validate,
    with_rejection_reason,
)
from martwright.operators.enrich import price_in_dollars
from martwright.operators.relational import find_new_rows
from martwright.operators.star import get_order_keys
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sinks.snapshots import Snapshot, SnapshotStore
from martwright.streaming.runner import StreamRunner
from martwright.workspace import new_folder_path, temporary_table

CLEANED_LINES = "order_items_cleaned"
MONTHLY_SALES = "monthly_sales"
QUALITY_COUNTERS = "quality_counters"
_SEEN_LINES = "seen_lines"


def start_deduplicated_stream(
    raw_lines: DataFrame,
    write_batch: Callable[[Snapshot, DataFrame], None],
    store: SnapshotStore,
    runner: StreamRunner,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Call `write_batch(snapshot, lines)` with each batch's new, cleaned lines, then commit.

    Deduplication state is a table in the store's `seen` subfolder. Each batch is merged with the
    matching buckets in a single aggregation, which avoids per-row state store reads and writes.
    Duplicates are combined before the shuffle.
    """
    rules = settings.rules("order_items")
    dedup_store = store.alike(f"{store.folder}/seen")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = store.latest()
        dedup_state = dedup_store.latest()
        if dedup_state.has_applied(batch_id):
            return
        if batch_id and not dedup_state.has_applied(batch_id - 1):
            raise ValueError(
                f"{dedup_store.folder} lacks earlier batches of the stream's checkpoint"
            )
        with temporary_table(store.spark, prepare_for_dedup(batch, rules)) as incoming:
            existing = dedup_state.read(
                _SEEN_LINES, dedup_state.buckets_of(incoming), like=incoming
            )
            new_lines = dedup_state.append(
                _SEEN_LINES, find_new_rows(incoming, existing)
            )
        if not snapshot.has_applied(batch_id):
            write_batch(snapshot, standardize_and_validate(new_lines, rules))
            snapshot.commit(batch_id)
        # Commit the deduplication state last so that a replayed batch finds the same new lines.
        dedup_state.compact()
        dedup_state.commit(batch_id)

    return runner.for_each_batch(raw_lines, process_batch)


def start_line_cleaning(
    raw_lines: DataFrame,
    store: SnapshotStore,
    runner: StreamRunner,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Append each distinct valid line to the `CLEANED_LINES` table exactly once."""

    def append_lines(snapshot: Snapshot, lines: DataFrame) -> None:
        snapshot.append(CLEANED_LINES, lines, is_clustered=True)
        snapshot.compact()

    return start_deduplicated_stream(raw_lines, append_lines, store, runner, settings)


def start_monthly_sales(
    raw_lines: DataFrame,
    orders: DataFrame,
    store: SnapshotStore,
    runner: StreamRunner,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Incrementally update `MONTHLY_SALES`, attributing each line to the month of its order.

    `orders` is a static table of cleaned orders, which is first bucketed by ID range. Each batch's
    new lines are aggregated per order and joined only to the matching buckets. The resulting
    totals are added to the stored totals.
    """
    order_lookup = store.alike(new_folder_path(store.spark, "order-months")).latest()
    order_lookup.append(
        "order_months",
        get_order_keys(orders)
        .groupBy("order_id", F.trunc("order_date", "month").alias("period"))
        .agg(F.count("*").alias("copies")),
    )

    def update_sales(snapshot: Snapshot, lines: DataFrame) -> None:
        aggregations = F.count("*").alias("lines"), revenue().alias("revenue")
        totals = price_in_dollars(lines).groupBy("order_id").agg(*aggregations)
        with temporary_table(store.spark, totals) as order_totals:
            order_months = order_lookup.read(
                "order_months", order_lookup.buckets_of(order_totals)
            )
            _update_monthly_sales(snapshot, order_months.join(order_totals, "order_id"))

    return start_deduplicated_stream(raw_lines, update_sales, store, runner, settings)


def compute_quality_counters(
    raw_lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count missing values and total, incomplete, invalid and valid rows per extraction day."""
    day = from_epoch_seconds(to_number(F.col("extraction_date"))).cast("date")
    reason = F.col("reason")
    return (
        with_rejection_reason(raw_lines, settings.rules("order_items"))
        .groupBy(day.alias("extraction_day"))
        .agg(
            F.count("*").alias("rows_seen"),
            F.sum("missing_cells").alias("missing_cells"),
            F.count_if(reason == MISSING_REQUIRED).alias("rows_incomplete"),
            F.count_if(reason != MISSING_REQUIRED).alias("rows_invalid"),
            F.count_if(reason.isNull()).alias("rows_valid"),
        )
    )


def start_quality_counters(
    raw_lines: DataFrame,
    store: SnapshotStore,
    runner: StreamRunner,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Keep the `QUALITY_COUNTERS` table up to date. The streaming state holds one row per day."""

    def write_counters(counters: DataFrame, batch_id: int) -> None:
        snapshot = store.latest()
        snapshot.replace(QUALITY_COUNTERS, counters)
        snapshot.commit(batch_id)

    return runner.for_each_batch(
        compute_quality_counters(raw_lines, settings), write_counters, "complete"
    )


def _update_monthly_sales(snapshot: Snapshot, order_totals: DataFrame) -> None:
    deltas = order_totals.select(
        "period",
        (F.col("lines") * F.col("copies")).alias("line_count"),
        (F.col("revenue") * F.col("copies")).cast(TOTAL_TYPE).alias("revenue_usd"),
    )
    by_month = deltas.unionByName(snapshot.read(MONTHLY_SALES, like=deltas)).groupBy(
        "period"
    )
    sums = [F.sum(name).alias(name) for name in ("line_count", "revenue_usd")]
    snapshot.replace(MONTHLY_SALES, by_month.agg(*sums))
