"""Streaming jobs for raw order headers.

State is kept in the stored tables rather than a state store. This keeps it queryable and lets
adaptive query execution split skewed orders (those with very many lines), which is not possible
in a stream-stream join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.orders import (
    DELIVERY_COLUMNS,
    delivery_counts,
    delivery_status,
)
from martwright.operators.relational import stack
from martwright.plans.incremental import load_sales, merge_orders
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sinks.snapshots import SnapshotStore
from martwright.streaming.runner import StreamRunner

DELIVERY_COUNTS = "delivery_counts"


def start_fact_sales(
    raw_lines: DataFrame,
    raw_orders: DataFrame,
    rate: float,
    store: SnapshotStore,
    runner: StreamRunner,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Join order lines and headers into the `load_sales` tables, regardless of arrival order."""
    combined_stream = raw_lines.select(F.struct("*").alias("line")).unionByName(
        raw_orders.select(F.struct("*").alias("header")), allowMissingColumns=True
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        lines, headers = (
            batch.filter(F.isnotnull(column)).select(f"{column}.*")
            for column in batch.columns
        )
        load_sales(store, lines, headers, rate, settings)

    return runner.for_each_batch(combined_stream, load_batch)


def start_delivery_counts(
    raw_orders: DataFrame,
    store: SnapshotStore,
    runner: StreamRunner,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Upsert orders and maintain per-store order counts by delivery status in `DELIVERY_COUNTS`.

    Each batch retracts the previous counts of the affected orders and adds their new counts. Both
    tables are updated in a single commit, so replaying a batch is idempotent.
    """

    def count_deliveries(orders: DataFrame) -> DataFrame:
        status = delivery_status(F.col("required_date"), F.col("shipped_date"))
        return orders.groupBy("store_id").agg(*delivery_counts(status))

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        snapshot = store.latest()
        old_counts, new_counts = map(
            count_deliveries, merge_orders(snapshot, batch, settings)
        )
        retractions = old_counts.withColumns(
            {name: -F.col(name) for name in DELIVERY_COLUMNS}
        )
        counts = (
            stack(
                [
                    new_counts,
                    retractions,
                    snapshot.read(DELIVERY_COUNTS, like=new_counts),
                ]
            )
            .groupBy("store_id")
            .agg(*[F.sum(name).alias(name) for name in DELIVERY_COLUMNS])
        )
        snapshot.replace(
            DELIVERY_COUNTS, counts.filter(F.greatest(*DELIVERY_COLUMNS) > 0)
        )
        snapshot.commit(batch_id)

    return runner.for_each_batch(raw_orders, update_counts)
