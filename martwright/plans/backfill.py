"""A fact table partitioned by month that supports backfilling a range of order dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.star import PricingFunction, fact_sales
from martwright.sinks.snapshots import SnapshotStore

_TABLE = "fact_sales"


class SalesHistory:
    """The sales fact table stored in `folder`. Writes are atomic for readers."""

    def __init__(self, spark: SparkSession, folder: str):
        # Date keys are yyyyMMdd, so a bucket of 100 keys covers one month.
        self._store = SnapshotStore(spark, folder, key="date_id", ids_per_bucket=100)

    def read(self) -> DataFrame:
        return self._store.latest().read(_TABLE)

    def load(self, facts: DataFrame) -> None:
        """Overwrite the entire table."""
        snapshot = self._store.latest()
        snapshot.replace(_TABLE, facts)
        snapshot.commit()

    def load_lines(
        self, lines: DataFrame, orders: DataFrame, price_fn: PricingFunction
    ) -> None:
        """Overwrite the table from cleaned lines and orders, pricing after clustering by month."""
        snapshot = self._store.latest()
        facts = fact_sales(
            lines, orders, lambda frame: price_fn(snapshot.clustered(frame))
        )
        snapshot.replace(_TABLE, facts, is_clustered=True)
        snapshot.commit()

    def backfill(self, facts: DataFrame, start_date: date, end_date: date) -> None:
        """Overwrite the stored rows in the inclusive date range with those from `facts`.

        Only the months in the range are read and rewritten. The operation is idempotent.
        """
        start_key, end_key = (
            int(day.strftime("%Y%m%d")) for day in (start_date, end_date)
        )
        months = range(start_key // 100, end_key // 100 + 1)
        in_range = F.col("date_id").between(start_key, end_key)
        snapshot = self._store.latest()
        unchanged_facts = snapshot.read(_TABLE, months).filter(~in_range)
        snapshot.replace(
            _TABLE, unchanged_facts.unionByName(facts.filter(in_range)), months
        )
        snapshot.commit()
