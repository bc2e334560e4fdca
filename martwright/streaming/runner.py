"""Utilities for reading landing folders as streams and starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martwright.session import session_options

# Duplicates must be merged however late they arrive, so state has no TTL and is stored on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the Parquet files in a landing folder as a stream with the given schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


@dataclass(frozen=True)
class StreamRunner:
    """Configures and starts a streaming job. Restarting with the same `checkpoint` resumes it.

    interval: the trigger interval, such as "1 minute". If unset, the job processes all
        available data and then stops.
    state_partitions: the number of state store partitions, fixed on the first run. Defaults to
        the session's number of shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `batch_fn(df, batch_id)` per micro-batch. A batch may be replayed on recovery."""
        spark = stream.sparkSession
        options = {
            key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            options["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(batch_fn)
            .trigger(**trigger)
        )
        with session_options(spark, options):
            return writer.option("checkpointLocation", self.checkpoint).start()
