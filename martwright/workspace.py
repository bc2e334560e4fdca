"""Scratch folders for intermediate results, on storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_folder(spark)}/martwright-{app_id}/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back.

    The table survives executor loss, truncates lineage, and gives joins accurate size statistics.
    """
    return _stored(
        frame.sparkSession, frame, new_folder_path(frame.sparkSession, "step")
    )


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with aggregate metrics observed during the write."""
    return _write_with_metrics(
        frame, new_folder_path(frame.sparkSession, "step"), metrics
    )


class IterationStore:
    """Materializes the result of each iteration, keeping at most two on disk at a time."""

    def __init__(self):
        self._own_folder: str | None = None

    def store(self, frame: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize with metrics, then delete the previous result, which must not be in use."""
        folder = new_folder_path(frame.sparkSession, "pass")
        result = _write_with_metrics(frame, folder, metrics)
        if self._own_folder:
            _delete_folder(frame.sparkSession, self._own_folder)
        self._own_folder = folder
        return result


@contextmanager
def temporary_table(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete it on exit, so long-running streams do not leak files.

    The table is read with `spark`, because a micro-batch's own session may have AQE disabled.
    """
    own_folder = new_folder_path(spark, "batch")
    try:
        yield _stored(spark, frame, own_folder)
    finally:
        _delete_folder(spark, own_folder)


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a folder. Use only on `new_folder_path` paths written by this module."""
    path = spark._jvm.org.apache.hadoop.fs.Path(own_folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _stored(spark: SparkSession, frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def _write_with_metrics(
    frame: DataFrame, folder: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        _stored(
            frame.sparkSession, frame.observe(observation, *metric_columns), folder
        ),
        observation.get,
    )
