"""SparkSession configuration and helpers for running concurrent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from martwright.storage import TABLE_CODEC, Storage

Result = TypeVar("Result")

# These settings affect performance only, not results.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark reports average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONCURRENT_JOBS = 12

# Order lines expand to about 40x their compressed size in a task's hash table.
TASK_BYTES = 8 * 2**20

_active_contexts: dict[SparkSession, tuple[int, ExitStack]] = {}
_contexts_lock = Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SESSION_DEFAULTS`. Omit `master` under `spark-submit`."""
    builder = SparkSession.builder.appName("martwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set SQL options, restoring the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bounded_tasks(spark: SparkSession, inputs: Iterable[str]) -> Iterator[None]:
    """Temporarily cap partition sizes so the task count scales with the size of the `inputs` files.

    Spark sizes tasks by compressed bytes, and never splits a shuffle beyond its initial partition
    count. Lower limits already set on the session are preserved. Contexts may overlap across
    threads; the original configuration is restored when the last one exits.

    Intermediate tables are written with `TABLE_CODEC`, unless the session configures a codec.
    """
    input_bytes = sum(map(Storage(spark).size, inputs))
    with _contexts_lock:
        ref_count, exit_stack = _active_contexts.get(spark, (0, ExitStack()))
        exit_stack.enter_context(
            session_options(spark, _task_options(spark, input_bytes))
        )
        _active_contexts[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _contexts_lock:
            ref_count, exit_stack = _active_contexts.pop(spark)
            if ref_count > 1:
                _active_contexts[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def _task_options(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4 * TASK_BYTES,
    }
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    options = {
        key: min(limit, as_bytes(spark.conf.get(key))) for key, limit in limits.items()
    }
    initial_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    partitions = spark.conf.get(initial_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    required_partitions = input_bytes // (TASK_BYTES // 2)
    if required_partitions > int(partitions):
        options[initial_key] = required_partitions
    codec_key = "spark.sql.parquet.compression.codec"
    options[codec_key] = spark.conf.get(codec_key, TABLE_CODEC)
    return {key: str(value) for key, value in options.items()}


def for_each_table(
    spark: SparkSession, names: Iterable[str], job: Callable[[str], Result]
) -> dict[str, Result]:
    """Run one Spark job per table concurrently, so small tables do not leave the cluster idle.

    If a job fails, its error is raised after the others have finished.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def run_once(job: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize `job` across threads: the first caller runs it while others wait for the result."""
    lock, cached_job = Lock(), cache(job)

    def wrapper() -> Result:
        with lock:
            return cached_job()

    return wrapper
