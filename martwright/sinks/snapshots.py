"""Incrementally updated Parquet tables with snapshot isolation for readers.

Spark cannot overwrite a folder atomically, or overwrite one that it is reading. Each batch
therefore writes only new folders, then commits a small manifest listing each table's folders. Rows
are bucketed by id range, so a batch of recent ids reads and rewrites only the affected buckets.
Nothing is deleted here; `unused_folders` lists the folders that a retention job can remove.
"""

import bisect
import itertools
import json
import uuid
from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.storage import TABLE_CODEC, Storage

IDS_PER_BUCKET = 32_768

_MAX_BUCKETS_PER_BATCH = 100_000


class SnapshotStore:
    """A folder of versioned tables that are committed together.

    Tables that have the integer column `key` are bucketed by it. `ids_per_bucket` should be close
    to the number of new ids in a batch. New ids go into new buckets, so a batch's cost does not
    grow with table history. Non-consecutive ids need a fixed number of `buckets` instead. The
    layout is fixed by the first commit. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str = "order_id",
        ids_per_bucket: int = IDS_PER_BUCKET,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._layout = {
            "key": key,
            "ids_per_bucket": ids_per_bucket,
            "buckets": buckets,
        }

    def latest(self) -> "Snapshot":
        """Return the latest committed snapshot, or an empty one before the first commit."""
        storage = Storage(self.spark)

        def is_missing(version: int) -> bool:
            return not storage.exists(_commit_path(self.folder, version))

        # Versions are contiguous, so exponential search finds the latest without listing them all.
        upper = next(2**n for n in itertools.count() if is_missing(2**n))
        version = (
            bisect.bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing)
            - 1
        )
        if version == 0:
            return Snapshot(
                self, {"version": 0, "batch_id": -1, "tables": {}, **self._layout}
            )
        return Snapshot(
            self, json.loads(storage.read_text(_commit_path(self.folder, version)))
        )

    def alike(self, folder: str) -> "SnapshotStore":
        """Return a store with the same bucket layout in another folder."""
        return SnapshotStore(self.spark, folder, **self._layout)

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the latest snapshot. Call only between batches."""
        storage = Storage(self.spark)
        referenced_folders = self.latest().folders()
        return [
            bucket_dir.path
            for write_dir in storage.entries(f"{self.folder}/data")
            for bucket_dir in storage.entries(write_dir.path)
            if f"data/{write_dir.name}/{bucket_dir.name}" not in referenced_folders
        ]


class Snapshot:
    """One version of a store. Changes are not visible to other readers until `commit`."""

    def __init__(self, store: SnapshotStore, state: dict):
        self._spark = store.spark
        self._root = store.folder
        self._state = state

    def has_applied(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch has already been applied to this snapshot.

        Only the last batch can be replayed, so an older id means that the checkpoint was replaced
        and raises ValueError.
        """
        if batch_id < self._state["batch_id"]:
            raise ValueError(f"{self._root} is ahead of the stream's checkpoint")
        return batch_id == self._state["batch_id"]

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket ids for `df`. Raises if it spans too many buckets."""
        return list(self.bucket_sizes(df))

    def bucket_sizes(self, df: DataFrame) -> Counter[int]:
        """Count the rows of `df` per bucket. Raises if it spans too many buckets."""
        counts_df = df.select(self.bucket(df).alias("bucket")).groupBy("bucket").count()
        bucket_counts = counts_df.take(_MAX_BUCKETS_PER_BATCH + 1)
        if len(bucket_counts) > _MAX_BUCKETS_PER_BATCH:
            raise ValueError(
                f"{self._root} needs more ids per bucket, or a number of buckets"
            )
        return Counter(dict(bucket_counts))

    def read(
        self,
        name: str,
        buckets: Collection[int] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, or only the given buckets.

        If the table does not exist and `like` is given, return an empty DataFrame with its schema.
        """
        if name not in self._state["tables"] and like is not None:
            return like.limit(0)
        table = self._state["tables"][name]
        bucket_ids = table["buckets"] if buckets is None else map(str, buckets)
        paths = [
            f"{self._root}/{path}"
            for b in bucket_ids
            for path in table["buckets"].get(b, ())
        ]
        return self._spark.read.schema(StructType.fromJson(table["schema"])).parquet(
            *paths
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by bucket, splitting skewed buckets across tasks."""
        bucketed_df = df.withColumn("bucket", self.bucket(df))
        return bucketed_df.hint("rebalance", "bucket").drop("bucket")

    def append(self, name: str, df: DataFrame, is_clustered: bool = False) -> DataFrame:
        """Append `df` to a table and return a DataFrame that reads the newly written files.

        Set `is_clustered` to skip the shuffle when `df` comes from `clustered` or from this store.
        """
        folder = f"data/{name}-{self._state['version'] + 1}-{uuid.uuid4().hex}"
        clustered_df = df if is_clustered else self.clustered(df)
        writer = clustered_df.withColumn("bucket", self.bucket(df)).write.partitionBy(
            "bucket"
        )
        writer.parquet(f"{self._root}/{folder}", compression=TABLE_CODEC)
        empty_table = {"schema": df.schema.jsonValue(), "buckets": {}}
        bucket_paths = self._state["tables"].setdefault(name, empty_table)["buckets"]
        bucket_dirs = list(Storage(self._spark).entries(f"{self._root}/{folder}"))
        for entry in bucket_dirs:
            bucket_paths.setdefault(entry.name.removeprefix("bucket="), []).append(
                f"{folder}/{entry.name}"
            )
        return self._spark.read.schema(df.schema).parquet(
            *[entry.path for entry in bucket_dirs]
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        buckets: Collection[int] | None = None,
        is_clustered: bool = False,
    ) -> DataFrame:
        """Overwrite a table, or only the given buckets, with `df` and return the written rows."""
        bucket_paths = self._state["tables"].get(name, {}).get("buckets", {})
        for bucket in list(bucket_paths) if buckets is None else map(str, buckets):
            bucket_paths.pop(bucket, None)
        return self.append(name, df, is_clustered)

    def compact(self, max_folders: int = 32) -> None:
        """Rewrite buckets that appends have fragmented across more than `max_folders` folders."""
        for name, table in self._state["tables"].items():
            fragmented = [
                int(b)
                for b, dirs in table["buckets"].items()
                if len(dirs) > max_folders
            ]
            if fragmented:
                self.replace(name, self.read(name, fragmented), fragmented)

    def commit(self, batch_id: int | None = None) -> None:
        """Commit all changes atomically. Raises if another writer has committed in the meantime."""
        self._state["version"] += 1
        if batch_id is not None:
            self._state["batch_id"] = batch_id
        path = _commit_path(self._root, self._state["version"])
        Storage(self._spark).publish_text(path, json.dumps(self._state))

    def folders(self) -> set[str]:
        """Return the data folders referenced by this snapshot, relative to the store root."""
        tables = self._state["tables"].values()
        return {
            path
            for table in tables
            for paths in table["buckets"].values()
            for path in paths
        }

    def bucket(self, df: DataFrame) -> Column:
        """Return an expression that computes the bucket id of each row in `df`."""
        key, width, buckets = (
            self._state[name] for name in ("key", "ids_per_bucket", "buckets")
        )
        if key not in df.columns:
            return F.lit(0)
        bucket = F.expr(f"coalesce(`{key}` div {width}, 0)")
        return F.pmod(bucket, F.lit(buckets)) if buckets else bucket


def _commit_path(folder: str, version: int) -> str:
    return f"{folder}/commits/{version:012d}.json"
