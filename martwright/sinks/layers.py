"""Layer storage: one subfolder per table, plus a manifest that marks the layer as complete."""

import json
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.session import for_each_table
from martwright.sources.files import CSV_OPTIONS
from martwright.storage import TABLE_CODEC, Storage, escape_glob
from martwright.workspace import new_folder_path

# Layers in build order, mapped to the suffix of their table folders.
LAYER_SUFFIXES = {
    "cleaned": "_cleaned",
    "transformed": "_transformed",
    "mart": "",
    "reports": "",
}

_FORMAT_OPTIONS = {
    "parquet": {"compression": TABLE_CODEC},
    "csv": {**CSV_OPTIONS, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
}


class IncompleteLayerError(RuntimeError):
    """The layer was never written, or its last write did not finish."""


class Layer:
    """Tables stored as Parquet or CSV in `<folder>/<name><suffix>`.

    `partition_by` maps table names to a partition column, which enables partition pruning for
    readers that filter on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        suffix: str = "",
        file_format: str = "parquet",
        partition_by: Mapping[str, str] | None = None,
    ):
        if file_format not in _FORMAT_OPTIONS:
            raise ValueError(
                f"A layer is stored as parquet or csv, not as {file_format}"
            )
        self.spark = spark
        self.folder = folder
        self.suffix = suffix
        self.file_format = file_format
        self.partition_by = partition_by or {}
        self._manifest_path = f"{folder}/_manifest.json"
        self._written: dict[str, dict] = {}

    def write(
        self, name: str, df: DataFrame, folder_name: str | None = None
    ) -> DataFrame:
        """Overwrite one table and return a DataFrame that reads the written files."""
        folder = folder_name or name + self.suffix
        # Names come from the sources, so guard the overwrite against path traversal.
        if not re.fullmatch(r"[^./\\][^/\\]*", folder):
            raise ValueError(f"{folder!r} cannot be the folder of a table")
        metadata = {
            "folder": folder,
            "format": self.file_format,
            "schema": df.schema.jsonValue(),
        }
        column = self.partition_by.get(name)
        writer = (
            df.hint("rebalance", column).write.partitionBy(column)
            if column
            else df.write
        )
        writer.options(**_FORMAT_OPTIONS[self.file_format]).save(
            f"{self.folder}/{folder}", self.file_format, "overwrite"
        )
        self._written[name] = metadata
        return self._read(metadata)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        return for_each_table(
            self.spark, tables, lambda name: self.write(name, tables[name])
        )

    def build_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write tables concurrently, so planning one does not block the others."""
        return for_each_table(
            self.spark, builders, lambda name: self.write(name, builders[name]())
        )

    @contextmanager
    def rewriting(self, fingerprint: str = "") -> Iterator["Layer"]:
        """Mark the layer incomplete on entry, and commit its manifest if the block succeeds."""
        self.mark_incomplete()
        self._written = {}
        yield self
        self._save_manifest({"fingerprint": fingerprint, "tables": self._written})

    def mark_incomplete(self) -> None:
        """Clear the manifest so readers and restarted runs do not use the existing tables."""
        self._save_manifest({})

    def is_complete(self, fingerprint: str) -> bool:
        """Return whether the most recent `rewriting` block succeeded with this fingerprint."""
        return self._manifest().get("fingerprint") == fingerprint

    def tables(self) -> dict[str, DataFrame]:
        """Read all tables of a complete layer, using the schemas they were written with."""
        manifest = self._manifest()
        if "tables" not in manifest:
            raise IncompleteLayerError(f"{self.folder} holds no complete layer")
        return {
            name: self._read(metadata) for name, metadata in manifest["tables"].items()
        }

    def _read(self, metadata: dict) -> DataFrame:
        path = f"{self.folder}/{metadata['folder']}"
        schema = StructType.fromJson(metadata["schema"])
        reader = self.spark.read.options(**_FORMAT_OPTIONS[metadata["format"]])
        df = reader.load(escape_glob(path), metadata["format"], schema)
        return df if df.columns == schema.names else df.select(*schema.names)

    def _manifest(self) -> dict:
        storage = Storage(self.spark)
        if not storage.exists(self._manifest_path):
            return {}
        try:
            return json.loads(storage.read_text(self._manifest_path))
        except json.JSONDecodeError:
            return {}

    def _save_manifest(self, manifest: dict) -> None:
        Storage(self.spark).write_text(
            self._manifest_path, json.dumps(manifest, sort_keys=True)
        )


def open_layer(
    spark: SparkSession,
    name: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> Layer:
    """Open the layer `name` under `output`, defaulting to a new folder in shared storage."""
    folder = f"{output}/{name}" if output else new_folder_path(spark, name)
    return Layer(spark, folder, LAYER_SUFFIXES.get(name, ""), file_format)
