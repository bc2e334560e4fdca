"""Discover and read data lake tables: one table per file stem, at any folder depth."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.cleaning import with_rejection_reason
from martwright.schemas import PRODUCT_RECORD_SCHEMA, RAW_SCHEMAS
from martwright.session import bounded_tasks, for_each_table
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sources.documents import (
    parse_csv_documents,
    has_unclosed_quote,
    parse_json_documents,
    parse_json,
)
from martwright.sources.files import read_csv, read_json, read_parquet
from martwright.storage import Storage

# Supported file extensions. When files share a stem, formats listed later take precedence.
FORMATS = ("csv", "json", "parquet")

# Metadata that writers store alongside their data. Any other name starting with `_` may be a table.
_METADATA_PREFIXES = (
    ".",
    "_temporary",
    "_spark_metadata",
    "_delta_log",
    "_manifest.json",
)


class LakeTable(NamedTuple):
    """A table's source file or folder of part files."""

    path: str
    file_format: str
    modified: int


@dataclass(frozen=True)
class LakeFolder:
    """A folder tree of table files. A folder named like a file (`stocks.parquet`) is one table."""

    spark: SparkSession
    folder: str

    def find_tables(self) -> dict[str, LakeTable]:
        """Select each table's source file by format precedence, then latest modification time.

        Traversal stops at table folders, so their part files are never listed here.
        """
        storage = Storage(self.spark)
        candidates = []
        unvisited = [self.folder]
        while unvisited:
            for entry in storage.entries(unvisited.pop(), _METADATA_PREFIXES):
                stem, _, extension = entry.name.rpartition(".")
                if stem and extension in FORMATS:
                    precedence = (FORMATS.index(extension), entry.modified)
                    table = LakeTable(entry.path, extension, entry.modified)
                    candidates.append((stem, precedence, table))
                elif entry.is_folder:
                    unvisited.append(entry.path)
        if not candidates:
            raise FileNotFoundError(
                f"No CSV, JSON or Parquet table under {self.folder}"
            )
        return {stem: table for stem, _, table in sorted(candidates)}

    def read_tables(self) -> dict[str, DataFrame]:
        """Read every table, applying the declared schema where one exists."""
        tables = self.find_tables()
        readers = {"csv": read_csv, "json": read_json, "parquet": read_parquet}

        def read_table(name: str) -> DataFrame:
            path, file_format, _ = tables[name]
            return readers[file_format](self.spark, path, RAW_SCHEMAS.get(name))

        with bounded_tasks(self.spark, [table.path for table in tables.values()]):
            return for_each_table(self.spark, tables, read_table)


def select_source_files(listing: DataFrame) -> DataFrame:
    """Select each table's source file from a listing of `file_id`, `path` and `landed_at`.

    Files are ranked by format precedence, then latest `landed_at`, then highest `file_id`.
    `shadowed_files` counts the files that were not selected.
    """
    file_name = F.substring_index("path", "/", -1)
    pattern = rf"(?s)\A([^.].*)\.({'|'.join(FORMATS)})\z"
    precedence = F.struct(
        F.array_position(F.lit(list(FORMATS)), F.col("file_format")),
        "landed_at",
        "file_id",
    )
    return (
        listing.filter(file_name.rlike(pattern))
        .withColumn("file_format", F.regexp_extract(file_name, pattern, 2))
        .groupBy(F.regexp_extract(file_name, pattern, 1).alias("table_name"))
        .agg(
            F.max_by(F.struct("file_id", "path", "file_format"), precedence).alias(
                "winner"
            ),
            (F.count("*") - 1).alias("shadowed_files"),
        )
        .select("table_name", "winner.*", "shadowed_files")
    )


def get_landed_documents(
    files: DataFrame, file_format: str, *extra_columns: str
) -> DataFrame:
    """Select `file_id`, `extra_columns` and `content` for landed files with the given extension."""
    return files.filter(F.col("path").endswith(f".{file_format}")).select(
        "file_id", *extra_columns, "content"
    )


def parse_product_records(files: DataFrame) -> DataFrame:
    """Parse product records from all landed CSV and JSON files, keeping each file's `landed_at`."""
    csv_df = parse_csv_documents(
        get_landed_documents(files, "csv", "landed_at"), PRODUCT_RECORD_SCHEMA
    )
    json_df = parse_json_documents(
        get_landed_documents(files, "json", "landed_at"), PRODUCT_RECORD_SCHEMA
    )
    return csv_df.unionByName(json_df)


def classify_files(files: DataFrame) -> DataFrame:
    """Add a `verdict` column classifying each file as unsupported, empty, malformed or readable."""
    path, content = F.col("path"), F.col("content")
    is_json = path.endswith(".json")
    is_malformed = F.when(is_json, parse_json(content, "string").isNull())
    status = (
        F.when(~is_json & ~path.endswith(".csv"), "unsupported")
        .when(content.isNull() | ~content.rlike("[^\r\n\ufeff]"), "empty")
        .when(is_malformed.otherwise(has_unclosed_quote(content)), "malformed")
        .otherwise("readable")
    )
    return files.withColumn("verdict", status)


def audit_files(
    classified_files: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the total and valid product records for each file returned by `classify_files`."""
    records = parse_product_records(classified_files.filter("verdict = 'readable'"))
    counts = (
        with_rejection_reason(records, settings.rules("products"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.isnull("reason")).alias("usable"),
        )
    )
    return classified_files.join(counts, "file_id", "left").select(
        "file_id",
        "path",
        "verdict",
        F.zeroifnull("records").alias("record_count"),
        F.zeroifnull("usable").alias("usable_records"),
    )
