"""Extract the sources for a refresh into one catalog of raw datasets with lineage columns."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.schemas import LINEAGE_COLUMNS, RATE_PAYLOAD_SCHEMA, RAW_SCHEMAS
from martwright.session import for_each_table
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sources.database import Database
from martwright.sources.files import read_parquet
from martwright.sources.lake import LakeFolder
from martwright.sources.rates import get_latest_rates

# Values of the `data_source` lineage column.
FROM_DATABASE = "DB_Tables"
FROM_LAKE = "DeltaLake"
FROM_RATE_SERVICE = "rates_api"
FROM_FALLBACK_RATES = "rates_fallback"

_DATABASE_TABLES = ("orders", "order_items")


class Sources(Protocol):
    """Interface for the sources that provide raw datasets to a refresh."""

    def extract(self, run_time: datetime, settings: Settings) -> dict[str, DataFrame]:
        """Return the raw datasets, keyed by name, with lineage columns."""

    def paths(self) -> list[str]:
        """Return the source file and folder paths used for change detection."""

    def identity(self) -> tuple:
        """Return additional values that identify these sources.

        The result may contain credentials, so use it only as input to a hash.
        """


def add_lineage(df: DataFrame, source: str | Column, run_time: datetime) -> DataFrame:
    """Add the lineage columns: extraction timestamp and data source."""
    values = (F.lit(run_time.isoformat(timespec="seconds")), F.lit(source))
    return df.withColumns(dict(zip(LINEAGE_COLUMNS, values, strict=True)))


def add_lineage_to_all(
    tables: Mapping[str, DataFrame], source: str, run_time: datetime
) -> dict[str, DataFrame]:
    """Apply `add_lineage` to every table from one source."""
    return {name: add_lineage(df, source, run_time) for name, df in tables.items()}


def extract_rates(
    payloads: DataFrame, run_time: datetime, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the raw `exchange_rates` dataset. Lineage records whether fallback rates were used."""
    source = F.when(F.col("is_fallback"), FROM_FALLBACK_RATES).otherwise(
        FROM_RATE_SERVICE
    )
    rates = get_latest_rates(payloads, settings.fallback_rates)
    return add_lineage(rates, source, run_time).drop("is_fallback")


@dataclass(frozen=True)
class RawFolder:
    """A folder of Parquet extracts: `raw_<table>.parquet` and `rate_payloads.parquet`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema. Raises if the table does not exist."""
        return read_parquet(self.spark, self._path(f"raw_{name}"), RAW_SCHEMAS[name])

    def tables(self) -> dict[str, DataFrame]:
        """Read all nine raw tables, keyed by name."""
        return for_each_table(self.spark, RAW_SCHEMAS, self.table)

    def rate_payloads(self) -> DataFrame:
        """Read the response log of the exchange-rate service."""
        return read_parquet(
            self.spark, self._path("rate_payloads"), RATE_PAYLOAD_SCHEMA
        )

    def lake_files(self) -> DataFrame:
        """Read the landed files: `file_id`, `path`, `landed_at` and the full `content`."""
        return read_parquet(self.spark, self._path("lake_files"))

    def extract(
        self, run_time: datetime, settings: Settings = DEFAULT_SETTINGS
    ) -> dict[str, DataFrame]:
        def extract_dataset(name: str) -> DataFrame:
            if name == "exchange_rates":
                return extract_rates(self.rate_payloads(), run_time, settings)
            source = FROM_DATABASE if name in _DATABASE_TABLES else FROM_LAKE
            return add_lineage(self.table(name), source, run_time)

        return for_each_table(
            self.spark, [*RAW_SCHEMAS, "exchange_rates"], extract_dataset
        )

    def paths(self) -> list[str]:
        return [
            *(self._path(f"raw_{name}") for name in RAW_SCHEMAS),
            self._path("rate_payloads"),
        ]

    def identity(self) -> tuple:
        return (self.folder.rstrip("/"),)

    def _path(self, table_name: str) -> str:
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"


@dataclass(frozen=True)
class SourceSystems:
    """A database (or a folder of its exports), a lake folder, and a rate service response log.

    Sources are extracted in that order, and the later one takes precedence on a name collision.
    `rate_log` is a Parquet table of responses; if it is omitted, the fallback rates are used.
    """

    database: Database | LakeFolder
    lake: LakeFolder
    rate_log: str | None = None

    def extract(
        self, run_time: datetime, settings: Settings = DEFAULT_SETTINGS
    ) -> dict[str, DataFrame]:
        return {
            **add_lineage_to_all(self.database.read_tables(), FROM_DATABASE, run_time),
            **add_lineage_to_all(self.lake.read_tables(), FROM_LAKE, run_time),
            "exchange_rates": extract_rates(self._rate_payloads(), run_time, settings),
        }

    def paths(self) -> list[str]:
        folders = [
            source
            for source in (self.database, self.lake)
            if isinstance(source, LakeFolder)
        ]
        table_paths = [
            table.path for folder in folders for table in folder.find_tables().values()
        ]
        return [*table_paths, self.rate_log] if self.rate_log else table_paths

    def identity(self) -> tuple:
        if isinstance(self.database, LakeFolder):
            return self.database.find_tables(), self.lake.find_tables()
        options = [
            option
            for option in self.database.properties.items()
            if option[0] != "password"
        ]
        return self.database.url, sorted(options), self.lake.find_tables()

    def _rate_payloads(self) -> DataFrame:
        if self.rate_log is None:
            return self.lake.spark.createDataFrame([], RATE_PAYLOAD_SCHEMA)
        return read_parquet(self.lake.spark, self.rate_log, RATE_PAYLOAD_SCHEMA)
