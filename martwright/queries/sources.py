"""Queries over landed source data: data lake files and exchange rate API responses."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.retail import Retail
from martwright.schemas import PRODUCT_RECORD_SCHEMA
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sinks.layers import open_layer
from martwright.sources import rates
from martwright.sources.documents import (
    infer_csv_column_types,
    parse_csv_documents,
    parse_json_documents,
)
from martwright.sources.extraction import RawFolder
from martwright.sources.lake import (
    audit_files,
    select_source_files,
    get_landed_documents,
    classify_files,
)


def lake_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source file selected for each table and the number of files it shadows."""
    return select_source_files(RawFolder(spark, folder).lake_files())


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all landed CSV product files into typed records."""
    return parse_csv_documents(
        _read_documents(spark, folder, "csv"), PRODUCT_RECORD_SCHEMA
    )


def read_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all landed JSON product files into typed records."""
    return parse_json_documents(
        _read_documents(spark, folder, "json"), PRODUCT_RECORD_SCHEMA
    )


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the columns and types of each landed CSV file to help detect schema drift."""
    return infer_csv_column_types(_read_documents(spark, folder, "csv"))


def audit_lake_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Quarantine empty and malformed landed files and report record counts for every file."""
    classified_files = classify_files(RawFolder(spark, folder).lake_files())
    rejected_files = classified_files.filter("verdict IN ('empty', 'malformed')")
    open_layer(spark, "quarantine", output).write("lake_files_rejected", rejected_files)
    return audit_files(classified_files, settings)


def rate_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the exchange rates from every API call, using fallback rates for failed calls."""
    return rates.parse_rate_history(
        RawFolder(spark, folder).rate_payloads(), settings.fallback_rates
    )


def exchange_rates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cleaned exchange rates that a refresh would currently use."""
    return Retail(spark, folder, settings).cleaned("exchange_rates")


def _read_documents(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    return get_landed_documents(RawFolder(spark, folder).lake_files(), file_format)
