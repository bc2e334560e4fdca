"""Queries for the cleaned tables and data quality reports on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import audit, cleaning
from martwright.operators.relational import union_with_labels
from martwright.plans.retail import Retail
from martwright.plans.stages import QUALITY_REPORT, write_cleaned, write_with_rejects
from martwright.schemas import DATASETS
from martwright.settings import DEFAULT_SETTINGS, Check, Settings, TableRules
from martwright.sinks.layers import open_layer
from martwright.sources.extraction import RawFolder

STRICT_SETTINGS = (
    Settings()
    .with_check("stocks", Check.between("bad_quantity", "quantity", 0, 1_000))
    .with_check("customers", Check("bad_email", ("email",), "contains(email, '@')"))
    .with_check("staffs", Check.one_of("inactive", "active", [1]))
)


def clean_orders(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return complete, deduplicated order headers with a valid date and status."""
    return Retail(spark, folder, settings).cleaned("orders")


def clean_order_items(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return deduplicated order lines with price, discount and quantity in range."""
    return Retail(spark, folder, settings).cleaned("order_items")


def clean_customers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return customers with missing contact details filled and names and locations normalized."""
    return Retail(spark, folder, settings).cleaned("customers")


def clean_products(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return products with normalized names and valid prices."""
    return Retail(spark, folder, settings).cleaned("products")


def clean_stores(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return stores with missing contact details filled and names and locations normalized."""
    return Retail(spark, folder, settings).cleaned("stores")


def clean_staffs(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return employees with missing last names and phone numbers filled and names normalized."""
    return Retail(spark, folder, settings).cleaned("staffs")


def clean_stocks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return complete, deduplicated stock records."""
    return Retail(spark, folder, settings).cleaned("stocks")


def clean_lookups(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union the cleaned brands and categories into one lookup table."""
    retail = Retail(spark, folder, settings)
    lookups = {
        dataset: retail.cleaned(dataset).withColumnsRenamed(
            {f"{entity}_id": "lookup_id", f"{entity}_name": "lookup_name"}
        )
        for dataset, entity in (("brands", "brand"), ("categories", "category"))
    }
    return union_with_labels(lookups, "dataset")


def clean_without_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Apply generic cleaning to order lines, without any table-specific rules."""
    return cleaning.clean(RawFolder(spark, folder).table("order_items"), TableRules())


def quality_report(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report what cleaning would drop from each dataset, as a dry run that writes nothing."""
    retail = Retail(spark, folder, settings)
    return cleaning.quality_report(retail.raw_tables(DATASETS), settings)


def custom_validator(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = STRICT_SETTINGS,
) -> DataFrame:
    """Clean and write the datasets that have extra checks, and return their quality report."""
    raw_tables = Retail(spark, folder, settings).raw_tables(settings.extra_checks)
    with open_layer(spark, "cleaned", output).rewriting() as layer:
        return write_cleaned(raw_tables, layer, settings)[QUALITY_REPORT]


def quarantine_order_items(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write cleaned and rejected order lines separately, and return the rejects with reasons."""
    return _quarantine(Retail(spark, folder, settings), "order_items", output)


def quarantine_orders(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write cleaned and rejected order headers separately, and return the rejects with reasons."""
    return _quarantine(Retail(spark, folder, settings), "orders", output)


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the missing values in each column of each raw table."""
    tables = RawFolder(spark, folder).tables()
    return union_with_labels(
        {name: audit.profile_columns(df) for name, df in tables.items()}, "dataset"
    )


def _quarantine(retail: Retail, dataset: str, output: str | None) -> DataFrame:
    layer = open_layer(retail.spark, "quarantine", output)
    _, rejects = write_with_rejects(
        dataset, retail.raw(dataset), layer, retail.settings
    )
    return rejects
