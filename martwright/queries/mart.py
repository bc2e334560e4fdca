"""Queries for the enriched tables and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import enrich, history
from martwright.plans.retail import Retail
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sinks.layers import open_layer
from martwright.sources.lake import parse_product_records


def price_order_items(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return cleaned order lines priced in USD and the target currency."""
    return Retail(spark, folder, settings).priced_lines


def enrich_orders(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich cleaned orders with delivery metrics, customer locality and status labels."""
    return Retail(spark, folder, settings).enriched_orders


def enrich_products(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Enrich cleaned products with brand and category names."""
    retail = Retail(spark, folder, settings)
    return enrich.enrich_products(
        retail.cleaned("products"), retail.valid("brands"), retail.valid("categories")
    )


def fact_sales(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return priced order lines with their date, customer, product, store and staff keys."""
    return Retail(spark, folder, settings).fact_sales


def dim_date(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the date dimension: calendar attributes for each distinct order date."""
    return Retail(spark, folder, settings).dim_date


def dim_customer(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the customer dimension: one row per customer, including full name."""
    return Retail(spark, folder, settings).dim_customer


def dim_product(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the product dimension: one row per product, with brand and category names."""
    return Retail(spark, folder, settings).dim_product


def dim_store(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the store dimension: one row per store."""
    return Retail(spark, folder, settings).dim_store


def dim_staff(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the staff dimension: one row per employee, including full name."""
    return Retail(spark, folder, settings).dim_staff


def dim_order(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the order dimension: one row per order, with status, delivery and locality."""
    return Retail(spark, folder, settings).dim_order


def customer_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's address history as numbered versions (SCD Type 2)."""
    return history.build_address_history(
        Retail(spark, folder, settings).cleaned("customers")
    )


def merge_product_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge all landed product files into the catalogue, write it and return the written table."""
    retail = Retail(spark, folder, settings)
    records = parse_product_records(retail.source.lake_files())
    merged = history.merge_products(retail.valid("products"), records, settings)
    return open_layer(spark, "catalogue", output).write("products", merged)
