"""Individual steps of the refresh pipeline, each run in isolation on a full table.

Use these to inspect intermediate results when debugging unexpected values in the mart.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import dates, text
from martwright.functions.columns import sum_or_zero
from martwright.operators import audit, cleaning, enrich, relational, reports, star
from martwright.plans.retail import Retail
from martwright.queries.jobs import RUN_TIME
from martwright.schemas import ROW_NO
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sources.extraction import FROM_DATABASE, RawFolder, add_lineage
from martwright.sources.rates import parse_rate_history

_LINE_KEY = ("order_id", "item_id")
_ORDER_KEY = ("order_id", ROW_NO)


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw order lines with their declared schema, as the extraction stage does."""
    return RawFolder(spark, folder).table("order_items")


def lineage_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Add lineage columns (extraction time and source) to raw orders."""
    return add_lineage(
        RawFolder(spark, folder).table("orders"), FROM_DATABASE, RUN_TIME
    )


def rates_fallback(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return failed exchange rate API calls with the fallback rates used for each."""
    history = parse_rate_history(
        RawFolder(spark, folder).rate_payloads(), settings.fallback_rates
    )
    return history.filter("is_fallback").drop("is_fallback")


def project_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Select the order dimension columns that exist in the raw orders."""
    return relational.select_existing(
        RawFolder(spark, folder).table("orders"), star.ORDER_COLUMNS
    )


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Replace missing-value placeholders in raw customers with null."""
    return cleaning.normalize_missing(RawFolder(spark, folder).table("customers"))


def fill_defaults(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fill missing customer contact fields with default values."""
    defaults = settings.rules("customers").fills
    return cleaning.fill_defaults(normalize_nulls(spark, folder), defaults)


def drop_null_critical(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drop customers with a null in any required column after defaults are applied."""
    required = settings.rules("customers").required
    return cleaning.drop_incomplete(fill_defaults(spark, folder, settings), required)


def dedupe_rows(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Drop exact duplicates from complete customer rows, before names are standardized."""
    return cleaning.deduplicate_rows(drop_null_critical(spark, folder, settings))


def validate_order_dates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return complete order rows within the valid order date range, regardless of status."""
    return _filter_by_check(Retail(spark, folder, settings), "orders", "bad_date")


def validate_order_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return complete order rows with a valid status, regardless of date."""
    return _filter_by_check(Retail(spark, folder, settings), "orders", "bad_status")


def validate_order_items(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return complete order lines with valid price, discount and quantity, including duplicates."""
    return Retail(spark, folder, settings).valid("order_items")


def validate_products(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return complete product rows with a price in range, including duplicates."""
    return Retail(spark, folder, settings).valid("products")


def null_cell_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values in each raw table."""
    counts = {
        name: cleaning.normalize_missing(table).agg(
            sum_or_zero(cleaning.count_nulls(table.columns)).alias("null_cells_found")
        )
        for name, table in RawFolder(spark, folder).tables().items()
    }
    return relational.union_with_labels(counts, "dataset")


def quality_funnel(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the order lines dropped by each cleaning step."""
    retail = Retail(spark, folder, settings)
    return cleaning.quality_funnel(
        retail.raw("order_items"), settings.rules("order_items")
    )


def coerce_numeric(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse raw order line measures as numbers; unparseable values become null."""
    lines = RawFolder(spark, folder).table("order_items")
    return cleaning.parse_numbers(lines, settings.rules("order_items"))


def coerce_dates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse raw order dates as timestamps; unparseable values become null."""
    orders = RawFolder(spark, folder).table("orders")
    return cleaning.parse_dates(orders, settings.rules("orders"))


def standardize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw customer city with its standardized form and row count."""
    customers = normalize_nulls(spark, folder)
    city_counts = customers.groupBy("city").agg(F.count("*").alias("row_count"))
    return city_counts.withColumn("tidy_city", text.tidy(F.col("city")))


def epoch_to_timestamp(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the extraction timestamp of each cleaned order."""
    orders = enrich.with_extraction_time(
        Retail(spark, folder, settings).cleaned("orders")
    )
    return orders.select(*_ORDER_KEY, "extraction_date")


def join_exchange_rate(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each cleaned order line's list price with the target currency's exchange rate."""
    retail = Retail(spark, folder, settings)
    rate = enrich.target_rate(retail.valid("exchange_rates"), settings).scalar()
    return retail.cleaned("order_items").select(
        *_LINE_KEY, "list_price", rate.alias("rate")
    )


def convert_price(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each order line's unit price in USD and the target currency."""
    return _select_currency_amounts(Retail(spark, folder, settings), "list_price")


def line_total(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each order line's USD total with its unit price, quantity and discount."""
    lines = enrich.price_in_dollars(
        Retail(spark, folder, settings).cleaned("order_items")
    )
    return lines.select(
        *_LINE_KEY, "list_price_usd", "quantity", "discount", "final_price_usd"
    )


def line_total_local(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each order line's total in USD and the target currency."""
    return _select_currency_amounts(Retail(spark, folder, settings), "final_price")


def delivery_latency(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each order's latency from order date to shipment, in whole days."""
    retail = Retail(spark, folder, settings)
    return _select_delivery_metrics(
        retail, "order_date", "shipped_date", "latency_days"
    )


def late_flag(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag orders that shipped after their required date."""
    retail = Retail(spark, folder, settings)
    return _select_delivery_metrics(
        retail, "required_date", "shipped_date", "is_late_delivery"
    )


def delivery_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each order as on time, late or not shipped."""
    return _select_delivery_metrics(Retail(spark, folder, settings), "delivery_status")


def status_label(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each order's status code and label."""
    orders = enrich.with_status_label(
        Retail(spark, folder, settings).cleaned("orders"), settings
    )
    return orders.select(*_ORDER_KEY, "order_status", "order_status_label")


def order_locality(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each order's customer state and store state, and whether they match."""
    orders = Retail(spark, folder, settings).enriched_orders
    return orders.select(
        *_ORDER_KEY, "customer_state", "store_state", "is_local_customer"
    )


def dedupe_by_key(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate cleaned customers by `customer_id`, keeping all columns of the first row."""
    customers = Retail(spark, folder, settings).valid("customers")
    return relational.first_per_key(customers, "customer_id")


def full_name(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's first, last and full name."""
    customers = Retail(spark, folder, settings).dim_customer
    return customers.select("customer_id", "first_name", "last_name", "full_name")


def fold_case(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Uppercase each customer's state, as the reports do for case-insensitive comparison."""
    customers = Retail(spark, folder, settings).dim_customer
    return customers.select("customer_id", F.upper("state").alias("state"))


def distinct_projection(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distinct key combinations for each order in the source data."""
    return star.get_order_keys(Retail(spark, folder, settings).valid("orders"))


def date_key(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each order's date and derived date key."""
    orders = Retail(spark, folder, settings).cleaned("orders")
    return orders.select(
        *_ORDER_KEY, "order_date", dates.date_key(F.col("order_date")).alias("date_id")
    )


def calendar_parts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive calendar attributes from each order's date."""
    orders = (
        Retail(spark, folder, settings)
        .cleaned("orders")
        .select(*_ORDER_KEY, "order_date")
    )
    return orders.withColumns(dates.calendar_parts(F.col("order_date").cast("date")))


def month_period(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the reporting month for each fact row that has a date key."""
    sales = reports.filter_dated_sales(Retail(spark, folder, settings).sales)
    return sales.select(
        *_LINE_KEY, "date_id", dates.key_month(F.col("date_id")).alias("period")
    )


def join_order_keys(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each order line's customer, store and staff keys, or nulls if no order matches."""
    sales = Retail(spark, folder, settings).sales
    return sales.select(*_LINE_KEY, "customer_id", "store_id", "staff_id")


def join_date_key(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join orders to the date dimension on order date to look up the date key."""
    retail = Retail(spark, folder, settings)
    orders = retail.cleaned("orders").select(
        *_ORDER_KEY, F.to_date("order_date").alias("date")
    )
    return relational.skew_join(
        orders, retail.dim_date.select("date", "date_id"), "date"
    )


def join_sales_calendar(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each fact row's revenue with the year and month from the date dimension."""
    retail = Retail(spark, folder, settings)
    sales = retail.sales.select(*_LINE_KEY, "date_id", "final_price_usd")
    return star.with_dimension(sales, retail.dim_date, "year", "month", "month_name")


def join_sales_product(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each fact row's revenue with its product name and category."""
    retail = Retail(spark, folder, settings)
    sales = retail.sales.select(*_LINE_KEY, "product_id", "final_price_usd")
    return star.with_dimension(
        sales, retail.product_categories, "product_name", "category_name"
    )


def join_order_store(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Look up the delivery status and store name for each cleaned order row."""
    retail = Retail(spark, folder, settings).storing("orders")
    return (
        retail.cleaned("orders")
        .select("order_id", "store_id")
        .transform(star.with_dimension, retail.order_states, "delivery_status")
        .transform(star.with_dimension, retail.dim_store, "store_name")
    )


def late_delivery_rate(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the late-delivery rate over all cleaned orders, including unshipped ones."""
    return reports.flag_rates(
        late_flag(spark, folder, settings), late="is_late_delivery"
    )


def local_customer_rate(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the percentage of all cleaned orders placed by customers in the store's state."""
    return reports.flag_rates(
        order_locality(spark, folder, settings), local="is_local_customer"
    )


def table_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the rows and columns of each mart table in a dry run that writes nothing."""
    return audit.mart_summary(Retail(spark, folder, settings).mart())


def sort_rows(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return revenue per product name, highest first."""
    retail = Retail(spark, folder, settings)
    revenue = reports.revenue_by(
        retail.product_totals, retail.product_names, "product_name"
    )
    return relational.decimals_as_doubles(revenue).orderBy(
        F.desc("revenue_usd"), "product_name"
    )


def top_k_by_measure(
    spark: SparkSession, folder: str, k: int = 10, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top `k` brands by revenue."""
    retail = Retail(spark, folder, settings)
    revenue = reports.revenue_by(
        retail.product_totals, retail.dim_product, "brand_name"
    )
    sort_order = [F.desc("revenue_usd"), F.asc("brand_name")]
    return relational.decimals_as_doubles(
        relational.top_k(revenue, k, sort_order, "revenue_rank")
    )


def top_k_by_count(
    spark: SparkSession, folder: str, k: int = 12, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top `k` cities by customer count."""
    customers = Retail(spark, folder, settings).dim_customer
    city_counts = customers.groupBy("city").agg(F.count("*").alias("customer_count"))
    return relational.top_k(
        city_counts, k, [F.desc("customer_count"), F.asc("city")], "count_rank"
    )


def _filter_by_check(retail: Retail, dataset: str, reason: str) -> DataFrame:
    rules = retail.settings.rules(dataset)
    checks = tuple(check for check in rules.checks if check.reason == reason)
    return cleaning.clean_without_dedup(
        retail.raw(dataset), replace(rules, checks=checks, codes=())
    )


def _select_currency_amounts(retail: Retail, prefix: str) -> DataFrame:
    amount_cols = [
        f"{prefix}_{code.lower()}" for code in ("USD", retail.settings.target_currency)
    ]
    return relational.select_existing(retail.priced_lines, [*_LINE_KEY, *amount_cols])


def _select_delivery_metrics(retail: Retail, *columns: str) -> DataFrame:
    return enrich.with_delivery_metrics(retail.cleaned("orders")).select(
        *_ORDER_KEY, *columns
    )
