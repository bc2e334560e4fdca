"""Advanced analytics queries for sales, customers, staff and inventory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.analytics import (
    baskets,
    currency,
    customers,
    fulfilment,
    identity,
    outliers,
    prices,
    sales,
    sketches,
    staff,
)
from martwright.operators.cleaning import clean_without_dedup
from martwright.plans.retail import Retail
from martwright.queries.cleaning import STRICT_SETTINGS
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sources.lake import parse_product_records
from martwright.sources.rates import parse_rate_history
from martwright.workspace import materialize

# XTS is the ISO 4217 test code. No provider quotes it, so it shows how a missing rate is reported.
REPORT_CURRENCIES = ("USD", "EGP", "EUR", "GBP", "SAR", "AED", "XTS")


def revenue_by_currency(
    spark: SparkSession,
    folder: str,
    currencies: Sequence[str] = REPORT_CURRENCIES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return yearly revenue in each of `currencies` at the latest exchange rates."""
    retail = Retail(spark, folder, settings)
    rates = retail.valid("exchange_rates")
    return currency.revenue_by_currency(retail.sales, rates, currencies, settings)


def revenue_at_order_date_rates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily revenue in the target currency, using the rate as of each order date."""
    retail = Retail(spark, folder, settings)
    rate_history = parse_rate_history(retail.source.rate_payloads())
    return currency.revenue_at_order_date_rates(retail.sales, rate_history, settings)


def sales_cube(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate sales by year, store state and category, including all subtotals."""
    retail = Retail(spark, folder, settings)
    cube = sales.sales_cube(retail.sales, retail.dim_store, retail.product_categories)
    with retail.bounded_tasks():
        return materialize(cube)


def top_products_per_store(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten products by revenue for each store and year."""
    retail = Retail(spark, folder, settings)
    return sales.top_products_per_store(retail.sales, retail.product_names)


def rolling_store_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each store's daily revenue with rolling and year-to-date totals."""
    return sales.rolling_store_revenue(Retail(spark, folder, settings).sales)


def revenue_bridge(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split the year-over-year revenue change into new products, lost products, volume and price."""
    return sales.revenue_bridge(Retail(spark, folder, settings).sales)


def sales_at_catalog_prices(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each product's yearly sales with the catalog prices ingested as of the order date."""
    retail = Retail(spark, folder, settings)
    price_history = clean_without_dedup(
        parse_product_records(retail.source.lake_files()), settings.rules("products")
    )
    return prices.sales_at_catalog_prices(
        retail.sales, price_history, retail.product_names
    )


def customer_value(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return recency, order count and revenue per purchasing customer, ranked by revenue."""
    return customers.customer_value(Retail(spark, folder, settings).sales)


def cohort_retention(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first purchase month."""
    return customers.cohort_retention(Retail(spark, folder, settings).sales)


def stock_cover(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare stock on hand with recent sales for each store and product."""
    retail = Retail(spark, folder, settings)
    return fulfilment.stock_cover(retail.cleaned("stocks"), retail.sales)


def stock_transfers(
    spark: SparkSession, folder: str, settings: Settings = STRICT_SETTINGS
) -> DataFrame:
    """Recommend transfer quantities from stores with idle stock to out-of-stock stores.

    Stock records that fail a validation check in `settings` are excluded.
    """
    stores = Retail(spark, folder, settings).dim_store
    return fulfilment.stock_transfers(stock_cover(spark, folder, settings), stores)


def shipping_times(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return days to ship and the late shipment rate for each store and year."""
    return fulfilment.shipping_times(Retail(spark, folder, settings).latest_orders)


def open_order_backlog(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count open and overdue orders for each store and day."""
    return fulfilment.open_order_backlog(Retail(spark, folder, settings).latest_orders)


def products_bought_together(
    spark: SparkSession,
    folder: str,
    min_orders: int = 3,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return pairs of products that are ordered together, with confidence and lift."""
    retail = Retail(spark, folder, settings)
    order_items = retail.valid("order_items")
    with retail.bounded_tasks():
        return materialize(baskets.find_product_pairs(order_items, min_orders))


def staff_hierarchy(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each employee's root manager and depth, flagging cycles in the reporting chain."""
    return staff.staff_hierarchy(Retail(spark, folder, settings).dim_staff)


def team_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each employee's own revenue and the total including direct and indirect reports."""
    retail = Retail(spark, folder, settings)
    return staff.team_revenue(retail.dim_staff, retail.sales)


def customer_identity_groups(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group accounts that are transitively linked by a shared email address or phone number."""
    return identity.resolve_identities(Retail(spark, folder, settings).dim_customer)


def fuzzy_customer_matches(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find likely duplicate accounts, allowing for misspelled names and changed contact details."""
    return identity.find_fuzzy_matches(
        Retail(spark, folder, settings).cleaned("customers")
    )


def unusual_order_lines(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find valid order lines whose price, quantity or discount is an outlier for the product."""
    retail = Retail(spark, folder, settings).storing("order_items")
    return outliers.find_outlier_lines(
        retail.cleaned("order_items"), retail.product_names
    )


def approx_active_customers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct customers per month and trailing year."""
    return sketches.active_customers(Retail(spark, folder, settings).sales)


def approx_order_value_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the median and upper percentiles of order value per store."""
    return sketches.order_value_quantiles(Retail(spark, folder, settings).sales)


def approx_frequent_products(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the most frequent products in each year's order lines, with estimated counts."""
    return sketches.frequent_products(Retail(spark, folder, settings).sales)
