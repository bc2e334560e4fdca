"""Business reports and mart audits, computed directly from the raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import audit, cleaning, enrich, reports, star
from martwright.operators.relational import union_with_labels
from martwright.plans.retail import Retail
from martwright.plans.stages import write_cleaned
from martwright.schemas import DATASETS
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sinks.layers import open_layer
from martwright.workspace import materialize

# Maps each dimension's source dataset to its foreign key in the fact table.
_DIMENSION_KEYS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "stores": "store_id",
    "staffs": "staff_id",
}


def monthly_sales(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Revenue per month."""
    return reports.monthly_sales(Retail(spark, folder, settings).month_totals)


def yearly_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return revenue per calendar year."""
    return reports.yearly_revenue(Retail(spark, folder, settings).month_totals)


def revenue_growth(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return yearly revenue with year-over-year growth."""
    return reports.revenue_growth(yearly_revenue(spark, folder, settings))


def top_products(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten product names by revenue."""
    retail = Retail(spark, folder, settings)
    return reports.top_products(retail.product_totals, retail.product_names)


def category_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return revenue per product category, highest first."""
    retail = Retail(spark, folder, settings)
    return reports.category_revenue(retail.product_totals, retail.product_categories)


def order_status_mix(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and percentage of orders in each status."""
    return reports.order_status_mix(Retail(spark, folder, settings).order_states)


def delivery_by_store(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count on-time, late and unshipped orders per store."""
    retail = Retail(spark, folder, settings).storing("orders")
    return reports.delivery_by_store(
        retail.cleaned("orders"), retail.order_states, retail.dim_store
    )


def customer_states(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top twelve states by customer count."""
    return reports.customer_states(Retail(spark, folder, settings).dim_customer)


def discount_vs_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each product's average discount, revenue and category."""
    retail = Retail(spark, folder, settings)
    return reports.discount_vs_revenue(retail.product_totals, retail.product_categories)


def discount_correlation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the correlation between average discount and revenue across products."""
    return reports.discount_correlation(discount_vs_revenue(spark, folder, settings))


def late_and_local_rates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the percentages of late orders and of orders from customers in the store's state."""
    orders = Retail(spark, folder, settings).enriched_orders
    return reports.flag_rates(
        orders, late="is_late_delivery", local="is_local_customer"
    )


def headline_kpis(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return revenue, late rate and order, fact row, duplicate and null counts in one row."""
    retail = Retail(spark, folder, settings)
    raw_tables = retail.raw_tables(DATASETS)
    # The rows of these two tables are reused below, so write them while computing quality metrics.
    fact_inputs = {name: raw_tables.pop(name) for name in ("orders", "order_items")}
    orders, lines, funnels = write_cleaned(
        fact_inputs, open_layer(spark, "cleaned"), settings
    ).values()
    return reports.headline_kpis(
        star.fact_sales(enrich.price_in_dollars(lines), orders),
        star.dim_order(enrich.with_delivery_metrics(orders)),
        funnels.unionByName(cleaning.quality_report(raw_tables, settings)),
    )


def orphan_keys(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and revenue of fact rows with no matching dimension row."""
    retail = Retail(spark, folder, settings)
    valid_keys = {
        key: retail.valid(name).select(key).distinct()
        for name, key in _DIMENSION_KEYS.items()
    }
    return audit.count_orphan_keys(retail.sales, valid_keys)


def key_conflicts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find dimension keys with multiple source rows and list the columns that differ."""
    retail = Retail(spark, folder, settings)
    conflicts = {
        name: audit.find_key_conflicts(retail.cleaned(name), key)
        for name, key in _DIMENSION_KEYS.items()
    }
    return union_with_labels(conflicts, "dataset")


def stale_order_states(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count orders whose latest status differs from the status in the order dimension."""
    retail = Retail(spark, folder, settings)
    latest = enrich.with_status_label(
        enrich.with_delivery_metrics(retail.latest_orders), settings
    )
    return audit.find_stale_order_states(retail.order_states, latest, retail.sales)


def revenue_reconciliation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile revenue across priced order lines, the fact table and the reports, to the cent."""
    retail = Retail(spark, folder, settings).storing("orders", "order_items")
    sales = materialize(
        retail.sales.select("date_id", "product_id", "discount", "final_price_usd")
    )
    products = materialize(
        retail.product_categories.select("product_id", "category_name")
    )
    return audit.revenue_reconciliation(
        lines=retail.dollar_lines,
        keys=star.get_order_keys(retail.cleaned("orders")),
        sales=sales,
        products=products,
        monthly_report=reports.monthly_sales(reports.month_totals(sales)),
        category_report=reports.category_revenue(
            reports.product_totals(sales), products
        ),
    )


def double_counted_lines(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find order lines duplicated in the fact table and the resulting revenue overstatement."""
    retail = Retail(spark, folder, settings)
    lines = enrich.with_extraction_time(retail.dollar_lines)
    return audit.find_double_counted_lines(
        lines, star.get_order_keys(retail.valid("orders"))
    )
