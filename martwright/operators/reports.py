"""Business reports built on the sales mart.

Revenue includes every fact row, regardless of order status. Facts are pre-aggregated by month and
by product, and the revenue reports build on those totals. A best-selling product is therefore a
single row in the dimension join, which avoids skew.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from martwright.functions.columns import percent, sum_or_zero
from martwright.functions.dates import key_month
from martwright.functions.money import exact_sum, revenue
from martwright.functions.orders import DELIVERY_COLUMNS, delivery_counts
from martwright.operators.relational import (
    decimals_as_doubles,
    concat_columns,
    union_with_labels,
    top_k,
)
from martwright.operators.star import with_dimension


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Return the fact rows that matched an order and so have a `date_id`."""
    return sales.filter(F.isnotnull("date_id"))


def month_totals(sales: DataFrame) -> DataFrame:
    """Sum exact revenue for each month with sales; `period` is the first day of the month."""
    by_month = filter_dated_sales(sales).groupBy(
        key_month(F.col("date_id")).alias("period")
    )
    return by_month.agg(revenue().alias("revenue_usd"))


def product_totals(sales: DataFrame) -> DataFrame:
    """Compute the unweighted mean discount percentage and exact revenue per product.

    `sales` holds fact rows, or order lines whose `copies` column gives their number of fact rows.
    """
    copies = F.col("copies") if "copies" in sales.columns else F.lit(1)
    # Decimal sums do not depend on row order, so equal discounts stay equal.
    discount_sum = F.sum(
        F.col("discount").cast("decimal(18,17)") * copies.cast("decimal(12,0)")
    )
    mean_discount = discount_sum.cast("decimal(30,17)") / F.sum(copies).cast(
        "decimal(13,0)"
    )
    return sales.groupBy("product_id").agg(
        (mean_discount * 100).alias("avg_discount_pct"),
        exact_sum(F.col("final_price_usd"), copies).alias("revenue_usd"),
    )


def monthly_sales(monthly_totals: DataFrame) -> DataFrame:
    """Return revenue for each month with sales, from `month_totals`."""
    return decimals_as_doubles(monthly_totals).orderBy("period")


def yearly_revenue(monthly_totals: DataFrame) -> DataFrame:
    """Roll up `month_totals` into revenue for each calendar year with sales."""
    by_year = monthly_totals.groupBy(F.year("period").alias("year"))
    return by_year.agg(
        F.sum("revenue_usd").cast("double").alias("revenue_usd")
    ).orderBy("year")


def revenue_by(totals: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    """Sum `product_totals` revenue by a product attribute, excluding products where it is null."""
    joined = totals.join(
        products.select("product_id", attribute).dropna(), "product_id"
    )
    return joined.groupBy(attribute).agg(F.sum("revenue_usd").alias("revenue_usd"))


def top_products(totals: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` product names by revenue, combining ids that share a name."""
    order_by = [F.desc("revenue_usd"), F.asc("product_name")]
    revenue_by_name = revenue_by(totals, products, "product_name")
    return decimals_as_doubles(top_k(revenue_by_name, k, order_by, "revenue_rank"))


def category_revenue(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Rank category names by revenue, highest first. The window holds only one row per category."""
    rank = F.row_number().over(Window.orderBy(F.desc("revenue_usd"), "category_name"))
    categories = revenue_by(totals, products, "category_name")
    return decimals_as_doubles(categories.withColumn("revenue_rank", rank)).orderBy(
        "revenue_rank"
    )


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Count orders per status, most frequent first, with percentage shares to one decimal place."""
    counts = orders.groupBy("order_status_label").agg(F.count("*").alias("order_count"))
    total_orders = F.sum("order_count").over(Window.partitionBy())
    share_pct = F.rint(1000 * F.col("order_count") / total_orders) / 10
    return counts.withColumn("share_pct", share_pct).orderBy(
        F.desc("order_count"), "order_status_label"
    )


def delivery_by_store(
    versions: DataFrame, orders: DataFrame, stores: DataFrame
) -> DataFrame:
    """Count on-time, late and unshipped orders per store name.

    Each row of `versions` is counted under its own store, with the delivery status looked up in
    the `orders` dimension.
    """
    statuses = with_dimension(
        versions.select("order_id", "store_id"), orders, "delivery_status"
    )
    return (
        statuses.groupBy("store_id")
        .agg(*delivery_counts(F.col("delivery_status")))
        .join(stores.select("store_id", "store_name").dropna(), "store_id")
        .groupBy("store_name")
        .agg(*[F.sum(name).alias(name) for name in DELIVERY_COLUMNS])
    )


def customer_states(customers: DataFrame, k: int = 12) -> DataFrame:
    """Return the top `k` states by customer count, normalized to upper case."""
    states = customers.select(F.upper("state").alias("state")).dropna()
    counts = states.groupBy("state").agg(F.count("*").alias("customer_count"))
    return top_k(counts, k, [F.desc("customer_count"), F.asc("state")], "count_rank")


def discount_vs_revenue(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Join `product_totals` to category names, excluding products without a category."""
    product_categories = products.select("product_id", "category_name").dropna()
    return decimals_as_doubles(product_categories.join(totals, "product_id"))


def revenue_growth(yearly_totals: DataFrame) -> DataFrame:
    """Add growth over the immediately preceding calendar year to `yearly_revenue`."""
    lagged_revenue = F.max("revenue_usd").over(
        Window.orderBy("year").rangeBetween(-1, -1)
    )
    previous_revenue = F.col("previous_revenue_usd")
    return yearly_totals.withColumn("previous_revenue_usd", lagged_revenue).withColumn(
        "growth_pct", percent(F.col("revenue_usd") - previous_revenue, previous_revenue)
    )


def discount_correlation(discounts: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of `discount_vs_revenue`; null if either column is constant."""
    x, y = "avg_discount_pct", "revenue_usd"
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    clamped = F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
    return discounts.agg(
        F.count("*").alias("product_count"),
        F.when(has_variance, clamped).alias("correlation"),
    )


def flag_rates(orders: DataFrame, **flags: str) -> DataFrame:
    """Return one row with `order_rows`, plus `<name>_rows` and `<name>_pct` for each `name=flag`."""
    row_count = F.count("*")
    flag_counts = {name: F.count_if(flag) for name, flag in flags.items()}
    return orders.agg(
        row_count.alias("order_rows"),
        *[count.alias(f"{name}_rows") for name, count in flag_counts.items()],
        *[
            percent(count, row_count).alias(f"{name}_pct")
            for name, count in flag_counts.items()
        ],
    )


def headline_kpis(
    sales: DataFrame, orders: DataFrame, quality_report: DataFrame
) -> DataFrame:
    """Summarize a refresh in one row, from the fact table, order dimension and quality report."""
    metrics = concat_columns(
        sales.agg(
            revenue().cast("double").alias("revenue_usd"),
            F.count("*").alias("fact_rows"),
        ),
        flag_rates(orders, late="is_late_delivery"),
        quality_report.agg(
            sum_or_zero("duplicates_found").alias("duplicates_removed"),
            sum_or_zero("null_cells_found").alias("null_cells_found"),
        ),
    )
    return metrics.select(
        "revenue_usd",
        F.col("order_rows").alias("order_count"),
        "fact_rows",
        "late_pct",
        "duplicates_removed",
        "null_cells_found",
    )


def unpivot_reports(reports: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Unpivot and union the reports into rows of report name, label, measure and value.

    The label is a report's first column cast to string; its other numeric columns are the measures.
    """

    def unpivot_report(report: DataFrame) -> DataFrame:
        label_field, *other_fields = report.schema.fields
        measures = [
            field.name
            for field in other_fields
            if isinstance(field.dataType, NumericType)
        ]
        values = [F.col(name).cast("double").alias(name) for name in measures]
        label = F.col(label_field.name).cast("string").alias("label")
        return report.unpivot([label], values, "measure", "value")

    return union_with_labels(
        {name: unpivot_report(report) for name, report in reports.items()}, name_column
    )
