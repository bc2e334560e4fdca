"""Customer value and cohort retention metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import percent
from martwright.functions.dates import key_to_date, key_month, month_number
from martwright.functions.money import revenue
from martwright.operators.relational import with_global_rank
from martwright.operators.reports import filter_dated_sales


def customer_totals(sales: DataFrame) -> DataFrame:
    """Return first and last order dates, order count and revenue per customer with sales."""
    return (
        sales.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            key_to_date(F.min("date_id")).alias("first_order_date"),
            key_to_date(F.max("date_id")).alias("last_order_date"),
            F.count_distinct("order_id").alias("order_count"),
            revenue().cast("double").alias("revenue_usd"),
        )
    )


def with_recency(totals: DataFrame) -> DataFrame:
    """Add `recency_days`, relative to the latest order of any customer. Scans `totals` twice."""
    latest_order_date = totals.agg(F.max("last_order_date")).scalar()
    return totals.withColumn(
        "recency_days", F.datediff(latest_order_date, "last_order_date")
    )


def customer_value(sales: DataFrame) -> DataFrame:
    """Return `customer_totals` with recency, revenue rank and revenue decile."""
    order_by = [F.desc("revenue_usd"), F.asc("customer_id")]
    ranked = with_global_rank(customer_totals(sales), order_by, "revenue_rank")
    return (
        with_recency(ranked)
        .withColumn("customers", ranked.agg(F.count("*")).scalar())
        .select(
            "customer_id",
            "first_order_date",
            "last_order_date",
            "recency_days",
            "order_count",
            "revenue_usd",
            "revenue_rank",
            F.expr("int(1 + 10 * (revenue_rank - 1) div customers)").alias(
                "revenue_decile"
            ),
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return retention and revenue by first-purchase month and months since that purchase.

    Sales are pre-aggregated by customer and month, so each window partition has one row per month.
    """
    active_months = (
        filter_dated_sales(sales)
        .groupBy("customer_id", key_month(F.col("date_id")).alias("month"))
        .agg(revenue().alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = month_number(F.col("month")) - month_number(F.col("cohort_month"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            percent(F.col("active_customers"), F.col("cohort_size")).alias(
                "retention_pct"
            ),
            F.col("revenue").cast("double").alias("revenue_usd"),
        )
    )
