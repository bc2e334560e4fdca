"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import key_month, key_year, month_number
from martwright.functions.money import revenue
from martwright.operators.reports import filter_dated_sales

_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}


def active_customers(sales: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct customers for each month and its trailing twelve months.

    Builds one HyperLogLog sketch per month with 2^`precision` registers (about 0.6% standard error
    by default). Trailing counts merge the monthly sketches, so the fact table is scanned once.
    """
    monthly_sketches = (
        filter_dated_sales(sales)
        .groupBy(key_month(F.col("date_id")).alias("period"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", precision).alias("sketch"),
        )
    )
    trailing_year_window = Window.orderBy(month_number(F.col("period"))).rangeBetween(
        -11, 0
    )
    year_sketch = F.hll_union_agg("sketch").over(trailing_year_window)
    return monthly_sketches.select(
        "period",
        "line_count",
        F.hll_sketch_estimate("sketch").alias("month_customers"),
        F.hll_sketch_estimate(year_sketch).alias("trailing_year_customers"),
    )


def order_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 order value per store, with relative rank error 1/`accuracy`."""
    orders = (
        sales.filter(F.isnotnull("store_id"))
        .groupBy("store_id", "order_id")
        .agg(revenue().cast("double").alias("value"))
    )
    quantiles = F.percentile_approx("value", list(_QUANTILES.values()), accuracy)
    return orders.groupBy("store_id").agg(
        F.count("*").alias("order_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def frequent_products(sales: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all products on at least `min_share` of a year's lines, and none below half that.

    A frequent-items sketch tracking m items has a count error below 3/m of the lines. With
    m = 20/`min_share`, that stays within the margin around the midpoint cutoff, 0.75 * `min_share`.
    """
    k = F.lit(int(2 / min_share))
    max_items_tracked = F.lit(int(20 / min_share))
    top_k = F.call_function("approx_top_k", "product_id", k, max_items_tracked)
    return (
        filter_dated_sales(sales)
        .groupBy(key_year(F.col("date_id")).alias("year"))
        .agg(top_k.alias("top"), F.count("*").alias("year_lines"))
        .select(
            "year", F.inline("top").alias("product_id", "estimated_lines"), "year_lines"
        )
        .filter(F.col("estimated_lines") >= 0.75 * min_share * F.col("year_lines"))
    )
