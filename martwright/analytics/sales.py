"""Sales by store, period and category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import percent, sum_or_zero
from martwright.functions.dates import key_to_date, key_year
from martwright.functions.money import TOTAL_TYPE, revenue, round_cents
from martwright.operators.relational import decimals_as_doubles, top_k_per_group
from martwright.operators.reports import filter_dated_sales
from martwright.operators.star import with_dimension


def sales_cube(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by year, store state and category, including all subtotals.

    Null is a regular group value. `grouping_level` is a bitmask of the rolled-up dimensions:
    4 for year, 2 for store state and 1 for category.

    Counting distinct orders in a plain cube would shuffle every order eight times. Instead, rows
    are repartitioned by order once and rolled up within each partition, so only totals are
    shuffled again. Each order contributes at most one row per finest-grain cell to the repartition.
    """
    dimensions = ("year", "store_state", "category_name")
    per_order = (
        sales.transform(with_dimension, stores, "state")
        .transform(with_dimension, products, "category_name")
        .withColumns(
            {"year": key_year(F.col("date_id")), "store_state": F.col("state")}
        )
        .groupBy("order_id", *dimensions)
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            revenue().alias("revenue"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("lines", "units", "revenue")]
    level = F.col("grouping_level")
    grouping_cols = [
        F.when(level.bitwiseAND(bit) == 0, F.col(dimension)).alias(dimension)
        for dimension, bit in zip(dimensions, (4, 2, 1), strict=True)
    ]
    return (
        per_order.repartition("order_id")
        .withColumn("grouping_level", F.explode(F.lit(list(range(8)))))
        .groupBy("order_id", level, *grouping_cols)
        .agg(*sums)
        .groupBy(level, *dimensions)
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("order_count"),
            F.sum("units").alias("units"),
            F.sum("revenue").cast("double").alias("revenue_usd"),
        )
    )


def top_products_per_store(
    sales: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` products by revenue per store and year, with their revenue share."""
    group_keys = ["store_id", "year"]
    per_product = (
        filter_dated_sales(sales)
        .groupBy("store_id", key_year(F.col("date_id")).alias("year"), "product_id")
        .agg(revenue().alias("revenue"))
    )
    totals = per_product.groupBy(*group_keys).agg(F.sum("revenue").alias("total"))
    order_by = [F.desc("revenue"), F.asc("product_id")]
    return (
        top_k_per_group(per_product, group_keys, k, order_by, "revenue_rank")
        .join(totals, group_keys)
        .transform(with_dimension, products, "product_name")
        .select(
            *group_keys,
            "revenue_rank",
            "product_id",
            "product_name",
            F.col("revenue").cast("double").alias("revenue_usd"),
            percent(F.col("revenue"), F.col("total")).alias("share_pct"),
        )
    )


def rolling_store_revenue(sales: DataFrame) -> DataFrame:
    """Return daily revenue per store with rolling 7-day, 28-day and year-to-date totals.

    The windows run over daily aggregates, so even the busiest store has only one row per day.
    """
    daily = (
        filter_dated_sales(sales)
        .groupBy("store_id", "date_id")
        .agg(revenue().alias("revenue_usd"))
        .select(
            "store_id", key_to_date(F.col("date_id")).alias("sale_date"), "revenue_usd"
        )
    )
    store_window = Window.partitionBy("store_id").orderBy(F.unix_date("sale_date"))
    ytd_window = Window.partitionBy("store_id", F.year("sale_date")).orderBy(
        "sale_date"
    )

    def rolling_sum(days: int) -> Column:
        return F.sum("revenue_usd").over(store_window.rangeBetween(1 - days, 0))

    totals = {
        "revenue_7d_usd": rolling_sum(7),
        "revenue_28d_usd": rolling_sum(28),
        "revenue_ytd_usd": F.sum("revenue_usd").over(ytd_window),
    }
    return decimals_as_doubles(daily.withColumns(totals))


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose year-over-year revenue change into components that reconcile to the cent.

    Products sold in only one of the two years count as new or lost. For the others, `volume_usd` is
    the change in units at the prior year's average price, and `price_usd` is the remainder,
    including discounts.
    """
    yearly = (
        filter_dated_sales(sales)
        .groupBy("product_id", key_year(F.col("date_id")).alias("year"))
        .agg(
            F.sum(F.col("quantity").cast("decimal(18,6)"))
            .cast("double")
            .alias("units"),
            revenue().alias("now"),
        )
    )
    prior_year = yearly.select(
        "product_id",
        (F.col("year") + 1).alias("year"),
        F.col("units").alias("units_before"),
        F.col("now").alias("before"),
    )
    current_revenue = F.col("now")
    prior_revenue = F.col("before")
    unit_growth = F.try_divide("units", "units_before") - 1
    volume_effect = round_cents(prior_revenue.cast("double") * unit_growth).cast(
        TOTAL_TYPE
    )
    components = {
        "previous_revenue_usd": prior_revenue,
        "new_products_usd": F.when(prior_revenue.isNull(), current_revenue),
        "lost_products_usd": F.when(current_revenue.isNull(), -prior_revenue),
        "volume_usd": volume_effect,
        "price_usd": current_revenue - prior_revenue - volume_effect,
        "revenue_usd": current_revenue,
    }
    return (
        yearly.join(prior_year, ["product_id", "year"], "full")
        .groupBy("year")
        .agg(
            *[
                sum_or_zero(expr).cast("double").alias(name)
                for name, expr in components.items()
            ],
            F.least(F.count(current_revenue), F.count(prior_revenue)).alias("products"),
        )
        .filter("products > 0")
        .drop("products")
    )
