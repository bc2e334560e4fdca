"""Comparison of selling prices with catalog prices as of the order date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import key_to_date
from martwright.functions.money import exact_sum, line_total, revenue
from martwright.operators.relational import decimals_as_doubles, skew_join
from martwright.operators.reports import filter_dated_sales
from martwright.workspace import materialize


def catalog_prices_as_of(
    product_days: DataFrame, changes: DataFrame, products: DataFrame
) -> DataFrame:
    """Look up `catalog_price` for distinct (`product_id`, `day`) rows, dropping unpriced ones.

    Uses the latest record in `changes` ingested by the end of that day, falling back to the
    `products` dimension. The window has at most two rows per product and day, regardless of the
    number of sales or price changes.
    """
    latest_price = F.max_by("list_price", F.struct("landed_at", "file_id", "record_no"))
    closing_prices = changes.groupBy("product_id", F.to_date("landed_at").alias("day"))
    closing_prices = closing_prices.agg(latest_price.alias("new_price"))
    as_of_window = Window.partitionBy("product_id").orderBy(
        "day", F.isnull("new_price")
    )
    return (
        closing_prices.unionByName(product_days, allowMissingColumns=True)
        .withColumn("changed", F.last("new_price", ignorenulls=True).over(as_of_window))
        .filter("new_price IS NULL")
        .join(products.select("product_id", "list_price"), "product_id", "left")
        .select(
            "product_id",
            "day",
            F.coalesce("changed", "list_price").alias("catalog_price"),
        )
        .dropna()
    )


def sales_at_catalog_prices(
    sales: DataFrame, changes: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare sales with `catalog_prices_as_of` per product and year.

    Returns counts of lines priced below and above catalog, plus actual and catalog-price revenue.
    """
    measures = "quantity", "discount", "list_price_usd", "final_price_usd"
    join_keys = ["product_id", "day"]
    lines = filter_dated_sales(sales).withColumn("day", key_to_date(F.col("date_id")))
    lines = materialize(lines.select(*join_keys, *measures))
    prices = catalog_prices_as_of(
        lines.select(*join_keys).distinct(), changes, products
    )
    line_price = F.col("list_price_usd")
    catalog_price = F.col("catalog_price")
    catalog_line_total = line_total(catalog_price, F.col("quantity"), F.col("discount"))
    return (
        skew_join(lines, prices, join_keys, "inner")
        .groupBy("product_id", F.year("day").alias("year"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(line_price < catalog_price).alias("lines_below"),
            F.count_if(line_price > catalog_price).alias("lines_above"),
            revenue().alias("revenue_usd"),
            exact_sum(catalog_line_total).alias("catalog_revenue_usd"),
        )
        .transform(decimals_as_doubles)
    )
