"""Forecast a year of monthly revenue per category from trend and seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import sum_or_zero
from martwright.functions.dates import key_month
from martwright.functions.money import revenue
from martwright.operators.reports import filter_dated_sales
from martwright.workspace import materialize

# The line count at which a category's own estimate and the pooled estimate get equal weight.
_SHRINKAGE_LINES = 20_000


def monthly_category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate `lines` and exact `revenue` for each category and `period` with sales."""
    return (
        filter_dated_sales(sales)
        .groupBy("product_id", key_month(F.col("date_id")).alias("period"))
        .agg(F.count("*").alias("lines"), revenue().alias("revenue"))
        .join(products.select("product_id", "category_name").dropna(), "product_id")
        .groupBy("category_name", "period")
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    )


def forecast_year(monthly: DataFrame, year: int, history_years: int = 5) -> DataFrame:
    """Compute `forecast_usd` for each month of `year`, using only the preceding `history_years`.

    Annual revenue is extrapolated from a linear trend in the category's yearly totals, then split
    by each month's historical share. Months without sales count as 0. Small categories are noisy,
    so their growth and seasonality are shrunk towards the pooled estimates for all categories.
    """
    history = monthly.filter(F.year("period").between(year - history_years, year - 1))
    amount = F.col("revenue").cast("double")

    # Extrapolating a least-squares line one year ahead equals this weighted sum of yearly totals.
    mean_year = year - (history_years + 1) / 2
    sum_squares = (
        sum(
            (past_year - mean_year) ** 2
            for past_year in range(year - history_years, year)
        )
        or 1
    )
    year_weight = (
        1 / history_years
        + (F.year("period") - mean_year) * (year - mean_year) / sum_squares
    )

    month_totals = [
        sum_or_zero(F.when(F.month("period") == month, amount))
        for month in range(1, 13)
    ]
    category_months = (
        history.groupBy("category_name")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(amount).alias("total"),
            F.sum(amount * year_weight).alias("trend"),
            F.array(*month_totals).alias("by_month"),
        )
        .select("*", F.posexplode("by_month").alias("month_index", "in_month"))
    )

    month_window = Window.partitionBy("month_index")
    category_weight = F.col("lines") / (F.col("lines") + _SHRINKAGE_LINES)

    def smoothed_share(column: str) -> Column:
        category_share = F.try_divide(column, "total")
        pooled_share = F.try_divide(
            F.sum(column).over(month_window), F.sum("total").over(month_window)
        )
        return category_weight * category_share + (1 - category_weight) * pooled_share

    forecast = F.col("total") * smoothed_share("trend") * smoothed_share("in_month")
    return category_months.select(
        "category_name",
        F.make_date(F.lit(year), F.col("month_index") + 1, F.lit(1)).alias("period"),
        F.greatest(F.round(forecast, 2), F.lit(0.0)).alias("forecast_usd"),
    )


def category_forecast_backtest(
    sales: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Join the output of `forecast_year` to each month's actual revenue."""
    monthly = materialize(monthly_category_revenue(sales, products))
    return (
        forecast_year(monthly, year)
        .join(monthly, ["category_name", "period"], "left")
        .select(
            "category_name",
            "period",
            F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("actual_usd"),
            "forecast_usd",
        )
    )
