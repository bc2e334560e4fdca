"""Machine learning queries. Forward-looking models train only on data from before `year`.

`year` defaults to the last year of the valid order date range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import key_year
from martwright.models import (
    categories,
    forecast,
    late_delivery,
    recommendations,
    segments,
)
from martwright.plans.retail import Retail
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.workspace import materialize


def late_delivery_model(
    spark: SparkSession,
    folder: str,
    year: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return predicted late-delivery risk and the actual outcome for shipped orders of `year`."""
    orders = Retail(spark, folder, settings).latest_orders
    return late_delivery.late_delivery_backtest(orders, year or settings.last_year)


def category_revenue_forecast(
    spark: SparkSession,
    folder: str,
    year: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return forecast and actual revenue per category for each month of `year`."""
    retail = Retail(spark, folder, settings)
    year = year or settings.last_year
    return forecast.category_forecast_backtest(
        retail.sales, retail.product_categories, year
    )


def customer_segments(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group customers into five segments by recency, order count and revenue (RFM)."""
    return segments.segment_customers(Retail(spark, folder, settings).sales)


def product_recommendations(
    spark: SparkSession,
    folder: str,
    year: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recommend five products per customer for `year`."""
    year = year or settings.last_year
    retail = Retail(spark, folder, settings)
    training_sales = retail.sales.filter(key_year(F.col("date_id")) < year)
    with retail.bounded_tasks():
        return materialize(recommendations.recommend_products(training_sales))


def product_category_model(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the predicted and actual category for each product."""
    return categories.predict_categories(Retail(spark, folder, settings).dim_product)
