"""Revenue currency conversion. Each line is converted and rounded before aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import date_key, date_range, key_year
from martwright.functions.money import converted_revenue, revenue
from martwright.operators.relational import decimals_as_doubles, latest_per_key
from martwright.operators.reports import filter_dated_sales
from martwright.settings import DEFAULT_SETTINGS, Settings


def revenue_by_currency(
    sales: DataFrame,
    rates: DataFrame,
    currencies: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return yearly revenue in each of `currencies`, using the default for missing rates.

    All currencies are computed in a single scan of the fact table.
    """
    requested = rates.filter(F.col("currency_code").isin(*currencies))
    rates_by_code = dict(
        requested.groupBy("currency_code").agg(F.max("rate_to_usd")).collect()
    )

    def build_revenue_struct(code: str) -> Column:
        rate = F.lit(float(rates_by_code.get(code, settings.default_rate)))
        return F.struct(
            F.lit(code).alias("currency_code"),
            F.col("year"),
            rate.alias("rate"),
            F.lit(code in rates_by_code).alias("rate_found"),
            converted_revenue(rate).cast("double").alias("revenue"),
        )

    years = (
        filter_dated_sales(sales)
        .withColumn("year", key_year(F.col("date_id")))
        .groupBy("year")
    )
    per_currency = F.array(*map(build_revenue_struct, dict.fromkeys(currencies)))
    return years.agg(per_currency.alias("figures")).select(F.inline("figures"))


def daily_rates(history: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Forward-fill the target currency's `rate` to each `date_id` in the order window.

    Fallback rates are ignored, and days before the first non-fallback rate are omitted.
    `history` is the output of `parse_rate_history`.
    """
    fetched = history.filter(
        (F.col("currency_code") == settings.target_currency)
        & F.isnotnull("rate_to_usd")
        & ~F.col("is_fallback")
    ).withColumn("day", F.col("fetched_at").cast("date"))
    closing_rates = latest_per_key(
        fetched, ["currency_code", "day"], ["fetched_at", "fetch_id"]
    )
    next_fetch_day = F.lead("day").over(
        Window.partitionBy("currency_code").orderBy("day")
    )
    first_day, last_day = (
        F.lit(str(bound)).cast("date") for bound in settings.order_window
    )
    intervals = closing_rates.withColumns(
        {
            "since": F.greatest("day", first_day),
            "until": F.least(F.date_sub(next_fetch_day, 1), last_day),
        }
    )
    effective_dates = date_range(F.col("since"), F.col("until"))
    daily = intervals.filter("since <= until").withColumn(
        "day", F.explode(effective_dates)
    )
    return daily.select(
        date_key(F.col("day")).alias("date_id"),
        "fetch_id",
        F.col("rate_to_usd").alias("rate"),
    )


def revenue_at_order_date_rates(
    sales: DataFrame, history: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily revenue in the target currency, using the rate as of each order date.

    Before the first non-fallback rate, the fallback applies and `fetch_id` is null. Rates are
    expanded to one row per day of the order window, turning the as-of join into an equi-join
    against a table bounded by the number of days. `settings` must therefore use the same order
    window that `sales` was built with.
    """
    currency = settings.target_currency
    fallback_rate = float(settings.fallback_rates.get(currency, settings.default_rate))
    totals = {f"revenue_{currency.lower()}": converted_revenue(F.col("rate"))}
    return (
        filter_dated_sales(sales)
        .join(F.broadcast(daily_rates(history, settings)), "date_id", "left")
        .withColumn("rate", F.coalesce("rate", F.lit(fallback_rate)))
        .groupBy("date_id", "fetch_id", "rate")
        .agg(
            *[
                total.alias(name)
                for name, total in {"revenue_usd": revenue(), **totals}.items()
            ]
        )
        .transform(decimals_as_doubles)
    )
