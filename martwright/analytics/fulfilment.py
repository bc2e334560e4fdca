"""Inventory coverage, stock transfers, order backlog and shipping times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import percent, sum_or_zero
from martwright.functions.dates import date_key, date_range, key_to_date
from martwright.functions.orders import is_late, latency_days
from martwright.operators.relational import skew_join
from martwright.operators.reports import filter_dated_sales
from martwright.settings import REJECTED_STATUS
from martwright.workspace import materialize


def stock_cover(
    stocks: DataFrame, sales: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Return stock on hand, recent units sold and days of cover per store and product.

    Recent sales span `lookback_days` days, ending on the latest sale date.
    `stock_state` is `out` with no stock, `idle` with stock but no recent sales, else `selling`.
    """
    keys = ("store_id", "product_id")
    sales = materialize(filter_dated_sales(sales).select(*keys, "date_id", "quantity"))
    cutoff = sales.agg(
        date_key(F.date_sub(key_to_date(F.max("date_id")), lookback_days - 1))
    ).scalar()
    recent_sales = sales.filter(F.col("date_id") >= cutoff)
    on_hand = F.col("on_hand")
    units_sold = F.col("units_sold")
    days_of_cover = F.try_divide(
        float(lookback_days) * F.greatest(on_hand, F.lit(0)), units_sold
    )
    state = (
        F.when(on_hand <= 0, "out").when(units_sold == 0, "idle").otherwise("selling")
    )
    return (
        stocks.select(*keys, F.col("quantity").alias("on_hand"))
        .unionByName(recent_sales.select(*keys, "quantity"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            sum_or_zero("on_hand").alias("on_hand"),
            sum_or_zero("quantity").alias("units_sold"),
        )
        .withColumns({"days_of_cover": days_of_cover, "stock_state": state})
    )


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count open (unshipped) orders and the overdue subset per store and day.

    `orders` must have one row per order; rejected orders are ignored. To avoid a row per order per
    open day, each order emits up to four delta events, which are accumulated with a running sum.
    """
    order_date, due_date, ship_date = (
        F.col(name).cast("date")
        for name in ("order_date", "required_date", "shipped_date")
    )
    overdue_from = F.when(
        due_date.isNotNull(), F.greatest(order_date, F.date_add(due_date, 1))
    )

    def build_event(day: Column, opened: int = 0, overdue: int = 0) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(opened).alias("opened"),
            F.lit(overdue).alias("overdue"),
        )

    def get_end_date(start: Column) -> Column:
        """Return the ship date, clamped to `start` so the deltas cancel if it shipped earlier."""
        return F.when(ship_date >= start, ship_date).when(ship_date < start, start)

    events = F.array(
        build_event(order_date, opened=1),
        build_event(get_end_date(order_date), opened=-1),
        build_event(overdue_from, overdue=1),
        build_event(get_end_date(overdue_from), overdue=-1),
    )
    daily_deltas = materialize(
        orders.filter(F.col("order_status") != REJECTED_STATUS)
        .select("store_id", F.inline(events))
        .filter("day IS NOT NULL")
        .groupBy("store_id", "day")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("overdue").alias("overdue"),
            (F.max("opened") == 1).alias("has_orders"),
        )
    )
    calendar = (
        daily_deltas.filter("has_orders")
        .agg(date_range(F.min("day"), F.max("day")))
        .scalar()
    )
    cumulative_window = Window.partitionBy("store_id").orderBy("day")
    return (
        daily_deltas.select("store_id")
        .distinct()
        .withColumn("days", calendar)
        .select("store_id", F.explode("days").alias("day"))
        .join(daily_deltas, ["store_id", "day"], "left")
        .select(
            "store_id",
            F.col("day").alias("backlog_date"),
            F.coalesce(F.sum("opened").over(cumulative_window), F.lit(0)).alias(
                "open_orders"
            ),
            F.coalesce(F.sum("overdue").over(cumulative_window), F.lit(0)).alias(
                "overdue_orders"
            ),
        )
    )


def stock_transfers(coverage: DataFrame, stores: DataFrame) -> DataFrame:
    """Allocate idle stock to out-of-stock stores, given the output of `stock_cover`.

    An out-of-stock store's demand is its recent units sold. Allocation is greedy, matching the
    largest supply to the largest demand first. Per product, cumulative supply and demand are merged
    into one set of boundaries, and each interval between them is a transfer. This needs one row
    per store rather than per store pair. Only stores listed in `stores` send or receive stock.
    """
    coverage = skew_join(coverage, stores.select("store_id"), "store_id", "left_semi")
    is_supply = F.col("stock_state") == "idle"
    units = F.when(is_supply, F.col("on_hand")).otherwise(F.ceil("units_sold"))
    largest_first = Window.partitionBy("product_id", is_supply).orderBy(
        units.desc(), "store_id"
    )
    boundaries = (
        coverage.filter(
            is_supply | ((F.col("stock_state") == "out") & (F.col("units_sold") > 0))
        )
        .withColumn("end", F.sum(units).over(largest_first))
        .groupBy("product_id", "end")
        .agg(
            F.max(F.when(is_supply, F.col("store_id"))).alias("giver"),
            F.max(F.when(~is_supply, F.col("store_id"))).alias("taker"),
        )
    )
    descending_window = Window.partitionBy("product_id").orderBy(F.desc("end"))
    return boundaries.select(
        "product_id",
        F.last("giver", ignorenulls=True)
        .over(descending_window)
        .alias("from_store_id"),
        F.last("taker", ignorenulls=True).over(descending_window).alias("to_store_id"),
        (F.col("end") - F.lead("end", default=0).over(descending_window)).alias(
            "quantity"
        ),
    ).dropna()


def shipping_times(orders: DataFrame) -> DataFrame:
    """Return median and p90 whole days to ship, and the late percentage, per store and year.

    Percentiles are exact. Their state is one count per distinct duration, regardless of volume.
    """
    days_to_ship = latency_days(F.col("order_date"), F.col("shipped_date"))
    shipped_late = is_late(F.col("required_date"), F.col("shipped_date"))

    def compute_percentile(quantile: float) -> Column:
        return F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY days)").cast(
            "bigint"
        )

    return (
        orders.withColumn("days", days_to_ship)
        .filter("days >= 0")
        .groupBy("store_id", F.year("order_date").alias("year"))
        .agg(
            F.count("*").alias("shipped_orders"),
            compute_percentile(0.5).alias("median_days"),
            compute_percentile(0.9).alias("p90_days"),
            percent(F.count_if(shipped_late), F.count("*")).alias("late_pct"),
        )
    )
