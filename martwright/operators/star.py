"""The sales mart's star schema: one fact table and six dimensions, using natural keys.

Each dimension keeps the first row per id and omits any listed columns missing from the source.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import calendar_parts, date_key
from martwright.functions.text import full_name
from martwright.operators.relational import (
    Partitioner,
    first_per_key,
    salted_left_join,
    select_existing,
    skew_join,
)
from martwright.schemas import ROW_NO
from martwright.workspace import materialize

# The columns of each dimension, key first.
CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "city",
    "state",
    "zip_code",
)
PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "brand_name",
    "category_name",
    "model_year",
    "list_price",
)
STORE_COLUMNS = (
    "store_id",
    "store_name",
    "phone",
    "email",
    "street",
    "city",
    "state",
    "zip_code",
)
STAFF_COLUMNS = (
    "staff_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "active",
    "store_id",
    "manager_id",
)
ORDER_COLUMNS = (
    "order_id",
    "order_status",
    "order_status_label",
    "order_date",
    "required_date",
    "shipped_date",
    "latency_days",
    "is_late_delivery",
    "delivery_status",
    "is_local_customer",
    "customer_state",
    "store_state",
)

# The keys and measures of the fact table. Its line totals follow, one column per currency.
FACT_KEYS = (
    "order_id",
    "item_id",
    "date_id",
    "customer_id",
    "product_id",
    "store_id",
    "staff_id",
)
FACT_MEASURES = ("quantity", "list_price_usd", "discount")

# The order header columns joined onto order lines to build fact rows.
ORDER_KEYS = ("order_id", "customer_id", "store_id", "staff_id", "order_date")

# Prices cleaned lines after the join to orders, so that line totals are never shuffled.
PricingFunction = Callable[[DataFrame], DataFrame]


def dim_date(orders: DataFrame) -> DataFrame:
    """Build the date dimension: one row per distinct order date."""
    days = (
        orders.select(F.col("order_date").cast("date").alias("date"))
        .dropna()
        .distinct()
    )
    day = F.col("date")
    return days.select(date_key(day).alias("date_id"), day).withColumns(
        calendar_parts(day)
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per cleaned customer, with `full_name` and no street."""
    return _with_full_name(_build_dimension(customers, CUSTOMER_COLUMNS))


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension: one row per enriched product, including unsold products."""
    return _build_dimension(products, PRODUCT_COLUMNS)


def dim_store(stores: DataFrame) -> DataFrame:
    """Build the store dimension: one row per cleaned store."""
    return _build_dimension(stores, STORE_COLUMNS)


def dim_staff(staffs: DataFrame) -> DataFrame:
    """Build one dimension row per cleaned employee, with `full_name`. Managers are not resolved."""
    return _with_full_name(_build_dimension(staffs, STAFF_COLUMNS))


def dim_order(orders: DataFrame) -> DataFrame:
    """Build the dimension from each enriched order's first version, even if it later shipped."""
    return _build_dimension(orders, ORDER_COLUMNS)


def get_order_keys(orders: DataFrame) -> DataFrame:
    """Return the distinct `ORDER_KEYS` combinations for each order."""
    return orders.select(*ORDER_KEYS).distinct()


def build_matched_facts(
    lines: DataFrame,
    order_keys: DataFrame,
    price_fn: PricingFunction | None = None,
    partitioner: Partitioner | None = None,
) -> DataFrame:
    """Build fact rows for the lines that match `order_keys`. Pass `price_fn` for unpriced lines."""
    if partitioner:
        return _to_fact_rows(
            partitioner.join(lines, _with_date_key(order_keys), "order_id"), price_fn
        )
    return _to_fact_rows(
        skew_join(lines, _with_date_key(order_keys), "order_id", "inner"), price_fn
    )


def build_orphan_facts(
    lines: DataFrame, order_keys: DataFrame, price_fn: PricingFunction | None = None
) -> DataFrame:
    """Build fact rows for the lines with no matching order, leaving order-derived columns null."""
    orphans = skew_join(
        lines, order_keys.select("order_id").distinct(), "order_id", "left_anti"
    )
    dtypes = {"date_id": "int", **dict(order_keys.drop("order_id").dtypes)}
    null_columns = {name: F.lit(None).cast(dtype) for name, dtype in dtypes.items()}
    return _to_fact_rows(orphans.withColumns(null_columns), price_fn)


def fact_sales(
    lines: DataFrame, orders: DataFrame, price_fn: PricingFunction | None = None
) -> DataFrame:
    """Build the fact table by joining lines to their order keys. Pass `price_fn` for unpriced lines.

    Lines with no matching order are kept with null keys. An order with conflicting keys fans out
    its lines, once per key combination. `date_id` is derived from the order date, avoiding a join
    to the date dimension. Orders with very many lines or key combinations are split across tasks.
    """
    return _to_fact_rows(
        salted_left_join(lines, _with_date_key(get_order_keys(orders)), "order_id"),
        price_fn,
    )


def find_conflicting_orders(orders: DataFrame) -> DataFrame:
    """Return orders with multiple key combinations; `copies` is the fact row count per line."""
    counts = (
        get_order_keys(orders).groupBy("order_id").agg(F.count("*").alias("copies"))
    )
    return counts.filter("copies > 1")


def with_copy_counts(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `copies`, each line's row count in `fact_sales`, for sums that need no order columns.

    The conflicts are materialized first so that Spark knows their size and, when they are small,
    broadcasts them instead of shuffling the lines.
    """
    conflicts = materialize(find_conflicting_orders(orders))
    return skew_join(lines, conflicts, "order_id").fillna({"copies": 1})


def with_dimension(facts: DataFrame, dimension: DataFrame, *columns: str) -> DataFrame:
    """Left join dimension `columns` onto `facts` by the dimension key; unmatched rows get nulls."""
    join_key = dimension.columns[0]
    return skew_join(facts, dimension.select(join_key, *columns), join_key)


def _with_date_key(order_keys: DataFrame) -> DataFrame:
    return order_keys.withColumn("date_id", date_key(F.col("order_date")))


def _to_fact_rows(
    lines: DataFrame, price_fn: PricingFunction | None = None
) -> DataFrame:
    lines = price_fn(lines) if price_fn else lines
    line_total_columns = [
        name for name in lines.columns if name.startswith("final_price_")
    ]
    return select_existing(lines, [*FACT_KEYS, *FACT_MEASURES, *line_total_columns])


def _build_dimension(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    return first_per_key(select_existing(frame, [*columns, ROW_NO]), key=columns[0])


def _with_full_name(frame: DataFrame) -> DataFrame:
    if not {"first_name", "last_name"}.issubset(frame.columns):
        return frame
    return frame.withColumn(
        "full_name", full_name(F.col("first_name"), F.col("last_name"))
    )
