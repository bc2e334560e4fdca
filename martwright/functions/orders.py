"""Delivery and status expressions for order headers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.columns import constant_map

ON_TIME = "On-Time"
LATE = "Late"
NOT_SHIPPED = "Not Shipped"

# Maps each report column to the delivery status it counts.
DELIVERY_COLUMNS = {"on_time": ON_TIME, "late": LATE, "not_shipped": NOT_SHIPPED}

_MICROS_PER_DAY = 86_400_000_000


def latency_days(order_ts: Column, shipped_ts: Column) -> Column:
    """Return elapsed days, rounded down. `datediff` would count date boundaries instead."""
    return F.floor(
        F.timestamp_diff("MICROSECOND", order_ts, shipped_ts) / _MICROS_PER_DAY
    )


def is_late(required_ts: Column, shipped_ts: Column) -> Column:
    """Check whether an order shipped after it was due; false if either timestamp is null."""
    return F.coalesce(shipped_ts > required_ts, F.lit(False))


def delivery_status(required_ts: Column, shipped_ts: Column) -> Column:
    """Classify an order as not shipped, late or on time.

    A shipped order with no required date counts as on time.
    """
    return (
        F.when(shipped_ts.isNull(), NOT_SHIPPED)
        .when(shipped_ts > required_ts, LATE)
        .otherwise(ON_TIME)
    )


def delivery_counts(status: Column) -> list[Column]:
    """Return one count aggregate per delivery status."""
    return [
        F.count_if(status == label).alias(name)
        for name, label in DELIVERY_COLUMNS.items()
    ]


def status_label(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a status code to its label, or to `Unknown` if the code is unmapped or null."""
    return F.coalesce(F.try_element_at(constant_map(labels), code), F.lit("Unknown"))
