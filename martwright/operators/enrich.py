"""Enrich cleaned order lines, orders and products with business attributes.

Every lookup table is deduplicated to its first row per key before the join, so enrichment never
adds or removes a row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import converted_total, line_total, round_cents
from martwright.functions.orders import (
    delivery_status,
    is_late,
    latency_days,
    status_label,
)
from martwright.functions.parsing import from_epoch_seconds
from martwright.functions.text import equals_ignore_case
from martwright.operators.relational import first_per_key, select_existing, skew_join
from martwright.schemas import LINEAGE_COLUMNS, ROW_NO
from martwright.settings import DEFAULT_SETTINGS, Settings


def with_extraction_time(cleaned: DataFrame) -> DataFrame:
    """Convert `extraction_date` from epoch seconds to a timestamp, if the column exists."""
    if "extraction_date" not in cleaned.columns:
        return cleaned
    return cleaned.withColumn(
        "extraction_date", from_epoch_seconds(F.col("extraction_date"))
    )


def with_lookup(
    df: DataFrame, lookup: DataFrame, key: str, **columns: str
) -> DataFrame:
    """Add `new_name=lookup_column` from the lookup's first row per key; null for unmatched keys."""
    deduplicated = first_per_key(
        select_existing(lookup, [key, *columns.values(), ROW_NO]), key
    )
    lookup_columns = [F.col(source).alias(name) for name, source in columns.items()]
    return skew_join(df, deduplicated.select(key, *lookup_columns), key)


def target_rate(rates: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return one row with the target currency's `rate`, falling back to the default rate.

    If the currency has multiple rows, use the last by `row_no`, or the highest rate if there is no
    `row_no` column.
    """
    order_by = ROW_NO if ROW_NO in rates.columns else "rate_to_usd"
    rate = F.coalesce(
        F.max_by("rate_to_usd", order_by), F.lit(float(settings.default_rate))
    )
    return rates.filter(F.col("currency_code") == settings.target_currency).agg(
        rate.alias("rate")
    )


def price_in_dollars(lines: DataFrame) -> DataFrame:
    """Rename `list_price` to `list_price_usd` and add the line's total, `final_price_usd`."""
    total = line_total(F.col("list_price"), F.col("quantity"), F.col("discount"))
    return lines.withColumn("final_price_usd", total).withColumnRenamed(
        "list_price", "list_price_usd"
    )


def price_lines(lines: DataFrame, currency: str, rate: Column) -> DataFrame:
    """Price cleaned order lines in US dollars and, at `rate` units per dollar, in `currency`."""
    priced = price_in_dollars(with_extraction_time(lines))
    price_col = f"list_price_{currency.lower()}"
    total_col = f"final_price_{currency.lower()}"
    if price_col not in priced.columns:
        priced = priced.withColumns(
            {
                price_col: round_cents(F.col("list_price_usd") * rate),
                total_col: converted_total(rate),
            }
        )
    leading_columns = ["order_id", "item_id", "product_id", "quantity", "discount"]
    price_columns = ["list_price_usd", price_col, "final_price_usd", total_col]
    return select_existing(priced, [*leading_columns, *price_columns, *priced.columns])


def enrich_lines(
    lines: DataFrame, rates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply `price_lines` with the target exchange rate, passed as a scalar subquery."""
    return price_lines(
        lines, settings.target_currency, target_rate(rates, settings).scalar()
    )


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add the shipping latency in days, a late delivery flag and the delivery status."""
    required = F.col("required_date")
    shipped = F.col("shipped_date")
    return orders.withColumns(
        {
            "latency_days": latency_days(F.col("order_date"), shipped),
            "is_late_delivery": is_late(required, shipped),
            "delivery_status": delivery_status(required, shipped),
        }
    )


def with_locality(
    orders: DataFrame, customers: DataFrame, stores: DataFrame, field: str = "state"
) -> DataFrame:
    """Add the customer and store states, and flag whether customer and store match on `field`."""
    for entity, lookup in (("customer", customers), ("store", stores)):
        location_columns = {f"{entity}_{name}": name for name in ("state", field)}
        orders = with_lookup(orders, lookup, f"{entity}_id", **location_columns)
    is_local = equals_ignore_case(F.col(f"customer_{field}"), F.col(f"store_{field}"))
    return orders.withColumn("is_local_customer", is_local)


def with_status_label(
    orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `order_status_label`, mapped from the status code."""
    label = status_label(F.col("order_status"), settings.status_labels)
    return orders.withColumn("order_status_label", label)


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add delivery metrics, customer locality and the status label to cleaned orders.

    The lookup joins run first to avoid shuffling the columns derived from the order's dates.
    """
    enriched = (
        orders.transform(with_locality, customers, stores, settings.locality_field)
        .transform(with_extraction_time)
        .transform(with_delivery_metrics)
        .transform(with_status_label, settings)
    )
    return select_existing(
        enriched, [*with_delivery_metrics(orders).columns, *enriched.columns]
    )


def with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `category_name`; null for an unknown category."""
    return with_lookup(
        products, categories, "category_id", category_name="category_name"
    )


def enrich_products(
    products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add brand and category names. Lineage columns are dropped, as rows now have three sources."""
    branded = with_lookup(
        products.drop(*LINEAGE_COLUMNS), brands, "brand_id", brand_name="brand_name"
    )
    return with_category(branded, categories)
