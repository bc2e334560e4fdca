"""Record versioning: latest order state, product upserts and customer address history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.cleaning import clean_without_dedup
from martwright.operators.enrich import with_extraction_time
from martwright.operators.relational import first_per_key, latest_per_key
from martwright.schemas import PRODUCT_RECORD_SCHEMA, ROW_NO
from martwright.settings import DEFAULT_SETTINGS, Settings

ADDRESS_COLUMNS = ("street", "city", "state", "zip_code")


def get_order_versions(
    raw_orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all valid order rows, including duplicates, with their extraction time."""
    return with_extraction_time(
        clean_without_dedup(raw_orders, settings.rules("orders"))
    )


def get_latest_versions(orders: DataFrame) -> DataFrame:
    """Return each order's latest row by extraction time (null is earliest), then by `row_no`."""
    order_by = [name for name in ("extraction_date", ROW_NO) if name in orders.columns]
    return latest_per_key(orders, ["order_id"], order_by)


def latest_orders(
    raw_orders: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each order's latest valid version, unlike `dim_order`, which keeps the first."""
    return get_latest_versions(get_order_versions(raw_orders, settings))


def merge_products(
    products: DataFrame, records: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert landed records into cleaned products, using the latest valid record per product.

    `outcome` indicates whether a product was kept, updated or inserted, and `source_file_id`
    identifies the file that changed it. Reordering or duplicating `records` does not affect the
    result.
    """
    key, *attributes = PRODUCT_RECORD_SCHEMA.fieldNames()
    existing = first_per_key(products, key).select(
        key, F.struct(*attributes).alias("known")
    )
    valid = clean_without_dedup(records, settings.rules("products"))
    changes = latest_per_key(
        valid, [key], ["landed_at", "file_id", "record_no"]
    ).select(
        key,
        F.struct(*attributes).alias("changed"),
        F.col("file_id").alias("source_file_id"),
    )
    outcome = (
        F.when(F.isnull("changed"), "kept")
        .when(F.isnull("known"), "inserted")
        .otherwise("updated")
    )
    return (
        existing.join(changes, key, "full")
        .withColumns({"current": F.coalesce("changed", "known"), "outcome": outcome})
        .select(key, "current.*", "source_file_id", "outcome")
    )


def build_address_history(
    customers: DataFrame, rows_per_span: int | None = None
) -> DataFrame:
    """Build an SCD Type 2 address history from cleaned customer rows.

    A customer's consecutive rows with the same address form one version, valid from `from_row_no`
    up to `to_row_no` (exclusive), which is null for the current version.

    The table may be heavily skewed towards one customer, so no window partition holds all of a
    customer's rows. Address changes are detected within spans of `rows_per_span` source rows; a
    second window over one summary row per span then links the spans. By default, partitions of
    both windows are bounded by the square root of the source row count.
    """
    source_length = F.max(ROW_NO).cast("double") - F.min(ROW_NO) + 1
    span_length = rows_per_span or customers.agg(F.sqrt(source_length)).scalar()
    span_keys = ["customer_id", "span"]
    span_window = Window.partitionBy(*span_keys).orderBy(ROW_NO)
    address_runs = (
        customers.select(
            "customer_id",
            F.floor(F.col(ROW_NO) / span_length).alias("span"),
            ROW_NO,
            F.struct(*ADDRESS_COLUMNS).alias("address"),
        )
        .withColumn("previous", F.lag("address").over(span_window))
        .filter(~F.col("address").eqNullSafe(F.col("previous")))
        .withColumns(
            {
                "nth": F.row_number().over(span_window),
                "until": F.lead(ROW_NO).over(span_window),
            }
        )
    )
    span_summaries = address_runs.groupBy(*span_keys).agg(
        F.count("*").alias("stretches"),
        F.min(ROW_NO).alias("first_start"),
        F.min("until").alias("second_start"),
        F.min_by("address", ROW_NO).alias("first_address"),
        F.max_by("address", ROW_NO).alias("last_address"),
    )

    customer_window = Window.partitionBy("customer_id").orderBy("span")
    later_spans_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.desc("span"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col("first_address").eqNullSafe(
        F.lag("last_address").over(customer_window)
    )
    new_version_count = F.col("stretches") - F.col("continues").cast("int")
    first_change = F.when(F.col("continues"), F.col("second_start")).otherwise(
        F.col("first_start")
    )
    span_links = span_summaries.withColumn("continues", is_continuation).select(
        *span_keys,
        "continues",
        (F.sum(new_version_count).over(customer_window) - F.col("stretches")).alias(
            "version_offset"
        ),
        F.min(first_change).over(later_spans_window).alias("next_move"),
    )

    to_row_no = F.coalesce("until", "next_move")
    return (
        address_runs.join(span_links, span_keys)
        .filter("nth > 1 OR NOT continues")
        .select(
            "customer_id",
            (F.col("version_offset") + F.col("nth")).cast("int").alias("version"),
            "address.*",
            F.col(ROW_NO).alias("from_row_no"),
            to_row_no.alias("to_row_no"),
            to_row_no.isNull().alias("is_current"),
        )
    )
