"""Audit checks for a refresh: missing values, referential integrity and revenue reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import named, percent, sum_or_zero
from martwright.functions.money import TOTAL_TYPE, exact_sum, revenue
from martwright.functions.parsing import NULL_TOKENS
from martwright.operators.relational import (
    decimals_as_doubles,
    concat_columns,
    skew_join,
    union_with_labels,
)
from martwright.schemas import ROW_NO

# Reports store doubles, which keep cent precision up to ten trillion dollars. Below that the
# tolerance is less than a cent, so the totals must match exactly.
_BALANCED_CONDITION = """
    fact_usd = lines_usd + fanout_usd
    AND abs(fact_usd - monthly_report_usd - undated_usd) <= abs(fact_usd) * 1e-15
    AND abs(fact_usd - category_report_usd - uncategorised_usd) <= abs(fact_usd) * 1e-15
"""


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each data column's null count, null token count and percent missing in one scan."""

    def column_stats(name: str, dtype: str) -> Column:
        is_null_token = (
            named(name).isin(*NULL_TOKENS) if dtype == "string" else F.lit(False)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(named(name).isNull()).alias("null_cells"),
            F.count_if(is_null_token).alias("token_cells"),
        )

    stats = F.array(
        *[column_stats(name, dtype) for name, dtype in df.dtypes if name != ROW_NO]
    )
    missing_pct = percent(
        F.col("null_cells") + F.col("token_cells"), F.col("row_count")
    )
    profile = df.agg(stats.alias("columns")).select(F.inline("columns"))
    return profile.withColumn("missing_pct", missing_pct)


def mart_summary(mart: Mapping[str, DataFrame]) -> DataFrame:
    """Return the type (fact or dimension), row count and column count of each mart table."""
    summaries = {
        name: table.agg(
            F.lit("FACT" if name.startswith("fact_") else "DIM").alias("kind"),
            F.count("*").alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
        )
        for name, table in mart.items()
    }
    return union_with_labels(summaries, "table_name")


def count_orphan_keys(
    sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the fact rows with a null or orphaned foreign key, per key column.

    `dimensions` maps each foreign key column to the table it references. The fact table is
    scanned once and aggregated to one row per key value before the join.
    """
    keys = list(dimensions)
    fact_keys = (
        sales.unpivot(["final_price_usd"], keys, "key_column", "id")
        .groupBy("key_column", "id")
        .agg(F.count("*").alias("fact_rows"), revenue().alias("revenue"))
    )
    dimension_keys = union_with_labels(
        {
            key: table.select(F.col(key).alias("id"))
            for key, table in dimensions.items()
        },
        "key_column",
    )
    unmatched = fact_keys.join(dimension_keys, ["key_column", "id"], "left_anti")
    key_columns = sales.sparkSession.range(1).select(
        F.explode(F.lit(keys)).alias("key_column")
    )
    is_orphan = F.isnotnull("id")
    return (
        unmatched.unionByName(key_columns, allowMissingColumns=True)
        .groupBy("key_column")
        .agg(
            sum_or_zero(F.when(~is_orphan, F.col("fact_rows"))).alias("null_rows"),
            sum_or_zero(F.when(is_orphan, F.col("fact_rows"))).alias("orphan_rows"),
            F.count("id").alias("orphan_ids"),
            sum_or_zero(F.when(is_orphan, F.col("revenue"))).alias(
                "orphan_revenue_usd"
            ),
        )
        .transform(decimals_as_doubles)
    )


def find_key_conflicts(cleaned: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their version count, retained row number and differing columns."""
    version_count = F.count("*")

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(
            1, version_count - 1
        )

    value_columns = sorted(
        name for name in cleaned.columns if name not in (key, ROW_NO)
    )
    differing = F.concat_ws(
        ",", *[F.when(has_conflict(name), name) for name in value_columns]
    )
    return (
        cleaned.groupBy(F.col(key).alias("entity_id"))
        .agg(
            version_count.alias("versions"),
            F.min(ROW_NO).alias("kept_row_no"),
            differing.alias("differing_columns"),
        )
        .filter("versions > 1")
    )


def find_stale_order_states(
    dim_order: DataFrame, latest: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return the count and revenue of orders whose latest state differs from the order dimension.

    The dimension keeps an order's first version, so reports still count an order as unshipped
    after it has shipped. Returns one row per transition of order status and delivery status.
    """
    state_columns = ("order_id", "order_status_label", "delivery_status")
    stored = dim_order.select(*state_columns).toDF(
        "order_id", "kept_status", "kept_delivery"
    )
    current = latest.select(*state_columns).toDF(
        "order_id", "latest_status", "latest_delivery"
    )
    return (
        stored.join(current, "order_id")
        .filter("kept_status != latest_status OR kept_delivery != latest_delivery")
        .join(
            sales.groupBy("order_id").agg(revenue().alias("revenue")),
            "order_id",
            "left",
        )
        .groupBy("kept_status", "kept_delivery", "latest_status", "latest_delivery")
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("revenue").cast("double").alias("revenue_usd"),
        )
    )


def find_double_counted_lines(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Return order lines with multiple fact rows and their excess revenue over the latest version.

    Each version of a priced line joins to all of its order's rows from `get_order_keys`, so the
    two sides are counted separately and multiplied. When selecting the latest version, ties on
    extraction time are broken by the highest price.
    """
    latest = F.max(F.struct("extraction_date", "final_price_usd"))["final_price_usd"]
    per_line = lines.groupBy("order_id", "item_id").agg(
        F.count("*").alias("line_versions"),
        revenue().alias("revenue"),
        latest.alias("latest_usd"),
    )
    per_order = keys.groupBy("order_id").agg(F.count("*").alias("order_versions"))
    fanout = F.coalesce("order_versions", F.lit(1))
    counted_revenue = F.col("revenue") * fanout
    return (
        skew_join(per_line, per_order, "order_id")
        .select(
            "order_id",
            "item_id",
            "line_versions",
            F.zeroifnull("order_versions").alias("order_versions"),
            (F.col("line_versions") * fanout).alias("fact_rows"),
            counted_revenue.alias("counted_usd"),
            "latest_usd",
            (counted_revenue - F.col("latest_usd").cast(TOTAL_TYPE)).alias(
                "overstated_usd"
            ),
        )
        .filter("fact_rows > 1")
        .transform(decimals_as_doubles)
    )


def revenue_reconciliation(
    lines: DataFrame,
    keys: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    monthly_report: DataFrame,
    category_report: DataFrame,
) -> DataFrame:
    """Reconcile revenue to the cent across the priced lines, the fact table and two reports.

    Each total is computed independently from its own table. Evaluating the result raises an error
    if they do not balance. `keys` is the output of `get_order_keys`.
    """
    conflicts = keys.groupBy("order_id").count().filter("count > 1")
    order_totals = lines.groupBy("order_id").agg(revenue().alias("revenue"))
    product_totals = sales.groupBy("product_id").agg(revenue().alias("revenue"))
    categorised = products.filter(F.isnotnull("category_name"))
    undated_revenue = exact_sum(F.when(F.isnull("date_id"), F.col("final_price_usd")))
    reported_revenue = sum_or_zero(F.col("revenue_usd").cast(TOTAL_TYPE))
    totals = concat_columns(
        order_totals.join(conflicts, "order_id", "left").agg(
            sum_or_zero("revenue").alias("lines_usd"),
            sum_or_zero(F.col("revenue") * (F.col("count") - 1)).alias("fanout_usd"),
        ),
        sales.agg(revenue().alias("fact_usd"), undated_revenue.alias("undated_usd")),
        monthly_report.agg(reported_revenue.alias("monthly_report_usd")),
        product_totals.join(categorised, "product_id", "left_anti").agg(
            sum_or_zero("revenue").alias("uncategorised_usd")
        ),
        category_report.agg(reported_revenue.alias("category_report_usd")),
    )
    error_message = F.concat(
        F.lit("Revenue does not balance: "), F.to_json(F.struct("*"))
    )
    return decimals_as_doubles(
        totals.filter(
            F.assert_true(F.expr(_BALANCED_CONDITION), error_message).isNull()
        )
    )
