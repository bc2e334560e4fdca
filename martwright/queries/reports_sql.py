"""DuckDB SQL for the business reports and audits."""

from martwright.queries.cleaning_sql import CLEAN_ORDERS, CLEANED_ROWS, QUALITY_REPORT
from martwright.queries.mart_sql import (
    DATED_SALES,
    DIM_CUSTOMER,
    DIM_ORDER,
    DIM_PRODUCT,
    DIM_STAFF,
    DIM_STORE,
    ENRICHED_ORDERS,
    FACT_SALES,
    LATEST_ORDERS,
    PRICED_LINES,
)
from martwright.queries.values_sql import total
from martwright.schemas import RAW_SCHEMAS

REVENUE = f"{total()}::DOUBLE"

SALES_WITH_PRODUCTS = (
    f"SELECT * FROM ({FACT_SALES}) LEFT JOIN ({DIM_PRODUCT}) USING (product_id)"
)

MONTHLY_SALES = f"SELECT period, {REVENUE} AS revenue_usd FROM ({DATED_SALES}) GROUP BY 1 ORDER BY 1"

YEARLY_REVENUE = (
    f"SELECT year, {REVENUE} AS revenue_usd FROM ({DATED_SALES}) GROUP BY 1 ORDER BY 1"
)

REVENUE_GROWTH = f"""
    WITH years AS ({YEARLY_REVENUE})
    SELECT y.*, p.revenue_usd AS previous_revenue_usd,
           100 * (y.revenue_usd - p.revenue_usd) / nullif(p.revenue_usd, 0) AS growth_pct
    FROM years y LEFT JOIN years p ON p.year = y.year - 1
"""

PRODUCT_REVENUE = f"""
    SELECT product_name, {REVENUE} AS revenue_usd
    FROM ({SALES_WITH_PRODUCTS})
    WHERE product_name IS NOT NULL
    GROUP BY product_name
"""

TOP_PRODUCTS = f"""
    SELECT *, (row_number() OVER (ORDER BY revenue_usd DESC, product_name))::INT AS revenue_rank
    FROM ({PRODUCT_REVENUE})
    QUALIFY revenue_rank <= 10
"""

CATEGORY_REVENUE = f"""
    SELECT category_name, {REVENUE} AS revenue_usd,
           (row_number() OVER (ORDER BY {REVENUE} DESC, category_name))::INT AS revenue_rank
    FROM ({SALES_WITH_PRODUCTS})
    WHERE category_name IS NOT NULL
    GROUP BY category_name
"""

ORDER_STATUS_MIX = f"""
    SELECT order_status_label, count(*) AS order_count,
           round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS share_pct
    FROM ({DIM_ORDER})
    GROUP BY order_status_label
"""

ORDER_DELIVERIES = f"""
    SELECT order_id, store_id, delivery_status, store_name
    FROM (SELECT order_id, store_id FROM ({CLEAN_ORDERS}))
    LEFT JOIN ({DIM_ORDER}) USING (order_id)
    LEFT JOIN ({DIM_STORE}) USING (store_id)
"""

DELIVERY_BY_STORE = f"""
    SELECT store_name,
           count(*) FILTER (delivery_status = 'On-Time') AS on_time,
           count(*) FILTER (delivery_status = 'Late') AS late,
           count(*) FILTER (delivery_status = 'Not Shipped') AS not_shipped
    FROM ({ORDER_DELIVERIES})
    WHERE store_name IS NOT NULL
    GROUP BY store_name
"""

CUSTOMER_STATES = f"""
    SELECT *, (row_number() OVER (ORDER BY customer_count DESC, state))::INT AS count_rank
    FROM (SELECT upper(state) AS state, count(*) AS customer_count FROM ({DIM_CUSTOMER}) GROUP BY 1)
    QUALIFY count_rank <= 12
"""

DISCOUNT_VS_REVENUE = f"""
    SELECT product_id, category_name, 100 * avg(discount) AS avg_discount_pct,
           {REVENUE} AS revenue_usd
    FROM ({SALES_WITH_PRODUCTS})
    WHERE category_name IS NOT NULL
    GROUP BY product_id, category_name
"""

DISCOUNT_CORRELATION = f"""
    SELECT count(*) AS product_count,
           nullif(corr(avg_discount_pct, revenue_usd), 'NaN'::DOUBLE) AS correlation
    FROM ({DISCOUNT_VS_REVENUE})
"""

LATE_AND_LOCAL_RATES = f"""
    SELECT count(*) AS order_rows,
           count(*) FILTER (is_late_delivery) AS late_rows,
           count(*) FILTER (is_local_customer) AS local_rows,
           100 * late_rows / nullif(order_rows, 0) AS late_pct,
           100 * local_rows / nullif(order_rows, 0) AS local_pct
    FROM ({ENRICHED_ORDERS})
"""

HEADLINE_KPIS = f"""
    WITH placed AS ({DIM_ORDER}), quality AS ({QUALITY_REPORT})
    SELECT {REVENUE} AS revenue_usd,
           (SELECT count(*) FROM placed) AS order_count,
           count(*) AS fact_rows,
           (SELECT 100 * avg(is_late_delivery::INT) FROM placed) AS late_pct,
           (SELECT sum(duplicates_found)::BIGINT FROM quality) AS duplicates_removed,
           (SELECT sum(quality.null_cells_found)::BIGINT FROM quality) AS null_cells_found
    FROM ({FACT_SALES})
"""

_DIMENSIONS = {
    "order_id": DIM_ORDER,
    "customer_id": DIM_CUSTOMER,
    "product_id": DIM_PRODUCT,
    "store_id": DIM_STORE,
    "staff_id": DIM_STAFF,
}

ORPHAN_KEYS = f"WITH sales AS ({FACT_SALES})" + " UNION ALL ".join(f"""
    SELECT '{key}' AS key_column, count(*) - count({key}) AS null_rows,
           count({key}) AS orphan_rows, count(DISTINCT {key}) AS orphan_ids,
           {total(f"if({key} IS NULL, 0, final_price_usd)")}::DOUBLE AS orphan_revenue_usd
    FROM sales ANTI JOIN ({dimension}) USING ({key})
    """ for key, dimension in _DIMENSIONS.items())


def _key_conflicts_sql(dataset: str) -> str:
    key, *attributes, _ = RAW_SCHEMAS[dataset].fieldNames()
    conflict_exprs = (
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
        for name in sorted(attributes)
    )
    return f"""
        SELECT '{dataset}' AS dataset, {key} AS entity_id, count(*) AS versions,
               min(row_no) AS kept_row_no,
               concat_ws(',', {", ".join(conflict_exprs)}) AS differing_columns
        FROM ({CLEANED_ROWS[dataset]})
        GROUP BY {key}
        HAVING count(*) > 1
    """


KEY_CONFLICTS = " UNION ALL ".join(
    map(_key_conflicts_sql, ("orders", "customers", "products", "stores", "staffs"))
)

STALE_ORDER_STATES = f"""
    WITH states AS (
        SELECT order_id, order_status_label AS kept_status, delivery_status AS kept_delivery,
               ['Pending', 'Processing', 'Rejected', 'Completed'][l.order_status] AS latest_status,
               CASE WHEN l.shipped_date IS NULL THEN 'Not Shipped'
                    WHEN l.shipped_date > l.required_date THEN 'Late'
                    ELSE 'On-Time' END AS latest_delivery
        FROM ({DIM_ORDER}) JOIN ({LATEST_ORDERS}) l USING (order_id)
    )
    SELECT kept_status, kept_delivery, latest_status, latest_delivery,
           count(DISTINCT order_id) AS order_count, {REVENUE} AS revenue_usd
    FROM states LEFT JOIN ({FACT_SALES}) USING (order_id)
    WHERE (kept_status, kept_delivery) <> (latest_status, latest_delivery)
    GROUP BY ALL
"""

REVENUE_RECONCILIATION = f"""
    WITH priced AS (SELECT {total()} AS amount FROM ({PRICED_LINES}))
    SELECT (FROM priced)::DOUBLE AS lines_usd,
           ({total()} - (FROM priced))::DOUBLE AS fanout_usd,
           {REVENUE} AS fact_usd,
           {total("if(date_id IS NULL, final_price_usd, 0)")}::DOUBLE AS undated_usd,
           {total("if(date_id IS NULL, 0, final_price_usd)")}::DOUBLE AS monthly_report_usd,
           {total("if(category_name IS NULL, final_price_usd, 0)")}::DOUBLE AS uncategorised_usd,
           {total("if(category_name IS NULL, 0, final_price_usd)")}::DOUBLE AS category_report_usd
    FROM ({SALES_WITH_PRODUCTS})
"""

DOUBLE_COUNTED_LINES = f"""
    WITH facts AS (
        SELECT order_id, item_id, count(*) AS fact_rows, count(date_id) AS dated, {total()} AS sum
        FROM ({FACT_SALES})
        GROUP BY ALL
    ),
    versions AS (
        SELECT order_id, item_id, count(*) AS line_versions,
               first(final_price_usd ORDER BY extraction_date DESC NULLS LAST, final_price_usd DESC)
                   AS latest_usd
        FROM ({PRICED_LINES})
        GROUP BY ALL
    )
    SELECT order_id, item_id, line_versions, dated // line_versions AS order_versions, fact_rows,
           sum::DOUBLE AS counted_usd, latest_usd,
           (sum - latest_usd::DECIMAL(18, 2))::DOUBLE AS overstated_usd
    FROM facts JOIN versions USING (order_id, item_id)
    WHERE fact_rows > 1
"""
