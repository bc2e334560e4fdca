"""DuckDB SQL for the enriched tables and the star schema."""

from martwright.queries.cleaning_sql import (
    CLEAN_BRANDS,
    CLEAN_CATEGORIES,
    CLEAN_CUSTOMERS,
    CLEAN_ORDER_ITEMS,
    CLEAN_ORDERS,
    CLEAN_PRODUCTS,
    CLEAN_STAFFS,
    CLEAN_STORES,
    COMPLETE_ROWS,
    filter_valid_orders,
)
from martwright.queries.sources_sql import EXCHANGE_RATES
from martwright.queries.values_sql import (
    round_to_cents,
    extraction_time,
    strip_whitespace,
)


def first_per_key(query: str, key: str) -> str:
    """Build SQL that deduplicates `query` by `key`, keeping the row with the lowest `row_no`."""
    return f"SELECT DISTINCT ON ({key}) * FROM ({query}) ORDER BY {key}, row_no"


FULL_NAME = strip_whitespace(
    "coalesce(first_name, '') || ' ' || coalesce(last_name, '')"
)

TARGET_RATE = f"""
    SELECT coalesce(max(rate_to_usd), 1) AS rate FROM ({EXCHANGE_RATES}) WHERE currency_code = 'EGP'
"""

PRICED_LINES = f"""
    SELECT order_id, item_id, product_id, quantity, discount,
           list_price AS list_price_usd,
           {round_to_cents("list_price * rate")} AS list_price_egp,
           {round_to_cents("list_price * quantity * (1 - discount)")} AS final_price_usd,
           {round_to_cents("list_price * rate * quantity * (1 - discount)")} AS final_price_egp,
           {extraction_time("extraction_date")} AS extraction_date
    FROM (SELECT *, ({TARGET_RATE}) AS rate FROM ({CLEAN_ORDER_ITEMS}))
"""

DIM_CUSTOMER = f"""
    SELECT customer_id, first_name, last_name, email, phone, city, state, zip_code,
           {FULL_NAME} AS full_name
    FROM ({first_per_key(CLEAN_CUSTOMERS, "customer_id")})
"""

DIM_STORE = (
    f"SELECT * EXCLUDE (row_no) FROM ({first_per_key(CLEAN_STORES, 'store_id')})"
)

DIM_STAFF = f"""
    SELECT * EXCLUDE (row_no), {FULL_NAME} AS full_name
    FROM ({first_per_key(CLEAN_STAFFS, "staff_id")})
"""

ENRICHED_ORDERS = f"""
    SELECT o.* REPLACE ({extraction_time("extraction_date")} AS extraction_date),
           floor((epoch(shipped_date) - epoch(order_date)) / 86400)::BIGINT AS latency_days,
           coalesce(shipped_date > required_date, false) AS is_late_delivery,
           CASE WHEN shipped_date IS NULL THEN 'Not Shipped'
                WHEN is_late_delivery THEN 'Late'
                ELSE 'On-Time' END AS delivery_status,
           c.state AS customer_state,
           s.state AS store_state,
           coalesce(upper(c.state) = upper(s.state), false) AS is_local_customer,
           ['Pending', 'Processing', 'Rejected', 'Completed'][order_status] AS order_status_label
    FROM ({CLEAN_ORDERS}) o
    LEFT JOIN ({DIM_CUSTOMER}) c USING (customer_id)
    LEFT JOIN ({DIM_STORE}) s USING (store_id)
"""

ENRICHED_PRODUCTS = f"""
    SELECT p.*, brand_name, category_name
    FROM ({CLEAN_PRODUCTS}) p
    LEFT JOIN ({first_per_key(CLEAN_BRANDS, "brand_id")}) USING (brand_id)
    LEFT JOIN ({first_per_key(CLEAN_CATEGORIES, "category_id")}) USING (category_id)
"""

DIM_PRODUCT = f"""
    SELECT product_id, product_name, brand_name, category_name, model_year, list_price
    FROM ({first_per_key(ENRICHED_PRODUCTS, "product_id")})
"""

DIM_ORDER = f"""
    SELECT order_id, order_status, order_status_label, order_date, required_date, shipped_date,
           latency_days, is_late_delivery, delivery_status, is_local_customer, customer_state,
           store_state
    FROM ({first_per_key(ENRICHED_ORDERS, "order_id")})
"""

DIM_DATE = f"""
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d AS "date", year(d)::INT AS "year",
           quarter(d)::INT AS "quarter", 'Q' || quarter(d) AS quarter_label,
           month(d)::INT AS "month", monthname(d) AS month_name, weekofyear(d)::INT AS "week",
           day(d)::INT AS "day", (isodow(d) - 1)::INT AS day_of_week, dayname(d) AS day_name,
           isodow(d) >= 6 AS is_weekend
    FROM (SELECT DISTINCT order_date::DATE AS d FROM ({CLEAN_ORDERS}))
"""

ORDER_KEYS = f"""
    SELECT DISTINCT order_id, customer_id, store_id, staff_id, order_date FROM ({CLEAN_ORDERS})
"""

FACT_SALES = f"""
    SELECT order_id, item_id, strftime(order_date, '%Y%m%d')::INT AS date_id, customer_id,
           product_id, store_id, staff_id, quantity, list_price_usd, discount, final_price_usd,
           final_price_egp
    FROM ({PRICED_LINES}) LEFT JOIN ({ORDER_KEYS}) USING (order_id)
"""

DATED_SALES = f"""
    SELECT *, strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS sale_date,
           date_trunc('month', sale_date)::DATE AS period, year(sale_date)::INT AS "year"
    FROM ({FACT_SALES})
    WHERE date_id IS NOT NULL
"""

LATEST_ORDERS = f"""
    SELECT DISTINCT ON (order_id) *
    FROM (
        SELECT * REPLACE ({extraction_time("extraction_date")} AS extraction_date)
        FROM ({filter_valid_orders(COMPLETE_ROWS["orders"])})
    )
    ORDER BY order_id, extraction_date DESC NULLS LAST, row_no DESC
"""

CUSTOMER_HISTORY = f"""
    WITH moves AS (
        SELECT * FROM ({CLEAN_CUSTOMERS})
        QUALIFY [street, city, state, zip_code] IS DISTINCT FROM
                lag([street, city, state, zip_code]) OVER (PARTITION BY customer_id ORDER BY row_no)
    )
    SELECT customer_id, (row_number() OVER in_order)::INT AS version, street, city, state, zip_code,
           row_no AS from_row_no, lead(row_no) OVER in_order AS to_row_no,
           lead(row_no) OVER in_order IS NULL AS is_current
    FROM moves
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY row_no)
"""
