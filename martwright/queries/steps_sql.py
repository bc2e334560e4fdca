"""DuckDB SQL queries for the individual steps of the refresh."""

from martwright.queries.cleaning_sql import (
    CLEAN_CUSTOMERS,
    CLEAN_ORDER_ITEMS,
    CLEAN_ORDERS,
    COMPLETE_ROWS,
    LINE_NUMERIC_COLUMNS,
    DEDUPLICATED_ROWS,
    ORDER_DATE_COLUMNS,
    QUALITY_REPORT,
    convert_columns,
    fill_missing,
    funnel,
    cast_orders,
    filter_valid_lines,
    filter_valid_products,
)
from martwright.queries.mart_sql import (
    DATED_SALES,
    DIM_CUSTOMER,
    DIM_DATE,
    ENRICHED_ORDERS,
    FACT_SALES,
    PRICED_LINES,
    TARGET_RATE,
    first_per_key,
)
from martwright.queries.reports_sql import (
    LATE_AND_LOCAL_RATES,
    REVENUE,
    SALES_WITH_PRODUCTS,
)
from martwright.queries.sources_sql import RATE_HISTORY
from martwright.queries.values_sql import moment, number, tidy


def _select_from_lines(columns: str, source_query: str = PRICED_LINES) -> str:
    return f"SELECT order_id, item_id, {columns} FROM ({source_query})"


def _select_from_orders(columns: str) -> str:
    return f"SELECT order_id, row_no, {columns} FROM ({ENRICHED_ORDERS})"


RAW_LINES = "SELECT * FROM raw_order_items"

ORDERS_WITH_LINEAGE = """
    SELECT *, '2021-04-01T06:00:00' AS extraction_timestamp, 'DB_Tables' AS data_source
    FROM raw_orders
"""

FAILED_CALL_RATES = (
    f"SELECT * EXCLUDE (is_fallback) FROM ({RATE_HISTORY}) WHERE is_fallback"
)

RAW_ORDER_COLUMNS = """
    SELECT order_id, order_status, order_date, required_date, shipped_date FROM raw_orders
"""

CUSTOMERS_WITH_NULLS = fill_missing("customers")
COMPLETE_CUSTOMERS = COMPLETE_ROWS["customers"]
DEDUPLICATED_CUSTOMERS = DEDUPLICATED_ROWS["customers"]

ORDERS_IN_WINDOW = f"""
    SELECT * FROM ({cast_orders(COMPLETE_ROWS["orders"])})
    WHERE order_date BETWEEN '2015-01-01' AND '2020-12-31'
"""

ORDERS_WITH_KNOWN_STATUS = f"""
    SELECT * FROM ({cast_orders(COMPLETE_ROWS["orders"])}) WHERE order_status IN (1, 2, 3, 4)
"""

LINES_IN_RANGE = filter_valid_lines(COMPLETE_ROWS["order_items"])
PRODUCTS_IN_RANGE = filter_valid_products(COMPLETE_ROWS["products"])

NULL_CELLS = f"""
    SELECT dataset, null_cells_found FROM ({QUALITY_REPORT}) WHERE dataset <> 'exchange_rates'
"""

LINE_FUNNEL = f"SELECT * EXCLUDE (dataset) FROM ({funnel('order_items')})"

LINES_WITH_PARSED_NUMBERS = convert_columns(RAW_LINES, number, *LINE_NUMERIC_COLUMNS)
ORDERS_WITH_PARSED_DATES = convert_columns(
    "SELECT * FROM raw_orders", moment, *ORDER_DATE_COLUMNS
)

CITY_SPELLINGS = f"""
    SELECT city, count(*) AS row_count, {tidy("city")} AS tidy_city
    FROM ({CUSTOMERS_WITH_NULLS})
    GROUP BY city
"""

LINE_RATES = _select_from_lines(
    f"list_price, ({TARGET_RATE}) AS rate", CLEAN_ORDER_ITEMS
)
UNIT_PRICES = _select_from_lines("list_price_usd, list_price_egp")
DOLLAR_TOTALS = _select_from_lines(
    "list_price_usd, quantity, discount, final_price_usd"
)
CONVERTED_TOTALS = _select_from_lines("final_price_usd, final_price_egp")
LINE_MONTHS = _select_from_lines("date_id, period", DATED_SALES)
LINE_ORDER_KEYS = _select_from_lines("customer_id, store_id, staff_id", FACT_SALES)

LINE_PRODUCTS = _select_from_lines(
    "product_id, final_price_usd, product_name, category_name", SALES_WITH_PRODUCTS
)

LINE_CALENDAR = f"""
    SELECT order_id, item_id, date_id, final_price_usd, year, month, month_name
    FROM ({FACT_SALES}) LEFT JOIN ({DIM_DATE}) USING (date_id)
"""

EXTRACTION_TIMES = _select_from_orders("extraction_date")
LATENCIES = _select_from_orders("order_date, shipped_date, latency_days")
LATE_FLAGS = _select_from_orders("required_date, shipped_date, is_late_delivery")
DELIVERY_STATUSES = _select_from_orders("delivery_status")
STATUS_LABELS = _select_from_orders("order_status, order_status_label")
LOCALITIES = _select_from_orders("customer_state, store_state, is_local_customer")
DATE_KEYS = _select_from_orders(
    "order_date, strftime(order_date, '%Y%m%d')::INT AS date_id"
)

ORDER_CALENDAR = f"""
    SELECT order_id, row_no, order_date, days.* EXCLUDE (date_id, "date")
    FROM ({CLEAN_ORDERS}) JOIN ({DIM_DATE}) days ON order_date::DATE = days.date
"""

CALENDAR_KEYS = f"""
    SELECT order_id, row_no, order_date::DATE AS "date", date_id
    FROM ({CLEAN_ORDERS}) LEFT JOIN ({DIM_DATE}) days ON order_date::DATE = days.date
"""

FIRST_CUSTOMER_ROWS = f"""
    SELECT * EXCLUDE (row_no) FROM ({first_per_key(CLEAN_CUSTOMERS, "customer_id")})
"""

FULL_NAMES = (
    f"SELECT customer_id, first_name, last_name, full_name FROM ({DIM_CUSTOMER})"
)
UPPER_CASE_STATES = f"SELECT customer_id, upper(state) AS state FROM ({DIM_CUSTOMER})"

LATE_RATE = f"SELECT order_rows, late_rows, late_pct FROM ({LATE_AND_LOCAL_RATES})"
LOCAL_RATE = f"SELECT order_rows, local_rows, local_pct FROM ({LATE_AND_LOCAL_RATES})"

TOP_BRANDS = f"""
    SELECT brand_name, {REVENUE} AS revenue_usd,
           (row_number() OVER (ORDER BY {REVENUE} DESC, brand_name))::INT AS revenue_rank
    FROM ({SALES_WITH_PRODUCTS})
    WHERE brand_name IS NOT NULL
    GROUP BY brand_name
    QUALIFY revenue_rank <= 10
"""

TOP_CITIES = f"""
    SELECT city, count(*) AS customer_count,
           (row_number() OVER (ORDER BY count(*) DESC, city))::INT AS count_rank
    FROM ({DIM_CUSTOMER})
    GROUP BY city
    QUALIFY count_rank <= 12
"""
