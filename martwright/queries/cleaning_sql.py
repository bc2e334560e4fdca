"""DuckDB reference SQL for the cleaned tables and data quality metrics.

Each table is built in three steps: drop incomplete rows, deduplicate, then normalize and validate.
"""

from collections.abc import Callable

from martwright.queries.sources_sql import EXCHANGE_RATES, LATEST_RATES
from martwright.queries.values_sql import (
    normalize_number,
    count_missing,
    moment,
    number,
    null_if_missing,
    tidy,
)
from martwright.schemas import RAW_SCHEMAS

LINE_NUMERIC_COLUMNS = ("quantity", "list_price", "discount", "extraction_date")
ORDER_DATE_COLUMNS = ("order_date", "required_date", "shipped_date")


def fill_missing(dataset: str, **fills: str) -> str:
    """Build SQL that replaces a raw table's missing values with null or the default in `fills`."""

    def build_column_expr(name: str, type_name: str) -> str:
        expr = null_if_missing(name) if type_name == "string" else name
        return f"coalesce({expr}, '{fills[name]}')" if name in fills else expr

    fields = RAW_SCHEMAS[dataset].fields
    select_list = ", ".join(
        f"{build_column_expr(f.name, f.dataType.typeName())} AS {f.name}"
        for f in fields
    )
    return f"SELECT {select_list} FROM raw_{dataset}"


def drop_incomplete(query: str, *required_columns: str) -> str:
    """Build SQL that drops rows with a null in any required column."""
    return f"SELECT * FROM ({query}) WHERE " + " AND ".join(
        f"{c} IS NOT NULL" for c in required_columns
    )


def deduplicate(query: str, dataset: str, *numeric_columns: str) -> str:
    """Build SQL that keeps each row's first occurrence, comparing `numeric_columns` by value."""
    columns = RAW_SCHEMAS[dataset].fieldNames()
    dedup_keys = ", ".join(
        normalize_number(c) if c in numeric_columns else c
        for c in columns
        if c != "row_no"
    )
    order_by = "ORDER BY row_no" if "row_no" in columns else ""
    return f"SELECT * FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {dedup_keys} {order_by}) = 1"


def convert_columns(query: str, converter: Callable[[str], str], *columns: str) -> str:
    """Build SQL that applies `converter` to each of `columns`."""
    return f"SELECT * REPLACE ({', '.join(f'{converter(c)} AS {c}' for c in columns)}) FROM ({query})"


def cast_orders(query: str) -> str:
    with_numeric_casts = convert_columns(
        query, number, "order_status", "extraction_date"
    )
    return convert_columns(with_numeric_casts, moment, *ORDER_DATE_COLUMNS)


def filter_valid_orders(query: str) -> str:
    return f"""
        SELECT * REPLACE (order_status::INT AS order_status)
        FROM ({cast_orders(query)})
        WHERE order_date BETWEEN '2015-01-01' AND '2020-12-31' AND order_status IN (1, 2, 3, 4)
    """


def filter_valid_lines(query: str) -> str:
    return f"""
        SELECT * FROM ({convert_columns(query, number, *LINE_NUMERIC_COLUMNS)})
        WHERE list_price BETWEEN 0.01 AND 100000
          AND discount BETWEEN 0 AND 1
          AND quantity BETWEEN 1 AND 1000
    """


def filter_valid_products(query: str) -> str:
    return f"""
        SELECT * REPLACE ({tidy("product_name")} AS product_name)
        FROM ({convert_columns(query, number, "list_price")})
        WHERE list_price BETWEEN 0.01 AND 100000
    """


_CONTACT_FILLS = dict.fromkeys(
    ("phone", "street", "city", "state", "zip_code"), "unknown"
)
_STORE_FILLS = dict.fromkeys(("phone", "email", "zip_code"), "unknown")

FILLED_CUSTOMERS = fill_missing("customers", **_CONTACT_FILLS)

COMPLETE_ROWS = {
    "orders": drop_incomplete(
        fill_missing("orders", order_status="1"),
        "order_id",
        "customer_id",
        "order_date",
        "store_id",
        "staff_id",
    ),
    "order_items": drop_incomplete(
        fill_missing("order_items", discount="0"),
        "order_id",
        "item_id",
        "product_id",
        "quantity",
        "list_price",
    ),
    "customers": drop_incomplete(FILLED_CUSTOMERS, "customer_id", "email"),
    "products": drop_incomplete(
        fill_missing("products"), "product_id", "product_name", "list_price"
    ),
    "stores": drop_incomplete(
        fill_missing("stores", **_STORE_FILLS), "store_id", "store_name"
    ),
    "staffs": drop_incomplete(
        fill_missing("staffs", last_name="unknown", phone="unknown"),
        "staff_id",
        "email",
    ),
    "brands": drop_incomplete(fill_missing("brands"), "brand_id", "brand_name"),
    "categories": drop_incomplete(
        fill_missing("categories"), "category_id", "category_name"
    ),
    "stocks": drop_incomplete(
        fill_missing("stocks"), "store_id", "product_id", "quantity"
    ),
}

_NUMERIC_COLUMNS = {
    "orders": ("order_status", "extraction_date"),
    "order_items": LINE_NUMERIC_COLUMNS,
    "products": ("list_price",),
}
DEDUPLICATED_ROWS = {
    name: deduplicate(query, name, *_NUMERIC_COLUMNS.get(name, ()))
    for name, query in COMPLETE_ROWS.items()
}

CLEAN_ORDERS = filter_valid_orders(DEDUPLICATED_ROWS["orders"])
CLEAN_ORDER_ITEMS = filter_valid_lines(DEDUPLICATED_ROWS["order_items"])
CLEAN_PRODUCTS = filter_valid_products(DEDUPLICATED_ROWS["products"])
CLEAN_CUSTOMERS = convert_columns(
    DEDUPLICATED_ROWS["customers"], tidy, "first_name", "last_name", "city", "state"
)
CLEAN_STORES = convert_columns(
    DEDUPLICATED_ROWS["stores"], tidy, "store_name", "city", "state"
)
CLEAN_STAFFS = convert_columns(
    DEDUPLICATED_ROWS["staffs"], tidy, "first_name", "last_name"
)
CLEAN_STOCKS = DEDUPLICATED_ROWS["stocks"]
CLEAN_BRANDS = convert_columns(DEDUPLICATED_ROWS["brands"], tidy, "brand_name")
CLEAN_CATEGORIES = convert_columns(
    DEDUPLICATED_ROWS["categories"], tidy, "category_name"
)

CLEAN_LOOKUPS = f"""
    SELECT 'brands' AS dataset, brand_id AS lookup_id, brand_name AS lookup_name, row_no
    FROM ({CLEAN_BRANDS})
    UNION ALL
    SELECT 'categories', * FROM ({CLEAN_CATEGORIES})
"""

CLEAN_WITHOUT_RULES = f"SELECT DISTINCT * FROM ({fill_missing('order_items')})"

CLEANED_ROWS = {
    "orders": CLEAN_ORDERS,
    "order_items": CLEAN_ORDER_ITEMS,
    "customers": CLEAN_CUSTOMERS,
    "products": CLEAN_PRODUCTS,
    "stores": CLEAN_STORES,
    "staffs": CLEAN_STAFFS,
    "brands": CLEAN_BRANDS,
    "categories": CLEAN_CATEGORIES,
    "stocks": CLEAN_STOCKS,
    "exchange_rates": f"SELECT currency_code, rate_to_usd FROM ({EXCHANGE_RATES})",
}


def funnel(dataset: str, extra_check: str = "true") -> str:
    """Build SQL for a dataset's quality report row from the row count after each cleaning step."""
    if dataset == "exchange_rates":
        raw_relation = f"({LATEST_RATES})"
        columns = ["currency_code", "rate_to_usd"]
    else:
        raw_relation = f"raw_{dataset}"
        columns = RAW_SCHEMAS[dataset].fieldNames()
    cleaned_query = CLEANED_ROWS[dataset]
    return f"""
        SELECT '{dataset}' AS dataset, rows_before, null_cells_found,
               rows_before - complete AS rows_dropped_null,
               complete - merged AS duplicates_found,
               merged - rows_after AS rows_dropped_domain,
               rows_after
        FROM (
            SELECT count(*) AS rows_before,
                   coalesce(sum({count_missing(columns)}), 0)::BIGINT AS null_cells_found,
                   (SELECT count(*) FROM ({COMPLETE_ROWS.get(dataset, cleaned_query)})) AS complete,
                   (SELECT count(*) FROM ({DEDUPLICATED_ROWS.get(dataset, cleaned_query)})) AS merged,
                   (SELECT count(*) FROM ({cleaned_query}) WHERE {extra_check}) AS rows_after
            FROM {raw_relation}
        )
    """


QUALITY_REPORT = " UNION ALL ".join(map(funnel, CLEANED_ROWS))

STRICT_QUALITY_REPORT = f"""
    {funnel("stocks", "quantity BETWEEN 0 AND 1000")}
    UNION ALL {funnel("customers", "email LIKE '%@%'")}
    UNION ALL {funnel("staffs", "active = 1")}
"""

_REQUIRED_LINE_COLUMNS = ["order_id", "item_id", "product_id", "quantity", "list_price"]
_REQUIRED_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "store_id",
    "staff_id",
]

LINES_WITH_REJECT_REASON = f"""
    SELECT *, CASE
        WHEN {count_missing(_REQUIRED_LINE_COLUMNS)} > 0 THEN 'missing_required'
        WHEN ({number("list_price")} BETWEEN 0.01 AND 100000) IS NOT TRUE THEN 'bad_price'
        WHEN {null_if_missing("discount")} IS NOT NULL
         AND ({number("discount")} BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_discount'
        WHEN ({number("quantity")} BETWEEN 1 AND 1000) IS NOT TRUE THEN 'bad_quantity'
    END AS reason
    FROM raw_order_items
"""

REJECTED_ORDER_ITEMS = (
    f"SELECT * FROM ({LINES_WITH_REJECT_REASON}) WHERE reason IS NOT NULL"
)

REJECTED_ORDERS = f"""
    SELECT *, CASE
        WHEN {count_missing(_REQUIRED_ORDER_COLUMNS)} > 0 THEN 'missing_required'
        WHEN ({moment("order_date")} BETWEEN '2015-01-01' AND '2020-12-31') IS NOT TRUE
            THEN 'bad_date'
        WHEN {null_if_missing("order_status")} IS NOT NULL
         AND ({number("order_status")} IN (1, 2, 3, 4)) IS NOT TRUE THEN 'bad_status'
    END AS reason
    FROM raw_orders
    WHERE reason IS NOT NULL
"""

COLUMN_QUALITY_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_cells,
           count({name}) - count({null_if_missing(f"{name}::VARCHAR")}) AS token_cells,
           100 * (null_cells + token_cells) / nullif(row_count, 0) AS missing_pct
    FROM raw_{dataset}
    """
    for dataset, schema in RAW_SCHEMAS.items()
    for name in schema.fieldNames()
    if name != "row_no"
)
