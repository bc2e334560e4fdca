"""DuckDB reference SQL for the expected output of the full refresh and its stages."""

from martwright.queries import mart_sql, reports_sql
from martwright.queries.cleaning_sql import (
    CLEAN_CUSTOMERS,
    CLEANED_ROWS,
    QUALITY_REPORT,
)

TRANSFORMED_ROWS = {
    **CLEANED_ROWS,
    "orders": mart_sql.ENRICHED_ORDERS,
    "order_items": mart_sql.PRICED_LINES,
    "products": mart_sql.ENRICHED_PRODUCTS,
}

MART_ROWS = {
    "fact_sales": mart_sql.FACT_SALES,
    "dim_date": mart_sql.DIM_DATE,
    "dim_customer": mart_sql.DIM_CUSTOMER,
    "dim_product": mart_sql.DIM_PRODUCT,
    "dim_store": mart_sql.DIM_STORE,
    "dim_staff": mart_sql.DIM_STAFF,
    "dim_order": mart_sql.DIM_ORDER,
}

# Maps each report name to (query, key column, *measure columns).
_REPORTS = {
    "monthly_sales": (reports_sql.MONTHLY_SALES, "period", "revenue_usd"),
    "top_products": (
        reports_sql.TOP_PRODUCTS,
        "product_name",
        "revenue_usd",
        "revenue_rank",
    ),
    "category_revenue": (
        reports_sql.CATEGORY_REVENUE,
        "category_name",
        "revenue_usd",
        "revenue_rank",
    ),
    "order_status_mix": (
        reports_sql.ORDER_STATUS_MIX,
        "order_status_label",
        "order_count",
        "share_pct",
    ),
    "delivery_by_store": (
        reports_sql.DELIVERY_BY_STORE,
        "store_name",
        "on_time",
        "late",
        "not_shipped",
    ),
    "customer_states": (
        reports_sql.CUSTOMER_STATES,
        "state",
        "customer_count",
        "count_rank",
    ),
    "yearly_revenue": (reports_sql.YEARLY_REVENUE, "year", "revenue_usd"),
    "discount_vs_revenue": (
        reports_sql.DISCOUNT_VS_REVENUE,
        "product_id",
        "avg_discount_pct",
        "revenue_usd",
    ),
}

_VIEWS = {
    "vw_yearly_revenue": _REPORTS["yearly_revenue"],
    "vw_top_products": (reports_sql.PRODUCT_REVENUE, "product_name", "revenue_usd"),
    "vw_delivery_performance": _REPORTS["delivery_by_store"],
}

_LAYERS = {
    "cleaned": {**CLEANED_ROWS, "quality_report": QUALITY_REPORT},
    "transformed": TRANSFORMED_ROWS,
    "mart": MART_ROWS,
    "reports": {name: spec[0] for name, spec in _REPORTS.items()},
}

_PRICED = (mart_sql.PRICED_LINES, mart_sql.FACT_SALES)

STORED_TABLES = " UNION ALL ".join(f"""
    SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count,
           {reports_sql.REVENUE if query in _PRICED else "NULL::DOUBLE"} AS revenue_usd
    FROM ({query})
    """ for layer, tables in _LAYERS.items() for name, query in tables.items())


def _null_counts_sql(query: str) -> str:
    return f"""
        UNPIVOT (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) FROM ({query}))
        ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE null_count
    """


TRANSFORMED_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS dataset, (SELECT count(*) FROM ({CLEANED_ROWS[name]})) AS rows_in,
           max(row_count) AS rows_out, sum(null_count)::BIGINT AS null_cells
    FROM ({_null_counts_sql(query)})
    """ for name, query in TRANSFORMED_ROWS.items())

MART_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, '{"FACT" if name == "fact_sales" else "DIM"}' AS kind,
           max(row_count) AS row_count, count(*)::INT AS column_count
    FROM ({_null_counts_sql(query)})
    """ for name, query in MART_ROWS.items())

MART_COLUMN_NULLS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name, row_count, null_count
    FROM ({_null_counts_sql(query)})
    """ for name, query in MART_ROWS.items())


def _metrics_sql(
    name_column: str, name: str, query: str, key_column: str, *measures: str
) -> str:
    return f"""
        SELECT '{name}' AS {name_column}, {key_column}::VARCHAR AS label,
               unnest({list(measures)}) AS measure,
               unnest([{", ".join(measures)}]::DOUBLE[]) AS value
        FROM ({query})
    """


REPORT_METRICS = " UNION ALL ".join(
    _metrics_sql("report", name, *spec) for name, spec in _REPORTS.items()
)

VIEW_METRICS = " UNION ALL ".join(
    _metrics_sql("view_name", name, *spec) for name, spec in _VIEWS.items()
)

EXPORTED_CUSTOMERS = f"""
    SELECT customer_id, nullif(COLUMNS(* EXCLUDE (customer_id, row_no)), ''), row_no,
           '2021-04-01T06:00:00' AS extraction_timestamp, 'DeltaLake' AS data_source
    FROM ({CLEAN_CUSTOMERS})
"""

_LOCAL_TOTAL = f"""
    SELECT 'total' AS facts, coalesce(sum(final_price_egp::DECIMAL(38, 2)), 0) AS revenue_local
    FROM ({mart_sql.FACT_SALES})
"""
_ALL_METRICS = f"""
    {REPORT_METRICS}
    UNION ALL {_metrics_sql("report", "quality_report", QUALITY_REPORT, "dataset", "rows_after")}
    UNION ALL {_metrics_sql("report", "fact_sales", _LOCAL_TOTAL, "facts", "revenue_local")}
"""
_TRIAL_METRICS = (
    _ALL_METRICS.replace(
        "'2015-01-01' AND '2020-12-31'", "'2017-01-01' AND '2099-12-31'"
    )
    .replace("list_price BETWEEN 0.01 AND 100000", "list_price BETWEEN 20 AND 250000")
    .replace("discount BETWEEN 0 AND 1", "discount BETWEEN 0 AND 0.25")
    .replace("quantity BETWEEN 1 AND 1000", "quantity BETWEEN 0.5 AND 10")
    .replace("currency_code = 'EGP'", "currency_code = 'EUR'")
)

SETTINGS_IMPACT = f"""
    SELECT report, label, measure, usual.value AS default_value, trial.value AS changed_value
    FROM ({_ALL_METRICS}) usual FULL JOIN ({_TRIAL_METRICS}) trial USING (report, label, measure)
"""
