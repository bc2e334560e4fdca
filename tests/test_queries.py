"""Compare each SQL-expressible query with its reference SQL on dirty, conflicting and empty data."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from martwright import workspace
from martwright.queries import (
    analytics,
    analytics_sql,
    cleaning,
    cleaning_sql,
    jobs,
    jobs_sql,
    mart,
    mart_sql,
    reports,
    reports_sql,
    sources,
    sources_sql,
    steps,
    steps_sql,
)
from tests.comparison import assert_matches_sql
from tests.helpers import get_physical_plan

REFERENCE_SQL = {
    jobs.full_refresh: jobs_sql.STORED_TABLES,
    jobs.clean_catalog: cleaning_sql.QUALITY_REPORT,
    jobs.transform_catalog: jobs_sql.TRANSFORMED_SUMMARY,
    jobs.star_schema: jobs_sql.MART_SUMMARY,
    jobs.report_catalog: jobs_sql.REPORT_METRICS,
    jobs.settings_impact: jobs_sql.SETTINGS_IMPACT,
    reports.double_counted_lines: reports_sql.DOUBLE_COUNTED_LINES,
    jobs.warehouse_load: jobs_sql.MART_COLUMN_NULLS,
    jobs.warehouse_views: jobs_sql.VIEW_METRICS,
    jobs.export_csv_layer: jobs_sql.EXPORTED_CUSTOMERS,
    sources.lake_catalog: sources_sql.LAKE_CATALOG,
    sources.rate_history: sources_sql.RATE_HISTORY,
    sources.exchange_rates: sources_sql.EXCHANGE_RATES,
    cleaning.clean_orders: cleaning_sql.CLEAN_ORDERS,
    cleaning.clean_order_items: cleaning_sql.CLEAN_ORDER_ITEMS,
    cleaning.clean_customers: cleaning_sql.CLEAN_CUSTOMERS,
    cleaning.clean_products: cleaning_sql.CLEAN_PRODUCTS,
    cleaning.clean_stores: cleaning_sql.CLEAN_STORES,
    cleaning.clean_staffs: cleaning_sql.CLEAN_STAFFS,
    cleaning.clean_stocks: cleaning_sql.CLEAN_STOCKS,
    cleaning.clean_lookups: cleaning_sql.CLEAN_LOOKUPS,
    cleaning.clean_without_rules: cleaning_sql.CLEAN_WITHOUT_RULES,
    cleaning.custom_validator: cleaning_sql.STRICT_QUALITY_REPORT,
    cleaning.quality_report: cleaning_sql.QUALITY_REPORT,
    cleaning.quarantine_order_items: cleaning_sql.REJECTED_ORDER_ITEMS,
    cleaning.quarantine_orders: cleaning_sql.REJECTED_ORDERS,
    cleaning.column_quality_profile: cleaning_sql.COLUMN_QUALITY_PROFILE,
    mart.price_order_items: mart_sql.PRICED_LINES,
    mart.enrich_orders: mart_sql.ENRICHED_ORDERS,
    mart.enrich_products: mart_sql.ENRICHED_PRODUCTS,
    mart.fact_sales: mart_sql.FACT_SALES,
    mart.dim_date: mart_sql.DIM_DATE,
    mart.dim_customer: mart_sql.DIM_CUSTOMER,
    mart.dim_product: mart_sql.DIM_PRODUCT,
    mart.dim_store: mart_sql.DIM_STORE,
    mart.dim_staff: mart_sql.DIM_STAFF,
    mart.dim_order: mart_sql.DIM_ORDER,
    mart.customer_history: mart_sql.CUSTOMER_HISTORY,
    reports.monthly_sales: reports_sql.MONTHLY_SALES,
    reports.yearly_revenue: reports_sql.YEARLY_REVENUE,
    reports.revenue_growth: reports_sql.REVENUE_GROWTH,
    reports.top_products: reports_sql.TOP_PRODUCTS,
    reports.category_revenue: reports_sql.CATEGORY_REVENUE,
    reports.order_status_mix: reports_sql.ORDER_STATUS_MIX,
    reports.delivery_by_store: reports_sql.DELIVERY_BY_STORE,
    reports.customer_states: reports_sql.CUSTOMER_STATES,
    reports.discount_vs_revenue: reports_sql.DISCOUNT_VS_REVENUE,
    reports.discount_correlation: reports_sql.DISCOUNT_CORRELATION,
    reports.late_and_local_rates: reports_sql.LATE_AND_LOCAL_RATES,
    reports.headline_kpis: reports_sql.HEADLINE_KPIS,
    reports.orphan_keys: reports_sql.ORPHAN_KEYS,
    reports.key_conflicts: reports_sql.KEY_CONFLICTS,
    reports.stale_order_states: reports_sql.STALE_ORDER_STATES,
    reports.revenue_reconciliation: reports_sql.REVENUE_RECONCILIATION,
    analytics.revenue_by_currency: analytics_sql.REVENUE_BY_CURRENCY,
    analytics.revenue_at_order_date_rates: analytics_sql.REVENUE_AT_ORDER_DATE_RATES,
    analytics.sales_cube: analytics_sql.SALES_CUBE,
    analytics.top_products_per_store: analytics_sql.TOP_PRODUCTS_PER_STORE,
    analytics.rolling_store_revenue: analytics_sql.ROLLING_STORE_REVENUE,
    analytics.revenue_bridge: analytics_sql.REVENUE_BRIDGE,
    analytics.customer_value: analytics_sql.CUSTOMER_VALUE,
    analytics.cohort_retention: analytics_sql.COHORT_RETENTION,
    analytics.stock_cover: analytics_sql.STOCK_COVER,
    analytics.stock_transfers: analytics_sql.STOCK_TRANSFERS,
    analytics.shipping_times: analytics_sql.SHIPPING_TIMES,
    analytics.open_order_backlog: analytics_sql.OPEN_ORDER_BACKLOG,
    analytics.products_bought_together: analytics_sql.PRODUCTS_BOUGHT_TOGETHER,
    analytics.staff_hierarchy: analytics_sql.STAFF_HIERARCHY,
    analytics.team_revenue: analytics_sql.TEAM_REVENUE,
    analytics.customer_identity_groups: analytics_sql.CUSTOMER_IDENTITY_GROUPS,
    steps.scan_parquet: steps_sql.RAW_LINES,
    steps.lineage_stamp: steps_sql.ORDERS_WITH_LINEAGE,
    steps.rates_fallback: steps_sql.FAILED_CALL_RATES,
    steps.project_existing: steps_sql.RAW_ORDER_COLUMNS,
    steps.normalize_nulls: steps_sql.CUSTOMERS_WITH_NULLS,
    steps.fill_defaults: cleaning_sql.FILLED_CUSTOMERS,
    steps.drop_null_critical: steps_sql.COMPLETE_CUSTOMERS,
    steps.dedupe_rows: steps_sql.DEDUPLICATED_CUSTOMERS,
    steps.validate_order_dates: steps_sql.ORDERS_IN_WINDOW,
    steps.validate_order_status: steps_sql.ORDERS_WITH_KNOWN_STATUS,
    steps.validate_order_items: steps_sql.LINES_IN_RANGE,
    steps.validate_products: steps_sql.PRODUCTS_IN_RANGE,
    steps.null_cell_count: steps_sql.NULL_CELLS,
    steps.quality_funnel: steps_sql.LINE_FUNNEL,
    steps.coerce_numeric: steps_sql.LINES_WITH_PARSED_NUMBERS,
    steps.coerce_dates: steps_sql.ORDERS_WITH_PARSED_DATES,
    steps.standardize_text: steps_sql.CITY_SPELLINGS,
    steps.epoch_to_timestamp: steps_sql.EXTRACTION_TIMES,
    steps.join_exchange_rate: steps_sql.LINE_RATES,
    steps.convert_price: steps_sql.UNIT_PRICES,
    steps.line_total: steps_sql.DOLLAR_TOTALS,
    steps.line_total_local: steps_sql.CONVERTED_TOTALS,
    steps.delivery_latency: steps_sql.LATENCIES,
    steps.late_flag: steps_sql.LATE_FLAGS,
    steps.delivery_status: steps_sql.DELIVERY_STATUSES,
    steps.status_label: steps_sql.STATUS_LABELS,
    steps.order_locality: steps_sql.LOCALITIES,
    steps.dedupe_by_key: steps_sql.FIRST_CUSTOMER_ROWS,
    steps.full_name: steps_sql.FULL_NAMES,
    steps.fold_case: steps_sql.UPPER_CASE_STATES,
    steps.distinct_projection: mart_sql.ORDER_KEYS,
    steps.date_key: steps_sql.DATE_KEYS,
    steps.calendar_parts: steps_sql.ORDER_CALENDAR,
    steps.month_period: steps_sql.LINE_MONTHS,
    steps.join_order_keys: steps_sql.LINE_ORDER_KEYS,
    steps.join_date_key: steps_sql.CALENDAR_KEYS,
    steps.join_sales_calendar: steps_sql.LINE_CALENDAR,
    steps.join_sales_product: steps_sql.LINE_PRODUCTS,
    steps.join_order_store: reports_sql.ORDER_DELIVERIES,
    steps.late_delivery_rate: steps_sql.LATE_RATE,
    steps.local_customer_rate: steps_sql.LOCAL_RATE,
    steps.table_summary: jobs_sql.MART_SUMMARY,
    steps.sort_rows: reports_sql.PRODUCT_REVENUE,
    steps.top_k_by_measure: steps_sql.TOP_BRANDS,
    steps.top_k_by_count: steps_sql.TOP_CITIES,
}

# These queries return rows even when the source tables are empty.
WITH_ZERO_ROWS = (
    jobs.full_refresh,
    sources.exchange_rates,
    cleaning.column_quality_profile,
    reports.discount_correlation,
    reports.late_and_local_rates,
    reports.headline_kpis,
    reports.orphan_keys,
    reports.revenue_reconciliation,
)

# These modules are the most sensitive to conflicting rows and ties.
TIE_SENSITIVE_MODULES = (mart.__name__, reports.__name__, analytics.__name__)

CASES = [
    *[(query, "odd") for query in REFERENCE_SQL],
    *[
        (query, "tangled")
        for query in REFERENCE_SQL
        if query.__module__ in TIE_SENSITIVE_MODULES
    ],
    *[(query, "empty") for query in WITH_ZERO_ROWS],
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert [name for name in UNSCALABLE_OPERATORS if name in plan] == []


@pytest.fixture(scope="module")
def compared(request, spark, odd_folder, tangled_folder, empty_folder):
    """Run the selected SQL comparisons concurrently, since a single case leaves cores idle."""
    dataset_dirs = {"odd": odd_folder, "tangled": tangled_folder, "empty": empty_folder}

    materialize = workspace._stored

    def check_and_materialize(session, df, path):
        assert_scalable(df)
        return materialize(session, df, path)

    def run_and_compare(query, dataset):
        result_df = query(spark, dataset_dirs[dataset])
        assert_matches_sql(result_df, REFERENCE_SQL[query], dataset_dirs[dataset])
        return result_df

    tests = [test for test in request.session.items if "compared" in test.fixturenames]
    cases = [
        (test.callspec.params["query"], test.callspec.params["tables"])
        for test in tests
    ]
    with patch.object(workspace, "_stored", check_and_materialize), ThreadPoolExecutor(
        6
    ) as pool:
        yield {case: pool.submit(run_and_compare, *case) for case in cases}


@pytest.mark.parametrize("query, tables", CASES)
def test_query_matches_reference_sql_with_scalable_plan(compared, query, tables):
    assert_scalable(compared[query, tables].result())
