"""Test enrichment, the fact table and reports on small datasets that can be verified by hand."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from martwright import Settings
from martwright.operators import audit, enrich, reports, star
from tests.helpers import CLEANED_LINES_SCHEMA, to_multiset, create_df, collect_tuples

ORDER_KEYS_SCHEMA = "order_id long, customer_id long, store_id long, staff_id long, order_date timestamp_ntz"
PRODUCTS_SCHEMA = "product_id long, product_name string, category_name string"


@pytest.fixture
def lines(spark):
    rows = [
        (1, 1, 1, 2.0, 100.0, 0.1),
        (2, 1, 2, 1.0, 20.0, 0.0),
        (3, 1, 3, 1.0, 220.0, 0.0),
    ]
    return create_df(spark, CLEANED_LINES_SCHEMA, rows)


@pytest.fixture
def orders(spark):
    """Order 1 has an exact duplicate, order 2 has conflicting staff IDs and order 3 is missing."""
    morning = datetime(2016, 1, 31, 9)
    evening = datetime(2016, 1, 31, 21)
    rows = [
        (1, 7, 1, 1, morning),
        (1, 7, 1, 1, morning),
        (2, 8, 1, 1, evening),
        (2, 8, 1, 2, evening),
    ]
    return create_df(spark, ORDER_KEYS_SCHEMA, rows)


@pytest.fixture
def sales(lines, orders):
    return star.fact_sales(enrich.price_in_dollars(lines), orders)


@pytest.fixture
def months(sales):
    return reports.month_totals(sales)


@pytest.fixture
def totals(sales):
    return reports.product_totals(sales)


@pytest.fixture
def products(spark):
    return create_df(
        spark,
        PRODUCTS_SCHEMA,
        [(1, "Bell", "Parts"), (2, "Bell", None), (3, "Axle", "Parts")],
    )


@pytest.mark.parametrize(
    "currency, total", [("EGP", 8757.0), ("XTS", 180.0), ("USD", 180.0)]
)
def test_currency_conversion_uses_latest_or_default_rate(spark, lines, currency, total):
    rates = create_df(
        spark,
        "currency_code string, rate_to_usd double, row_no long",
        [
            ("EGP", 48.65, 2),
            ("EGP", 50.0, 1),
        ],
    )
    priced_lines = enrich.enrich_lines(lines, rates, Settings(target_currency=currency))
    assert (
        priced_lines.filter("order_id = 1").first()[f"final_price_{currency.lower()}"]
        == total
    )


def test_locality_is_case_insensitive_and_false_for_nulls(spark):
    schema_suffix = "long, state string, city string"
    customers = create_df(
        spark, f"customer_id {schema_suffix}", [(1, "Wa", "Ayr"), (2, None, "Elm")]
    )
    stores = create_df(
        spark, f"store_id {schema_suffix}", [(1, "WA", "Oak"), (2, None, "ELM")]
    )
    orders = create_df(
        spark, "customer_id long, store_id long", [(1, 1), (2, 2), (3, 1)]
    )

    def get_locality_flags(field):
        flagged_orders = enrich.with_locality(orders, customers, stores, field)
        return dict(
            collect_tuples(flagged_orders.select("customer_id", "is_local_customer"))
        )

    assert get_locality_flags("state") == {1: True, 2: False, 3: False}
    assert get_locality_flags("city") == {1: False, 2: True, 3: False}


def test_join_fans_out_only_on_conflicting_keys_and_keeps_unmatched_lines(
    sales, orders
):
    assert to_multiset(sales.select("order_id", "staff_id", "date_id")) == to_multiset(
        [(1, 1, 20160131), (2, 1, 20160131), (2, 2, 20160131), (3, None, None)]
    )
    assert star.dim_date(orders).count() == 1


def test_weighted_line_totals_match_fact_table(lines, orders, totals):
    weighted_lines = star.with_copy_counts(enrich.price_in_dollars(lines), orders)
    assert to_multiset(reports.product_totals(weighted_lines)) == to_multiset(totals)


def test_audit_detects_fan_out_from_line_and_order_versions(spark, orders):
    early = datetime(2016, 2, 1)
    late = datetime(2016, 2, 2)
    rows = [
        (1, 1, early, 5.0),
        (2, 1, None, 9.0),
        (2, 1, early, 0.1),
        (2, 1, late, 0.2),
    ]
    rows += [(3, 1, late, 4.0), (3, 1, late, 6.0)]
    schema = "order_id long, item_id long, extraction_date timestamp_ntz, final_price_usd double"
    double_counted = audit.find_double_counted_lines(
        create_df(spark, schema, rows), star.get_order_keys(orders)
    )
    assert to_multiset(double_counted) == to_multiset(
        [(2, 1, 3, 2, 6, 18.6, 0.2, 18.4), (3, 1, 2, 0, 2, 10.0, 6.0, 4.0)]
    )


def test_undated_lines_count_in_category_but_not_monthly_revenue(
    months, totals, products
):
    assert collect_tuples(reports.monthly_sales(months)) == [(date(2016, 1, 1), 220.0)]
    assert collect_tuples(reports.category_revenue(totals, products)) == [
        ("Parts", 400.0, 1)
    ]


def test_top_products_groups_by_name_and_breaks_ties_alphabetically(totals, products):
    assert collect_tuples(reports.top_products(totals, products)) == [
        ("Axle", 220, 1),
        ("Bell", 220, 2),
    ]
    assert collect_tuples(reports.top_products(totals, products, k=1)) == [
        ("Axle", 220.0, 1)
    ]


def test_status_percentages_are_sorted_and_rounded_half_to_even(spark):
    orders = create_df(
        spark, "order_status_label string", [("Pending",)] + [("Rejected",)] * 15
    )
    assert collect_tuples(reports.order_status_mix(orders)) == [
        ("Rejected", 15, 93.8),
        ("Pending", 1, 6.2),
    ]


def test_yoy_growth_is_null_without_prior_year_revenue(spark):
    amounts = [(20190101, 5.0), (20150101, 0.0), (20180101, 20.0), (20160101, 10.0)]
    sales = create_df(spark, "date_id int, final_price_usd double", amounts)
    yearly = reports.yearly_revenue(reports.month_totals(sales))
    assert [row[0] for row in collect_tuples(yearly)] == [2015, 2016, 2018, 2019]
    assert collect_tuples(reports.revenue_growth(yearly)) == [
        (2015, 0.0, None, None),
        (2016, 10.0, 0.0, None),
        (2018, 20.0, None, None),
        (2019, 5.0, 20.0, -75.0),
    ]


def test_correlation_is_null_for_constant_discount(spark, products):
    rows = [(1, 0.1, 5.0)] * 3 + [(3, 0.1, 9.0)]
    sales = create_df(
        spark, "product_id long, discount double, final_price_usd double", rows
    )
    discounts = reports.discount_vs_revenue(reports.product_totals(sales), products)
    assert collect_tuples(reports.discount_correlation(discounts)) == [(2, None)]


def test_reconciliation_fails_on_one_cent_mismatch(
    lines, orders, sales, months, totals, products
):
    def reconcile(monthly):
        priced_lines = enrich.price_in_dollars(lines)
        order_keys = star.get_order_keys(orders)
        categories = reports.category_revenue(totals, products)
        return collect_tuples(
            audit.revenue_reconciliation(
                priced_lines, order_keys, sales, products, monthly, categories
            )
        )

    monthly = reports.monthly_sales(months)
    assert reconcile(monthly) == [(420.0, 20.0, 440.0, 220.0, 220.0, 40.0, 400.0)]
    with pytest.raises(SparkRuntimeException, match="does not balance"):
        reconcile(monthly.withColumn("revenue_usd", F.col("revenue_usd") + 0.01))
