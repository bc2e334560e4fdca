"""Tests for cleaning step order, row-count metrics and configuration."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from martwright import Check, Settings, TableRules
from martwright.operators import cleaning
from martwright.schemas import RAW_SCHEMAS
from tests.helpers import to_multiset, create_df, collect_tuples

LINE_RULES = Settings().rules("order_items")


@pytest.fixture
def raw_lines(spark):
    rows = [
        (1, 1, 10, "2", "100.00", "0.10", "5"),
        (1, 2, 11, "1", "50.00", "N/A", "5"),
        (1, 2, 11, "1.0", "50", "0.0", "5"),
        (2, 1, None, "1", "20.00", "0.0", "5"),
        (2, 2, 12, "0", "20.00", "0.0", "5"),
        (3, 1, 12, "0", "abc", "0.0", "5"),
        (3, 2, 12, "1", "20.00", "1.5", "5"),
        (4, 1, 13, "1000", "100000", "1.0", "5"),
    ]
    return create_df(spark, RAW_SCHEMAS["order_items"], rows)


def test_fills_nulls_before_deduplicating_and_uses_inclusive_bounds(raw_lines):
    assert sorted(collect_tuples(cleaning.clean(raw_lines, LINE_RULES))) == [
        (1, 1, 10, 2.0, 100.0, 0.1, 5.0),
        (1, 2, 11, 1.0, 50.0, 0.0, 5.0),
        (4, 1, 13, 1000.0, 100_000.0, 1.0, 5.0),
    ]


def test_observed_metrics_match_quality_funnel(raw_lines):
    cleaned, get_metrics = cleaning.clean_with_metrics(
        raw_lines.repartition(3), LINE_RULES
    )
    assert to_multiset(cleaned) == to_multiset(cleaning.clean(raw_lines, LINE_RULES))
    assert tuple(get_metrics().values()) == (8, 2, 1, 1, 3, 3)
    assert collect_tuples(cleaning.quality_funnel(raw_lines, LINE_RULES)) == [
        (8, 2, 1, 1, 3, 3)
    ]


def test_rejected_rows_report_first_failure_reason(raw_lines):
    rejects = cleaning.rejected_rows(raw_lines, LINE_RULES).select(
        "order_id", "item_id", "reason"
    )
    assert sorted(collect_tuples(rejects)) == [
        (2, 1, "missing_required"),
        (2, 2, "bad_quantity"),
        (3, 1, "bad_price"),
        (3, 2, "bad_discount"),
    ]


def test_deduplicates_before_normalizing_text(spark):
    brands = create_df(
        spark, RAW_SCHEMAS["brands"], [(1, "ann", 3), (1, " ANN ", 2), (1, "ann", 1)]
    )
    cleaned = cleaning.clean(brands, Settings().rules("brands"))
    assert sorted(collect_tuples(cleaned)) == [(1, "Ann", 1), (1, "Ann", 2)]


def test_skips_rules_for_missing_columns(raw_lines):
    cleaned = cleaning.clean(raw_lines.select("order_id", "discount"), LINE_RULES)
    assert sorted(collect_tuples(cleaned)) == [
        (1, 0.0),
        (1, 0.1),
        (2, 0.0),
        (3, 0.0),
        (4, 1.0),
    ]


def test_applies_same_rules_to_typed_columns(spark):
    schema = "order_status double, order_date date, zip_code int, `a.b` float"
    rows = [
        (float("nan"), date(2016, 1, 1), None, float("nan")),
        (2.5, date(2016, 1, 1), 1, 1.0),
    ]
    default_rules = Settings().rules("orders")
    rules = replace(default_rules, fills={**default_rules.fills, "zip_code": "unknown"})
    cleaned = cleaning.clean(create_df(spark, schema, rows), rules)
    assert collect_tuples(cleaned) == [(1, datetime(2016, 1, 1), "unknown", None)]


def test_cleaning_without_rules_is_idempotent(raw_lines):
    cleaned = cleaning.clean(raw_lines.union(raw_lines), Settings().rules("new_table"))
    assert cleaned.count() == 8
    assert to_multiset(cleaning.clean(cleaned, TableRules())) == to_multiset(cleaned)


def test_applies_bounds_and_extra_checks_from_settings(raw_lines):
    first_item_check = Check(
        "not_first", ("item_id",), F.when(F.col("item_id") == 1, True)
    )
    settings = Settings(quantity_range=(1, 10)).with_check(
        "order_items", first_item_check
    )
    cleaned = cleaning.clean(raw_lines, settings.rules("order_items"))
    assert collect_tuples(cleaned.select("order_id", "item_id")) == [(1, 1)]


def test_loads_settings_from_toml(tmp_path):
    path = tmp_path / "rules.toml"
    path.write_text("""
        target_currency = "EUR"
        order_window = [2019-01-01, 2024-12-31]
        status_labels = { 1 = "Open", 7 = "Lost" }

        [table_rules.returns]
        required = ["order_id"]

        [[extra_checks.returns]]
        reason = "no_refund"
        columns = ["refund"]
        condition = "refund > 0"
        """)
    settings = Settings.from_toml(path)
    assert settings.target_currency == "EUR"
    assert settings.order_window == (date(2019, 1, 1), date(2024, 12, 31))
    assert settings.rules("orders").checks[1].condition == "`order_status` IN (1, 7)"
    assert settings.rules("returns") == TableRules(
        required=("order_id",), checks=(Check("no_refund", ("refund",), "refund > 0"),)
    )
