"""The four stages of a refresh. Each takes the tables of its upstream stages, keyed by name."""

import json
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from martwright.operators import enrich, reports, star
from martwright.operators.cleaning import (
    FUNNEL_COUNTS,
    clean,
    clean_with_metrics,
    rejected_rows,
)
from martwright.session import for_each_table, run_once
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sinks.layers import Layer
from martwright.workspace import materialize

Tables = Mapping[str, DataFrame]
# Builders defer creating each table's query plan until the job that writes it runs.
TableBuilders = Mapping[str, Callable[[], DataFrame]]

QUALITY_REPORT = "quality_report"


def write_cleaned(
    raw: Tables, layer: Layer, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Clean and write every dataset, then write a quality report from the collected metrics."""
    metrics = {}

    def clean_and_write(name: str) -> DataFrame:
        frame, get_metrics = clean_with_metrics(raw[name], settings.rules(name))
        written = layer.write(name, frame)
        metrics[name] = get_metrics()
        return written

    cleaned = for_each_table(layer.spark, raw, clean_and_write)
    metrics_json = json.dumps([{"dataset": name, **metrics[name]} for name in raw])
    schema = f"array<struct<dataset string, {', '.join(f'{n} bigint' for n in FUNNEL_COUNTS)}>>"
    report = layer.spark.sql("SELECT inline(from_json(?, ?))", [metrics_json, schema])
    return {
        **cleaned,
        QUALITY_REPORT: layer.write(QUALITY_REPORT, report, QUALITY_REPORT),
    }


def write_with_rejects(
    name: str, raw: DataFrame, layer: Layer, settings: Settings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Write a dataset's cleaned rows to `<name>_cleaned` and its rejects to `<name>_rejected`."""
    rules = settings.rules(name)
    outputs = {
        f"{name}_cleaned": clean(raw, rules),
        f"{name}_rejected": rejected_rows(raw, rules),
    }
    cleaned, rejected = layer.write_all(outputs).values()
    return cleaned, rejected


def get_transformed_builders(
    cleaned: Tables, settings: Settings = DEFAULT_SETTINGS
) -> TableBuilders:
    """Return builders that price lines and enrich orders and products; other datasets pass through."""
    return {
        **{
            name: partial(cleaned.get, name)
            for name in cleaned
            if name != QUALITY_REPORT
        },
        "order_items": lambda: enrich.enrich_lines(
            cleaned["order_items"], cleaned["exchange_rates"], settings
        ),
        "orders": lambda: enrich.enrich_orders(
            cleaned["orders"], cleaned["customers"], cleaned["stores"], settings
        ),
        "products": lambda: enrich.enrich_products(
            cleaned["products"], cleaned["brands"], cleaned["categories"]
        ),
    }


def get_mart_builders(transformed: Tables) -> TableBuilders:
    """Return builders for the fact table and the six dimensions."""
    return {
        "fact_sales": lambda: star.fact_sales(
            transformed["order_items"], transformed["orders"]
        ),
        "dim_date": lambda: star.dim_date(transformed["orders"]),
        "dim_customer": lambda: star.dim_customer(transformed["customers"]),
        "dim_product": lambda: star.dim_product(transformed["products"]),
        "dim_store": lambda: star.dim_store(transformed["stores"]),
        "dim_staff": lambda: star.dim_staff(transformed["staffs"]),
        "dim_order": lambda: star.dim_order(transformed["orders"]),
    }


def get_report_builders(mart: Tables, orders: DataFrame) -> TableBuilders:
    """Return builders for the eight business reports. `orders` holds all transformed order versions.

    Together the reports scan the fact table twice: once for monthly and once for product totals.
    """
    sales = mart["fact_sales"]
    products = mart["dim_product"]
    get_month_totals = run_once(lambda: materialize(reports.month_totals(sales)))
    get_product_totals = run_once(lambda: materialize(reports.product_totals(sales)))
    return {
        "monthly_sales": lambda: reports.monthly_sales(get_month_totals()),
        "top_products": lambda: reports.top_products(get_product_totals(), products),
        "category_revenue": lambda: reports.category_revenue(
            get_product_totals(), products
        ),
        "order_status_mix": lambda: reports.order_status_mix(mart["dim_order"]),
        "delivery_by_store": lambda: reports.delivery_by_store(
            orders, mart["dim_order"], mart["dim_store"]
        ),
        "customer_states": lambda: reports.customer_states(mart["dim_customer"]),
        "yearly_revenue": lambda: reports.yearly_revenue(get_month_totals()),
        "discount_vs_revenue": lambda: reports.discount_vs_revenue(
            get_product_totals(), products
        ),
    }
