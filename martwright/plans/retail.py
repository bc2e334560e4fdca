"""Lazy query plans that build any refresh table from raw extracts, without writing the layers."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import AbstractContextManager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import enrich, history, reports, star
from martwright.operators.cleaning import clean, clean_without_dedup
from martwright.operators.relational import first_per_key, select_existing
from martwright.session import bounded_tasks, for_each_table
from martwright.settings import DEFAULT_SETTINGS, Settings
from martwright.sources.extraction import RawFolder
from martwright.sources.rates import get_latest_rates
from martwright.workspace import materialize


class Retail:
    """Lazy access to the cleaned tables and mart built from one `RawFolder`.

    Each table reads only the extracts it needs. This suits one-off queries; for many queries,
    run the refresh once and read the persisted mart.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = spark
        self.source = RawFolder(spark, folder)
        self.settings = settings
        self._raw: dict[str, DataFrame] = {}
        self._stored: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """Return a raw dataset. `exchange_rates` uses the rate service's latest response."""
        if name not in self._raw:
            self._raw[name] = (
                get_latest_rates(
                    self.source.rate_payloads(), self.settings.fallback_rates
                )
                if name == "exchange_rates"
                else self.source.table(name)
            )
        return self._raw[name]

    def raw_tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return several raw datasets, reading their schemas concurrently."""
        return for_each_table(self.spark, names, self.raw)

    def cleaned(self, name: str) -> DataFrame:
        """Return a dataset with its cleaning rules applied."""
        if name in self._stored:
            return self._stored[name]
        return clean(self.raw(name), self.settings.rules(name))

    def valid(self, name: str) -> DataFrame:
        """Like `cleaned`, but may keep duplicates, saving a shuffle where they are harmless."""
        if name in self._stored:
            return self._stored[name]
        return clean_without_dedup(self.raw(name), self.settings.rules(name))

    def bounded_tasks(self) -> AbstractContextManager[None]:
        """Return a context manager that bounds task size by scaling task count with extract size."""
        return bounded_tasks(self.spark, self.source.paths())

    def storing(self, *names: str) -> Retail:
        """Clean and materialize the given tables now, for a job that reuses them."""
        self._stored |= for_each_table(
            self.spark, names, lambda name: materialize(self.cleaned(name))
        )
        return self

    @cached_property
    def priced_lines(self) -> DataFrame:
        """The cleaned order lines, priced in US dollars and in the target currency."""
        rates = self.valid("exchange_rates")
        return enrich.enrich_lines(self.cleaned("order_items"), rates, self.settings)

    @cached_property
    def enriched_orders(self) -> DataFrame:
        """All cleaned order versions, with delivery metrics, customer locality and status label."""
        return self._enriched(self.cleaned("orders"))

    @cached_property
    def fact_sales(self) -> DataFrame:
        rates = self.valid("exchange_rates")
        price_fn = partial(enrich.enrich_lines, rates=rates, settings=self.settings)
        return star.fact_sales(
            self.cleaned("order_items"), self.valid("orders"), price_fn
        )

    @cached_property
    def sales(self) -> DataFrame:
        """`fact_sales` in US dollars only, which needs no exchange rates."""
        return star.fact_sales(self.dollar_lines, self.valid("orders"))

    @cached_property
    def dollar_lines(self) -> DataFrame:
        """The cleaned order lines, priced in US dollars only."""
        return enrich.price_in_dollars(self.cleaned("order_items"))

    @cached_property
    def month_totals(self) -> DataFrame:
        """The fact table's revenue by month."""
        order_keys = star.get_order_keys(self.valid("orders"))
        return reports.month_totals(
            star.build_matched_facts(self.dollar_lines, order_keys)
        )

    @cached_property
    def product_totals(self) -> DataFrame:
        """The fact table's totals by product, computed without the fact table's join."""
        return reports.product_totals(
            star.with_copy_counts(self.dollar_lines, self.valid("orders"))
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.valid("orders"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.valid("customers"))

    @cached_property
    def dim_store(self) -> DataFrame:
        return star.dim_store(self.valid("stores"))

    @cached_property
    def dim_staff(self) -> DataFrame:
        return star.dim_staff(self.valid("staffs"))

    @cached_property
    def dim_product(self) -> DataFrame:
        tables = map(self.valid, ("products", "brands", "categories"))
        return star.dim_product(enrich.enrich_products(*tables))

    @cached_property
    def product_names(self) -> DataFrame:
        """`dim_product` without brands and categories."""
        return star.dim_product(self.valid("products"))

    @cached_property
    def product_categories(self) -> DataFrame:
        """`dim_product` without brands."""
        return star.dim_product(
            enrich.with_category(self.valid("products"), self.valid("categories"))
        )

    @cached_property
    def dim_order(self) -> DataFrame:
        """The order dimension, deduplicated to each order's first row before the lookup joins."""
        first_versions = first_per_key(self.valid("orders"), "order_id")
        return select_existing(self._enriched(first_versions), star.ORDER_COLUMNS)

    @cached_property
    def order_states(self) -> DataFrame:
        """`dim_order` without the customer locality columns."""
        orders = enrich.with_delivery_metrics(self.valid("orders"))
        return star.dim_order(enrich.with_status_label(orders, self.settings))

    @cached_property
    def latest_orders(self) -> DataFrame:
        """Each order's latest valid version."""
        return history.latest_orders(self.raw("orders"), self.settings)

    def mart(self) -> dict[str, DataFrame]:
        """Return the seven mart tables, keyed by name."""
        return {
            "fact_sales": self.fact_sales,
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_store": self.dim_store,
            "dim_staff": self.dim_staff,
            "dim_order": self.dim_order,
        }

    def _enriched(self, orders: DataFrame) -> DataFrame:
        lookups = self.valid("customers"), self.valid("stores")
        return enrich.enrich_orders(orders, *lookups, self.settings)
