"""Business rules for a refresh, defined as plain data so they can be configured per run."""

from __future__ import annotations

import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import Column

# Labels for the order status codes.
STATUS_LABELS = {1: "Pending", 2: "Processing", 3: "Rejected", 4: "Completed"}
REJECTED_STATUS = 3

# Currency units per US dollar, used when the exchange-rate API returns no usable response.
FALLBACK_RATES = {
    "USD": 1.0,
    "EGP": 48.65,
    "EUR": 0.92,
    "GBP": 0.79,
    "SAR": 3.75,
    "AED": 3.67,
}

# Date formats accepted in addition to ISO 8601, as Spark datetime patterns.
DATE_FORMATS = ("M/d/yyyy",)

# Placeholder for missing contact details.
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Check:
    """A row-level data quality check. Rows are rejected if the condition is false or null.

    `condition` is a SQL expression or a Column over the cleaned values. The check is skipped for
    a table that lacks any of `columns`. `reason` labels the rejected rows.
    """

    reason: str
    columns: tuple[str, ...]
    condition: str | Column

    @classmethod
    def between(
        cls, reason: str, column: str, low: float | date, high: float | date
    ) -> Check:
        """Build an inclusive range check. Date bounds are interpreted as midnight."""
        bounds = (
            f"TIMESTAMP_NTZ '{b}'" if isinstance(b, date) else repr(b)
            for b in (low, high)
        )
        return cls(reason, (column,), f"`{column}` BETWEEN {' AND '.join(bounds)}")

    @classmethod
    def one_of(cls, reason: str, column: str, codes: Iterable[int]) -> Check:
        """Build a check that `column` is one of the given numeric codes."""
        return cls(reason, (column,), f"`{column}` IN ({', '.join(map(str, codes))})")


@dataclass(frozen=True)
class TableRules:
    """Cleaning rules for one table. Empty rules only convert null tokens to null and deduplicate.

    required: rows with a missing value in any of these columns are dropped.
    fills: defaults for missing values, by column.
    numbers: columns parsed as doubles, so that `1` and `1.0` count as duplicates.
    codes: the subset of `numbers` cast to integers after the checks pass.
    dates: columns parsed as TIMESTAMP_NTZ, from ISO 8601 or one of `day_formats`.
    names: columns to trim and convert to title case.
    checks: data quality checks, applied last and in order.
    """

    required: tuple[str, ...] = ()
    fills: Mapping[str, str | float] = field(default_factory=dict)
    numbers: tuple[str, ...] = ()
    codes: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    names: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    day_formats: tuple[str, ...] = DATE_FORMATS

    def for_columns(self, columns: Iterable[str]) -> TableRules:
        """Return a copy without the rules that reference a column outside `columns`."""
        available = set(columns)

        def filter_available(names: Iterable[str]) -> tuple[str, ...]:
            return tuple(name for name in names if name in available)

        return replace(
            self,
            required=filter_available(self.required),
            fills={name: self.fills[name] for name in filter_available(self.fills)},
            numbers=filter_available(self.numbers),
            codes=filter_available(self.codes),
            dates=filter_available(self.dates),
            names=filter_available(self.names),
            checks=tuple(
                check for check in self.checks if available.issuperset(check.columns)
            ),
        )


@dataclass(frozen=True)
class Settings:
    """Business rule configuration for a refresh.

    default_rate: the rate used when the exchange rates lack `target_currency`.
    price_range, discount_range, quantity_range: inclusive bounds for a valid order line, in dollars
        per unit, as a fraction, and in units. The price bounds also apply to the products table.
    order_window: the first and last valid order date, both at midnight.
    locality_field: the column on which customer and store must match for an order to be local.
    table_rules: rules for additional tables, or overrides for the standard ones.
    extra_checks: additional checks by table name, applied after that table's own checks.
    """

    target_currency: str = "EGP"
    default_rate: float = 1.0
    fallback_rates: Mapping[str, float] = field(default_factory=FALLBACK_RATES.copy)
    status_labels: Mapping[int, str] = field(default_factory=STATUS_LABELS.copy)
    price_range: tuple[float, float] = (0.01, 100_000.0)
    discount_range: tuple[float, float] = (0.0, 1.0)
    quantity_range: tuple[float, float] = (1, 1_000)
    order_window: tuple[date, date] = (date(2015, 1, 1), date(2020, 12, 31))
    day_formats: tuple[str, ...] = DATE_FORMATS
    locality_field: str = "state"
    table_rules: Mapping[str, TableRules] = field(default_factory=dict)
    extra_checks: Mapping[str, tuple[Check, ...]] = field(default_factory=dict)

    @property
    def last_year(self) -> int:
        """The year in which the order window ends."""
        return self.order_window[1].year

    def rules(self, dataset: str) -> TableRules:
        """Return the cleaning rules for a dataset, or empty rules if none are defined."""
        rules = {**self._standard_rules(), **self.table_rules}.get(
            dataset, TableRules()
        )
        return replace(
            rules, checks=(*rules.checks, *self.extra_checks.get(dataset, ()))
        )

    def in_currency(self, currency: str | None) -> Settings:
        """Return a copy with the target currency set to `currency`, if given."""
        return replace(self, target_currency=currency or self.target_currency)

    def with_check(self, dataset: str, check: Check) -> Settings:
        """Return a copy with an additional check registered for a dataset."""
        checks = (*self.extra_checks.get(dataset, ()), check)
        return replace(self, extra_checks={**self.extra_checks, dataset: checks})

    @classmethod
    def from_toml(cls, path: str | Path, defaults: Settings | None = None) -> Settings:
        """Load settings from a TOML file keyed by field name. Omitted fields use `defaults`."""
        values = _lists_to_tuples(tomllib.loads(Path(path).read_text(encoding="utf-8")))
        if "status_labels" in values:
            values["status_labels"] = {
                int(k): v for k, v in values["status_labels"].items()
            }
        values["extra_checks"] = {
            dataset: _parse_checks(entries)
            for dataset, entries in values.get("extra_checks", {}).items()
        }
        values["table_rules"] = {
            dataset: TableRules(
                **{**rules, "checks": _parse_checks(rules.get("checks", ()))}
            )
            for dataset, rules in values.get("table_rules", {}).items()
        }
        defaults = defaults or cls()
        for name in ("extra_checks", "table_rules"):
            values[name] = {**getattr(defaults, name), **values[name]}
        return replace(defaults, **values)

    def _standard_rules(self) -> dict[str, TableRules]:
        """Return the default cleaning rules for the ten retail datasets."""
        price_check = Check.between("bad_price", "list_price", *self.price_range)
        return {
            "orders": TableRules(
                required=(
                    "order_id",
                    "customer_id",
                    "order_date",
                    "store_id",
                    "staff_id",
                ),
                fills={"order_status": 1},
                numbers=("order_status", "extraction_date"),
                codes=("order_status",),
                dates=("order_date", "required_date", "shipped_date"),
                day_formats=self.day_formats,
                checks=(
                    Check.between("bad_date", "order_date", *self.order_window),
                    Check.one_of("bad_status", "order_status", self.status_labels),
                ),
            ),
            "order_items": TableRules(
                required=(
                    "order_id",
                    "item_id",
                    "product_id",
                    "quantity",
                    "list_price",
                ),
                fills={"discount": 0.0},
                numbers=("quantity", "list_price", "discount", "extraction_date"),
                checks=(
                    price_check,
                    Check.between("bad_discount", "discount", *self.discount_range),
                    Check.between("bad_quantity", "quantity", *self.quantity_range),
                ),
            ),
            "customers": TableRules(
                required=("customer_id", "email"),
                fills=dict.fromkeys(
                    ("phone", "street", "city", "state", "zip_code"), UNKNOWN
                ),
                names=("first_name", "last_name", "city", "state"),
            ),
            "products": TableRules(
                required=("product_id", "product_name", "list_price"),
                numbers=("list_price",),
                names=("product_name",),
                checks=(price_check,),
            ),
            "stores": TableRules(
                required=("store_id", "store_name"),
                fills=dict.fromkeys(("phone", "email", "zip_code"), UNKNOWN),
                names=("store_name", "city", "state"),
            ),
            "staffs": TableRules(
                required=("staff_id", "email"),
                fills=dict.fromkeys(("last_name", "phone"), UNKNOWN),
                names=("first_name", "last_name"),
            ),
            "brands": TableRules(
                required=("brand_id", "brand_name"), names=("brand_name",)
            ),
            "categories": TableRules(
                required=("category_id", "category_name"), names=("category_name",)
            ),
            "stocks": TableRules(required=("store_id", "product_id", "quantity")),
            "exchange_rates": TableRules(required=("currency_code", "rate_to_usd")),
        }


def _parse_checks(entries: Iterable[Mapping[str, Any]]) -> tuple[Check, ...]:
    return tuple(Check(**entry) for entry in entries)


def _lists_to_tuples(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    if isinstance(value, list):
        return tuple(_lists_to_tuples(item) for item in value)
    return value


DEFAULT_SETTINGS = Settings()
