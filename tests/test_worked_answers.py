"""Test queries against hand-calculated results on a small synthetic retail dataset.

The orders span a year boundary. One has a ship date before its order date, one has two versions,
one references an unknown store, and one order line has no matching order.
"""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from martwright import SalesHistory, cli
from martwright.queries import analytics, cleaning, reports, sources
from martwright.schemas import RATE_PAYLOAD_SCHEMA, RAW_SCHEMAS
from martwright.settings import FALLBACK_RATES
from tests.helpers import to_multiset, collect_tuples

DEC_30 = date(2018, 12, 30)
DEC_31 = date(2018, 12, 31)
JAN_1, JAN_2 = date(2019, 1, 1), date(2019, 1, 2)

SOURCE_ROWS = {
    "orders": [
        (1, 1, "4", "2018-12-30", "2018-12-31", "2019-01-02", 1, 1, "100", 1),
        (2, 2, "4", "2018-12-31", "2019-01-03", "2018-12-29", 1, 1, "100", 2),
        (3, 1, "1", "2019-01-02", "2019-01-03", "NULL", 1, 1, "100", 3),
        (3, 1, "4", "2019-01-02", "2019-01-03", "2019-01-03", 1, 1, "200", 4),
        (4, 3, "3", "2019-01-02", "2019-01-05", None, 9, 2, "100", 5),
        (5, 3, "2", "2019-01-02", None, None, 2, 2, "100", 6),
        (7, 1, "4", "2023-05-06", "2023-05-08", "2023-05-07", 1, 1, "100", 7),
    ],
    "order_items": [
        (1, 1, 1, "2", "10", "0", "100"),
        (1, 2, 2, "1", "20", "0", "100"),
        (2, 1, 3, "1", "30", "0", "100"),
        (3, 1, 1, "3", "12", "0.5", "100"),
        (3, 1, 1, "3.0", "12", "0.5", "100"),
        (4, 1, 1, "1", "30", "N/A", "100"),
        (7, 1, 2, "1", "5", "0", "100"),
    ],
    "customers": [
        (1, "Ada", "Ek", "1", "a@shop.example", "1 Elm", "Ayr", "WA", "1", 1),
        (2, "Bo", "Li", "2", "no address", "2 Elm", "Rye", "OR", "2", 2),
        (3, "Cy", "Oz", "3", "c@shop.example", "3 Elm", "Ayr", "wa", "3", 3),
        (3, "Cy", "Oz", "3", "c@shop.example", "3 Elm", "Rye", "wa", "3", 4),
    ],
    "products": [(1, "Bell", 1, 1, 2018, "10", 1), (2, "Axle", 1, None, 2018, "20", 2)],
    "stores": [
        (1, "North", "1", "n@shop.example", "1 Oak", "Ayr", "WA", "1", 1),
        (2, "South", "2", "s@shop.example", "2 Oak", "Rye", "OR", "2", 2),
    ],
    "staffs": [
        (1, "Di", "Ma", "d@shop.example", "1", 1, 1, None, 1),
        (2, "Ed", "Ng", "e@shop.example", "2", 1, 2, 1, 2),
    ],
    "brands": [(1, "Acme", 1)],
    "categories": [(1, "Parts", 1)],
    "stocks": [(2, 1, 4), (2, 2, 5_000), (8, 1, 50), (1, 2, 0), (1, 3, 2)],
}
# The last three response bodies and three of the lake files are intentionally malformed.
RATE_CALLS = [
    (1, datetime(2018, 12, 31, 23), 200, '{"conversion_rates": {"EGP": 2}}'),
    (2, datetime(2019, 1, 3), 200, '{"conversion_rates": {"EGP": 4}}'),
    (3, datetime(2019, 1, 1), 200, '{"conversion_rates": {"EGP": NaN, "USD": 1}}'),
    (
        4,
        datetime(2019, 1, 1),
        200,
        '{"conversion_rates": {"EGP": 7}, "age": -Infinity}',
    ),
    (5, datetime(2019, 1, 1), 200, '{"conversion_rates": {"EGP": 7}},"x":1'),
]
PRICE_LIST = "product_id,product_name,list_price\n1,Bell,12\n2,,5\n"
LAKE_FILES = [
    (1, "a/list.csv", datetime(2019, 1, 2, 23), PRICE_LIST),
    (2, "b/list.csv", datetime(2019, 1, 3), PRICE_LIST.replace("12", "99")),
    (3, "list.json", datetime(2019, 1, 1), '[{"product_id": 1, "product_name": NaN}]'),
    (4, "more.json", datetime(2019, 1, 1), '[{"product_id": 1}],"x":1'),
    (5, "open.csv", datetime(2019, 1, 1), 'product_id,product_name\n1,"Be\n2,Axle\n'),
    (6, "none.csv", datetime(2019, 1, 1), "﻿\r\n"),
    (7, "list.CSV", datetime(2019, 1, 1), PRICE_LIST),
]

EXPECTED_RESULTS = {
    analytics.customer_value: [
        (1, DEC_30, JAN_2, 0, 2, 58, 1, 1),
        (2, DEC_31, DEC_31, 2, 1, 30, 2, 4),
        (3, JAN_2, JAN_2, 0, 1, 30, 3, 7),
    ],
    analytics.cohort_retention: [
        (date(2018, 12, 1), 0, 2, 2, 100, 70),
        (date(2018, 12, 1), 1, 2, 1, 50, 18),
        (JAN_1, 0, 1, 1, 100, 30),
    ],
    analytics.rolling_store_revenue: [
        (1, DEC_30, 40, 40, 40, 40),
        (1, DEC_31, 30, 70, 70, 70),
        (1, JAN_2, 18, 88, 88, 18),
        (9, JAN_2, 30, 30, 30, 30),
    ],
    analytics.top_products_per_store: [
        (1, 2018, 1, 3, None, 30, 3000 / 70),
        (1, 2018, 2, 1, "Bell", 20, 2000 / 70),
        (1, 2018, 3, 2, "Axle", 20, 2000 / 70),
        (1, 2019, 1, 1, "Bell", 18, 100),
        (9, 2019, 1, 1, "Bell", 30, 100),
    ],
    analytics.revenue_bridge: [(2019, 70, 0, -50, 20, 8, 48)],
    analytics.revenue_at_order_date_rates: [
        (20181230, None, 48.65, 40, 1946),
        (20181231, 1, 2, 30, 60),
        (20190102, 1, 2, 48, 96),
    ],
    analytics.revenue_by_currency: [
        (code, year, rate, code == "EGP", revenue_usd * rate)
        for code, rate in (
            dict.fromkeys(analytics.REPORT_CURRENCIES, 1) | {"EGP": 4}
        ).items()
        for year, revenue_usd in ((2018, 70), (2019, 48))
    ],
    analytics.sales_at_catalog_prices: [
        (1, 2018, 1, 0, 0, 20, 20),
        (2, 2018, 1, 0, 0, 20, 20),
        (1, 2019, 2, 0, 1, 48, 30),
    ],
    analytics.shipping_times: [(1, 2018, 1, 3, 3, 100), (1, 2019, 1, 1, 1, 0)],
    analytics.open_order_backlog: [
        *[(1, DEC_30, 1, 0), (1, DEC_31, 1, 0), (1, JAN_1, 1, 1), (1, JAN_2, 1, 0)],
        *[(2, DEC_30, 0, 0), (2, DEC_31, 0, 0), (2, JAN_1, 0, 0), (2, JAN_2, 1, 0)],
    ],
    analytics.stock_cover: [
        (1, 1, 0, 5, 0, "out"),
        (1, 2, 0, 1, 0, "out"),
        (9, 1, 0, 1, 0, "out"),
        (1, 3, 2, 1, 180, "selling"),
        (2, 1, 4, 0, None, "idle"),
        (2, 2, 5_000, 0, None, "idle"),
        (8, 1, 50, 0, None, "idle"),
    ],
    analytics.stock_transfers: [(1, 2, 1, 4)],
    reports.delivery_by_store: [("North", 1, 1, 2), ("South", 0, 0, 1)],
    reports.customer_states: [("WA", 2, 1), ("OR", 1, 2)],
    reports.headline_kpis: [(123, 5, 6, 20, 1, 7)],
    reports.late_and_local_rates: [(6, 1, 3, 100 / 6, 50)],
    reports.orphan_keys: [
        ("order_id", 0, 1, 1, 5),
        ("customer_id", 1, 0, 0, 0),
        ("product_id", 0, 1, 1, 30),
        ("store_id", 1, 1, 1, 30),
        ("staff_id", 1, 0, 0, 0),
    ],
    reports.key_conflicts: [
        ("orders", 3, 2, 3, "extraction_date,order_status,shipped_date"),
        ("customers", 3, 2, 3, "city"),
    ],
    reports.stale_order_states: [
        ("Pending", "Not Shipped", "Completed", "On-Time", 1, 18)
    ],
    sources.lake_catalog: [
        ("list", 3, "list.json", "json", 2),
        ("more", 4, "more.json", "json", 0),
        ("open", 5, "open.csv", "csv", 0),
        ("none", 6, "none.csv", "csv", 0),
    ],
    sources.read_json_files: [],
    sources.rate_history: [
        (*RATE_CALLS[0][:2], "EGP", 2, False),
        (*RATE_CALLS[1][:2], "EGP", 4, False),
        *[
            (*call[:2], *rate, True)
            for call in RATE_CALLS[2:]
            for rate in FALLBACK_RATES.items()
        ],
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("shop")
    file_fields = {
        "file_id": "int64",
        "path": "utf8",
        "landed_at": "timestamp[us]",
        "content": "utf8",
    }
    tables = {
        f"raw_{n}": (rows, to_arrow_schema(RAW_SCHEMAS[n]))
        for n, rows in SOURCE_ROWS.items()
    }
    tables["rate_payloads"] = RATE_CALLS, to_arrow_schema(RATE_PAYLOAD_SCHEMA)
    tables["lake_files"] = LAKE_FILES, pa.schema(file_fields)
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.table(list(zip(*rows)), schema=schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_matches_hand_calculated_result(spark, shop, query):
    assert to_multiset(query(spark, shop)) == to_multiset(EXPECTED_RESULTS[query])


def test_cube_distinguishes_null_groups_from_totals(spark, shop):
    assert to_multiset(
        analytics.sales_cube(spark, shop).where("grouping_level IN (3, 6, 7)")
    ) == to_multiset(
        [
            (3, 2018, None, None, 3, 2, 4, 70),
            (3, 2019, None, None, 2, 2, 4, 48),
            (3, None, None, None, 1, 1, 1, 5),
            (6, None, None, "Parts", 3, 3, 6, 68),
            (6, None, None, None, 3, 3, 3, 55),
            (7, None, None, None, 6, 5, 9, 123),
        ]
    )


def test_quality_profile_distinguishes_nulls_from_null_placeholders(spark, shop):
    assert to_multiset(
        cleaning.column_quality_profile(spark, shop).where("missing_pct > 0")
    ) == to_multiset(
        [
            ("orders", "required_date", 7, 1, 0, 100 / 7),
            ("orders", "shipped_date", 7, 2, 1, 300 / 7),
            ("order_items", "discount", 7, 0, 1, 100 / 7),
            ("products", "category_id", 2, 1, 0, 50),
            ("staffs", "manager_id", 2, 1, 0, 50),
        ]
    )


def test_audit_reports_all_files_and_quarantines_corrupt_files(spark, shop, tmp_path):
    audit_df = sources.audit_lake_files(spark, shop, str(tmp_path)).drop("path")
    rejections = [(3, "malformed"), (4, "malformed"), (5, "malformed"), (6, "empty")]
    assert sorted(collect_tuples(audit_df)) == [
        (1, "readable", 2, 1),
        (2, "readable", 2, 1),
        *[(*rejection, 0, 0) for rejection in rejections],
        (7, "unsupported", 0, 0),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/lake_files_rejected")
    assert to_multiset(quarantined_df) == to_multiset(
        (*LAKE_FILES[file_id - 1], reason) for file_id, reason in rejections
    )


def test_cli_settings_apply_to_single_query(spark, shop, tmp_path):
    (tmp_path / "rules.toml").write_text("order_window = [2019-01-01, 2024-12-31]")
    options = (
        f"{shop} --settings {tmp_path}/rules.toml --currency EUR --output {tmp_path}"
    )
    for name in ("monthly_sales", "line_total_local"):
        cli.main(f"query {name} {options}/{name}".split())
    monthly_sales_df = spark.read.parquet(f"{tmp_path}/monthly_sales")
    assert to_multiset(monthly_sales_df) == to_multiset(
        [(JAN_1, 48), (date(2023, 5, 1), 5)]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/line_total_local").columns[-1]
        == "final_price_eur"
    )


def test_backfill_overwrites_date_range_without_rewriting_other_months(
    spark, shop, tmp_path
):
    (tmp_path / "rules.toml").write_text("price_range = [0.01, 25.0]")
    command = f"history {shop} --output {tmp_path}/facts"
    cli.main(command.split())
    cli.main(
        f"{command} --settings {tmp_path}/rules.toml --days 2018-12-31 2018-12-31".split()
    )
    fact_df = (
        SalesHistory(spark, f"{tmp_path}/facts")
        .read()
        .select("date_id", "final_price_usd")
    )
    assert to_multiset(fact_df) == to_multiset(
        [(20181230, 20)] * 2 + [(20190102, 18), (20190102, 30), (None, 5)]
    )
    written_partitions = sorted(
        path.name for path in tmp_path.glob("facts/data/*/bucket=*")
    )
    assert written_partitions == [
        "bucket=0",
        "bucket=201812",
        "bucket=201812",
        "bucket=201901",
    ]
