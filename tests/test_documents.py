"""Test CSV and JSON ingestion against reference results from Python's `csv` and `json` modules."""

import csv
import io
import json
import math
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from martwright import RawFolder, Retail
from martwright.functions.parsing import CSV_NULL_TOKENS, NULL_TOKENS
from martwright.queries import analytics, cleaning, mart, sources
from martwright.schemas import PRODUCT_RECORD_SCHEMA
from martwright.sources.documents import parse_csv_documents, parse_json
from martwright.sources.lake import parse_product_records
from tests.helpers import (
    to_multiset,
    evaluate_column_function,
    create_df,
    collect_tuples,
    get_physical_plan,
)


@pytest.fixture(params=["odd_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_lake_files(folder, suffix):
    files = pq.read_table(f"{folder}/lake_files.parquet").to_pylist()
    return [file for file in files if file["path"].endswith(suffix) and file["content"]]


def number(text):
    if text is None or not re.fullmatch(r" *[-+0-9.eE]+ *", text):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def parse_integer(text, bits):
    value = number(text)
    is_valid = value is not None and value % 1 == 0 and abs(value) < 2 ** (bits - 1)
    return int(value) if is_valid else None


def parse_product(record, null_tokens):
    get_field = {
        k: str(v) for k, v in record.items() if v is not None and v not in null_tokens
    }.get
    return (
        parse_integer(get_field("product_id"), 64),
        get_field("product_name"),
        parse_integer(get_field("brand_id"), 64),
        parse_integer(get_field("category_id"), 64),
        parse_integer(get_field("model_year"), 32),
        number(get_field("list_price")),
    )


def parse_csv_rows(file):
    lines = io.StringIO(file["content"].removeprefix("\ufeff"), newline="")
    return [record for record in csv.reader(lines) if record]


def read_csv_products(folder):
    for file in read_lake_files(folder, ".csv"):
        header, *records = parse_csv_rows(file)
        for position, record in enumerate(records, 1):
            fields = dict(zip(header, record, strict=False))
            yield file["file_id"], position, *parse_product(fields, CSV_NULL_TOKENS)


def read_json_products(folder):
    for file in read_lake_files(folder, ".json"):
        try:
            document = json.loads(file["content"])
        except json.JSONDecodeError:
            continue
        if isinstance(document, list):
            records = dict(enumerate(document))
        else:
            records = {}
            for column, cells in document.items():
                for row_index, value in cells.items():
                    records.setdefault(int(row_index), {})[column] = value
        for position, record in records.items():
            yield file["file_id"], position + 1, *parse_product(record, NULL_TOKENS)


def test_read_csv_files(spark, folder):
    assert to_multiset(sources.read_csv_files(spark, folder)) == to_multiset(
        read_csv_products(folder)
    )


def test_read_json_files(spark, folder):
    assert to_multiset(sources.read_json_files(spark, folder)) == to_multiset(
        read_json_products(folder)
    )


def test_infer_csv_schema(spark, folder):
    def infer_type(values):
        if not values or None in map(number, values):
            return "string"
        is_bigint = (
            re.fullmatch(r" *[-+]?\d+ *", v) and abs(int(v)) < 2**63 for v in values
        )
        return "bigint" if all(is_bigint) else "double"

    expected = []
    for file in read_lake_files(folder, ".csv"):
        header, *records = parse_csv_rows(file)
        for index, name in enumerate(header):
            values = [
                r[index]
                for r in records
                if index < len(r) and r[index] not in CSV_NULL_TOKENS
            ]
            expected.append(
                (file["file_id"], index + 1, name, infer_type(values), len(values))
            )
    assert to_multiset(sources.infer_csv_schema(spark, folder)) == to_multiset(expected)


def test_merge_matches_sequential_upserts(spark, folder):
    expected = {}
    for *values, _ in sorted(
        collect_tuples(cleaning.clean_products(spark, folder)), key=lambda row: row[-1]
    ):
        expected.setdefault(values[0], (*values, None, "kept"))
    existing_ids = set(expected)
    landed_at = {
        file["file_id"]: file["landed_at"] for file in read_lake_files(folder, "")
    }
    records = sorted(
        [*read_csv_products(folder), *read_json_products(folder)],
        key=lambda r: (landed_at[r[0]], r[:2]),
    )
    for file_id, _, product_id, name, *attributes, price in records:
        if None not in (product_id, name, price) and 0.01 <= price <= 100_000:
            merge_action = "updated" if product_id in existing_ids else "inserted"
            expected[product_id] = (
                product_id,
                name.strip().title(),
                *attributes,
                price,
                file_id,
                merge_action,
            )
    assert to_multiset(mart.merge_product_files(spark, folder)) == to_multiset(
        expected.values()
    )


def read_valid_records(folder):
    records = [*read_csv_products(folder), *read_json_products(folder)]
    return [
        r for r in records if None not in (*r[2:4], r[-1]) and 0.01 <= r[-1] <= 100_000
    ]


def test_audit_counts_total_and_valid_records_per_file(spark, sample_folder):
    record_counts = Counter(
        r[0]
        for r in [*read_csv_products(sample_folder), *read_json_products(sample_folder)]
    )
    valid_counts = Counter(record[0] for record in read_valid_records(sample_folder))
    audit = collect_tuples(sources.audit_lake_files(spark, sample_folder))
    assert len(audit) == RawFolder(spark, sample_folder).lake_files().count()
    assert all(
        counts == [record_counts[file_id], valid_counts[file_id]]
        for file_id, _, _, *counts in audit
    )


def test_catalog_prices_match_point_in_time_lookup(spark, sample_folder):
    retail = Retail(spark, sample_folder)
    landed_at = {
        file["file_id"]: file["landed_at"]
        for file in read_lake_files(sample_folder, "")
    }
    price_history = defaultdict(list)
    for product_id, price in collect_tuples(
        retail.product_names.select("product_id", "list_price")
    ):
        price_history[product_id].append((date.min, price))
    for record in sorted(
        read_valid_records(sample_folder), key=lambda r: (landed_at[r[0]], r[:2])
    ):
        price_history[record[2]].append((landed_at[record[0]].date(), record[-1]))

    totals = Counter()
    for line in retail.sales.dropna(subset="date_id").collect():
        order_date, sale_price = (
            date.fromisoformat(str(line.date_id)),
            line.list_price_usd,
        )
        for price in [
            price
            for valid_from, price in price_history[line.product_id]
            if valid_from <= order_date
        ][-1:]:
            amounts = line.final_price_usd, price * line.quantity * (1 - line.discount)
            metrics = [
                1,
                sale_price < price,
                sale_price > price,
                *(round(x * 100) for x in amounts),
            ]
            totals[line.product_id, order_date.year] += np.array(metrics)
    assert to_multiset(
        analytics.sales_at_catalog_prices(spark, sample_folder)
    ) == to_multiset(
        (*key, *total / [1, 1, 1, 100, 100]) for key, total in totals.items()
    )


def test_filter_does_not_duplicate_parsing_expressions(spark, odd_folder):
    records = parse_product_records(RawFolder(spark, odd_folder).lake_files())
    filtered = records.filter("list_price BETWEEN 1 AND 2 AND product_id IS NOT NULL")
    assert get_physical_plan(filtered).count("regexp_") == get_physical_plan(
        records
    ).count("regexp_")


def test_csv_parser_tolerates_long_fields_and_unclosed_quotes(spark):
    # Synthetic documents that stress the CSV parser; the second has an unclosed quote.
    name = 'a "quoted", long\nname ' * 20_000
    escaped = name.replace('"', '""')
    documents = [(1, f'product_name\n"{escaped}"'), (2, f'product_name\n"{escaped}')]
    rows = parse_csv_documents(
        create_df(spark, "file_id long, content string", documents),
        PRODUCT_RECORD_SCHEMA,
    ).collect()
    assert [row.product_name for row in rows if row.file_id == 1] == [name]


def test_parse_json_returns_null_for_malformed_input(spark):
    # Synthetic invalid documents, including valid JSON followed by trailing content.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1',
        '{"a": 1,}',
        '{"a": 1},"b":{}',
        '{"a": 1}},"parts":{"b":{}',
        "{'a': 1}",
        '[{"a": 1}]',
        "",
        None,
    ]
    parsed = evaluate_column_function(
        spark,
        lambda text: parse_json(text, "map<string, int>"),
        [' {"a": 1}\n', *malformed],
    )
    assert parsed == [{"a": 1}] + [None] * len(malformed)
