"""Random raw rows with low-cardinality IDs and values to produce many conflicts, ties and cycles.

All names and contact details are synthetic.
"""

import random
from datetime import datetime

import pyarrow as pa

ROW_COUNTS = {
    "raw_orders": 220,
    "raw_order_items": 700,
    "raw_customers": 150,
    "raw_products": 50,
    "raw_staffs": 40,
    "raw_stocks": 90,
    "raw_stores": 9,
    "raw_brands": 20,
    "raw_categories": 8,
}

_ID_RANGES = {
    "order_id": 150,
    "customer_id": 40,
    "product_id": 25,
    "staff_id": 20,
    "manager_id": 22,
}

_VALUES_BY_COLUMN = {
    "extraction_date": ["1546300800", "1546300799.9999996", "1.5e9", "9.2e9", "16e11"],
    "order_status": ["1", "2", "3", "4", "4.0", "5"],
    "quantity": ["1", "1.0", "2", "2.5"],
    "list_price": ["10", "1e1", "0.125", "20"],
    "discount": ["0", "0.5", ".5", "1"],
    "email": [f"{user}@{host}.example " for user in "aAbcdefghijk" for host in "xyz"],
    "phone": [f"555-01{number:02}" for number in range(40)],
}
_NAMES = [
    "ann",
    " ANN",
    "bo-b",
    "é'a",
    "z\U0001f600",
    "z\uffee",
    'a\\"b',
    "q,\n",
    *"cdefghijklmn",
]
_DIRTY_VALUES = [None, "NULL", "n/a", "", "NA", " ", "x", "1e400", "-0"]


def make_table_with_duplicates(table_name: str, schema: pa.Schema) -> pa.Table:
    """Generate a raw table with many exact duplicates and near-duplicates differing in one column."""
    rng, rows = random.Random(table_name), []
    for row_no in range(ROW_COUNTS[table_name]):
        row = {field.name: _random_value(rng, field) for field in schema}
        if rows and rng.random() < 0.3:
            changed_column = rng.choice(schema.names)
            row = {**rng.choice(rows), changed_column: row[changed_column]}
        rows += [{**row, "row_no": row_no}] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, schema)


def _random_value(rng: random.Random, field: pa.Field) -> int | str | None:
    is_dirty = rng.random() < 0.05
    if pa.types.is_integer(field.type):
        return None if is_dirty else rng.randrange(-1, _ID_RANGES.get(field.name, 5))
    if is_dirty:
        return rng.choice(_DIRTY_VALUES)
    if field.name in ("order_date", "required_date", "shipped_date"):
        date_parts = (
            [2015, 2016, 2018, 2019, 2020],
            [1, 3, 12],
            [1, 2, 13, 30, 31],
            [0, 0, 2, 23],
        )
        date_format = rng.choice(["%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y "])
        return datetime(*map(rng.choice, date_parts)).strftime(date_format)
    return rng.choice(_VALUES_BY_COLUMN.get(field.name, _NAMES))
