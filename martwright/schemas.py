"""Source table schemas and lineage columns.

Measures and dates are declared as strings: cleaning has to distinguish missing values from
unparseable ones, and that distinction is lost once a reader has cast them.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A row's position in its source file. In tables that have it, the "first" row has the lowest value.
ROW_NO = "row_no"

# When and from where a row was extracted.
LINEAGE_COLUMNS = ("extraction_timestamp", "data_source")

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMAS = {
    "orders": _build_schema(
        order_id=_LONG,
        customer_id=_LONG,
        order_status=_TEXT,
        order_date=_TEXT,
        required_date=_TEXT,
        shipped_date=_TEXT,
        store_id=_LONG,
        staff_id=_LONG,
        extraction_date=_TEXT,
        row_no=_LONG,
    ),
    "order_items": _build_schema(
        order_id=_LONG,
        item_id=_LONG,
        product_id=_LONG,
        quantity=_TEXT,
        list_price=_TEXT,
        discount=_TEXT,
        extraction_date=_TEXT,
    ),
    "customers": _build_schema(
        customer_id=_LONG,
        first_name=_TEXT,
        last_name=_TEXT,
        phone=_TEXT,
        email=_TEXT,
        street=_TEXT,
        city=_TEXT,
        state=_TEXT,
        zip_code=_TEXT,
        row_no=_LONG,
    ),
    "products": _build_schema(
        product_id=_LONG,
        product_name=_TEXT,
        brand_id=_LONG,
        category_id=_LONG,
        model_year=_INT,
        list_price=_TEXT,
        row_no=_LONG,
    ),
    "stores": _build_schema(
        store_id=_LONG,
        store_name=_TEXT,
        phone=_TEXT,
        email=_TEXT,
        street=_TEXT,
        city=_TEXT,
        state=_TEXT,
        zip_code=_TEXT,
        row_no=_LONG,
    ),
    "staffs": _build_schema(
        staff_id=_LONG,
        first_name=_TEXT,
        last_name=_TEXT,
        email=_TEXT,
        phone=_TEXT,
        active=_INT,
        store_id=_LONG,
        manager_id=_LONG,
        row_no=_LONG,
    ),
    "brands": _build_schema(brand_id=_LONG, brand_name=_TEXT, row_no=_LONG),
    "categories": _build_schema(category_id=_LONG, category_name=_TEXT, row_no=_LONG),
    "stocks": _build_schema(store_id=_LONG, product_id=_LONG, quantity=_LONG),
}

# Schema of the product list records landed in the data lake.
PRODUCT_RECORD_SCHEMA = _build_schema(
    product_id=_LONG,
    product_name=_TEXT,
    brand_id=_LONG,
    category_id=_LONG,
    model_year=_INT,
    list_price=DoubleType(),
)

# Schema of the exchange-rate API response log.
RATE_PAYLOAD_SCHEMA = _build_schema(
    fetch_id=_LONG, fetched_at=TimestampNTZType(), http_status=_INT, body=_TEXT
)

# Datasets in a refresh: the raw tables and the exchange rates from the latest API call.
DATASETS = (*RAW_SCHEMAS, "exchange_rates")
