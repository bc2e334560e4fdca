"""Helpers for building small DataFrames and inspecting results."""

from collections import Counter
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CLEANED_LINES_SCHEMA = """
    order_id long, item_id long, product_id long,
    quantity double, list_price double, discount double
"""


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it does not start Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    dtype="string",
) -> list:
    """Apply a column function to each value and return the results."""
    input_df = create_df(spark, f"value {dtype}", [(value,) for value in values])
    return [row[0] for row in input_df.select(function(F.col("value"))).collect()]


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(collect_tuples(rows) if isinstance(rows, DataFrame) else rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
