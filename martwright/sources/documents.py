"""Parsers for entire CSV and JSON documents stored in a `content` column.

Spark's file readers cannot read these, because every document has its own header or layout. They
are split by built-in expressions inside the scan. The other columns of a document, such as its
`file_id`, are propagated to each output row; together they must uniquely identify the document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.columns import named
from martwright.functions.parsing import (
    CSV_NULL_TOKENS,
    NULL_TOKENS,
    null_if_missing,
    to_integer,
    to_number,
    to_type,
)
from martwright.operators.relational import with_expensive_columns

JSON_COLUMNS_TYPE = "map<string, map<string, string>>"

_CSV_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD = rf"({_CSV_FIELD}(?:,{_CSV_FIELD})*+)(?:\r?\n|\z)"


def parse_json(text: Column, sql_type: str) -> Column:
    """Parse text as `sql_type`, returning null unless it is exactly one well-formed JSON value.

    `from_json` stops after the first value and returns partial results on error. To detect this,
    the text is wrapped between two sentinel keys set to its own hash, so it cannot forge them.
    Exactly those two keys come back only if parsing did not end early and no keys were injected.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"parts":{"'),
        sentinel,
        F.lit('":'),
        text,
        F.lit(',"'),
        sentinel,
        F.lit('":null}}'),
    )
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "damage",
    }

    def extract_value(parsed: Column) -> Column:
        is_valid = parsed.damage.isNull() & (
            F.map_keys(parsed.parts) == F.array(sentinel, sentinel)
        )
        return F.when(is_valid, F.get(F.map_values(parsed.parts), 0))

    parsed = F.from_json(
        wrapped, f"parts map<string, {sql_type}>, damage string", options
    )
    return F.transform(F.array(parsed), extract_value)[0]


def has_unclosed_quote(text: Column) -> Column:
    """Check whether CSV text ends inside an unterminated quoted field."""
    field = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
    return text.contains('"') & text.rlike(
        rf'\A\ufeff*+(?:{field}[,\n])*+"(?:[^"]++|"")*+\z'
    )


def infer_type(text: Column) -> Column:
    """Aggregate to the narrowest of `bigint`, `double` and `string` that fits all non-null text."""
    value_count = F.count(text)
    return (
        F.when(value_count == 0, "string")
        .when(F.count(to_integer(text)) == value_count, "bigint")
        .when(F.count(to_number(text)) == value_count, "double")
        .otherwise("string")
    )


def parse_csv_documents(documents: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per CSV record, numbered by `record_no`, applying `schema` by header name."""
    keys = _keys(documents)
    names = schema.fieldNames()
    positions = F.array(
        *[F.array_position("header", name).cast("int") - 1 for name in names]
    )
    fields_df = (
        _split_csv_records(documents)
        .withColumn("positions", positions)
        .select(
            *keys,
            "positions",
            F.posexplode_outer("records").alias("record_no", "record"),
        )
        .filter("record_no > 0")
        .withColumn("fields", _split_csv_fields(F.col("record")))
    )
    raw_cols = [
        _unquote(F.get("fields", F.col("positions")[index])).alias(name)
        for index, name in enumerate(names)
    ]
    return _cast_to_schema(
        fields_df.select(*keys, "record_no", *raw_cols), schema, CSV_NULL_TOKENS
    )


def infer_csv_column_types(documents: DataFrame) -> DataFrame:
    """Return the name, inferred type and non-null count of each column in each CSV document."""
    keys = _keys(documents)
    records_df = _split_csv_records(documents).select(
        *keys, F.posexplode_outer("records").alias("record_no", "record")
    )
    cells_df = records_df.select(
        *keys,
        "record_no",
        F.posexplode(_split_csv_fields(F.col("record"))).alias("position", "text"),
    ).withColumn("text", _unquote(F.col("text")))
    is_header = F.col("record_no") == 0
    text = F.col("text")
    return (
        cells_df.withColumn(
            "value", F.when(~is_header, null_if_missing(text, CSV_NULL_TOKENS))
        )
        .groupBy(*keys, (F.col("position") + 1).alias("column_no"))
        .agg(
            F.max(F.when(is_header, text)).alias("column_name"),
            infer_type(F.col("value")).alias("inferred_type"),
            F.count("value").alias("value_count"),
        )
        .filter(F.isnotnull("column_name"))
    )


def parse_json_documents(documents: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per JSON record, numbered by `record_no`, applying `schema` by field name.

    A document is an array of records, or a column-oriented object: `{"id": {"0": 7, "1": 9}}`.
    """
    keys = _keys(documents)
    names = schema.fieldNames()
    is_array = F.col("content").rlike(r"\A\s*\[")
    fields_ddl = ", ".join(f"`{name}`: string" for name in names)
    records = parse_json(F.col("content"), f"array<struct<{fields_ddl}>>")
    records_df = (
        documents.filter(is_array)
        .select(*keys, F.posexplode(records).alias("_label", "record"))
        .select(*keys, F.col("_label").cast("string"), "record.*")
    )
    pivoted_df = _cells_to_rows(parse_json_cells(documents.filter(~is_array)), names)
    record_no = F.try_add(F.col("_label").try_cast("int"), F.lit(1)).alias("record_no")
    raw_df = records_df.unionByName(pivoted_df).select(
        *keys, record_no, *map(named, names)
    )
    return _cast_to_schema(raw_df, schema, NULL_TOKENS)


def parse_json_cells(
    documents: DataFrame, on_malformed: Column | None = None
) -> DataFrame:
    """Explode column-oriented JSON documents into one (`column`, `_label`, `text`) row per cell.

    A malformed document produces no rows, unless `on_malformed` raises an error.
    """
    keys = _keys(documents)
    parsed = F.coalesce(
        parse_json(F.col("content"), JSON_COLUMNS_TYPE), F.lit(on_malformed)
    )
    columns_df = documents.select(
        *keys, F.posexplode(parsed).alias("column_no", "column", "cells")
    )
    cells = F.posexplode("cells").alias("cell_no", "_label", "text")
    return columns_df.select(*keys, "column_no", "column", cells)


def _cells_to_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pivot `parse_json_cells` output to one row per `_label`, keeping the last duplicate cell."""
    keys = [
        name
        for name in df.columns
        if name not in ("column_no", "column", "cell_no", "text")
    ]
    position = F.struct("column_no", "cell_no")
    aggregations = [
        F.max_by("text", F.when(F.col("column") == name, position)).alias(name)
        for name in columns
    ]
    return df.groupBy(*keys).agg(*aggregations)


def _keys(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name != "content"]


def _split_csv_records(documents: DataFrame) -> DataFrame:
    text = F.regexp_replace("content", "\\A\ufeff+", "")
    records = F.array_remove(F.regexp_extract_all(text, F.lit(_CSV_RECORD), 1), "")
    header = F.transform(_split_csv_fields(F.get("records", 0)), _unquote)
    return documents.withColumn("records", records).withColumn("header", header)


def _split_csv_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _cast_to_schema(
    raw_df: DataFrame, schema: StructType, null_tokens: tuple[str, ...]
) -> DataFrame:
    cleaned_cols = {
        name: null_if_missing(named(name), null_tokens) for name in schema.fieldNames()
    }
    typed_cols = {
        field.name: to_type(named(field.name), field.dataType) for field in schema
    }
    return with_expensive_columns(raw_df.withColumns(cleaned_cols), typed_cols)
