"""Read a table from a CSV, JSON or Parquet file, or from a folder of such files.

Tables use their declared schema, or inferred types if there is none. If the declared schema has
`row_no` and the files do not, rows are numbered in file order. This requires writing a copy to
the shared folder, so large extracts should include their own `row_no`.
"""

from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martwright.functions.columns import all_of, named
from martwright.functions.parsing import CSV_NULL_TOKENS, to_type
from martwright.operators.cleaning import normalize_missing
from martwright.operators.relational import number_rows, union_with_labels
from martwright.schemas import ROW_NO
from martwright.sources import large_json
from martwright.sources.documents import (
    JSON_COLUMNS_TYPE,
    has_unclosed_quote,
    parse_json_cells,
    infer_type,
    parse_json,
)
from martwright.storage import Storage, escape_glob
from martwright.workspace import materialize, new_folder_path

# RFC 4180: a header, quotes escaped by doubling, line breaks inside quotes, no trimming.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_JSON_RECORD_TYPE = "map<string, string>"

# JSON files above this size are never loaded into a single row, even if they have no line breaks.
_WHOLE_JSON_BYTES = 2 * 2**20


class CorruptFileError(ValueError):
    """Raised when a file cannot be fully parsed."""


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet, casting columns whose stored type differs from the declared type."""
    df = spark.read.parquet(
        escape_glob(_ensure_visible_path(spark, path)), mergeSchema=True
    )
    if _lacks_row_numbers(df.columns, schema):
        df = number_rows(df, _split(), ROW_NO)
    return conform_to_schema(df, schema) if schema else df


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV, treating `CSV_NULL_TOKENS` as null. Column names come from each file's header.

    An initial scan detects files with multiline values. Each of those is read by a single task,
    while all other files are splittable. An unclosed quote raises an error.
    """
    path = _ensure_visible_path(spark, path)
    parts = []
    for (_, multi_line, corrupt_file), files in _group_files(
        _detect_csv_layouts(_read_lines(spark, path)), path
    ):
        if corrupt_file:
            raise CorruptFileError(
                f"{unquote(corrupt_file)} has a quote that never closes"
            )
        header_df = (
            _create_reader(spark, path)
            .options(**CSV_OPTIONS)
            .csv(files, multiLine=False)
        )
        # An unescaped quote can only consume subsequent records in multiline mode.
        quote_handling = "RAISE_ERROR" if multi_line else "STOP_AT_DELIMITER"
        reader = _create_reader(spark, path).options(
            **CSV_OPTIONS, unescapedQuoteHandling=quote_handling
        )
        parts.append(
            reader.csv(files, header_df.schema, multiLine=multi_line).select(
                "*", _split()
            )
        )
    return _build_typed_table(
        spark, [normalize_missing(part, CSV_NULL_TOKENS) for part in parts], schema
    )


def read_json(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read JSON. Each file may be JSON Lines, an array of records or a column-oriented object.

    The columns are the union of all record keys, which takes a separate pass to discover. Nested
    values remain JSON strings. Large files are split across tasks. Malformed files raise an error.
    """
    path = _ensure_visible_path(spark, path)
    parts = []
    is_large = F.col("_metadata.file_size") > _WHOLE_JSON_BYTES
    chunks = spark.read.text(escape_glob(path), lineSep=",").filter(is_large)
    layouts_by_size = {
        "small": _detect_json_layouts(_read_lines(spark, path, ~is_large)),
        "large": large_json.detect_layouts(chunks),
    }
    for (size, layout), files in _group_files(
        union_with_labels(layouts_by_size, "size"), path
    ):
        is_chunked = size == "large" and layout != "lines"
        options = {"lineSep": ","} if is_chunked else {"wholetext": layout != "lines"}
        text_df = (
            _create_reader(spark, path).text(files, **options).select("*", _split())
        )
        records = _parse_json_records(text_df, layout, is_chunked)
        keys = records.select(
            F.posexplode(F.map_keys("_record")).alias("position", "name")
        )
        names = (
            keys.groupBy("name")
            .agg(F.min("position").alias("first"))
            .orderBy("first", "name")
        )
        column_exprs = {row.name: F.col("_record")[row.name] for row in names.collect()}
        parts.append(records.withColumns(column_exprs).drop("_record"))
    return _build_typed_table(spark, parts, schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename, reorder and cast the source columns to match the declared schema.

    Names are matched case-insensitively. Missing columns are not added, and undeclared columns are
    appended unchanged. An input with no columns yields an empty table with the declared schema.
    """
    if not df.columns:
        return df.sparkSession.createDataFrame([], schema)
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    source_fields = {field.name.lower(): field for field in df.schema}
    declared_columns = [
        _cast_field(source_fields.pop(field.name.lower()), field)
        for field in schema
        if field.name.lower() in source_fields
    ]
    return df.select(
        *declared_columns, *[named(field.name) for field in source_fields.values()]
    )


def fingerprint_files(spark: SparkSession, paths: list[str]) -> tuple[int, int]:
    """Return the file count and a hash of the files' paths, sizes and modification times."""
    listing = spark.read.load(
        [escape_glob(path) for path in paths], "binaryFile", recursiveFileLookup=True
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    # Only metadata is read, so fewer tasks are needed than Spark would plan from the file sizes.
    listing = listing.coalesce(spark.sparkContext.defaultParallelism)
    return tuple(listing.agg(F.count("*"), digest).first())


def _cast_field(source: StructField, target: StructField) -> Column:
    value = named(source.name)
    is_temporal = source.dataType.typeName().startswith(("date", "timestamp"))
    if source.dataType == target.dataType or (
        is_temporal and target.dataType == StringType()
    ):
        return value.alias(target.name)
    if source.dataType.typeName() in ("float", "double"):
        value = F.when(~F.isnan(value), value)
    return to_type(value.cast("string"), target.dataType).alias(target.name)


def _with_inferred_types(df: DataFrame) -> DataFrame:
    if not df.columns:
        return df
    dtypes = df.agg(*[infer_type(named(name)) for name in df.columns]).first()
    return df.withColumns(
        {
            name: named(name).try_cast(dtype)
            for name, dtype in zip(df.columns, dtypes, strict=True)
        }
    )


def _ensure_visible_path(spark: SparkSession, path: str) -> str:
    """Return a readable path, copying the file if Spark would skip it for its `_` prefix."""
    name = path.rpartition("/")[2]
    if not name.startswith("_") or Storage(spark).is_folder(path):
        return path
    copy_path = f"{new_folder_path(spark, 'source')}/copy-of-{name}"
    Storage(spark).copy_file(path, copy_path)
    return copy_path


def _create_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Create a reader that discovers a folder's partition columns, even for a subset of files."""
    return (
        spark.read.option("basePath", path)
        if Storage(spark).is_folder(path)
        else spark.read
    )


def _split() -> Column:
    return F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_split")


def _read_lines(spark: SparkSession, path: str, *conditions: Column) -> DataFrame:
    """Read each non-blank `line` with its `file` and its sort key within that file (`place`)."""
    lines = spark.read.text(escape_glob(path))
    return lines.filter(all_of([*conditions, F.col("value").rlike(r"\S")])).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.col("value").alias("line"),
    )


def _group_files(layouts: DataFrame, path: str) -> Iterator[tuple[tuple, list[str]]]:
    """Group files by the other columns of `layouts` and yield each key with its escaped paths.

    If there is only one group, `path` is used directly to avoid collecting the file names.
    """
    columns = layouts.drop("file").columns
    layouts_df = materialize(layouts)
    keys = layouts_df.select(*columns).distinct().orderBy(*columns).collect()
    for key in keys:
        group_df = layouts_df.filter(
            all_of(F.col(name).eqNullSafe(key[name]) for name in columns)
        )
        files = (
            [unquote(row.file) for row in group_df.collect()]
            if len(keys) > 1
            else [path]
        )
        yield tuple(key), [escape_glob(file) for file in files]


def _detect_csv_layouts(lines: DataFrame) -> DataFrame:
    """Detect the `header`, the `multi_line` flag and any unclosed quote for each `file`.

    `unclosed` holds the file path if the file ends inside quotes, and is null otherwise. A file
    ends inside quotes if its last unescaped quote can open a field, and either cannot close one
    or is unpaired among the quotes at field boundaries.
    """
    line = F.col("line")
    stripped_line = F.replace(line, F.lit('""'), F.lit(""))
    last_quoted_line = F.max_by(
        stripped_line, F.when(stripped_line.contains('"'), F.col("place"))
    )
    is_unpaired = (
        F.sum(F.regexp_count(stripped_line, F.lit('(?<![^,])"|"(?![^,])'))) % 2 == 1
    )
    can_open = last_quoted_line.rlike('(^|,)"[^"]*$')
    can_close = last_quoted_line.rlike('"(,[^"]*)?$')
    multi_line = F.bool_or(has_unclosed_quote(line))
    return lines.groupBy("file").agg(
        F.min_by(line, "place").alias("header"),
        multi_line.alias("multi_line"),
        F.when(multi_line & can_open & (is_unpaired | ~can_close), F.col("file")).alias(
            "unclosed"
        ),
    )


def _detect_json_layouts(lines: DataFrame) -> DataFrame:
    """Detect each file's `layout`. A single object containing only objects is column-oriented."""
    files = lines.groupBy("file").agg(
        F.min_by("line", "place").alias("first_line"),
        (F.count("*") == 1).alias("is_alone"),
    )
    line = F.col("first_line")
    values = F.map_values(parse_json(line, JSON_COLUMNS_TYPE))
    is_column_oriented = F.col("is_alone") & F.forall(
        values, lambda value: value.isNotNull()
    )
    layout = (
        F.when(line.rlike(r"\A\s*\["), "array")
        .when(
            parse_json(line, _JSON_RECORD_TYPE).isNull() | is_column_oriented, "columns"
        )
        .otherwise("lines")
    )
    return files.select("file", layout.alias("layout"))


def _parse_json_records(text_df: DataFrame, layout: str, is_chunked: bool) -> DataFrame:
    """Parse `value` (lines, whole files or chunks) into `_record` maps, in record order."""
    other_columns = [named(name) for name in text_df.columns if name != "value"]
    if is_chunked:
        documents = large_json.chunks_to_documents(text_df, layout)
    else:
        documents = text_df.filter(F.col("value").rlike(r"\S")).select(
            *other_columns, F.ltrim(F.col("value"), F.lit("\ufeff")).alias("content")
        )
    content = F.col("content")
    parse_error = F.raise_error(F.concat("_split.file_path", F.lit(" is damaged JSON")))
    if layout == "lines":
        record = F.coalesce(parse_json(content, _JSON_RECORD_TYPE), parse_error)
        return documents.select(*other_columns, record.alias("_record"))
    if layout == "array":
        records = F.coalesce(
            parse_json(content, f"array<{_JSON_RECORD_TYPE}>"), parse_error
        )
        return documents.select(*other_columns, F.explode(records).alias("_record"))
    if is_chunked:
        cells = large_json.cells(documents, parse_error).repartition("_label")
    else:
        cells = parse_json_cells(documents, parse_error).repartition("_split")
    entries = F.sort_array(F.collect_list(F.struct("position", "cell")))["cell"]
    last_cell = F.max_by(F.struct("column", "text"), F.struct("column_no", "cell_no"))
    records = (
        cells.groupBy("_label", *other_columns, "column")
        .agg(F.min("column_no").alias("position"), last_cell.alias("cell"))
        .groupBy("_label", *other_columns)
        .agg(F.map_from_entries(entries).alias("_record"))
    )
    sort_keys = ["_split.file_path", F.col("_label").try_cast("bigint"), "_label"]
    if not is_chunked:
        return records.sortWithinPartitions(*sort_keys).drop("_label")
    # Treat each label range as a separate split so that no single task numbers an entire file.
    split = F.col("_split").withField(
        "file_block_start", F.spark_partition_id().cast("bigint")
    )
    return (
        materialize(records)
        .orderBy(*sort_keys)
        .withColumn("_split", split)
        .drop("_label")
    )


def _build_typed_table(
    spark: SparkSession, parts: list[DataFrame], schema: StructType | None
) -> DataFrame:
    """Union `parts` (string columns plus `_split`) by name and apply declared or inferred types."""
    if not parts:
        return spark.createDataFrame([], schema or StructType())
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if _lacks_row_numbers(df.drop("_split").columns, schema):
        df = number_rows(df, F.col("_split"), ROW_NO)
    df = df.drop("_split")
    return conform_to_schema(df, schema) if schema else _with_inferred_types(df)


def _lacks_row_numbers(columns: list[str], schema: StructType | None) -> bool:
    source_names = [name.lower() for name in columns]
    return (
        bool(schema and source_names)
        and ROW_NO in schema.names
        and ROW_NO not in source_names
    )
