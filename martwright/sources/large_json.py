"""Split JSON files that are too large for a single row into small documents, in parallel.

Each file is read as comma-delimited chunks, which are grouped into blocks. Running totals of
quotes and brackets give the nesting depth at the start of each block, which is used to locate a
record or cell boundary within it. The current document is closed at that boundary and a new one
is opened. No text is dropped, so a malformed file yields at least one malformed document.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import named
from martwright.sources.documents import parse_json_cells, parse_json
from martwright.workspace import materialize

_PIECES_PER_BLOCK = 8_192

# Per layout: (nesting depth of records or cells, document suffix, document prefix).
_SPLIT_RULES = {"array": (1, "]", "["), "columns": (2, "}}", '{"":{')}

# Matches an escape sequence, a quote, a bracket, or a comma with a value on both sides.
_TOKEN_PATTERN = re.compile(
    r'\\.|["\[\]{}]|(?<=[^\s,\[{])\s*,(?=\s*[^\s,\]}])', re.DOTALL
)


def detect_layouts(chunks: DataFrame) -> DataFrame:
    """Detect the `layout` of each `file`.

    A single top-level object whose first value is an object is treated as column-oriented.
    """
    chunk = F.col("value")
    position = F.monotonically_increasing_id()
    chunk_flags = chunks.select(
        F.col("_metadata.file_path").alias("file"),
        F.when(F.col("_metadata.file_block_start") == 0, position).alias("place"),
        chunk.rlike(r"\A\s*\[").alias("array"),
        chunk.rlike(r'"\s*:\s*(\{|null)').alias("nests"),
        chunk.rlike(r'\[|"\s*:').alias("opens"),
        chunk.rlike(r"\}\s*[\r\n]\s*\{").alias("follows"),
    )
    opening_position = F.when(F.col("opens"), F.col("place"))
    layout = (
        F.when(F.min_by("array", opening_position), "array")
        .when(F.min_by("nests", opening_position) & ~F.bool_or("follows"), "columns")
        .otherwise("lines")
    )
    return chunk_flags.groupBy("file").agg(layout.alias("layout"))


def chunks_to_documents(chunks: DataFrame, layout: str) -> DataFrame:
    """Assemble the chunks in `value` into documents in `content`. `_split` preserves file order."""
    level, suffix, prefix = _SPLIT_RULES[layout]
    other_columns = [
        named(name) for name in chunks.columns if name not in ("value", "_split")
    ]
    blocks = materialize(
        chunks.withColumn("_slot", F.monotonically_increasing_id())
        .groupBy(
            *other_columns,
            "_split",
            F.expr(f"_slot div {_PIECES_PER_BLOCK}").alias("_run"),
        )
        .agg(_concat_ordered("value", "_slot", ",").alias("_text"))
    )
    find_split_udf = F.udf(_make_split_finder(level), "int", useArrow=False)
    file_window = Window.partitionBy("_split.file_path").orderBy("_split", "_run")
    split_points = (
        blocks.join(_compute_block_start_states(blocks), ["_split", "_run"])
        .select(
            "_split", "_run", find_split_udf("_text", "quoted", "depth").alias("_cut")
        )
        .withColumn("_document", F.count("_cut").over(file_window))
        .withColumn("_block", F.row_number().over(file_window))
    )
    text = F.col("_text")
    split_point = F.col("_cut")
    document_index = F.col("_document")
    comma = F.when(F.col("_block") > 1, ",").otherwise("")

    def make_fragment(index: Column, *parts: Column) -> Column:
        return F.struct(index.alias("_number"), F.concat(*parts).alias("_share"))

    split_fragments = F.array(
        make_fragment(
            document_index - 1, comma, F.left(text, split_point - 1), F.lit(suffix)
        ),
        make_fragment(document_index, F.lit(prefix), F.substr(text, split_point + 1)),
    )
    fragments = F.when(
        split_point.isNull(), F.array(make_fragment(document_index, comma, text))
    ).otherwise(split_fragments)
    split = F.struct("_split.file_path", F.col("_number").alias("file_block_start"))
    return materialize(
        blocks.join(split_points, ["_split", "_run"])
        .select(*other_columns, "_split", "_block", F.inline(fragments))
        .groupBy(*other_columns, split.alias("_split"))
        .agg(_concat_ordered("_share", "_block", "").alias("content"))
    )


def cells(documents: DataFrame, on_malformed: Column) -> DataFrame:
    """Apply `parse_json_cells` to the output of `chunks_to_documents`.

    Column names and order are restored to match the original files, since every document after
    a file's first begins with the remainder of a column named in an earlier document.
    """
    document_index = F.col("_split.file_block_start")
    column_names = F.map_keys(parse_json(F.col("content"), "map<string, string>"))
    last_column = F.when(
        F.size("names") > (document_index > 0).cast("int"), F.element_at("names", -1)
    )
    file_window = Window.partitionBy("_split.file_path").orderBy(document_index)
    previous_column = F.last(last_column, True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continued_columns = documents.select("_split", column_names.alias("names")).select(
        "_split", previous_column.alias("_carried")
    )
    is_continuation = (document_index > 0) & (F.col("column_no") == 0)
    file_level_columns = {
        "column": F.when(is_continuation, F.col("_carried")).otherwise(F.col("column")),
        "column_no": F.shiftleft(document_index, 32) + F.col("column_no"),
        "_split": F.col("_split").withField(
            "file_block_start", F.lit(0).cast("bigint")
        ),
    }
    parsed_cells = parse_json_cells(
        documents.join(continued_columns, "_split"), on_malformed
    )
    return parsed_cells.withColumns(file_level_columns).drop("_carried")


def _compute_block_start_states(blocks: DataFrame) -> DataFrame:
    """Compute whether each block starts inside a string (`quoted`) and at what nesting `depth`."""

    def count_net_brackets(tokens: Column) -> Column:
        brackets = F.regexp_replace(tokens, r'"[^"]*+"?', "")
        return 2 * F.length(F.translate(brackets, "]}", "")) - F.length(brackets)

    tokens = F.col("marks")
    token_counts = blocks.withColumn(
        "marks", F.regexp_replace("_text", r'\\.|[^"\[\]{}\\]++', "")
    )
    token_counts = token_counts.select(
        "_split",
        "_run",
        F.length(F.translate(tokens, "[]{}\\", "")).alias("quotes"),
        count_net_brackets(tokens).alias("if_outside"),
        count_net_brackets(F.concat(F.lit('"'), tokens)).alias("if_inside"),
    )
    file_window = Window.partitionBy("_split.file_path").orderBy("_split", "_run")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    depth_delta = F.when(F.col("quoted"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    return (
        token_counts.withColumn(
            "quoted", F.zeroifnull(F.sum("quotes").over(preceding)) % 2 == 1
        )
        .withColumn("depth", F.zeroifnull(F.sum(depth_delta).over(preceding)))
        .select("_split", "_run", "quoted", "depth")
    )


def _make_split_finder(level: int):
    def find_split_point(text: str, in_string: bool, depth: int) -> int | None:
        """Return the 1-based position of the first comma between values at `level`, or None."""
        for match in _TOKEN_PATTERN.finditer(text):
            token = match[0].lstrip()
            if token == '"':
                in_string = not in_string
            elif not in_string:
                depth += (token in ("[", "{")) - (token in ("]", "}"))
                if token == "," and depth == level:
                    return match.end()
        return None

    return find_split_point


def _concat_ordered(text: str, order_by: str, separator: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, text)))[text], separator
    )
