"""Rule-driven data cleaning, with metrics on the rows dropped at each step.

Step order affects the results. Nulls are filled before deduplication, so a missing discount
duplicates a discount of 0. Deduplication runs before name normalization and date parsing, so
`ann` and ` ANN ` are both kept. An unparseable value does not count as missing: it passes the
required-column check and then fails validation.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from martwright.functions.columns import all_of, named, quote_identifier, text_literal
from martwright.functions.parsing import NULL_TOKENS, to_moment, to_number
from martwright.functions.text import tidy
from martwright.operators.relational import union_with_labels, with_expensive_columns
from martwright.schemas import ROW_NO
from martwright.settings import Check, Settings, TableRules

MISSING_REQUIRED = "missing_required"

# Quality report metrics, as aggregates over the output of `_deduplicate_with_status`.
FUNNEL_COUNTS = {
    "rows_before": "sum(_copies)",
    "null_cells_found": "sum(_missing)",
    "rows_dropped_null": "sum(if(_complete, 0, _copies))",
    "duplicates_found": "sum(if(_complete, _copies - 1, 0))",
    "rows_dropped_domain": "count_if(_complete AND NOT _valid)",
    "rows_after": "count_if(_complete AND _valid)",
}

_UNPARSEABLE_COLUMN = "_unreadable"


def normalize_missing(
    df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace null tokens and floating-point NaN with null."""
    tokens_sql = ", ".join(map(text_literal, null_tokens))

    def build_expr(column: str, dtype: str) -> str:
        if dtype == "string" and null_tokens:
            return f"CASE WHEN {column} NOT IN ({tokens_sql}) THEN {column} END AS {column}"
        if dtype in ("float", "double"):
            return f"CASE WHEN NOT isnan({column}) THEN {column} END AS {column}"
        return column

    return df.selectExpr(
        *[build_expr(quote_identifier(name), dtype) for name, dtype in df.dtypes]
    )


def count_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls across `columns` in each row."""
    return F.expr(
        " + ".join(
            ["0", *(f"int({quote_identifier(name)} IS NULL)" for name in columns)]
        )
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, str | float]) -> DataFrame:
    """Fill nulls with default values. A column with a string default is cast to string."""
    dtypes = dict(df.dtypes)

    def fill_column(name: str, value: str | float) -> Column:
        dtype = "string" if isinstance(value, str) else dtypes[name]
        return F.coalesce(named(name).cast(dtype), F.lit(value).cast(dtype))

    return _with_columns(
        df, {name: fill_column(name, value) for name, value in defaults.items()}
    )


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop the rows with a null in a required column."""
    return df.filter(_is_complete(required))


def parse_numbers(df: DataFrame, rules: TableRules) -> DataFrame:
    """Parse the configured numeric columns as doubles. Unparseable values become null."""
    dtypes = dict(df.dtypes)

    def parse_number(name: str) -> Column:
        value = (
            to_number(named(name))
            if dtypes[name] == "string"
            else named(name).cast("double")
        )
        # Adding 0 normalizes -0.0 to 0.0; streaming state would otherwise treat them as distinct.
        return value + 0.0

    return _with_parsed(df, {name: parse_number(name) for name in rules.numbers}, rules)


def parse_dates(df: DataFrame, rules: TableRules) -> DataFrame:
    """Parse the configured date columns as `timestamp_ntz`. Unparseable values become null."""
    dtypes = dict(df.dtypes)

    def parse_timestamp(name: str) -> Column:
        if dtypes[name].startswith(("date", "timestamp")):
            return named(name).cast("timestamp_ntz")
        return to_moment(named(name).cast("string"), rules.day_formats)

    return _with_parsed(
        df, {name: parse_timestamp(name) for name in rules.dates}, rules
    )


def normalize_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim and capitalise the given columns."""
    return _with_columns(df, {name: tidy(named(name)) for name in columns})


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns but `row_no`, keeping the lowest `row_no`. Nulls compare equal."""
    if ROW_NO not in df.columns:
        return df.distinct()
    dedup_keys = [named(name) for name in df.columns if name != ROW_NO]
    return df.groupBy(*dedup_keys).agg(F.min(ROW_NO).alias(ROW_NO))


def apply_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Keep the rows that pass every check."""
    return df.filter(all_of(map(_check_condition, checks)))


def prepare_for_dedup(raw: DataFrame, rules: TableRules) -> DataFrame:
    """Run the first cleaning stage: fill nulls, drop incomplete rows and normalize for dedup.

    Numbers are compared by value. A helper column keeps the text of unparseable numbers, so that
    different invalid values are not treated as duplicates; `standardize_and_validate` drops it.
    """
    rules = rules.for_columns(raw.columns)
    filled = fill_defaults(normalize_missing(raw), rules.fills)
    return _normalize_for_dedup(drop_incomplete(filled, rules.required), rules)


def standardize_and_validate(df: DataFrame, rules: TableRules) -> DataFrame:
    """Run the second cleaning stage: parse dates, normalize names and drop invalid rows."""
    rules = rules.for_columns(df.columns)
    return _finalize_columns(apply_checks(_standardize(df, rules), rules.checks), rules)


def clean(raw: DataFrame, rules: TableRules) -> DataFrame:
    """Clean a table in one scan and one shuffle, combining duplicates map-side before the shuffle.

    Rules that reference a missing column are skipped.
    """
    return standardize_and_validate(
        deduplicate_rows(prepare_for_dedup(raw, rules)), rules
    )


def clean_without_dedup(raw: DataFrame, rules: TableRules) -> DataFrame:
    """Clean a table without deduplicating it, which avoids the shuffle.

    Use this before a step that already deduplicates by key.
    """
    return standardize_and_validate(prepare_for_dedup(raw, rules), rules)


def clean_with_metrics(
    raw: DataFrame, rules: TableRules
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the cleaned rows and a callable that gets the funnel metrics after they are written.

    The metrics are observed during the write, so the report needs no second scan of the table.
    """
    rules = rules.for_columns(raw.columns)
    observation = Observation()
    flagged = _deduplicate_with_status(raw, rules).observe(
        observation, *_funnel_counts()
    )
    valid = flagged.filter("_complete AND _valid").drop(
        "_complete", "_valid", "_copies", "_missing"
    )
    return _finalize_columns(valid, rules), lambda: observation.get


def quality_funnel(raw: DataFrame, rules: TableRules) -> DataFrame:
    """Return one row of `FUNNEL_COUNTS`.

    `rows_after` equals `rows_before` minus the incomplete, duplicate and invalid rows.
    """
    return _deduplicate_with_status(raw, rules.for_columns(raw.columns)).agg(
        *_funnel_counts()
    )


def quality_report(raw: Mapping[str, DataFrame], settings: Settings) -> DataFrame:
    """Return the quality funnel metrics for every dataset."""
    funnels = {
        name: quality_funnel(df, settings.rules(name)) for name, df in raw.items()
    }
    return union_with_labels(funnels, "dataset")


def with_rejection_reason(raw: DataFrame, rules: TableRules) -> DataFrame:
    """Add a `missing_cells` count and a rejection `reason`, leaving the raw values unchanged.

    The reason comes from the first failed rule and is null for valid rows. Supports streaming.
    """
    rules = rules.for_columns(raw.columns)
    df = _fill_and_flag_missing(
        raw.withColumn("_raw", F.struct("*")), raw.columns, rules
    )
    df = _standardize(parse_numbers(df, rules), rules)
    reason = F.when(~F.col("_complete"), MISSING_REQUIRED)
    for check in rules.checks:
        reason = reason.when(~_passes_checks([check]), check.reason)
    return df.select(
        "_raw.*", F.col("_missing").alias("missing_cells"), reason.alias("reason")
    )


def rejected_rows(raw: DataFrame, rules: TableRules) -> DataFrame:
    """Return the unmodified raw rows that fail a rule, with their `reason`. Duplicates are kept."""
    return (
        with_rejection_reason(raw, rules)
        .filter(F.isnotnull("reason"))
        .drop("missing_cells")
    )


def _fill_and_flag_missing(
    raw: DataFrame, columns: Sequence[str], rules: TableRules
) -> DataFrame:
    """Count each row's missing values, fill defaults and flag whether the row is complete."""
    counted = normalize_missing(raw).withColumn("_missing", count_nulls(columns))
    return fill_defaults(counted, rules.fills).withColumn(
        "_complete", _is_complete(rules.required)
    )


def _with_parsed(
    df: DataFrame, parsed: Mapping[str, Column], rules: TableRules
) -> DataFrame:
    """Parse checked columns once; the others stay plain projections, which Catalyst can prune."""
    checked = {name for check in rules.checks for name in check.columns}
    df = with_expensive_columns(
        df, {n: value for n, value in parsed.items() if n in checked}
    )
    return _with_columns(
        df, {n: value for n, value in parsed.items() if n not in checked}
    )


def _with_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Call `withColumns` only if `columns` is non-empty, to avoid a redundant plan analysis."""
    return df.withColumns(columns) if columns else df


def _normalize_for_dedup(df: DataFrame, rules: TableRules) -> DataFrame:
    if not rules.numbers:
        return df
    raw_columns = {f"_text_of_{name}": named(name) for name in rules.numbers}
    invalid_values = [
        F.when(number.isNull(), named(name)) for name, number in raw_columns.items()
    ]
    unparseable = F.when(
        ~_is_complete(rules.numbers), F.to_json(F.struct(*invalid_values))
    )
    parsed = parse_numbers(df.withColumns(raw_columns), rules)
    return parsed.withColumn(_UNPARSEABLE_COLUMN, unparseable).drop(*raw_columns)


def _standardize(df: DataFrame, rules: TableRules) -> DataFrame:
    return normalize_names(parse_dates(df, rules), rules.names)


def _finalize_columns(df: DataFrame, rules: TableRules) -> DataFrame:
    typed = _with_columns(
        df, {name: named(name).try_cast("int") for name in rules.codes}
    )
    return typed.drop(_UNPARSEABLE_COLUMN)


def _deduplicate_with_status(raw: DataFrame, rules: TableRules) -> DataFrame:
    """Deduplicate all rows, valid or not, adding each group's size, null count and status flags."""
    normalized = _normalize_for_dedup(
        _fill_and_flag_missing(raw, raw.columns, rules), rules
    )
    dedup_keys = [
        named(name) for name in normalized.columns if name not in (ROW_NO, "_missing")
    ]
    row_no_agg = [F.min(ROW_NO).alias(ROW_NO)] if ROW_NO in raw.columns else []
    deduplicated = normalized.groupBy(*dedup_keys).agg(
        *row_no_agg, F.count("*").alias("_copies"), F.sum("_missing").alias("_missing")
    )
    return _standardize(deduplicated, rules).withColumn(
        "_valid", _passes_checks(rules.checks)
    )


def _funnel_counts() -> list[Column]:
    return [
        F.expr(f"coalesce({expr}, 0) AS {name}") for name, expr in FUNNEL_COUNTS.items()
    ]


def _is_complete(required: Sequence[str]) -> Column:
    return F.expr(
        " AND ".join(
            ["true", *(f"{quote_identifier(name)} IS NOT NULL" for name in required)]
        )
    )


def _check_condition(check: Check) -> Column:
    return (
        F.expr(check.condition) if isinstance(check.condition, str) else check.condition
    )


def _passes_checks(checks: Sequence[Check]) -> Column:
    return F.coalesce(all_of(map(_check_condition, checks)), F.lit(False))
