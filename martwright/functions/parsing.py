"""Parsers for raw string columns. Invalid values become null instead of raising errors."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from martwright.settings import DATE_FORMATS

# Strings treated as null in every source. Matching is exact: no trimming, no case folding.
NULL_TOKENS = ("NULL", "null", "None", "none", "N/A", "n/a", "")

# CSV files also use the missing-value markers of spreadsheets and statistics tools.
CSV_NULL_TOKENS = (
    *NULL_TOKENS,
    "NA",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = r"\A[-+0-9.eE ]*+\z"
_INTEGER_PATTERN = r"\A[-+0-9 ]*+\z"
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"

# These bounds keep values within the nanosecond timestamp range of Arrow and pandas clients.
_TIMESTAMP_LOWER_BOUND = "TIMESTAMP_NTZ '1677-12-31 23:59:59'"
_TIMESTAMP_UPPER_BOUND = "TIMESTAMP_NTZ '2262-01-01 00:00:00'"
_MAX_EPOCH_SECONDS = 9.2e9


def null_if_missing(text: Column, words: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that match a token in `words` with null."""
    return F.when(~text.isin(*words), text)


def to_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a finite double.

    A plain cast is too permissive: it also accepts `NaN`, `inf`, `2d` and hexadecimal.
    """
    return _null_if_out_of_range(_to_double(text), F.lit(-math.inf), F.lit(math.inf))


def to_integer(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint, returning null on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_whole_number(text: Column) -> Column:
    """Parse a whole number, such as `2019.0`, as a bigint. Long integer IDs keep full precision."""
    number = _to_double(text)
    is_whole = (number % 1 == 0) & (F.abs(number) < 2.0**63)
    return F.coalesce(to_integer(text), F.when(is_whole, number.try_cast("bigint")))


def to_type(text: Column, data_type: DataType) -> Column:
    """Parse a string column as `data_type`."""
    if isinstance(data_type, IntegralType):
        return to_whole_number(text).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return to_number(text).try_cast(data_type)
    return text.try_cast(data_type)


def to_moment(text: Column, day_formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse an ISO date or timestamp, or a date in one of `day_formats`, as `timestamp_ntz`."""
    trimmed = F.trim(text)
    timestamp = F.coalesce(
        F.when(
            trimmed.rlike(_ISO_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz")
        ),
        *[
            F.try_to_date(trimmed, pattern).cast("timestamp_ntz")
            for pattern in day_formats
        ],
    )
    return _null_if_out_of_range(
        timestamp, F.expr(_TIMESTAMP_LOWER_BOUND), F.expr(_TIMESTAMP_UPPER_BOUND)
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a microsecond `timestamp_ntz` in UTC, or null if out of range."""
    micros = F.when(
        F.abs(seconds) <= _MAX_EPOCH_SECONDS, F.rint(seconds * 1e6).cast("bigint")
    )
    return F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01'"))


def _to_double(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def _null_if_out_of_range(value: Column, lower: Column, upper: Column) -> Column:
    """Return `value` if it is strictly between the bounds, otherwise null.

    Unlike a `when` expression, this evaluates `value` only once.
    """
    return F.nullif(F.nullif(F.least(F.greatest(value, lower), upper), lower), upper)
