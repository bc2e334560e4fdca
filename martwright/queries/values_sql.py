"""DuckDB expressions for parsing raw values, shared by the other `_sql` modules."""

from martwright.functions.parsing import CSV_NULL_TOKENS, NULL_TOKENS

_WHITESPACE = r"[\t-\r\x{85}\p{Z}]"


def null_if_missing(text: str, in_csv: bool = False) -> str:
    """Replace null tokens with null, leaving other text unchanged."""
    null_tokens = CSV_NULL_TOKENS if in_csv else NULL_TOKENS
    return f"CASE WHEN {text} NOT IN {null_tokens} THEN {text} END"


def number(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_integer(text: str, sql_type: str) -> str:
    """Parse text as the integer type `sql_type`; null if invalid, fractional or out of range."""
    return f"CASE WHEN {number(text)} % 1 = 0 THEN try_cast({number(text)} AS {sql_type}) END"


def normalize_number(text: str) -> str:
    """Convert numbers to a canonical string, and prefix non-numeric values with 'text '."""
    return f"coalesce(({number(text)} + 0)::VARCHAR, 'text ' || {text})"


def moment(text: str) -> str:
    """Parse an ISO 8601 or month-first date as a timestamp."""
    iso_pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    us_pattern = r"\d\d?/\d\d?/\d{4}"
    trimmed = f"trim({text}, ' ')"
    value = f"""CASE
        WHEN regexp_full_match({trimmed}, '{iso_pattern}') THEN try_cast({trimmed} AS TIMESTAMP)
        WHEN regexp_full_match({trimmed}, '{us_pattern}') THEN try_strptime({trimmed}, '%m/%d/%Y')
    END"""
    return f"CASE WHEN year({value}) BETWEEN 1678 AND 2261 THEN {value} END"


def extraction_time(seconds: str) -> str:
    micros = f"try_cast(round_even({seconds} * 1e6, 0) AS BIGINT)"
    return f"make_timestamp(CASE WHEN abs({seconds}) <= 9.2e9 THEN {micros} END)"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


def tidy(text: str) -> str:
    tokens = rf"regexp_extract_all({strip_whitespace(text)}, '\p{{L}}+|\P{{L}}+')"
    joined = f"array_to_string(list_transform({tokens}, lambda r: upper(r[1]) || lower(r[2:])), '')"
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce({joined}, '') END"


def round_to_cents(amount: str) -> str:
    """Round an amount to cents using half-even rounding."""
    return f"round_even(({amount}) * 100, 0) / 100"


def total(amount: str = "final_price_usd") -> str:
    """Sum amounts exactly as two-place decimals, returning 0 for empty input."""
    return f"coalesce(sum(({amount})::DECIMAL(28, 2)), 0)"


def count_missing(columns: list[str], in_csv: bool = False) -> str:
    """Count the missing values across `columns` in each row."""
    return " + ".join(
        f"({null_if_missing(f'{name}::VARCHAR', in_csv)} IS NULL)::INT"
        for name in columns
    )
