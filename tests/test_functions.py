"""Test column expressions on edge cases and against Python reference implementations."""

import string
from datetime import date, datetime, timedelta

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.functions import columns, dates, money, orders, parsing, text
from martwright.settings import STATUS_LABELS
from tests.helpers import evaluate_column_function, create_df, collect_tuples

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def assert_maps(spark, function, expected: dict, data_type="string"):
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, expected, data_type),
                strict=True,
            )
        )
        == expected
    )


def test_null_tokens_require_exact_match(spark):
    unchanged = {token: token for token in ("NONE", " NULL", "NA", " ")}
    assert_maps(
        spark, parsing.null_if_missing, {"n/a": None, "": None, None: None, **unchanged}
    )


def test_number_parsing_accepts_only_finite_decimals(spark):
    valid = {"1": 1.0, " +2.50 ": 2.5, "-.5": -0.5, "3.": 3.0, "36E-1": 3.6}
    invalid = [
        "NaN",
        "inf",
        "$5",
        "1,000",
        "2d",
        "0x1p3",
        "1\n",
        "\t1",
        "٣",
        ".",
        "1e",
        "1e999",
        None,
    ]
    assert_maps(spark, parsing.to_number, valid | dict.fromkeys(invalid))


def test_integer_parsing_preserves_precision(spark):
    expected = {
        "2019.0": 2019,
        "2e3": 2000,
        "1.5": None,
        str(2**53 + 1): 2**53 + 1,
        str(2**63): None,
    }
    assert_maps(spark, parsing.to_whole_number, expected)


def test_timestamp_parsing_validates_range_and_format(spark):
    valid = {
        " 2016-02-29 ": datetime(2016, 2, 29),
        "2016-03-13T02:30:00": datetime(2016, 3, 13, 2, 30),
        "1/2/2015": datetime(2015, 1, 2),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    out_of_range = [
        "2019-02-29",
        "31/12/2017",
        "2019-01-01 24:00:00",
        "1677-12-31",
        "1/1/2262",
    ]
    malformed = [
        "2019",
        "2019-1-1",
        "2019-01-01 10:00",
        "2019-01-01T10:00:00Z",
        "1/2/15",
        "today",
    ]
    assert_maps(
        spark, parsing.to_moment, valid | dict.fromkeys(out_of_range + malformed)
    )


def test_date_formats_are_configurable(spark):
    def parse_day_first(value):
        return parsing.to_moment(value, ["d.M.yyyy"])

    assert_maps(
        spark, parse_day_first, {"31.12.2017": datetime(2017, 12, 31), "1/2/2015": None}
    )


def test_epoch_seconds_are_utc_and_bounded(spark):
    expected = {
        1_700_000_000.0: datetime(2023, 11, 14, 22, 13, 20),
        -0.25: datetime(1969, 12, 31, 23, 59, 59, 750_000),
        9.3e9: None,
        1e30: None,
    }
    assert_maps(spark, parsing.from_epoch_seconds, expected, "double")


def test_tidy_trims_and_title_cases(spark):
    expected = {
        "o'neil": "O'Neil",
        "700c (26-inch)": "700C (26-Inch)",
        " \xa0ÉLAN  VITAL\n": "Élan  Vital",
        " \t": "",
        None: None,
    }
    assert_maps(spark, text.tidy, expected)


@few_large_examples
@given(st.lists(st.text(string.printable + "éÉñЖж\xa0"), min_size=100, max_size=200))
def test_tidy_matches_python(spark, names):
    assert evaluate_column_function(spark, text.tidy, names) == [
        name.strip().title() for name in names
    ]


def test_full_name_is_never_null(spark):
    people = create_df(
        spark,
        "a string, b string",
        [("Ada", "Ek"), ("Ada", None), ("", "Ek"), (None, None)],
    )
    names = people.select(text.full_name(F.col("a"), F.col("b")))
    assert collect_tuples(names) == [("Ada Ek",), ("Ada",), ("Ek",), ("",)]


def test_round_cents_rounds_scaled_amount_half_to_even(spark):
    expected = {2.675: 2.68, 1.005: 1.0, 0.125: 0.12, 1.015: 1.01, 2.665: 2.66}
    assert_maps(spark, money.round_cents, expected, "double")


def test_round_cents_matches_numpy(spark):
    amounts = np.random.default_rng(1).integers(0, 10**9, 20_000) / 1000
    assert (
        evaluate_column_function(spark, money.round_cents, amounts.tolist(), "double")
        == amounts.round(2).tolist()
    )


def test_line_total_defaults_quantity_and_discount(spark):
    lines = create_df(
        spark, "p double, q double, d double", [(4865.0, 2.0, 0.1), (5.0, None, None)]
    )
    assert collect_tuples(lines.select(money.line_total(*map(F.col, "pqd")))) == [
        (8757.0,),
        (5.0,),
    ]


def test_date_keys_and_calendar_parts_match_python(spark):
    days = [date(2015, 12, 20) + timedelta(n) for n in range(400)]

    def build_date_parts(day):
        key = dates.date_key(day)
        decoded = [dates.key_to_date(key), dates.key_month(key), dates.key_year(key)]
        return F.struct(key, *decoded, *dates.calendar_parts(day).values())

    def get_expected_parts(day):
        quarter = (day.month + 2) // 3
        key_parts = (int(f"{day:%Y%m%d}"), day, day.replace(day=1), day.year)
        month_parts = (day.year, quarter, f"Q{quarter}", day.month, f"{day:%B}")
        week_parts = (
            day.isocalendar().week,
            day.day,
            day.weekday(),
            f"{day:%A}",
            day.weekday() > 4,
        )
        return key_parts + month_parts + week_parts

    assert list(
        map(tuple, evaluate_column_function(spark, build_date_parts, days, "date"))
    ) == list(map(get_expected_parts, days))


def test_delivery_metrics(spark):
    night = datetime(2016, 3, 12, 23)
    morning = datetime(2016, 3, 13, 1)
    rows = [
        (night, morning),
        (morning, night),
        (night, night),
        (night, None),
        (None, night),
    ]
    reference_date = F.col("first")
    shipped_date = F.col("shipped")
    metrics = create_df(
        spark, "first timestamp_ntz, shipped timestamp_ntz", rows
    ).select(
        orders.latency_days(reference_date, shipped_date),
        orders.is_late(reference_date, shipped_date),
        orders.delivery_status(reference_date, shipped_date),
    )
    assert collect_tuples(metrics) == [
        (0, True, "Late"),
        (-1, False, "On-Time"),
        (0, False, "On-Time"),
        (None, False, "Not Shipped"),
        (None, False, "On-Time"),
    ]


def test_status_label_defaults_to_unknown(spark):
    expected = {3: "Rejected", 9: "Unknown", None: "Unknown"}
    assert_maps(
        spark, lambda code: orders.status_label(code, STATUS_LABELS), expected, "int"
    )


def test_sql_escaping_preserves_literals_and_identifiers(spark):
    literals = [
        "n/a",
        "",
        "it's",
        "back\\slash",
        "`tick`",
        "a.b",
        '"',
        "${spark.app.name}",
        "é\n漢",
    ]
    assert (
        list(spark.range(1).selectExpr(*map(columns.text_literal, literals)).first())
        == literals
    )
    column_names = ["it's", "back\\slash", "`tick`", "a.b", "a b", "é漢"]
    df = spark.range(1).selectExpr(
        *[f"id AS {columns.quote_identifier(name)}" for name in column_names]
    )
    assert df.columns == column_names
