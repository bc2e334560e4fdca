"""Calendar attributes and the mart's integer `yyyyMMdd` date keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date_or_timestamp: Column) -> Column:
    """Convert a date or timestamp to an integer date key."""
    date = date_or_timestamp.cast("date")
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def key_year(key: Column) -> Column:
    """Extract the calendar year from a date key."""
    return (key / 10_000).cast("int")


def key_month(key: Column) -> Column:
    """Return the first day of the month for a date key."""
    return F.make_date(key_year(key), (key / 100).cast("int") % 100, F.lit(1))


def key_to_date(key: Column) -> Column:
    """Convert a date key to a date."""
    return F.make_date(key_year(key), (key / 100).cast("int") % 100, key % 100)


def month_number(date: Column) -> Column:
    """Return the months since year 0, for computing calendar month differences."""
    return F.year(date) * 12 + F.month(date) - 1


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from `start` to `end`, inclusive."""
    return F.transform(
        F.sequence(F.unix_date(start), F.unix_date(end)), F.date_from_unix_date
    )


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return a date's calendar attributes. `week` is the ISO week; `year` is the calendar year."""
    quarter = F.quarter(date)
    weekday = F.weekday(date)
    return {
        "year": F.year(date),
        "quarter": quarter,
        "quarter_label": F.concat(F.lit("Q"), quarter.cast("string")),
        "month": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
        "week": F.weekofyear(date),
        "day": F.dayofmonth(date),
        "day_of_week": weekday,
        "day_name": F.date_format(date, "EEEE"),
        "is_weekend": weekday >= 5,
    }
