"""Strict date parsing and calendar arithmetic, independent of the session time zone."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.numbers import integer_divide
from tallymill.functions.text import decode, matches_exactly

WeekMode = Literal["sunday", "anchored"]

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
MICROSECONDS_PER_MINUTE = 60_000_000

_YEAR_PATTERN = "(?!0000)[0-9]{4}"


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in the exact format 'YYYY-MM-DD HH:MM:SS'. Return null for invalid input."""
    well_formed = matches_exactly(
        text, _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    )
    return F.when(well_formed, text.try_cast("timestamp_ntz"))


def parse_day_first(text: Column) -> Column:
    """Parse a day/month/year date, or return null if invalid. Years 00-69 map to 20xx and 70-99 to 19xx."""
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    century = F.when(F.length(year) == 4, "").when(year < "70", "20").otherwise("19")
    well_formed = matches_exactly(
        text, "[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{2}|" + _YEAR_PATTERN + ")"
    )
    return F.when(
        well_formed,
        F.concat_ws("-", F.concat(century, year), month, day).try_cast("date"),
    )


def parse_month(year: Column, month: Column) -> Column:
    """Parse year (1000-9999) and month (1-12 or 01-09) strings into the first day of that month."""
    well_formed = matches_exactly(year, "[1-9][0-9]{3}") & matches_exactly(
        month, "0?[1-9]|1[0-2]"
    )
    return F.when(
        well_formed, F.make_date(year.cast("int"), month.cast("int"), F.lit(1))
    )


def month_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col.cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_starts(start: Column, end: Column) -> Column:
    """Return the first day of each month from ``start`` to ``end`` inclusive, or null if there are no months."""
    month_diff = calendar_months_between(start, end)
    return F.when(
        month_diff >= 0,
        F.transform(
            F.sequence(F.lit(0), month_diff),
            lambda n: F.add_months(month_start(start), n),
        ),
    )


def week_number(date_col: Column, mode: WeekMode = "sunday") -> Column:
    """Return the week of the year. Unlike ISO weeks, weeks never span two years in either mode.

    ``sunday``: the year's first Sunday starts week 1, and earlier days are week 0.
    ``anchored``: 1-7 January is week 1, 8-14 January week 2, and so on.
    """
    offset = {"sunday": 7 - F.dayofweek(date_col), "anchored": F.lit(6)}[mode]
    return integer_divide(F.dayofyear(date_col) + offset, 7).cast("int")


def day_name(weekday: Column) -> Column:
    """Return the full English day name for a ``dayofweek`` number."""
    return decode(weekday, dict(enumerate(DAY_NAMES, start=1)))


def elapsed_microseconds(start: Column, end: Column) -> Column:
    return integer_divide(end - start, F.expr("INTERVAL 1 MICROSECOND"))


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, truncated toward zero. The result may be negative."""
    return integer_divide(end - start, F.expr("INTERVAL 1 MINUTE"))
