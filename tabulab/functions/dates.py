"""Strict date parsing and calendar arithmetic.

Each parser checks the exact format and leaves calendar validation to Spark's cast, so results
depend on neither the session time zone nor the time parser policy. Invalid input returns null.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulab.functions.names import array_literal, as_column

WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

_YEAR_PATTERN = r"(?!0000)\d{4}"


def parse_timestamp(text: Column | str) -> Column:
    """Parse exactly 'yyyy-MM-dd HH:mm:ss' as a timestamp without time zone."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d\z"), text
    ).try_cast("timestamp_ntz")


def parse_dotted_date(text: Column | str) -> Column:
    """Parse exactly 'd.M.yyyy', with a one- or two-digit day and month and a four-digit year."""
    text = as_column(text)
    day, month, year = _split_date_parts(text, ".")
    is_well_formed = text.rlike(rf"\A\d\d?\.\d\d?\.{_YEAR_PATTERN}\z")
    return F.when(is_well_formed, F.concat_ws("-", year, month, day)).try_cast("date")


def parse_leading_date(text: Column | str) -> Column:
    """Parse the text before the first space as 'M/d/yyyy' or 'yyyy-MM-dd', ignoring the rest."""
    prefix = F.substring_index(as_column(text), " ", 1)
    month, day, year = _split_date_parts(prefix, "/")
    return (
        F.when(
            prefix.rlike(rf"\A\d\d?/\d\d?/{_YEAR_PATTERN}\z"),
            F.concat_ws("-", year, month, day),
        )
        .when(prefix.rlike(rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"), prefix)
        .try_cast("date")
    )


def weekday_number(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(as_column(date_col)) - 1


def weekday_name(date_col: Column | str) -> Column:
    """Return the English name of the weekday."""
    return F.get(array_literal(WEEKDAY_NAMES, "string"), weekday_number(date_col))


def month_block_start(month_offset: Column | str, origin: date) -> Column:
    """Return the first day of the month that is ``month_offset`` months after ``origin``."""
    return F.add_months(F.lit(origin.replace(day=1)), as_column(month_offset))


def _split_date_parts(text: Column, separator: str) -> tuple[Column, Column, Column]:
    return (
        F.substring_index(text, separator, 1),
        F.substring_index(F.substring_index(text, separator, 2), separator, -1),
        F.substring_index(text, separator, -1),
    )
