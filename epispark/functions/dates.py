"""Date parsing and epidemiological calendar functions. Weeks are ISO weeks, which start on Monday."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    datediff,
    expr,
    extract,
    floor,
    lit,
    lpad,
    regexp_replace,
    sequence,
    timestamp_seconds,
    trim,
    trunc,
    unix_date,
    unix_seconds,
    weekofyear,
    when,
)

from epispark.functions.columns import ColumnOrName, column

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

YearBasis = Literal["iso", "calendar"]

_YEAR = r"((?!0000)\d{4})"
_ISO_DAY = rf"\A{_YEAR}-\d\d-\d\d\z"

# Source date formats, each mapped to the regex replacement that normalizes it to year-month-day.
_DATE_FORMAT_PATTERNS = {
    rf"\A{_YEAR}-(\d\d?)-(\d\d?)\z": "$1-$2-$3",
    rf"\A{_YEAR}-(\d\d)-(\d\d) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z": "$1-$2-$3",
    rf"\A{_YEAR}/(\d\d)/(\d\d)\z": "$1-$2-$3",
    rf"\A(\d\d)/(\d\d)/{_YEAR}\z": "$3-$1-$2",
    rf"\A{_YEAR}(\d\d)(\d\d)\z": "$1-$2-$3",
}


def matches_iso_format(text: ColumnOrName) -> Column:
    """Return true if the text matches the yyyy-MM-dd format, whether or not it is a valid date."""
    return column(text).rlike(_ISO_DAY)


def strict_date(text: ColumnOrName) -> Column:
    """Parse a valid date in exactly yyyy-MM-dd format, returning null otherwise.

    A plain cast would also accept '2022-06', '44562' and surrounding whitespace.
    """
    text = column(text)
    return when(matches_iso_format(text), text.try_cast("date"))


def lenient_date(text: ColumnOrName) -> Column:
    """Trim the text and parse it as a date in any supported format, returning null if it is invalid."""
    text = column(text)
    trimmed = trim(text)
    normalized = when(matches_iso_format(text), text)
    for pattern, replacement in _DATE_FORMAT_PATTERNS.items():
        normalized = normalized.when(
            trimmed.rlike(pattern), regexp_replace(trimmed, pattern, replacement)
        )
    return normalized.try_cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(day, "week")


def week_end(day: ColumnOrName) -> Column:
    """Return the Sunday on or after the date."""
    return date_add(week_start(day), 6)


def weeks_between(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the number of weeks from the week of ``start_date`` to the week of ``end_date``."""
    return (datediff(week_start(end_date), week_start(start_date)) / 7).cast("int")


def date_sequence(
    start_date: ColumnOrName, end_date: ColumnOrName, step: int = 1
) -> Column:
    """Return an array of dates ``step`` days apart over an inclusive range. Requires ``start_date <= end_date``."""
    return sequence(start_date, end_date, expr(f"INTERVAL {step:d} DAYS"))


def iso_year(day: ColumnOrName) -> Column:
    """Return the ISO week-numbering year of the date, e.g. 2021 for 1 January 2022."""
    return extract(lit("YEAROFWEEK"), day)


def epi_week(day: ColumnOrName, year_basis: YearBasis = "iso") -> dict[str, Column]:
    """Return the year, ISO week number and label (e.g. '2022-W04') of a date, keyed by column name.

    With the calendar year basis, 1 January 2022 falls in week 52 of 2022 instead of 2021.
    """
    day = column(day)
    year = {"iso": iso_year, "calendar": F.year}[year_basis](day)
    week = weekofyear(day)
    label = concat(lpad(year, 4, "0"), lit("-W"), lpad(week, 2, "0"))
    return {"epi_year": year, "epi_week_num": week, "epi_week_label": label}


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp for 00:00 UTC on the date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)
