"""Time-zone-independent helpers for day:month:year dates and hour:minute:second times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazemart.functions.values import column

_DATE_PATTERN = r"\A[0-9]{1,2}:[0-9]{1,2}:(?!0000)[0-9]{4}\z"
_TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def parse_date(text: Column | str) -> Column:
    """Parse a ``d:m:yyyy`` date, with or without zero padding. Return null for invalid input."""
    text = column(text)
    day = F.substring_index(text, ":", 1)
    month = F.substring_index(F.substring_index(text, ":", 2), ":", -1)
    year = F.substring_index(text, ":", -1)
    return F.when(
        text.rlike(_DATE_PATTERN), F.concat_ws("-", year, month, day).try_cast("date")
    )


def parse_time(text: Column | str) -> Column:
    """Normalize an ``h:m:s`` time to ``hh:mm:ss``. Return null for invalid input."""
    text = column(text)
    padded = F.when(F.length(text) == 8, text).otherwise(
        F.regexp_replace(text, r"\b([0-9])\b", "0$1")
    )
    return F.when(text.rlike(_TIME_PATTERN), padded)


def parse_date_strictly(text: Column | str) -> Column:
    """Like ``parse_date``, but fail the job on an invalid value and include it in the error message."""
    return _require_parsed(parse_date(text), column(text), "date (d:m:yyyy)")


def parse_time_strictly(text: Column | str) -> Column:
    """Like ``parse_time``, but fail the job on an invalid value and include it in the error message."""
    return _require_parsed(parse_time(text), column(text), "time (h:m:s)")


def _require_parsed(parsed: Column, text: Column, expected_format: str) -> Column:
    parse_error = F.raise_error(
        F.format_string(f"'%s' is not a valid {expected_format}", text)
    )
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def calendar_fields(date: Column | str) -> dict[str, Column]:
    """Return the calendar columns of the date dimension."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_year": F.dayofyear(date),
    }


def year_month(date: Column | str) -> Column:
    """Return the year and month as a ``yyyyMM`` integer, such as 202403."""
    return F.year(date) * 100 + F.month(date)
