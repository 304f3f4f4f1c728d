"""UTC date and time helpers, independent of the session and system time zones."""

import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    quarter,
    regexp_replace,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86400
UNKNOWN_PERIOD = "1970-01"
# An ISO 8601 year: four digits, or the signed expanded form for years outside 0000 to 9999.
YEAR_PATTERN = r"(?:-?[0-9]{4}|[+-][1-9][0-9]{4,6})"

_YEAR_0_EPOCH_DAY = -719_528
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}"
_ISO_TIME = r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_ISO_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)"


def is_period(text: str) -> bool:
    return re.fullmatch(rf"{YEAR_PATTERN}-(0[1-9]|1[0-2])", text) is not None


def year_and_month(period: str) -> tuple[int, int]:
    """Parse a period into (year, month), which unlike the string always sorts chronologically."""
    return int(period[:-3]), int(period[-2:])


def epoch_to_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def date_to_month(day: Column) -> Column:
    num_parts = when(unix_date(day) < _YEAR_0_EPOCH_DAY, 3).otherwise(2)
    return call_function("substring_index", day.cast("string"), lit("-"), num_parts)


def month_of_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a ``YYYY-MM`` period. Null timestamps map to 1970-01."""
    return coalesce(date_to_month(epoch_to_date(seconds)), lit(UNKNOWN_PERIOD))


def within_months(seconds: Column, periods: Sequence[str]) -> Column:
    """Build a pushdown-friendly range filter spanning ``periods``, which must be ascending."""
    if UNKNOWN_PERIOD in periods or not all(map(is_period, periods)):
        return lit(True)
    return (seconds >= _month_range(periods[0])[0]) & (
        seconds < _month_range(periods[-1])[1]
    )


def _month_range(period: str) -> tuple[int, int]:
    year, month = year_and_month(period)
    bounds = np.datetime64(12 * (year - 1970) + month - 1, "M") + np.arange(2)
    return tuple(bounds.astype("datetime64[s]").astype(np.int64).tolist())


def outside_months(seconds: Column, periods: Iterable[str]) -> Column:
    """Build a pushdown-friendly filter for timestamps that are null or outside all ``periods``."""
    ranges = [_month_range(period) for period in periods if is_period(period)]
    starts = {start for start, _ in ranges}
    ends = {end for _, end in ranges}
    is_outside = lit(True)
    for start, end in zip(sorted(starts - ends), sorted(ends - starts)):
        is_outside &= (seconds < start) | (seconds >= end)
    return seconds.isNull() | is_outside


def epoch_to_quarter(seconds: Column) -> Column:
    day = epoch_to_date(seconds)
    return concat(F.year(day).cast("string"), lit("-Q"), quarter(day).cast("string"))


def end_of_day(day: Column) -> Column:
    """Return the following midnight in epoch seconds."""
    return (unix_date(day).cast("bigint") + 1) * SECONDS_PER_DAY


def epoch_to_iso(seconds: Column) -> Column:
    """Format epoch seconds like ``2025-01-31T08:00:00.000Z``, preserving nulls."""
    day_seconds = pmod(seconds, lit(SECONDS_PER_DAY))
    time_part = format_string(
        "T%02d:%02d:%02d.000Z",
        floor(day_seconds / 3600),
        floor(day_seconds / 60) % 60,
        day_seconds % 60,
    )
    return concat(epoch_to_date(seconds).cast("string"), time_part)


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 string to a timestamp, or null if invalid. The offset defaults to UTC."""
    with_seconds = regexp_replace(text, r"^(.{11}\d{2}:\d{2})(?!:)", "$1:00")
    with_offset = (
        when(
            with_seconds.rlike(rf"{_ISO_DATE}{_ISO_TIME}{_ISO_OFFSET}\z"), with_seconds
        )
        .when(
            with_seconds.rlike(rf"{_ISO_DATE}{_ISO_TIME}\z"),
            concat(with_seconds, lit("Z")),
        )
        .when(text.rlike(rf"{_ISO_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def month_of_iso(text: Column) -> Column:
    """Return the UTC period of an ISO 8601 string, honouring its offset, or 1970-01 if invalid."""
    return month_of_epoch(unix_seconds(parse_iso(text)))
