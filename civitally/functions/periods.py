"""Calendar arithmetic on wall-clock timestamps, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitally.functions import ColumnOrName

GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(time, "month")


def quarter_start(time: ColumnOrName) -> Column:
    """Return the first day of the calendar quarter."""
    return F.trunc(time, "quarter")


def quarter_label(time: ColumnOrName) -> Column:
    """Format the calendar quarter as a string, such as ``2015 Q1``."""
    return F.concat(F.year(time), F.lit(" Q"), F.quarter(time))


def explode_grains(time: ColumnOrName) -> Column:
    """Explode a timestamp into month, quarter and year rows of ``grain`` and ``period_start``."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc(time, grain).alias("period_start")
        )
        for grain in GRAIN_MONTHS
    ]
    return F.inline(F.array(*periods))


def date_sequence(start: date, end: date, step: str = "1 day") -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive; empty if ``end < start``."""
    if end < start:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {step}"))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed calendar days from ``start`` to ``end``; 23:59 to 00:01 is one day."""
    return F.datediff(end, start)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day).cast("timestamp_ntz")


def time_of_day(time: str) -> Column:
    """Format a timestamp as ``HH:mm:ss.SSS``, truncated to milliseconds.

    ``date_format`` would convert through the session time zone and shift timestamps that fall in a
    daylight-saving gap.
    """
    time_str = F.substring_index(F.col(time).cast("string"), " ", -1)
    millis = F.rpad(F.substring(time_str, 10, 3), 3, "0")
    return F.concat(F.substring(time_str, 1, 8), F.lit("."), millis)


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a wall-clock timestamp or date to epoch microseconds, for use as an ordering key."""
    elapsed = F.to_timestamp_ntz(time) - start_of_day(date(1970, 1, 1))
    return F.call_function("div", elapsed, F.expr("INTERVAL 1 MICROSECOND"))
