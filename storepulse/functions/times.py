"""Timestamp arithmetic on epoch microseconds, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.durations import DAY, SECOND


def floor_div(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add a signed number of microseconds to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the period that contains ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in signed seconds, truncating each timestamp to the second first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def ntz_to_utc_timestamp(timestamp_ntz: Column | str) -> Column:
    """Interpret a timestamp without time zone as UTC and return the corresponding instant."""
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", _ntz_epoch(), timestamp_ntz)
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC with at least one fractional digit: ``2024-02-28 01:05:00.0``."""
    micros = F.unix_micros(timestamp)
    text = F.timestamp_add("MICROSECOND", micros, _ntz_epoch()).cast("string")
    return F.when(micros % SECOND == 0, F.concat(text, F.lit(".0"))).otherwise(text)


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
