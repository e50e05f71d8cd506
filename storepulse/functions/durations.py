"""Convert durations, given as ``timedelta`` or strings like ``"5 seconds"``, to microseconds."""

import re
from datetime import timedelta

Duration = str | timedelta

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_UNITS = {
    "microsecond": 1,
    "millisecond": MILLISECOND,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": 7 * DAY,
}
_DURATION_PATTERN = re.compile(rf"([+-]?[0-9]+) *({'|'.join(_UNITS)})s?")


def to_micros(duration: Duration) -> int:
    """Convert a duration to microseconds. Zero and negative durations are allowed."""
    if isinstance(duration, timedelta):
        return duration // timedelta(microseconds=1)
    match = _DURATION_PATTERN.fullmatch(str(duration).strip())
    if match is None:
        raise ValueError(
            f"not a duration: {duration!r}; write it like '5 seconds' or '1 hour'"
        )
    return int(match[1]) * _UNITS[match[2]]


def positive_micros(duration: Duration) -> int:
    """Convert a duration that must be positive, such as a window size, to microseconds."""
    micros = to_micros(duration)
    if micros <= 0:
        raise ValueError(f"the duration must be positive: {duration!r}")
    return micros


def non_negative_micros(duration: Duration) -> int:
    """Convert a duration that must be non-negative, such as a timeout, to microseconds."""
    micros = to_micros(duration)
    if micros < 0:
        raise ValueError(f"the duration must not be negative: {duration!r}")
    return micros


def format_duration(micros: int) -> str:
    """Format a duration for this library and for Spark's ``window`` and ``withWatermark``."""
    return f"{micros} microseconds"
