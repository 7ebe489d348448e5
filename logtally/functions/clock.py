"""Event-time arithmetic on epoch microseconds, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Invalid input returns null.

    The format is validated first because a plain cast would also accept "2026" or "12:30".
    """
    with_timezone = F.when(
        text.rlike(rf"{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
    ).when(text.rlike(rf"{_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return with_timezone.try_cast("timestamp")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift(ts: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def window_start(ts: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``ts``."""
    return F.timestamp_micros(_floor_micros(ts, duration))


def window_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the sequential index of the epoch-aligned tumbling window containing ``ts``."""
    return F.call_function(
        "div", _floor_micros(ts, duration), F.lit(to_micros(duration))
    )


def window_start_from_index(index: Column, duration: timedelta) -> Column:
    """Return the start of the window with the given index."""
    return F.timestamp_micros(index.cast("bigint") * to_micros(duration))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(window_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(window_index(ts, HOUR), F.lit(24)).cast("int")


def utc_midnight(day: Column | date) -> Column:
    """Return the timestamp at the start of the given UTC date."""
    return window_start_from_index(F.unix_date(F.lit(day)), DAY)


def is_on_dates(ts: str, days: Sequence[date]) -> Column:
    """Check whether a timestamp falls on any given UTC date; empty ``days`` matches all rows.

    Uses timestamp range predicates so that the filter can be pushed down to the Parquet scan.
    """
    ranges = [
        (F.col(ts) >= utc_midnight(day)) & (F.col(ts) < utc_midnight(day + DAY))
        for day in days
    ]
    return reduce(or_, ranges) if ranges else F.lit(True)


def _floor_micros(ts: Column | str, duration: timedelta) -> Column:
    epoch_micros = F.unix_micros(ts)
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
