"""UTC date and time arithmetic.

These helpers use epoch offsets instead of time-zone-aware functions, so results do not depend on
the session time zone.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    floor,
    inline,
    lit,
    pmod,
    struct,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

SECOND = 1
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

REPORTING_GRAINS = {"hour": HOUR, "day": DAY, "week": WEEK}

_FIRST_MONDAY = 4 * DAY


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def seconds_into_period(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the whole seconds elapsed in the period containing ``timestamp``. Weeks start on Monday."""
    return pmod(unix_seconds(timestamp) - _FIRST_MONDAY, lit(period_seconds))


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its second, minute, hour, day or week."""
    periods = floor((unix_seconds(timestamp) - _FIRST_MONDAY) / period_seconds)
    return timestamp_seconds(periods * period_seconds + _FIRST_MONDAY)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD hh:mm:ss`` in UTC, with fractional seconds if nonzero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return floor(seconds_into_period(timestamp, DAY) / HOUR).cast("int")


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def time_id_sort_key(timestamp: Column | str, id_col: str = "message_id") -> Column:
    """Build a numeric sort key that orders rows by timestamp, then by a ``bigint`` ID.

    A numeric key allows hash aggregation, whereas a struct key forces sort-based aggregation.
    """
    return unix_micros(timestamp).cast("decimal(19)") * lit(Decimal(2**64)) + col(
        id_col
    )


def reporting_periods(timestamp: Column | str) -> Column:
    """Explode a timestamp into ``grain`` and ``period_start`` rows for its hour, day and week."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start(timestamp, period_seconds).alias("period_start"),
        )
        for grain, period_seconds in REPORTING_GRAINS.items()
    ]
    return inline(array(*periods))
