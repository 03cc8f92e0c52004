"""Parsers for message fields. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, try_validate_utf8, when

# Patterns for a purchase's event time.
_DATE = r"(?!0000)\d{4}-\d\d?-\d\d?"
_TIME_OF_DAY = r"[ T]\d\d?:\d\d?:\d\d?(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# The two window start formats that the store accepts.
_ISO_WINDOW_START = _DATE + r"T\d\d?:\d\d?:\d\d?\.\d{1,6}Z"
_PLAIN_WINDOW_START = _DATE + r" \d\d?:\d\d?:\d\d?"

_INTEGER = r"-?\d+"
_NUMBER = _INTEGER + r"(?:\.\d+)?(?:[eE][+-]?\d+)?"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def parse_event_time(text: Column) -> Column:
    """Parse a purchase's event time. The time zone defaults to UTC and the time of day to midnight."""
    with_timezone = (
        when(_full_match(text, _DATE + _TIME_OF_DAY), concat(text, lit("Z")))
        .when(_full_match(text, _DATE + _TIME_OF_DAY + _ZONE), text)
        .when(_full_match(text, _DATE), concat(text, lit("T00:00:00Z")))
    )
    return with_timezone.try_cast("timestamp")


def parse_clock_time(text: Column) -> Column:
    """Parse like ``parse_event_time``, but return null for date-only input, which has no minute."""
    return when(~_full_match(text, _DATE), parse_event_time(text))


def parse_window_start(text: Column) -> Column:
    """Parse ``Y-M-DTh:m:s.fZ`` or ``Y-M-D h:m:s`` as a UTC timestamp."""
    with_timezone = when(_full_match(text, _ISO_WINDOW_START), text).when(
        _full_match(text, _PLAIN_WINDOW_START), concat(text, lit("Z"))
    )
    return with_timezone.try_cast("timestamp")


def parse_number(text: Column) -> Column:
    """Parse a JSON-style number as a double."""
    return when(_full_match(text, _NUMBER), text.try_cast("double"))


def parse_count(text: Column, is_quoted: Column) -> Column:
    """Parse an integer. Other numbers are truncated if unquoted and non-negative, else null."""
    truncated = text.try_cast("decimal(38,18)").try_cast("long")
    return when(_full_match(text, _INTEGER), text.try_cast("long")).when(
        parse_number(text) >= 0, when(~is_quoted, truncated)
    )
