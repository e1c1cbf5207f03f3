"""Expressions that parse timestamps and derive UTC calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    instr,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_element_at,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from gridlens.functions.text import SPACE, trimmed

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
MICROS_PER_SECOND = 1_000_000

_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_TIMESTAMP_PATTERN = rf"\A{SPACE}*(?!0000)\d{{4}}-\d\d-\d\d(?:{_HOUR_MINUTE_PATTERN}(?::\d\d)?(?:Z|[+-]\d\d(?::\d\d)?)?)?{SPACE}*\z"
# Maps whole-hour UTC offset suffixes to seconds. The lookup is linear, so the most common come first.
_OFFSETS = {"": 0, "Z": 0} | {
    f"{hours:+03d}{minutes}": hours * HOUR_SECONDS
    for hours in sorted(range(-12, 15), key=abs)
    for minutes in (":00", "")
}


def parse_instant(text: Column) -> Column:
    """Parse `YYYY-MM-DD[(T| )HH:MM[:SS][Z|(+|-)HH[:MM]]]` as a timestamp; return null for anything else.

    Surrounding whitespace is ignored and a time without an offset is UTC. Spark's own cast accepts far more
    (`2026`, `10:15`, named zones), so the format is validated first.
    """
    with_seconds = regexp_replace(
        trimmed(text), rf"({_HOUR_MINUTE_PATTERN})(?!:)", "$1:00"
    )
    return coalesce(
        _parse_instant_fast(text),
        when(text.rlike(_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")),
    )


def _parse_instant_fast(text: Column) -> Column:
    """Parse the most common timestamp formats on a fast path; return null for any other format.

    This runs on every raw row, where a regular expression and a time-zone lookup would double the cost of
    a scan. Once the separator positions and the final digit are checked, the cast validates the rest.
    """
    raw_bytes = text.cast("binary")

    def slice_text(position: int, length: int = 1) -> Column:
        return substring(raw_bytes, position, length).cast("string")

    last_digit = when(octet_length(text) == 16, slice_text(16)).when(
        slice_text(17) == ":", slice_text(19)
    )
    has_valid_layout = (
        (text >= "0001") & (instr(text, "-") == 5) & (instr(text, ":") == 14)
    )
    serialized_offsets = ",".join(
        f"{suffix}={seconds}" for suffix, seconds in _OFFSETS.items()
    )
    offsets = expr(
        f"CAST(str_to_map('{serialized_offsets}', ',', '=') AS map<string, int>)"
    )
    seconds = unix_seconds(slice_text(1, 19).try_cast("timestamp")) - try_element_at(
        offsets, slice_text(20, 7)
    )
    return when(
        has_valid_layout & last_digit.try_cast("int").isNotNull(),
        timestamp_seconds(seconds),
    )


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the epoch."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def hour_start(ts: Column | str) -> Column:
    return floor_to(ts, HOUR_SECONDS)


def epoch_hour(ts: Column | str) -> Column:
    """Return whole hours since the epoch, used to order time-based windows."""
    return floor(unix_seconds(ts) / HOUR_SECONDS)


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(ts) + lit(HOUR_SECONDS * MICROS_PER_SECOND) * hours
    )


def hour_of_day(ts: Column | str) -> Column:
    return pmod(epoch_hour(ts), lit(24)).cast("int")


def utc_day(ts: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(ts) / DAY_SECONDS).cast("int"))


def monday_of(day: Column | str) -> Column:
    return trunc(day, "week")


def week_start(ts: Column | str) -> Column:
    return monday_of(utc_day(ts))


def month_start(ts: Column | str) -> Column:
    return trunc(utc_day(ts), "month")


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5
