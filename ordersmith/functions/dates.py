"""Date and instant parsing.

An *instant* is stripped ISO-8601 text: a date (``2023-01-05``) or a
date-time (``2023-01-05T10:00:00``, ``T`` or a space between date and time)
with optional seconds, an optional fraction and an optional ``Z`` or
``+hh:mm`` offset.  No zone means UTC.  It must name a real calendar date
(``2023-02-30`` is not one) in the years 1677 to 2262, so placeholders such
as ``9999-12-31`` never win a "latest signup" contest.  Its *day* is the UTC
calendar date, which an offset can move.

The text is first checked and taken apart with a regex, then rebuilt in one
canonical pattern for ``try_to_timestamp``, whose strict resolver rejects
impossible days.  The day is computed from epoch microseconds, so it does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.text import strip

INSTANT_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
MIN_YEAR = 1677
MAX_YEAR = 2262

_DATE_ONLY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_MICROS_PER_DAY = 86_400_000_000


def _full_instant(s: Column) -> Column:
    """Parse a stripped date-time text matching INSTANT_PATTERN (one regex pass)."""
    parts = F.split(F.regexp_replace(s, INSTANT_PATTERN, "$1-$2-$3|$4|$5|$6|$7|$8"), r"\|")

    def part(i: int, default: str) -> Column:
        return F.coalesce(F.nullif(parts[i], F.lit("")), F.lit(default))

    canonical = F.concat(
        parts[0], F.lit("T"), part(1, "00"), F.lit(":"), part(2, "00"), F.lit(":"), part(3, "00"),
        F.lit("."), F.substring(F.concat(parts[4], F.lit("000000")), 1, 6), part(5, "Z"),
    )
    return F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT))


def _midnight_utc(day: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86_400))


def parse_instant(col: Column) -> Column:
    """The instant named by the text as a timestamp, else null.

    Plain ``YYYY-MM-DD`` values (the common case) take a cast-only fast path;
    date-times are checked and canonicalized with one regex each.
    """
    s = strip(col)
    year_ok = F.substring(s, 1, 4).try_cast("int").between(MIN_YEAR, MAX_YEAR)
    date_only = s.rlike(_DATE_ONLY_PATTERN)
    return (
        F.when(year_ok & date_only, _midnight_utc(F.substring(s, 1, 10).try_cast("date")))
        .when(year_ok & s.rlike(INSTANT_PATTERN), _full_instant(s))
    )


def parse_day(col: Column) -> Column:
    """UTC day of an instant text, else null."""
    s = strip(col)
    year_ok = F.substring(s, 1, 4).try_cast("int").between(MIN_YEAR, MAX_YEAR)
    return (
        F.when(year_ok & s.rlike(_DATE_ONLY_PATTERN), s.try_cast("date"))
        .when(year_ok & s.rlike(INSTANT_PATTERN), utc_day(_full_instant(s)))
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_label(day: Column) -> Column:
    """Four-digit year, hyphen, two-digit month of a date (2023-06)."""
    return F.date_format(day, "yyyy-MM")


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    micros_per_hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros_per_hour)) * F.lit(micros_per_hour))
