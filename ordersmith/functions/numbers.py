"""Numeric parsing of text columns.

A *number* is stripped text made of an optional sign, ASCII digits with an
optional fraction (or a fraction alone) and an optional exponent.  Commas,
``NaN`` and infinity are not numbers.  The regex gate comes first because a
bare cast would also accept ``1d``, ``0x1p3`` or ``NaN``.

Identifiers are read off their digits rather than through ``double`` or a
decimal type, so that ids and fractions of any length keep every digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.text import strip

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Longest numeric prefix after leading white space, as a relational
# database's text-to-real cast reads it ("12abc" -> 12, "abc" -> 0).
_LEADING_NUMBER_PATTERN = r"^[ \t\n\r\f\x0b]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"

# Up to 18 digits always fits a 64-bit integer.
_PLAIN_ID_PATTERN = r"^[+-]?[0-9]{1,18}$"
# More digits than any 64-bit integer has.
_TOO_LONG = 20


def is_number(col: Column) -> Column:
    """True when the stripped text is a number (null for null input)."""
    return strip(col).rlike(NUMBER_PATTERN)


def parse_double(col: Column) -> Column:
    """The number as a finite double, else null."""
    s = strip(col)
    value = s.try_cast("double")
    return F.when(
        s.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))),
        value,
    )


def _whole_part(col: Column) -> tuple[Column, Column]:
    """A number's whole part as a 64-bit integer, and whether a fraction is left over.

    Both are read off the digits, so no digit is rounded away however long the number is.  Without
    a number, or beyond 64 bits, the whole part is null.
    """
    s = strip(col)
    fraction = F.regexp_extract(s, r"\.([0-9]*)", 1)
    digits = F.concat(F.regexp_extract(s, r"^[+-]?([0-9]*)", 1), fraction)
    exponent = F.regexp_extract(s, r"[eE]([+-]?[0-9]+)$", 1)
    shift = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int")) - F.length(fraction)
    before = F.length(digits) + shift  # digits before the point
    whole = (
        F.when(before <= 0, F.lit(""))
        .when(shift > 0, F.concat(digits, F.repeat(F.lit("0"), F.least(shift, F.lit(_TOO_LONG)))))
        .otherwise(F.left(digits, before))
    )
    rest = F.when(before <= 0, digits).when(shift >= 0, F.lit("")).otherwise(F.right(digits, -shift))
    size = F.ltrim(whole, F.lit("0"))
    value = F.concat(F.when(s.startswith("-"), "-").otherwise(""), F.when(size == "", "0").otherwise(size))
    return F.when(s.rlike(NUMBER_PATTERN), value.try_cast("bigint")), rest.rlike("[1-9]")


def parse_integer_id(col: Column) -> Column:
    """An integer id: a number without fractional part within 64-bit range.

    ``007`` and ``7.0`` give 7; ``1.5``, ``1e-20``, ``ORD-1`` and a 20-digit value give null.  Plain
    digit strings (the common case) are cast directly.
    """
    s = strip(col)
    whole, fraction = _whole_part(col)
    return F.when(s.rlike(_PLAIN_ID_PATTERN), s.try_cast("bigint")).otherwise(F.when(~fraction, whole))


def parse_truncated_id(col: Column) -> Column:
    """A number truncated toward zero to a 64-bit integer (12.7 -> 12), else null."""
    s = strip(col)
    return F.when(s.rlike(_PLAIN_ID_PATTERN), s.try_cast("bigint")).otherwise(_whole_part(col)[0])


def leading_number(col: Column) -> Column:
    """Leading numeric prefix as a double, 0 when there is none; null stays null."""
    prefix = F.regexp_extract(col, _LEADING_NUMBER_PATTERN, 1)
    return F.when(col.isNotNull(), F.coalesce(prefix.try_cast("double"), F.lit(0.0)))
