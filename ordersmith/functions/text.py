"""Text normalization expressions.

Two notions of "blank" coexist on purpose:

* the cleaning rules strip Unicode white space (tabs, newlines, no-break
  spaces, ideographic spaces ...) at both ends, as a Python ``str.strip``
  would;
* the source-profiling checks trim only the space character, as the SQL
  ``TRIM`` of a relational database does, so a value made of tabs is not
  blank there.

Everything is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by strip(): the Unicode White_Space property (tab, line
# feed, vertical tab, form feed, carriage return, space, next line, no-break
# space, ogham space, en quad .. hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space) plus the
# four ASCII information separators 0x1c-0x1f that Python also strips.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Default email for customers without a usable address.
UNKNOWN_EMAIL = "unknown@domain.com"


def strip(col: Column) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_blank_unicode(col: Column) -> Column:
    """True when the value is null or only Unicode white space."""
    return col.isNull() | (strip(col) == F.lit(""))


def is_blank_sql(col: Column) -> Column:
    """True when the value is null or empty after trimming spaces only."""
    return F.trim(F.coalesce(col, F.lit(""))) == F.lit("")


def normalize_email(col: Column) -> Column:
    """Stripped, lower-cased email; null or empty becomes the default."""
    return F.coalesce(F.nullif(F.lower(strip(col)), F.lit("")), F.lit(UNKNOWN_EMAIL))


def normalize_phone(col: Column) -> Column:
    """Only the Unicode decimal digits of the text, in order; null when none."""
    return F.nullif(F.regexp_replace(col, r"(?U)\D", ""), F.lit(""))


def normalize_currency(col: Column) -> Column:
    """Stripped, upper-cased code; null stays null, blank becomes ''."""
    return F.upper(strip(col))


_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def sql_currency_key(col: Column) -> Column:
    """Currency key as the profiling SQL builds it: spaces trimmed, ASCII letters upper-cased."""
    return F.translate(F.trim(col), _ASCII_LOWER, _ASCII_UPPER)
