"""Column expressions built only from Spark's built-in functions."""

from ordersmith.functions.dates import month_label, parse_day, parse_instant, utc_day, utc_hour
from ordersmith.functions.money import round_cents, rate_used, sum_cents, to_usd
from ordersmith.functions.numbers import (
    is_number,
    leading_number,
    parse_double,
    parse_integer_id,
    parse_truncated_id,
)
from ordersmith.functions.text import (
    UNKNOWN_EMAIL,
    is_blank_sql,
    is_blank_unicode,
    normalize_currency,
    normalize_email,
    normalize_phone,
    strip,
)

__all__ = [
    "UNKNOWN_EMAIL",
    "is_blank_sql",
    "is_blank_unicode",
    "is_number",
    "leading_number",
    "month_label",
    "normalize_currency",
    "normalize_email",
    "normalize_phone",
    "parse_day",
    "parse_double",
    "parse_instant",
    "parse_integer_id",
    "parse_truncated_id",
    "rate_used",
    "round_cents",
    "strip",
    "sum_cents",
    "to_usd",
    "utc_day",
    "utc_hour",
]
