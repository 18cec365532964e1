"""Column expressions on hand-written edge values.

All values below are made up for the tests, many deliberately malformed.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordersmith import functions as fn


def _eval(spark, expr_fn, values, input_type="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {input_type}")
    rows = df.select("i", expr_fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_strip_removes_unicode_white_space(spark):
    values = [" \t a b \n", " x　", " ", None, "keep"]
    assert _eval(spark, fn.strip, values) == ["a b", "x", "", None, "keep"]


def test_blank_sql_trims_spaces_only(spark):
    values = ["   ", "\t", "", None, " x "]
    assert _eval(spark, fn.is_blank_sql, values) == [True, False, True, True, False]


def test_email_normalization(spark):
    values = [" NEW@EXAMPLE.COM ", None, "   ", " Not-An-Email\t", ""]
    assert _eval(spark, fn.normalize_email, values) == [
        "new@example.com", "unknown@domain.com", "unknown@domain.com", "not-an-email", "unknown@domain.com",
    ]


def test_phone_keeps_unicode_digits(spark):
    # Arabic-Indic digits are kept unconverted; an extension's digits stay.
    values = ["+1 (555) 123-4567", None, "---", "", "١٢ 34", "5551234.0", "555-1234 ext. 9"]
    assert _eval(spark, fn.normalize_phone, values) == [
        "15551234567", None, None, None, "١٢34", "55512340", "55512349",
    ]


def test_currency_normalization(spark):
    values = [" eur\t", None, "  ", "XBT", " usd"]
    assert _eval(spark, fn.normalize_currency, values) == ["EUR", None, "", "XBT", "USD"]


def test_numbers(spark):
    values = ["1.0", "1e3", "1d", "NaN", "inf", "1,000", "", " 12.5 ", ".5", "-Infinity", "0x1p3", "12.5e2", None]
    assert _eval(spark, fn.parse_double, values) == [
        1.0, 1000.0, None, None, None, None, None, 12.5, 0.5, None, None, 1250.0, None,
    ]


def test_integer_ids_keep_every_digit(spark):
    values = ["9007199254740993", "007", "7.0", "1.5", "ORD-1", "99999999999999999999", "", "nan", " 12 ", "1e3", None]
    assert _eval(spark, fn.parse_integer_id, values) == [
        9007199254740993, 7, 7, None, None, None, None, None, 12, 1000, None,
    ]


def test_truncated_ids(spark):
    values = ["12.7", "-12.7", "C12", "n/a", "100000011588.0", " 5 "]
    assert _eval(spark, fn.parse_truncated_id, values) == [12, -12, None, None, 100000011588, 5]


def test_leading_number(spark):
    values = ["12abc", "abc", "1,234.50", "12.5e2", "", "NaN", " -3x", None, "0"]
    assert _eval(spark, fn.leading_number, values) == [12.0, 0.0, 1.0, 1250.0, 0.0, 0.0, -3.0, None, 0.0]


def test_days_are_utc(spark):
    values = [
        "2023-01-01T23:30:00-05:00", "2023-02-30", "01/02/2023", "9999-12-31", "12:30:00",
        "2023-01-05", "2023-01-05 10:00:00", "2023-01-05T10:00:00.123456Z", "2023/01/05", "TBD", "",
        "1900-01-01", "2023-01-01T00:30:00+02:00",
    ]
    assert _eval(spark, fn.parse_day, values) == [
        dt.date(2023, 1, 2), None, None, None, None,
        dt.date(2023, 1, 5), dt.date(2023, 1, 5), dt.date(2023, 1, 5), None, None, None,
        dt.date(1900, 1, 1), dt.date(2022, 12, 31),
    ]


def test_instants_keep_time_and_offset(spark):
    values = ["2023-03-01T10:00:00+02:00", "2023-03-01T08:00:00Z", "2023-03-01", "2023-03-01 08:00:00.5"]
    out = _eval(spark, lambda c: F.unix_micros(fn.parse_instant(c)), values)
    base = int(dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert out == [base + 8 * 3_600_000_000, base + 8 * 3_600_000_000, base, base + 8 * 3_600_000_000 + 500_000]


@pytest.mark.parametrize("amount,expected", [(0.125, 0.12), (1.015, 1.01), (0.004, 0.0), (2.675, 2.68)])
def test_cents_round_half_even_on_binary_value(spark, amount, expected):
    assert _eval(spark, fn.round_cents, [amount], "double") == [expected]


def test_profiling_currency_key_upper_cases_ascii_only(spark):
    from ordersmith.functions.text import sql_currency_key

    values = [" eur ", "\teur", "éur", None]
    assert _eval(spark, sql_currency_key, values) == ["EUR", "\tEUR", "éUR", None]
