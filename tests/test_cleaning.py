"""Customer cleaning, rate preparation and the nine order rules on small built inputs.

The customer, order and rate rows are made up for the tests; many are deliberately malformed.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordersmith.operators import customers as C
from ordersmith.operators import orders as O
from ordersmith.operators import rates as R
from ordersmith.operators.joins import flag_join
from ordersmith.plans import queries as Q
from ordersmith.sources.raw import MissingColumnsError
from tests.conftest import text_frame

CUSTOMER_COLS = ["_src_seq", "customer_id", "full_name", "email", "phone", "signup_date"]
ORDER_COLS = ["_src_seq", "order_id", "customer_id", "order_date", "total_amount", "currency", "status"]
RATE_COLS = ["date", "currency", "rate_to_usd"]


def customers(spark, rows):
    return text_frame(spark, CUSTOMER_COLS, rows, {"_src_seq": "bigint"})


def orders(spark, rows):
    return text_frame(spark, ORDER_COLS, rows, {"_src_seq": "bigint"})


def rates(spark, rows):
    return text_frame(spark, RATE_COLS, rows)


def reasons(df):
    return {r["_src_seq"]: r["rejection_reason"] for r in df.select("_src_seq", "rejection_reason").collect()}


def test_one_whole_record_wins_per_customer(spark):
    """The newest record is taken as it is: its missing phone isn't filled from an older one."""
    raw = customers(spark, [
        (0, "501", "Ines Prado", "ines@shop.test", "+34 91 000 11", "2021-06-30"),
        (1, "501.0", "Inés Prado-Gil", "\tINES.GIL@Shop.Test", "---", "2022-11-15"),
        (2, "502", None, "   ", "0049-30", "2020-02-29"),
    ])
    out = {r["customer_id"]: tuple(r)[1:] for r in C.clean_customers(raw).collect()}
    assert out == {
        501: ("Inés Prado-Gil", "ines.gil@shop.test", None, dt.date(2022, 11, 15)),
        502: (None, "unknown@domain.com", "004930", dt.date(2020, 2, 29)),
    }


def test_ties_go_to_the_later_record_and_time_of_day_counts(spark):
    raw = customers(spark, [
        (0, "7", "A", None, None, "2023-01-01T10:00:00Z"),
        (1, "7", "B", None, None, "2023-01-01T09:00:00Z"),
        (2, "8", "C", None, None, "2023-01-01"),
        (3, "8", "D", None, None, "2023-01-01"),
        (4, "9", "E", None, None, "2023-01-02T01:00:00+02:00"),
        (5, "9", "F", None, None, "2023-01-01T23:30:00Z"),
    ])
    out = {r["customer_id"]: r["full_name"] for r in C.clean_customers(raw).collect()}
    assert out == {7: "A", 8: "D", 9: "F"}


def test_unusable_customer_records_are_dropped_and_fractions_truncate(spark):
    raw = customers(spark, [
        (0, None, "x", None, None, "2023-01-01"),
        (1, "C5", "x", None, None, "2023-01-01"),
        (2, "12.7", "trunc", None, None, "2023-01-01"),
        (3, "12", "older", None, None, "2022-01-01"),
        (4, "13", "bad date", None, None, "not-a-date"),
        (5, "14", "placeholder", None, None, "9999-12-31"),
    ])
    out = {r["customer_id"]: r["full_name"] for r in C.clean_customers(raw).collect()}
    assert out == {12: "trunc"}
    kept = {r["_src_seq"] for r in C.drop_invalid_customers(raw).collect()}
    assert kept == {2, 3}


def test_missing_customer_columns_are_listed_sorted(spark):
    raw = text_frame(spark, ["customer_id", "full_name"], [("1", "x")])
    with pytest.raises(MissingColumnsError, match=r"\['email', 'phone', 'signup_date'\]"):
        C.clean_customers(raw)


def test_duplicate_valid_rate_keys_fail(spark):
    raw = rates(spark, [("2023-01-01", "EUR", "1.1"), ("2023-01-01", " eur ", "1.2"), ("2023-01-01", "GBP", "0")])
    with pytest.raises(R.DuplicateRateKeysError, match="Duplicate exchange-rate keys"):
        R.valid_rates(raw)
    assert R.rate_key_guard(raw).collect()[0]["n"] == 2


def test_unusable_rates_are_dropped_silently(spark):
    raw = rates(spark, [
        ("2023-01-01", "EUR", "1.1"), ("2023-01-01", "EUR", "0"), ("yesterday", "EUR", "1"),
        ("2023-01-01", "  ", "1"), ("2023-01-01T00:00:00Z", "gbp", "1,2"), ("2023-01-02", "gbp", "n/a"),
    ])
    out = R.valid_rates(raw).collect()
    assert [(r["rate_date"], r["currency_key"], r["rate"]) for r in out] == [(dt.date(2023, 1, 1), "EUR", 1.1)]


def _known(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_id bigint")


def test_rates_apply_to_their_own_day_only(spark):
    """A Friday's rate isn't carried into the weekend; dollars never need one."""
    raw = orders(spark, [
        (1, "8101", "77", "2022-04-01", "12.345", "chf", "SHIPPED"),
        (2, "8102", "77", "2022-04-02", "12.345", "CHF", "SHIPPED"),
        (3, "8103", "77", "2022-04-02", "0.004", "usd ", "COMPLETED"),
        (4, "8104", "77", "2022-04-02T23:30:00-02:00", "3e1", "CHF", None),
    ])
    rt = rates(spark, [("2022-04-01", "CHF", "2"), ("2022-04-03", " chf", "0.5"), ("2022-04-02", "USD", "7")])
    classified = O.classify(raw, rt, _known(spark, [77]))
    assert reasons(classified) == {1: None, 2: "missing_exchange_rate", 3: None, 4: None}
    valid = {r["order_id"]: (r["exchange_rate_used"], r["usd_amount"]) for r in O.valid_orders(classified).collect()}
    assert valid == {8101: (2.0, 24.69), 8103: (1.0, 0.0), 8104: (0.5, 15.0)}


def test_ids_repeat_by_value_not_by_text(spark):
    """Different spellings of an id are the same id, even if another copy breaks a later rule."""
    raw = orders(spark, [
        (1, "4400", "3", "2024-02-01", "5", "USD", None),
        (2, " 4.4e3", "3", "2024-02-02", "free", "USD", None),
        (3, "+4401", "3", "2024-02-02", "5", "USD", None),
        (4, "4401.5", "3", "2024-02-02", "5", "USD", None),
    ])
    out = reasons(O.classify(raw, rates(spark, []), _known(spark, [3])))
    assert out == {1: "duplicate_order_id", 2: "duplicate_order_id", 3: None, 4: "invalid_order_id"}


def test_the_first_broken_rule_is_the_reason(spark):
    """From row to row one more of the rules is kept, so the next one in order shows."""
    raw = orders(spark, [
        (1, None, "guest", "TBD", "free", None, None),
        (2, "#N/A", "guest", "TBD", "free", None, None),
        (3, "31", "guest", "TBD", "free", None, None),
        (4, "32", "6.25", "TBD", "free", None, None),
        (5, "33", "600", "TBD", "free", None, None),
        (6, "34", "6", "2023/04/05", "free", None, None),
        (7, "35", "6", "2023-04-31", "0", None, None),
        (8, "36", "6", "2023-04-30", "NaN", None, None),
        (9, "37", "6", "2023-04-30", "0.01", " \t", None),
        (10, "38", "6", "2023-04-30", "0.01", "XBT", None),
        (11, "98765432109876543210", "6", "2023-04-30", "1", "USD", None),
    ])
    out = reasons(O.classify(raw, rates(spark, []), _known(spark, [6])))
    assert [out[i] for i in range(1, 12)] == [
        "missing_order_id", "invalid_order_id", "missing_or_invalid_customer_id", "missing_or_invalid_customer_id",
        "customer_not_found", "invalid_order_date", "invalid_order_date", "invalid_or_nonpositive_amount",
        "missing_currency", "missing_exchange_rate", "invalid_order_id",
    ]


def test_unknown_customers_are_judged_only_against_a_given_set(spark):
    """No set means that the load's own guard looks at them; an empty set knows nobody."""
    raw = orders(spark, [(i, str(60 + i), str(i), "2022-08-08", "9.99", "USD", "PENDING") for i in (1, 2, 3)])
    found = {}
    for name, known in (("none", None), ("two", [2, 3, 3]), ("empty", [])):
        side = None if known is None else _known(spark, known)
        found[name] = [i for i, r in sorted(reasons(O.classify(raw, rates(spark, []), side)).items()) if r == "customer_not_found"]
    assert found == {"none": [], "two": [1], "empty": [1, 2, 3]}


def test_rejected_rows_keep_raw_text_and_schema_when_empty(spark):
    raw = orders(spark, [(1, " 07 ", "1", "2023-01-01", " 1.50 ", " usd", "completed")])
    classified = O.classify(raw, rates(spark, []), _known(spark, [2]))
    rej = O.rejected_orders(classified).collect()
    assert rej[0]["order_id"] == " 07 " and rej[0]["total_amount"] == " 1.50 " and rej[0]["currency"] == " usd"
    empty = O.rejected_orders(O.classify(raw, rates(spark, []), _known(spark, [1])))
    assert empty.count() == 0 and empty.columns[-1] == "rejection_reason"


def test_record_json_has_explicit_nulls_and_unescaped_text(spark):
    # Made-up row for the test: a null status and a non-ASCII value.
    raw = orders(spark, [(1, None, "1", "2023-01-01", "5", "€UR", None)])
    classified = O.classify(raw, rates(spark, []), None)
    rej = O.rejected_orders(classified)
    text = rej.select(O.record_json(rej).alias("j")).first()["j"]
    assert '"order_id":null' in text and '"status":null' in text and "€UR" in text


def test_orders_without_status_column(spark):
    raw = text_frame(spark, ["_src_seq", "order_id", "customer_id", "order_date", "total_amount", "currency"],
                     [(1, "1", "1", "2023-01-01", "5", "USD")], {"_src_seq": "bigint"})
    valid = O.valid_orders(O.classify(raw, rates(spark, []), None)).collect()
    assert valid[0]["status"] is None


def test_partitioning_does_not_change_results(spark):
    raw = orders(spark, [(i, str(i % 50), str(i % 7), "2023-01-01", f"{i}.5", "USD", None) for i in range(400)])
    known = _known(spark, range(7))
    a = sorted(O.classify(raw, rates(spark, []), known).select("_src_seq", "rejection_reason").collect())
    b = sorted(O.classify(raw.repartition(13), rates(spark, []), known).select("_src_seq", "rejection_reason").collect())
    assert a == b


def test_orders_stay_in_place_while_few_keys_break_a_rule(spark, sf001):
    plan = Q.rejected_orders(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("most", [0, 100])
def test_flags_are_the_same_for_few_and_for_many_keys(spark, most):
    rows = spark.createDataFrame([(1, 5), (2, 5), (3, None), (4, 6), (5, 7)], "n long, key long")
    flagged = spark.createDataFrame([(5, "a"), (7, "b"), (9, "c")], "key long, flag string")
    found = flag_join(rows, F.col("key"), flagged, "key", F.col("n"), most)
    assert found.columns == ["n", "key", "flag"]
    assert sorted(map(tuple, found.collect())) == [(1, 5, "a"), (2, 5, "a"), (3, None, None), (4, 6, None), (5, 7, "b")]
