"""Reports, profiling and audits on a few made-up rows, with the expected results written out."""

from __future__ import annotations

import datetime as dt

from ordersmith import schemas as S
from ordersmith.functions import numbers
from ordersmith.operators import audit, identity, quality, reports
from pyspark.sql import functions as F

DAY = dt.date(2023, 7, 1)


def rows(df):
    return [tuple(r) for r in df.collect()]


def facts(spark, rows_):
    return spark.createDataFrame([(i, c, DAY, a, "USD", s, 1.0, u) for i, c, a, s, u in rows_], S.FCT_ORDERS_SCHEMA)


def customers(spark, *ids):
    return spark.createDataFrame([(i, f"n{i}", None, None, DAY if i % 2 else None) for i in ids], S.DIM_CUSTOMERS_SCHEMA)


def test_lifetime_value_counts_completed_orders_only(spark):
    """A refund and an order of nobody don't count; a customer without orders has a row; the largest value is first."""
    orders = facts(spark, [(1, 11, 0.1, "COMPLETED", 0.1), (2, 11, 0.2, "COMPLETED", 0.2), (3, 11, 9.0, "REFUNDED", 9.0),
                           (4, 12, 5.5, "COMPLETED", 5.5), (5, 99, 7.0, "COMPLETED", 7.0), (6, 13, 1.0, None, 1.0)])
    found = rows(reports.clv_report(customers(spark, 11, 12, 13, 14), orders))
    assert found == [(12, "n12", 1, 5.5, None), (11, "n11", 2, 0.3, "2023-07"), (13, "n13", 0, 0.0, "2023-07"), (14, "n14", 0, 0.0, None)]


def test_audits_name_the_damaged_rows(spark):
    orders = facts(spark, [(1, 11, 4.0, "COMPLETED", 4.0), (1, 11, 4.0, "COMPLETED", 4.0), (2, 98, -4.0, None, -4.0), (3, 11, 2.0, None, 2.5)])
    assert {r["order_id"] for r in audit.bad_amounts(orders).collect()} == {2}
    assert {r["order_id"] for r in audit.usd_mismatch(orders).collect()} == {3}
    assert {r["order_id"] for r in audit.orphan_orders(orders, customers(spark, 11)).collect()} == {2}


def test_ids_keep_every_digit(spark):
    texts = ["1e-20", "7.0000000000000000001", "7.000", "12.9999999999999999999", "-0.5", "123e-2", "12300e-2", "1e18", "1e19",
             "9223372036854775807.0", "0e99", ".", "1e400", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows(df.select(numbers.parse_integer_id(F.col("t")), numbers.parse_truncated_id(F.col("t"))))
    assert found == [(None, 0), (None, 7), (7, 7), (None, 12), (None, 0), (None, 1), (123, 123), (10**18, 10**18), (None, None),
                     (2**63 - 1, 2**63 - 1), (0, 0), (None, None), (None, None), (None, None)]


def test_row_counts_of_absent_tables(spark):
    assert rows(reports.table_row_counts(spark, {"b": None, "a": None})) == [("a", 0), ("b", 0)]


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    """The two smallest ids stand at the ends of a chain of 1,000 customers."""
    order = [1, *range(1000, 2, -1), 2]
    links = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    totals = []
    real = identity._label_total
    monkeypatch.setattr(identity, "_label_total", lambda labels: totals.append(real(labels)) or totals[-1])
    found = identity.connected_components(spark.createDataFrame([(i,) for i in order], "node long"), links)
    assert found.filter("label != 1").count() == 0 and found.count() == 1000
    assert len(totals) < 20


def test_replay_keeps_duplicates_and_releases_backfilled_rates(spark):
    """One order was sent twice in a run, one lacked a rate that has since arrived, one is still without."""
    order = '{"order_id":"%s","customer_id":"5","order_date":"2023-07-01","total_amount":"2","currency":"%s","status":null}'
    cases = [("1", "USD", "duplicate_order_id"), ("1", "USD", "duplicate_order_id"), ("2", "NOK", "missing_exchange_rate"), ("3", "SEK", "missing_exchange_rate")]
    held = [(i, "r1", "order", o, why, order % (o, c), dt.datetime(2023, 7, 2)) for i, (o, c, why) in enumerate(cases)]
    rates = spark.createDataFrame([("2023-07-01", "NOK", "0.1")], "date string, currency string, rate_to_usd string")
    found = quality.quarantine_replay(spark.createDataFrame(held, S.ETL_QUARANTINE_SCHEMA), customers(spark, 5), rates, facts(spark, []))
    assert {r["order_id"]: r["current_reason"] for r in found.collect()} == {"1": "duplicate_order_id", "2": None, "3": "missing_exchange_rate"}
