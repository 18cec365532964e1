"""Routing guarantees on generated dirty orders, and results under skew."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordersmith.operators import orders as O
from tests.conftest import text_frame

ORDER_COLS = ["_src_seq", "order_id", "customer_id", "order_date", "total_amount", "currency", "status"]
# Made-up dirty values for the test, mixing valid and broken forms.
IDS = st.sampled_from([None, "", "1", "01", "1.0", "2", "3", "x", "1.5", " 4 ", "99999999999999999999"])
CUSTS = st.sampled_from([None, "10", "11", "12.5", "guest", " 10"])
DATES = st.sampled_from([None, "2023-01-01", "2023-02-30", "2023-01-01T23:30:00-05:00", "TBD"])
AMOUNTS = st.sampled_from([None, "5", "0", "-1", "abc", "1e2", "NaN", " 7.5 "])
CURS = st.sampled_from([None, "USD", " usd", "EUR", "JPY", "\t", ""])
ROW = st.tuples(IDS, CUSTS, DATES, AMOUNTS, CURS)


def _frames(spark, rows):
    orders = text_frame(spark, ORDER_COLS, [(i, *r, "COMPLETED") for i, r in enumerate(rows)], {"_src_seq": "bigint"})
    rates = text_frame(spark, ["date", "currency", "rate_to_usd"], [("2023-01-01", "EUR", "1.1"), ("2023-01-02", "EUR", "1.2")])
    known = spark.createDataFrame([(10,)], "customer_id bigint")
    return orders, rates, known


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=25))
def test_every_order_lands_exactly_once_with_one_reason(spark, rows):
    orders, rates, known = _frames(spark, rows)
    classified = O.classify(orders, rates, known)
    valid = O.valid_orders(classified).count()
    rejected = O.rejected_orders(classified).collect()
    assert valid + len(rejected) == len(rows)
    assert all(r["rejection_reason"] in O.REASONS for r in rejected)
    again = O.classify(orders.repartition(5), rates, known).select("_src_seq", "rejection_reason")
    assert sorted(again.collect()) == sorted(classified.select("_src_seq", "rejection_reason").collect())


def test_hot_order_id_and_hot_customer(spark):
    # A third of the rows repeat one order id, another third belong to one customer.
    n = 3000
    rows = []
    for i in range(n):
        if i % 3 == 0:
            rows.append((i, "7", "10", "2023-01-01", "5", "USD", "COMPLETED"))
        elif i % 3 == 1:
            rows.append((i, str(1000 + i), "10", "2023-01-01", "5", "USD", "COMPLETED"))
        else:
            rows.append((i, str(1000 + i), None, "2023-01-01", "5", "USD", "COMPLETED"))
    orders = text_frame(spark, ORDER_COLS, rows, {"_src_seq": "bigint"})
    rates = text_frame(spark, ["date", "currency", "rate_to_usd"], [])
    known = spark.createDataFrame([(10,)], "customer_id bigint")
    counts = {r["rejection_reason"]: r["count"] for r in O.classify(orders, rates, known).groupBy("rejection_reason").count().collect()}
    assert counts == {"duplicate_order_id": 1000, None: 1000, "missing_or_invalid_customer_id": 1000}
