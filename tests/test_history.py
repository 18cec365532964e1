"""Customer versions, the one in force at each order, and orders sent again, against plain searches.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from ordersmith import schemas as S
from ordersmith.operators import history, models
from tests.conftest import text_frame

CUSTOMER = ["_src_seq", "customer_id", "full_name", "email", "phone", "signup_date"]


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def test_versions_change_only_with_contact_data(spark):
    raw = text_frame(spark, CUSTOMER, [
        (1, "7", "Ann", "a@x.org", "555 1", "2024-01-01"),
        (2, "7.0", "Ann", " A@X.org ", "5551", "2024-01-03"),  # the same but for case and format
        (3, "7", "Ann", "b@x.org", None, "2024-01-05T23:30:00-02:00"),  # already the 6th in UTC
        (4, "7", "Ann", "c@x.org", None, "2024-01-06"),  # earlier on that day, so it never counts
        (5, "7", "Ann", "a@x.org", "5551", "2024-01-09"),  # back again: a new version
        (6, "8", None, None, None, "2024-01-02"), (7, "8", None, None, None, "2024-01-04"),
        (8, "x", "No id", None, None, "2024-01-02"), (9, "8", "No day", None, None, "soon"),
    ], {"_src_seq": "bigint"})
    found = sorted(map(tuple, history.customer_history(raw).collect()))
    assert found == [
        (7, day(0), day(5), "Ann", "a@x.org", "5551"), (7, day(5), day(8), "Ann", "b@x.org", None), (7, day(8), None, "Ann", "a@x.org", "5551"),
        (8, day(1), None, None, "unknown@domain.com", None),
    ]
    assert history.customer_history(raw.limit(0)).count() == 0


def test_each_order_meets_one_version(spark):
    """One customer has half of all orders and very many versions."""
    rng = random.Random(8)
    versions = []
    for customer in range(1, 9):
        days = sorted(rng.sample(range(400), 200 if customer == 1 else rng.randint(1, 5)))
        versions += [(customer, day(a), None if b is None else day(b), f"n{a}", None, None) for a, b in zip(days, [*days[1:], None])]
    frame = spark.createDataFrame(versions, "customer_id long, valid_from date, valid_to date, full_name string, email string, phone string")
    orders = [(i, rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 99]), day(rng.randint(-20, 420))) for i in range(3000)] + [(0, 1, day(3))]
    facts = spark.createDataFrame([(i, c, d, 1.0, "USD", None, 1.0, 1.0) for i, c, d in orders], S.FCT_ORDERS_SCHEMA)
    expected = []
    for i, customer, at in orders:
        own = [v for v in versions if v[0] == customer]
        v = next((v for v in own if v[1] <= at and (v[2] is None or at < v[2])), own[0] if own else None)
        expected.append((i, customer, at, *((v[1], *v[3:], v[2] is None) if v else [None] * 5)))
    assert sorted(map(tuple, history.order_customer_versions(facts, frame).collect()), key=str) == sorted(expected, key=str)


def test_orders_sent_again_equal_a_plain_search(spark):
    """Ties in time, exact distances of the whole window, and a customer with most of the orders."""
    rng, hour = random.Random(9), dt.timedelta(hours=1)
    start = dt.datetime(2023, 12, 31, 22)
    rows = [(i, rng.choice([1, 1, 1, 2]), day(rng.randint(0, 1)), rng.choice([5.0, 7.5, 9.0]), rng.choice(["EUR", "USD"]), 2.0,
             start + rng.randint(0, 3000) * hour, rng.randint(0, 10**9)) for i in range(400)]
    rows += [(900, 3, day(0), 5.0, "USD", 2.0, start, 1), (901, 3, day(1), 5.0, "USD", 2.0, start + 72 * hour, 2),
             (902, 3, day(1), 5.0, "USD", 2.0, start + 72 * hour, 3), (903, 3, day(1), 5.0, "USD", 2.0, start + 145 * hour, 4)]
    valid = spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, total_amount double, currency string, "
                                        "usd_amount double, ingested_at timestamp, _src_seq long")
    expected = set()
    for r in rows:
        before = [o for o in rows if (o[1], o[3], o[4]) == (r[1], r[3], r[4]) and o[6:] < r[6:] and r[6] - o[6] <= 72 * hour]
        if before:
            o = max(before, key=lambda o: o[6:])
            expected.add((r[0], o[0], r[1], 2.0, r[6] - o[6], r[2] == o[2]))
    found = [(r[0], r[1], r[2], r[3], r[4] - r[5], r[6]) for r in history.resent_orders(valid).collect()]
    assert len(found) == len(expected) and set(found) == expected and {(901, 900), (902, 901)} <= {f[:2] for f in found}


def test_propensity_without_labels_and_where_one_currency_is_cancelled(spark):
    rng = random.Random(3)
    facts = []
    for i in range(3000):
        currency = rng.choice(["EUR", "USD"])
        status = "CANCELLED" if rng.random() < (0.8 if currency == "EUR" else 0.1) else "COMPLETED"
        facts.append((i, i % 500, day(i % 300), 10.0, currency, status, 1.0, 10.0))
    frame = spark.createDataFrame(facts, S.FCT_ORDERS_SCHEMA)
    orders = spark.createDataFrame([(9001, 1, day(1), 10.0, "EUR", "PENDING", 1.0, 10.0), (9002, 1, day(1), 10.0, "USD", "SHIPPED", 1.0, 10.0),
                                    (9003, 1, day(1), 10.0, "USD", "COMPLETED", 1.0, 10.0)], S.FCT_ORDERS_SCHEMA)
    model = models.completion_propensity(frame, orders)
    found = {r["order_id"]: r["p_completed"] for r in model.predictions.collect()}
    assert found.keys() == {9001, 9002} and found[9001] < 0.5 < found[9002]
    assert model.holdout_log_loss < 0.8 * model.constant_log_loss
    none = models.completion_propensity(frame.filter("status = 'PENDING'"), orders)
    assert sorted(map(tuple, none.predictions.collect())) == [(9001, None), (9002, None)]
    few = models.completion_propensity(frame.filter("order_id < 3"), orders)
    assert all(0 <= r["p_completed"] <= 1 for r in few.predictions.collect())
