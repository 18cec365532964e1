"""The order stream: micro-batches in arrival order, late duplicates, restarts and replays.

The arriving order rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from ordersmith import schemas as S
from ordersmith.operators import customers as C
from ordersmith.operators import orders as O
from ordersmith.operators import quality as Q
from ordersmith.operators import rates as R
from ordersmith.session import new_work_dir
from ordersmith.streaming import intake as I
from tests.conftest import text_frame

ORDER_COLS = ["_src_seq", "order_id", "customer_id", "order_date", "total_amount", "currency", "status", "ingested_at"]
T0 = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)


def _orders(spark, rows):
    return text_frame(spark, ORDER_COLS, rows, {"_src_seq": "bigint", "ingested_at": "timestamp"})


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


ARRIVALS = [
    # batch 1: order 1 valid and completed, order 2 bad amount, one row without id
    [(1, "1", "10", "2023-01-01", "10.00", "USD", "COMPLETED", _at(0)),
     (2, "2", "10", "2023-01-01", "-1", "USD", "COMPLETED", _at(0)),
     (3, None, "10", "2023-01-01", "5", "USD", "COMPLETED", _at(1))],
    # batch 2: an EUR order and a late copy of order 2
    [(4, "3", "10", "2023-01-02", "20", "eur", "COMPLETED", _at(2)),
     (5, "02", "11", "2023-01-02", "7", "USD", "PENDING", _at(2))],
    # batch 3: a conflicting version of order 1 arrives 400 days late: both copies are withdrawn
    [(6, "1", "10", "2023-01-01", "99.00", "USD", "REFUNDED", _at(9600)),
     (7, "4", "99", "2023-01-03", "1", "USD", "COMPLETED", _at(9600))],
]


def _setup(spark):
    customers = text_frame(spark, ["_src_seq", "customer_id", "full_name", "email", "phone", "signup_date"],
                           [(0, "10", "A", None, None, "2020-01-01"), (1, "11", "B", None, None, "2020-01-01")],
                           {"_src_seq": "bigint"})
    rates = text_frame(spark, ["date", "currency", "rate_to_usd"], [("2023-01-02", "EUR", "1.25")])
    clean = C.clean_customers(customers)
    work = new_work_dir(spark, "intake-test")
    state = I.OrderIntake(spark, work, I.stage_static_customers(clean, work), R.lookup_side(rates))
    return state, clean, rates, work


def _batch_truth(spark, clean, rates):
    every = _orders(spark, [r for batch in ARRIVALS for r in batch])
    classified = O.classify(every, rates, clean)
    return classified


def test_stream_in_batches_with_restart_equals_batch_result(spark):
    state, clean, rates, work = _setup(spark)
    landing = f"{work}/landing"
    for i, rows in enumerate(ARRIVALS[:2]):
        _orders(spark, rows).write.parquet(f"{landing}/part-{i}")
    state.run(I.file_stream(spark, f"{landing}/*", files_per_batch=1))
    early = {r["order_id"]: r["usd_amount"] for r in state.valid_orders().collect()}
    assert early == {1: 10.0, 3: 25.0}
    # The queries stopped; the last file lands afterwards and restarted ones resume.
    _orders(spark, ARRIVALS[2]).write.parquet(f"{landing}/part-2")
    state = I.OrderIntake(spark, work, state.known_customers, state.rate_side)
    state.run(I.file_stream(spark, f"{landing}/*", files_per_batch=1))

    truth = _batch_truth(spark, clean, rates)
    assert sorted(tuple(r) for r in state.valid_orders().collect()) == sorted(tuple(r) for r in O.valid_orders(truth).collect())
    got = sorted((r["_src_seq"], r["rejection_reason"]) for r in state.rejected_orders().collect())
    assert got == sorted((r["_src_seq"], r["rejection_reason"]) for r in O.rejected_orders(truth).collect())
    assert {(1, "duplicate_order_id"), (6, "duplicate_order_id"), (2, "duplicate_order_id")} <= set(got)

    hourly = {(r["arrival_hour"], r["rejection_reason"]): r["n"] for r in state.reject_counts_hourly().collect()}
    naive = {h: _at(h).replace(tzinfo=None) for h in (0, 1, 2, 9600)}
    assert hourly == {
        (naive[0], "duplicate_order_id"): 2,
        (naive[1], "missing_order_id"): 1,
        (naive[2], "duplicate_order_id"): 1,
        (naive[9600], "duplicate_order_id"): 1,
        (naive[9600], "customer_not_found"): 1,
    }

    revenue = {r["order_date"]: (r["orders"], r["usd_value"]) for r in state.usd_revenue_daily().collect()}
    assert revenue == {dt.date(2023, 1, 2): (1, 25.0)}

    # A stored copy of withdrawn order 1 stays as stored, order 3 is upserted.
    stored = spark.createDataFrame([(1, 10, dt.date(2023, 1, 1), 10.0, "USD", "COMPLETED", 1.0, 10.0)], S.FCT_ORDERS_SCHEMA)
    facts = {r["order_id"]: r["usd_amount"] for r in state.facts(stored).collect()}
    assert facts == {1: 10.0, 3: 25.0}


def test_intake_without_orders_is_empty(spark):
    state, *_ = _setup(spark)
    assert state.valid_orders().count() == 0 and state.reject_counts_hourly().count() == 0


UPDATE_COLS = ["update_id", "date", "currency", "rate_to_usd", "published_at"]
#: Made-up rates: one usable, one for another day, one unusable; later a second one for the first key.
PUBLISHED = [
    [(1, "2023-03-01", " eur", "1.5", _at(0)), (2, "2023-03-02", "GBP", "2", _at(0)), (3, "2023-03-03", "GBP", "pending", _at(0))],
    [(4, "2023-03-01", "EUR", "1.5", _at(5)), (5, "2023-03-03", "GBP", "1.25", _at(6))],
]


def _parked(spark):
    rows = [(1, 10, dt.date(2023, 3, 1), 2.0, "EUR", None), (2, 10, dt.date(2023, 3, 3), 4.0, "GBP", "PENDING"),
            (3, 11, dt.date(2023, 3, 3), 8.0, "EUR", None)]
    return spark.createDataFrame(rows, "_oid bigint, _cid bigint, _day date, _amount double, _cur string, status string")


def test_published_rates_release_orders_until_a_second_rate_arrives(spark):
    work = new_work_dir(spark, "rates-test")
    state = I.RateReleases(spark, work, _parked(spark))
    seen = []
    for i, rows in enumerate(PUBLISHED):
        text_frame(spark, UPDATE_COLS, rows, {"update_id": "bigint", "published_at": "timestamp"}).write.parquet(f"{work}/landing/part-{i}")
        state.run(I.file_stream(spark, f"{work}/landing/*", I.RATE_UPDATES_SCHEMA))
        seen.append([(r["order_id"], r["usd_amount"], r["released_at"]) for r in state.released().collect()])
    assert seen == [[(1, 3.0, _at(0).replace(tzinfo=None))], [(2, 5.0, _at(6).replace(tzinfo=None))]]


def test_backfill_preview_of_proposed_rates(spark):
    proposed = text_frame(spark, UPDATE_COLS, PUBLISHED[0] + PUBLISHED[1], {"update_id": "bigint", "published_at": "timestamp"})
    assert sorted(tuple(r) for r in Q.rate_backfill_preview(_parked(spark), proposed).collect()) == [
        ("EUR", dt.date(2023, 3, 1), 1, 2, None, 0, 0.0),
        ("EUR", dt.date(2023, 3, 3), 1, 0, None, 0, 0.0),
        ("GBP", dt.date(2023, 3, 3), 1, 1, 1.25, 1, 5.0),
    ]
    current = text_frame(spark, ["date", "currency", "rate_to_usd"], [("2023-03-02", "gbp", "1.9"), ("2023-03-01", "GBP", "1.8")])
    assert [tuple(r) for r in Q.rate_backfill_overlaps(proposed, current).collect()] == [("GBP", dt.date(2023, 3, 2), 1, 2.0, 1.9)]


def test_orders_are_judged_where_they_are_and_a_repeated_batch_counts_once(spark):
    """One customer may have a large share of a batch, so it must not be shuffled by customer."""
    state, _, _, work = _setup(spark)
    batch = _orders(spark, ARRIVALS[0])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in state._judged(batch)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    state._add(batch, 0)
    state._add(batch, 0)
    state._judged(_orders(spark, ARRIVALS[1])).write.parquet(f"{work}/arrivals/batch=1/attempt=stopped")
    assert sorted(r["_src_seq"] for r in state.current().collect()) == [1, 2, 3]


def test_a_repeated_id_withdraws_orders_without_shuffling_them(spark):
    state, *_ = _setup(spark)
    state._add(_orders(spark, ARRIVALS[0] + ARRIVALS[2]), 0)
    spark.createDataFrame([(1,), (1,)], "_oid bigint").write.parquet(f"{state.state_dir}/repeated_ids")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in state.current()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r["_src_seq"] for r in state.current().filter("rejection_reason = 'duplicate_order_id'").collect()) == [1, 6]


def test_counted_ids_are_kept_on_disk(spark):
    """On the heap they would take memory for good, more with every order."""
    state, _, _, work = _setup(spark)
    _orders(spark, ARRIVALS[0]).write.parquet(f"{work}/landing/part-0")
    state.run(I.file_stream(spark, f"{work}/landing/*"))
    written = {f.suffix for f in Path(work, "checkpoints", "repeated_ids", "state").rglob("*") if f.is_file()}
    assert ".zip" in written and ".delta" not in written
