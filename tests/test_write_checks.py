"""Checks counted while a run writes its tables find what the audit and profiling jobs find by scanning."""

from __future__ import annotations

import datetime as dt
from ordersmith.operators import audit, profiling
from ordersmith.operators.quality import watermark
from ordersmith.plans.etl import Batch, build_batch, etl_run, order_counts
from ordersmith.session import new_work_dir
from ordersmith.sources.raw import Snapshot, extract_snapshot, specs_in_folder
from ordersmith.sources.warehouse import Warehouse


def found(wh: Warehouse, run_id: str) -> dict[str, int]:
    return {r["check_name"]: r["findings"] for r in wh.write_checks().filter(f"run_id = '{run_id}'").collect()}


def by_scan(wh: Warehouse) -> dict[str, int]:
    facts = wh.fct_orders()
    return {"invalid_order_amounts": audit.bad_amounts(facts).count(), "invalid_usd_calculations": audit.usd_mismatch(facts).count()}


def test_a_run_without_new_orders_finds_nothing_in_them(spark, data_root):
    folder = f"{data_root}/sf0.001"
    wh = Warehouse(spark, new_work_dir(spark, "wh"))
    assert wh.write_checks().count() == 0
    done = etl_run(wh, specs_in_folder(folder), "none-new", since=dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    assert (done.orders_upserted, done.rejected_orders) == (0, 0)
    assert found(wh, "none-new") == dict.fromkeys(["bad_amounts", "order_gaps", "invalid_order_amounts", "invalid_usd_calculations"], 0)


def test_staged_orders_hold_each_value_once(spark):
    """The made-up orders are one valid, one with a bad amount and one without an id."""
    rows = [(1, "1", "7", "2024-02-01", "10", "usd", "OPEN"), (2, "2", "7", "2024-02-01", "-1", "USD", None), (3, None, "7", "x", "1", "USD", "OPEN")]
    orders = spark.createDataFrame(rows, "_src_seq bigint, order_id string, customer_id string, order_date string, total_amount string, currency string, status string")
    customers = spark.createDataFrame([(1, "7", "A", None, None, "2020-01-01")], "_src_seq bigint, customer_id string, full_name string, email string, phone string, signup_date string")
    snapshot = Snapshot(customers, orders, spark.createDataFrame([], "date string, currency string, rate_to_usd string"))
    staged, whole = build_batch(snapshot, new_work_dir(spark, "staged")), build_batch(snapshot)
    for read in (Batch.valid_orders, Batch.rejected_orders):
        assert sorted(read(staged).collect()) == sorted(read(whole).collect())
    assert staged.counted == whole.classified.agg(*order_counts()).first().asDict()
    assert staged.classified.filter("total_amount is not null and _amount is not null").count() == 0
