"""Runs that load only newly arrived orders, and retention by signup cohort.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from ordersmith import schemas as S
from ordersmith.operators.quality import watermark
from ordersmith.operators.reports import cohort_retention
from ordersmith.plans import queries as Q
from ordersmith.plans.etl import etl_run
from ordersmith.session import new_work_dir
from ordersmith.sources.raw import specs_in_folder
from ordersmith.sources.warehouse import Warehouse


def test_incremental_run_loads_what_arrived_since_the_last(spark, data_root):
    folder = f"{data_root}/sf0.001"
    summary = Q.etl_incremental_run(spark, folder).first()
    expected = Q.incremental_extract(spark, folder)
    reasons = Q.classify_orders(spark, folder).join(expected.select("_src_seq"), "_src_seq")
    assert summary["source_orders"] == expected.count()
    assert summary["rejected_orders"] == reasons.filter("rejection_reason is not null").count()
    assert summary["watermark"] is not None


def test_a_second_incremental_run_is_empty_and_succeeds(spark, data_root):
    folder = f"{data_root}/sf0.001"
    wh = Warehouse(spark, new_work_dir(spark, "incremental-test"))
    etl_run(wh, specs_in_folder(folder))
    before = sorted(map(tuple, wh.fct_orders().collect()), key=str)
    again = etl_run(wh, specs_in_folder(folder), since=watermark(wh.run_log()))
    assert (again.orders_upserted, again.rejected_orders) == (0, 0)
    assert sorted(map(tuple, wh.fct_orders().collect()), key=str) == before


def test_retention_counts_customers_once_per_month(spark):
    day = dt.date
    dim = spark.createDataFrame(
        [(1, None, None, None, day(2023, 1, 31)), (1, None, None, None, day(2023, 1, 31)), (2, None, None, None, day(2023, 1, 1)),
         (3, None, None, None, None), (4, None, None, None, day(2023, 3, 1))],
        "customer_id bigint, full_name string, email string, phone string, signup_date date",
    )
    orders = [(1, day(2023, 2, 1), "COMPLETED"), (1, day(2023, 2, 9), "COMPLETED"), (2, day(2022, 12, 31), "COMPLETED"),
              (2, day(2023, 2, 1), "PENDING"), (3, day(2023, 2, 1), "COMPLETED"), (9, day(2023, 2, 1), "COMPLETED")]
    facts = spark.createDataFrame([(i, c, d, 1.0, "USD", s, 1.0, 1.0) for i, (c, d, s) in enumerate(orders)], S.FCT_ORDERS_SCHEMA)
    assert sorted(tuple(r) for r in cohort_retention(dim, facts).collect()) == [("2023-01", -1, 2, 1, 0.5), ("2023-01", 1, 2, 1, 0.5)]
