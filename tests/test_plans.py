"""Physical plan shape: no Python in the hot path, no cartesian products, pushdown."""

from __future__ import annotations

import pytest

from ordersmith.operators import profiling
from ordersmith.plans import queries as Q

PLANNED = [
    "clean_customers", "classify_orders", "clean_orders", "clv_report", "clv_report_from_raw",
    "profile_orphan_orders", "audit_summary", "facts_not_in_snapshot", "heavy_customers",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_and_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} plan has {banned}"


def test_rates_are_broadcast_and_scan_is_pruned(spark, sf001):
    df = Q.classify_orders(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    rates_scan = [line for line in plan.splitlines() if "exchange_rates" in line]
    assert all("ingested_at" not in line for line in rates_scan)


def test_latest_customer_uses_partial_window_group_limit(spark, sf001):
    plan = Q.clean_customers(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_watermark_filter_reaches_the_scan(spark, sf001):
    plan = _plan(Q.incremental_extract(spark, sf001))
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThan(ingested_at" in plan


def test_sources_are_spread_only_when_asked(spark, tmp_path):
    from ordersmith import schemas as S
    from ordersmith.sources.raw import SourceSpec, read_source

    path = str(tmp_path / "rates")
    spark.createDataFrame([("2023-01-01", "EUR", "1.1")], "date string, currency string, rate_to_usd string").coalesce(1).write.parquet(path)
    assert "RoundRobin" not in _plan(read_source(spark, S.EXCHANGE_RATES, SourceSpec(path)))
    assert "RoundRobinPartitioning(3)" in _plan(read_source(spark, S.EXCHANGE_RATES, SourceSpec(path, spread=3)))

def test_orphan_orders_leave_the_orders_where_they_are_read(spark):
    """One customer may have a large share of the orders, so they must not be shuffled by customer."""
    rows = [(1, "1", "5"), (2, "2", "5"), (3, "3", None), (4, "4", " 5"), (5, "5", "6"), (5, "5", "6")]
    columns = "_src_seq bigint, order_id string, customer_id string"
    orders = spark.createDataFrame(rows, columns).selectExpr("*", "'' order_date", "'1' total_amount", "'USD' currency")
    customers = spark.createDataFrame([("5",), ("5",), (None,)], "customer_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = profiling.orphan_orders(orders, customers)
        plan = _plan(found)
        assert sorted(r["_src_seq"] for r in found.collect()) == [3, 4, 5, 5]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_column_profile_does_not_multiply_rows(spark):
    df = spark.createDataFrame([("a", None), ("a", " "), ("b", "x")], "p string, q string")
    found = profiling.raw_column_profile({"t": (df, ("p", "q", "absent"))})
    assert "Expand" not in _plan(found)
    assert sorted(map(tuple, found.collect())) == [("t", "p", 3, 0, 0, 2), ("t", "q", 3, 1, 1, 2)]
