"""Jobs without an SQL restatement, checked on the delivered tables by other means."""

from __future__ import annotations

import json
import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ordersmith.operators import models as M
from ordersmith.plans import expected_sql as R
from ordersmith.plans import queries as Q

TABLES = ("raw_customers", "raw_orders", "exchange_rates", "dim_customers", "fct_orders", "etl_quarantine", "etl_run_log")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


def _count(duck, sql):
    return duck.sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]


def test_run_summary_and_success_row(spark, sf001, duck):
    n_customers = _count(duck, R.CLEAN_CUSTOMERS_SQL)
    n_valid = _count(duck, R.CLEAN_ORDERS_SQL)
    n_rejected = _count(duck, R.REJECTED_ORDERS_SQL)
    summary = Q.etl_run(spark, sf001).collect()
    assert [(r["customers_upserted"], r["orders_upserted"], r["rejected_orders"]) for r in summary] == [
        (n_customers, n_valid, n_rejected)
    ]
    row = Q.run_log_success(spark, sf001).collect()[0]
    assert row["status"] == "success" and row["error_message"] is None
    assert row["source_customers"] == duck.sql("SELECT count(*) FROM raw_customers").fetchall()[0][0]
    assert row["source_orders"] == duck.sql("SELECT count(*) FROM raw_orders").fetchall()[0][0]
    assert (row["customers_upserted"], row["orders_upserted"], row["rejected_orders"]) == (n_customers, n_valid, n_rejected)
    assert row["started_at"] <= row["finished_at"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failure_row(spark, data_root, folder):
    row = Q.run_log_failure(spark, f"{data_root}/{folder}", "failed-1", "ü" * 2001).collect()[0]
    assert (row["run_id"], row["status"], row["error_message"]) == ("failed-1", "failed", "ü" * 2000)
    assert (row["customers_upserted"], row["orders_upserted"], row["rejected_orders"]) == (0, 0, 0)
    assert row["source_orders"] == pd.read_parquet(f"{data_root}/{folder}/raw_orders.parquet").shape[0]


def test_quarantine_rows_round_trip_the_rejects(spark, sf001, duck):
    rows = Q.quarantine_append(spark, sf001).collect()
    rejected = duck.sql(R.REJECTED_ORDERS_SQL).fetchall()
    assert len(rows) == len(rejected)
    assert len({r["quarantine_id"] for r in rows}) == len(rows)
    base_max = duck.sql("SELECT max(quarantine_id) FROM etl_quarantine").fetchall()[0][0]
    assert min(r["quarantine_id"] for r in rows) > base_max
    assert len({r["run_id"] for r in rows}) == 1 and len({r["created_at"] for r in rows}) == 1
    keys = ("order_id", "customer_id", "order_date", "total_amount", "currency", "status", "rejection_reason")
    got = sorted((tuple(json.loads(r["record_json"])[k] for k in keys) for r in rows), key=repr)
    want = sorted((tuple(x[1:]) for x in rejected), key=repr)
    assert got == want
    assert all(r["record_key"] == json.loads(r["record_json"])["order_id"] for r in rows)


def test_approx_distinct_within_two_percent(spark, sf001, duck):
    exact = dict(duck.sql(f"""
        SELECT strftime(order_date, '%Y-%m'), count(DISTINCT customer_id) FROM ({R.CLEAN_ORDERS_SQL}) GROUP BY 1
    """).fetchall())
    got = {r["order_month"]: r["approx_customers"] for r in Q.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.02 * exact[m] for m in exact)


def test_approx_quantiles_within_rank_tolerance(spark, sf001, duck):
    amounts = duck.sql(f"SELECT currency, usd_amount FROM ({R.CLEAN_ORDERS_SQL})").df()
    got = {r["currency"]: r for r in Q.approx_usd_quantiles_by_currency(spark, sf001).collect()}
    assert set(got) == set(amounts["currency"])
    for currency, group in amounts.groupby("currency"):
        values = sorted(group["usd_amount"])
        n = len(values)
        assert got[currency]["orders"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[currency][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{currency} {name} is not one of the amounts"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_propensity_scores_open_orders_and_is_evaluated_on_held_out_facts(spark, sf001, duck):
    result = M.completion_propensity(Q._facts(spark, sf001), Q.clean_orders(spark, sf001))
    preds = result.predictions.collect()
    open_ids = {r[0] for r in duck.sql(f"SELECT order_id FROM ({R.CLEAN_ORDERS_SQL}) WHERE status IN ('PENDING', 'SHIPPED')").fetchall()}
    assert {r["order_id"] for r in preds} == open_ids
    assert all(0.0 < r["p_completed"] < 1.0 for r in preds)
    # The stored statuses carry little signal: the model must stay as good as the base rate.
    assert result.holdout_log_loss <= result.constant_log_loss * 1.01


def test_propensity_in_a_session_that_has_observed_metrics(spark):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    # Made-up orders: all with a known end but every sixth, which is open.
    status = F.when(F.col("id") % 6 == 0, "PENDING").when(F.col("id") % 3 == 1, "CANCELLED").otherwise("COMPLETED")
    orders = spark.range(120).select(
        F.col("id").alias("order_id"), (F.col("id") % 7).alias("customer_id"), F.lit("USD").alias("currency"),
        F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("order_date"),
        status.alias("status"), (F.col("id") + 1.0).alias("usd_amount"),
    )
    scored = M.completion_propensity(orders, orders).predictions.collect()
    assert sorted(r["order_id"] for r in scored) == list(range(0, 120, 6))
    assert all(0 < r["p_completed"] < 1 for r in scored)


def test_forecast_matches_brute_force(spark, sf001):
    facts = pd.read_parquet(f"{sf001}/fct_orders.parquet")
    dim = pd.read_parquet(f"{sf001}/dim_customers.parquet")
    as_of = facts["order_date"].max()
    start = as_of - pd.Timedelta(days=364)
    done = facts[(facts["status"] == "COMPLETED") & (facts["order_date"] >= start)]
    value = done.groupby("customer_id")["usd_amount"].sum()
    first = facts.groupby("customer_id")["order_date"].min()
    got = {r["customer_id"]: r["forecast_usd"] for r in Q.customer_value_forecast(spark, sf001).collect()}
    assert set(got) == set(dim["customer_id"])
    for cid in got:
        v = value.get(cid, 0.0)
        days = min(365, (as_of - first[cid]).days + 1) if cid in first.index else 0
        want = round(v / days * 90, 2) if days > 0 else 0.0
        assert got[cid] == pytest.approx(want, abs=0.02)


def test_replay_covers_every_quarantined_version(spark, sf001, duck):
    versions = duck.sql("""
        SELECT count(*) FROM (SELECT DISTINCT
          json_extract_string(record_json, '$.order_id'), json_extract_string(record_json, '$.customer_id'),
          json_extract_string(record_json, '$.order_date'), json_extract_string(record_json, '$.total_amount'),
          json_extract_string(record_json, '$.currency'), json_extract_string(record_json, '$.status')
        FROM etl_quarantine)""").fetchall()[0][0]
    rows = Q.quarantine_replay(spark, sf001).collect()
    assert len(rows) == versions
    assert sum(r["times_quarantined"] for r in rows) == duck.sql("SELECT count(*) FROM etl_quarantine").fetchall()[0][0]
    assert all(r["would_pass"] == (r["current_reason"] is None) for r in rows)
