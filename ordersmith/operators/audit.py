"""Warehouse integrity audits.  Each returns its findings as rows; none raises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.operators.profiling import count_findings
from ordersmith.operators.reports import quarantine_by_run

MISMATCH_TOLERANCE = 0.01


def has_bad_amount() -> Column:
    return (F.col("total_amount") <= 0) | (F.col("usd_amount") <= 0)


def has_usd_mismatch() -> Column:
    return F.abs(F.col("total_amount") * F.col("exchange_rate_used") - F.col("usd_amount")) > MISMATCH_TOLERANCE


def bad_amounts(facts: DataFrame) -> DataFrame:
    """Facts whose source or USD amount is zero or negative."""
    return facts.filter(has_bad_amount()).select(
        "order_id", "total_amount", "usd_amount"
    )


def usd_mismatch(facts: DataFrame) -> DataFrame:
    """Facts whose USD amount is more than a cent from amount times rate."""
    return facts.filter(has_usd_mismatch()).select("order_id", "total_amount", "exchange_rate_used", "usd_amount")


def orphan_orders(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts whose customer has no dimension row (anti join, so each fact appears once)."""
    return facts.join(dim.select("customer_id"), "customer_id", "left_anti").select("order_id", "customer_id")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row, with ``n`` (partial aggregation before the shuffle)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def audit_summary(dim: DataFrame, facts: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Findings per integrity check; all six rows always present."""
    return count_findings({
        "orphan_orders": orphan_orders(facts, dim),
        "duplicate_customer_ids": duplicate_keys(dim, "customer_id"),
        "duplicate_order_ids": duplicate_keys(facts, "order_id"),
        "invalid_order_amounts": bad_amounts(facts),
        "invalid_usd_calculations": usd_mismatch(facts),
        "quarantine_counts_by_run": quarantine_by_run(quarantine),
    })


def run_log_quarantine_reconcile(run_log: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Success runs whose logged reject count differs from their quarantine rows, and
    quarantine rows of runs that are absent from the log or failed."""
    q = quarantine.groupBy("run_id").agg(F.count(F.lit(1)).alias("quarantined"))
    log = run_log.select("run_id", "status", F.col("rejected_orders").alias("logged"), F.lit(True).alias("_in_log"))
    q = q.withColumn("_in_q", F.lit(True))
    j = log.join(q, "run_id", "full")
    quarantined = F.coalesce(F.col("quarantined"), F.lit(0)).cast("bigint")
    bad = (
        ((F.col("status") == "success") & ~F.col("logged").eqNullSafe(quarantined))
        | (F.col("_in_q").isNotNull() & (F.col("_in_log").isNull() | (F.col("status") == "failed")))
    )
    return j.filter(bad).select("run_id", "status", F.col("logged").cast("bigint"), quarantined.alias("quarantined"))
