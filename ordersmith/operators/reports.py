"""Warehouse reports: customer lifetime value and its roll-ups, run-log views.

The lifetime value report aggregates the facts *before* the join: completed
facts are reduced to one row per customer with map-side partial aggregation
(the shared guest account costs one row per map task, not a hot join key),
then joined to the dimension.  Sums are exact decimals of cent amounts, so the
result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.functions import month_label, utc_day
from ordersmith.functions.money import COMPLETED_STATUS, cents

CLV_COLUMNS = ("customer_id", "full_name", "completed_orders", "historical_lifetime_value_usd", "customer_cohort")


def completed_by_customer(facts: DataFrame, status: str = COMPLETED_STATUS) -> DataFrame:
    """Per customer: completed fact count and exact cent sum (status compared exactly)."""
    return (
        facts.filter(F.col("status") == F.lit(status))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(cents(F.col("usd_amount"))).alias("_v"))
    )


def clv_report(dim: DataFrame, facts: DataFrame, ordered: bool = True) -> DataFrame:
    """Completed order count and USD value per stored customer, with signup cohort.

    One row per group of dimension rows equal in (customer_id, full_name,
    signup_date); a group of ``m`` stored copies pairs each fact ``m`` times,
    as the relational left join does.  Customers without facts get 0 and 0.
    """
    groups = dim.groupBy("customer_id", "full_name", "signup_date").agg(F.count(F.lit(1)).alias("_m"))
    per_customer = completed_by_customer(facts)
    joined = groups.join(per_customer, "customer_id", "left")
    out = joined.select(
        F.col("customer_id"),
        F.col("full_name"),
        (F.coalesce(F.col("_n"), F.lit(0)) * F.col("_m")).cast("bigint").alias("completed_orders"),
        F.round(F.coalesce(F.col("_v"), F.lit(0)) * F.col("_m"), 2).cast("double").alias("historical_lifetime_value_usd"),
        month_label(F.col("signup_date")).alias("customer_cohort"),
        F.col("signup_date").alias("_signup"),
    )
    if ordered:
        out = out.orderBy(
            F.col("historical_lifetime_value_usd").desc(), F.col("customer_id").asc(),
            F.col("full_name").asc_nulls_first(), F.col("_signup").asc_nulls_first(),
        )
    return out.drop("_signup")


def order_report(report: DataFrame) -> DataFrame:
    """A stored report in report order: value descending, then customer number."""
    return report.orderBy(
        F.col("historical_lifetime_value_usd").desc(), F.col("customer_id").asc(),
        F.col("full_name").asc_nulls_first(), F.col("customer_cohort").asc_nulls_first(),
    )


def clv_by_cohort(report: DataFrame) -> DataFrame:
    """Report rows rolled up by signup month, null cohort included, ordered with null last."""
    return (
        report.groupBy("customer_cohort")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("completed_orders").cast("bigint").alias("completed_orders"),
            F.round(F.sum(F.col("historical_lifetime_value_usd").try_cast("decimal(38,2)")), 2).cast("double").alias("value_usd"),
        )
        .orderBy(F.col("customer_cohort").asc_nulls_last())
    )


def top_customers(report: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` report rows in report order, ranked 1..n (a top-k, not a full sort)."""
    order = [
        F.col("historical_lifetime_value_usd").desc(), F.col("customer_id").asc(),
        F.col("full_name").asc_nulls_first(), F.col("customer_cohort").asc_nulls_first(),
    ]
    top = report.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), *CLV_COLUMNS).orderBy("rank")


def cohort_retention(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Per signup month and months since: the share of its customers with completed orders.

    Facts are reduced to one row per customer and month before the join, so a customer with very many
    orders costs no more than one with a few.
    """
    def month_number(day: str):
        return F.year(day) * 12 + F.month(day)

    members = dim.filter(F.col("signup_date").isNotNull()).select(
        "customer_id", month_label(F.col("signup_date")).alias("customer_cohort"), month_number("signup_date").alias("_signup")
    ).distinct()
    sizes = members.groupBy("customer_cohort").agg(F.count("customer_id").alias("cohort_customers"))
    active = facts.filter((F.col("status") == F.lit(COMPLETED_STATUS)) & F.col("order_date").isNotNull())
    active = active.select("customer_id", month_number("order_date").alias("_month")).distinct()
    counts = members.join(active, "customer_id").groupBy(
        "customer_cohort", (F.col("_month") - F.col("_signup")).cast("bigint").alias("months_since_signup")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "customer_cohort").select(
        "customer_cohort", "months_since_signup", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def monthly_completed_revenue(facts: DataFrame) -> DataFrame:
    """Completed facts per order month and currency: count and exact USD sum."""
    return (
        facts.filter(F.col("status") == F.lit(COMPLETED_STATUS))
        .groupBy(month_label(F.col("order_date")).alias("order_month"), F.col("currency"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.round(F.sum(cents(F.col("usd_amount"))), 2).cast("double").alias("usd_value"),
        )
    )


def quarantine_by_run(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per run id."""
    return quarantine.groupBy("run_id").agg(F.count(F.lit(1)).alias("rejected_rows"))


def quarantine_by_reason(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per reason over all runs, largest first."""
    return (
        quarantine.groupBy("rejection_reason").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("rejection_reason").asc())
    )


def quarantine_trend(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per UTC day of ``created_at`` and reason."""
    return (
        quarantine.groupBy(utc_day(F.col("created_at")).alias("created_day"), F.col("rejection_reason"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def runs_by_status(run_log: DataFrame) -> DataFrame:
    """Number of runs per status."""
    return run_log.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def run_history(run_log: DataFrame) -> DataFrame:
    """All runs, latest start first."""
    return run_log.orderBy(F.col("started_at").desc(), F.col("run_id").asc())


def recent_runs(run_log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` runs finished last (nulls last, ties by run id)."""
    return run_log.orderBy(F.col("finished_at").desc_nulls_last(), F.col("run_id").asc()).limit(n)


def table_row_counts(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Row count of every named table, 0 for an absent one, ordered by name."""
    parts = []
    for name in sorted(tables):
        df = tables[name]
        if df is None:
            continue
        parts.append(df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    absent = [name for name in sorted(tables) if tables[name] is None]
    out = parts[0] if parts else None
    for p in parts[1:]:
        out = out.unionByName(p)
    if absent:
        zeros = spark.createDataFrame([(n, 0) for n in absent], "table_name string, row_count bigint")
        out = zeros if out is None else out.unionByName(zeros)
    return out.orderBy("table_name")


def table_preview(tables: dict[str, tuple[DataFrame, str, int]]) -> DataFrame:
    """The first ``n`` rows of each table by key: (table_name, row_key, position)."""
    parts = []
    for name, (df, key, n) in tables.items():
        top = df.select(F.col(key)).orderBy(F.col(key).asc_nulls_last()).limit(n)
        w = Window.orderBy(F.col(key).asc_nulls_last())
        parts.append(top.select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("string").alias("row_key"),
            F.row_number().over(w).cast("bigint").alias("position"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
