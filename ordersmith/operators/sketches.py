"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All three are mergeable sketches evaluated with partial aggregation, so their
shuffle carries one small sketch per group and map task, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import month_label, parse_integer_id

# HyperLogLog++ relative standard deviation; 0.5% keeps estimates well within 2%.
DISTINCT_RSD = 0.005
# percentile_approx accuracy: rank error at most n / accuracy (1/10,000 of n here).
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_customers_by_month(valid_orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ordering customers per order month (HyperLogLog++)."""
    return valid_orders.groupBy(month_label(F.col("order_date")).alias("order_month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_usd_quantiles_by_currency(valid_orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact order count and approximate p50/p90/p99 of the USD amount per currency."""
    q = F.percentile_approx("usd_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        valid_orders.groupBy("currency")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("currency", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def heavy_customers(raw_orders: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Customer numbers holding at least ``share`` of all raw order rows, with their share.

    N is the table's row count (answered from Parquet footers); counting per
    customer uses partial aggregation, so even a customer with a third of the
    rows costs one row per map task in the shuffle.  Shares are exact.
    """
    total = raw_orders.count()
    if total == 0:
        return raw_orders.sparkSession.createDataFrame([], "customer_id bigint, share double")
    per_customer = (
        raw_orders.groupBy(parse_integer_id(F.col("customer_id")).alias("customer_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_customer.filter(F.col("customer_id").isNotNull())
        .select("customer_id", (F.col("_n") / F.lit(float(total))).alias("share"))
        .filter(F.col("share") >= F.lit(share))
    )
