"""Data-quality analyses built on the classification: where rejects come from and
what the warehouse no longer agrees with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import sum_cents, to_usd, utc_day
from ordersmith.functions.money import BASE_CURRENCY
from ordersmith.operators.joins import spread_join
from ordersmith.operators.orders import REASONS, classify, fx_lookup, with_status
from ordersmith.operators.rates import usable_rates
from ordersmith.schemas import ORDER_TEXT_COLUMNS

MISSING_RATE = REASONS[8]
DEFAULT_ALERT_THRESHOLD = 0.10
RATE_TOLERANCE = 1e-6


def reject_rate_by_customer(classified: DataFrame) -> DataFrame:
    """Per integer customer number: raw rows received, rejected and valid."""
    return (
        classified.filter(F.col("_cid").isNotNull())
        .groupBy(F.col("_cid").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(F.col("rejection_reason").isNotNull()).alias("rejected"),
            F.count_if(F.col("rejection_reason").isNull()).alias("valid"),
        )
    )


def fx_rate_gaps(classified: DataFrame) -> DataFrame:
    """Days and currencies whose orders were rejected for lack of an exact-day rate."""
    return (
        classified.filter(F.col("rejection_reason") == F.lit(MISSING_RATE))
        .groupBy(F.col("_cur").alias("currency"), F.col("_day").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("currency", "order_date")
    )


def duplicate_order_conflicts(parsed: DataFrame) -> DataFrame:
    """Per repeated integer order id: copies and distinct raw versions (null equals null)."""
    content = F.struct(*[F.col(c) for c in ORDER_TEXT_COLUMNS if c != "order_id"])
    per_version = (
        parsed.filter(F.col("_oid").isNotNull())
        .groupBy(F.col("_oid"), content.alias("_content"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_version.groupBy(F.col("_oid").alias("order_id"))
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("copies") > 1)
    )


def fx_revision_audit(facts: DataFrame, rate_side: DataFrame) -> DataFrame:
    """Stored non-USD facts whose rate differs from today's exact-day rate, or has none.

    ``rate_side`` is the checked lookup side of the prepared rates
    (``_day, _cur, _rate``), broadcast only when its measured key count allows.
    """
    side = rate_side.select(
        F.col("_day").alias("order_date"), F.col("_cur").alias("currency"), F.col("_rate").alias("current_rate")
    )
    j = facts.filter(F.col("currency") != F.lit(BASE_CURRENCY)).join(side, ["order_date", "currency"], "left")
    differs = F.abs(F.col("exchange_rate_used") - F.col("current_rate")) > F.lit(RATE_TOLERANCE) * F.abs(F.col("current_rate"))
    return j.filter(F.col("current_rate").isNull() | differs).select(
        "order_id", "order_date", "currency", F.col("exchange_rate_used").alias("stored_rate"), "current_rate"
    )


def facts_not_in_snapshot(facts: DataFrame, classified: DataFrame) -> DataFrame:
    """Distinct stored order ids that the snapshot no longer supports, with the current reason.

    One aggregation of the snapshot per integer id (is any row valid, the
    shared reason), then one join from the distinct stored ids.
    """
    per_id = (
        classified.filter(F.col("_oid").isNotNull())
        .groupBy(F.col("_oid").alias("order_id"))
        .agg(
            F.max(F.col("rejection_reason").isNull()).alias("_valid"),
            F.min("rejection_reason").alias("current_reason"),
        )
    )
    stored = facts.select("order_id").distinct()
    j = stored.join(per_id, "order_id", "left")
    return j.filter(F.col("_valid").isNull() | ~F.col("_valid")).select("order_id", "current_reason")


def rate_freshness(classified: DataFrame, rates: DataFrame) -> DataFrame:
    """Per non-USD currency needing rates: latest order day, latest usable rate day, lag in days."""
    needs = (
        fx_lookup(classified).filter(F.col("currency") != F.lit(BASE_CURRENCY))
        .groupBy("currency").agg(F.max("order_date").alias("latest_order_date"))
    )
    have = rates.groupBy(F.col("currency_key").alias("currency")).agg(F.max("rate_date").alias("latest_rate_date"))
    return needs.join(have, "currency", "left").select(
        "currency", "latest_order_date", "latest_rate_date",
        F.datediff("latest_order_date", "latest_rate_date").cast("bigint").alias("days_behind"),
    )


def reject_rate_alert(classified: DataFrame, threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """Per UTC arrival day: received, rejected, share rejected and whether it exceeds ``threshold``."""
    daily = classified.groupBy(utc_day(F.col("ingested_at")).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("rejection_reason").isNotNull()).alias("rejected"),
    )
    share = F.col("rejected") / F.col("received")
    return daily.select("arrival_day", "received", "rejected", share.alias("reject_share"), (share > F.lit(threshold)).alias("alert"))


def watermark(run_log: DataFrame):
    """Start of the latest successful run, or None (one scalar read from the log)."""
    return run_log.filter(F.col("status") == "success").agg(F.max("started_at")).first()[0]


def arrived_after(orders: DataFrame, mark) -> DataFrame:
    """Orders that arrived strictly after ``mark`` (all when it is None).

    The mark becomes a literal, so the filter is pushed to the Parquet
    scan and row groups entirely before it are skipped.
    """
    return orders if mark is None else orders.filter(F.col("ingested_at") > F.lit(mark).cast("timestamp"))


def incremental_extract(raw_orders: DataFrame, run_log: DataFrame) -> DataFrame:
    """Raw orders that arrived strictly after the watermark (all when there is none)."""
    cols = ["_src_seq", *ORDER_TEXT_COLUMNS, "ingested_at"]
    return arrived_after(with_status(raw_orders), watermark(run_log)).select(*cols)


def proposed_keys(proposed: DataFrame) -> DataFrame:
    """Days and currencies with usable proposed rates: their number, and the rate where there is only one."""
    keys = usable_rates(proposed).groupBy(F.col("rate_date").alias("_day"), F.col("currency_key").alias("_cur"))
    counted = keys.agg(F.count(F.lit(1)).alias("usable_rates"), F.min("rate").alias("_rate"))
    return counted.withColumn("_rate", F.when(F.col("usable_rates") == 1, F.col("_rate")))


def rate_backfill_preview(parked: DataFrame, proposed: DataFrame) -> DataFrame:
    """Per currency and day that lack a rate: how many orders wait, and what the proposed rates would release.

    A key with several usable rates releases nothing, even if they are equal, since repeated keys are refused.
    """
    offered = parked.join(proposed_keys(proposed), ["_day", "_cur"], "left")
    return offered.groupBy(F.col("_cur").alias("currency"), F.col("_day").alias("order_date")).agg(
        F.count(F.lit(1)).alias("waiting_orders"),
        F.coalesce(F.max("usable_rates"), F.lit(0)).cast("bigint").alias("usable_rates"),
        F.max("_rate").alias("proposed_rate"),
        F.count("_rate").alias("released_orders"),
        F.coalesce(sum_cents(to_usd(F.col("_amount"), F.col("_rate"))), F.lit(0.0)).alias("released_usd"),
    )


def rate_backfill_overlaps(proposed: DataFrame, current: DataFrame) -> DataFrame:
    """Proposed days and currencies that already have a usable rate."""
    held = usable_rates(current).select(F.col("rate_date").alias("_day"), F.col("currency_key").alias("_cur"), F.col("rate").alias("current_rate"))
    return proposed_keys(proposed).join(held, ["_day", "_cur"]).select(
        F.col("_cur").alias("currency"), F.col("_day").alias("rate_date"), "usable_rates", F.col("_rate").alias("proposed_rate"), "current_rate"
    )


QUARANTINED_ORDER_SCHEMA = (
    "order_id string, customer_id string, order_date string, total_amount string, currency string, status string"
)


def quarantined_versions(quarantine: DataFrame) -> DataFrame:
    """Distinct raw order versions held in the quarantine, with how often and when last quarantined.

    ``record_json`` is parsed back to the raw texts (numbers and bare ``NaN``
    tokens of older rows come back as their text).  The same version
    quarantined by several runs becomes one row.
    """
    raw = F.from_json(F.col("record_json"), QUARANTINED_ORDER_SCHEMA, {"allowNonNumericNumbers": "true"})
    parsed = quarantine.filter(F.col("record_type") == F.lit("order")).select(
        "quarantine_id", "run_id", "rejection_reason", "created_at", raw.alias("r")
    ).select("quarantine_id", "run_id", "rejection_reason", "created_at", "r.*")
    last = F.max(F.struct("created_at", "quarantine_id", "run_id", "rejection_reason"))
    return parsed.groupBy(*ORDER_TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("times_quarantined"), last.alias("_last")).select(
        F.col("_last.quarantine_id").alias("_src_seq"), *ORDER_TEXT_COLUMNS, "times_quarantined",
        F.col("_last.run_id").alias("last_run_id"), F.col("_last.rejection_reason").alias("last_reason"),
    )


def quarantine_replay(quarantine: DataFrame, known_customers: DataFrame, raw_rates: DataFrame, facts: DataFrame) -> DataFrame:
    """Re-check every quarantined order version against today's customers and rates.

    Each distinct version is classified by the same nine rules.  New customers or
    rates don't make a repeated id single, so a version last rejected as a
    duplicate stays one.  ``would_pass`` marks those that a rerun would now accept, and ``already_loaded`` those whose id is already a
    stored fact.
    """
    versions = quarantined_versions(quarantine)
    classified = classify(versions, raw_rates, known_customers)
    stored = facts.select(F.col("order_id").alias("_oid")).distinct().withColumn("already_loaded", F.lit(True))
    repeated = F.col("rejection_reason").isNull() & (F.col("last_reason") == F.lit(REASONS[2]))
    reason = F.when(repeated, F.col("last_reason")).otherwise(F.col("rejection_reason"))
    classified = classified.withColumn("rejection_reason", reason)
    return spread_join(classified, F.col("_oid"), stored, "_oid", "left", F.col("_src_seq")).select(
        "order_id", F.col("_src_seq").alias("last_quarantine_id"), "last_run_id", "last_reason", "times_quarantined",
        F.col("rejection_reason").alias("current_reason"),
        F.col("rejection_reason").isNull().alias("would_pass"),
        F.coalesce(F.col("already_loaded"), F.lit(False)).alias("already_loaded"),
    )
