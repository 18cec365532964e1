"""Customer cleaning: parse, drop unusable records, keep the latest per customer.

Plan shape: one scan, one projection, and a ``row_number() == 1`` window on
``customer_id``.  Spark plans that window with a partial ``WindowGroupLimit``
before the shuffle, so each map task forwards at most one record per
customer: a customer holding a third of all records costs no more shuffle
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.functions import (
    month_label,
    normalize_email,
    normalize_phone,
    parse_instant,
    parse_truncated_id,
    utc_day,
)
from ordersmith.schemas import RAW_CUSTOMERS
from ordersmith.sources.raw import require_columns



def _tie_breakers(raw: DataFrame) -> list:
    """Source order decides ties; without it, the remaining columns do (never arbitrary)."""
    if "_src_seq" in raw.columns:
        return [F.col("_src_seq").desc()]
    return [F.col(c).desc_nulls_last() for c in ("full_name", "email", "phone", "signup_date")]


def parsed_customers(raw: DataFrame) -> DataFrame:
    """Raw records with the parsed id (truncated toward zero) and signup instant."""
    return raw.withColumns({
        "_customer_key": parse_truncated_id(F.col("customer_id")),
        "_signup_at": parse_instant(F.col("signup_date")),
    })


def drop_invalid_customers(raw: DataFrame) -> DataFrame:
    """Records with a numeric customer number and a readable signup instant."""
    p = parsed_customers(raw).filter(F.col("_customer_key").isNotNull() & F.col("_signup_at").isNotNull())
    return p.select("_src_seq", F.col("_customer_key").alias("customer_id"), F.col("_signup_at").alias("signup_at"))


def _winners(raw: DataFrame) -> DataFrame:
    p = parsed_customers(raw).filter(F.col("_customer_key").isNotNull() & F.col("_signup_at").isNotNull())
    w = Window.partitionBy("_customer_key").orderBy(F.col("_signup_at").desc(), *_tie_breakers(raw))
    return p.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_customer(raw: DataFrame) -> DataFrame:
    """The winning record per customer number: latest instant, then largest ``_src_seq``."""
    return _winners(raw).select(F.col("_customer_key").alias("customer_id"), "_src_seq")


def clean_customers(raw: DataFrame) -> DataFrame:
    """One normalized row per customer number.

    ``full_name`` is untouched; email is stripped and lower-cased with a default;
    phone keeps its Unicode digits; ``signup_date`` is the UTC day of the instant.
    """
    require_columns(raw, RAW_CUSTOMERS)
    return _winners(raw).select(
        F.col("_customer_key").alias("customer_id"),
        F.col("full_name"),
        normalize_email(F.col("email")).alias("email"),
        normalize_phone(F.col("phone")).alias("phone"),
        utc_day(F.col("_signup_at")).alias("signup_date"),
    )


def signup_cohort(customers: DataFrame) -> DataFrame:
    """Signup month label (``yyyy-MM``) of every clean customer."""
    return customers.select("customer_id", month_label(F.col("signup_date")).alias("customer_cohort"))
