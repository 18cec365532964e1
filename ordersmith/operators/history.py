"""Customers as they were: versions of their contact data, and the one in force at each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.functions import normalize_email, normalize_phone, utc_day
from ordersmith.operators.customers import parsed_customers

CONTACT = ["full_name", "email", "phone"]


def customer_history(raw: DataFrame) -> DataFrame:
    """Every version of a customer's name, email and phone, with the days on which it was in force.

    Of a customer's records of one day the last one counts, so no customer brings more rows to a task than
    there are days.  ``valid_to`` is the first day of the next version, or null.
    """
    records = parsed_customers(raw).filter(F.col("_customer_key").isNotNull() & F.col("_signup_at").isNotNull()).select(
        F.col("_customer_key").alias("customer_id"), utc_day(F.col("_signup_at")).alias("valid_from"), "_signup_at", "_src_seq",
        "full_name", normalize_email(F.col("email")).alias("email"), normalize_phone(F.col("phone")).alias("phone"),
    )
    last = Window.partitionBy("customer_id", "valid_from").orderBy(F.desc("_signup_at"), F.desc("_src_seq"))
    daily = records.withColumn("_rank", F.row_number().over(last)).filter("_rank = 1")
    days = Window.partitionBy("customer_id").orderBy("valid_from")
    contact = F.struct(*CONTACT)
    versions = daily.withColumn("_before", F.lag(contact).over(days)).filter(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(contact))
    return versions.select("customer_id", "valid_from", F.lead("valid_from").over(days).alias("valid_to"), *CONTACT)


def order_customer_versions(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact with its customer's version of the day; an order before the first version gets the first.

    A customer's versions are joined as one list, so a fact meets one row however many versions there are,
    and AQE can split a customer with very many orders.
    """
    version = F.struct("valid_from", *CONTACT, F.col("valid_to").isNull().alias("is_current"))
    lists = history.groupBy("customer_id").agg(F.sort_array(F.collect_list(version)).alias("versions"))
    begun = F.filter("versions", lambda v: v["valid_from"] <= F.col("order_date"))
    found = F.when(F.size(begun) > 0, F.element_at(begun, -1)).otherwise(F.element_at("versions", 1))
    joined = facts.select("order_id", "customer_id", "order_date").join(lists, "customer_id", "left")
    return joined.select("order_id", "customer_id", "order_date", found.alias("v")).select("order_id", "customer_id", "order_date", "v.*")


def resent_orders(valid: DataFrame, hours: int = 72) -> DataFrame:
    """Valid orders that repeat customer, currency and amount of one that arrived at most ``hours`` before.

    ``valid`` has the columns of valid orders and ``ingested_at`` and ``_src_seq``.  Time is cut into spans
    of that length; an order can only repeat one of its own span or the span before, so each order is looked
    at in two spans and a customer with very many orders is dealt to many tasks.
    """
    span = hours * 3_600_000_000
    at = F.unix_micros("ingested_at")
    own = F.floor(at / span)
    spans = valid.withColumn("_span", F.explode(F.array(own, own + 1)))
    order = Window.partitionBy("customer_id", "currency", "total_amount", "_span").orderBy("ingested_at", "_src_seq")
    earlier = F.lag(F.struct("order_id", "ingested_at", "order_date")).over(order)
    found = spans.withColumn("earlier", earlier).filter((F.col("_span") == own) & (at - F.unix_micros("earlier.ingested_at") <= span))
    return found.select(
        "order_id", F.col("earlier.order_id").alias("earlier_order_id"), "customer_id", "usd_amount", F.col("ingested_at").alias("arrived_at"),
        F.col("earlier.ingested_at").alias("earlier_arrived_at"), (F.col("order_date") == F.col("earlier.order_date")).alias("same_day"),
    )
