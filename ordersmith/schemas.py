"""Declared schemas of the raw sources and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_CUSTOMERS = "raw_customers"
RAW_ORDERS = "raw_orders"
EXCHANGE_RATES = "exchange_rates"
RAW_SOURCES = (RAW_CUSTOMERS, RAW_ORDERS, EXCHANGE_RATES)

DIM_CUSTOMERS = "dim_customers"
FCT_ORDERS = "fct_orders"
ETL_QUARANTINE = "etl_quarantine"
ETL_RUN_LOG = "etl_run_log"
WAREHOUSE_TABLES = (DIM_CUSTOMERS, FCT_ORDERS, ETL_QUARANTINE, ETL_RUN_LOG)

# Business columns every raw source must carry (an order extract may also carry status).
REQUIRED_COLUMNS = {
    RAW_CUSTOMERS: ("customer_id", "full_name", "email", "phone", "signup_date"),
    RAW_ORDERS: ("order_id", "customer_id", "order_date", "total_amount", "currency"),
    EXCHANGE_RATES: ("date", "currency", "rate_to_usd"),
}

# Technical columns of the extract that are not text.
RAW_TYPED_COLUMNS = {
    "_src_seq": T.LongType(),
    "ingested_at": T.TimestampType(),
}

ORDER_TEXT_COLUMNS = ("order_id", "customer_id", "order_date", "total_amount", "currency", "status")


def _struct(fields: list[tuple[str, T.DataType, bool]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


DIM_CUSTOMERS_SCHEMA = _struct([
    ("customer_id", T.LongType(), False),
    ("full_name", T.StringType(), True),
    ("email", T.StringType(), True),
    ("phone", T.StringType(), True),
    ("signup_date", T.DateType(), True),
])

FCT_ORDERS_SCHEMA = _struct([
    ("order_id", T.LongType(), False),
    ("customer_id", T.LongType(), False),
    ("order_date", T.DateType(), False),
    ("total_amount", T.DoubleType(), False),
    ("currency", T.StringType(), False),
    ("status", T.StringType(), True),
    ("exchange_rate_used", T.DoubleType(), False),
    ("usd_amount", T.DoubleType(), False),
])

ETL_QUARANTINE_SCHEMA = _struct([
    ("quarantine_id", T.LongType(), False),
    ("run_id", T.StringType(), False),
    ("record_type", T.StringType(), False),
    ("record_key", T.StringType(), True),
    ("rejection_reason", T.StringType(), False),
    ("record_json", T.StringType(), False),
    ("created_at", T.TimestampType(), False),
])

ETL_RUN_LOG_SCHEMA = _struct([
    ("run_id", T.StringType(), False),
    ("started_at", T.TimestampType(), False),
    ("finished_at", T.TimestampType(), True),
    ("status", T.StringType(), False),
    ("source_customers", T.LongType(), True),
    ("source_orders", T.LongType(), True),
    ("customers_upserted", T.LongType(), True),
    ("orders_upserted", T.LongType(), True),
    ("rejected_orders", T.LongType(), True),
    ("error_message", T.StringType(), True),
])

CLV_REPORT = "clv_report"
CLV_REPORT_SCHEMA = _struct([
    ("customer_id", T.LongType(), False),
    ("full_name", T.StringType(), True),
    ("completed_orders", T.LongType(), False),
    ("historical_lifetime_value_usd", T.DoubleType(), False),
    ("customer_cohort", T.StringType(), True),
])

# Facts whose rate or USD amount a maintenance run changed.
FACT_CHANGES = "fact_changes"
FACT_CHANGES_SCHEMA = _struct([
    ("run_id", T.StringType(), False),
    ("order_id", T.LongType(), False),
    ("customer_id", T.LongType(), False),
    ("order_date", T.DateType(), False),
    ("currency", T.StringType(), False),
    ("old_rate", T.DoubleType(), False),
    ("new_rate", T.DoubleType(), False),
    ("old_usd", T.DoubleType(), False),
    ("new_usd", T.DoubleType(), False),
])

# Findings of checks that were counted while a run wrote its tables.
WRITE_CHECKS = "write_checks"
WRITE_CHECKS_SCHEMA = _struct([
    ("run_id", T.StringType(), False),
    ("check_name", T.StringType(), False),
    ("findings", T.LongType(), False),
])

WAREHOUSE_SCHEMAS = {
    WRITE_CHECKS: WRITE_CHECKS_SCHEMA,
    FACT_CHANGES: FACT_CHANGES_SCHEMA,
    CLV_REPORT: CLV_REPORT_SCHEMA,
    DIM_CUSTOMERS: DIM_CUSTOMERS_SCHEMA,
    FCT_ORDERS: FCT_ORDERS_SCHEMA,
    ETL_QUARANTINE: ETL_QUARANTINE_SCHEMA,
    ETL_RUN_LOG: ETL_RUN_LOG_SCHEMA,
}



def not_null_columns(table: str) -> list[str]:
    """Declared NOT NULL columns of a warehouse table."""
    return [f.name for f in WAREHOUSE_SCHEMAS[table].fields if not f.nullable]
