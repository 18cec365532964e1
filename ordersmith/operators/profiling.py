"""Source profiling: quality risks of the raw extract, as the exploration SQL reads them.

These checks look at the raw text the way a relational database would: blank
means empty after trimming the space character only, and a text amount reads
as its leading number (``12abc`` is 12, ``abc`` is 0).  They deliberately
differ from the cleaning rules, which strip all Unicode white space and
require whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import is_blank_sql, leading_number, strip
from ordersmith.functions.text import sql_currency_key
from ordersmith.operators.joins import flag_join
from ordersmith.operators.orders import with_status
from ordersmith.schemas import ORDER_TEXT_COLUMNS

CUSTOMER_COLUMNS = ("_src_seq", "customer_id", "full_name", "email", "phone", "signup_date")
ORDER_COLUMNS = ("_src_seq", *ORDER_TEXT_COLUMNS)
RATE_COLUMNS = ("date", "currency", "rate_to_usd")


def _orders(raw_orders: DataFrame) -> DataFrame:
    return with_status(raw_orders)


def customer_gaps(raw_customers: DataFrame) -> DataFrame:
    """Records missing an id or signup, or with an email or phone blank after trimming spaces."""
    return raw_customers.filter(
        F.col("customer_id").isNull() | F.col("signup_date").isNull()
        | is_blank_sql(F.col("email")) | is_blank_sql(F.col("phone"))
    ).select(*CUSTOMER_COLUMNS)


def lacks_amount() -> Column:
    return F.col("total_amount").isNull() | (leading_number(F.col("total_amount")) <= 0)


def has_order_gap() -> Column:
    missing = F.col("order_id").isNull() | F.col("customer_id").isNull() | F.col("order_date").isNull()
    return missing | is_blank_sql(F.col("currency"))


def bad_amounts(raw_orders: DataFrame) -> DataFrame:
    """Orders whose amount is null or whose leading number is at most 0."""
    o = _orders(raw_orders)
    return o.filter(lacks_amount()).select(*ORDER_COLUMNS)


def order_gaps(raw_orders: DataFrame) -> DataFrame:
    """Orders missing an order id, customer number or date, or with a blank currency."""
    o = _orders(raw_orders)
    return o.filter(has_order_gap()).select(*ORDER_COLUMNS)


def bad_rates(raw_rates: DataFrame) -> DataFrame:
    """Rate rows whose rate is null or whose leading number is at most 0."""
    return raw_rates.filter(
        F.col("rate_to_usd").isNull() | (leading_number(F.col("rate_to_usd")) <= 0)
    ).select(*RATE_COLUMNS)


def orphan_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Orders whose customer number text equals no raw customer record's (null included).

    The numbers without a record are few beside the orders, so the orders stay where they are read.
    """
    o = _orders(raw_orders)
    number = F.col("customer_id")
    numbers = o.select(number).filter(number.isNotNull()).distinct()
    unmatched = numbers.join(raw_customers.select(number), "customer_id", "left_anti").withColumn("_orphan", F.lit(True))
    flagged = flag_join(o, number, unmatched, "customer_id", F.col("_src_seq").cast("string"))
    return flagged.filter(number.isNull() | F.col("_orphan")).select(*ORDER_COLUMNS)


def duplicate_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer number texts held by several records, with smallest and largest signup text."""
    return (
        raw_customers.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("signup_date").alias("first_signup"),
            F.max("signup_date").alias("latest_signup"),
        )
        .filter(F.col("row_count") > 1)
    )


def duplicate_rates(raw_rates: DataFrame) -> DataFrame:
    """Rate keys (raw date, space-trimmed upper-case currency) held by several rows."""
    return (
        raw_rates.groupBy(F.col("date"), sql_currency_key(F.col("currency")).alias("currency_key"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def profile_sources(raw_customers: DataFrame, raw_orders: DataFrame, raw_rates: DataFrame) -> DataFrame:
    """Findings per profiling check, all seven always present."""
    checks = {
        "duplicate_customers": duplicate_customers(raw_customers),
        "customer_gaps": customer_gaps(raw_customers),
        "bad_amounts": bad_amounts(raw_orders),
        "order_gaps": order_gaps(raw_orders),
        "orphan_orders": orphan_orders(raw_orders, raw_customers),
        "duplicate_rates": duplicate_rates(raw_rates),
        "bad_rates": bad_rates(raw_rates),
    }
    return count_findings(checks)


def count_findings(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per named check with its row count (each counted without collecting rows)."""
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("findings")).select(F.lit(name).alias("check_name"), "findings")
        for name, df in checks.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_column_profile(frames: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Rows, nulls, Unicode-blank values and exact distinct values of every text column.

    Distinct counts are exact.  Each column is aggregated on its own, reading only that column, so a
    task holds the distinct values of one column at a time and no row is repeated for each column.
    """
    parts = []
    for table, (df, columns) in frames.items():
        for c in columns:
            if c in df.columns:
                col = F.col(c)
                parts.append(df.select(col).agg(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.count(F.lit(1)).alias("rows"),
                    F.count_if(col.isNull()).alias("null_count"),
                    F.count_if(col.isNotNull() & (strip(col) == F.lit(""))).alias("blank_count"),
                    F.count_distinct(col).alias("distinct_count"),
                ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", F.col("rows").cast("bigint"), F.col("null_count").cast("bigint"),
        F.col("blank_count").cast("bigint"), F.col("distinct_count").cast("bigint"),
    )
