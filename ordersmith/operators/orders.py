"""Order validation: the nine ordered quality rules, conversion and routing.

Each raw order row gets the first reason it breaks, or none:

 1. ``missing_order_id``               order_id is null
 2. ``invalid_order_id``               order_id is not an integer id
 3. ``duplicate_order_id``             another row passing 1-2 has the same integer id
 4. ``missing_or_invalid_customer_id`` customer_id is not an integer id
 5. ``customer_not_found``             not a customer of the clean customers
 6. ``invalid_order_date``             order_date is not an instant
 7. ``invalid_or_nonpositive_amount``  total_amount is not a number above 0
 8. ``missing_currency``               stripped currency is null or empty
 9. ``missing_exchange_rate``          non-USD without a rate for that exact day

Plan shape (no Python in the hot path):

* rule 3: ``groupBy(order_id).count()`` with map-side partial aggregation, filtered to repeated ids.
  A group of copies holding a third of the rows is reduced before the shuffle.
* rule 5: the distinct customer numbers of the orders that are not among the clean customers.
* The keys that break rule 3 or 5 are few beside the orders, so they are stored and sent to every
  task, and the orders themselves stay where they were read.  Only if there are too many keys are the
  orders shuffled, twice.
* rule 9: a broadcast join to the size-checked rate table.

In such a shuffle, rows whose key is unusable (null order id, invalid customer number) never
match, so they join on a spread key ``(False, _src_seq)`` instead of a null, which
would send every such row to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import (
    normalize_currency,
    parse_day,
    parse_double,
    parse_integer_id,
    rate_used,
    to_usd,
)
from ordersmith.functions.money import BASE_CURRENCY
from ordersmith.operators import rates as rates_ops
from ordersmith.operators.joins import flag_join
from ordersmith.schemas import ORDER_TEXT_COLUMNS, RAW_ORDERS
from ordersmith.sources.raw import require_columns

REASONS = (
    "missing_order_id",
    "invalid_order_id",
    "duplicate_order_id",
    "missing_or_invalid_customer_id",
    "customer_not_found",
    "invalid_order_date",
    "invalid_or_nonpositive_amount",
    "missing_currency",
    "missing_exchange_rate",
)


def with_status(raw: DataFrame) -> DataFrame:
    """Orders always carry a ``status`` column; a source without one gives null."""
    return raw if "status" in raw.columns else raw.withColumn("status", F.lit(None).cast("string"))


def with_row_ids(raw: DataFrame) -> DataFrame:
    """Orders keep their extract position ``_src_seq``; an extract without one gets row ids.

    The ids are assigned once per read (``monotonically_increasing_id`` over the
    file splits), and a run stages the classified rows, so they stay fixed for it.
    """
    if "_src_seq" in raw.columns:
        return raw
    return raw.withColumn("_src_seq", F.monotonically_increasing_id())


def parse_orders(raw: DataFrame) -> DataFrame:
    """Raw rows plus parsed helper columns ``_oid, _cid, _day, _amount, _cur``."""
    require_columns(raw, RAW_ORDERS)
    return with_status(with_row_ids(raw)).withColumns({
        "_oid": parse_integer_id(F.col("order_id")),
        "_cid": parse_integer_id(F.col("customer_id")),
        "_day": parse_day(F.col("order_date")),
        "_amount": parse_double(F.col("total_amount")),
        "_cur": normalize_currency(F.col("currency")),
    })


def duplicate_ids(parsed: DataFrame) -> DataFrame:
    """Integer order ids held by more than one row, with ``copies``."""
    return (
        parsed.filter(F.col("_oid").isNotNull())
        .groupBy("_oid").agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
    )


def unknown_customers(parsed: DataFrame, known_customers: DataFrame) -> DataFrame:
    """Distinct usable customer numbers of orders that no known customer has."""
    known = known_customers.select(F.col("customer_id").alias("_cid"))
    return parsed.select("_cid").filter(F.col("_cid").isNotNull()).distinct().join(known, "_cid", "left_anti")


def mark_known(orders: DataFrame, unknown: DataFrame) -> DataFrame:
    """``orders`` with ``_known``: true for a usable customer number that is not in ``unknown``, else null."""
    out = flag_join(orders, F.col("_cid"), unknown.withColumn("_unknown", F.lit(True)), "_cid", F.col("_src_seq"))
    is_known = F.col("_cid").isNotNull() & F.col("_unknown").isNull()
    return out.withColumn("_known", F.when(is_known, F.lit(True))).drop("_unknown")


def reason_column(customer_rule: bool) -> Column:
    """The first broken rule, in precedence order, else null."""
    chain = (
        F.when(F.col("order_id").isNull(), F.lit(REASONS[0]))
        .when(F.col("_oid").isNull(), F.lit(REASONS[1]))
        .when(F.col("_copies").isNotNull(), F.lit(REASONS[2]))
        .when(F.col("_cid").isNull(), F.lit(REASONS[3]))
    )
    if customer_rule:
        chain = chain.when(F.col("_known").isNull(), F.lit(REASONS[4]))
    return (
        chain.when(F.col("_day").isNull(), F.lit(REASONS[5]))
        .when(F.col("_amount").isNull() | (F.col("_amount") <= 0), F.lit(REASONS[6]))
        .when(F.col("_cur").isNull() | (F.col("_cur") == F.lit("")), F.lit(REASONS[7]))
        .when((F.col("_cur") != F.lit(BASE_CURRENCY)) & F.col("_rate").isNull(), F.lit(REASONS[8]))
    )


def classify(
    raw_orders: DataFrame,
    raw_rates: DataFrame,
    known_customers: DataFrame | None,
    rate_side: DataFrame | None = None,
) -> DataFrame:
    """Every raw order row with its parsed values, looked-up rate and ``rejection_reason``.

    ``known_customers`` holds a ``customer_id`` column (distinct values); pass
    None to skip rule 5, as a run without a known-customer set does.
    ``rate_side`` may be given when the rates were already checked.
    """
    parsed = parse_orders(raw_orders)
    out = flag_join(parsed, F.col("_oid"), duplicate_ids(parsed), "_oid", F.col("_src_seq"))
    if known_customers is not None:
        out = mark_known(out, unknown_customers(parsed, known_customers))
    side = rate_side if rate_side is not None else rates_ops.lookup_side(raw_rates)
    out = out.join(side, ["_day", "_cur"], "left")
    return out.withColumn("rejection_reason", reason_column(known_customers is not None))


def valid_order_columns() -> dict[str, Column]:
    """The typed fact columns of a classified row, by name."""
    rate = rate_used(F.col("_cur"), F.col("_rate"))
    return {
        "order_id": F.col("_oid"),
        "customer_id": F.col("_cid"),
        "order_date": F.col("_day"),
        "total_amount": F.col("_amount"),
        "currency": F.col("_cur"),
        "status": F.col("status"),
        "exchange_rate_used": rate,
        "usd_amount": to_usd(F.col("_amount"), rate),
    }


def valid_orders(classified: DataFrame) -> DataFrame:
    """Typed valid orders with the rate used and the USD amount."""
    return classified.filter(F.col("rejection_reason").isNull()).select(
        *[expr.alias(name) for name, expr in valid_order_columns().items()]
    )


def parked_orders(classified: DataFrame) -> DataFrame:
    """Orders whose only fault is that their day and currency have no rate, with their parsed values."""
    return classified.filter(F.col("rejection_reason") == F.lit(REASONS[8])).select("_oid", "_cid", "_day", "_amount", "_cur", "status")


def released_orders(parked: DataFrame, rates: DataFrame, *keep: str) -> DataFrame:
    """Parked orders that ``rates`` (_day, _cur, _rate; one row per key) has a rate for, as valid orders."""
    return parked.join(rates, ["_day", "_cur"]).select(*[e.alias(name) for name, e in valid_order_columns().items()], *keep)


def rejected_orders(classified: DataFrame, raw_columns: list[str] | None = None) -> DataFrame:
    """Rejected raw rows, unmodified, with their single reason."""
    cols = raw_columns or ["_src_seq", *ORDER_TEXT_COLUMNS]
    return classified.filter(F.col("rejection_reason").isNotNull()).select(*cols, "rejection_reason")


def fx_lookup(classified: DataFrame) -> DataFrame:
    """Rows passing rules 1-8 with their UTC day, normalized currency and exact-day rate."""
    passed = F.col("rejection_reason").isNull() | (F.col("rejection_reason") == F.lit(REASONS[8]))
    return classified.filter(passed).select(
        "_src_seq", F.col("_day").alias("order_date"), F.col("_cur").alias("currency"), F.col("_rate").alias("rate")
    )


def record_json(rejected: DataFrame) -> Column:
    """The raw rejected row and its reason as one JSON object with explicit nulls."""
    fields = [F.col(c) for c in ORDER_TEXT_COLUMNS] + [F.col("rejection_reason")]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per reason."""
    return rejected.groupBy("rejection_reason").agg(F.count(F.lit(1)).alias("n"))
