"""Named jobs over a folder of tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds the raw sources (``raw_customers``, ``raw_orders``,
``exchange_rates``) and the delivered warehouse tables (``dim_customers``,
``fct_orders``, ``etl_quarantine``, ``etl_run_log``) as ``<name>.parquet``.
Jobs that only read return a lazy DataFrame.  Jobs that write (loads, upserts,
appends) work on a fresh warehouse root under the shared folder whose base is
``tables_dir``, so the delivered files are never modified, and return what
they read back.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith import functions as fn
from ordersmith import schemas as S
from ordersmith.operators import audit, history, identity, models, profiling, quality, reports, sketches
from ordersmith.operators import customers as customer_ops
from ordersmith.operators import orders as order_ops
from ordersmith.operators import rates as rate_ops
from ordersmith.operators.upserts import change_counts, upsert
from ordersmith.plans import etl
from ordersmith.session import new_work_dir, shared_dir
from ordersmith.sources.raw import (
    Snapshot,
    missing_column_report,
    read_source,
    snapshot_from_folder,
    source_row_counts,
    specs_in_folder,
)
from ordersmith.sources.warehouse import RunIdError, Warehouse, conform
from ordersmith.streaming import intake

log = logging.getLogger(__name__)


def snapshot(spark: SparkSession, tables_dir: str) -> Snapshot:
    return snapshot_from_folder(spark, tables_dir)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return conform(df, name) if name in S.WAREHOUSE_SCHEMAS else df


def classified(spark: SparkSession, tables_dir: str, check_known_customers: bool = True) -> DataFrame:
    snap = snapshot(spark, tables_dir)
    known = customer_ops.clean_customers(snap.customers) if check_known_customers else None
    return order_ops.classify(snap.orders, snap.rates, known)


# ------------------------------------------------------------------ cleaning
def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One normalized row per customer number, latest signup winning."""
    return customer_ops.clean_customers(snapshot(spark, tables_dir).customers)


def classify_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw order row with the first rule it breaks, or null."""
    return classified(spark, tables_dir).select("_src_seq", "rejection_reason")


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, normalized valid orders with rate used and USD amount."""
    return order_ops.valid_orders(classified(spark, tables_dir))


def rejected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows, unmodified, with their reason."""
    return order_ops.rejected_orders(classified(spark, tables_dir))


# ------------------------------------------------------------------ reports
def clv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value per stored customer, largest first."""
    return reports.clv_report(table(spark, tables_dir, S.DIM_CUSTOMERS), table(spark, tables_dir, S.FCT_ORDERS))


def clv_report_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value straight from the raw sources, without a warehouse.

    The clean customers serve twice (known-customer lookup and report
    dimension), so they are checkpointed once to the shared folder instead of
    being scanned and shuffled twice.
    """
    snap = snapshot(spark, tables_dir)
    shared_dir(spark)
    customers = customer_ops.clean_customers(snap.customers).checkpoint(eager=True)
    valid = order_ops.valid_orders(order_ops.classify(snap.orders, snap.rates, customers))
    return reports.clv_report(customers, valid)


# ------------------------------------------------------------------ sources and contracts
def extract_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each raw source, read in full with declared text schemas."""
    return source_row_counts(snapshot(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns missing from each raw source (empty when all are present)."""
    specs = specs_in_folder(tables_dir)
    frames = {name: read_source(spark, name, specs[name], check=False) for name in S.RAW_SOURCES}
    return missing_column_report(spark, frames)


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every declared NOT NULL column of the warehouse tables."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"), tables_dir)
    parts = [etl.not_null_violations(wh.table(name), name) for name in S.WAREHOUSE_TABLES]
    return _union(parts)


def valid_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable daily rates keyed by UTC day and currency; fails on repeated keys."""
    return rate_ops.valid_rates(snapshot(spark, tables_dir).rates)


def rate_key_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys shared by two or more usable rates."""
    return rate_ops.rate_key_guard(snapshot(spark, tables_dir).rates)


def load_orphan_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch customer numbers found neither among stored nor incoming customers."""
    snap = snapshot(spark, tables_dir)
    incoming = customer_ops.clean_customers(snap.customers)
    batch = order_ops.valid_orders(order_ops.classify(snap.orders, snap.rates, None))
    return etl.orphan_customers(batch, incoming, table(spark, tables_dir, S.DIM_CUSTOMERS))


# ------------------------------------------------------------------ customer steps
def drop_invalid_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a numeric customer number and a readable signup instant."""
    return customer_ops.drop_invalid_customers(snapshot(spark, tables_dir).customers)


def latest_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning record per customer number."""
    return customer_ops.latest_customer(snapshot(spark, tables_dir).customers)


def signup_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signup month of every clean customer."""
    return customer_ops.signup_cohort(clean_customers(spark, tables_dir))


def normalize_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized email of every raw customer record."""
    c = snapshot(spark, tables_dir).customers
    return c.select("_src_seq", fn.normalize_email(F.col("email")).alias("email"))


def normalize_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digits of every raw customer phone."""
    c = snapshot(spark, tables_dir).customers
    return c.select("_src_seq", fn.normalize_phone(F.col("phone")).alias("phone"))


# ------------------------------------------------------------------ order steps
def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_ops.parse_orders(snapshot(spark, tables_dir).orders)


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed order id, customer number and amount of every raw order."""
    return _parsed(spark, tables_dir).select(
        "_src_seq", F.col("_oid").alias("order_id"), F.col("_cid").alias("customer_id"), F.col("_amount").alias("total_amount")
    )


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC day of every raw order date."""
    return _parsed(spark, tables_dir).select("_src_seq", F.col("_day").alias("order_day"))


def normalize_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized currency of every raw order."""
    return _parsed(spark, tables_dir).select("_src_seq", F.col("_cur").alias("currency"))


def _rule(parsed: DataFrame, condition, reason: str) -> DataFrame:
    return parsed.filter(condition).select("_src_seq", F.lit(reason).alias("rejection_reason"))


def reject_bad_order_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules 1 and 2 alone: missing or non-integer order ids."""
    p = _parsed(spark, tables_dir)
    reason = F.when(F.col("order_id").isNull(), F.lit(order_ops.REASONS[0])).otherwise(F.lit(order_ops.REASONS[1]))
    return p.filter(F.col("_oid").isNull()).select("_src_seq", reason.alias("rejection_reason"))


def reject_bad_customer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 4 alone: customer numbers that are not integer ids."""
    return _rule(_parsed(spark, tables_dir), F.col("_cid").isNull(), order_ops.REASONS[3])


def reject_bad_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 6 alone: order dates that are not instants."""
    return _rule(_parsed(spark, tables_dir), F.col("_day").isNull(), order_ops.REASONS[5])


def reject_bad_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 7 alone: amounts that are not numbers above 0."""
    cond = F.col("_amount").isNull() | (F.col("_amount") <= 0)
    return _rule(_parsed(spark, tables_dir), cond, order_ops.REASONS[6])


def reject_missing_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 8 alone: null or blank currencies."""
    cond = F.col("_cur").isNull() | (F.col("_cur") == F.lit(""))
    return _rule(_parsed(spark, tables_dir), cond, order_ops.REASONS[7])


def reject_duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 3 alone: every copy of a repeated integer order id, with its copy count."""
    p = _parsed(spark, tables_dir)
    dups = order_ops.duplicate_ids(p)
    return p.join(dups, "_oid", "inner").select("_src_seq", F.col("_oid").alias("order_id"), F.col("_copies").alias("copies"))


def reject_unknown_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 5 alone: integer customer numbers missing from the clean customers."""
    snap = snapshot(spark, tables_dir)
    p = order_ops.parse_orders(snap.orders).filter(F.col("_cid").isNotNull())
    known = customer_ops.clean_customers(snap.customers).select(F.col("customer_id").alias("_cid"))
    return p.join(known, "_cid", "left_anti").select("_src_seq", F.col("_cid").alias("customer_id"))


def fx_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-day rate of every order passing rules 1-8 (null when none)."""
    return order_ops.fx_lookup(classified(spark, tables_dir))


def convert_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate used and USD amount of every valid order."""
    return clean_orders(spark, tables_dir).select("order_id", "exchange_rate_used", "usd_amount")


def reject_missing_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 9: non-USD orders without an exact-day rate."""
    return (
        classified(spark, tables_dir)
        .filter(F.col("rejection_reason") == F.lit(order_ops.REASONS[8]))
        .select("_src_seq", F.col("_day").alias("order_date"), F.col("_cur").alias("currency"), "rejection_reason")
    )


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per reason in the snapshot."""
    return order_ops.reason_counts(rejected_orders(spark, tables_dir))


def record_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON text of every rejected raw row with its reason."""
    rej = rejected_orders(spark, tables_dir)
    return rej.select("_src_seq", order_ops.record_json(rej).alias("record_json"))


# ------------------------------------------------------------------ warehouse runs
def _fresh_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, "warehouse"), tables_dir)


def _run(spark: SparkSession, tables_dir: str, **kwargs) -> tuple[Warehouse, etl.RunSummary]:
    wh = _fresh_warehouse(spark, tables_dir)
    summary = etl.etl_run(wh, specs_in_folder(tables_dir), **kwargs)
    return wh, summary


def etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole run on a fresh warehouse root over the delivered tables; its summary row.

    A failed run has logged its ``failed`` row and published nothing; it
    reports no summary row.
    """
    try:
        _, summary = _run(spark, tables_dir)
    except (ValueError, FileNotFoundError):
        summary = None
    return etl.summary_frame(spark, summary)


def write_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings in the orders and facts of one whole run, counted while it wrote them; none if it failed."""
    wh = _fresh_warehouse(spark, tables_dir)
    try:
        etl.etl_run(wh, specs_in_folder(tables_dir))
    except (ValueError, FileNotFoundError):
        pass  # the run has logged its failure and published nothing
    return wh.write_checks().select("check_name", "findings")


def etl_incremental_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run that loads only the orders that arrived since the last successful one; its summary row.

    A failed run has logged its ``failed`` row and published nothing; it reports no summary row.
    """
    wh = _fresh_warehouse(spark, tables_dir)
    since = quality.watermark(wh.run_log())
    try:
        done = etl.etl_run(wh, specs_in_folder(tables_dir), since=since)
        loaded = done.orders_upserted + done.rejected_orders
        rows = [(done.run_id, since, loaded, done.customers_upserted, done.orders_upserted, done.rejected_orders)]
    except (ValueError, FileNotFoundError):
        rows = []
    return spark.createDataFrame(
        rows,
        "run_id string, watermark timestamp, source_orders bigint, customers_upserted bigint, orders_upserted bigint, rejected_orders bigint",
    )


def atomic_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each warehouse table after one all-or-nothing load."""
    wh, _ = _run(spark, tables_dir)
    return reports.table_row_counts(spark, {name: wh.table(name) for name in S.WAREHOUSE_TABLES})


def clv_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime value report over the warehouse after this snapshot's load.

    The load writes the report from its merged dimension and facts before it
    commits, so the published report equals a full recomputation.
    """
    wh, _ = _run(spark, tables_dir)
    return reports.order_report(wh.clv_report())


def run_log_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log row of a successful run."""
    wh, summary = _run(spark, tables_dir)
    return wh.read_run_table(S.ETL_RUN_LOG, summary.run_id)


def run_log_failure(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, error: str = "The run was stopped before its load"
) -> DataFrame:
    """Log a run over these sources as failed with the given error text, and return the row."""
    wh = _fresh_warehouse(spark, tables_dir)
    run_id = run_id or str(uuid.uuid4())
    if wh.run_id_used(run_id):
        raise RunIdError(f"run id {run_id} is already in etl_run_log")
    started = etl.utc_now()
    snap = snapshot(spark, tables_dir)
    return etl.log_failure(wh, run_id, started, etl.utc_now(), snap.customers.count(), snap.orders.count(), error)


def upsert_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension after merging the snapshot's clean customers (written, read back)."""
    wh = _fresh_warehouse(spark, tables_dir)
    merged = upsert(wh.dim_customers(), clean_customers(spark, tables_dir), "customer_id", S.DIM_CUSTOMERS)
    run_id = str(uuid.uuid4())
    wh.write_run_table(S.DIM_CUSTOMERS, run_id, merged)
    return wh.read_run_table(S.DIM_CUSTOMERS, run_id)


def upsert_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order facts after merging the snapshot's valid orders (written, read back)."""
    wh = _fresh_warehouse(spark, tables_dir)
    merged = upsert(wh.fct_orders(), clean_orders(spark, tables_dir), "order_id", S.FCT_ORDERS)
    run_id = str(uuid.uuid4())
    wh.write_run_table(S.FCT_ORDERS, run_id, merged)
    return wh.read_run_table(S.FCT_ORDERS, run_id)


def quarantine_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine rows one run appends for the snapshot's rejects (written, read back)."""
    wh = _fresh_warehouse(spark, tables_dir)
    run_id = str(uuid.uuid4())
    rows = etl.quarantine_rows(rejected_orders(spark, tables_dir), run_id, etl.utc_now(), etl.next_quarantine_id(wh))
    wh.write_run_table(S.ETL_QUARANTINE, run_id, rows)
    return wh.read_run_table(S.ETL_QUARANTINE, run_id)


# ------------------------------------------------------------------ history
def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every customer's name, email and phone, with the days on which they were in force."""
    return history.customer_history(snapshot(spark, tables_dir).customers)


def order_customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored orders with their customer's contact data of the day of the order."""
    return history.order_customer_versions(_facts(spark, tables_dir), customer_history(spark, tables_dir))


def resent_under_new_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders that look like an earlier one sent again under a new id, which would count revenue twice."""
    rows = classified(spark, tables_dir).filter("rejection_reason is null")
    columns = [e.alias(name) for name, e in order_ops.valid_order_columns().items()]
    return history.resent_orders(rows.select(*columns, "ingested_at", "_src_seq"))


# ------------------------------------------------------------------ profiling
def _raw(spark: SparkSession, tables_dir: str) -> Snapshot:
    return snapshot(spark, tables_dir)


def profile_customer_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.customer_gaps(_raw(spark, tables_dir).customers)


def profile_bad_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.bad_amounts(_raw(spark, tables_dir).orders)


def profile_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.order_gaps(_raw(spark, tables_dir).orders)


def profile_bad_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.bad_rates(_raw(spark, tables_dir).rates)


def profile_orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = _raw(spark, tables_dir)
    return profiling.orphan_orders(snap.orders, snap.customers)


def profile_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_customers(_raw(spark, tables_dir).customers)


def profile_duplicate_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_rates(_raw(spark, tables_dir).rates)


def profile_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings per source profiling check."""
    snap = _raw(spark, tables_dir)
    return profiling.profile_sources(snap.customers, snap.orders, snap.rates)


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls, blanks and distinct values of every raw text column."""
    snap = _raw(spark, tables_dir)
    return profiling.raw_column_profile({
        S.RAW_CUSTOMERS: (snap.customers, S.REQUIRED_COLUMNS[S.RAW_CUSTOMERS]),
        S.RAW_ORDERS: (snap.orders, S.ORDER_TEXT_COLUMNS),
        S.EXCHANGE_RATES: (snap.rates, S.REQUIRED_COLUMNS[S.EXCHANGE_RATES]),
    })


# ------------------------------------------------------------------ audit
def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, S.FCT_ORDERS)


def _dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, S.DIM_CUSTOMERS)


def audit_bad_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.bad_amounts(_facts(spark, tables_dir))


def audit_usd_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.usd_mismatch(_facts(spark, tables_dir))


def audit_orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.orphan_orders(_facts(spark, tables_dir), _dim(spark, tables_dir))


def audit_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_keys(_dim(spark, tables_dir), "customer_id")


def audit_duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_keys(_facts(spark, tables_dir), "order_id")


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings per warehouse integrity check."""
    return audit.audit_summary(_dim(spark, tables_dir), _facts(spark, tables_dir), table(spark, tables_dir, S.ETL_QUARANTINE))


# ------------------------------------------------------------------ run and quarantine reports
def _quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, S.ETL_QUARANTINE)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, S.ETL_RUN_LOG)


def quarantine_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarantine_by_run(_quarantine(spark, tables_dir))


def quarantine_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarantine_by_reason(_quarantine(spark, tables_dir))


def quarantine_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarantine_trend(_quarantine(spark, tables_dir))


def runs_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.runs_by_status(_log(spark, tables_dir))


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.run_history(_log(spark, tables_dir))


def recent_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_runs(_log(spark, tables_dir))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every warehouse table (0 when absent)."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"), tables_dir)
    return reports.table_row_counts(spark, {name: wh.base_table(name) for name in S.WAREHOUSE_TABLES})


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First rows of quarantine, dimension and facts by key."""
    return reports.table_preview({
        S.ETL_QUARANTINE: (_quarantine(spark, tables_dir), "quarantine_id", 15),
        S.DIM_CUSTOMERS: (_dim(spark, tables_dir), "customer_id", 5),
        S.FCT_ORDERS: (_facts(spark, tables_dir), "order_id", 10),
    })


def run_log_quarantine_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.run_log_quarantine_reconcile(_log(spark, tables_dir), _quarantine(spark, tables_dir))


def clv_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clv_by_cohort(reports.clv_report(_dim(spark, tables_dir), _facts(spark, tables_dir), ordered=False))


def top_clv_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers(reports.clv_report(_dim(spark, tables_dir), _facts(spark, tables_dir), ordered=False))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each signup cohort with completed orders, by months since signup."""
    return reports.cohort_retention(table(spark, tables_dir, S.DIM_CUSTOMERS), table(spark, tables_dir, S.FCT_ORDERS))


def monthly_completed_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_completed_revenue(_facts(spark, tables_dir))


# ------------------------------------------------------------------ quality analyses
def reject_rate_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reject_rate_by_customer(classified(spark, tables_dir))


def fx_rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fx_rate_gaps(classified(spark, tables_dir))


def duplicate_order_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_order_conflicts(_parsed(spark, tables_dir))


def fx_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    side = rate_ops.lookup_side(snapshot(spark, tables_dir).rates)
    return quality.fx_revision_audit(_facts(spark, tables_dir), side)


def facts_not_in_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.facts_not_in_snapshot(_facts(spark, tables_dir), classified(spark, tables_dir))


def upsert_customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_counts(_dim(spark, tables_dir), clean_customers(spark, tables_dir), "customer_id",
                         list(S.DIM_CUSTOMERS_SCHEMA.fieldNames()[1:]))


def upsert_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_counts(_facts(spark, tables_dir), clean_orders(spark, tables_dir), "order_id",
                         list(S.FCT_ORDERS_SCHEMA.fieldNames()[1:]))


def rate_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = snapshot(spark, tables_dir)
    known = customer_ops.clean_customers(snap.customers)
    return quality.rate_freshness(order_ops.classify(snap.orders, snap.rates, known), rate_ops.valid_rates(snap.rates))


def reject_rate_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reject_rate_alert(classified(spark, tables_dir))


def incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.incremental_extract(snapshot(spark, tables_dir).orders, _log(spark, tables_dir))


def _proposed_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/rate_updates.parquet")


def rate_backfill_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the rates in ``rate_updates`` would release, per currency and day that lack one."""
    return quality.rate_backfill_preview(order_ops.parked_orders(classified(spark, tables_dir)), _proposed_rates(spark, tables_dir))


def rate_backfill_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders that the rates in ``rate_updates`` would release, with their USD amounts."""
    rates = quality.proposed_keys(_proposed_rates(spark, tables_dir)).filter(F.col("_rate").isNotNull())
    return order_ops.released_orders(order_ops.parked_orders(classified(spark, tables_dir)), rates).orderBy("order_id")


def rate_backfill_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates in ``rate_updates`` for days and currencies that already have one, which a load would refuse."""
    return quality.rate_backfill_overlaps(_proposed_rates(spark, tables_dir), snapshot(spark, tables_dir).rates)


# ------------------------------------------------------------------ approximate aggregates
def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_month(clean_orders(spark, tables_dir))


def approx_usd_quantiles_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_usd_quantiles_by_currency(clean_orders(spark, tables_dir))


def heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_customers(snapshot(spark, tables_dir).orders)


# ------------------------------------------------------------------ identity
def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of clean customers linked by a shared email or phone."""
    return identity.identity_clusters(clean_customers(spark, tables_dir))


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined order versions re-checked against today's customers and rates."""
    snap = snapshot(spark, tables_dir)
    return quality.quarantine_replay(
        _quarantine(spark, tables_dir), customer_ops.clean_customers(snap.customers), snap.rates, _facts(spark, tables_dir)
    )


# ------------------------------------------------------------------ learned and forecast values
def completion_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each open valid order ends COMPLETED (logistic regression on stored facts).

    The log-losses on held-out facts, the model's and that of the constant base rate, are logged.
    """
    found = models.completion_propensity(_facts(spark, tables_dir), clean_orders(spark, tables_dir))
    log.info("completion propensity: held-out log-loss %s, of the base rate %s", found.holdout_log_loss, found.constant_log_loss)
    return found.predictions


def customer_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed USD value each stored customer is expected to bring in the next 90 days."""
    return models.customer_value_forecast(_dim(spark, tables_dir), _facts(spark, tables_dir))


# ------------------------------------------------------------------ streaming
def run_order_intake(spark: SparkSession, tables_dir: str) -> "intake.OrderIntake":
    """Stream the raw orders through the intake (everything available now) and return its state."""
    snap = snapshot(spark, tables_dir)
    work = new_work_dir(spark, "intake")
    known = intake.stage_static_customers(customer_ops.clean_customers(snap.customers), work)
    state = intake.OrderIntake(spark, work, known, rate_ops.lookup_side(snap.rates))
    state.run(intake.file_stream(spark, intake.single_file_pattern(f"{tables_dir.rstrip('/')}/raw_orders.parquet")))
    return state


def stream_order_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders after the whole order stream has been processed."""
    return run_order_intake(spark, tables_dir).valid_orders()


def stream_reject_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected orders per arrival hour and reason, maintained from the order stream."""
    return run_order_intake(spark, tables_dir).reject_counts_hourly()


def stream_usd_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed USD revenue per order day, maintained from the order stream."""
    return run_order_intake(spark, tables_dir).usd_revenue_daily()


def stream_rate_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders released by exchange rates that arrive as a stream, after all of it has been processed."""
    parked = order_ops.parked_orders(classified(spark, tables_dir))
    state = intake.RateReleases(spark, new_work_dir(spark, "rate-updates"), parked)
    updates = intake.single_file_pattern(f"{tables_dir.rstrip('/')}/rate_updates.parquet")
    state.run(intake.file_stream(spark, updates, intake.RATE_UPDATES_SCHEMA))
    return state.released()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
