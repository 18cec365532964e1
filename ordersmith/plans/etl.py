"""The ETL run: extract, clean, classify, then load all or nothing with a run record.

Order of work in :func:`etl_run`:

1. refuse a malformed or already used run id (nothing written);
2. extract the three sources with declared text schemas, check their
   required columns and then count source rows (Parquet answers from footers);
3. check the exchange-rate keys (fails the run naming up to five keys);
4. stage the clean customers and the classified orders once, as Parquet under
   the warehouse's staging folder, so the dimension, the facts, the
   quarantine and the counts all come from one pass over the sources and the
   lineage is cut (a lost executor re-reads the staged files, not the sources);
5. :func:`atomic_load`: conformance and orphan checks first, then the
   run-scoped writes (dimension, facts, the lifetime value report recomputed
   from those two, quarantine), and the ``success`` log row last as the
   commit point, so the published report always matches the published tables.

Any failure after step 1 appends a ``failed`` log row and re-raises; the
published tables are unchanged because nothing published is ever rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordersmith import schemas as S
from ordersmith.operators import audit, profiling
from ordersmith.operators import customers as customer_ops
from ordersmith.operators import orders as order_ops
from ordersmith.operators import rates as rate_ops
from ordersmith.operators import reports
from ordersmith.operators.quality import arrived_after
from ordersmith.operators.upserts import upsert
from ordersmith.sources.raw import SourceSpec, Snapshot, extract_snapshot, require_columns
from ordersmith.sources.warehouse import RunIdError, Warehouse, check_run_id, conform

ERROR_TEXT_LIMIT = 2000

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


class LoadRefusedError(ValueError):
    """The batch failed a check before anything was written."""


@dataclass
class Batch:
    """One snapshot's load batch: staged customers and classified orders."""

    customers: DataFrame
    classified: DataFrame
    has_status: bool = True
    #: What :func:`order_counts` names, if counted while the orders were staged.
    counted: dict[str, int | None] | None = None

    def valid_orders(self) -> DataFrame:
        """Valid orders to load; without a status in the source, the batch has no status column,
        so stored statuses of matched orders stay as they are."""
        valid = order_ops.valid_orders(self.classified)
        return valid if self.has_status else valid.drop("status")

    def rejected_orders(self) -> DataFrame:
        return order_ops.rejected_orders(self.classified)


@dataclass
class RunSummary:
    run_id: str
    customers_upserted: int
    orders_upserted: int
    rejected_orders: int


SUMMARY_SCHEMA = "run_id string, customers_upserted bigint, orders_upserted bigint, rejected_orders bigint"


def summary_frame(spark: SparkSession, summary: RunSummary | None) -> DataFrame:
    rows = [] if summary is None else [(summary.run_id, summary.customers_upserted, summary.orders_upserted, summary.rejected_orders)]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def staging_dir(warehouse: Warehouse, run_id: str) -> str:
    return f"{warehouse.root}/_staging/run_id={check_run_id(run_id)}"


def _classified_columns(classified: DataFrame) -> list[str]:
    keep = ["_src_seq", *S.ORDER_TEXT_COLUMNS, "_oid", "_cid", "_day", "_amount", "_cur", "_rate", "rejection_reason"]
    return [c for c in keep if c in classified.columns]


def _without_repeats(classified: DataFrame) -> DataFrame:
    """Classified orders with each value once: rejects keep their position and raw text, valid orders what was parsed."""
    valid = F.col("rejection_reason").isNull()
    raw = {"_src_seq", *S.ORDER_TEXT_COLUMNS} - {"status"}
    kept = {c: F.when(~valid if c in raw else valid, F.col(c)) for c in classified.columns if c not in ("status", "rejection_reason")}
    return classified.withColumns(kept)


def build_batch(
    snapshot: Snapshot,
    stage_to: str | None = None,
    check_known_customers: bool = True,
    since: datetime | None = None,
) -> Batch:
    """Clean customers and classify orders; stage both when a folder is given.

    With ``since``, the batch has only the orders that arrived after it, judged against all others.
    """
    spark = snapshot.orders.sparkSession
    counted = None
    customers = customer_ops.clean_customers(snapshot.customers)
    if stage_to:
        customers.write.mode("errorifexists").parquet(f"{stage_to}/customers")
        customers = spark.read.parquet(f"{stage_to}/customers")
    side = rate_ops.lookup_side(snapshot.rates)
    known = customers if check_known_customers else None
    classified = order_ops.classify(snapshot.orders, snapshot.rates, known, rate_side=side)
    classified = arrived_after(classified, since)
    classified = classified.select(*_classified_columns(classified))
    if stage_to:
        staged = Observation()
        counting = classified.observe(staged, *order_counts())
        _without_repeats(counting).write.mode("errorifexists").parquet(f"{stage_to}/classified_orders")
        classified, counted = spark.read.parquet(f"{stage_to}/classified_orders"), staged.get
    return Batch(customers, classified, "status" in snapshot.orders.columns, counted)


def not_null_violations(df: DataFrame, table: str) -> DataFrame:
    """One row per declared NOT NULL column with the number of null rows (one pass)."""
    cols = S.not_null_columns(table)
    conformed = conform(df, table)
    counts = conformed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
    )


def check_not_null(df: DataFrame, table: str) -> None:
    """Refuse a batch that breaks a NOT NULL column of its table."""
    bad = not_null_violations(df, table).filter(F.col("null_rows") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['column_name']}={r['null_rows']}" for r in bad)
        raise LoadRefusedError(f"{table} batch has nulls in not-null columns: {detail}")


def order_counts() -> list[Column]:
    """Counts over classified orders: outcomes, the smallest reject sequence, findings of the source
    checks that look at one row, and nulls in every NOT NULL column of the rows to load."""
    valid = F.col("rejection_reason").isNull()
    columns = order_ops.valid_order_columns()
    return [
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("rejected"),
        F.min(F.when(~valid, F.col("_src_seq"))).alias("min_reject_seq"),
        F.count_if(profiling.lacks_amount()).alias("check:bad_amounts"),
        F.count_if(profiling.has_order_gap()).alias("check:order_gaps"),
        *[F.count_if(valid & columns[c].isNull()).alias(f"null:{c}") for c in S.not_null_columns(S.FCT_ORDERS)],
    ]


def write_facts(warehouse: Warehouse, run_id: str, facts: DataFrame) -> dict[str, int]:
    """Write a run's facts; returns the findings of the audits that look at one fact, counted on the way.

    The counts belong to the writing tasks themselves, so one that is repeated counts once.
    """
    written = Observation()
    checks = {"invalid_order_amounts": audit.has_bad_amount(), "invalid_usd_calculations": audit.has_usd_mismatch()}
    counts = [F.count_if(finding).alias(name) for name, finding in checks.items()]
    warehouse.write_run_table(S.FCT_ORDERS, run_id, facts.observe(written, *counts))
    return written.get


def write_findings(warehouse: Warehouse, run_id: str, findings: dict[str, int]) -> None:
    rows = warehouse.spark.createDataFrame(sorted(findings.items()), "check_name string, findings bigint")
    warehouse.write_run_table(S.WRITE_CHECKS, run_id, rows)


def batch_stats(batch: Batch) -> tuple[int, dict[str, int | None]]:
    """The number of customers and the counts of orders; refuses nulls in NOT NULL columns."""
    orders = batch.counted or batch.classified.agg(*order_counts()).first().asDict()
    customer_aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in S.not_null_columns(S.DIM_CUSTOMERS)
    ]
    customers = batch.customers.agg(*customer_aggs).first().asDict()
    for table, row in ((S.DIM_CUSTOMERS, customers), (S.FCT_ORDERS, orders)):
        bad = {k.split(":", 1)[1]: v for k, v in row.items() if k.startswith("null:") and v}
        if bad:
            detail = ", ".join(f"{c}={n}" for c, n in bad.items())
            raise LoadRefusedError(f"{table} batch has nulls in not-null columns: {detail}")
    return customers["rows"], orders


def orphan_customers(orders: DataFrame, incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct order customer numbers found neither among stored nor incoming customers."""
    known = stored.select("customer_id").unionByName(incoming.select("customer_id"))
    return orders.select("customer_id").distinct().join(known, "customer_id", "left_anti")


def check_orphans(orders: DataFrame, incoming: DataFrame, stored: DataFrame, findings: str | None = None) -> None:
    """Refuse a batch with orders of unknown customers, naming them in ascending order.

    A log row holds the first 2,000 characters of the message, so ids are fetched until those are
    full; all of them are written to the folder ``findings``.
    """
    orphans = orphan_customers(orders, incoming, stored)
    enough = ERROR_TEXT_LIMIT // len("1, ") + 1
    ids = [str(r["customer_id"]) for r in orphans.orderBy("customer_id").limit(enough).collect()]
    if ids:
        if findings:
            orphans.write.parquet(findings)
        end = "]" if len(ids) < enough else ", ..."
        raise LoadRefusedError(f"Refusing to load orders for missing customers: [{', '.join(ids)}{end}")


def quarantine_rows(
    rejected: DataFrame, run_id: str, created_at: datetime, first_id: int, min_seq: int | None = None
) -> DataFrame:
    """Audit rows for this run's rejects; ids ``first_id + (_src_seq - min _src_seq)``."""
    if min_seq is None:
        min_seq = rejected.agg(F.min("_src_seq")).first()[0]
    min_seq = min_seq or 0
    return rejected.select(
        (F.lit(first_id) + F.col("_src_seq") - F.lit(min_seq)).cast("bigint").alias("quarantine_id"),
        F.lit(run_id).alias("run_id"),
        F.lit("order").alias("record_type"),
        F.col("order_id").alias("record_key"),
        F.col("rejection_reason"),
        order_ops.record_json(rejected).alias("record_json"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )


def next_quarantine_id(warehouse: Warehouse) -> int:
    top = warehouse.quarantine().agg(F.max("quarantine_id")).first()[0]
    return 1 if top is None else int(top) + 1


def log_row(
    spark: SparkSession, run_id: str, started_at: datetime, finished_at: datetime, status: str,
    source_customers: int, source_orders: int, customers: int = 0, orders: int = 0, rejected: int = 0,
    error: str | None = None,
) -> DataFrame:
    row = (run_id, started_at, finished_at, status, source_customers, source_orders, customers, orders, rejected, error)
    return spark.createDataFrame([row], S.ETL_RUN_LOG_SCHEMA)


def log_failure(
    warehouse: Warehouse, run_id: str, started_at: datetime, finished_at: datetime,
    source_customers: int, source_orders: int, error: BaseException | str,
) -> DataFrame:
    """Append the failed run's row: zero outcomes and the first 2,000 characters of the error."""
    text = str(error)[:ERROR_TEXT_LIMIT]
    row = log_row(warehouse.spark, run_id, started_at, finished_at, "failed", source_customers, source_orders, error=text)
    warehouse.write_run_table(S.ETL_RUN_LOG, run_id, row, mode="append")
    return warehouse.read_run_table(S.ETL_RUN_LOG, run_id).filter(F.col("status") == "failed")


def atomic_load(
    warehouse: Warehouse,
    batch: Batch,
    run_id: str,
    started_at: datetime,
    source_customers: int,
    source_orders: int,
    clock: Clock = utc_now,
    after_step: Callable[[str], None] | None = None,
) -> RunSummary:
    """Load one batch all or nothing; on failure log a failed run and re-raise.

    ``after_step`` is called with the name of each completed write (for
    progress reporting); an exception it raises stops the load there.
    """
    step = after_step or (lambda name: None)
    spark = warehouse.spark
    try:
        customers = batch.customers
        orders = batch.valid_orders()
        rejected = batch.rejected_orders()
        n_customers, counts = batch_stats(batch)
        n_valid, n_rejected, min_seq = counts["valid"], counts["rejected"], counts["min_reject_seq"]
        current = warehouse.at_latest()
        stored_dim = current.dim_customers()
        stored_facts = current.fct_orders()
        check_orphans(orders, customers, stored_dim, f"{warehouse.root}/_findings/run_id={check_run_id(run_id)}")
        first_id = next_quarantine_id(warehouse)
        now = clock()

        warehouse.write_run_table(S.DIM_CUSTOMERS, run_id, upsert(stored_dim, customers, "customer_id", S.DIM_CUSTOMERS))
        step("dim_customers")
        in_source = {name.split(":", 1)[1]: n for name, n in counts.items() if name.startswith("check:")}
        in_facts = write_facts(warehouse, run_id, upsert(stored_facts, orders, "order_id", S.FCT_ORDERS))
        write_findings(warehouse, run_id, in_source | in_facts)
        step("fct_orders")
        report = reports.clv_report(
            warehouse.read_run_table(S.DIM_CUSTOMERS, run_id), warehouse.read_run_table(S.FCT_ORDERS, run_id), ordered=False
        )
        warehouse.write_run_table(S.CLV_REPORT, run_id, report)
        step("clv_report")
        warehouse.write_run_table(S.ETL_QUARANTINE, run_id, quarantine_rows(rejected, run_id, now, first_id, min_seq))
        step("etl_quarantine")
        finished = clock()
        success = log_row(
            spark, run_id, started_at, finished, "success", source_customers, source_orders,
            n_customers, n_valid, n_rejected,
        )
        warehouse.number_commit(run_id)
        warehouse.write_run_table(S.ETL_RUN_LOG, run_id, success)
    except Exception as exc:
        log_failure(warehouse, run_id, started_at, clock(), source_customers, source_orders, exc)
        raise
    # The run is published; whatever fails from here on is no failure of the load.
    step("etl_run_log")
    return RunSummary(run_id, n_customers, n_valid, n_rejected)


def _source_count(df: DataFrame) -> int:
    return int(df.count())


def etl_run(
    warehouse: Warehouse,
    sources: dict[str, SourceSpec],
    run_id: str | None = None,
    clock: Clock = utc_now,
    check_known_customers: bool = True,
    after_step: Callable[[str], None] | None = None,
    since: datetime | None = None,
) -> RunSummary:
    """One whole run: extract, clean, classify, load, log.  Returns its summary.

    With ``since``, only orders that arrived after it are loaded and counted.
    """
    spark = warehouse.spark
    run_id = check_run_id(run_id or str(uuid.uuid4()))
    if warehouse.run_id_used(run_id):
        raise RunIdError(f"run id {run_id} is already in etl_run_log")
    started = clock()
    source_customers = source_orders = 0
    try:
        snapshot = extract_snapshot(spark, sources, check=False)
        for name in (S.RAW_CUSTOMERS, S.RAW_ORDERS, S.EXCHANGE_RATES):
            require_columns(snapshot.relation(name), name)
        source_customers = _source_count(snapshot.customers)
        source_orders = _source_count(arrived_after(snapshot.orders, since))
        batch = build_batch(snapshot, staging_dir(warehouse, run_id), check_known_customers, since)
    except Exception as exc:
        log_failure(warehouse, run_id, started, clock(), source_customers, source_orders, exc)
        raise
    return atomic_load(warehouse, batch, run_id, started, source_customers, source_orders, clock, after_step)
