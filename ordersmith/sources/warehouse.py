"""The warehouse: four tables published all or nothing, on plain Parquet.

Parquet has no transactions, so a load never rewrites a published file.
Every run writes run-scoped folders under the warehouse root::

    <root>/dim_customers/run_id=<id>/    merged dimension as of that run
    <root>/fct_orders/run_id=<id>/       merged facts as of that run
    <root>/etl_quarantine/run_id=<id>/   the run's rejects (append-only audit)
    <root>/etl_run_log/run_id=<id>/      the run's log row, written last

    <root>/_commits/run_id=<id>/         the run's commit number, written just before

A run's ``success`` log row is its commit point.  Readers take the dimension
and facts of the successful run with the highest commit number, which does not
depend on any clock, the quarantine rows of successful runs only, and every
log row.  :meth:`Warehouse.at_latest` fixes that run once, so tables read from
it belong together whatever commits in the meantime.  A run that stops or fails part-way leaves
folders that nobody reads, so readers never see a partial load.

A run that changes stored rows without loading orders commits in the same way, with the status
``maintained``: its tables are published, but it doesn't count as a load.

The warehouse may start from delivered tables (``<base>/<table>.parquet``),
which are only read.  Without them, every table starts empty.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersmith import schemas as S

RUN_ID_PATTERN = re.compile(r"^[A-Za-z0-9][A-Za-z0-9._-]{0,127}$")


SUCCESS, MAINTAINED = "success", "maintained"
COMMIT_SCHEMA = T.StructType([T.StructField("commit_no", T.LongType()), T.StructField("run_id", T.StringType())])


class RunIdError(ValueError):
    """A run id is malformed or already used."""


def check_run_id(run_id: str) -> str:
    if not isinstance(run_id, str) or not RUN_ID_PATTERN.match(run_id):
        raise RunIdError(f"run id {run_id!r} must be 1-128 letters, digits, '.', '_' or '-'")
    return run_id


def _with_run_id(schema: T.StructType) -> T.StructType:
    """Schema of a run-partitioned table: its columns, with run_id as the folder value."""
    fields = [f for f in schema.fields if f.name != "run_id"]
    return T.StructType([*fields, T.StructField("run_id", T.StringType(), True)])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of the table, in order, cast to its declared types (missing ones null)."""
    cols = []
    for f in S.WAREHOUSE_SCHEMAS[table].fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


@dataclass
class Warehouse:
    """Readers and run-scoped writers of one warehouse."""

    spark: SparkSession
    root: str
    base: str | None = None
    #: The run that readers see; None: the latest at each read, "": none, only delivered tables.
    pinned: str | None = None

    def at_latest(self) -> Warehouse:
        """This warehouse as of the latest commit: later commits don't change what it reads."""
        return replace(self, pinned=self.published_run() or "")

    # ---------------------------------------------------------------- reading
    def _read(self, path: str, schema: T.StructType, **options: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).options(**options).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def _empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], S.WAREHOUSE_SCHEMAS[table])

    def base_table(self, table: str) -> DataFrame | None:
        """A delivered table, cast to its declared types, or None when absent."""
        if self.base is None:
            return None
        df = self._read_any(f"{self.base.rstrip('/')}/{table}.parquet")
        return None if df is None else conform(df, table)

    def _read_any(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def _run_partitions(self, table: str) -> DataFrame | None:
        path = f"{self.root}/{table}"
        df = self._read(path, _with_run_id(S.WAREHOUSE_SCHEMAS[table]), basePath=path)
        return None if df is None else df.select(*S.WAREHOUSE_SCHEMAS[table].fieldNames())

    def written_run_log(self) -> DataFrame:
        """Log rows written under this root."""
        df = self._run_partitions(S.ETL_RUN_LOG)
        return df if df is not None else self._empty(S.ETL_RUN_LOG)

    def run_log(self) -> DataFrame:
        """Every log row: delivered ones and those written under this root."""
        base = self.base_table(S.ETL_RUN_LOG)
        written = self.written_run_log()
        if self.pinned is not None:
            seen = self.successful_runs().select("run_id", F.lit(True).alias("_seen"))
            written = written.join(seen, "run_id", "left").filter(~F.col("status").isin(SUCCESS, MAINTAINED) | F.col("_seen")).select(written.columns)
        return written if base is None else base.unionByName(written)

    def _commits(self) -> DataFrame:
        path = f"{self.root}/_commits"
        df = self._read(path, COMMIT_SCHEMA, basePath=path)
        return df if df is not None else self.spark.createDataFrame([], COMMIT_SCHEMA)

    def successful_runs(self) -> DataFrame:
        """Committed runs (run_id, finished_at, commit_no) that this reader sees."""
        done = self.written_run_log().filter(F.col("status").isin(SUCCESS, MAINTAINED)).select("run_id", "finished_at")
        runs = done.join(self._commits(), "run_id", "left").fillna(0, ["commit_no"])
        if self.pinned is None:
            return runs
        last = runs.filter(F.col("run_id") == self.pinned).select("commit_no").first()
        return runs.filter(F.col("commit_no") <= (-1 if last is None else last[0]))

    def published_run(self) -> str | None:
        """The latest successful run written under this root (one small lookup)."""
        if self.pinned is not None:
            return self.pinned or None
        row = (
            self.successful_runs()
            .orderBy(F.col("commit_no").desc(), F.col("finished_at").desc_nulls_last(), F.col("run_id").desc())
            .select("run_id").first()
        )
        return None if row is None else row["run_id"]

    def snapshot_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run_id={check_run_id(run_id)}"

    def _current(self, table: str) -> DataFrame:
        run = self.published_run()
        if run is not None:
            df = self._read(self.snapshot_path(table, run), S.WAREHOUSE_SCHEMAS[table])
            if df is not None:
                return df
        base = self.base_table(table)
        return base if base is not None else self._empty(table)

    def dim_customers(self) -> DataFrame:
        """The published customer dimension."""
        return self._current(S.DIM_CUSTOMERS)

    def fct_orders(self) -> DataFrame:
        """The published order facts."""
        return self._current(S.FCT_ORDERS)

    def clv_report(self) -> DataFrame | None:
        """The lifetime value report written with the published run, or None before any run."""
        run = self.published_run()
        if run is None:
            return None
        return self._read(self.snapshot_path(S.CLV_REPORT, run), S.CLV_REPORT_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Delivered quarantine rows plus those of successful runs."""
        written = self._run_partitions(S.ETL_QUARANTINE)
        base = self.base_table(S.ETL_QUARANTINE)
        parts = [p for p in (base,) if p is not None]
        if written is not None:
            parts.append(written.join(self.successful_runs().select("run_id"), "run_id", "left_semi"))
        if not parts:
            return self._empty(S.ETL_QUARANTINE)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def fact_changes(self) -> DataFrame:
        """Rates and USD amounts changed by maintenance runs, with the run."""
        return self._of_successful_runs(S.FACT_CHANGES)

    def write_checks(self) -> DataFrame:
        """Findings per check and run, as counted while the run wrote its tables."""
        return self._of_successful_runs(S.WRITE_CHECKS)

    def _of_successful_runs(self, table: str) -> DataFrame:
        written = self._run_partitions(table)
        if written is None:
            return self._empty(table)
        return written.join(self.successful_runs().select("run_id"), "run_id", "left_semi")

    def table(self, name: str) -> DataFrame:
        return {
            S.DIM_CUSTOMERS: self.dim_customers,
            S.FCT_ORDERS: self.fct_orders,
            S.ETL_QUARANTINE: self.quarantine,
            S.ETL_RUN_LOG: self.run_log,
        }[name]()

    def run_id_used(self, run_id: str) -> bool:
        return self.run_log().filter(F.col("run_id") == F.lit(run_id)).limit(1).count() > 0

    # ---------------------------------------------------------------- writing
    def number_commit(self, run_id: str) -> None:
        """Give a run the next commit number; it counts once the run's success row is written."""
        top = self._commits().agg(F.max("commit_no")).first()[0] or 0
        row = self.spark.createDataFrame([(top + 1,)], "commit_no bigint")
        row.write.parquet(f"{self.root}/_commits/run_id={check_run_id(run_id)}")

    def write_run_table(self, table: str, run_id: str, df: DataFrame, mode: str = "errorifexists") -> str:
        """Write a run-scoped folder of a table (never touches published folders)."""
        path = self.snapshot_path(table, run_id)
        cols = [c for c in S.WAREHOUSE_SCHEMAS[table].fieldNames() if c != "run_id"]
        conform(df, table).select(*cols).write.mode(mode).parquet(path)
        return path

    def read_run_table(self, table: str, run_id: str) -> DataFrame:
        path = self.snapshot_path(table, run_id)
        if table in (S.ETL_QUARANTINE, S.ETL_RUN_LOG, S.FACT_CHANGES, S.WRITE_CHECKS):
            schema = S.WAREHOUSE_SCHEMAS[table]
            df = self.spark.read.schema(_with_run_id(schema)).option("basePath", f"{self.root}/{table}").parquet(path)
            return df.select(*schema.fieldNames())
        return self.spark.read.schema(S.WAREHOUSE_SCHEMAS[table]).parquet(path)
