"""Extraction of the three raw sources.

Sources are read in full, read-only, with declared schemas: business columns
are text and are never type-inferred, so ``007`` or ``1.50`` keep their exact
characters.  Extra columns are kept.  A missing source fails naming it, and a
source without its required columns fails listing them, sorted.

Parquet and ORC carry their own schema; any non-text business column is cast
to text.  CSV is read with a header and no inference (every column is text);
JSON is read with ``primitivesAsString``.  ``fmt="table"`` reads a catalog
table and ``fmt="jdbc"`` a database table through the JDBC options.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersmith import schemas as S


class MissingSourceError(FileNotFoundError):
    """A raw source could not be found."""


class MissingColumnsError(ValueError):
    """A raw source lacks required columns."""


@dataclass(frozen=True)
class SourceSpec:
    """Where and how one raw source is stored."""

    path: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    #: Partitions to deal the rows out to after reading, for a source in one file that can't be split;
    #: this shuffles the whole source, so it is off (0) unless asked for.
    spread: int = 0


@dataclass(frozen=True)
class Snapshot:
    """The three raw relations of one extract."""

    customers: DataFrame
    orders: DataFrame
    rates: DataFrame

    def relation(self, name: str) -> DataFrame:
        return {S.RAW_CUSTOMERS: self.customers, S.RAW_ORDERS: self.orders, S.EXCHANGE_RATES: self.rates}[name]


def specs_in_folder(folder: str, fmt: str = "parquet") -> dict[str, SourceSpec]:
    """Source specs for ``<folder>/<relation>.<fmt>`` files."""
    folder = folder.rstrip("/")
    return {name: SourceSpec(f"{folder}/{name}.{fmt}", fmt) for name in S.RAW_SOURCES}


def _load(spark: SparkSession, name: str, spec: SourceSpec) -> DataFrame:
    reader = spark.read.format(spec.fmt).options(**spec.options)
    if spec.fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    elif spec.fmt == "json":
        reader = reader.option("primitivesAsString", "true")
    try:
        if spec.fmt == "table":
            return spark.table(spec.path)
        if spec.fmt == "jdbc":
            # The options carry url and dbtable (or query); partitionColumn/lowerBound/
            # upperBound/numPartitions split the read across executors.
            return reader.load()
        return reader.load(spec.path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "TABLE_OR_VIEW_NOT_FOUND" in str(exc):
            raise MissingSourceError(f"source {name} not found at {spec.path}") from exc
        raise


def as_text(df: DataFrame, name: str) -> DataFrame:
    """Cast business columns to text, keeping technical columns typed."""
    cols = []
    for f in df.schema.fields:
        if f.name in S.RAW_TYPED_COLUMNS:
            want = S.RAW_TYPED_COLUMNS[f.name]
            cols.append(F.col(f.name) if f.dataType == want else F.col(f.name).cast(want).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def missing_columns(df: DataFrame, name: str) -> list[str]:
    """Required columns of the relation that the frame lacks, sorted (exact names)."""
    present = set(df.columns)
    return sorted(c for c in S.REQUIRED_COLUMNS[name] if c not in present)


def require_columns(df: DataFrame, name: str) -> DataFrame:
    """Return the frame, or fail listing the missing required columns, sorted."""
    missing = missing_columns(df, name)
    if missing:
        raise MissingColumnsError(f"{name} source missing columns: {missing}")
    return df


def read_source(spark: SparkSession, name: str, spec: SourceSpec, check: bool = True) -> DataFrame:
    """Read one raw source as text columns, optionally enforcing its contract."""
    df = as_text(_load(spark, name, spec), name)
    df = df.repartition(spec.spread) if spec.spread else df
    return require_columns(df, name) if check else df


def extract_snapshot(spark: SparkSession, specs: dict[str, SourceSpec], check: bool = True) -> Snapshot:
    """Read the three raw relations in full."""
    frames = {name: read_source(spark, name, specs[name], check) for name in S.RAW_SOURCES}
    return Snapshot(frames[S.RAW_CUSTOMERS], frames[S.RAW_ORDERS], frames[S.EXCHANGE_RATES])


def snapshot_from_folder(spark: SparkSession, folder: str, check: bool = True) -> Snapshot:
    """Snapshot of ``<folder>/{raw_customers,raw_orders,exchange_rates}.parquet``."""
    return extract_snapshot(spark, specs_in_folder(folder), check)


def source_row_counts(snapshot: Snapshot) -> DataFrame:
    """One row per source with its row count, repeated rows included."""
    parts = [
        snapshot.relation(name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("relation"), "row_count")
        for name in S.RAW_SOURCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_column_report(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per relation and required column it lacks, ordered."""
    rows = [(name, c) for name in S.RAW_SOURCES for c in missing_columns(frames[name], name)]
    return spark.createDataFrame(rows, "relation string, column_name string").orderBy("relation", "column_name")
