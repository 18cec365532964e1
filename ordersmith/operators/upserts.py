"""Keyed upserts (SCD type 1) and their change previews.

``upsert`` = stored rows whose key is not in the batch (left anti join, stored
repeats kept) plus the batch rows.  Every stored row of a batch key gives way
to the single batch row, so applying a batch twice gives the same table.  A
column the batch lacks keeps the stored value of matched keys.

The anti join shuffles both sides on the key; AQE splits a stored key that
holds a large share of the table.  Batches come from the cleaning jobs, which
emit each key once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith import schemas as S


def upsert(target: DataFrame, batch: DataFrame, key: str, table: str) -> DataFrame:
    """The merged table: untouched stored rows plus the batch (missing columns from storage)."""
    columns = S.WAREHOUSE_SCHEMAS[table].fieldNames()
    missing = [c for c in columns if c not in batch.columns]
    if missing:
        stored = target.groupBy(key).agg(*[F.max(c).alias(c) for c in missing])
        batch = batch.join(stored, key, "left")
    untouched = target.join(batch.select(key), key, "left_anti")
    return untouched.select(*columns).unionByName(batch.select(*columns))


def change_counts(target: DataFrame, batch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Distinct keys that an upsert would insert, update, leave unchanged or keep.

    A key is ``update`` when any stored row of it differs from the batch row in
    any column (null equal to null, doubles compared exactly), else ``unchanged``.
    Stored rows are first reduced to their distinct versions per key (partial
    aggregation, so a key stored many times costs one row per version), then
    one full outer join with the batch classifies every key; the batch is read once.
    """
    stored = target.select(key, F.struct(*[F.col(c) for c in columns]).alias("_t")).distinct()
    incoming = batch.select(key, F.struct(*[F.col(c) for c in columns]).alias("_b"))
    per_key = (
        stored.withColumn("_st", F.lit(True))
        .join(incoming.withColumn("_in", F.lit(True)), key, "full")
        .groupBy(key)
        .agg(
            F.max("_st").alias("_stored"),
            F.max("_in").alias("_in_batch"),
            F.max(F.col("_st") & F.col("_in") & ~F.col("_t").eqNullSafe(F.col("_b"))).alias("_differs"),
        )
    )
    kind = (
        F.when(F.col("_stored").isNull(), F.lit("insert"))
        .when(F.col("_in_batch").isNull(), F.lit("keep"))
        .when(F.col("_differs"), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    counted = per_key.groupBy(kind.alias("change_kind")).agg(F.count(F.lit(1)).alias("n"))
    order = target.sparkSession.createDataFrame(
        [("insert", 1), ("update", 2), ("unchanged", 3), ("keep", 4)], "change_kind string, _pos int"
    )
    return (
        F.broadcast(order).join(counted, "change_kind", "left")
        .select("change_kind", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "_pos")
        .orderBy("_pos").drop("_pos")
    )
