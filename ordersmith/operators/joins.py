"""Equi-joins whose unusable (null) keys are spread across tasks.

A shuffle join hashes every null key to the same partition, so a column that
is null in a third of the rows would send a third of the table to one task.
Null keys never match in an equi-join, so here they are replaced by a
``(False, spread)`` key that matches nothing and hashes like any other value,
while usable keys join as ``(True, key)``.

A lookup that concerns few keys need not shuffle the rows at all: :func:`flag_join` stores the keys,
counts them and sends them to every task if they are few enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.session import new_work_dir

# Up to about 100 bytes per key in memory: 3 million keys stay under 300 MB per executor.
FEW_KEYS = 3_000_000


def spread_join(
    left: DataFrame,
    left_key: Column,
    right: DataFrame,
    right_key: str,
    how: str,
    spread: Column,
) -> DataFrame:
    """``left`` joined to ``right`` on ``left_key == right[right_key]``.

    ``how`` is ``left``, ``left_anti`` or ``left_semi``; ``spread`` must have the
    key's type and be well distributed (a row sequence number, a hash).
    """
    keyed_left = left.withColumns({"_k_ok": left_key.isNotNull(), "_k": F.coalesce(left_key, spread)})
    keyed_right = right.withColumn("_k_ok", F.lit(True)).withColumnRenamed(right_key, "_k")
    return keyed_left.join(keyed_right, ["_k_ok", "_k"], how).drop("_k_ok", "_k")


def flag_join(left: DataFrame, left_key: Column, flagged: DataFrame, right_key: str, spread: Column, most: int = FEW_KEYS) -> DataFrame:
    """``left`` with the other columns of ``flagged`` (one row per key), null where ``left_key`` isn't in it.

    The keys are worked out once, now.  Beyond ``most`` of them, both sides are shuffled.
    """
    path = new_work_dir(left.sparkSession, "flagged-keys")
    flagged.write.parquet(path)
    stored = left.sparkSession.read.parquet(path)
    if stored.count() > most:
        return spread_join(left, left_key, stored, right_key, "left", spread)
    stored = stored.withColumnRenamed(right_key, "_k")
    return left.join(F.broadcast(stored), left_key == F.col("_k"), "left").drop("_k")
