"""How many texts Spark hands to a Python worker at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession, most_bytes: int = 2_000_000) -> None:
    """Have batches for Python workers end at ``most_bytes``, unless the session sets a limit of its own.

    Without one, a batch may hold 64 MB of texts, and the worker several times as much while it works on them.
    """
    if spark.conf.get(LIMIT, None) is None:
        spark.conf.set(LIMIT, str(most_bytes))
