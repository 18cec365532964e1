"""Raw orders and published exchange rates as streams.

:class:`OrderIntake` classifies orders as they arrive, with two queries over the same source:

* one gives every row the rules that need only the row, the customers and the rates, and writes each
  batch to a folder of its own in the table ``arrivals``; its row in ``arrived``, written last, makes it count;
* one counts the rows of each integer order id in Spark's state store and appends ids that have come
  more than once to ``repeated_ids``.

:class:`RateReleases` counts the usable rates of each day and currency in the same way, and appends
every count that changes to ``published_rates``.

No batch looks at earlier rows, so its cost follows its own size.  What a later row changes is
settled when results are read: a repeated id withdraws an order accepted earlier, and a second rate
for a key withdraws the orders that the first released.  Stopped queries resume from their
checkpoints.  A batch that is replayed appends the same ids or counts again, which changes no result, and
of its arrivals only one writing counts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordersmith import schemas as S
from ordersmith.functions import parse_integer_id, utc_hour
from ordersmith.functions.money import COMPLETED_STATUS, sum_cents
from ordersmith.operators import orders as order_ops
from ordersmith.operators.joins import flag_join
from ordersmith.operators.rates import usable_rates
from ordersmith.operators.upserts import upsert

DUPLICATE = order_ops.REASONS[2]
ORDERS_SCHEMA = (
    "_src_seq bigint, order_id string, customer_id string, order_date string, total_amount string, "
    "currency string, status string, ingested_at timestamp"
)
ARRIVALS_SCHEMA = (
    f"{ORDERS_SCHEMA}, _oid bigint, _cid bigint, _day date, _amount double, _cur string, _rate double, rejection_reason string"
)
BATCHES_SCHEMA = "batch bigint, attempt string"
RATE_UPDATES_SCHEMA = "update_id bigint, date string, currency string, rate_to_usd string, published_at timestamp"
PUBLISHED_RATES_SCHEMA = "_day date, _cur string, rates bigint, _rate double, released_at timestamp"

# Counted keys are kept on local disks: on the heap, Spark's default, each takes about 170 bytes for good.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def keep_state_on_disk(spark: SparkSession) -> None:
    """Applies to streams started from now on, unless the session has settings of its own."""
    for name, value in STATE_ON_DISK.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def _start(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; restarting resumes from ``checkpoint``."""
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _appending(changes: DataFrame, path: str) -> DataStreamWriter:
    """Append the groups that each batch changes to the table at ``path``."""
    return changes.writeStream.outputMode("update").foreachBatch(lambda batch, _: batch.write.mode("append").parquet(path))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a stream appends to; empty before its first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


@dataclass
class OrderIntake:
    """Orders classified as they arrive; ``state_dir`` is a shared folder that a restart names again."""

    spark: SparkSession
    state_dir: str
    known_customers: DataFrame
    rate_side: DataFrame

    def run(self, orders: DataFrame) -> None:
        """Process all orders that have arrived since the last call."""
        keep_state_on_disk(self.spark)
        ids = orders.select(parse_integer_id(F.col("order_id")).alias("_oid")).filter(F.col("_oid").isNotNull())
        repeated = ids.groupBy("_oid").count().filter(F.col("count") > 1).select("_oid")
        started = [
            _start(orders.writeStream.foreachBatch(self._add), f"{self.state_dir}/checkpoints/arrivals"),
            _start(_appending(repeated, f"{self.state_dir}/repeated_ids"), f"{self.state_dir}/checkpoints/repeated_ids"),
        ]
        for query in started:
            query.awaitTermination()

    def _add(self, batch: DataFrame, number: int) -> None:
        """Judge and store one batch of orders."""
        attempt = str(uuid.uuid4())
        self._judged(batch).write.parquet(f"{self.state_dir}/arrivals/batch={number}/attempt={attempt}")
        done = self.spark.createDataFrame([(number, attempt)], BATCHES_SCHEMA)
        done.write.mode("append").parquet(f"{self.state_dir}/arrived")

    def _judged(self, orders: DataFrame) -> DataFrame:
        """Orders with the first rule they break, but for the one on repeated ids.

        They are not shuffled by customer, as one customer may have a large share of them.
        """
        parsed = order_ops.parse_orders(orders).withColumn("_copies", F.lit(None).cast("bigint"))
        joined = order_ops.mark_known(parsed, order_ops.unknown_customers(parsed, self.known_customers))
        joined = joined.join(self.rate_side, ["_day", "_cur"], "left")
        columns = [c.split()[0] for c in ARRIVALS_SCHEMA.split(", ")]
        return joined.withColumn("rejection_reason", order_ops.reason_column(True)).select(columns)

    def _arrivals(self) -> DataFrame:
        """Stored rows of all finished batches, each batch once."""
        rows = _read(self.spark, f"{self.state_dir}/arrivals", f"{ARRIVALS_SCHEMA}, {BATCHES_SCHEMA}")
        done = _read(self.spark, f"{self.state_dir}/arrived", BATCHES_SCHEMA).groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return rows.join(F.broadcast(done), ["batch", "attempt"], "left_semi").drop("batch", "attempt")

    def current(self) -> DataFrame:
        """Every arrived row with its reason as of now; the repeated ids are few, so the rows are not shuffled."""
        repeated = _read(self.spark, f"{self.state_dir}/repeated_ids", "_oid bigint").distinct().withColumn("_repeated", F.lit(True))
        joined = flag_join(self._arrivals(), F.col("_oid"), repeated, "_oid", F.col("_src_seq"))
        reason = F.when(F.col("_repeated"), F.lit(DUPLICATE)).otherwise(F.col("rejection_reason"))
        return joined.withColumn("rejection_reason", reason).drop("_repeated")

    def valid_orders(self) -> DataFrame:
        return order_ops.valid_orders(self.current())

    def rejected_orders(self) -> DataFrame:
        return order_ops.rejected_orders(self.current())

    def reject_counts_hourly(self) -> DataFrame:
        rejected = self.current().filter(F.col("rejection_reason").isNotNull())
        return rejected.groupBy(utc_hour(F.col("ingested_at")).alias("arrival_hour"), "rejection_reason").agg(F.count(F.lit(1)).alias("n"))

    def usd_revenue_daily(self) -> DataFrame:
        completed = self.valid_orders().filter(F.col("status") == F.lit(COMPLETED_STATUS))
        return completed.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"), sum_cents(F.col("usd_amount")).alias("usd_value"))

    def facts(self, stored: DataFrame) -> DataFrame:
        """Stored facts with the orders that are valid as of now upserted."""
        return upsert(stored, self.valid_orders(), "order_id", S.FCT_ORDERS)


@dataclass
class RateReleases:
    """Orders that lack a rate, released as rates for their exact day and currency are published."""

    spark: SparkSession
    state_dir: str
    parked: DataFrame

    def run(self, updates: DataFrame) -> None:
        """Process all rates that have been published since the last call."""
        keys = usable_rates(updates, "published_at").groupBy(F.col("rate_date").alias("_day"), F.col("currency_key").alias("_cur"))
        counts = keys.agg(F.count(F.lit(1)).alias("rates"), F.min("rate").alias("_rate"), F.min("published_at").alias("released_at"))
        _start(_appending(counts, f"{self.state_dir}/published_rates"), f"{self.state_dir}/checkpoints/rates").awaitTermination()

    def released(self) -> DataFrame:
        """Valid orders at the only usable rate of their day and currency, and when it was published."""
        counts = _read(self.spark, f"{self.state_dir}/published_rates", PUBLISHED_RATES_SCHEMA)
        latest = counts.groupBy("_day", "_cur").agg(F.max(F.struct("rates", "_rate", "released_at")).alias("last"))
        single = latest.filter(F.col("last.rates") == 1).select("_day", "_cur", "last._rate", "last.released_at")
        return order_ops.released_orders(self.parked, single, "released_at")


def single_file_pattern(path: str) -> str:
    """A glob matching exactly one file, so a file stream can watch a single table file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stage_static_customers(customers: DataFrame, state_dir: str) -> DataFrame:
    """Write the clean customers once, so micro-batches join files instead of recomputing them."""
    path = f"{state_dir}/static/customers"
    customers.select("customer_id").write.mode("errorifexists").parquet(path)
    return customers.sparkSession.read.parquet(path)


def file_stream(spark: SparkSession, path: str, schema: str = ORDERS_SCHEMA, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (a folder or glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)
