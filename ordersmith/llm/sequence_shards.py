"""Token ids as fixed-size records on disk, in training order.

Documents are laid end to end, an end mark after each, and cut into sequences of equal length.  A
keyed permutation then gives every sequence its place in the training order: a Feistel network over
the next power of four permutes the numbers, and a number that lands beyond the last sequence is put
through again until it lands within.  The place is a function of the number and the key alone, so
nothing is sorted by chance and the same key gives the same order again.

Each shard holds a range of places, in order, as records of one size.  The record of place p is at
``(p % per_shard) * record_size(...)`` of shard ``p // per_shard``, so training reads sequentially
and resumes anywhere.  A record is the place and the id of the document it begins in (8 bytes each,
little-endian), the ids, and a closing newline, which Spark's text writer adds; that writer's commit
protocol keeps half-written shards of lost tasks out of sight.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.bpe import LibraryEncoder

NO_ID = -(2**63)
HEADER = 16


def record_size(length: int, width: int) -> int:
    """Bytes of a record with ``length`` ids of ``width`` bytes."""
    return HEADER + length * width + 1


def places(numbers: np.ndarray, total: int, key: int, rounds: int = 6) -> np.ndarray:
    """The numbers 0 to total - 1 permuted by the key: each gets a place in the same range."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [np.uint64(int.from_bytes(hashlib.blake2b(f"{key}:{r}".encode(), digest_size=8).digest(), "little")) for r in range(rounds)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        return left << half | right

    out = once(numbers.astype(np.uint64))
    while (beyond := out >= total).any():
        out[beyond] = once(out[beyond])
    return out.astype(np.int64)


@lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...]) -> LibraryEncoder:
    return LibraryEncoder(tokens)


def short_ids(spark: SparkSession, tokens: list[bytes]):
    """Two column functions: a text's token ids as little-endian unsigned 16-bit integers, and how many it has.

    The vocabulary must have fewer than 65,536 tokens.  Counting encodes too, but sends no ids to Spark.
    """
    shared = spark.sparkContext.broadcast(tuple(tokens))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        ids = _encoder(shared.value)
        return pd.Series([np.array(ids(t or ""), "<u2").tobytes() for t in texts], dtype=object)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        ids = _encoder(shared.value)
        return pd.Series([len(ids(t or "")) for t in texts], dtype="int64")

    return encode, count


def write_sequences(
    docs: DataFrame,
    path: str,
    length: int,
    end: bytes,
    key: int = 0,
    per_shard: int = 65_536,
    id_col: str = "doc_id",
    ids_col: str = "ids",
    count_col: str | None = None,
) -> int:
    """Write all documents' ids to new shards under ``path`` and return the number of sequences.

    ``ids_col`` is binary, with ids as wide as the end mark ``end``; null counts as no ids.  ``docs``
    must be a table as read (or a checkpoint), whose rows come in the same order when read again; a
    partition whose size has changed since it was counted stops the write.  ``count_col`` may hold each
    document's number of ids, if that is cheaper to work out than the ids themselves.  The last sequence of a
    partition is filled up with end marks.  An empty table writes no sequence.
    """
    size = length * len(end)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(ids_col), F.lit(b"")).alias("ids"))
    counted = F.octet_length(F.coalesce(F.col(ids_col), F.lit(b""))) if count_col is None else F.col(count_col) * len(end)
    sizes = docs.groupBy(F.spark_partition_id().alias("p")).agg(F.sum(counted + len(end)).alias("n"))
    counts = {r["p"]: -(-r["n"] // size) for r in sizes.collect()}  # one row per partition
    total = sum(counts.values())
    starts = dict(zip(sorted(counts), np.cumsum([0] + [counts[p] for p in sorted(counts)]).tolist()))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        done, rest, rest_id = 0, b"", NO_ID

        def records(data: bytes, begins: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
            n = len(data) // size
            place = places(starts[part] + done + np.arange(n), total, key)
            within = ids[np.searchsorted(begins, np.arange(n) * size, "right") - 1]
            heads = np.stack([place, within], 1).astype("<i8")
            body = [heads[i].tobytes() + data[i * size : (i + 1) * size] for i in range(n)]
            return pd.DataFrame({"place": place, "record": body})

        for batch in batches:
            texts = batch["ids"].tolist()
            begins = np.cumsum([0, len(rest)] + [len(t) + len(end) for t in texts])[:-1]
            ids = np.append(rest_id, batch["id"].fillna(NO_ID).to_numpy(np.int64))
            data = rest + b"".join([t + end for t in texts])
            if len(data) >= size:
                yield records(data, begins, ids)
            n = len(data) // size
            done += n
            rest = data[n * size :]
            rest_id = ids[np.searchsorted(begins, n * size, "right") - 1]
        if rest:
            yield records(rest + end * ((size - len(rest)) // len(end)), np.array([0]), np.array([rest_id]))
            done += 1
        if done != counts.get(part, 0):
            raise RuntimeError(f"partition {part} gave {done} sequences where {counts.get(part, 0)} were counted")

    shards = max(1, -(-total // per_shard))
    (
        rows.mapInPandas(cut, "place long, record binary")
        .repartitionById(shards, F.floor(F.col("place") / per_shard).cast("int"))
        .sortWithinPartitions("place")
        .select(F.col("record").cast("string"))
        .write.text(path)
    )
    return total


def read_sequences(spark: SparkSession, path: str, length: int, width: int) -> DataFrame:
    """The records under ``path``: ``place``, ``doc_id`` (of the document it begins in) and ``ids``."""
    records = spark.sparkContext.binaryRecords(path, record_size(length, width))

    def fields(record: bytes) -> tuple[int, int | None, bytearray]:
        place, doc_id = np.frombuffer(record, "<i8", 2).tolist()
        return place, None if doc_id == NO_ID else doc_id, bytearray(record[HEADER:-1])

    return spark.createDataFrame(records.map(fields), "place long, doc_id long, ids binary")
