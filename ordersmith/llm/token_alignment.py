"""Which tokens of two tokenizers cover the same text, and how often in the whole corpus.

Both tokenizers cut the same bytes.  All tokens of a batch of texts are laid on one line of bytes and
sorted by where they start; a group ends where the next token starts at or beyond the furthest end
so far.  Within a group, each pair of tokens whose bytes overlap is a link.

How often a pair of ids is linked is counted over all texts.  The most frequent pairs, a fixed number
of them, are sent to all tasks, which look up nearly all links there.  The rest, which are rare and so
can't crowd one task, are joined with their counts.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.batches import limit_batches
from ordersmith.llm.bpe import LibraryEncoder, read_ranks
from ordersmith.llm.pieces import PieceCodec
from ordersmith.session import new_work_dir

#: Pairs whose counts every task holds, about 7 MB.
MOST_SHARED = 2**19
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two rows of tokens that cut the same bytes, given by where each token ends.

    Returns the group of each A token and of each B token, from 0, and the positions of the A and the B
    token of each link, in the order of the A tokens.  Every token has at least one byte.
    """
    starts_a, starts_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
    starts, ends = np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.append(False, starts[order][1:] >= reach[:-1]))
    first = np.searchsorted(ends_b, starts_a, "right")
    n = np.searchsorted(starts_b, ends_a, "left") - first
    a = np.repeat(np.arange(len(ends_a)), n)
    b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
    return group[: len(ends_a)], group[len(ends_a) :], a, b


class Aligner:
    """Aligns the tokens of a byte-level BPE vocabulary (A) with those of a SentencePiece model (B)."""

    def __init__(self, tokens: Sequence[bytes], model: bytes):
        self.a, self.b = list(tokens), PieceCodec(model)
        if max(len(self.a), len(self.b.data)) > 65_536:
            raise ValueError("vocabularies of more than 65,536 tokens aren't supported")
        self.encode_a = LibraryEncoder(self.a)
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in side]) for side in (self.a, self.b.data))
        #: Ids as text, followed by what comes next: a token of the same side, of the other, or of the next group.
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(65_536)]

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The A ids of a space and the text, and the B ids of the text; none unless both cut the same bytes."""
        none = np.empty(0, np.int64)
        if not text:
            return none, none
        spaced = " " + text
        b = self.b.ids(text)
        if b"".join(map(self.b.data.__getitem__, b.tolist())) != spaced.encode():
            return none, none
        return np.array(self.encode_a(spaced), np.int64), b

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """Per text: the measures, the digest of its groups, and its links as 32-bit integers (A id * 2**16 + B id)."""
        found = [self.ids(t or "") for t in texts]
        n_a, n_b = (np.array([len(f[i]) for f in found], np.int64) for i in (0, 1))
        digests, pairs = [""] * len(found), [b""] * len(found)
        out = {"n_a": n_a, "n_b": n_b, "n_groups": 0 * n_a, "n_links": 0 * n_a, "groups_sha256": digests, "pairs": pairs}
        if not n_a.any():
            return out
        ids_a, ids_b = (np.concatenate(side) for side in zip(*found))
        group_a, group_b, link_a, link_b = overlaps(np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b]))
        text_a = np.repeat(np.arange(len(found)), n_a)
        out["n_links"] = np.bincount(text_a[link_a], minlength=len(found))
        out["n_groups"] = np.bincount(text_a[np.append(True, group_a[1:] != group_a[:-1])], minlength=len(found))
        # A token's turn: its group's, A before B.
        turn = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(turn, kind="stable")
        turn = turn[order]
        step = np.append(np.where(turn[1:] == turn[:-1], 0, np.where(turn[:-1] % 2 == 0, 1, 2)), 2)
        codes = (np.concatenate([ids_a, ids_b])[order] + 65_536 * step).tolist()
        links = (ids_a[link_a] << 16 | ids_b[link_b]).astype("<u4").tobytes()
        at = link = 0
        for i, (size, n) in enumerate(zip((n_a + n_b).tolist(), out["n_links"].tolist())):
            if size:
                groups = "".join(map(self.written.__getitem__, codes[at : at + size]))
                digests[i] = hashlib.sha256(groups[:-1].encode()).hexdigest()
                pairs[i] = links[link : link + 4 * n]
            at, link = at + size, link + 4 * n
        return out


@functools.lru_cache(maxsize=1)
def _aligner(tokens: tuple[bytes, ...], model: bytes) -> Aligner:
    return Aligner(tokens, model)


def _links(docs: DataFrame, ranks_path: str, model_path: str, id_col: str, text_col: str) -> DataFrame:
    """Measures and links of each document."""
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((tuple(read_ranks(ranks_path)), file.read()))
    fields = ", ".join(f"{name}: long" for name in MEASURES)

    @F.arrow_udf(f"struct<{fields}, groups_sha256: string, pairs: binary>")
    def align(texts: pa.Array) -> pa.Array:
        found = _aligner(*shared.value).align(texts.to_pylist())
        names = [*MEASURES, "groups_sha256", "pairs"]
        kinds = [pa.int64()] * len(MEASURES) + [pa.string(), pa.binary()]
        return pa.StructArray.from_arrays([pa.array(found[n], k) for n, k in zip(names, kinds)], names=names)

    found = docs.select(F.col(id_col).alias("id"), align.asNondeterministic()(text_col).alias("found"))
    return found.select(F.monotonically_increasing_id().alias("row"), "id", "found.*")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked, batch by batch."""
    for batch in batches:
        pair, n = np.unique(np.frombuffer(b"".join(batch["pairs"].to_pylist()), "<u4"), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int64)), pa.array(n)], names=["pair", "n"])


def align_tokenizers(
    docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text", most_shared: int = MOST_SHARED
) -> DataFrame:
    """For each document, how its tokens under two tokenizers line up, and how usual its links are in the corpus.

    The first tokenizer encodes a space and the text, the second the text, before which it puts a space
    itself.  Returns the id and ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links
    whose pair is the commonest of its second token, ties included), ``count_sum`` (the pairs' counts in
    the whole corpus, over the document's links) and ``groups_sha256`` (digest of all groups' ids).

    A null or empty text, and one that the second tokenizer changes, has no tokens: zeros and an empty
    digest.  Repeated rows and rows without id each have a result and are counted.  Other columns are
    dropped.  At most ``most_shared`` pairs are sent to all tasks; the result doesn't depend on it.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    work = new_work_dir(spark, "token-alignment")
    _links(docs, ranks_path, model_path, id_col, text_col).write.option("compression", "zstd").parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")

    counts = links.select("pairs").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts.write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts").withColumn("b", F.col("pair") % 65_536)
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))  # at most one row for each token
    counts = counts.join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))

    # The least power of two that at most so many pairs reach.
    sizes = dict(counts.groupBy(F.length(F.bin("n")).alias("digits")).count().collect())  # at most 64 rows
    least = 2 ** next((d for d in range(64) if sum(n for k, n in sizes.items() if k > d) <= most_shared), 64)
    usual = counts.filter(F.col("n") >= least).orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast([usual[name].to_numpy() for name in ("pair", "n", "best")])

    @F.arrow_udf("struct<n_best: long, count_sum: long, rare: array<long>>")
    def look_up(pairs: pa.Array) -> pa.Array:
        known, n, best = shared.value
        sizes = [len(p) // 4 for p in pairs.to_pylist()]
        pair = np.frombuffer(b"".join(pairs.to_pylist()), "<u4").astype(np.int64)
        text = np.repeat(np.arange(len(sizes)), sizes)
        at = np.searchsorted(known, pair)
        usual = at < len(known)
        usual[usual] = known[at[usual]] == pair[usual]
        n_best, count_sum = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        np.add.at(n_best, text[usual], best[at[usual]])
        np.add.at(count_sum, text[usual], n[at[usual]])
        ends = np.append(0, np.cumsum(np.bincount(text[~usual], minlength=len(sizes)))).astype(np.int32)
        rare = pa.ListArray.from_arrays(pa.array(ends), pa.array(pair[~usual]))
        return pa.StructArray.from_arrays([pa.array(n_best), pa.array(count_sum), rare], names=["n_best", "count_sum", "rare"])

    found = links.select("row", "id", *MEASURES, "groups_sha256", look_up.asNondeterministic()("pairs").alias("found"))
    found.select("*", "found.*").drop("found").write.parquet(f"{work}/found")
    found = spark.read.parquet(f"{work}/found")
    rare = found.select("row", F.explode("rare").alias("pair")).join(counts.filter(F.col("n") < least), "pair")
    rare = rare.groupBy("row").agg(F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more_count"))
    return found.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        *MEASURES,
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
