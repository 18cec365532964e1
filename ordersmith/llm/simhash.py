"""Near-duplicate documents by SimHash fingerprints, linked through vantage-point trees.

A document's fingerprint takes the majority of each bit over the XXH64 hashes of its word shingles.
Two fingerprints are linked when they differ in at most ``max_bits`` bits, and a document's group is
everything it reaches over such links.

Finding the links:

* Two 64-bit codes that differ in at most d bits are equal in at least one of d+1 blocks of bits, so
  a code is filed once under the value of each block.
* Each of these files is divided by Hamming distance to fixed vantage codes.  The triangle
  inequality says that a partner of a code at distance r lies between r - d and r + d; a code just
  outside a boundary is therefore also queried in the shard inside it, and nowhere else.
* Within a shard a vantage-point tree repeats this with codes of the shard as vantage points until
  the leaves are small, where distances are computed exactly.
* Very many codes within a few bits of each other can't be divided by distance.  Where two codes
  differ in at most 4 bits, some code is within 2 bits of both.  Every code of such a leaf is filed
  under all codes within 2 bits of it, and those that meet are linked to the smallest of them.

Equal fingerprints are merged before the search, and a shard reports links that connect its groups
instead of all pairs, so a passage copied thousands of times costs no more than its distinct forms.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.components import components
from ordersmith.session import shared_dir

LEAF = 256
#: Leaves of more codes are not searched in one task where codes between theirs can link them.
MOST = 1 << 15
#: Reaches for which there are such codes, few enough to list: even ones, half of which lies on either side.
HALVED = (2, 4)
#: Vantage codes of the outer shards: any fixed codes that are far from each other.
VANTAGE = [xxhash.xxh64_intdigest(bytes([i]), 7) - 2**63 for i in range(2)]


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of a text as a signed integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(ends), 1 << 16):
        part = ends[i : i + (1 << 16)]
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[i:], part)), ">u8", len(part)
        )
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def _flood(codes: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect the groups of a leaf: each found code is compared with those still unfound."""
    left = codes
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found = left[near]
                left = left[~near]
                reached.extend(found)
                yield from ((int(at), int(x)) for x in found)


def shard_links(codes: np.ndarray, max_bits: int, most: int = MOST) -> Iterator[tuple[int, int]]:
    """Links among distinct unsigned 64-bit codes that connect exactly those within reach of each other.

    A leaf of more than ``most`` codes is left to ``_links_between``: its codes are linked to themselves.
    """
    todo = [codes]
    while todo:
        codes = todo.pop()
        if len(codes) > LEAF:
            distance = np.bitwise_count(codes ^ codes[0]).astype(np.int64)
            middle = int(np.median(distance))
            inner = codes[distance <= middle + max_bits]  # with the queries just beyond the boundary
            if len(inner) < 0.9 * len(codes):
                todo += [inner, codes[distance > middle]]
                continue
        if len(codes) > most and max_bits in HALVED:
            yield from ((int(c), int(c)) for c in codes)
        else:
            yield from _flood(codes, max_bits)


def _links_between(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the codes within reach of each other, found by the codes between them."""
    half = max_bits // 2
    flips = [sum(1 << b for b in bits) for n in range(half + 1) for bits in combinations(range(64), n)]
    flips = pd.DataFrame({"flip": np.array(flips, np.uint64).view(np.int64)})
    filed = codes.crossJoin(F.broadcast(codes.sparkSession.createDataFrame(flips)))
    filed = filed.select("code", F.col("code").bitwiseXOR(F.col("flip")).alias("middle"))
    met = filed.withColumn("least", F.min("code").over(Window.partitionBy("middle")))  # at most one row for each flip
    return met.filter("code != least").select(F.col("code").alias("a"), F.col("least").alias("b"))


def _links_of_sorted(shards: Iterator[pd.DataFrame], max_bits: int, most: int) -> Iterator[pd.DataFrame]:
    """Links within each shard of a partition sorted by shard; a shard may span several batches."""

    def links(shard: list[np.ndarray]) -> list[tuple[int, int]]:
        codes = np.concatenate(shard)
        return list(shard_links(codes, max_bits, most)) if len(codes) > 1 else []

    key, held = None, []
    for batch in shards:
        keys, codes = batch["shard"].to_numpy(), batch["code"].to_numpy().view(np.uint64)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        out = []
        for part_keys, part in zip(np.split(keys, cuts), np.split(codes, cuts)):
            if len(part_keys) == 0:
                continue
            if held and part_keys[0] != key:
                out += links(held)
                held = []
            key = part_keys[0]
            held.append(part)
        yield pd.DataFrame(np.array(out, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])
    if held:
        yield pd.DataFrame(np.array(links(held), np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])


def fingerprint_links(codes: DataFrame, max_bits: int, most: int = MOST) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column ``code`` as all pairs within ``max_bits`` would."""
    blocks, keys = max_bits + 1, []
    edges = [64 * i // blocks for i in range(blocks + 1)]
    cells = F.array(F.lit(0))
    for v in VANTAGE:
        distance = F.bit_count(F.col("code").bitwiseXOR(F.lit(v)))
        inner, outer = F.transform(cells, lambda c: c * 2), F.transform(cells, lambda c: c * 2 + 1)
        cells = F.when(distance <= 32, inner).when(distance > 32 + max_bits, outer).otherwise(F.concat(inner, outer))
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        value = F.shiftrightunsigned("code", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        keys.append(F.struct(F.lit(i).alias("i"), value.alias("v")))
    shards = (
        codes.select("code", F.explode(F.array(*keys)).alias("k"), cells.alias("cells"))
        .select("code", "k", F.explode("cells").alias("cell"))
        .select("code", F.xxhash64("k.i", "k.v", "cell").alias("shard"))
    )
    found = (
        shards.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInPandas(lambda batches: _links_of_sorted(batches, max_bits, most), "a long, b long")
        .checkpoint()
    )
    crowded = found.filter("a = b").select(F.col("a").alias("code")).distinct()
    links = found.filter("a != b")
    return links if crowded.isEmpty() else links.unionByName(_links_between(crowded, max_bits))


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``, the smallest id of its group.

    Null and empty texts have fingerprint 0 and are linked like any other.  Repeated rows stay
    repeated.  Null ids stay null and are never a group's smallest id, unless it has no other.
    Other columns are ignored; an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    marked = docs.select(F.col(id_col).alias("id"), code(F.col(text_col)).alias("code")).checkpoint()
    codes = marked.groupBy("code").agg(F.min("id").alias("least"))
    roots = components(fingerprint_links(codes.select("code"), max_bits))
    grouped = codes.join(roots, codes["code"] == roots["node"], "left").select(
        "code", "least", F.coalesce("root", "code").alias("root")
    )
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = grouped.join(least, "root").select("code", "component_id")
    return marked.join(groups, "code").select(
        F.col("id").alias(id_col), F.col("code").alias("fingerprint"), "component_id"
    )
