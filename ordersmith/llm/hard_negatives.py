"""Hard negatives: rows with another label that score high for an anchor, but not as high as its positives.

The rows are dealt into shards of a bounded size, and so are the anchors; each pair of shards meets in
one task.  There a cover tree over the candidates is built.  Vectors get one more component, which
gives all of them the same norm, so that an inner product depends on the angle alone and the angle
between a node's centre and the furthest row below it bounds the products of all rows below it.  Nodes
whose bounds lie outside the wanted scores are skipped; of the rest, those that can score highest come
first, and their rows' products are computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.session import new_work_dir

#: Rows in a shard of candidates or of anchors, about 4 MB of vectors of 64 components.
SHARD = 8192
#: Room for rounding in angles.
SLACK = 1e-6
FOUND = "anchor_id long, part int, id long, score long"


def matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """The lists as rows of one matrix, with zeros after lists shorter than the longest or than ``width``."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), max([width, *sizes])), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


class CoverTree:
    """Rows under centres that are as far apart as possible, level by level.

    Centres are chosen one by one, always the row furthest from those before.  The first 1, 8, 64, ... of
    them are the levels: at each, every row is no further from some centre than centres are from each
    other.
    """

    def __init__(self, rows: np.ndarray, per_leaf: int = 64, fan: int = 8):
        norms = np.einsum("ij,ij->i", rows.astype(float), rows.astype(float))
        self.norm = np.sqrt(norms.max()) or 1.0
        points = np.column_stack([rows / self.norm, np.sqrt(np.maximum(0, 1 - norms / self.norm**2))])
        wanted = max(1, len(rows) // per_leaf)
        sizes = [1]
        while sizes[-1] < wanted:
            sizes.append(min(wanted, sizes[-1] * fan))
        centres, closest, owner, owners = [0], points @ points[0], np.zeros(len(rows), np.int64), []
        for size in sizes:
            while len(centres) < size and closest.min() < 1 - SLACK:
                centres.append(int(closest.argmin()))
                near = points @ points[centres[-1]]
                owner[near > closest] = len(centres) - 1
                np.maximum(closest, near, out=closest)
            owners.append(owner.copy())
        # A row belongs to its leaf's centre, that centre to the one above it, and so on.
        path = [owners[-1]]
        for level in owners[-2::-1]:
            path.append(level[np.array(centres)[path[-1]]])
        path.reverse()
        self.order = np.lexsort(path[::-1])
        #: Per level: centres, the angles to the furthest rows below, and the node above.
        self.levels, above = [], np.zeros(len(rows), np.int64)
        for nodes in path:
            nodes = nodes[self.order]
            begins = np.flatnonzero(np.append(True, (nodes[1:] != nodes[:-1]) | (above[1:] != above[:-1])))
            centre = points[np.array(centres)[nodes[begins]]]
            own = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(rows))))
            cosines = np.einsum("ij,ij->i", points[self.order], centre[own])
            self.levels.append((centre, _angle(np.minimum.reduceat(cosines, begins)), above[begins]))
            above = own
        self.begins = np.append(begins, len(rows))

    def bounds(self, query: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaves that may have scores from ``low`` to ``high``, with the least and greatest score each can have."""
        length = np.sqrt(query.astype(float) @ query)
        alive, reach = np.array([True]), length * self.norm
        for centre, radius, above in self.levels:
            keep = np.flatnonzero(alive[above])
            angle = _angle(centre[keep, :-1] @ query / (length or 1.0))
            upper = reach * np.cos(np.maximum(0, angle - radius[keep] - SLACK)) + SLACK * reach
            lower = reach * np.cos(np.minimum(np.pi, angle + radius[keep] + SLACK)) - SLACK * reach
            fits = (upper >= low) & (lower <= high)
            alive = np.zeros(len(above), bool)
            alive[keep[fits]] = True
        return keep[fits], lower[fits], upper[fits]


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


class Shard:
    """Candidates of one shard, searched through a cover tree."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.tree = CoverTree(rows)
        self.ids, self.labels, self.rows = (x[self.tree.order] for x in (ids, labels, rows))
        self.floats = self.rows.astype(float)

    def scores(self, at: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact inner products; sums below 2**53 are exact in floating point, which is faster."""
        if self.tree.norm * np.sqrt(query.astype(float) @ query) < 2**53:
            return (self.floats[at] @ query.astype(float)).astype(np.int64)
        return self.rows[at] @ query

    def best(self, own: int, label: int, query: np.ndarray, lows: np.ndarray, highs: np.ndarray, same: bool, k: int) -> list:
        """For each range of scores the ``k`` best rows with the same label, or with another: (ids, scores).

        Higher scores come first, ties by smaller id.  The row with the id ``own`` is left out.
        """
        leaves, lower, upper = self.tree.bounds(query, lows.min(), highs.max())
        first = np.argsort(-upper, kind="stable")
        leaves, lower, upper = leaves[first], lower[first], upper[first]
        least = lows.astype(float)  # below this nothing more is wanted
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(lows)
        take = 4
        while len(leaves):
            at = np.concatenate([np.arange(self.tree.begins[i], self.tree.begins[i + 1]) for i in leaves[:take]])
            at = at[((self.labels[at] == label) == same) & (self.ids[at] != own)]
            scores = self.scores(at, query)
            for i, (low, high) in enumerate(zip(least, highs)):
                fits = (scores >= low) & (scores <= high)
                if fits.any():
                    ids, both = np.append(found[i][0], self.ids[at[fits]]), np.append(found[i][1], scores[fits])
                    order = np.lexsort((ids, -both))[:k]
                    found[i] = ids[order], both[order]
                    if len(order) == k:
                        least[i] = both[order[-1]]
            leaves, lower, upper = leaves[take:], lower[take:], upper[take:]
            wanted = ((upper[:, None] >= least) & (lower[:, None] <= highs)).any(1)
            leaves, lower, upper = leaves[wanted], lower[wanted], upper[wanted]
            take *= 2
        return found


def _search(rows: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each anchor and each of its ranges of scores, ``part`` being the range's number.

    ``anchors`` has id, label, vector and ``ranges``, a list of (low, high).  Ranks start at 1.
    """
    shards, blocks = (max(1, -(-frame.count() // SHARD)) for frame in (rows, anchors))

    def dealt(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)

    def all_of(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    def meet(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(candidates) and len(asked):
            vectors, queries = matrix(candidates["vector"]), matrix(asked["vector"])
            width = max(vectors.shape[1], queries.shape[1])
            vectors, queries = matrix(candidates["vector"], width), matrix(asked["vector"], width)
            shard = Shard(candidates["id"].to_numpy(), candidates["label"].to_numpy(), vectors)
            for own, label, query, ranges in zip(asked["id"].to_pylist(), asked["label"].to_pylist(), queries, asked["ranges"].to_pylist()):
                lows, highs = (np.array([r[side] for r in ranges], np.int64) for side in ("low", "high"))
                for part, (ids, scores) in enumerate(shard.best(own, label, query, lows, highs, same, k)):
                    out.append((np.full(len(ids), own), np.full(len(ids), part), ids, scores))
        columns = [np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*out)] or [np.empty(0, np.int64)] * 4
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.Table.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, kinds)], names=["anchor_id", "part", "id", "score"])

    candidates = rows.select("id", "label", "vector", dealt("shard", shards), all_of("block", blocks))
    # Both sides may come from one table, so one of them names its columns anew.
    own = [F.col(name).alias(name) for name in ("id", "label", "vector", "ranges")]
    asked = anchors.select(*own, dealt("block", blocks), all_of("shard", shards))
    found = candidates.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(meet, FOUND)
    best = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows with another label whose scores lie in a range.

    ``rows`` has ``id`` and ``label`` (integers) and ``vector`` (a list of integers); a score is the inner
    product with the anchor's vector.  An anchor's positives are the best other rows with its label.
    Negatives score from ``least_percent`` to ``most_percent`` of the positive; there are none for a
    positive that scores below 0.  Higher scores come first, ties by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows without id, label or vector take no part.  Rows with the same id count once,
    as the one with the least label and vector.  Vectors shorter than others go on with zeros.  Other
    columns are ignored.
    """
    work = new_work_dir(rows.sparkSession, "hard-negatives")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return rows.sparkSession.read.parquet(f"{work}/{name}")

    whole = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"), is_anchor.alias("anchor"))
    whole = whole.dropna().groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    whole = stored(whole, "rows")
    anchors = whole.filter("anchor")

    all_scores = F.array(F.struct(F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    closest = _search(whole, anchors.withColumn("ranges", all_scores), True, positives)
    closest = stored(closest.select("anchor_id", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    low = F.expr(f"({least_percent} * positive_score + 99) div 100")
    high = F.expr(f"{most_percent} * positive_score div 100")
    usable = closest.filter("positive_score >= 0")
    ranges = F.sort_array(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high"))))  # at most ``positives``
    asked = anchors.join(usable.groupBy(F.col("anchor_id").alias("id")).agg(ranges.alias("ranges")), "id")
    found = _search(whole, asked, False, negatives).select("anchor_id", "part", "rank", "id", "score")
    return found.join(usable.withColumn("part", F.col("rank") - 1).drop("rank"), ["anchor_id", "part"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
