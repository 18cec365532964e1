"""Removing passages that occur more than once in a corpus, found with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else.  One suffix
array over a whole corpus fits no machine, so equal strings are first brought together:

* Of the hashes of all short grams in a string of ``length`` bytes, the smallest is its anchor.  Equal
  strings have equal anchors at equal places.  Successive strings mostly share theirs, so a text falls
  into runs of strings with one anchor, and only runs whose anchor occurs again can repeat.
* The runs of one anchor form a group.  Equal runs are merged and counted.  A group with more than
  ``most`` different runs, such as the edges of a passage that a third of all documents quote, is
  divided by what its strings have in common beyond the anchor, and again until each part is small.
* Each group gets a suffix array.  In it equal strings are neighbours.

The suffix array is built by linear grouping: suffixes are grouped by their Lyndon prefix, taking
groups from the last to the first and moving, for every member, the nearest earlier suffix of a
smaller group behind its old group.  These previous-smaller pointers then place every suffix in one
pass from the front, without renaming or recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.session import shared_dir

#: Bytes of the grams that anchors are chosen from, at first and where groups are divided.
GRAMS = (64, 128, 180)
LONGEST_RUN = 512
#: Anchors of large groups (8 bytes each) that are sent to all executors; beyond, they are joined by a shuffle.
MOST_BROADCAST = 1_000_000
_RUNS = "t long, n long, start int, anchor long, run binary"
#: Bytes that are hashed at once.
PART = 1 << 18
_BYTES = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def suffix_array(text: list[int]) -> list[int]:
    """Starts of the text's suffixes in order; the last symbol must be smaller than all others."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)  # by first symbol, then place
    place, start, size = [0] * n, [0] * n, [0] * n
    head = 0
    for i, s in enumerate(order):
        place[s] = i
        if i and text[order[i - 1]] != text[s]:
            head = i
        start[s] = head
        size[head] += 1
    smaller = [-1] * n
    end = n
    while end:
        head = start[order[end - 1]]
        if head == end - 1:  # one suffix sends at most one other to the end of its group
            s = order[head]
            p = s - 1
            while p >= 0 and start[p] >= head:
                p = smaller[p]
            smaller[s] = p
            if p >= 0:
                old = start[p]
                if size[old] > 1:
                    last = old + size[old] - 1
                    other, at = order[last], place[p]
                    order[at], order[last], place[other], place[p] = other, p, at, last
                    start[p] = last
                    size[old] -= 1
                    size[last] = 1
            end = head
            continue
        members = sorted(order[head:end])
        hits: dict[int, int] = {}
        for s in members:
            p = s - 1
            while p >= 0 and start[p] >= head:
                p = smaller[p]
            smaller[s] = p
            if p >= 0:
                hits[p] = hits.get(p, 0) + 1
        # Those followed by more copies of the group's prefix go further back.
        moved = [hits] if len(hits) < 2 else [[p for p, k in hits.items() if k == n_copies] for n_copies in sorted(set(hits.values()), reverse=True)]
        for part in moved:
            taken: dict[int, int] = {}
            for p in part:
                old = start[p]
                taken[old] = taken.get(old, 0) + 1
                last = old + size[old] - taken[old]
                other, at = order[last], place[p]
                order[at], order[last], place[other], place[p] = other, p, at, last
            for old, count in taken.items():
                size[old] -= count
                if size[old]:
                    new = old + size[old]
                    size[new] = count
                    for i in range(new, new + count):
                        start[order[i]] = new
                else:
                    size[old] = count
        end = head
    free, placed = list(range(n)), bytearray(n)
    order[0] = n - 1
    placed[n - 1] = 1
    for i in range(n):
        s = order[i] - 1
        while s >= 0 and not placed[s]:
            head = start[s]
            order[free[head]] = s
            free[head] += 1
            placed[s] = 1
            s = smaller[s]
    return order


def repeats(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its strings of ``length`` bytes start anywhere else in the texts."""
    symbols: list[int] = []
    bounds = [0]
    for i, text in enumerate(texts):
        symbols += [b + len(texts) for b in text]
        symbols.append(len(texts) - 1 - i)  # ends differ, so that no match crosses them
        bounds.append(len(symbols))
    data = b"\0".join(texts)
    valid = np.zeros(len(symbols), bool)
    for a, b in zip(bounds, bounds[1:]):
        valid[a : max(a, b - length)] = True
    found = np.zeros(len(symbols), bool)
    order = np.array(suffix_array(symbols))
    order = order[valid[order]].tolist()
    for a, b in zip(order, order[1:]):
        if data[a : a + length] == data[b : b + length]:
            found[a] = found[b] = True
    return [found[a : max(a, b - length)] for a, b in zip(bounds, bounds[1:])]


def runs(texts: list[bytes], length: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of successive strings with one anchor, for several texts at once.

    A run has its text's number, its first string's start, its number of strings and its anchor's
    hash.  ``twice`` tells whether its text has that anchor at several places, in which case the run
    may repeat itself.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    n, window = len(data) - length + 1, length - gram + 1
    if n <= 0:
        return dict.fromkeys(("text", "start", "count", "anchor", "twice"), np.empty(0, np.int64))
    powers, inverse = _powers(1 << (len(data) - 1).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * powers[: len(data)]))
    grams = (sums[gram:] - sums[:-gram]) * inverse[: len(data) - gram + 1]
    grams = (grams ^ grams >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)

    owner = np.repeat(np.arange(len(texts)), sizes)
    first = np.cumsum(sizes) - sizes
    least = _sliding(np.minimum, grams, window)
    within = np.arange(n) <= (first + sizes - length)[owner[:n]]
    least[~within] = 0
    same = (least[1:] == least[:-1]) & (owner[1:n] == owner[: n - 1]) & (within[1:] == within[:-1])
    starts = np.flatnonzero(np.append(True, ~same))
    counts = np.diff(np.append(starts, n))
    if counts.max() > LONGEST_RUN:  # periodic text; equal runs are cut alike
        starts = np.concatenate([np.arange(a, a + c, LONGEST_RUN) for a, c in zip(starts.tolist(), counts.tolist())])
        counts = np.diff(np.append(starts, n))
    starts, counts = starts[within[starts]], counts[within[starts]]

    edge = np.zeros(window - 1, np.uint64)
    anchors = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), window) == grams)
    of_text = grams[anchors] ^ owner[anchors].astype(np.uint64)
    kinds, times = np.unique(of_text, return_counts=True)
    text = owner[starts]
    twice = np.isin(least[starts] ^ text.astype(np.uint64), kinds[times > 1])
    return {"text": text, "start": starts - first[text], "count": counts, "anchor": least[starts].view(np.int64), "twice": twice}


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base from 0 to n - 1, and their inverses modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, b, np.uint64))) for b in (_BASE, pow(_BASE, -1, 2**64)))


def _sliding(best: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """The best of each ``window`` successive values."""
    reach = 1
    while reach < window:
        step = min(reach, window - reach)
        values = best(values[:-step], values[step:])
        reach += step
    return values


def _runs_of_texts(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Runs of all texts; a long text is taken in overlapping parts."""

    def found(part: list[tuple[int, int, int, bytes]]) -> pd.DataFrame:
        t, n, offset = (np.array(x) for x in list(zip(*part))[:3])
        r = runs([text for *_, text in part], length, GRAMS[0])
        of = r.pop("text")
        return pd.DataFrame(r | {"t": t[of], "n": n[of], "start": r["start"] + offset[of]})[["t", "n", "start", "count", "anchor", "twice"]]

    for batch in batches:
        part, size = [], 0
        for t, n, text in batch[["t", "n", "text"]].itertuples(index=False):
            for offset in range(0, max(1, n - length + 1), PART):
                part.append((t, n, offset, text[offset : offset + PART + length - 1]))
                size += len(part[-1][3])
                if size >= PART:
                    yield found(part)
                    part, size = [], 0
        if part:
            yield found(part)


def _cut_out(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """The bytes of a text's listed runs."""
    for batch in batches:
        rows = [
            (t, n, r["start"], r["anchor"], text[r["start"] : r["start"] + r["count"] + length - 1])
            for t, n, text, listed in zip(batch["t"], batch["n"], batch["text"], batch["runs"])
            for r in listed
        ]
        yield pd.DataFrame(rows, columns=["t", "n", "start", "anchor", "run"])


def _divide(batches: Iterator[pd.DataFrame], length: int, gram: int) -> Iterator[pd.DataFrame]:
    """Runs cut into runs with one longer anchor; ``t`` and ``n`` name the run that they are cut from."""
    for batch in batches:
        for i in range(0, len(batch), 256):
            part = batch.iloc[i : i + 256]
            r = runs(part["run"].tolist(), length, gram)
            of = part.iloc[r["text"]]
            cut = [run[a : a + c + length - 1] for run, a, c in zip(of["run"], r["start"], r["count"])]
            yield pd.DataFrame({"t": of["anchor"], "n": of["kind"], "start": r["start"], "anchor": of["anchor"] ^ r["anchor"], "run": cut})


def _spans(found: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Stretches covered by the strings that start where ``found`` is true."""
    starts = np.flatnonzero(found)
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, len(starts) - 1)] + length).tolist()))


def _repeats_of_groups(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Repeated stretches of the different runs of each anchor, from a partition sorted by anchor."""

    def group(anchor: int, rows: list[tuple[int, bytes, int]]) -> list[tuple]:
        texts = [run for _, run, _ in rows]
        strings = len(texts[0]) - length + 1
        if len(rows) > 1 or len({texts[0][i : i + length] for i in range(strings)}) < strings:
            found = repeats(texts, length)
        else:
            found = [np.zeros(strings, bool)]
        return [
            (anchor, kind, a, b)
            for (kind, run, times), hits in zip(rows, found)
            for a, b in ([(0, len(run))] if times > 1 else _spans(hits, length))
        ]

    last, held = None, []
    for batch in batches:
        out = []
        for anchor, kind, run, times in batch[["anchor", "kind", "run", "times"]].itertuples(index=False):
            if held and anchor != last:
                out += group(last, held)
                held = []
            last = anchor
            held.append((kind, run, times))
        yield pd.DataFrame(out, columns=["anchor", "kind", "a", "b"])
    if held:
        yield pd.DataFrame(group(last, held), columns=["anchor", "kind", "a", "b"])


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts without their listed stretches."""
    for batch in batches:
        spans, kept = [], []
        for text, stretches in zip(batch["text"], batch["stretches"]):
            parts, found, end = [], 0, 0
            for a, b in sorted((s["a"], s["b"]) for s in stretches):
                if a > end or not found:
                    found += 1
                    parts.append(text[end:a])
                end = max(end, b)
            spans.append(found)
            kept.append(b"".join([*parts, text[end:]]))
        yield batch[["id", "n"]].assign(n_spans=spans, kept=kept)


def _stretches(open_runs: DataFrame, length: int, most: int, grams: tuple[int, ...]) -> DataFrame:
    """Repeated stretches (t, n, a, b) of the texts (t, n) that the runs (t, n, start, anchor, run) are from.

    Equal runs are compared with others once.  Anchors with more than ``most`` different runs are
    handled by dividing these runs with the next of ``grams``; by the last, only equal strings meet.
    """
    open_runs = open_runs.withColumn("kind", F.xxhash64("run")).checkpoint()
    kinds = open_runs.select("anchor", "kind").distinct().groupBy("anchor").count()
    large = kinds.filter(F.col("count") > most).select("anchor").checkpoint()
    n_large = large.count()
    divide = bool(grams) and n_large > 0
    if n_large <= MOST_BROADCAST:  # spares a shuffle of all runs
        large = F.broadcast(large)

    def different(runs: DataFrame) -> DataFrame:
        return runs.groupBy("anchor", "kind").agg(F.first("run").alias("run"), F.count("*").alias("times"))

    hits = (
        different(open_runs.join(large, "anchor", "left_anti") if divide else open_runs)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(lambda b: _repeats_of_groups(b, length), "anchor long, kind long, a int, b int")
    )
    if divide:
        divided = different(open_runs.join(large, "anchor", "left_semi"))
        whole = divided.filter("times > 1").select("anchor", "kind", F.lit(0).alias("a"), F.octet_length("run").alias("b"))
        parts = divided.select("anchor", "kind", "run").mapInPandas(lambda b: _divide(b, length, grams[0]), _RUNS)
        within = _stretches(parts, length, most, grams[1:]).select(F.col("t").alias("anchor"), F.col("n").alias("kind"), "a", "b")
        hits = hits.unionByName(whole).unionByName(within)
    found = open_runs.select("t", "n", "start", "anchor", "kind").join(hits, ["anchor", "kind"])
    return found.select("t", "n", (F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b")).alias("b"))


def remove_repeats(
    docs: DataFrame, length: int = 200, most: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining UTF-8 bytes.

    Repeats are judged on the texts as given: all occurrences go, in the same document or in others,
    and every copy of a document of at least ``length`` bytes loses all its text.  Null counts as
    empty.  Other columns are ignored; repeated rows are copies; an empty table gives an empty result.
    ``length`` must be at least 64.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("t"), F.octet_length(text).cast("long").alias("n"), text.alias("text"))
    texts = rows.filter(F.col("n") >= length).groupBy("t", "n").agg(F.first("text").alias("text"), F.count("*").alias("copies"))

    found = rows.filter(F.col("n") >= length).select("t", "n", "text")
    found = found.mapInPandas(lambda b: _runs_of_texts(b, length), "t long, n long, start int, count int, anchor long, twice boolean")
    where = F.xxhash64("t", "n", "start")
    again = found.groupBy("anchor").agg(F.min(where).alias("x"), F.max(where).alias("y"), F.max("twice").alias("twice"))
    again = again.filter("x != y or twice").select("anchor")
    listed = found.join(again, "anchor").groupBy("t", "n").agg(F.collect_set(F.struct("start", "count", "anchor")).alias("runs"))
    open_runs = texts.join(listed, ["t", "n"]).select("t", "n", "text", "runs").mapInPandas(lambda b: _cut_out(b, length), _RUNS)
    grams = (*[g for g in GRAMS[1:] if g < length], length)
    listed = _stretches(open_runs, length, most, grams).groupBy("t", "n").agg(F.collect_set(F.struct("a", "b")).alias("found"))
    # Copies lose everything, so only texts that occur once are passed on.
    whole = F.array(F.struct(F.lit(0).alias("a"), F.col("n").cast("int").alias("b")))
    gone = F.when(F.col("copies") > 1, whole).otherwise(F.coalesce("found", F.array().cast("array<struct<a:int,b:int>>")))
    once = F.when(F.col("copies") == 1, F.col("text")).otherwise(F.lit(b""))
    long = (
        rows.filter(F.col("n") >= length)
        .select("id", "t", "n")
        .join(texts.join(listed, ["t", "n"], "left").select("t", "n", once.alias("text"), gone.alias("stretches")), ["t", "n"])
        .select("id", "n", "text", "stretches")
        .mapInPandas(_without, f"id {rows.schema['id'].dataType.simpleString()}, n long, n_spans long, kept binary")
    )
    short = rows.filter(F.col("n") < length).select("id", "n", F.lit(0).cast("long").alias("n_spans"), F.col("text").alias("kept"))
    return short.unionByName(long).select(
        F.col("id").alias(id_col),
        F.col("n").cast("long").alias("n_bytes"),
        (F.col("n") - F.octet_length("kept")).cast("long").alias("n_removed"),
        "n_spans",
        "kept",
    )
