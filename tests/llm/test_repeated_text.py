"""Repeated passages against a brute-force search, and suffix arrays against sorting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from ordersmith.llm import queries
from ordersmith.llm.repeated_text import remove_repeats, suffix_array
from tests.llm.rows import documents, save


def test_suffix_array_equals_sorting():
    rng = random.Random(3)
    for _ in range(500):
        symbols = rng.choice([1, 2, 4, 100])
        text = [rng.randint(1, symbols) for _ in range(rng.randint(0, 60))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def expected(rows: list[tuple[int | None, str | None]], length: int) -> Counter:
    texts = [(i, (t or "").encode()) for i, t in rows]
    starts = Counter(t[p : p + length] for _, t in texts for p in range(len(t) - length + 1))
    out = Counter()
    for i, t in texts:
        gone = bytearray(len(t) + 1)
        for p in range(len(t) - length + 1):
            if starts[t[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        out[i, len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest()] += 1
    return out


@pytest.mark.parametrize("most", [2, 64])
def test_removes_what_a_search_finds(spark, most):
    """Made-up texts that share passages at many places; with groups of two, most groups are divided."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(60), prose(45), prose(12), "ab" * 130, "z" * 300]
    rows = [(i, " ".join([prose(rng.randint(0, 40)), rng.choice(passages), prose(20), rng.choice(passages)[rng.randint(0, 50) :]])) for i in range(40)]
    rows += [(100, rows[0][1]), (None, rows[1][1]), (101, None), (102, ""), (103, "y" * 199), (104, "x" * 200), (105, "w" * 201), (106, "xyz" * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = remove_repeats(docs, 200, most).collect()
    got = Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in found)
    assert got == expected(rows, 200)


def test_odd_rows(spark, tmp_path):
    folder = save(documents(spark), tmp_path / "some")
    rows = [tuple(r) for r in queries.documents(spark, folder).select("doc_id", "text").collect()]
    assert Counter(map(tuple, queries.repeated_passages(spark, folder).collect())) == expected(rows, 200)
    assert queries.repeated_passages(spark, save(documents(spark).limit(0), tmp_path / "none")).count() == 0
