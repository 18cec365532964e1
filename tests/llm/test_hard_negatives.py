"""Hard negatives against a search through all rows.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersmith.llm import hard_negatives, queries
from ordersmith.llm.hard_negatives import CoverTree, mine_negatives


def plain(rows: list[tuple], is_anchor, n_pos: int = 5, n_neg: int = 10) -> set[tuple]:
    out = set()
    for own, label, vector in (r for r in rows if is_anchor(r[0])):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != own)
        for p, i, _ in [s for s in scored if s[2] == label][:n_pos]:
            fit = [(n, j) for n, j, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:n_neg]
            out |= {(own, i, rank, j, -p, -n) for rank, (n, j) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("shard", [hard_negatives.SHARD, 150])
def test_negatives_equal_a_search_through_all_rows(spark, monkeypatch, shard):
    """Clusters, many exact copies of one vector, ties, zeros and short vectors, in one shard and in many."""
    monkeypatch.setattr(hard_negatives, "SHARD", shard)
    rng = np.random.default_rng(2)
    centres = rng.integers(-40, 40, (6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.integers(-9, 9, 8)).tolist()) for i in range(500)]
    rows += [(500 + i, i % 2, [7] * 8) for i in range(200)] + [(700, 1, [0] * 8), (701, 1, [5, 5]), (702, 9, [1] * 8), (-5, 2, [3] * 8)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "id long, label int, vector array<long>, score string")
    found = [tuple(r) for r in mine_negatives(frame.repartition(3), F.col("id") % 5 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, lambda i: i % 5 == 0)


def test_rows_that_take_no_part(spark):
    rows = [(0, 1, [1, 2]), (1, 1, [2, 2]), (2, 0, [2, 1]), (2, 0, [2, 1]), (None, 0, [2, 1]), (3, None, [2, 1]), (4, 0, None)]
    frame = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    # 0 scores 6 with its positive 1, and 4 with 2.
    assert [tuple(r) for r in mine_negatives(frame, F.col("id") == 0).collect()] == [(0, 1, 1, 2, 6, 4)]
    assert mine_negatives(frame.limit(0), F.col("id") == 0).count() == 0


def test_odd_embeddings(spark, tmp_path):
    """Labels of ids that 7 divides move on; missing and infinite components, empty and absent vectors drop out."""
    good = [(i, [0.1 * (i % 5), 0.3, -0.001 * i], i % 3) for i in range(1, 60)]
    rows = [(0, [0.5, 0.5, 0.5], 9), *good, (100, [0.5, None, 0.5], 0), (200, [float("inf")] * 3, 0), (300, None, 1), (400, [0.4] * 3, None)]
    rows.append((500, [float("nan")] * 3, 0))
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    labels = [(i, (label + 1) % 10 if i % 7 == 0 else label, v) for i, v, label in [rows[0], *good]]
    whole = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in labels]
    assert {tuple(r) for r in queries.hard_negatives(spark, str(tmp_path)).collect()} == plain(whole, lambda i: i % 100 == 0)


def test_bounds_hold_and_exclude():
    """No row scores outside its leaf's bounds, and leaves far from the wanted scores are skipped."""
    rng = np.random.default_rng(1)
    rows = np.repeat(rng.integers(-900, 900, (40, 16)), 50, 0) + rng.integers(-20, 20, (2000, 16))
    tree, query = CoverTree(rows, per_leaf=25), rows[3]
    scores = (rows @ query)[tree.order]
    leaves, lower, upper = tree.bounds(query, -(2**60), 2**60)
    assert len(leaves) == len(tree.begins) - 1
    for i, low, high in zip(leaves, lower, upper):
        own = scores[tree.begins[i] : tree.begins[i + 1]]
        assert low <= own.min() and own.max() <= high
    few = tree.bounds(query, int(scores.max() * 0.9), int(scores.max()))[0]
    assert 0 < len(few) < len(leaves) / 4
