"""Text quality by a generalised additive model with pairwise interactions.

A text is reduced to a dozen measures.  Each measure is cut into bins, and the model is a table of
one number per bin for each measure and for a few pairs of measures.  A score is the sum of the
numbers looked up, so every part of it can be read off and plotted.

The tables are learnt by cyclic boosting: measure by measure, round after round, a tree of at most
four leaves is fitted to what is still unexplained, and a small part of it is added to the table.
Pairs are then chosen by how much a table of theirs would still explain, and are boosted likewise.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

MEASURES = [
    "log_size", "word_length", "upper", "digits", "symbols", "brackets", "exclaims", "stops", "not_ascii",
    "white", "distinct_words", "repeats_neighbour", "distinct_lines", "line_length", "entropy",
]
_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*@~^", b"|<>[]{}\\/=_+", b"!?", b".,;:",
    bytes(range(128, 256)), b" \t\n\r\v\f",
]
_CLASS = np.array([[byte in c for c in _CLASSES] for byte in range(256)], float)


def measures(text: str | None) -> list[float]:
    """The text's measures, in the order of MEASURES; zeros for a null or empty text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return [0.0] * len(MEASURES)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    share = count[count > 0] / len(data)
    upper, digits, symbols, brackets, exclaims, stops, high, white = count @ _CLASS / len(data)
    n = max(1, len(words))
    return [
        math.log1p(len(data)), (1 - white) * len(data) / n, upper, digits, symbols, brackets, exclaims, stops, high,
        white, len(set(words)) / n, sum(map(bytes.__eq__, words, words[1:])) / n, len(set(lines)) / len(lines),
        math.log1p(len(data) / len(lines)), float(-share @ np.log2(share)),
    ]


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    left, right = g[:-1] ** 2 / (w[:-1] + 1), (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
    gain = left + right - g[-1] ** 2 / (w[-1] + 1)
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A tree's value for each cell of a table with one or two axes: halves are cut where it gains most."""
    cuts = [_best_cut(*(x.sum(tuple(a for a in range(x.ndim) if a != axis)) for x in (gradient, weight))) for axis in range(gradient.ndim)]
    axis = int(np.argmax([gain for gain, _ in cuts]))
    gain, at = cuts[axis]
    if depth == 0 or gain <= 1e-9:
        return np.full(gradient.shape, gradient.sum() / (weight.sum() + 1))
    parts = [_tree(*pair, depth - 1) for pair in zip(np.split(gradient, [at], axis), np.split(weight, [at], axis))]
    return np.concatenate(parts, axis)


class QualityModel:
    """Bin edges of the measures, the tables, and the log-odds they are added to."""

    def __init__(self, edges: list[np.ndarray], base: float, tables: dict[tuple[int, ...], np.ndarray]):
        self.edges, self.base, self.tables = edges, base, tables

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, bins: int = 48, rounds: int = 150, pairs: int = 5, rate: float = 0.15
    ) -> QualityModel:
        """Fit to measures ``x`` (a row per text) and labels ``y`` (0 or 1); without labels every score is 0.5."""
        if not len(y):
            return cls([np.empty(0)] * len(MEASURES), 0.0, {})
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        mean = (y.sum() + 0.5) / (len(y) + 1)
        model = cls(edges, math.log(mean / (1 - mean)), {})
        binned = model._bins(x)
        score = np.full(len(y), model.base)

        def cells(columns: tuple[int, ...]) -> tuple[np.ndarray, tuple[int, ...]]:
            shape = tuple(len(edges[c]) + 1 for c in columns)
            return np.ravel_multi_index(tuple(binned[c] for c in columns), shape), shape

        def unexplained(cell: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-score))
            size = math.prod(shape)
            return tuple(np.bincount(cell, v, size).reshape(shape) for v in (y - p, p * (1 - p)))

        def boost(parts: list[tuple[int, ...]]) -> None:
            placed = {columns: cells(columns) for columns in parts}
            model.tables |= {columns: np.zeros(shape) for columns, (_, shape) in placed.items()}
            for _ in range(rounds):
                for columns, (cell, shape) in placed.items():
                    step = rate * _tree(*unexplained(cell, shape), depth=2)
                    model.tables[columns] += step
                    score[:] += step.ravel()[cell]

        boost([(c,) for c in range(x.shape[1])])
        gains = {}
        for columns in combinations(range(x.shape[1]), 2):
            gradient, weight = unexplained(*cells(columns))
            fitted = _tree(gradient, weight, depth=2)
            gains[columns] = float((fitted * gradient).sum())
        boost(sorted(gains, key=gains.get)[-pairs:] if pairs else [])
        return model

    def _bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of measures."""
        binned = self._bins(x)
        total = np.full(len(x), self.base)
        for columns, table in self.tables.items():
            total += table[tuple(binned[c] for c in columns)]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def learn(
        cls,
        labelled: DataFrame,
        text_col: str = "text",
        label_col: str = "quality",
        most_rows: int = 20_000,
        id_col: str = "doc_id",
    ) -> QualityModel:
        """Learn from labelled texts: from all, or from ``most_rows`` picked by hash where there are more.

        The hash is of id and text, so copies of a text are picked no more often than other rows.
        Only the measures of those rows reach the driver.  Rows without a label are ignored.
        """
        rows = (
            labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
            .filter("label is not null")
            .select(_measures("text").alias("x"), "label", F.xxhash64("id", "text").alias("pick"))
            .orderBy("pick", "label")
            .limit(most_rows)
            .toPandas()
        )
        x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(MEASURES))
        return cls.fit(x, (rows["label"].to_numpy() > 0).astype(float))

    def of(self, text: Column | str) -> Column:
        """The score of a text column, from 0 to 1; null and empty texts are scored as texts of size 0."""
        model = self

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            x = np.array([measures(t) for t in texts], float).reshape(len(texts), len(MEASURES))
            return pd.Series(model.score(x))

        return score.asNondeterministic()(text)  # read twice; not to be worked out twice


@F.pandas_udf(ArrayType(DoubleType()))
def _measures(texts: pd.Series) -> pd.Series:
    return pd.Series([measures(t) for t in texts], dtype=object)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    most_rows: int = 20_000,
    id_col: str = "doc_id",
) -> DataFrame:
    """The labelled documents that ``QualityModel.learn`` picks, with texts and labels, without moving all texts.

    Ids and hashes alone are joined with the labels; what is picked, at most ``most_rows`` ids, then goes to
    where the texts are read.
    """
    keyed = docs.withColumn("pick", F.xxhash64(id_col, text_col))
    known = labels.select(id_col, label_col).filter(F.col(label_col).isNotNull())
    picked = keyed.select(id_col, "pick").join(known, id_col).orderBy("pick", F.col(label_col).cast("int")).limit(most_rows)
    return keyed.join(F.broadcast(picked.distinct()), [id_col, "pick"]).drop("pick")
