"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The letters of a three-letter sequence are bound into
one vector: each is rotated by its place and the three are multiplied.  The sum over a document's
sequences is its vector, the sum over all training documents of a language is the language's
prototype, and a document gets the language whose prototype has the largest cosine with it.

Texts are lower-cased; whatever is not a letter separates words.  There are 63 vectors, so letters share them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"


@functools.cache
def _letters() -> tuple[np.ndarray, list[np.ndarray]]:
    """The letter number of each code point (0: not a letter), and the letters' vectors rotated by place."""
    number = np.array([1 + cp * 40503 % 65537 % 63 if chr(cp).isalpha() else 0 for cp in range(0x110000)], np.uint8)
    vectors = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (64, DIMENSIONS))
    return number, [np.ascontiguousarray(np.roll(vectors, place, 1)) for place in range(3)]


def sequences(text: str | None) -> np.ndarray:
    """The text's three-letter sequences as numbers; empty if it has no letter."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _letters()[0][points].astype(np.int64)
    letters = letters[np.append(True, (letters[1:] | letters[:-1]) != 0)]
    return letters[:-2] << 12 | letters[1:-1] << 6 | letters[2:]


def bundle(kinds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of the sequences' vectors, each as often as counted."""
    first, second, third = _letters()[1]
    total = np.zeros(DIMENSIONS)
    for i in range(0, len(kinds), 4096):
        k = kinds[i : i + 4096]
        bound = first[k >> 12] * second[k >> 6 & 63] * third[k & 63]
        total += counts[i : i + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each language's vector over the documents of a partition, as rows (lang, dimension, value)."""

    def rows() -> pd.DataFrame:
        out = []
        for lang, count in held.items():
            kinds = np.flatnonzero(count)
            out.append(pd.DataFrame({"lang": lang, "dimension": range(DIMENSIONS), "value": np.rint(bundle(kinds, count[kinds])).astype(np.int64)}))
        held.clear()
        return pd.concat(out)

    held: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            count = held.setdefault(lang, np.zeros(1 << 18, np.int64))
            for text in texts:
                np.add.at(count, sequences(text), 1)
            if len(held) == 64:
                yield rows()
    if held:
        yield rows()


class Profiles:
    """Language prototypes; ``vectors`` has one row of length 1 for each of ``languages``, which are sorted."""

    def __init__(self, languages: list[str], vectors: np.ndarray):
        self.languages, self.vectors = languages, vectors

    @classmethod
    def learn(cls, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
        """Prototypes from all rows with a text and a language.

        Every row is read.  Only the sums reach the driver: as many numbers as there are languages
        times dimensions.
        """
        rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
        sums = rows.mapInPandas(_sums, "lang string, dimension int, value long").groupBy("lang", "dimension")
        table = sums.agg(F.sum("value").alias("value")).toPandas().pivot(index="lang", columns="dimension", values="value")
        vectors = table.to_numpy(float).reshape(len(table), DIMENSIONS)
        known = np.abs(vectors).sum(1) > 0
        vectors = vectors[known]
        return cls(list(table.index[known]), vectors / np.linalg.norm(vectors, axis=1, keepdims=True))

    def identify(self, text: str | None) -> tuple[str, float]:
        found = sequences(text)
        if not len(self.languages) or not found.any():
            return UNKNOWN, 0.0
        vector = bundle(*np.unique(found, return_counts=True))
        cosines = self.vectors @ vector / max(np.linalg.norm(vector), 1e-9)
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0, 1))

    def of(self, text: Column | str) -> Column:
        """A struct (lang, score): the likeliest language and its cosine, from 0 to 1.

        ``und`` with score 0 stands for a null text, one without letters, or no languages learnt.
        """
        profiles = self

        @F.pandas_udf("lang string, score double")
        def identify(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([profiles.identify(t) for t in texts], columns=["lang", "score"])

        return identify.asNondeterministic()(text)  # read twice; not to be worked out twice
