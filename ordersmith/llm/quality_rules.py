"""Quality rules that vote, combined by weak supervision.

No single rule decides about a text.  Each votes for good or bad or abstains, and how far a vote can
be trusted is estimated from the corpus itself, without labels: expectation-maximisation finds the
share of good texts and, for good and bad texts, how often each rule casts each vote, such that the
votes seen are most likely.  A text is then kept if it is probably good given all its votes.

The texts' measures and votes are column expressions.  Texts with equal votes are counted together
over the cluster; that table has at most three to the number of rules rows, and the estimation
iterates over it alone.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: A word without a letter.
BARE_WORD = r"(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]++(?=[\x20\x09-\x0D]|$)"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
PLACES = 1 << 24


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _upto(n: Column) -> Column:
    return F.sequence(F.lit(1), F.greatest(n, F.lit(1)))


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many of the words stand in a window of words that is found twice or more.

    Windows are compared by 64-bit hashes.  For sorting, 40 bits of the hash and the position share a
    number; should two different windows agree in those bits, whole hashes are sorted instead.
    """

    def covered(places: Column) -> Column:
        gaps = F.transform(_upto(F.size(places) - 1), lambda j: F.get(places, j) - F.get(places, j - 1))
        total = F.aggregate(gaps, F.lit(0).cast("long"), lambda sum_, gap: sum_ + F.least(F.coalesce(gap, F.lit(0)), F.lit(window)))
        return F.when(F.size(places) == 0, F.lit(0).cast("long")).otherwise(total + window)

    def repeats(order: Column, hashes: Column) -> Column:
        """Positions, sorted, whose neighbour in the order has the same hash."""
        same = lambda j, k: F.get(hashes, F.get(order, j)) == F.get(hashes, F.get(order, k))
        found = F.filter(_upto(F.size(order)), lambda j: F.coalesce(same(j - 1, j - 2), F.lit(False)) | F.coalesce(same(j - 1, j), F.lit(False)))
        return F.sort_array(F.transform(found, lambda j: F.get(order, j - 1)))

    def by_bits(hashes: Column) -> Column:
        packed = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(-PLACES)).bitwiseOR(i.cast("long"))))
        order = F.transform(packed, lambda p: p.bitwiseAND(F.lit(PLACES - 1)).cast("int"))
        return _let(_let(order, lambda o: repeats(o, hashes)), covered)

    def by_hash(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(_let(F.transform(pairs, lambda p: p["i"]), lambda o: repeats(o, hashes)), covered)

    def count(hashes: Column) -> Column:
        kinds = F.size(F.array_distinct(hashes))
        in_bits = F.size(F.array_distinct(F.transform(hashes, lambda h: F.shiftright(h, 24))))
        return (
            F.when(kinds == F.size(hashes), F.lit(0).cast("long"))
            .when((kinds == in_bits) & (F.size(hashes) < PLACES), by_bits(hashes))
            .otherwise(by_hash(hashes))
        )

    def windows(w: Column) -> Column:
        return F.transform(_upto(F.size(w) - window + 1), lambda i: F.xxhash64(*[F.get(w, i - 1 + k) for k in range(window)]))

    return F.when(F.size(words) <= window, F.lit(0).cast("long")).otherwise(_let(windows(words), count))


def measures(text: Column) -> dict[str, Column]:
    """Counts that rules are made of, as expressions over a text column ``text`` and its ``words``."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    size = F.char_length(text)
    return {
        "n_words": F.size("words").cast("long"),
        "word_chars": (size - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long"),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_lines": F.size(lines).cast("long"),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        "n_letters": F.regexp_count(text, F.lit(r"[\p{L}\p{M}]")).cast("long"),
        "n_stops": F.regexp_count(text, F.lit(r"[.,;:!?](?=\s|$)")).cast("long"),
        "n_exclaims": (size - F.char_length(F.replace(text, F.lit("!"), F.lit("")))).cast("long"),
        "n_bare_words": F.regexp_count(text, F.lit(BARE_WORD)).cast("long"),
    }


#: For each rule a ratio of two measures, and the bounds within which it votes good and beyond which
#: it votes bad; it abstains in between, and where the ratio isn't defined.
RULES = {
    "word_length": ("word_chars / n_words", (3.0, 10.0), (2.0, 14.0)),
    "symbols": ("n_symbols / n_words", (0.0, 0.02), (0.0, 0.1)),
    "letters": ("n_letters / word_chars", (0.85, 1.0), (0.7, 1.0)),
    "bare_words": ("n_bare_words / n_words", (0.0, 0.1), (0.0, 0.2)),
    "upper": ("n_upper / n_letters", (0.0, 0.15), (0.0, 0.4)),
    "repeats": ("n_repeat_words / n_words", (0.0, 0.1), (0.0, 0.3)),
    "lines": ("n_dup_lines / n_lines", (0.0, 0.1), (0.0, 0.3)),
    "stops": ("n_stops / n_words", (0.03, 0.4), (0.005, 0.7)),
    "exclaims": ("n_exclaims / n_words", (0.0, 0.05), (0.0, 0.3)),
}

#: How often a rule is taken to vote bad, abstain and vote good on good texts, and on bad ones, before
#: any vote is seen.  A bad text has few faults, so most rules find it good too.
EXPECTED = {-1: (0.01, 0.3), 0: (0.1, 0.2), 1: (0.89, 0.5)}


def vote(rule: str) -> Column:
    """1 for good, -1 for bad, 0 for an abstention."""
    ratio, good, bad = RULES[rule]
    over, under = ratio.split(" / ")
    value = F.try_divide(F.col(over), F.col(under))
    return F.when(value.between(*good), 1).when(~value.between(*bad), -1).otherwise(0)


class VoteModel:
    """Log-odds that a text is good: a base, and what each rule's each vote adds."""

    def __init__(self, base: float, adds: dict[str, dict[int, float]]):
        self.base, self.adds = base, adds

    @classmethod
    def estimate(cls, patterns: list[tuple[tuple[int, ...], int]], rules: list[str], rounds: int = 200, trust: float = 0.002) -> VoteModel:
        """Fit to vote patterns with their counts, starting from the texts that no rule finds bad.

        ``EXPECTED`` counts as much as ``trust`` times all texts.  Without it the two groups found could
        be any that differ in their votes, such as texts with many repeats and all others.
        """
        good = [0.9 if -1 not in votes else 0.1 for votes, _ in patterns]
        total = sum(n for _, n in patterns)
        for _ in range(rounds):
            share = (sum(p * n for p, (_, n) in zip(good, patterns)) + 1) / (total + 2)
            adds: dict[str, dict[int, float]] = {}
            for i, rule in enumerate(rules):
                cast = {v: [0.1 + trust * total * part for part in parts] for v, parts in EXPECTED.items()}
                for p, (votes, n) in zip(good, patterns):
                    cast[votes[i]][0] += p * n
                    cast[votes[i]][1] += (1 - p) * n
                of_good, of_bad = (sum(c[k] for c in cast.values()) for k in (0, 1))
                adds[rule] = {v: math.log(g / of_good) - math.log(b / of_bad) for v, (g, b) in cast.items()}
            model = cls(math.log(share / (1 - share)), adds)
            new = [model.of_votes(votes) for votes, _ in patterns]
            if max((abs(a - b) for a, b in zip(good, new)), default=0) < 1e-9:
                break
            good = new
        return model

    def of_votes(self, votes: tuple[int, ...]) -> float:
        odds = self.base + sum(add[v] for add, v in zip(self.adds.values(), votes))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))

    def probability(self) -> Column:
        """Probability that a text is good, from columns of votes named as the rules."""
        parts = [F.when(F.col(r) == 1, a[1]).when(F.col(r) == -1, a[-1]).otherwise(a[0]) for r, a in self.adds.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, parts, F.lit(self.base))))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", settled: Column | None = None) -> DataFrame:
    """One row per document: its id, its measures, ``quality`` (probability) and ``good`` (at least a half).

    ``settled`` is a condition on the measures for texts that are rejected anyway.  They get a probability
    too, but how far votes can be trusted is estimated from the others, about which the votes decide.

    A null text counts as empty; without words most rules abstain.  Other columns are ignored; equal
    rows get equal results; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(F.col(id_col), text.alias("_text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    counted = words.select(F.col(id_col), *[c.alias(name) for name, c in measures(F.col("_text")).items()]).checkpoint()
    voted = counted.select("*", *[vote(r).alias(r) for r in RULES])
    open_texts = voted if settled is None else voted.filter(~settled)
    patterns = open_texts.groupBy(*RULES).count().collect()  # at most three to the number of rules
    model = VoteModel.estimate([(tuple(row[:-1]), row[-1]) for row in patterns], list(RULES))
    return voted.withColumn("quality", model.probability()).withColumn("good", F.col("quality") >= 0.5).drop(*RULES)
