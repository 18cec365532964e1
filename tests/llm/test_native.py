"""The column-expression operators against plain Python versions of the same definitions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordersmith.llm import personal_data, quality_rules, queries, winnowing
from tests.llm.rows import documents, save

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["made_up", "odd"])
def tables(request, spark, tmp_path_factory, data_root):
    if request.param == "odd":
        return f"{data_root}/odd"
    return save(documents(spark), tmp_path_factory.mktemp("tables"))


def texts(spark, tables):
    return [(r[0], r[1] or "") for r in queries.documents(spark, tables).select("doc_id", "text").collect()]


def repeated(words: list[str]) -> int:
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)})


def test_rule_measures(spark, tables):
    expected = []
    for doc_id, text in texts(spark, tables):
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        repeats = repeated(words)
        failed = len(words) < 50 or 100 * repeats > 50 * len(words)
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        expected.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeats, failed))
    found = queries.rule_verdicts(spark, tables).drop("kept", "quality").collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def base_spans(text: str) -> list[str]:
    """Spans of the certain kinds, by the plain patterns."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, right) in kinds.items() for m in re.finditer(p, text) if right(m[0])]


def test_personal_data(spark, tables):
    expected = []
    for doc_id, text in texts(spark, tables):
        spans = base_spans(text)
        counts = [sum(s.startswith(k) for s in spans) for k in ("email", "ip", "card", "phone")]
        expected.append((doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()))
    found = queries.personal_data_spans(spark, tables).drop("spans").collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def test_uncertain_kinds_need_a_checksum_or_context(spark):
    rows = documents(spark).filter("text like '%phone%' or text like 'IBAN%'").orderBy("doc_id")
    found = [[s["kind"] for s in r[0]] for r in rows.select(personal_data.find(F.col("text"))).collect()]
    assert found == [["phone", "local_phone"], ["iban"]]


def test_words_on_both_sides_speak_for_a_local_phone_number(spark):
    """Numbers made up for the test."""
    a, b, c = "555-010-1234", "555-010-5678", "(555) 010-9999"
    cases = {
        f"Phone: {a} or {b}": [a, b],
        f"Phone: {a}, {b}, {c}": [a, b, c],
        f"{a} (mobile)": [a],
        f"{a}, {b}: call either": [a, b],
        f"ref {a}, phone {b}": [b],
        f"Phone {a}, invoice no. {b}": [a],
        f"{a} and {b}": [],
        f"phone {'x' * 40} {a} {'x' * 40} phone": [],
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    found = {r[0]: [r[0][s["start"] : s["end"]] for s in r[1]] for r in rows.select("text", personal_data.find(F.col("text"))).collect()}
    assert found == cases


def test_account_numbers_end_where_their_country_says(spark):
    """The account numbers are the well-known examples of their countries."""
    es, at, de, no = "ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"
    cases = {
        f"{es} BIC ABCDESMM": [es],
        f"{at} EUR 100": [at],
        f"{de} {es} {no} EUR": [de, es, no],
        f"{es}7 or {at}X": [],
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    found = {r[0]: [r[0][s["start"] : s["end"]] for s in r[1]] for r in rows.select("text", personal_data.spans(F.col("text"), "iban")).collect()}
    assert found == cases


def test_masking(spark):
    text = "Call +1 (555) 010-9999 or a@b.cd now"
    row = spark.createDataFrame([(text,), ("nothing",), (None,)], "text string")
    masked = personal_data.masked(F.col("text"), personal_data.find(F.col("text")))
    assert [r[0] for r in row.select(masked).collect()] == ["Call <phone> or <email> now", "nothing", None]


def chosen(hashes: list[int], window: int) -> set[int]:
    """Positions of the rightmost smallest hash of each window."""
    if not hashes:
        return set()
    out = set()
    for i in range(max(1, len(hashes) - window + 1)):
        part = hashes[i : i + window]
        out.add(i + max(k for k, h in enumerate(part) if h == min(part)))
    return out


def test_winnowing_chooses_the_rightmost_minimum_of_each_window(spark, tables):
    """Compared with choosing from all hashes, which a window of one returns."""
    docs = queries.documents(spark, tables)
    rows = docs.select(winnowing.fingerprint(F.col("text"), 3, 1), winnowing.fingerprint(F.col("text"), 3, 8)).collect()
    for every, kept in rows:
        at = chosen([h >> 24 for h in every], 8)
        assert set(kept) == {every[i] for i in at}
        assert [winnowing.PLACES - 1 - h % winnowing.PLACES for h in every] == list(range(1, len(every) + 1))


def test_passages_without_spaces_are_found_at_any_offset(spark):
    """Made-up texts: the same 17 characters, the fewest that must match, after 0 to 8 others."""
    shared = "春眠不覺曉處處聞啼鳥夜來風雨聲😀花"
    assert len(shared) == 17
    rows = spark.createDataFrame([(("天地玄黃宇宙洪荒"[:n] + shared + "日月盈昃辰宿列張"[n:]),) for n in range(9)], "text string")
    marks = [{h >> 24 for h in r[0]} for r in rows.select(winnowing.fingerprint(F.col("text"))).collect()]
    assert all(marks[0] & other for other in marks)


def test_pieces(spark):
    row = spark.createDataFrame([("to  eightier\n😀bcdefghi\tninepins",)], "text string")
    (pieces,) = row.select(F.regexp_extract_all("text", F.lit(winnowing.PIECE), F.lit(1))).first()
    assert pieces == ["to", "eightier", "😀bcdefgh", "bcdefghi", "ninepins"]


def test_each_row_has_what_was_derived_for_the_next(spark):
    rows = spark.createDataFrame([(i, "x" * i, i % 3) for i in range(1, 200)], "id long, text string, tie long")
    found = winnowing.with_next(rows, "id", "tie", "next", {"size": F.length("text")}).collect()
    assert sorted((r["id"], r["size"], r["next"]["id"], r["next"]["size"]) for r in found) == [
        (i, i, i - 1 or 199, i - 1 or 199) for i in range(1, 200)
    ]


def test_edited_copies_end_in_the_next_document(spark, tables):
    ordered = sorted(((i, t) for i, t in texts(spark, tables) if i is not None), reverse=True)
    found = {}
    for r in queries.passage_fingerprints(spark, tables).collect():
        found.setdefault(r["doc_id"], []).append(r)
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    ids = Counter(i for i, _ in ordered)
    for (doc_id, text), (next_id, following) in zip(ordered, ordered[1:]):
        if ids[doc_id] == 1 and ids[next_id] == 1:
            third = len(text) // 3
            edited = text[: len(text) - third] + following[:third]
            (row,) = found[doc_id]
            assert row["n_chars"] == len(text)
            assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert sum(map(len, found.values())) == len(texts(spark, tables))


def test_votes_find_the_bad_texts_without_labels():
    """Made-up votes: rule a is nearly always right, b is a coin toss."""
    patterns = [((1, 1), 400), ((1, -1), 400), ((-1, 1), 60), ((-1, -1), 60)]
    model = quality_rules.VoteModel.estimate(patterns, ["a", "b"])
    assert model.of_votes((1, 1)) > 0.5 > model.of_votes((-1, -1))


def test_votes_reject_low_quality_that_is_long_and_varied(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = dict(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").collect())
    passed = [r for r in queries.rule_verdicts(spark, folder).collect() if not r["base_failed"] and r["doc_id"] in labels]
    low, high = ([r["kept"] for r in passed if labels[r["doc_id"]] == quality] for quality in (0, 1))
    assert len(low) > 20 and sum(low) <= 0.1 * len(low)
    assert sum(high) >= 0.99 * len(high)


def test_a_common_harmless_trait_is_not_taken_for_low_quality():
    """Made-up votes: a third of the texts repeat themselves a little, a few have faults that go together."""
    patterns = [((1, 1, 1), 6000), ((1, 1, 0), 3000), ((-1, -1, 1), 250), ((-1, 0, 1), 50), ((-1, -1, 0), 100)]
    model = quality_rules.VoteModel.estimate(patterns, ["symbols", "letters", "repeats"])
    assert [model.of_votes(votes) > 0.5 for votes, _ in patterns] == [True, True, False, False, False]


def test_empty_tables(spark, tmp_path):
    folder = save(documents(spark).limit(0), tmp_path)
    for job in (queries.rule_verdicts, queries.personal_data_spans, queries.passage_fingerprints):
        assert job(spark, folder).count() == 0
