"""SentencePiece ids, places of pieces, and alignment of two tokenizers, against the library and plain loops."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from ordersmith.llm import queries
from ordersmith.llm.batches import LIMIT
from ordersmith.llm.pieces import Normaliser, PieceCodec, Pieces
from ordersmith.llm.token_alignment import Aligner, align_tokenizers, overlaps
from ordersmith.llm.bpe import read_ranks
from tests.llm.rows import TEXTS, documents, save

PARTS = ["a", "the", " ", "  ", "\n", "\t", "\x00", "é", "é", "字", "\U0001f600", "▁", "<s>", "<0x41>", "ﬁ", "　", "​"]
RANKS, MODEL = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(MODEL, "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    return save(documents(spark), tmp_path_factory.mktemp("tables"))


def some_texts(n: int, most: int = 12) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, most))) for _ in range(n)]


def test_ids_and_places_equal_the_library(model):
    own, other = PieceCodec(model), SentencePieceProcessor(model_proto=model)
    for text in some_texts(3000):
        ids, cuts = own.encode(text)
        expected = other.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in expected], repr(text)
        assert [*zip(cuts[:-1].tolist(), cuts[1:].tolist())] == [(p.begin, p.end) for p in expected], repr(text)
        assert own.decode(ids.tolist()) == other.decode(ids.tolist()), repr(text)


def test_broken_bytes_decode_as_in_the_library(model):
    own, other, rng = PieceCodec(model), SentencePieceProcessor(model_proto=model), random.Random(1)
    some = [3 + b for b in (0x41, 0xE2, 0x82, 0xAC, 0x20, 0xED, 0xA0, 0xF0, 0x9F)] + [261, 300]
    for _ in range(3000):
        ids = rng.choices(some, k=rng.randint(0, 6))
        assert own.decode(ids) == other.decode(ids), ids


@pytest.mark.parametrize("rule", ["nfkc_cf", "identity"])
@pytest.mark.parametrize("squeeze", [False, True])
def test_normalised_text_and_its_source_equal_the_library(rule, squeeze):
    """Character maps with many thousand sequences, of which the longest that fits must win."""
    other = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=squeeze)
    own = Normaliser(ModelProto.FromString(other.serialized_model_proto()).normalizer_spec)
    rng = random.Random(3)
    for _ in range(1000):
        text = "".join(rng.choices([*PARTS, "Å", "ｶﾞ", "½", "각", "ẞ", "\xad"], k=rng.randint(0, 8)))
        found, source = own(text)
        assert (found, source.tolist()) == other.normalize(text, with_offsets=True), repr(text)


def test_round_trip_of_odd_rows(spark, made_up, model):
    other = SentencePieceProcessor(model_proto=model)
    rows = queries.piece_round_trip(spark, made_up).collect()
    expected = Counter()
    for r in documents(spark).collect():
        ids = other.encode(r["text"] or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), other.decode(ids))]
        expected[r["doc_id"], len(ids), *digests] += 1
    assert Counter(tuple(r)[:4] for r in rows) == expected


def test_a_very_long_text_comes_back(spark):
    # The text is far longer than a batch may be, and part of it is one run of spaces.
    text = "Über den Fluss, said Ada. " * 40_000 + " " * 300_000 + "end"
    pieces = Pieces(spark, MODEL)
    assert spark.conf.get(LIMIT)
    row = spark.createDataFrame([(text,)], "text string").select(pieces.encode("text").alias("f"))
    found = row.select(pieces.decode("f.ids").alias("text"), F.element_at("f.cuts", -1).alias("end")).first()
    assert found["text"] == text and found["end"] == len(text.encode())


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Measures of each text by comparing every A token with every B token."""
    a, b = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json")), SentencePieceProcessor(model_file=MODEL)
    a.encode_special_tokens = True
    ranks, rows, counts = read_ranks(RANKS), [], Counter()
    for text in texts:
        ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
        data = [[ranks[i] for i in ids[0]], []]
        for i in ids[1]:
            piece = b.id_to_piece(i)
            data[1].append(bytes([int(piece[1:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode())
        if not text or b"".join(data[1]) != (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        spans = [[(sum(map(len, d[:i])), sum(map(len, d[: i + 1]))) for i in range(len(d))] for d in data]
        links = [(i, j) for i, (s, e) in zip(ids[0], spans[0]) for j, (t, f) in zip(ids[1], spans[1]) if s < f and t < e]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, begin = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(x, y) if begin <= s and e <= cut) for x, y in zip(ids, spans)))
            begin = cut
        rows.append((*ids, groups, links))
        counts.update(links)
    best: dict[int, int] = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [
        (len(i), len(j), len(g), len(k), sum(counts[x] == best[x[1]] for x in k), sum(counts[x] for x in k),
         hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for i, j, g, k in rows
    ]


@pytest.mark.parametrize("most_shared", [2**19, 30, 0])
def test_alignment_equals_all_pairs(spark, most_shared):
    """Few or no counts are sent to all tasks, so that most or all links need the join."""
    texts = [t for t in TEXTS if t != "x" * 5000] + some_texts(150, 30)
    rows = [(None if i == 3 else i // 2, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(5)
    found = align_tokenizers(docs, RANKS, MODEL, most_shared=most_shared).collect()
    expected = Counter((i, *r) for (i, _, _), r in zip(rows, plain_alignment(texts)))
    assert Counter(map(tuple, found)) == expected


def test_alignment_of_long_white_space_and_of_nothing(spark, model):
    aligner = Aligner(read_ranks(RANKS), model)
    found = aligner.align(["a" + " " * 1_000_000 + "b", None])
    assert found["n_groups"][0] > 1 and found["n_a"][1] == 0
    assert aligner.align([])["pairs"] == []
    assert align_tokenizers(documents(spark).limit(0), RANKS, MODEL).count() == 0


def test_overlaps_of_crossing_tokens():
    """A: ab cde f, B: a bcd ef - no cut in common but the last."""
    groups_a, groups_b, a, b = overlaps(np.array([2, 5, 6]), np.array([1, 4, 6]))
    assert groups_a.tolist() == groups_b.tolist() == [0, 0, 0]
    assert [*zip(a.tolist(), b.tolist())] == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2)]
