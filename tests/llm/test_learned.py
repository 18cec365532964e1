"""Operators with Python inside: exact round trips, brute-force versions and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ordersmith.llm import bpe, mixing, queries, sequence_shards, simhash
from ordersmith.llm.components import components
from ordersmith.llm.langid import UNKNOWN, Profiles
from ordersmith.llm.mixing import mix, targets
from ordersmith.llm.quality_model import QualityModel
from tests.llm.rows import TEXTS, documents, save


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    return save(documents(spark), tmp_path_factory.mktemp("tables"))


def test_token_ids_equal_the_reference_encoder(spark, made_up):
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    expected = {}
    for text in TEXTS:
        ids = np.array(other.encode_ordinary(text or ""), "<u4").tobytes()
        expected[hashlib.sha256((text or "").encode()).hexdigest()] = (len(ids) // 4, hashlib.sha256(ids).hexdigest())
    rows = queries.token_round_trip(spark, made_up).filter("doc_id is not null").collect()
    assert len(rows) == len(TEXTS) + 1
    assert all(expected[r["decoded_sha256"]] == (r["n_tokens"], r["ids_sha256"]) for r in rows)


def test_token_ids_of_odd_spacing():
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    own, rng = bpe.Codec(tokens), random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choices(["a", "the", " ", "  ", "\n", "\t", "'s", "é", "9", "!", " ", "字"], k=rng.randint(0, 12)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == other.encode_ordinary(text), repr(text)


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_those_of_all_pairs(spark, made_up):
    rows = [(r[0], plain_fingerprint(r[1])) for r in queries.documents(spark, made_up).select("doc_id", "text").collect()]
    expected = Counter()
    for doc_id, code in rows:
        reached, todo = set(), {code}
        while todo:
            at = todo.pop()
            reached.add(at)
            todo |= {c for _, c in rows if (c ^ at).bit_count() <= 4} - reached
        expected[doc_id, f"{code:016x}", min(i for i, c in rows if c in reached and i is not None) if any(i is not None and c in reached for i, c in rows) else None] += 1
    assert Counter(map(tuple, queries.near_duplicate_groups(spark, made_up).collect())) == expected


@pytest.mark.parametrize("most", [simhash.MOST, 300])
def test_fingerprint_links_connect_what_all_pairs_connect(spark, most):
    """Made-up codes: two large clusters whose members are few bits apart, and codes at random."""
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(2)]
    codes = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(900)}
    codes = sorted(codes | {rng.getrandbits(64) for _ in range(600)})
    array, root = np.array(codes, np.uint64), {c: c for c in codes}
    seen: set[int] = set()
    for code in codes:
        todo = [] if code in seen else [code]
        while todo:
            at = todo.pop()
            near = {int(x) for x in array[np.bitwise_count(array ^ np.uint64(at)) <= 4]} - seen
            seen |= near
            todo += near
            root.update(dict.fromkeys(near, code))
    signed = lambda c: c - 2**64 if c >= 2**63 else c
    frame = spark.createDataFrame([(signed(c),) for c in codes], "code long")
    found = {r["node"]: r["root"] for r in components(simhash.fingerprint_links(frame, 4, most)).collect()}
    groups: dict[int, set[int]] = {}
    for c in codes:
        groups.setdefault(found.get(signed(c), signed(c)), set()).add(root[c])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(root.values()))


def test_sequences_hold_all_documents_once(spark, made_up, tmp_path):
    """Byte-wide ids, so that the texts can be read off the records; 255 ends a text."""
    docs = queries.documents(spark, made_up).select("doc_id", F.col("text").cast("binary").alias("ids"))
    total = sequence_shards.write_sequences(docs, str(tmp_path / "shards"), 100, b"\xff", key=3, per_shard=16)
    rows = sequence_shards.read_sequences(spark, str(tmp_path / "shards"), 100, 1).collect()
    assert sorted(r["place"] for r in rows) == list(range(total))
    order = sequence_shards.places(np.arange(total), total, 3).tolist()
    ids = {r["place"]: bytes(r["ids"]) for r in rows}
    texts = Counter(b"".join(ids[p] for p in order).split(b"\xff"))
    expected = Counter((t or "").encode() for t in [*TEXTS, TEXTS[-1], "no id here"])
    assert +(texts - expected) == Counter({b"": texts[b""] - expected[b""]}) and not expected - texts


def test_training_order_covers_the_table(spark, made_up):
    places = sorted(r["place"] for r in queries.training_order(spark, made_up).collect())
    assert places == list(range(len(places))) and places


@pytest.mark.parametrize("total", [1, 2, 5, 1000, 4097])
def test_places_are_a_permutation(total):
    first = sequence_shards.places(np.arange(total), total, 1)
    assert sorted(first.tolist()) == list(range(total))
    assert total < 100 or (first != sequence_shards.places(np.arange(total), total, 2)).any()


def test_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 1000), ("c", 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in targets(sizes).collect()}
    # b stops at 30, a at 300; the rest goes to the source without a name.
    assert found == {"a": 300.0, "b": 30.0, "c": 0.0, None: 780.0}


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1.2) * 20)), rng.choice("aaaabc")) for i in range(3000)]
    found = mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == len(rows) and all(0 <= r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"] for r in found)
    for source in "abc":
        own = [r for r in found if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)


def test_mix_is_the_same_however_sources_travel(spark, monkeypatch):
    """Few sources are sent to all tasks, too many are joined by a shuffle."""
    rows = [(i, "w " * (i % 90), "ab"[i % 2] if i % 5 else None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sent = mix(docs)
    assert "Exchange hashpartitioning" not in sent._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(mixing, "SENT_BYTES", 0)
    assert Counter(mix(docs).collect()) == Counter(sent.collect())


def test_a_crowded_shard_is_not_searched_in_one_task():
    """Made-up codes, all within four bits of each other."""
    codes = np.array([1 << a | 1 << b for a in range(64) for b in range(a)], np.uint64)
    assert all(a == b for a, b in simhash.shard_links(codes, 4, most=1000))
    assert len(list(simhash.shard_links(codes, 4))) == len(codes) - 1


def test_odd_rows_and_empty_tables(spark, made_up, tmp_path):
    assert queries.source_mix(spark, made_up).count() == len(TEXTS) + 2
    none = save(documents(spark).limit(0), tmp_path)
    for job in (queries.source_mix, queries.near_duplicate_groups, queries.document_languages, queries.training_order, queries.token_round_trip):
        assert job(spark, none).count() == 0


def test_languages_of_held_out_documents(spark, data_root, made_up):
    folder = f"{data_root}/sf0.01"
    known = dict(queries.documents(spark, folder).select("doc_id", "lang").collect())
    held = [r for r in queries.document_languages(spark, folder).collect() if r["held_out"]]
    assert sum(known[r["doc_id"]] == r["lang_pred"] for r in held) >= 0.95 * len(held)
    by_id = {r["doc_id"]: r["lang_pred"] for r in queries.document_languages(spark, made_up).collect()}
    assert [by_id[i] for i in (10, 20, 30, 60)] == [UNKNOWN, UNKNOWN, UNKNOWN, "en"]
    assert Profiles([], np.empty((0, 0))).identify("text") == (UNKNOWN, 0.0)


def test_documents_unlike_all_learnt_languages_go(spark, data_root):
    docs = queries.documents(spark, f"{data_root}/sf0.01")
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. "
    russian = "Все люди рождаются свободными и равными в своем достоинстве и правах. "
    english = "All human beings are born free and equal in dignity and rights, and the others with them. "
    texts = [(-1, finnish * 9), (-2, russian * 9), (-3, english * 9), (-4, "123 456")]
    more = docs.unionByName(spark.createDataFrame(texts, "doc_id long, text string"), allowMissingColumns=True)
    kept = corpus_pipeline.with_language(spark, more, "")
    assert [r[0] for r in kept.filter("doc_id < 0").select("doc_id").collect()] == [-3]
    assert kept.filter("doc_id >= 0").count() >= 0.99 * docs.count()
    unlabelled = more.filter("doc_id < 0").withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in corpus_pipeline.with_language(spark, unlabelled, "").collect()} == {-1, -2, -3}


def test_copies_of_a_text_do_not_fill_the_sample(spark):
    """Made-up labels: a good text with the least hash of all, copied 2000 times, and 400 bad ones."""
    good = spark.range(2000).select(F.concat(F.lit("The ferry leaves when the tide allows it, said Ada, on day "), "id").alias("text"))
    good = good.orderBy(F.xxhash64("text")).first()[0]
    rows = [(i, good, 1) for i in range(2000)] + [(2000 + i, f"## {i} $$ " * 40, 0) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = QualityModel.learn(frame, most_rows=600)
    scores = {r[0]: r[1] for r in frame.filter("doc_id in (0, 2007)").select("doc_id", model.of("text")).collect()}
    assert scores[0] > 0.5 > scores[2007]


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = dict(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").collect())
    held = [r for r in queries.quality_scores(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    assert sum(labels[r["doc_id"]] == r["predicted"] for r in held) >= 0.9 * len(held)


def test_the_model_finds_an_interaction():
    """Made-up labels that depend on two measures together and on neither alone."""
    x = np.random.default_rng(0).random((3000, 15))
    y = ((x[:, 0] > 0.5) == (x[:, 1] > 0.5)).astype(float)
    model = QualityModel.fit(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    assert QualityModel.fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]
