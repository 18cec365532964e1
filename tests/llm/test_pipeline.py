"""Each stage of the corpus pipeline, and all of them, on made-up documents."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordersmith.llm import bpe, queries
from ordersmith.llm.quality_model import labelled_sample
from tests.llm.rows import LINE, TEXTS, documents, save

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_one_document_of_each_group_stays(spark):
    """Copies and near copies of a text give way to the one with the smallest id; other texts stay."""
    other = "Quite another matter was settled in the town hall, where nobody had thought of the ferry or of Ada. "
    near = (LINE + " ") * 30
    rows = [(5, LINE), (3, LINE), (3, LINE), (9, other), (None, other), (7, near), (8, near + "Good night."), (1, None), (2, "")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, key string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = [r["doc_id"] for r in kept.collect()]
    assert sorted(found)[:2] == [1, 3] and 9 in found and len(found) == len(set(found)) and not {2, 5, 8, None} & set(found)


def test_few_labelled_documents_of_a_length_count_among_many_others(spark):
    """Made-up documents: five lengths with one labelled document each, and one that is half noise."""
    rare = [(10 * i + j, half * 2**i, "en" if j else None) for i in range(2, 7) for j, half in enumerate([LINE + " " + "qzx " * 22, (LINE + " ") * 2])]
    common = spark.range(1000, 31_000).select(F.col("id").alias("doc_id"), F.lit(LINE).alias("text"), F.lit("en").alias("lang"))
    docs = common.union(spark.createDataFrame(rare, "doc_id long, text string, lang string"))
    kept = corpus_pipeline.with_language(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 30_005
    assert {r["doc_id"] for r in kept.filter("doc_id < 1000").collect()} == {i for i, _, lang in rare if lang}


def test_personal_data_is_masked_and_nothing_else(spark):
    docs = documents(spark).withColumn("n_chars", F.lit(-1).cast("long"))
    before = Counter(r["doc_id"] for r in docs.collect())
    after = corpus_pipeline.without_personal_data(spark, docs, "").collect()
    assert Counter(r["doc_id"] for r in after) == before
    texts = {r["doc_id"]: r for r in after}
    assert texts[60]["text"] == LINE and texts[60]["n_chars"] == len(LINE)
    assert "ada.l@example.org" not in texts[120]["text"] and "not to @home" in texts[120]["text"]


def test_mix_repeats_whole_documents(spark):
    docs = spark.createDataFrame([(i, "word " * 50, "ab"[i % 2], i) for i in range(400)], "doc_id long, text string, source string, size int")
    found = corpus_pipeline.mixed(spark, docs, "")
    assert found.columns == docs.columns
    copies = Counter(r["source"] for r in found.collect())
    assert copies["a"] == pytest.approx(133, abs=5) and copies["b"] == pytest.approx(267, abs=5)


def test_token_ids_of_a_stage_decode_to_the_texts(spark):
    codec = bpe.Codec(bpe.read_ranks(RANKS))
    found = corpus_pipeline.encoded(spark, documents(spark), "").collect()
    assert Counter(codec.decode(bytes(r["token_ids"])).decode() for r in found) == Counter(t or "" for t in [*TEXTS, TEXTS[-1], "no id here"])


def test_all_stages_on_odd_rows_and_on_nothing(spark, tmp_path):
    docs = documents(spark).withColumn("n_chars", F.char_length("text").cast("long"))
    result = corpus_pipeline.run(spark, save(docs, tmp_path / "odd"))
    assert result.columns == ["doc_id", "lang", "source", "token_ids"] and result.count() > 0
    assert corpus_pipeline.run(spark, save(docs.limit(0), tmp_path / "none")).count() == 0


def test_long_white_space_is_encoded():
    encode = bpe.LibraryEncoder(bpe.read_ranks(RANKS))
    codec, text = bpe.Codec(encode.tokens), "x" + " " * 1_000_000 + "y"
    assert encode(text) == np.frombuffer(codec.encode(text), "<u4").tolist()


def test_a_sample_of_labelled_documents_is_that_of_all(spark):
    """Repeated rows, rows without label and labels without document."""
    docs = spark.createDataFrame([(i % 300, f"text {i % 300}") for i in range(400)] + [(900, "unlabelled"), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i % 10 else None) for i in range(350)], "doc_id long, quality int")
    whole = docs.join(labels.dropna(), "doc_id").orderBy(F.xxhash64("doc_id", "text"))
    assert Counter(map(tuple, labelled_sample(docs, labels).collect())) == Counter(map(tuple, whole.collect()))
    some = labelled_sample(docs, labels, most_rows=40)
    assert {r[0] for r in some.collect()} == {r[0] for r in whole.limit(40).collect()}


def test_quality_of_an_empty_table_and_of_odd_rows(spark, tmp_path):
    labels = spark.createDataFrame([(10 * i, i % 2) for i in range(1, 20)], "doc_id long, quality int")
    for name, docs in (("odd", documents(spark)), ("none", documents(spark).limit(0))):
        folder = save(docs, tmp_path / name)
        labels.write.parquet(f"{folder}/labels.parquet")
        scores = [r["score"] for r in queries.quality_scores(spark, folder).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
