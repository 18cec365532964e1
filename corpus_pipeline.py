"""From raw documents to token ids: the stages a training corpus goes through.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  All but the last keep the columns
of ``documents``, so a stage can be run, stored and inspected on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm import personal_data
from ordersmith.llm.batches import limit_batches
from ordersmith.llm.bpe import encode_documents
from ordersmith.llm.langid import UNKNOWN, Profiles
from ordersmith.llm.mixing import mix
from ordersmith.llm.simhash import near_duplicates
from ordersmith.session import new_work_dir


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the learnt languages; those without letters, or unlike all of them, go.

    A document is unlike a language if it scores less than half of what 99 in 100 documents reach that
    are labelled with it and about as long, as short texts score less.  About 10,000 documents show
    these scores.
    One found in the language of its own label always stays.  If no document has a label, no language
    can be learnt, and all with letters stay.
    """
    limit_batches(spark)
    profiles = Profiles.learn(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))

    size = F.length(F.bin(F.char_length("text")))
    found = docs.select(F.struct("*").alias("doc"), profiles.of("text").alias("found"), size.alias("size"))
    path = new_work_dir(spark, "language-scores")
    found.withColumn("as_labelled", F.coalesce(F.col("doc.lang") == F.col("found.lang"), F.lit(False))).write.parquet(path)
    scored = spark.read.parquet(path)
    least = scored.filter("as_labelled").groupBy(F.col("found.lang").alias("of"), F.col("size").alias("about"))
    least = least.agg((F.percentile_approx("found.score", 0.01) / 2).alias("least"))
    kept = scored.filter((F.col("found.lang") != UNKNOWN) & (F.col("found.score") > 0))
    kept = kept.join(F.broadcast(least), (F.col("found.lang") == F.col("of")) & (F.col("size") == F.col("about")), "left")
    return kept.filter(F.col("as_labelled") | (F.col("found.score") >= F.coalesce("least", F.lit(0.0)))).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id; one without id only if all lack it."""
    limit_batches(spark)
    key = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), F.xxhash64("text"))
    keyed = docs.select(F.struct("*").alias("doc"), "text", key.alias("key"))
    groups = near_duplicates(keyed, shingle=4, max_bits=4, id_col="key")
    first = groups.filter("key = component_id").select("key").distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = docs.select(F.struct("*").alias("doc"), personal_data.find(F.col("text")).alias("found"))
    masked = found.select("doc.*", personal_data.masked(F.col("doc.text"), F.col("found")).alias("masked_text"))
    return masked.withColumns({"text": F.col("masked_text"), "n_chars": F.char_length("masked_text").cast("long")}).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's share of all words asks for."""
    copies = mix(docs.select(F.struct("*").alias("doc"), "doc_id", "text", "source")).filter("copies > 0")
    return copies.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    limit_batches(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(docs, ranks).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("language", with_language),
    ("near_duplicates", one_of_each_group),
    ("personal_data", without_personal_data),
    ("mix", mixed),
    ("token_ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored in the shared folder for the next."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
