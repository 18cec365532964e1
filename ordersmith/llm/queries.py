"""Ready-made corpus jobs: each takes ``(spark, tables_dir)`` and works on whole tables.

``tables_dir`` holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding, label) as ``<name>.parquet``.  Models learn only from documents outside the held-out part, which is fixed by a
checksum of the document's id, so their results can be judged on the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm import personal_data, winnowing
from ordersmith.llm.bpe import Tokenizer, read_ranks
from ordersmith.llm.hard_negatives import mine_negatives
from ordersmith.llm.langid import Profiles
from ordersmith.llm.mixing import mix
from ordersmith.llm.pieces import Pieces
from ordersmith.llm.quality_model import QualityModel, labelled_sample
from ordersmith.llm.quality_rules import judge
from ordersmith.llm.repeated_text import remove_repeats
from ordersmith.llm.sequence_shards import read_sequences, short_ids, write_sequences
from ordersmith.llm.simhash import near_duplicates
from ordersmith.llm.token_alignment import align_tokenizers
from ordersmith.session import new_work_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def _id_checksum(parts: int) -> Column:
    """The document's part, from 0, by a checksum of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur again anywhere."""
    return remove_repeats(documents(spark, tables_dir), length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labelled ones; a fifth of the ids is held out."""
    docs = documents(spark, tables_dir).select("doc_id", "text", (_id_checksum(5) == 0).alias("held_out"))
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    model = QualityModel.learn(labelled_sample(docs.filter("not held_out"), labels))
    scored = docs.select("doc_id", "held_out", model.of("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from labelled ones; a third of the ids is held out."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang", (_id_checksum(3) == 1).alias("held_out"))
    found = Profiles.learn(docs.filter("not held_out")).of("text")
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, tables_dir), shingle=4, max_bits=4).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix in which sources have set shares of all words."""
    columns = ["doc_id", "size", "source_size", "target", "taken", "copies"]
    return mix(documents(spark, tables_dir).select("doc_id", "text", "source"), weights=(1, 2, 3), most=3).select(columns)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    codec = Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = documents(spark, tables_dir).select("doc_id", codec.encode("text").alias("ids"))
    return encoded.withColumn("decoded", codec.decode("ids")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as shards in training order, and list the sequences read back.

    Ids are 16 bits wide, and the first id that the vocabulary leaves free ends a document.
    """
    path, length = new_work_dir(spark, "sequences"), 1024
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encode, count = short_ids(spark, tokens)
    docs = documents(spark, tables_dir).select("doc_id", encode("text").alias("ids"), count("text").alias("n_ids"))
    write_sequences(docs, path, length, end=len(tokens).to_bytes(2, "little"), key=1, per_shard=16_384, count_col="n_ids")
    return read_sequences(spark, path, length, width=2).select("place", "doc_id", F.sha2("ids", 256).alias("ids_sha256"))


def passage_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowed fingerprint of every document, and how it compares with an edited copy and with the next document.

    The edited copy ends in the beginning of the next document, in place of its own last third.
    """
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, tables_dir).select("doc_id", text.alias("text"), F.xxhash64(text).alias("tie"))
    third = F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - third), F.left("next.text", third))
    marks = {"marks": winnowing.fingerprint(F.col("text"))}
    pairs = winnowing.with_next(docs, "doc_id", "tie", "next", marks).select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        "marks",
        F.col("next.marks").alias("next_marks"),
        edited.alias("edited"),
    )
    return pairs.withColumn("edited_marks", winnowing.fingerprint(F.col("edited"))).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        winnowing.as_text(F.col("marks")).alias("fingerprint"),
        winnowing.as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        winnowing.likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        winnowing.likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether it is long and varied enough and its rules' votes find it good."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(documents(spark, tables_dir), settled=failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "quality",
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the certain kinds, their digest, and all spans."""
    found = documents(spark, tables_dir).select("doc_id", personal_data.find(F.col("text")).alias("found"))
    certain = F.filter("found", lambda s: s["kind"].isin(personal_data.CERTAIN))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.CERTAIN],
        F.sha2(personal_data.as_text(certain).cast("binary"), 256).alias("base_sha256"),
        personal_data.as_text(F.col("found")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, of the places of its pieces and of the text they decode to."""
    pieces = Pieces(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = documents(spark, tables_dir).select("doc_id", pieces.encode("text").alias("found")).select("doc_id", "found.*")

    def digest(numbers: str) -> Column:
        return F.sha2(F.array_join(F.col(numbers).cast("array<string>"), ","), 256)

    return encoded.withColumn("decoded", pieces.decode("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        digest("cuts").alias("cuts_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's byte-level BPE tokens line up with its SentencePiece tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    ranks, model = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return align_tokenizers(documents(spark, tables_dir), ranks, model)


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    A seventh of the labels are moved on by one, so that some neighbours disagree.  Components are taken
    as whole 256ths, which makes scores exact; vectors with a missing or infinite component are left out.
    """
    rows = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.filter(usable).select(
        F.col("vec_id").alias("id"), moved.alias("label"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector")
    )
    return mine_negatives(vectors, is_anchor=F.col("id") % 100 == 0)
