"""Corpus jobs over a folder of tables: each takes the session and the folder, and reads
``<folder>/documents.parquet`` or the table it names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.config import shared_dir
from carespark.llm import (chat, codes, curve, decontaminate, html, jaccard, language, packing, quality, repeats, rules,
                           spelling, whitening)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats 100-byte strings found earlier in the corpus."""
    return repeats.removal_report(_table(spark, root, "documents"), length=100)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are at least 90% alike."""
    return jaccard.similar_components(_table(spark, root, "documents"), width=3, percent=90)


def _fold(count: int) -> Column:
    """A repeatable fold number per document."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a classifier that never saw the held-out quarter."""
    shared_dir(spark)
    described = quality.describe(_table(spark, root, "documents")).checkpoint()
    labels = _table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_discriminant(described.where(_fold(4) != 2).join(labels, "doc_id"))
    return quality.score_quality(described, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, from samples that leave out a fifth of them."""
    documents = _table(spark, root, "documents")
    model = language.fit_languages(language.sample_languages(documents.where(_fold(5) != 0)))
    return language.identify(documents, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base counts of every document and the verdict of the rules that adapt to its source."""
    return rules.judge_documents(_table(spark, root, "documents"))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json")).drop("ids")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files and report what the files hold."""
    path = f"{shared_dir(spark)}/codes-{uuid.uuid4().hex}"
    codes.write_codes(_table(spark, root, "documents"), path, _vocabulary("word_bpe_49k.json"), end_id=2)
    return codes.read_documents(spark, path)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with replaced words allowed."""
    return decontaminate.find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered as training turns from each participant's side."""
    return chat.rotate_perspectives(_table(spark, root, "conversations"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every web page, laid out as on the page."""
    return html.extract_text(_table(spark, root, "pages"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four strongest whitened components of every embedding, one row each."""
    embeddings = _table(spark, root, "embeddings")
    model = whitening.fit_whitening(embeddings, components=4)
    count, explained, error = (model.count, model.variances / model.total_variance, model.identity_error) if model else (0, [], 0.0)
    shares = F.array(*map(F.lit, map(float, explained))).cast("array<double>")
    return (whitening.whiten(embeddings, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The more common form of every word of the corpus, with some misprints planted."""
    return spelling.group_variants(spelling.count_words(_table(spark, root, "documents"), misprint=199))


def curve_shards(spark: SparkSession, root: str) -> DataFrame:
    """Store the corpus in 16 shards along a Hilbert curve and report what each document's place is."""
    documents = _table(spark, root, "documents")
    path = f"{shared_dir(spark)}/shards-{uuid.uuid4().hex}"
    curve.write_shards(documents, path, shards=16)
    text = F.coalesce("text", F.lit(""))
    return curve.read_shards(spark, path, documents.schema).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
