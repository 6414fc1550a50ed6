"""Prepare a document corpus for training: five stages, each stored before the next one reads it.

A stage takes the session, the documents and the folder with the other tables, and returns the
documents it keeps with their columns unchanged; the last one returns packed token sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.config import shared_dir
from carespark.llm import decontaminate, jaccard, language, packing, repeats


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages; NULL and letterless texts are in none.

    Without any labelled text there is no model, and every document with a letter stays.
    """
    return language.keep_languages(docs, language.fit_languages(language.sample_languages(docs)))


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that is at least 80% alike in five-word shingles."""
    return jaccard.drop_similar(docs, width=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document has; ``n_chars`` follows the text."""
    cut = repeats.remove_repeats(docs, length=100)
    return cut.withColumn("n_chars", F.length("text").cast("long")).where("text != ''").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into windows of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_similar_documents),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    home = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{home}/{name}")
        docs = spark.read.parquet(f"{home}/{name}")
    return docs
