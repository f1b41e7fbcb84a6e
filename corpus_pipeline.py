"""Prepares a corpus for training: drops poor, repeated and leaked text, masks personal data, packs the rest.

Each stage takes the documents that the stage before it kept and returns them with
the same columns; the last one returns their places in training sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import decontamination, ngram_join, packing, personal_data, quality_rules
from starforge.session import work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return quality_rules.judge(quality_rules.measure(docs)).filter("kept").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of copies and near copies."""
    return ngram_join.drop_similar(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    copied = docs.withColumn("searched", F.col("text"))
    found = decontamination.find_benchmark_text(copied, benchmark, text="searched")
    return found.filter(F.size("hits") == 0).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by the names of their kinds."""
    found = personal_data.add_personal_spans(docs)
    text = personal_data.masked(F.col("text"), F.col("personal_spans"))
    return found.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Gives every document its places in training sequences."""
    rows = docs.select("doc_id", "lang", "source", F.xxhash64("text").alias("copies"),
                       F.size(quality_rules.words(F.col("text"))).cast("long").alias("n_words"))
    return packing.pack_documents(rows, "n_words", "source", "copies").drop("copies")


STAGES = [
    ("quality rules", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``; each result is written and read again."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    folder = work_dir(spark, "corpus_pipeline", uuid.uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(i))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
