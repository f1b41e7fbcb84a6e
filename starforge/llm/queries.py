"""Runnable text jobs: each takes a Spark session and a folder of source tables.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``benchmark.parquet`` (item_id, text), ``labels.parquet`` (doc_id, quality,
toxic) and ``embeddings.parquet`` (vec_id, embedding). Every job reads its whole table and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    collocations,
    decontamination,
    language_id,
    license_scan,
    ngram_join,
    packing,
    passages,
    perplexity,
    personal_data,
    quality_rules,
    simhash,
    token_files,
    whitening,
)
from starforge.session import work_dir
from starforge.sources.io import read_tables, source_path


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_tables(spark, source_path(data_dir, "documents")).select(*columns)


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    measured = quality_rules.measure(documents(spark, data_dir, "doc_id", "text", "lang")).drop("text")
    return quality_rules.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "word_distance")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, digest and list of the personal data spans of every document."""
    found = personal_data.add_personal_spans(documents(spark, data_dir, "doc_id", "text"))
    ranks = F.transform("form_spans", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(personal_data.FORMS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("form_spans")), 256).alias("base_sha256"),
                        personal_data.listed(F.col("personal_spans")).alias("spans"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names, by exact phrases and by known notices."""
    found = license_scan.scan_licenses(documents(spark, data_dir, "doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = decontamination.find_benchmark_text(
        documents(spark, data_dir, "doc_id", "text"), read_tables(spark, source_path(data_dir, "benchmark")))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"), "near_items")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    folder = work_dir(spark, "token_files", uuid.uuid4().hex)
    token_files.write_tokens(documents(spark, data_dir, "doc_id", "text"), folder, definition)
    return token_files.read_tokens(spark, folder)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out quarter of them."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 4
    model = language_id.train_language_model(docs.filter(fold != 2))
    return language_id.predict_language(docs.select("doc_id", (fold == 2).alias("held_out"), "text"), model)


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document, and its number of links to different texts."""
    docs = documents(spark, data_dir, "doc_id", "text")
    return ngram_join.add_similar_classes(docs).select("doc_id", "class_id", "n_links")


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in sequences of 2,048 words that hold no two copies or near copies."""
    docs = documents(spark, data_dir, "doc_id", "text", "source").withColumn(
        "n_words", F.size(quality_rules.words(F.col("text"))).cast("long"))
    # Copies meet when classes are named; dealing them out again lets each find other company.
    docs = ngram_join.add_similar_classes(docs).select("doc_id", "source", "n_words", "class_id").repartition("doc_id")
    return packing.pack_documents(docs, "n_words", "source", "class_id")


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good and not toxic, and its signs of toxic text."""
    labels = read_tables(spark, source_path(data_dir, "labels"))
    return perplexity.classify_quality(documents(spark, data_dir, "doc_id", "text", "lang"),
                                       labels.filter("quality = 1 AND toxic = 0"), labels.filter("toxic = 1"))


def find_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that each document shares with another."""
    return passages.shared_passages(documents(spark, data_dir, "doc_id", "text"))


def group_near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and its group of documents with near ones."""
    found = simhash.add_near_groups(simhash.add_fingerprints(documents(spark, data_dir, "doc_id", "text")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 leading phrases of each language, with the counts they are ranked by."""
    found = collocations.leading_collocations(documents(spark, data_dir, "text", "lang"))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of every embedding in each of the four leading components, scaled to variance one."""
    vectors = read_tables(spark, source_path(data_dir, "embeddings")).select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    found = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    n, shares, error = (model.n, model.values / (model.trace or 1), model.identity_error) if model else (0, [], None)
    explained = F.array(*[F.lit(float(s)) for s in shares]).cast("array<double>")
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                        "whitened", F.get(explained, F.col("place")).alias("explained"),
                        F.lit(error).cast("double").alias("identity_error"))
