"""Ready-made runs of the corpus operators over a folder of tables.

Each function takes the session and the folder, applies one operator with its usual settings to
a whole table, and returns one row per document or page with the columns a report needs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from distsim.llm import (
    archives,
    class_model,
    decontaminate,
    exact_dedup,
    filter_audit,
    language_id,
    line_templates,
    near_dedup,
    pseudonyms,
    secrets,
    source_divergence,
    source_mix,
)
from distsim.session import fresh_output_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """A stable share of the documents that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every text is under a class-based model that learnt from six sevenths of them."""
    docs = _table(spark, folder, "documents")
    return class_model.score_texts(docs.select("doc_id", "text", _held_out(7, 2).alias("held_out")))


def texts_without_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Every text without the lines whose template recurs in other documents."""
    return line_templates.drop_templates(_table(spark, folder, "documents").select("doc_id", "text"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts; of each, the row with the largest doc_id stays."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"), keep="largest")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, from a network that has not seen the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    network = language_id.fit_languages(docs.where(~_held_out(5, 0)))
    found = language_id.identify_languages(docs.select("doc_id", "text"), network)
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = secrets.scan_secrets(docs, vocabulary)
    return found.select("doc_id", *(f"secrets.{c}" for c in ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 80% of their two-word shingles."""
    return near_dedup.find_near_copies(_table(spark, folder, "documents"), width=2, percent=80)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, index what the archives hold, and return the index's entries."""
    target = fresh_output_dir(spark, "page_archives")
    archives.write_archives(_table(spark, folder, "pages"), f"{target}/archives")
    archives.write_index(archives.read_archives(spark, f"{target}/archives"), f"{target}/index")
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "archive", "offset", "length")
    return archives.read_index(spark, f"{target}/index").select(*columns)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every text repeats passages of the benchmark."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(docs, _table(spark, folder, "benchmark"))
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans")
    return found.select("doc_id", *(f"benchmark.{c}" for c in columns))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes every document, so that sources meet their target weights."""
    mixed = source_mix.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def pseudonymous_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every text with keyed pseudonyms for personal numbers and dates.

    The key comes from the session setting ``spark.distsim.pseudonymKey``; without one, each
    run draws its own, so that its pseudonyms are linked but nobody can turn them back.
    """
    key = spark.conf.get("spark.distsim.pseudonymKey", None) or uuid.uuid4().hex
    return pseudonyms.pseudonymise(_table(spark, folder, "documents").select("doc_id", "text"), key)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every source, in every order."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set them apart."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))
