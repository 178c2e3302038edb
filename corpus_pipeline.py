"""Clean and mix a document collection for training a language model.

Five stages, each over all that the one before it kept: language identification, exact
deduplication, near-duplicate removal, benchmark decontamination, and mixing of the sources to
their target weights.  Every stage takes (spark, docs, folder) and returns documents with the
columns they came with; ``run`` saves each stage's result as Parquet before the next one reads it,
and deletes what the stage itself had saved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from distsim.llm import decontaminate, exact_dedup, language_id, near_dedup, source_mix
from distsim.session import SavedStages, temporary_stages


def _packed(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns in one, so that their names can't clash with those that an operator adds."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc"), "text")


def _unpacked(packed: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    return packed.select(*(
        changed.get(c, F.col("text") if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns
    ))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without any letter, and label those whose ``lang`` is missing.

    The network learns from the labelled texts; if there are none, ``lang`` stays null.
    """
    network = language_id.fit_languages(docs)
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    if network is None:
        return written
    found = language_id.identify_languages(_packed(written), network)
    return _unpacked(found, docs, lang=F.coalesce("doc.lang", "lang_pred"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each text, the one with the largest doc_id."""
    return exact_dedup.drop_copies(docs, keep="largest")


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    found = decontaminate.find_benchmark(_packed(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _unpacked(found.where("not benchmark.contaminated"), docs)


def source_mix_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target weight."""
    return source_mix.repeat_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", exact_copies),
    ("near-duplicate removal", near_copies),
    ("benchmark decontamination", benchmark_passages),
    ("source mixing", source_mix_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    saved = SavedStages(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        with temporary_stages():
            docs = saved.save(f"stage{number}", stage(spark, docs, folder))
        if number:
            saved.discard(f"stage{number - 1}")
    return docs
