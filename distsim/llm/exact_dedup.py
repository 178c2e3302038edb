"""Exact deduplication by merging digest runs up a tree.

Each task's rows form a run, aggregated by digest.  Runs then merge in rounds: every round joins
``FAN_IN`` neighbouring runs into one, and each digest keeps the identifier that wins (the
smallest, or the largest if asked).  A text that holds a third of all rows is combined inside its
task first and meets only ``FAN_IN`` partial rows of itself per round.

A digest is verified by the text's byte length and a second, unrelated hash, which belong to the
key at every level; texts that differ in any of the three stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from distsim.session import SavedStages

FAN_IN = 32
RUNS = FAN_IN**2
KEY = ["digest", "n_bytes", "check"]


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("check"),
    )


def merge_runs(rows: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per digest: ``keep_id`` and ``group_size``.

    ``rows`` holds id, digest, n_bytes and check.  Null ids count in the size and lose to any id.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    runs = (
        rows.withColumn("run", F.pmod(F.spark_partition_id(), F.lit(RUNS)))
        .groupBy("run", *KEY)
        .agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    left = RUNS
    while left > 1:
        left //= FAN_IN
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / FAN_IN) if left > 1 else F.lit(0))
            .groupBy("run", *KEY)
            .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    return runs.drop("run")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Null text counts as empty text.  Rows that repeat both id and text count one by one in
    ``group_size`` and share one answer.  A group without any id has keep_id null and is kept.
    Other columns are ignored; an empty table gives an empty result.
    """
    stages = SavedStages(docs.sparkSession, "exact_dedup")
    rows = stages.save("digests", _digests(docs, id_col, text_col))
    copies = stages.save("copies", merge_runs(rows, keep).where("group_size > 1"))
    found = rows.join(copies, KEY, "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` without exact copies: one row of each text, with all its columns.

    Rows that tie on id and text are settled by their place in the saved table, so exactly one stays.
    """
    stages = SavedStages(docs.sparkSession, "exact_dedup")
    numbered = stages.save("documents", docs.select(
        F.monotonically_increasing_id().alias("row_no"), F.struct(*_all(docs)).alias("doc")
    ))
    text = F.col("doc").getField(text_col)
    order = F.struct(F.col("doc").getField(id_col).alias("id"), (-F.col("row_no")).alias("place"))
    if keep == "smallest":
        missing = F.col("doc").getField(id_col).isNull()
        order = F.struct(missing.alias("missing"), F.col("doc").getField(id_col).alias("id"), F.col("row_no").alias("place"))
    rows = stages.save("digests", _digests(numbered.select(order.alias("order"), text.alias("text")), "order", "text"))
    copies = stages.save("copies", merge_runs(rows, keep).where("group_size > 1").select(*KEY, "keep_id"))
    gone = rows.join(copies, KEY).where("id.place != keep_id.place").select(F.abs("id.place").alias("row_no"))
    removed = stages.save("removed", gone)
    stages.discard("digests", "copies")
    return numbered.join(removed, "row_no", "left_anti").select("doc.*")


def _all(docs: DataFrame) -> list[Column]:
    return [docs[f"`{name}`"] for name in docs.columns]
