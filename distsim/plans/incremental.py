"""Merge newly arrived corpus shards into saved contingency counts.

The saved state under ``out_dir`` is:

* ``counts``: the counts, as tables of growing size (:mod:`distsim.plans.count_levels`);
* ``lines/v=<k>``: shard and id of every line that version ``k`` added;
* ``manifest``: one row per version and shard that it merged.

Shards are merged in batches of whole shards in order of first arrival; a batch is a set of
shards (a DataFrame), so neither the shard list nor the lines pass through the driver.

A batch writes its line ids and new counts first and appends its shards to the manifest
last, so a batch that stops halfway leaves no manifest rows and is simply redone.  Lines that an
earlier version added are skipped, so merging a shard twice never counts it twice, while lines that
reached it after its first merge are still added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distsim.operators.counts import surface_cells
from distsim.plans.count_levels import add_counts, current_counts
from distsim.sources.corpus import read_ngram_corpus
from distsim.session import SavedStages, reliable_checkpoint
from distsim.sources.sinks import stage_complete


def arrival_batches(lines: DataFrame, n_batches: int = 4) -> DataFrame:
    """``shard, batch``: each shard's batch number ``0 .. n_batches - 1`` by its first arrival.

    The span from the earliest to the latest first arrival is cut into ``n_batches`` equal time
    windows, so batches follow arrival order and a shard never straddles two batches.  One grouped
    aggregate assigns every shard; only the two ends of the span reach the driver.
    """
    first = lines.groupBy("shard").agg(F.min("arrived_at").alias("first"))
    span = first.agg(F.min("first").alias("lo"), F.max("first").alias("hi")).first()
    if span is None or span["lo"] is None:
        return first.select("shard", F.lit(n_batches - 1).alias("batch"))
    lo, hi = span["lo"].timestamp(), span["hi"].timestamp()
    width = max(hi - lo, 1e-6) / n_batches
    batch = F.least(F.floor((F.unix_micros("first") / 1e6 - F.lit(lo)) / F.lit(width)), F.lit(n_batches - 1))
    return first.select("shard", F.coalesce(batch.cast("int"), F.lit(n_batches - 1)).alias("batch"))


def unmerged_lines(spark: SparkSession, lines: DataFrame, shards: DataFrame, out_dir: str, version: int) -> DataFrame:
    """The lines of ``shards`` that no version up to ``version`` has added.

    Only lines of shards merged before are looked up by their id; those of new shards are all new.
    """
    new_lines = lines.join(shards.select("shard").distinct(), "shard", "left_semi")
    if not version or spark.read.parquet(f"{out_dir}/manifest").join(shards, "shard", "left_semi").isEmpty():
        return new_lines
    # Versions after the latest one belong to merges that stopped halfway.
    merged = spark.read.parquet(f"{out_dir}/lines").filter(F.col("v") <= version).alias("merged")
    known = (F.col("new.shard") == F.col("merged.shard")) & F.col("new.line_id").eqNullSafe(F.col("merged.line_id"))
    return new_lines.alias("new").join(merged, known, "left_anti")


def merge_shard_table(spark: SparkSession, lines: DataFrame, shards: DataFrame, out_dir: str) -> DataFrame:
    """Merge the not yet merged lines of the shards listed in ``shards`` (column ``shard``).

    Returns the latest counts, which are empty while nothing has been merged.  A line is known by its
    shard and ``line_id``; lines that repeat an id within one merge all count, and lines without
    an id count only in the first merge of their shard.
    """
    manifest_path = f"{out_dir}/manifest"
    version = _latest_version(spark, out_dir)
    new_lines = unmerged_lines(spark, lines, shards, out_dir, version)
    new_version = version + 1
    ids_path = f"{out_dir}/lines/v={new_version}"
    new_lines.select("shard", "line_id").write.mode("overwrite").parquet(ids_path)
    todo = spark.read.schema("shard string, line_id bigint").parquet(ids_path).select("shard").distinct()
    if not todo.isEmpty():
        surface = reliable_checkpoint(surface_cells(read_ngram_corpus(new_lines)))
        add_counts(surface, f"{out_dir}/counts", new_version)
        todo.select("shard", F.lit(new_version).alias("version")).write.mode("append").parquet(manifest_path)
        version = new_version
    return current_counts(spark, f"{out_dir}/counts", version)


def merge_shards(spark: SparkSession, lines: DataFrame, shards: list[str], out_dir: str) -> DataFrame:
    """Merge the not yet merged lines of the shards named in ``shards``; return the latest table."""
    return merge_shard_table(spark, lines, spark.createDataFrame([(s,) for s in shards], "shard string"), out_dir)


def _latest_version(spark: SparkSession, out_dir: str) -> int:
    """The newest version in the manifest, or 0."""
    manifest_path = f"{out_dir}/manifest"
    if not stage_complete(spark, manifest_path):
        return 0
    return spark.read.parquet(manifest_path).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]


def merge_shards_in_batches(spark: SparkSession, lines: DataFrame, out_dir: str, n_batches: int = 4) -> DataFrame:
    """Merge every shard of ``lines`` in ``n_batches`` arrival-ordered batches of whole shards.

    The final counts equal a full recount.  The lines are first saved by batch, so that each merge
    reads its own and not the whole corpus.
    """
    stages = SavedStages(spark, "incremental_lines")
    batches = reliable_checkpoint(arrival_batches(lines, n_batches))
    by_batch = stages.save("lines", lines.select("shard", "line_id", "line").join(batches, "shard"), "batch")
    for b in range(n_batches):
        merge_shard_table(spark, by_batch.filter(F.col("batch") == b), batches.filter(F.col("batch") == b), out_dir)
    stages.discard("lines")
    return current_counts(spark, f"{out_dir}/counts", _latest_version(spark, out_dir))
