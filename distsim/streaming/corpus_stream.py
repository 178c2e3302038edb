"""Structured Streaming over arriving corpus lines: running counts and a reject quarantine.

Both jobs use ``foreachBatch`` with a checkpoint.  Each micro-batch writes its result to a folder
named after its batch id, overwriting that folder, so a batch that is replayed after a restart
replaces its own earlier output instead of adding to it: the outputs are exactly-once.

* :func:`run_counts_stream` adds each micro-batch's counts to a store of few summed tables
  (:mod:`distsim.plans.count_levels`) and quarantines the batch's rejects, both from one parse of
  the batch.  The batch id numbers the version that it makes, so a replayed batch makes the same
  version again.  Late and repeated lines count like any other line, however late they arrive.
* :func:`run_quarantine_stream` writes each micro-batch's rejected lines and tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distsim.operators.counts import ingest_cells, ingest_rejects, ingest_surface
from distsim.operators.tokens import corpus_rejects
from distsim.plans.count_levels import add_counts, current_counts
from distsim.session import path_exists, reliable_checkpoint

LINE_SCHEMA = "line_id bigint, shard string, arrived_at timestamp, line string"


def stream_table_in_arrival_order(spark: SparkSession, lines: DataFrame, out_dir: str, windows: int = 4) -> DataFrame:
    """Replay a stored lines table as a stream, oldest arrivals first.

    The rows are landed under ``out_dir/landing`` in ``windows`` equal spans of ``arrived_at``,
    one write per span in time order, and read back with the file stream source one span per
    micro-batch.  Use it to backfill or rehearse a streaming job from a table.
    """
    span = lines.agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi")).first()
    landing = f"{out_dir}/landing"
    files = max(1, spark.sparkContext.defaultParallelism)
    if span["lo"] is None:
        lines.select("line_id", "shard", "arrived_at", "line").write.mode("overwrite").parquet(f"{landing}/empty")
    else:
        lo, hi = span["lo"].timestamp(), span["hi"].timestamp()
        width = max(hi - lo, 1e-6) / windows
        idx = F.least(F.floor((F.unix_micros("arrived_at") / 1e6 - F.lit(lo)) / F.lit(width)), F.lit(windows - 1))
        tagged = lines.select("line_id", "shard", "arrived_at", "line", idx.cast("int").alias("w"))
        for w in range(windows):
            tagged.filter(F.col("w") == w).drop("w").repartition(files).write.mode("overwrite").parquet(
                f"{landing}/w={w:05d}"
            )
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _run(stream: DataFrame, handle_batch, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_counts_stream(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Process every available line of ``stream`` and return the current contingency counts.

    Can be called again on the same ``out_dir`` after a stop; the checkpoint resumes from the
    first unfinished micro-batch and replayed batches overwrite their own outputs.
    """
    counts, quarantine = f"{out_dir}/counts", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One parse of the batch yields both outputs.
        ingest = reliable_checkpoint(ingest_cells(batch.select("line_id", "line")))
        ingest_rejects(ingest).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        add_counts(ingest_surface(ingest), counts, batch_id + 1)

    _run(stream, handle, f"{out_dir}/checkpoint")
    return current_counts(spark, counts)


def run_quarantine_stream(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine the rejects of every available line of ``stream``; return the quarantine table."""
    quarantine = f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        corpus_rejects(batch.select("line_id", "line")).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    _run(stream, handle, f"{out_dir}/checkpoint")
    if not path_exists(spark, quarantine):  # no batch has had any line yet
        return spark.createDataFrame([], "line_id bigint, pos int, reason string, raw string")
    return spark.read.parquet(quarantine).select("line_id", "pos", "reason", "raw")
