"""Sketches stay close to exact counts, and lookups in stored counts read few row groups."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from distsim.operators import sketches
from distsim.plans import queries
from distsim.sources import sinks


def test_distinct_features_are_within_five_percent(spark, small_tables):
    cells = queries.count_lexeme_feature(spark, small_tables)
    exact = {r.lexeme: r.n for r in cells.groupBy("lexeme").agg(F.count("*").alias("n")).collect()}
    found = {r.lexeme: r.n_features_est for r in queries.approx_distinct_features_per_lexeme(spark, small_tables).collect()}
    assert found.keys() == exact.keys()
    close = sum(abs(found[lexeme] - n) <= 0.05 * n for lexeme, n in exact.items())
    assert close >= 0.95 * len(exact)


def test_shards_share_features_and_may_repeat(spark):
    arcs = spark.range(30000).select(
        (F.col("id") % 3).cast("string").alias("shard"), F.lit("w").alias("lexeme"), (F.col("id") % 20000).cast("string").alias("feature"))
    saved = sketches.feature_sketches(arcs)
    assert saved.count() == 3
    once, twice = (sketches.approx_distinct_features_per_lexeme(s).first().n_features_est for s in (saved, saved.union(saved)))
    assert once == twice and abs(once - 20000) < 1000
    assert sketches.approx_distinct_features_per_lexeme(saved.where("false")).count() == 0


def test_one_lexeme_lies_in_few_row_groups(spark):
    # Every third row has the same lexeme.
    rows = spark.range(200000).select(
        F.when(F.col("id") % 3 == 0, F.lit("the")).otherwise(F.sha1(F.col("id").cast("string"))).alias("lexeme"),
        F.sha1((-F.col("id")).cast("string")).alias("feature"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/counts"
    stored = sinks.persist_stage(rows, path, sort_by=["lexeme", "feature"], row_group_bytes=1 << 18)
    assert stored.count() == 200000 and stored.exceptAll(rows).isEmpty()
    ranges = []
    for file in glob.glob(os.path.join(path, "*.parquet")):
        meta = pq.ParquetFile(file).metadata
        ranges += [meta.row_group(g).column(0).statistics for g in range(meta.num_row_groups)]
    word = stored.where("lexeme != 'the'").first().lexeme
    assert len(ranges) >= 20
    assert sum(r.min <= word <= r.max for r in ranges) <= 2
