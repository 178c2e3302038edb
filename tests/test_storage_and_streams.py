"""Sinks round-trip; incremental merges, restarts and streams equal a full recount."""

import math
import os
import tempfile

from conftest import lines_df
from pyspark.sql import functions as F

from distsim.operators.counts import corpus_counts, surface_cells
from distsim.plans import count_levels, incremental, jobs
from distsim.sources import sinks
from distsim.sources.corpus import load_table, read_ngram_corpus
from distsim.streaming import corpus_stream


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _as_map(df):
    return {(r.lexeme, r.feature): (r.count_lf, r.count_l, r.count_f, r.total_l, r.total_f) for r in df.collect()}


def _same(a, b):
    return a.keys() == b.keys() and all(all(abs(x - y) < 1e-6 for x, y in zip(a[k], b[k])) for k in a)


def test_vector_files_round_trip(spark):
    # Made-up words with separators and a NaN, to exercise quoting and escaping.
    rows = [("a,b", 'say "hi"', "true", *([1.25, float("nan"), float("inf"), -0.5] * 6)),
            (" krun", "x%20y", "fal se", *([1e-300, 3.0, -2.5, 0.1] * 6))]
    schema = "word1 string, word2 string, label string, " + ", ".join(f"feature{i} double" for i in range(24))
    vectors = spark.createDataFrame(rows, schema)
    base = _fresh()
    sinks.write_vectors_csv(vectors, os.path.join(base, "csv"))
    sinks.write_vectors_text(vectors, os.path.join(base, "txt"))
    for back in (sinks.read_vectors_csv_file(spark, os.path.join(base, "csv")).withColumnRenamed("class", "label"),
                 sinks.read_vectors_text(spark, os.path.join(base, "txt"))):
        got = sorted(tuple(r[c] for c in vectors.columns) for r in back.collect())
        want = sorted(tuple(r) for r in vectors.collect())
        for g, w in zip(got, want):
            assert g[:3] == w[:3]
            assert all((math.isnan(x) and math.isnan(y)) or x == y for x, y in zip(g[3:], w[3:]))
    text = spark.read.text(os.path.join(base, "txt")).first().value
    assert text.endswith(",") and "\t" in text


def test_incremental_merge_equals_full_count(spark, small_tables):
    lines = load_table(spark, small_tables, "ngram_lines")
    full = _as_map(corpus_counts(read_ngram_corpus(lines)))
    out = _fresh()
    halves = lines.withColumn("shard", F.when(F.col("line_id") % 2 == 0, F.lit("a.txt")).otherwise(F.lit("b.txt")))
    merged = incremental.merge_shards_in_batches(spark, halves, out)
    assert _same(_as_map(merged), full)
    again = incremental.merge_shards(spark, halves, ["a.txt"], out)
    assert _same(_as_map(again), full)


def test_only_lines_of_merged_shards_are_looked_up(spark):
    lines, out = lines_df(spark, ["eat\teat/VB/ROOT/0 food/NN/dobj/1\t3\t1990,3"], with_shard=True), _fresh()
    incremental.merge_shards(spark, lines, ["s.txt"], out)
    lines = lines.union(lines.withColumn("shard", F.lit("new.txt")))
    for shard, looked_up in (("s.txt", True), ("new.txt", False)):
        found = incremental.unmerged_lines(spark, lines, spark.createDataFrame([(shard,)], "shard string"), out, 1)
        assert found.count() == (0 if looked_up else 1)
        assert ("LeftAnti" in found._jdf.queryExecution().analyzed().toString()) == looked_up


def test_late_lines_of_a_merged_shard_count_once(spark):
    # Made-up n-grams; the last two reach their shard after its first merge, one of them a repeated text.
    texts = ["eat\tdog/NN/nsubj/2 eat/VB/ROOT/0\t10", "run\tcat/NN/nsubj/2 run/VB/ROOT/0\t4",
             "eat\tdog/NN/nsubj/2 eat/VB/ROOT/0\t10", "sing\tbird/NN/nsubj/2 sing/VB/ROOT/0\t3"]
    lines = lines_df(spark, texts, with_shard=True)
    out = _fresh()
    first = incremental.merge_shards(spark, lines.filter("line_id < 2"), ["s.txt"], out)
    assert _same(_as_map(first), _as_map(corpus_counts(read_ngram_corpus(lines.filter("line_id < 2")))))
    full = _as_map(corpus_counts(read_ngram_corpus(lines)))
    for _ in range(2):
        assert _same(_as_map(incremental.merge_shards(spark, lines, ["s.txt"], out)), full)
    assert _same(_as_map(incremental.merge_shards(spark, lines, ["other.txt"], out)), full)


def test_new_counts_leave_large_tables_alone(spark):
    # Made-up n-grams, added one by one; the fifth addition is done twice, as after a stop.
    texts = [f"eat\tdog{'s' * (i % 2)}/NN/nsubj/2 eat/VB/ROOT/0\t{i + 1}" for i in range(6)]
    lines, out = lines_df(spark, texts), _fresh()
    for version in (1, 2, 3, 4, 5, 5, 6):
        line = lines.filter(F.col("line_id") == version - 1)
        count_levels.add_counts(surface_cells(read_ngram_corpus(line)), out, version)
    assert sorted(os.listdir(f"{out}/cells")) == ["v1-level0", "v2-level0", "v3-level0", "v4-level0", "v4-level1", "v5-level0", "v6-level0"]
    for version in (3, 6):
        known = corpus_counts(read_ngram_corpus(lines.filter(F.col("line_id") < version)))
        assert _same(_as_map(count_levels.current_counts(spark, out, version)), _as_map(known))


def test_restart_reuses_saved_counts(spark, small_tables):
    lines = load_table(spark, small_tables, "ngram_lines")
    pair_lines = load_table(spark, small_tables, "pair_lines")
    out = _fresh()
    first = jobs.resumable_pipeline(spark, lines, pair_lines, out)
    empty = lines.limit(0)
    resumed = jobs.resumable_pipeline(spark, empty, pair_lines, out)
    a = {(r.word1, r.word2, r.label): r.feature0 for r in first.collect()}
    b = {(r.word1, r.word2, r.label): r.feature0 for r in resumed.collect()}
    assert a == b and len(a) > 0


def test_streams_equal_batch(spark):
    # Made-up arrivals in two time windows, with a late repeated line.
    texts = ["eat\tdog/NN/nsubj/2 eat/VB/ROOT/0 meat/NN/dobj/2\t10", "bad line", "run\tbig/JJ/amod/2 dog/NN/nsubj/3 run/VB/ROOT/0\t4",
             "eat\tdog/NN/nsubj/2 eat/VB/ROOT/0 meat/NN/dobj/2\t10", "dog\tdog/NN/ROOT/0 x/JJ\t3"]
    rows = [(i, "0.txt", f"2026-03-0{1 + i} 00:00:00", t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id bigint, shard string, arrived_at string, line string").withColumn(
        "arrived_at", F.to_timestamp("arrived_at"))
    out = _fresh()
    stream = corpus_stream.stream_table_in_arrival_order(spark, lines, out, windows=3)
    counts = corpus_stream.run_counts_stream(spark, stream, out)
    assert _same(_as_map(counts), _as_map(corpus_counts(read_ngram_corpus(lines))))
    again = corpus_stream.run_counts_stream(spark, corpus_stream.stream_table_in_arrival_order(spark, lines.limit(0), _fresh()), out)
    assert _same(_as_map(again), _as_map(counts))
    out2 = _fresh()
    quarantine = corpus_stream.run_quarantine_stream(spark, corpus_stream.stream_table_in_arrival_order(spark, lines, out2), out2)
    assert sorted((r.line_id, r.reason) for r in quarantine.collect()) == [(1, "too_few_fields"), (4, "bad_token")]


def test_tiny_corpus_counts(spark):
    df = corpus_counts(read_ngram_corpus(lines_df(spark, ["a\tb/NN/x/0 c/NN/y/1\t2"])))
    assert _as_map(df) == {("b", "c-nn"): (2.0, 2.0, 2.0, 4.0, 2.0)}
