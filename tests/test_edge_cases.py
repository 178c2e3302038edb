"""Odd integers, odd words and save modes that once lost rows or stopped a job."""

import pytest
from conftest import lines_df, pair_lines_df
from pyspark.sql import functions as F

from distsim.operators import audit, counts, sketches
from distsim.operators.tokens import surface_arcs
from distsim.plans.jobs import classifier_evaluation_job
from distsim.sources import corpus, pairs, sinks
from distsim.sources.features import FEATURE_COLUMNS
from distsim.streaming import corpus_stream


@pytest.mark.parametrize("compat", [False, True])
@pytest.mark.parametrize("head", [-2147483648, 2147483647, 0, -1])
def test_heads_outside_the_line_give_no_arc(spark, head, compat):
    lines = lines_df(spark, [f"cat\tcat/NN/dobj/{head} sat/VB/ROOT/0\t10\t1999,10"], with_shard=True)
    kept = corpus.read_ngram_corpus(lines)
    assert surface_arcs(kept, compat).count() == 0
    assert counts.corpus_counts(kept, compat=compat).count() == 0
    assert audit.shard_ingest_report(lines).first()["arcs"] == 0


def test_vector_csv_reads_back_every_word(spark, tmp_path):
    words = ["", "a,b", 'say "x"', "two\nlines", "back\rhere", " edge ", "é"]
    values = [float("nan"), float("inf"), float("-inf"), 1e-300, 0.1, -0.0, 2.0]
    rows = [(w, w, "true", *[v] * len(FEATURE_COLUMNS)) for w, v in zip(words, values)]
    schema = "word1 string, word2 string, label string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    sinks.write_vectors_csv(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    read = spark.read.options(**sinks.CSV_OPTIONS).schema(sinks.VECTOR_CSV_SCHEMA).csv(str(tmp_path / "csv"))
    back = {r.word1: (r.word2, r["class"], repr(r[FEATURE_COLUMNS[0]])) for r in read.collect()}
    assert back == {w: (w, "true", repr(v)) for w, v in zip(words, values)}


def test_equal_feature_sets_share_every_bucket(spark):
    cells = spark.createDataFrame([(w, f) for w in "abcd" for f in ("x", "y", "z")] + [("e", "q")], "lexeme string, feature string")
    found = sketches.similar_lexeme_buckets(cells).groupBy("bucket").agg(F.sort_array(F.collect_list("lexeme")).alias("l"))
    assert {tuple(r.l) for r in found.collect()} == {("a", "b", "c", "d")}


def test_unreadable_stream_output_is_an_error(spark, tmp_path):
    # A damaged file, made up for this test.
    (tmp_path / "quarantine" / "batch=7").mkdir(parents=True)
    (tmp_path / "quarantine" / "batch=7" / "part-0.parquet").write_bytes(b"damaged")
    source = tmp_path / "lines"
    lines_df(spark, []).write.parquet(str(source))
    stream = spark.readStream.schema("line_id bigint, line string").parquet(str(source))
    with pytest.raises(Exception, match="quarantine"):
        corpus_stream.run_quarantine_stream(spark, stream, str(tmp_path)).count()


def test_text_files_give_the_tables(spark, tmp_path):
    text = "big cat\ttrue\n\na\tb\ttrue\n"
    (tmp_path / "pairs.tsv").write_text(text)
    found = pairs.read_labeled_pairs(pairs.read_pairs_text(spark, str(tmp_path / "pairs.tsv")))
    assert [tuple(r)[1:] for r in found.collect()] == [("a", "b", "true")]
    table = pairs.read_labeled_pairs(pair_lines_df(spark, text.split("\n")))
    assert table.drop("pair_line").collect() == found.drop("pair_line").collect()
    (tmp_path / "0.txt").write_text("cat\tcat/NN/ROOT/0\t10\t1999,10\n")
    lines = corpus.read_corpus_text(spark, str(tmp_path / "0.txt"))
    assert lines.first()["shard"] == "0.txt" and corpus.read_ngram_corpus(lines).first()["count"] == 10


def test_save_mode_holds_for_all_outputs(spark, tmp_path):
    def vectors(shift):
        rows = [(f"w{i}", f"v{i}", str(i % 2 == 0).lower(), *[float(i % 2 * shift + i % 5)] * len(FEATURE_COLUMNS)) for i in range(60)]
        return spark.createDataFrame(rows, "word1 string, word2 string, label string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))

    key = ["word1", "word2", "label"]
    first = classifier_evaluation_job(vectors(100), key, str(tmp_path)).collect()
    kept = classifier_evaluation_job(vectors(0), key, str(tmp_path), mode="ignore").collect()
    assert sorted(kept) == sorted(first)
    assert sorted(classifier_evaluation_job(vectors(0), key, str(tmp_path)).collect()) != sorted(first)
