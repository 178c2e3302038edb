"""Profiles, shared contexts, measure comparison, changed words and predictions for new pairs."""

import math

from conftest import lines_df, pair_lines_df
from pyspark.sql import functions as F

from distsim.operators import explain, shift, similarity
from distsim.operators.counts import corpus_counts
from distsim.plans import jobs
from distsim.sources.corpus import read_ngram_corpus
from distsim.sources.features import FEATURE_COLUMNS


def arc(head, dep, count, years=""):
    return f"{head}\t{dep}/NN/dobj/2 {head}/VB/ROOT/0\t{count}\t{years}"


LINES = [arc("eat", "apple", 10), arc("eat", "bread", 30), arc("cook", "bread", 20), arc("sing", "song", 5)]


def test_profile_takes_any_form_of_a_word(spark):
    counts = corpus_counts(read_ngram_corpus(lines_df(spark, LINES)))
    top = sorted(explain.lexeme_feature_profile(counts).collect())
    assert [(r.lexeme, r.feature, r.count_l, r.freq) for r in top] == [("eat", "appl-nn", 40.0, 10.0), ("eat", "bread-nn", 40.0, 30.0)]
    assert sorted(explain.lexeme_feature_profile(counts, "EATING").collect()) == top
    assert explain.lexeme_feature_profile(counts, "unknown").count() == 0
    assert explain.lexeme_feature_profile(counts.limit(0)).count() == 0


def test_contributions_over_shared_features(spark):
    weights = spark.createDataFrame([("a", "x", 3.0), ("a", "y", 4.0), ("b", "x", -2.0), ("c", "z", 0.0)], "lexeme string, feature string, pmi double")
    pairs = spark.createDataFrame([("a", "b", "true"), ("a", "c", "true"), ("a", "a", "false"), ("c", "c", "true")], "word1 string, word2 string, label string")
    rows = {(r.word1, r.word2, r.feature): r.contribution for r in explain.explain_pair_similarity(weights, pairs).collect()}
    assert rows == {("a", "b", "x"): -0.6, ("a", "a", "x"): 0.36, ("a", "a", "y"): 0.64, ("c", "c", "z"): 0.0}


def test_shared_features_carry_the_words_of_a_pair_once(spark):
    weights = spark.createDataFrame(
        [("a", "x", 1.0), ("b", "x", 2.0), ("b", "y", 3.0), (None, "x", 4.0), ("a", None, 5.0), ("b", None, 6.0)],
        "lexeme string, feature string, pmi double")
    pairs = spark.createDataFrame(
        [("a", "b", "true"), ("b", "a", None), ("b", "a", None), ("b", "b", "false"), (None, "a", "true")], "word1 string, word2 string, label string")
    shared = similarity.shared_features(weights, pairs, "pmi")
    assert sorted(map(str, map(tuple, shared.collect()))) == sorted(map(str, [
        ("a", "b", "true", "x", 1.0, 2.0), ("b", "a", None, "x", 2.0, 1.0), ("b", "a", None, "x", 2.0, 1.0),
        ("b", "b", "false", "x", 2.0, 2.0), ("b", "b", "false", "y", 3.0, 3.0)]))
    plan = shared._jdf.queryExecution().optimizedPlan().toString().splitlines()
    looked_up = plan[next(i for i, line in enumerate(plan) if "Join Inner, ((other#" in line) + 1]
    assert "Project" in looked_up and "lexeme#" in looked_up and "word1#" not in looked_up and "word2#" not in looked_up


def test_separation_of_one_number(spark):
    inf, nan = math.inf, math.nan
    rows = [("true", 2.0), ("true", inf), ("true", nan), ("true", None), ("false", 2.0), ("false", -inf), ("yes", 9.0)]
    schema = "label string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    vectors = spark.createDataFrame([(label, x, *[None] * 23) for label, x in rows], schema)
    found = {(r.weight, r.measure): tuple(r)[2:] for r in explain.compare_similarity_measures(vectors).collect()}
    assert len(found) == 24
    assert found[("freq", "manhattan")] == (2, 2, 3.5 / 4)
    assert found[("ttest", "dice")] == (0, 0, None)


def test_changed_contexts(spark):
    lines = [
        arc("run", "horse", 30, "1900,10\t1950,5\t1900,1\tx,3\t1901,-2"), arc("run", "program", 9, "2000,9"),
        arc("eat", "bread", 20, "1900,10\t2000,10"), arc("sing", "song", 7),
    ]
    periods = {r.line_id: (r.early, r.late) for r in shift.period_lines(lines_df(spark, lines), 1950).collect()}
    assert periods == {0: (11.0, 5.0), 1: (0.0, 9.0), 2: (10.0, 10.0), 3: (0.0, 0.0)}
    found = {r.lexeme: r for r in shift.semantic_shift(lines_df(spark, lines)).collect()}
    assert set(found) == {"run", "eat"}
    assert (found["run"].count_early, found["run"].count_late) == (11.0, 14.0)
    assert abs(found["eat"].cosine - 1) < 1e-12 and 0 < found["run"].cosine < 1


def test_new_pairs_ignore_their_labels(spark, tmp_path):
    known = [("true" if i % 2 else "false", *[float(i % 2 * 5 + i % 3)] * 24) for i in range(20)]
    known = spark.createDataFrame(known, "label string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))

    def run(pairs, known, name):
        found = jobs.classify_new_pairs_job(lines_df(spark, LINES), pair_lines_df(spark, pairs), known, str(tmp_path / name))
        return {(r.word1, r.word2): (r.predicted, r.score) for r in found.collect()}

    first = run(["eat\tcook\ttrue", "eat\tcook\tfalse", "no\tsuch\ttrue"], known, "a")
    assert set(first) == {("eat", "cook"), ("no", "such")} and first[("no", "such")][0] == "false"
    assert run(["eat\tcook\tyes", "no\tsuch\tfalse"], known, "b") == first
    assert run(["eat\tcook\tyes"], known.limit(0), "c") == {("eat", "cook"): (None, None)}


def test_text_files_give_the_vectors_of_the_tables(spark, tmp_path):
    pairs = ["eat\tcook\ttrue", "eat\tsing\tfalse"]
    (tmp_path / "corpus").mkdir()
    (tmp_path / "corpus" / "0.txt").write_text("\n".join(LINES[:2]))
    (tmp_path / "corpus" / "1.txt").write_text("\n".join(LINES[2:]))
    (tmp_path / "pairs.tsv").write_text("\n".join(pairs))
    found = jobs.pair_vectors_from_files_job(spark, str(tmp_path / "corpus"), str(tmp_path / "pairs.tsv"), str(tmp_path / "a"))
    counts = jobs.corpus_counts_job(lines_df(spark, LINES), str(tmp_path / "b"))
    weights = jobs.association_weights_job(counts, pair_lines_df(spark, pairs), str(tmp_path / "b"))
    table = jobs.pair_vectors_job(weights, pair_lines_df(spark, pairs), str(tmp_path / "b"))
    rounded = [F.round(c, 9) for c in FEATURE_COLUMNS]
    assert sorted(found.select("word1", "word2", *rounded).collect()) == sorted(table.select("word1", "word2", *rounded).collect())
