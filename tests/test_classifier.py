"""Naive Bayes model, splits, folds, confusion matrix and report."""

import math
import random
import re

import pytest
from conftest import pair_lines_df
from pyspark.sql import functions as F

from distsim.operators.classify import (
    assign_folds, classification_report, confusion_matrix, cross_validate, evaluate, holdout_split,
    naive_bayes_fit, naive_bayes_predict,
)
from distsim.sources.corpus import load_table
from distsim.sources.features import feature_file_rejects, read_vectors_csv


def one_column(spark, rows):
    return spark.createDataFrame(rows, "row_no bigint, feature0 double, label string")


def test_one_column_model(spark):
    train = one_column(spark, [(1, -1.0, "false"), (2, -3.0, "false"), (3, -2.0, "false"), (4, 4.0, "true"), (5, 6.0, "true")])
    model = naive_bayes_fit(train)
    numeric = {r.label: r for r in model[0].collect()}
    assert abs(numeric["false"].mean + 2) < 1e-9 and abs(numeric["false"].sd - 0.816497) < 1e-6
    assert abs(numeric["true"].sd - 1.0) < 1e-9
    assert abs(math.exp(numeric["false"].log_prior) - 4 / 7) < 1e-9
    test = one_column(spark, [(10, 0.0, "false"), (11, 3.0, "true"), (12, float("nan"), "true"), (13, 5.0, "true")])
    pred = {r.row_no: r.predicted for r in naive_bayes_predict(model, test, ["row_no"]).collect()}
    assert pred == {10: "false", 11: "true", 12: "false", 13: "true"}
    preds = test.join(naive_bayes_predict(model, test, ["row_no"]), "row_no").select(F.lit("holdout").alias("phase"), "label", "predicted")
    report = classification_report(confusion_matrix(preds, test.select("label"), ["holdout"])).first()
    assert (report.tp, report.fp, report.fn, report.tn) == (2, 0, 1, 1)
    assert report.precision == 1.0 and abs(report.recall - 2 / 3) < 1e-9 and abs(report.f1 - 0.8) < 1e-9


def test_split_is_exact_and_independent_of_partitioning(spark, small_tables):
    vectors = read_vectors_csv(load_table(spark, small_tables, "feature_lines"))
    n = vectors.count()
    a = {r.row_no: r.is_train for r in holdout_split(vectors, ["row_no"]).collect()}
    b = {r.row_no: r.is_train for r in holdout_split(vectors.repartition(7), ["row_no"]).collect()}
    assert a == b and sum(a.values()) == int(0.8 * n + 0.5)


def test_folds_are_stratified_and_cv_covers_each_row_once(spark, small_tables):
    vectors = read_vectors_csv(load_table(spark, small_tables, "feature_lines"))
    train = holdout_split(vectors, ["row_no"]).filter("is_train").drop("is_train")
    folds = assign_folds(train, ["row_no"]).groupBy("label", "fold").count().collect()
    for label in {r.label for r in folds}:
        sizes = [r["count"] for r in folds if r.label == label]
        assert max(sizes) - min(sizes) <= 1
    cv = cross_validate(train, ["row_no"])
    assert cv.count() == train.count() == cv.select("row_no").distinct().count()


@pytest.mark.parametrize("use_words", [False, True])
def test_merged_folds_equal_models_of_the_other_folds(spark, use_words):
    draw = random.Random(11)
    odd = [None, float("nan"), float("inf"), 0.0, 2.5]
    rows = [
        (i, draw.choice("abcd"), draw.choice("xyz"), draw.gauss(i % 2, 1) * 1000, draw.choice(odd), float(i < 3), str(i % 2 == 0).lower())
        for i in range(60)
    ]
    schema = "row_no bigint, word1 string, word2 string, feature0 double, feature7 double, feature23 double, label string"
    train = spark.createDataFrame(rows, schema)
    found = cross_validate(train, ["row_no"], k=3, use_words=use_words).collect()
    folds = {r.row_no: r.fold for r in found}
    expected = {}
    for fold in range(3):
        inside = [row for row in rows if folds[row[0]] == fold]
        model = naive_bayes_fit(spark.createDataFrame([row for row in rows if folds[row[0]] != fold], schema), use_words=use_words)
        expected |= {r.row_no: r.predicted for r in naive_bayes_predict(model, spark.createDataFrame(inside, schema), ["row_no"]).collect()}
    assert {r.row_no: r.predicted for r in found} == expected and len(found) == 60
    assert {r.row_no: r.label for r in found} == {row[0]: row[-1] for row in rows}


def test_scoring_shuffles_nothing(spark):
    train = one_column(spark, [(1, -1.0, "false"), (2, 4.0, "true")])
    scored = naive_bayes_predict(naive_bayes_fit(train), train, ["row_no"])
    assert not {"Exchange", "Join"} & set(re.findall("Exchange|Join", scored._jdf.queryExecution().executedPlan().toString()))


def test_evaluation_laws(spark, small_tables):
    vectors = read_vectors_csv(load_table(spark, small_tables, "feature_lines"))
    _, confusion, report = evaluate(vectors, ["row_no"])
    n = vectors.count()
    per_phase = {r.phase: r["n"] for r in confusion.groupBy("phase").agg(F.sum("n").alias("n")).collect()}
    assert per_phase == {"holdout": n - int(0.8 * n + 0.5), "cv": int(0.8 * n + 0.5)}
    for r in report.collect():
        for v in (r.precision, r.recall, r.f1):
            assert v is None or 0 <= v <= 1


def test_feature_file_parsing(spark):
    header = "word1,word2," + ",".join(f"feature{i}" for i in range(24)) + ",class"
    nums = ",".join(["1.5"] * 22 + ["NaN", "?"])
    lines = [header, f'"a,b",c,{nums},TRUE', "", "short,line,1,2", f"x,y,{nums},false", "   "]
    df = spark.createDataFrame(list(enumerate(lines)), "row_no bigint, line string")
    got = {r.row_no: r for r in read_vectors_csv(df).collect()}
    assert set(got) == {1, 4}
    assert got[1].word1 == "a,b" and got[1].label == "true" and math.isnan(got[1].feature22) and got[1].feature23 is None
    rejects = sorted((r.row_no, r.reason) for r in feature_file_rejects(df).collect())
    assert rejects == [(2, "blank"), (3, "field_count"), (5, "blank")]


def test_pair_reader_keeps_fields(spark):
    from distsim.sources.pairs import read_labeled_pairs
    df = pair_lines_df(spark, [" kruns\tx\tTrue", "a\tb", "a\tb\tc\td", "", "a\tb\tfalse\t"])
    got = sorted((r.pair_line, r.word1, r.label) for r in read_labeled_pairs(df).collect())
    assert got == [(0, " kruns", "True"), (4, "a", "false")]
