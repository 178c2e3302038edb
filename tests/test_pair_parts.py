"""Pairs are compared where their features are: no word's features are copied through a shuffle."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from distsim.operators import pair_parts, similarity
from distsim.operators.association import WEIGHTS


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up weights: all words have 150 of 400 features, so that no pair has a much smaller word.
    rows = [(f"w{k}", f"f{i * (k % 5 + 1) % 400}", i + 1.0, 0.5 / (i + 1), math.sin(i + k), -math.inf if i == k == 7 else math.cos(i * k))
            for k in range(20) for i in range(150) if k % 5 != 3 or i < 100]
    pairs = [(f"w{i}", f"w{j}", "true") for i in range(20) for j in range(20)] + [("w1", "absent", "false"), ("gone", "absent", None)]
    columns = ", ".join(f"{w} double" for w in WEIGHTS)
    return (spark.createDataFrame(rows, f"lexeme string, feature string, {columns}").dropDuplicates(["lexeme", "feature"]).localCheckpoint(),
            spark.createDataFrame(pairs, "word1 string, word2 string, label string"))


def test_weights_move_once_however_many_pairs_use_them(tables, monkeypatch):
    weights, pairs = tables
    moved, deal = [], pair_parts.deal

    def counted(*args):
        rows = deal(*args)
        moved.append(rows.where("pair is null").count())
        return rows

    monkeypatch.setattr(similarity, "deal", counted)
    similarity.similarity_vectors(weights, pairs)
    similarity.align_pair_features(weights, pairs)
    assert moved == [weights.count()] * 2


def test_frequent_word_is_copied_in_several_tasks(spark, tables):
    weights, pairs = tables
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = similarity.pair_features(weights, pairs.where("word1 = 'w1' and word2 = 'w1'"))
        assert rows.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("small_part", [10_000, 100])
def test_aligned_features_are_those_of_both_words(tables, monkeypatch, small_part):
    monkeypatch.setattr(pair_parts, "SMALL_PART", small_part)
    weights, pairs = tables
    vectors = {}
    for row in weights.collect():
        vectors.setdefault(row.lexeme, {})[row.feature] = tuple(row[w] for w in WEIGHTS)
    none = (0.0,) * len(WEIGHTS)
    expected = set()
    for p in pairs.collect():
        a, b = vectors.get(p.word1, {}), vectors.get(p.word2, {})
        expected |= {(*p, f, *a.get(f, none), *b.get(f, none)) for f in a.keys() | b.keys()}
    found = [tuple(r) for r in similarity.align_pair_features(weights, pairs).collect()]
    assert len(found) == len(expected)
    assert set(found) == expected


def _expected(measure, a, b):
    with np.errstate(all="ignore"):
        if measure == "manhattan":
            return np.abs(a - b).sum()
        if measure == "euclidean":
            return math.sqrt(((a - b) ** 2).sum())
        if measure == "cosine":
            norm = math.sqrt((a * a).sum()) * math.sqrt((b * b).sum())
            return (a * b).sum() / norm if norm else 0.0
        if measure == "jaccard":
            high = np.maximum(a, b).sum()
            return np.minimum(a, b).sum() / high if high else 0.0
        if measure == "dice":
            total = (a + b).sum()
            return 2 * np.minimum(a, b)[(a != 0) & (b != 0)].sum() / total if total else 0.0
        middle = (a + b) / 2
        return sum(np.where((x == 0) | (middle == 0), 0.0, x * np.log(x / middle)).sum() for x in (a, b))


@pytest.mark.parametrize("measure", similarity.MEASURES)
def test_measure_over_several_parts(tables, monkeypatch, measure):
    monkeypatch.setattr(pair_parts, "SMALL_PART", 100)
    weights, pairs = tables
    vectors = {}
    for row in weights.collect():
        vectors.setdefault(row.lexeme, {})[row.feature] = [row[w] for w in WEIGHTS]
    found = similarity.pair_measure(weights, pairs, measure).collect()
    assert len(found) == pairs.count()
    for row in found:
        a, b = vectors.get(row.word1, {}), vectors.get(row.word2, {})
        names = sorted(a.keys() | b.keys())
        for i, w in enumerate(WEIGHTS):
            x, y = (np.array([v[f][i] if f in v else 0.0 for f in names]) for v in (a, b))
            assert row[w] == pytest.approx(_expected(measure, x, y), rel=1e-8, abs=1e-9, nan_ok=True), (row, w)
