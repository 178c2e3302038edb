"""Pairs of a very frequent word with rare ones: whole results, without copying the frequent word to each pair."""

import math

import pytest

from distsim.operators import similarity
from distsim.operators.association import WEIGHTS


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up weights: "often" has 300 features, the others two or three of them and one of their own.
    rows = [("often", f"f{i}", float(i + 1), (i + 1) / 45150, math.sin(i), math.cos(i)) for i in range(300)]
    for k in range(40):
        rows += [(f"rare{k}", f"f{i}", float(k + i), 0.25, math.cos(i + k), 0.5) for i in (k, 2 * k + 1)]
        rows.append((f"rare{k}", f"own{k}", 7.0, 0.5, -1.5, -0.5))
    rows += [("zero", f"f{i}", 1.0, 0.5, -math.inf if i == 3 else 1.0, 0.5) for i in range(250)]
    pairs = [("often", f"rare{k}", "true") for k in range(40)] + [(f"rare{k}", "often", "false") for k in range(40)]
    pairs += [("often", "often", "true"), ("often", "absent", "true"), ("rare3", "rare4", "true"), ("absent", "gone", "false")]
    pairs += [("zero", "rare1", "true"), ("rare3", "zero", "true"), ("often", "zero", "false")]
    columns = ", ".join(f"{w} double" for w in WEIGHTS)
    return (spark.createDataFrame(rows, f"lexeme string, feature string, {columns}"),
            spark.createDataFrame(pairs, "word1 string, word2 string, label string"))


def test_measures_cover_all_features_of_both_words(tables):
    weights, pairs = tables
    vectors = {}
    for row in weights.collect():
        vectors.setdefault(row.lexeme, {})[row.feature] = row
    found = {(r.word1, r.word2): r for r in similarity.similarity_vectors(weights, pairs).collect()}
    assert len(found) == pairs.count()
    for (word1, word2), got in found.items():
        a, b = vectors.get(word1, {}), vectors.get(word2, {})
        for w in WEIGHTS:
            both = [(a[f][w] if f in a else 0.0, b[f][w] if f in b else 0.0) for f in a.keys() | b.keys()]
            low, high = sum(min(x) for x in both), sum(max(x) for x in both)
            norm = math.sqrt(sum(x * x for x, _ in both)) * math.sqrt(sum(y * y for _, y in both))
            expected = {
                "manhattan": sum(abs(x - y) for x, y in both),
                "euclidean": math.sqrt(sum((x - y) ** 2 for x, y in both)),
                "cosine": sum(x * y for x, y in both) / norm if norm else 0.0,
                "jaccard": low / high if high else 0.0,
            }
            for measure, value in expected.items():
                column = f"feature{similarity.feature_index(w, measure)}"
                assert got[column] == pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True), (word1, word2, w, measure)


def test_frequent_word_is_not_copied_to_each_pair(tables, monkeypatch):
    weights, pairs = tables
    copied, copy = [], similarity.pair_features

    def counted(*args, **kwargs):
        rows = copy(*args, **kwargs)
        copied.append(rows.count())
        return rows

    monkeypatch.setattr(similarity, "pair_features", counted)
    similarity.similarity_vectors(weights, pairs.where("word1 LIKE 'rare%' OR word2 LIKE 'rare%'")).collect()
    assert sum(copied) < 300
