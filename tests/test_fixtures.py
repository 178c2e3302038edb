"""Worked examples: counts, weights and the 24 similarity numbers on tiny hand-made corpora."""

import math

import pytest
from conftest import lines_df, pair_lines_df
from pyspark.sql import functions as F

from distsim.operators.association import association_weights
from distsim.operators.counts import corpus_counts, restrict_to_pair_vocabulary
from distsim.operators.similarity import similarity_vectors
from distsim.operators.stems import normalize_pairs
from distsim.sources.corpus import read_ngram_corpus
from distsim.sources.pairs import read_labeled_pairs

# A small animal corpus: head word, then (dependent, count[, relation]).
ANIMALS = {
    "alligator": [("animal", 100), ("creature", 60), ("predator", 50), ("reptile", 40), ("vertebrate", 30)],
    "frog": [("amphibian", 90), ("animal", 85), ("blood", 30, "neg"), ("bone", 25, "neg"), ("eye", 20, "neg"), ("foot", 15, "neg")],
    "lizard": [("animal", 95), ("beast", 85), ("blood", 25, "neg"), ("eye", 20, "neg"), ("head", 15, "neg"), ("leg", 10, "neg")],
    "snake": [("animal", 100), ("beast", 90), ("chordate", 80), ("creature", 70), ("eye", 20, "neg"), ("foot", 15, "neg")],
}

PAIRS = ["alligator\tfrog\tFalse", "lizard\tsnake\tTrue", "Lizards\tsnakes\tTRUE", "frog\tfrogs\tTrue",
         "frog\trock\tFalse", "rock\tsand\tFalse", "frog\tsnake"]

SMALL = ["eat\tdog/NN/nsubj/2 eat/VB/ROOT/0 meat/NN/dobj/2\t10", "run\tbig/JJ/amod/2 dog/NN/nsubj/3 run/VB/ROOT/0\t4",
         "dog\tdog/NN/ROOT/0\t3", "run\trun/VB/ROOT/0 meat/NN/dobj/1\t1", "cook\tcook/VB/ROOT/0 meat/NN/dobj/1\t200"]


def animal_lines():
    out = []
    for head, deps in ANIMALS.items():
        for dep in deps:
            rel = dep[2] if len(dep) > 2 else "attr"
            out.append(f"{head}\t{head}/NN/nsubj/0 {dep[0]}/NN/{rel}/1\t{dep[1]}\t2000,{dep[1]}")
    return out


def close(a, b, tol=1e-6):
    if isinstance(b, float) and math.isnan(b):
        return a is not None and math.isnan(a)
    return a is not None and abs(a - b) <= tol


@pytest.fixture(scope="module")
def animal(spark):
    counts = corpus_counts(read_ngram_corpus(lines_df(spark, animal_lines())))
    pairs = normalize_pairs(read_labeled_pairs(pair_lines_df(spark, PAIRS)))
    weights = association_weights(restrict_to_pair_vocabulary(counts, pairs))
    return counts, pairs, weights


def test_animal_counts_and_totals(animal):
    counts, _, _ = animal
    rows = counts.collect()
    assert len(rows) == 23
    assert len({r.feature for r in rows}) == 14
    assert {r.total_f for r in rows} == {1170.0}
    assert {r.total_l for r in rows} == {2340.0}
    count_l = {r.lexeme: r.count_l for r in rows}
    assert count_l == {"allig": 280.0, "frog": 265.0, "lizard": 250.0, "snake": 375.0}


@pytest.mark.parametrize("lexeme,feature,freq,count_f,prob,pmi,ttest", [
    ("allig", "anim-nn", 100, 380, 0.357143, 0.788116, 0.236417),
    ("allig", "predat-nn", 50, 50, 0.178571, 2.123117, 0.526105),
    ("frog", "blood-nn", 30, 55, 0.113208, 1.572041, 0.278461),
    ("lizard", "beast-nn", 85, 175, 0.340000, 1.514311, 0.448293),
    ("snake", "ey-nn", 20, 60, 0.053333, 0.732368, 0.097907),
])
def test_animal_weights(animal, lexeme, feature, freq, count_f, prob, pmi, ttest):
    counts, _, weights = animal
    c = counts.filter((F.col("lexeme") == lexeme) & (F.col("feature") == feature)).first()
    w = weights.filter((F.col("lexeme") == lexeme) & (F.col("feature") == feature)).first()
    assert c.count_f == count_f
    assert close(w.freq, freq) and close(w.prob, prob) and close(w.pmi, pmi) and close(w.ttest, ttest)


def test_pairs_collapse(animal):
    _, pairs, _ = animal
    got = sorted(tuple(r) for r in pairs.collect())
    assert got == [("allig", "frog", "false"), ("frog", "frog", "true"), ("frog", "rock", "false"),
                   ("lizard", "snake", "true"), ("rock", "sand", "false")]


EXPECTED = {
    ("allig", "frog"): [375.0, 138.112273, 0.471470, 0.184783, 0.311927, 250.141761,
                        1.358491, 0.506929, 0.471470, 0.191011, 0.320755, 0.917389,
                        16.319722, 5.539649, 0.033780, 0.040038, 0.076993, 11.241419,
                        3.509625, 1.261379, 0.052658, 0.050593, 0.096313, 2.401337],
    ("lizard", "snake"): [225.0, 111.915146, 0.763448, 0.470588, 0.640000, 149.162192,
                          0.880000, 0.347435, 0.763448, 0.388889, 0.560000, 0.464946,
                          11.209576, 4.315919, 0.259481, 0.176004, 0.299326, 7.116063,
                          2.060405, 0.810350, 0.385407, 0.221557, 0.362745, 1.269762],
    ("frog", "rock"): [265.0, 132.193041, 0, 0, 0, 183.684003, 1.0, 0.498842, 0, 0, 0, 0.693147,
                       9.173643, 3.974202, 0, 0, 0, 6.358685, 1.913624, 0.922385, 0, 0, 0, 1.326423],
    ("frog", "frog"): [0, 0, 1, 1, 1, 0] * 4,
    ("rock", "sand"): [0.0] * 24,
}
COMPAT_JACCARD = {("allig", "frog"): [0.184783, 0.153031, 0.018868, 4.319129],
                  ("lizard", "snake"): [0.470588, 0.083827, 0.041165, 6.200100],
                  ("frog", "rock"): [0, 0.248843, 0, 8.253597]}


def test_similarity_vectors_default(animal):
    _, pairs, weights = animal
    got = {(r.word1, r.word2): [r[f"feature{i}"] for i in range(24)] for r in similarity_vectors(weights, pairs).collect()}
    for key, want in EXPECTED.items():
        assert all(close(a, b) for a, b in zip(got[key], want)), key


def test_similarity_vectors_compat(animal, spark):
    _, pairs, weights = animal
    got = {(r.word1, r.word2): [r[f"feature{i}"] for i in range(24)] for r in similarity_vectors(weights, pairs, compat=True).collect()}
    for key, jac in COMPAT_JACCARD.items():
        want = list(EXPECTED[key])
        for w, value in enumerate(jac):
            want[6 * w + 3] = value
        assert all(close(a, b) for a, b in zip(got[key], want)), key
    assert all(close(a, b) for a, b in zip(got[("frog", "frog")], got[("frog", "rock")]))
    assert got[("rock", "sand")][21] == 1.0 and sum(abs(v) for i, v in enumerate(got[("rock", "sand")]) if i != 21) == 0


def test_negative_pmi_and_nan(spark):
    counts = corpus_counts(read_ngram_corpus(lines_df(spark, SMALL)))
    rows = {(r.lexeme, r.feature): r for r in association_weights(counts).join(counts, ["lexeme", "feature"]).collect()}
    assert rows[("eat", "dog-nn")].count_l == 10.0
    assert rows[("run", "meat-nn")].total_l == 447.0 and rows[("run", "meat-nn")].total_f == 229.0
    assert close(rows[("run", "meat-nn")].pmi, -0.858737)
    assert close(rows[("run", "meat-nn")].ttest, -0.058507)
    assert close(rows[("run", "dog-nn")].prob, 0.8)
    pairs = normalize_pairs(read_labeled_pairs(pair_lines_df(spark, ["eat\trun\tx"])))
    v = similarity_vectors(association_weights(counts), pairs).first()
    want = [15.0, 10.816654, 0.857493, 0.25, 0.4, 5.601908, 1.0, 0.824621, 0.857493, 0.5, 0.666667, 0.302237,
            1.832581, 1.624833, 0.890432, 0.565141, 0.722160, float("nan"), 0.721091, 0.547728, 0.973577,
            0.447181, 0.618003, float("nan")]
    assert all(close(v[f"feature{i}"], want[i]) for i in range(24))


def test_symmetry_and_self_distance(animal, spark):
    _, _, weights = animal
    pairs = normalize_pairs(read_labeled_pairs(pair_lines_df(spark, ["lizard\tsnake\tt", "snake\tlizard\tt", "frog\tfrog\tt"])))
    got = {(r.word1, r.word2): [r[f"feature{i}"] for i in range(24)] for r in similarity_vectors(weights, pairs).collect()}
    assert all(close(a, b) for a, b in zip(got[("lizard", "snake")], got[("snake", "lizard")]))
    same = got[("frog", "frog")]
    assert all(close(same[6 * w + m], 0.0) for w in range(4) for m in (0, 1, 5))
