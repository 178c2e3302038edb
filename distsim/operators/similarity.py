"""Pair similarity: six measures of two words' sparse weight vectors, for four weights.

The sums behind the measures are taken over the union of both words' features, without copying these to
every pair (see :mod:`distsim.operators.pair_parts`).  Final scores are scalar expressions over the sums;
pairs without features score 0 (see the ``compat`` notes for the exceptions).

Measures, with ``a``, ``b`` the two sides' values of one weight and ``m = (a + b) / 2``::

    manhattan       sum |a - b|
    euclidean       sqrt(sum (a - b)^2)
    cosine          sum(a b) / (sqrt(sum a^2) sqrt(sum b^2))          0 if the denominator is 0
    jaccard         sum min(a, b) / sum max(a, b)                      0 if the denominator is 0
    dice            2 sum(min(a, b) where a != 0 and b != 0) / sum(a + b)
    jensen_shannon  sum term(a) + term(b), term(x) = 0 if x = 0 or m = 0,
                    NaN if x / m < 0, else x ln(x / m)                (not halved, not normalized)

``compat=True`` reproduces a known set of defects of the original job: a same-stem pair fills only
side 1, and the four Jaccard columns read other accumulators (see :func:`compat_jaccard_columns`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from distsim.functions.numbers import div_or_zero, ieee_div
from distsim.operators.association import WEIGHTS
from distsim.operators.pair_parts import aligned_rows, deal, in_parts, part_sums
from distsim.session import reliable_checkpoint

PAIR = ["word1", "word2", "label"]
MEASURES = ["manhattan", "euclidean", "cosine", "jaccard", "dice", "jensen_shannon"]
# Small constant the original job adds to every denominator; kept only for compat Jaccard.
COMPAT_EPSILON = 1e-100
# Tasks that may copy the features of one word.
SHARES = 32

# The sums each measure needs, by short name.
_MEASURE_SUMS = {
    "manhattan": ["man"],
    "euclidean": ["sq"],
    "cosine": ["dot", "na", "nb"],
    "jaccard": ["min", "max"],
    "dice": ["dnum", "dden"],
    "jensen_shannon": ["js"],
}


def sided_pairs(pairs: DataFrame, compat: bool = False) -> DataFrame:
    """``word1, word2, label, side, lexeme``: two rows per pair (one in compat same-stem pairs).

    If ``pairs`` has a column ``rest``, the side that it names is left out.  It stays.
    """
    out = pairs.select(*PAIR, *(["rest"] if "rest" in pairs.columns else []), F.inline(F.array(
        F.struct(F.lit(1).alias("side"), F.col("word1").alias("lexeme")),
        F.struct(F.lit(2).alias("side"), F.col("word2").alias("lexeme")),
    )))
    if compat:
        out = out.filter(~((F.col("side") == 2) & (F.col("word1") == F.col("word2"))))
    return out.filter(F.col("side") != F.col("rest")) if "rest" in pairs.columns else out


def pair_features(weights: DataFrame, pairs: DataFrame, compat: bool = False) -> DataFrame:
    """Each pair-word's weight rows copied to every pair using it, with the side it fills.

    Columns: ``word1, word2, label, side, feature, freq, prob, pmi, ttest``.  A pair whose word has no
    weights gives no rows for that side.
    """
    # A frequent word has many features and many pairs, so its rows are made in several tasks.
    sided = sided_pairs(pairs, compat).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    spread = weights.withColumn("share", F.pmod(F.xxhash64("feature"), F.lit(SHARES)).cast("int"))
    return spread.join(sided, ["lexeme", "share"]).select(*PAIR, "side", "feature", *WEIGHTS)


def shared_features(cells: DataFrame, pairs: DataFrame, *values: str) -> DataFrame:
    """The features that both words of a pair have: ``word1, word2, label, feature`` and both words' ``values``.

    ``cells`` has one row per ``lexeme`` and ``feature``; its column ``pmi`` becomes ``pmi1`` and ``pmi2``.  Only
    the features of the word that has fewer are looked up for the other one.
    """
    sizes = cells.groupBy("lexeme").agg(F.count(F.lit(1)).alias("n"))
    planned = (
        pairs.select(*PAIR)
        .join(sizes.select(F.col("lexeme").alias("word1"), F.col("n").alias("n1")), "word1")
        .join(sizes.select(F.col("lexeme").alias("word2"), F.col("n").alias("n2")), "word2")
        .withColumn("rest", F.when(F.col("n1") <= F.col("n2"), 2).otherwise(1))
    )
    first = F.col("side") == 1
    # These rows are many, so each carries the pair's words only once, as lexeme and other.
    sided = sided_pairs(planned).select("lexeme", "label", "side", F.when(first, F.col("word2")).otherwise(F.col("word1")).alias("other"))
    smaller = cells.join(sided, "lexeme").select("lexeme", "other", "label", "side", "feature", *values)
    found = cells.select(F.col("lexeme").alias("other"), "feature", *[F.col(v).alias(f"other_{v}") for v in values])
    return smaller.join(found, ["other", "feature"]).select(
        F.when(first, F.col("lexeme")).otherwise(F.col("other")).alias("word1"),
        F.when(first, F.col("other")).otherwise(F.col("lexeme")).alias("word2"),
        "label", "feature", *[
            F.when(F.col("side") == side, F.col(v)).otherwise(F.col(f"other_{v}")).alias(f"{v}{side}")
            for v in values for side in (1, 2)
        ],
    )


def align_pair_features(weights: DataFrame, pairs: DataFrame) -> DataFrame:
    """Both sides' weights per pair and feature, 0.0 for an absent side.

    Lines up the rows of :func:`pair_features` where both words' weights are, so that only ``weights`` and
    ``pairs`` are shuffled.  Both are read several times and should be saved tables.
    Columns: ``word1, word2, label, feature, a_freq .. a_ttest, b_freq .. b_ttest``.
    """
    values = ", ".join(f"{side}_{w} double" for side in "ab" for w in WEIGHTS)
    dealt = deal(weights, pairs.withColumn("pair", F.lit(0).cast("long")))
    return in_parts(dealt, aligned_rows, f"word1 string, word2 string, label string, feature string, {values}")


def _needed_sums(measures, compat: bool) -> list[tuple[str, str]]:
    need = []
    for w in WEIGHTS:
        for m in measures:
            for kind in _MEASURE_SUMS[m]:
                need.append((kind, w))
    if compat:
        need += [("min", "freq"), ("max", "freq"), ("sq", "prob"), ("max", "prob"), ("dnum", "prob"),
                 ("max", "pmi"), ("na", "pmi"), ("max", "ttest")]
    return list(dict.fromkeys(need))


def pair_sums(weights: DataFrame, pairs: DataFrame, measures=MEASURES, compat: bool = False) -> DataFrame:
    """Per pair of ``pairs``, the sums behind ``measures`` over all features of both words; 0.0 for a pair without any.

    ``weights`` is read several times and should be a saved table.
    """
    need = _needed_sums(measures, compat)
    names = ["_".join(x) for x in need]
    numbered = reliable_checkpoint(pairs.select(*PAIR).withColumn("pair", F.monotonically_increasing_id()))
    second = F.when(F.col("word1") != F.col("word2"), F.col("word2")) if compat else F.col("word2")
    dealt = deal(weights, numbered.withColumn("word2", second))
    parts = in_parts(dealt, lambda part: part_sums(part, need), ", ".join(["pair bigint", *(f"{c} double" for c in names)]))
    # Each part has one row per pair, so there is nothing to add up before the shuffle.
    sums = parts.repartition("pair").groupBy("pair").agg(*[F.sum(c).alias(c) for c in names])
    return numbered.join(sums, "pair", "left").select(*PAIR, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in names])


def measure_column(measure: str, w: str) -> Column:
    """The final score of ``measure`` for weight ``w`` from the columns of :func:`pair_sums`."""
    def s(kind: str) -> Column:
        return F.col(f"{kind}_{w}")

    if measure == "manhattan":
        return s("man")
    if measure == "euclidean":
        return F.sqrt(s("sq"))
    if measure == "cosine":
        return div_or_zero(s("dot"), F.sqrt(s("na")) * F.sqrt(s("nb")))
    if measure == "jaccard":
        return div_or_zero(s("min"), s("max"))
    if measure == "dice":
        return div_or_zero(2 * s("dnum"), s("dden"))
    if measure == "jensen_shannon":
        return s("js")
    raise ValueError(measure)


def compat_jaccard_columns() -> dict[str, Column]:
    """The original job's Jaccard columns, per weight, from the columns of :func:`pair_sums`.

    Only the frequency column is a Jaccard score; the other three read the accumulators the
    original job stored in the slots it looked up::

        freq  = sum min(a.freq, b.freq)                 / (1e-100 + sum max(a.freq, b.freq))
        prob  = sum (a.prob - b.prob)^2                 / (1e-100 + sum max(a.prob, b.prob))
        pmi   = sum(min(a.prob, b.prob), both non-zero) / (1e-100 + sum max(a.pmi, b.pmi))
        ttest = (1e-100 + sum a.pmi^2)                  / (1e-100 + sum max(a.ttest, b.ttest))
    """
    eps = F.lit(COMPAT_EPSILON)
    return {
        "freq": ieee_div(F.col("min_freq"), eps + F.col("max_freq")),
        "prob": ieee_div(F.col("sq_prob"), eps + F.col("max_prob")),
        "pmi": ieee_div(F.col("dnum_prob"), eps + F.col("max_pmi")),
        "ttest": ieee_div(eps + F.col("na_pmi"), eps + F.col("max_ttest")),
    }


def pair_measure(weights: DataFrame, pairs: DataFrame, measure: str) -> DataFrame:
    """``word1, word2, label, freq, prob, pmi, ttest``: one measure for each of the four weights."""
    sums = pair_sums(weights, pairs, [measure])
    return sums.select(*PAIR, *[measure_column(measure, w).alias(w) for w in WEIGHTS])


def pair_jaccard_compat(weights: DataFrame, pairs: DataFrame) -> DataFrame:
    """The original job's four Jaccard columns (see :func:`compat_jaccard_columns`)."""
    sums = pair_sums(weights, pairs, [], compat=True)
    cols = compat_jaccard_columns()
    return sums.select(*PAIR, *[cols[w].alias(w) for w in WEIGHTS])


def feature_index(weight: str, measure: str) -> int:
    """Column number of a score in the 24-number vector: ``6 * weight + measure``."""
    return 6 * WEIGHTS.index(weight) + MEASURES.index(measure)


VECTOR_COLUMNS = [f"feature{i}" for i in range(24)]


def vectors_from_sums(sums: DataFrame, compat: bool = False) -> DataFrame:
    """``word1, word2, label, feature0 .. feature23`` from :func:`pair_sums` (all measures)."""
    cols = {}
    compat_cols = compat_jaccard_columns() if compat else {}
    for w in WEIGHTS:
        for m in MEASURES:
            col = compat_cols[w] if (compat and m == "jaccard") else measure_column(m, w)
            cols[feature_index(w, m)] = col
    return sums.select(*PAIR, *[cols[i].alias(f"feature{i}") for i in range(24)])


def similarity_vectors(weights: DataFrame, pairs: DataFrame, compat: bool = False) -> DataFrame:
    """All 24 scores of every pair in ``pairs``, including pairs whose words never occur.

    ``weights`` is the association-weight table (restricting it to the pair vocabulary first is
    cheaper but not required); ``pairs`` the normalized pair table.
    """
    return vectors_from_sums(pair_sums(weights, pairs, MEASURES, compat), compat)
