"""Look inside the results: one word's profile, the contexts two words share, and how well each
similarity number tells related pairs from unrelated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from distsim.functions.numbers import div_or_zero
from distsim.functions.porter import with_porter_stem
from distsim.operators.association import WEIGHTS, frequency_weight, pmi_weight, probability_weight, ttest_weight
from distsim.operators.similarity import MEASURES, PAIR, feature_index, shared_features
from distsim.session import reliable_checkpoint


def lexeme_feature_profile(counts: DataFrame, word: str | None = None) -> DataFrame:
    """All features of one lexeme, with its counts, marginals and the four weights.

    ``word`` may have any case or inflection; it is lower-cased and stemmed.  By default the
    lexeme with the largest ``count_l`` is shown, of equal ones the first in binary order.  A word
    that is no lexeme gives no rows.
    """
    if word is None:
        chosen = counts.agg(F.min_by("lexeme", F.struct(-F.col("count_l"), "lexeme")).alias("lexeme"))
    else:
        typed = counts.sparkSession.createDataFrame([(word,)], "word string").select(F.lower("word").alias("word"))
        chosen = with_porter_stem(typed, "word", "lexeme")
    lexeme = chosen.first()["lexeme"]
    return counts.where(F.col("lexeme") == F.lit(lexeme)).select(
        "lexeme", "feature", "count_l", "count_f", "total_l", "total_f",
        frequency_weight(), probability_weight(), pmi_weight(), ttest_weight(),
    )


def explain_pair_similarity(weights: DataFrame, pairs: DataFrame) -> DataFrame:
    """The features that both words of a pair have, and what each adds to the pair's PMI cosine.

    Columns: ``word1, word2, label, feature, pmi1, pmi2, contribution``.  The contribution is the
    product of both PMI values over the product of both words' vector lengths, 0 if that is 0.
    """
    lengths = weights.groupBy("lexeme").agg(F.sqrt(F.sum(F.col("pmi") * F.col("pmi"))).alias("length"))
    shared = shared_features(weights.select("lexeme", "feature", "pmi").join(lengths, "lexeme"), pairs, "pmi", "length")
    contribution = div_or_zero(F.col("pmi1") * F.col("pmi2"), F.col("length1") * F.col("length2"))
    return shared.select(*PAIR, "feature", "pmi1", "pmi2", contribution.alias("contribution"))


def compare_similarity_measures(vectors: DataFrame) -> DataFrame:
    """``weight, measure, n_true, n_false, auc`` for each of the 24 similarity numbers.

    ``auc`` is the chance that a related pair has the larger value than an unrelated one, equal
    values counting half; null if either kind is missing.  Nulls, NaN and other labels are left out.

    Values are counted first, then put in order over all tasks: each range of values has running
    sums of its own and is shifted by the sums of the ranges before it.
    """
    names = [(w, m, f"feature{feature_index(w, m)}") for w in WEIGHTS for m in MEASURES]
    values = vectors.where(F.col("label").isin("true", "false")).unpivot(["label"], [n for _, _, n in names], "name", "x")
    values = values.where(F.col("x").isNotNull() & ~F.isnan("x")).groupBy("name", "x").agg(
        F.count_if(F.col("label") == "true").alias("t"), F.count_if(F.col("label") == "false").alias("f")
    )
    ranges = reliable_checkpoint(values.repartitionByRange("name", "x").withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.groupBy("name", "range").agg(F.sum("f").alias("f")).select(
        "name", "range", F.coalesce(F.sum("f").over(earlier), F.lit(0)).alias("shift")
    )
    smaller = Window.partitionBy("name", "range").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    below = ranges.withColumn("below", F.coalesce(F.sum("f").over(smaller), F.lit(0))).join(shifts, ["name", "range"])
    wins = F.col("t") * (F.col("below") + F.col("shift") + F.col("f") / 2)
    sums = below.groupBy("name").agg(F.sum("t").alias("t"), F.sum("f").alias("f"), F.sum(wins).alias("wins"))
    n_true, n_false = (F.coalesce(c, F.lit(0)) for c in ("t", "f"))
    table = vectors.sparkSession.createDataFrame(names, "weight string, measure string, name string")
    return table.join(sums, "name", "left").select(
        "weight", "measure", n_true.alias("n_true"), n_false.alias("n_false"),
        F.when((n_true > 0) & (n_false > 0), F.col("wins") / (n_true.cast("double") * n_false)).alias("auc"),
    )
