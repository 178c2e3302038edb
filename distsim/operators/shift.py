"""Words whose use has changed: compare each lexeme's contexts before and from a boundary year on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distsim.functions.numbers import div_or_zero
from distsim.operators.association import pmi_weight
from distsim.operators.counts import corpus_counts
from distsim.session import SavedStages
from distsim.sources.corpus import KEPT, classify_corpus_lines

PERIODS = ("early", "late")


def period_lines(lines: DataFrame, boundary: int) -> DataFrame:
    """Kept lines with what they count in each period: ``line_id, ngram, early, late``.

    Fields after the total that read ``year,count`` in plain digits add to the period of their
    year, as often as they occur; other fields are ignored.
    """
    kept = classify_corpus_lines(lines.select("line_id", "line")).where(F.col("status") == KEPT)
    fields = F.filter(F.split("line", "\t"), lambda f, at: (at > 2) & f.rlike(r"\A[0-9]+,[0-9]+\z"))
    years = F.transform(fields, lambda f: F.transform(F.split(f, ","), lambda n: n.cast("double")))

    def total(chosen):
        return F.aggregate(F.filter(years, chosen), F.lit(0.0), lambda s, y: s + y[1])

    return kept.select("line_id", "ngram", total(lambda y: y[0] < boundary).alias("early"), total(lambda y: y[0] >= boundary).alias("late"))


def semantic_shift(lines: DataFrame, boundary: int = 1950) -> DataFrame:
    """``lexeme, count_early, count_late, cosine`` for every lexeme with an arc in either period.

    Each period has counts, marginals, totals and PMI values of its own, from the lines that
    occur in it.  The cosine compares the lexeme's two PMI vectors; it is 0 if one is empty.
    """
    saved = SavedStages(lines.sparkSession, "semantic_shift")
    parsed = saved.save("lines", period_lines(lines, boundary))
    weights = []
    for period in PERIODS:
        counts = corpus_counts(parsed.where(F.col(period) > 0).select("line_id", "ngram", F.col(period).alias("count")))
        weights.append(counts.select(F.lit(period).alias("period"), "lexeme", "feature", "count_l", pmi_weight()))

    def of_period(period, column):
        return F.coalesce(F.max(F.when(F.col("period") == period, F.col(column))), F.lit(0.0)).alias(f"{column}_{period}")

    aligned = weights[0].unionByName(weights[1]).groupBy("lexeme", "feature").agg(
        *(of_period(p, c) for p in PERIODS for c in ("count_l", "pmi"))
    )
    early, late = F.col("pmi_early"), F.col("pmi_late")
    sums = aligned.groupBy("lexeme").agg(
        F.max("count_l_early").alias("count_early"), F.max("count_l_late").alias("count_late"),
        F.sum(early * late).alias("dot"), F.sum(early * early).alias("e"), F.sum(late * late).alias("l"),
    )
    cosine = div_or_zero(F.col("dot"), F.sqrt("e") * F.sqrt("l"))
    return sums.select("lexeme", "count_early", "count_late", cosine.alias("cosine"))
