"""Association weights of a sparse lexeme-by-feature count matrix.

For an observed cell, with ``p = count_lf / total_f`` and
``e = (count_l / total_l) * (count_f / total_f)`` (``e = 0`` when ``count_f = 0``)::

    freq  = count_lf
    prob  = count_lf / count_l              (0 when count_l = 0)
    pmi   = ln(p / e)                       (0 when e = 0; -Infinity when p = 0)
    ttest = (p - e) / sqrt(e)               (0 when e = 0)

PMI is unsmoothed and keeps negative values; the t-test has no sample-size factor.  Each weight
is a column expression over one row, so weighting is a single narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from distsim.functions.numbers import div_or_zero, ieee_ln

WEIGHTS = ["freq", "prob", "pmi", "ttest"]


def _p() -> Column:
    return F.col("count_lf") / F.col("total_f")


def _e() -> Column:
    return F.when(
        F.col("count_f") == 0, F.lit(0.0)
    ).otherwise((F.col("count_l") / F.col("total_l")) * (F.col("count_f") / F.col("total_f")))


def frequency_weight() -> Column:
    return F.col("count_lf").alias("freq")


def probability_weight() -> Column:
    return div_or_zero(F.col("count_lf"), F.col("count_l")).alias("prob")


def pmi_weight() -> Column:
    e = _e()
    return F.when(e == 0, F.lit(0.0)).otherwise(ieee_ln(_p() / e)).alias("pmi")


def ttest_weight() -> Column:
    e = _e()
    return F.when(e == 0, F.lit(0.0)).otherwise((_p() - e) / F.sqrt(e)).alias("ttest")


def assoc_frequency(counts: DataFrame) -> DataFrame:
    """``lexeme, feature, freq``."""
    return counts.select("lexeme", "feature", frequency_weight())


def assoc_probability(counts: DataFrame) -> DataFrame:
    """``lexeme, feature, prob``."""
    return counts.select("lexeme", "feature", probability_weight())


def assoc_pmi(counts: DataFrame) -> DataFrame:
    """``lexeme, feature, pmi``."""
    return counts.select("lexeme", "feature", pmi_weight())


def assoc_ttest(counts: DataFrame) -> DataFrame:
    """``lexeme, feature, ttest``."""
    return counts.select("lexeme", "feature", ttest_weight())


def association_weights(counts: DataFrame) -> DataFrame:
    """All four weights in one projection: ``lexeme, feature, freq, prob, pmi, ttest``."""
    return counts.select("lexeme", "feature", frequency_weight(), probability_weight(), pmi_weight(), ttest_weight())
