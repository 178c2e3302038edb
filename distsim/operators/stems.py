"""Word-to-stem vocabulary and stemmed, de-duplicated word pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distsim.functions.porter import with_porter_stem


def stem_table(words: DataFrame) -> DataFrame:
    """``word, stem`` for the distinct values of the single string column of ``words``."""
    col = words.columns[0]
    distinct = words.select(F.col(col).alias("word")).filter(F.col("word").isNotNull()).distinct()
    return with_porter_stem(distinct, "word", "stem")


def stem_vocabulary(tokens: DataFrame, raw_pairs: DataFrame) -> DataFrame:
    """One ``word, stem`` row per distinct lower-cased word of the corpus tokens and the pairs.

    ``tokens`` is the output of :func:`distsim.operators.tokens.parse_dependency_tokens` (words
    already lower-cased); ``raw_pairs`` that of :func:`distsim.sources.pairs.read_labeled_pairs`.
    Each word is stemmed once, however often it occurs.
    """
    words = (
        tokens.select(F.col("word"))
        .union(raw_pairs.select(F.lower("word1").alias("word")))
        .union(raw_pairs.select(F.lower("word2").alias("word")))
    )
    return stem_table(words)


def stemmed_pair_lines(raw_pairs: DataFrame) -> DataFrame:
    """``pair_line, word1, word2, label`` with both words stemmed and the label lower-cased.

    The pair words are stemmed once each through a small word-to-stem table, which is joined
    back to both columns.
    """
    lowered = raw_pairs.select(
        "pair_line",
        F.lower("word1").alias("w1"),
        F.lower("word2").alias("w2"),
        F.lower("label").alias("label"),
    )
    stems = stem_table(lowered.select("w1").union(lowered.select("w2")))
    s1 = stems.select(F.col("word").alias("w1"), F.col("stem").alias("word1"))
    s2 = stems.select(F.col("word").alias("w2"), F.col("stem").alias("word2"))
    return lowered.join(s1, "w1").join(s2, "w2").select("pair_line", "word1", "word2", "label")


def normalize_pairs(raw_pairs: DataFrame) -> DataFrame:
    """Distinct ``word1, word2, label`` triples of stemmed words and lower-cased labels.

    ``(x, y)`` and ``(y, x)`` stay separate, as do the same words with different labels, and
    pairs whose two words share a stem are kept.
    """
    return stemmed_pair_lines(raw_pairs).select("word1", "word2", "label").distinct()
