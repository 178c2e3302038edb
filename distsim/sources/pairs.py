"""Labeled word-pair file: ``word1<TAB>word2<TAB>label`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_pairs_text(spark: SparkSession, paths) -> DataFrame:
    """Scan text files of labeled pairs into the ``(pair_line, line)`` shape of a pair lines table.

    ``pair_line`` is unique within the scan.  Save the result once if later jobs must see the same ids.
    """
    return spark.read.text(paths).select(F.monotonically_increasing_id().alias("pair_line"), F.col("value").alias("line"))


def read_labeled_pairs(pair_lines: DataFrame) -> DataFrame:
    """Lines with exactly three tab-separated fields: ``pair_line, word1, word2, label``.

    Trailing tabs are removed first.  Fields are kept as written (no trimming or case change);
    blank lines and lines with two or four fields give nothing.  Repeated lines stay.
    """
    fields = F.split(F.regexp_replace(F.col("line"), "\t+$", ""), "\t")
    return (
        pair_lines.select("pair_line", fields.alias("f"))
        .filter(F.size("f") == 3)
        .select(
            "pair_line",
            F.get("f", 0).alias("word1"),
            F.get("f", 1).alias("word2"),
            F.get("f", 2).alias("label"),
        )
    )
