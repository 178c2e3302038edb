"""Classifier feature file: a CSV with header ``word1,word2,feature0,...,feature23,class``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_FEATURES = 24
N_FIELDS = N_FEATURES + 3
FEATURE_COLUMNS = [f"feature{i}" for i in range(N_FEATURES)]

# A comma outside double quotes: followed by an even number of quote characters up to the end.
_FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _unquote(field):
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_feature_lines(feature_lines: DataFrame) -> DataFrame:
    """``row_no, line, fields`` for every line but the header (``row_no`` 0).

    Fields are split on commas outside double quotes; quotes around a field are removed and
    doubled quotes inside it unescaped.
    """
    rows = feature_lines.filter(F.col("row_no") != 0)
    fields = F.transform(F.split(F.col("line"), _FIELD_SEPARATOR), _unquote)
    return rows.select("row_no", "line", fields.alias("fields"))


def read_vectors_csv(feature_lines: DataFrame) -> DataFrame:
    """Typed vectors: ``row_no, word1, word2, feature0 .. feature23, label``.

    Lines with exactly 27 fields are kept; ``NaN`` and ``(-)Infinity`` parse to those values and
    ``?`` or any other unparsable cell is NULL.  ``label`` is the class field lower-cased.
    Repeated lines stay.
    """
    split = split_feature_lines(feature_lines).filter(F.size("fields") == N_FIELDS)
    f = F.col("fields")
    return split.select(
        "row_no",
        F.get(f, 0).alias("word1"),
        F.get(f, 1).alias("word2"),
        *[F.get(f, i + 2).try_cast("double").alias(c) for i, c in enumerate(FEATURE_COLUMNS)],
        F.lower(F.get(f, N_FIELDS - 1)).alias("label"),
    )


def feature_file_rejects(feature_lines: DataFrame) -> DataFrame:
    """Lines that give no vector: ``row_no, reason, raw``.

    ``blank`` for an empty or white-space line, ``field_count`` for any other line without
    exactly 27 fields.  The header is never a reject.
    """
    split = split_feature_lines(feature_lines)
    reason = F.when(F.col("line").rlike(r"^\s*$"), F.lit("blank")).when(
        F.size("fields") != N_FIELDS, F.lit("field_count")
    )
    return split.select("row_no", reason.alias("reason"), F.col("line").alias("raw")).filter(
        F.col("reason").isNotNull()
    )
