"""Sinks for stages and vectors, each with the reader that loads it back.

All writers run in parallel (one file per task) and take the target folder as an argument.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from distsim.sources.features import FEATURE_COLUMNS

# CSV options shared by writer and reader: RFC 4180 quoting (quotes doubled, not backslashed),
# UTF-8, Java's spelling of the special double values, and spaces inside fields kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Words can hold line ends but no tab, so a tab stands for null and an empty word stays one.
    "nullValue": "\t",
    "multiLine": "true",
}

VECTOR_CSV_SCHEMA = T.StructType(
    [T.StructField("word1", T.StringType()), T.StructField("word2", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
    + [T.StructField("class", T.StringType())]
)


def persist_stage(df: DataFrame, path: str, mode: str = "overwrite", sort_by: Sequence[str] = (),
                  row_group_bytes: int = 16 << 20) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the stored copy read back.

    Later steps then start from storage: the lineage is cut and a lost executor does not force
    recomputing the stage.  NaN and infinities are stored as they are.

    With ``sort_by`` the rows are stored in that order over all files, in row groups of about
    ``row_group_bytes``.  A filter on the first of these columns then reads only the few row groups
    whose range holds the value.  List further columns after one with very frequent values, so that
    such a value's rows spread over several tasks.
    """
    writer = df.write
    if sort_by:
        ordered = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        writer = ordered.write.option("parquet.block.size", row_group_bytes)
    writer.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_complete(spark: SparkSession, path: str) -> bool:
    """Whether a stage folder was written completely (the writer's ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def write_vectors_csv(vectors: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``word1, word2, feature0 .. feature23, class`` with a header line.

    Text is UTF-8; fields containing a comma, quote or line break are quoted, so no pair is
    omitted.  Doubles are written so that they read back to the same value.
    """
    out = vectors.select("word1", "word2", *FEATURE_COLUMNS, F.col("label").alias("class"))
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_vectors_csv_file(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV written by :func:`write_vectors_csv`; the last column is the class."""
    return spark.read.options(**CSV_OPTIONS).schema(VECTOR_CSV_SCHEMA).csv(path)


# Characters escaped in words of the text format, so the separators stay unambiguous.
_TEXT_ESCAPES = [("%", "%25"), (" ", "%20"), ("\t", "%09"), ("\n", "%0A"), ("\r", "%0D")]


def _escape(col):
    for raw, code in _TEXT_ESCAPES:
        col = F.replace(col, F.lit(raw), F.lit(code))
    return col


def _unescape(col):
    for raw, code in reversed(_TEXT_ESCAPES):
        col = F.replace(col, F.lit(code), F.lit(raw))
    return col


def vector_text_lines(vectors: DataFrame) -> DataFrame:
    """One ``value`` line per vector: ``word1 word2 label<TAB>v0,v1,...,v23,``.

    Every value is followed by a comma, the last one too.  Doubles print in Java notation
    (``NaN``, ``Infinity``), which parses back to the same value.  Spaces, tabs, line breaks
    and ``%`` inside words are percent-encoded so a line splits back unambiguously.
    """
    values = F.concat(*[F.concat(F.col(c).cast("string"), F.lit(",")) for c in FEATURE_COLUMNS])
    head = F.concat_ws(" ", _escape(F.col("word1")), _escape(F.col("word2")), _escape(F.col("label")))
    return vectors.select(F.concat(head, F.lit("\t"), values).alias("value"))


def write_vectors_text(vectors: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write :func:`vector_text_lines` as text files under ``path``."""
    vector_text_lines(vectors).write.mode(mode).text(path)


def parse_vector_text(lines: DataFrame) -> DataFrame:
    """Split text lines of :func:`vector_text_lines` (column ``value``) back into vectors."""
    parts = F.split(F.col("value"), "\t")
    head = F.split(F.get(parts, 0), " ")
    nums = F.split(F.get(parts, 1), ",")
    return lines.select(
        _unescape(F.get(head, 0)).alias("word1"),
        _unescape(F.get(head, 1)).alias("word2"),
        _unescape(F.get(head, 2)).alias("label"),
        *[F.get(nums, i).cast("double").alias(c) for i, c in enumerate(FEATURE_COLUMNS)],
    )


def read_vectors_text(spark: SparkSession, path: str) -> DataFrame:
    """Load vectors written by :func:`write_vectors_text`."""
    return parse_vector_text(spark.read.text(path))


def save_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` in ``fmt`` with a save mode (``overwrite``, ``ignore``, ``error``...).

    ``ignore`` keeps an existing table; ``overwrite`` replaces it.
    """
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)
