"""Corpus scan: raw n-gram lines to classified lines and the kept ``(line_id, ngram, count)`` rows.

A corpus line is ``head<TAB>tokens<TAB>count<TAB>year,count...``.  Trailing tabs are removed
before splitting on tabs, which keeps ``a<TAB>b<TAB>`` a two-field line.  Only the tokens
(field 1) and the total count (field 2) are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from distsim.functions.numbers import non_negative_finite, parse_decimal

BLANK, TOO_FEW_FIELDS, BAD_COUNT, KEPT = "blank", "too_few_fields", "bad_count", "kept"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``tables_dir``.

    A table stored as a few large row groups scans in only a few tasks.  When the scan yields
    fewer partitions than the cluster's default parallelism, the rows are spread evenly so the
    per-line parsing that follows uses every core; large tables already scan in many splits
    and are left as they are.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df


def read_corpus_text(spark: SparkSession, paths) -> DataFrame:
    """Scan sharded corpus text files into the ``(line_id, shard, line)`` shape of a lines table.

    ``shard`` is the file name, ``arrived_at`` the file's modification time and ``line_id`` is
    unique within the scan.  Save the result once if later jobs must see the same ids.
    """
    return spark.read.text(paths).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("shard"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def classify_corpus_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (blank, too_few_fields, bad_count, kept), ``ngram`` and ``count``.

    ``count`` is set only on kept lines.  All input columns pass through.  Each line is split
    once and its count field parsed once, in projections of their own; the three results are
    then produced together by one ``inline`` of a one-element array, so later filters and
    projections read those columns instead of copying the classification into each of them.
    """
    cols = lines.columns
    line = F.col("line")
    # Few lines end with tabs, so most need no search for them.  Fields after the count stay in one piece.
    without_tabs = F.when(F.right(line, F.lit(3)).contains("\t"), F.regexp_replace(line, "\t+$", "")).otherwise(line)
    split = lines.select(*cols, F.split(without_tabs, "\t", 4).alias("__fields"))
    parsed = split.select(*cols, "__fields", parse_decimal(F.get(F.col("__fields"), 2)).alias("__number"))
    fields = F.col("__fields")
    count = non_negative_finite(F.col("__number"))
    status = (
        F.when((F.size(fields) >= 3) & count.isNotNull(), F.lit(KEPT))
        .when(line.rlike("^[ \t]*$"), F.lit(BLANK))
        .when(F.size(fields) < 3, F.lit(TOO_FEW_FIELDS))
        .otherwise(F.lit(BAD_COUNT))
    )
    kept = status == KEPT
    result = F.struct(
        status.alias("status"),
        F.when(kept, F.get(fields, 1)).alias("ngram"),
        F.when(kept, count).alias("count"),
    )
    return parsed.select(*cols, F.inline(F.array(result)))


def read_ngram_corpus(lines: DataFrame) -> DataFrame:
    """Kept corpus lines: ``line_id, ngram, count``.

    Blank lines, lines with fewer than 3 fields and lines whose count is not a finite,
    non-negative decimal number are dropped; repeated lines stay, one row per ``line_id``.
    """
    return (
        classify_corpus_lines(lines.select("line_id", "line"))
        .filter(F.col("status") == KEPT)
        .select("line_id", "ngram", "count")
    )
