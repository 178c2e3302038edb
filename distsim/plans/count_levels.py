"""Corpus counts as a few summed tables of growing size, so that new lines never rewrite the old counts.

``add_counts`` saves the counts of new lines as one small table.  Once ``FAN_IN`` tables have the
same level, their sum replaces them as one table of the next level, so each count is rewritten
once per level: about log(number of additions) times in all.  ``current_counts`` sums the tables in
use, of which there are fewer than ``FAN_IN`` per level.

Below the store's folder, ``cells``, ``lexemes`` and ``features`` hold the tables, and
``tables/v=<k>`` lists those that make up version ``k`` with their corpus totals.  That list is
written last: an addition that stops halfway changes no version, and doing it again under the same
number replaces what it left behind.  Replaced tables stay on storage for readers of older versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from distsim.operators.counts import COUNT_COLUMNS, contingency_counts, stemmed_cells, totals_from_surface
from distsim.session import path_exists

FAN_IN = 4

# Keys and summed column of each kind of table.
SUMS = {
    "cells": (("lexeme", "feature"), "count_lf"),
    "lexemes": (("lexeme",), "count_l"),
    "features": (("feature",), "count_f"),
}


def _tables(spark: SparkSession, folder: str, newest: int | None) -> list[Row]:
    """Name, level and totals of the tables in the last version up to ``newest``; a few rows per level."""
    if not path_exists(spark, f"{folder}/tables"):
        return []
    listed = spark.read.schema("name string, level int, total_l double, total_f double, v int").parquet(f"{folder}/tables")
    if newest is not None:
        listed = listed.where(F.col("v") <= newest)
    version = listed.agg(F.max("v")).first()[0]
    return [] if version is None else listed.where(F.col("v") == version).drop("v").collect()


def _summed(spark: SparkSession, folder: str, kind: str, names: list[str]) -> DataFrame:
    keys, value = SUMS[kind]
    schema = ", ".join([*(f"{key} string" for key in keys), f"{value} double"])
    tables = spark.read.schema(schema).parquet(*(f"{folder}/{kind}/{name}" for name in names))
    return tables if len(names) == 1 else tables.groupBy(*keys).agg(F.sum(value).alias(value))


def add_counts(surface: DataFrame, folder: str, version: int) -> None:
    """Make ``version`` of the counts in ``folder``: the version before it and a saved surface table.

    ``surface`` has the rows of :func:`distsim.operators.counts.surface_cells` for the new lines.
    """
    spark = surface.sparkSession
    cells = stemmed_cells(surface)
    parts = {
        "cells": cells.select("lexeme", "feature", "count_lf"),
        "lexemes": cells.groupBy("lexeme").agg(F.sum("first").alias("count_l")),
        "features": cells.groupBy("feature").agg(F.sum("count_lf").alias("count_f")),
    }
    tables, level = _tables(spark, folder, version - 1), 0
    new = Row("name", "level", "total_l", "total_f")(f"v{version}-level0", 0, *totals_from_surface(surface))
    while True:
        for kind, part in parts.items():
            part.write.mode("overwrite").parquet(f"{folder}/{kind}/{new.name}")
        tables.append(new)
        full = [table for table in tables if table.level == level]
        if len(full) < FAN_IN:
            break
        level += 1
        tables = [table for table in tables if table not in full]
        parts = {kind: _summed(spark, folder, kind, [table.name for table in full]) for kind in SUMS}
        totals = (sum(table[total] for table in full) for total in ("total_l", "total_f"))
        new = Row("name", "level", "total_l", "total_f")(f"v{version}-level{level}", level, *totals)
    listed = spark.createDataFrame([tuple(table) for table in tables], "name string, level int, total_l double, total_f double")
    listed.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tables/v={version}")


def current_counts(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The contingency counts of a version, by default the latest; without any, an empty table."""
    tables = _tables(spark, folder, version)
    if not tables:
        return spark.createDataFrame([], ", ".join(
            f"{c} {'string' if c in ('lexeme', 'feature') else 'double'}" for c in COUNT_COLUMNS))
    sums = (_summed(spark, folder, kind, [table.name for table in tables]) for kind in SUMS)
    totals = (sum(table[total] for table in tables) for total in ("total_l", "total_f"))
    return contingency_counts(*sums, *totals).select(*COUNT_COLUMNS)
