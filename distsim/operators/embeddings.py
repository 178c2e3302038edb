"""Condense the sparse rows of a weight matrix into short vectors: a truncated singular value decomposition.

The matrix stays a table of cells, and so do the dense vectors of its rows and columns.  A block of
random column vectors is multiplied by the matrix and its transpose in turn, which turns the block
towards the leading singular vectors; each product is a join and a grouped sum.  After every round the
block is made orthonormal again.  For that only the products between its ``WIDTH`` columns reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from distsim.session import SavedStages

DIMENSIONS = 50
# Columns beyond the wanted ones speed up convergence.  Spark compiles sums over up to 100 columns.
WIDTH = 90
ROUNDS = 6
# Directions with a smaller share of the largest squared singular value are rounding errors.
NEGLIGIBLE = 1e-12


def _random_vector(name: Column) -> Column:
    """``WIDTH`` numbers from -1 to 1 that depend on the name alone, so reruns agree."""
    return F.transform(F.sequence(F.lit(1), F.lit(WIDTH)), lambda k: F.xxhash64(name, k) / F.lit(2.0**63))


def _multiply(cells: DataFrame, vectors: DataFrame, given: str, wanted: str) -> DataFrame:
    """For each value of ``wanted``, the sum of its cells' values times the vectors of their ``given``."""
    sums = ", ".join(f"sum(value * vector[{k}])" for k in range(WIDTH))
    return cells.join(vectors, given).groupBy(wanted).agg(F.expr(f"array({sums})").alias("vector"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), WIDTH)


def _column_products(vectors: DataFrame) -> np.ndarray:
    """The ``WIDTH`` x ``WIDTH`` scalar products between the columns of a table of vectors."""
    upper = np.triu_indices(WIDTH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WIDTH, WIDTH))
        for batch in batches:
            rows = _matrix(batch.column(0))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], ["i", "j", "value"])

    parts = vectors.select("vector").mapInArrow(run, "i bigint, j bigint, value double")
    found = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((WIDTH, WIDTH))
    total[found["i"], found["j"]] = total[found["j"], found["i"]] = found["value"]
    return total


def _leading(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared lengths, largest first, and directions of the principal axes; negligible ones are 0."""
    squares, axes = np.linalg.eigh(products)
    squares, axes = squares[::-1], axes[:, ::-1]
    real = squares > NEGLIGIBLE * max(squares[0], 0)
    return np.where(real, squares, 0), axes * real


def _turn(vectors: DataFrame, key: str, rotation: np.ndarray) -> DataFrame:
    """Every vector times a small matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _matrix(batch.column(1)) @ rotation
            offsets = pa.array(np.arange(len(turned) + 1, dtype=np.int32) * rotation.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, turned.ravel())], [key, "vector"])

    return vectors.select(key, "vector").mapInArrow(run, f"{key} string, vector array<double>")


def leading_vectors(cells: DataFrame, dimensions: int = DIMENSIONS, rounds: int = ROUNDS) -> DataFrame:
    """``row, vector``: the rows of U times S in the singular value decomposition of a sparse matrix.

    ``cells`` has row, column (strings) and value, one row per cell other than 0; it is read about a dozen times, so it
    should be a stored table.  ``vector`` belongs to the ``dimensions`` largest singular values, largest
    first, and is filled up with 0 if there are fewer.  At most ``WIDTH`` dimensions can be had, and accuracy needs some to spare.
    """
    stages = SavedStages(cells.sparkSession, "embeddings")
    columns = cells.select("column").distinct().withColumn("vector", _random_vector(F.col("column")))
    save: Callable[[str, DataFrame], DataFrame] = stages.save
    for turn in range(rounds):
        rows = save(f"rows{turn}", _multiply(cells, columns, "column", "row"))
        raw = save(f"columns{turn}", _multiply(cells, rows, "row", "column"))
        stages.keep_only(f"columns{turn}")
        squares, axes = _leading(_column_products(raw))
        lengths = np.sqrt(np.where(squares > 0, squares, 1))
        columns = _turn(raw, "column", axes / lengths)
    rows = save("rows", _multiply(cells, columns, "column", "row"))
    stages.keep_only("rows")
    return _turn(rows, "row", _leading(_column_products(rows))[1][:, :dimensions])


def lexeme_embeddings(weights: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``lexeme, vector``: each lexeme's positive PMI values condensed into ``dimensions`` numbers.

    ``weights`` are the association weights of a corpus.  A lexeme without positive PMI has only zeros.
    """
    stages = SavedStages(weights.sparkSession, "embedding_cells")
    saved = stages.save("weights", weights.select("lexeme", "feature", "pmi"))
    cells = saved.where("pmi > 0").select(F.col("lexeme").alias("row"), F.col("feature").alias("column"), F.col("pmi").alias("value"))
    vectors = leading_vectors(cells, dimensions).withColumnRenamed("row", "lexeme")
    zeros = F.array_repeat(F.lit(0.0), dimensions)
    return saved.select("lexeme").distinct().join(vectors, "lexeme", "left").select("lexeme", F.coalesce("vector", zeros).alias("vector"))
