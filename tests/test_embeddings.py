"""Truncated decompositions against dense ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from distsim.operators.embeddings import leading_vectors, lexeme_embeddings
from distsim.plans import queries


def errors(matrix, vectors):
    """How far the vectors are from the best ones: in reconstruction, and in each squared singular value."""
    squares = np.linalg.svd(matrix, compute_uv=False) ** 2
    squares = np.concatenate([squares, np.zeros(50)])[:max(50, len(squares))]
    basis = np.linalg.svd(vectors, full_matrices=False)[0][:, : np.linalg.matrix_rank(vectors)]
    lost = (matrix**2).sum() - ((basis.T @ matrix) ** 2).sum()
    return lost - 1.01 * squares[50:].sum(), np.abs((vectors**2).sum(0) - squares[:50]) - 0.05 * squares[:50]


def dense(cells, rows):
    columns = {c: k for k, c in enumerate(sorted({c for _, c, _ in cells}))}
    matrix = np.zeros((len(rows), len(columns)))
    for row, column, value in cells:
        matrix[rows[row], columns[column]] = value
    return matrix


def test_vectors_of_a_real_matrix(spark, small_tables):
    weights = queries.association_weights_full(spark, small_tables).checkpoint()
    found = {r.lexeme: r.vector for r in lexeme_embeddings(weights).collect()}
    rows = {lexeme: k for k, lexeme in enumerate(found)}
    matrix = dense([(r.lexeme, r.feature, max(r.pmi, 0)) for r in weights.collect()], rows)
    assert len(found) == weights.select("lexeme").distinct().count() and all(len(v) == 50 for v in found.values())
    reconstruction, squares = errors(matrix, np.array(list(found.values())))
    assert reconstruction <= 1e-6 * (matrix**2).sum() and (squares <= 0).all()


@pytest.mark.parametrize("rank", [1, 3])
def test_few_dimensions_are_filled_up(spark, rank):
    draw = np.random.default_rng(3)
    matrix = draw.normal(size=(12, rank)) @ draw.normal(size=(rank, 9))
    cells = [(f"r{i}", f"c{j}", float(matrix[i, j])) for i in range(12) for j in range(9)]
    found = leading_vectors(spark.createDataFrame(cells, "row string, column string, value double")).collect()
    vectors = np.array([r.vector for r in sorted(found, key=lambda r: int(r.row[1:]))])
    assert vectors.shape == (12, 50) and not vectors[:, rank:].any()
    assert np.allclose(vectors @ vectors.T, matrix @ matrix.T)


def test_no_positive_weight_gives_zeros(spark):
    weights = spark.createDataFrame([("a", "x", -1.0), ("b", "x", float("-inf"))], "lexeme string, feature string, pmi double")
    assert {r.lexeme: set(r.vector) for r in lexeme_embeddings(weights).collect()} == {"a": {0.0}, "b": {0.0}}
    assert lexeme_embeddings(weights.where(F.lit(False))).count() == 0
