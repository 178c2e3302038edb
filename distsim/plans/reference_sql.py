"""Reference SQL for the corpus, counting, weighting and pair queries.

Each query named here has a DuckDB statement in ``sql/<name>.sql`` that states, row by row, what
the Spark query returns when the input tables are registered as views under their own names
(``ngram_lines``, ``pair_lines``, ``feature_lines``).  The statements share the common table
expressions of ``sql/corpus_views.sql`` (parsing, the Porter stemmer, counts, weights and pair
measures) and ``sql/feature_views.sql`` (the feature file and the naive Bayes model), which are
prepended to each; a query file may continue that list with its own expressions (starting with
a comma) before its final ``SELECT``.  They serve as an independent statement of the results for tests; they
say nothing about how the work is partitioned.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
SHARED = ("corpus_views", "feature_views")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] not in SHARED)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    return "WITH\n" + ",\n".join(_read(part).rstrip() for part in SHARED) + "\n" + _read(name)
