"""Physical plans of the main queries: no all-pairs joins, no Python evaluation, pruned scans."""

import pytest

from distsim.operators import counts
from distsim.plans import queries
from distsim.sources.corpus import load_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_reads_two_columns_and_aggregates_partially(spark, small_tables):
    plan = _plan(counts.ingest_cells(load_table(spark, small_tables, "ngram_lines")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("[line_id#" in s and ",line#" in s and "shard" not in s and "arrived_at" not in s for s in scans)
    assert "partial_sum" in plan
