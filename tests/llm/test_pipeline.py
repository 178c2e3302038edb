"""The whole pipeline on small made-up tables with odd rows and column names."""

import pathlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from distsim.session import storage_root

NAMES = ["score", "benchmark", "lang_pred", "has_letter", "row_no", "doc", "id", "copies", "size", "a.b"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents whose extra columns bear the names that operators use, all saying which row they belong to."""
    item = " ".join(f"question{i}" for i in range(20))
    letters = "abcdefghijklmnopqrstuvwxyz"
    own = [" ".join(letters[(k * 7 + j * j) % 26] + letters[(k + j) % 26] + str(j) for j in range(40)) for k in range(26)]
    texts = own + [own[0], own[1] + " end", item, None, "", "12 34"]
    path = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame([(i, t, "en" if i % 3 else None, "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    docs.select("*", *(F.col("doc_id").alias(name) for name in NAMES)).write.parquet(f"file://{path}/full/documents.parquet")
    docs.where("false").write.parquet(f"file://{path}/empty/documents.parquet")
    for name in ("full", "empty"):
        spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"file://{path}/{name}/benchmark.parquet")
    return f"file://{path}"


def test_clashing_names_and_nulls_pass_through(spark, folder):
    before = spark.read.parquet(f"{folder}/full/documents.parquet")
    root = pathlib.Path(storage_root(spark).removeprefix("file:"))
    others = set(root.rglob("*.parquet"))
    after = corpus_pipeline.run(spark, f"{folder}/full")
    assert after.columns == before.columns
    # Nothing but the result is left of the tables that the stages saved.
    left = set(root.rglob("*.parquet")) - others
    assert left and {file.parent.name for file in left} == {"stage4"}
    rows = after.collect()
    # One text of each pair of copies stays; the benchmark item and texts without letters go.
    assert {r.doc_id for r in rows} <= set(range(28)) and len({r.doc_id for r in rows} & {0, 26}) <= 1
    assert len({r.doc_id for r in rows}) >= 20 and all(r[name] == r.doc_id for r in rows for name in NAMES)
    assert {r.lang for r in rows} == {"en"}


def test_every_stage_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/full/documents.parquet")
    kept = {name: stage(spark, docs, f"{folder}/full") for name, stage in corpus_pipeline.STAGES}
    assert all(found.columns == docs.columns for found in kept.values())
    gone = {name: set(range(32)) - {r.doc_id for r in found.collect()} for name, found in kept.items()}
    assert gone["language identification"] == {29, 30, 31} and gone["benchmark decontamination"] == {28}
    assert gone["exact deduplication"] == {0, 29} and len(gone["near-duplicate removal"]) == 2


def test_empty_table(spark, folder):
    after = corpus_pipeline.run(spark, f"{folder}/empty")
    assert after.count() == 0 and after.columns == ["doc_id", "text", "lang", "source", "n_chars"]
