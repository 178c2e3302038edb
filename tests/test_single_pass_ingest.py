"""The one-scan ingest gives the same rejects and counts as the separate reject and count passes."""

import os
from pathlib import Path

import pytest

from distsim.operators import counts
from distsim.operators.tokens import corpus_rejects
from distsim.plans import jobs
from distsim.session import storage_root
from distsim.sources.corpus import load_table, read_ngram_corpus
from result_compare import diff_rows
from conftest import lines_df


def _both(spark, lines, feature_tag="pos", compat=False):
    ingest = counts.ingest_cells(lines, feature_tag, compat)
    rejects = [tuple(r) for r in counts.ingest_rejects(ingest).collect()]
    expected_rejects = [tuple(r) for r in corpus_rejects(lines.select("line_id", "line")).collect()]
    got = [tuple(r) for r in counts.counts_from_surface(ingest_surface_saved(ingest)).select(*counts.COUNT_COLUMNS).collect()]
    expected = [tuple(r) for r in counts.corpus_counts(read_ngram_corpus(lines), feature_tag, compat, checkpoint=False).collect()]
    return diff_rows(rejects, expected_rejects), diff_rows(got, expected)


def ingest_surface_saved(ingest):
    return counts.ingest_surface(ingest.cache())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("feature_tag, compat", [("pos", False), ("dep", False), ("pos", True)])
def test_one_scan_matches_separate_passes(spark, data_dir, folder, feature_tag, compat):
    lines = load_table(spark, os.path.join(data_dir, folder), "ngram_lines")
    reject_problems, count_problems = _both(spark, lines, feature_tag, compat)
    assert not reject_problems, reject_problems
    assert not count_problems, count_problems


def test_one_scan_on_odd_lines(spark):
    # Made-up lines: a blank line, a line with too few fields, a bad count, a slash inside a
    # word, a head beyond the line, a self-attached head, a repeated line and a zero count.
    lines = lines_df(spark, [
        "",
        " \t ",
        "dog\tdog/NN/ROOT/0",
        "dog\tdog/NN/ROOT/0 big/JJ/amod/1\tabc",
        "dog\tdog/NN/ROOT/0 big/JJ/amod/1 and/or/CC/cc/1 x/NN/y/9\t12",
        "cat\tcats/NNS/ROOT/0 purr/VB/dep/1 purr/VB/dep/2 odd/JJ/amod/2\t7\t2001,7",
        "cat\tcats/NNS/ROOT/0 purr/VB/dep/1 purr/VB/dep/2 odd/JJ/amod/2\t7\t2001,7",
        "cat\tcat/NN/ROOT/1 bad/JJ 5\t0",
    ])
    for compat in (False, True):
        reject_problems, count_problems = _both(spark, lines, compat=compat)
        assert not reject_problems, reject_problems
        assert not count_problems, count_problems
    ingest = counts.ingest_cells(lines)
    reasons = sorted(r["reason"] for r in counts.ingest_rejects(ingest).collect())
    assert reasons == ["bad_count", "bad_head", "bad_token", "bad_token", "too_few_fields"]


def test_counts_job_leaves_only_its_results(spark, tmp_path):
    def stored():
        return {f for f in Path(storage_root(spark)).rglob("*") if f.is_file()}

    before = stored()
    lines = lines_df(spark, ["run\trun/VB/ROOT/0 dogs/NNS/nsubj/1 fast\t3\t1990,3"])
    found = jobs.corpus_counts_job(lines, str(tmp_path)).collect()
    assert [(r.lexeme, r.feature, r.count_lf) for r in found] == [("run", "dog-nns", 3.0)]
    assert stored() == before
