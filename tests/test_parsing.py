"""Line and token parsing, rejects, stemming and arcs."""

from collections import Counter

from conftest import lines_df
from pyspark.sql import functions as F

import porter_check
import pyarrow as pa
from distsim.functions import porter
from distsim.functions.porter import with_porter_stem
from distsim.operators.audit import corpus_reject_summary, shard_ingest_report
from distsim.operators.counts import (
    corpus_counts, count_feature, count_lexeme, count_lexeme_feature, ingest_cells, ingest_rejects, surface_cells, totals_from_surface,
)
from distsim.operators.tokens import corpus_rejects, dependency_arcs, parse_dependency_tokens, surface_arcs
from distsim.sources.corpus import load_table, read_ngram_corpus

# Made-up malformed lines for the test, one per kind of defect.
MALFORMED = [
    "",
    " \t  ",
    "dog\tdog/NN/ROOT/0",
    "dog\tdog/NN/ROOT/0\t",
    "dog\tDog/NN/ROOT/0 big/JJ/amod/1\t5",
    "dog\tdog/NN/ROOT/0 big/JJ/amod/1\tabc",
    "dog\tdog/NN/ROOT/0 big/JJ\t2",
    "dog\tdog/NN/ROOT/0 big/JJ/amod/9\t2",
    "dog\tdog/NN/ROOT/0 big/JJ/amod/-1\t2",
    "eat\tand/or/CC/cc/2 eat/VB/ROOT/0 meat/NN/dobj/2\t7",
]

COUNTS = ["a\ta/NN/ROOT/0\t" + c for c in ["12", "-0", "3.5e2", " 7 ", "1e400", "NaN", "Infinity", "-4", "12,5", "0x1F", "", "+2", ".5"]]


def test_count_parsing(spark):
    got = {r.line_id: r["count"] for r in read_ngram_corpus(lines_df(spark, COUNTS)).collect()}
    assert got == {0: 12.0, 1: 0.0, 2: 350.0, 3: 7.0, 11: 2.0, 12: 0.5}
    assert str(got[1]) == "0.0"


def test_rejects_and_totals(spark):
    lines = lines_df(spark, MALFORMED)
    rejects = sorted((r.line_id, r.pos, r.reason) for r in corpus_rejects(lines).collect())
    assert rejects == [(2, 0, "too_few_fields"), (3, 0, "too_few_fields"), (5, 0, "bad_count"),
                       (6, 2, "bad_token"), (9, 1, "bad_head")]
    counts = corpus_counts(read_ngram_corpus(lines))
    rows = {(r.lexeme, r.feature): r for r in counts.collect()}
    assert set(rows) == {("dog", "big-jj"), ("eat", "meat-nn")}
    assert rows[("dog", "big-jj")].total_l == 10 + 2 + 4 + 4 + 14
    assert rows[("dog", "big-jj")].total_f == 5 + 7


def test_slashes_at_the_end_of_a_token_add_no_parts(spark):
    # Made-up tokens; the last one is whole despite its slash.
    lines = lines_df(spark, ["x\ta/B/c/ y/NN/d// / z/NN/d/q/ v/VB/ROOT/0/\t3"])
    expected = [(1, "bad_token"), (2, "bad_token"), (3, "bad_token"), (4, "bad_head")]
    rejects = corpus_rejects(lines)
    assert sorted((r.pos, r.reason) for r in rejects.collect()) == expected
    assert sorted((r.pos, r.reason) for r in ingest_rejects(ingest_cells(lines)).collect()) == expected
    assert [r.word for r in parse_dependency_tokens(read_ngram_corpus(lines)).collect()] == ["v"]
    summary = corpus_reject_summary(lines.selectExpr("*", "'s' as shard")).collect()
    assert sorted((r.reason, r.n, r.lines) for r in summary) == [("bad_head", 1, 1), ("bad_token", 3, 1)]


def test_compat_renumbering(spark):
    corpus = read_ngram_corpus(lines_df(spark, [MALFORMED[-1]]))
    default = sorted((r.lexeme, r.feature) for r in dependency_arcs(corpus).collect())
    compat = sorted((r.lexeme, r.feature) for r in dependency_arcs(corpus, compat=True).collect())
    assert default == [("eat", "meat-nn")]
    assert compat == [("meat", "meat-nn")]
    assert [r.pos for r in parse_dependency_tokens(corpus, compat=True).orderBy("pos").collect()] == [1, 2]


def test_first_arc_and_dep_tag(spark):
    corpus = read_ngram_corpus(lines_df(spark, ["eat\tdog/NN/nsubj/2 eat/VB/ROOT/0 meat/NN/dobj/2\t10"]))
    arcs = dependency_arcs(corpus).orderBy("dep_pos").collect()
    assert [(a.head_pos, a.dep_pos, a.first_arc) for a in arcs] == [(2, 1, True), (2, 3, False)]
    dep = sorted(r.feature for r in dependency_arcs(corpus, feature_tag="dep").collect())
    assert dep == ["dog-nsubj", "meat-dobj"]


def test_stemmer_matches_plain_python(spark, small_tables):
    words = parse_dependency_tokens(read_ngram_corpus(load_table(spark, small_tables, "ngram_lines"))).select("word").distinct()
    extra = ["alligator", "caresses", "ponies", "hopping", "filing", "happy", "sky", "relational", "generalizations",
             "is", "as", "s", "y", "say", "agreed", "feed", "yyy", "ayy", "conditional", "bbbed", "", "ἄλφα", "naïve"]
    words = words.union(spark.createDataFrame([(w,) for w in extra], "word string"))
    rows = with_porter_stem(words, "word", "stem").collect()
    bad = [(r.word, r.stem, porter_check.stem(r.word)) for r in rows if r.stem != porter_check.stem(r.word)]
    assert not bad
    assert len(rows) > 1000


def test_count_laws_on_real_tables(spark, small_tables):
    corpus = read_ngram_corpus(load_table(spark, small_tables, "ngram_lines"))
    counts = corpus_counts(corpus)
    c = counts.agg(F.sum("count_lf").alias("lf"), F.max("total_f").alias("tf"), F.max("total_l").alias("tl"),
                   F.count_if(F.col("count_lf") > F.col("count_f")).alias("bad")).first()
    assert abs(c.lf - c.tf) < 1e-6 and c.bad == 0
    arcs = dependency_arcs(corpus)
    assert Counter((r.lexeme, r.feature, r.count_lf) for r in count_lexeme_feature(arcs).collect()) == Counter(
        (r.lexeme, r.feature, r.count_lf) for r in counts.collect())
    by_l = {r.lexeme: r.count_l for r in count_lexeme(arcs).collect()}
    assert by_l == {r.lexeme: r.count_l for r in counts.select("lexeme", "count_l").distinct().collect()}
    by_f = {r.feature: r.count_f for r in count_feature(arcs).collect()}
    assert by_f == {r.feature: r.count_f for r in counts.select("feature", "count_f").distinct().collect()}
    shards = shard_ingest_report(load_table(spark, small_tables, "ngram_lines")).collect()
    assert abs(sum(r.total_l for r in shards) - c.tl) < 1e-6
    assert abs(sum(r.total_f for r in shards) - c.tf) < 1e-6
    assert all(r.lines == r.blank + r.kept + r.rejected_lines for r in shards)


def test_repeated_words_are_stemmed_once(monkeypatch):
    stemmed = []
    monkeypatch.setattr(porter, "stem_word", lambda word: stemmed.append(word) or word[:-1])
    found = porter._stems(pa.array(["cats", "dogs", None, "cats"] * 100))
    assert found.to_pylist() == ["cat", "dog", None, "cat"] * 100
    assert sorted(stemmed) == ["cats", "dogs"]


def test_filters_do_not_parse_pieces_again(spark):
    arcs = surface_arcs(read_ngram_corpus(lines_df(spark, ["eat\teat/VB/ROOT/0 food/NN/dobj/1\t3\t1990,3"])))
    plan = arcs._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "rtrim(" in line]
    assert arcs.count() == 1


def test_each_piece_is_split_once(spark):
    lines = lines_df(spark, ["eat\teat/VB/ROOT/0 food/NN/dobj/1\t3\t1990,3"])
    for parsed in (surface_arcs(read_ngram_corpus(lines)), ingest_cells(lines)):
        assert parsed._jdf.queryExecution().optimizedPlan().toString().count("split(rtrim(") == 1


def test_lines_are_parsed_before_filters_only(spark):
    lines = lines_df(spark, ["eat\teat/VB/ROOT/0 food/NN/dobj/1\t3\t1990,3", "eat\t \t3", "eat\teat food/NN\t3"])
    for parsed in (surface_cells(read_ngram_corpus(lines)), ingest_cells(lines)):
        plan = parsed._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(rtrim(") == 1
        assert not [line for line in plan.splitlines() if "Filter" in line and "split(" in line]
        assert {(r.head_word, r.dep_word, r.c_lf) for r in parsed.collect() if r.c_lf is not None} == {
            (None, None, 3.0), ("eat", "food", 3.0)}


def test_tokens_without_arcs_count_in_the_total(spark):
    lines = ["a\tgo/VB/ROOT/0 home/RB/advmod/1 now/RB/advmod/1 lost/JJ/dep/9\t2", "b\tgo/VB/ROOT/1\t5", "c\tgo/VB/ROOT/x\t7"]
    totals = totals_from_surface(surface_cells(read_ngram_corpus(lines_df(spark, lines))))
    assert totals == (4 * 2.0 + 5.0, 2 * 2.0 + 5.0)
    assert totals_from_surface(surface_cells(read_ngram_corpus(lines_df(spark, ["d"])))) == (0.0, 0.0)
