"""Filter audit, source divergence and URL rules on small made-up tables, against direct computations."""

import collections
import itertools
import random
import re

import numpy as np
import pytest

from distsim.llm import filter_audit, source_divergence, url_rules
from distsim.session import SavedStages

SCHEMA = "doc_id long, text string, lang string, source string, part string, n long, chunk string, failed int"


def table(spark, rows):
    """Documents with other columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", None, "y", 7) for row in rows], SCHEMA)


def made_up_documents():
    """Texts with copies, odd characters and very different lengths, in three sources and two languages."""
    draw = random.Random(5)
    words = ["Über", "über", "a", "A", "b-b", "b,", "(b", "c\u00a0d", "#1", "NASA", "x&y", "été", "9", "naïve.", "\U0001d538b", "fox", "Fox"]
    texts = [" ".join(draw.choices(words[: draw.randint(1, 17)], k=draw.choice([1, 5, 30, 199, 200, 450]))) for _ in range(120)]
    texts += [None, "", "", " \n\t", "a" * 3000, "word " * 20000, "a\x0bb\u2003c\x00d"]
    texts += [texts[k] for k in (0, 0, 1, 3, 120)]
    places = [(draw.choice(["en", "fr", None]), draw.choice(["s1", "s2", None, "s3"])) for _ in texts]
    ids = draw.sample(range(1000), len(texts))
    return [(i, t, lang, source) for i, t, (lang, source) in zip(ids, texts, places, strict=True)] + [(2000, None, "it", "s9")]


def test_filter_audit_matches_every_order(spark):
    rows = made_up_documents()
    labels = {i: (i % 2, int(i % 5 == 0)) for i, *_ in rows if i % 3}
    failed = {}
    for i, text, _, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[i] = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": any(j < i and (t or "") == text for j, t, _, _ in rows),
        }
    expected = collections.defaultdict(lambda: [0] * 7)
    shapley = collections.Counter()
    for order in itertools.permutations("ABCDE"):
        for i, _, _, source in rows:
            gone = False
            for step, letter in enumerate(order, 1):
                cell = expected[source or "", "".join(order), step]
                fails = failed[i][letter]
                cell[1] += fails and not gone
                cell[2] += fails and gone
                cell[3] += fails and sum(failed[i].values()) == 1
                cell[4] += fails and not gone and labels.get(i, (0, 0))[0]
                cell[5] += fails and not gone and labels.get(i, (0, 0))[1]
                shapley[source or "", letter] += fails and not gone
                gone |= fails
                cell[0] += not gone
    for (part, order, step), cell in expected.items():
        cell[6] = shapley[part, order[step - 1]]
    known = spark.createDataFrame([(i, *label) for i, label in labels.items()] + [(None, None, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(table(spark, rows).repartition(3), known)
    assert {tuple(r[:3]): list(r[3:]) for r in found.collect()} == expected
    assert filter_audit.audit_filters(table(spark, rows).where("false"), known).count() == 0


def test_term_matrix_rows_give_back_the_words(spark):
    texts = [(1, "b a b"), (2, ""), (3, "c a"), (4, "a " * 600000)]
    shards, dictionary = filter_audit.term_matrix(spark.createDataFrame(texts, "id long, text string"), SavedStages(spark, "matrix_test"))
    words = {r.term: r.word for r in dictionary.collect()}
    assert sorted(words.values()) == ["a", "b", "c"]
    rows = {}
    for shard in shards.collect():
        for k, doc in enumerate(shard.docs):
            cells = range(shard["first"][k], shard["first"][k + 1])
            rows[doc.id] = {words[shard.term[shard.code[c]]]: shard["count"][c] for c in cells}
    assert rows == {1: {"b": 2, "a": 1}, 2: {}, 3: {"c": 1, "a": 1}, 4: {"a": 600000}}


def expected_divergence(rows):
    """Shares and distances in plain whole numbers."""
    uses, docs, groups = collections.Counter(), collections.defaultdict(set), set()
    for i, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""):
            term = re.sub("[A-Z]", lambda m: m[0].lower(), term)
            uses[lang, source, term] += 1
            docs[lang, term].add(i)
    found = {}
    for lang in {g[0] for g in groups}:
        terms = [t for (g, t), ids in docs.items() if g == lang and len(ids) >= 3]
        sources = sorted(s for g, s in groups if g == lang)
        sizes = {s: sum(uses[lang, s, t] for t in terms) for s in sources}
        share = lambda count, size: 1 + 10**9 * (count + 1) // (size + len(terms))
        for s in sources:
            own = {t: share(uses[lang, s, t], sizes[s]) for t in terms}
            pairs = []
            for other in sources:
                theirs = {t: share(uses[lang, other, t], sizes[other]) for t in terms}
                if other != s:
                    pairs.append((-sum((own[t] - theirs[t]) ** 2 // theirs[t] for t in terms), other.encode()))
            whole = {t: share(sum(uses[lang, o, t] for o in sources), sum(sizes.values())) for t in terms}
            high = [(-((own[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in terms if uses[lang, s, t] and own[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", sorted(high)[:200])):
                for rank, (value, item) in enumerate(sorted(items), 1):
                    found[lang, s, part, item.decode()] = (-value, rank)
    return found


@pytest.mark.parametrize("cells", [1 << 20, 8])
def test_divergence_matches_whole_numbers(spark, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", cells)
    rows = made_up_documents()
    # Terms whose documents only add up across chunks, and across sources.
    rows += [(3000 + k, f"rare{mark} twice{'.' if k else '!'} Twice", "fr", f"s{k % 2}") for k, mark in enumerate("!,.")]
    found = source_divergence.source_divergence(table(spark, rows).repartition(3)).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in found} == expected_divergence(rows) and len(found) == len(expected_divergence(rows))
    assert source_divergence.source_divergence(table(spark, rows).where("false")).count() == 0


def test_shares_stay_exact_for_large_counts():
    counts, sizes = np.array([[10**15 - 1, 0, 7]]), np.array([3 * 10**15, 5, 8])
    assert source_divergence.shares(counts, sizes).tolist() == [[1 + 10**9 * (int(c) + 1) // int(s) for c, s in zip(counts[0], sizes)]]


RULES = [("allow", "org/"), ("block", "a.org/x/"), ("block", "bad.net/"), ("allow", "bad.net/ok")]


def judge(spark, pages, redirects=()):
    rows = [(i, url, html, "r", "p") for i, (url, html) in enumerate(pages)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, rule string, node string")
    log = spark.createDataFrame(list(redirects), "url string, target string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, RULES, log).collect()}


def test_longest_rule_decides(spark):
    urls = ["http://B.A.org/x/1?q#f", "https://a.org", "http://aorg/", "x://bad.net/ok#", "no url", None, "//a.org/x/", "http://a?u=http://bad.net/"]
    found = judge(spark, [(url, None) for url in urls])
    assert [found[i] for i in range(len(urls))] == [
        ("b.a.org", "/x/1", "a.org/x/", "block"), ("a.org", "", None, "allow"), ("aorg", "/", None, "allow"),
        ("bad.net", "/ok", "bad.net/ok", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a", "", None, "allow"),
    ]
    assert judge(spark, []) == {}


def test_aliases_share_a_block(spark):
    pages = [
        ("http://one.com/a#top", '<link href="http://bad.net/1" rel="canonical">'),
        ("http://two.com/x/b", "<META HTTP-EQUIV=refresh CONTENT='0; URL=/x/c'>"),
        ("http://two.com/x/c", "<link rel=canonical href=d?a&amp;b>"),
        ("http://two.com/x/d?a&b", None), ("http://bad.net/ok", None), ("http://free.com/", None), ("http://free.com/", None), ("http://other.com/", ""),
    ]
    log = [("http://two.com/x/d?a&b", "HTTP://One.com/a"), ("http://free.com/", "http://bad.net/2"), ("http://free.com/", "http://bad.net/ok"), (None, "x"), ("y", None)]
    verdicts = [judge(spark, pages, log)[i][3] for i in range(len(pages))]
    assert verdicts == ["block"] * 4 + ["allow"] * 4


def test_long_chains_and_hot_targets_are_followed(spark):
    chain = [(f"http://c.com/{k}", f"http://c.com/{k + 1}") for k in range(40)] + [("http://c.com/40", "http://bad.net/")]
    hot = [(f"http://h.com/{k}", "http://h.com/home") for k in range(300)]
    found = judge(spark, [("http://c.com/0", None), ("http://h.com/7", None)], chain + hot)
    assert [found[0][3], found[1][3]] == ["block", "allow"]
