"""Neighbour search against brute force, and URL verdicts, on small made-up rows."""

import math
from collections import Counter

import numpy as np
import pytest

from volatica.llm.neighbours import nearest_neighbours
from volatica.llm.url_filter import ORDER, UrlRule, filter_urls, learn_weights, log_ratios


def test_neighbours_reach_the_recall_of_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(1500, 16)).astype(np.float32)
    vectors[200:500] = vectors[200]  # many copies of one vector
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (2004, [None] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(rows, rows.where("vec_id % 100 = 0"), n_pivots=64, rerank=200, block_rows=600).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["score"], r["vec_id"])
    assert set(found) == set(range(0, 1500, 100))
    hits = 0
    for q, own in found.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        hits += len(set(best) & {i for _, i in own.values()})
        assert [own[k] for k in range(1, 11)] == sorted(own.values())
        if 200 <= q < 500:
            assert [own[k][1] for k in range(1, 11)] == best
    assert hits >= 0.95 * 10 * len(found)
    assert nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


def test_the_longest_rule_wins_and_models_judge_the_rest(spark):
    names = ["river", "stone", "harbour", "meadow", "garden"]
    urls = [f"https://{n}{i % 7}.example.com/en/{i}" for i in range(60) for n in names]
    urls += [f"http://casino-{i}.example.com/play/{i}" for i in range(60)]
    special = {"HTTPS://News.Example.NET/en/1?q": ("news.example.net", "/en/1", "example.net/en/", "allow"), "http://a.net/x#y": ("a.net", "/x", "net/", "block"), "http://a.net": ("a.net", "", None, "allow"), "nothing": ("", "", None, "allow"), None: ("", "", None, "allow")}
    rows = spark.createDataFrame(list(enumerate([*urls, *special])), "page_id long, url string")
    rules = [UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/")]
    found = {r["page_id"]: r for r in filter_urls(rows, rules).collect()}
    assert len(found) == rows.count()
    assert all((found[i]["verdict"] == "block") == ("casino" in u) for i, u in enumerate(urls))
    for i, want in enumerate(special.values(), len(urls)):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == want[:3]
        assert found[i]["verdict"] == want[3]
    assert filter_urls(rows.limit(0), rules).count() == 0


def test_ratios_equal_those_of_two_plain_models(spark):
    accepted = [f"river{i}.example.com/garden/{i * 37 % 11}" for i in range(40)] + ["a", "é.example/ß"]
    rejected = [f"bets{i}.example.com/win/{i}" for i in range(25)]
    asked = [*accepted[:5], *rejected[:5], "never.seen/QQQ", "x", "winner.example.com"]
    examples = spark.createDataFrame([(t, False) for t in accepted] + [(t, True) for t in rejected], "text string, rejected boolean")
    got = {r["text"]: r["ratio"] for r in log_ratios(spark.createDataFrame([(t,) for t in asked * 2], "text string"), learn_weights(examples)).collect()}

    def chances(texts):
        counts = Counter(m[i : i + n] for m in (f"\x02{t}\x03" for t in texts) for i in range(len(m)) for n in range(1, min(ORDER, len(m) - i) + 1))
        after = Counter()
        for gram, n in counts.items():
            after[gram[:-1]] += n
        def chance(gram):
            shorter = chance(gram[1:]) if len(gram) > 1 else 1 / 256
            return (counts[gram] + 4 * shorter) / (after[gram[:-1]] + 4)
        return chance

    bad, good = chances(rejected), chances(accepted)
    assert set(got) == set(asked)
    for text in asked:
        marked = f"\x02{text}\x03"
        total = sum(math.log(bad(g) / good(g)) for g in (marked[max(0, i - ORDER + 1) : i + 1] for i in range(len(marked))))
        assert got[text] == pytest.approx(total / (len(text) + 1), abs=1e-9), text
