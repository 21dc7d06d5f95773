"""URL rules against trying every rule on every URL."""

import random

import numpy as np
import pytest

from fleetstream.llm.urls import TextList, url_verdicts

RULES = "host string, path string, verdict string"


def verdict(url, rules, otherwise):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min(rest.find(c) if c in rest else len(rest) for c in "/?#")
        host, rest = rest[:cut].lower(), rest[cut:]
        path = rest[:min(rest.find(c) if c in rest else len(rest) for c in "?#")]
    fitting = [(len(h + p), len(h), v == "block", h + p) for h, p, v in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if not fitting:
        return host, path, None, otherwise
    best = max(fitting)
    return host, path, best[3], "block" if best[2] else "allow"


@pytest.mark.parametrize("list_bytes", [1 << 28, 5000])
def test_verdicts_equal_trying_every_rule(spark, list_bytes):
    draw = random.Random(3)

    def some(most):
        return [draw.choice(["a", "b", "é", "com"]) for _ in range(draw.randrange(most))]

    # Made-up rules and URLs over few words, so that many rules fit and some are repeated.
    rules = [(".".join(["a", *some(3)][::-1]), draw.choice(["", "/" + "/".join(some(3))]),
              draw.choice(["allow", "block"])) for _ in range(300)]
    urls = [draw.choice(["http://", "x", "://", "a://b://"]) + ".".join([*some(4), draw.choice("aAb")])
            + draw.choice(["", "/", "?", "#"]) + "/".join(some(4)) + draw.choice(["", "?a/b", "#x"])
            for _ in range(2000)] + [None, "", "http://", "no address"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_verdicts(pages, spark.createDataFrame(rules, RULES), "block", list_bytes).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == {
        i: verdict(url, rules, "block") for i, url in enumerate(urls)}
    assert len({r.rule for r in got}) > 20


def test_texts_with_equal_digests_are_told_apart():
    # Made-up digests that collide.
    keys = np.array([7, 7, 9, 7], np.uint64)
    texts, order = TextList.of(["one", "two", "three", "four"], keys)
    found = texts.find(["four", "one", "five", "three", "six"], np.array([7, 7, 7, 9, 8], np.uint64))
    assert [order[place] if place >= 0 else None for place in found] == [3, 0, None, 2, None]


def test_odd_tables(spark):
    rules = spark.createDataFrame([("a.org", None, "block"), (None, "/x", "block"), ("b.org", "/", None)], RULES)
    # A made-up table with repeated rows, a missing id and columns named like those of the result.
    pages = spark.createDataFrame(
        [(1, "http://A.org", "h", "r"), (1, "http://A.org", "h", "r"), (None, "http://b.org/" + "x" * 100_000, "h", "r"),
         (2, None, None, None)], "page_id long, url string, host string, rule string")
    got = sorted((r.page_id or 0, r.rule, r.verdict) for r in url_verdicts(pages, rules).collect())
    assert got == [(0, "b.org/", "allow"), (1, "a.org", "block"), (1, "a.org", "block"), (2, None, "allow")]
    assert url_verdicts(pages.where("false"), rules).count() == 0
    assert url_verdicts(pages, rules.where("false")).where("rule is null").count() == 4
