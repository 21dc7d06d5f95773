import re
from collections import defaultdict

import pytest

from made_up import documents
from fleetstream.llm.mixing import MOST_REPEATS, WEIGHTS, mixed, mixing_plan
from fleetstream.sources.tables import read_table


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def shared(sizes, weights):
    """Targets by repeated resharing: stop sources at their limit, share the excess, and again."""
    targets, total, open_ = {}, sum(sizes.values()), dict(weights)
    while open_:
        left = total - sum(targets.values())
        over = {s for s in open_ if left * open_[s] / sum(open_.values()) >= MOST_REPEATS * sizes[s]}
        if not over:
            return targets | {s: left * w / sum(open_.values()) for s, w in open_.items()}
        for source in over:
            targets[source] = MOST_REPEATS * sizes[source]
            del open_[source]
    return targets


def check(docs):
    plan = mixing_plan(docs).collect()
    rows = docs.select("doc_id", "text", "source").collect()
    sizes, sources = defaultdict(int), defaultdict(set)
    for row in rows:
        sizes[row.source] += words(row.text)
        sources[row.doc_id].add(row.source)
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    expected = shared(sizes, {s: WEIGHTS[i % 3] for i, s in enumerate(names)})
    assert sorted((r.doc_id or 0, r.size) for r in plan) == sorted((r.doc_id or 0, words(r.text)) for r in rows)
    taken, longest = defaultdict(int), defaultdict(int)
    for row in plan:
        source, = sources[row.doc_id] if len(sources[row.doc_id]) == 1 else [None]
        if len(sources[row.doc_id]) == 1:
            assert row.source_size == sizes[source]
            assert row.target == pytest.approx(expected[source])
        assert row.taken == row.size * row.copies <= MOST_REPEATS * row.size
        taken[source] += row.taken
        longest[source] = max(longest[source], row.size)
    return taken, longest, expected


def test_targets_and_copies_on_real_tables(spark, data_dir):
    taken, longest, targets = check(read_table(spark, f"{data_dir}/sf0.01", "documents"))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 2 * longest[source]


def test_odd_rows_have_a_place_in_the_plan(odd_docs):
    check(odd_docs)


def test_rows_without_an_id_are_mixed_by_their_own_source(spark):
    docs = documents(spark, [(None if i % 2 else 7, "a b c", None, source)
                             for source, n in (("a", 40), ("b", 200), ("c", 90)) for i in range(n)])
    targets = {r.source: r.target for r in docs.select("source").distinct().crossJoin(
        mixing_plan(docs).select("source_size", "target").distinct()).collect()
        if r.source_size == {"a": 120, "b": 600, "c": 270}[r.source]}
    taken = {r.source: 3 * r["count"] for r in mixed(docs).groupBy("source").count().collect()}
    assert all(abs(taken[source] - target) <= 6 for source, target in targets.items()) and len(targets) == 3


def test_a_small_source_stops_at_its_limit(spark):
    docs = documents(spark, [(i, "a b c", None, "small") for i in range(4)]
                     + [(100 + i, "a b c d", None, "tall") for i in range(200)])
    plan = {r.doc_id: r for r in mixing_plan(docs).collect()}
    assert plan[0].target == 36 and all(plan[i].copies == 3 for i in range(4))
    assert plan[100].target == 12 + 800 - 36


def test_reruns_agree_and_the_mix_repeats_rows(odd_docs, no_docs):
    first, second = (sorted(map(str, mixing_plan(odd_docs).collect())) for _ in range(2))
    assert first == second
    mix = mixed(odd_docs)
    assert mix.columns == odd_docs.columns
    copies = {r.doc_id: r.copies for r in mixing_plan(odd_docs).where("doc_id = 2").collect()}
    assert mix.where("doc_id = 2").count() == copies[2]
    assert mixing_plan(no_docs).count() == mixed(no_docs).count() == 0
