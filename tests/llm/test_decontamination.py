import random

import pytest

from made_up import PROSE, documents
from fleetstream.llm import decontamination
from fleetstream.llm.decontamination import benchmark_passages, edit_distances, without_benchmarks


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("length", [1, 7, 70])
def test_distances_match_the_full_matrix(length):
    random.seed(length)
    pattern, text = random.choices("abc", k=length), random.choices("abc", k=40)
    anywhere, from_start = list(edit_distances(pattern, text)), list(edit_distances(pattern, text, True))
    for end in range(1, 41):
        assert anywhere[end - 1] == min(distance(pattern, text[start:end]) for start in range(end + 1))
        assert from_start[end - 1] == distance(pattern, text[:end])


def items(spark, *texts):
    return spark.createDataFrame([(f"i{n}", text) for n, text in enumerate(texts)],
                                 "item_id string, text string")


def found(docs, items, **options):
    return sorted((tuple(r) for r in benchmark_passages(docs, items, **options).collect()), key=str)


def test_changed_copies_are_found_and_others_left_alone(spark, monkeypatch):
    random.seed(4)
    words = [f"w{i}" for i in range(400)]
    texts = [random.choices(words, k=n) for n in (5, 12, 20, 60)]
    docs, expected = [], set()
    for i in range(120):
        item = i % 4
        copy, budget = list(texts[item]), len(texts[item]) // 5
        changes = random.randint(0, 2 * budget + 1)
        for _ in range(changes):
            at = random.randrange(len(copy))
            copy[at:at + 1] = random.choice([[], ["other"], [copy[at], "more"]])
            copy = copy or ["other"]
        before, after = random.choices(words, k=30), random.choices(words, k=30)
        body = before + copy + after
        docs.append((i, ", ".join(body).upper(), "en", "a"))
        for n, text in enumerate(texts):
            best = min(distance(text, body[s:s + m]) for s in range(len(body))
                       for m in range(max(1, len(text) - 12), len(text) + 13)) if n == item else 99
            if best <= len(text) // 5:
                expected.add((i, f"i{n}", best))
    table = items(spark, *map(" ".join, texts))
    got = found(documents(spark, docs), table)
    assert {r[:3] for r in got} == expected
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 15)
    assert found(documents(spark, docs), table) == got
    clean = {r.doc_id for r in without_benchmarks(documents(spark, docs), table).collect()}
    assert clean == set(range(120)) - {i for i, *_ in expected}


def test_places(spark):
    docs = documents(spark, [(1, "Zero one. The quick brown-fox jumps over a lazy dog!", None, None)])
    assert found(docs, items(spark, "the quick brown fox jumps over the lazy dog")) == [(1, "i0", 1, 9, 2, 10)]


def test_odd_rows(odd_docs, no_docs, spark):
    odd_items = items(spark, PROSE, PROSE, None, "", "too short", "word " * 30, "é ü 42 x y z")
    got = found(odd_docs, odd_items)
    assert [r[:3] for r in got if r[1] == "i0"] == [(1, "i0", 0), (1, "i0", 0), (2, "i0", 0), (None, "i0", 0)]
    assert [r[:3] for r in got if r[1] == "i5"] == [(6, "i5", 0)]
    kept = without_benchmarks(odd_docs, odd_items)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 5
    assert found(no_docs, odd_items) == found(odd_docs, odd_items.where("false")) == []
    assert without_benchmarks(odd_docs, odd_items.where("false")).count() == odd_docs.count()


def test_short_items_are_reported_but_cost_no_document(spark):
    docs = documents(spark, [(1, "We ask: what is DNA?", "en", "a"), (2, "what is a DNA", "en", "a")])
    short = items(spark, "What is DNA")
    assert found(docs, short) == [(1, "i0", 0, 3, 2, 4)]
    assert without_benchmarks(docs, short).count() == 2
