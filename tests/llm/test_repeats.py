"""Periodic runs against a plain search of every period."""

import random

import numpy as np
import pytest

from fleetstream.llm.repeats import find_runs, periodic_runs


def plain_runs(words):
    """Every stretch of at least 4 periods and 6 words that no neighbour extends, one period at a time."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_a_search_of_every_period():
    draw = random.Random(1)
    for _ in range(800):
        count, kinds = draw.randrange(90), draw.choice([1, 2, 2, 3, 5, 50])
        words = [draw.randrange(1, kinds + 1) for _ in range(count)]
        if count and draw.random() < 0.7:
            first = draw.randrange(count)
            period = draw.randrange(1, (count - first) // 3 + 2)
            words[first:] = [words[first + i % period] for i in range(count - first)]
            for _ in range(draw.randrange(3)):
                words[draw.randrange(count)] = draw.randrange(1, kinds + 1)
        assert find_runs(np.array(words, np.int64)) == plain_runs(words), words


@pytest.mark.parametrize("words, expected", [
    (np.ones(200_000), [(0, 200_000, 1)]),
    (np.tile(np.arange(1, 30_001), 4), [(0, 120_000, 30_000)]),
    (np.tile(np.arange(1, 30_001), 4)[:-1], []),
    (np.concatenate([np.tile(np.append(np.ones(6), 2), 5), [3]]),
     [(0, 6, 1), (0, 35, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1), (28, 6, 1)]),
])
def test_long_periods_and_runs_within_runs(words, expected):
    assert find_runs(words.astype(np.int64)) == expected


def test_texts_of_one_batch_stay_apart(spark):
    texts = ["a b a b a b a b", " a\x0bb\ta b\n", "", None, "x A b A b a b A b A b A b A b y",
             "no no no no no", "no no no no no no"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.collapsed)
            for r in periodic_runs(docs).collect()}
    assert rows == {
        0: (8, [(0, 8, 2)], "a b"), 1: (4, [], "a b a b"), 2: (0, [], ""), 3: (0, [], ""),
        4: (16, [(6, 9, 2)], "x A b A b a b A y"), 5: (5, [], texts[5]), 6: (6, [(0, 6, 1)], "no")}


def test_odd_documents(odd_docs, no_docs, odd_rows):
    rows = periodic_runs(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    assert [(r.runs, r.collapsed) for r in rows if r.doc_id == 6] == [([(0, 200_000, 1)], "word")]
    assert all(r.n_words == 0 and r.collapsed == "" for r in rows if r.doc_id in (3, 4, 5))
    assert periodic_runs(no_docs).count() == 0
