import hashlib
from collections import defaultdict

import pytest

from compare import assert_same_rows, duckdb_rows, rows_of
from made_up import documents
from fleetstream.llm import exact_dedup
from fleetstream.llm.exact_dedup import EXACT_DUPLICATES_SQL, document_duplicates, exact_duplicates


def expected(rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        bare = "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
        groups[hashlib.sha256(bare.encode()).hexdigest()].append((-len(text or ""), i is None, i or 0, i))
    return sorted(((i or 0, min(group)[3], len(group), digest)
                   for digest, group in groups.items() for *_, i in group), key=str)


def check(docs, rows, **options):
    got = exact_duplicates(docs, **options).collect()
    assert sorted(((r.doc_id or 0, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected(rows)
    kept = [r.text_sha256 for r in got if r.kept]
    assert len(kept) == len(set(kept)) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_odd_rows(odd_docs, odd_rows, no_docs):
    check(odd_docs, odd_rows)
    assert exact_duplicates(no_docs).count() == 0


def test_a_filter_that_is_too_small_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SEGMENT_BYTES", 8)
    rows = [(i, f"text {i * i % 700}" + " " * (i % 3), None, None) for i in range(1000)]
    check(documents(spark, rows).repartition(5), rows, most_filter_bytes=64)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_documents_match_sql(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    assert_same_rows(rows_of(document_duplicates(spark, folder)),
                     duckdb_rows(folder, EXACT_DUPLICATES_SQL, ["documents"]))
