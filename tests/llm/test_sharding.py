from collections import Counter

import pytest

from made_up import documents
from fleetstream.llm.sharding import shard_table, with_shard, write_shards

NAMES = [f"s{i}" for i in range(10)]


def test_shares_differ_by_one_slot():
    table = Counter(shard_table(NAMES, 1009))
    assert sum(table.values()) == 1009 and max(table.values()) - min(table.values()) <= 1


def test_few_slots_move_when_a_shard_goes():
    before, after = shard_table(NAMES, 10_007), shard_table(NAMES[:-1], 10_007)
    stayed = sum(a == b for a, b in zip(before, after))
    assert stayed > 0.75 * 10_007


@pytest.mark.parametrize("names, slots", [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)])
def test_impossible_tables_are_refused(names, slots):
    with pytest.raises(ValueError):
        shard_table(names, slots)


def test_documents_follow_the_table(spark):
    docs = documents(spark, [(i, "x", None, None) for i in range(5000)]).repartition(3)
    table = shard_table(NAMES, 1009)
    rows = with_shard(docs, NAMES, 1009).collect()
    assert len(rows) == 5000 and all(r.shard == NAMES[table[r.slot]] for r in rows)
    assert max(Counter(r.shard for r in rows).values()) < 620


def test_odd_rows(odd_docs, no_docs, scratch, spark):
    placed = with_shard(odd_docs)
    assert placed.columns == [*odd_docs.columns, "slot", "shard"]
    rows = placed.collect()
    assert len(rows) == odd_docs.count() and all(r.shard for r in rows)
    assert len({r.shard for r in rows if r.doc_id == 1}) == 1
    assert len({r.shard for r in rows if r.doc_id is None}) > 1
    assert with_shard(placed).columns == placed.columns
    assert with_shard(no_docs).count() == 0
    write_shards(odd_docs, f"{scratch}/shards", files_per_shard=2)
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows)
