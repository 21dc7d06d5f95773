"""Finding benchmark items inside documents, also when a few words were changed.

An item of n words may differ in k of them. Cut into k + 1 pieces, at least one piece then appears
unchanged, so documents are searched for all pieces at once, and only around a hit is the edit
distance computed, bit-parallel, over whole words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetstream.llm.text import WORDS_ONLY, as_bytes
from fleetstream.sources.tables import read_table

#: Words that may differ, as a share of the item's words.
ERROR_SHARE = 0.2
#: Shorter items say too little to drop a document for; they are only reported.
LEAST_WORDS = 5
#: Words of the items that are searched for in one pass over the documents.
BLOCK_WORDS = 1 << 21


class Hit(NamedTuple):
    item: int
    distance: int
    start: int
    end: int


def words_of(text: bytes) -> list[bytes]:
    """Lower-case runs of letters, digits and non-ASCII characters."""
    return text.translate(WORDS_ONLY).split()


def edit_distances(pattern: Sequence, text: Iterable, from_start: bool = False) -> Iterator[int]:
    """For each end in ``text``, the fewest edits that turn ``pattern`` into a stretch ending there.

    Myers' algorithm: one column of the distance matrix is two bit vectors of vertical differences.
    With ``from_start`` the stretch begins where ``text`` does.
    """
    places: dict = {}
    for i, word in enumerate(pattern):
        places[word] = places.get(word, 0) | 1 << i
    every, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = every, 0, len(pattern)
    for word in text:
        equal = places.get(word, 0)
        diagonal = equal | down
        across = (((equal & up) + up) ^ up) | equal
        more = (down | ~(across | up)) & every
        less = up & across
        distance += bool(more & last) - bool(less & last)
        more = more << 1 | from_start
        less <<= 1
        up = (less | ~(diagonal | more)) & every
        down = more & diagonal & every
        yield distance


class ItemIndex:
    """The pieces of a block of items, ready to be searched for."""

    def __init__(self, items: Sequence[list[bytes]], error_share: float):
        self.items = items
        self.budgets = [int(len(words) * error_share) for words in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for item, (words, budget) in enumerate(zip(items, self.budgets)):
            cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                piece = b" %s " % b" ".join(words[start:end])
                found.setdefault(piece.decode("latin-1"), []).append((item, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in found.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def search(self, text: bytes) -> list[Hit]:
        """The best place of every item that ``text`` holds within its budget."""
        words = words_of(text)
        spaced = b" %s " % b" ".join(words)
        windows: dict[int, list[list[int]]] = {}
        spaces = None
        for at, places in self.pieces.iter(spaced.decode("latin-1")) if self.items else ():
            if spaces is None:
                spaces = np.flatnonzero(np.frombuffer(spaced, np.uint8) == 0x20)
            ended = int(np.searchsorted(spaces, at))
            for item, end in places:
                start, budget = ended - end, self.budgets[item]
                windows.setdefault(item, []).append(
                    [max(0, start - budget), start + len(self.items[item]) + budget])
        hits = []
        for item, spans in windows.items():
            spans.sort()
            joined = spans[:1]
            for span in spans[1:]:
                if span[0] <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], span[1])
                else:
                    joined.append(span)
            distance, end = min((d, begin + i + 1) for begin, stop in joined for i, d in enumerate(
                edit_distances(self.items[item], words[begin:stop])))
            if distance <= self.budgets[item]:
                backward = edit_distances(self.items[item][::-1], reversed(words[:end]), True)
                length = next(i for i, d in enumerate(backward, 1) if d == distance)
                hits.append(Hit(item, distance, end - length, end))
        return hits


def item_blocks(items: DataFrame, least_words: int) -> Iterator[pa.Table]:
    """The distinct items of at least ``least_words`` words, as tables (``item_id``, ``text``) of
    bounded size, so that a benchmark of any size is searched for in as many passes as it takes."""
    kind, ids, texts, size = items.select("item_id").limit(0).toArrow().schema[0].type, [], [], 0

    def block() -> pa.Table:
        return pa.table({"item_id": pa.array(ids, kind), "text": pa.array(texts, pa.binary())})

    for row in items.select("item_id", "text").distinct().toLocalIterator():
        text = (row["text"] or "").encode()
        if (count := len(words_of(text))) >= least_words:
            if texts and size + count > BLOCK_WORDS:
                yield block()
                ids, texts, size = [], [], 0
            ids.append(row["item_id"])
            texts.append(text)
            size += count
    yield block()


def benchmark_passages(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE,
                       least_words: int = 1) -> DataFrame:
    """``doc_id, item_id, distance, item_words, first_word, last_word`` for every document and item
    it holds: the place with the fewest changed words.

    Words are counted from 0. Null and empty texts hold nothing, and null and empty items are found
    nowhere. Items of under five words must stand there unchanged. Repeated documents are each reported; repeated items once.
    """
    doc_kind, item_kind = (df.schema[name].dataType.simpleString()
                           for df, name in ((docs, "doc_id"), (items, "item_id")))
    found = None
    for table in item_blocks(items, least_words):
        def search(batches: Iterator[pa.RecordBatch],
                   table: pa.Table = table) -> Iterator[pa.RecordBatch]:
            index = ItemIndex([words_of(text) for text in table["text"].to_pylist()], error_share)
            for batch in batches:
                hits = [(row, hit) for row, text in enumerate(as_bytes(batch["text"]))
                        for hit in index.search(text)]
                columns = [[hit.distance for _, hit in hits],
                           [len(index.items[hit.item]) for _, hit in hits],
                           [hit.start for _, hit in hits], [hit.end - 1 for _, hit in hits]]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([row for row, _ in hits], pa.int64())),
                     table["item_id"].combine_chunks().take(
                         pa.array([hit.item for _, hit in hits], pa.int64())),
                     *(pa.array(column, pa.int64()) for column in columns)],
                    names=["doc_id", "item_id", "distance", "item_words", "first_word", "last_word"])

        part = docs.select("doc_id", "text").mapInArrow(
            search, f"doc_id {doc_kind}, item_id {item_kind}, distance long, item_words long, "
                    "first_word long, last_word long")
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmarks(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE,
                       least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item of ``least_words`` words or more; columns and
    repeats stay as they are."""
    for table in item_blocks(items, least_words):
        def clean(batches: Iterator[pa.RecordBatch],
                  table: pa.Table = table) -> Iterator[pa.RecordBatch]:
            index = ItemIndex([words_of(text) for text in table["text"].to_pylist()], error_share)
            for batch in batches:
                yield batch.filter(pa.array([not index.search(text) for text in as_bytes(batch["text"])],
                                            pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items and their places."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"),
                              read_table(spark, tables_dir, "benchmark"))
