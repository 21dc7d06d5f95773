"""Exact duplicates by two passes over a Bloom filter.

The first pass marks in a filter which bits one row and which bits several rows set. In the second
pass a row whose bits were all set by several rows is possibly repeated. Only those rows are shuffled
to be compared; all others are known to be unique and stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.tables import stored
from fleetstream.sources.tables import read_table

BITS_PER_ROW = 16
HASHES = 3
#: The filter's largest size. With more rows than fit it, more unique rows are shuffled as well;
#: the result stays the same.
MOST_FILTER_BYTES = 1 << 26
SEGMENT_BYTES = 1 << 16
#: Tasks that each fill a filter of their own, so that merging them stays bounded.
BUILDERS = 256

#: The result for the table ``documents``, as DuckDB states it (for tables without repeated ids).
EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept, text_sha256
FROM hashed
WINDOW best AS (PARTITION BY text_sha256 ORDER BY length DESC, doc_id NULLS LAST)
"""


def digests(docs: DataFrame) -> DataFrame:
    """``row, doc_id, length, digest`` of every row: the SHA-256 of its text without ASCII white
    space, and the text's length in code points. Null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.length(text).alias("length"),
        F.unhex(F.sha2(F.translate(text, " \t\n\x0b\x0c\r", ""), 256)).alias("digest"))


def filter_places(column: pa.Array, bits: int) -> np.ndarray:
    """The filter bits of each digest, one row of ``HASHES`` places each; ``bits`` is a power of 2."""
    words = np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)
    steps = np.arange(HASHES, dtype=np.uint64)
    return ((words[:, :1] + steps * (words[:, 1:2] | np.uint64(1))) % np.uint64(bits)).astype(np.int64)


def _has(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def _set(bitmap: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, places >> 3, np.uint8(1) << (places & 7).astype(np.uint8))


def repeated_bits(hashed: DataFrame, bits: int) -> np.ndarray:
    """The bitmap of places that several rows set, packed eight to a byte."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            if batch.num_rows:
                places, times = np.unique(filter_places(batch["digest"], bits), return_counts=True)
                _set(again, places[(times > 1) | _has(once, places)])
                _set(once, places)
        for at in range(0, len(once), SEGMENT_BYTES):
            if once[at:at + SEGMENT_BYTES].any():
                yield pa.RecordBatch.from_pydict({"segment": [at // SEGMENT_BYTES], **{
                    name: [bitmap[at:at + SEGMENT_BYTES].tobytes()]
                    for name, bitmap in (("once", once), ("again", again))}})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = again = np.zeros(1, np.uint8)
        for batch in batches:
            segment = batch["segment"][0].as_py()
            for other, twice in zip(batch["once"].to_pylist(), batch["again"].to_pylist()):
                other = np.frombuffer(other, np.uint8)
                again = again | np.frombuffer(twice, np.uint8) | (once & other)
                once = once | other
        yield pa.RecordBatch.from_pydict({"segment": [segment], "again": [again.tobytes()]})

    merged = (hashed.select("digest").coalesce(BUILDERS)
              .mapInArrow(fill, "segment long, once binary, again binary")
              .groupBy("segment").applyInArrow(merge, "segment long, again binary")).toArrow()
    bitmap = np.zeros(bits // 8, np.uint8)
    for segment, again in zip(merged["segment"].to_pylist(), merged["again"].to_pylist()):
        bitmap[segment * SEGMENT_BYTES:][:len(again)] = np.frombuffer(again, np.uint8)
    return bitmap


def with_possibly_repeated(hashed: DataFrame, bitmap: Broadcast, bits: int) -> DataFrame:
    """Adds ``possibly_repeated``: false only for rows whose digest no other row has."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_has(bitmap.value, filter_places(batch["digest"], bits)).all(axis=1)
                     if batch.num_rows else np.zeros(0, bool))
            yield batch.append_column("possibly_repeated", pa.array(found))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in hashed.schema)
    return hashed.mapInArrow(look, f"{fields}, possibly_repeated boolean")


def exact_duplicates(docs: DataFrame, most_filter_bytes: int = MOST_FILTER_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are without ASCII white space; null equals empty. Of equal texts the
    longest original stays, then the smallest ``doc_id`` (a null one last); ``keep_id`` is its id.
    Of repeated rows exactly one is kept.
    """
    hashed = stored(digests(docs), "exact-digests")
    rows = hashed.count()
    bits = min(8 * most_filter_bytes, max(8 * SEGMENT_BYTES, 1 << (BITS_PER_ROW * rows).bit_length()))
    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_bits(hashed, bits))
    marked = with_possibly_repeated(hashed, bitmap, bits)

    suspects = marked.where("possibly_repeated")
    order = F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id", "row")
    # Stored, so that Spark can split the copies of a very common text over several tasks.
    groups = stored(suspects.groupBy(F.col("digest").alias("of"))
                    .agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("first")), "exact-groups")
    compared = suspects.join(groups, F.col("digest") == F.col("of")).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("first.row") == F.col("row")).alias("kept"), "digest")
    unique = marked.where("not possibly_repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    return (unique.unionByName(compared)
            .withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of exact duplicates of every document."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
