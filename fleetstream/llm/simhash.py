"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are matched by the general pigeonhole principle: the 64 bits are cut into parts of
correlated bits, and a fingerprint spreads its distance budget unevenly over the parts, so that it
looks for few candidates. Whichever way the budget is spread, two fingerprints within the distance
agree on some part up to that part's share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.components import components
from fleetstream.llm.tables import stored
from fleetstream.llm.text import LOWER, as_bytes
from fleetstream.sources.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 2
#: A fingerprint that expects more candidates than this finds its links by common neighbours.
CROWDED = 100
BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half of the shingles' hashes; 0 for a text without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)]
    shingles = map(b" ".join, zip(*runs)) if len(words) >= shingle_words else [b" ".join(words)]
    digests = b"".join(xxhash.xxh64_digest(shingle, 42) for shingle in shingles)
    total, counts = len(digests) // 8, np.zeros(64, np.int64)
    for start in range(0, len(digests), 1 << 16):
        block = np.frombuffer(digests[start:start + (1 << 16)], np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row, by its whole text."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, shingle_words) for text in as_bytes(batch["text"])],
                             np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {kind}, fingerprint long")


def correlated_parts(prints: DataFrame, parts: int) -> list[list[int]]:
    """Cuts the 64 bit positions into ``parts`` groups of like size, correlated bits together.

    The counts of how often two bits agree are summed over all fingerprints by Spark; only those
    64 x 64 sums reach the driver. Bits that vary together leave the other groups independent of
    them, so at least one group tells a fingerprint from its near misses.
    """
    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((64, 64))
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for at in range(0, len(values), 1 << 14):
                signs = np.where(values[at:at + (1 << 14), None] & BITS, 1.0, -1.0)
                sums += signs.T @ signs
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(4096)), pa.array(sums.ravel())], names=["pair", "agreement"])

    rows = (prints.select("fingerprint").mapInArrow(agreeing, "pair long, agreement double")
            .groupBy("pair").agg(F.sum("agreement").alias("agreement")).toArrow())
    alike = np.zeros(4096)
    alike[rows["pair"].to_numpy()] = np.abs(rows["agreement"].to_numpy())
    alike = alike.reshape(64, 64)
    np.fill_diagonal(alike, 0)
    free, groups = set(range(64)), []
    for part in range(parts):
        group = [max(free, key=lambda bit: (alike[bit, sorted(free)].sum(), -bit))]
        free.remove(group[0])
        while len(group) < (64 * (part + 1)) // parts - (64 * part) // parts:
            group.append(max(free, key=lambda bit: (alike[bit, group].sum(), -bit)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def part_masks(groups: list[list[int]]) -> np.ndarray:
    return np.array([sum(1 << bit for bit in group) for group in groups], np.uint64)


def part_values(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """The given bits of each value, moved together into a small number."""
    found = np.zeros(len(values), np.int64)
    for place, bit in enumerate(bits):
        found |= ((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) << place
    return found


def allocate(costs: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Spreads ``budget`` units over the parts at the least summed cost, by dynamic programming.

    ``costs[part, units, row]`` is what ``units`` cost in a part; returns the units chosen per part
    and row, and the cost per row. A part with ``u`` units is searched up to distance ``u - 1``.
    """
    parts, _, rows = costs.shape
    best = np.full((parts + 1, budget + 1, rows), np.inf)
    taken = np.zeros((parts + 1, budget + 1, rows), np.int64)
    best[0, 0] = 0
    for part in range(parts):
        for total in range(budget + 1):
            for units in range(total + 1):
                cost = best[part, total - units] + costs[part, units]
                better = cost < best[part + 1, total]
                best[part + 1, total][better] = cost[better]
                taken[part + 1, total][better] = units
    chosen, left, at = np.zeros((parts, rows), np.int64), np.full(rows, budget), np.arange(rows)
    for part in reversed(range(parts)):
        chosen[part] = taken[part + 1, left, at]
        left = left - chosen[part]
    return chosen, best[parts, budget]


def flips(bits: list[int], most: int) -> np.ndarray:
    """The masks that change up to ``most`` of the given bits, none first."""
    return np.array([sum(1 << bit for bit in some) for n in range(most + 1)
                     for some in combinations(bits, n)], np.uint64)


def links(prints: DataFrame, most_bits: int = MOST_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``most_bits`` bits.

    ``prints`` has distinct values in ``fingerprint``. Each probes the parts it spends budget on,
    and candidates are verified on all bits. One with more than ``crowded`` expected candidates
    lies in a dense group, where checking candidates would take the square of the group's size.
    Among these, two are within the distance exactly if changing up to half of it in each leads to
    a common value; all that reach a value are linked to one of them. That takes a fixed number of
    rows per fingerprint, and a crowded and an uncrowded one still meet by the latter's probes.
    """
    parts = most_bits + 1
    groups = correlated_parts(prints, parts)
    masks = part_masks(groups)
    # Each value of a part has a counter of its own; in small tables, values that agree in enough bits share one.
    enough = (8 * prints.count()).bit_length()
    counted = [group[:enough] for group in groups]
    first = np.cumsum([0, *(1 << len(bits) for bits in counted)])

    def counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            cells = np.concatenate([at + part_values(values, bits) for at, bits in zip(first, counted)])
            cells, counts = np.unique(cells, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(counts)], names=["cell", "n"])

    rows = (prints.select("fingerprint").mapInArrow(counters, "cell int, n long")
            .groupBy("cell").agg(F.least(F.sum("n"), F.lit(1 << 30)).cast("int").alias("n")).toArrow())
    sizes = np.zeros(first[-1], np.int32)
    sizes[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    sizes = prints.sparkSession.sparkContext.broadcast(sizes)
    changes = [[flips(group, units - 1) for units in range(1, min(parts, 2) + 1)] for group in groups]
    near, far = most_bits // 2, -(-most_bits // 2)
    ball = flips(list(range(64)), far)
    inner = len(flips(list(range(64)), near))

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (part, value, fingerprint, inner); part -1 for values reached by crowded ones."""
        for batch in batches:
            every = batch["fingerprint"].to_numpy().view(np.uint64)
            for at in range(0, len(every), 1 << 13):
                values = every[at:at + (1 << 13)]
                costs = np.full((parts, parts + 1, len(values)), np.inf)
                costs[:, 0] = 0
                for part, bits in enumerate(counted):
                    own = part_values(values, bits)[:, None]
                    for units, change in enumerate(changes[part], 1):
                        cells = first[part] + (own ^ part_values(change, bits))
                        costs[part, units] = sizes.value[cells].sum(axis=1) + len(change) - 1
                chosen, cost = allocate(costs, parts)
                dense = cost > crowded + parts
                out = [(-1, values[dense], ball, inner)]
                for part, mask in enumerate(masks):
                    for units, change in enumerate(changes[part], 1):
                        out.append((part, values[~dense & (chosen[part] == units)], change, 0))
                for part, own, change, near_by in out:
                    if len(own):
                        reached = (own & masks[part] if part >= 0 else own)[:, None] ^ change
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(reached.size, part, np.int32)),
                            pa.array(reached.ravel().view(np.int64)),
                            pa.array(np.repeat(own, len(change)).view(np.int64)),
                            pa.array(np.tile(np.arange(len(change)) < near_by, len(own)))],
                            names=["part", "value", "fingerprint", "inner"])

    probed = stored(prints.select("fingerprint").mapInArrow(
        probes, "part int, value long, fingerprint long, inner boolean"), "simhash-probes")
    index = prints.select(F.col("fingerprint").alias("b"), F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(int(mask.view(np.int64)))) for mask in masks)))
        .alias("part", "value"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    verified = (probed.where("part >= 0").select("part", "value", F.col("fingerprint").alias("a"))
                .join(index, ["part", "value"])
                .where((F.col("a") != F.col("b")) & (differing <= most_bits)).select("a", "b"))
    # At most one fingerprint per change reaches a value, so the sets are small.
    meeting = (probed.where("part < 0").groupBy("value")
               .agg(F.min(F.when(F.col("inner"), F.col("fingerprint"))).alias("a"),
                    F.collect_set("fingerprint").alias("all"))
               .where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b")))
    return verified.unionByName(meeting.where("a != b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Rows are linked when their fingerprints differ in at most ``most_bits`` bits; ``component_id``
    is the smallest ``doc_id`` reachable over links, itself included (null if none has an id). Null
    and empty texts have fingerprint 0 and are linked like any others. Equal fingerprints count as
    one from the start, so any number of copies costs one comparison.
    """
    signed = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    prints = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                    "simhash-distinct")
    roots = components(links(prints, most_bits)).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(roots, "fingerprint")
    firsts = grouped.groupBy("root").agg(F.min("first").alias("component_first"))
    joint = grouped.join(firsts, "root").select(F.col("fingerprint").alias("print"), "component_first")
    # Stored, so that Spark can split the rows of a very common fingerprint over several tasks.
    named = stored(prints.join(joint, F.col("fingerprint") == F.col("print"), "left")
                   .select(F.col("fingerprint").alias("print"),
                           F.coalesce("component_first", "first").alias("component_id")), "simhash-groups")
    return (signed.join(named, F.col("fingerprint") == F.col("print"))
            .select("doc_id", "fingerprint", "component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                  most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest ``doc_id`` stays.

    Documents without an id come last, by a hash of their text. Of rows that repeat the document
    that stays, id and text alike, one stays.
    """
    text_hash = F.xxhash64("text")
    keyed = docs.select("text", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id",
                                         text_hash.alias("text_hash")).alias("doc_id"))
    groups = near_duplicates(keyed, shingle_words, most_bits)
    kept = stored(groups.where("doc_id = component_id")
                  .groupBy(F.col("doc_id.doc_id").alias("__id"), F.col("doc_id.text_hash").alias("__hash"))
                  .agg(F.count(F.lit(1)).alias("__rows")), "simhash-kept")
    rows = docs.select(F.struct("*").alias("__row"), F.col("doc_id").alias("__doc"),
                       text_hash.alias("__text"))
    same = F.col("__doc").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__hash"))
    single = rows.join(kept.where("__rows = 1"), same, "left_semi")
    repeated = (rows.join(kept.where("__rows > 1"), same, "left_semi")
                .groupBy("__doc", "__text").agg(F.first("__row").alias("__row")))
    return single.select("__row").unionByName(repeated.select("__row")).select("__row.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of near duplicates of every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
