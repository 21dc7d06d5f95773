"""Placing documents on training shards through a permutation-filled lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.sources.tables import read_table

#: A prime; with 64 shards each gets about 1024 slots, so that shares differ by under 0.1 percent.
TABLE_SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def shard_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that owns it.

    A shard's preference order visits every slot: from an offset in steps of a stride, both hashed
    from its name (any stride works, as the number of slots is prime). The shards take turns, each
    claiming the first free slot in its order. Shares differ by one slot at most, and adding or
    removing a shard moves few other slots.
    """
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct, at least one, and no more than there are slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    wishes, strides = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        wishes.append(int.from_bytes(digest[:8], "big") % slots)
        strides.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner, claimed = [-1] * slots, 0
    while True:
        for shard, stride in enumerate(strides):
            slot = wishes[shard]
            while owner[slot] >= 0:
                slot = (slot + stride) % slots
            owner[slot], wishes[shard] = shard, (slot + stride) % slots
            claimed += 1
            if claimed == slots:
                return owner


def with_shard(docs: DataFrame, shards: Sequence[str] = SHARDS, slots: int = TABLE_SLOTS,
               without_id: Sequence[str] = ("text",), slot_column: str = "slot",
               shard_column: str = "shard") -> DataFrame:
    """``docs`` with the slot its ``doc_id`` hashes to and the shard that owns the slot.

    The lookup table has ``slots`` rows whatever the input, and is broadcast; documents don't move.
    Rows with the same ``doc_id`` share a shard. Rows with a null ``doc_id`` are spread by the
    columns ``without_id`` instead. Existing columns of the two names are replaced.
    """
    names = docs.sparkSession.range(1).select(F.posexplode(F.split(
        F.lit(",".join(map(str, shard_table(shards, slots)))), ",")).alias("__at", "__owner"))
    table = names.select("__at", F.get(F.array(*map(F.lit, shards)),
                                       F.col("__owner").cast("int")).alias("__shard"))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(*without_id)).otherwise(F.xxhash64("doc_id"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (slot_column, shard_column)])
                       .alias("__row"), F.pmod(key, F.lit(slots)).cast("int").alias("__slot"))
    return (rows.join(F.broadcast(table), F.col("__slot") == F.col("__at"))
            .select("__row.*", F.col("__slot").alias(slot_column), F.col("__shard").alias(shard_column)))


def write_shards(docs: DataFrame, path: str, files_per_shard: int = 1, **options) -> None:
    """Writes ``docs`` with their shards under ``path``, one folder ``shard=<name>`` per shard."""
    spread = F.pmod(F.xxhash64("doc_id", "text"), F.lit(files_per_shard))
    placed = with_shard(docs, **options)
    placed.repartition("shard", spread).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, slot, shard`` of every document."""
    light = ["source", "lang", "n_chars"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", *light)
    return with_shard(docs, without_id=light).drop(*light)
