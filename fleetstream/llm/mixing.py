"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.llm.tables import checkpointed, stored
from fleetstream.sources.tables import read_table

MOST_REPEATS = 3
WEIGHTS = (5, 2, 1)
#: Rows that one task orders at a time, on average.
BLOCK_ROWS = 1 << 18


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Adds ``weight``: the given weights in turn, by source in code point order, null last.

    ``sources`` has one row per source, so the ordering holds names only, never documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))


def with_targets(sources: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``, ``weight``).

    The targets share the total size by weight. None exceeds ``most_repeats`` times its source's
    size; what lies above is shared again among the others by weight. Taken in order of limit per
    weight, sources stop at their limit as long as it is below their share of what is left, so one
    ordered pass finds the shares that repeated resharing would reach. A weight of zero or less
    gives a target of zero.
    """
    limit = F.col("source_size") * F.lit(float(most_repeats))
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    ranked = Window.orderBy(F.when(weight > 0, limit / weight).asc_nulls_last(), F.col("source"))
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    onward = ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum(F.when(weight > 0, limit)).over(before), F.lit(0.0))
    shares = (sources
              .withColumn("__level", F.when(weight > 0, left / F.sum(weight).over(onward)))
              .withColumn("__limit", limit))
    capped = F.col("__limit") <= F.col("__level") * F.col("weight")
    # Past the capped sources the level is the same for all; the first one's is free of rounding.
    level = F.first(F.when(~capped, F.col("__level")), ignorenulls=True).over(everything)
    target = F.when(F.coalesce(capped, F.lit(False)), F.col("__limit")).otherwise(
        F.least(F.col("__limit"), level * F.col("weight")))
    target = F.when(F.col("weight") > 0, target).otherwise(F.lit(0.0))
    return shares.withColumn("target", target).drop("__level", "__limit")


def with_copies(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to ``sized`` (``source``, ``size``, ``key``, ``row``).

    Within a source every document expects ``target / source_size`` copies. Lined up by size, the
    expected copies are summed from a random offset, and a document is emitted once for each whole
    number its stretch crosses: its copies are the expected number rounded up or down, and because
    neighbours are of like size the words taken stay within about one document of the target.

    No task holds a source: the line is cut into blocks by size and, where many documents are of
    like size, by hash, and a block starts where the blocks before it end.
    """
    slots = max(1, -(-sized.count() // BLOCK_ROWS))
    band = F.floor(F.log2(F.col("size") + 1) * 16).cast("int")
    sized = sized.withColumn("__band", band).withColumn(
        "__slot", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(slots)).cast("int"))
    block = ["source", "__band", "__slot"]
    counts = sized.groupBy(*block).agg(F.count(F.lit(1)).alias("__rows"))
    earlier = (Window.partitionBy("source").orderBy("__band", "__slot")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (counts.withColumn("__start", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
              .drop("__rows").withColumnRenamed("source", "__source"))
    starts = (starts.join(targets.withColumnRenamed("source", "__of"),
                          F.col("__source").eqNullSafe(F.col("__of"))).drop("__of", "weight")
              .withColumnsRenamed({"__band": "__b", "__slot": "__s"}))
    line = Window.partitionBy(*block).orderBy("size", F.xxhash64("key", F.lit(seed)), "key", "row")
    placed = sized.withColumn("__place", F.row_number().over(line) - 1).join(
        starts, F.col("source").eqNullSafe(F.col("__source"))
        & (F.col("__band") == F.col("__b")) & (F.col("__slot") == F.col("__s")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.col("__start") + F.col("__place")
    copies = F.floor(offset + (place + 1) * rate) - F.floor(offset + place * rate)
    return (placed.withColumn("copies", F.least(copies, F.ceil(rate)).cast("int"))
            .drop("__band", "__slot", "__b", "__s", "__source", "__start", "__place"))


def planned(docs: DataFrame, row: Column, weights: Sequence[float], most_repeats: float,
            seed: int) -> DataFrame:
    """The copies of each row of ``docs``, with ``row`` to tell apart those that share a ``doc_id``."""
    sized = checkpointed(docs.select(F.col("doc_id").alias("key"), "source",
                                     word_count(F.col("text")).alias("size"), row.alias("row")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = with_targets(cyclic_weights(sources, weights), most_repeats)
    return with_copies(sized, checkpointed(targets), seed)


def mixing_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                most_repeats: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, taken, copies``.

    One row per input row. Sources get ``weights`` in turn by name, the null source last, and share
    as many words as the documents hold. A null text has size 0; a source without words has target
    0. Repeated rows are counted and placed like any others. The same rows give the same plan.
    """
    plan = planned(docs, F.lit(0), weights, most_repeats, seed)
    return plan.select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
          most_repeats: float = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the plan takes it.

    Rows are told apart by a stored number, so null and repeated ids don't change how often.
    """
    rows = stored(docs.select(F.struct("*").alias("__row"), F.monotonically_increasing_id().alias("__at")),
                  "rows-to-mix")
    plan = (planned(rows.select("__row.doc_id", "__row.source", "__row.text", "__at"), F.col("__at"), weights, most_repeats, seed)
            .where("copies > 0").select(F.col("row").alias("__id"), F.col("copies").alias("__copies")))
    return (rows.join(plan, F.col("__at") == F.col("__id"))
            .select("__row", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select("__row.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixing plan of all documents."""
    return mixing_plan(read_table(spark, tables_dir, "documents"))
