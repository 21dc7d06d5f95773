"""Scoring texts by prediction by partial matching, next to a smoothed word model.

The predictor looks up how often each byte followed the last bytes. Where a byte never followed
them, it escapes to one byte less of context, and there leaves out the bytes that the longer context
would have predicted. Counts are gathered from all training texts before any text is scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.llm.tables import stored
from fleetstream.llm.text import LOWER, KeyTable, as_bytes, slices
from fleetstream.sources.tables import read_table

#: Bytes of context.
ORDER = 4
#: Size of the list of sequences that every task holds; the chances of others are joined.
COMMON_SEQUENCES = 1_500_000
#: Sequences of about so many are looked at together when others' chances are worked out.
SEQUENCES_AT_ONCE = 1_000_000
#: Size of the word list that every task holds; the other words' counts are joined.
COMMON_WORDS = 100_000
#: Bytes that no UTF-8 text contains stand before a text and after it.
BEFORE, AFTER = b"\xfe", b"\xff"
#: A-Z in lower case. In damaged text the two bytes above become another that is no UTF-8.
FOLDED = LOWER[:0xFE] + b"\xfd\xfd"
SYMBOLS = 255
ADDED = 0.1


def sequences(texts: list[bytes], order: int = ORDER) -> np.ndarray:
    """Every byte of the texts, and each text's end, packed with the ``order`` bytes before it.

    A 1 above the packed bytes tells sequences of different lengths apart.
    """
    gap = BEFORE * order
    data = np.frombuffer(gap + (AFTER + gap).join(texts) + AFTER, np.uint8)
    packed = np.full(len(data) - order, 1 << 8 * (order + 1), np.uint64)
    for back in range(order + 1):
        packed |= data[order - back:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    return packed[data[order:] != BEFORE[0]]


def shortened(packed: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes of packed sequences, packed the same way."""
    return packed & np.uint64((1 << 8 * length) - 1) | np.uint64(1 << 8 * length)


class Predictor:
    """Log10 probabilities of bytes after their context, from counts of sequences.

    If a sequence is held, so are its own last bytes: ``packed`` and ``counts`` cover all lengths
    from 1 to ``order + 1``.
    """

    def __init__(self, packed: np.ndarray, counts: np.ndarray, order: int = ORDER):
        self.order = order
        self.held = KeyTable(packed)
        self.logs = np.log10(counts)
        contexts, of = np.unique(packed >> np.uint64(8), return_inverse=True)
        self.contexts = KeyTable(contexts)
        total, kinds = np.bincount(of, counts), np.bincount(of).astype(float)
        self.norm, self.escape = np.log10(total + kinds), np.log10(kinds / (total + kinds))
        # What remains one context shorter once the bytes known here are left out.
        left, left_kinds = np.ones(len(contexts)), np.ones(len(contexts))
        for length in range(1, order + 1):
            own = np.flatnonzero(contexts >> np.uint64(8 * length) == 1)
            if len(own):
                parents = self.contexts.find(shortened(contexts[own], length - 1))
                ending = np.flatnonzero(packed >> np.uint64(8 * (length + 1)) == 1)
                known = np.bincount(of[ending], counts[self.held.find(shortened(packed[ending], length))],
                                    len(contexts))
                left[own] = total[parents] - known[own]
                left_kinds[own] = kinds[parents] - kinds[own]
        new = left_kinds > 0
        both = np.where(new, left + left_kinds, 1)
        self.left_norm = np.log10(both)
        self.left_escape = np.where(new, np.log10(np.where(new, left_kinds, 1) / both), 0)
        self.direct = self.logs - self.norm[of]
        unseen = SYMBOLS - (kinds[self.contexts.find(np.ones(1, np.uint64))[0]] if len(packed) else 0)
        self.unseen = -np.log10(max(unseen, 1))

    def log_chances(self, packed: np.ndarray) -> np.ndarray:
        """For each full-length sequence, how likely its last byte is after the others."""
        rows = self.held.find(packed)
        if not len(self.logs):
            return np.full(len(packed), self.unseen)
        out = self.direct.take(rows, mode="wrap")
        rest = np.flatnonzero(rows < 0)
        packed, so_far, longer = packed[rest], np.zeros(len(rest)), np.full(len(rest), -1)
        for length in range(self.order, -1, -1):
            context = self.contexts.find(shortened(packed >> np.uint64(8), length))
            row = self.held.find(shortened(packed, length + 1))
            escaped = longer >= 0
            hit = row >= 0
            norm = np.where(escaped, self.left_norm[longer], self.norm[context])
            out[rest[hit]] = (so_far + self.logs[row] - norm)[hit]
            step = np.where(escaped, self.left_escape[longer], self.escape[context])
            so_far = so_far + np.where(context >= 0, step, 0)
            longer = np.where(context >= 0, context, longer)
            packed, rest, so_far, longer = (a[~hit] for a in (packed, rest, so_far, longer))
        out[rest] = so_far + self.unseen
        return out

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The log10 probability of each text, its end included."""
        sizes = np.array([len(text) + 1 for text in texts])
        return np.add.reduceat(self.log_chances(sequences(texts, self.order)), np.cumsum(sizes) - sizes)


def remainder() -> Column:
    """The documents' tenth, by their id; 0 is held out. Documents without an id are in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10, F.lit(-1))


def most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """The rows whose ``n`` reaches the lowest bound that at most ``most`` rows reach.

    The bound is found on a histogram of sixteen bins to a doubling, so that equal counts stay
    together and nothing is sorted.
    """
    bins = F.floor(F.log2("n") * 16).cast("long")
    sizes = {row["bin"]: row["count"] for row in counted.groupBy(bins.alias("bin")).count().collect()}
    bound = max(sizes, default=-1) + 1
    for bin_ in sorted(sizes, reverse=True):
        most -= sizes[bin_]
        if most < 0:
            break
        bound = bin_
    return counted.where(bins >= bound)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts; the empty word counts texts, each of which ends once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())],
                names=["word", "n"])

        for batch in batches:
            for text in as_bytes(batch["text"]):
                words.update(text.translate(FOLDED).split())
                if len(words) > 500_000:
                    yield counted()
                    words.clear()
            words[b""] += batch.num_rows
        yield counted()

    return (docs.select("text").mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def count_sequences(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``packed, n`` of all byte sequences of 1 to ``order + 1`` bytes in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> pa.RecordBatch:
            packed, of = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
            n = np.bincount(of, np.concatenate([n for _, n in parts])).astype(np.int64)
            parts[:] = [(packed, n)]
            return pa.RecordBatch.from_arrays([pa.array(packed.view(np.int64)), pa.array(n)],
                                              names=["packed", "n"])

        for batch in batches:
            texts = [text.translate(FOLDED) for text in as_bytes(batch["text"])]
            for start, end in slices(texts, 1 << 22):
                parts.append(np.unique(sequences(texts[start:end], order), return_counts=True))
                if sum(len(p) for p, _ in parts) > 3_000_000:
                    full = merged()
                    if full.num_rows > 1_000_000:
                        yield full
                        parts.clear()
        if parts:
            yield merged()

    longest = (docs.select("text").mapInArrow(count, "packed long, n long")
               .groupBy("packed").agg(F.sum("n").alias("n")))
    lengths = F.array(*(F.col("packed").bitwiseAND(F.lit((1 << 8 * length) - 1))
                        .bitwiseOR(F.lit(1 << 8 * length)) for length in range(1, order + 2)))
    return longest.select(F.explode(lengths).alias("packed"), "n").groupBy("packed").agg(
        F.sum("n").alias("n"))


def seen_chances(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``packed, n, chance`` of the full-length sequences in ``counts``: how likely the last byte of
    each is after the others."""
    context = Window.partitionBy(F.shiftright("packed", 8))
    seen = F.sum("n").over(context) + F.count(F.lit(1)).over(context)
    return counts.where(F.col("packed") >= 1 << 8 * (order + 1)).select(
        "packed", "n", (F.log10("n") - F.log10(seen)).alias("chance"))


def chances(wanted: DataFrame, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``packed, chance`` of the full-length sequences in ``wanted``, seen or not, by all ``counts``.

    A chance depends on sequences whose contexts end in the same two bytes, and on those of one or
    two bytes, which are few. So the former are dealt out by these two bytes: however large the
    corpus, three bytes remain to tell the sequences of a group apart.
    """
    few = counts.where(F.col("packed") < 1 << 24).select("packed", "n").toArrow()
    short = counts.sparkSession.sparkContext.broadcast(
        (few["packed"].to_numpy().view(np.uint64), few["n"].to_numpy()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch["packed"].to_numpy(), batch["n"].to_numpy()) for batch in batches]
        if not parts:
            return
        packed, n = (np.concatenate(column) for column in zip(*parts))
        packed = packed.view(np.uint64)
        group = (packed >> np.uint64(8) & np.uint64(0xFFFF)).astype(np.int32)
        needed = np.flatnonzero(np.isin(group, group[n == 0]))
        needed = needed[np.argsort(group[needed], kind="stable")]
        ends = np.append(np.flatnonzero(np.diff(group[needed])) + 1, len(needed))
        start = 0
        while start < len(needed):
            end = ends[min(np.searchsorted(ends, start + SEQUENCES_AT_ONCE), len(ends) - 1)]
            own, own_n = packed[needed[start:end]], n[needed[start:end]]
            predictor = Predictor(*(np.concatenate(both) for both in zip(
                short.value, (own[own_n > 0], own_n[own_n > 0]))), order)
            asked = own[own_n == 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(asked.view(np.int64)), pa.array(predictor.log_chances(asked))],
                names=["packed", "chance"])
            start = end

    return (counts.where(F.col("packed") >= 1 << 24).select("packed", "n")
            .union(wanted.select("packed").distinct().withColumn("n", F.lit(0).cast("long")))
            .repartition(F.shiftright("packed", 8).bitwiseAND(F.lit(0xFFFF)))
            .mapInArrow(look_up, "packed long, chance double"))


def scored_by_list(texts: list[bytes], listed: KeyTable, logs: np.ndarray,
                   order: int) -> tuple[np.ndarray, pa.ListArray]:
    """For each text, the sum over its listed sequences, and the others with their times.

    ``logs`` has a last 0 for sequences that are not listed.
    """
    packed = sequences(texts, order)
    sizes = np.array([len(text) + 1 for text in texts])
    starts = np.cumsum(sizes) - sizes
    rows = listed.find(packed)
    other = np.flatnonzero(rows < 0)
    of, others = np.searchsorted(starts, other, "right") - 1, packed[other]
    by_text = np.lexsort((others, of))
    of, others = of[by_text], others[by_text]
    first = np.flatnonzero(np.append(True, (np.diff(of) != 0) | (others[1:] != others[:-1]))[:len(of)])
    pairs = pa.StructArray.from_arrays(
        [pa.array(others[first].view(np.int64)), pa.array(np.diff(np.append(first, len(of))))],
        ["packed", "times"])
    offsets = np.searchsorted(of[first], np.arange(len(texts) + 1))
    return np.add.reduceat(logs[rows], starts), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)


def text_scores(docs: DataFrame, order: int = ORDER, common_sequences: int = COMMON_SEQUENCES,
                common_words: int = COMMON_WORDS) -> DataFrame:
    """Scores of every row by its whole text in lower case; null counts as empty.

    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are words and
    one end per text. ``base_score`` sums their log10 probabilities by smoothed counts, ``score`` is
    the predictor's log10 probability of the text. Both learn from all documents not held out.

    Counts of common words and chances of common byte sequences are at hand in every task. A
    document's other words and sequences are joined with theirs, each once per document, so that
    no word's documents are gathered anywhere. How many are common changes no score.
    """
    training = docs.where(remainder() != 0)
    words = stored(count_words(training), "word-counts")
    totals = words.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("kinds")).first()
    tokens, kinds = totals["tokens"] or 0, totals["kinds"]
    common = most_frequent(words, common_words)
    table = common.toArrow()
    known = dict(zip(table["word"].to_pylist(), np.log10(table["n"].to_numpy() + ADDED).tolist()))
    counts = stored(count_sequences(training, order), "byte-sequences")
    table = most_frequent(seen_chances(counts, order), common_sequences).toArrow()
    models = docs.sparkSession.sparkContext.broadcast(
        (known, KeyTable(table["packed"].to_numpy().view(np.uint64)), np.append(table["chance"].to_numpy(), 0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, listed, chance_logs = models.value
        for batch in batches:
            texts = [text.translate(FOLDED) for text in as_bytes(batch["text"])]
            for start, end in slices(texts):
                sizes, found, sums, rare = [], [], [], []
                for text in texts[start:end]:
                    own = text.split()
                    own.append(b"")
                    logs = list(map(known.get, own))
                    other = Counter(word for word, log in zip(own, logs) if log is None)
                    sizes.append(len(own))
                    found.append(len(own) - other.total())
                    sums.append(sum(log for log in logs if log is not None))
                    rare.append(other)
                offsets = np.cumsum([0, *map(len, rare)])
                pairs = pa.StructArray.from_arrays(
                    [pa.array([word for some in rare for word in some], pa.binary()),
                     pa.array([n for some in rare for n in some.values()], pa.int64())], ["word", "n"])
                by_list, unlisted = scored_by_list(texts[start:end], listed, chance_logs, order)
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["held_out"], pa.array(sizes, pa.int64()),
                     pa.array(found, pa.int64()), pa.array(sums, pa.float64()),
                     pa.array(by_list), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs),
                     unlisted],
                    names=["doc_id", "held_out", "n_tokens", "n_common", "common", "listed", "rare",
                           "unlisted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(
        docs.select("doc_id", (remainder() == 0).alias("held_out"), "text").mapInArrow(
            score, f"doc_id {kind}, held_out boolean, n_tokens long, n_common long, common double, "
                   "listed double, rare array<struct<word: binary, n: long>>, "
                   "unlisted array<struct<packed: long, times: long>>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.inline("rare").alias("word", "times"))
    count = F.coalesce(F.col("n"), F.lit(0))
    by_word = rare.join(words, "word", "left").select(
        "row", (F.col("times") * F.log10(count + ADDED)).alias("other"),
        F.when(count > 0, F.col("times")).alias("n_other"), F.lit(0.0).alias("unlisted"))
    unlisted = scored.select("row", F.inline("unlisted"))
    by_sequence = unlisted.join(chances(unlisted, counts, order), "packed").select(
        "row", F.lit(0.0), F.lit(0).cast("long"), F.col("times") * F.col("chance"))
    sums = by_word.union(by_sequence).groupBy(F.col("row").alias("of")).agg(
        F.sum("other").alias("other"), F.sum("n_other").alias("n_other"), F.sum("unlisted").alias("by_chance"))
    norm = float(np.log10(tokens + ADDED * (kinds + 1)))
    other = F.coalesce(F.col("other"), F.lit(0.0))
    return (scored.join(sums, F.col("row") == F.col("of"), "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce(F.col("n_other"), F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common") + other - F.col("n_tokens") * F.lit(norm)).alias("base_score"),
        (F.col("listed") + F.coalesce(F.col("by_chance"), F.lit(0.0))).alias("score")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scores of every document."""
    return text_scores(read_table(spark, tables_dir, "documents"))
