"""Grading documents with an ordinal regression on hashed text features.

Grades are ordered: 0 toxic, 1 poor, 2 good. One set of weights places a text on a line, and ordered
thresholds cut the line into grades, which gives an expected grade and the probability of reaching
any grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.text import LOWER, as_bytes, run_hashes, slices
from fleetstream.sources.tables import read_table

GRADES = 3
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 20_000
#: A document stays when it is good with at least this probability.
LEAST_PROBABILITY = 0.5
TEXT_FEATURES = 1 << 22
SHAPES, LEVELS = 4, 16
#: Features of fewer training documents have no weight.
LEAST_DOCUMENTS = 5

_LOWER = np.frombuffer(LOWER, np.uint8)
#: 0 for ASCII white space and control characters, 1 for letters, digits and non-ASCII, 2 for others.
_KIND = np.array([0 if c <= 0x20 else 1 if c >= 0x80 or chr(c).isalnum() else 2 for c in range(256)],
                 np.uint8)


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of all texts in turn, and where each text's features start.

    Features are hashed runs of letters or of signs, lower-cased, and the levels of four shares:
    words that repeat the word before, runs of signs, capitals, and long words.
    """
    sizes = np.array([len(text) + 1 for text in texts])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    kinds = _KIND[data]
    edges = np.flatnonzero(np.diff(kinds, prepend=np.uint8(0)))
    starts, ends = edges, np.append(edges[1:], len(data))
    starts, ends = starts[kinds[edges] > 0], ends[kinds[edges] > 0]
    hashes = run_hashes(_LOWER[data], starts, ends)
    owner = np.searchsorted(begins, starts, side="right") - 1
    is_word = kinds[starts] == 1

    def per_text(which: np.ndarray) -> np.ndarray:
        return np.bincount(which, minlength=len(texts))

    words, of_word = hashes[is_word], owner[is_word]
    again = (words[1:] == words[:-1]) & (of_word[1:] == of_word[:-1])
    n_words = np.maximum(per_text(of_word), 1)
    capitals = np.searchsorted(begins, np.flatnonzero((data >= 65) & (data <= 90)), side="right") - 1
    shares = np.array([
        per_text(of_word[1:][again]) / n_words, per_text(owner[~is_word]) / n_words,
        per_text(capitals) / np.maximum(sizes, 2),
        per_text(of_word[(ends - starts)[is_word] > 12]) / n_words])
    levels = np.minimum(np.ceil(shares * LEVELS), LEVELS - 1).astype(np.int64)
    shapes = TEXT_FEATURES + np.arange(SHAPES)[:, None] * LEVELS + levels
    found = np.concatenate([(hashes >> np.uint64(42)).astype(np.int64), shapes.ravel()])
    of = np.concatenate([owner, np.tile(np.arange(len(texts)), SHAPES)])
    both = np.unique(of << 32 | found)
    return both & 0xFFFFFFFF, np.searchsorted(both >> 32, np.arange(len(texts)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(ids: np.ndarray, starts: np.ndarray, grades: np.ndarray, steps: int = 300,
        rate: float = 0.03, shrink: float = 1e-4) -> GradeModel:
    """Fits weights and ordered thresholds by gradient steps on all rows at once (Adam)."""
    weights = np.zeros(TEXT_FEATURES + SHAPES * LEVELS, np.float32)
    cuts = np.append(-np.ones(1), np.zeros(GRADES - 2))  # the first threshold, then log gaps
    if not len(grades):
        return GradeModel(weights, np.append(-1.0, np.zeros(GRADES - 2)))
    counts = np.bincount(ids, minlength=len(weights))
    known = np.flatnonzero(counts >= min(LEAST_DOCUMENTS, len(grades)))
    place = np.full(len(weights), len(known))
    place[known] = np.arange(len(known))
    ids = place[ids]
    lengths = np.diff(np.append(starts, len(ids)))
    theta = np.concatenate([np.zeros(len(known) + 1), cuts])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        own, cuts = theta[:len(known) + 1], theta[len(known) + 1:]
        thresholds = np.cumsum(np.append(cuts[0], np.exp(cuts[1:])))
        line = np.add.reduceat(own[ids], starts)
        below = np.concatenate([np.zeros((1, len(line))), _sigmoid(thresholds[:, None] - line),
                                np.ones((1, len(line)))])
        rows = np.arange(len(line))
        upper, lower = below[grades + 1, rows], below[grades, rows]
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.bincount(ids, np.repeat(upper + lower - 1, lengths), len(own)) / len(line)
        moves = np.zeros(GRADES - 1)
        np.add.at(moves, np.minimum(grades, GRADES - 2),
                  np.where(grades < GRADES - 1, upper * (1 - upper) / chance, 0))
        np.add.at(moves, np.maximum(grades - 1, 0),
                  np.where(grades > 0, -lower * (1 - lower) / chance, 0))
        moves = np.cumsum(moves[::-1])[::-1] / len(line)  # a gap moves all thresholds above it
        moves[1:] *= np.exp(cuts[1:])
        gradient = np.concatenate([slope - shrink * own, moves])
        gradient[len(known)] = 0  # features without a weight
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta = theta + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[known] = theta[:len(known)]
    cuts = theta[len(known) + 1:]
    return GradeModel(weights, np.cumsum(np.append(cuts[0], np.exp(cuts[1:]))))


def reaching(model: GradeModel, texts: list[bytes]) -> np.ndarray:
    """For each text, the probabilities that its grade is at least 1, 2 and so on."""
    chances = [np.zeros((0, GRADES - 1))]
    for start, end in slices(texts):
        ids, starts = features(texts[start:end])
        line = np.add.reduceat(model.weights[ids].astype(float), starts)
        chances.append(_sigmoid(line[:, None] - model.thresholds))
    return np.concatenate(chances)


def grades(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` from ``quality`` and ``toxic`` flags; of repeated labels the worst counts.
    Documents that are not toxic and have no quality flag have no grade."""
    grade = (F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
             .when(F.col("quality") == 1, 2))
    return (labels.where("doc_id is not null").groupBy("doc_id")
            .agg(F.min(grade).alias("grade")).where("grade is not null"))


def train(docs: DataFrame, graded: DataFrame, rows: int = TRAINING_ROWS) -> GradeModel:
    """Fits the model on at most ``rows`` graded documents, chosen by a hash of their id.

    Spark computes the features; the driver gets those of the chosen documents only. Without any
    graded document all weights are 0 and every document counts as good.
    """
    chosen = graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(chosen.withColumnRenamed("doc_id", "__id")), F.col("doc_id") == F.col("__id"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = as_bytes(batch["text"]), []
            for start, end in slices(texts):
                ids, starts = features(texts[start:end])
                found += [part.astype(np.int32).tobytes() for part in np.split(ids, starts[1:])]
            yield pa.RecordBatch.from_arrays([batch["grade"].cast(pa.int64()), pa.array(found, pa.binary())],
                                             names=["grade", "ids"])

    table = (labelled.select("grade", "text")
             .mapInArrow(extract, "grade long, ids binary").toArrow())
    parts = table["ids"].to_pylist()
    lengths = np.array([len(part) // 4 for part in parts], np.int64)
    return fit(np.frombuffer(b"".join(parts), np.int32).astype(np.int64),
               np.cumsum(lengths) - lengths, table["grade"].to_numpy())


def graded_documents(docs: DataFrame, model: GradeModel,
                     least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """``doc_id, expected_grade, good_probability, keep`` for every row, by its whole text.

    Null texts are graded like empty ones.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = reaching(model.value, as_bytes(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(chances.sum(axis=1)), pa.array(chances[:, -1]),
                 pa.array(chances[:, -1] >= least_probability)],
                names=["doc_id", "expected_grade", "good_probability", "keep"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        grade, f"doc_id {kind}, expected_grade double, good_probability double, keep boolean")


def only_good(docs: DataFrame, model: GradeModel,
              least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` that are good with at least the given probability, unchanged."""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = reaching(model.value, as_bytes(batch["text"]))
            yield batch.filter(pa.array(chances[:, -1] >= least_probability))

    return docs.mapInArrow(select, docs.schema)


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grade of every document, by a model fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return graded_documents(docs, train(docs, grades(read_table(spark, tables_dir, "labels"))))
