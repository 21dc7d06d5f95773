"""Naming the language of a text by unigram pieces, summed over all ways to cut a word.

The pieces are those of a public tokenizer's vocabulary. Each language has its own probability for
every piece; a word's probability is the sum over all its segmentations of the product of their
pieces, which a forward pass computes without listing them.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.text import KeyTable, as_bytes, mixed, slices
from fleetstream.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
UNKNOWN = "und"
#: Labelled documents per language that the model learns from, on average at most.
TRAINING_DOCUMENTS = 500
#: Pieces of up to this many bytes fit one machine word; longer ones are looked up by a hash.
PIECE_BYTES = 8
#: Longer words are summed over in stretches of this many bytes, each going on where the last one ended.
#: The model learns from such stretches one by one.
STRETCH_BYTES = 32
#: Words whose scores a task remembers.
REMEMBERED_WORDS = 200_000
ROUNDS = 3
#: How many observations the pooled pieces of all languages count for in each language.
POOLED_WEIGHT = 200.0
#: No piece is less likely, so that a stretch of pieces never seen still has a probability above 0.
LEAST_CHANCE = 1e-9

#: A-Z in lower case, a-z and non-ASCII as they are, anything else a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0x80 else 32
                for c in range(256))
ASCII_LETTER = re.compile(b"[A-Za-z]")


def long_keys(words: list[np.ndarray], length: int) -> np.ndarray:
    """A hash of pieces of ``length`` bytes; ``words`` holds eight bytes each, the last ones first."""
    key = np.full(len(words[0]), length, np.uint64)
    for place, word in enumerate(words):
        some = min(8, length - 8 * place)
        key = mixed((key * np.uint64(0x9E3779B97F4A7C15)) ^ (word & np.uint64((1 << 8 * some) - 1)))
    return key


class Pieces:
    """Distinct pieces, found wherever they end in a sequence of bytes."""

    def __init__(self, pieces: Iterable[bytes]):
        self.texts = sorted(pieces, key=lambda piece: (len(piece) > PIECE_BYTES, piece))
        long = [piece for piece in self.texts if len(piece) > PIECE_BYTES]
        self.short_count = len(self.texts) - len(long)
        self.short = KeyTable(np.array([int.from_bytes(piece, "big") for piece in self.texts[:self.short_count]],
                                       np.uint64))
        self.lengths = sorted({len(piece) for piece in long})
        self.longest = max([PIECE_BYTES, *self.lengths])
        words = [[int.from_bytes(piece[max(0, end - 8):end], "big") for end in range(len(piece), 0, -8)]
                 for piece in long]
        self.long = KeyTable(np.array([long_keys([np.array([word], np.uint64) for word in own], len(piece))[0]
                                       for piece, own in zip(long, words)], np.uint64))
        self.tails = KeyTable(np.unique(np.array([own[0] for own in words], np.uint64)))

    def __len__(self) -> int:
        return len(self.texts)

    def find(self, data: np.ndarray) -> tuple[list[np.ndarray], list[tuple[int, np.ndarray, np.ndarray]]]:
        """For each length up to ``PIECE_BYTES`` the piece that ends at each byte, -1 for none; for each
        longer length the places where one ends, and which."""
        packed, short, long = np.zeros(len(data), np.uint64), [], []
        for length in range(PIECE_BYTES):
            packed[length:] |= data[:max(0, len(data) - length)] << np.uint64(8 * length)
            rows = self.short.find(packed)
            rows[(packed >> np.uint64(8 * length)) == 0] = -1
            short.append(rows)
        ends = np.flatnonzero(self.tails.find(packed) >= 0) if self.lengths else np.zeros(0, np.int64)
        for length in self.lengths:
            ends = ends[ends >= length - 1]
            rows = self.long.find(long_keys([packed[ends - back] for back in range(0, length, 8)], length))
            long.append((length, ends[rows >= 0], rows[rows >= 0] + self.short_count))
        return short, long


def vocabulary(path: str) -> Pieces:
    """The pieces of a vocabulary file; a word's start is a space. All single bytes are pieces too, so
    every text can be cut."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {bytes([byte]) for byte in range(1, 256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            pieces.add(model.id_to_piece(i).replace("▁", " ").encode())
    return Pieces(piece for piece in pieces if piece)


class LanguageModel(NamedTuple):
    """``chances[piece, language]``, with a last row of zeros for what is no piece."""

    languages: list
    pieces: Pieces
    chances: np.ndarray


class Lattice:
    """All pieces in some stretches of bytes, by the place where they end."""

    def __init__(self, stretches: list[bytes], model: LanguageModel):
        self.order = np.argsort([-len(s) for s in stretches], kind="stable")
        sizes = np.array([len(s) for s in stretches])
        begins = np.cumsum(sizes) - sizes
        self.starts = begins[self.order]
        self.sizes = sizes[self.order]
        self.chances = model.chances
        data = np.frombuffer(b"".join(stretches), np.uint8).astype(np.uint64)
        self.found, long = model.pieces.find(data)
        rank = np.argsort(self.order)
        #: Longer pieces by the place where they end: their length, the stretches and the pieces.
        self.long: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
        for length, ends, rows in long:
            stretch = np.searchsorted(begins, ends, "right") - 1
            places = ends - begins[stretch]
            for place in np.unique(places[places >= length - 1]).tolist():
                here = places == place
                self.long.setdefault(place, []).append((length, rank[stretch[here]], rows[here]))

    def active(self, place: int) -> int:
        """How many stretches, longest first, have a byte at ``place``."""
        return int(np.searchsorted(-self.sizes, -place))

    def forward(self, known: np.ndarray | None = None) -> np.ndarray:
        """``sums[place, stretch, language]``: the probability of the bytes before ``place``.

        ``known`` gives the first of them, where the stretches start with bytes already summed over.
        """
        longest = int(self.sizes[0])
        sums = np.zeros((longest + 1, len(self.sizes), self.chances.shape[1]))
        known = np.ones((1, *sums.shape[1:])) if known is None else known[:, self.order]
        sums[:len(known)] = known
        for place in range(len(known) - 1, longest):
            n = self.active(place)
            at = self.starts[:n] + place
            for length in range(1, min(PIECE_BYTES, place + 1) + 1):
                rows = self.found[length - 1].take(at)
                sums[place + 1, :n] += sums[place + 1 - length, :n] * self.chances.take(rows, 0, mode="wrap")
            for length, some, rows in self.long.get(place, ()):
                sums[place + 1, some] += sums[place + 1 - length, some] * self.chances[rows]
        return sums

    def totals(self, sums: np.ndarray) -> np.ndarray:
        """The probability of each whole stretch, in the order they were given."""
        out = np.empty(sums.shape[1:])
        out[self.order] = sums[self.sizes, np.arange(len(self.sizes))]
        return out

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used in each language, ``weights[stretch, language]`` times over."""
        sums, weights = self.forward(), weights[self.order]
        after = np.zeros_like(sums)
        after[self.sizes, np.arange(len(self.sizes))] = weights / sums[self.sizes, np.arange(len(self.sizes))]
        used = np.zeros_like(self.chances)
        for place in reversed(range(int(self.sizes[0]))):
            n = self.active(place)
            at = self.starts[:n] + place
            ending = list(self.long.get(place, ()))
            for length in range(1, min(PIECE_BYTES, place + 1) + 1):
                rows = self.found[length - 1][at]
                hit = np.flatnonzero(rows >= 0)
                ending.append((length, hit, rows[hit]))
            for length, hit, rows in ending:
                through = after[place + 1, hit] * self.chances[rows]
                for language in range(used.shape[1]):
                    used[:, language] += np.bincount(
                        rows, through[:, language] * sums[place + 1 - length, hit, language], len(used))
                after[place + 1 - length, hit] += through
        return used


def stretches(word: bytes) -> list[bytes]:
    spaced = b" " + word
    return [spaced[i:i + STRETCH_BYTES] for i in range(0, len(spaced), STRETCH_BYTES)]


def word_scores(words: list[bytes], model: LanguageModel) -> np.ndarray:
    """``log P(word)`` for every word and language."""
    scores = np.zeros((len(words), len(model.languages)))
    step = max(64, (1 << 15) // max(1, len(model.languages)))
    long = np.array([len(word) >= STRETCH_BYTES for word in words], bool)
    for rows, score in ((np.flatnonzero(~long), _short_scores), (np.flatnonzero(long), _long_scores)):
        for i in range(0, len(rows), step):
            some = rows[i:i + step]
            scores[some] = score([b" " + words[row] for row in some], model)
    return scores


def _short_scores(words: list[bytes], model: LanguageModel) -> np.ndarray:
    lattice = Lattice(words, model)
    return np.log(lattice.totals(lattice.forward()))


def _long_scores(words: list[bytes], model: LanguageModel) -> np.ndarray:
    """Sums over words stretch by stretch. Each stretch starts with the last bytes of the one before, as far
    back as a piece can reach, and with their sums, scaled so that they never vanish."""
    reach = model.pieces.longest
    words = [bytes(reach) + word for word in words]
    scores = np.zeros((len(words), len(model.languages)))
    rows, at = np.arange(len(words)), 0
    known = np.zeros((reach + 1, *scores.shape))
    known[reach] = 1
    while len(rows):
        end = at + reach + STRETCH_BYTES
        lattice = Lattice([words[row][at:end] for row in rows], model)
        sums = lattice.forward(known)
        totals = lattice.totals(sums)
        scores[rows] += np.log(totals)
        going = np.array([len(words[row]) > end for row in rows], bool)
        rows, at = rows[going], at + STRETCH_BYTES
        known = sums[-reach - 1:, np.argsort(lattice.order)[going]] / totals[going]
    return scores


def learn(counts: dict[bytes, np.ndarray], languages: list, pieces: Pieces,
          rounds: int = ROUNDS) -> LanguageModel:
    """Estimates the pieces' probabilities from ``counts[word][language]`` by expectation
    maximisation: each round cuts the words by the last round's probabilities."""
    chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    chances[-1] = 0
    model = LanguageModel(languages, pieces, chances)
    parts = [(part, count) for word, count in counts.items() for part in stretches(word)]
    for _ in range(rounds if parts else 0):
        used = np.zeros_like(chances)
        for i in range(0, len(parts), 1 << 13):
            some = parts[i:i + (1 << 13)]
            used += Lattice([part for part, _ in some], model).expected(
                np.array([count for _, count in some], float))
        pooled = (used.sum(axis=1, keepdims=True) + 0.01)
        chances = used + POOLED_WEIGHT * pooled / pooled.sum()
        chances[-1] = 0
        chances = np.maximum(chances / chances.sum(axis=0), LEAST_CHANCE)
        chances[-1] = 0
        model = model._replace(chances=chances)
    return model


class Namer:
    """Names the language of texts, remembering the scores of words it has seen."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)))

    def name(self, texts: list[bytes]) -> tuple[list, list[float]]:
        """The likeliest language of each text, and its probability if all are equally common."""
        if len(self.places) > REMEMBERED_WORDS:
            self.forget()
        words = [text.translate(LETTERS).split() for text in texts]
        new = [word for word in {word for some in words for word in some} if word not in self.places]
        if new and self.model.languages:
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.scores = np.concatenate([self.scores, word_scores(new, self.model)])
        languages, chances = [], []
        for text, some in zip(texts, words):
            if not self.model.languages or not some or not (
                    ASCII_LETTER.search(text) or any(map(str.isalpha, text.decode(errors="replace")))):
                languages.append(None)
                chances.append(0.0)
                continue
            total = self.scores[[self.places[word] for word in some]].sum(axis=0)
            best = int(total.argmax())
            languages.append(self.model.languages[best])
            chances.append(float(1 / np.exp(total - total[best]).sum()))
        return languages, chances


def held_out() -> Column:
    """Documents that nothing is learned from: a quarter, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, vocabulary_path: str,
          documents_per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learns from about ``documents_per_language`` documents of every labelled language at most,
    chosen by a hash of their id. Spark counts their words; the driver gets the counts."""
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out())
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return learn({}, [], vocabulary(vocabulary_path))
    share = F.get(F.array(*(F.lit(documents_per_language / sizes[name]) for name in languages)),
                  F.col("place"))
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("long") - 1
    chosen = labelled.withColumn("place", place).where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).select("place", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in set(batch["place"].to_pylist()):
                own = batch.filter(pa.compute.equal(batch["place"], place))
                words = Counter(word for text in as_bytes(own["text"])
                                for word in text.translate(LETTERS).split())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place] * len(words), pa.int64()), pa.array(list(words), pa.binary()),
                     pa.array(list(words.values()), pa.int64())], names=["place", "word", "n"])

    rows = (chosen.mapInArrow(count, "place long, word binary, n long")
            .groupBy("place", "word").agg(F.sum("n").alias("n")).toArrow())
    counts: dict[bytes, np.ndarray] = {}
    for place, word, n in zip(*(rows[name].to_pylist() for name in ("place", "word", "n"))):
        counts.setdefault(word, np.zeros(len(languages)))[place] += n
    return learn(dict(sorted(counts.items())), languages, vocabulary(vocabulary_path))


def named_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row, by its whole text.

    ``lang_pred`` is a learned language, or ``und`` with score 0 where the text is null or has no
    letter; ``score`` is the language's probability among the learned ones.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        namer = Namer(model.value)
        for batch in batches:
            texts, languages, scores = as_bytes(batch["text"]), [], []
            for start, end in slices(texts):
                some, chances = namer.name(texts[start:end])
                languages += [UNKNOWN if one is None else one for one in some]
                scores += chances
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(languages, pa.string()),
                 pa.array(scores, pa.float64())], names=["doc_id", "held_out", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        name, f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """The language of every document, learned from the labelled ones.

    The vocabulary file lies in ``tokenizer_dir``, by default the folder in ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, tables_dir, "documents")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return named_languages(docs, train(docs, path))
