"""Words that differ by one letter, and the more frequent form that a rare one is a variant of.

Words are matched by chunks. The shorter word of a pair, or either if they are equally long, is cut into
two disjoint chunks; the other offers its positional grams. One inserted, deleted or replaced letter
leaves one of the chunks whole, and it stands in the other word at the same place or one further on. So
words only meet on an equal chunk at such a place, and are then compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.tables import stored

LETTERS = "a-zÀ-ÿ"
LEAST_LETTERS = 5
LEAST_TIMES = 3
#: Where more words than this share a chunk, what remains of them is cut into chunks again.
CROWDED = 100


def lower_letters(text: str = "text") -> F.Column:
    """``text`` with only A-Z in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def letter_runs(text: F.Column) -> F.Column:
    """The longest possible runs of letters in a text from :func:`lower_letters`."""
    return F.regexp_extract_all(text, F.lit(f"[{LETTERS}]+"), F.lit(0))


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS,
                least_times: int = LEAST_TIMES) -> DataFrame:
    """``word, n``: the words of all texts and how often they occur, without short and rare ones."""
    words = docs.select(F.explode(letter_runs(lower_letters())).alias("word"))
    return (words.where(F.length("word") >= least_letters).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_times))


def _cut(rows: DataFrame) -> DataFrame:
    """Cuts what is open of each word in two, and keys it by all the rest, so by one more chunk.

    A row stands for a word in a comparison with words of ``size`` letters. It has ``surplus`` letters
    more than that, and is open from letter ``low`` up to ``high + surplus``.
    """
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.explode(F.array(F.struct(F.col("low"), middle.alias("high")),
                               F.struct(middle.alias("low"), F.col("high"))))
    cut = rows.select("word", "n", "offers", "size", "surplus", halves.alias("open")).select(
        "word", "n", "offers", "size", "surplus", "open.low", "open.high")
    before = F.substring("word", F.lit(1), F.col("low"))
    behind = F.substring("word", F.col("high") + F.col("surplus") + 1, F.length("word"))
    return cut.withColumn("key", F.xxhash64("size", "low", "high", before, behind))


def near_words(words: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``word, n, near, near_n`` for every pair of words one letter apart, in both directions.

    ``words`` has distinct ``word`` and a count ``n``. No more than ``crowded`` words meet on one chunk:
    the others are told apart by further chunks, down to a single open letter.
    """
    size = F.length("word")
    role = F.explode(F.array(*[F.struct(F.lit(offers).alias("offers"), F.lit(surplus).alias("surplus"))
                               for offers, surplus in ((False, 0), (True, 0), (True, 1))]))
    rows = (words.select("word", "n", role.alias("role"))
            .select("word", "n", "role.*").withColumn("size", size - F.col("surplus"))
            .where("size > 0").withColumn("low", F.lit(0)).withColumn("high", F.col("size")))
    pairs = None
    while rows is not None:
        rows = stored(_cut(rows), "word-chunks")
        full = stored(rows.where("high - low > 1").groupBy("key").count()
                      .where(F.col("count") > crowded).select("key"), "crowded-chunks")
        rest = None if full.isEmpty() else rows.join(full, "key", "left_semi")
        met = rows if rest is None else rows.join(full, "key", "left_anti")
        chunks = met.where("not offers").select("key", "word", "n")
        grams = met.where("offers").select(
            "key", F.col("word").alias("near"), F.col("n").alias("near_n"), "surplus")
        found = (chunks.join(grams, "key")
                 .where(((F.col("surplus") == 1) | (F.col("word") < F.col("near")))
                        & (F.levenshtein("word", "near", 1) == 1))
                 .select("word", "n", "near", "near_n"))
        pairs = found if pairs is None else pairs.unionByName(found)
        rows = rest
    pairs = pairs.distinct()
    return pairs.unionByName(pairs.select(
        F.col("near").alias("word"), F.col("near_n").alias("n"),
        F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``word`` to ``form`` ends. Each pass doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left"), "word-roots")
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS,
                      least_times: int = LEAST_TIMES, times_as_frequent: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts.

    ``form`` is the most frequent of the ``n_near`` words one letter apart (ties: the first in code-point
    order) if it occurs at least ``times_as_frequent`` times as often as the word, else null. ``root``
    ends the chain of forms. Words are runs of Latin letters, with A-Z in lower case. Null and empty
    texts have none; repeated rows count again. Texts are only read to count words; all that follows
    works on distinct words.
    """
    words = stored(word_counts(docs, least_letters, least_times), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = (near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
            .withColumn("frequent", -F.col("best.rank") >= times_as_frequent * F.col("n"))
            .select("word", "n_near", F.when(F.col("frequent"), F.col("best.near")).alias("form"),
                    F.when(F.col("frequent"), -F.col("best.rank")).alias("form_n")))
    near = stored(near, "near-words")
    return (words.join(near, "word", "left")
            .join(_roots(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
