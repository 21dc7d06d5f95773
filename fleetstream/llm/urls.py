"""Judging URLs by lists of allowed and blocked places, of any length.

A list is one file: the sorted 64-bit digests of its entries, then their texts. Each executor gets a copy
and maps it into memory, so its Python workers share the pages they read, and opening it costs nothing. A
batch of URLs is looked up by one binary search over the digests. The stored text confirms each hit.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.plans.workspace import new_run_folder
from fleetstream.sources.feeds import join_path
from fleetstream.sources.files import write_bytes
from fleetstream.sources.tables import read_table

#: Bytes of rules in one list file, which the driver sorts in memory. More rules make more files.
LIST_BYTES = 1 << 28

#: Which web pages to take: by host and start of the path.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _lower(text: Column | str) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: str = "url") -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: str = "url") -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _weight(rule: str | None) -> tuple[int, int]:
    """Orders rules by their length, then by that of their host."""
    return (len(rule), len(rule.partition("/")[0])) if rule is not None else (-1, -1)


def _digests(texts: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))


class TextList:
    """Distinct texts sorted by digest, as arrays that a file can hold."""

    def __init__(self, keys: np.ndarray, ends: np.ndarray, data: np.ndarray):
        self.keys, self.ends, self.data = keys, ends, data

    @classmethod
    def of(cls, texts: list[str], keys: np.ndarray | None = None) -> tuple[TextList, np.ndarray]:
        """The list, and for each of its places the position in ``texts``."""
        keys = _digests(texts) if keys is None else keys
        order = np.argsort(keys, kind="stable")
        encoded = [texts[i].encode() for i in order]
        ends = np.cumsum([0, *map(len, encoded)], dtype=np.int64)
        return cls(keys[order], ends, np.frombuffer(b"".join(encoded), np.uint8)), order

    def find(self, texts: list[str], keys: np.ndarray | None = None) -> np.ndarray:
        """The place of each text, -1 for those that are not in the list."""
        keys = _digests(texts) if keys is None else keys
        places = np.searchsorted(self.keys, keys)
        found = np.full(len(texts), -1, np.int64)
        hits = np.flatnonzero(self.keys[np.minimum(places, len(self.keys) - 1)] == keys) if len(self.keys) else ()
        for i in hits:
            text, place = texts[i].encode(), int(places[i])
            # Entries with the same digest stand side by side.
            while place < len(self.keys) and self.keys[place] == keys[i]:
                if self.data[self.ends[place]:self.ends[place + 1]].tobytes() == text:
                    found[i] = place
                    break
                place += 1
        return found


class RuleFile:
    """The rules' texts with their verdicts, and their hosts with the lengths of the paths listed there."""

    NAMES = ("rules.keys", "rules.ends", "rules.data", "blocks",
             "hosts.keys", "hosts.ends", "hosts.data", "first", "lengths")

    def __init__(self, name: str, layout: list[tuple[str, int, int]]):
        self.name, self.layout = name, layout

    @classmethod
    def shared(cls, spark: SparkSession, rules: list[tuple[str, str, str]]) -> RuleFile:
        """Writes ``rules`` of (host, path, verdict) and has Spark bring the file to every executor."""
        blocked: dict[str, bool] = {}
        lengths: dict[str, set[int]] = {}
        for host, path, verdict in rules:
            blocked[host + path] = blocked.get(host + path, False) or verdict == "block"
            lengths.setdefault(host, set()).add(len(path))
        texts, order = TextList.of(list(blocked))
        hosts, host_order = TextList.of(list(lengths))
        blocks = np.array(list(blocked.values()), bool)[order]
        paths = [sorted(lengths[host], reverse=True) for host in np.array(list(lengths), object)[host_order]]
        first = np.cumsum([0, *map(len, paths)], dtype=np.int64)
        arrays = [texts.keys, texts.ends, texts.data, blocks, hosts.keys, hosts.ends, hosts.data, first,
                  np.array([length for host in paths for length in host], np.int64)]

        name = f"url-rules-{uuid.uuid4().hex}"
        pieces, layout, size = [], [], 0
        for array in arrays:
            layout.append((array.dtype.str, size, len(array)))
            pieces.append(array.tobytes() + bytes(-array.nbytes % 8))
            size += len(pieces[-1])
        path = join_path(new_run_folder(spark, "url-rules"), name)
        write_bytes(spark, path, pieces)
        spark.sparkContext.addFile(path)
        return cls(name, layout)

    def open(self) -> None:
        path = SparkFiles.get(self.name)
        arrays = {name: np.memmap(path, dtype, "r", offset, (length,)) if length else np.empty(0, dtype)
                  for name, (dtype, offset, length) in zip(self.NAMES, self.layout)}
        self.rules, self.hosts = (TextList(*(arrays[f"{kind}.{part}"] for part in ("keys", "ends", "data")))
                                  for kind in ("rules", "hosts"))
        self.blocks, self.first, self.lengths = arrays["blocks"], arrays["first"], arrays["lengths"]

    def longest(self, hosts: list[str], paths: list[str]) -> list[tuple[str, bool] | None]:
        """The longest rule that fits each host and path, and whether it blocks."""
        domains = {host: [host, *(host[i + 1:] for i, c in enumerate(host) if c == ".")] for host in set(hosts)}
        known = list({domain for own in domains.values() for domain in own})
        listed = {domain: self.lengths[self.first[place]:self.first[place + 1]].tolist()
                  for domain, place in zip(known, self.hosts.find(known)) if place >= 0}
        rows, texts = [], []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            for domain in domains[host]:
                fitting = [domain + path[:length] for length in listed.get(domain, ()) if length <= len(path)]
                texts += fitting
                rows += [row] * len(fitting)
        best: list[tuple[str, bool] | None] = [None] * len(hosts)
        for row, text, place in zip(rows, texts, self.rules.find(texts)):
            if place >= 0 and (best[row] is None or _weight(text) > _weight(best[row][0])):
                best[row] = text, bool(self.blocks[place])
        return best


def url_verdicts(pages: DataFrame, rules: DataFrame, otherwise: str = "allow",
                 list_bytes: int = LIST_BYTES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits its host and all
    subdomains, where the URL's path starts with the rule's. The longest fitting rule decides (ties: the
    one with the longer host; of equal rules, one that blocks); without any, ``rule`` is null and the
    verdict ``otherwise``. A null URL, or one without ``://``, has an empty host and path.

    Nothing is shuffled. Only a small part of a long list is read, so it may exceed a task's memory.
    """
    spark = pages.sparkSession
    rules = rules.select(_lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                         "verdict").where("host is not null")
    size = rules.agg(F.sum(F.octet_length("host") + F.octet_length("path") + 100)).first()[0] or 0
    parts = -(-size // list_bytes) or 1
    id_type = pages.schema["page_id"].dataType.simpleString()
    judged = pages.select("page_id", host_of().alias("host"), path_of().alias("path"),
                          F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    for part in range(parts):
        some = rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(parts)) == part)
        file = RuleFile.shared(spark, [tuple(rule) for rule in some.toLocalIterator()])
        judged = judged.mapInArrow(_judge(file), f"page_id {id_type}, host string, path string, "
                                                 "rule string, verdict string")
    return judged


def _judge(file: RuleFile):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file.open()
        for batch in batches:
            hosts, paths, rules, verdicts = (batch[name].to_pylist() for name in ("host", "path", "rule", "verdict"))
            for row, best in enumerate(file.longest(hosts, paths)):
                if best and _weight(best[0]) > _weight(rules[row]):
                    rules[row], verdicts[row] = best[0], "block" if best[1] else "allow"
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["host"], batch["path"], pa.array(rules, pa.string()),
                 pa.array(verdicts, pa.string())], ["page_id", "host", "path", "rule", "verdict"])
    return judge


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to take each web page, and the rule that says so."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_verdicts(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules)
