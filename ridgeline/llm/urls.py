"""URL filtering by a sorted array of rule digests.

Rules are stored as one file: their 64-bit xxhash digests in order, then the full
strings. Each executor gets the file and maps it into memory, so a list of any
length costs the tasks of a machine one shared copy. A URL's candidate rules are
probed by binary search over whole batches, and a hit counts only if the stored
string is the same.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.session import fresh_path, hadoop_fs
from ridgeline.sources.files import read_dataset

#: (verdict, host and path prefix)
PAGE_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
#: Parts of host names that mark advertising, gambling, adult and spam sites.
UNWANTED_HOST_WORDS = ["ads", "adult", "bets", "casino", "pills", "spam", "xxx"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_OPEN: dict[str, DigestArray] = {}


@dataclass(frozen=True)
class DigestArray:
    """Strings found by binary search over their sorted digests."""

    digests: np.ndarray
    ends: np.ndarray  # of each string, in the order of the digests
    data: np.ndarray  # the strings' bytes

    @staticmethod
    def pack(strings: Sequence[str]) -> bytes:
        """The file's bytes: count, digests, string ends, strings."""
        coded = sorted((xxhash.xxh64_intdigest(s.encode()), s.encode()) for s in set(strings))
        return b"".join([struct.pack("<Q", len(coded)),
                         np.array([d for d, _ in coded], "<u8").tobytes(),
                         np.cumsum([len(s) for _, s in coded]).astype("<u8").tobytes(),
                         *[s for _, s in coded]])

    @classmethod
    def open(cls, path: str) -> DigestArray:
        if path not in _OPEN:
            data = np.memmap(path, np.uint8, "r")
            n = int(data[:8].view("<u8")[0])
            _OPEN[path] = cls(data[8:8 + 8 * n].view("<u8"), data[8 + 8 * n:8 + 16 * n].view("<u8"),
                              data[8 + 16 * n:])
        return _OPEN[path]

    def contains(self, strings: Sequence[str]) -> np.ndarray:
        """Which of the strings are stored; digests that collide are told apart."""
        coded = [s.encode("utf-8", "surrogatepass") for s in strings]
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, coded), np.uint64, len(coded))
        first = np.searchsorted(self.digests, wanted, "left")
        last = np.searchsorted(self.digests, wanted, "right")
        found = np.zeros(len(coded), bool)
        for i in np.flatnonzero(first < last):
            found[i] = any(self._string(j) == coded[i] for j in range(first[i], last[i]))
        return found

    def _string(self, j: int) -> bytes:
        start = int(self.ends[j - 1]) if j else 0
        return self.data[start:int(self.ends[j])].tobytes()


def share_digests(spark: SparkSession, strings: Sequence[str]) -> str:
    """Store the array in the shared work folder and send it to every executor; its file name."""
    path = f"{fresh_path(spark, 'url-rules')}-{uuid.uuid4().hex}.bin"
    fs, target = hadoop_fs(spark, path)
    out = fs.create(target)
    try:
        out.write(bytearray(DigestArray.pack(strings)))
    finally:
        out.close()
    spark.sparkContext.addFile(str(fs.makeQualified(target).toString()))
    return path.rsplit("/", 1)[1]


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty if the url has no ``://``."""
    text = F.coalesce(pages[url], F.lit(""))
    part = [F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)([^?#]*)", k) for k in (1, 2)]
    return pages.withColumns({"host": F.translate(part[0], UPPER, LOWER), "path": part[1]})


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]],
               blocked_words: Sequence[str] = (), key: str = "page_id",
               url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    A rule is a host and a path prefix. It fits that host and its subdomains, if the
    path starts with its prefix; the longest one that fits decides. A URL that no
    rule fits is blocked if a part of its host name, between dots and hyphens, is
    one of ``blocked_words``, and else allowed, as are null URLs. Repeated rows are
    judged alike; of two verdicts given for one rule the later counts.
    """
    verdicts = {rule: verdict for verdict, rule in rules}
    name = share_digests(pages.sparkSession,
                         [*verdicts, *(f"#{word}" for word in blocked_words)])
    # Host labels and path length of the stored rules: what a URL has to be probed for.
    shapes = sorted({(rule.split("/", 1)[0].count(".") + 1, len(rule) - rule.find("/"))
                     for rule in verdicts})

    def judge(batches):
        stored = DigestArray.open(SparkFiles.get(name))
        for batch in batches:
            hosts, paths = (batch.column(c).to_pylist() for c in ("host", "path"))
            best: list[str | None] = [None] * len(hosts)
            for labels, length in shapes:
                rows, strings = [], []
                for i, (host, path) in enumerate(zip(hosts, paths)):
                    parts = host.rsplit(".", labels)
                    if host and len(parts) >= labels and len(path) >= length:
                        rows.append(i)
                        strings.append(".".join(parts[-labels:]) + path[:length])
                for k in np.flatnonzero(stored.contains(strings)):
                    if best[rows[k]] is None or len(strings[k]) > len(best[rows[k]]):
                        best[rows[k]] = strings[k]
            verdict = [verdicts.get(rule, "allow") for rule in best]
            parts = [(i, f"#{part}") for i, rule in enumerate(best) if rule is None
                     for part in re.split(r"[.-]", hosts[i])]
            for k in np.flatnonzero(stored.contains([part for _, part in parts])):
                verdict[parts[k][0]] = "block"
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(verdict, pa.string())],
                names=[*batch.schema.names, "rule", "verdict"])

    source = with_host_and_path(pages.select(key, url), url).select(key, "host", "path")
    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(
        judge, f"`{key}` {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page by the page rules and the words of its host name."""
    return judge_urls(read_dataset(spark, data_dir, "pages"), PAGE_RULES, UNWANTED_HOST_WORDS)
