"""URL rules kept as a sorted array of digests.

A rule names a host, which covers its subdomains, and the start of a path.
The index is one file: the rules' 64-bit digests in order, then their full
strings. Each worker maps it into memory, looks up all candidates of a batch
in one binary search, and confirms hits on the full strings.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from regforge.session import new_work_dir

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Rule(NamedTuple):
    """A host with everything below it, narrowed to paths that start with ``path``."""

    host: str
    path: str
    verdict: str


class RuleIndex:
    """A memory-mapped index file."""

    def __init__(self, path: str):
        head = np.memmap(path, np.int64, "r", shape=(2,))
        count, lengths = int(head[0]), int(head[1])
        self.digests = np.memmap(path, np.uint64, "r", offset=16, shape=(count,)) if count else np.zeros(0, np.uint64)
        at = 16 + 8 * count
        self.ends = np.memmap(path, np.int64, "r", offset=at, shape=(count + 1,))
        at += 8 * (count + 1)
        self.path_lengths = np.memmap(path, np.int64, "r", offset=at, shape=(lengths,)).tolist() if lengths else []
        self.strings = np.memmap(path, np.uint8, "r")[at + 8 * lengths:]

    def find(self, candidates: list[bytes]) -> list[tuple[str, str] | None]:
        """Rule and verdict stored for each candidate, or None."""
        digests = np.array([xxhash.xxh64_intdigest(c) for c in candidates], np.uint64)
        at = np.searchsorted(self.digests, digests)
        found: list[tuple[str, str] | None] = [None] * len(candidates)
        for k in np.flatnonzero(np.append(self.digests, 0)[at] == digests):
            for place in range(int(at[k]), len(self.digests)):
                if self.digests[place] != digests[k]:
                    break
                stored = self.strings[self.ends[place]:self.ends[place + 1]].tobytes()
                rule, _, verdict = stored.partition(b"\0")
                if rule == candidates[k]:
                    found[k] = (rule.decode(), verdict.decode())
                    break
        return found


def index_bytes(rules: Iterable[Rule]) -> bytes:
    """The index file of the rules. Of rules for one host and path, the last counts."""
    verdicts = {(r.host.translate(_ASCII_LOWER) + r.path).encode(): r.verdict.encode() for r in rules}
    keys = sorted(verdicts, key=lambda k: (xxhash.xxh64_intdigest(k), k))
    entries = [k + b"\0" + verdicts[k] for k in keys]
    lengths = sorted({len(k.decode().partition("/")[2]) for k in keys if b"/" in k}, reverse=True)
    return b"".join([
        np.array([len(keys), len(lengths)], np.int64).tobytes(),
        np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64).tobytes(),
        np.cumsum([0] + [len(e) for e in entries]).astype(np.int64).tobytes(),
        np.array(lengths, np.int64).tobytes(), *entries])


@lru_cache(maxsize=4)
def _mapped(name: str) -> RuleIndex:
    return RuleIndex(SparkFiles.get(name))


def _ship(spark: SparkSession, content: bytes) -> str:
    """Write a file to the shared work area and hand it to every executor."""
    name = f"url-rules-{uuid.uuid4().hex[:12]}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'url-filter')}/{name}")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    for at in range(0, len(content), 1 << 23):
        stream.write(bytearray(content[at:at + (1 << 23)]))
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null or a URL without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_ASCII_LOWER), slash + path


def _candidates(host: str, path: str, path_lengths: list[int]) -> Iterator[str]:
    """Every stored form that could fit, longest first."""
    names, at = [host], host.find(".")
    while at >= 0:
        names.append(host[at + 1:])
        at = host.find(".", at + 1)
    forms = [name + path[:1 + n] for name in names if name for n in path_lengths if len(path) > n]
    return iter(sorted(forms, key=len, reverse=True))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """Apply the longest rule that fits each URL.

    Returns one row per page: page_id, host, path, rule (host and path of the
    rule that decided, else null) and verdict (the rule's, else ``default``).

    A rule's path starts with ``/``. Of fitting rules of equal length, the one
    with the longer host decides. URLs without a host fit no rule. Rows with
    null or repeated ids are judged like any other. Other columns are ignored.
    """
    name = _ship(pages.sparkSession, index_bytes(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _mapped(name)
        for batch in batches:
            parts = [split_url(url) for url in batch.column(1).to_pylist()]
            forms = [list(_candidates(host, path, index.path_lengths)) for host, path in parts]
            hits = iter(index.find([form.encode() for row in forms for form in row]))
            best = []
            for row in forms:
                found = [hit for _, hit in zip(row, hits) if hit]
                best.append(found[0] if found else (None, default))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([host for host, _ in parts], pa.string()),
                pa.array([path for _, path in parts], pa.string()),
                pa.array([rule for rule, _ in best], pa.string()),
                pa.array([verdict for _, verdict in best], pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"])

    return pages.select("page_id", "url").mapInArrow(
        judge, f"page_id {dict(pages.dtypes)['page_id']}, host string, path string, rule string, verdict string")
