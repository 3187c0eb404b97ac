"""Near duplicates by SimHash fingerprints.

A fingerprint sums up all word shingles of a text in 64 bits, and similar
texts differ in few of them. Cut into three segments, two fingerprints with
at most four (in general five) different bits have one segment that differs
by one bit at most. So each fingerprint is indexed under every segment with
every single bit of it left out: such a pair shares one of these entries, and
comparing the fingerprints below an entry finds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from regforge.llm.components import connected_components
from regforge.llm.text_scan import bounded
from regforge.session import materialize, new_work_dir

BITS = 64
#: First bit of each segment, and the end.
SEGMENTS = (0, 21, 42, BITS)
#: Fingerprints of one index entry that one task compares. Entries with more
#: are dealt into blocks, and each pair of blocks is compared.
BLOCK = 1 << 16
#: Shingles hashed before their bits are added up.
_HASHED_AT_ONCE = 1 << 14


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The bits set in over half of the text's shingle hashes (XXH64, seed 42)."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = (ends - [len(word) + 1 for word in words]).tolist()
    ends = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(ends), _HASHED_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(joined[start:end], 42)
                  for start, end in zip(starts[k:k + _HASHED_AT_ONCE], ends[k:k + _HASHED_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def _fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text=1):
            found = np.array([fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    return documents.mapInArrow(run, "doc_id long, bits long")


def joining_links(bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with at most ``most`` different bits that join all which belong together.

    Starting from the first fingerprint, each one reached looks only for those
    not reached yet. A crowd of similar fingerprints is thus settled by a few
    comparisons each, with fewer links than fingerprints.
    """
    left, right = [], []
    rest = np.arange(len(bits))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(bits[rest] ^ bits[one]) <= most
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), one))
                right.append(found)
                reached.extend(found.tolist())
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in (left, right))


def _links_below(entries: np.ndarray, bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each entry; rows of one entry follow each other."""
    begins = np.flatnonzero(np.append(True, entries[1:] != entries[:-1]))
    sizes = np.diff(np.append(begins, len(entries)))
    left, right = [], []
    # Nearly all entries hold a few unlike fingerprints, so neighbours are compared side by side.
    small = np.repeat(sizes <= 16, sizes)
    for step in range(1, 16):
        near = (entries[step:] == entries[:-step]) & small[step:]
        if not near.any():
            break
        at = np.flatnonzero(near)
        at = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= most]
        left.append(at)
        right.append(at + step)
    for k in np.flatnonzero(sizes > 16).tolist():
        a, b = joining_links(bits[begins[k]:begins[k] + sizes[k]], most)
        left.append(a + begins[k])
        right.append(b + begins[k])
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in (left, right))


def _index(nodes: DataFrame, block: int, work: str) -> DataFrame:
    """Every fingerprint under each of its segments with one bit left out, as (entry, node, bits).

    An entry's fingerprints agree in the rest of the segment. There are at
    most twice as many as the more frequent of the two segments they have, so
    counting whole segments shows which entries need blocks.
    """
    segments = [(1 << end) - (1 << begin) for begin, end in zip(SEGMENTS, SEGMENTS[1:])]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in segments]
    whole = nodes.select("bits", F.explode(F.array(*map(F.lit, signed))).alias("mask"))
    crowded = materialize(
        whole.groupBy("mask", F.col("bits").bitwiseAND(F.col("mask")).alias("segment"))
        .agg(F.count("*").alias("size")).where(F.col("size") > block // 2), f"{work}/crowded")

    kinds = []
    for mask in segments:
        for bit in range(BITS):
            if mask >> bit & 1:
                kept = mask & ~(1 << bit)
                kinds.append((bit, kept - (1 << BITS) if kept >> (BITS - 1) else kept))
    kinds = F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(kept).alias("kept")) for bit, kept in kinds])
    rows = nodes.select("node", "bits", F.explode(kinds).alias("kind")).select(
        "node", "bits", "kind.bit", F.col("bits").bitwiseAND(F.col("kind.kept")).alias("segment"))
    if crowded.isEmpty():
        return rows.select(F.xxhash64("bit", "segment").alias("entry"), "node", "bits")

    kept = crowded.select("size", "mask", "segment", F.explode(kinds).alias("kind")).where(
        F.col("kind.kept").bitwiseAND(F.col("mask")) == F.col("kind.kept"))
    blocks = (kept.groupBy("kind.bit", F.col("segment").bitwiseAND(F.col("kind.kept")).alias("segment"))
              .agg(F.ceil(2 * F.sum("size") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("bits"), F.coalesce("blocks", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    return (rows.join(blocks, ["bit", "segment"], "left")
            .select("bit", "segment", "node", "bits", own.alias("own"), other.alias("other"))
            .select(F.xxhash64("bit", "segment", F.least("own", "other"), F.greatest("own", "other")).alias("entry"),
                    "node", "bits"))


def _links(index: DataFrame, most: int) -> DataFrame:
    """Links between fingerprints of one entry, read in the order of entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []

        def found() -> pa.RecordBatch:
            entries, nodes, bits = (np.concatenate(part) for part in zip(*kept))
            a, b = _links_below(entries, bits, most)
            return pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], names=["a", "b"])

        for batch in batches:
            rows = tuple(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            if not len(batch):
                continue
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            if last or (kept and kept[-1][0][-1] != rows[0][0]):
                kept.append(tuple(part[:last] for part in rows))
                yield found()
                kept = []
            kept.append(tuple(part[last:] for part in rows))
        if kept:
            yield found()

    return index.repartition("entry").sortWithinPartitions("entry").mapInArrow(run, "a long, b long")


def fingerprint_groups(documents: DataFrame, shingle_words: int = 4, different_bits: int = 4,
                       block: int = BLOCK) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``different_bits`` (up to 5) bits.

    Returns one row per document: doc_id, fingerprint (16 lower-case hex
    digits) and component_id, the smallest doc_id reachable over links, itself
    included.

    Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer than ``shingle_words`` words is one shingle. Null texts and texts
    without words have fingerprint zero, which links like any other. Rows
    without a doc_id have a fingerprint but no component. Rows that share a
    doc_id count as one document. Other columns are ignored.

    Documents with one fingerprint collapse before the search. ``block``
    bounds how many fingerprints one task compares, not what is compared.
    """
    if not 0 <= different_bits <= 5:
        raise ValueError("three segments find at most 5 different bits")
    work = new_work_dir(documents.sparkSession, "fingerprints")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = materialize(_fingerprints(documents, shingle_words), f"{work}/documents")
    nodes = materialize(found.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")),
                        f"{work}/nodes")
    links = _links(_index(nodes, block, work), different_bits)
    repeated = found.groupBy("doc_id").agg(F.countDistinct("bits").alias("texts")).where("texts > 1")
    same = found.join(repeated, "doc_id", "left_semi").join(nodes, "bits")
    links = links.unionByName(same.select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    groups = connected_components(links, "a", "b")
    groups = materialize(nodes.join(groups, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")), f"{work}/groups")
    return found.join(groups, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
