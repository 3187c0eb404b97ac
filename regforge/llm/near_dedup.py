"""Near-duplicate groups with an LSH forest over MinHash signatures.

Documents are sets of word shingles. A forest keeps several orders of the
signatures; documents that share a long enough prefix in one order lie in
one region and are candidates. Crowded regions are first cut by longer
prefixes, so the depth follows the data. What that leaves apart is then
compared across the whole region, block by block. Every candidate link is
confirmed on the full shingle sets before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from regforge.llm.components import connected_components
from regforge.llm.text_scan import Words, bounded, mix, scan_words
from regforge.session import materialize, new_work_dir

#: Orders of the forest, and the hash values that two documents must share at
#: the start of one of them. At 20 orders of 3 values a pair of similarity
#: 0.75 is missed once in 60,000 times.
TREES, MIN_DEPTH = 20, 3
#: Documents and shingles that one task compares. Regions with more are cut by
#: prefixes of twice the depth, and compared as a whole in blocks after that.
REGION_ROWS, REGION_SHINGLES = 500, 1 << 22
#: Share of equal signature values from which a candidate is compared in full:
#: 3.6 standard deviations below 0.75.
PROMISING = 0.55

_HASHES = TREES * MIN_DEPTH
_SEEDS = mix(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[:_HASHES] | np.uint32(1), _SEEDS[_HASHES:]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``size`` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    weights = mix(np.arange(101, 101 + size, dtype=np.uint64)) | np.uint64(1)
    hashes, count = words.hashes, len(words.hashes)
    shingles = np.zeros(max(0, count - size + 1), np.uint64)
    for k in range(size):
        shingles += hashes[k:k + len(shingles)] * weights[k]
    shingles = mix(shingles)
    sets = []
    for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
        if end - begin >= size:
            sets.append(_distinct(shingles[begin:end - size + 1]))
        elif end > begin:
            part = hashes[begin:end] * weights[:end - begin]
            sets.append(mix(part.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - begin)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray], block: int = 1 << 16) -> np.ndarray:
    """MinHash signature of each non-empty set, one row each."""
    out = np.empty((len(sets), _HASHES), np.uint32)
    sizes = np.array([len(s) for s in sets])
    first = 0
    while first < len(sets):
        last = max(first + 1, first + int(np.searchsorted(np.cumsum(sizes[first:]), block)))
        values = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        at = np.concatenate([[0], np.cumsum(sizes[first:last])[:-1]])
        for k in range(_HASHES):
            out[first:last, k] = np.minimum.reduceat(values * _FACTORS[k] + _SHIFTS[k], at)
        first = last
    return out


def _sketch(documents: DataFrame, size: int) -> DataFrame:
    """Per document: shingle count, a 128-bit digest of its set, and its signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text=1):
            sets = shingle_sets(scan_words(batch.column(1)), size)
            filled = [s for s in sets if len(s)]
            lists = iter(signatures(filled).view(np.int32).tolist() if filled else [])
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                         pa.binary()),
                pa.array([next(lists) if len(s) else None for s in sets], pa.list_(pa.int32())),
            ], names=["doc_id", "n_shingles", "set_id", "signature"])

    return documents.mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, signature array<int>")


def _regions(nodes: DataFrame, depth: int) -> DataFrame:
    """One row per node and order: the region its signature's prefix falls in."""
    tree = nodes.select("node", "n_shingles", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    turned = F.concat("signature", "signature")
    prefix = F.slice(turned, F.col("tree") * MIN_DEPTH + 1, F.lit(depth))
    return tree.select("node", "n_shingles", F.xxhash64("tree", prefix).alias("region"))


def _forest(nodes: DataFrame, work: str, region_rows: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links to each region's first document, the members of regions of bounded size, and those of crowded ones.

    Crowded regions are the ones of the least depth, whole. Links and bounded
    regions also come from the cuts of them.
    """
    depth, inside, links, members, crowded = MIN_DEPTH, None, None, None, None
    while True:
        rows = _regions(nodes, depth)
        if inside is not None:
            rows = rows.join(inside.select("node").distinct(), "node", "left_semi")
        sizes = materialize(
            rows.groupBy("region").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"),
                                       F.min("node").alias("leader"))
            .where("size > 1"), f"{work}/sizes-{depth}")
        shared = materialize(rows.join(sizes, "region"), f"{work}/regions-{depth}")
        to_leader = shared.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b"))
        fits = (F.col("size") <= region_rows) & (F.col("shingles") <= REGION_SHINGLES)
        small = shared.where(fits & (F.col("size") > 2)).select("region", "node", "n_shingles")
        links = to_leader if links is None else links.unionByName(to_leader)
        members = small if members is None else members.unionByName(small)
        inside = shared.where(~fits & (F.col("size") > 2))
        crowded = inside.select("region", "node", "n_shingles") if crowded is None else crowded
        depth *= 2
        if depth > _HASHES or inside.isEmpty():
            return links.distinct(), members, crowded


def _full_sets(documents: DataFrame, nodes: DataFrame, size: int, path: str) -> DataFrame:
    """The whole shingle sets of some documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text=1):
            sets = shingle_sets(scan_words(batch.column(1)), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "shingles"])

    needed = materialize(nodes.select(F.col("node").alias("doc_id")).distinct(), f"{path}-ids")
    return materialize(
        documents.join(needed, "doc_id", "left_semi").select("doc_id", "text")
        .mapInArrow(run, "node long, shingles binary"), path).dropDuplicates(["node"])


def _alike(x: np.ndarray, y: np.ndarray, similarity: float) -> bool:
    """Whether two sorted sets reach the Jaccard similarity."""
    if min(len(x), len(y)) < similarity * max(len(x), len(y)):
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both >= similarity * (len(x) + len(y) - both)


def _confirmed(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, size: int,
               similarity: float, work: str) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("signature").alias(f"signature_{name}"))

    same = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda x: x))
    pairs = materialize(
        pairs.join(side("a"), "a").join(side("b"), "b").where(same >= PROMISING * _HASHES)
        .select("a", "b"), f"{work}/pairs")
    sets = _full_sets(documents, pairs.select(F.explode(F.array("a", "b")).alias("node")), size, f"{work}/sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), similarity)
                    for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    joined = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
              .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
              .select("a", "b", "x", "y"))
    return materialize(joined.mapInArrow(compare, "a long, b long"), f"{work}/links")


def _joining(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links from the rows that ask to the rows that answer, wherever one joins two parts.

    Each asking set is counted against all answering sets at once.
    """
    rows = rows.sort_values("node")
    node, known = rows["node"].to_numpy(), rows["known"].to_numpy().copy()
    asking, answering = np.flatnonzero(rows["asks"]), np.flatnonzero(rows["answers"])
    links = []
    if len(asking) and len(answering):
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        kinds, which = np.unique(np.concatenate(sets), return_inverse=True)
        numbers = np.split(which.astype(np.int32), np.cumsum(sizes)[:-1])
        answers = np.concatenate([numbers[k] for k in answering])
        begins = np.append(0, np.cumsum(sizes[answering])[:-1])
        asked = np.zeros(len(kinds), bool)
        for k in asking.tolist():
            apart = known[answering] != known[k]
            if not apart.any():
                continue
            asked[numbers[k]] = True
            both = np.add.reduceat(asked[answers], begins, dtype=np.int64)
            asked[numbers[k]] = False
            alike = apart & (both >= similarity * (sizes[k] + sizes[answering] - both))
            for other in answering[alike].tolist():
                if known[other] != known[k]:
                    links.append((node[k], node[other]))
                    known[known == known[other]] = known[k]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links_across(members: DataFrame, found: DataFrame, documents: DataFrame, size: int, similarity: float,
                  region_rows: int, work: str) -> DataFrame:
    """Links inside regions between documents that no known link connects yet.

    Documents outside a region's largest part ask all documents of the region.
    Both sides are dealt into blocks of bounded size, and each pair of blocks
    is one task. It returns only links that join two parts, so fewer than it
    has documents.
    """
    def blocks(rows: Column, shingles: Column) -> Column:
        tasks = F.greatest(rows / region_rows, shingles / REGION_SHINGLES)
        return F.when(tasks <= 1, 1).otherwise(F.ceil(2 * tasks)).cast("int")

    placed = (members.join(found.withColumnRenamed("component", "known"), "node", "left")
              .withColumn("known", F.coalesce("known", "node")))
    parts = placed.groupBy("region", "known").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles"))
    regions = (parts.groupBy("region")
               .agg(F.max(F.struct("rows", "known", "shingles")).alias("main"), F.count("*").alias("parts"),
                    F.sum("rows").alias("rows"), F.sum("shingles").alias("shingles"))
               .where("parts > 1")
               .select("region", F.col("main.known").alias("main"),
                       blocks(F.col("rows") - F.col("main.rows"), F.col("shingles") - F.col("main.shingles"))
                       .alias("asking"), blocks(F.col("rows"), F.col("shingles")).alias("answering")))
    place = F.xxhash64("region", "node")
    placed = (placed.join(regions, "region")
              .withColumn("ask", F.when(F.col("known") != F.col("main"), F.pmod(place, "asking").cast("int")))
              .withColumn("answer", F.pmod(place, "answering").cast("int"))
              .withColumn("task", F.explode(F.expr("""array_union(
                  transform(sequence(0, asking - 1), x -> struct(x as ask, answer as answer)),
                  if(ask is null, array(), transform(sequence(0, answering - 1), x -> struct(ask as ask, x as answer))))
              """)))
              .select("region", "node", "known", F.col("task.ask").alias("block"), F.col("task.answer").alias("other"),
                      F.coalesce(F.col("ask") == F.col("task.ask"), F.lit(False)).alias("asks"),
                      (F.col("answer") == F.col("task.answer")).alias("answers")))
    placed = materialize(placed, f"{work}/placed")
    sets = _full_sets(documents, placed, size, f"{work}/sets")
    return materialize(
        placed.join(sets, "node").groupBy("region", "block", "other")
        .applyInPandas(lambda rows: _joining(rows, similarity), "a long, b long").distinct(), f"{work}/links")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.75,
                          region_rows: int = REGION_ROWS) -> DataFrame:
    """Group documents whose shingle sets have at least the given Jaccard similarity.

    Returns one row per document: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, itself included) and kept (whether
    the document is that one).

    Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer than ``shingle_words`` words is one shingle. Null and empty texts,
    and rows without a doc_id, are linked with nothing and stay. Rows that
    share a doc_id count as one document. Other columns are ignored.

    Copies of one shingle set collapse before the search. Links to each
    region's first document come first. After that, regions only look for links between
    documents not connected yet, so a large group of copies costs a few links
    per document instead of all its pairs. ``region_rows`` bounds how many
    documents one task compares, not what is compared.
    """
    work = new_work_dir(documents.sparkSession, "near-dedup")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(_sketch(documents, shingle_words), f"{work}/sketches")
    sets = materialize(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_id", "signature", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), f"{work}/sets")
    nodes = sets.select("node", "signature", "n_shingles").dropDuplicates(["node"])
    leaders, members, crowded = _forest(nodes, work, region_rows)
    links = _confirmed(leaders, nodes, documents, shingle_words, similarity, f"{work}/first")
    found = connected_components(links, "a", "b")
    for regions, step in (members, "rest"), (crowded, "crowded"):
        if regions.isEmpty():
            continue
        more = _links_across(regions, found, documents, shingle_words, similarity, region_rows, f"{work}/{step}")
        if not more.isEmpty():
            links = links.unionByName(more)
            found = connected_components(links, "a", "b")
    moved = materialize(
        sets.join(found, "node", "left").where("copies > 1 or component is not null")
        .select("set_id", F.coalesce("component", "node").alias("component_id")), f"{work}/groups")
    own = F.col("doc_id")
    return (sketches.join(moved, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(own.isNotNull(), F.coalesce("component_id", own)).alias("component_id"))
            .withColumn("kept", own.isNull() | (own == F.col("component_id"))))


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """The documents without all but one of each near-duplicate group; columns unchanged."""
    dropped = near_duplicate_groups(documents, **options).where("not kept").select("doc_id")
    dropped = materialize(dropped, f"{new_work_dir(documents.sparkSession, 'near-dedup')}/dropped")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
