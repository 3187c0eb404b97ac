"""Text scores from a probabilistic suffix tree.

A text is a sequence of words and one end. The next word depends on the
longest known context of words before it, of variable length. A context
becomes a state of the tree if it occurs often enough and foretells its next
words better than its own, shorter suffix does. Words are spelled byte by
byte, by a small tree of the same kind over the distinct words, which gives
words that never occurred their chance.

The tree over words grows with the corpus. It is a table of sequences, each
with one value, and a text's score is the sum of the values of all sequences
in it. The frequent part goes to every task; texts look up the rest by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from regforge.llm.text_scan import WHITE_SPACE, bounded, mix, scan_words, sum_by_text, text_bytes, word_spans
from regforge.session import materialize, new_work_dir

#: Longest context in words.
CONTEXT_WORDS = 3
#: A context of words is a state from this many occurrences on, and if it gains
#: at least so much per next word (in nats) over the shorter context.
MIN_COUNT, MIN_GAIN = 8, 0.01
#: Longest context in bytes within a word. A context, the byte after it and the
#: context's length fit one 64-bit key.
MAX_DEPTH = 5
#: A context of bytes covers at least this share of the distinct words' letters,
#: and its next bytes diverge from the shorter context's by at least this much
#: (Kullback-Leibler, in nats).
MIN_SHARE, MIN_DIVERGENCE = 2e-6, 0.01
#: Sequences that make up at least one in so many of the corpus go to every task.
FREQUENT = 1 << 21
#: Most bits of a filter, and bits of it that one task sets. A full filter lets
#: more through, which costs time but changes no result.
_FILTER_BITS, _SLICE_BITS = 28, 20

#: Where a key holds the next byte and the context's length.
_NEXT, _LENGTH = 8 * MAX_DEPTH, 56
#: Bytes that end a word and a text. The second one never occurs in UTF-8.
_WORD_END, _TEXT_END = 32, 255
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Distinct contexts of bytes gathered before they are handed on.
_GATHERED = 1 << 22
#: Key of a text's end, which is the empty word, and the factor that tells a
#: sequence's beginning from its end.
_END, _BEFORE = np.uint64(0x5851F42D4C957F2D), np.uint64(0xD1342543DE82EF95)


class SuffixTree(NamedTuple):
    """Per context length: sorted contexts with the share left to shorter
    contexts, and sorted (context, next byte) keys with probabilities."""

    contexts: list[np.ndarray]
    left: list[np.ndarray]
    pairs: list[np.ndarray]
    chances: list[np.ndarray]


def spelled(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One key per byte of the texts' spelling, and where each text begins.

    A key packs the bytes before (up to ``MAX_DEPTH``, none from another
    text), the byte itself and the number of bytes before. The end of the
    previous text stands before the first word.
    """
    data, offsets = text_bytes(column)
    starts, ends, bounds = word_spans(data, offsets, WHITE_SPACE)
    starts, sizes = np.insert(starts, bounds[1:], 0), np.insert(ends - starts + 1, bounds[1:], 1)
    last = np.cumsum(sizes)
    at = np.repeat(starts - last + sizes, sizes) + np.arange(last[-1] if len(last) else 0)
    letters = _FOLDED[data[np.minimum(at, len(data) - 1)]] if len(data) else np.zeros(len(at), np.uint8)
    letters[last - 1] = _WORD_END
    closing = bounds[1:] + np.arange(len(column))
    letters[last[closing] - 1] = _TEXT_END
    begins = np.append(0, last[closing])
    place = np.arange(len(letters)) - np.repeat(begins[:-1], np.diff(begins))
    key = letters.astype(np.uint64) << np.uint64(_NEXT)
    for back in range(MAX_DEPTH):
        earlier = np.full(len(letters), _TEXT_END, np.uint64)
        earlier[back + 1:] = letters[:max(0, len(letters) - back - 1)]
        key |= np.where(place >= back, earlier, 0).astype(np.uint64) << np.uint64(8 * back)
    return key | np.minimum(place + 1, MAX_DEPTH).astype(np.uint64) << np.uint64(_LENGTH), begins


def _unpacked(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Next byte, context and context length of each key."""
    return (key >> np.uint64(_NEXT)) & np.uint64(255), _cut(key, MAX_DEPTH), (key >> np.uint64(_LENGTH)).astype(np.int64)


def _cut(context: np.ndarray, depth: int) -> np.ndarray:
    return context & np.uint64((1 << 8 * depth) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def log_chances(tree: SuffixTree, following: np.ndarray, context: np.ndarray, length: np.ndarray) -> np.ndarray:
    """log10 probability of each next byte after its longest context in the tree."""
    out, open_rows = np.zeros(len(following)), np.arange(len(following))
    for depth in range(len(tree.contexts) - 1, -1, -1):
        rows = open_rows[length[open_rows] >= depth]
        key = _cut(context[rows], depth)
        at, state = _find(tree.contexts[depth], key)
        rows, key, at = rows[state], key[state], at[state]
        where, seen = _find(tree.pairs[depth], key | following[rows] << np.uint64(_NEXT))
        out[rows[seen]] += np.log10(tree.chances[depth][where[seen]])
        out[rows[~seen]] += np.log10(tree.left[depth][at[~seen]])
        done = np.zeros(len(following), bool)
        done[rows[seen]] = True
        open_rows = open_rows[~done[open_rows]]
    out[open_rows] -= np.log10(256)
    return out


def build_tree(keys: np.ndarray, counts: np.ndarray) -> SuffixTree:
    """Smooth the counts of each state's keys into a tree.

    A state with ``n`` observations of ``t`` different bytes leaves the share
    ``t / (n + t)`` to the next shorter state, and the last one to all bytes
    alike.
    """
    tree = SuffixTree([], [], [], [])
    for depth in range(MAX_DEPTH + 1):
        rows = keys >> np.uint64(_LENGTH) == depth
        (following, context, _), count = _unpacked(keys[rows]), counts[rows]
        states, which = np.unique(context, return_inverse=True)
        seen = np.bincount(which, count, len(states))
        kinds = np.bincount(which, minlength=len(states))
        shorter = 10 ** log_chances(tree, following, context, np.full(len(count), depth - 1))
        chance = (count + kinds[which] * shorter) / (seen + kinds)[which]
        pairs = context | following << np.uint64(_NEXT)
        order = np.argsort(pairs)
        for part, value in zip(tree, (states, kinds / np.maximum(seen + kinds, 1), pairs[order], chance[order])):
            part.append(value)
    return tree


def _joined(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Key of each sequence, from those of the sequence without its last and without its first word."""
    return mix(before * _BEFORE + after)


def sequences(column: pa.Array, longest: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Keys of the sequences of 1 to ``longest`` words that end at each word.

    An end stands before and after each text. Also returns each word's place in
    its text, beyond which no sequence there reaches back, and where texts begin.
    """
    words = scan_words(column)
    keys = [np.insert(words.hashes, np.repeat(words.bounds, 2)[1:-1], _END)]
    for _ in range(longest - 1):
        keys.append(np.append(_END, _joined(keys[-1][:-1], keys[-1][1:])))
    bounds = words.bounds + 2 * np.arange(len(words.bounds))
    return keys, np.arange(len(keys[0])) - np.repeat(bounds[:-1], np.diff(bounds)), bounds


def _remove(spark: SparkSession, work: str, *tables: str) -> None:
    """Remove tables of this run that nothing reads any more."""
    for table in tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{work}/{table}")
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _count_words(documents: DataFrame) -> DataFrame:
    """Every distinct word, the end included, with its number in the training texts.

    Words are grouped by key and text, which can be hashed; taking one text per
    key instead would sort all rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text=0):
            words, data = scan_words(batch.column(0)), text_bytes(batch.column(0))[0]
            trains = batch.column(1).to_numpy(zero_copy_only=False)
            distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            count = np.bincount(which, np.repeat(trains, np.diff(words.bounds)), len(distinct))
            starts, sizes = words.starts[first], (words.ends - words.starts)[first]
            last = np.cumsum(sizes)
            letters = data[np.repeat(starts - last + sizes, sizes) + np.arange(last[-1] if len(last) else 0)]
            offsets = np.concatenate([[0], last, last[-1:] if len(last) else [0]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(distinct, _END).view(np.int64)),
                 pa.Array.from_buffers(pa.binary(), len(distinct) + 1,
                                       [None, pa.py_buffer(offsets), pa.py_buffer(_FOLDED[letters])]),
                 pa.array(np.append(count, trains.sum()).astype(np.int64))], names=["key", "text", "count"])

    return (documents.select("text", "trains").mapInArrow(run, "key long, text binary, count long")
            .groupBy("key", "text").agg(F.sum("count").alias("count")))


def _key_filter(keys: DataFrame) -> np.ndarray:
    """Bits that are set for every key, and for few others."""
    bits = min(_FILTER_BITS, max(_SLICE_BITS, (16 * keys.count()).bit_length()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks: dict[int, np.ndarray] = {}
        for batch in batches:
            part, place = (column.to_numpy() for column in batch.columns)
            for k in np.unique(part).tolist():
                marks.setdefault(k, np.zeros(1 << _SLICE_BITS, bool))[place[part == k]] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(marks), pa.int64()), pa.array([np.packbits(m).tobytes() for m in marks.values()], pa.binary())],
            names=["slice", "bits"])

    place = F.shiftrightunsigned("key", 64 - bits)
    filled = (keys.select(F.shiftright(place, _SLICE_BITS).alias("slice"), place.bitwiseAND(F.lit((1 << _SLICE_BITS) - 1)))
              .repartition("slice").mapInArrow(fill, "slice long, bits binary"))
    out = np.zeros((1 << bits - _SLICE_BITS, 1 << _SLICE_BITS - 3), np.uint8)
    for row in filled.collect():
        out[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - (8 * len(bits)).bit_length() + 1)
    return (bits[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8)) & 1 > 0


def _count_following(texts: DataFrame, shared: Broadcast, length: int) -> DataFrame:
    """Every repeated sequence of ``length`` words and one after them, with its number.

    ``shared`` has a filter for contexts and one for suffixes, which let the sequence's parts through.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text=0):
            keys, place, _ = sequences(batch.column(0), length)
            at = np.flatnonzero(place >= length)
            at = at[_passes(shared.value[0], keys[-1][at - 1])]
            at = at[_passes(shared.value[1], keys[-1][at])]
            context, suffix = keys[-1][at - 1], keys[-1][at]
            key = _joined(context, suffix)
            order = np.argsort(key)
            begins = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)) if len(key) else order
            first, count = order[begins], np.diff(np.append(begins, len(key)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(context[first].view(np.int64)), pa.array(suffix[first].view(np.int64)), pa.array(count)],
                names=["context", "suffix", "count"])

    return (texts.select("text").mapInArrow(run, "context long, suffix long, count long")
            .groupBy("context", "suffix").agg(F.sum("count").alias("count")).where("count > 1"))


def _with_keys(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, suffix = (batch.column(k).to_numpy().view(np.uint64) for k in (0, 1))
            yield batch.append_column("key", pa.array(_joined(context, suffix).view(np.int64)))

    return rows.select("context", "suffix", "count").mapInArrow(run, "context long, suffix long, count long, key long")


def learn_contexts(texts: DataFrame, words: DataFrame, work: str) -> DataFrame | None:
    """The tree over words: key, count and value of each sequence that changes a text's score.

    ``words`` has key, count and chance of every word. After a context with
    ``n`` next words, ``t`` different ones and ``r`` of them repeated, a
    repeated word seen ``c`` times has the chance ``(c + t * shorter) / (n + r)``
    and any other one ``t * shorter / (n + r)``, where ``shorter`` is its
    chance after the shorter context. A context's gain leaves out each
    occurrence in turn. Only repeated sequences are stored: their suffixes are
    repeated too, and what they leave of a context's occurrences was followed
    by words seen once.

    A sequence's value is what it changes as a context, for all words after
    it, plus what it changes for its own last word.
    """
    known, tree = words.where("count > 1").select("key", "count", "chance"), None
    for length in range(1, CONTEXT_WORDS + 1):
        contexts = known.where(F.col("count") >= MIN_COUNT).select("key")
        if contexts.isEmpty():
            break
        filters = texts.sparkSession.sparkContext.broadcast((_key_filter(contexts), _key_filter(known.select("key"))))
        counts = materialize(_count_following(texts, filters, length), f"{work}/following-{length}")
        filters.destroy()
        sizes = (counts.groupBy("context").agg(F.sum("count").alias("repeated"), F.count("*").alias("r"))
                 .join(known.select(F.col("key").alias("context"), F.col("count").alias("n")), "context")
                 .where(F.col("n") >= MIN_COUNT)
                 .select("context", "n", (F.col("n") - F.col("repeated") + F.col("r")).alias("t"), "r"))
        rows = materialize(
            _with_keys(counts).join(sizes, "context")
            .join(known.select(F.col("key").alias("suffix"), F.col("chance").alias("shorter")), "suffix")
            .drop("suffix").withColumn("longer", F.expr("(count + t * shorter) / (n + r)")), f"{work}/rows-{length}")
        states = materialize(
            rows.groupBy("context", "n", "t", "r").agg(F.sum(F.expr(
                "count * if(count = 2, ln(t / (n + r - 2)), ln((count - 1 + t * shorter) / (n + r - 1) / shorter))"))
                .alias("gain"))
            .withColumn("gain", F.expr("gain + if(t > r, (t - r) * ln((t - 1) / (n + r - 1)), 0)"))
            .where(F.col("gain") >= MIN_GAIN * F.col("n"))
            .select("context", "n", F.expr("log10(t / (n + r))").alias("left")), f"{work}/states-{length}")
        placed = rows.join(states.drop("n"), "context", "left")
        known = materialize(placed.select(
            "key", "count", F.expr("if(left is null, shorter, longer)").alias("chance"),
            F.expr("log10(longer / shorter) - left").alias("value")), f"{work}/known-{length}")
        _remove(texts.sparkSession, work, f"following-{length}", f"rows-{length}")
        found = (states.select(F.col("context").alias("key"), F.col("n").alias("count"), F.col("left").alias("value"))
                 .unionByName(known.where("value is not null").select("key", "count", "value")))
        tree = found if tree is None else tree.unionByName(found)
    return tree


def _count_keys(texts: DataFrame) -> DataFrame:
    """Every distinct key of the texts' spelling with its number."""
    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        key, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return key, np.bincount(which, np.concatenate([p[1] for p in parts]), len(key)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in bounded(batches, text=0):
            key = np.sort(spelled(batch.column(0))[0])
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            parts.append((key[first], np.diff(np.append(first, len(key)))))
            if sum(len(key) for key, _ in parts) > _GATHERED:
                parts = [merged(parts)]
                if len(parts[0][0]) > _GATHERED // 2:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(parts[0][0].view(np.int64)), pa.array(parts[0][1])], names=["key", "count"])
                    parts = []
        if parts:
            key, count = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(count)], names=["key", "count"])

    return (texts.select("text").mapInArrow(run, "key long, count long")
            .groupBy("key").agg(F.sum("count").alias("count")))


def learn_spelling(texts: DataFrame) -> SuffixTree:
    """Learn a tree over bytes from the texts."""
    counts = (_count_keys(texts).select(
        F.shiftrightunsigned("key", _NEXT).bitwiseAND(F.lit(255)).cast("int").alias("next"), "key", "count",
        F.explode(F.sequence(F.lit(0), F.shiftrightunsigned("key", _LENGTH).cast("int"))).alias("depth"))
        .withColumn("context", F.expr("key & (shiftleft(1L, 8 * depth) - 1)"))
        .groupBy("depth", "context", "next").agg(F.sum("count").alias("count")))
    work = new_work_dir(texts.sparkSession, "suffix-tree")
    counts = materialize(counts, f"{work}/counts")
    total = counts.where("depth = 0").agg(F.sum("count")).first()[0] or 0
    sizes = counts.groupBy("depth", "context").agg(F.sum("count").alias("seen"))
    common = materialize(
        counts.join(sizes.where(F.col("seen") >= MIN_SHARE * total), ["depth", "context"]), f"{work}/common")
    shorter = common.select((F.col("depth") + 1).alias("depth"), F.col("context").alias("suffix"), "next",
                            (F.col("count") / F.col("seen")).alias("expected"))
    share = F.col("count") / F.col("seen")
    states = (common.withColumn("suffix", F.expr("context & (shiftleft(1L, 8 * greatest(depth - 1, 0)) - 1)"))
              .join(shorter, ["depth", "suffix", "next"]).groupBy("depth", "context")
              .agg(F.sum(share * F.ln(share / F.col("expected"))).alias("divergence"))
              .where(F.col("divergence") >= MIN_DIVERGENCE).select("depth", "context")
              .unionByName(common.where("depth = 0").select("depth", "context").distinct()))
    key = F.expr(f"context | shiftleft(cast(next as bigint), {_NEXT}) | shiftleft(cast(depth as bigint), {_LENGTH})")
    rows = common.join(states, ["depth", "context"]).select(key.alias("key"), "count").toPandas()
    _remove(texts.sparkSession, work, "counts", "common")
    return build_tree(rows["key"].to_numpy(np.int64).view(np.uint64), rows["count"].to_numpy(np.float64))


def _spell(words: DataFrame, tree: SuffixTree) -> DataFrame:
    """The words with the log10 probability of their spelling instead of their text."""
    shared = words.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text=1):
            key, begins = spelled(batch.column(1))
            chances = log_chances(shared.value, *_unpacked(key))
            # A word is over with the byte that ends it; only the text's end is spelled as an end.
            chances[begins[1:][np.diff(begins) > 1] - 1] = 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sum_by_text(chances, begins))],
                names=["key", "count", "spelling"])

    return words.select("key", "text", "count").mapInArrow(run, "key long, count long, spelling double")


def score_texts(documents: DataFrame, trains: Column) -> DataFrame:
    """Score every text by a tree learned from those where ``trains`` is true.

    Returns one row per document: doc_id, n_tokens, n_known (tokens that occur
    in training), train_tokens, base_score and score. Tokens are the words,
    runs without ASCII white space with A-Z lower-cased, and one end. score is
    the tree's log10 probability of the text. base_score adds up the tokens'
    log10 shares of the training tokens, one added to every count.

    Null and empty texts are one end. Rows with null or repeated ids are
    scored like any other. Without training texts all bytes are equally
    likely. Other columns are ignored.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "text-scores")
    documents = documents.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    words = materialize(_count_words(documents), f"{work}/words")
    tokens, kinds = words.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    spelling = learn_spelling(words.where("count > 0").select("text"))
    # Spelling alone would underflow for long words, so only words that occurred leave the log scale.
    new = float(np.log10(kinds / (tokens + kinds))) if tokens else 0.0
    chance = (F.col("count") + kinds * F.pow(F.lit(10.0), "spelling")) / F.lit(float(max(tokens + kinds, 1)))
    words = materialize(
        _spell(words, spelling).withColumn("chance", F.when(F.col("count") > 0, chance))
        .select("key", "count", "chance", F.coalesce(F.log10("chance"), F.col("spelling") + new).alias("value"),
                (F.col("count") > 0).cast("long").alias("known"),
                F.log10((F.col("count") + 1) / F.lit(float(tokens + kinds + 1))).alias("base")), f"{work}/chances")
    _remove(spark, work, "words")
    tree = learn_contexts(documents.where("trains"), words, work)
    values, in_tree = words.drop("chance"), None
    if tree is not None:
        values = materialize(
            values.unionByName(tree.withColumns({"known": F.lit(0).cast("long"), "base": F.lit(0.0)}))
            .groupBy("key").agg(F.max("count").alias("count"), *(F.sum(c).alias(c) for c in ("known", "base", "value"))),
            f"{work}/values")
        in_tree = _key_filter(tree.select("key"))
        lengths = range(1, CONTEXT_WORDS + 1)
        _remove(spark, work, "chances", *(f"{part}-{k}" for part in ("states", "known") for k in lengths))
    is_frequent = (F.col("count") > 0) & (F.col("count") * FREQUENT >= tokens)
    frequent = values.where(is_frequent).select("key", "known", "base", "value").toPandas()
    keys = frequent["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((
        keys[order], frequent[["known", "base", "value"]].to_numpy(np.float64)[order], in_tree))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_keys, frequent_values, in_tree = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in bounded(batches, text=1):
            keys, place, bounds = sequences(batch.column(1), 1 if in_tree is None else CONTEXT_WORDS + 1)
            # The end before a text is no word of it; what it changes as a context is in the value of the end after it.
            counts = [place > 0] + [(place >= k) & _passes(in_tree, keys[k]) for k in range(1, len(keys))]
            counts = np.stack(counts, axis=1)
            key, begins = np.stack(keys, axis=1)[counts], np.append(0, np.cumsum(counts.sum(axis=1)))[bounds]
            at, found = _find(frequent_keys, key)
            value = np.zeros((len(key), 3))
            value[found] = frequent_values[at[found]]
            sums = sum_by_text(value, begins)
            rare = np.append(0, np.cumsum(~found))[begins].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + len(batch))), batch.column(0), pa.array(np.diff(bounds) - 1),
                pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1].copy()), pa.array(sums[:, 2].copy()),
                pa.ListArray.from_arrays(pa.array(rare), pa.array(key[~found].view(np.int64)))],
                names=["row", "doc_id", "n_tokens", "known", "base", "score", "rare"])
            row += len(batch)

    partial = materialize(documents.select("doc_id", "text").mapInArrow(
        add_up, f"row long, doc_id {dict(documents.dtypes)['doc_id']}, n_tokens long, known long, base double, "
                "score double, rare array<long>"), f"{work}/partial")
    rest = (partial.select("row", F.explode("rare").alias("key"))
            .join(values.where(~is_frequent).select("key", "known", "base", "value"), "key")
            .groupBy("row").agg(*(F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "value"))))
    return partial.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_value", F.lit(0.0))).alias("score"))
