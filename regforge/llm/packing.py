"""Harmonic packing of documents into fixed-length training sequences.

Pieces are sorted into classes by length: class k holds pieces of at most a
k-th of the capacity, and k of them fill one sequence. Every worker thus
fills its sequences on its own, by counting, and only the few pieces left in
each class meet those of other workers. Documents are cut so that pieces
nearly fill their share.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer, pre_tokenizers

from regforge.llm.text_scan import bounded, hash_spans, text_bytes, word_spans
from regforge.session import materialize, new_work_dir

#: A remainder is left uncut if it wastes at most this share of its room in a
#: sequence, or this many tokens.
TOLERANCE, TOLERATED_TOKENS = 1 / 64, 4
#: Distinct words whose ids a worker remembers, and bytes of text that it encodes at a time. Every core
#: has a worker, so both decide how much memory packing takes.
_CACHED_WORDS, _TEXT_BYTES = 100_000, 1 << 20

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in _BYTES])
#: ASCII characters that always begin a new token after an ASCII letter. The
#: bar is left out, since special tokens such as ``<|endoftext|>`` hold it.
_SYMBOL = (_BYTES < 128) & ~_LETTER & ~_SPACE & (_BYTES != ord("|"))
#: Lower-case words that the tokenizer's normaliser and splitter leave as they are.
_PLAIN = re.compile("[a-zà-öø-ÿ]+")


@lru_cache(maxsize=1 << 16)
def cut_lengths(length: int, capacity: int) -> list[int]:
    """Lengths of the pieces that a document of ``length`` tokens is cut into.

    Full sequences come first. What remains is cut to the largest k-th of the
    capacity that fits, again and again, until the rest fills its own class
    up to the tolerance.
    """
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        room = capacity // (capacity // rest)
        piece = rest if room - rest <= max(TOLERANCE * room, TOLERATED_TOKENS) else capacity // (capacity // rest + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


def _marked(size: int, *places: np.ndarray) -> np.ndarray:
    """All given places below ``size``, each once and in order."""
    marks = np.zeros(size, bool)
    for at in places:
        marks[at] = True
    return np.flatnonzero(marks)


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    For tokenizers that drop white space and lower-case, a text's ids are its
    words' ids in order. That saves most of the merging work.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {code: split.pre_tokenize_str(chr(code))[0][0]
                        for code in range(0xE0, 0x100) if code != 0xF7}
        self.known: dict[int, bytes] = {}

    def encode_word(self, word: str) -> bytes:
        """Ids of one word as little-endian unsigned 32-bit numbers."""
        lower = word.lower()
        if lower.isascii() and lower.isalpha():
            ids = [token.id for token in self.model.tokenize(lower)]
        elif _PLAIN.fullmatch(lower):
            ids = [token.id for token in self.model.tokenize(lower.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column's texts, and each text's number of ids."""
        data, offsets = text_bytes(column)
        starts, ends, _ = word_spans(data, offsets, _SPACE)
        cuts = np.flatnonzero(_LETTER[data[:-1]] & _SYMBOL[data[1:]]) + 1
        starts, ends = (_marked(len(data) + 1, places, cuts) for places in (starts, ends))
        hashes = hash_spans(data, starts, ends)
        special = np.searchsorted(starts, np.flatnonzero(data == ord("|")), "right") - 1
        special = _marked(len(starts), special)
        hashes[special] = hash_spans(data, starts[special], ends[special], fold_case=False)
        distinct, first, which, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)

        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        ids = list(map(self.known.get, distinct.tolist()))
        text = data.tobytes()
        for k in [k for k, found in enumerate(ids) if found is None]:
            at = first[k]
            ids[k] = self.encode_word(text[starts[at]:ends[at]].decode())
            if counts[k] > 1:  # most distinct words never come again
                self.known[int(distinct[k])] = ids[k]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins, lengths = (np.cumsum(sizes) - sizes)[which], sizes[which]
        written = np.cumsum(lengths)
        flat = np.frombuffer(b"".join(ids), "<u4")[
            np.repeat(begins - written + lengths, lengths) + np.arange(written[-1] if len(written) else 0)]
        totals = np.concatenate([[0], written])[np.searchsorted(starts, offsets)]
        return flat, np.diff(totals)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _cut(batch: pa.RecordBatch, tokenizer: WordTokenizer, capacity: int, end_id: int) -> pa.RecordBatch:
    """The pieces of a batch of documents, with their ids."""
    flat, counts = tokenizer.encode(batch.column(1))
    counts = counts + 1
    is_end = np.zeros(counts.sum(), bool)
    is_end[np.cumsum(counts) - 1] = True
    ids = np.full(len(is_end), end_id, "<u4")
    ids[~is_end] = flat
    pieces = [cut_lengths(count, capacity) for count in counts.tolist()]
    owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    lengths = np.array([length for p in pieces for length in p])
    ends = np.cumsum(lengths)
    offsets = (4 * np.concatenate([[0], ends])).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        batch.column(0).take(pa.array(owner)),
        pa.array(ends - lengths - (np.cumsum(counts) - counts)[owner]), pa.array(lengths),
        pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
        pa.array(counts[owner])], names=["doc_id", "start", "length", "ids", "doc_tokens"])


class Filler:
    """Fills one worker's sequences; pieces wait until their class has enough for a sequence."""

    def __init__(self, capacity: int, worker: int):
        self.capacity, self.worker = capacity, worker
        #: Ids of sequences that no single worker fills stay below 2**33.
        self.next_id = (worker + 1) << 33
        self.waiting: list[pa.RecordBatch] = []

    def add(self, pieces: pa.RecordBatch, last: bool = False) -> pa.RecordBatch:
        """The pieces of all sequences that are full now; with ``last``, the waiting ones instead."""
        pieces = pa.concat_batches([*self.waiting, pieces])
        lengths = pieces.column("length").to_numpy()
        order = np.argsort(self.capacity // lengths, kind="stable")
        lengths = lengths[order]
        classes = self.capacity // lengths
        kinds, begins, counts = np.unique(classes, return_index=True, return_counts=True)
        slots = np.arange(len(order)) - np.repeat(begins, counts)
        full = slots < np.repeat(counts // kinds * kinds, counts)
        first = slots % classes == 0
        before = np.cumsum(lengths) - lengths
        offsets = before - before[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        ids = self.next_id + np.cumsum(first & full) - 1
        self.next_id += int((first & full).sum())
        self.waiting = [pieces.take(pa.array(order[~full]))]
        kept = np.full(len(order), last) if last else full
        given, none = pieces.take(pa.array(order[kept])), np.full(kept.sum(), last)
        return pa.RecordBatch.from_arrays([
            *given.columns, pa.array(ids[kept], mask=none), pa.array(offsets[kept], mask=none),
            pa.array(classes[kept]), pa.array(np.full(kept.sum(), self.worker)), pa.array(slots[kept])],
            names=[*given.schema.names, "sequence_id", "offset", "pieces_per_sequence", "worker", "slot"])


def cut_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenize documents, cut them into pieces that pack well, and fill sequences within each task.

    Returns one row per piece: doc_id, start (the document's ids before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, and its place:
    sequence_id and offset, both null for the few pieces that a task had left.
    ``pack_pieces`` places those by pieces_per_sequence, worker (the task that
    cut them) and slot (their number there).

    Every document ends with ``end_id``, so null and empty texts are one piece
    of one token. Rows with null or repeated ids are cut like any other. Other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, filler, pieces = _tokenizer(tokenizer_file), Filler(capacity, TaskContext.get().partitionId()), None
        for batch in bounded(batches, text=1):
            pieces = pa.concat_batches([_cut(part, tokenizer, capacity, end_id)
                                        for part in bounded([batch], text=1, size=_TEXT_BYTES)])
            yield filler.add(pieces)
        if pieces is not None:
            yield filler.add(pieces.slice(0, 0), last=True)

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(documents.dtypes)['doc_id']}, start long, length long, ids binary, doc_tokens long, "
             "sequence_id long, offset long, pieces_per_sequence long, worker long, slot long")


def _first_fit(pieces: pd.DataFrame, capacity: int, first_id: int) -> pd.Series:
    """Sequence for each piece, the longest placed first."""
    room: list[int] = []
    placed = {}
    for row, length in pieces["length"].sort_values(ascending=False, kind="stable").items():
        k = next((k for k, free in enumerate(room) if free >= length), len(room))
        if k == len(room):
            room.append(capacity)
        room[k] -= length
        placed[row] = first_id + k
    return pd.Series(placed, dtype="int64")


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Complete the sequences of at most ``capacity`` tokens that tasks have filled.

    Sets sequence_id and offset (the piece's place there, without gaps from 0)
    of the pieces that have none, and drops the columns that only served
    packing. All other columns pass. Sequence ids are unique, not consecutive.

    Each class numbers the pieces that workers had left and fills a sequence
    with every k. The last few of each class, fewer than k, are packed
    together by first fit. There are at most 128 classes for 4,096 tokens, so
    that rest has a fixed bound whatever the input.
    """
    spark = pieces.sparkSession
    placed = materialize(pieces, f"{new_work_dir(spark, 'packing')}/pieces")
    pieces = placed.where("sequence_id is null").drop("sequence_id", "offset")
    per_worker = pieces.groupBy("pieces_per_sequence", "worker").agg(F.count("*").alias("count"))
    before = Window.partitionBy("pieces_per_sequence").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_worker.select("pieces_per_sequence", "worker",
                               F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    first_id, classes = 0, []
    for row in per_worker.groupBy("pieces_per_sequence").agg(F.sum("count").alias("count")).orderBy("pieces_per_sequence").collect():
        full = row["count"] // row.pieces_per_sequence
        classes.append((row.pieces_per_sequence, first_id, full))
        first_id += full
    classes = F.broadcast(spark.createDataFrame(classes, "pieces_per_sequence long, first_id long, full long"))
    number = F.floor((F.col("earlier") + F.col("slot")) / F.col("pieces_per_sequence"))
    numbered = (pieces.join(starts, ["pieces_per_sequence", "worker"]).join(classes, "pieces_per_sequence")
                .withColumn("number", number)
                .withColumn("sequence_id", F.when(F.col("number") < F.col("full"), F.col("first_id") + F.col("number"))))
    rest = numbered.where("sequence_id is null").select("pieces_per_sequence", "worker", "slot", "length").toPandas()
    rest["packed"] = _first_fit(rest, capacity, first_id)
    rest = F.broadcast(spark.createDataFrame(
        rest[["pieces_per_sequence", "worker", "slot", "packed"]],
        "pieces_per_sequence long, worker long, slot long, packed long"))
    earlier = (Window.partitionBy("sequence_id").orderBy("pieces_per_sequence", "worker", "slot")
               .rowsBetween(Window.unboundedPreceding, -1))
    packed = (numbered.join(rest, ["pieces_per_sequence", "worker", "slot"], "left")
              .withColumn("sequence_id", F.coalesce("sequence_id", "packed"))
              .withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))))
    columns = [c for c in placed.columns if c not in ("pieces_per_sequence", "worker", "slot")]
    return placed.where("sequence_id is not null").select(columns).unionByName(packed.select(columns))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of every document with their ids, packed into sequences."""
    return pack_pieces(cut_documents(documents, tokenizer_file, capacity, end_id), capacity)
