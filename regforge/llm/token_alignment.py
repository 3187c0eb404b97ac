"""Alignment of two tokenizers' tokens over the same texts.

A byte-level BPE and a SentencePiece model cut each text in their own way.
Both token lists cover the same bytes, so walking them side by side shows
which tokens overlap and where both end at once. One NumPy vector of
pointers per side moves all texts of a batch forward together. How many
documents hold a pair of linked tokens then tells which counterpart a token
usually has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from regforge.llm.text_scan import bounded
from regforge.session import materialize, new_work_dir

#: Most frequent token pairs that every task holds in memory. Documents' rarer
#: pairs meet their counts in a shuffle.
BROADCAST_PAIRS = 2_000_000
#: Ids of distinct words that a worker remembers for each side.
_CACHED_IDS = 4_000_000
#: Words handed to the tokenizers as one text.
_WORDS_AT_ONCE = 256
#: Both tokenizers always start a new token at a single space between other characters.
_CUT = re.compile(r"(?<=\S) (?=\S)")
def byte_alphabet() -> dict[str, int]:
    """The byte that each character stands for in byte-level BPE vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes are
    numbered from code point 256.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


def _gather(ids: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the chosen words in order, and each one's number of ids."""
    begins, sizes = (np.cumsum(sizes) - sizes)[which], sizes[which]
    return ids[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes


class TokenizerPair:
    """Tokens of two tokenizers over a space and a text, and the bytes of each token."""

    def __init__(self, byte_bpe: str, piece_model: str):
        self.a = Tokenizer.from_file(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_model)
        alphabet = byte_alphabet()
        self.a_bytes = [bytes(alphabet[c] for c in self.a.id_to_token(k)) for k in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array([len(b) for b in kind]) for kind in (self.a_bytes, self.b_bytes))
        ids = [b"%d" % k for k in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.written = [k + end for end in (b",", b"|", b";", b"") for k in ids]
        self.ids = len(ids)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        #: Ids of all known words and each word's number of ids, for both sides.
        self.stored = [np.zeros(0, np.int64)] * 4

    def _split(self, ids: list[int], tokens: list[bytes], data: bytes, ends: np.ndarray) -> list[np.ndarray] | None:
        """The ids and how many lie before each byte end; None if they don't give back the data with these ends."""
        parts = list(map(tokens.__getitem__, ids))
        if b"".join(parts) != data:
            return None
        written = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        at = np.searchsorted(written, ends)
        return [np.array(ids), np.diff(at, prepend=-1)] if (written[at] == ends).all() else None

    def _encode(self, words: list[str]) -> list[np.ndarray]:
        """Ids of several words, from encoding them as one text; halved where a word stands in the way."""
        text = " ".join(words)
        data = b" " + text.encode()
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        a = self._split(self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self.a_bytes, data, ends)
        b = a and self._split(self.b.encode(text), self.b_bytes, data, ends)
        if b:
            return a + b
        if len(words) == 1:
            return [np.zeros(0, np.int64), np.zeros(1, np.int64)] * 2
        half = len(words) // 2
        return [np.concatenate(both) for both in zip(self._encode(words[:half]), self._encode(words[half:]))]

    def encode(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Ids and number of ids of a space and each word, for side A, then B.

        A word has none if a side doesn't give back its bytes.
        """
        if max(len(self.stored[0]), len(self.stored[2])) > _CACHED_IDS:
            self._forget()
        new = [word for word in dict.fromkeys(words) if word not in self.known]
        found = [self._encode(new[k:k + _WORDS_AT_ONCE]) for k in range(0, len(new), _WORDS_AT_ONCE)]
        self.stored = [np.concatenate(parts) for parts in zip(self.stored, *found)]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        which = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return *_gather(*self.stored[:2], which), *_gather(*self.stored[2:], which)


def walk(a_ends: np.ndarray, b_ends: np.ndarray, a: np.ndarray, b: np.ndarray,
         stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Advance through the tokens of all words at once.

    ``a`` and ``b`` point to each word's first tokens, ``stops`` behind its
    last token on side A; the ends are byte offsets. Returns the overlapping
    tokens of both sides, and the tokens with which both sides end at once.
    """
    links, cuts = [(a[:0], b[:0])], [(a[:0], b[:0])]
    while len(a):
        links.append((a, b))
        x, y = a_ends[a], b_ends[b]
        both = x == y
        cuts.append((a[both], b[both]))
        a, b = a + (x <= y), b + (y <= x)
        going = a < stops
        if not going.all():
            a, b, stops = a[going], b[going], stops[going]
    return tuple(np.concatenate(side) for side in (*zip(*links), *zip(*cuts)))


def _align(batch: pa.RecordBatch, pair: TokenizerPair) -> pa.RecordBatch:
    texts = [_CUT.split(text) if text else [] for text in batch.column(1).to_pylist()]
    count = len(texts)
    owner = np.repeat(np.arange(count), [len(words) for words in texts])
    a_ids, a_sizes, b_ids, b_sizes = pair.encode([word for words in texts for word in words])
    readable = ~np.isin(owner, owner[a_sizes == 0])
    a_ids, b_ids = a_ids[np.repeat(readable, a_sizes)], b_ids[np.repeat(readable, b_sizes)]
    owner, a_sizes, b_sizes = owner[readable], a_sizes[readable], b_sizes[readable]
    a_stops, b_stops = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a, b, a_cuts, b_cuts = walk(np.cumsum(pair.a_sizes[a_ids]), np.cumsum(pair.b_sizes[b_ids]),
                                a_stops - a_sizes, b_stops - b_sizes, a_stops)
    a_owner, b_owner = np.repeat(owner, a_sizes), np.repeat(owner, b_sizes)

    kinds, times = np.unique((a_owner[a] * pair.ids + a_ids[a]) * pair.ids + b_ids[b], return_counts=True)
    kind_bounds = np.searchsorted(kinds, np.arange(count + 1) * pair.ids ** 2).astype(np.int32)
    pairs = (kinds // pair.ids % pair.ids << 32) + kinds % pair.ids

    # Written form: side A's tokens of a group, then side B's, then the next group.
    a_cuts, b_cuts = np.sort(a_cuts), np.sort(b_cuts)
    a_last, b_last = np.zeros(len(a_ids), bool), np.zeros(len(b_ids), bool)
    a_last[a_cuts], b_last[b_cuts] = True, True
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    codes = np.empty(len(a_ids) + len(b_ids), np.int64)
    codes[np.arange(len(a_ids)) + np.append(0, b_cuts + 1)[a_group]] = a_ids + a_last * pair.ids
    codes[np.arange(len(b_ids)) + (a_cuts + 1)[b_group]] = b_ids + b_last * 2 * pair.ids
    n_a, n_b = np.bincount(a_owner, minlength=count), np.bincount(b_owner, minlength=count)
    bounds = np.append(0, np.cumsum(n_a + n_b))
    codes[bounds[1:][n_a > 0] - 1] += pair.ids
    groups = [b"".join(map(pair.written.__getitem__, codes[begin:end].tolist()))
              for begin, end in zip(bounds[:-1], bounds[1:])]

    return pa.RecordBatch.from_arrays([
        batch.column(0), pa.array(n_a), pa.array(n_b),
        pa.array(np.bincount(a_owner[a_cuts], minlength=count)), pa.array(np.bincount(a_owner[a], minlength=count)),
        pa.array(groups, pa.binary()).cast(pa.string()),
        pa.ListArray.from_arrays(kind_bounds, pairs), pa.ListArray.from_arrays(kind_bounds, times)],
        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


@lru_cache(maxsize=1)
def _tokenizers(byte_bpe: str, piece_model: str) -> TokenizerPair:
    return TokenizerPair(byte_bpe, piece_model)


def align_documents(documents: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a SentencePiece model (B) in every text.

    Returns one row per document: doc_id, the numbers n_a and n_b of tokens,
    n_groups of groups and n_links of overlapping tokens, the groups, and the
    distinct linked ids (``pairs``, A's id in the upper 32 bits) with how
    often each is linked (``times``). Groups are the shortest runs that start
    and end at the same byte on both sides, written like
    ``a1,a2|b1;a3|b2,b3``.

    Both sides see a space before the text; strings of special tokens are
    plain text. Null and empty texts, and texts that a tokenizer doesn't give
    back byte for byte, have no tokens: zeros, empty text and empty lists.
    Rows with null or repeated ids are aligned like any other. Other columns
    are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(byte_bpe, piece_model)
        for batch in bounded(batches, text=1, size=1 << 21):
            yield _align(batch, pair)

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(documents.dtypes)['doc_id']}, n_a long, n_b long, n_groups long, n_links long, "
             "groups string, pairs array<long>, times array<long>")


def _frequent_from(counts: DataFrame, most: int) -> int:
    """Binary digits of a count from which at most ``most`` pairs have it."""
    sizes = dict(counts.groupBy(F.length(F.bin("documents"))).count().collect())
    digits, kept = max(sizes, default=0) + 1, 0
    while digits > 1 and kept + sizes.get(digits - 1, 0) <= most:
        digits -= 1
        kept += sizes.get(digits, 0)
    return digits


def weigh_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Compare every document's links with those of all documents.

    A pair's count is the number of documents that hold it linked. Adds
    count_sum (the counts of a document's links, added up) and n_best (its
    links whose count is the highest of their A id, ties included), and drops
    ``pairs`` and ``times``. All other columns pass.

    The most frequent pairs, at most ``broadcast_pairs``, go to every task.
    That settles almost all links where they lie; only links of rarer pairs
    are shuffled.
    """
    work = new_work_dir(aligned.sparkSession, "token-alignment")
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), f"{work}/aligned")
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair")
                         .agg(F.count("*").alias("documents")), f"{work}/counts")
    side_a = F.shiftright("pair", 32).alias("a")
    highest = counts.groupBy(side_a).agg(F.max("documents").alias("highest"))  # as many rows as the vocabulary
    counts = counts.select("*", side_a).join(F.broadcast(highest), "a").select(
        "pair", "documents", (F.col("documents") == F.col("highest")).cast("long").alias("best"))

    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    frequent = F.length(F.bin("documents")) >= _frequent_from(counts, broadcast_pairs)
    known, rare = F.broadcast(counts.where(frequent)), counts.where(~frequent)
    sums = [F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
            F.sum(F.col("times") * F.col("best")).alias("n_best")]
    found = links.join(known, "pair").groupBy("row").agg(*sums)
    if not rare.isEmpty():
        rest = links.join(known, "pair", "left_anti").join(rare, "pair").groupBy("row").agg(*sums)
        found = found.unionByName(rest).groupBy("row").agg(
            F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return aligned.drop("pairs", "times").join(found, "row", "left").drop("row").fillna(0, ["count_sum", "n_best"])
