"""Language identification by naive Bayes over hashed character n-grams.

Counting covers every labelled text; the result is one matrix of log
probabilities, buckets by languages, that every task receives. A batch of
texts is scored by summing matrix rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from regforge.llm.text_scan import bounded, sum_by_text, text_bytes

#: Lengths of the n-grams, and buckets that they are hashed to.
ORDERS, BUCKETS = (1, 2, 3), 1 << 16
#: Text scanned at a time.
_TEXT_BYTES = 1 << 20

#: Lower case of the first characters of Unicode, with everything that is no letter as a space.
_FOLDED = np.array([ord(chr(c).lower()) if chr(c).isalpha() and len(chr(c).lower()) == 1 else 32
                    for c in range(0x250)], np.uint32)


class LanguageModel(NamedTuple):
    """Languages, their log priors, and log probabilities per bucket (a row of zeros at the end)."""

    languages: list[str]
    priors: np.ndarray
    grams: np.ndarray


def gram_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket at each character, and where each text begins.

    N-grams that would run past their text's end get the bucket ``BUCKETS``.
    """
    data, offsets = text_bytes(column)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    codes = np.where(codes < len(_FOLDED), _FOLDED[np.minimum(codes, len(_FOLDED) - 1)], codes)
    value = np.zeros(len(codes), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        value[:len(codes) - order + 1] = (value[:len(codes) - order + 1] * np.uint32(0x01000193)
                                          ^ codes[order - 1:]) * np.uint32(0x9E3779B1)
        if order in ORDERS:
            bucket = (value >> np.uint32(16)).astype(np.int64) % BUCKETS
            for back in range(1, order):
                past = begins[1:] - back
                bucket[past[past >= begins[:-1]]] = BUCKETS
            yield bucket, begins


def train_languages(documents: DataFrame) -> LanguageModel:
    """Count n-grams over all documents with a lang, with one added to each count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in bounded(batches, text=1, size=_TEXT_BYTES):
            names, which = np.unique(np.array(batch.column(0).to_pylist(), object), return_inverse=True)
            for bucket, begins in gram_buckets(batch.column(1)):
                owner = np.repeat(which, np.diff(begins))
                found = np.bincount(owner * (BUCKETS + 1) + bucket, minlength=len(names) * (BUCKETS + 1))
                for name, row in zip(names, found.reshape(len(names), -1)):
                    counts[name] = counts.get(name, 0) + row
        for name, row in counts.items():
            at = np.flatnonzero(row[:BUCKETS])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(row[at])],
                names=["lang", "bucket", "count"])

    known = documents.where("lang is not null").select("lang", "text")
    texts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    rows = (known.mapInArrow(run, "lang string, bucket long, count long")
            .groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toPandas())
    languages = sorted(texts)
    counts = np.ones((BUCKETS, len(languages)))
    counts[rows["bucket"], np.searchsorted(languages, rows["lang"]) if len(rows) else []] += rows["count"]
    grams = np.vstack([np.log(counts / counts.sum(axis=0)), np.zeros(len(languages))])
    return LanguageModel(languages, np.log(np.array([texts[name] for name in languages]) / max(1, sum(texts.values()))),
                         grams.astype(np.float32))


def predict_languages(documents: DataFrame, model: LanguageModel, *carried: str) -> DataFrame:
    """The likeliest language of every text with its posterior probability.

    Returns the ``carried`` columns, lang_pred and score, one row per
    document. Null texts and texts without a letter get ``und`` and score 0,
    as does every text if the model knows no language. Of equally likely
    languages, the first in alphabetical order is taken.
    """
    kinds = dict(documents.dtypes)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, priors, grams = shared.value
        for batch in bounded(batches, text=0, size=_TEXT_BYTES):
            judged = batch.column(1).to_numpy(zero_copy_only=False).astype(bool) & bool(languages)
            names, best = np.full(len(batch), "und", object), np.zeros(len(batch))
            if judged.any():
                total = priors + sum(sum_by_text(grams[bucket], begins)
                                     for bucket, begins in gram_buckets(batch.column(0)))
                chance = np.exp(total - total.max(axis=1, keepdims=True))
                names[judged] = np.array(languages, object)[total.argmax(axis=1)][judged]
                best[judged] = (1 / chance.sum(axis=1))[judged]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(names, pa.string()), pa.array(best)],
                names=[*carried, "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return documents.select("text", has_letter, *carried).mapInArrow(
        run, ", ".join([*(f"`{name}` {kinds[name]}" for name in carried), "lang_pred string, score double"]))
