"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic text too, so counting it as harmless would bias
a classifier. Non-negative positive-unlabelled learning corrects the risk by
the share of toxic text, the class prior. The model is logistic over the
presence of words; it is fitted in numpy on a bounded sample and scores
whole texts in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from regforge.llm.text_scan import NOT_ALPHANUMERIC, bounded, scan_words

#: Most toxic and most unlabelled texts that a model is fitted on.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 3_000, 6_000
#: Words are features if their presence differs between the two samples by
#: this many standard deviations, in at least so many toxic texts.
MIN_DEVIATIONS, MIN_TEXTS = 4.0, 3

#: Steps and rate of the fit, and the pull on weights towards 0 and on the
#: constant term towards the prior's log odds.
_STEPS, _RATE, _PENALTY, _BIAS_PENALTY = 400, 0.1, 1e-4, 0.05


class ToxicityModel(NamedTuple):
    """Sorted word hashes with their weights, and the constant term."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _present(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct words as (text, word) pairs; with ``known``, positions in it."""
    words = scan_words(column, NOT_ALPHANUMERIC)
    text = np.repeat(np.arange(len(column)), np.diff(words.bounds))
    value = words.hashes
    if known is not None:
        at = np.searchsorted(known, value)
        hit = np.append(known, 0)[at] == value if len(known) else np.zeros(len(value), bool)
        text, value = text[hit], at[hit]
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    first = np.append(True, (text[1:] != text[:-1]) | (value[1:] != value[:-1]))[:len(text)]
    return text[first], value[first]


def fit_nonnegative_pu(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray, n_features: int,
                       prior: float) -> tuple[np.ndarray, float]:
    """Weights and constant term with the least non-negative risk.

    ``text`` and ``feature`` list which features occur in which text. The
    risk is ``prior`` times the toxic texts' loss as toxic, plus the
    unlabelled texts' loss as harmless less the part that toxic text among
    them causes. That second part can't be negative in truth, so it counts as
    zero where a model that has begun to memorise makes it so. The loss is the
    chance given to the wrong answer, which is bounded: texts that no word
    explains can't outweigh the rest.
    """
    n_toxic, n_other = toxic.sum(), (~toxic).sum()
    log_odds = float(np.log(prior / (1 - prior)))
    weights, bias = np.zeros(n_features), log_odds
    moments = np.zeros((2, n_features + 1))
    for step in range(1, _STEPS + 1):
        chance = _sigmoid(bias + np.bincount(text, weights[feature], len(toxic)))
        harmless_risk = chance[~toxic].sum() / n_other - prior * chance[toxic].sum() / n_toxic
        slope = np.where(toxic, -prior / n_toxic, 0)
        if harmless_risk > 0:
            slope += np.where(toxic, -prior / n_toxic, 1 / n_other)
        slope *= chance * (1 - chance)
        gradient = np.append(np.bincount(feature, slope[text], n_features) + _PENALTY * weights,
                             slope.sum() + _BIAS_PENALTY * (bias - log_odds))
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.999 * moments[1] + 0.001 * gradient ** 2
        change = _RATE * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return weights, float(bias)


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on documents and the labels of some of them.

    ``labels`` has doc_id and toxic (1 or 0). Only texts labelled 1 are
    examples; the 0 labels count just for the class prior. Of each kind, the
    first ``TOXIC_SAMPLE`` and ``UNLABELLED_SAMPLE`` by a hash of the id are
    used. Without any toxic text the model gives every text the score 0.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("toxic is not null and doc_id is not null")
    prior = known.agg(F.avg("toxic")).first()[0]
    if not prior:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    chosen = (known.where("toxic = 1").select("doc_id").orderBy(order).limit(TOXIC_SAMPLE)
              .withColumn("is_toxic", F.lit(True))
              .unionByName(documents.where("doc_id is not null").select("doc_id").orderBy(order)
                           .limit(UNLABELLED_SAMPLE).withColumn("is_toxic", F.lit(False))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text=1):
            text, word = _present(batch.column(1))
            parts = np.split(word, np.searchsorted(text, np.arange(1, len(batch)))) if len(batch) else []
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p.tobytes() for p in parts], pa.binary())], names=["is_toxic", "words"])

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("is_toxic", "text").mapInArrow(run, "is_toxic boolean, words binary").toPandas())
    toxic = rows["is_toxic"].to_numpy(bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(prior / max(1 - prior, 1e-9))))
    words = [np.frombuffer(w, np.uint64) for w in rows["words"]]
    text = np.repeat(np.arange(len(words)), [len(w) for w in words])
    vocabulary, feature = np.unique(np.concatenate(words), return_inverse=True)
    in_toxic = np.bincount(feature, toxic[text], len(vocabulary))
    in_other = np.bincount(feature, ~toxic[text], len(vocabulary))
    share = (in_toxic + in_other) / len(toxic)
    spread = np.sqrt(share * (1 - share) * (1 / toxic.sum() + 1 / (~toxic).sum())) + 1e-12
    deviations = np.abs(in_toxic / toxic.sum() - in_other / (~toxic).sum()) / spread
    useful = (deviations >= MIN_DEVIATIONS) & (in_toxic >= MIN_TEXTS)
    kept = useful[feature]
    weights, bias = fit_nonnegative_pu(
        text[kept], (np.cumsum(useful) - 1)[feature[kept]], toxic, int(useful.sum()), min(prior, 0.99))
    return ToxicityModel(vocabulary[useful], weights, bias)


def _scores(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    text, at = _present(column, model.words)
    return _sigmoid(model.bias + np.bincount(text, model.weights[at], len(column)))


def score_toxicity(documents: DataFrame, model: ToxicityModel, *carried: str) -> DataFrame:
    """Score every text from 0 to 1; higher means more likely toxic.

    Returns the ``carried`` columns and score, one row per document. Words
    are runs of letters, digits and non-ASCII characters, A-Z lower-cased,
    and count once per text. Null and empty texts get the score of a text
    without known words.
    """
    kinds = dict(documents.dtypes)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text=0):
            score = pa.array(_scores(batch.column(0), shared.value))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], score], names=[*carried, "score"])

    return documents.select("text", *carried).mapInArrow(
        run, ", ".join([*(f"`{name}` {kinds[name]}" for name in carried), "score double"]))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold; columns unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(train_toxicity(documents, labels))
    text = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text):
            yield batch.filter(pa.array(_scores(batch.column(text), shared.value) < threshold))

    return documents.mapInArrow(run, documents.schema)
