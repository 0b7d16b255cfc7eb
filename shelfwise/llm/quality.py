"""Text quality from trusted positives and unlabelled web text.

A logistic model over measures of a text's shape (repetition, symbols, capitals,
lengths) is fitted by positive-unlabelled learning: the unbiased risk counts
trusted positives as positive and unlabelled text as negative, less the share
of positives that the class prior expects in it. That difference estimates the
risk on true negatives; where it would fall below zero, which only overfitting
can do, its step is reversed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import text_slices, utf8, word_hashes

SAMPLE = 20_000
ACCEPT = 0.3
STEPS = 1_500

_KINDS = np.zeros((256, 4))  # capital, digit, sentence mark, other symbol
_KINDS[65:91, 0] = 1
_KINDS[48:58, 1] = 1
_KINDS[[ord(c) for c in ".,;:?'\"()-"], 2] = 1
_KINDS[[c for c in range(33, 127) if not chr(c).isalnum() and not _KINDS[c, 2]], 3] = 1


def shape_measures(texts: pa.Array) -> np.ndarray:
    """A row of measures of each whole text; all zero for one without words."""
    raw, offsets = utf8(texts)
    words, at = word_hashes(raw, offsets)
    sizes, counts = np.diff(offsets), np.diff(at)
    out = np.zeros((len(sizes), 9))
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    n, size = counts[filled], sizes[filled]
    for k in range(4):
        out[filled, k] = np.add.reduceat(_KINDS[:, k][raw], offsets[filled]) / size
    again = np.zeros(len(words))
    again[1:] = words[1:] == words[:-1]
    again[at[filled]] = 0
    out[filled, 4] = np.add.reduceat(again, at[filled]) / n
    owners = np.repeat(np.arange(len(filled)), n)
    order = np.lexsort((words, owners))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (np.diff(owners) > 0)
    # a long text repeats more words than a short one, at about the square root of its length
    out[filled, 5] = np.log(np.bincount(owners, new, len(filled)) / n ** 0.85)
    out[filled, 6] = np.log(size / n)
    out[filled, 7] = np.log(n)
    out[filled, :5] = np.sqrt(out[filled, :5])  # sets small shares well apart from none
    out[filled, 8] = 1
    return out


@dataclass(frozen=True)
class QualityModel:
    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        margin = np.clip((measures - self.means) / self.scales, -10, 10) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_quality(positives: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimises the non-negative unbiased risk of a logistic model."""
    means, scales = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    sets = [np.hstack([np.clip((x - means) / scales, -10, 10), np.ones((len(x), 1))]) for x in (positives, unlabelled)]
    weights, speed, square = np.zeros((3, sets[0].shape[1]))
    for step in range(1, STEPS + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ weights, -500, 500))) for x in sets)
        as_negative = [np.logaddexp(0, np.clip(x @ weights, -500, 500)).mean() for x in sets]
        slope_positive = -prior * ((1 - p) @ sets[0]) / len(p)
        slope_negative = (u @ sets[1]) / len(u) - prior * (p @ sets[0]) / len(p)
        slope = slope_positive + slope_negative if as_negative[1] >= prior * as_negative[0] else -slope_negative
        slope = slope + 1e-4 * weights
        speed, square = 0.9 * speed + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - 0.03 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(means, scales, weights, prior)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            yield pa.RecordBatch.from_arrays(
                [part["trusted"], pa.array(list(shape_measures(part["text"])), pa.list_(pa.float64()))], names=["trusted", "measures"])


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """A model from ``labels`` (doc_id, quality) and the texts of ``docs``.

    At most about ``sample`` trusted positives and as many other documents are
    read, those with the smallest hashes of their ids. The class prior is the
    share of positives among the labels. None if there is nothing to learn from.
    """
    known = labels.where("doc_id is not null and quality is not null")
    total, good = known.agg(F.count("*"), F.sum(F.when(F.col("quality") == 1, 1).otherwise(0))).first()
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    size = texts.select("doc_id").count()
    if not good or not size:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    trusted = known.where((F.col("quality") == 1) & (draw < 1_000_000 * min(1.0, sample / good))).select("doc_id").distinct()
    trusted = F.broadcast(trusted.withColumn("trusted", F.lit(True)))  # bounded by the sample size
    other = F.pmod(F.xxhash64("doc_id", F.lit("unlabelled")), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample / size)
    rows = texts.join(trusted, "doc_id", "left").withColumn("web", other).where("trusted or web")
    rows = rows.select("text", F.explode(F.expr("filter(array(if(trusted, true, null), if(web, false, null)), x -> x is not null)")).alias("trusted"))
    table = rows.mapInArrow(_measured, "trusted boolean, measures array<double>").toPandas()  # bounded by the sample size
    measures, is_trusted = np.array(table["measures"].tolist()), table["trusted"].to_numpy(bool)
    if not len(table) or is_trusted.all() or not is_trusted.any():
        return None
    return fit_quality(measures[is_trusted], measures[~is_trusted], min(0.98, max(0.02, good / total)))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.3 on) of every row of ``docs``.

    Scores come from the whole text alone. ``learn_from`` chooses the rows of
    ``labels`` to learn from (all by default). Null and empty texts get the score
    of a text without words. If there is no positive label, or no text, every
    score is 0.5.
    """
    model = train_quality(docs, labels if learn_from is None else labels.where(learn_from))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                scores = model.scores(shape_measures(part["text"])) if model else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(scores), pa.array((scores >= ACCEPT).astype(np.int32))], names=["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scored, f"doc_id {kind}, score double, predicted int")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.3 or more; columns stay as they are."""
    model = train_quality(docs, labels)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(model.scores(shape_measures(part["text"])) >= ACCEPT))

    return docs.mapInArrow(chosen, docs.schema) if model else docs
