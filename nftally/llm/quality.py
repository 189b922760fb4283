"""Text quality with naive Bayes support vectors.

A document is the set of its n-grams: byte n-grams of the lower-cased text, and
n-grams over how far back each word last occurred, which show repetition.  Each
indicator is scaled by the log ratio of how often the n-gram occurs in good and in
bad documents, and a linear model is fitted to the scaled indicators with hinge
loss by dual coordinate descent.  A logistic curve, fitted on documents the model
has not seen, turns its margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftally.llm.texts import map_texts
from nftally.llm.words import mix, words_of

#: Labelled documents to learn from; more are sampled down to about this number.
SAMPLE_DOCUMENTS = 5000
BITS = 18
GRAMS = (1, 2, 3, 4)
PENALTY = 1.0
EPOCHS = 12

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class QualityModel(NamedTuple):
    """Weight of each n-gram bucket, and the intercept and slope of the logistic curve."""

    weights: np.ndarray
    curve: np.ndarray


def _echoes(text: bytes) -> np.ndarray:
    """For each word, how many words ago it last occurred: 1, 2, 3 for up to 8, 4 for more, 0 for never."""
    hashes = words_of([text]).hashes
    order = np.argsort(hashes, kind="stable")
    gap = np.zeros(len(hashes), np.int64)
    same = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])
    gap[order[same + 1]] = order[same + 1] - order[same]
    return np.searchsorted([1, 2, 3, 9], gap, side="right").astype(np.uint64)


def features(text: bytes) -> np.ndarray:
    """Distinct n-gram buckets of a text."""
    found = []
    for kind, symbols in enumerate((_LOWER[np.frombuffer(text, np.uint8)], _echoes(text))):
        code = np.zeros(len(symbols), np.uint64)
        for n in GRAMS:
            if len(symbols) < n:
                break
            code = (code[: len(symbols) - n + 1] << np.uint64(8)) + symbols[n - 1 :]
            found.append(((code + np.uint64((n + 8 * kind) << 40)) * _FACTOR) >> np.uint64(64 - BITS))
    every = np.concatenate(found).astype(np.int32) if found else np.zeros(0, np.int32)
    # Of equal buckets, the one whose position was written last stays.
    places = np.arange(len(every), dtype=np.int32)
    _last[every] = places
    return every[_last[every] == places]


_last = np.zeros(1 << BITS, np.int32)


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Naive Bayes scaling and dual coordinate descent; ``labels`` are 0 and 1."""
    counts = [np.ones(1 << BITS), np.ones(1 << BITS)]
    for row, label in zip(rows, labels, strict=True):
        counts[label][row] += 1
    scale = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = 2.0 * labels - 1
    # Both classes weigh the same in total, however rare one is.
    share = np.where(labels == 1, labels.mean(), 1 - labels.mean())
    most = PENALTY / (2 * np.maximum(share, 1e-9))
    scaled = [scale[row] / max(np.linalg.norm(scale[row]), 1e-9) for row in rows]
    weights, alphas = np.zeros(1 << BITS), np.zeros(len(rows))
    order = np.random.Generator(np.random.PCG64(8))
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)).tolist():
            row, values = rows[i], scaled[i]
            if not len(row):
                continue
            step = 1 - signs[i] * (weights[row] @ values)
            alpha = min(max(alphas[i] + step, 0.0), most[i])
            if alpha != alphas[i]:
                weights[row] += (alpha - alphas[i]) * signs[i] * values
                alphas[i] = alpha
    return np.stack([weights * scale, scale**2])


def margin(weights: np.ndarray, row: np.ndarray) -> float:
    """Signed distance of a document from the boundary."""
    return float(weights[0][row].sum() / max(np.sqrt(weights[1][row].sum()), 1e-9))


def learn_quality(labelled: DataFrame) -> QualityModel:
    """Fit a model on labelled rows (``text``, ``label`` 0 or 1) whose number is bounded.

    Without examples of both kinds every text gets the share of good examples.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.large_binary()).fill_null(b"").to_pylist()
            yield pa.record_batch([pa.array([features(x).tobytes() for x in texts], pa.binary()), batch.column(1)], names=["grams", "label"])

    found = labelled.select(F.col("text").cast("string"), F.col("label").cast("int")).mapInArrow(extract, "grams binary, label int").collect()
    # The order of collected rows may differ between runs; the fit must not.
    found = sorted((bytes(x["grams"]), x["label"]) for x in found)
    rows, labels = [np.frombuffer(x, np.int32) for x, _ in found], np.array([y for _, y in found], np.int64)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return QualityModel(np.zeros((2, 1 << BITS)), np.array([np.log(share / (1 - share)), 0.0]))
    unseen = mix(np.arange(len(rows), dtype=np.uint64)) % np.uint64(4) == 0
    trial = fit_hinge([r for r, u in zip(rows, unseen, strict=True) if not u], labels[~unseen])
    margins = np.array([margin(trial, r) for r, u in zip(rows, unseen, strict=True) if u])
    return QualityModel(fit_hinge(rows, labels), fit_curve(margins, labels[unseen]))


def fit_curve(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Intercept and slope of the logistic curve through margins, by Newton's method with a small penalty."""
    rows, curve = np.stack([np.ones(len(margins)), margins], axis=1), np.array([0.0, 1.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        slope = rows.T @ (chance - labels) + 0.01 * curve
        curve = curve - np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + 0.01 * np.eye(2), slope)
    return np.array([curve[0], max(curve[1], 0.0)])


def score_quality(documents: DataFrame, model: QualityModel, keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier good) for the whole ``text`` of every row.

    Null and empty texts have no n-grams and get the score at the model's boundary.
    Other columns pass through; one named ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[str]) -> list[pa.Array]:
        weights, curve = shared.value
        margins = np.array([margin(weights, features(x.encode("utf-8", "replace"))) for x in texts])
        return [pa.array(1 / (1 + np.exp(-np.clip(curve[0] + curve[1] * margins, -30, 30))))]

    return map_texts(documents, "score double", run, keep_text=keep_text)
