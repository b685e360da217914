"""Text quality by a naive Bayes support vector machine.

Each text becomes a set of n-gram indicators: byte sequences of its characters, and sequences of
word shapes (case, closing marks, repetition of the word before).  An indicator's value is the
log ratio of its smoothed frequencies in good and bad training texts; a linear model with hinge
loss is then fitted on these values by dual coordinate descent.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.llm.linear import byte_ngrams, fit_hinge, labelled_sample, sampled_features, squash, unpacked
from formloom.llm.tables import stored

BITS = 18
CHARACTER_SIZES = (2, 3, 4)
SHAPE_SIZES = (1, 2, 3)
# Lower-case letters become a, capitals A, digits 0; bytes of letters beyond ASCII become a.
SHAPES = bytes(
    97 if c >= 128 or chr(c).islower() else 65 if chr(c).isupper() else 48 if chr(c).isdigit() else c
    for c in range(256)
)
RUNS = re.compile(rb"(.)\1+", re.DOTALL)


def _shapes(data: bytes) -> bytes:
    """One byte for each word: a code of its shape, or ``=`` if it repeats the word before."""
    words = data.split()
    shapes = RUNS.sub(rb"\1", data.translate(SHAPES)).split()
    return bytes(
        61 if word == before else (sum(shape[-2:]) * 7 + shape[0] * 3 + len(shape)) & 255
        for word, before, shape in zip(words, [None, *words], shapes, strict=False)
    )


def indicators(text: str | None, bits: int = BITS) -> np.ndarray:
    """Sorted ids of the n-grams that occur in a text; none for NULL or empty texts."""
    if not text:
        return np.zeros(0, np.int64)
    data = text.encode("utf-8", "replace")
    seen = np.zeros(1 << bits, bool)
    seen[byte_ngrams(data, CHARACTER_SIZES, bits)] = True
    seen[byte_ngrams(b"\x00" + _shapes(data), SHAPE_SIZES, bits) ^ 1] = True
    return np.flatnonzero(seen)


@dataclass
class QualityModel:
    """Weights with the log-count ratios multiplied in, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Score from 0 to 1; higher is more like the good training texts."""
        ids = indicators(text)
        margin = float(self.weights[ids].sum()) / max(len(ids), 1) ** 0.5 + self.intercept
        return float(squash(margin))


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", per_label: int = 3000, smoothing: float = 1.0
) -> QualityModel:
    """Fit on about ``per_label`` texts of each label: ``labels`` has 1 (good) or 0 (bad) for keys of ``docs``.

    Rows without text or label teach nothing.  If one of the labels has no rows, every text
    scores alike: near 1 if only good texts are known, near 0 if only bad ones, else 0.5.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash")).where("text IS NOT NULL")
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)").distinct()
    labelled = stored(texts.select("key", "text_hash").join(known, "key"), "labelled")

    def found(body: str) -> tuple[np.ndarray, np.ndarray]:
        return indicators(body), np.zeros(0)

    def fit(examples: pa.Table) -> pa.Table:
        model = fit_indicators(examples, smoothing)
        return pa.table({"weights": pa.array([model.weights.astype("<f4").tobytes()], pa.binary()), "intercept": [model.intercept]})

    sample = sampled_features(texts, labelled_sample(labelled, "label", per_label), "label", found)
    fitted = sample.groupBy().applyInArrow(fit, "weights binary, intercept double").first()
    if fitted is None:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted["weights"], "<f4"), fitted["intercept"])


class ScaledIndicators(Sequence):
    """(ids, values) of each text's indicators and the intercept.

    Values are worked out when a text is asked for: those of all texts would take several times the memory of the ids.
    """

    def __init__(self, features: list[np.ndarray], ratios: np.ndarray):
        self.features = features
        self.ratios = ratios  # the last one is the intercept's

    def __len__(self) -> int:
        return len(self.features)

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.append(self.features[i], len(self.ratios) - 1)
        values = self.ratios[ids]
        values[:-1] /= max(len(ids) - 1, 1) ** 0.5
        return ids, values


def fit_indicators(examples: pa.Table, smoothing: float) -> QualityModel:
    """The model of texts with ``text_hash``, ``label`` and packed ``features``, whatever their order."""
    # Only the small columns are sorted; the features stay where they are.
    order = pc.sort_indices(examples.select(["label", "text_hash"]), [("label", "ascending"), ("text_hash", "ascending")]).to_numpy()
    good = examples.column("label").to_numpy()[order] == 1
    found = unpacked(examples.column("features"))
    features = [found[i][0] for i in order]
    size = 1 << BITS
    if good.all() or not good.any():
        return QualityModel(np.zeros(size, np.float32), 2.0 if good[0] else -2.0)
    counts = np.full((2, size), smoothing)
    for ids, kind in zip(features, good, strict=True):
        counts[int(kind), ids] += 1
    totals = np.array([(~good).sum(), good.sum()]) + 2 * smoothing
    ratios = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    scaled = ScaledIndicators(features, np.append(ratios, 1.0))  # the last feature is constant: the intercept
    signs = np.where(good, 1, -1)
    balance = {1: len(good) / (2 * good.sum()), -1: len(good) / (2 * (~good).sum())}
    fitted = fit_hinge(scaled, signs, size + 1, cost=1, class_weights=balance)
    return QualityModel((fitted[:size] * ratios[:size]).astype(np.float32), float(fitted[size]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) of each whole text and ``predicted`` (1 from ``threshold`` on).

    NULL and empty texts have no n-grams and get the intercept's score.  Existing columns of
    these two names are replaced; all others are kept, and every row stays.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(x.as_py()) for x in texts], pa.float64())

    scored = docs.withColumn("score", score(F.col(text)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
