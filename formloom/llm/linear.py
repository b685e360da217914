"""Linear text models: hashed n-grams, bounded training samples, hinge-loss fitting."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FNV_PRIME = np.uint32(16777619)


def byte_ngrams(data: bytes, sizes: Sequence[int], bits: int) -> np.ndarray:
    """Hash bucket (0 to 2**bits - 1) of every byte n-gram of ``data``, for each n in ``sizes``."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    found, grams = [], codes + np.uint32(1)
    for n in range(1, max(sizes) + 1):
        if n > 1:
            grams = grams[: max(len(codes) - n + 1, 0)] * FNV_PRIME ^ codes[n - 1 :]
        if n in sizes:
            found.append((grams * np.uint32(2654435769) + np.uint32(n)) >> np.uint32(32 - bits))
    return np.concatenate(found)


def labelled_sample(rows: DataFrame, label: str, per_label: int, text_hash: str = "text_hash") -> DataFrame:
    """About ``per_label`` different texts of each label: (text_hash, label), chosen by the hash.

    ``rows`` holds the hash of each text and its label, so no text is moved.  Copies of a text count
    once, so a large group of copies cannot fill the sample.  No label is left out.
    """
    known = rows.where(F.col(text_hash).isNotNull() & F.col(label).isNotNull()).select(text_hash, label)
    sizes = known.groupBy(label).count()
    draw: Column = F.pmod(F.xxhash64(text_hash, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return known.join(sizes, label).where(draw < per_label / F.col("count")).select(text_hash, label).distinct()


def sampled_features(
    texts: DataFrame, chosen: DataFrame, label: str, features: Callable[[str], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """(text_hash, label, features) of the ``chosen`` texts; :func:`unpacked` reads the packed features.

    ``texts`` has the columns ``text`` and ``text_hash``.  Features are computed where the texts are, since a text
    may be very long, and models are fitted in tasks, so only finished weights reach the Spark driver.
    """

    @F.arrow_udf("struct<ids binary, counts binary>")
    def extract(column: pa.Array) -> pa.Array:
        found = [features(x.as_py()) for x in column]
        parts = [pa.array([f[k].astype("<i4").tobytes() for f in found], pa.binary()) for k in (0, 1)]
        return pa.StructArray.from_arrays(parts, ["ids", "counts"])

    named = chosen.withColumnRenamed("text_hash", "__hash")
    members = texts.join(F.broadcast(named), F.col("text_hash") == F.col("__hash"))
    once = members.groupBy("text_hash", label).agg(F.any_value("text").alias("text"))
    return once.select("text_hash", label, extract("text").alias("features"))


def unpacked(features: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(feature ids, counts) of each text in a column of :func:`sampled_features`."""
    return [
        (np.frombuffer(ids.as_buffer(), "<i4"), np.frombuffer(counts.as_buffer(), "<i4"))
        for part in features.chunks
        for ids, counts in zip(part.field("ids"), part.field("counts"), strict=True)
    ]


def fit_hinge(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    size: int,
    cost: float = 1.0,
    epochs: int = 12,
    class_weights: dict[int, float] | None = None,
) -> np.ndarray:
    """Weights of a linear support vector machine, fitted by dual coordinate descent.

    ``examples`` hold (feature ids, values) without repeated ids, ``signs`` are +1 or -1.  The
    squared hinge loss is minimised with an L2 penalty; each step solves one example's dual
    variable exactly and updates the weights.
    """
    weights = np.zeros(size)
    alpha = np.zeros(len(examples))
    slack = np.array([1 / (2 * cost * (class_weights or {}).get(int(s), 1.0)) for s in signs])
    norms = np.array([float(v @ v) for _, v in examples]) + slack
    order = np.random.default_rng(7)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(examples)):
            ids, values = examples[i]
            gradient = signs[i] * float(weights[ids] @ values) - 1 + slack[i] * alpha[i]
            new = max(alpha[i] - gradient / norms[i], 0.0)
            if new != alpha[i]:
                weights[ids] += (new - alpha[i]) * signs[i] * values
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


def squash(margin: np.ndarray | float, slope: float = 2.0) -> np.ndarray | float:
    """A margin as a score from 0 to 1; 0 becomes 0.5."""
    return 1 / (1 + np.exp(-slope * np.clip(margin, -20, 20)))
