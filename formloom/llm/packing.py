"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a window fill whole windows first; what is left of each document is shorter
than a window.  The counts of these lengths are all that planning needs.  Every combination of up
to three length classes that fills a window is a column of a matrix, and non-negative least squares
tells how often to use each so that the counts are met.  Rounded down, these windows take most
documents whole.  The remaining counts are packed greedily, largest first, and the few documents
that still fit nowhere are laid end to end and cut where a window is full.
"""

from __future__ import annotations

import base64
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formloom.llm.tables import numbered, stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CLASSES = 256


@lru_cache(maxsize=2)
def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """Byte-pair encoding from a file of base64 tokens and their ranks; no special tokens."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str | None, ranks_file: str, end_id: int) -> np.ndarray:
    """Ids of a text as little-endian 32-bit numbers, and ``end_id`` after them."""
    return np.array([*load_encoding(ranks_file).encode_ordinary(text or ""), end_id], "<u4")


def fill_counts(target: np.ndarray, columns: np.ndarray, steps: int = 1000) -> np.ndarray:
    """Non-negative x that minimises |columns @ x - target|, by the active-set method."""
    x = np.zeros(columns.shape[1])
    active = np.zeros(len(x), bool)
    for _ in range(steps):
        gain = columns.T @ (target - columns @ x)
        gain[active] = -np.inf
        if gain.max(initial=-np.inf) <= 1e-6 * max(target.max(initial=0), 1):
            break
        active[int(gain.argmax())] = True
        while True:
            ids = np.flatnonzero(active)
            chosen = columns[:, ids]
            best = np.linalg.solve(chosen.T @ chosen + 1e-9 * np.eye(len(ids)), chosen.T @ target)
            low = best <= 1e-9
            if not low.any():
                x[:] = 0
                x[ids] = best
                break
            now = x[ids]
            step = np.min(now[low] / np.maximum(now[low] - best[low], 1e-12))
            x[ids] = now + step * (best - now)
            active[ids[x[ids] <= 1e-9]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def plan_windows(counts: dict[int, int], full: int = CLASSES) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of length classes and how many windows to fill with each.

    ``counts`` has the documents of each class from 1 to ``full``; a window has room for classes
    that sum to ``full``.  No class is used more often than it has documents.
    """
    left = Counter({k: n for k, n in counts.items() if n > 0})
    present, sums = sorted(left), {full, full - 1}
    shallow = [(a,) for a in present if a in sums]
    shallow += [(a, s - a) for a in present for s in sums if a <= s - a and s - a in left]
    shallow += [
        (a, b, s - a - b) for i, a in enumerate(present) for b in present[i:] for s in sums if b <= s - a - b and s - a - b in left
    ]
    plan: list[tuple[tuple[int, ...], int]] = []
    if shallow:
        row = {k: i for i, k in enumerate(present)}
        columns = np.zeros((len(present), len(shallow)))
        for j, classes in enumerate(shallow):
            for k in classes:
                columns[row[k], j] += 1
        wanted = fill_counts(np.array([left[k] for k in present], float), columns)
        for j in np.argsort(-wanted, kind="stable").tolist():
            uses = Counter(shallow[j])
            times = min(int(wanted[j] + 1e-6), *(left[k] // n for k, n in uses.items()))
            if times > 0:
                plan.append((shallow[j], times))
                left -= Counter({k: n * times for k, n in uses.items()})
    for largest in sorted(left, reverse=True):
        while left[largest] > 0:
            chosen, room = [largest], full - largest
            taken = Counter(chosen)
            while room and (fits := [k for k in left if k <= room and left[k] > taken[k]]):
                chosen.append(max(fits))
                taken[chosen[-1]] += 1
                room -= chosen[-1]
            if room > full // 100:
                break
            times = min(left[k] // n for k, n in taken.items())
            plan.append((tuple(chosen), times))
            left -= Counter({k: n * times for k, n in taken.items()})
    return plan


def pack_documents(
    docs: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text", window: int = 2048, end_id: int = 1
) -> DataFrame:
    """One row per piece of a document: where it begins, its length, and its place in a sequence.

    Every document is its token ids and ``end_id``; NULL and empty texts have only that one.
    Columns: doc_id, start, length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    doc_tokens, sequence_id, offset.  Sequences hold at most ``window`` ids, gapless from offset 0.
    Repeated rows are packed as often as they occur.
    """

    @F.arrow_udf("struct<n: long, whole: array<long>, rest: long>")
    def measure(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            ids = token_ids(value.as_py(), ranks_file, end_id)
            cut = len(ids) // window * window
            whole = [zlib.crc32(ids[i : i + window]) for i in range(0, cut, window)]
            out.append({"n": len(ids), "whole": whole, "rest": zlib.crc32(ids[cut:])})
        kind = pa.struct([("n", pa.int64()), ("whole", pa.list_(pa.int64())), ("rest", pa.int64())])
        return pa.array(out, kind)

    @F.arrow_udf("struct<head: long, tail: long>")
    def cut_digests(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        out = []
        for value, start, length in zip(texts, starts.to_pylist(), lengths.to_pylist(), strict=True):
            ids = token_ids(value.as_py(), ranks_file, end_id)[start:]
            out.append({"head": zlib.crc32(ids[:length]), "tail": zlib.crc32(ids[length:])})
        return pa.array(out, pa.struct([("head", pa.int64()), ("tail", pa.int64())]))

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn("hash", F.xxhash64("text"))
    sizes = texts.select("doc_id", "hash", measure("text").alias("m")).select("doc_id", "hash", "m.*")
    step = -(-window // CLASSES)
    rest = F.col("n") % window
    sizes = stored(sizes.withColumns({"left": rest, "class": F.ceil(rest / step).cast("int")}), "packing")
    order = ["doc_id", "hash", "n"]

    long_docs = numbered(sizes.where(F.col("n") >= window), [], order, "first", F.size("whole"))
    whole = long_docs.select("doc_id", "n", "first", F.posexplode("whole").alias("k", "crc"))
    n_whole = sizes.agg(F.sum(F.size("whole"))).first()[0] or 0
    pieces = whole.select(
        "doc_id", (F.col("k") * window).alias("start"), F.lit(window).alias("length"), "crc", "n",
        (F.col("first") + F.col("k")).alias("sequence"), F.lit(0).alias("offset"),
    )

    short = sizes.where("left > 0")
    counts = {r["class"]: r["count"] for r in short.groupBy("class").count().collect()}
    runs, used, sequence = [], Counter(), n_whole
    for classes, times in plan_windows(counts):
        for place, k in enumerate(classes):
            runs.append((k, used[k], used[k] + times, sequence - used[k], place))
            used[k] += times
        sequence += times
    spark = docs.sparkSession
    table = spark.createDataFrame(runs, "class int, low long, high long, shift long, place int")
    slots = numbered(short, ["class"], order, "slot").alias("s")
    inside = (F.col("s.class") == F.col("r.class")) & (F.col("slot") >= F.col("low")) & (F.col("slot") < F.col("high"))
    placed = stored(slots.join(table.alias("r"), inside, "left").select("s.*", "place", "shift"), "packing")
    start = F.col("n") - F.col("left")

    planned = placed.where("place IS NOT NULL").withColumn("sequence", F.col("slot") + F.col("shift"))
    before = F.sum("left").over(
        Window.partitionBy("sequence").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    )
    planned = planned.select(
        "doc_id", start.alias("start"), F.col("left").alias("length"), F.col("rest").alias("crc"), "n", "sequence",
        F.coalesce(before, F.lit(0)).alias("offset"),
    )

    loose = stored(numbered(placed.where("place IS NULL"), [], order, "at", F.col("left")), "packing")
    loose = loose.withColumns({"sequence": F.floor(F.col("at") / window) + sequence, "offset": F.col("at") % window})
    fits = F.col("offset") + F.col("left") <= window
    uncut = loose.where(fits).select(
        "doc_id", start.alias("start"), F.col("left").alias("length"), F.col("rest").alias("crc"), "n", "sequence", "offset"
    )
    cuts = loose.where(~fits).withColumns({"start": start, "head": window - F.col("offset")})
    keys = cuts.select("doc_id", "hash").distinct()
    same = F.col("t.doc_id").eqNullSafe(F.col("k.doc_id")) & (F.col("t.hash") == F.col("k.hash"))
    bodies = texts.alias("t").join(keys.alias("k"), same, "left_semi").dropDuplicates(["doc_id", "hash"])
    again = F.col("c.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("c.hash") == F.col("b.hash"))
    split = cuts.alias("c").join(bodies.alias("b"), again).select("c.*", F.col("b.text").alias("text"))
    split = split.withColumn("crc", cut_digests("text", "start", "head"))
    parts = F.array(
        F.struct("start", F.col("head").alias("length"), F.col("crc.head").alias("crc"), "sequence", "offset"),
        F.struct(
            (F.col("start") + F.col("head")).alias("start"), (F.col("left") - F.col("head")).alias("length"),
            F.col("crc.tail").alias("crc"), (F.col("sequence") + 1).alias("sequence"), F.lit(0).cast("long").alias("offset"),
        ),
    )
    cut = split.select("doc_id", "n", F.explode(parts).alias("p")).select(
        "doc_id", "p.start", "p.length", "p.crc", "n", "p.sequence", "p.offset"
    )
    every = pieces.unionByName(planned).unionByName(uncut).unionByName(cut)
    return every.select(
        F.col("doc_id").alias(doc_id), *[F.col(a).cast("long").alias(b) for a, b in (
            ("start", "start"), ("length", "length"), ("crc", "ids_crc32"), ("n", "doc_tokens"),
            ("sequence", "sequence_id"), ("offset", "offset"),
        )]
    )
