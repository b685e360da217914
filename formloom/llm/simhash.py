"""Near-duplicate groups from SimHash fingerprints within a small bit distance.

Correlated bits are put into the same group, so that the groups differ in how well they tell
fingerprints apart.  If two fingerprints differ in at most ``d`` bits and the groups' thresholds t satisfy
sum(t + 1) = d + 1, they differ in at most t bits within one of the groups.  The thresholds are
unequal: they are allocated by dynamic programming on the number of rows and candidates that each
one would cost.  Fingerprints without a partner in any group are done; the others are verified
against the whole distance.

Verification does not compare pairs, whose number grows with the square of a group of near
copies.  Two fingerprints differ in at most ``2r`` bits exactly if some value lies within ``r``
bits of both, so candidates meet at these values, of which each has a fixed number.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.llm.components import connected_components
from formloom.llm.tables import stored

BITS = 64
SET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def text_fingerprint(text: bytes | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half the hashes of the shingles."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined, ends = b" ".join(parts), np.cumsum([len(p) + 1 for p in parts])
    count = max(len(parts) - words + 1, 1)
    starts = [0, *ends[: count - 1].tolist()]
    stops = (ends[-count:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, stops, strict=True)], np.uint64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ SET_BITS for k in range(8)])
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int = 3) -> Column:
    """Fingerprint of each text as a signed 64-bit number; 0 for NULL and texts without words."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary())
        return pa.array(np.array([text_fingerprint(x.as_py(), words) for x in raw], np.uint64).view(np.int64))

    return fingerprints(text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits in how many of them both are set."""

    def count(batches):
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        yield pa.RecordBatch.from_pydict(
            {"cell": np.arange(BITS * BITS + 1, dtype=np.int32), "n": np.append(total.ravel(), rows).astype(np.int64)}
        )

    cells = prints.select("fp").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = np.zeros(BITS * BITS + 1)
    for row in cells.collect():
        found[row["cell"]] = row["n"]
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def group_bits(rows: int, joint: np.ndarray, groups: int) -> list[list[int]]:
    """Split the bits into equal groups of correlated bits.

    A group begins with the free bit that correlates most with all others, and takes the bits that
    correlate most with those it has.
    """
    share = np.diag(joint) / max(rows, 1)
    spread = np.sqrt(np.clip(share * (1 - share), 1e-9, None))
    related = np.abs(joint / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free = np.argsort(-related.sum(0), kind="stable").tolist()
    made: list[list[int]] = []
    for left in range(groups, 0, -1):
        group = [free.pop(0)]
        for _ in range(-(-(len(free) + 1) // left) - 1):
            group.append(max(free, key=lambda bit: related[bit, group].sum()))
            free.remove(group[-1])
        made.append(sorted(group))
    return made


def allocate(rows: int, joint: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The bit groups to probe and their thresholds, at the least estimated cost.

    For 1 to ``distance + 1`` groups, a dynamic programme hands out the budget ``distance + 1``:
    threshold t takes t + 1 of it, and -1 skips a group.  The cost of a threshold is the keys that
    it writes, plus the keys that verify the fingerprints expected to find a partner.
    """
    share = np.diag(joint) / max(rows, 1)
    verify = len(changes(distance - distance // 2, range(BITS)))

    def cost(bits: list[int], threshold: int) -> float:
        radius = (threshold + 1) // 2
        reach = np.eye(1, 2 * radius + 1)[0]  # chance that two fingerprints differ in 0, 1, ... of the bits
        for p in share[bits]:
            differs = 2 * p * (1 - p)
            reach = reach * (1 - differs) + np.append(0, reach[:-1]) * differs
        others = rows * reach.sum()
        partner = 1 - (1 + others) * np.exp(-others)  # a single unrelated one is told apart at once
        return rows * (len(changes(radius, bits)) + partner * verify)

    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for count in range(1, distance + 2):
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for bits in group_bits(rows, joint, count):
            longer = dict(plans)
            for spent, (price, plan) in plans.items():
                for threshold in range(distance + 1 - spent):
                    total = price + cost(bits, threshold)
                    if total < longer.get(spent + threshold + 1, (np.inf,))[0]:
                        longer[spent + threshold + 1] = total, [*plan, (bits, threshold)]
            plans = longer
        best = min(best, plans[distance + 1], key=lambda p: p[0])
    return best[1]


def changes(radius: int, bits: Iterable[int]) -> list[int]:
    """Masks of up to ``radius`` of the given bits, as signed 64-bit numbers; the empty one first."""
    masks = [sum(1 << b for b in chosen) for k in range(radius + 1) for chosen in combinations(bits, k)]
    return [_signed(m) for m in masks]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all different fingerprints ``fp`` within ``distance`` bits.

    Every link joins fingerprints within the distance.  Of a set that is close to one value, only
    links to one member are returned; they connect the same fingerprints as all pairs would.
    """
    rows, joint = bit_statistics(prints)
    keys = []
    for group, (bits, threshold) in enumerate(allocate(rows, joint, distance)):
        mask = _signed(sum(1 << b for b in bits))
        for change in changes((threshold + 1) // 2, bits):
            key = F.col("fp").bitwiseXOR(F.lit(change)).bitwiseAND(F.lit(mask))
            keys.append(F.struct(F.lit(group).alias("g"), key.alias("key")))
    probes = prints.select("fp", F.explode(F.array(*keys)).alias("k")).select("fp", "k.g", "k.key")
    met = probes.groupBy("g", "key").agg(F.min("fp").alias("low"), F.max("fp").alias("high"), F.count("fp").alias("n"))
    close = F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= distance
    shared = met.where((F.col("n") > 2) | ((F.col("n") == 2) & close))
    partnered = probes.join(shared, ["g", "key"], "left_semi").select("fp").distinct()

    near, far = distance // 2, distance - distance // 2
    within = len(changes(near, range(BITS)))
    meet = F.posexplode(F.array(*[F.lit(m) for m in changes(far, range(BITS))])).alias("i", "mask")
    meetings = (
        partnered.select("fp", meet)
        .groupBy(F.col("fp").bitwiseXOR(F.col("mask")).alias("middle"))
        .agg(F.min(F.when(F.col("i") < within, F.col("fp"))).alias("a"), F.collect_list("fp").alias("members"))
        .where("a IS NOT NULL AND size(members) > 1")
    )
    return meetings.select("a", F.explode("members").alias("b")).where("a <> b").distinct()


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2
) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``.

    ``fp`` is the SimHash of the text's ``words``-word shingles as a signed number, and
    ``component_id`` the smallest id reachable over fingerprints that differ in at most
    ``distance`` bits, the document itself included.  NULL, empty and blank texts have fingerprint
    0 and are linked like any other.  A NULL id is never a component's smallest unless all are NULL.
    """
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint_column(F.col(text), words).alias("fp")), "simhash")
    different = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    found = connected_components(fingerprint_links(different, distance)).withColumnRenamed("node", "fp")
    linked = different.join(found, "fp")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(smallest, "component").select("fp", "component_id")
    groups = different.join(moved, "fp", "left").select("fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(groups, "fp").select(F.col("doc_id").alias(doc_id), "fp", "component_id")
