"""Document fingerprints from content-defined chunks.

A gear hash rolls over a text's UTF-8 bytes, and a chunk ends where the hash meets a condition.
Boundaries depend on the bytes near them only, so an insertion changes the chunks around it and
none behind it.  Chunk lengths are normalised: the condition is strict before the normal length
and loose after it.  The fingerprint is the set of chunk digests with their lengths.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SHORTEST, NORMAL, LONGEST = 6, 20, 80
STRICT, LOOSE = np.uint32(0x3F << 26), np.uint32(0x7 << 29)
# One 32-bit number for each byte value: the hash of that byte.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 0) for b in range(256)], np.uint32)


def chunk_lengths(data: bytes) -> list[int]:
    """Lengths of the chunks of ``data``, in order; none for no data."""
    rolled = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):  # after each step the hash covers twice as many bytes
        rolled[width:] += rolled[:-width] << np.uint32(width)
    strict = (np.flatnonzero(rolled & STRICT == 0) + 1).tolist()
    loose = (np.flatnonzero(rolled & LOOSE == 0) + 1).tolist()
    lengths, start = [], 0
    while start < len(data):
        end = min(start + LONGEST, len(data))
        i = bisect_left(strict, start + SHORTEST)
        if i < len(strict) and strict[i] < start + NORMAL:
            end = min(strict[i], end)
        else:
            i = bisect_left(loose, start + NORMAL)
            if i < len(loose):
                end = min(loose[i], end)
        lengths.append(end - start)
        start = end
    return lengths


def text_fingerprint(text: str | None) -> str:
    """Ten hex digits for each different chunk, sorted: eight of its digest, two of its length."""
    data, start, found = (text or "").encode("utf-8", "replace"), 0, set()
    for length in chunk_lengths(data) if data else ():
        found.add(f"{xxhash.xxh32_intdigest(data[start : start + length]):08x}{length:02x}")
        start += length
    return "".join(sorted(found))


def chunk_fingerprints(*texts: Column) -> Column:
    """Array of the fingerprints of several text columns; a text that recurs in a batch is read once."""

    @F.arrow_udf("array<string>")
    def fingerprints(*columns: pa.Array) -> pa.Array:
        known: dict[str | None, str] = {}
        out = []
        for row in zip(*columns, strict=True):
            values = [v.as_py() for v in row]
            for v in values:
                if v not in known:
                    known[v] = text_fingerprint(v)
            out.append([known[v] for v in values])
        return pa.array(out, pa.list_(pa.string()))

    return fingerprints(*texts)


def containment(one: Column, other: Column) -> Column:
    """Share of the length of ``one``'s chunks that ``other`` has too, from 0 to 1.

    Equal fingerprints give 1, also two empty ones; an empty one is not contained in any other.
    """

    def chunks(fingerprint: Column) -> Column:
        return F.filter(F.split(fingerprint, "(?<=\\G.{10})"), lambda c: c != "")

    def length(parts: Column) -> Column:
        sizes = F.transform(parts, lambda c: F.conv(F.substring(c, 9, 2), 16, 10).cast("long"))
        return F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)

    own = chunks(one)
    share = length(F.array_intersect(own, chunks(other))) / F.greatest(length(own), F.lit(1))
    return F.when(one == other, 1.0).otherwise(share)
