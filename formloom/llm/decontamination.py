"""Benchmark passages in training texts, found with suffix arrays.

Words become numbers of the benchmark's vocabulary; every other word is 0.  Each batch of
documents is a shard with its own suffix array: the positions where a benchmark passage could
begin, sorted by the words that follow.  Every suffix of every benchmark item is looked up by
binary search.  Its range in the array lists all places where its first ``window`` words occur
verbatim.  Windows that follow each other in the document and in the item form the longest matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 32 << 20
SHARD_WORDS = 2_000_000
# ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
MATCHES = "array<struct<item: string, start: int, length: int>>"
MATCH_TYPE = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: digits, ASCII letters and everything beyond ASCII."""
    return (text or b"").translate(WORD_BYTES).split()


@dataclass
class PassageIndex:
    """Numbered windows of benchmark items; ``keys`` are their words as fixed-width bytes."""

    vocabulary: dict[bytes, int]
    pairs: np.ndarray  # sorted codes of the first two words of each window
    by_length: dict[int, tuple[np.ndarray, list[list[tuple[int, int]]]]]  # window length: sorted keys, (item, place in it) of each key
    items: list[str]

    @classmethod
    def build(cls, rows: list[tuple[str, bytes]], window: int) -> PassageIndex:
        vocabulary: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], list[tuple[int, int]]]] = {}
        for number, (_, text) in enumerate(rows):
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                found.setdefault(size, {}).setdefault(tuple(ids[i : i + size]), []).append((number, i))
        by_length, pairs = {}, []
        for size, windows in found.items():
            keys = np.array(list(windows), ">u4").reshape(-1, size)
            order = np.argsort(_as_keys(keys), kind="stable")
            by_length[size] = _as_keys(keys)[order], [list(windows.values())[i] for i in order]
            if size > 1:
                pairs.append(keys[:, 0].astype(np.int64) << 32 | keys[:, 1])
        return cls(vocabulary, np.unique(np.concatenate(pairs or [np.zeros(0, np.int64)])), by_length, [r[0] for r in rows])

    def search(self, shard: np.ndarray) -> Iterator[tuple[int, int, tuple[int, int]]]:
        """(position, length, (item number, place in the item)) of every window that occurs in the shard."""
        first, second = shard[:-1].astype(np.int64), shard[1:]
        for size, (keys, owners) in self.by_length.items():
            if len(shard) < size:
                continue
            if size == 1:
                starts = np.flatnonzero(shard)
            else:
                codes = first << 32 | second
                at = np.searchsorted(self.pairs, codes)
                starts = np.flatnonzero(self.pairs[np.minimum(at, len(self.pairs) - 1)] == codes)
                starts = starts[starts <= len(shard) - size]
            windows = np.lib.stride_tricks.sliding_window_view(shard, size)[starts]
            whole = (windows > 0).all(1)
            starts, suffixes = starts[whole], _as_keys(windows[whole].astype(">u4"))
            order = np.argsort(suffixes, kind="stable")
            suffixes = suffixes[order]
            low, high = np.searchsorted(suffixes, keys, "left"), np.searchsorted(suffixes, keys, "right")
            for k in np.flatnonzero(high > low).tolist():
                for position in starts[order[low[k] : high[k]]].tolist():
                    for item in owners[k]:
                        yield position, size, item


def _as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort alike."""
    rows = np.ascontiguousarray(rows)
    return rows.view(f"S{4 * rows.shape[1]}").ravel()


def _longest(hits: list[tuple[int, int, tuple[int, int]]]) -> list[tuple[int, int, int]]:
    """(item, start, length) of the runs of words that the document and one item have in common."""
    runs: list[list[int]] = []
    for item, shift, start, size in sorted((i, p - at, p, n) for p, n, (i, at) in hits):
        if runs and runs[-1][:2] == [item, shift] and start <= runs[-1][3]:
            runs[-1][3] = max(runs[-1][3], start + size)
        else:
            runs.append([item, shift, start, start + size])
    longest: list[tuple[int, int, int]] = []
    # Of runs that lie within another one of the same item, as repeated words give, only the longest stays.
    for item, start, less in sorted((item, start, -end) for item, _, start, end in runs):
        if not (longest and longest[-1][0] == item and -less <= longest[-1][1] + longest[-1][2]):
            longest.append((item, start, -less - start))
    return longest


def _matches(text: Column, index: PassageIndex) -> Column:
    @F.arrow_udf(f"struct<n_words: int, matches: {MATCHES}>")
    def find(texts: pa.Array) -> pa.Array:
        number = index.vocabulary.get
        out: list[dict] = []
        shard: list[np.ndarray] = []
        sizes: list[int] = []

        def close() -> None:
            ends = np.cumsum([n + 1 for n in sizes])
            hits: list[list[tuple[int, int, tuple[int, int]]]] = [[] for _ in sizes]
            for position, size, item in index.search(np.concatenate(shard)) if shard else ():
                doc = int(np.searchsorted(ends, position, "right"))
                hits[doc].append((position - int(ends[doc]) + sizes[doc] + 1, size, item))
            for n, own in zip(sizes, hits, strict=True):
                found = [{"item": index.items[i], "start": s, "length": k} for i, s, k in _longest(own)]
                out.append({"n_words": n, "matches": found})
            shard.clear()
            sizes.clear()

        for value in texts.cast(pa.binary()):
            words = words_of(value.as_py())
            # One 0 after each document keeps matches from reaching into the next.
            shard.append(np.fromiter((number(w, 0) for w in [*words, b""]), np.uint32, len(words) + 1))
            sizes.append(len(words))
            if sum(sizes) > SHARD_WORDS:
                close()
        close()
        return pa.array(out, pa.struct([("n_words", pa.int32()), ("matches", MATCH_TYPE)]))

    return find(text)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: the longest runs of words shared with benchmark items.

    A match covers ``window`` words or more, or all words of a shorter item.  Items without words
    match nothing; NULL and empty texts have no words.  The benchmark is taken in blocks of about
    ``BLOCK_BYTES`` of text, each of which looks at every document, so it may be of any size.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("t"))
    items = items.where("t IS NOT NULL")
    size = items.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "t"), F.lit(blocks)) == block)
        rows = sorted((r["id"] or "", bytes(r["t"])) for r in part.distinct().collect())
        found.append(_matches(F.col(text), PassageIndex.build(rows, window)))
    names = [f"__block{i}" for i in range(blocks)]
    searched = docs.withColumns(dict(zip(names, found, strict=True)))
    matches = F.flatten(F.array(*[F.col(f"{n}.matches") for n in names]))
    return searched.withColumns({"n_words": F.col("__block0.n_words"), "matches": matches}).drop(*names)


def hit_words(matches: Column) -> Column:
    """Number of a document's words inside any match."""
    inside = F.transform(matches, lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))
    return F.size(F.array_distinct(F.flatten(inside)))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, with their own columns only."""
    found = find_passages(docs.select("*", F.col(text).alias("__text")), benchmark, "__text", window=window)
    return found.where(F.size("matches") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
