"""Collocations: phrases whose words occur together far more often than chance would have it.

Phrases are counted in a trie of word ids.  Below its first word, a phrase lies in a hash container
of all continuations; a container that grows large bursts into one container for each second word.
Only windows of the longest phrase length are entered, one for each word, since the count of a shorter
phrase is the sum over the subtree below it.  When a trie outgrows its budget, its largest subtrees
are spilled as sorted runs.  The runs are cut at global borders, so that each prefix partition can be
merged by itself, and the counts of phrases that a border divides are added up afterwards.  Borders may
lie between any two different windows: a frequent word or word pair is divided like everything else.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formloom.llm.tables import stored

TRIE_WINDOWS = 1_500_000  # different windows that a task's trie may hold
CONTAINER_WINDOWS = 1 << 16  # different windows in a container before it bursts
PART_WORDS = 2_000_000  # words of a prefix partition
BORDER_SAMPLES = 100  # windows looked at for each border
BLOCK_BYTES = 1 << 20
BLOCK_WORDS = 200_000  # words entered into a trie at once
PIECE_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
Border = tuple[int, int, int]


class Branch(defaultdict):
    """A burst container: second word id -> container."""

    def __init__(self):
        super().__init__(Counter)


def words_of(text: str, length: int) -> Iterator[list[bytes]]:
    """Lower-case words of a text in blocks; ``length - 1`` empty words follow each piece."""
    data = text.encode("utf-8", "replace").lower().translate(PIECE_ENDS)
    gap, start = [b""] * (length - 1), 0
    while start < len(data):
        end = data.rfind(b"\n", start, start + BLOCK_BYTES)
        end = end if end > start else data.find(b"\n", start + BLOCK_BYTES)
        end = end if end >= 0 and start + BLOCK_BYTES < len(data) else len(data)
        words: list[bytes] = []
        for piece in data[start:end].split(b"\n"):
            if found := piece.split():
                words += found
                words += gap
        yield words
        start = end + 1


class PhraseTrie:
    """Counts of windows of ``length`` words, for each language."""

    def __init__(self, length: int):
        self.length = length
        self.roots: dict[str, dict[int, dict]] = defaultdict(dict)
        self.clear()

    def clear(self) -> None:
        self.roots.clear()
        self.waiting: dict[str, list[bytes]] = defaultdict(list)
        self.ids: dict[bytes, int] = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.ids[b""] = 0  # fills up the windows at the end of a piece
        self.hashes = np.zeros(0, np.uint32)
        self.windows = 0

    def add(self, lang: str, words: list[bytes]) -> None:
        """Enter the window that begins at each word, sooner or later."""
        waiting = self.waiting[lang]
        waiting += words
        self.windows += len(words)
        if len(waiting) > BLOCK_WORDS:
            self._enter(lang)

    def _enter(self, lang: str) -> None:
        """Count all waiting windows, those that begin with the same words together."""
        words = self.waiting.pop(lang)
        ids = np.fromiter(map(self.ids.__getitem__, words), np.uint32, len(words))
        starts = np.flatnonzero(ids)
        if not len(starts):
            return
        prefix = ids[starts].astype(np.uint64) << np.uint64(32) | ids[starts + 1]
        order = np.argsort(prefix, kind="stable")
        prefix, windows = prefix[order], ids[starts[order, None] + np.arange(1, self.length)]
        root, firsts = self.roots[lang], prefix >> np.uint64(32)
        keys = windows.view(f"V{4 * self.length - 4}").ravel().tolist()
        bounds = [0, *(np.flatnonzero(np.diff(firsts)) + 1).tolist(), len(keys)]
        for first, start, end in zip(firsts[bounds[:-1]].tolist(), bounds, bounds[1:], strict=False):
            box = root.get(first)
            if box is None:
                box = root[first] = Counter()
            if box.__class__ is not Branch:
                box.update(keys[start:end])
                continue
            seconds = windows[start:end, 0]
            inner = [0, *(np.flatnonzero(np.diff(seconds)) + 1).tolist(), end - start]
            rest = np.ascontiguousarray(windows[start:end, 1:]).view(f"V{4 * self.length - 8}").ravel().tolist()
            for second, low, high in zip(seconds[inner[:-1]].tolist(), inner, inner[1:], strict=False):
                box[second].update(rest[low:high])

    def settle(self) -> int:
        """Enter what waits and burst large containers; returns how many different windows the trie holds."""
        for lang in list(self.waiting):
            self._enter(lang)
        self.windows = 0
        for root in self.roots.values():
            for first in [x for x, box in root.items() if len(box) > CONTAINER_WINDOWS and box.__class__ is not Branch]:
                branch = Branch()
                for key, count in root[first].items():
                    branch[int.from_bytes(key[:4], "little")][key[4:]] = count
                root[first] = branch
            self.windows += int(_sizes(root).sum())
        return self.windows

    def take_largest(self, share: float) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Remove each language's largest subtrees, with ``share`` of its windows: (language, windows, counts)."""
        for lang, root in self.roots.items():
            sizes = _sizes(root)
            largest = np.argsort(-sizes, kind="stable")
            enough = np.searchsorted(np.cumsum(sizes[largest]), share * sizes.sum()) + 1
            firsts = np.fromiter(root, np.int64, len(root))[largest[:enough]].tolist()
            if not firsts:
                continue
            subtrees = [(first, root.pop(first)) for first in firsts]
            plain = [((first,), box) for first, box in subtrees if box.__class__ is not Branch]
            burst = [((first, second), box) for first, branch in subtrees if branch.__class__ is Branch for second, box in branch.items()]
            parts = [self._table(boxes) for boxes in (plain, burst) if boxes]
            yield lang, np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def vocabulary(self) -> tuple[list[bytes], np.ndarray]:
        """All words by id, and their hashes."""
        words = list(self.ids)
        new = words[len(self.hashes) :]
        self.hashes = np.append(self.hashes, np.fromiter(map(word_hash, new), np.uint32, len(new)))
        return words, self.hashes

    def _table(self, boxes: list[tuple[tuple[int, ...], dict[bytes, int]]]) -> tuple[np.ndarray, np.ndarray]:
        """Windows and counts of containers whose prefixes have one length."""
        sizes = [len(box) for _, box in boxes]
        prefixes = np.repeat(np.array([p for p, _ in boxes], np.uint32), sizes, axis=0)
        keys = np.frombuffer(b"".join(chain.from_iterable(box for _, box in boxes)), "<u4")
        counts = np.fromiter(chain.from_iterable(box.values() for _, box in boxes), np.int64, sum(sizes))
        return np.hstack([prefixes, keys.reshape(len(prefixes), -1)]), counts


def _sizes(root: dict[int, dict]) -> np.ndarray:
    """Number of windows in each subtree."""
    sizes = np.fromiter(map(len, root.values()), np.int64, len(root))
    for i, box in enumerate(root.values()):
        if box.__class__ is Branch:
            sizes[i] = sum(map(len, box.values()))
    return sizes


def word_hash(word: bytes) -> int:
    """A word's place in the global order; 0 is kept for the empty word."""
    return xxhash.xxh32_intdigest(word) or 1 if word else 0


def order_keys(lang: str, hashes: np.ndarray) -> list[np.ndarray]:
    """Windows, as rows of word hashes, in three numbers each that sort like language and words."""
    columns = [np.full(len(hashes), xxhash.xxh32_intdigest(lang), np.uint64), *hashes.T.astype(np.uint64)]
    columns += [np.zeros(len(hashes), np.uint64)] * (6 - len(columns))
    return [columns[i] << np.uint64(32) | columns[i + 1] for i in (0, 2, 4)]


def sorted_runs(
    lang: str, vocabulary: list[bytes], hashes: np.ndarray, windows: np.ndarray, counts: np.ndarray, borders: list[Border]
) -> Iterator[dict]:
    """The windows in global order, cut at the borders; each run has its own list of words."""
    keys = order_keys(lang, hashes[windows])
    order = np.argsort(keys[0])
    leading = keys[0][order]
    for value in {border[0] for border in borders}:  # the other words matter only beside a border
        low, high = np.searchsorted(leading, np.array([value, value + 1], np.uint64))
        order[low:high] = order[low:high][np.lexsort([k[order[low:high]] for k in keys[:0:-1]])]
    windows, counts = windows[order], counts[order]

    def key(i: int) -> Border:
        return int(keys[0][order[i]]), int(keys[1][order[i]]), int(keys[2][order[i]])

    # With a border of its own leading words, a run begins at its smallest window; else any window tells its part.
    part, start = bisect_left(borders, (*key(0)[:2], key(0)[2] + 1)), 0
    while start < len(windows):
        end = bisect_left(range(len(windows)), borders[part], lo=start, key=key) if part < len(borders) else len(windows)
        if end > start:
            chosen = windows[start:end]
            used = np.zeros(len(vocabulary), bool)
            used[0] = True
            used[chosen.ravel()] = True
            local = (np.cumsum(used) - 1).astype(np.uint16 if used.sum() < 1 << 16 else np.uint32)
            yield {
                "part": part,
                "lang": lang,
                "rows": end - start,
                "words": _packed(b"\n".join([vocabulary[i] for i in np.flatnonzero(used)])),
                "windows": _packed(np.ascontiguousarray(local[chosen].T).astype("<u4" if local.itemsize == 4 else "<u2").tobytes()),
                "counts": _packed(counts[start:end].astype("<i8").tobytes()),
            }
        part, start = part + 1, end


def _packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


RUN = pa.schema(
    [("part", pa.int32()), ("lang", pa.string()), ("rows", pa.int64()), ("words", pa.binary()), ("windows", pa.binary()), ("counts", pa.binary())]
)


def count_windows(batches: Iterable[pa.RecordBatch], length: int, borders: list[Border], budget: int = TRIE_WINDOWS) -> Iterator[pa.RecordBatch]:
    """Sorted runs of the windows of all texts in ``batches`` of (lang, text)."""
    trie = PhraseTrie(length)

    def spill(share: float) -> Iterator[pa.RecordBatch]:
        vocabulary, hashes = trie.vocabulary()
        for lang, windows, counts in trie.take_largest(share):
            for run in sorted_runs(lang, vocabulary, hashes, windows, counts, borders):
                yield pa.RecordBatch.from_pylist([run], RUN)

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            for words in words_of(text.as_py() or "", length):
                trie.add(lang.as_py(), words)
                if trie.windows > budget and trie.settle() > budget / 2:
                    # The word ids go with the last subtree, so a growing vocabulary empties the trie.
                    crowded = len(trie.ids) > budget
                    yield from spill(1 if crowded else 0.8)
                    if crowded:
                        trie.clear()
    trie.settle()
    yield from spill(1)


def merge_runs(runs: pa.Table, length: int, borders: list[Border], minimum: int) -> pa.Table:
    """Phrase counts of one prefix partition: those of at least ``minimum``, and those that a border divides.

    The phrase of no words has the number of all words.
    """
    part = runs.column("part")[0].as_py()
    edges = borders[max(part - 1, 0) : part + 1] if part else borders[:1]
    found: dict[str, list] = {"lang": [], "phrase": [], "words": [], "n": []}
    for lang in runs.column("lang").unique().to_pylist():
        own = runs.filter(pc.equal(runs.column("lang"), lang))
        ids: dict[bytes, int] = defaultdict()
        ids.default_factory = ids.__len__
        ids[b""] = 0
        tables, counts = [], []
        for words, packed, count in zip(own.column("words"), own.column("windows"), own.column("counts"), strict=True):
            names = _unpacked(words.as_py()).split(b"\n")
            renamed = np.fromiter(map(ids.__getitem__, names), np.uint32, len(names))
            n = np.frombuffer(_unpacked(count.as_py()), "<i8")
            data = _unpacked(packed.as_py())
            tables.append(renamed[np.frombuffer(data, "<u2" if len(data) == 2 * length * len(n) else "<u4").reshape(length, -1)])
            counts.append(n)
        windows, n = np.hstack(tables), np.concatenate(counts)
        del tables, counts
        joined = [windows[k].astype(np.uint64) << np.uint64(32) | windows[min(k + 1, length - 1)] for k in range(0, length, 2)]
        order = np.lexsort(joined[::-1])
        windows, n = windows[:, order], n[order]
        vocabulary = list(ids)
        hashes = np.fromiter(map(word_hash, vocabulary), np.uint32, len(vocabulary))
        divided_by = [_unkeyed(b) for b in edges]
        found["lang"].append(lang)
        found["phrase"].append("")
        found["words"].append(0)
        found["n"].append(int(n.sum()))
        begins = np.zeros(len(n), bool)
        begins[0] = True
        for k in range(1, length + 1):
            begins[1:] |= windows[k - 1, 1:] != windows[k - 1, :-1]
            starts = np.flatnonzero(begins)
            total = np.add.reduceat(n, starts)
            wanted = total >= minimum
            for border in divided_by:
                if border[0] == xxhash.xxh32_intdigest(lang):
                    wanted |= np.all([hashes[windows[j, starts]] == border[j + 1] for j in range(k)], axis=0)
            wanted &= windows[k - 1, starts] != 0
            for at, count in zip(starts[wanted].tolist(), total[wanted].tolist(), strict=True):
                found["lang"].append(lang)
                found["phrase"].append(b" ".join([vocabulary[w] for w in windows[:k, at]]).decode("utf-8", "replace"))
                found["words"].append(k)
                found["n"].append(count)
    return pa.table(found, schema=pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())]))


def _unkeyed(border: Border) -> list[int]:
    """Language and word hashes of a border."""
    return [half for key in border for half in (key >> 32, key & 0xFFFFFFFF)]


def choose_borders(docs: DataFrame, length: int, part_words: int = PART_WORDS) -> list[Border]:
    """Borders that cut all windows into parts of about ``part_words``, from a sample of the documents.

    They decide how evenly the work is dealt, not what is counted.
    """
    total = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6
    parts = -(-total // part_words)
    if parts < 2:
        return []
    wanted = parts * BORDER_SAMPLES
    sampled = min(total, 500_000 + 10 * wanted)
    step = max(1, sampled // wanted)

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                for words in words_of(text.as_py() or "", length):
                    hashes = np.fromiter(map(word_hash, words), np.uint32, len(words))
                    starts = np.flatnonzero(hashes)[len(words) % step :: step]
                    if len(starts):
                        columns = order_keys(lang.as_py(), hashes[starts[:, None] + np.arange(length)])
                        yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["a", "b", "c"])

    sample = docs.select("lang", "text").sample(min(1.0, sampled / total), seed=7).mapInArrow(keys, "a long, b long, c long")
    found = sorted(tuple(x & (1 << 64) - 1 for x in row) for row in sample.collect())
    return sorted({found[len(found) * i // parts] for i in range(1, parts)}) if found else []


def count_phrases(docs: DataFrame, length: int = 5, minimum: int = 100, part_words: int = PART_WORDS) -> DataFrame:
    """(lang, phrase, words, n): phrases of up to ``length`` (at most 5) words that occur ``minimum`` times or more.

    Text is put in lower case (A to Z) and cut into pieces at ``. , ; : ! ?`` and line ends; words are
    divided by spaces and tabs, and phrases never cross pieces.  All contiguous occurrences count,
    overlapping ones too.  The phrase of no words has a language's number of words.  A NULL language
    is ``und``; NULL and empty texts have no words.  Repeated rows count each time.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    borders = choose_borders(texts, length, part_words)
    runs = texts.mapInArrow(
        lambda batches: count_windows(batches, length, borders),
        "part int, lang string, rows long, words binary, windows binary, counts binary",
    )
    counted = runs.groupBy("part").applyInArrow(
        lambda table: merge_runs(table, length, borders, minimum), "lang string, phrase string, words int, n long"
    )
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= minimum) | (F.col("words") == 0))


def collocations(docs: DataFrame, minimum: int = 100, top: int = 2000, part_words: int = PART_WORDS) -> DataFrame:
    """The ``top`` phrases of two to five words of each language whose parts attract each other most.

    Cutting a phrase of count ``a`` into parts of counts ``l`` and ``r`` scores floor(1000 a n / (l r)),
    with ``n`` the number of words; the cut with the lowest score counts.  A phrase inside a longer one that
    occurs as often is left out.  Returns lang, rank, phrase, a, l, r, n and score.
    """
    counts = stored(count_phrases(docs, 5, minimum, part_words), "phrases")
    phrases = counts.where("words > 0").select("lang", "phrase", "words", F.col("n").alias("a"))
    sizes = counts.where("words = 0").select("lang", "n")
    candidates = phrases.where("words > 1").withColumn("w", F.split("phrase", " "))

    def joined(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("w", start, length), " ")

    # An occurrence of a phrase lies in one of the phrase with a word less, so one word more is enough to look at.
    inner = F.explode(F.array(joined(1, F.col("words") - 1), joined(2, F.col("words") - 1))).alias("phrase")
    longer = candidates.where("words > 2").select("lang", inner, F.col("a").alias("longer"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = candidates.join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")

    cuts = kept.select("lang", "phrase", "a", "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(1, F.col("k")).alias("first"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest")
    )
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(sizes, "lang")
    exact = F.expr("(1000BD * CAST(a AS DECIMAL(16, 0)) * CAST(n AS DECIMAL(16, 0))) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    lowest = F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut")
    best = scored.groupBy("lang", "phrase", "a", "n").agg(lowest).select("*", "cut.score")
    ranking = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    return best.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "score"
    )
