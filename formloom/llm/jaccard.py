"""Documents whose sets of word n-grams are nearly equal, by vertical partitioning.

All n-grams have one global order, the rarest first.  A set's n-grams that no other set has come first
and can be left out, and with them every set that consists of too many of them.  What is left of the order
is cut into fragments; each fragment counts how many of its n-grams two sets share, and the sum of these partial
overlaps decides on the pair.

Two sets can only be similar if they share one of their first n-grams (the prefix), so these name the
candidates.  The members of a group of near copies are not paired with each other: each is first compared with
one member for every n-gram of its prefix, and only sets that are still unconnected are paired,
unless bit sketches tell that they differ too much.  That gives the same groups as comparing all pairs.

N-grams are 48-bit hashes, which two different n-grams of a pair of sets practically never share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.llm.components import connected_components
from formloom.llm.tables import stored

GRAM_BITS = 48
COMMON = (1 << 15) - 1  # the order knows no higher frequency
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BATCH_GRAMS = 1_000_000
FRAGMENT_GRAMS = 2_000_000
SAMPLE_DOCUMENTS = 2_000
SAMPLE_SHARE = 0.005  # n-grams in this share of the sampled documents are dealt by document
SKETCH_WORDS = 8
LEADERS = 3  # rounds in which every set is compared with one of each candidate list
OVERLAP_FRAGMENTS = 4


class WordHashes(dict):
    """64-bit hash of each word seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def gram_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted different n-grams of a text; shorter texts are one n-gram, and texts without words have none."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    found = np.fromiter(map(hashes.__getitem__, parts), np.uint64, len(parts))
    size = min(words, len(found))
    grams = found[: len(found) - size + 1].copy()
    for i in range(1, size):
        grams = grams * FACTOR + found[i : len(found) - size + 1 + i]
    return np.unique((grams * FACTOR) >> np.uint64(64 - GRAM_BITS))


def set_key(grams: np.ndarray) -> int:
    """Equal for equal sets."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).view(np.int64))


def set_sizes(text: Column, words: int) -> Column:
    """Struct of each text's number of different n-grams ``n`` and its set's ``key`` (NULL if empty)."""

    @F.arrow_udf("struct<n long, key long>")
    def sizes(texts: pa.Array) -> pa.Array:
        hashes = WordHashes()
        sets = [gram_set(x.as_py(), words, hashes) for x in texts]
        keys = [set_key(s) if len(s) else None for s in sets]
        return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64())], ["n", "key"])

    return sizes(text)


def common_grams(docs: DataFrame, words: int) -> np.ndarray:
    """N-grams in a large share of the documents, from a sample; their postings need no common task."""
    share = SAMPLE_DOCUMENTS / max(docs.count(), 1)
    least = int(SAMPLE_DOCUMENTS * SAMPLE_SHARE)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = {s.tobytes(): s for s in (gram_set(x.as_py(), words, hashes) for x in batch.column(0))}
            if sets:
                grams, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

    counted = docs.select("text").sample(min(1.0, share), seed=11).mapInArrow(count, "gram long, n long")
    frequent = counted.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= max(least, 2)).collect()
    return np.sort(np.array([r["gram"] for r in frequent], np.uint64))


def deal_grams(batches: Iterable[pa.RecordBatch], words: int, fragments: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sets of all texts, cut into hash ranges: (fragment, keys, lengths, grams), packed.

    Common n-grams go to fragments of their own (from ``fragments`` on), dealt by document.
    """

    def packed(sets: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.fromiter(sets, np.int64, len(sets))
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])
        grams = np.concatenate(list(sets.values()))
        place = (grams * np.uint64(fragments)) >> np.uint64(GRAM_BITS)
        place = np.where(np.isin(grams, common), np.uint64(fragments) + keys.view(np.uint64)[owners] % np.uint64(fragments), place)
        order = np.argsort(place, kind="stable")
        place, owners, grams = place[order], owners[order], grams[order]
        bounds = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
        for start, end in zip(bounds, bounds[1:], strict=False):
            own, lengths = np.unique(owners[start:end], return_counts=True)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "fragment": int(place[start]),
                        "keys": keys[own].tobytes(),
                        "lengths": lengths.astype("<u4").tobytes(),
                        "grams": grams[start:end].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : GRAM_BITS // 8].tobytes(),
                    }
                ],
                pa.schema([("fragment", pa.int64()), ("keys", pa.binary()), ("lengths", pa.binary()), ("grams", pa.binary())]),
            )

    hashes, sets, size = WordHashes(), {}, 0
    for batch in batches:
        for text in batch.column(0):
            grams = gram_set(text.as_py(), words, hashes)
            if len(grams):
                sets[set_key(grams)] = grams
                size += len(grams)
            if size > BATCH_GRAMS:
                yield from packed(sets)
                sets, size = {}, 0
    if sets:
        yield from packed(sets)


def unpack_sets(table: pa.Table, octets: int) -> tuple[np.ndarray, np.ndarray]:
    """The owner's key of every n-gram in packed rows (keys, lengths, grams), and the n-grams, of ``octets`` bytes each."""
    lengths = np.concatenate([np.frombuffer(x.as_py(), "<u4") for x in table.column("lengths")])
    keys = np.repeat(np.concatenate([np.frombuffer(x.as_py(), "<i8") for x in table.column("keys")]), lengths)
    packed = np.frombuffer(b"".join(x.as_py() for x in table.column("grams")), np.uint8).reshape(-1, octets)
    grams = np.zeros((len(packed), 8), np.uint8)
    grams[:, :octets] = packed
    return keys, grams.view("<i8").ravel()


def shared_grams(table: pa.Table, fragments: int) -> pa.Table:
    """The n-grams of one fragment that several sets have, as numbers in global order: (part, keys, lengths, grams), packed.

    Each part takes the sets of some keys, so the rows do not grow with the number of sets times that of fragments.
    """
    keys, grams = unpack_sets(table, GRAM_BITS // 8)
    order = np.lexsort((keys, grams))
    keys, grams = keys[order], grams[order]
    new_gram = np.append(True, grams[1:] != grams[:-1])
    once = new_gram | np.append(True, keys[1:] != keys[:-1])  # a set that was dealt several times counts once
    keys, grams, new_gram = keys[once], grams[once], new_gram[once]
    starts = np.flatnonzero(new_gram)
    counts = np.diff(np.append(starts, len(grams)))
    frequency = np.repeat(np.minimum(counts, COMMON), counts)
    if table.column("fragment")[0].as_py() >= fragments:
        frequency[:] = COMMON
    keep = frequency > 1
    keys, grams = keys[keep], frequency[keep].astype(np.int64) << GRAM_BITS | grams[keep]
    part = keys.view(np.uint64) % np.uint64(fragments)
    order = np.lexsort((keys, part))
    keys, grams, part = keys[order], grams[order], part[order]
    bounds = [*np.flatnonzero(np.append(True, part[1:] != part[:-1])).tolist(), len(part)] if len(part) else []
    rows = []
    for start, end in zip(bounds, bounds[1:], strict=False):
        own, lengths = np.unique(keys[start:end], return_counts=True)
        rows.append(
            {"part": int(part[start]), "keys": own.tobytes(), "lengths": lengths.astype("<u4").tobytes(), "grams": grams[start:end].tobytes()}
        )
    return pa.Table.from_pylist(rows, pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("lengths", pa.binary()), ("grams", pa.binary())]))


def whole_sets(table: pa.Table) -> pa.Table:
    """(key, grams): the sets of one part, with their shared n-grams of all fragments in global order."""
    keys, grams = unpack_sets(table, 8)
    order = np.lexsort((grams, keys))
    keys, grams = keys[order], grams[order]
    bounds = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    lists = pa.ListArray.from_arrays(pa.array(np.append(bounds, len(keys)), pa.int32()), pa.array(grams, pa.int64()))
    return pa.table({"key": pa.array(keys[bounds], pa.int64()), "grams": lists})


def _enough(shared: Column, other: Column, percent: int) -> Column:
    return 100 * shared >= percent * other


def sketch(grams: Column) -> Column:
    """Parity bits of a set: two sets differ in at least as many n-grams as their sketches in bits."""

    def word(i: int) -> Column:
        def flip(bits: Column, g: Column) -> Column:
            own = F.shiftright(g, 6).bitwiseAND(F.lit(SKETCH_WORDS - 1)) == i
            return bits.bitwiseXOR(F.when(own, F.call_function("shiftleft", F.lit(1).cast("long"), g.bitwiseAND(F.lit(63)).cast("int"))).otherwise(F.lit(0).cast("long")))

        return F.aggregate(grams, F.lit(0).cast("long"), flip)

    return F.array(*[word(i) for i in range(SKETCH_WORDS)])


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """False for sets (structs of ``n``, ``alone`` and ``sketch``) that must differ in too many n-grams."""
    x, y = F.col(a), F.col(b)
    differ = x["alone"] + y["alone"]
    for i in range(SKETCH_WORDS):
        differ += F.bit_count(x["sketch"][i].bitwiseXOR(y["sketch"][i]))
    return differ * (100 + percent) <= (x["n"] + y["n"]) * (100 - percent)


def partial_overlaps(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """(a, b, na, nb, shared) of the pairs: the overlaps counted in each fragment, summed."""
    left = segments.select(F.col("key").alias("a"), "fragment", F.col("grams").alias("x"))
    right = segments.select(F.col("key").alias("b"), "fragment", F.col("grams").alias("y"))
    counted = pairs.join(left, "a").join(right, ["b", "fragment"]).withColumn("part", F.size(F.array_intersect("x", "y")))
    return counted.groupBy("a", "b", "na", "nb").agg(F.sum("part").alias("shared"))


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(key, component) of the sets (key, n, grams) that are connected by pairs of at least ``percent`` % similarity.

    ``grams`` holds the n-grams that a set shares with others, in global order.
    """
    values = sets.select(F.explode("grams").alias("gram"))
    cuts = values.agg(F.percentile_approx("gram", [i / OVERLAP_FRAGMENTS for i in range(1, OVERLAP_FRAGMENTS)])).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]

    def within(low: int | None, high: int | None) -> Column:
        return F.filter("grams", lambda g: (F.lit(low is None) | (g >= (low or 0))) & (F.lit(high is None) | (g < (high or 0))))

    pieces = [F.struct(F.lit(i).alias("fragment"), within(*b).alias("grams")) for i, b in enumerate(zip(bounds, bounds[1:], strict=False))]
    segments = stored(
        sets.select("key", F.explode(F.array(*pieces)).alias("p")).select("key", "p.fragment", "p.grams").where("size(grams) > 0"), "segments"
    )
    # At least percent % of the whole set must be shared, so one shared n-gram is among the first ones.
    needed = F.ceil(F.col("n") * percent / F.lit(100)).cast("int")
    prefix = F.slice("grams", 1, F.size("grams") - needed + 1)
    postings = stored(sets.select("key", F.explode(prefix).alias("gram")), "postings")
    traits = stored(
        sets.select("key", F.struct("n", (F.col("n") - F.size("grams")).alias("alone"), sketch(F.col("grams")).alias("sketch")).alias("set")), "traits"
    )
    groups = sets.select("key", F.col("key").alias("component"))
    links = None
    for turn in range(LEADERS + 1):
        member = F.struct("key", "component", "set")
        # One leader for all lists connects close copies at little cost; then one for each list reaches looser groups.
        draw = F.xxhash64("a.key", F.lit(turn)) if turn == 0 else F.xxhash64("a.key", F.lit(turn), "gram")
        known = postings.join(groups.join(traits, "key"), "key").select("gram", "component", member.alias("a"))
        spans = known.groupBy("gram").agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.min(F.struct(draw.alias("draw"), "a")).alias("leader"),
        )
        spans = spans.where("low < high")
        if turn < LEADERS:
            met, apart = known.join(spans.select("gram", F.col("leader.a").alias("b")), "gram"), F.lit(True)
        else:
            rest = known.join(spans.select("gram"), "gram", "left_semi").drop("component")
            met, apart = rest.join(rest.withColumnRenamed("a", "b"), "gram"), F.col("a.key") < F.col("b.key")
        met = met.where(apart & (F.col("a.component") != F.col("b.component")) & may_be_similar("a.set", "b.set", percent))
        pairs = met.select(
            F.col("a.key").alias("a"), F.col("b.key").alias("b"), F.col("a.set.n").alias("na"), F.col("b.set.n").alias("nb")
        ).distinct()
        overlaps = partial_overlaps(stored(pairs, "pairs"), segments)
        similar = _enough(F.col("shared"), F.col("na") + F.col("nb") - F.col("shared"), percent)
        found = stored(overlaps.where(similar).select("a", "b"), "links")
        links = found if links is None else links.unionByName(found)
        connected = connected_components(links).select(F.col("node").alias("key"), F.col("component").alias("joined"))
        groups = stored(
            sets.select("key").join(connected, "key", "left").select("key", F.coalesce("joined", "key").alias("component")), "groups"
        )
    return groups


def jaccard_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85, fragment_grams: int = FRAGMENT_GRAMS
) -> DataFrame:
    """(doc_id, n, component_id) for every row of ``docs``.

    ``n`` is the number of different n-grams of ``words`` words (A to Z in lower case), and ``component_id`` the
    smallest id reachable over documents whose sets share at least ``percent`` % of their union.  A text with
    fewer words is one n-gram.  NULL, empty and blank texts have no n-grams and are linked with nothing.  Repeated
    rows are documents of their own.  A NULL id is a component's smallest only if it has no other.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sized = stored(texts.select("doc_id", set_sizes(F.col("text"), words).alias("s")).select("doc_id", "s.n", "s.key"), "set-sizes")
    total = sized.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    fragments = max(1, -(-total // fragment_grams))
    common = common_grams(texts, words)
    dealt = texts.select("text").mapInArrow(
        lambda batches: deal_grams(batches, words, fragments, common), "fragment long, keys binary, lengths binary, grams binary"
    )
    shared = dealt.groupBy("fragment").applyInArrow(
        lambda table: shared_grams(table, fragments), "part long, keys binary, lengths binary, grams binary"
    )
    whole = shared.groupBy("part").applyInArrow(whole_sets, "key long, grams array<long>")
    different = sized.where("key IS NOT NULL").groupBy("key").agg(F.max("n").alias("n"), F.min("doc_id").alias("first_id"))
    partnered = whole.join(different, "key").where(_enough(F.size("grams"), F.col("n"), percent))
    groups = similar_sets(stored(partnered.select("key", "n", "grams"), "sets"), percent)

    placed = different.join(groups, "key", "left").select("key", "first_id", F.coalesce("component", "key").alias("component"))
    placed = stored(placed, "groups")
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = placed.join(smallest, "component").select("key", "component_id")
    return sized.join(found, "key", "left").select(
        F.col("doc_id").alias(doc_id), "n", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
