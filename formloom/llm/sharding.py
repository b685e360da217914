"""Shards of nearly equal size from a k-d tree over document metadata.

The tree splits all rows at a weighted median of the metadata dimension that is widest in them,
then each half in the same way, until every leaf has the target size.  Medians come from
histograms that Spark sums over all rows; each round looks closer at the one bin that holds the
median.  Rows that are equal in the dimension are ordered by their text, so copies stay together
unless they are so many that the shards would become uneven.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formloom.llm.tables import numbered, stored

PLACE_BITS, TEXT_BITS, ROW_BITS = 20, 26, 16
STEP_BITS = 10
EXACT = 0.0003  # a cut may miss its share of a node's size by this much


def kd_shards(
    rows: DataFrame, dimensions: Mapping[str, Column], size: str, target: int | None = None, shards: int | None = None
) -> DataFrame:
    """``rows`` with ``shard``, from 0: leaves of a k-d tree with nearly equal sums of ``size``.

    Give the ``target`` size of a shard, or the number of ``shards``.  ``rows`` should be a stored
    table with the columns ``size``, ``text_key`` (equal for equal texts) and ``row_key`` (tells
    copies apart); ``dimensions`` are numeric, and NULL counts as the smallest value.  Only rows
    equal in all of these stay together whatever their size.
    """
    bounds = rows.agg(
        F.coalesce(F.sum(size), F.lit(0)),
        *[f(d.cast("double")) for d in dimensions.values() for f in (F.min, F.max)],
    ).first()
    leaves = shards or max(1, -(-bounds[0] // target))
    places = []
    for i, column in enumerate(dimensions.values()):
        low, high = bounds[1 + 2 * i] or 0.0, bounds[2 + 2 * i] or 0.0
        place = (column.cast("double") - low) / ((high - low) or 1.0) * ((1 << PLACE_BITS) - 1)
        places.append(F.coalesce(F.floor(place), F.lit(0)).cast("long"))
    tie = F.shiftleft(F.pmod(F.xxhash64("text_key"), F.lit(1 << TEXT_BITS)), ROW_BITS)
    tie += F.pmod(F.xxhash64("row_key"), F.lit(1 << ROW_BITS))
    placed = rows.withColumns({"__places": F.array(*places), "__tie": tie, "shard": F.lit(0)})

    open_nodes = {0: leaves} if leaves > 1 else {}  # first shard of a node: its number of shards
    while open_nodes:
        cuts = _cuts(placed, open_nodes, len(places), size)
        table = _small_table(
            rows.sparkSession,
            [(n, axis, cut, n + open_nodes[n] // 2) for n, (axis, cut) in cuts.items()],
            "shard int, __axis int, __cut long, __right int",
        )
        right = F.when(_coordinate() >= F.col("__cut"), F.col("__right")).otherwise(F.col("shard"))
        split = placed.join(F.broadcast(table), "shard", "left")
        placed = split.withColumn("shard", right).select(placed.columns)
        halves = {}
        for node, count in open_nodes.items():
            halves |= {node: count // 2, node + count // 2: count - count // 2}
        open_nodes = {n: k for n, k in halves.items() if k > 1}
    return placed.drop("__places", "__tie")


def _small_table(spark: SparkSession, rows: list[tuple[int, ...]], schema: str) -> DataFrame:
    """Rows of whole numbers as literals of the plan, which no Python worker has to read."""
    names_and_types = [column.split() for column in schema.split(", ")]
    items = [F.struct(*[F.lit(x).cast(kind).alias(name) for x, (name, kind) in zip(row, names_and_types, strict=True)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*items)))


def _coordinate() -> Column:
    """A row's place on its node's axis, then its text and row keys, as one number."""
    return F.shiftleft(F.element_at("__places", F.col("__axis") + 1), TEXT_BITS + ROW_BITS) + F.col("__tie")


def _cuts(placed: DataFrame, nodes: dict[int, int], axes: int, size: str) -> dict[int, tuple[int, int]]:
    """The widest axis of each node, and the coordinate that splits its size in the wanted ratio."""
    widths = [(F.max(F.col("__places")[i]) - F.min(F.col("__places")[i])).alias(f"w{i}") for i in range(axes)]
    members = placed.where(F.col("shard").isin(list(nodes)))
    found = {r["shard"]: r for r in members.groupBy("shard").agg(F.sum(size).alias("total"), *widths).collect()}
    axis = {n: max(range(axes), key=lambda i: r[f"w{i}"]) for n, r in found.items()}
    # For each node: lower end of the range that holds the median, and the size still to go before it.
    search = {n: (0, r["total"] * (nodes[n] // 2) / nodes[n]) for n, r in found.items()}
    cuts = {n: (0, 0) for n in nodes}
    shift = PLACE_BITS + TEXT_BITS + ROW_BITS
    while search:
        step = min(STEP_BITS, shift)
        shift -= step
        table = _small_table(
            placed.sparkSession,
            [(n, axis[n], low, low + (1 << (shift + step))) for n, (low, _) in search.items()],
            "shard int, __axis int, __low long, __high long",
        )
        at = _coordinate()
        near = members.join(F.broadcast(table), "shard").where((at >= F.col("__low")) & (at < F.col("__high")))
        bins = near.groupBy("shard", F.shiftright(at - F.col("__low"), shift).alias("bin")).agg(F.sum(size).alias("n"))
        by_node: dict[int, list] = {n: [] for n in search}
        for r in sorted(bins.collect(), key=lambda r: (r["shard"], r["bin"])):
            by_node[r["shard"]].append((r["bin"], r["n"]))
        for node, counted in by_node.items():
            low, left = search.pop(node)
            for number, amount in counted:
                if amount >= left:
                    break
                left -= amount
            start = low + (number << shift)
            before, after = left, amount - left
            if shift == 0 or min(before, after) <= EXACT * found[node]["total"]:
                cuts[node] = axis[node], start if before <= after else start + (1 << shift)
            else:
                search[node] = start, left
    return cuts


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Every document's shard and its place there, with nearly equal bytes in all shards.

    A document's size is the UTF-8 length of its text (NULL: 0) plus 1.  The dimensions are the
    text's length on a logarithmic scale, the hash of its source and that of its language; copies
    of a text share the smallest source and language among them, so they stay together.  Returns
    doc_id, size, text_crc32, shard and slot (gapless from 0 in each shard).  NULL and empty texts
    have CRC 0.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    known = docs.select(
        "doc_id", (F.length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.xxhash64("source").alias("source"), F.xxhash64("lang").alias("lang"),
    )
    known = stored(known, "shards")
    shared = known.groupBy("text_crc32", "size").agg(F.min("source").alias("source"), F.min("lang").alias("lang"))
    known = known.drop("source", "lang").join(shared, ["text_crc32", "size"])
    keyed = stored(known.withColumns({"text_key": F.struct("text_crc32", "size"), "row_key": F.col("doc_id")}), "shards")
    dimensions = {"length": F.log2("size"), "source": F.col("source"), "lang": F.col("lang")}
    placed = stored(kd_shards(keyed, dimensions, "size", shards=shards).select("doc_id", "size", "text_crc32", "shard"), "shards")
    return numbered(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
