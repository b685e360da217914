"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows are leaves.  Within each group, sorted by key, every ``FANOUT`` consecutive nodes become the
hash of their digests until one is left, the group's root; the groups' roots become one root in
the same way.  Built levels are stored as node rows that hold their children's digests and a link to
their parent.  To prove leaves, a recursive query climbs these links up to the root: it appends the
siblings met on the way and folds what each leaf hashes to now.  The leaves of one run share their
siblings above it, so they climb in one row.

Digests are bytes in tables; what gets hashed is their lower-case hex text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formloom.llm.tables import stored

FANOUT = 8
WIDTH = 32  # bytes of a digest
FOREST = -1  # number of the tree whose leaves are the groups' roots
BROADCAST_NODES = 32_768  # about 10 MB of node rows
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest_of(text: Column) -> Column:
    """SHA-256 of a text, as bytes."""
    return F.unhex(F.sha2(text, 256))


def _hash_children(digests: Column) -> Column:
    """Digest of joined children's digests."""
    return digest_of(F.lower(F.hex(digests)))


def leaf_text(*values: Column) -> Column:
    """Values as one unambiguous text: ``-`` for NULL, else UTF-8 length, colon, value."""
    texts = [v.cast("string") for v in values]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def in_order(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with their place (gapless from 0) ``name`` in the order of their group, and its size ``peers``.

    All rows are sorted over ranges, and each range is numbered from the totals of those before it,
    so that no task holds a whole group.  NULL is the first value, and a group of its own.
    """
    ranged = stored(
        rows.repartitionByRange(F.asc(group), *[F.asc(c) for c in order]).withColumn("__range", F.spark_partition_id()), "ordered"
    )
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(group, "__range")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select(
            F.col(group).alias("__group"),
            F.col("__range").alias("__part"),
            F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"),
            F.sum("__rows").over(Window.partitionBy(group)).alias("peers"),
        )
    )
    inside = Window.partitionBy(group, "__range").orderBy(*order)
    placed = ranged.withColumn("__place", F.row_number().over(inside) - 1)
    same = F.col(group).eqNullSafe(F.col("__group")) & (F.col("__range") == F.col("__part"))
    return placed.join(starts, same).select(*rows.columns, (F.col("__place") + F.col("__start")).alias(name), "peers")


def _level_above(nodes: DataFrame, level: int) -> DataFrame:
    """Parents of the ``nodes`` (tree, pos, peers, digest) of trees that still have several."""
    runs = nodes.where("peers > 1").groupBy("tree", F.floor(F.col("pos") / FANOUT).alias("pos"))
    found = runs.agg(F.max("peers").alias("peers"), F.array_sort(F.collect_list(F.struct("pos", "digest"))).alias("run"))
    children = F.aggregate("run", F.lit(b""), lambda joined, child: F.concat(joined, child["digest"]))
    return found.select(
        "tree",
        F.lit(level).alias("level"),
        "pos",
        F.ceil(F.col("peers") / FANOUT).alias("peers"),
        _hash_children(children).alias("digest"),
        children.alias("children"),
    )


def build_levels(nodes: DataFrame, level: int = 0) -> list[DataFrame]:
    """All levels above ``nodes``, lowest first, each stored once."""
    levels, most = [], nodes.agg(F.coalesce(F.max("peers"), F.lit(0))).first()[0]
    while most > 1:
        level += 1
        nodes = stored(_level_above(nodes, level), "merkle")
        levels.append(nodes)
        most = -(-most // FANOUT)
    return levels


def _linked(nodes: DataFrame, trees: int) -> DataFrame:
    """Nodes with ``id``, the ``parent`` link (NULL at the root) and their ``slot`` among its children."""
    key = "struct<tree:bigint,level:int,pos:bigint>"
    inside = F.col("peers") > 1
    joins_forest = F.lit(trees > 1) & (F.col("tree") != FOREST)
    above = F.struct("tree", F.col("level") + 1, F.floor(F.col("pos") / FANOUT)).cast(key)
    forest = F.struct(F.lit(FOREST), F.lit(1), F.floor(F.col("tree") / FANOUT)).cast(key)
    return nodes.withColumns(
        {
            "id": F.struct("tree", "level", "pos").cast(key),
            "parent": F.when(inside, above).when(joins_forest, forest),
            "slot": F.when(inside, F.col("pos") % FANOUT).otherwise(F.col("tree") % FANOUT).cast("int"),
            "group_root": ~inside & (F.col("tree") != FOREST),
        }
    )


CLIMB = f"""
WITH RECURSIVE climb AS (
    SELECT run, parent, slot, digest, subroot, siblings, folded FROM {{climbers}}
    UNION ALL
    SELECT
        run, up.parent, up.slot, up.digest,
        CASE WHEN up.group_root THEN up.digest ELSE subroot END,
        concat(siblings, left(up.children, c.slot * {WIDTH}), substring(up.children, (c.slot + 1) * {WIDTH} + 1)),
        transform(folded, f -> unhex(sha2(lower(hex(concat(
            left(up.children, c.slot * {WIDTH}), f, substring(up.children, (c.slot + 1) * {WIDTH} + 1)))), 256)))
    FROM climb c JOIN {{nodes}} up ON up.id = c.parent
)
SELECT * FROM climb
"""


def climb(climbers: DataFrame, nodes: DataFrame) -> DataFrame:
    """``climbers`` after following their parent links through ``nodes`` as far as these go."""
    spark = climbers.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # the depth of the tree ends the recursion
    try:
        steps = stored(spark.sql(CLIMB, climbers=climbers, nodes=nodes), "climb")
    finally:
        spark.conf.set(limit, before)
    ends = nodes.select(F.col("id").alias("__id"))
    return steps.join(ends, F.col("parent") == F.col("__id"), "left_anti")


def merkle_proofs(
    rows: DataFrame, group: str, order: list[str], broadcast_nodes: int = BROADCAST_NODES
) -> DataFrame:
    """``rows`` with their group's root, the dataset's root, their proof and what they fold to now.

    ``rows`` has ``leaf``, the digest recorded for a row, and ``now``, its digest today (NULL: the same);
    leaves are sorted by ``order`` within ``group``, ties by digest.  Adds ``subroot``, ``root``,
    ``siblings`` (the digests of the proof, from leaf to root) and ``folded_root``, which differs from
    ``root`` if the row has changed.  Repeated rows are leaves of their own.  An empty table gives no rows.

    Levels with up to ``broadcast_nodes`` nodes in all are sent to every task, since all rows meet in
    few of their nodes; lower levels are joined by shuffle, where no node has more than a small share of rows.
    """
    leaves = in_order(rows, group, [*order, "leaf"], "pos")
    counted = leaves.groupBy(group).agg(F.count(F.lit(1)).alias("leaves")).withColumn("all", F.lit(0))
    trees = stored(in_order(counted, "all", [group], "tree").select(F.col(group).alias("__group"), "tree"), "merkle")
    number = trees.count()
    carried = F.struct(*[F.col(c) for c in rows.columns])
    keyed = leaves.join(trees, F.col(group).eqNullSafe(F.col("__group"))).select("tree", "pos", "peers", carried.alias("row"))

    # The lowest level: runs of leaves.  A single leaf is its group's root and has no parent above it.
    runs = keyed.groupBy("tree", F.floor(F.col("pos") / FANOUT).alias("pos")).agg(
        F.max("peers").alias("leaves"), F.transform(F.array_sort(F.collect_list(F.struct("pos", "row"))), lambda x: x["row"]).alias("run")
    )
    joined = F.aggregate("run", F.lit(b""), lambda digests, row: F.concat(digests, row["leaf"]))
    single = F.col("leaves") == 1
    runs = stored(
        runs.withColumns({"children": joined, "level": F.lit(1), "peers": F.ceil(F.col("leaves") / FANOUT)}).withColumn(
            "digest", F.when(single, F.col("children")).otherwise(_hash_children(F.col("children")))
        ),
        "merkle",
    )
    columns = ["tree", "level", "pos", "peers", "digest", "children"]
    levels = build_levels(runs.select(columns), 1)
    group_roots = reduce(DataFrame.unionByName, [x.where("peers = 1") for x in [runs.select(columns), *levels]])
    forest = group_roots.select(F.lit(FOREST).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(number).alias("peers"), "digest")
    upper = build_levels(forest) if number > 1 else []

    sizes = [x.count() for x in levels]
    small = next((i for i in range(len(sizes)) if sum(sizes[i:]) <= broadcast_nodes), len(sizes))
    climbers = _first_step(_linked(runs, number))
    if small:
        climbers = climb(climbers, _linked(reduce(DataFrame.unionByName, levels[:small]), number))
    if levels[small:]:
        climbers = climb(climbers, F.broadcast(_linked(reduce(DataFrame.unionByName, levels[small:]), number)))
    if upper:
        climbers = climb(climbers, _linked(reduce(DataFrame.unionByName, upper), number))
    return _proofs(climbers, rows.columns)


def _first_step(runs: DataFrame) -> DataFrame:
    """Runs of leaves as rows that climb: each leaf as it is now is folded into its run's digest."""

    def folded(row: Column, slot: Column) -> Column:
        now = F.coalesce(row["now"], row["leaf"])
        others = F.substring(F.col("children"), (slot + 1) * WIDTH + 1, F.lit(FANOUT * WIDTH))
        return F.when(F.col("leaves") == 1, now).otherwise(
            _hash_children(F.concat(F.left(F.col("children"), slot * WIDTH), now, others))
        )

    return runs.select(
        F.struct("run", "children").alias("run"),
        "parent",
        "slot",
        "digest",
        F.when(F.col("group_root"), F.col("digest")).alias("subroot"),
        F.lit(b"").alias("siblings"),
        F.transform("run", folded).alias("folded"),
    )


def _proofs(tops: DataFrame, columns: list[str]) -> DataFrame:
    """One row per leaf of the runs that have reached the root."""
    each = tops.select(
        F.posexplode("run.run").alias("slot", "row"), F.col("run.children").alias("children"), "siblings", "digest", "subroot", "folded"
    )
    beside = F.concat(
        F.left("children", F.col("slot") * WIDTH), F.substring("children", (F.col("slot") + 1) * WIDTH + 1, F.lit(FANOUT * WIDTH))
    )
    return each.select(
        *[F.col(f"row.`{c}`") for c in columns],
        "subroot",
        F.col("digest").alias("root"),
        F.concat(beside, F.col("siblings")).alias("siblings"),
        F.get("folded", F.col("slot")).alias("folded_root"),
    )


def document_leaves(docs: DataFrame, tampered: Column) -> DataFrame:
    """(doc_id, lang, leaf, now) of documents; where ``tampered`` holds, ``now`` has the text in lower case.

    A NULL in any column is a value of its own.  Further columns of ``docs`` are not hashed.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", UPPER, LOWER)
    return docs.select(
        "doc_id",
        "lang",
        digest_of(leaf_text(*fields, F.col("text"))).alias("leaf"),
        F.when(tampered, digest_of(leaf_text(*fields, lowered))).alias("now"),
    )
