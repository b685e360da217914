"""Intermediate tables in the cluster's shared folder, and gapless numbering of large tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formloom.session import new_workspace

GROUP_ROWS = 50_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read again.

    This cuts the lineage: lost executors cost a re-read, not the work before it.
    """
    spark = df.sparkSession
    path = f"{new_workspace(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str, weight: Column | None = None) -> DataFrame:
    """``df`` with a running total ``name`` of ``weight`` (default: 1 a row) before each row, per ``keys``.

    The total is gapless from 0 for each combination of ``keys``, however many rows it has: rows
    are dealt by a hash of ``order`` into groups of about ``GROUP_ROWS`` rows, totalled inside
    their group, and moved up by the totals of the groups before.  ``order`` should tell rows
    apart; rows equal in all of it may swap places.  ``df`` is read three times and should be a
    stored table.
    """
    weight = F.lit(1) if weight is None else weight
    groups = max(1, -(-df.count() // GROUP_ROWS))
    dealt = df.withColumn("__weight", weight.cast("long")).withColumn(
        "__group", F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int")
    )
    by_key = Window.partitionBy(*keys, "__group") if keys else Window.partitionBy("__group")
    before = Window.partitionBy(*keys).orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*keys, "__group")
        .agg(F.sum("__weight").alias("__total"))
        .withColumn("__start", F.coalesce(F.sum("__total").over(before), F.lit(0)))
        .drop("__total")
    )
    inside = by_key.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totalled = dealt.withColumn("__before", F.coalesce(F.sum("__weight").over(inside), F.lit(0)))
    own, other = totalled.alias("a"), starts.alias("b")
    same = F.col("a.__group") == F.col("b.__group")
    for key in keys:
        same &= F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}"))
    return own.join(other, same).select(
        *[F.col(f"a.`{c}`") for c in df.columns], (F.col("a.__before") + F.col("b.__start")).alias(name)
    )
