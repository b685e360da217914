"""Awards and money per sponsor and administering unit, from the tenants' star schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import AWARD, ProductSpec
from ..functions import json as J
from ..sources.warehouse import Warehouse
from .jobs import first_run
from .model import type_name

AMOUNT_TYPE = "decimal(38,0)"


def portfolio(wh: Warehouse, first: str, second: str, amount: str, spec: ProductSpec = AWARD) -> DataFrame:
    """Awards and total ``amount`` for each pair of values of two bridge fields, per tenant.

    An award with several values counts in full under each pair of them; one without a value, or in a tenant without
    that bridge table, counts under NULL.  The tables of all tenants are stacked, so they are joined and summed at once.
    """
    tables = {(s, t.lower()): t for s, t in wh.tables() if not s.startswith("_")}
    facts, values = [], {first: [], second: []}
    for (schema, name), table in tables.items():
        if name != spec.fact_table:
            continue
        fact = wh.read(schema, table)
        stored = {f.name.lower(): f for f in fact.schema.fields}

        def column(wanted: str, kind: str, stored: dict = stored) -> Column:
            found = stored.get(wanted)
            usable = found is not None and type_name(found.dataType) == kind
            return F.col(f"`{found.name}`") if usable else F.lit(None).cast(kind)

        keys = [column(f"{b}_group_key", "string").alias(b) for b in values]
        facts.append(fact.select(F.lit(schema.lower()).alias("tenant_schema"), *keys, column(amount, AMOUNT_TYPE).alias("amount")))
        for b, rows in values.items():
            bridge = tables.get((schema, spec.bridge_table(b)))
            if bridge is not None:
                df = wh.read(schema, bridge)
                item = J.text(F.parse_json(F.col(f"`{df.columns[1]}`")))
                rows.append(df.select(F.lit(schema.lower()).alias("tenant_schema"), F.col(f"`{df.columns[0]}`").alias(b), item.alias(f"{b}_value")))
    empty = wh.spark.createDataFrame([], f"tenant_schema string, {first} string, {second} string, amount {AMOUNT_TYPE}")
    awards = reduce(DataFrame.union, facts, empty)
    for b, rows in values.items():
        if rows:
            awards = awards.join(reduce(DataFrame.union, rows), ["tenant_schema", b], "left")
        else:
            awards = awards.withColumn(f"{b}_value", F.lit(None).cast("string"))
    return awards.groupBy("tenant_schema", F.col(f"{first}_value").alias(first), F.col(f"{second}_value").alias(second)).agg(
        F.count(F.lit(1)).alias("awards"), F.sum("amount").cast(AMOUNT_TYPE).alias("total_amount")
    )


def sponsor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards and money per sponsor and administering unit of every tenant, after a first modelling run."""
    return portfolio(first_run(spark, data_dir).warehouse, "sponsor", "admin_unit", "total_amount")
