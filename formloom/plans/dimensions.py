"""Dimension tables for the values of bridge tables, one per tenant and custom field type."""

from __future__ import annotations

import re
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from .jobs import first_run
from .model import ModelJob, TenantPlan

MEMBERS = "dimension_members"
MEMBER_COLUMN = "member"


def dimension_name(custom_type: str) -> str:
    """Table name for a custom field type such as 'people' or 'Admin units'."""
    return "dim_" + re.sub(r"[^a-z0-9]+", "_", custom_type.lower())


def column_names(attributes: list[str]) -> dict[str, str]:
    """A column name for each attribute: itself, or with a number if the name is taken, whatever its case."""
    taken, found = {MEMBER_COLUMN}, {}
    for attribute in sorted(attributes):
        name, n = attribute, 1
        while name.lower() in taken:
            n += 1
            name = f"{attribute}_{n}"
        taken.add(name.lower())
        found[attribute] = name
    return found


def write_members(job: ModelJob, plans: list[TenantPlan], run_id: str) -> DataFrame:
    """Write and read the distinct values of all custom fields: (tenant_schema, table_name, member, attributes).

    ``attributes`` maps an object's keys to those values that are no JSON null; any other member has the single
    attribute 'value'.  Objects without attributes are left out.  One job reads the bridge tables of all tenants.
    """
    custom = job.wh.read(job.spec.staging, "catalog").where("cayuse_type != ''")
    types = {(r[0], r[1]): r[2] for r in custom.select("sqlized_tenant_id", "sqlized_id", "cayuse_type").collect()}
    parts = [job.spark.createDataFrame([], "tenant_schema string, table_name string, member string")]
    for p in plans:
        for b in p.bridges if p.accepted else []:
            custom_type = types.get((p.sqlized_tenant_id, b.key_name))
            bridge = job.wh.read(p.schema, job.spec.bridge_table(b.name)) if custom_type else None
            if bridge is not None:
                named = [F.lit(p.schema).alias("tenant_schema"), F.lit(dimension_name(custom_type)).alias("table_name")]
                parts.append(bridge.select(*named, F.col(bridge.columns[1]).alias("member")))
    # The bridge tables hold JSON text with sorted keys, so equal values have equal text.
    distinct = reduce(DataFrame.union, parts).distinct().withColumn("_value", F.parse_json("member"))
    keys = F.map_filter(F.try_variant_get("_value", "$", "map<string,variant>"), lambda _, v: ~F.is_variant_null(v))
    texts = F.transform_values(keys, lambda _, v: F.to_json(v))
    attributes = F.when(J.kind("_value") == "object", texts).otherwise(F.create_map(F.lit("value"), F.col("member")))
    members = distinct.select("tenant_schema", "table_name", "member", attributes.alias("attributes")).where("size(attributes) > 0")
    job.wh.replace(members, job.spec.staging, MEMBERS, run_id, partition_by=["tenant_schema", "table_name"])
    return job.wh.read(job.spec.staging, MEMBERS)


def write_dimensions(job: ModelJob, plans: list[TenantPlan], run_id: str) -> DataFrame:
    """Write each tenant's dimension tables, a row per member and a column per attribute; returns all their members.

    Attributes are JSON text.  A column's comment is the attribute's exact name.
    """
    members = write_members(job, plans, run_id)
    listed = members.select("tenant_schema", "table_name", F.explode(F.map_keys("attributes")).alias("attribute")).distinct().collect()

    def write(schema: str, table: str, attributes: list[str]) -> None:
        own = members.where((F.col("tenant_schema") == schema) & (F.col("table_name") == table))
        columns = [
            F.try_element_at("attributes", F.lit(a)).alias(name, metadata={"comment": a}) for a, name in column_names(attributes).items()
        ]
        job.wh.replace(own.select(F.col("member").alias(MEMBER_COLUMN), *columns), schema, table, run_id)

    tables = groupby(sorted(map(tuple, listed)), key=lambda r: r[:2])
    job.each([(write, *table, [r[2] for r in rows]) for table, rows in tables])
    return members


def dimension_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension tables after a first modelling run, one row per member and attribute."""
    result = first_run(spark, data_dir)
    members = write_dimensions(result.job, result.plans, result.run_id)
    return members.select(
        "tenant_schema", "table_name", F.col("member").alias("member_json"), F.explode("attributes").alias("attribute", "value_json")
    )
