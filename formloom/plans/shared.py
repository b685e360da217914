"""One fact table across all tenants, from the common columns and the form fields they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.casts import value_json
from ..operators.wide import FieldColumn, long_form
from .jobs import first_run
from .model import ModelJob, TenantPlan

SHARED = "_shared"


def shared_types(plans: list[TenantPlan]) -> dict[str, str]:
    """Lower-case names of the fields that at least two accepted tenants have, with a type for all.

    Where tenants store different types, the shared column is a variant, which holds any of them.
    """
    found: dict[str, list[str]] = {}
    for p in plans:
        if p.accepted:
            for c in p.catalog_columns:
                found.setdefault(c.name.lower(), []).append(c.type)
    return {n: types[0] if len(set(types)) == 1 else "variant" for n, types in sorted(found.items()) if len(types) > 1}


def _shared_value(column: FieldColumn | None, name: str, type_name: str) -> Column:
    if column is None:
        return F.lit(None).cast(type_name).alias(name)
    value = F.col(column.name)
    if column.type != type_name:
        value = F.parse_json(value_json(value, column.type))
    return value.alias(name)


def write_shared_fact(job: ModelJob, plans: list[TenantPlan], run_id: str) -> tuple[DataFrame | None, dict[str, str]]:
    """Write and read the cross-tenant fact table; also returns its column types.

    Each tenant's rows are a part of their own, written from its intermediate table, so that one
    scan reads the whole table, however many tenants it has.  None without any stored tenant.
    """
    fields = shared_types(plans)
    tenants = [p for p in plans if p.accepted and job.wh.exists(p.schema, job.spec.inter_table)]

    def write(p: TenantPlan) -> None:
        own = {c.name.lower(): c for c in p.catalog_columns}
        rows = job.wh.read(p.schema, job.spec.inter_table).select(
            F.lit(p.schema).alias("tenant_schema"),
            *job.spec.common_names,
            *[_shared_value(own.get(n), n, t) for n, t in fields.items()],
        )
        job.wh.replace(rows, SHARED, p.schema, run_id)

    job.each([(write, p) for p in tenants])
    types = {**job.spec.common_types, **fields}
    if not tenants:
        return None, types
    parts = [f"{job.wh.table_dir(SHARED, p.schema)}/{job.wh.version(SHARED, p.schema)}" for p in tenants]
    return job.spark.read.schema(job.wh.read(SHARED, tenants[0].schema).schema).parquet(*parts), types


def cross_tenant_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-tenant fact table after a first run, one row per value."""
    result = first_run(spark, data_dir)
    fact, types = write_shared_fact(result.job, result.plans, result.run_id)
    if fact is None:
        return spark.createDataFrame(
            [], "tenant_schema string, award_id string, column_name string, column_type string, value_json string"
        )
    type_of = F.create_map(*[F.lit(x) for pair in types.items() for x in pair])
    cells = long_form(fact.withColumn("_row", F.struct("tenant_schema", "award_id")), types, key="_row")
    return cells.select(
        "award_id.tenant_schema", "award_id.award_id", "column_name", type_of[F.col("column_name")].alias("column_type"), "value_json"
    )
