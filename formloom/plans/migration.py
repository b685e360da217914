"""Moving stored columns to the types that their fields have now.

A run of the modelling job never changes the type of a stored column, so a field whose form type changed keeps
its old column.  A migration rewrites these columns.  Awards with a current source take their answers afresh,
since the old type may have lost them; all others keep what is stored, as far as it fits the new type.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.casts import cast_value, spark_type, value_json
from ..operators import versions
from ..operators.wide import FieldColumn, merge_source
from .model import ModelJob, TenantPlan

REPORT = (
    "tenant_schema string, award_id string, column_name string, old_type string, new_type string, old_json string, new_json string"
)


def changed_types(job: ModelJob, plans: list[TenantPlan]) -> dict[str, dict[str, str]]:
    """For each accepted tenant, the new types of stored columns whose field now has another one."""
    catalog = job.wh.read(job.spec.staging, "catalog").select("sqlized_tenant_id", "sqlized_id", "resolved_type")
    types = {(r[0], r[1]): spark_type(r[2]) for r in catalog.toLocalIterator()}
    found = {}
    for p in plans:
        if p.accepted and job.wh.exists(p.schema, job.spec.inter_table):
            added = {c.name for c in p.new_columns}
            stored = [c for c in p.catalog_columns if c.name not in added]
            changes = {c.name: types[p.sqlized_tenant_id, c.key_name] for c in stored}
            changes = {c.name: changes[c.name] for c in stored if changes[c.name] != c.type}
            if changes:
                found[p.sqlized_tenant_id] = changes
    return found


def recast(value: Column, old_type: str, new_type: str) -> Column:
    """A stored value as an answer would be cast to the new type; NULL if it does not fit."""
    return cast_value(F.parse_json(value_json(value, old_type)), new_type).cast(new_type)


def migrated(inter: DataFrame, source: DataFrame, moved: list[tuple[FieldColumn, str]], key: str) -> DataFrame:
    """The intermediate table with the columns ``moved`` to new types; rows and other columns stay."""
    fresh = source.select(F.col(key).alias("_id"), F.lit(True).alias("_fresh"), *[F.col(c.name).alias(f"_new_{i}") for i, (c, _) in enumerate(moved)])
    joined = inter.join(fresh, F.col(key) == F.col("_id"), "left")
    values = {
        c.name: F.when(F.col("_fresh"), F.col(f"_new_{i}")).otherwise(recast(F.col(c.name), c.type, new)) for i, (c, new) in enumerate(moved)
    }
    return joined.select(
        *[values[f.name].alias(f.name, metadata=f.metadata) if f.name in values else F.col(f.name) for f in inter.schema.fields]
    )


def migration_report(before: DataFrame, after: DataFrame, moved: list[tuple[FieldColumn, str]], schema: str, key: str) -> DataFrame:
    """Every value of the moved columns before and after, without those that are NULL in both."""
    old = before.select(F.col(key).alias("award_id"), *[value_json(F.col(c.name), c.type).alias(f"old_{i}") for i, (c, _) in enumerate(moved)])
    new = after.select(F.col(key).alias("award_id"), *[value_json(F.col(c.name), t).alias(f"new_{i}") for i, (c, t) in enumerate(moved)])
    cells = [
        F.struct(
            F.lit(c.name.lower()).alias("column_name"), F.lit(c.type).alias("old_type"), F.lit(t).alias("new_type"),
            F.col(f"old_{i}").alias("old_json"), F.col(f"new_{i}").alias("new_json"),
        )
        for i, (c, t) in enumerate(moved)
    ]
    rows = old.join(new, "award_id").select(F.lit(schema).alias("tenant_schema"), "award_id", F.explode(F.array(*cells)).alias("c"))
    return rows.select("tenant_schema", "award_id", "c.*").where("old_json IS NOT NULL OR new_json IS NOT NULL")


def migrate_types(job: ModelJob, run_id: str) -> DataFrame:
    """Migrate all tenants of a warehouse whose documents are staged; returns the report.

    Affected tenants' fact and bridge tables are published again.  Run a second time, it finds nothing to do.
    """
    staged = job.wh.read(job.spec.staging, "documents")
    job.wh.replace(versions.current_awards(staged), job.spec.staging, "current", run_id, partition_by=["sqlized_tenant_id"])
    current = job.wh.read(job.spec.staging, "current")
    plans = job.plan_all(staged, run_id, {})
    changes = changed_types(job, plans)
    affected = [p for p in plans if p.sqlized_tenant_id in changes]
    key, inter_table, reports = job.spec.id_column, job.spec.inter_table, f"_migrated_{job.spec.name}"

    def migrate(p: TenantPlan) -> None:
        new_types = changes[p.sqlized_tenant_id]
        moved = [(c, new_types[c.name]) for c in p.catalog_columns if c.name in new_types]
        own = current.where(F.col("sqlized_tenant_id") == F.lit(p.sqlized_tenant_id))
        source = merge_source(own, [replace(c, type=t) for c, t in moved], job.spec, job.empty_forms)
        before = job.wh.read(p.schema, inter_table)
        job.wh.replace(migrated(before, source, moved, key), p.schema, inter_table, run_id)
        job.wh.replace(migration_report(before, job.wh.read(p.schema, inter_table), moved, p.schema, key), reports, p.schema, run_id)

    job.each([(migrate, p) for p in affected])
    for p in affected:
        p.columns = [replace(c, type=changes[p.sqlized_tenant_id].get(c.name, c.type)) for c in p.columns if c not in p.new_columns]
    job.publish_all(affected, run_id)
    folders = [f"{job.wh.table_dir(reports, p.schema)}/{job.wh.version(reports, p.schema)}" for p in affected]
    return job.spark.read.schema(REPORT).parquet(*folders) if folders else job.spark.createDataFrame([], REPORT)
