"""Form fields: element extraction, definition history, the field catalog and its checks.

The catalog is discovered from *all* document versions, so a field keeps its column after it
retires.  Definitions are aggregated first (partial aggregation map-side, so a hot tenant or a
hot award costs nothing extra), then the newest definition per column name wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import (
    AWARD,
    BRIDGE_TYPE,
    DEPLOYED_TYPE_MAP,
    FALLBACK_TYPE,
    FORM_TYPE_MAP,
    STANDARD_BRIDGES,
    ProductSpec,
)
from ..functions import json as J
from ..functions.names import normalize_field_id, tenant_schema
from .versions import top_per_group

DEFINITION = ["tenant_id", "data_type", "cayuse_type", "comment", "id", "multiple_values"]
CATALOG_COLUMNS = [
    "tenant_id",
    "sqlized_tenant_id",
    "data_type",
    "cayuse_type",
    "comment",
    "id",
    "sqlized_id",
    "multiple_values",
    "max_timestamp",
]


ELEMENT = (
    "id: variant, type: string, cayuseType: string, columnHeader: string, extraSettings: struct<multi: variant>, answer: variant"
)


def _multi_flag(m: Column) -> Column:
    k = J.kind(m)
    return F.coalesce(
        F.when(k == "boolean", F.variant_get(m, "$", "boolean"))
        .when(k == "string", F.lower(F.variant_get(m, "$", "string")) == "true"),
        F.lit(False),
    )


def form_elements(staged: DataFrame, spec: ProductSpec = AWARD, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per object item of the elements array of every staged document row.

    ``keep`` names further columns of the staged rows to carry.

    ``answer`` is a variant: a JSON null answer stays a variant null, a missing one is SQL NULL.
    ``id_is_string`` marks the items that can define a field.
    """
    exploded = staged.select(
        "raw_sha256",
        "tenant_id",
        "sqlized_tenant_id",
        "award_id",
        "update_ts",
        *keep,
        F.posexplode(J.object_items("doc", spec.elements_key, ELEMENT)).alias("element_index", "e"),
    )
    objects = exploded.filter(F.col("e").isNotNull())
    return objects.select(
        "raw_sha256",
        "tenant_id",
        "sqlized_tenant_id",
        "award_id",
        "update_ts",
        *keep,
        F.col("element_index").cast("int").alias("element_index"),
        J.text("e.id").alias("id"),
        J.is_string("e.id").alias("id_is_string"),
        F.col("e.type").alias("data_type"),
        F.col("e.cayuseType").alias("cayuse_type"),
        F.col("e.columnHeader").alias("comment"),
        _multi_flag(F.col("e.extraSettings.multi")).alias("multiple_values"),
        F.col("e.answer").alias("answer"),
    )


def field_history(elements: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct field definition per tenant (and ``by``) with the newest update time carrying it."""
    defs = elements.filter(F.col("id_is_string")).groupBy(*DEFINITION, *by).agg(F.max("update_ts").alias("max_timestamp"))
    return defs.select(
        "tenant_id",
        F.substring(F.replace("tenant_id", F.lit("-"), F.lit("_")), 1, 254).alias("sqlized_tenant_id"),
        "data_type",
        "cayuse_type",
        "comment",
        "id",
        normalize_field_id("id").alias("sqlized_id"),
        "multiple_values",
        "max_timestamp",
        *by,
    )


def winner_order() -> list[Column]:
    """Definitions of one column name, the current one first."""
    return [F.col("max_timestamp").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in DEFINITION]


def current_definitions(history: DataFrame) -> DataFrame:
    """The field catalog proper: newest definition per (normalised tenant, column name)."""
    return top_per_group(history, ["sqlized_tenant_id", "sqlized_id"], winner_order()).select(*CATALOG_COLUMNS)


def latest_definition(history: DataFrame) -> DataFrame:
    """Newest definition per column name with how many definitions, ids and tenants competed."""
    winners = current_definitions(history)
    stats = history.groupBy("sqlized_tenant_id", "sqlized_id").agg(
        F.count(F.lit(1)).alias("definitions"),
        F.countDistinct("id").alias("raw_ids"),
        F.countDistinct("tenant_id").alias("tenant_ids"),
    )
    return winners.join(stats, ["sqlized_tenant_id", "sqlized_id"]).select(
        "sqlized_tenant_id",
        "sqlized_id",
        "id",
        "data_type",
        "comment",
        "max_timestamp",
        "definitions",
        "raw_ids",
        "tenant_ids",
    )


def bridge_reason(cayuse_type: Column, multiple_values: Column, sqlized_id: Column) -> Column:
    """Why a field is a bridge field: custom type, multi-valued, or a standard bridge name."""
    return (
        F.when(cayuse_type.isNotNull() & (cayuse_type != ""), "custom_type")
        .when(multiple_values, "multi")
        .when(sqlized_id.isin(*STANDARD_BRIDGES), "standard_name")
    )


def resolved_type(data_type: Column, is_bridge: Column) -> Column:
    """Column type from the declared form type; bridge fields are always variant."""
    mapping = F.create_map(*[F.lit(x) for kv in FORM_TYPE_MAP.items() for x in kv])
    return F.when(is_bridge, F.lit(BRIDGE_TYPE)).otherwise(
        F.coalesce(F.try_element_at(mapping, data_type), F.lit(FALLBACK_TYPE))
    )


def with_types(catalog: DataFrame) -> DataFrame:
    """Adds ``bridge_reason``, ``is_bridge`` and ``resolved_type`` to catalog-shaped rows."""
    reason = bridge_reason(F.col("cayuse_type"), F.col("multiple_values"), F.col("sqlized_id"))
    return (
        catalog.withColumn("bridge_reason", reason)
        .withColumn("is_bridge", F.col("bridge_reason").isNotNull())
        .withColumn("resolved_type", resolved_type(F.col("data_type"), F.col("is_bridge")))
    )


def deployed_inter_columns(deployed_columns: DataFrame, spec: ProductSpec = AWARD) -> DataFrame:
    """Deployed columns of the intermediate tables, one row per (schema, column)."""
    return (
        deployed_columns.filter(F.col("table_name") == spec.inter_table.upper())
        .select("table_schema", "column_name", "data_type", "ordinal_position", "comment")
        .dropDuplicates(["table_schema", "column_name"])
    )


def deployed_type(data_type: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in DEPLOYED_TYPE_MAP.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, data_type), data_type)


def field_catalog(definitions: DataFrame, deployed_columns: DataFrame, spec: ProductSpec = AWARD) -> DataFrame:
    """Current definitions with target schema, deployment flag, resolved type and bridge flag."""
    deployed = deployed_inter_columns(deployed_columns, spec).select(
        F.col("table_schema").alias("_schema"), F.col("column_name").alias("_column"), F.lit(True).alias("_deployed")
    )
    cat = definitions.withColumn("tenant_schema", F.concat(F.lit("analytics_"), F.col("sqlized_tenant_id")))
    joined = cat.join(
        deployed,
        (F.upper(cat["tenant_schema"]) == deployed["_schema"]) & (F.upper(cat["sqlized_id"]) == deployed["_column"]),
        "left",
    )
    typed = with_types(joined.withColumn("has_column", F.coalesce(F.col("_deployed"), F.lit(False))))
    return typed.select(*CATALOG_COLUMNS, "tenant_schema", "has_column", "resolved_type", "is_bridge")


def schema_drift(catalog: DataFrame, deployed_columns: DataFrame, spec: ProductSpec = AWARD) -> DataFrame:
    """Catalog fields against deployed intermediate columns: missing, mismatched, ok, orphaned."""
    cat = catalog.select(
        F.upper("tenant_schema").alias("tenant_schema"),
        F.upper("sqlized_id").alias("column_name"),
        F.col("resolved_type").alias("catalog_type"),
    )
    tenants = cat.select("tenant_schema").distinct()
    common = [c.upper() for c in spec.common_names]
    dep = (
        deployed_inter_columns(deployed_columns, spec)
        .filter(~F.col("column_name").isin(*common))
        .join(tenants, F.col("table_schema") == tenants["tenant_schema"], "left_semi")
        .select(
            F.col("table_schema").alias("tenant_schema"),
            "column_name",
            deployed_type(F.col("data_type")).alias("deployed_type"),
        )
    )
    j = cat.join(dep, ["tenant_schema", "column_name"], "full_outer")
    status = (
        F.when(F.col("deployed_type").isNull(), "missing")
        .when(F.col("catalog_type").isNull(), "not_in_catalog")
        .when(F.col("catalog_type") != F.col("deployed_type"), "type_mismatch")
        .otherwise("ok")
    )
    return j.select("tenant_schema", "column_name", "catalog_type", "deployed_type", status.alias("status"))


def new_tenants(catalog: DataFrame, deployed_schemas: DataFrame) -> DataFrame:
    """Tenants with fields whose analytics schema is not deployed yet."""
    tenants = catalog.select("sqlized_tenant_id").distinct().withColumn("tenant_schema", tenant_schema("sqlized_tenant_id"))
    return tenants.join(
        deployed_schemas.select(F.col("schema_name").alias("tenant_schema")), "tenant_schema", "left_anti"
    ).select("sqlized_tenant_id", "tenant_schema")
