"""The three staging views, readable by name in SQL and by ``spark.table``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import header
from .inputs import Inputs

AWARDS_VIEW = "stg_awards__awards_json"
FIELDS_VIEW = "stg_awards__distinct_form_elements"
TENANTS_VIEW = "stg_awards__distinct_tenants"


def publish_staging_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Create or replace the session's staging views over the landing table in ``data_dir``.

    Nothing is computed until a view is read.  Files that land later are part of the next read through
    :func:`read_view`; plain SQL sees them after ``REFRESH TABLE <view>``, since Spark keeps file listings.
    """
    inp = Inputs(spark, data_dir)
    views = {AWARDS_VIEW: header.stg_awards(inp.current), FIELDS_VIEW: inp.definitions, TENANTS_VIEW: header.stg_tenants(inp.staged)}
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    return list(views)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """A published view with all rows landed so far."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def tenant_overview(spark: SparkSession) -> DataFrame:
    """Awards, fields and newest field definition of every tenant, read from the published views."""
    awards = read_view(spark, AWARDS_VIEW).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("awards"))
    fields = read_view(spark, FIELDS_VIEW).groupBy("sqlized_tenant_id").agg(
        F.count(F.lit(1)).alias("fields"), F.max("max_timestamp").alias("last_definition")
    )
    tenants = read_view(spark, TENANTS_VIEW)
    return tenants.join(awards, "tenant_id", "left").join(fields, "sqlized_tenant_id", "left").select(
        "tenant_id",
        "tenant_schema",
        F.coalesce("awards", F.lit(0)).cast("bigint").alias("awards"),
        F.coalesce("fields", F.lit(0)).cast("bigint").alias("fields"),
        "last_definition",
    )


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging views and read a tenant overview from them."""
    publish_staging_views(spark, data_dir)
    return tenant_overview(spark)
