"""Header columns of documents: the typed header the modelling job stores, and the views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import AWARD, HeaderColumn, ProductSpec
from ..functions import json as J
from ..functions.keys import sha256_hex
from ..functions.names import normalize_tenant_id, tenant_schema, valid_schema_name


def _read(doc: Column, col: HeaderColumn) -> Column:
    v = J.get(doc, col.key)
    if col.kind == "text":
        return J.text(v)
    if col.kind == "sha256":
        return sha256_hex(J.string_only(v))
    if col.kind == "timestamp":
        return J.iso_timestamp(v)
    return v


def header_columns(doc: Column, spec: ProductSpec = AWARD, view: bool = False) -> list[Column]:
    """The stored common columns, in stored order, read from a document.

    ``view=True`` reads the creation and update times uncast from the keys the staging view uses.
    """
    overrides = {c.name: c for c in spec.view_overrides} if view else {}
    return [_read(doc, overrides.get(c.name, c)).alias(c.name) for c in spec.common]


def award_header(staged: DataFrame, spec: ProductSpec = AWARD) -> DataFrame:
    """Typed header of every valid document row, as the modelling job reads it."""
    doc = F.col("doc")
    extra = [_read(doc, c).alias(c.name) for c in spec.extra]
    return staged.select(
        *header_columns(doc, spec),
        *extra,
        J.get(doc, spec.elements_key).alias("form_elements_json"),
        "sqlized_tenant_id",
        "raw_sha256",
    )


def stg_awards(current: DataFrame, spec: ProductSpec = AWARD) -> DataFrame:
    """Awards staging view: the latest header of every award, uncast time values."""
    doc = F.col("doc")
    h = {c.name: c for c in spec.common}
    for c in spec.view_overrides:
        h[c.name] = c
    names = [
        "tenant_id", "award_key", "tenant_key", "award_id", "award_number", "project_id", "project_number",
        "project_title", "admin_team_members", "award_legacy_number", "review_status", "create_date",
        "update_date",
    ]
    extra = {c.name: c for c in spec.extra}
    return current.select(
        *[_read(doc, h[n]).alias(n) for n in names],
        _read(doc, extra["create_user"]).alias("create_user"),
        _read(doc, extra["update_user"]).alias("update_user"),
        _read(doc, h["status_name"]).alias("status_name"),
        _read(doc, h["status_key"]).alias("status_key"),
        J.get(doc, spec.elements_key).alias("form_elements_json"),
        "sqlized_tenant_id",
    )


def stg_tenants(staged: DataFrame) -> DataFrame:
    """Every distinct tenant id with its normalised id and analytics schema name."""
    t = staged.select("tenant_id").distinct()
    return t.select(
        "tenant_id",
        normalize_tenant_id("tenant_id").alias("sqlized_tenant_id"),
        tenant_schema(normalize_tenant_id("tenant_id")).alias("tenant_schema"),
    )


def normalize_tenant_ids(staged: DataFrame) -> DataFrame:
    """Distinct tenant ids, their schema suffix and schema name, flagging unusable names."""
    return stg_tenants(staged).withColumn("valid_name", valid_schema_name("tenant_schema"))


def surrogate_keys(staged: DataFrame) -> DataFrame:
    """Hashed award and tenant keys for every distinct (award id, tenant id) pair."""
    pairs = staged.select("award_id", "tenant_id").distinct()
    return pairs.select(
        "award_id", "tenant_id", sha256_hex("award_id").alias("award_key"), sha256_hex("tenant_id").alias("tenant_key")
    )
