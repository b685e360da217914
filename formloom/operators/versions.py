"""Document versions: staging, ranking, latest version, distinct versions.

Ranking of the versions of one award (award id compared exactly, tenants ignored): greatest
version first, NULLs last; then greatest update time, NULLs last; then greatest SHA-256 of the
raw text.  Identical raw text is one candidate.

Skew: one award id (the placeholder id of drafts) or one group of copies may hold a large
share of all rows.  Top-1 per group is written as ``row_number() = 1`` so Spark plans a partial
``WindowGroupLimit`` before the shuffle: every map task sends at most one row per key.
Counts per key are separate hash aggregations, which combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import AWARD, ProductSpec
from ..functions import json as J
from ..functions.names import normalize_tenant_id

STAGED_COLUMNS = [
    "tenant_id",
    "sqlized_tenant_id",
    "award_id",
    "version",
    "update_ts",
    "loaded_at",
    "source_file",
    "raw_sha256",
    "element_count",
    "doc",
]

def rank_desc() -> list[Column]:
    """The version ranking, best first."""
    return [F.col("version").desc_nulls_last(), F.col("update_ts").desc_nulls_last(), F.col("raw_sha256").desc()]


def rank_asc() -> list[Column]:
    """The version ranking, least first."""
    return [F.col("version").asc_nulls_first(), F.col("update_ts").asc_nulls_first(), F.col("raw_sha256").asc()]


def stage(parsed: DataFrame, spec: ProductSpec = AWARD) -> DataFrame:
    """Valid documents with their identity, version and update time as typed columns."""
    valid = parsed.filter(F.col("is_valid"))
    return valid.select(
        J.string_only(J.get("doc", spec.tenant_key)).alias("tenant_id"),
        normalize_tenant_id(J.string_only(J.get("doc", spec.tenant_key))).alias("sqlized_tenant_id"),
        J.string_only(J.get("doc", spec.identity_key)).alias("award_id"),
        J.version_number(J.get("doc", spec.version_key)).alias("version"),
        J.iso_timestamp(J.get("doc", spec.update_key)).alias("update_ts"),
        "loaded_at",
        "source_file",
        "raw_sha256",
        J.array_size("doc", spec.elements_key).alias("element_count"),
        "doc",
    )


def top_per_group(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each group in ``order``; planned as a two-sided WindowGroupLimit."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_version(staged: DataFrame) -> DataFrame:
    """One row per award: its winning version, plus how many valid rows the award has.

    Structs compare column by column with NULL lowest, which is the version ranking.
    """
    best = F.max(F.struct("version", "update_ts", "raw_sha256", "tenant_id")).alias("_best")
    found = staged.groupBy("award_id").agg(best, F.count(F.lit(1)).alias("versions_seen"))
    return found.select("award_id", "_best.tenant_id", "_best.version", "_best.update_ts", "_best.raw_sha256", "versions_seen")


def current_awards(staged: DataFrame) -> DataFrame:
    """Winning rows with their tenant, element count and document, for per-award work."""
    columns = ["award_id", "tenant_id", "version", "update_ts", "raw_sha256", "sqlized_tenant_id", "element_count", "doc"]
    return top_per_group(staged.select(*columns), ["award_id"], rank_desc())


def distinct_versions(staged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per distinct raw text, deliveries folded together in one aggregation.

    Adds ``deliveries``, ``first_loaded`` and ``last_loaded``; ``keep`` names further columns to
    carry (all rows of one raw text agree on them).
    """
    carried = ["award_id", "tenant_id", "sqlized_tenant_id", "version", "update_ts"]
    carried += [c for c in (keep or []) if c not in carried]
    folded = staged.groupBy("raw_sha256").agg(
        F.first(F.struct(*carried)).alias("_row"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return folded.select("raw_sha256", "_row.*", "deliveries", "first_loaded", "last_loaded")
