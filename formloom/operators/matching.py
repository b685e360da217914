"""Learning from the catalog: type suggestions for unmapped form types, cross-tenant matches.

Both work on per-field summaries (one row per tenant field), so the heavy part is a single
aggregation over all answers, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import FORM_TYPE_MAP
from ..functions import json as J
from ..functions.casts import cast_value

FEATURES = ["f_string", "f_number", "f_decimal_text", "f_date", "f_boolean", "f_array", "f_object"]


def answer_profiles(elements: DataFrame) -> DataFrame:
    """Per (tenant, field): how its present answers look, as shares in [0, 1]."""
    a = elements.filter(
        F.col("id_is_string") & F.col("answer").isNotNull() & ~F.is_variant_null("answer")
    ).select("sqlized_tenant_id", "id", "answer", J.kind("answer").alias("_k"))
    s = J.string_only("answer")
    flags = {
        "f_string": F.col("_k") == "string",
        "f_number": F.col("_k") == "number",
        "f_decimal_text": s.rlike(r"^-?\d+(\.\d+)?$"),
        "f_date": cast_value(F.col("answer"), "date").isNotNull(),
        "f_boolean": cast_value(F.col("answer"), "boolean").isNotNull(),
        "f_array": F.col("_k") == "array",
        "f_object": F.col("_k") == "object",
    }
    return a.groupBy("sqlized_tenant_id", "id").agg(
        F.count(F.lit(1)).alias("answers"),
        *[F.avg(F.coalesce(v, F.lit(False)).cast("double")).alias(k) for k, v in flags.items()],
    )


def suggest_types(catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """Nearest-centroid type for each field whose declared type is not in the type map.

    Centroids are the mean answer profiles of plain (non-bridge) fields with mapped types, one
    per column type, so the centroid table has at most as many rows as there are column types.
    """
    fields = catalog.join(profiles, ["sqlized_tenant_id", "id"])
    mapped = F.col("data_type").isin(*FORM_TYPE_MAP.keys())
    known = fields.filter(mapped & ~F.col("is_bridge"))
    centroids = known.groupBy(F.col("resolved_type").alias("label")).agg(*[F.avg(c).alias(c) for c in FEATURES])
    # At most one centroid per column type: a handful of numbers, used as literals.
    rows = centroids.collect()
    unknown = fields.filter(~mapped | F.col("data_type").isNull())
    if not rows:
        return unknown.select(
            "sqlized_tenant_id", "sqlized_id", "id", "data_type", "answers",
            F.lit(None).cast("string").alias("suggested_type"), F.lit(None).cast("string").alias("runner_up"),
            F.lit(None).cast("double").alias("confidence"),
        )
    scored = F.array(
        *[
            F.struct(
                F.sqrt(sum((F.col(c) - F.lit(float(r[c] or 0.0))) ** 2 for c in FEATURES)).alias("d"),
                F.lit(r["label"]).alias("label"),
            )
            for r in rows
        ]
    )
    ranked = unknown.withColumn("_s", F.array_sort(scored))
    best, second = F.col("_s")[0], F.try_element_at("_s", F.lit(2))
    confidence = F.when(second.isNull(), F.lit(1.0)).otherwise(
        F.when(second["d"] + best["d"] > 0, second["d"] / (second["d"] + best["d"])).otherwise(0.5)
    )
    return ranked.select(
        "sqlized_tenant_id", "sqlized_id", "id", "data_type", "answers",
        best["label"].alias("suggested_type"), second["label"].alias("runner_up"),
        F.round(confidence, 4).alias("confidence"),
    )


def header_key(comment: str) -> F.Column:
    return F.trim(F.regexp_replace(F.lower(F.col(comment)), r"[^\p{L}\p{N}]+", " "))


def match_fields(catalog: DataFrame) -> DataFrame:
    """Groups of fields across tenants that share a normalised header, else a normalised id.

    One row per field in a group of two or more tenants, with the group's size and how many of
    its members agree with the group's most common column type.
    """
    keyed = catalog.select(
        "sqlized_tenant_id",
        "sqlized_id",
        "id",
        "comment",
        "resolved_type",
        F.coalesce(
            F.when(header_key("comment") != "", F.concat(F.lit("header:"), header_key("comment"))),
            F.concat(F.lit("id:"), F.lower("sqlized_id")),
        ).alias("match_key"),
    )
    g = Window.partitionBy("match_key")
    types = keyed.groupBy("match_key", "resolved_type").agg(F.count(F.lit(1)).alias("_n"))
    top = types.withColumn("_r", F.row_number().over(g.orderBy(F.col("_n").desc(), "resolved_type"))).filter("_r = 1")
    sizes = keyed.groupBy("match_key").agg(
        F.countDistinct("sqlized_tenant_id").alias("tenants"), F.count(F.lit(1)).alias("fields")
    )
    j = keyed.join(sizes, "match_key").join(top.select("match_key", F.col("resolved_type").alias("group_type"), F.col("_n").alias("_agree")), "match_key")
    return j.filter(F.col("tenants") > 1).select(
        F.sha2("match_key", 256).alias("match_group"),
        "match_key",
        "sqlized_tenant_id",
        "sqlized_id",
        "id",
        "comment",
        "resolved_type",
        "group_type",
        "tenants",
        (F.col("_agree") / F.col("fields")).alias("type_agreement"),
    )
