"""Answers of current awards: flattening, pivoting, casting, bridge expansion, group keys.

Everything here starts from the winning version of each award, so there is one document per
award and no hot key: a placeholder award id shared by many drafts is one award here.  The
catalog side of each join is small and is broadcast by adaptive execution once its runtime
size is known; beyond the threshold the join stays a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import AWARD, ProductSpec
from ..functions import json as J
from ..functions.arrays import literal_list_split
from ..functions.casts import cast_failed, cast_value
from ..functions.keys import concat_key
from .versions import top_per_group

TYPED_KINDS = ("decimal(38,0)", "date", "boolean", "timestamp_ntz")


def flatten_answers(current: DataFrame, spec: ProductSpec = AWARD) -> DataFrame:
    """One row per object item of each winning version's elements array."""
    exploded = current.select(
        "sqlized_tenant_id",
        "tenant_id",
        "award_id",
        F.posexplode(J.object_items("doc", spec.elements_key, "id: variant, answer: variant")).alias("element_index", "e"),
    )
    return exploded.filter(F.col("e").isNotNull()).select(
        "sqlized_tenant_id",
        "tenant_id",
        "award_id",
        F.col("element_index").cast("int").alias("element_index"),
        J.string_only("e.id").alias("form_id"),
        F.col("e.answer").alias("answer"),
    )


def match_catalog(flat: DataFrame, catalog: DataFrame, type_column: str = "resolved_type") -> DataFrame:
    """Attach each flattened answer to the catalog field whose raw id equals its id exactly."""
    cat = catalog.select(
        F.col("sqlized_tenant_id").alias("_t"),
        F.col("id").alias("_id"),
        F.col("sqlized_id").alias("column_name"),
        F.col(type_column).alias("resolved_type"),
        "is_bridge",
    )
    return flat.join(cat, (flat["sqlized_tenant_id"] == cat["_t"]) & (flat["form_id"] == cat["_id"])).drop("_t", "_id")


def pivot_answers(flat: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per award and catalog field: the greatest JSON text of its non-null answers, and how many."""
    m = match_catalog(flat, catalog).filter(F.col("answer").isNotNull() & ~F.is_variant_null("answer"))
    return m.groupBy("sqlized_tenant_id", "award_id", "column_name").agg(
        F.max(F.to_json("answer")).alias("answer_json"), F.count(F.lit(1)).cast("int").alias("answers")
    )


def typed_cells(matched: DataFrame) -> DataFrame:
    """Cast every matched answer to its field's type, as per-type sort keys.

    Each row carries ``k_decimal``, ``k_date``, ``k_boolean``, ``k_timestamp`` and ``k_text``;
    only the one for the field's type is set.  ``k_text`` holds string content for strings and
    JSON text for variants, which is also their order.
    """
    t = F.col("resolved_type")
    a = F.col("answer")
    keys = {
        "k_decimal": F.when(t == "decimal(38,0)", cast_value(a, "decimal(38,0)")),
        "k_date": F.when(t == "date", cast_value(a, "date")),
        "k_boolean": F.when(t == "boolean", cast_value(a, "boolean")),
        "k_timestamp": F.when(t == "timestamp_ntz", cast_value(a, "timestamp_ntz")),
        "k_text": F.when(t == "variant", F.when(~F.is_variant_null(a), F.to_json(a))).when(
            ~t.isin(*TYPED_KINDS), cast_value(a, "string")
        ),
    }
    out = matched.select("*", *[v.alias(k) for k, v in keys.items()])
    present = F.coalesce(*[F.col(k).cast("string") for k in keys])
    return out.withColumn("failed", cast_failed(a, present)).withColumn(
        "answered", a.isNotNull() & ~F.is_variant_null(a)
    )


def typed_value_json(type_col: Column, dec: Column, date: Column, boolean: Column, ts: Column, txt: Column) -> Column:
    """JSON text of a typed value given its per-type keys."""
    frac = F.regexp_replace(F.date_format(ts, ".SSSSSS"), r"\.?0+$", "")
    iso = F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), frac)
    return (
        F.when(type_col == "decimal(38,0)", dec.cast("string"))
        .when(type_col == "date", F.to_json(date.cast("variant")))
        .when(type_col == "boolean", boolean.cast("string"))
        .when(type_col == "timestamp_ntz", F.to_json(iso.cast("variant")))
        .when(type_col == "variant", txt)
        .otherwise(F.to_json(txt.cast("variant")))
    )


def typed_answers(flat: DataFrame, catalog: DataFrame, type_column: str = "resolved_type") -> DataFrame:
    """Per award and catalog field held by its winner: the greatest cast value and a failure flag."""
    cells = typed_cells(match_catalog(flat, catalog, type_column))
    g = cells.groupBy("sqlized_tenant_id", "tenant_id", "award_id", "column_name", "resolved_type", "is_bridge").agg(
        F.max("k_decimal").alias("k_decimal"),
        F.max("k_date").alias("k_date"),
        F.max("k_boolean").alias("k_boolean"),
        F.max("k_timestamp").alias("k_timestamp"),
        F.max("k_text").alias("k_text"),
        F.bool_or("failed").alias("cast_failed"),
        F.bool_or("answered").alias("answered"),
    )
    vj = typed_value_json(
        F.col("resolved_type"), F.col("k_decimal"), F.col("k_date"), F.col("k_boolean"), F.col("k_timestamp"), F.col("k_text")
    )
    return g.withColumn("value_json", vj)


def bridge_items(typed: DataFrame) -> DataFrame:
    """Bridge values expanded: one row per distinct item of an array, or one for a scalar.

    ``item_text`` is a string's content, else JSON text; items with equal text count once,
    keeping the first in array order.  Empty arrays and JSON null give no rows.
    """
    b = typed.filter(F.col("is_bridge") & F.col("k_text").isNotNull()).withColumn("_v", F.parse_json("k_text"))
    items = F.coalesce(J.array_items("_v"), F.array(F.col("_v")))
    ex = b.select(
        "sqlized_tenant_id",
        "tenant_id",
        "award_id",
        "column_name",
        F.posexplode(items).alias("_pos", "_item"),
    ).filter(~F.is_variant_null("_item"))
    ex = ex.select(
        "sqlized_tenant_id",
        "tenant_id",
        "award_id",
        "column_name",
        "_pos",
        J.text("_item").alias("item_text"),
        F.to_json("_item").alias("value_json"),
    )
    return top_per_group(ex, ["award_id", "column_name", "item_text"], [F.col("_pos")]).drop("_pos")


def bridge_pieces(typed: DataFrame) -> DataFrame:
    """The literal text split of bridge values: one row per piece, empty pieces and repeats kept."""
    b = typed.filter(F.col("is_bridge") & F.col("k_text").isNotNull())
    text = J.text(F.parse_json("k_text"))
    return b.select(
        "sqlized_tenant_id",
        "award_id",
        "column_name",
        F.posexplode(literal_list_split(text)).alias("piece_index", "piece"),
    ).withColumn("piece_index", F.col("piece_index").cast("int"))


def group_keys(current: DataFrame, catalog: DataFrame, typed: DataFrame) -> DataFrame:
    """Group keys per current award and bridge field, in working and literal form."""
    bridges = catalog.filter("is_bridge").select("sqlized_tenant_id", F.col("sqlized_id").alias("column_name"))
    awards = current.filter(F.col("element_count") > 0).select("sqlized_tenant_id", "tenant_id", "award_id")
    # One array per tenant: awards of a large tenant meet one row each, not one for each field.
    by_tenant = bridges.groupBy("sqlized_tenant_id").agg(F.collect_list("column_name").alias("_columns"))
    pairs = awards.join(by_tenant, "sqlized_tenant_id").select(
        "sqlized_tenant_id", "tenant_id", "award_id", F.explode("_columns").alias("column_name")
    )
    # Only bridge values are JSON text; other fields' texts are plain.
    value = F.when(F.col("is_bridge"), F.try_parse_json("k_text"))
    vals = typed.filter("is_bridge").select("award_id", "column_name", F.when(~F.is_variant_null(value), J.text(value)).alias("_text"))
    j = pairs.join(vals, ["award_id", "column_name"], "left")
    return j.select(
        "sqlized_tenant_id",
        "award_id",
        "column_name",
        concat_key("tenant_id", "award_id", "column_name").alias("group_key"),
        concat_key("tenant_id", "award_id", "_text").alias("value_group_key"),
    )
