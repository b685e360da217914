"""Form fields of any institution mapped to a shared model, learned from fields that staff have mapped.

Institutions name the same field differently, so a field is described by features: words of its header and id, and
how its answers look.  A naive Bayes classifier over these features picks the shared field.  A tenant's own mapped
fields are left out of the counts when its fields are classified.  So predictions for mapped fields are as good as
those for new tenants, and comparing them with the staff's decisions measures the quality.

Everything is counted and summed by Spark; what a field sends is bounded by ``MIN_SHARE``: only features of at
least that share of its answers describe it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from .versions import top_per_group

FIELD = ["tenant_id", "field_id"]
MIN_SHARE = 0.1
SMOOTHING = 0.1
NO_FIELD = "-"  # stands for "the shared model has no such field" while counting


def _words(text: Column, prefix: str) -> Column:
    words = F.filter(F.split(F.lower(F.regexp_replace(text, r"(\p{Ll})(\p{Lu})", "$1 $2")), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(F.array_distinct(words), lambda w: F.concat(F.lit(prefix), w))


def _look(item: Column) -> Column:
    """Features of one answer, or of an array's first item."""
    text = J.text(item)
    kind = J.kind(item)
    words = F.split(F.lower(F.trim(text)), r"\s+")
    keys = F.transform(F.map_keys(F.try_variant_get(item, "$", "map<string,variant>")), lambda k: F.concat(F.lit("key:"), k))
    digits = F.length(F.regexp_extract(text, r"^-?(\d+)", 1)).cast("string")
    shape = F.substring(F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "a"), r"\d", "0"), 1, 16)
    told = F.when(kind == "object", keys).when(kind == "number", F.array(F.concat(F.lit("digits:"), digits)))
    told = told.when(
        kind == "string",
        F.array(F.concat(F.lit("shape:"), shape), F.concat(F.lit("first:"), words[0]), F.concat(F.lit("last:"), F.element_at(words, -1))),
    )
    return F.concat(F.array(F.concat(F.lit("kind:"), kind)), F.coalesce(told, F.array().cast("array<string>")))


def field_features(elements: DataFrame) -> DataFrame:
    """(tenant_id, field_id, feature), each once, from rows of :func:`~formloom.operators.fields.form_elements`."""
    named = elements.where("id_is_string").select("tenant_id", F.col("id").alias("field_id"), "comment", "data_type", "answer")
    first = F.get(J.array_items("answer"), F.lit(0))
    answer = F.when(J.kind("answer") == "array", F.concat(F.array(F.lit("list")), F.coalesce(_look(first), F.array().cast("array<string>"))))
    answer = F.when(~F.is_variant_null("answer"), answer.otherwise(_look(F.col("answer"))))
    answered = named.select(*FIELD, answer.alias("features")).where("features IS NOT NULL")
    total = answered.groupBy(*FIELD).agg(F.count(F.lit(1)).alias("answers"))
    seen = answered.select(*FIELD, F.explode(F.array_distinct("features")).alias("feature")).groupBy(*FIELD, "feature").count()
    looks = seen.join(total, FIELD).where(F.col("count") >= F.col("answers") * MIN_SHARE).select(*FIELD, "feature")
    wording = named.select(*FIELD, "comment", "data_type").distinct()
    header = F.lower(F.trim(F.regexp_replace(F.coalesce("comment", F.lit("")), r"[^\p{L}\p{N}]+", " ")))
    wording = wording.withColumn("header", header)
    # A wording that no other institution uses hints at a field of its own.
    users = wording.groupBy("header").agg(F.when(F.count_distinct("tenant_id") > 1, "shared").otherwise("alone").alias("use"))
    wording = wording.join(users, "header")
    parts = [
        _words(F.coalesce("comment", F.lit("")), "word:"),
        _words(F.col("field_id"), "word:"),
        F.array(F.concat(F.lit("header:"), "header"), F.concat(F.lit("wording:"), "use")),
        F.array(F.concat(F.lit("type:"), F.coalesce("data_type", F.lit("")))),
    ]
    described = wording.select(*FIELD, F.explode(F.concat(*parts)).alias("feature"))
    return looks.union(described).where("feature IS NOT NULL").distinct()


def map_fields(features: DataFrame, mappings: DataFrame) -> DataFrame:
    """The most likely shared field of every field: (tenant_id, field_id, mapped, shared_name, predicted_name, confidence).

    ``features`` is read several times and should be a stored table.  ``mappings`` holds the staff's decisions
    (tenant_id, field_id, shared_name), where a NULL name means that the shared model has no such field;
    ``predicted_name`` is NULL in the same sense.  ``confidence`` (0 to 1) compares the best class with all others;
    it is NULL for fields that share no feature with a mapped field, so that nothing is known about them.
    """
    decided = mappings.select(*FIELD, F.coalesce("shared_name", F.lit(NO_FIELD)).alias("label"))
    # Fields outside the shared model have little in common, so those of each kind of answer are a class of their own.
    kinds = features.where("feature LIKE 'kind:%' OR feature LIKE 'type:%'").groupBy(*FIELD)
    kinds = kinds.agg(F.array_join(F.array_sort(F.collect_set("feature")), " ").alias("kinds"))
    label = F.when(F.col("label") == NO_FIELD, F.concat(F.lit(NO_FIELD), "kinds")).otherwise(F.col("label"))
    taught = decided.join(kinds, FIELD).select(*FIELD, label.alias("label"))
    own_labels = taught.groupBy("tenant_id", "label").agg(F.count(F.lit(1)).alias("own_fields"))
    labels = own_labels.groupBy("label").agg(F.sum("own_fields").alias("fields"))
    own_counts = features.join(taught, FIELD).groupBy("tenant_id", "feature", "label").agg(F.count(F.lit(1)).alias("own"))
    counts = own_counts.groupBy("feature", "label").agg(F.sum("own").alias("n"))
    others = F.col("n") - F.coalesce("own", F.lit(0))

    # A feature never seen with a label adds the same for all such labels, so only pairs that were seen are joined.
    seen = features.join(counts, "feature").join(own_counts, ["tenant_id", "feature", "label"], "left").where(others > 0)
    sums = seen.groupBy(*FIELD, "label").agg(F.sum(F.log((others + SMOOTHING) / SMOOTHING)).alias("evidence"))
    # Features that no other tenant's mapped fields have say nothing.
    sizes = seen.groupBy(*FIELD).agg(F.count_distinct("feature").alias("features"))
    prior = F.col("fields") - F.coalesce("own_fields", F.lit(0))
    unseen = F.col("features") * F.log(SMOOTHING / (prior + 2 * SMOOTHING))
    scored = sums.join(sizes, FIELD).join(labels, "label").join(own_labels, ["tenant_id", "label"], "left")
    scored = scored.select(*FIELD, "label", (F.log(prior) + unseen + F.col("evidence")).alias("score"))
    best = top_per_group(scored, FIELD, [F.desc("score"), F.asc("label")])
    beside = scored.select(*FIELD, F.col("score").alias("other")).join(best, FIELD)
    chosen = beside.groupBy(*FIELD, "label").agg((1 / F.sum(F.exp(F.col("other") - F.col("score")))).alias("confidence"))
    every = features.select(*FIELD).distinct().join(chosen, FIELD, "left")
    return every.join(decided.withColumnRenamed("label", "_decided"), FIELD, "left").select(
        *FIELD,
        F.col("_decided").isNotNull().alias("mapped"),
        F.nullif("_decided", F.lit(NO_FIELD)).alias("shared_name"),
        F.when(~F.startswith("label", F.lit(NO_FIELD)), F.col("label")).alias("predicted_name"),
        F.round("confidence", 4).alias("confidence"),
    )
