"""Read-only reports over the landing table: one function per report, ``(spark, data_dir)``.

Each function reads ``award_raw`` (and, where needed, the deployment listings) from
``data_dir`` and returns a lazy DataFrame.  None of them collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import AWARD
from ..functions import json as J
from ..functions.names import normalize_field_id
from ..operators import answers, fields, versions
from ..operators import approx as approx_ops
from ..operators import header as H
from ..operators import history as history_ops
from ..operators import mapping, matching
from ..operators.profiles import json_paths
from ..operators.wide import common_long
from ..session import new_workspace, stored
from ..sources import landing as L
from .inputs import Inputs

# ---- documents and versions -------------------------------------------------------------


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing row parsed and flagged; ``reason`` says why a row is not a document.

    The parsed rows are written to the shared folder once; the quarantine table beside them and
    later steps read them from there.
    """
    folder = new_workspace(spark, "parsed")
    Inputs(spark, data_dir).parsed.select(*L.PARSED_COLUMNS).write.parquet(f"{folder}/documents")
    parsed = spark.read.parquet(f"{folder}/documents")
    L.quarantine(parsed).write.parquet(f"{folder}/quarantine")
    return parsed


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landing rows counted per file and reason."""
    return L.quarantine_report(Inputs(spark, data_dir).parsed)


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning version of every award, with how many valid rows the award has."""
    return Inputs(spark, data_dir).latest


def award_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed header of every valid document row."""
    return Inputs(spark, data_dir).header


def stg_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest header of every award, including awards without form elements."""
    return H.stg_awards(Inputs(spark, data_dir).current)


def stg_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tenant with its normalised id and schema name."""
    return H.stg_tenants(Inputs(spark, data_dir).staged)


def normalize_tenant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant ids, their schema suffix and name, and whether the name is usable."""
    return H.normalize_tenant_ids(Inputs(spark, data_dir).staged)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed keys of every distinct (award id, tenant id) pair."""
    return H.surrogate_keys(Inputs(spark, data_dir).staged)


def shared_award_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award ids sent by more than one tenant, with the tenant the ranking keeps."""
    inp = Inputs(spark, data_dir)
    g = inp.staged.groupBy("award_id").agg(
        F.sort_array(F.collect_set("tenant_id")).alias("tenant_ids"), F.count(F.lit(1)).alias("row_count")
    )
    g = g.filter(F.size("tenant_ids") > 1)
    win = inp.latest.select("award_id", F.col("tenant_id").alias("winner_tenant"))
    return g.join(win, "award_id").select("award_id", "tenant_ids", "winner_tenant", "row_count")


def version_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards whose winner is not decided by the version number alone."""
    inp = Inputs(spark, data_dir)
    cands = inp.staged.select("award_id", "version", "update_ts", "raw_sha256").distinct()
    top = cands.groupBy("award_id").agg(F.max("version").alias("_top"))
    # Awards whose versions are all NULL compare NULL versions.
    at_top = cands.join(top, "award_id").filter(F.col("version").eqNullSafe(F.col("_top")))
    g = at_top.groupBy("award_id", F.col("_top").alias("version")).agg(
        F.count(F.lit(1)).alias("candidates"), F.max("update_ts").alias("_ts")
    )
    holders = at_top.join(g.select("award_id", "_ts"), "award_id").filter(F.col("update_ts").eqNullSafe(F.col("_ts")))
    held = holders.groupBy("award_id").agg(F.count(F.lit(1)).alias("_holders"))
    return (
        g.filter(F.col("candidates") > 1)
        .join(held, "award_id")
        .select(
            "award_id",
            "version",
            "candidates",
            F.when(F.col("_ts").isNotNull() & (F.col("_holders") == 1), "update_ts").otherwise("raw_hash").alias("decided_by"),
        )
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document versions delivered more than once, with the files they came in."""
    s = Inputs(spark, data_dir).staged
    return (
        s.groupBy("raw_sha256")
        .agg(
            F.any_value("award_id").alias("award_id"),
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("source_file").alias("files"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .filter(F.col("copies") > 1)
    )


def empty_form_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards whose winning version has no form elements, and whether older ones had some."""
    inp = Inputs(spark, data_dir)
    cur = inp.current
    els = J.get("doc", AWARD.elements_key)
    state = (
        F.when(els.isNull(), "missing")
        .when(J.array_items(els).isNull(), "not_array")
        .when(F.size(J.array_items(els)) == 0, "empty")
    )
    empty = cur.select("award_id", "tenant_id", "version", "raw_sha256", state.alias("form_state")).filter(
        F.col("form_state").isNotNull()
    )
    older = (
        inp.staged.filter(F.col("element_count") > 0)
        .select("award_id", F.col("raw_sha256").alias("_sha"))
        .distinct()
    )
    has_older = (
        empty.join(older, "award_id")
        .filter(F.col("_sha") != F.col("raw_sha256"))
        .select("award_id")
        .distinct()
        .withColumn("has_older_elements", F.lit(True))
    )
    return empty.join(has_older, "award_id", "left").select(
        "award_id", "tenant_id", "version", "form_state", F.coalesce("has_older_elements", F.lit(False)).alias("has_older_elements")
    )


def changed_awards_since(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Awards whose latest version is new or different since a load cutoff."""
    inp = Inputs(spark, data_dir)
    old = versions.latest_version(inp.staged.filter(F.col("loaded_at") < F.to_timestamp(F.lit(cutoff))))
    new = inp.latest
    j = new.select("award_id", "tenant_id", F.col("raw_sha256").alias("new_raw_sha256")).join(
        old.select("award_id", F.col("raw_sha256").alias("old_raw_sha256")), "award_id", "left"
    )
    return j.filter(F.col("old_raw_sha256").isNull() | (F.col("old_raw_sha256") != F.col("new_raw_sha256"))).select(
        "award_id",
        F.when(F.col("old_raw_sha256").isNull(), "new").otherwise("changed").alias("change"),
        "old_raw_sha256",
        "new_raw_sha256",
        "tenant_id",
    )


def tenant_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and month of update time: versions, awards touched, awards first seen."""
    s = Inputs(spark, data_dir).staged
    month = F.trunc(F.col("update_ts").cast("date"), "month")
    base = s.select("sqlized_tenant_id", "award_id", "raw_sha256", "update_ts", month.alias("month"))
    counts = base.groupBy("sqlized_tenant_id", "month").agg(
        F.countDistinct("raw_sha256").alias("versions"), F.countDistinct("award_id").alias("awards")
    )
    first_ts = base.groupBy("award_id").agg(F.min("update_ts").alias("_first"))
    firsts = (
        base.join(first_ts, "award_id")
        .filter(F.col("update_ts") == F.col("_first"))
        .select("sqlized_tenant_id", "month", "award_id")
        .distinct()
        .groupBy("sqlized_tenant_id", "month")
        .agg(F.count(F.lit(1)).alias("new_awards"))
    )
    return counts.join(firsts, ["sqlized_tenant_id", "month"], "left").select(
        "sqlized_tenant_id", "month", "versions", "awards", F.coalesce("new_awards", F.lit(0)).alias("new_awards")
    )


# ---- fields and catalog -------------------------------------------------------------------


def form_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Definition and answer of every form element of every document version."""
    return Inputs(spark, data_dir).elements.select(
        "raw_sha256", "tenant_id", "award_id", "element_index", "id", "data_type", "cayuse_type", "comment",
        "multiple_values", "answer",
    )


def field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct field definition with the newest update time carrying it."""
    return Inputs(spark, data_dir).history


def stg_form_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current definition of every field each tenant has used."""
    return Inputs(spark, data_dir).definitions


def latest_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest definition per column name, with how many competed for it."""
    return fields.latest_definition(Inputs(spark, data_dir).history)


def normalize_field_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct string field id with its column name."""
    e = Inputs(spark, data_dir).elements
    return e.filter("id_is_string").select("id").distinct().select("id", normalize_field_id("id").alias("sqlized_id"))


def field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved column type of every current field."""
    t = fields.with_types(Inputs(spark, data_dir).definitions)
    return t.select("sqlized_tenant_id", "sqlized_id", "data_type", "resolved_type")


def bridge_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge flag of every current field and the rule that made it one."""
    t = fields.with_types(Inputs(spark, data_dir).definitions)
    return t.select("sqlized_tenant_id", "sqlized_id", "is_bridge", F.col("bridge_reason").alias("reason"))


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling job's field catalog."""
    return Inputs(spark, data_dir).catalog


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog against deployed intermediate columns."""
    inp = Inputs(spark, data_dir)
    return fields.schema_drift(inp.catalog, inp.deployed_columns)


def new_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants with fields and no deployed analytics schema."""
    inp = Inputs(spark, data_dir)
    return fields.new_tenants(inp.catalog, inp.deployed_schemas)


def header_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields whose header changed over time, headers ordered by when they were last used."""
    inp = Inputs(spark, data_dir)
    per = (
        inp.history.filter(F.col("comment").isNotNull())
        .groupBy("sqlized_tenant_id", "sqlized_id", "comment")
        .agg(F.max("max_timestamp").alias("_ts"))
    )
    g = per.groupBy("sqlized_tenant_id", "sqlized_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_ts"), F.col("comment")))).alias("_h")
    )
    g = g.filter(F.size("_h") > 1).withColumn("headers", F.transform("_h", lambda x: x["comment"]))
    cur = inp.definitions.select("sqlized_tenant_id", "sqlized_id", F.col("comment").alias("current_header"))
    return g.join(cur, ["sqlized_tenant_id", "sqlized_id"]).select("sqlized_tenant_id", "sqlized_id", "headers", "current_header")


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field ids that collide as column names within a tenant."""
    h = Inputs(spark, data_dir).history.select("sqlized_tenant_id", "id", "sqlized_id").distinct()
    g = h.groupBy("sqlized_tenant_id", F.upper("sqlized_id").alias("column_upper")).agg(
        F.sort_array(F.collect_set("id")).alias("raw_ids"),
        F.countDistinct("sqlized_id").alias("_names"),
        F.countDistinct("id").alias("_ids"),
    )
    common = [c.upper() for c in AWARD.common_names]
    kind = (
        F.when(F.col("column_upper").isin(*common), "common_column")
        .when(F.col("_names") > 1, "case_only")
        .when(F.col("_ids") > 1, "same_column")
    )
    return g.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "sqlized_tenant_id", "column_upper", "kind", "raw_ids"
    )


def tenant_schema_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants whose ids map to one analytics schema, exactly or ignoring case."""
    inp = Inputs(spark, data_dir)
    with_fields = inp.catalog.select("sqlized_tenant_id").distinct()
    t = H.stg_tenants(inp.staged).join(with_fields, "sqlized_tenant_id", "left_semi")
    g = t.groupBy(F.upper("tenant_schema").alias("tenant_schema")).agg(
        F.sort_array(F.collect_set("tenant_id")).alias("tenant_ids"),
        F.countDistinct("sqlized_tenant_id").alias("_ids"),
    )
    return g.filter(F.size("tenant_ids") > 1).select(
        "tenant_schema", "tenant_ids", F.when(F.col("_ids") > 1, "case_only").otherwise("same_id").alias("kind")
    )


def type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields whose type changed over time or differs from the deployed column type."""
    inp = Inputs(spark, data_dir)
    hist = fields.with_types(inp.history)
    types = hist.groupBy("sqlized_tenant_id", "sqlized_id").agg(F.sort_array(F.collect_set("resolved_type")).alias("types"))
    cat = inp.catalog.select(
        "sqlized_tenant_id", "sqlized_id", F.col("resolved_type").alias("current_type"),
        F.upper("tenant_schema").alias("_schema"), F.upper("sqlized_id").alias("_col"),
    )
    deployed = fields.schema_drift(inp.catalog, inp.deployed_columns).where("deployed_type IS NOT NULL").select(
        F.col("tenant_schema").alias("_schema"), F.col("column_name").alias("_col"), "deployed_type"
    )
    j = types.join(cat, ["sqlized_tenant_id", "sqlized_id"]).join(deployed.distinct(), ["_schema", "_col"], "left")
    # Tenants whose ids differ only in case share the listed columns; each field is compared by its own type.
    return j.filter((F.size("types") > 1) | (F.col("deployed_type") != F.col("current_type"))).select(
        "sqlized_tenant_id", "sqlized_id", "types", "current_type", "deployed_type"
    )


def comment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployed column comments that no longer match the current form headers."""
    inp = Inputs(spark, data_dir)
    cat = inp.catalog.select(
        F.upper("tenant_schema").alias("tenant_schema"), F.upper("sqlized_id").alias("_name"), F.col("comment").alias("current_comment")
    )
    targets = cat.select(
        "tenant_schema", "current_comment",
        F.explode(
            F.array(
                F.struct(F.lit(AWARD.inter_table.upper()).alias("table_name"), F.col("_name").alias("column_name")),
                F.struct(F.lit(AWARD.fact_table.upper()).alias("table_name"), F.col("_name").alias("column_name")),
                F.struct(
                    F.lit(AWARD.fact_table.upper()).alias("table_name"),
                    F.concat(F.col("_name"), F.lit("_GROUP_KEY")).alias("column_name"),
                ),
            )
        ).alias("_t"),
    ).select("tenant_schema", "current_comment", "_t.table_name", "_t.column_name")
    dep = inp.deployed_columns.select(
        F.col("table_schema").alias("tenant_schema"), "table_name", "column_name", F.col("comment").alias("deployed_comment")
    ).dropDuplicates(["tenant_schema", "table_name", "column_name"])
    j = dep.join(targets, ["tenant_schema", "table_name", "column_name"])
    return j.filter(~F.col("deployed_comment").eqNullSafe(F.col("current_comment"))).select(
        "tenant_schema", "table_name", "column_name", "deployed_comment", "current_comment"
    )


def field_usage_across_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column names tenants share, with their types and header counts."""
    c = Inputs(spark, data_dir).catalog
    return c.groupBy("sqlized_id").agg(
        F.countDistinct("sqlized_tenant_id").alias("tenants"),
        F.countDistinct(F.when(F.col("is_bridge"), F.col("sqlized_tenant_id"))).alias("bridge_tenants"),
        F.sort_array(F.collect_set("resolved_type")).alias("types"),
        F.countDistinct("comment").alias("headers"),
    )


def document_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON path in the documents with its value types and frequency."""
    s = Inputs(spark, data_dir).staged
    paths = json_paths(s.select("raw_sha256", "loaded_at", "source_file", "doc"))
    return paths


# ---- current awards and answers -----------------------------------------------------------


def _default_tenant(current: DataFrame) -> DataFrame:
    """The tenant with the most current awards that have elements (ties: least id), as one row."""
    counts = current.filter(F.col("element_count") > 0).groupBy("sqlized_tenant_id").count()
    return counts.orderBy(F.col("count").desc(), "sqlized_tenant_id").limit(1).select("sqlized_tenant_id")


def _tenant_filter(current: DataFrame, tenant: str | None) -> DataFrame:
    if tenant is not None:
        return current.filter(F.col("sqlized_tenant_id") == F.lit(tenant))
    return current.join(F.broadcast(_default_tenant(current)), "sqlized_tenant_id", "left_semi")


def tenant_slice(spark: SparkSession, data_dir: str, tenant: str | None = None) -> DataFrame:
    """Current awards of one normalised tenant, the filter applied after the version choice.

    Without ``tenant`` the tenant with the most current awards is used.
    """
    cur = _tenant_filter(Inputs(spark, data_dir).current, tenant)
    return cur.select(
        "award_id", "tenant_id", "version", "update_ts", F.coalesce(F.col("element_count") > 0, F.lit(False)).alias("has_elements")
    )


def tenant_current_awards(spark: SparkSession, data_dir: str, tenant: str | None = None) -> DataFrame:
    """One tenant's current awards with its custom fields as typed values, in long form."""
    inp = Inputs(spark, data_dir)
    cur = _tenant_filter(inp.current, tenant).filter(F.col("element_count") > 0)
    common = common_long(cur)
    typed = answers.typed_answers(answers.flatten_answers(cur), inp.catalog).filter(F.col("value_json").isNotNull())
    dyn = typed.select("award_id", F.lower("column_name").alias("column_name"), "value_json")
    return common.unionByName(dyn)


def flatten_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per form element of each award's winning version."""
    return Inputs(spark, data_dir).flat.select("sqlized_tenant_id", "award_id", "element_index", "form_id", "answer")


def pivot_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest raw answer per award and catalog field, before casting."""
    inp = Inputs(spark, data_dir)
    return answers.pivot_answers(inp.flat, inp.catalog)


def typed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current answer cast to its field's type, with a failure flag."""
    t = Inputs(spark, data_dir).typed
    return t.select("sqlized_tenant_id", "award_id", "column_name", "resolved_type", "value_json", "cast_failed")


def answer_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and field: awards whose answer does not fit the field's type."""
    t = Inputs(spark, data_dir).typed
    g = t.groupBy("sqlized_tenant_id", "column_name").agg(
        F.first("resolved_type").alias("resolved_type"),
        F.count(F.when(F.col("cast_failed"), 1)).alias("failed_awards"),
        F.count(F.when(F.col("answered"), 1)).alias("answered_awards"),
    )
    return g.filter(F.col("failed_awards") > 0)


def bridge_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge answers expanded to one row per distinct value."""
    b = answers.bridge_items(Inputs(spark, data_dir).typed)
    return b.select("sqlized_tenant_id", "award_id", "column_name", "item_text", "value_json")


def bridge_values_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge answers split the literal text way."""
    return answers.bridge_pieces(Inputs(spark, data_dir).typed)


def bridge_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current awards carry each bridge value."""
    b = answers.bridge_items(Inputs(spark, data_dir).typed)
    return b.groupBy("sqlized_tenant_id", "column_name", "item_text").agg(F.countDistinct("award_id").alias("awards"))


def group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keys per current award and bridge field, working and literal form."""
    inp = Inputs(spark, data_dir)
    return answers.group_keys(inp.current, inp.catalog, inp.typed)


def _current_ids(inp: Inputs) -> DataFrame:
    """Ids (and their column names) present in each tenant's current awards with elements."""
    return inp.flat.filter(F.col("form_id").isNotNull()).select(
        "sqlized_tenant_id", "award_id", "form_id", normalize_field_id("form_id").alias("sqlized_id"), "answer"
    )


def retired_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog fields no current award of the tenant uses any more."""
    inp = Inputs(spark, data_dir)
    used = _current_ids(inp).select("sqlized_tenant_id", "sqlized_id").distinct()
    return inp.catalog.join(used, ["sqlized_tenant_id", "sqlized_id"], "left_anti").select(
        "sqlized_tenant_id", "sqlized_id", "id", F.col("max_timestamp").alias("last_seen")
    )


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each catalog field is answered among the tenant's current awards."""
    inp = Inputs(spark, data_dir)
    awards = inp.current.filter(F.col("element_count") > 0).groupBy("sqlized_tenant_id").agg(
        F.count(F.lit(1)).alias("current_awards")
    )
    answered = (
        answers.match_catalog(inp.flat, inp.catalog)
        .filter(F.col("answer").isNotNull() & ~F.is_variant_null("answer"))
        .groupBy("sqlized_tenant_id", F.col("column_name").alias("sqlized_id"))
        .agg(F.countDistinct("award_id").alias("answered"))
    )
    c = inp.catalog.select("sqlized_tenant_id", "sqlized_id")
    j = c.join(awards, "sqlized_tenant_id", "left").join(answered, ["sqlized_tenant_id", "sqlized_id"], "left")
    cur = F.coalesce("current_awards", F.lit(0))
    ans = F.coalesce("answered", F.lit(0))
    return j.select(
        "sqlized_tenant_id",
        "sqlized_id",
        cur.cast("bigint").alias("current_awards"),
        ans.cast("bigint").alias("answered"),
        F.when(cur > 0, ans / cur).alias("fill_rate"),
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tenant's dynamic columns with raw id, type, bridge flag, header and lifetime."""
    inp = Inputs(spark, data_dir)
    seen = (
        inp.elements.filter("id_is_string")
        .select("sqlized_tenant_id", normalize_field_id("id").alias("column_name"), "raw_sha256", "update_ts")
        .groupBy("sqlized_tenant_id", "column_name")
        .agg(F.min("update_ts").alias("first_seen"), F.countDistinct("raw_sha256").alias("versions"))
    )
    c = inp.catalog.select(
        "sqlized_tenant_id",
        F.col("sqlized_id").alias("column_name"),
        F.col("id").alias("raw_id"),
        "resolved_type",
        "is_bridge",
        "comment",
        F.col("max_timestamp").alias("last_seen"),
    )
    return c.join(seen, ["sqlized_tenant_id", "column_name"], "left").select(
        "sqlized_tenant_id", "column_name", "raw_id", "resolved_type", "is_bridge", "comment", "first_seen", "last_seen",
        F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
    )


def field_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distinct values and extremes of each field's typed current values."""
    t = Inputs(spark, data_dir).typed.filter(F.col("value_json").isNotNull())
    order = F.struct("k_decimal", "k_date", "k_boolean", "k_timestamp", "value_json")
    canon = F.to_json(F.parse_json("value_json"))
    return t.groupBy("sqlized_tenant_id", "column_name").agg(
        F.first("resolved_type").alias("resolved_type"),
        F.count(F.lit(1)).alias("value_count"),
        F.countDistinct(canon).alias("distinct_values"),
        F.min_by("value_json", order).alias("min_json"),
        F.max_by("value_json", order).alias("max_json"),
    )


# ---- version history ------------------------------------------------------------------------


def array_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field ids gained and lost between consecutive versions of each award."""
    return history_ops.field_set_changes(Inputs(spark, data_dir).staged)


def answer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field whose answer changed from one version of an award to the next."""
    return history_ops.answer_changes(Inputs(spark, data_dir).staged)


def award_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per award version with its validity interval and current flag."""
    return history_ops.header_history(Inputs(spark, data_dir).staged).drop("sqlized_tenant_id")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between consecutive versions, counted per tenant."""
    return history_ops.status_transitions(Inputs(spark, data_dir).staged)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions loaded after a newer version of the same award was already loaded."""
    return history_ops.late_arrivals(Inputs(spark, data_dir).staged)


# ---- approximate summaries ------------------------------------------------------------------


def approx_distinct_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct awards per tenant and month of update time."""
    s = Inputs(spark, data_dir).staged.withColumn("month", F.trunc(F.col("update_ts").cast("date"), "month"))
    return approx_ops.distinct_per_group(s, ["sqlized_tenant_id", "month"], "award_id", "awards_approx")


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct current values per tenant and field."""
    t = Inputs(spark, data_dir).typed.filter(F.col("value_json").isNotNull())
    t = t.withColumn("_canon", F.to_json(F.parse_json("value_json")))
    return approx_ops.distinct_per_group(t, ["sqlized_tenant_id", "column_name"], "_canon", "distinct_approx")


def approx_version_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of versions per award, per tenant of the award's winner."""
    inp = Inputs(spark, data_dir)
    per_award = inp.staged.groupBy("award_id").agg(F.countDistinct("raw_sha256").alias("v"))
    owner = inp.current.select("award_id", "sqlized_tenant_id")
    j = per_award.join(owner, "award_id")
    return approx_ops.quantiles_per_group(j, ["sqlized_tenant_id"], "v", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_top_bridge_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent values of each bridge field per tenant (at least 5 % of the field's values)."""
    b = answers.bridge_items(Inputs(spark, data_dir).typed)
    return approx_ops.frequent_items(b, ["sqlized_tenant_id", "column_name"], "item_text")


# ---- learning from the catalog ----------------------------------------------------------------


def suggest_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """A column type for each field with an unmapped form type, from how its answers look."""
    inp = Inputs(spark, data_dir)
    cat = fields.with_types(inp.definitions)
    return matching.suggest_types(cat, matching.answer_profiles(inp.elements))


def match_fields_across_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of different tenants that share a normalised header or id, grouped."""
    return matching.match_fields(Inputs(spark, data_dir).catalog)


def map_partner_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form fields of all institutions mapped to the shared model, learned from those that staff have mapped."""
    own = Inputs(spark, data_dir)
    partners = Inputs(spark, data_dir, landing=L.read_landing(spark, f"{data_dir}/partner_raw.parquet"))
    features = mapping.field_features(own.elements.unionByName(partners.elements))
    return mapping.map_fields(stored(features, "field-features"), spark.read.parquet(f"{data_dir}/field_mappings.parquet"))
