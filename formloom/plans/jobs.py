"""Modelling runs as reports: each function runs the job into a fresh workspace folder under
the session's shared root and returns what it wrote, or what it planned, as a DataFrame.

``(spark, data_dir)`` reads ``award_raw`` and the deployment listings from ``data_dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import AWARD, ProductSpec
from ..operators import versions
from ..operators.wide import FieldColumn, bridge_rows, fact_projection, long_form, merge_source
from ..sources.landing import parse_documents
from ..sources.warehouse import REPLACE_STEPS, RunInterrupted, Warehouse
from ..session import new_workspace
from .incremental import LandingLoader
from .inputs import Inputs
from .migration import migrate_types
from .model import LAST_FOLDERS, ModelJob, RunResult, manifest, tables_long, type_name
from .replay import replay_months

DEFAULT_CUTOFF = "2026-01-01T00:00:00Z"


def _job(
    spark: SparkSession, inp: Inputs, root: str | None = None, stop_after: int | None = None, workers: int = 8, **options: bool
) -> ModelJob:
    wh = Warehouse(spark, root or new_workspace(spark, "model"), stop_after=stop_after)
    return ModelJob(spark, wh, inp.deployed_schemas, inp.deployed_columns, workers=workers, **options)


def first_run(spark: SparkSession, data_dir: str) -> RunResult:
    inp = Inputs(spark, data_dir)
    return _job(spark, inp).run(inp.landing, "run-1")


def two_runs(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> tuple[RunResult, RunResult, Inputs]:
    """Run 1 over rows loaded before ``cutoff``, then run 2 over all rows on the same tables."""
    inp = Inputs(spark, data_dir)
    job = _job(spark, inp)
    early = inp.landing.filter(F.col("loaded_at") < F.to_timestamp(F.lit(cutoff)))
    r1 = job.run(early, "run-1")
    r2 = job.run(inp.landing, "run-2")
    return r1, r2, inp


# ---- outputs of one run --------------------------------------------------------------------


def dynamic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """First full run: every tenant's tables; returns the manifest of written tables."""
    return manifest(first_run(spark, data_dir).warehouse)


def upsert_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run's intermediate tables in long form."""
    return tables_long(first_run(spark, data_dir).warehouse, AWARD.inter_table)


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run's fact tables in long form."""
    return tables_long(first_run(spark, data_dir).warehouse, AWARD.fact_table)


def bridge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run's bridge tables, one row per award and value, with their keys."""
    wh = first_run(spark, data_dir).warehouse
    return bridge_tables_long(wh)


def bridge_tables_long(wh: Warehouse) -> DataFrame:
    parts = []
    prefix = f"brdg_{AWARD.name}_"
    for schema, table in wh.tables():
        if schema.startswith("_") or not table.startswith(prefix):
            continue
        df = wh.read(schema, table)
        gk, val, key = df.columns[0], df.columns[1], df.columns[2]
        fact = wh.read(schema, AWARD.fact_table)
        if fact is None or gk not in fact.columns:
            continue
        f = fact.select(F.col(gk).alias("_gk"), F.col(AWARD.id_column).alias("award_id"))
        j = df.join(f, df[gk] == f["_gk"], "left")
        parts.append(
            j.select(
                F.lit(schema).alias("tenant_schema"),
                F.lit(table).alias("table_name"),
                "award_id",
                F.col(gk).alias("group_key"),
                F.col(val).alias("value_json"),
                F.col(key).alias("row_key"),
            )
        )
    if not parts:
        return wh.spark.createDataFrame(
            [], "tenant_schema string, table_name string, award_id string, group_key string, value_json string, row_key string"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments stored on the dynamic columns of every table the first run wrote."""
    res = first_run(spark, data_dir)
    wh = res.warehouse
    rows = []
    for p in res.plans:
        if not p.accepted:
            continue
        catalog = {c.name for c in p.catalog_columns}
        bridges = {f"{c.name}_group_key" for c in p.bridges}
        for schema, table in wh.tables():
            if schema != p.schema:
                continue
            df = wh.read(schema, table)
            for f in df.schema.fields:
                dynamic = f.name in catalog if table != AWARD.fact_table else (f.name in catalog or f.name in bridges)
                if table.startswith(f"brdg_{AWARD.name}_"):
                    dynamic = f.name.endswith("_group_key")
                if dynamic:
                    rows.append((schema, table, f.name.lower(), f.metadata.get("comment")))
    return spark.createDataFrame(rows, "tenant_schema string, table_name string, column_name string, comment string")


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and duplicate primary keys and orphan bridge rows in the written star schemas."""
    wh = first_run(spark, data_dir).warehouse
    return audit_keys(wh)


def audit_keys(wh: Warehouse, spec: ProductSpec = AWARD) -> DataFrame:
    """Violations of every table's keys: NULL and repeated primary keys, and bridge rows without a fact row.

    One scan reads all bridge tables and takes each row's keys from its own table's columns, so the
    plan does not grow with their number.
    """
    checks, bridges, keyed = [], [], []
    for schema, table in wh.tables():
        is_fact, is_bridge = table == spec.fact_table, table.startswith(f"brdg_{spec.name}_")
        if schema.startswith("_") or not (is_fact or is_bridge):
            continue
        df = wh.read(schema, table)
        checks += [(schema, table, "pk_null"), (schema, table, "pk_duplicate")]
        if is_fact:
            groups = F.array(*[F.col(c) for c in df.columns if c.endswith("_group_key")]).cast("array<string>")
            named = [F.lit(schema).alias("tenant_schema"), F.lit(table).alias("table_name")]
            keyed.append(df.select(*named, F.col(spec.key_column).alias("key"), groups.alias("groups")))
        else:
            checks.append((schema, table, "fk_orphan"))
            folder = f"{wh.table_dir(schema, table)}/{wh.version(schema, table)}"
            bridges.append((schema, table, folder, df.columns[2].lower(), df.columns[0].lower()))
    if bridges:
        keyed.append(_bridge_keys(wh.spark, bridges))
    empty = wh.spark.range(0).selectExpr(*[f"cast(null as string) as {c}" for c in ("tenant_schema", "table_name", "key")], "array('') as groups")
    rows = reduce(DataFrame.unionByName, keyed, empty)
    counted = rows.groupBy("tenant_schema", "table_name", "key").count()
    stacked = rows.select("tenant_schema", "table_name", F.explode("groups").alias("key"))
    in_fact = F.col("table_name") == spec.fact_table
    orphans = stacked.where(~in_fact).join(stacked.where(in_fact).select("tenant_schema", "key"), ["tenant_schema", "key"], "left_anti")
    found = (
        counted.select(
            "tenant_schema",
            "table_name",
            F.when(F.col("key").isNull(), "pk_null").otherwise("pk_duplicate").alias("check_name"),
            F.when(F.col("key").isNull(), F.col("count")).otherwise(F.col("count") - 1).alias("n"),
        )
        .unionByName(orphans.select("tenant_schema", "table_name", F.lit("fk_orphan").alias("check_name"), F.lit(1).cast("bigint").alias("n")))
        .groupBy("tenant_schema", "table_name", "check_name")
        .agg(F.sum("n").alias("n"))
    )
    listed = wh.spark.createDataFrame(checks, "tenant_schema string, table_name string, check_name string")
    return listed.join(found, listed.columns, "left").select(*listed.columns, F.coalesce("n", F.lit(0)).cast("bigint").alias("violations"))


def _bridge_keys(spark: SparkSession, bridges: list[tuple[str, str, str, str, str]]) -> DataFrame:
    """Row key and group key of every row of the tables (schema, table, folder, key column, group-key column)."""
    tables = spark.createDataFrame(bridges, "tenant_schema string, table_name string, _folder string, _key string, _group string")
    tables = tables.withColumn("_path", F.regexp_extract("_folder", LAST_FOLDERS + "$", 1))
    key_names, group_names = ({b[i] for b in bridges} for i in (3, 4))
    columns = ", ".join(f"`{c}` string" for c in sorted(key_names | group_names))
    files = spark.read.schema(columns).parquet(*[b[2] for b in bridges])
    files = files.withColumn("_path", F.regexp_extract("_metadata.file_path", LAST_FOLDERS + "/[^/]+$", 1))

    def named_in(column: str, names: set[str]) -> Column:
        return F.coalesce(*[F.when(F.col(column) == n, F.col(f"`{n}`")) for n in sorted(names)])

    return files.join(F.broadcast(tables), "_path").select(
        "tenant_schema", "table_name", named_in("_key", key_names).alias("key"), F.array(named_in("_group", group_names)).alias("groups")
    )


# ---- plans of one run ------------------------------------------------------------------------


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tenant counts of a first run: fields, bridges, columns added, new schema, accepted."""
    return first_run(spark, data_dir).warehouse.read(AWARD.reports, "run_summary")


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns each accepted tenant's intermediate table gains, with type, comment and position."""
    res = first_run(spark, data_dir)
    rows = []
    for p in res.plans:
        if not p.accepted:
            continue
        for i, c in enumerate(p.new_columns):
            rows.append((p.schema, c.name, c.type, c.comment, p.existing_count + i + 1))
    return spark.createDataFrame(rows, "tenant_schema string, column_name string, data_type string, comment string, position int")


def tenant_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenant schemas and base tables that had to be created, checked separately."""
    res = first_run(spark, data_dir)
    rows = [
        (p.schema, p.sqlized_tenant_id, p.create_schema, p.create_table)
        for p in res.plans
        if p.accepted and (p.create_schema or p.create_table)
    ]
    return spark.createDataFrame(rows, "tenant_schema string, sqlized_tenant_id string, create_schema boolean, create_table boolean")


def run_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a first run would reject or store as NULL, checked before any table is written."""
    inp = Inputs(spark, data_dir)
    job = _job(spark, inp)
    job.prepare(parse_documents(inp.landing), "check-1")
    return job.wh.read(AWARD.reports, "preflight")


def dynamic_model_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact tables of a run that keeps awards with empty forms and hashes group keys from values."""
    inp = Inputs(spark, data_dir)
    job = _job(spark, inp, empty_forms=True, keys_from_values=True)
    job.run(inp.landing, "run-1")
    return tables_long(job.wh, AWARD.fact_table)


# ---- several runs ----------------------------------------------------------------------------


def dynamic_model_rerun(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every intermediate table after an incremental second run, in long form."""
    _, r2, _ = two_runs(spark, data_dir, cutoff)
    return tables_long(r2.warehouse, AWARD.inter_table)


def _merge_sides(spark: SparkSession, data_dir: str, cutoff: str):
    inp = Inputs(spark, data_dir)
    job = _job(spark, inp)
    early = inp.landing.filter(F.col("loaded_at") < F.to_timestamp(F.lit(cutoff)))
    job.run(early, "run-1")
    targets = []
    for schema, table in job.wh.tables():
        if not schema.startswith("_") and table == AWARD.inter_table:
            targets.append(job.wh.read(schema, table).select(F.lit(schema).alias("tenant_schema"), "award_id"))
    target = targets[0]
    for t in targets[1:]:
        target = target.unionByName(t)
    # Run 2's merge sources: the current awards with elements of every tenant accepted in run 2.
    staged = versions.stage(parse_documents(inp.landing))
    current = versions.current_awards(staged)
    plans = job.plan_all(staged, "run-2-plan", {})
    accepted = spark.createDataFrame([(p.sqlized_tenant_id, p.schema) for p in plans if p.accepted], "sqlized_tenant_id string, tenant_schema string")
    source = current.filter(F.col("element_count") > 0).join(accepted, "sqlized_tenant_id").select("tenant_schema", "award_id")
    return target, source, current, plans


def merge_plan(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Insert, update or keep for each award of an incremental second run."""
    target, source, _, _ = _merge_sides(spark, data_dir, cutoff)
    t = target.withColumn("_t", F.lit(True))
    s = source.withColumn("_s", F.lit(True))
    j = t.join(s, ["tenant_schema", "award_id"], "full_outer")
    return j.select(
        "tenant_schema",
        "award_id",
        F.when(F.col("_t") & F.col("_s"), "update").when(F.col("_s"), "insert").otherwise("keep").alias("action"),
    )


def retained_awards(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Rows a second run keeps without a current source, and why."""
    target, source, current, plans = _merge_sides(spark, data_dir, cutoff)
    keep = target.join(source, ["tenant_schema", "award_id"], "left_anti")
    rejected = spark.createDataFrame([(p.schema, True) for p in plans if not p.accepted], "tenant_schema string, _rejected boolean")
    win = current.select(
        "award_id",
        F.concat(F.lit("analytics_"), F.lower("sqlized_tenant_id")).alias("_winner_schema"),
        F.coalesce(F.col("element_count") > 0, F.lit(False)).alias("_has_elements"),
    )
    j = keep.join(rejected, "tenant_schema", "left").join(win, "award_id", "left")
    reason = (
        F.when(F.col("_rejected"), "rejected_tenant")
        .when(F.col("_winner_schema").isNotNull() & (F.col("_winner_schema") != F.col("tenant_schema")), "moved")
        .when(F.col("_winner_schema").isNotNull() & ~F.col("_has_elements"), "empty_latest")
        .otherwise("absent")
    )
    return j.select("tenant_schema", "award_id", reason.alias("reason"))


def dynamic_model_restart(spark: SparkSession, data_dir: str, stop_after: int | None = None) -> DataFrame:
    """A run stopped part-way and started again; returns the manifest after the restart.

    ``stop_after`` counts the steps of a run that writes one table at a time.  Without it, a run with
    parallel writes stops half-way through the tenants' tables, amid several replacements.
    """
    inp = Inputs(spark, data_dir)
    root = new_workspace(spark, "restart")
    workers = 1
    if stop_after is None:
        _, plans = _job(spark, inp, root=root).prepare(parse_documents(inp.landing), "run-1")
        tables = sum(2 + len(p.bridges) for p in plans if p.accepted)
        stop_after, workers = tables * REPLACE_STEPS // 2, 8
    try:
        _job(spark, inp, root=root, stop_after=stop_after, workers=workers).run(inp.landing, "run-1")
    except RunInterrupted:
        pass
    res = _job(spark, inp, root=root).run(inp.landing, "run-1")
    return manifest(res.warehouse)


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intermediate tables that one run per calendar month of load time leaves."""
    inp = Inputs(spark, data_dir)
    job = _job(spark, inp)
    replay_months(job, inp.landing)
    return tables_long(job.wh, AWARD.inter_table)


def rebuild_tenant(spark: SparkSession, data_dir: str, tenant: str | None = None) -> DataFrame:
    """One tenant's intermediate table rebuilt from scratch, then fact and bridges republished."""
    inp = Inputs(spark, data_dir)
    job = _job(spark, inp)
    res = job.run(inp.landing, "run-1")
    accepted = [p for p in res.plans if p.accepted]
    if tenant is None:
        p = max(accepted, key=lambda q: (q.field_count, q.sqlized_tenant_id))
    else:
        p = next(q for q in accepted if q.sqlized_tenant_id == tenant)
    current = job.wh.read(AWARD.staging, "current").filter(F.col("sqlized_tenant_id") == F.lit(p.sqlized_tenant_id))
    rows = job.catalog(job.wh.read(AWARD.staging, "documents")).filter(
        F.col("sqlized_tenant_id") == F.lit(p.sqlized_tenant_id)
    ).collect()
    fresh = [
        FieldColumn(r["sqlized_id"], r["id"], r["resolved_type"], r["comment"], bool(r["is_bridge"]))
        for r in sorted(rows, key=lambda r: (r["sqlized_id"].lower(), r["sqlized_id"]))
    ]
    src = merge_source(current, fresh)
    job.wh.replace(src, p.schema, AWARD.inter_table, "rebuild")
    inter = job.wh.read(p.schema, AWARD.inter_table)
    job.wh.replace(fact_projection(inter, fresh), p.schema, AWARD.fact_table, "rebuild")
    for b in [c for c in fresh if c.is_bridge]:
        job.wh.replace(bridge_rows(inter, b).drop("_award_id"), p.schema, AWARD.bridge_table(b.name), "rebuild")
    types = {f.name: type_name(f.dataType) for f in inter.schema.fields}
    return long_form(inter, types).select(F.lit(p.schema).alias("tenant_schema"), "*")


# ---- written staging and history tables ----------------------------------------------------------


def stage_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landing table once: typed valid versions partitioned by tenant, plus quarantine."""
    inp = Inputs(spark, data_dir)
    job = _job(spark, inp)
    staged, _ = job.stage(parse_documents(inp.landing), "stage-1")
    return staged.select(*versions.STAGED_COLUMNS)


def _loaded(spark: SparkSession, data_dir: str) -> LandingLoader:
    """A loader that has taken all files of the landing table."""
    loader = LandingLoader(spark, Warehouse(spark, new_workspace(spark, "landing")))
    loader.load(Inputs(spark, data_dir).landing)
    return loader


def version_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of distinct document versions, partitioned by tenant; return it."""
    return _loaded(spark, data_dir).history()


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing file once; returns the ledger of what each file changed."""
    return _loaded(spark, data_dir).ledger()


def migrate_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move columns left by monthly runs to their fields' current types; returns all values before and after."""
    inp = Inputs(spark, data_dir)
    job = _job(spark, inp)
    replay_months(job, inp.landing)
    return migrate_types(job, "migrate-1")
