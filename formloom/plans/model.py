"""The dynamic modelling job: every tenant's intermediate, fact and bridge tables.

One run:

1. Parse the landing rows once and stage the winning version of every award, partitioned by
   normalised tenant (one window pass over all versions, written once).
2. Discover the field catalog from all versions (one aggregation) and store it, one row per
   tenant field.
3. Plan one tenant after another on the driver: reject tenants whose names cannot be used, lay out the
   columns (existing columns keep their deployed type; new ones are appended in name order).
4. For each accepted tenant whose input changed, from a bounded thread pool: build the merge
   source with a row-local pivot, upsert it into the stored intermediate table, then
   republish the fact table and one bridge table per bridge field from the new intermediate.

Tables are replaced through :class:`~formloom.sources.warehouse.Warehouse`, so a run stopped at
any point can be started again with the same run id and ends with the same tables.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import AWARD, DEPLOYED_TYPE_MAP, ProductSpec
from ..functions.casts import spark_type
from ..operators import answers, fields, versions
from ..operators.wide import FieldColumn, bridge_rows, fact_projection, listed_values, merge_source, typed_arrays, upsert
from ..sources import landing as L
from ..sources.warehouse import RunInterrupted, Warehouse

_SPARK_TYPE_NAMES = {
    T.StringType: "string",
    T.BooleanType: "boolean",
    T.DateType: "date",
    T.VariantType: "variant",
    T.TimestampNTZType: "timestamp_ntz",
}


def type_name(dt: T.DataType) -> str:
    if isinstance(dt, T.DecimalType):
        return "decimal(38,0)"
    for cls, name in _SPARK_TYPE_NAMES.items():
        if isinstance(dt, cls):
            return name
    return dt.simpleString()


@dataclass
class TenantPlan:
    """What one run does for one normalised tenant."""

    sqlized_tenant_id: str
    schema: str
    problems: list[tuple[str, str | None]] = field(default_factory=list)  # see rejections()
    columns: list[FieldColumn] = field(default_factory=list)  # every stored dynamic column, in order
    new_columns: list[FieldColumn] = field(default_factory=list)
    existing_count: int = 15
    create_schema: bool = False
    create_table: bool = False
    field_count: int = 0
    bridge_field_count: int = 0
    fingerprint: str = ""

    @property
    def accepted(self) -> bool:
        return not self.problems

    @property
    def catalog_columns(self) -> list[FieldColumn]:
        return [c for c in self.columns if c.raw_id is not None]

    @property
    def bridges(self) -> list[FieldColumn]:
        return [c for c in self.catalog_columns if c.is_bridge]


def rejections(
    schema_upper: str, names: Iterable[str], common_upper: set[str], schema_shared: bool
) -> list[tuple[str, str | None]]:
    """Why a tenant's tables cannot be built: (problem, field concerned), empty for a usable tenant."""
    found: list[tuple[str, str | None]] = []
    if not schema_upper.replace("_", "a").isalnum() or not schema_upper.isascii():
        found.append(("schema_name", None))
    if schema_shared:
        found.append(("schema_clash", None))
    names = list(names)
    spellings = Counter(n.upper() for n in names)
    found += [("common_column", n) for n in names if n.upper() in common_upper]
    found += [("case_clash", n) for n in names if spellings[n.upper()] > 1]
    return found


@dataclass
class RunResult:
    run_id: str
    plans: list[TenantPlan]
    processed: list[str]
    job: ModelJob

    @property
    def warehouse(self) -> Warehouse:
        return self.job.wh


class ModelJob:
    """Builds and refreshes every tenant's star schema in one warehouse folder.

    ``spec`` names the document family; several may share a warehouse and its tenant schemas.
    ``empty_forms`` also stores awards whose latest version has no form elements.
    ``keys_from_values`` hashes the group keys of fact tables from values instead of field names.
    ``strict`` leaves a tenant's tables as they are when one of its answers does not fit its column;
    otherwise such an answer is stored as NULL.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: Warehouse,
        deployed_schemas: DataFrame,
        deployed_columns: DataFrame,
        spec: ProductSpec = AWARD,
        workers: int = 8,
        empty_forms: bool = False,
        keys_from_values: bool = False,
        strict: bool = False,
    ):
        self.spark = spark
        self.wh = warehouse
        self.deployed_schemas = deployed_schemas
        self.deployed_columns = deployed_columns
        self.spec = spec
        self.workers = workers
        self.empty_forms = empty_forms
        self.keys_from_values = keys_from_values
        self.strict = strict

    # ---- staging ------------------------------------------------------------------------
    def stage(self, parsed: DataFrame, run_id: str) -> tuple[DataFrame, DataFrame]:
        """Stage valid versions and the current version of each award; quarantine bad rows."""
        staged = self.stage_documents(parsed, run_id)
        current = versions.current_awards(staged)
        self.wh.replace(current, self.spec.staging, "current", run_id, partition_by=["sqlized_tenant_id"])
        return staged, self.wh.read(self.spec.staging, "current")

    def stage_documents(self, parsed: DataFrame, run_id: str) -> DataFrame:
        """Stage valid versions and quarantine bad rows."""
        # Both outputs come from one parse; the persisted rows are recomputed from the landing
        # files if an executor holding them is lost.
        parsed = parsed.persist()
        try:
            self.wh.replace(L.quarantine(parsed), self.spec.staging, "quarantine", run_id)
            staged = versions.stage(parsed, self.spec)
            self.wh.replace(staged, self.spec.staging, "documents", run_id, partition_by=["sqlized_tenant_id"])
        finally:
            parsed.unpersist()
        return self.wh.read(self.spec.staging, "documents")

    # ---- planning -----------------------------------------------------------------------
    def _existing(self, schema: str) -> list[tuple[str, str, str | None]] | None:
        """Stored columns (name, type, comment) of a tenant's intermediate table, or None."""
        df = self.wh.read(schema, self.spec.inter_table)
        if df is None:
            return None
        return [(f.name, type_name(f.dataType), f.metadata.get("comment")) for f in df.schema.fields]

    def plan(
        self, tenants: Iterable[str], catalog_rows: Iterable, deployed_inter: dict, deployed_schema_names: set, fingerprints: dict
    ) -> list[TenantPlan]:
        """One plan per tenant; ``catalog_rows`` come sorted by tenant and are read one tenant at a time."""
        spec = self.spec
        common_upper = {c.upper() for c in spec.common_names}
        schema_upper = {t: f"ANALYTICS_{t.upper()}" for t in tenants}
        clash: dict[str, list[str]] = {}
        for t, s in schema_upper.items():
            clash.setdefault(s.upper(), []).append(t)
        plans = []
        for t, fields_of_tenant in groupby(catalog_rows, key=lambda r: r["sqlized_tenant_id"]):
            rows = sorted(fields_of_tenant, key=lambda r: (r["sqlized_id"].lower(), r["sqlized_id"]))
            schema = f"analytics_{t.lower()}"
            su = schema_upper[t]
            problems = rejections(su, [r["sqlized_id"] for r in rows], common_upper, len(clash[su.upper()]) > 1)
            p = TenantPlan(
                sqlized_tenant_id=t,
                schema=schema,
                problems=problems,
                field_count=len(rows),
                bridge_field_count=sum(1 for r in rows if r["is_bridge"]),
                fingerprint=fingerprints.get(t, ""),
            )
            stored = None if problems else self._existing(schema)
            if stored is not None:
                existing = [(n, ty, c) for n, ty, c in stored if n.upper() not in common_upper]
                p.create_table = False
                seen = set(common_upper)
            else:
                dep = deployed_inter.get(su, [])
                existing = [
                    (d["column_name"], DEPLOYED_TYPE_MAP.get(d["data_type"], d["data_type"]), d["comment"])
                    for d in dep
                    if d["column_name"].upper() not in common_upper
                ]
                p.create_table = len(dep) == 0
                seen = {d["column_name"].upper() for d in dep} & common_upper
            p.create_schema = su not in deployed_schema_names and stored is None
            p.existing_count = len(common_upper) + len(existing)
            cat = {r["sqlized_id"].upper(): r for r in rows}
            cols: list[FieldColumn] = []
            for name, ty, comment in existing:
                r = cat.get(name.upper())
                if r is not None:
                    cols.append(FieldColumn(name, r["id"], spark_type(ty), r["comment"], bool(r["is_bridge"]), r["sqlized_id"]))
                    seen.add(name.upper())
                else:
                    cols.append(FieldColumn(name, None, spark_type(ty), comment, False))
            new = [
                FieldColumn(r["sqlized_id"], r["id"], r["resolved_type"], r["comment"], bool(r["is_bridge"]), r["sqlized_id"])
                for r in rows
                if r["sqlized_id"].upper() not in seen
            ]
            p.columns = cols + new
            p.new_columns = new
            plans.append(p)
        return plans

    def catalog(self, staged: DataFrame) -> DataFrame:
        history = fields.field_history(fields.form_elements(staged, self.spec))
        return fields.with_types(fields.current_definitions(history))

    def plan_all(self, staged: DataFrame, run_id: str, fingerprints: dict) -> list[TenantPlan]:
        """Store the catalog, then plan every tenant from it, fetching one partition at a time."""
        cat = self.catalog(staged).select("sqlized_tenant_id", "sqlized_id", "id", "cayuse_type", "comment", "resolved_type", "is_bridge")
        self.wh.replace(cat, self.spec.staging, "catalog", run_id)
        stored = self.wh.read(self.spec.staging, "catalog")
        tenants = [r[0] for r in stored.select("sqlized_tenant_id").distinct().collect()]
        rows = stored.orderBy("sqlized_tenant_id").toLocalIterator()
        return self.plan(tenants, rows, *self.deployed_state(), fingerprints)

    def deployed_state(self) -> tuple[dict, set]:
        inter = fields.deployed_inter_columns(self.deployed_columns, self.spec).orderBy("table_schema", "ordinal_position")
        dep: dict[str, list] = {}
        for r in inter.collect():
            dep.setdefault(r["table_schema"], []).append(r)
        names = {r["schema_name"] for r in self.deployed_schemas.select("schema_name").collect()}
        return dep, names

    # ---- one tenant ---------------------------------------------------------------------
    def process_tenant(self, p: TenantPlan, current: DataFrame, run_id: str) -> None:
        spec = self.spec
        if self.wh.written_by(p.schema, spec.inter_table, run_id):
            return
        cur = current.filter(F.col("sqlized_tenant_id") == F.lit(p.sqlized_tenant_id))
        source = merge_source(cur, p.catalog_columns, spec, self.empty_forms)
        target = self.wh.read(p.schema, spec.inter_table)
        merged = upsert(target, source, p.columns, spec)
        self.wh.replace(merged, p.schema, spec.inter_table, run_id)

    def each(self, tasks: list[tuple]) -> None:
        """Call every (function, *arguments) from the job's thread pool."""
        if self.workers <= 1:
            for fn, *args in tasks:
                fn(*args)
            return
        with ThreadPoolExecutor(max_workers=self.workers) as pool:
            try:
                for f in [pool.submit(fn, *args) for fn, *args in tasks]:
                    f.result()
            except RunInterrupted:
                pool.shutdown(cancel_futures=True)
                raise

    def publish_fact(self, p: TenantPlan, inter: DataFrame, run_id: str) -> None:
        if self.wh.written_by(p.schema, self.spec.fact_table, run_id):
            return
        fact = fact_projection(inter, p.columns, self.spec, self.keys_from_values)
        self.wh.replace(fact, p.schema, self.spec.fact_table, run_id)

    def publish_bridge(self, p: TenantPlan, inter: DataFrame, b: FieldColumn, run_id: str) -> None:
        if self.wh.written_by(p.schema, self.spec.bridge_table(b.name), run_id):
            return
        rows = bridge_rows(inter, b, self.spec).drop("_award_id")
        self.wh.replace(rows, p.schema, self.spec.bridge_table(b.name), run_id)

    def publish_all(self, plans: list[TenantPlan], run_id: str) -> None:
        """Rebuild tenants' fact and bridge tables from their intermediate tables, one task for each table."""
        tasks = []
        for p in plans:
            inter = self.wh.read(p.schema, self.spec.inter_table)
            tasks.append((self.publish_fact, p, inter, run_id))
            tasks.extend((self.publish_bridge, p, inter, b, run_id) for b in p.bridges)
        self.each(tasks)

    # ---- the run ------------------------------------------------------------------------
    def run(self, landing: DataFrame, run_id: str, only_changed: bool = True) -> RunResult:
        """One modelling run over ``landing``.

        ``only_changed`` skips tenants whose input rows and column layout match the previous
        run, so an unchanged rerun writes nothing.
        """
        return self.run_parsed(L.parse_documents(landing, self.spec), run_id, only_changed)

    def prepare(self, parsed: DataFrame, run_id: str) -> tuple[DataFrame, list[TenantPlan]]:
        """Stage the documents, plan every tenant and report all problems; no tenant table changes."""
        staged, current = self.stage(parsed, run_id)
        fp = (
            staged.groupBy("sqlized_tenant_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("raw_sha256").cast("decimal(38,0)")).alias("h"))
            .collect()
        )
        plans = self.plan_all(staged, run_id, {r["sqlized_tenant_id"]: f"{r['n']}:{r['h']}" for r in fp})
        self.wh.replace(run_summary_frame(self.spark, plans), self.spec.reports, "run_summary", run_id)
        self.wh.replace(self.problems(current, plans), self.spec.reports, "preflight", run_id)
        return current, plans

    def problems(self, current: DataFrame, plans: list[TenantPlan]) -> DataFrame:
        """Why tenants are rejected, and which columns of the others have answers that do not fit.

        One row per problem of a tenant and field; ``awards`` counts the awards with a misfit.
        """
        rejected = self.spark.createDataFrame(
            [(p.sqlized_tenant_id, *problem, None, None) for p in plans for problem in p.problems],
            "sqlized_tenant_id string, problem string, column_name string, target_type string, awards bigint",
        )
        targets = self.spark.createDataFrame(
            [(p.sqlized_tenant_id, c.raw_id, c.key_name, c.type, c.is_bridge) for p in plans if p.accepted for c in p.catalog_columns],
            "sqlized_tenant_id string, id string, sqlized_id string, resolved_type string, is_bridge boolean",
        )
        # Only the few answers that do not fit are grouped, not every answer of every award.
        cells = answers.typed_cells(answers.match_catalog(answers.flatten_answers(current, self.spec), targets)).where("failed")
        misfits = cells.select("sqlized_tenant_id", "award_id", "column_name", F.col("resolved_type").alias("target_type")).distinct()
        counted = misfits.groupBy("sqlized_tenant_id", "column_name", "target_type").agg(
            F.count(F.lit(1)).alias("awards")
        )
        return rejected.unionByName(counted.withColumn("problem", F.lit("misfit")))

    def run_parsed(self, parsed: DataFrame, run_id: str, only_changed: bool = True) -> RunResult:
        """One modelling run over rows of :func:`~formloom.sources.landing.parse_documents`."""
        current, plans = self.prepare(parsed, run_id)
        stopped = set()
        if self.strict:
            found = self.wh.read(self.spec.reports, "preflight").filter("problem = 'misfit'")
            stopped = {r[0] for r in found.select("sqlized_tenant_id").distinct().collect()}
        previous = self._previous_fingerprints()
        todo = [
            p
            for p in plans
            if p.accepted
            and p.sqlized_tenant_id not in stopped
            and (
                not only_changed
                or previous.get(p.sqlized_tenant_id) != self._plan_signature(p)
                or not self.wh.exists(p.schema, self.spec.inter_table)
            )
        ]
        # Phase 1 upserts every changed tenant; phase 2 publishes each fact and bridge table as
        # its own task, so one tenant's many bridge tables do not queue behind each other.
        self.each([(self.process_tenant, p, current, run_id) for p in todo])
        self.publish_all(todo, run_id)
        self._write_state([p for p in plans if p.sqlized_tenant_id not in stopped], run_id)
        return RunResult(run_id, plans, [p.sqlized_tenant_id for p in todo], self)

    @staticmethod
    def _plan_signature(p: TenantPlan) -> str:
        cols = "|".join(f"{c.name}:{c.raw_id}:{c.type}:{c.comment}:{c.is_bridge}" for c in p.columns)
        return f"{p.fingerprint}#{hashlib.sha256(cols.encode('utf-8')).hexdigest()}"

    def _previous_fingerprints(self) -> dict:
        df = self.wh.read(self.spec.reports, "tenant_state")
        if df is None:
            return {}
        return {r["sqlized_tenant_id"]: r["signature"] for r in df.collect()}

    def _write_state(self, plans: list[TenantPlan], run_id: str) -> None:
        rows = [(p.sqlized_tenant_id, self._plan_signature(p)) for p in plans if p.accepted]
        df = self.spark.createDataFrame(rows, "sqlized_tenant_id string, signature string")
        self.wh.replace(df, self.spec.reports, "tenant_state", run_id)


def run_summary_frame(spark: SparkSession, plans: list[TenantPlan]) -> DataFrame:
    rows = [
        (
            p.sqlized_tenant_id,
            f"analytics_{p.sqlized_tenant_id.lower()}",
            p.field_count,
            p.bridge_field_count,
            len(p.new_columns),
            p.create_schema,
            p.accepted,
        )
        for p in plans
    ]
    return spark.createDataFrame(
        rows,
        "sqlized_tenant_id string, tenant_schema string, field_count bigint, bridge_field_count bigint, "
        "columns_added bigint, schema_created boolean, accepted boolean",
    )


# Schema, table and version folder at the end of a path.
LAST_FOLDERS = "([^/]+/[^/]+/[^/]+)"


def manifest(wh: Warehouse, spec: ProductSpec = AWARD) -> DataFrame:
    """One row per live tenant table: schema, table, row count, column count.

    Row counts of all tables come from one job over the tables' files.
    """
    listed, paths = [], []
    for schema, table in wh.tables():
        if schema.startswith("_"):
            continue
        df = wh.read(schema, table)
        folder = f"{wh.table_dir(schema, table)}/{wh.version(schema, table)}"
        listed.append((schema.lower(), table.lower(), len(df.columns), folder))
        paths.append(folder)
    tables = wh.spark.createDataFrame(listed, "tenant_schema string, table_name string, column_count int, _folder string")
    if not paths:
        return tables.select("tenant_schema", "table_name", F.lit(0).cast("bigint").alias("row_count"), "column_count")
    # One scan of every table's files with no columns read; rows are attributed by the last folders
    # of the file path, which do not depend on how the file system writes its root.
    files = wh.spark.read.schema("_none string").parquet(*paths).select(F.col("_metadata.file_path").alias("_file"))
    per_file = files.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    folder_of = F.regexp_extract(F.col("_file"), LAST_FOLDERS + "/[^/]+$", 1)
    per_folder = per_file.groupBy(folder_of.alias("_path")).agg(F.sum("_n").alias("row_count"))
    tables = tables.withColumn("_path", F.regexp_extract("_folder", LAST_FOLDERS + "$", 1))
    counts = tables.join(per_folder, "_path", "left").select("tenant_schema", "table_name", "row_count")
    return tables.join(counts, ["tenant_schema", "table_name"], "left").select(
        "tenant_schema", "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "column_count"
    )


def tables_long(wh: Warehouse, table: str | None = None, spec: ProductSpec = AWARD) -> DataFrame:
    """Long form (tenant_schema, award_id, column_name, value_json) of every tenant's ``table``."""
    table = table or spec.inter_table
    parts = []
    for schema, t in wh.tables():
        if schema.startswith("_") or t != table:
            continue
        df = wh.read(schema, t)
        types = {f.name: type_name(f.dataType) for f in df.schema.fields}
        parts.append(typed_arrays(df, types, key=spec.id_column).select(F.lit(schema).alias("tenant_schema"), "*"))
    if not parts:
        return wh.spark.createDataFrame([], "tenant_schema string, award_id string, column_name string, value_json string")
    return listed_values(reduce(DataFrame.union, parts))
