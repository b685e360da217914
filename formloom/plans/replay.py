"""Monthly modelling runs replayed over the whole landing history.

A run takes the current version of every award, lays out each tenant's columns from the field
definitions seen so far, and merges the awards into the tables that the run before left.  Replaying
the runs one by one would rewrite every table each month.  Here all months are worked out together,
since what a month leaves to the next follows from three timelines:

* which version of an award was current at the end of each month;
* which form id filled a column at the end of each month, and the type with which it was added;
* until which month a tenant was accepted.  Fields and tenants are only ever added, so a rejected
  tenant stays rejected and keeps the tables of its last accepted month.

A stored row holds the values of the last month in which its award was current in that tenant.
Deliveries are reduced to one row per award (or definition) and month before any window sees them,
so no group grows with the number of deliveries.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ..config import DEPLOYED_TYPE_MAP
from ..functions.casts import spark_type
from ..operators import fields
from ..operators.header import header_columns
from ..operators.versions import top_per_group
from ..operators.wide import FieldColumn, field_value, with_answers
from ..sources.landing import parse_documents
from .model import ModelJob, TenantPlan, rejections

NEVER = 1 << 30  # later than any month


@dataclass
class TenantTimeline:
    """A tenant's layout after its last accepted month, and what filled each column before."""

    plan: TenantPlan
    first_month: int
    last_month: int
    ids: dict[str, list[tuple[int, str]]]  # stored column: form ids and the months from which they fill it


def month_number(time: Column) -> Column:
    """Calendar month (UTC) of a timestamp as a running number."""
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), time.cast("timestamp_ntz"))
    return F.year(utc) * 12 + F.month(utc)


def definition_changes(dated: DataFrame) -> DataFrame:
    """The current definition of each column, from every month in which it changed.

    ``dated`` holds staged documents with their ``month``.
    """
    history = fields.field_history(fields.form_elements(dated, keep=("month",)), by=("month",))
    column = Window.partitionBy("sqlized_tenant_id", "sqlized_id")
    # The rank counts from the winner over all months; the best rank so far is the current definition.
    ranked = top_per_group(history, ["sqlized_tenant_id", "sqlized_id", "month"], fields.winner_order()).withColumn(
        "_rank", F.row_number().over(column.orderBy(*fields.winner_order(), "month"))
    )
    best = ranked.withColumn("_best", F.min("_rank").over(column.orderBy("month"))).where("_rank = _best")
    shape = F.struct(*fields.DEFINITION)
    changed = best.withColumn("_before", F.lag(shape).over(column.orderBy("month"))).where(~shape.eqNullSafe(F.col("_before")))
    return fields.with_types(changed).select(
        "sqlized_tenant_id", "sqlized_id", "month", "id", "comment", "resolved_type", "is_bridge"
    )


def current_periods(dated: DataFrame) -> DataFrame:
    """The versions of each award that were current at the end of a month, with first and last month."""
    version = F.struct("version", "update_ts", "raw_sha256", "sqlized_tenant_id", "element_count")
    monthly = dated.where("award_id IS NOT NULL").groupBy("award_id", "month").agg(F.max(version).alias("v"))
    award = Window.partitionBy("award_id").orderBy("month")
    best = monthly.withColumn("best", F.max("v").over(award))
    changed = best.withColumn("before", F.lag("best").over(award)).where("before IS NULL OR before.raw_sha256 <> best.raw_sha256")
    until = F.coalesce(F.lead("month").over(award) - 1, F.lit(NEVER))
    return changed.select("award_id", "best.*", F.col("month").alias("first_month"), until.alias("last_month"))


def tenant_timeline(
    job: ModelJob, tenant: str, changes: Iterable[Row], deployed: list[Row], shared_from: int
) -> TenantTimeline | None:
    """Plan a tenant's months in order; None if it is never accepted.

    ``changes`` are its rows of :func:`definition_changes`, ``deployed`` the listed columns of its
    intermediate table, and ``shared_from`` the month in which another tenant claims its schema.
    """
    common = {c.upper() for c in job.spec.common_names}
    schema = f"ANALYTICS_{tenant.upper()}"
    known: dict[str, list[Row]] = {}
    last = NEVER
    months = [(m, list(rows)) for m, rows in groupby(sorted(changes, key=lambda r: (r["month"], r["sqlized_id"].lower())), lambda r: r["month"])]
    for month, rows in months:
        names = {r["sqlized_id"] for r in rows} | {d[0]["sqlized_id"] for d in known.values()}
        if rejections(schema, names, common, month >= shared_from):
            last = month - 1
            break
        for r in rows:
            known.setdefault(r["sqlized_id"].upper(), []).append(r)
    last = min(last, shared_from - 1)
    if not known or last < months[0][0]:
        return None
    known = {n: kept for n, rows in known.items() if (kept := [r for r in rows if r["month"] <= last])}

    listed = {d["column_name"].upper(): d for d in deployed if d["column_name"].upper() not in common}
    columns, ids = [], {}
    for name in [*listed, *(n for n in known if n not in listed)]:
        rows, old = known.get(name, []), listed.get(name)
        stored_name = old["column_name"] if old else rows[0]["sqlized_id"]
        stored_type = DEPLOYED_TYPE_MAP.get(old["data_type"], old["data_type"]) if old else rows[0]["resolved_type"]
        ids[stored_name] = [(r["month"], r["id"]) for r in rows]
        now = rows[-1] if rows else None
        columns.append(
            FieldColumn(stored_name, now["id"], spark_type(stored_type), now["comment"], bool(now["is_bridge"]), now["sqlized_id"])
            if now
            else FieldColumn(stored_name, None, spark_type(stored_type), old["comment"])
        )
    plan = TenantPlan(tenant, f"analytics_{tenant.lower()}", columns=columns)
    return TenantTimeline(plan, months[0][0], last, ids)


def stored_rows(awards: DataFrame, tenant: TenantTimeline, job: ModelJob) -> DataFrame:
    """The intermediate table: each award's document read with the form ids of its ``last_month``."""

    def value(column: FieldColumn) -> Column:
        found = F.lit(None).cast(column.type)
        for month, form_id in tenant.ids[column.name]:
            found = F.when(F.col("last_month") >= month, field_value(F.col("_answers"), form_id, column.type)).otherwise(found)
        return found.cast(column.type).alias(column.name, metadata={"comment": column.comment} if column.comment is not None else {})

    rows = with_answers(awards.select("doc", "last_month"), job.spec)
    return rows.select(*header_columns(F.col("doc"), job.spec), *[value(c) for c in tenant.plan.columns])


def replay_months(job: ModelJob, landing: DataFrame, run_id: str = "replay") -> list[TenantPlan]:
    """Write the tables that one run a month, each over all rows loaded by then, would leave.

    The job's warehouse must be new.  Rows without a load time belong to no month and are left out.
    """
    staged = job.stage_documents(parse_documents(landing.where("loaded_at IS NOT NULL"), job.spec), run_id)
    dated = staged.withColumn("month", month_number(F.col("loaded_at")))
    job.wh.replace(definition_changes(dated), job.spec.staging, "definition_changes", run_id)
    changes = job.wh.read(job.spec.staging, "definition_changes")
    first = {r[0]: r[1] for r in changes.groupBy("sqlized_tenant_id").agg(F.min("month")).collect()}
    claims: dict[str, list[int]] = {}
    for tenant, month in first.items():
        claims.setdefault(tenant.upper(), []).append(month)
    deployed, _ = job.deployed_state()
    tenants = []
    for tenant, rows in groupby(changes.orderBy("sqlized_tenant_id").toLocalIterator(), lambda r: r["sqlized_tenant_id"]):
        shared_from = sorted([*claims[tenant.upper()], NEVER + 1])[1]
        found = tenant_timeline(job, tenant, rows, deployed.get(f"ANALYTICS_{tenant.upper()}", []), shared_from)
        if found:
            tenants.append(found)

    accepted = job.spark.createDataFrame(
        [(t.plan.sqlized_tenant_id, t.first_month, t.last_month) for t in tenants], "sqlized_tenant_id string, _from int, _to int"
    )
    held = (
        current_periods(dated)
        .where("element_count > 0")
        .join(accepted, "sqlized_tenant_id")
        .withColumn("last_month", F.least("last_month", "_to"))
        .where("last_month >= greatest(first_month, _from)")
    )
    held = top_per_group(held, ["sqlized_tenant_id", "award_id"], [F.desc("last_month")]).select("raw_sha256", "last_month")
    documents = top_per_group(
        staged.join(held, "raw_sha256").select("sqlized_tenant_id", "raw_sha256", "last_month", "doc"), ["raw_sha256"], [F.desc("last_month")]
    )
    job.wh.replace(documents, job.spec.staging, "held", run_id, partition_by=["sqlized_tenant_id"])
    awards = job.wh.read(job.spec.staging, "held")

    def write(tenant: TenantTimeline) -> None:
        own = awards.where(F.col("sqlized_tenant_id") == F.lit(tenant.plan.sqlized_tenant_id))
        job.wh.replace(stored_rows(own, tenant, job), tenant.plan.schema, job.spec.inter_table, run_id)

    job.each([(write, t) for t in tenants])
    plans = [t.plan for t in tenants]
    job.publish_all(plans, run_id)
    return plans
