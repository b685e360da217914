"""Every award as it stood at the end of each year, for trend reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import answers
from ..operators.header import header_columns
from ..operators.versions import rank_desc, top_per_group
from ..operators.wide import long_form
from ..session import new_workspace
from ..sources.landing import parse_documents
from ..sources.warehouse import Warehouse
from .inputs import Inputs
from .model import ModelJob

SNAPSHOTS = "_snapshots"


def year_end_states(staged: DataFrame) -> DataFrame:
    """The versions that were an award's best at the end of some year: (first_year, next_year, the version).

    A version counts from the year of its update time until ``next_year``, when a better one replaces it (NULL:
    never).  Versions without an update time belong to no year.  Each task sends at most one version of an award
    and year, so an award with very many versions is no hot key.
    """
    columns = ["award_id", "tenant_id", "sqlized_tenant_id", "version", "update_ts", "raw_sha256", "doc"]
    dated = staged.where("update_ts IS NOT NULL").select(*columns, F.year("update_ts").alias("first_year"))
    best = top_per_group(dated, ["award_id", "first_year"], rank_desc())
    in_time = Window.partitionBy("award_id").orderBy("first_year")
    place = F.struct("version", "update_ts", "raw_sha256")
    so_far = F.max(place).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = best.withColumn("_best", so_far).where(F.col("_best.raw_sha256") == F.col("raw_sha256")).drop("_best")
    return kept.withColumn("next_year", F.lead("first_year").over(in_time))


def state_values(states: DataFrame, catalog: DataFrame, job: ModelJob) -> DataFrame:
    """One row per state and non-NULL value: common columns, and the form fields of ``catalog`` cast to their types."""
    key = F.struct("award_id", "first_year", "next_year", "sqlized_tenant_id")
    keyed = states.select("sqlized_tenant_id", "tenant_id", "doc", key.alias("award_id"))
    typed = answers.typed_answers(answers.flatten_answers(keyed, job.spec), catalog)
    fields = typed.select("award_id", F.lower("column_name").alias("column_name"), "value_json").where("value_json IS NOT NULL")
    common = states.select(key.alias("_state"), *header_columns(F.col("doc"), job.spec))
    cells = long_form(common, job.spec.common_types, key="_state").unionByName(fields)
    return cells.select("award_id.*", "column_name", "value_json")


def write_year_ends(job: ModelJob, landing: DataFrame, run_id: str) -> DataFrame:
    """Write and read the table of year-end snapshots, partitioned by year; tenants without usable names are left out."""
    staged = job.stage_documents(parse_documents(landing, job.spec), run_id)
    plans = job.plan_all(staged, run_id, {})
    rejected = job.spark.createDataFrame([(p.sqlized_tenant_id,) for p in plans if not p.accepted], "sqlized_tenant_id string")
    states = year_end_states(staged).join(rejected, "sqlized_tenant_id", "left_anti")
    job.wh.replace(states, job.spec.staging, "year_end_states", run_id)
    values = state_values(job.wh.read(job.spec.staging, "year_end_states"), job.wh.read(job.spec.staging, "catalog"), job)

    # Calendar years are few, whatever the number of awards.
    years = [r[0] for r in staged.where("update_ts IS NOT NULL").select(F.year("update_ts")).distinct().collect()]

    def current(year: Column) -> Column:
        return (year >= F.col("first_year")) & (F.col("next_year").isNull() | (year < F.col("next_year")))

    listed = F.array(*map(F.lit, sorted(years))).cast("array<int>")
    yearly = values.withColumn("year", F.explode(F.filter(listed, current)))
    yearly = yearly.select("year", "sqlized_tenant_id", "award_id", "column_name", "value_json")
    table = f"year_end_{job.spec.name}"
    job.wh.replace(yearly, SNAPSHOTS, table, run_id, partition_by=["year"])
    return job.wh.read(SNAPSHOTS, table)


def year_end_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every award's values at the end of each year in which any award changed."""
    inp = Inputs(spark, data_dir)
    job = ModelJob(spark, Warehouse(spark, new_workspace(spark, "yearly")), inp.deployed_schemas, inp.deployed_columns)
    return write_year_ends(job, inp.landing, "run-1")
