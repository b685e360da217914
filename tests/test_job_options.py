"""Settings of the modelling job, its check before writing, and tables across tenants and families.

All documents are made up for these tests.
"""

import hashlib
import json

from conftest import landing_frame

from formloom.config import PROPOSAL
from formloom.plans.model import ModelJob, tables_long
from formloom.plans.shared import write_shared_fact
from formloom.session import new_workspace
from formloom.sources.landing import parse_documents
from formloom.sources.warehouse import Warehouse

SCHEMAS = "schema_name string, catalog_name string, schema_owner string, created timestamp, comment string"
COLUMNS = (
    "table_schema string, table_catalog string, table_name string, column_name string, ordinal_position int, "
    "data_type string, is_nullable string, comment string"
)


def document(tenant, record, answers, family="award", version=1):
    """A document whose ``answers`` map form ids to (form type, answer)."""
    elements = [{"id": k, "type": t, "columnHeader": k, "answer": a} for k, (t, a) in answers.items()]
    return json.dumps({"tenantId": tenant, f"{family}Id": record, "modificationNumber": version, "formElements": elements})


def new_job(spark, deployed=(), warehouse=None, **options):
    listed = [(s, "db", "INTER_FACT_AWARD", c, i, t, "YES", None) for i, (s, c, t) in enumerate(deployed)]
    warehouse = warehouse or Warehouse(spark, new_workspace(spark, "test"))
    return ModelJob(
        spark, warehouse, spark.createDataFrame([], SCHEMAS), spark.createDataFrame(listed, COLUMNS), workers=1, **options
    )


def cells(job, table=None):
    return {(r[0], r[1], r[2]): r[3] for r in tables_long(job.wh, table, job.spec).collect()}


def test_all_problems_are_reported_before_tables_are_written(spark):
    docs = [
        document("a", "1", {"cost": ("number", "n/a"), "day": ("text", "soon"), "note": ("text", None)}),
        document("a", "2", {"cost": ("number", "7"), "day": ("text", "2024-01-02")}),
        document("b", "3", {"Cost": ("text", "x"), "cost": ("text", "y"), "Award id": ("text", "z")}),
        document("c.d", "4", {"x": ("text", "x")}),
        document("E", "5", {"x": ("text", "x")}),
        document("e", "6", {"x": ("text", "x")}),
    ]
    job = new_job(spark, [("ANALYTICS_A", "DAY", "DATE")])
    job.prepare(parse_documents(landing_frame(spark, docs)), "r1")
    found = sorted(tuple(r) for r in job.wh.read(job.spec.reports, "preflight").fillna("", ["column_name", "target_type"]).collect())
    assert found == [
        ("E", "schema_clash", "", "", None),
        ("a", "misfit", "cost", "decimal(38,0)", 1),
        ("a", "misfit", "day", "date", 1),
        ("b", "case_clash", "Cost", "", None),
        ("b", "case_clash", "cost", "", None),
        ("b", "common_column", "Award_id", "", None),
        ("c.d", "schema_name", "", "", None),
        ("e", "schema_clash", "", "", None),
    ]
    assert all(schema.startswith("_") for schema, _ in job.wh.tables())


def test_strict_runs_leave_tenants_with_misfits_until_they_are_mended(spark):
    fits, misfit = document("a", "1", {"cost": ("number", 1)}), document("a", "1", {"cost": ("number", "n/a")}, version=2)
    other = document("b", "2", {"cost": ("number", 5)})
    job = new_job(spark, strict=True)
    job.run(landing_frame(spark, [fits]), "r1")
    assert job.run(landing_frame(spark, [fits, misfit, other]), "r2").processed == ["b"]
    assert cells(job)["analytics_a", "1", "cost"] == "1"
    mended = document("a", "1", {"cost": ("number", 3)}, version=3)
    assert job.run(landing_frame(spark, [fits, misfit, mended, other]), "r3").processed == ["a"]
    assert cells(job)["analytics_a", "1", "cost"] == "3"


def test_empty_forms_and_keys_from_values(spark):
    docs = [document("a", "1", {"Sponsor": ("text", "X")}), document("a", "2", {}), document("a", "3", {"Sponsor": ("text", None)})]
    job = new_job(spark, empty_forms=True, keys_from_values=True)
    job.run(landing_frame(spark, docs), "r1")
    fact = cells(job, job.spec.fact_table)
    keys = {k[1]: v for k, v in fact.items() if k[2] == "sponsor_group_key"}
    assert keys == {"1": json.dumps(hashlib.sha256(b"a1X").hexdigest())}
    assert {k[1] for k in fact} == {"1", "2", "3"}


def test_the_shared_fact_table_keeps_every_value(spark):
    docs = [
        document("a", "1", {"Cost": ("number", 5), "own": ("text", "x"), "day": ("date", "2024-01-02")}),
        document("b", "2", {"cost": ("text", "five"), "day": ("date", None)}),
    ]
    job = new_job(spark)
    result = job.run(landing_frame(spark, docs), "r1")
    fact, types = write_shared_fact(job, result.plans, "r1")
    assert (types["cost"], types["day"], "own" in types) == ("variant", "date", False)
    rows = fact.selectExpr("tenant_schema", "award_id", "to_json(cost)", "cast(day as string)").collect()
    assert sorted(map(tuple, rows)) == [("analytics_a", "1", "5", "2024-01-02"), ("analytics_b", "2", '"five"', None)]


def test_two_families_share_a_warehouse(spark):
    awards = new_job(spark)
    awards.run(landing_frame(spark, [document("a", "1", {"cost": ("number", 5)})]), "r1")
    before = cells(awards), awards.wh.tables()
    proposals = new_job(spark, warehouse=awards.wh, spec=PROPOSAL)
    proposals.run(landing_frame(spark, [document("a", "p1", {"Sponsor": ("text", "X")}, "proposal")]), "r1")
    found = cells(proposals)
    assert found["analytics_a", "p1", "proposal_id"] == '"p1"' and found["analytics_a", "p1", "sponsor"] == '"X"'
    assert cells(awards) == before[0] and set(before[1]) < set(awards.wh.tables())
    assert {"fact_proposal", "brdg_proposal_sponsor"} <= {t for _, t in awards.wh.tables()}
