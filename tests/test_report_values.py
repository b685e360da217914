"""Reports and job reports on hand-worked values; the documents and listings are made up."""

import json
import tempfile

import pytest

from conftest import landing_frame
from formloom.plans import jobs, reports
from formloom.sources.warehouse import Warehouse


def element(form_id, kind, answer, header=None, **more):
    return {"id": form_id, "type": kind, "answer": answer, "columnHeader": header or form_id, **more}


MULTI = {"extraSettings": {"multi": True}}
DOCS = [
    {"tenantId": "t-1", "awardId": "A", "modificationNumber": 1, "updateDate": "2024-01-01T00:00:00", "formElements": [element("Cost", "number", "5"), element("gone", "text", "x")]},
    {"tenantId": "t-1", "awardId": "A", "modificationNumber": "2", "updateDate": "2024-01-02T00:00:00", "createdDate": 17, "projectTitle": "New", "createdUser": "me",
     "formElements": [element("Cost", "number", "12,500", "Price"), element("Cost", "number", "7.5"), element("start date", "date", "2024-03-04T10:00:00Z"),
                      element("units", "select", ["b", "a", "b", None, 1], **MULTI), element("open", "boolean", "yes")]},
    {"tenantId": "t-1", "awardId": "B", "modificationNumber": 1, "updateDate": "2023-01-01T00:00:00", "formElements": [element("units", "select", "solo", **MULTI), element("Cost", "number", "n/a")]},
    {"tenantId": "t-1", "awardId": "E", "modificationNumber": 1, "formElements": []},
    {"tenantId": "t.2", "awardId": "C", "modificationNumber": 1, "formElements": [element("Sponsor", "text", {"k": 1})]},
]
DEPLOYED = [("COST", "TEXT"), ("OLD", "NUMBER"), ("AWARD_ID", "TEXT"), ("OPEN", "BOOLEAN")]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing_frame(spark, [json.dumps(d) for d in DOCS]).write.parquet(f"{path}/award_raw.parquet")
    spark.createDataFrame([("ANALYTICS_T_1",)], "schema_name string").write.parquet(f"{path}/deployed_schemas.parquet")
    columns = [("ANALYTICS_T_1", "INTER_FACT_AWARD", c, i + 1, t, None) for i, (c, t) in enumerate(DEPLOYED)]
    kind = "table_schema string, table_name string, column_name string, ordinal_position int, data_type string, comment string"
    spark.createDataFrame(columns, kind).write.parquet(f"{path}/deployed_columns.parquet")
    return path


def test_typed_answers(spark, folder):
    found = {(r["award_id"], r["column_name"]): (r["value_json"], r["cast_failed"]) for r in reports.typed_answers(spark, folder).collect()}
    assert found == {
        ("A", "Cost"): ("8", True),
        ("A", "start_date"): ('"2024-03-04"', False),
        ("A", "units"): ('["b","a","b",null,1]', False),
        ("A", "open"): ("true", False),
        ("B", "units"): ('"solo"', False),
        ("B", "Cost"): (None, True),
        ("C", "Sponsor"): ('{"k":1}', False),
    }


def test_bridge_values(spark, folder):
    found = sorted((r["award_id"], r["column_name"], r["value_json"]) for r in reports.bridge_values(spark, folder).collect())
    assert found == [("A", "units", '"a"'), ("A", "units", '"b"'), ("A", "units", "1"), ("B", "units", '"solo"'), ("C", "Sponsor", '{"k":1}')]


def test_catalog_and_drift(spark, folder):
    fields = {r["sqlized_id"]: (r["comment"], r["has_column"], r["resolved_type"], r["is_bridge"]) for r in reports.field_catalog(spark, folder).collect()}
    assert fields == {
        "Cost": ("Cost", True, "decimal(38,0)", False),
        "gone": ("gone", False, "string", False),
        "start_date": ("start date", False, "date", False),
        "units": ("units", False, "variant", True),
        "open": ("open", True, "boolean", False),
        "Sponsor": ("Sponsor", False, "variant", True),
    }
    drift = {(r["tenant_schema"], r["column_name"]): (r["catalog_type"], r["deployed_type"], r["status"]) for r in reports.schema_drift(spark, folder).collect()}
    assert drift == {
        ("ANALYTICS_T_1", "COST"): ("decimal(38,0)", "string", "type_mismatch"),
        ("ANALYTICS_T_1", "OLD"): (None, "decimal(38,0)", "not_in_catalog"),
        ("ANALYTICS_T_1", "OPEN"): ("boolean", "boolean", "ok"),
        ("ANALYTICS_T_1", "GONE"): ("string", None, "missing"),
        ("ANALYTICS_T_1", "START_DATE"): ("date", None, "missing"),
        ("ANALYTICS_T_1", "UNITS"): ("variant", None, "missing"),
        ("ANALYTICS_T.2", "SPONSOR"): ("variant", None, "missing"),
    }


def test_awards_view(spark, folder):
    found = {r["award_id"]: r for r in reports.stg_awards(spark, folder).selectExpr("*", "to_json(create_date) AS created").collect()}
    assert set(found) == {"A", "B", "C", "E"}
    a = found["A"]
    assert (a["tenant_id"], a["project_title"], a["created"], a["create_user"], a["sqlized_tenant_id"]) == ("t-1", "New", "17", "me", "t_1")
    assert found["B"]["created"] is None


def test_run_reports(spark, folder):
    summary = {r["tenant_schema"]: tuple(r)[2:] for r in jobs.run_summary(spark, folder).collect()}
    # Fields, bridge fields, columns added, new schema, accepted; a dot cannot be part of a schema's name.
    assert summary["analytics_t_1"] == (5, 1, 3, False, True) and summary["analytics_t.2"][-1] is False
    added = sorted(tuple(r) for r in jobs.evolve_schema(spark, folder).collect())
    assert added == [
        ("analytics_t_1", "gone", "string", "gone", 19),
        ("analytics_t_1", "start_date", "date", "start date", 20),
        ("analytics_t_1", "units", "variant", "units", 21),
    ]


def test_key_audit_counts_broken_keys(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    fact = spark.createDataFrame([("k1", "g1"), ("k1", "g2"), ("k1", None), (None, "g3"), (None, "g4")], "award_key string, units_group_key string")
    bridge = spark.createDataFrame([("g1", "1", "r1"), ("g2", "2", "r2"), ("lost", "3", "r2"), (None, "4", None)], "units_group_key string, units_value string, brdg_key string")
    wh.replace(fact, "analytics_x", "fact_award", "1")
    wh.replace(bridge, "analytics_x", "brdg_award_units", "1")
    wh.replace(fact.limit(1), "analytics_y", "fact_award", "1")
    found = {tuple(r)[:3]: r["violations"] for r in jobs.audit_keys(wh).collect()}
    assert found == {
        ("analytics_x", "fact_award", "pk_null"): 2,
        ("analytics_x", "fact_award", "pk_duplicate"): 2,
        ("analytics_x", "brdg_award_units", "pk_null"): 1,
        ("analytics_x", "brdg_award_units", "pk_duplicate"): 1,
        ("analytics_x", "brdg_award_units", "fk_orphan"): 2,
        ("analytics_y", "fact_award", "pk_null"): 0,
        ("analytics_y", "fact_award", "pk_duplicate"): 0,
    }


def test_key_audit_plan_does_not_grow_with_bridge_tables(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    wh.replace(spark.createDataFrame([("k", "g0")], "award_key string, f0_group_key string"), "analytics_x", "fact_award", "1")
    scans = []
    for i in range(4):
        rows = spark.createDataFrame([(f"g{i}", "1", f"r{i}")], f"f{i}_group_key string, f{i}_value string, brdg_award_f{i}_key string")
        wh.replace(rows, "analytics_x", f"brdg_award_f{i}", "1")
        audit = jobs.audit_keys(wh)
        scans.append(audit._jdf.queryExecution().optimizedPlan().toString().count(" parquet"))
    assert scans[-1] == scans[0]
    assert {r["table_name"]: r["violations"] for r in audit.where("check_name = 'fk_orphan'").collect()} == {
        "brdg_award_f0": 0,
        "brdg_award_f1": 1,
        "brdg_award_f2": 1,
        "brdg_award_f3": 1,
    }
