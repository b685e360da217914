"""The modelling job on a small hand-worked set of documents.

The documents below are made up for the test: three tenants, a rename, a retyped answer,
a multi-valued field, a standard bridge name, a custom-typed field and an empty form.
"""

import hashlib
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import landing_frame
from formloom.operators import fields
from formloom.operators import wide as wide_tables
from formloom.plans import jobs
from formloom.plans.model import ModelJob, manifest, tables_long, type_name
from formloom.sources.landing import parse_documents
from formloom.operators.versions import stage
from formloom.operators.wide import FieldColumn, merge_source
from formloom.sources.warehouse import RunInterrupted, Warehouse

DOCS = [
    '{"tenantId":"t-1","awardId":"aw1","modificationNumber":9,"updateDate":"2022-01-01T00:00:00","formElements":[{"id":"total-cost","type":"number","columnHeader":"Cost","answer":5},{"id":"old","type":"text","columnHeader":"Old","answer":"x"}]}',
    '{"tenantId":"t-1","awardId":"aw1","modificationNumber":10,"updateDate":"2022-02-01T00:00:00","formElements":[{"id":"total-cost","type":"number","columnHeader":"PI\'s cost","answer":10.5},{"id":"sites","type":"select","columnHeader":"Sites","extraSettings":{"multi":true},"answer":["New York","a,b"]}]}',
    '{"tenantId":"t-1","awardId":"aw2","modificationNumber":1,"updateDate":"2022-01-15T00:00:00","formElements":[{"id":"sites","type":"select","columnHeader":"Sites","extraSettings":{"multi":true},"answer":[]},{"id":"order","type":"boolean","columnHeader":"Ordered","answer":true}]}',
    '{"tenantId":"t-2","awardId":"aw3","modificationNumber":1,"updateDate":"2022-03-01T00:00:00","formElements":[{"id":"Sponsor","type":"text","columnHeader":"Sponsor","answer":"NSF"},{"id":"1st date","type":"date","columnHeader":"First","answer":"2022-03-04"},{"id":"unit","type":"custom","cayuseType":"unit","columnHeader":"Unit","answer":null}]}',
    '{"tenantId":"t-3","awardId":"aw4","modificationNumber":1,"updateDate":"2022-04-01T00:00:00","formElements":[]}',
]


def _listings(spark):
    schemas = spark.createDataFrame(
        [], "schema_name string, catalog_name string, schema_owner string, created timestamp, comment string"
    )
    columns = spark.createDataFrame(
        [],
        "table_schema string, table_catalog string, table_name string, column_name string, "
        "ordinal_position int, data_type string, is_nullable string, comment string",
    )
    return schemas, columns


def _job(spark, root, stop_after=None):
    schemas, columns = _listings(spark)
    return ModelJob(spark, Warehouse(spark, root, stop_after=stop_after), schemas, columns, workers=1)


def _cells(wh, table="inter_fact_award"):
    return {(r["tenant_schema"], r["award_id"], r["column_name"]): r["value_json"] for r in tables_long(wh, table).collect()}


@pytest.fixture(scope="module")
def first(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = _job(spark, root)
    res = job.run(landing_frame(spark, DOCS), "run-1")
    return job, res


def test_catalog(spark):
    staged = stage(parse_documents(landing_frame(spark, DOCS)))
    cat = fields.with_types(fields.current_definitions(fields.field_history(fields.form_elements(staged))))
    got = {(r["sqlized_tenant_id"], r["sqlized_id"]): (r["comment"], r["resolved_type"], r["is_bridge"]) for r in cat.collect()}
    assert got == {
        ("t_1", "_order"): ("Ordered", "boolean", False),
        ("t_1", "old"): ("Old", "string", False),
        ("t_1", "sites"): ("Sites", "variant", True),
        ("t_1", "total_cost"): ("PI's cost", "decimal(38,0)", False),
        ("t_2", "_1st_date"): ("First", "date", False),
        ("t_2", "Sponsor"): ("Sponsor", "variant", True),
        ("t_2", "unit"): ("Unit", "variant", True),
    }


def test_intermediate_values(first):
    job, res = first
    cells = _cells(job.wh)
    assert cells[("analytics_t_1", "aw1", "total_cost")] == "11"
    assert cells[("analytics_t_1", "aw1", "sites")] == '["New York","a,b"]'
    assert ("analytics_t_1", "aw1", "old") not in cells
    assert ("analytics_t_1", "aw1", "_order") not in cells
    assert cells[("analytics_t_1", "aw2", "_order")] == "true"
    assert cells[("analytics_t_1", "aw2", "sites")] == "[]"
    assert cells[("analytics_t_2", "aw3", "_1st_date")] == '"2022-03-04"'
    assert cells[("analytics_t_2", "aw3", "sponsor")] == '"NSF"'
    assert ("analytics_t_2", "aw3", "unit") not in cells
    assert cells[("analytics_t_1", "aw1", "award_key")] == '"' + hashlib.sha256(b"aw1").hexdigest() + '"'
    assert not any(k[0] == "analytics_t_3" for k in cells)


def test_fact_and_bridges_join(first):
    job, res = first
    wh = job.wh
    fact = wh.read("analytics_t_1", "fact_award")
    row = fact.filter("award_id = 'aw1'").first()
    assert row["sites_group_key"] == hashlib.sha256(b"t-1aw1sites").hexdigest()
    assert "sites" not in fact.columns and "old" in fact.columns
    bridge = wh.read("analytics_t_1", "brdg_award_sites")
    keys = {r[2] for r in bridge.collect()}
    assert hashlib.sha256(b"t-1aw1New York").hexdigest() in keys
    assert bridge.count() == 2  # aw1 has two values, aw2's empty list gives none
    orphans = bridge.join(fact, bridge["sites_group_key"] == fact["sites_group_key"], "left_anti").count()
    assert orphans == 0
    assert fact.schema["total_cost"].metadata.get("comment") == "PI's cost"


def test_manifest(first):
    job, res = first
    m = {(r["tenant_schema"], r["table_name"]): (r["row_count"], r["column_count"]) for r in manifest(job.wh).collect()}
    assert m[("analytics_t_1", "inter_fact_award")] == (2, 19)
    assert m[("analytics_t_1", "fact_award")] == (2, 19)
    assert m[("analytics_t_1", "brdg_award_sites")] == (2, 3)
    assert m[("analytics_t_2", "brdg_award_sponsor")] == (1, 3)
    assert not any(s == "analytics_t_3" for s, _ in m)


def test_unchanged_rerun_writes_nothing(spark, first):
    job, res = first
    before = {t: job.wh.version(*t) for t in job.wh.tables() if not t[0].startswith("_")}
    res2 = job.run(landing_frame(spark, DOCS), "run-2")
    assert res2.processed == []
    after = {t: job.wh.version(*t) for t in job.wh.tables() if not t[0].startswith("_")}
    assert before == after


def test_incremental_run_keeps_retained_rows(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = _job(spark, root)
    job.run(landing_frame(spark, DOCS), "run-1")
    more = DOCS[1:] + [
        '{"tenantId":"t-1","awardId":"aw1","modificationNumber":11,"updateDate":"2022-05-01T00:00:00","formElements":[{"id":"new field","type":"text","columnHeader":"New","answer":"n"}]}'
    ]
    job.run(landing_frame(spark, more), "run-2")
    cells = _cells(job.wh)
    assert cells[("analytics_t_1", "aw1", "new_field")] == '"n"'
    assert ("analytics_t_1", "aw1", "total_cost") not in cells  # the source NULL overwrites
    assert ("analytics_t_1", "aw2", "new_field") not in cells
    assert cells[("analytics_t_1", "aw2", "_order")] == "true"


@pytest.mark.parametrize("stop_after", [1, 4, 8, 13, 20])
def test_restart_equals_uninterrupted(spark, first, stop_after):
    job, _ = first
    expected = {(r[0], r[1]): (r[2], r[3]) for r in manifest(_fresh_run(spark)).collect()}
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    try:
        _job(spark, root, stop_after=stop_after).run(landing_frame(spark, DOCS), "run-1")
    except RunInterrupted:
        pass
    again = _job(spark, root)
    again.run(landing_frame(spark, DOCS), "run-1")
    got = {(r[0], r[1]): (r[2], r[3]) for r in manifest(again.wh).collect()}
    assert got == expected
    assert _cells(again.wh) == _cells(job.wh)


def _fresh_run(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    j = _job(spark, root)
    j.run(landing_frame(spark, DOCS), "run-1")
    return j.wh


def test_rejects_case_only_clash(spark):
    docs = DOCS + [
        '{"tenantId":"t-1","awardId":"aw9","modificationNumber":1,"updateDate":"2022-06-01T00:00:00","formElements":[{"id":"Total-Cost","type":"text","columnHeader":"X","answer":"y"}]}'
    ]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    job = _job(spark, root)
    res = job.run(landing_frame(spark, docs), "run-1")
    plan = {p.sqlized_tenant_id: p for p in res.plans}
    assert not plan["t_1"].accepted and plan["t_2"].accepted
    assert not job.wh.exists("analytics_t_1", "inter_fact_award")


def test_restart_writes_every_table_once_and_keeps_finished_work(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing_frame(spark, DOCS).write.parquet(f"{folder}/award_raw.parquet")
    for name, listing in zip(("deployed_schemas", "deployed_columns"), _listings(spark), strict=True):
        listing.write.parquet(f"{folder}/{name}.parquet")
    finished = []
    replace = Warehouse.replace

    def noted(self, df, schema, table, *args, **options):
        done = replace(self, df, schema, table, *args, **options)
        if done and not schema.startswith("_"):
            finished.append((schema, table))
        return done

    monkeypatch.setattr(Warehouse, "replace", noted)
    got = sorted(map(tuple, jobs.dynamic_model_restart(spark, folder).collect()))
    assert len(finished) == len(set(finished))
    assert got == sorted(map(tuple, manifest(_fresh_run(spark)).collect()))


def test_elements_are_searched_once_for_all_columns(spark):
    elements = [("a", "1"), ("a", "2"), ("A", "3"), ("b", None), ("b", "x")]
    doc = {"awardId": "1", "tenantId": "t", "formElements": [{"id": i, "answer": a} for i, a in elements] + [{"answer": "no id"}, "text"]}
    current = spark.createDataFrame([(json.dumps(doc), 7)], "raw string, element_count int").select(F.parse_json("raw").alias("doc"), "element_count")

    def searches(wide):
        return wide._jdf.queryExecution().optimizedPlan().toString().count("filter(")

    columns = [FieldColumn(f"c{k}", i, t) for k, (i, t) in enumerate([("a", "decimal(38,0)"), ("A", "string"), ("b", "variant"), ("c", "string")])]
    wide = merge_source(current, columns)
    found = wide.select("c0", "c1", F.to_json("c2"), "c3").first()
    assert tuple(found) == (2, "3", '"x"', None)
    assert searches(wide) == searches(merge_source(current, columns[:1]))


def test_expressions_are_built_once_for_each_column_type(spark, monkeypatch):
    calls = []
    for name in ("cast_value", "value_json"):
        made = getattr(wide_tables, name)
        monkeypatch.setattr(wide_tables, name, lambda *args, name=name, made=made: calls.append(name) or made(*args))
    current = spark.createDataFrame([('{"awardId": "1", "tenantId": "t"}', 1)], "raw string, element_count int").select(
        F.parse_json("raw").alias("doc"), "element_count"
    )

    def built(n):
        calls.clear()
        wide = merge_source(current, [FieldColumn(f"c{k}", f"f{k}", "date") for k in range(n)])
        wide_tables.long_form(wide, {f.name: type_name(f.dataType) for f in wide.schema.fields})
        return sorted(calls)

    assert built(20) == built(1)
