"""Keys, changes and checks on hand-made documents (all invented for these tests)."""

import json

import pytest
from conftest import landing_frame
from pyspark.sql import functions as F

from formloom.functions.json import marked_parse, whole_value
from formloom.functions.keys import sha256_hex
from formloom.operators import answers, history, versions
from formloom.plans.model import ModelJob, manifest
from formloom.session import new_workspace
from formloom.sources.landing import parse_documents
from formloom.sources.warehouse import RunInterrupted, Warehouse

SCHEMAS = "schema_name string, catalog_name string, schema_owner string, created timestamp, comment string"
COLUMNS = (
    "table_schema string, table_catalog string, table_name string, column_name string, ordinal_position int, "
    "data_type string, is_nullable string, comment string"
)


def document(award, version, answer, **more):
    elements = [
        {"id": "Sponsor", "type": "SELECT", "columnHeader": "Sponsor", "extraSettings": {"multi": True}, "answer": answer},
        {"id": "Note", "type": "TEXT", "columnHeader": "Note", "answer": "plain text, no JSON"},
    ]
    return json.dumps({"tenantId": "uni-a", "awardId": award, "modificationNumber": version, "formElements": elements, **more})


def test_text_after_the_first_value_is_rejected(spark):
    cases = {'{"a":1}': True, " [1] ": True, "1 2": False, "1,2": False, '{"a":1} x': False, "1],[2": False, '1},"x":{"y":2': False}
    rows = spark.createDataFrame([(k,) for k in cases], "raw string")
    value = whole_value(marked_parse("raw", F.lit("mark")), F.lit("mark"))
    assert {r[0]: r[1] for r in rows.select("raw", value.isNotNull()).collect()} == cases


def test_group_keys_agree_for_tables_deployed_in_upper_case(spark):
    landing = landing_frame(spark, [document("a1", 1, ["X", "Y"]), document("a2", 1, ["X"])])
    deployed = [("ANALYTICS_UNI_A", "db", "INTER_FACT_AWARD", n, i, "VARIANT", "YES", None) for i, n in enumerate(["AWARD_ID", "SPONSOR"])]
    job = ModelJob(
        spark, Warehouse(spark, new_workspace(spark, "test")), spark.createDataFrame([], SCHEMAS),
        spark.createDataFrame(deployed, COLUMNS), workers=1,
    )
    plan = job.run(landing, "r1").plans[0]
    bridges = [b for b in plan.bridges]
    if not bridges:
        pytest.fail("the multi-valued field should be a bridge")
    fact = job.wh.read(plan.schema, job.spec.fact_table)
    bridge = job.wh.read(plan.schema, job.spec.bridge_table(bridges[0].name))
    key = f"{bridges[0].name}_group_key"
    staged = versions.stage(parse_documents(landing))
    current, catalog = versions.current_awards(staged), job.catalog(staged)
    typed = answers.typed_answers(answers.flatten_answers(current), catalog)
    keys = {r["group_key"] for r in answers.group_keys(current, catalog, typed).collect()}
    assert keys == {r[0] for r in fact.select(key).collect()} == {r[0] for r in bridge.select(key).collect()}
    expected = spark.range(1).select(sha256_hex(F.lit(f"uni-aa1{bridges[0].sqlized_id}"))).first()[0]
    assert expected in keys
    counts = {r["table_name"]: r["row_count"] for r in manifest(job.wh).collect()}
    assert counts[job.spec.fact_table.lower()] == 2


def test_unchanged_answers_are_no_changes_when_the_update_time_is_missing(spark):
    landing = landing_frame(spark, [document("a1", 1, ["X"]), document("a1", 2, ["Y"])])
    changes = history.answer_changes(versions.stage(parse_documents(landing))).collect()
    assert [(r["form_id"], r["old_json"], r["new_json"]) for r in changes] == [("Sponsor", '["X"]', '["Y"]')]


def test_a_stop_at_any_step_leaves_a_readable_table(spark):
    for stop in range(1, 5):
        root, name = new_workspace(spark, "test"), "t" * 250
        Warehouse(spark, root).replace(spark.range(1), "s", name, "r1")
        try:
            Warehouse(spark, root, stop_after=stop).replace(spark.range(2), "s", name, "r2")
        except RunInterrupted:
            pass
        assert Warehouse(spark, root).read("s", name).count() in (1, 2)
        Warehouse(spark, root).replace(spark.range(2), "s", name, "r2")
        assert Warehouse(spark, root).read("s", name).count() == 2
        assert Warehouse(spark, root).tables() == [("s", name)]
