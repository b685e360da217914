"""Streams over a landing table that is a folder of files give what one pass over it gives; made-up documents."""

import json
import tempfile

import pytest

from formloom.plans import reports
from formloom.plans.inputs import Inputs
from formloom.streaming import landing_stream


def document(award, version, tenant="t-1", day="01", **field):
    element = {"id": "cost", "type": "number", "columnHeader": "Cost", "answer": version} | field
    return json.dumps({"tenantId": tenant, "awardId": award, "modificationNumber": version, "updateDate": f"2024-01-{day}T00:00:00", "formElements": [element]})


@pytest.fixture(scope="module")
def landed(spark):
    """A data folder whose landing table holds two files."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = [
        [document("A", 2, day="03"), document("B", 1), document("B", 1), "broken"],
        [document("A", 1, day="02", columnHeader="Old cost"), document("C", 1, "t-2", id="unit"), None],
    ]
    for i, raws in enumerate(files):
        rows = spark.createDataFrame([(r, f"{i}.json") for r in raws], "raw string, source_file string")
        table = rows.selectExpr("raw", f"timestamp'2024-02-0{i + 1} 00:00:00' as loaded_at", "source_file")
        table.coalesce(1).write.mode("append").parquet(f"{root}/award_raw.parquet")
    return root


def rows(df):
    """All rows as sorted text, variants as JSON."""
    shown = [f"to_json({c}) as {c}" if t == "variant" else c for c, t in df.dtypes]
    return sorted(str(r) for r in df.selectExpr(*shown).collect())


def test_field_catalog(spark, landed):
    found = rows(landing_stream.stream_field_catalog(spark, landed))
    assert len(found) == 2
    assert found == rows(reports.stg_form_elements(spark, landed))


def test_parsed_rows(spark, landed):
    found = rows(landing_stream.stream_parse_quarantine(spark, landed))
    assert len(found) == 7
    assert found == rows(reports.parse_documents(spark, landed))


def test_latest_version(spark, landed):
    found = landing_stream.stream_latest_version(spark, landed)
    assert {(r["award_id"], r["version"], r["versions_seen"]) for r in found.collect()} == {("A", 2.0, 2), ("B", 1.0, 2), ("C", 1.0, 1)}
    assert rows(found) == rows(reports.latest_version(spark, landed))


def test_staged_documents(spark, landed):
    found = rows(landing_stream.stream_stage_documents(spark, landed))
    assert len(found) == 5
    assert found == rows(Inputs(spark, landed).staged)


def test_daily_counts(spark, landed):
    found = landing_stream.stream_tenant_daily_counts(spark, landed).collect()
    assert {(r["sqlized_tenant_id"], str(r["day"]), r["versions"], r["awards"]) for r in found} == {
        ("t_1", "2024-01-01", 1, 1),
        ("t_1", "2024-01-02", 1, 1),
        ("t_1", "2024-01-03", 1, 1),
        ("t_2", "2024-01-01", 1, 1),
    }
