"""Type migration of stored columns, on made-up documents with hand-worked results."""

import json
import tempfile

from conftest import landing_frame
from formloom.plans.migration import migrate_types
from formloom.plans.model import ModelJob
from formloom.plans.replay import replay_months
from formloom.sources.warehouse import Warehouse


def document(award, version, fields, tenant="t-1"):
    """``fields``: id -> (form type, answer, further settings)."""
    elements = [{"id": k, "type": t, "columnHeader": k, "answer": a, **more} for k, (t, a, more) in fields.items()]
    day = f"2024-01-{version:02d}T00:00:00"
    return json.dumps({"tenantId": tenant, "awardId": award, "modificationNumber": version, "updateDate": day, "formElements": elements})


JANUARY = [
    document("A", 1, {"cost": ("text", "12.6", {}), "day": ("text", "2024-05-06", {}), "units": ("text", "x", {}), "same": ("text", "s", {})}),
    document("B", 1, {"cost": ("text", "12", {}), "day": ("text", "soon", {}), "units": ("text", "y", {}), "same": ("text", "s", {})}),
    document("C", 1, {"cost": ("text", "n/a", {}), "day": ("text", None, {})}),
]
# Field types change; award B's latest version has no elements, so its row has no current source.
FEBRUARY = [
    document("A", 2, {"cost": ("number", "7", {}), "day": ("date", "2024-05-07", {}), "units": ("select", ["x", "z"], {"extraSettings": {"multi": True}})}),
    document("B", 2, {}),
]


def test_migration(spark):
    schemas = spark.createDataFrame([], "schema_name string")
    columns = spark.createDataFrame(
        [], "table_schema string, table_name string, column_name string, ordinal_position int, data_type string, comment string"
    )
    job = ModelJob(spark, Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")), schemas, columns, workers=4)
    landed = landing_frame(spark, JANUARY).unionByName(landing_frame(spark, FEBRUARY, "2024-02-03 00:00:00"))
    replay_months(job, landed)
    before = {r["award_id"]: r for r in job.wh.read("analytics_t_1", "inter_fact_award").collect()}
    assert before["B"]["cost"] == "12" and before["A"]["cost"] == "7"

    found = {tuple(r) for r in migrate_types(job, "migrate-1").collect()}
    number, day, units = ("string", "decimal(38,0)"), ("string", "date"), ("string", "variant")
    assert found == {
        ("analytics_t_1", "A", "cost", *number, '"7"', "7"),
        ("analytics_t_1", "B", "cost", *number, '"12"', "12"),
        ("analytics_t_1", "C", "cost", *number, '"n/a"', None),
        ("analytics_t_1", "A", "day", *day, '"2024-05-07"', '"2024-05-07"'),
        ("analytics_t_1", "B", "day", *day, '"soon"', None),
        ("analytics_t_1", "A", "units", *units, '"[\\"x\\",\\"z\\"]"', '["x","z"]'),
        ("analytics_t_1", "B", "units", *units, '"y"', '"y"'),
    }
    after = job.wh.read("analytics_t_1", "inter_fact_award")
    assert {r["award_id"] for r in after.collect()} == {"A", "B", "C"}
    assert after.schema["cost"].dataType.simpleString() == "decimal(38,0)" and after.where("award_id = 'B'").first()["same"] == "s"
    assert job.wh.read("analytics_t_1", "brdg_award_units").count() == 3
    assert "units_group_key" in job.wh.read("analytics_t_1", "fact_award").columns
    assert migrate_types(job, "migrate-2").count() == 0
