"""Months replayed together against one modelling run after another."""

import json
from functools import reduce

from conftest import landing_frame
from formloom.plans.model import ModelJob, tables_long
from formloom.plans.replay import replay_months
from formloom.session import new_workspace
from formloom.sources.warehouse import Warehouse
from pyspark.sql import functions as F


def document(tenant, award, version, *elements):
    """A made-up award document; elements are (id, type, answer) or (id, type, answer, header)."""
    items = [{"id": e[0], "type": e[1], "answer": e[2], "columnHeader": [*e, e[0]][3]} for e in elements]
    day = f"2023-01-{version:02d}T00:00:00"
    return json.dumps({"tenantId": tenant, "awardId": award, "modificationNumber": version, "updateDate": day, "formElements": items})


MONTHS = {
    "2024-01-31 23:59:59": [
        document("t-1", "a", 1, ("total cost", "number", 5), ("site", "text", "x")),
        document("t-1", "b", 1, ("total cost", "number", 7)),
        document("t-1", "empty", 1, ("site", "text", "kept")),
        document("t-1", "late", 5, ("site", "text", "newest")),
        document("T-2", "c", 1, ("site", "text", "first")),
        document("t-4", "d", 1, ("site", "text", "y")),
        document("t.5", "e", 1, ("site", "text", "never")),
    ],
    "2024-02-01 00:00:00": [
        # The column gets another form id and type; award b moves to another tenant, one has no elements left.
        document("t-1", "a", 2, ("total-cost", "text", "12", "Cost"), ("when", "date", "2024-05-06")),
        document("t-3", "b", 2, ("total cost", "number", 8)),
        document("t-1", "empty", 2),
        document("t-1", "late", 4, ("site", "text", "older")),
        document("t-2", "f", 1, ("site", "text", "same schema")),
        document("t-4", "d", 2, ("site", "text", "z"), ("more", "boolean", True)),
        "not a document",
    ],
    "2024-03-15 00:00:00": [
        document("t-1", "b", 3, ("site", "text", "back")),
        document("T-2", "c", 2, ("site", "text", "too late")),
        document("t-4", "d", 3, ("Site", "text", "clash")),
        document("t-1", "a", 2, ("total-cost", "text", "12", "Cost"), ("when", "date", "2024-05-06")),
    ],
}
DEPLOYED = [("ANALYTICS_T_1", "db", "INTER_FACT_AWARD", name, i, kind, "YES", "old") for i, (name, kind) in enumerate([("SITE", "TEXT"), ("GONE", "NUMBER")])]


def test_replay_equals_one_run_after_another(spark):
    schemas = spark.createDataFrame([("ANALYTICS_T_1",)], "schema_name string")
    columns = spark.createDataFrame(
        DEPLOYED,
        "table_schema string, table_catalog string, table_name string, column_name string, ordinal_position int, "
        "data_type string, is_nullable string, comment string",
    )
    landing = reduce(lambda a, b: a.unionByName(b), [landing_frame(spark, raws, at) for at, raws in MONTHS.items()])

    def job():
        return ModelJob(spark, Warehouse(spark, new_workspace(spark, "test-replay")), schemas, columns)

    single, together = job(), job()
    for i, at in enumerate(MONTHS):
        single.run(landing.where(F.col("loaded_at") <= F.lit(at).cast("timestamp")), f"month-{i}")
    replay_months(together, landing)
    for table in ("inter_fact_award", "fact_award"):
        expected = {tuple(r) for r in tables_long(single.wh, table).collect()}
        assert {tuple(r) for r in tables_long(together.wh, table).collect()} == expected and len(expected) > 10
    tables = {(s, t) for s, t in single.wh.tables() if not s.startswith("_")}
    assert {(s, t) for s, t in together.wh.tables() if not s.startswith("_")} == tables
    for schema, table in tables:
        layout = [(f.name, f.dataType, f.metadata) for f in single.wh.read(schema, table).schema]
        assert [(f.name, f.dataType, f.metadata) for f in together.wh.read(schema, table).schema] == layout
    cells = {(r["tenant_schema"], r["award_id"]) for r in tables_long(together.wh).collect()}
    assert {("analytics_t_1", "b"), ("analytics_t_3", "b"), ("analytics_t_1", "empty"), ("analytics_t_2", "c")} <= cells
