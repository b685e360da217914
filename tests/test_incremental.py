"""Loading landing files one by one, in parts and all at once; made-up documents."""

import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from formloom.operators.history import version_history
from formloom.operators.versions import latest_version, stage
from formloom.plans.incremental import LandingLoader
from formloom.plans.views import publish_staging_views, read_view, tenant_overview
from formloom.sources.landing import parse_documents
from formloom.sources.warehouse import RunInterrupted, Warehouse


def document(award, version, tenant="t-1", **keys):
    return json.dumps({"tenantId": tenant, "awardId": award, "modificationNumber": version, **keys})


# File by file: its rows, then the expected counts: rows, rejected, new versions, repeated, new awards, changed awards.
FILES = [
    ("2024-01-01", "a.json", [document("A", 2), document("A", 2), document("B", 1), "broken", None], (5, 2, 2, 1, 2, 0)),
    ("2024-01-01", "b.json", [document("A", 1), document("B", 3), document("B", 2)], (3, 0, 3, 0, 0, 1)),
    ("2024-02-01", "a.json", [document("A", 2), document("A", 3, "t-2"), document("C", None), document("C", 0)], (4, 0, 3, 1, 1, 1)),
    ("2024-02-02", "c.json", ["[]"], (1, 1, 0, 0, 0, 0)),
    ("2024-03-01", "a.json", [document("A", 4), document("A", 5), document("C", None)], (3, 0, 2, 1, 0, 1)),
]


def landing(spark, files):
    rows = [(raw, f"{day} 00:00:00", name) for day, name, raws, _ in files for raw in raws]
    return spark.createDataFrame(rows, "raw string, at string, source_file string").select("raw", F.to_timestamp("at").alias("loaded_at"), "source_file")


def loader(spark, stop_after=None, root=None):
    return LandingLoader(spark, Warehouse(spark, root or tempfile.mkdtemp(prefix="run-", dir="/tmp"), stop_after))


def contents(load):
    ledger = sorted(tuple(r) for r in load.ledger().collect())
    tables = (load.history(), load.latest(), load.documents().drop("doc"), load.quarantined())
    return ledger, *[sorted((tuple(r) for r in t.collect()), key=repr) for t in tables]


@pytest.fixture(scope="module")
def at_once(spark):
    load = loader(spark)
    assert load.load(landing(spark, FILES)) == len(FILES)
    return contents(load)


def test_ledger_counts(at_once):
    assert {(str(r[1])[:10], r[0]): r[2:] for r in at_once[0]} == {(day, name): counts for day, name, _, counts in FILES}


def test_tables_equal_a_full_rebuild(spark, at_once):
    staged = stage(parse_documents(landing(spark, FILES)))
    for found, rebuilt in zip(at_once[1:3], (version_history(staged), latest_version(staged)), strict=True):
        assert found == sorted((tuple(r) for r in rebuilt.collect()), key=repr)


def test_file_by_file_gives_the_same_tables(spark, at_once):
    load = loader(spark)
    for end in range(1, len(FILES) + 1):
        load.load(landing(spark, FILES[:end]))
    assert contents(load) == at_once
    assert load.load(landing(spark, FILES)) == 0 and contents(load) == at_once


def test_a_stopped_load_is_taken_again(spark, at_once):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loader(spark, root=root).load(landing(spark, FILES[:2]))
    with pytest.raises(RunInterrupted):
        loader(spark, stop_after=1, root=root).load(landing(spark, FILES))
    load = loader(spark, root=root)
    assert load.ledger().count() == 2 and load.load(landing(spark, FILES)) == 3
    assert contents(load) == at_once


def test_random_files_in_any_portions(spark):
    rng = random.Random(4)
    files = [
        (f"2024-0{1 + i // 4}-0{1 + i % 4}", f"{i}.json", [document(f"A{rng.randrange(6)}", rng.randrange(4), n=rng.randrange(2)) for _ in range(9)], None)
        for i in range(12)
    ]
    whole, parts = loader(spark), loader(spark)
    whole.load(landing(spark, files))
    for end in (5, 12):
        parts.load(landing(spark, files[:end]))
    assert contents(parts) == contents(whole)


def test_views_show_rows_landed_later(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    field = {"id": "Total cost", "type": "number", "columnHeader": "Cost", "answer": 1}
    first = [("2024-01-01", "a.json", [document("A", 1, formElements=[field], updateDate="2024-01-01T00:00:00"), document("B", 1, "t-2")], None)]
    landing(spark, first).write.parquet(f"{folder}/award_raw.parquet")
    names = publish_staging_views(spark, folder)
    assert spark.sql(f"SELECT count(*) FROM {names[0]}").first()[0] == 2
    found = {r["tenant_id"]: tuple(r)[1:4] for r in tenant_overview(spark).collect()}
    assert found == {"t-1": ("ANALYTICS_T_1", 1, 1), "t-2": ("ANALYTICS_T_2", 1, 0)}
    later = [("2024-01-02", "b.json", [document("B", 2, "t-1"), document("C", 1, "t-3")], None)]
    landing(spark, later).write.mode("append").parquet(f"{folder}/award_raw.parquet")
    assert read_view(spark, names[2]).count() == 3
    found = {r["tenant_id"]: tuple(r)[2:4] for r in tenant_overview(spark).collect()}
    assert found == {"t-1": (2, 1), "t-2": (0, 0), "t-3": (1, 0)}
