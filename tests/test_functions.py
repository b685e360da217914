"""Column functions: names, JSON reading, casts, arrays."""

from pyspark.sql import functions as F

from formloom.functions import json as J
from formloom.functions.arrays import array_difference, literal_list_split
from formloom.functions.casts import cast_value
from formloom.functions.names import normalize_field_id, normalize_tenant_id


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_normalize_field_id_cases(spark):
    cases = {
        "total-cost": "total_cost",
        "a__b": "a_b",
        "café": "caf_",
        "order": "_order",
        "current date": "_current_date",
        "1st date": "_1st_date",
        "": "_",
        " 1": "_1",
        "予算": "_",
        "Sponsor": "Sponsor",
        "select": "_select",
        "1" * 300: "_" + "1" * 249,
    }
    rows = spark.createDataFrame([(k,) for k in cases] + [(None,)], "x string")
    got = {r["x"]: r["y"] for r in rows.select("x", normalize_field_id("x").alias("y")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_normalize_field_id_laws(spark):
    ids = ["a b", "9x", "__", "WHERE", "tötal-cöst", "x" * 400, "a-b", "a_b", "a.b.c"]
    df = spark.createDataFrame([(i,) for i in ids], "x string").select(normalize_field_id("x").alias("y"))
    df = df.select("y", normalize_field_id("y").alias("z"))
    for r in df.collect():
        assert r["y"] == r["z"]
        assert len(r["y"]) <= 250
        assert r["y"][0].isalpha() or r["y"][0] == "_"
        assert all(c.isascii() and (c.isalnum() or c == "_") for c in r["y"])


def test_normalize_tenant_id(spark):
    assert _one(spark, normalize_tenant_id("x"), "a-b--c") == "a_b__c"
    assert _one(spark, normalize_tenant_id("x"), "a.b") == "a.b"
    assert _one(spark, normalize_tenant_id("x"), "y" * 300) == "y" * 254


def test_array_size(spark):
    cases = {
        '{"a": [1, "x", "true", null, {"b": [1, 2]}, [3], 1.5, 12345678901234567890]}': 8,
        '{"a": []}': 0,
        '{"a": {"b": 1}}': None,
        '{"a": "[1]"}': None,
        '{"a": null}': None,
        '{"b": [1]}': None,
    }
    for text, size in cases.items():
        assert _one(spark, J.array_size(F.parse_json("x"), "a"), text) == size, text


def test_iso_timestamp(spark):
    cases = {
        '"2019-08-12T21:36:39.244Z"': "2019-08-12 21:36:39.244000",
        '"2019-08-12 21:36:39"': "2019-08-12 21:36:39",
        '"2019-08-12T21:36:39.123456789+02:00"': "2019-08-12 21:36:39.123456",
        '"not a date"': None,
        '""': None,
        "1574022428591": None,
        '"2019-02-30T00:00:00"': None,
        '"2019-08-12"': None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    out = df.select("x", J.iso_timestamp(F.parse_json("x")).cast("string").alias("t")).collect()
    for r in out:
        want = cases[r["x"]]
        if want is None:
            assert r["t"] is None, r["x"]
        else:
            assert r["t"].rstrip("0").rstrip(".") == want.rstrip("0").rstrip("."), r["x"]


def test_version_number(spark):
    cases = {"3": 3.0, '"12"': 12.0, '"1.5"': 1.5, '""': None, "null": None, '"v2"': None, "true": None}
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    for r in df.select("x", J.version_number(F.parse_json("x")).alias("v")).collect():
        assert r["v"] == cases[r["x"]], r["x"]


def test_casts(spark):
    def cast(text, t):
        df = spark.createDataFrame([(text,)], "x string")
        return df.select(cast_value(F.parse_json("x"), t).cast("string").alias("v")).first()["v"]

    assert cast("10.5", "decimal(38,0)") == "11"
    assert cast("-2.5", "decimal(38,0)") == "-3"
    assert cast('"12"', "decimal(38,0)") == "12"
    assert cast('"12,500.00"', "decimal(38,0)") is None
    assert cast('"N/A"', "decimal(38,0)") is None
    assert cast('"2022-03-04"', "date") == "2022-03-04"
    assert cast('"2019-09-18T00:00:00Z"', "date") == "2019-09-18"
    assert cast('"04/05/2023"', "date") is None
    assert cast('" Yes "', "boolean") == "true"
    assert cast('"0"', "boolean") == "false"
    assert cast("1", "boolean") is None
    assert cast("true", "boolean") == "true"
    assert cast('"abc"', "string") == "abc"
    assert cast("5", "string") == "5"
    assert cast("null", "string") is None


def test_array_difference_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([([1], [1, 2, 2, 3, None])], "a array<int>, b array<int>")
    assert df.select(array_difference("a", "b").alias("d")).first()["d"] == [2, 2, 3, None]


def test_literal_list_split(spark):
    df = spark.createDataFrame([('["New York","a,b"]',), ("[]",), ("NSF",)], "x string")
    got = [r["p"] for r in df.select(literal_list_split("x").alias("p")).collect()]
    assert got == [['"NewYork"', '"a', 'b"'], [""], ["NSF"]]


def test_object_items_keep_places_and_take_objects_only(spark):
    text = '{"k": [{"id": 7, "type": null, "n": {"m": true}}, 3, null, ["id"], {"type": {"a": 1}, "n": "m"}, {}]}'
    doc = spark.createDataFrame([(text,), ('{"k": {"id": 1}}',), ("{}",)], "t string").select(F.parse_json("t").alias("doc"))
    items = [r[0] for r in doc.select(J.object_items("doc", "k", "id: variant, type: string, n: struct<m: string>").alias("i")).collect()]
    assert items[1:] == [None, None]
    assert [None if i is None else (i["id"] and i["id"].toPython(), i["type"], i["n"] and i["n"]["m"]) for i in items[0]] == [
        (7, None, "true"),
        None,
        None,
        None,
        (None, '{"a":1}', None),
        (None, None, None),
    ]
