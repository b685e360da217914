"""Landing parse reasons and the version ranking, checked by brute force."""

import hashlib
import json
import random

from pyspark.sql import functions as F

from conftest import landing_frame
from formloom.operators.versions import current_awards, latest_version, stage
from formloom.sources.landing import parse_documents


def test_parse_reasons(spark):
    # Made-up landing rows covering every rejection reason.
    raws = [
        None,
        "",
        '{"tenantId":"t","awardId":"a"',
        '{"tenantId":"t","awardId":"a","awardId":"b"}',
        '{"tenantId":"t","awardId":"a","x":{"k":1,"k":2}}',
        '{"tenantId":"t","awardId":"a"} x',
        '{"tenantId":"t","awardId":"a"}{"b":1}',
        "[1,2]",
        '"text"',
        '{"awardId":"a"}',
        '{"tenantId":"","awardId":"a"}',
        '{"tenantId":"t","awardId":7}',
        ' {"tenantId":"t", "awardId":"a", "s":"}{"} ',
        "{'tenantId':'t','awardId':'a'}",
    ]
    want = [
        "null_raw", "bad_json", "bad_json", "bad_json", "bad_json", "bad_json", "bad_json",
        "not_object", "not_object", "missing_tenant", "missing_tenant", "missing_award", None, "bad_json",
    ]
    rows = parse_documents(landing_frame(spark, raws)).collect()
    assert [r["reason"] for r in rows] == want
    assert [r["is_valid"] for r in rows] == [w is None for w in want]
    assert rows[0]["raw_sha256"] is None
    assert rows[12]["raw_sha256"] == hashlib.sha256(raws[12].encode()).hexdigest()


def _rank_key(d):
    v = d.get("modificationNumber")
    version = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if isinstance(v, str):
        try:
            version = float(v) if v.replace(".", "", 1).lstrip("-").isdigit() else None
        except ValueError:
            version = None
    ts = d.get("updateDate")
    return (version is not None, version or 0.0, ts is not None, ts or "")


def test_latest_version_matches_brute_force(spark):
    rng = random.Random(7)
    docs = []
    for i in range(300):
        award = f"A{rng.randrange(20)}" if rng.random() < 0.8 else "00000000-0000-0000-0000-000000000000"
        d = {"tenantId": f"t-{rng.randrange(3)}", "awardId": award}
        r = rng.random()
        if r < 0.6:
            d["modificationNumber"] = rng.randrange(5)
        elif r < 0.7:
            d["modificationNumber"] = str(rng.randrange(5))
        elif r < 0.8:
            d["modificationNumber"] = None
        if rng.random() < 0.8:
            d["updateDate"] = f"2020-01-{rng.randrange(1, 28):02d}T00:00:00"
        d["n"] = rng.randrange(4)
        docs.append(json.dumps(d))
    docs += docs[:30]  # exact repeats
    staged = stage(parse_documents(landing_frame(spark, docs)))
    got = {r["award_id"]: r for r in latest_version(staged).collect()}

    expected = {}
    for raw in docs:
        d = json.loads(raw)
        sha = hashlib.sha256(raw.encode()).hexdigest()
        key = (_rank_key(d), sha)
        a = d["awardId"]
        best, n = expected.get(a, (None, 0))
        expected[a] = (max(best, (key, d["tenantId"])) if best else (key, d["tenantId"]), n + 1)
    assert set(got) == set(expected)
    for a, ((key, tenant), n) in expected.items():
        assert got[a]["raw_sha256"] == key[1]
        assert got[a]["tenant_id"] == tenant
        assert got[a]["versions_seen"] == n


def test_latest_version_reads_once_and_reduces_before_the_shuffle(spark):
    docs = ['{"tenantId":"t","awardId":"a","modificationNumber":1}']
    staged = stage(parse_documents(landing_frame(spark, docs)))
    plan = latest_version(staged)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and plan.count("parseJson") == 1
    current = current_awards(staged)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in current and current.count("parseJson") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_parse_runs_once_per_row(spark):
    parsed = parse_documents(landing_frame(spark, ['{"tenantId":"t","awardId":"a"}']))
    plan = stage(parsed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
