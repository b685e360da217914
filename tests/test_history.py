"""Version history against brute force, with one award that holds most versions."""

import hashlib
import json
from collections import Counter, defaultdict
from functools import reduce

import pytest
from conftest import landing_frame
from formloom.operators import history
from formloom.operators.versions import stage
from formloom.sources.landing import parse_documents

CHUNKS = 7
LOADS = ["2024-01-01 00:00:00", "2024-01-02 12:00:00", "2024-01-04 00:00:01"]


def made_up_versions():
    """Documents made up for the test: (raw text, number of the load), with repeats, ties and missing numbers."""
    rows = []
    for i in range(90):
        award = "draft" if i % 3 else f"a{i % 9}"
        items = [{"id": f"f{k}", "type": "text", "answer": [None, i // 4, "x", [k]][(i + k) % 4]} for k in range(i % 5)]
        doc = {"tenantId": f"t{i % 2}", "awardId": award, "statusKey": [None, "open", "done"][i // 5 % 3], "formElements": items}
        if i % 11:
            doc["modificationNumber"] = i * 7 % 40
        if i % 4:
            doc["updateDate"] = f"2023-01-{i * 5 % 28 + 1:02d}T00:00:00"
        rows += [(json.dumps(doc), load) for load in {i % 3, i * i % 3}]
    return rows


@pytest.fixture(scope="module")
def staged(spark):
    rows = made_up_versions()
    loads = [landing_frame(spark, [raw for raw, n in rows if n == load], at) for load, at in enumerate(LOADS)]
    return stage(parse_documents(reduce(lambda a, b: a.unionByName(b), loads))).cache()


@pytest.fixture(scope="module")
def awards(staged):
    """The versions of each award, least first: (SHA-256, document, load times, staged row)."""
    loads, found = defaultdict(set), {}
    texts = {hashlib.sha256(raw.encode()).hexdigest(): json.loads(raw) for raw, _ in made_up_versions()}
    for r in staged.drop("doc").collect():
        loads[r["raw_sha256"]].add(r["loaded_at"])
        found[r["raw_sha256"]] = r
    by_award = defaultdict(list)

    def ranking(item):
        sha, r = item
        return r["version"] is not None, r["version"] or 0, str(r["update_ts"] or ""), sha

    for sha, r in sorted(found.items(), key=ranking):
        by_award[r["award_id"]].append((sha, texts[sha], loads[sha], r))
    return by_award


def test_versions_are_cut_into_chunks(staged):
    rows = history.in_chunks(history.distinct_versions(staged), CHUNKS)
    assert rows.where("award_id = 'draft'").select("_chunk").distinct().count() > 2


def test_ranks_and_intervals(staged, awards):
    found = {r["raw_sha256"]: r for r in history.version_history(staged, CHUNKS).collect()}
    spans = {r["raw_sha256"]: r for r in history.header_history(staged, chunks=CHUNKS).collect()}
    assert len(found) == len(spans) == sum(map(len, awards.values()))
    for versions in awards.values():
        for i, (sha, doc, loads, _) in enumerate(versions):
            after = versions[i + 1][3] if i + 1 < len(versions) else None
            assert (found[sha]["rank"], found[sha]["is_latest"]) == (i + 1, after is None)
            assert (found[sha]["first_loaded"], found[sha]["last_loaded"]) == (min(loads), max(loads))
            assert (spans[sha]["valid_to"], spans[sha]["is_current"]) == (after and after["update_ts"], after is None)
            assert spans[sha]["status_key"] == doc["statusKey"]


def test_changes_between_versions(staged, awards):
    sets, answers, moves = {}, {}, Counter()
    for versions in awards.values():
        for (old_sha, old, _, _), (sha, new, _, row) in zip(versions, versions[1:]):
            before, now = ({e["id"]: e["answer"] for e in d["formElements"]} for d in (old, new))
            sets[sha] = (old_sha, [k for k in now if k not in before], [k for k in before if k not in now])
            for k in before.keys() | now.keys():
                if before.get(k) != now.get(k):
                    answers[sha, k] = (before.get(k), now.get(k))
            if old["statusKey"] != new["statusKey"]:
                moves[row["sqlized_tenant_id"], old["statusKey"], new["statusKey"]] += 1
    found = history.field_set_changes(staged, chunks=CHUNKS).collect()
    assert {r["raw_sha256"]: (r["prev_raw_sha256"], r["gained"], r["lost"]) for r in found} == sets
    found = history.answer_changes(staged, chunks=CHUNKS).collect()
    assert {(r["raw_sha256"], r["form_id"]): tuple(v and json.loads(v) for v in (r["old_json"], r["new_json"])) for r in found} == answers
    assert {tuple(r)[:3]: r["transitions"] for r in history.status_transitions(staged, chunks=CHUNKS).collect()} == moves


def test_late_arrivals(staged, awards):
    expected = {}
    for versions in awards.values():
        for i, (sha, _, loads, _) in enumerate(versions):
            newer = min((min(v[2]) for v in versions[i + 1 :]), default=None)
            expected |= {(sha, at): newer for at in loads if newer and newer < at}
    found = history.late_arrivals(staged, CHUNKS).collect()
    assert {(r["raw_sha256"], r["loaded_at"]): r["newer_loaded_at"] for r in found} == expected and expected
    assert all(r["lag_seconds"] == int((r["loaded_at"] - r["newer_loaded_at"]).total_seconds()) for r in found)
