"""Type suggestions for unmapped form types and cross-tenant field matching."""

import json

from conftest import landing_frame
from formloom.operators import fields, matching
from formloom.operators.versions import stage
from formloom.sources.landing import parse_documents


def _docs():
    # Made-up documents: typed fields teach what numbers, dates and flags look like.
    out = []
    for i in range(12):
        els = [
            {"id": "amount", "type": "number", "columnHeader": "Amount", "answer": 100 + i},
            {"id": "start", "type": "date", "columnHeader": "Start", "answer": f"2022-01-{i + 1:02d}"},
            {"id": "flag", "type": "boolean", "columnHeader": "Flag", "answer": i % 2 == 0},
            {"id": "note", "type": "text", "columnHeader": "Note", "answer": f"note {i}"},
            {"id": "budget", "type": "currency", "columnHeader": "Budget", "answer": 5000 + i},
            {"id": "opened", "type": "DATE", "columnHeader": "Opened", "answer": f"2021-03-{i + 1:02d}"},
        ]
        tenant = "t-a" if i % 2 else "t-b"
        out.append(json.dumps({"tenantId": tenant, "awardId": f"a{i}", "modificationNumber": 1, "formElements": els}))
    return out


def test_suggest_types(spark):
    staged = stage(parse_documents(landing_frame(spark, _docs())))
    elements = fields.form_elements(staged)
    cat = fields.with_types(fields.current_definitions(fields.field_history(elements)))
    got = {(r["sqlized_tenant_id"], r["sqlized_id"]): r["suggested_type"] for r in matching.suggest_types(cat, matching.answer_profiles(elements)).collect()}
    assert got[("t_a", "budget")] == "decimal(38,0)"
    assert got[("t_b", "opened")] == "date"
    assert ("t_a", "amount") not in got


def test_match_fields_groups_by_header(spark):
    staged = stage(parse_documents(landing_frame(spark, _docs())))
    cat = fields.with_types(fields.current_definitions(fields.field_history(fields.form_elements(staged))))
    m = matching.match_fields(cat).collect()
    groups = {}
    for r in m:
        groups.setdefault(r["match_key"], set()).add(r["sqlized_tenant_id"])
    assert groups["header:amount"] == {"t_a", "t_b"}
    assert all(r["tenants"] == 2 for r in m)
