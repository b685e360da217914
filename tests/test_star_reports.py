"""Year-end snapshots, dimension tables, portfolios and field mapping on made-up documents."""

import json

from conftest import landing_frame
from test_job_options import document, new_job

from formloom.operators.fields import form_elements
from formloom.operators.mapping import field_features, map_fields
from formloom.operators.versions import stage
from formloom.plans.dimensions import column_names, dimension_name, write_dimensions
from formloom.plans.portfolio import portfolio
from formloom.plans.yearly import write_year_ends
from formloom.sources.landing import parse_documents


def saved(award, version, day, cost, tenant="t-1", **more):
    elements = [] if cost is None else [{"id": "Cost", "type": "number", "columnHeader": "Cost", "answer": cost}]
    return json.dumps({"tenantId": tenant, "awardId": award, "modificationNumber": version, "updateDate": day and f"{day}T00:00:00", "formElements": elements, **more})


def test_year_end_snapshots(spark):
    docs = [
        saved("A", 1, "2020-03-01", "1"),
        saved("A", 3, "2020-12-31", "3"),
        saved("A", 2, "2021-05-01", "2"),  # lower version, saved later: replaces nothing
        saved("A", 4, "2023-01-01", None, tenant="t-2"),
        saved("A", 9, None, "9"),
        saved("B", 1, "2021-01-01", "n/a"),
        saved("C", 1, "2021-01-01", "5", tenant="t.3"),
        saved("D", 1, "2023-02-01", "7", tenant="t-2"),
    ]
    table = write_year_ends(new_job(spark), landing_frame(spark, [*docs, docs[0]]), "1")
    rows = table.collect()
    assert len({(r["year"], r["award_id"], r["column_name"]) for r in rows}) == len(rows)
    costs = {(r["year"], r["award_id"]): r["value_json"] for r in rows if r["column_name"] == "cost"}
    assert costs == {(2020, "A"): "3", (2021, "A"): "3", (2023, "D"): "7"}
    tenants = {(r["year"], r["award_id"]): (r["sqlized_tenant_id"], r["value_json"]) for r in rows if r["column_name"] == "tenant_id"}
    assert tenants == {
        (2020, "A"): ("t_1", '"t-1"'),
        (2021, "A"): ("t_1", '"t-1"'),
        (2021, "B"): ("t_1", '"t-1"'),
        (2023, "A"): ("t_2", '"t-2"'),
        (2023, "B"): ("t_1", '"t-1"'),
        (2023, "D"): ("t_2", '"t-2"'),
    }
    assert write_year_ends(new_job(spark), landing_frame(spark, ["", None]), "1").count() == 0


def test_dimension_tables(spark):
    people = [{"name": "Ann", "Name": "A", "role": None, "member": 1}, {"name": "Bo"}, {}, "Cy", 7]
    fields = [("team", "People ", people), ("lead", "people", {"member": 1, "name": "Ann", "Name": "A"}), ("unit", "Org-Unit", "x"), ("tags", None, ["a"])]
    elements = [{"id": i, "type": "text", "cayuseType": c, "answer": a, "extraSettings": {"multi": True}} for i, c, a in fields]
    elements[1]["cayuseType"] = "people "
    job = new_job(spark)
    result = job.run(landing_frame(spark, [json.dumps({"tenantId": "t", "awardId": "A", "modificationNumber": 1, "formElements": elements})]), "1")
    members = write_dimensions(job, result.plans, "1").collect()
    assert {(r["table_name"], r["member"]) for r in members} == {
        ("dim_people_", '{"Name":"A","member":1,"name":"Ann","role":null}'),
        ("dim_people_", '{"Name":"A","member":1,"name":"Ann"}'),
        ("dim_people_", '{"name":"Bo"}'),
        ("dim_people_", '"Cy"'),
        ("dim_people_", "7"),
        ("dim_org_unit", '"x"'),
    }
    table = job.wh.read("analytics_t", "dim_people_")
    assert {f.metadata.get("comment") for f in table.schema.fields} == {None, "Name", "name", "member", "value"}
    ann = next(r for r in table.collect() if r["member"].endswith('"Ann"}'))
    assert sorted(v for v in ann[1:] if v is not None) == ['"A"', '"Ann"', "1"]
    assert dimension_name("Admin  units") == "dim_admin_units" and column_names(["a", "A", "a_2"]) == {"A": "A", "a": "a_2", "a_2": "a_2_2"}


def test_portfolio_counts_awards_under_each_pair(spark):
    docs = [
        document("a", "1", {"Sponsor": ("text", ["X", "Y"]), "Admin_unit": ("text", "u"), "total_amount": ("number", "10")}),
        document("a", "2", {"Sponsor": ("text", "X"), "total_amount": ("number", None)}),
        document("a", "3", {"Sponsor": ("text", "X"), "Admin_unit": ("text", "u"), "total_amount": ("number", 5)}),
        document("b", "4", {"total_amount": ("text", "5")}),
    ]
    job = new_job(spark)
    job.run(landing_frame(spark, docs), "1")
    found = {tuple(r)[:3]: (r["awards"], r["total_amount"] and int(r["total_amount"])) for r in portfolio(job.wh, "sponsor", "admin_unit", "total_amount").collect()}
    assert found == {
        ("analytics_a", "X", "u"): (2, 15),
        ("analytics_a", "Y", "u"): (1, 10),
        ("analytics_a", "X", None): (1, None),
        ("analytics_b", None, None): (1, None),
    }


def test_fields_are_mapped_by_header_or_answers(spark):
    docs, decisions = [], []
    for n in range(6):
        # Every second form names its fields, the others have numbered ones that only answers explain.
        ids = ["Start day", "Funding body", "Remarks"] if n % 2 else ["f1", "f2", "f3"]
        answers = [f"202{n}-01-05", f"Foo{n} Board", n * 1000]
        docs.append(document(f"t{n}", f"a{n}", {i: ("text", a) for i, a in zip(ids, answers, strict=True)}))
        if n < 4:
            decisions += [(f"t{n}", i, name) for i, name in zip(ids, ["start_date", "sponsor", None], strict=True)]
    elements = form_elements(stage(parse_documents(landing_frame(spark, docs))))
    mappings = spark.createDataFrame(decisions, "tenant_id string, field_id string, shared_name string")
    found = {(r["tenant_id"], r["field_id"]): r for r in map_fields(field_features(elements), mappings).collect()}
    assert len(found) == 18
    for tenant, ids in (("t4", ["f1", "f2", "f3"]), ("t5", ["Start day", "Funding body", "Remarks"])):
        assert [found[tenant, i]["predicted_name"] for i in ids] == ["start_date", "sponsor", None]
        assert not any(found[tenant, i]["mapped"] for i in ids)
    assert found["t0", "f2"]["shared_name"] == "sponsor" and all(0 < r["confidence"] <= 1 for r in found.values())
    untaught = map_fields(field_features(elements), mappings.limit(0)).collect()
    assert len(untaught) == 18 and {(r["predicted_name"], r["confidence"]) for r in untaught} == {(None, None)}
