"""Run histories, folder trees, lost references, updates of edited cases and the state of writes, with literal expected rows."""

import json
import random
from datetime import datetime, timedelta

import pytest

from caseport.operators.history import case_run_history, requirement_coverage
from caseport.plans.backrefs import restore_back_references
from caseport.plans.updates import update_documents
from caseport.streaming.writes import read_write_status, stream_write_status
from snapshots import table


def rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


def at(day, hour=0):
    return datetime(2025, 1, day, hour)


def test_a_series_of_failures_is_followed_over_days(spark):
    results = {1: [(5, at(1)), (5, at(1, 2)), (1, at(2)), (5, at(2, 1)), (3, at(2, 3)), (5, at(3)), (5, at(4, 1))], 2: [(5, None), (5, at(1))], 3: [(5, at(1)), (8, at(2)), (4, at(3))]}
    landed = [{"test_id": case * 100 + number, "case_id": case, "status_id": status, "tested_on": when, "seq": number}
              for case, own in results.items() for number, (status, when) in enumerate(own)]
    cases = table(spark, "cases", [{"id": case, "seq": case} for case in (1, 2, 3, 4, 4)])
    found = case_run_history(cases, table(spark, "run_tests", landed[::-1] + landed[:3]))
    assert rows(found) == [(1, 6, 5, at(4, 1), 2, at(2, 1)), (2, 2, 5, at(1), 0, None), (3, 2, 4, at(3), 1, None), (4, 0, None, None, 0, None)]


@pytest.mark.parametrize("seed", range(3))
def test_histories_match_a_plain_loop(spark, seed):
    draw = random.Random(seed)
    landed = [{"test_id": number, "case_id": draw.choice([1, 1, 1, 2, None]), "status_id": draw.choice([1, 5, 5, 3, None]), "seq": draw.randrange(50),
               "tested_on": draw.choice([None, at(1) + timedelta(hours=draw.randrange(200))])} for number in range(120)]
    expected = []
    for case in (1, 2):
        own = sorted((r for r in landed if r["case_id"] == case and r["status_id"] in (1, 5)), key=lambda r: (r["tested_on"] or datetime.min, r["seq"], r["test_id"]))
        since, changes = None, 0
        for before, result in zip([None, *own], own):
            changes += before is not None and before["status_id"] != result["status_id"]
            if result["status_id"] != 5:
                since = None
            elif before is None or before["status_id"] != 5:
                since = result["tested_on"]
        expected.append((case, len(own), own[-1]["status_id"], own[-1]["tested_on"], changes, since))
    assert rows(case_run_history(table(spark, "cases", [{"id": 1}, {"id": 2}]), table(spark, "run_tests", landed))) == expected


def test_requirements_count_each_case_once(spark):
    cases = table(spark, "cases", [{"id": 1, "refs": "r-1, R-1 ,,R-2"}, {"id": 2, "refs": "R-1"}, {"id": 3, "refs": " , "}, {"id": 4}, {"id": 5, "refs": "R-3"}])
    issues = table(spark, "target_issues", [{"issue_id": str(own), "issue_type": kind, "source_ref": ref} for own, (kind, ref) in enumerate(
        [("Test", "c1"), ("Test", "S1 C1"), ("Bug", "C2"), ("Test", "C55")])])
    results = table(spark, "run_tests", [{"test_id": own, "case_id": own, "status_id": 5, "seq": own} for own in (1, 2)])
    assert rows(requirement_coverage(cases, issues, results)) == [("R-1", 2, 1, 0, 1), ("R-2", 1, 1, 0, 1), ("R-3", 1, 0, 0, 0)]


def test_the_first_kind_of_evidence_decides_on_a_lost_reference(spark, tmp_path):
    issue = lambda own, summary=None, ref=None: {"issue_id": f"i{own}", "key": f"T-{own}", "issue_type": "Test", "summary": summary, "source_ref": ref}
    issues = table(spark, "target_issues", [issue(1, "Same"), issue(2, "Same", "S2"), issue(3, "Same"), issue(4, " "), issue(5, "Two lines", "Cx"), issue(6, "Same", "x c1")])
    receipts = table(spark, "receipts", [{"kind": "create_issue", "entity_id": entity, "body": body} for entity, body in (
        ("C1", '{"key": " t-1"}'), ("C1", '{"key": "T-1"}'), ("C99", '{"key": "T-2"}'), ("C2", '{"key": "T-2'))])
    report = table(spark, "migration_report", [{"source_id": " 2", "target_key": "t-2 "}, {"source_id": "C3", "target_key": "T-2"}, {"source_id": "C2", "target_key": "T-1"}])
    cases = table(spark, "cases", [{"id": 1, "title": "Same"}, {"id": 2, "title": "Same"}, {"id": 3, "title": "Two\r\nlines"}, {"id": 4, "title": " "}])
    written = restore_back_references(issues, receipts, report, cases, str(tmp_path))
    assert rows(spark.read.parquet(written["report"])) == [
        ("i1", "T-1", 1, "reply", 1), ("i2", "T-2", None, "report", 2), ("i3", "T-3", None, "title", 2), ("i4", "T-4", None, None, 0), ("i5", "T-5", 3, "title", 1)]
    sent = {row.entity_id: json.loads(row.payload) for row in spark.read.parquet(written["outbox"]).collect()}
    assert sent == {"T-1": {"issue_id": "i1", "source_ref": "C1"}, "T-5": {"issue_id": "i5", "source_ref": "C3"}}


def test_updates_hold_what_differs_in_the_target(spark, tmp_path):
    version = lambda own, day, **columns: {"id": own, "project": "A", "suite_id": 1, "title": f"Case {own}", "updated_on": at(day), "seq": own * 10 + day} | columns
    versions = table(spark, "cases", [
        version(1, 1, refs="R", steps=[("do", "")]), version(1, 5, title="New", steps=[("do", ""), ("", "")]),
        version(2, 1, description="<b>a</b>"), version(2, 5, description="a"), version(3, 5, steps=[("x", "y")]),
        version(4, 1), version(4, 5, title=None), version(5, 1), version(5, 5, title="b", fetch_error="HTTP 500"),
        version(6, 1, steps=[("do", "")]), version(6, 5, steps=None), version(7, 1, project="B", brand=1), version(7, 5)])
    issues = table(spark, "target_issues", [{"issue_id": f"i{own}", "key": f"T-{own}", "issue_type": "Test", "source_ref": f"C{own}", "created": at(3)} for own in range(1, 8)])
    mappings = table(spark, "mappings", [{"map_name": "profile.field_group", "code": "B", "value": "brand", "ord": 1}])
    written = update_documents(versions, issues, mappings, str(tmp_path))
    found = {row.case_id: (dict(row.fields), row.steps and [tuple(step) for step in row.steps]) for row in spark.read.parquet(written["documents"]).collect()}
    assert set(found) == {1, 3, 6, 7}
    assert found[1] == ({"refs": None, "summary": "New"}, None) and found[6] == ({}, [])
    assert len(found[3][0]) == 14 and list(found[3][0]) == sorted(found[3][0]) and found[3][1] == [("x", "", "y")]
    assert found[7] == ({"feature": None, "labels": None}, None)
    lines = {line["target_key"]: line for line in map(json.loads, (row.value for row in spark.read.text(written["json"]).collect()))}
    assert lines["T-1"] == {"issue_id": "i1", "target_key": "T-1", "fields": {"refs": None, "summary": "New"}}
    assert lines["T-6"] == {"issue_id": "i6", "target_key": "T-6", "fields": {}, "steps": []} and "squad" not in lines["T-3"]["fields"] and "T-7" not in lines
