"""Jobs on small made-up tables with literal expected rows."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from caseport.plans.repair import replace_steps, replace_steps_outbox
from caseport.operators.receipts import write_outcomes_by_entity
from caseport.operators.summaries import section_case_counts
from caseport.queries import jobs, source
from caseport.sources.reports import MissingColumnsError, extract_log_events
from snapshots import table


def write(spark, folder, **tables):
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")


LINK = "index.php?/attachments/get/"
#: Made-up cases: 1 has files in its preconditions and steps, 4 has no title, 5 could not be read.
CASES = [{"id": own, "project": "WEB", "title": f"Case {own}", "steps": [("do", "done"), ("", ""), ("again", "")], "seq": own} for own in (1, 2, 3)] + [
    {"id": 4, "project": "WEB", "seq": 4}, {"id": 5, "project": "WEB", "title": "Case 5", "fetch_error": "HTTP 500", "seq": 5}]
CASES[0] |= {"preconds": f"{LINK}7 {LINK}8 {LINK}7", "steps": [("", ""), (f"see {LINK}7 {LINK}8", f"{LINK}9 {LINK}7"), (f"then {LINK}9", "")]}
FILES = [{"attachment_id": "7", "content": b"xyz"}, {"attachment_id": "8"}, {"attachment_id": "9", "content": b"y"}]


def replies(spark, *rows):
    """Replies given as kind, record, number, status and body, each later than the one before."""
    return table(spark, "receipts", [
        {"op_id": f"{kind}|{entity}|{number}", "kind": kind, "entity_id": entity, "op_seq": number, "http_status": status, "body": body,
         "ts": datetime(2025, 1, 1, 0, 0, at)} for at, (kind, entity, number, status, body) in enumerate(rows)])


def test_step_write_with_status_200_and_an_empty_reply_is_accepted(spark):
    reply = {"kind": "add_step", "ts": datetime(2025, 1, 1)}
    receipts = table(spark, "receipts", [
        reply | {"op_id": "a", "entity_id": "QAW-1", "http_status": 200}, reply | {"op_id": "b", "entity_id": "QAW-1", "http_status": 500},
        reply | {"op_id": "c", "entity_id": "QAW-2", "http_status": 200, "body": '{"errors": [{"message": "no such test"}]}'}])
    assert {tuple(row) for row in write_outcomes_by_entity(receipts, "add_step").collect()} == {("QAW-1", 2, 1), ("QAW-2", 1, 1)}


def test_pending_cases_know_every_spelling_of_a_reported_id(spark, tmp_path):
    write(spark, tmp_path, sections=[{"id": 1, "suite_id": 1, "name": "Login", "seq": 1}],
          cases=[{"id": own, "section_id": 1, "suite_id": 1, "title": str(own), "seq": own} for own in (12, 13, 14, 15)],
          migration_report=[{"source_id": " 12 ", "seq": 1}, {"source_id": "c13", "seq": 2}, {"source_id": "C14", "seq": 3}, {"seq": 4}])
    assert [tuple(row) for row in source.pending_cases(spark, str(tmp_path)).collect()] == [(15, "15", "/root/Login")]


def test_repair_rejects_a_report_without_its_columns(spark, tmp_path):
    table(spark, "migration_report", [{"source_id": "C1", "seq": 1}]).drop("target_key").write.parquet(f"{tmp_path}/migration_report.parquet")
    with pytest.raises(MissingColumnsError):
        jobs.reconcile_steps(spark, str(tmp_path))


def test_log_messages_of_a_migration_are_recognised(spark):
    # Made-up messages in the wording of the migration job.
    logs = spark.createDataFrame([
        (None, "Created Target test case QAW-7 for Source case 12"), (None, "Error processing Source case 13: 'title'"),
        (None, "Error processing Source case 14: timed out"), (None, "Error processing Source case 17: 'no key'\ufffd"), (None, "Failed to create Target test case for Source case 15"),
        (None, "Reading case 16")], "ts timestamp, message string")
    assert {(row.type, row.case_id, row.message) for row in extract_log_events(logs).collect()} == {
        ("Created", "12", "QAW-7"), ("Processing Error", "13", "title"), ("Processing Error", "14", "timed out"), ("Processing Error", "17", "no key"),
        ("Creation Failed", "15", "target creation failed")}


def test_suites_without_placed_cases_have_a_total(spark):
    sections = table(spark, "sections", [{"id": 1, "suite_id": 10}, {"id": 2, "suite_id": 20}])
    cases = table(spark, "cases", [{"id": 5, "suite_id": 10, "section_id": 1}, {"id": 6, "suite_id": 30, "section_id": 9}, {"id": 7, "section_id": 1}])
    totals = section_case_counts(sections, cases).where("section_id is null")
    assert {(row.suite_id, row.cases) for row in totals.collect()} == {(10, 1), (20, 0), (30, 0), (None, 1)}


def test_replacing_steps_again_changes_nothing(spark):
    # Made-up steps: one test is linked to a case, one is not.
    steps = spark.createDataFrame([(1, 1, "Open", "", "Shown"), (1, 2, "Save", "", "Saved")], "case_id bigint, position int, action string, data string, result string")
    issues = table(spark, "target_issues", [{"issue_id": "10", "key": "T-1", "source_ref": "C1"}, {"issue_id": "20", "key": "T-2"}])
    tests = table(spark, "target_tests", [{"issue_id": "10", "steps": [("a", "Old", "", "")]}, {"issue_id": "20", "steps": [("b", "Own", "", "")]}])
    once = replace_steps(steps, issues, tests)
    rows = sorted(tuple(row) for row in once.collect())
    assert rows == [("10", 1, "Open", "", "Shown"), ("10", 2, "Save", "", "Saved"), ("20", 1, "Own", "", "")]
    step = F.struct("position", F.lit("new").alias("id"), "action", "data", "result")
    again = once.groupBy("issue_id").agg(F.transform(F.array_sort(F.collect_list(step)), lambda own: own.dropFields("position")).alias("steps"))
    assert sorted(tuple(row) for row in replace_steps(steps, issues, again).collect()) == rows


def test_replacing_steps_writes_each_test_and_moves_their_text_once(spark):
    steps = spark.createDataFrame([(1, 1, "Open", "", "Shown"), (1, 2, "Save", "", ""), (3, 1, "Close", "", "")], "case_id bigint, position int, action string, data string, result string")
    # Made-up odd rows: a key that two tests share, a test without a key, repeated rows, and tests whose steps or case are missing.
    issues = table(spark, "target_issues", [{"issue_id": own, "key": key, "source_ref": ref} for own, key, ref in [
        ("10", "T-1", " C1 "), ("10", "T-1", " C1 "), ("20", "T-2", "C3"), ("30", "T-2", "C3"), ("40", None, "C3"), ("50", "T-5", "c1"), ("60", "T-6", "C9"), ("70", "T-7", "C3")]])
    tests = table(spark, "target_tests", [{"issue_id": own, "steps": own_steps} for own, own_steps in [
        ("10", [("a", "Old", "", "")]), ("10", [("a", "Old", "", "")]), ("20", None), ("30", [("b", "Old", "", ""), (None, "Old", "", "")]), ("40", []), ("50", [("c", "Own", None, "")])]])
    planned = replace_steps_outbox(steps, issues, tests).distinct()
    assert sorted((row.op_id, row.payload) for row in planned.collect()) == [
        ("add_step|T-1|2", '{"action":"Open","data":"","result":"Shown"}'), ("add_step|T-1|3", '{"action":"Save","data":"","result":""}'),
        ("add_step|T-2|1", '{"action":"Close","data":"","result":""}'), ("add_step|T-2|3", '{"action":"Close","data":"","result":""}'),
        ("remove_step|T-1|0", '{"id":"a"}'), ("remove_step|T-2|0", '{"id":"b"}'), ("remove_step|T-2|1", "{}")]
    replaced = replace_steps(steps, issues, tests)
    assert sorted(tuple(row) for row in replaced.collect()) == [
        ("10", 1, "Open", "", "Shown"), ("10", 1, "Open", "", "Shown"), ("10", 2, "Save", "", ""), ("10", 2, "Save", "", ""),
        ("20", 1, "Close", "", ""), ("30", 1, "Close", "", ""), ("40", 1, "Close", "", ""), ("50", 1, "Own", None, "")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for frame in (replace_steps_outbox(steps, issues, tests), replace_steps(steps, issues, tests)):
            nodes = spark._jvm.PythonSQLUtils.explainString(frame._jdf.queryExecution(), "formatted").split("\n\n")
            assert sum("Exchange\n" in node and "action#" in node for node in nodes) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
