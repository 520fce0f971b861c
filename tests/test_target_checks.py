"""Checks of a migrated target, merged tests, option checks, import documents and recreated test plans, with literal expected rows."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from caseport.operators.catalog import preflight_options
from caseport.operators.ordering import number_rows, skip_first
from caseport.plans import sinks
from caseport.plans.duplicates import merged_runs, repeated_tests
from caseport.plans.updates import differences
from caseport.plans.verification import changed_cases, verify_migration
from snapshots import table


def rows(frame):
    return sorted(tuple(row) for row in frame.collect())


def test_each_case_gets_the_first_verdict_that_holds(spark):
    cases = table(spark, "cases", [{"id": own, "title": f"Case\n{own}", "steps": [("do", ""), ("", "")], "seq": own} for own in range(1, 11)])
    issue = lambda own, ref, summary=None: {"issue_id": f"i{own}", "key": f"QAW-{own}", "issue_type": "Test", "source_ref": ref, "summary": summary, "seq": own}
    issues = table(spark, "target_issues", [
        issue(1, "C1", "Case 1"), issue(2, " c2 ", "Case 2"), issue(12, "C2", "Case 2"), issue(3, "C3", "Case 3"), issue(4, "C4", "Other"),
        issue(5, "C5", "Case 5"), issue(6, "C6", "Case 6"), issue(7, "S1 C7", "Case 7"), issue(17, "C7", "Case 7"), issue(8, "C8, C88", "Case 8"),
        issue(9, "C9", "Case 9") | {"issue_type": "Bug"}, issue(10, "C10", "Case 10")])
    test = lambda own, folder=None, steps=1: {"issue_id": f"i{own}", "folder": folder, "steps": None if steps is None else [("a", "", "", "")] * steps}
    tests = table(spark, "target_tests", [test(1, "/a"), test(1, "/a"), test(2), test(4), test(5, "/old"), test(6, "/a", 2), test(17), test(8, ""), test(10, "/", None)])
    report = table(spark, "migration_report", [
        {"target_key": "QAW-1", "folder": "b", "seq": 1}, {"target_key": "qaw-1", "folder": "a", "seq": 2}, {"target_key": "QAW-5", "folder": "new", "seq": 3}])
    assert rows(verify_migration(cases, issues, tests, report)) == [
        (1, "QAW-1", 1, "Correct"), (2, "QAW-2", 2, "Duplicated"), (3, "QAW-3", 1, "Unreadable"), (4, "QAW-4", 1, "Wrong Title"), (5, "QAW-5", 1, "Wrong Folder"),
        (6, "QAW-6", 1, "Wrong Step Count"), (7, "QAW-17", 1, "Correct"), (8, "QAW-8", 0, "Correct"), (9, None, 0, "Missing"), (10, "QAW-10", 1, "Unreadable")]


def test_changes_are_told_from_the_version_that_was_migrated(spark):
    day = lambda number: datetime(2025, 1, number)
    versions = table(spark, "cases", [
        {"id": 1, "title": "a", "updated_on": day(1), "seq": 1}, {"id": 1, "title": "b", "refs": "", "updated_on": day(3), "seq": 2},
        {"id": 1, "title": "c", "steps": [("x", "")], "updated_on": day(9), "seq": 5}, {"id": 1, "title": "c", "steps": [("x", "")], "updated_on": day(9), "seq": 5},
        {"id": 2, "title": "a", "updated_on": day(9), "seq": 3}, {"id": 3, "title": "a", "updated_on": day(1), "seq": 4}, {"id": 3, "title": "a", "updated_on": day(9), "seq": 6}])
    issues = table(spark, "target_issues", [
        {"issue_id": f"i{own}{made}", "key": f"T-{own}{made}", "issue_type": "Test", "source_ref": f" c{own}", "created": day(made), "seq": own} for own, made in
        ((1, 2), (1, 4), (1, 9), (2, 5), (3, 5))])
    found = changed_cases(versions, issues).select("issue_id", "case_id", "updated_on", "changed")
    assert rows(found) == [("i12", 1, day(9), ["steps", "title"]), ("i14", 1, day(9), ["refs", "steps", "title"]), ("i25", 2, day(9), None), ("i35", 3, day(9), [])]


def test_runs_of_repeated_tests_go_to_the_first_one_made(spark):
    issues = table(spark, "target_issues", [
        {"issue_id": f"i{at}", "key": f"T-{at}", "issue_type": kind, "source_ref": ref, "seq": 10 - at} for at, (kind, ref) in enumerate(
            [("Test", "C1"), ("Test", " c1"), ("Bug", "C1"), ("Test", "C1, C2"), ("Test", "C1, C2"), ("Test", None)])])
    retired = repeated_tests(issues)
    assert rows(retired) == [("T-0", "T-1")]
    run = lambda own, test, started, status: {"run_id": own, "execution_key": "E-1", "test_key": test, "status": status, "started_on": started and datetime(2025, 1, started)}
    runs = table(spark, "target_runs", [run("1", "T-0", 5, None), run("2", "T-1", 4, "PASS"), run("3", "T-1", None, "FAIL"), run("4", "gone", None, "a"), run("5", "gone", None, "b")])
    assert rows(merged_runs(runs, retired)) == [("E-1", "T-1", "1", None, 3), ("E-1", "gone", "5", "b", 2)]


def test_options_are_checked_for_every_target_project(spark):
    columns = ["automation_status", "test_level", "device", "sign_off", "hardware", "squad"]
    issues = spark.createDataFrame([("1", "7", None, "-1", None, None), ("1", "8", None, "-1", None, None), ("2", "7", "3", None, None, None)], ", ".join(f"{name} string" for name in columns))
    option = lambda own: (own, None, None)
    fields = {"f1": ("Automation Status", [option("1")]), "f2": ("Automation Status", [option("5")]), "f3": ("Test Level", [])}
    catalogue = table(spark, "target_fields", [{"project": "A", "issuetypes": [("Test", fields), ("Bug", {"f4": ("Device", [option("3")])})]}, {"project": "B"}])
    found = rows(preflight_options(issues, catalogue))
    assert [row for row in found if row[0] == "A"] == [
        ("A", "Automation Status", "1", 2, "Offered"), ("A", "Automation Status", "2", 1, "Not Offered"), ("A", "Device", "3", 1, "No Field"),
        ("A", "Test Level", "7", 2, "No Options"), ("A", "Test Level", "8", 1, "No Options")]
    assert {row[4] for row in found if row[0] == "B"} == {"No Field"} and len(found) == 10


def test_rows_already_retried_are_skipped_in_landing_order(spark):
    report = spark.createDataFrame([(seq * 10,) for seq in (5, 1, 4, 2, 3)], "seq bigint")
    assert rows(skip_first(report, 2)) == [(30,), (40,), (50,)] and skip_first(report, 9).count() == 0 and skip_first(report, 0).count() == 5


def test_a_computed_order_is_evaluated_once_for_each_row(spark):
    numbered = number_rows(spark.range(50).select("id", F.xxhash64("id").alias("order")), ["order"])
    assert [row.row for row in numbered.orderBy("order").collect()] == list(range(1, 51))
    compared = [line.split("lambdafunction(", 1)[1] for line in numbered._jdf.queryExecution().optimizedPlan().toString().splitlines() if "lambdafunction(" in line]
    assert compared and not any("xxhash64(" in line for line in compared)


def test_a_write_planned_twice_is_kept_once_in_the_order_of_its_record(spark, tmp_path):
    planned = spark.createDataFrame([(kind, record, at) for kind in ("b", "a") for record in ("r2", "r1") for at in (3, 1, 2, 3)], "kind string, record string, at int")
    writes = sinks.union_ops([sinks.ops(planned.where(F.col("kind") == kind), kind, F.col("record"), F.col("at"), F.lit("{}")) for kind in "ab"])
    written = spark.read.parquet(sinks.write_outbox(writes, str(tmp_path))).groupBy("kind", "entity_id").agg(F.collect_list("op_seq"))
    assert rows(written) == [(kind, record, [1, 2, 3]) for kind in "ab" for record in ("r1", "r2")]


@pytest.fixture
def plain_joins(spark):
    """Joins that shuffle both sides and keep every partition, as those of large tables do."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_tests_without_an_earlier_version_spread_over_tasks(spark, plain_joins):
    versions = table(spark, "cases", [{"id": own, "title": "a", "updated_on": datetime(2025, 1, 9), "seq": own} for own in range(40)])
    issues = table(spark, "target_issues", [
        {"issue_id": f"i{own}", "key": f"T-{own}", "issue_type": "Test", "source_ref": f"C{own}", "created": datetime(2025, 1, 1), "seq": own} for own in range(40)])
    found = changed_cases(versions, issues).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 40 and all(row.changed is None for row in found) and len({row.task for row in found}) > 4
    edited = spark.range(40).selectExpr("'i' || id as issue_id", "'T-' || id as target_key", "id", "id as current_seq", "cast(null as bigint) as migrated_seq")
    mapped = spark.range(40).selectExpr("id as seq", "'QAT' as project", "true as sound", "struct('a' as summary) as record", "array(struct('do' as action)) as steps")
    updates = differences(edited, mapped).withColumn("task", F.spark_partition_id()).collect()
    assert len(updates) == 40 and len({row.task for row in updates}) > 4
