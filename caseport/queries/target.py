"""Reports over the migration report, the target snapshot, runs and write replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseport.functions.text import breadcrumb_to_path, clean_section_name, normalise_case_id, sanitise_folder_path
from caseport.functions.text import split_platform_tag as split_tag
from caseport.operators import filters, hierarchy, history, matching, receipts, references, runs, summaries
from caseport.operators.mapping import CodeTables, run_status
from caseport.operators.ordering import latest, number_rows, take_first
from caseport.plans import folders
from caseport.sources.reports import load_report as _load_report
from caseport.sources.snapshots import SCHEMAS, Snapshot, table_path

# Verdict buckets of the step repair, listed so that empty ones are reported too.
REPAIR_BUCKETS = ("steps_readded", "partial_after_add", "add_failed", "remove_failed", "no_source_steps",
                  "not_found", "failed", "planned")
PROGRESS_START = "2024-01-01 00:00:00"  # start of the replies' time range
WANTED_STEP_STATUSES = ("PASSED", "FAILED")


def failed_rows(spark: SparkSession, base: str) -> DataFrame:
    return filters.failed_rows(Snapshot(spark, base).migration_report).select(
        "seq", "source_id", "folder", "export_status")


def retry_rows(spark: SparkSession, base: str) -> DataFrame:
    return filters.retry_rows(Snapshot(spark, base).migration_report)


def load_report(spark: SparkSession, base: str) -> DataFrame:
    report = _load_report(spark, table_path(base, "migration_report"), SCHEMAS["migration_report"])
    return report.select("seq", *[c for c in report.columns if c != "seq"])


def number_report_rows(spark: SparkSession, base: str) -> DataFrame:
    report = Snapshot(spark, base).migration_report.select("seq", "source_id", "action")
    return number_rows(filters.filter_actions(report, None), ["seq"], "row").select("row", "seq", "source_id",
                                                                                    "action")


def take_first_rows(spark: SparkSession, base: str) -> DataFrame:
    """The first 100 report rows in landing order."""
    return take_first(Snapshot(spark, base).migration_report.select("seq", "source_id", "export_status"), 100)


def normalise_case_ids(spark: SparkSession, base: str) -> DataFrame:
    return Snapshot(spark, base).migration_report.select("seq", normalise_case_id("source_id").alias("n")) \
        .select("seq", "n.prefixed", "n.number")


def clean_folder_paths(spark: SparkSession, base: str) -> DataFrame:
    return Snapshot(spark, base).migration_report.select(
        "seq", clean_section_name("folder").alias("name_form"), breadcrumb_to_path("folder").alias("crumb_form"),
        sanitise_folder_path("folder").alias("safe_form"))


def outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    return summaries.outcome_counts(Snapshot(spark, base).migration_report, REPAIR_BUCKETS)


def migration_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.migration_summary(Snapshot(spark, base).migration_report)


def match_keys(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    return matching.match_keys(snap.migration_report, snap.target_issues).select(
        "seq", "source_id", "target_key", "folder")


def match_stats(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    return summaries.match_stats(snap.migration_report, snap.target_issues)


def missed_cases(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    return matching.missed_cases(snap.migration_report, snap.target_issues)


def resolve_target_key(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    return matching.resolve_target_key(snap.migration_report, snap.target_issues)


def verify_indexed(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    return matching.verify_indexed(snap.migration_report, snap.target_issues, snap.target_tests)


def folders_to_create(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    return hierarchy.folders_to_create(snap.migration_report, snap.target_tests)


def folder_contents(spark: SparkSession, base: str) -> DataFrame:
    """Every test under the repository root folder, at any depth."""
    return filters.folder_contents(Snapshot(spark, base).target_tests, "/root", descendants=True)


def search_issues(spark: SparkSession, base: str) -> DataFrame:
    """Issues whose summary mentions login or checkout, or whose back-reference names a case 50001xx."""
    terms = {"summary": ["login", "checkout"], "source_ref": ["c50001"]}
    return filters.search_catalog(Snapshot(spark, base).target_issues, terms).select(
        "issue_id", "key", "summary", "source_ref")


def resolve_issue_ids(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    return matching.resolve_issue_ids(snap.target_runs, snap.target_issues)


def resolve_run_ids(spark: SparkSession, base: str) -> DataFrame:
    return matching.resolve_run_ids(Snapshot(spark, base).target_runs)


def execution_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.execution_summary(Snapshot(spark, base).target_runs)


def build_execution_import(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    return runs.build_execution_import(snap.target_runs, snap.target_issues)


def execution_members(spark: SparkSession, base: str) -> DataFrame:
    """Every test of every execution with its status, ready to be imported in parts of any size."""
    snap = Snapshot(spark, base)
    return runs.execution_members(snap.target_runs, snap.target_issues)


def align_step_statuses(spark: SparkSession, base: str) -> DataFrame:
    return runs.align_step_statuses(Snapshot(spark, base).target_runs, WANTED_STEP_STATUSES)


def set_step_status(spark: SparkSession, base: str) -> DataFrame:
    """Mark the second step of every run as passed."""
    return runs.set_step_status(Snapshot(spark, base).target_runs, 1, "PASSED")


def assign_tests(spark: SparkSession, base: str) -> DataFrame:
    """Every QAT test in every execution, to be run (TODO)."""
    issues = Snapshot(spark, base).target_issues
    executions = issues.where(F.col("issue_type") == "Test Execution")
    tests = issues.where((F.col("issue_type") == "Test") & (F.col("project") == "QAT"))
    return runs.assign_tests(executions, tests, "TODO")


def split_platform_tag(spark: SparkSession, base: str) -> DataFrame:
    return Snapshot(spark, base).run_tests.select("seq", split_tag("title").alias("t")).select(
        "seq", "t.platform", "t.title")


def filter_run_tests(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    return filters.filter_run_tests(snap.runs, snap.run_tests).select("seq", "test_id", "run_id", "title",
                                                                      "status_id")


def match_results_by_title(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    return matching.match_results_by_title(snap.run_tests, snap.target_issues)


def map_run_status(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    sid, name, error = run_status(CodeTables(snap.mappings), F.col("status_id"))
    return snap.run_tests.select("seq", "test_id", "status_id", sid.alias("target_status_id"),
                                 name.alias("target_status_name"), error.alias("error"))


def run_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tests per source run and mapped status name (last result per test)."""
    snap = Snapshot(spark, base)
    tests = (snap.run_tests.groupBy("test_id").agg(F.max_by(F.struct("run_id", "status_id"), "seq").alias("last"))
             .select("last.*"))
    _, name, _ = run_status(CodeTables(snap.mappings), F.col("status_id"))
    return (tests.select("run_id", F.coalesce(name, F.lit("UNKNOWN")).alias("status"))
            .groupBy("run_id", "status").agg(F.count(F.lit(1)).alias("tests")))


def busiest_executions(target_runs: DataFrame, n: int) -> list[str]:
    """Keys of the ``n`` executions with the most member runs (ties by key)."""
    top = (target_runs.groupBy("execution_key").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "execution_key").limit(n).collect())
    return [r["execution_key"] for r in top]


def coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Tagged source titles of all runs missing from the two busiest executions (desktop, mobile)."""
    snap = Snapshot(spark, base)
    keys = busiest_executions(snap.target_runs, 2)
    executions = dict(zip(["desktop", "mobile"], keys))
    return matching.coverage_gaps(snap.run_tests, snap.target_runs, snap.target_issues, executions)


def explode_plan_runs(spark: SparkSession, base: str) -> DataFrame:
    return runs.explode_plan_runs(Snapshot(spark, base).runs)


def build_container_issues(spark: SparkSession, base: str) -> DataFrame:
    from caseport.operators.mapping import build_container_issues as build
    return build(Snapshot(spark, base).runs)


def classify_receipts(spark: SparkSession, base: str) -> DataFrame:
    return receipts.classify_receipts(Snapshot(spark, base).receipts)


def mark_cached_folders(spark: SparkSession, base: str) -> DataFrame:
    return receipts.mark_cached_folders(Snapshot(spark, base).receipts)


def move_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.move_summary(Snapshot(spark, base).receipts)


def running_progress(spark: SparkSession, base: str) -> DataFrame:
    return receipts.running_progress(Snapshot(spark, base).receipts, 25, PROGRESS_START)


def folder_move_progress(spark: SparkSession, base: str) -> DataFrame:
    """How far the move of reported tests to their folders has come in each target project."""
    snap = Snapshot(spark, base)
    return folders.folder_move_progress(folders.plan_folder_moves(snap.migration_report, snap.receipts))


def compare_folders(spark: SparkSession, base: str) -> DataFrame:
    """Tests wanted in each branch of the target's folder tree against those that are there."""
    snap = Snapshot(spark, base)
    return folders.compare_folders(snap.migration_report, snap.target_issues, snap.target_tests)


def case_run_history(spark: SparkSession, base: str) -> DataFrame:
    """Results of every source case in its runs: how many, the last one, changes, and since when it has been failing."""
    snap = Snapshot(spark, base)
    return history.case_run_history(snap.cases, snap.run_tests)


def requirement_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Cases per requirement that the target has, and how they last went."""
    snap = Snapshot(spark, base)
    return history.requirement_coverage(latest(snap.cases), snap.target_issues, snap.run_tests)


def broken_references(spark: SparkSession, base: str) -> DataFrame:
    """Every value in the landed tables that refers to a row that never landed."""
    snap = Snapshot(spark, base)
    return references.broken_references(snap.sections, snap.cases, snap.attachments, snap.runs, snap.run_tests, snap.target_issues, snap.target_tests, snap.target_runs,
                                        current_sections=latest(snap.sections), current_cases=latest(snap.cases))
