"""End-to-end jobs over one snapshot folder.

Each job writes its report and outbox (and dead letter where it has one) to a
new folder under the session's output folder, then returns the report as
written, so reading the result does not recompute the job.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseport.operators.ordering import latest
from caseport.operators.steps import build_steps
from caseport.plans import backrefs, duplicates, folders, migration, repair, updates, verification
from caseport.plans import runs as run_jobs
from caseport.plans.sinks import write_outbox
from caseport.session import checkpoint_dir, run_folder, stage, unstage
from caseport.sources.reports import scan_report
from caseport.sources.snapshots import SCHEMAS, Snapshot, table_path
from caseport.streaming import outcomes, writes

ROOT = "root"
TEST_PLAN_STATUS = "PASSED"
TEST_PLAN_STEP_STATUSES = ("PASSED",)


def migrate_suite(spark: SparkSession, base: str) -> DataFrame:
    """Migration of every suite: report (dead letter and outbox written beside it)."""
    snap = Snapshot(spark, base)
    paths = migration.migrate_suite(latest(snap.sections), latest(snap.cases), snap.attachments, snap.mappings, snap.receipts,
                                    run_folder(spark, "migrate_suite"), ROOT)
    return spark.read.parquet(paths["report"])


def plan_outbox(spark: SparkSession, base: str) -> DataFrame:
    """Every write that a migration of all suites still needs, as persisted outbox rows."""
    snap = Snapshot(spark, base)
    paths = migration.migrate_suite(latest(snap.sections), latest(snap.cases), snap.attachments, snap.mappings, snap.receipts,
                                    run_folder(spark, "plan_outbox"), ROOT)
    return spark.read.parquet(paths["outbox"])


def resume_migration(spark: SparkSession, base: str) -> DataFrame:
    """Every write that a migration of all suites still needs, in each case's order of sending (outbox written too)."""
    snap = Snapshot(spark, base)
    paths = migration.resume_migration(latest(snap.sections), latest(snap.cases), snap.attachments, snap.mappings, snap.receipts,
                                       run_folder(spark, "resume_migration"), ROOT)
    return spark.read.parquet(paths["writes"]).select("case_id", "op_order", "kind", "item", "target_key")


def import_documents(spark: SparkSession, base: str) -> DataFrame:
    """A complete import document for every case that the target lacks (JSON lines written too)."""
    snap = Snapshot(spark, base)
    paths = migration.import_documents(latest(snap.cases), snap.mappings, snap.receipts, run_folder(spark, "import_documents"))
    return spark.read.parquet(paths["documents"])


def merge_duplicate_tests(spark: SparkSession, base: str) -> DataFrame:
    """Execution members after tests made twice for one case are merged (the list of tests to retire is written too)."""
    snap = Snapshot(spark, base)
    return spark.read.parquet(duplicates.merge_duplicate_tests(snap.target_issues, snap.target_runs, run_folder(spark, "merge_tests"))["members"])


def export_test_plans(spark: SparkSession, base: str) -> DataFrame:
    """Statuses of all source runs' tests and their steps, to set in new executions (outbox written too)."""
    snap = Snapshot(spark, base)
    paths = run_jobs.recreate_test_plans(snap.runs, snap.run_tests, snap.target_issues, snap.target_tests, snap.mappings, run_folder(spark, "test_plans"))
    return spark.read.parquet(paths["statuses"])


def verify_migration(spark: SparkSession, base: str) -> DataFrame:
    """Whether every source case stands in the target once, as it should."""
    snap = Snapshot(spark, base)
    return verification.verify_migration(latest(snap.cases), snap.target_issues, snap.target_tests, snap.migration_report)


def changed_cases(spark: SparkSession, base: str) -> DataFrame:
    """Tests whose source case was edited after they were created, with the columns that changed."""
    snap = Snapshot(spark, base)
    return verification.changed_cases(snap.cases, snap.target_issues)


def update_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fields and steps to update in every test whose source case was edited after its creation (JSON documents written too)."""
    snap = Snapshot(spark, base)
    return spark.read.parquet(updates.update_documents(snap.cases, snap.target_issues, snap.mappings, run_folder(spark, "update_documents"))["documents"]).drop("project")


def restore_back_references(spark: SparkSession, base: str) -> DataFrame:
    """The source case of every test that lost its back-reference, where it can be told (outbox written too)."""
    snap = Snapshot(spark, base)
    paths = backrefs.restore_back_references(snap.target_issues, snap.receipts, snap.migration_report, latest(snap.cases), run_folder(spark, "lost_references"))
    return spark.read.parquet(paths["report"])


def migrate_worklist(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    paths = migration.migrate_worklist(snap.migration_report, latest(snap.cases), snap.attachments, snap.mappings, snap.receipts,
                                       run_folder(spark, "migrate_worklist"), ROOT)
    return spark.read.parquet(paths["report"]).drop("failure_reason")


def retry_failed(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    paths = migration.retry_failed(snap.migration_report, latest(snap.cases), snap.attachments, snap.mappings, snap.receipts,
                                   run_folder(spark, "retry_failed"), ROOT, skip=0)
    return spark.read.parquet(paths["report"])


def plan_folder_moves(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    paths = folders.move_tests_to_folders(snap.migration_report, snap.receipts, run_folder(spark, "folder_moves"))
    return spark.read.parquet(paths["report"]).drop("failure_reason")


def reconcile_folders(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    paths = folders.reconcile_folders(snap.migration_report, snap.target_issues, snap.target_tests, snap.receipts,
                                      run_folder(spark, "reconcile_folders"))
    return spark.read.parquet(paths["report"])


def reconcile_steps(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    report = scan_report(spark, table_path(base, "migration_report"), SCHEMAS["migration_report"], repair.REQUIRED_REPAIR_COLUMNS)
    paths = repair.reconcile_steps(report, latest(snap.cases), snap.target_issues,
                                   snap.target_tests, snap.receipts, run_folder(spark, "reconcile_steps"))
    return spark.read.parquet(paths["report"])


def replace_steps(spark: SparkSession, base: str) -> DataFrame:
    """Target steps after replacing them with the cleaned source steps (outbox written too)."""
    snap = Snapshot(spark, base)
    steps = stage(build_steps(latest(snap.cases)))
    folder = run_folder(spark, "replace_steps")
    write_outbox(repair.replace_steps_outbox(steps, snap.target_issues, snap.target_tests), folder)
    return repair.replace_steps(steps, snap.target_issues, snap.target_tests)


def step_text_drift(spark: SparkSession, base: str) -> DataFrame:
    """Positions where migrated tests' target steps differ from their cleaned source steps."""
    snap = Snapshot(spark, base)
    return repair.step_text_drift(latest(snap.cases), snap.target_issues, snap.target_tests)


def sync_run_results(spark: SparkSession, base: str) -> DataFrame:
    """Results of all source runs carried into the most recently created test execution."""
    snap = Snapshot(spark, base)
    execution = (snap.target_issues.where(F.col("issue_type") == "Test Execution")
                 .agg(F.max_by("key", F.struct("created", "seq"))).first()[0])
    paths = run_jobs.sync_run_results(snap.run_tests, snap.target_issues, snap.mappings,
                                      run_folder(spark, "sync_run_results"), execution)
    return spark.read.parquet(paths["report"])


def plan_executions(spark: SparkSession, base: str) -> DataFrame:
    snap = Snapshot(spark, base)
    paths = run_jobs.update_executions(snap.target_runs, snap.target_issues, TEST_PLAN_STATUS, TEST_PLAN_STEP_STATUSES, run_folder(spark, "executions"))
    return spark.read.parquet(paths["report"])


def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = os.path.join(checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex[:8]}")
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Streaming bucket counts over the report landed in ``base``, run to completion."""
    from caseport.queries.target import REPAIR_BUCKETS
    sink, ckpt = _stream_dirs(spark, "stream_outcome_counts")
    rows = outcomes.report_stream(spark, table_path(base, "migration_report"))
    outcomes.stream_outcome_counts(rows, sink, ckpt).awaitTermination()
    return outcomes.read_outcome_counts(spark, sink, REPAIR_BUCKETS)


def stream_migration(spark: SparkSession, base: str) -> DataFrame:
    """Streaming worklist migration over the report landed in ``base``, run to completion."""
    snap = Snapshot(spark, base)
    sink, ckpt = _stream_dirs(spark, "stream_migration")
    rows = outcomes.report_stream(spark, table_path(base, "migration_report"))
    known = stage(migration.known_cases(latest(snap.cases), snap.receipts))
    outcomes.stream_migration(rows, known, ROOT, sink, ckpt).awaitTermination()
    unstage(known)
    return outcomes.read_migration(spark, sink)


def stream_write_status(spark: SparkSession, base: str) -> DataFrame:
    """Where every write stands, by a stream over the replies landed in ``base``, run to completion."""
    sink, ckpt = _stream_dirs(spark, "stream_write_status")
    replies = outcomes.table_stream(spark, table_path(base, "receipts"), "receipts")
    writes.stream_write_status(replies, sink, ckpt).awaitTermination()
    return writes.read_write_status(spark, sink)
