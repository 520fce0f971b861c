"""Tests that were created more than once for a case: which one stays, and whose results it takes over."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseport.functions.text import ustrip
from caseport.plans.sinks import write_report
from caseport.session import stage, unstage


def repeated_tests(issues: DataFrame) -> DataFrame:
    """``test_key`` of every test that repeats another, with the ``kept_key`` of the first one made for its case.

    Tests repeat each other if their back-references are the same single case
    id, but for padding and letter case.
    """
    tests = issues.where("issue_type = 'Test'").select("issue_id", "key", "seq", F.upper(ustrip("source_ref")).alias("reference")).where(
        F.col("reference").rlike("^C[0-9]+$"))
    kept = tests.groupBy("reference").agg(F.min_by("key", F.struct("seq", "issue_id")).alias("kept_key"), F.count("*").alias("tests")).where("tests > 1")
    return tests.join(kept, "reference").where("key != kept_key").select(F.col("key").alias("test_key"), "kept_key").distinct()


def merged_runs(target_runs: DataFrame, retired: DataFrame) -> DataFrame:
    """Members of executions once retired tests gave theirs to the kept ones.

    Of the runs that meet in one member the one started last counts; ``merged``
    is their number. A run without a start is the earliest.
    """
    runs = target_runs.join(retired, "test_key", "left").withColumn("test_key", F.coalesce("kept_key", "test_key"))
    last = F.max_by(F.struct("run_id", "status"), F.struct("started_on", "run_id"))
    return runs.groupBy("execution_key", "test_key").agg(last.alias("last"), F.count("*").alias("merged")).select(
        "execution_key", "test_key", "last.run_id", "last.status", "merged")


def merge_duplicate_tests(issues: DataFrame, target_runs: DataFrame, out_folder: str, run_ts: datetime | None = None) -> dict[str, str]:
    """Run the merge: the members of all executions afterwards, and the list of tests to retire."""
    retired = stage(repeated_tests(issues))
    written = {"members": write_report(merged_runs(target_runs, retired), out_folder, "merged_members", run_ts=run_ts),
               "retired": write_report(retired, out_folder, "tests_to_retire", run_ts=run_ts)}
    unstage(retired)
    return written
