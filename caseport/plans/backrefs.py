"""Tests that lost the reference to their source case: find the case, and plan the update that restores it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseport.functions.text import normalise_case_id, normalise_key, summary_from_title, ustrip
from caseport.operators.receipts import with_reply_fields
from caseport.operators.references import case_names
from caseport.plans.sinks import ops, write_outbox, write_report
from caseport.plans.writes import case_ref

#: Kinds of evidence for a test's case; the first that names any case decides.
EVIDENCE = ("reply", "report", "title")


def lost_references(issues: DataFrame, receipts: DataFrame, report: DataFrame, cases: DataFrame) -> DataFrame:
    """Per test whose back-reference names no case: the case that the evidence names, or how many it names.

    A test is known by its key in replies to creations and in reports, and by its
    summary among the titles of ``cases`` (current rows). Cases are counted per key
    and per title before they meet the tests, so a title that many cases and many
    tests share makes no pairs.
    """
    lost = issues.where((F.col("issue_type") == "Test") & (F.coalesce(F.size(case_names("source_ref")), F.lit(0)) <= 0)).select(
        "issue_id", F.col("key").alias("target_key"), normalise_key("key").alias("key"), "summary").dropDuplicates(["issue_id"])
    known = cases.select(F.col("id").alias("case_id"), case_ref("id").alias("case_ref"))
    created = with_reply_fields(receipts.where("kind = 'create_issue'")).select(normalise_key("r_key").alias("key"), F.col("entity_id").alias("case_ref"))
    reported = report.select(normalise_key("target_key").alias("key"), normalise_case_id("source_id")["number"].alias("case_id"))
    titles = cases.select(summary_from_title("title").alias("summary"), F.col("id").alias("case_id")).where(ustrip("summary") != "")

    def named(rows: DataFrame, by: str, kind: str) -> DataFrame:
        return rows.groupBy(by).agg(F.struct(F.count_distinct("case_id").alias("candidates"), F.min("case_id").alias("case_id")).alias(kind))

    found = (lost.join(named(created.where("key != ''").join(known, "case_ref"), "key", "reply"), "key", "left")
             .join(named(reported.where("key != ''").join(known, "case_id"), "key", "report"), "key", "left")
             .join(named(titles, "summary", "title"), "summary", "left"))
    first = F.coalesce(*EVIDENCE)
    evidence = F.coalesce(*(F.when(F.col(kind).isNotNull(), F.lit(kind)) for kind in EVIDENCE))
    return found.select("issue_id", "target_key", F.when(first["candidates"] == 1, first["case_id"]).alias("case_id"), evidence.alias("evidence"),
                        F.coalesce(first["candidates"], F.lit(0)).alias("candidates"))


def restore_back_references(issues: DataFrame, receipts: DataFrame, report: DataFrame, cases: DataFrame, out_folder: str,
                            run_ts: datetime | None = None) -> dict[str, str]:
    """Run the search: its report, and an outbox with the update of every test whose case was found."""
    path = write_report(lost_references(issues, receipts, report, cases), out_folder, "lost_references", run_ts=run_ts)
    found = issues.sparkSession.read.parquet(path).where("case_id is not null")
    updates = ops(found, "update_issue", F.col("target_key"), F.lit(0), F.to_json(F.struct("issue_id", case_ref("case_id").alias("source_ref"))))
    return {"report": path, "outbox": write_outbox(updates, out_folder, "lost_references_outbox", run_ts=run_ts)}
