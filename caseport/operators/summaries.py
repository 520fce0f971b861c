"""Counts and totals over reports, snapshots and replies.

All are hash aggregations with partial (map-side) aggregation, so a hot key
such as one very large section, run or execution is combined on the map side
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseport.functions.text import normalise_key, ustrip
from caseport.operators.matching import test_issue_keys
from caseport.operators.receipts import (latest_by_entity, latest_replies, with_reply_fields, write_ok,
                                        write_outcomes_by_entity)


def _status(c: str):
    return F.lower(ustrip(c))


def migration_summary(report: DataFrame) -> DataFrame:
    """Rows, created, failed and steps added over a migration report (repeats counted)."""
    return report.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_status("export_status") == "success").alias("created"),
        F.count_if(_status("export_status").startswith("failed")).alias("failed"),
        F.count_if(_status("steps_status") == "success").alias("steps_added"))


def action_bucket(c: str = "action"):
    """Verdict bucket of an action: stripped, lower-cased, spaces to ``_``; null gives ``none``."""
    return F.coalesce(F.replace(F.lower(ustrip(c)), F.lit(" "), F.lit("_")), F.lit("none"))


def outcome_counts(report: DataFrame, buckets: Iterable[str] = ()) -> DataFrame:
    """Rows per bucket; listed buckets that never occur get 0."""
    counts = report.groupBy(action_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    listed = list(dict.fromkeys(buckets))
    if not listed:
        return counts
    zeros = report.sparkSession.createDataFrame([(b,) for b in listed], "bucket string")
    return (zeros.join(counts, "bucket", "full_outer")
            .select("bucket", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def section_case_counts(sections: DataFrame, cases: DataFrame) -> DataFrame:
    """Cases per landed section (0 when empty), plus one total row per suite (section_id null)."""
    per_section = cases.groupBy("section_id").agg(F.count(F.lit(1)).alias("n"))
    rows = (sections.select("suite_id", F.col("id").alias("section_id"))
            .join(per_section, "section_id", "left")
            .select("suite_id", "section_id", F.coalesce("n", F.lit(0)).cast("long").alias("cases")))
    placed = cases.join(sections.select(F.col("id").alias("section_id")), "section_id", "left_semi")
    known = sections.select("suite_id").union(cases.select("suite_id")).withColumn("n", F.lit(0))
    totals = known.union(placed.select("suite_id", F.lit(1))).groupBy("suite_id").agg(F.sum("n").alias("cases")).select(
        "suite_id", F.lit(None).cast("bigint").alias("section_id"), "cases")
    return rows.unionByName(totals)


def match_stats(report: DataFrame, issues: DataFrame) -> DataFrame:
    """Distinct Test keys, report rows matching one, and Test keys no report row has."""
    keys = test_issue_keys(issues)
    rk = report.select(normalise_key("target_key").alias("_nkey"))
    matched = rk.join(keys, "_nkey", "left_semi").agg(F.count(F.lit(1)).alias("matched_rows"))
    unmatched = keys.join(rk.where(F.col("_nkey").isNotNull()).distinct(), "_nkey", "left_anti") \
        .agg(F.count(F.lit(1)).alias("unmatched_keys"))
    export = keys.agg(F.count(F.lit(1)).alias("export_keys"))
    return export.join(matched, how="cross").join(unmatched, how="cross")  # three one-row totals


def execution_summary(target_runs: DataFrame) -> DataFrame:
    """Per execution: distinct tests, runs with a status set, steps, and failed steps."""
    steps = F.coalesce("steps", F.array().cast("array<struct<id:string,status:string>>"))
    return target_runs.groupBy("execution_key").agg(
        F.count_distinct("test_key").alias("tests"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != "TODO")).alias("with_status"),
        F.sum(F.size(steps)).cast("long").alias("steps"),
        F.sum(F.size(F.filter(steps, lambda s: s.getField("status") == "FAILED"))).cast("long").alias("failed_steps"))


def move_summary(receipts: DataFrame) -> DataFrame:
    """Moves planned, moved and failed, and distinct folders ensured, from the last reply of each write."""
    r = with_reply_fields(latest_replies(receipts.where(F.col("kind").isin("move_test", "create_folder"))))
    moved = write_ok(r)
    ensured = (F.col("r_has_data") & ~F.col("r_has_errors")) | F.col("r_already_exists")
    is_move = F.col("kind") == "move_test"
    out = r.agg(
        F.count_if(is_move).alias("total"),
        F.count_if(is_move & moved).alias("moved"),
        F.count_distinct(F.when((F.col("kind") == "create_folder") & ensured, F.col("entity_id"))).alias("folders_ensured"))
    return out.select("total", "moved", (F.col("total") - F.col("moved")).alias("failed"), "folders_ensured")


def suite_progress(cases: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per suite: current cases, and how many are planned, created, failed, and created with their steps.

    A case is created when the last reply to its create write names a key,
    failed when that reply names none, and planned while it has no reply. A
    created case has its steps when at least one step write was made for its
    key and the last reply to every such write accepted it. ``cases`` holds
    current rows (one per id). The counts are partial aggregates per suite,
    so one very large suite is combined on the map side.
    """
    creates = latest_by_entity(receipts, "create_issue").select(
        F.col("entity_id").alias("_ref"), F.lit(True).alias("_replied"),
        F.when(F.coalesce(F.col("r_key"), F.lit("")) != "", F.col("r_key")).alias("_key"))
    steps = write_outcomes_by_entity(receipts, "add_step").select(
        F.col("entity_id").alias("_key"), "writes", "refused")
    c = cases.select("suite_id", F.concat(F.lit("C"), F.col("id").cast("string")).alias("_ref"))
    # Replies meet first, so the cases without a key never meet on null.
    j = c.join(creates.join(steps, "_key", "left"), "_ref", "left")
    created = F.col("_key").isNotNull()
    return j.groupBy("suite_id").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("_replied").isNull()).alias("planned"),
        F.count_if(created).alias("created"),
        F.count_if(F.col("_replied").isNotNull() & ~created).alias("failed"),
        F.count_if(created & (F.col("writes") > 0) & (F.col("refused") == 0)).alias("with_steps"))
