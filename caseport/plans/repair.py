"""Step repair: which target tests need their steps redone, and the idempotent replacement.

Only counts are compared, never step text: a test is repaired by removing all
its steps and adding the cleaned source steps again.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseport.functions.text import case_number, prefixed_case_id, ustrip
from caseport.operators.filters import filter_actions
from caseport.operators.matching import resolve_target_key
from caseport.operators.ordering import number_rows
from caseport.operators.receipts import write_outcomes_by_entity
from caseport.operators.steps import build_steps
from caseport.plans.sinks import ops, union_ops, write_outbox, write_report
from caseport.session import stage, unstage

REQUIRED_REPAIR_COLUMNS = ("source_id", "target_key", "action")
REPAIR_HEADERS = {"row": "Row", "source_id": "TestRail ID", "target_key": "Xray Key",
                  "steps_before": "Xray Steps Before", "source_total": "TestRail Total Steps",
                  "source_effective": "TestRail Effective Steps", "final_action": "Final Action",
                  "bucket": "Notes"}


def listed_cases(report: DataFrame, cases: DataFrame, actions: Iterable[str] | None = None) -> DataFrame:
    """The cases that qualifying report rows name, with what a step repair reads of them."""
    listed = filter_actions(report, actions).select(case_number(prefixed_case_id("source_id")).alias("id")).distinct()
    return cases.join(listed, "id", "left_semi").select("id", "steps", "fetch_error")


def plan_reconcile_steps(report: DataFrame, cases: DataFrame, steps: DataFrame, issues: DataFrame, target_tests: DataFrame,
                         receipts: DataFrame, actions: Iterable[str] | None = None) -> DataFrame:
    """One step-repair verdict per qualifying report row, numbered 1.. by ``seq``.

    ``cases`` are the :func:`listed_cases`, ``steps`` their cleaned steps (:func:`build_steps`).
    """
    missing = [c for c in REQUIRED_REPAIR_COLUMNS if c not in report.columns]
    if missing:
        raise ValueError(f"report lacks required columns: {missing}")
    rows = number_rows(filter_actions(report, actions), ["seq"], "row")
    keys = resolve_target_key(rows.select("seq", "source_id", "target_key"), issues)
    effective = steps.groupBy(F.col("case_id").alias("_case_id")).agg(F.count(F.lit(1)).cast("int").alias("effective"))
    counts = (cases.select(F.col("id").alias("_case_id"), F.coalesce(F.size("steps"), F.lit(0)).cast("int").alias("total"), "fetch_error")
              .join(effective, "_case_id", "left").withColumn("effective", F.coalesce("effective", F.lit(0))))
    target = (issues.select("key", "issue_id")
              .join(target_tests.dropDuplicates(["issue_id"]).select("issue_id", "steps"), "issue_id")
              .groupBy("key").agg(F.max(F.size("steps")).alias("_target_steps"),
                                  F.count(F.lit(1)).alias("_tests")))
    removes = write_outcomes_by_entity(receipts, "remove_step").select(
        F.col("entity_id").alias("_rk"), F.col("writes").alias("_removes"), F.col("refused").alias("_remove_refused"))
    adds = write_outcomes_by_entity(receipts, "add_step").select(
        F.col("entity_id").alias("_ak"), F.col("refused").alias("_add_refused"))
    number = case_number(prefixed_case_id("source_id"))
    j = (rows.select("row", "seq", "source_id", number.alias("_number"))
         .join(keys.select("seq", "target_key"), "seq")
         .join(counts, F.col("_number") == F.col("_case_id"), "left")
         .join(target, F.col("target_key") == F.col("key"), "left")
         .join(removes, F.col("target_key") == F.col("_rk"), "left")
         .join(adds, F.col("target_key") == F.col("_ak"), "left"))
    steps_now = F.when(F.col("_target_steps") >= 0, F.col("_target_steps"))
    verdict = (F.when(F.col("_number").isNull(), F.array(F.lit("Skipped"), F.lit("failed")))
               .when(F.col("target_key").isNull(), F.array(F.lit("Skipped"), F.lit("not_found")))
               .when(F.col("_tests").isNull() | steps_now.isNull(), F.array(F.lit("Error"), F.lit("failed")))
               .when(F.col("fetch_error").isNotNull(), F.array(F.lit("Error"), F.lit("failed")))
               .when(F.col("_case_id").isNull() | (F.col("effective") == 0),
                     F.array(F.lit("Skipped"), F.lit("no_source_steps")))
               .when(F.col("_removes").isNull(), F.array(F.lit("Planned"), F.lit("planned")))
               .when(F.col("_remove_refused") > 0, F.array(F.lit("Remove Failed"), F.lit("remove_failed")))
               .when(F.col("_add_refused") > 0, F.array(F.lit("Add Failed"), F.lit("add_failed")))
               .when(steps_now == F.col("effective"), F.array(F.lit("Steps Re-added"), F.lit("steps_readded")))
               .otherwise(F.array(F.lit("Steps Added (count mismatch)"), F.lit("partial_after_add"))))
    return j.select(F.col("row").cast("int"), "source_id", "target_key", steps_now.cast("int").alias("steps_before"),
                    F.col("total").alias("source_total"), F.col("effective").alias("source_effective"),
                    F.get(verdict, 0).alias("final_action"), F.get(verdict, 1).alias("bucket"))


def reconcile_steps(report: DataFrame, cases: DataFrame, issues: DataFrame, target_tests: DataFrame,
                    receipts: DataFrame, out_folder: str, actions: Iterable[str] | None = None,
                    run_ts: datetime | None = None) -> dict[str, str]:
    """Run the step-repair job: report ordered by row, and remove/add step writes for planned rows.

    Only the cases that the report names are read, and their steps are cleaned once.
    """
    listed = stage(listed_cases(report, cases, actions))
    steps = stage(build_steps(listed))
    plan = plan_reconcile_steps(report, listed, steps, issues, target_tests, receipts, actions)
    path = write_report(plan.orderBy("row"), out_folder, "step_repair", REPAIR_HEADERS, run_ts=run_ts)
    written = report.sparkSession.read.parquet(path)
    todo = written.where(F.col("final_action") == "Planned").select("target_key", "source_id").distinct()
    outbox = write_outbox(repair_outbox(todo, steps, issues, target_tests), out_folder, "step_repair_outbox", run_ts=run_ts)
    unstage(listed)
    unstage(steps)
    return {"report": path, "outbox": outbox}


def repair_outbox(todo: DataFrame, steps: DataFrame, issues: DataFrame, target_tests: DataFrame) -> DataFrame:
    """Remove every current step of each listed test, then add the cleaned source ``steps`` in order."""
    tests = (todo.join(issues.select(F.col("key").alias("target_key"), "issue_id"), "target_key")
             .join(target_tests.dropDuplicates(["issue_id"]), "issue_id"))
    old = tests.select("target_key", F.posexplode(F.coalesce("steps", F.array())).alias("p", "s"))
    removes = ops(old, "remove_step", F.col("target_key"), F.col("p"), F.to_json(F.struct(F.col("s.id").alias("id"))))
    number = case_number(prefixed_case_id("source_id"))
    src = todo.select("target_key", number.alias("case_id")).join(steps, "case_id")
    n_old = tests.groupBy("target_key").agg(F.max(F.size("steps")).alias("_n"))
    src = src.join(n_old, "target_key", "left")
    adds = ops(src, "add_step", F.col("target_key"), F.coalesce("_n", F.lit(0)) + F.col("position"),
               F.to_json(F.struct("action", "data", "result")))
    return union_ops([removes, adds])


def tests_to_replace(steps: DataFrame, issues: DataFrame, target_tests: DataFrame) -> DataFrame:
    """``issue_id``, ``key`` and ``case_id`` of tests whose back-reference names a case with cleaned ``steps``.

    Only ids meet here, so that the text of the steps is joined once, by case.
    """
    refs = steps.select("case_id", F.concat(F.lit("C"), F.col("case_id").cast("string")).alias("_ref")).distinct()
    link = issues.select("issue_id", "key", ustrip("source_ref").alias("_ref"))
    return link.join(refs, "_ref").join(target_tests.select("issue_id"), "issue_id", "left_semi").select("issue_id", "key", "case_id")


def replace_steps(steps: DataFrame, issues: DataFrame, target_tests: DataFrame) -> DataFrame:
    """Each test's steps after repair: linked tests with cleaned source steps take those, others keep theirs.

    ``steps`` are the cleaned steps of the current cases (:func:`build_steps`).
    Applying the result as the new target steps and running again gives the
    same result.
    """
    linked = stage(tests_to_replace(steps, issues, target_tests))
    replaced = linked.join(steps, "case_id").select("issue_id", "position", "action", "data", "result")
    own = F.arrays_zip(*[F.col(f"steps.{name}").alias(name) for name in ("action", "data", "result")])
    tests = target_tests.select("issue_id", own.alias("steps")).dropDuplicates(["issue_id"])
    kept = (tests.join(linked, "issue_id", "left_anti")
            .select("issue_id", F.posexplode("steps").alias("p", "s"))
            .select("issue_id", (F.col("p") + 1).cast("int").alias("position"), "s.*"))
    return replaced.unionByName(kept)


def replace_steps_outbox(steps: DataFrame, issues: DataFrame, target_tests: DataFrame) -> DataFrame:
    """Writes that turn the target into :func:`replace_steps`: remove old steps, then add new ones."""
    linked = stage(tests_to_replace(steps, issues, target_tests))
    tests = target_tests.select("issue_id", F.col("steps.id").alias("ids")).dropDuplicates(["issue_id"])
    targets = linked.select("issue_id", "key").distinct().join(tests, "issue_id")
    old = targets.select("key", F.posexplode(F.coalesce("ids", F.array())).alias("p", "id"))
    n_old = targets.select("key", F.coalesce(F.size("ids"), F.lit(0)).alias("_n"))
    removes = ops(old, "remove_step", F.col("key"), F.col("p"), F.to_json(F.struct("id")))
    adds = ops(linked.join(n_old, "key").join(steps, "case_id"), "add_step", F.col("key"), F.col("_n") + F.col("position"),
               F.to_json(F.struct("action", "data", "result")))
    return union_ops([removes, adds])


def step_text_drift(cases: DataFrame, issues: DataFrame, target_tests: DataFrame) -> DataFrame:
    """Per migrated test, every position where its target step differs from the cleaned source step.

    A test is linked to the case its back-reference names exactly (as the
    replacement job links them). Source steps are the cleaned, renumbered
    steps of the current case; target steps are the test's steps in order.
    ``drift`` is ``changed`` when both sides have the position but action,
    data or result differ, ``missing`` when the target lacks a source step,
    and ``extra`` when the target has a step the source does not. Tests whose
    steps could not be read (null) are left out. The two
    sides meet in one full outer equi-join on (test, position).
    """
    tests = target_tests.where(F.col("steps").isNotNull()).dropDuplicates(["issue_id"]).select("issue_id", "steps")
    refs = cases.select(F.col("id").alias("case_id"), F.concat(F.lit("C"), F.col("id").cast("string")).alias("_ref"))
    link = (issues.select("issue_id", "key", ustrip("source_ref").alias("_ref")).join(refs, "_ref")
            .join(tests.select("issue_id"), "issue_id", "left_semi").select("issue_id", "key", "case_id"))
    src = link.join(build_steps(cases), "case_id").select(
        "issue_id", "key", "case_id", "position", F.col("action").alias("source_action"),
        F.col("data").alias("source_data"), F.col("result").alias("source_result"))
    tgt = (link.join(tests, "issue_id")
           .select("issue_id", "key", "case_id", F.posexplode(F.coalesce("steps", F.array())).alias("p", "s"))
           .select(F.col("issue_id").alias("_tid"), F.col("key").alias("_tkey"), F.col("case_id").alias("_tcase"),
                   (F.col("p") + 1).cast("int").alias("_tpos"), F.col("s.action").alias("target_action"),
                   F.col("s.data").alias("target_data"), F.col("s.result").alias("target_result")))
    j = src.join(tgt, (F.col("issue_id") == F.col("_tid")) & (F.col("position") == F.col("_tpos")), "full_outer")
    same = (F.col("source_action").eqNullSafe(F.col("target_action"))
            & F.col("source_data").eqNullSafe(F.col("target_data"))
            & F.col("source_result").eqNullSafe(F.col("target_result")))
    drift = (F.when(F.col("_tid").isNull(), F.lit("missing"))
             .when(F.col("issue_id").isNull(), F.lit("extra"))
             .when(~same, F.lit("changed")))
    return j.select(F.coalesce("issue_id", "_tid").alias("issue_id"), F.coalesce("key", "_tkey").alias("key"),
                    F.coalesce("case_id", "_tcase").alias("case_id"),
                    F.coalesce("position", "_tpos").alias("position"), drift.alias("drift"),
                    "source_action", "target_action", "source_result", "target_result") \
        .where(F.col("drift").isNotNull())
