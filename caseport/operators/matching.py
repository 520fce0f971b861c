"""Joins and set differences between the source, the target and the reports.

Each comparison is one equi-join (semi, anti, inner or left) that Catalyst
plans as a broadcast or sort-merge join, with AQE splitting skewed partitions;
no comparison loops over rows or pairs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseport.functions.text import (clean_report_id, normalise_key, prefixed_case_id,
                                     split_platform_tag, strip_case_prefix, ustrip, PLATFORM_TAGS)


def place_cases(cases: DataFrame, paths: DataFrame, root: str) -> DataFrame:
    """Give each case ``/root/<section path>``; cases of sections with no path drop out."""
    return (cases.select(F.col("id").alias("case_id"), "section_id")
            .join(paths.select("section_id", "path"), "section_id")
            .select("case_id", "section_id", F.concat(F.lit(f"/{root}/"), F.col("path")).alias("folder")))


def enrich_worklist(report: DataFrame, cases: DataFrame) -> DataFrame:
    """Attach the current case to every worklist row by cleaned id text; unmatched rows keep nulls."""
    wl = report.select("seq", clean_report_id("source_id").alias("test_id"))
    c = cases.select(F.col("id").cast("string").alias("test_id"), F.col("id").alias("case_id"),
                     "title", "project", "section_id")
    return wl.join(c, "test_id", "left").select("seq", "test_id", "case_id", "title", "project", "section_id")


def test_issue_keys(issues: DataFrame) -> DataFrame:
    """Distinct normalised keys of target issues of type Test."""
    return issues.where(F.col("issue_type") == "Test").select(normalise_key("key").alias("_nkey")).distinct()


def match_keys(report: DataFrame, issues: DataFrame) -> DataFrame:
    """Report rows (duplicates kept) whose normalised target key is a Test issue key."""
    keyed = report.withColumn("_nkey", normalise_key("target_key"))
    return keyed.join(test_issue_keys(issues), "_nkey", "left_semi").drop("_nkey")


def unmigrated_rows(cases: DataFrame, report: DataFrame) -> DataFrame:
    """Case rows whose id (``C`` prefix stripped) equals no stripped report id; null matches null."""
    left = cases.select("seq", strip_case_prefix(F.concat(F.lit("C"), F.col("id").cast("string"))).alias("case_id"))
    right = report.select(strip_case_prefix("source_id").alias("_rid")).distinct()
    return left.join(right, left["case_id"].eqNullSafe(right["_rid"]), "left_anti")


def missing_ids(cases: DataFrame, report: DataFrame) -> DataFrame:
    """Distinct case ids (prefix stripped on this side only) that no report id equals."""
    left = cases.select(strip_case_prefix(F.concat(F.lit("C"), F.col("id").cast("string"))).alias("missing_id")) \
        .where(F.col("missing_id").isNotNull()).distinct()
    right = report.select(F.col("source_id").alias("missing_id")).where(F.col("missing_id").isNotNull())
    return left.join(right, "missing_id", "left_anti")


def missed_cases(report: DataFrame, issues: DataFrame) -> DataFrame:
    """Distinct report ids that no target back-reference equals, with no normalisation."""
    left = report.select("source_id").where(F.col("source_id").isNotNull()).distinct()
    right = issues.select(F.col("source_ref").alias("source_id")).where(F.col("source_id").isNotNull())
    return left.join(right, "source_id", "left_anti")


def match_results_by_title(run_tests: DataFrame, issues: DataFrame) -> DataFrame:
    """Every (result, Test issue) pair whose title equals the summary exactly."""
    tests = issues.where(F.col("issue_type") == "Test").select(F.col("summary").alias("title"),
                                                                F.col("key").alias("issue_key"))
    return run_tests.select("seq", "test_id", "title").join(tests, "title").select("seq", "test_id", "title",
                                                                                    "issue_key")


def resolve_target_key(report: DataFrame, issues: DataFrame) -> DataFrame:
    """Target key of each report row: reported, else exact back-reference, else first loose match.

    Back-references are split into word tokens once and equi-joined to the
    prefixed ids (no per-row search); the best candidate per row is chosen by a
    grouped ``min_by`` (exact first, then smallest ``seq``).
    """
    rows = report.select("seq", prefixed_case_id("source_id").alias("prefixed_id"),
                         normalise_key("target_key").alias("_reported"))
    reported = F.col("_reported").isNotNull() & (F.col("_reported") != "")
    tokens = (issues.where(F.col("source_ref").isNotNull())
              .select("key", F.col("seq").alias("_iseq"),
                      (F.lower(ustrip("source_ref"))).alias("_ref"),
                      F.explode(F.array_distinct(F.split(F.lower("source_ref"), r"(?U)\W+"))).alias("_tok"))
              .where(F.col("_tok") != ""))
    search = rows.where(~reported & F.col("prefixed_id").isNotNull()) \
        .select("seq", F.lower("prefixed_id").alias("_tok"))
    best = (search.join(tokens, "_tok")
            .withColumn("_exact", F.col("_ref") == F.col("_tok"))
            .groupBy("seq")
            .agg(F.min_by(F.struct("key", "_exact"),
                          F.struct((~F.col("_exact")).alias("e"), F.col("_iseq").alias("s"))).alias("_best")))
    out = rows.join(best, "seq", "left")
    kind = (F.when(reported, "reported")
            .when(F.col("_best").isNull(), "none")
            .when(F.col("_best").getField("_exact"), "exact")
            .otherwise("loose"))
    key = F.when(reported, F.col("_reported")).otherwise(F.col("_best").getField("key"))
    return out.select("seq", "prefixed_id", key.alias("target_key"), kind.alias("match_kind"))


def resolve_issue_ids(target_runs: DataFrame, issues: DataFrame) -> DataFrame:
    """Issue id and summary of every distinct run test key; unknown keys drop out."""
    keys = target_runs.select(F.col("test_key").alias("key")).distinct()
    return keys.join(issues.select("key", "issue_id", "summary"), "key")


def resolve_run_ids(target_runs: DataFrame) -> DataFrame:
    """First run (smallest numeric run id) and run count of every (execution, test) pair."""
    order = F.struct(F.col("run_id").try_cast("decimal(38,0)").alias("n"), F.col("run_id").alias("s"))
    return (target_runs.groupBy("execution_key", "test_key")
            .agg(F.min_by("run_id", order).alias("run_id"), F.count(F.lit(1)).alias("runs")))


def coverage_gaps(run_tests: DataFrame, target_runs: DataFrame, issues: DataFrame,
                  executions: Mapping[str, str], run_id: int | None = None,
                  tags=PLATFORM_TAGS) -> DataFrame:
    """Per platform, distinct tagged source titles missing from that platform's execution.

    ``executions`` maps a platform name (as ``tags`` names it) to a target
    execution key. ``run_id`` selects one source run; ``None`` compares all runs.
    """
    src = run_tests if run_id is None else run_tests.where(F.col("run_id") == run_id)
    split = split_platform_tag("title", tags, untagged=None)
    titles = (src.select(split.alias("t")).select("t.platform", "t.title")
              .where(F.col("platform").isNotNull()).distinct())
    ex = target_runs.sparkSession.createDataFrame(sorted(executions.items()), "platform string, execution_key string")
    members = (target_runs.join(F.broadcast(ex), "execution_key")  # one row per configured platform
               .select("platform", F.col("test_key").alias("key"))
               .join(issues.select("key", F.col("summary").alias("title")), "key")
               .select("platform", "title").distinct())
    missing = titles.join(members, ["platform", "title"], "left_anti")
    counts = missing.groupBy("platform").agg(F.count(F.lit(1)).alias("missing_count"))
    return missing.join(F.broadcast(counts), "platform").select("platform", "title", "missing_count")


def verify_indexed(report: DataFrame, issues: DataFrame, target_tests: DataFrame) -> DataFrame:
    """Each reported key: unknown, an issue without test details, or an indexed test."""
    keys = (report.select(normalise_key("target_key").alias("key"))
            .where(F.col("key").isNotNull() & (F.col("key") != "")).distinct())
    iss = (issues.select(normalise_key("key").alias("key"), "issue_id", "issue_type", "summary", "seq")
           .groupBy("key").agg(F.min_by(F.struct("issue_id", "issue_type", "summary"), "seq").alias("i"))
           .select("key", "i.*"))
    indexed = target_tests.select("issue_id").distinct().withColumn("_t", F.lit(True))
    out = keys.join(iss, "key", "left").join(indexed, "issue_id", "left")
    state = (F.when(F.col("issue_id").isNull(), "unknown")
             .when(F.col("_t").isNull(), "issue_only").otherwise("indexed"))
    return out.select("key", state.alias("state"), "issue_type",
                      F.substring("summary", 1, 60).alias("summary_60"))
